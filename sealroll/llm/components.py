"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealroll.llm.common import Stages


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns of one orderable type; direction and repeats do
    not matter, and a link of a node to itself or to null is ignored. Returns
    ``node`` and ``component`` for every node but the components' smallest
    ones, which the caller keeps as they are.

    Each round first links the larger neighbours of a node to its smallest
    neighbour, then the smaller ones. Node degrees are reduced to minima by
    partial aggregation, and Spark splits the joins of nodes with very many
    links. Rounds grow with the logarithm of the number of nodes.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), (F.col(a) != F.col(b)).alias("differ"))
    links = stages.keep(links.where("differ").select("u", "v").distinct())
    mark = None
    while (now := _mark(links)) != mark:
        mark = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        rest = large.join(low, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stages.keep(rest.union(low).distinct())
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
