"""Shards of bounded size by extendible hashing."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealroll.llm.common import Stages, is_small, small

#: Bits by which one pass over the open rows can deepen the directory.
STEP = 12
BITS = 64


def shard_directory(rows: DataFrame, max_bytes: int, stages: Stages) -> DataFrame:
    """The directory of buckets over ``hash`` and ``bytes``.

    Returns ``depth``, ``prefix`` (the first ``depth`` bits of the hash as a
    number), ``shard_bytes`` and ``shard_rows``. A bucket is split on its next
    bit only while it exceeds ``max_bytes`` and holds more than one row.

    The sizes of all prefixes come from one sum per cell of the deepest prefix
    of a pass. Cells that are still too large are taken up by the next pass.
    """
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    base, deepest, found = 0, min(BITS - 1, math.ceil(math.log2(max(1, total / max_bytes))) + STEP), None
    while True:
        cells = rows.groupBy(F.shiftrightunsigned("hash", BITS - deepest).alias("cell"))
        cells = stages.keep(cells.agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows")))
        depth = F.explode(F.sequence(F.lit(base), F.lit(deepest))).alias("depth")
        sizes = cells.select("*", depth).withColumn("prefix", F.expr(f"shiftrightunsigned(cell, {deepest} - depth)"))
        sizes = sizes.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
        fits = stages.keep(sizes.where((F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.col("depth") == BITS)))
        # A bucket exists where it fits and its parent does not.
        parent = fits.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"))
        buckets = fits.withColumn("parent", F.shiftrightunsigned("prefix", 1)).join(parent, ["depth", "parent"], "left_anti")
        buckets = buckets.select("depth", "prefix", "shard_bytes", "shard_rows")
        found = buckets if found is None else found.union(buckets)
        full = cells.where((F.col("bytes") > max_bytes) & (F.col("rows") > 1)).select("cell")
        if deepest == BITS or full.isEmpty():
            return stages.keep(found)
        rows = rows.withColumn("cell", F.shiftrightunsigned("hash", BITS - deepest)).join(small(full), "cell", "left_semi").drop("cell")
        base, deepest = deepest + 1, min(BITS, deepest + STEP)


def _looked_up(rows: DataFrame, directory: DataFrame, depths: list[int]) -> DataFrame:
    """Rows with a ``hash``, joined to their bucket by the prefix of every depth in use."""
    rows = rows.withColumn("depth", F.explode(F.lit(depths).cast("array<int>")))
    prefix = F.when(F.col("depth") == 0, 0).otherwise(F.expr(f"shiftrightunsigned(hash, {BITS} - depth)"))
    return rows.withColumn("prefix", prefix).join(directory, ["depth", "prefix"])


def assign_shards(documents: DataFrame, key: str = "doc_id", text: str = "text", max_bytes: int = 64 << 20) -> DataFrame:
    """Add ``shard`` (the bits of its prefix) and ``shard_bytes`` to every row.

    A row weighs the UTF-8 bytes of its text, a null text nothing. Every shard
    fits ``max_bytes``; only a single text above the limit stands alone in a
    larger one. The first 32 hash bits come from the key, so that a document
    keeps its place while the corpus grows. The others tell rows with one key
    apart (repeated rows, null keys), so that these can be split as well. With
    all rows in one shard its name is empty. Input columns named ``shard`` or
    ``shard_bytes`` are replaced.
    """
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    stages = Stages(documents.sparkSession, "shards")
    kept = [c for c in documents.columns if c.lower() not in ("shard", "shard_bytes")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept])
    low = F.xxhash64(F.monotonically_increasing_id()).bitwiseAND(0xFFFFFFFF)
    hashed = F.shiftleft(F.xxhash64(key), 32).bitwiseOR(low)
    marked = documents.select(row.alias("row"), hashed.alias("hash"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"))
    marked = stages.keep(marked)
    directory = shard_directory(marked.select("hash", "bytes"), max_bytes, stages)
    depths = [r[0] for r in directory.select("depth").distinct().collect()]  # at most 65
    if is_small(directory):
        placed = _looked_up(marked, F.broadcast(directory), depths)
    else:  # only hashes are repeated for every depth, and each text moves once
        found = _looked_up(marked.select("hash").distinct(), directory, depths)
        placed = marked.join(found.select("hash", "depth", "shard_bytes"), "hash")
    name = F.expr(f"substr(lpad(bin(hash), {BITS}, '0'), 1, depth)")
    return placed.select("row.*", name.alias("shard"), "shard_bytes")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write every shard as one folder ``shard=<bits>`` below a new ``path``."""
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
