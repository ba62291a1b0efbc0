"""From raw documents to sharded training text, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps.
:func:`run` writes every stage as Parquet and reads it again for the next one,
so that a restart or a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.llm.common import Stages, columns, table
from sealroll.llm.contamination import without_contained
from sealroll.llm.languages import keep_languages
from sealroll.llm.mixing import sample_mix
from sealroll.llm.queries import SHARD_BYTES, topic
from sealroll.llm.shards import assign_shards
from sealroll.llm.simhash import one_per_group

#: Share of the tokens that the mixture keeps.
KEPT_TOKENS = 0.4


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those that are noise in every language."""
    return keep_languages(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return without_contained(docs, table(spark, folder, "benchmark"))


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample ``KEPT_TOKENS`` of the tokens, with balanced shares of sources, languages and topics."""
    # The input row travels whole, whatever its columns are called.
    rows = docs.select(F.struct(*columns(docs)).alias("row"), "doc_id", "text", "source", "lang", topic("text").alias("topic"))
    return sample_mix(rows, ["source", "lang", "topic"], keep=KEPT_TOKENS).select("row.*")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document."""
    return assign_shards(docs, max_bytes=SHARD_BYTES)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("mixture", balanced),
    ("shards", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    stages = Stages(spark, "corpus")
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stages.keep(stage(spark, docs, folder))
    return docs
