"""Benchmark items inside documents, by size-partitioned MinHash containment search.

If a document contains a share ``t`` of an item's ``n`` distinct shingles, it
misses at most ``n - ceil(t * n)`` of them. So of the item's shingles with the
smallest hashes, its MinHash sketch, one more than that number always has a
member in the document. Items are partitioned by size, since the length of the
sketch follows from the size. Documents of any length are searched for the
sketches; the pairs found are then verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealroll.llm.common import Stages, columns, small


def words(text: str) -> Column:
    """Lower-case words of a text, split at ASCII white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def shingles(word_list: str, length: int) -> Column:
    """All runs of ``length`` words as text; none for shorter lists."""
    last = F.size(word_list) - length + 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(word_list, i, length), " "))
    return F.when(last >= 1, runs).otherwise(F.array().cast("array<string>"))


def shingle_hashes(word_list: str, length: int) -> Column:
    last = F.size(word_list) - length + 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(word_list, i, length)))
    return F.when(last >= 1, runs).otherwise(F.array().cast("array<bigint>"))


def sketches(items: DataFrame, threshold: float) -> DataFrame:
    """``item`` and ``hash`` of the sketch of every item, from its distinct ``hashes``."""
    sized = items.withColumn("size", F.size("hashes"))
    by_size = sized.select("size").distinct().withColumn("sketch", F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1)
    sized = sized.join(by_size, "size")
    return sized.select("item", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), F.col("sketch").cast("int"))).alias("hash"))


def find_contained(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Pairs of documents and benchmark items that the documents contain.

    Returns ``key``, ``item_key`` and ``containment``, the share of the item's
    distinct shingles found in the document, where it is ``threshold`` or more.
    Case and white space do not matter. Null texts, and items with fewer words
    than a shingle, match nothing; neither do rows with a null key. Of repeated
    rows each pair is returned once. Other columns are not read.
    """
    stages = Stages(documents.sparkSession, "contamination")
    texts = documents.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null and text is not null")
    items = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).where("item is not null")
    items = items.withColumn("words", words("text"))
    items = items.select("item", F.array_distinct(shingles("words", shingle_words)).alias("shingles"), F.array_distinct(shingle_hashes("words", shingle_words)).alias("hashes"))
    items = stages.keep(items.where("size(hashes) > 0"))
    searched = small(stages.keep(sketches(items, threshold)))
    hashed = texts.select("doc", words("text").alias("words"))
    hashed = hashed.select("doc", F.explode(shingle_hashes("words", shingle_words)).alias("hash"))
    pairs = stages.keep(hashed.join(searched, "hash").select("doc", "item").distinct())

    suspects = texts.join(small(pairs.select("doc").distinct()), "doc", "left_semi").withColumn("words", words("text"))
    runs = suspects.select("doc", F.array_distinct(shingles("words", shingle_words)).alias("runs"))
    both = runs.join(small(pairs), "doc").join(small(items.select("item", "shingles")), "item")
    share = F.size(F.array_intersect("shingles", "runs")) / F.size("shingles")
    found = both.select("doc", "item", share.alias("containment")).where(F.col("containment") >= threshold - 1e-9)
    found = found.groupBy("doc", "item").agg(F.max("containment").alias("containment"))
    return found.select(F.col("doc").alias(key), F.col("item").alias(item_key), "containment")


def without_contained(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Takes the options of :func:`find_contained`. Rows with a null key stay.
    """
    key = options.get("key", "doc_id")
    found = Stages(documents.sparkSession, "contamination").keep(find_contained(documents, benchmark, **options).select(key).distinct())
    return documents.join(small(found), key, "left_anti").select(columns(documents))
