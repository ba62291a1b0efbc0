"""Corpus jobs over the tables of a data folder, one function per job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.llm.alignment import token_alignments, with_link_counts
from sealroll.llm.common import table
from sealroll.llm.contamination import find_contained
from sealroll.llm.languages import identify_languages
from sealroll.llm.line_runs import remove_repeated_lines
from sealroll.llm.mixing import sample_mix
from sealroll.llm.packing import pack, token_pieces
from sealroll.llm.passages import remove_repeated_passages
from sealroll.llm.resampling import importance_ranks
from sealroll.llm.shards import assign_shards
from sealroll.llm.simhash import simhash_groups
from sealroll.llm.tokens import tokenizer_file
from sealroll.llm.vectors import near_vectors

#: Text bytes of one shard of the corpus.
SHARD_BYTES = 16 << 20
#: A repeated run of one or two lines counts from this size, about twenty words.
LONG_RUN_BYTES = 100


def topic(text: str) -> Column:
    """Rough topic of a document by its form: table, contact data or prose."""
    contact = F.rlike(text, F.lit(r"\w@[\w-]++\.\w|\+\d[\d ()-]{6}"))
    return F.when(F.contains(text, F.lit(" | ")), "table").when(contact, "contact").otherwise("prose")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and its probability for every document."""
    return identify_languages(table(spark, folder, "documents")).select("doc_id", "source", "lang", "language", "language_probability")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, by text, ``lang`` attribute, host and address suffix."""
    pages = table(spark, folder, "pages")
    visible = F.regexp_replace("html", r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    declared = F.regexp_extract("html", r"""(?i)<html[^>]*\blang=["']?([\w-]+)""", 1)
    host = F.regexp_extract("url", r"^[a-z]+://([^/:?#]+)", 1)
    pages = pages.select("page_id", "url", visible.alias("text"), declared.alias("declared"), host.alias("host"))
    return identify_languages(pages, declared="declared", host="host").drop("text")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the group of near copies it belongs to."""
    return simhash_groups(table(spark, folder, "documents"))


def mixed_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Documents sampled to balanced token shares of sources, languages and topics."""
    documents = table(spark, folder, "documents").withColumn("topic", topic("text"))
    return sample_mix(documents, ["source", "lang", "topic"]).select("doc_id", "source", "lang", "topic", "n_tokens", "probability")


def passage_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from every document because their passage occurs earlier."""
    kept = remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard of every document, none larger than ``SHARD_BYTES``."""
    return assign_shards(table(spark, folder, "documents"), max_bytes=SHARD_BYTES).select("doc_id", "shard", "shard_bytes")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with one label and a cosine of 0.93 or more."""
    return near_vectors(table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return find_contained(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of runs of three lines or of ``LONG_RUN_BYTES``."""
    return remove_repeated_lines(table(spark, folder, "documents"), min_bytes=LONG_RUN_BYTES)


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of every document for the benchmark, and the rank of the twentieth drawn by it."""
    ranks = importance_ranks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return ranks.select("doc_id", "n_features", "weight", "score", "rank")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every document in training sequences of 4096 tokens."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return pack(pieces)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document, and how usual their pairs are."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    aligned = token_alignments(table(spark, folder, "documents"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
