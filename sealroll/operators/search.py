"""Search in encrypted columns: number ranges, and parts of texts.

Both kinds of search find candidates by keyed tags and decrypt only those. The
tags are keyed hashes under keys derived from the data key: without it nobody can
compute the tag of a value, and stored tags show no order and no text.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from hashlib import blake2s, sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType

from sealroll.functions.crypto import hmac_sha256, open_cell, seal

RANGE_LABEL = "sealroll range search v1"
TEXT_LABEL = "sealroll text search v1"
#: Characters of the text parts that the index holds.
GRAM = 3


def _tag(key: Column, *parts: Column) -> Column:
    return F.hex(F.substring(hmac_sha256(key, F.concat_ws("/", *[p.cast("string") for p in parts])), 1, 16))


# --- ranges ------------------------------------------------------------------


def _range_number(value: Column) -> Column:
    """Number of the range that holds a value: how many bounds lie below it."""
    return F.size(F.filter("_bounds", lambda bound: bound < value))


def _stored_bounds(spark: SparkSession, path: str, key: Column) -> Column:
    opened = open_cell("bounds", key["dek"], key["aad"])
    return spark.read.parquet(f"{path}/bounds").select(F.split(opened, ",").cast("array<long>")).scalar()


def write_range_searchable(table: DataFrame, path: str, column: str, key: Column, tag_key: Column, ranges: int = 64) -> None:
    """Encrypt an integer column so that ranges of it can be found.

    The values are divided into up to ``ranges`` ranges of about equally many
    rows, whose bounds are stored encrypted. Rows are stored in one folder per
    range, named by a keyed tag: which rows are near each other shows, but
    neither their values nor which range is higher. ``key`` is the key struct of
    a scope, ``tag_key`` its sub-key for :data:`RANGE_LABEL`. NULL stays NULL.
    """
    spark = table.sparkSession
    shares = [i / ranges for i in range(1, ranges)]
    bounds = table.agg(F.percentile_approx(F.col(column).cast("long"), shares, 10_000).alias("b"))
    text = F.coalesce(F.array_join(F.array_distinct("b").cast("array<string>"), ","), F.lit("0"))
    bounds.select(text.alias("b")).select(seal("b", key["dek"], key["aad"]).alias("bounds")).write.parquet(f"{path}/bounds")
    rows = table.withColumn("_bounds", _stored_bounds(spark, path, key))
    tagged = rows.withColumn("value_range", F.when(F.col(column).isNotNull(), _tag(tag_key, _range_number(F.col(column)))))
    sealed = tagged.withColumn(column, seal(column, key["dek"], key["aad"])).drop("_bounds")
    sealed.limit(0).write.parquet(f"{path}/columns")  # an empty partitioned table keeps no schema
    # Rebalancing gives each range few files and splits those that are large.
    sealed.hint("rebalance", "value_range").write.partitionBy("value_range").parquet(f"{path}/cells")


def range_candidates(spark: SparkSession, path: str, key: Column, tag_key: Column, low: int | None, high: int | None) -> DataFrame:
    """Stored rows of all ranges that meet ``low`` to ``high``; only their folders are read."""
    bounds = spark.range(1).select(_stored_bounds(spark, path, key).alias("_bounds"))
    first = F.lit(0) if low is None else _range_number(F.lit(low))
    last = F.size("_bounds") if high is None else _range_number(F.lit(high))
    numbers = bounds.select(first.alias("first"), last.alias("last")).where("first <= last").select(F.explode(F.sequence("first", "last")).alias("n"))
    tags = [r[0] for r in numbers.select(_tag(tag_key, F.col("n"))).collect()]  # one per range at most
    columns = spark.read.parquet(f"{path}/columns").schema
    return spark.read.schema(columns).parquet(f"{path}/cells").where(F.col("value_range").isin(tags)).drop("value_range")


def search_range(
    spark: SparkSession, path: str, column: str, key: Column, tag_key: Column, low: int | None = None, high: int | None = None
) -> DataFrame:
    """Rows whose value lies between ``low`` and ``high``, both included, with the column decrypted as long.

    A missing bound leaves its side open. NULL values are in no range.
    """
    found = range_candidates(spark, path, key, tag_key, low, high)
    value = open_cell(column, key["dek"], key["aad"]).cast("long")
    found = found.withColumn(column, value).where(F.col(column).isNotNull())
    if low is not None:
        found = found.where(F.col(column) >= low)
    return found if high is None else found.where(F.col(column) <= high)


# --- parts of texts ------------------------------------------------------------


def folded(text: str) -> str:
    """Text as it is compared: composed characters, lower case."""
    return unicodedata.normalize("NFC", text).lower()


def grams(text: str) -> set[str]:
    """Runs of ``GRAM`` characters of a folded text."""
    return {text[i : i + GRAM] for i in range(len(text) - GRAM + 1)}


def _tags(part_key: bytes, rows: Iterable[bytes]) -> Iterator[bytes]:
    """The tags of one text part in the entries of some rows."""
    part_hash = blake2s(key=part_key, digest_size=8)
    for row in rows:
        tag = part_hash.copy()
        tag.update(row)
        yield tag.digest()


@F.arrow_udf(ArrayType(LongType()))
def _entry_tags(row: pa.Array, inner: pa.Array, outer: pa.Array, *texts: pa.Array) -> pa.Array:
    """Tags of the distinct parts of each row's texts, in an order that says nothing about the parts."""
    holders = defaultdict(list)  # rows that hold a part
    for i, cells in enumerate(zip(*[t.to_pylist() for t in texts], strict=True)):
        for part in set().union(*[grams(folded(t)) for t in cells if t]):
            holders[part].append(i)
    numbers = [n.tobytes() for n in row.to_numpy().astype("<i8")]
    tags = []
    for part, held in holders.items():
        # HMAC-SHA256 from the key's blocks, which are the same in every row
        part_key = sha256(outer[0].as_py() + sha256(inner[0].as_py() + part.encode()).digest()).digest()
        tags += _tags(part_key, [numbers[i] for i in held])
    tags = np.frombuffer(b"".join(tags), "<i8")
    at = np.fromiter(chain.from_iterable(holders.values()), "int32", len(tags))
    ends = np.append(0, np.cumsum(np.bincount(at, minlength=len(row))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tags[np.lexsort((tags, at))]))


def _part_found(part_keys: Sequence[bytes]) -> Callable[..., Column]:
    """Function of an entry's row and tag: position of the key that gives the tag, NULL if none does."""

    @F.arrow_udf(IntegerType())
    def position(row: pa.Array, tag: pa.Array) -> pa.Array:
        row, tag = row.to_numpy(), tag.to_numpy()
        first = np.append(True, row[1:] != row[:-1])[: len(row)]  # a row's entries are stored together
        numbers = [n.tobytes() for n in row[first].astype("<i8")]
        found = np.full(len(tag), -1, "int32")
        for i, key in enumerate(part_keys):
            tags = np.frombuffer(b"".join(_tags(key, numbers)), "<i8")
            found[tags[np.cumsum(first) - 1] == tag] = i
        return pa.array(found, mask=found < 0)

    return position


@F.pandas_udf(BooleanType())
def _holds(text: pd.Series, part: pd.Series) -> pd.Series:
    return pd.Series([t is not None and folded(p) in folded(t) for t, p in zip(text, part, strict=True)])


def write_text_searchable(table: DataFrame, path: str, id_column: str, columns: Sequence[str], key: Column, tag_key: Column) -> None:
    """Encrypt text columns and write an index of their parts.

    The index has one entry per row and part of three characters. An entry's
    tag covers the part and the row, so a part has another tag in every row and
    the index doesn't even show how frequent it is. Each row's entries depend on
    that row alone. ``id_column`` is unique; ``tag_key`` is the sub-key for
    :data:`TEXT_LABEL`.
    """
    table.withColumns({c: seal(c, key["dek"], key["aad"]) for c in columns}).write.parquet(f"{path}/cells")
    tags = _entry_tags(F.xxhash64(id_column), tag_key["inner"], tag_key["outer"], *columns)
    table.select(F.col(id_column).alias("id"), F.explode(tags).alias("tag")).write.parquet(f"{path}/entries")


def text_candidates(spark: SparkSession, path: str, fragments: Iterable[str], key: Column, tag_key: Column) -> DataFrame:
    """``fragment`` and ``id`` of all rows that hold every indexed part of a fragment.

    Nothing is decrypted: of the two keys that a search takes, only ``tag_key`` is used.
    """
    parts = {f: grams(folded(f)) for f in set(fragments)}
    names = sorted(set().union(*parts.values()))
    numbered = spark.createDataFrame(list(enumerate(names)), "part int, name string")
    part_keys = [bytes(r[1]) for r in sorted(numbered.select("part", hmac_sha256(tag_key, F.col("name"))).collect())]  # a few for each fragment
    wanted = spark.createDataFrame([(f, names.index(p), len(parts[f])) for f in parts for p in parts[f]], "fragment string, part int, n_parts int")
    entries = spark.read.parquet(f"{path}/entries")
    found = entries.select("id", _part_found(part_keys)(F.xxhash64("id"), "tag").alias("part")).where("part IS NOT NULL")
    found = found.join(F.broadcast(wanted), "part").groupBy("fragment", "id", "n_parts").agg(F.countDistinct("part").alias("n"))
    return found.where("n = n_parts").select("fragment", "id")


def search_text(
    spark: SparkSession, path: str, id_column: str, columns: Sequence[str], fragments: Iterable[str], key: Column, tag_key: Column
) -> DataFrame:
    """Rows with a text that contains a fragment, once per fragment, with the texts decrypted.

    Letter case and the encoding of accents don't matter. Repeated fragments
    count once. The index can't narrow down a fragment of fewer than three
    characters (once accents are composed), which is tried on every row.
    """
    fragments = sorted(set(fragments))
    short = [f for f in fragments if len(folded(f)) < GRAM]
    cells = spark.read.parquet(f"{path}/cells")
    rows = text_candidates(spark, path, fragments, key, tag_key).withColumnRenamed("id", id_column).join(cells, id_column)
    if short:
        rows = rows.unionByName(cells.withColumn("fragment", F.explode(F.lit(short))))
    rows = rows.withColumns({c: open_cell(c, key["dek"], key["aad"]) for c in columns})
    matches = F.lit(False)
    for c in columns:
        matches = matches | _holds(F.col(c), F.col("fragment"))
    return rows.where(matches)
