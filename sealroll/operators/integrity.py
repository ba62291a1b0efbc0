"""Integrity record of a stored table: finds swapped, replaced, added and removed rows.

Authenticated encryption proves that a cell was made with its key, not that it
stands in its row: cells of one key can be exchanged, and rows taken away. The
record is a hash tree over all rows. Each row has an entry with a digest of its
key and protected columns. Entries are grouped by the first digits of the hash
of their key, groups are digested, then groups of groups up to one root. The
root is authenticated with a key derived from a data key. So an entry can't
be changed, added or removed without that key, and a new key-encryption key
leaves the record valid. Neither building nor checking it decrypts a cell.

A record is a folder of its own with the tables ``entries``, ``nodes/<level>``
and ``root``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sealroll.functions.crypto import hmac_sha256

#: Purpose of the record's key: pass ``vault.derived_key(scope, KEY_LABEL)``.
KEY_LABEL = "sealroll row integrity v1"
#: Entries in one group of the lowest level, on average at most.
GROUP_ENTRIES = 32
INTACT, ALTERED, REMOVED, ADDED = "intact", "altered", "removed", "added"


def _field(column: Column) -> Column:
    """A value with its length, so that neighbouring values can't run into each other; NULL is ``-``."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(key_column: str, columns: Sequence[str]) -> Column:
    """SHA-256 of a row's key and protected columns, in this order."""
    return F.sha2(F.concat(*[_field(F.col(c)) for c in (key_column, *columns)]), 256)


def _place(key_column: str, depth: int) -> Column:
    return F.substring(F.sha2(F.col(key_column).cast("string"), 256), 1, depth)


def _joined(name: str, digest: str) -> Column:
    return F.sha2(F.array_join(F.array_sort(F.collect_list(F.concat(_field(F.col(name)), F.col(digest)))), ","), 256)


def _groups(entries: DataFrame) -> DataFrame:
    """Lowest level of the tree: one digest per group of entries."""
    return entries.groupBy(F.col("place").alias("node")).agg(_joined("entry", "digest").alias("digest"))


def _above(nodes: DataFrame, level: int) -> DataFrame:
    """The level with ``level`` digits, from the one below; at most 16 nodes meet in one."""
    return nodes.groupBy(F.substring("node", 1, level).alias("parent")).agg(_joined("node", "digest").alias("digest")).withColumnRenamed("parent", "node")


def _seal_of_root(key: Column, digest: Column, rows: Column, depth: Column) -> Column:
    return F.hex(hmac_sha256(key, F.concat(_field(digest), _field(rows), _field(depth))))


def write_record(table: DataFrame, path: str, key: Column, key_column: str, columns: Sequence[str], shown: Sequence[str] = ()) -> None:
    """Write the integrity record of ``table`` to a new folder.

    ``key_column`` is unique and never NULL; ``columns`` are the protected ones,
    kept in the record only as part of a digest. Those also named in ``shown``
    are kept as they are too, to describe removed rows. ``key`` is the key
    derived for :data:`KEY_LABEL`. An empty table has a record too.
    """
    spark = table.sparkSession
    rows = table.count()
    depth = 0
    while rows > GROUP_ENTRIES * 16**depth:
        depth += 1
    entries = table.select(F.col(key_column).alias("entry"), row_digest(key_column, columns).alias("digest"), _place(key_column, depth).alias("place"), *shown)
    # Sorted by place, so that a proof reads few row groups.
    entries.orderBy("place").write.parquet(f"{path}/entries")
    nodes = _groups(spark.read.parquet(f"{path}/entries"))
    for level in range(depth, -1, -1):
        nodes.write.parquet(f"{path}/nodes/{level}")
        nodes = _above(spark.read.parquet(f"{path}/nodes/{level}"), level - 1)
    top = spark.read.parquet(f"{path}/nodes/0").agg(F.max("digest").alias("digest"))
    top = top.withColumns({"rows": F.lit(rows).cast("long"), "depth": F.lit(depth)})
    top.withColumn("seal", _seal_of_root(key, *map(F.col, ("digest", "rows", "depth")))).coalesce(1).write.parquet(f"{path}/root")


def check_root(spark: SparkSession, path: str, key: Column) -> bool:
    """Whether the root of a record was made with ``key``."""
    root = spark.read.parquet(f"{path}/root")
    return root.select(F.col("seal") == _seal_of_root(key, *map(F.col, ("digest", "rows", "depth")))).first()[0]


def check_record(spark: SparkSession, path: str, key: Column) -> None:
    """Raise an error unless the entries are exactly those that were recorded with ``key``."""
    if not check_root(spark, path, key):
        raise ValueError("The root of the integrity record was not made with this key")
    root = spark.read.parquet(f"{path}/root").first()
    entries = spark.read.parquet(f"{path}/entries")
    nodes = _groups(entries.withColumn("place", _place("entry", root.depth)))
    for level in range(root.depth - 1, -1, -1):
        nodes = _above(nodes, level)
    if nodes.agg(F.max("digest")).first()[0] != root.digest:
        raise ValueError("Entries of the integrity record were changed, added or removed")


def find_damage(table: DataFrame, path: str, key: Column, key_column: str, columns: Sequence[str], shown: Sequence[str] = ()) -> DataFrame:
    """Compare a table with its record, after checking the record itself.

    Returns one row per row of either: the key, the ``shown`` columns as
    recorded (as found, for added rows) and ``finding``. A row is
    ``removed`` if only the record has it, ``added`` if only the table has it,
    ``altered`` if a protected column differs, and else ``intact``.
    """
    check_record(table.sparkSession, path, key)
    recorded = table.sparkSession.read.parquet(f"{path}/entries").select(F.col("entry").alias(key_column), F.col("digest").alias("_recorded"), *[F.col(c).alias(f"_was_{c}") for c in shown])
    found = table.select(key_column, row_digest(key_column, columns).alias("_found"), *shown)
    finding = (
        F.when(F.col("_found").isNull(), REMOVED)
        .when(F.col("_recorded").isNull(), ADDED)
        .when(F.col("_found") != F.col("_recorded"), ALTERED)
        .otherwise(INTACT)
    )
    as_recorded = [F.when(F.col("_recorded").isNull(), F.col(c)).otherwise(F.col(f"_was_{c}")).alias(c) for c in shown]
    return recorded.join(found, key_column, "full").select(key_column, *as_recorded, finding.alias("finding"))


@dataclass(frozen=True)
class RowProof:
    """What proves one row: the digests beside its own on the way up to the root."""

    entry: str
    place: str
    levels: tuple[tuple[tuple[str, str], ...], ...]
    root: Row

    def holds(self, digest: str) -> bool:
        """Whether a row with this :func:`row_digest` leads to the root.

        The seal of the root is checked by :func:`check_root`.
        """
        name = self.entry
        for up, beside in enumerate(self.levels):
            fields = [f"{len(n.encode())}:{n}{d}" for n, d in (*beside, (name, digest))]
            digest = hashlib.sha256(",".join(sorted(fields)).encode()).hexdigest()
            name = self.place[: len(self.place) - up]
        return digest == self.root.digest


def prove_row(spark: SparkSession, path: str, value: object) -> RowProof:
    """Collect the proof of the row with this key: its group and 16 nodes a level at most."""
    root = spark.read.parquet(f"{path}/root").first()
    place = hashlib.sha256(str(value).encode()).hexdigest()[: root.depth]
    entries = spark.read.parquet(f"{path}/entries").where((F.col("place") == place) & (F.col("entry") != F.lit(value)))
    levels = [entries.select(F.col("entry").cast("string"), "digest").collect()]
    for level in range(root.depth, 0, -1):
        nodes = spark.read.parquet(f"{path}/nodes/{level}")
        levels.append(nodes.where(F.startswith("node", F.lit(place[: level - 1])) & (F.col("node") != place[:level])).collect())
    return RowProof(str(value), place, tuple(tuple(map(tuple, rows)) for rows in levels), root)
