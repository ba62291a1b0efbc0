"""The versioned key ring of key-encryption keys (KEKs).

One row per KEK version: ``id, created_date, created_time,
last_modified_time, created_by, managed_by, key_name, key_version,
key_enabled, key_type, key``. The ring is small (a row per key version,
it does not grow with data), so window functions over it are cheap.

The *active* KEK of a name is its enabled row with the latest
``created_date``, ties broken by the highest ``key_version`` and then the
highest ``id``. It is *usable* when its key is 16, 24 or 32 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sealroll.functions.crypto import key_usable

KEY_TYPE = "KEK"
NEW_KEY_RANDOM_BYTES = 24  # base64 of 24 random bytes is a 32-character key

LISTING_COLUMNS = ["id", "key_name", "key_version", "key_enabled", "key_type"]
RING_COLUMNS = [
    "id", "created_date", "created_time", "last_modified_time", "created_by",
    "managed_by", "key_name", "key_version", "key_enabled", "key_type", "key",
]


def _active_order():
    """Latest created_date first, then highest key_version, then highest id."""
    return Window.partitionBy("key_name").orderBy(
        F.col("created_date").desc(), F.col("key_version").desc(), F.col("id").desc()
    )


def active_kek_rows(ring: DataFrame) -> DataFrame:
    """The full active row (key included) of every name with an enabled row."""
    return (
        ring.where(F.col("key_enabled"))
        .withColumn("_rank", F.row_number().over(_active_order()))
        .where(F.col("_rank") == 1)
        .drop("_rank")
        .withColumn("usable", key_usable("key"))
    )


def active_keys(ring: DataFrame) -> DataFrame:
    """One row per key name with an enabled row; no key material."""
    return active_kek_rows(ring).select("key_name", "id", "key_version", "created_date", "usable")


def keyring_listing(ring: DataFrame) -> DataFrame:
    """The ring for administrators, without any key material."""
    return ring.select(*LISTING_COLUMNS)


def keyring_validation(ring: DataFrame) -> DataFrame:
    """Defects per key name that break unwrapping: ``key_name, issue, rows``."""
    per_version = ring.groupBy("key_name", "key_version").agg(F.count(F.lit(1)).alias("n"))
    duplicates = (
        per_version.where(F.col("n") > 1)
        .groupBy("key_name")
        .agg(F.sum("n").alias("rows"))
        .select("key_name", F.lit("duplicate_version").alias("issue"), "rows")
    )
    per_name = ring.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("key_enabled")).alias("enabled"),
        F.count_if(~key_usable("key")).alias("bad_length"),
        F.count_if(F.col("key_type") != F.lit(KEY_TYPE)).alias("bad_type"),
    )
    checks = [
        ("several_enabled", F.col("enabled") > 1, F.col("enabled")),
        ("none_enabled", F.col("enabled") == 0, F.col("all_rows")),
        ("bad_key_length", F.col("bad_length") > 0, F.col("bad_length")),
        ("bad_key_type", F.col("bad_type") > 0, F.col("bad_type")),
    ]
    issues = per_name.select(
        "key_name",
        F.explode(
            F.array(*[
                F.struct(F.lit(name).alias("issue"), F.when(cond, rows).alias("rows"))
                for name, cond, rows in checks
            ])
        ).alias("i"),
    ).select("key_name", "i.issue", F.col("i.rows").cast("long").alias("rows"))
    return issues.where(F.col("rows").isNotNull()).unionByName(
        duplicates.withColumn("rows", F.col("rows").cast("long"))
    )


def kek_version_history(ring: DataFrame) -> DataFrame:
    """Per key name: rows, distinct versions, enabled rows, active version, dates."""
    history = ring.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("key_version").alias("versions"),
        F.count_if(F.col("key_enabled")).alias("enabled_rows"),
        F.min("created_time").alias("first_created"),
        F.max("last_modified_time").alias("last_modified"),
    )
    active = active_kek_rows(ring).select("key_name", F.col("key_version").alias("active_version"))
    return history.join(active, "key_name", "left").select(
        "key_name", "rows", "versions", "enabled_rows", "active_version",
        "first_created", "last_modified",
    )


def next_versions(ring: DataFrame, names: DataFrame) -> DataFrame:
    """``key_name, key_version`` of the next version of each requested name.

    Versions continue from each name's highest version (1 for a new name).
    """
    wanted = names.select("key_name").where(F.col("key_name").isNotNull()).distinct()
    top = ring.groupBy("key_name").agg(F.max("key_version").alias("top_version"))
    return wanted.join(top, "key_name", "left").select(
        "key_name",
        (F.coalesce(F.col("top_version"), F.lit(0)) + 1).cast("int").alias("key_version"),
    )


def new_key_rows(ring: DataFrame, versions: DataFrame) -> DataFrame:
    """New enabled KEK rows for the given ``key_name, key_version`` pairs.

    ids continue from the ring's highest id in ascending name order. Key
    material is 32 characters from the operating system's CSPRNG, drawn on
    executors. The result is random: write it once and read it back.
    """
    max_id = ring.select(F.coalesce(F.max("id"), F.lit(0)).alias("m")).scalar()
    # The set of key names is small and bounded (a row per key name), so a
    # single ordered window over it is fine.
    order = Window.orderBy("key_name")
    rows = versions.select("key_name", F.col("key_version").cast("int")).withColumn(
        "id", (max_id + F.row_number().over(order)).cast("long")
    )
    random_bytes = NEW_KEY_RANDOM_BYTES

    # Defined here so that it travels to executors by value: they need no
    # copy of this package to draw keys.
    def fresh_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import base64
        import secrets

        for pdf in batches:
            pdf = pdf.copy()
            pdf["key"] = [
                base64.b64encode(secrets.token_bytes(random_bytes)).decode("ascii")
                for _ in range(len(pdf))
            ]
            yield pdf

    with_keys = rows.mapInPandas(fresh_keys, "key_name string, key_version int, id long, key string")
    return with_keys.select(
        F.col("id"),
        F.current_date().alias("created_date"),
        F.current_timestamp().alias("created_time"),
        F.current_timestamp().alias("last_modified_time"),
        F.session_user().alias("created_by"),
        F.session_user().alias("managed_by"),
        F.col("key_name"),
        F.col("key_version"),
        F.lit(True).alias("key_enabled"),
        F.lit(KEY_TYPE).alias("key_type"),
        F.col("key"),
    )


def keyring_append(ring: DataFrame, names: DataFrame) -> DataFrame:
    """The ring plus one new enabled version for each requested name."""
    return ring.select(*RING_COLUMNS).unionByName(new_key_rows(ring, next_versions(ring, names)))


def keyring_bootstrap_rows(ring: DataFrame, needed: DataFrame) -> DataFrame:
    """First KEK rows for needed names that have no row in the ring."""
    missing = needed.select("key_name").where(F.col("key_name").isNotNull()).distinct().join(
        ring.select("key_name").distinct(), "key_name", "left_anti"
    )
    return new_key_rows(ring, next_versions(ring, missing))


def keyring_disable(ring: DataFrame, versions: DataFrame | None = None) -> DataFrame:
    """Disable key versions, stamping the modification time.

    With ``versions`` (``key_name, key_version`` rows) exactly those
    enabled versions are disabled; without, every enabled row that is not
    its name's active row. Returns the whole ring with a ``changed`` flag
    for rows disabled now.
    """
    if versions is None:
        keep = active_kek_rows(ring).select(F.col("id").alias("_active_id"), F.lit(True).alias("_is_active"))
        joined = ring.join(keep, ring["id"] == keep["_active_id"], "left")
        changed = F.col("key_enabled") & F.col("_is_active").isNull()
    else:
        target = versions.select("key_name", "key_version").distinct().withColumn("_target", F.lit(True))
        joined = ring.join(target, ["key_name", "key_version"], "left")
        changed = F.col("key_enabled") & F.col("_target").isNotNull()
    return joined.select(
        *[
            F.when(changed, F.lit(False)).otherwise(F.col("key_enabled")).alias("key_enabled")
            if c == "key_enabled"
            else F.when(changed, F.current_timestamp()).otherwise(F.col("last_modified_time"))
            .alias("last_modified_time")
            if c == "last_modified_time"
            else F.col(c)
            for c in RING_COLUMNS
        ],
        F.coalesce(changed, F.lit(False)).alias("changed"),
    )
