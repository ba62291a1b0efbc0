"""Row-level access to encrypted tables: owner joins, views and policies.

Visibility is exact equality of an owner column with the reader's
principal (the session's ``current_user()`` unless one is given): no
trimming, no case folding, and a NULL owner is visible to nobody.

Two ways to serve readers:

* **view** (:func:`secure_view`): the stored table holds no owner; every
  read joins the *current* ownership map, so ownership changes show at
  once;
* **policy** (:func:`protected_read`): the owner is frozen into the table
  at write time, and a row filter and a decrypting column mask recorded in
  the table's schema are applied on every read.

In both, the data key reaches a row only through a join whose key is
released by the ownership match (``granted_scope``). Decryption therefore
cannot be evaluated, even by a reader's own predicate pushed down by the
optimizer, on a row the reader does not own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.functions.crypto import unseal
from sealroll.operators.cells import META_KEY, SCOPE_COLUMN, broadcast_if_bounded, key_table

OWNER_COLUMNS = ["manager_id", "manager_email"]
ROW_FILTER_OWNER = "owner"
MASK_DECRYPT = "decrypt"


def principal_column(principal: str | None) -> Column:
    """The reader: a given principal, or the session's current user."""
    return F.current_user() if principal is None else F.lit(principal)


def owned_by(owner_col: str, principal: str | None) -> Column:
    """Exact owner match; NULL owners never match.

    A plain equality: NULL is not true in a filter or a CASE, and Spark
    pushes the equality into the Parquet scan to skip row groups.
    """
    return F.col(owner_col) == principal_column(principal)


def row_filter(df: DataFrame, owner_col: str = "manager_email",
               principal: str | None = None) -> DataFrame:
    """Keep the rows whose owner equals the principal."""
    return df.where(owned_by(owner_col, principal))


def column_mask(df: DataFrame, masks: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """Apply a function to each masked column on read."""
    return df.withColumns({c: fn(F.col(c)) for c, fn in masks.items()})


#: Stands for the session's current user where ``None`` is a reader without a name.
SESSION_USER = object()


def visible_count(df: DataFrame, owner_col: str = "manager_email",
                  principal: str | None | object = SESSION_USER) -> DataFrame:
    """One row: the principal and how many rows it can see; a NULL principal sees none."""
    reader = F.current_user() if principal is SESSION_USER else F.lit(principal).cast("string")
    return df.where(F.col(owner_col) == reader).agg(F.count(F.lit(1)).alias("visible")).select(
        reader.alias("principal"), "visible"
    )


def join_owners(df: DataFrame, owners: DataFrame, on: str = "employee_id") -> DataFrame:
    """Left join to the ownership map: unowned rows stay with NULL owners.

    Every matching owner line gives a row (repeats and second owners
    included), as the protected table is defined.
    """
    return df.join(owners.select(on, *OWNER_COLUMNS), on, "left")


def encrypt_with_owners(df: DataFrame, owners: DataFrame, key: Column, scope: str,
                        cols: Iterable[str] = ("salary",), on: str = "employee_id") -> DataFrame:
    """Left join to the ownership map, then encrypt ``cols`` under one scope.

    The stored form of a policy table: unowned rows are kept with NULL
    owners, and each owner line of a row gives a row.
    """
    from sealroll.operators.cells import encrypt_columns

    return encrypt_columns(join_owners(df, owners, on), list(cols), key, scope)


def release_keys(rows: DataFrame, granted_scope: Column, keys: DataFrame,
                  cols: Iterable[str], on_error: str) -> DataFrame:
    """Join keys on a scope that the ownership match released, then decrypt."""
    k = broadcast_if_bounded(key_table(keys))
    granted = rows.withColumn("_granted_scope", granted_scope)
    joined = granted.join(k, granted["_granted_scope"] == k["_k_scope"], "left")
    decrypted = joined.withColumns({
        c: unseal(F.col(c), F.col("_k_dek"), F.col("_k_aad"), on_error=on_error, label=c)
        for c in cols
    })
    return decrypted.select(*rows.columns)


def secure_view(enc: DataFrame, owners: DataFrame, keys: DataFrame, principal: str | None = None,
                cols: Iterable[str] = ("salary",), on: str = "employee_id",
                on_error: str = "keep") -> DataFrame:
    """Rows of ``enc`` the principal owns through the current ownership map.

    Inner join on ``on`` with the owner lines equal to the principal
    (repeated lines give repeated rows), then decrypt ``cols`` with keys
    released by that match. ``enc`` must carry its ``key_scope`` column.
    """
    cols = list(cols)
    owned = owners.where(owned_by("manager_email", principal)).select(on, *OWNER_COLUMNS)
    base = [c for c in enc.columns if c != SCOPE_COLUMN]
    rows = enc.join(owned, on, "inner")
    granted = F.when(owned_by("manager_email", principal), F.col(SCOPE_COLUMN))
    out = release_keys(rows, granted, keys, cols, on_error)
    return out.select(*base, *OWNER_COLUMNS)


# --- policies stored with the table ---------------------------------------

def with_policy(df: DataFrame, owner_col: str, masked: Iterable[str]) -> DataFrame:
    """Record a row filter on ``owner_col`` and a decrypt mask on ``masked``.

    The policy lives in the column metadata of the table's schema, which
    Parquet keeps, so it travels with the data files.
    """
    masked = list(masked)
    out = {}
    meta = dict(df.schema[owner_col].metadata)
    meta[META_KEY] = {**meta.get(META_KEY, {}), "row_filter": ROW_FILTER_OWNER}
    out[owner_col] = F.col(owner_col).alias(owner_col, metadata=meta)
    for c in masked:
        m = dict(df.schema[c].metadata)
        m[META_KEY] = {**m.get(META_KEY, {}), "mask": MASK_DECRYPT}
        out[c] = F.col(c).alias(c, metadata=m)
    return df.withColumns(out)


def refresh_owners(stored: DataFrame, owners: DataFrame, on: str = "employee_id") -> DataFrame:
    """Replace the frozen owners of a protected table, keeping its cells and policy.

    ``stored`` holds a row per owner line, each with a cell of its own. One of
    those rows stands for the employee, the one with the smallest cell, so that
    a second refresh gives the same table.
    """
    rest = [c for c in stored.columns if c != on and c not in OWNER_COLUMNS]
    _, masked = table_policy(stored)
    one = F.min(F.struct(*masked, *[c for c in rest if c not in masked])).alias("_one")
    joined = join_owners(stored.groupBy(on).agg(one), owners, on)
    kept = {c: F.col(f"_one.{c}") for c in rest}
    return joined.select(*[kept.get(c, F.col(c)).alias(c, metadata=stored.schema[c].metadata) for c in stored.columns])


def table_policy(df: DataFrame) -> tuple[str | None, list[str]]:
    """``(row filter column, masked columns)`` recorded in ``df``'s schema."""
    owner_col = None
    masked = []
    for field in df.schema.fields:
        info = field.metadata.get(META_KEY, {})
        if info.get("row_filter") == ROW_FILTER_OWNER:
            owner_col = field.name
        if info.get("mask") == MASK_DECRYPT:
            masked.append(field.name)
    return owner_col, masked


def apply_policy(stored: DataFrame, keys: DataFrame, principal: str | None = None) -> DataFrame:
    """Read a stored table as ``principal`` through its recorded policy."""
    owner_col, masked = table_policy(stored)
    if owner_col is None:
        raise ValueError("table has no recorded row filter")
    rows = stored.where(owned_by(owner_col, principal))
    granted = F.when(owned_by(owner_col, principal), F.col(SCOPE_COLUMN))
    return release_keys(rows, granted, keys, masked, "keep").drop(SCOPE_COLUMN)


def protected_read(spark: SparkSession, path: str, keys: DataFrame,
                   principal: str | None = None) -> DataFrame:
    """Read the table at ``path`` with its row filter and mask in force."""
    return apply_policy(spark.read.parquet(path), keys, principal)


def read_as_every_owner(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """What every owner sees, in one pass: for access review and batch reports.

    The union over all non-NULL owners of :func:`apply_policy`, computed
    as one filtered scan (each owned row is visible to exactly its owner)
    rather than one read per owner. Rows keep their owner column, so
    aggregations group by it with map-side partial aggregation.
    """
    owner_col, masked = table_policy(stored)
    rows = stored.where(F.col(owner_col).isNotNull())
    granted = F.when(F.col(owner_col).isNotNull(), F.col(SCOPE_COLUMN))
    return release_keys(rows, granted, keys, masked, "keep").drop(SCOPE_COLUMN)


def masked_read(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Every stored row with the decrypting mask applied, without row filter."""
    _, masked = table_policy(stored)
    k = broadcast_if_bounded(key_table(keys))
    joined = stored.join(k, stored[SCOPE_COLUMN] == k["_k_scope"], "left")
    out = joined.withColumns({
        c: unseal(F.col(c), F.col("_k_dek"), F.col("_k_aad"), "keep", c) for c in masked
    })
    return out.select(*[c for c in stored.columns if c != SCOPE_COLUMN])
