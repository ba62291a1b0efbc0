"""Encrypting and decrypting columns of a DataFrame.

Keys arrive in one of two ways, and never as literals:

* one scope for the whole column: a struct ``(dek, iv, aad)`` column, the
  scalar subquery of :meth:`KeyVault.scope_key`, evaluated once per query;
* one scope per row: a key table joined on a scope column of the data.
  The key table has a row per scope; it is broadcast only after its row
  count is checked against :data:`MAX_BROADCAST_KEYS`, and joined by
  shuffle beyond that. Adaptive execution, on by default in Spark, then
  splits the partition of a hot scope; keep it on for such key tables.

Each encrypted column keeps its name, becomes a string of cells and
records in its field metadata the original type and the key scope, so a
reader can restore the type and find the key.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealroll.functions.crypto import deterministic_iv, deterministic_iv_pads, seal, unseal
from sealroll.operators.audit import classify_cells

META_KEY = "sealroll"
SCOPE_COLUMN = "key_scope"
MAX_BROADCAST_KEYS = 200_000

IV_RANDOM = "random"
IV_FIXED = "fixed"
IV_DETERMINISTIC = "deterministic"
IV_FORMATS = (IV_RANDOM, IV_FIXED, IV_DETERMINISTIC)


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row work (encryption, parsing) every core.

    Call it on a table as read, before any join or aggregation (counting
    the partitions of a plan with a shuffle would run that shuffle). A
    small input read from one file is a single partition and would be
    encrypted by one task; such an input is redistributed round-robin to
    the cluster's default parallelism. Inputs that already have at least
    that many partitions (any large table) pass through untouched, so no
    shuffle is added at scale.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def broadcast_if_bounded(df: DataFrame, max_rows: int = MAX_BROADCAST_KEYS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def cipher_metadata(df: DataFrame, column: str, iv_format: str, **extra) -> dict:
    info = {
        "cipher": "AES-GCM",
        "iv": iv_format,
        "type": df.schema[column].dataType.simpleString(),
        "scope_column": SCOPE_COLUMN,
    }
    info.update(extra)
    return {META_KEY: info}


def column_info(df: DataFrame, column: str) -> dict:
    """The sealroll metadata recorded on a column ({} when none)."""
    return dict(df.schema[column].metadata.get(META_KEY, {}))


def _iv_for(iv_format: str, key: Column, value: Column) -> Column | None:
    if iv_format == IV_RANDOM:
        return None
    if iv_format == IV_FIXED:
        return key["iv"]
    if iv_format == IV_DETERMINISTIC:
        return deterministic_iv(key["iv_pads"], value)
    raise ValueError(f"iv_format must be one of {IV_FORMATS}, got {iv_format!r}")


def scope_key_with_pads(key: Column) -> Column:
    """Add the deterministic-IV HMAC blocks to a ``(dek, iv, aad)`` struct."""
    return F.struct(
        key["dek"].alias("dek"), key["iv"].alias("iv"), key["aad"].alias("aad"),
        deterministic_iv_pads(key["dek"]).alias("iv_pads"),
    )


def encrypt_columns(df: DataFrame, cols: Iterable[str], key: Column, scope: str,
                    iv_format: str = IV_RANDOM) -> DataFrame:
    """Replace ``cols`` by cells under one scope's key; add ``key_scope``.

    ``key`` is a struct column with ``dek``, ``iv`` and ``aad`` (and
    ``iv_pads`` for the deterministic format, see :func:`scope_key_with_pads`).
    Values are encrypted as their text. ``iv_format`` is ``random`` (a fresh
    IV per cell, the default), ``fixed`` (the scope's stored IV, kept only to
    write the legacy format) or ``deterministic`` (IV = HMAC of the value, so
    equal values give equal cells; opt-in, it reveals equality).
    """
    cols = list(cols)
    replaced = {
        c: seal(F.col(c), key["dek"], key["aad"], _iv_for(iv_format, key, F.col(c).cast("string")))
        .alias(c, metadata=cipher_metadata(df, c, iv_format, scope=scope))
        for c in cols
    }
    return df.withColumns(replaced).withColumn(SCOPE_COLUMN, F.lit(scope))


def encrypt_deterministic(df: DataFrame, cols: Iterable[str], key: Column, scope: str) -> DataFrame:
    """Opt-in deterministic cells: equal values in a scope give equal cells.

    ``key`` must carry ``iv_pads`` (``KeyVault.scope_key(scope,
    with_iv_pads=True)``). It reveals which values are equal, by design;
    use it only for columns that must be compared without decrypting.
    """
    return encrypt_columns(df, cols, key, scope, IV_DETERMINISTIC)


def key_table(keys: DataFrame, prefix: str = "_k_") -> DataFrame:
    """Rename a key table's columns so they can be joined without clashes."""
    return keys.select(
        F.col("scope").alias(f"{prefix}scope"),
        F.col("dek").alias(f"{prefix}dek"),
        F.col("iv").alias(f"{prefix}iv"),
        F.col("aad").alias(f"{prefix}aad"),
    )


def _key_struct(prefix: str = "_k_") -> Column:
    return F.struct(
        F.col(f"{prefix}dek").alias("dek"),
        F.col(f"{prefix}iv").alias("iv"),
        F.col(f"{prefix}aad").alias("aad"),
    )


def encrypt_by_scope(df: DataFrame, scope_col: str, keys: DataFrame, cols: Iterable[str],
                     iv_format: str = IV_RANDOM) -> tuple[DataFrame, DataFrame]:
    """Encrypt ``cols`` of each row under the key of the row's own scope.

    ``scope_col`` is matched exactly against ``keys.scope``. Returns
    ``(stored, quarantine)``: rows with a key, encrypted, with
    ``key_scope``; and the rows whose scope has no usable key, with the
    sensitive ``cols`` left out (a quarantine must not become a clear copy
    of them; the rows are re-run from their source once a key exists) and
    a ``reason``.
    """
    cols = list(cols)
    k = broadcast_if_bounded(key_table(keys))
    joined = df.join(k, df[scope_col] == k["_k_scope"], "left")
    if iv_format == IV_DETERMINISTIC:
        key = scope_key_with_pads(_key_struct())
    else:
        key = _key_struct()
    stored = (
        joined.where(F.col("_k_dek").isNotNull())
        .withColumns({
            c: seal(F.col(c), key["dek"], key["aad"], _iv_for(iv_format, key, F.col(c).cast("string")))
            .alias(c, metadata=cipher_metadata(df, c, iv_format))
            for c in cols
        })
        .withColumn(SCOPE_COLUMN, F.col("_k_scope"))
        .select(*df.columns, SCOPE_COLUMN)
    )
    reason = F.when(F.col(scope_col).isNull(), "null_scope").otherwise("no_usable_key")
    quarantine = joined.where(F.col("_k_dek").isNull()).select(
        *[c for c in df.columns if c not in cols], reason.alias("reason")
    )
    return stored, quarantine


def seal_clear_cells(df: DataFrame, column: str, scope_col: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Finish a half-encrypted column: seal every value that is not shaped as a cell.

    Any such text, the empty one included, becomes a cell under the key of the
    row's scope, which ``key_scope`` then names. Cells and NULLs stay as they
    are. Returns ``(stored, held_back)``; the latter are the rows in clear whose
    scope has no usable key, without the text. A second run over the stored
    rows changes nothing.
    """
    k = broadcast_if_bounded(key_table(keys))
    joined = df.join(k, df[scope_col] == k["_k_scope"], "left")
    clear = ~classify_cells(F.col(column)).isin("null", "cell")
    has_key = F.col("_k_dek").isNotNull()
    value = F.when(clear, seal(column, F.col("_k_dek"), F.col("_k_aad"))).otherwise(F.col(column))
    before = F.col(SCOPE_COLUMN) if SCOPE_COLUMN in df.columns else F.lit(None)
    stored = joined.where(~clear | has_key).select(
        *[value.alias(c) if c == column else F.col(c) for c in df.columns if c != SCOPE_COLUMN],
        F.when(clear, F.col("_k_scope")).otherwise(before).alias(SCOPE_COLUMN),
    )
    return stored, joined.where(clear & ~has_key).select(*[c for c in df.columns if c not in (column, SCOPE_COLUMN)])


def decrypt_columns(df: DataFrame, cols: Iterable[str], key: Column,
                    on_error: str = "keep", restore_types: bool = False) -> DataFrame:
    """Decrypt ``cols`` with one scope's key struct.

    ``on_error`` is ``keep`` (failed cells pass through unchanged),
    ``null`` or ``raise``. With ``restore_types`` each column is cast back
    to the type recorded at encryption; a cell that fails gives NULL.
    """
    out = {}
    for c in cols:
        mode = "null" if restore_types and on_error == "keep" else on_error
        value = unseal(F.col(c), key["dek"], key["aad"], on_error=mode, label=c)
        if restore_types:
            value = value.try_cast(column_info(df, c).get("type", "string"))
        out[c] = value
    return df.withColumns(out)


def decrypt_by_scope(df: DataFrame, keys: DataFrame, cols: Iterable[str],
                     scope_col: str = SCOPE_COLUMN, on_error: str = "keep",
                     restore_types: bool = False) -> DataFrame:
    """Decrypt ``cols`` of each row with the key of its stored scope column."""
    cols = list(cols)
    k = broadcast_if_bounded(key_table(keys))
    joined = df.join(k, df[scope_col] == k["_k_scope"], "left")
    decrypted = decrypt_columns(joined, cols, _key_struct(), on_error, restore_types)
    return decrypted.select(*df.columns)
