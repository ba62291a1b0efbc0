"""Moving stored cells to other data keys: after a leak, or when rows change scope.

A stored table names the key of each cell in its ``key_scope`` column, so a
table and the wrapped keys may be written one after the other: at every point
in between, each cell finds the key that opens it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sealroll.functions.crypto import open_cell, seal, unseal, wrap
from sealroll.operators.cells import SCOPE_COLUMN, broadcast_if_bounded, key_table
from sealroll.operators.keyring import active_kek_rows
from sealroll.operators.wrapping import IV_TEXT_BYTES, WRAPPED_COLUMNS, KeyVault
from sealroll.sources.storage import SnapshotTable

#: A replaced data key is stored under its scope's name, this control character and a running number.
MARK = "\x1f"
GENERATION = rf"{MARK}(\d+)\z"


def owner_scope(stored_scope: str) -> Column:
    """The scope that a stored key belongs to, without its generation."""
    return F.regexp_replace(stored_scope, GENERATION, "")


def fresh_material(scopes: DataFrame) -> DataFrame:
    """Add ``dek`` and ``iv`` from the operating system's random source to each ``scope`` row.

    The result is random: wrap it and write it once.
    """
    iv_bytes = IV_TEXT_BYTES // 4 * 3

    # Defined here so that it travels to executors by value.
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import base64
        import secrets

        for rows in batches:
            drawn = {"dek": 24, "iv": iv_bytes}
            yield rows.assign(**{
                name: [base64.b64encode(secrets.token_bytes(n)).decode("ascii") for _ in range(len(rows))] for name, n in drawn.items()
            })

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in scopes.schema.fields)
    return scopes.mapInPandas(draw, f"{schema}, dek string, iv string")


def move_cells(table: DataFrame, column: str, target: Column, keys: DataFrame) -> DataFrame:
    """Seal the cells of ``column`` again wherever ``target`` names another key than ``key_scope``.

    A NULL target, or one without a key, leaves the row as it is. A cell that
    its present key does not open fails the job.
    """
    old = broadcast_if_bounded(key_table(keys, "_old_"))
    new = broadcast_if_bounded(key_table(keys, "_new_"))
    joined = table.withColumn("_target", target).join(old, F.col(SCOPE_COLUMN) == F.col("_old_scope"), "left")
    joined = joined.join(new, F.col("_target") == F.col("_new_scope"), "left")
    moves = F.col("_new_dek").isNotNull() & (F.col("_target") != F.col(SCOPE_COLUMN))
    text = unseal(column, F.col("_old_dek"), F.col("_old_aad"), on_error="raise", label=column)
    cell = F.when(moves, seal(text, F.col("_new_dek"), F.col("_new_aad"))).otherwise(F.col(column))
    replaced = {column: cell, SCOPE_COLUMN: F.when(moves, F.col("_target")).otherwise(F.col(SCOPE_COLUMN))}
    return joined.select(*[replaced.get(c, F.col(c)).alias(c, metadata=table.schema[c].metadata) for c in table.columns])


def content_digest(table: DataFrame, column: str, key_column: str, keys: DataFrame) -> tuple:
    """Rows, cells that do not open, and a sum over the decrypted content of all others."""
    k = broadcast_if_bounded(key_table(keys))
    opened = table.join(k, F.col(SCOPE_COLUMN) == F.col("_k_scope"), "left").withColumn("_text", open_cell(column, F.col("_k_dek"), F.col("_k_aad")))
    return tuple(opened.agg(
        F.count(F.lit(1)), F.count_if(F.col(column).isNotNull() & F.col("_text").isNull()),
        F.sum(F.xxhash64(key_column, "_text").cast("decimal(38,0)")),
    ).first())


def rotate_data_keys(vault: KeyVault, table: SnapshotTable, column: str, key_column: str, scopes: Iterable[str] | None = None) -> None:
    """Give leaked scopes fresh data keys, and seal all their cells again.

    ``scopes`` names the leaked ones; by default all are. The steps are:

    1. store fresh keys, wrapped under the active KEK, beside the leaked ones;
    2. write the table with the cells of these scopes sealed again;
    3. check that every cell opens, to the content it had;
    4. store the wrapped keys without the leaked ones, and the fresh ones also
       under the plain name of their scope, for what is encrypted from now on.

    Every cell stays readable after each step. After a stop, call it again: it
    starts over with new keys from the state it finds. Scopes whose key name has
    no usable KEK keep their key and cells. A scope whose own name holds the
    mark of replaced keys is refused, as it could pass for another's key.
    """
    spark = vault.spark
    scopes = None if scopes is None else list(scopes)
    stored = vault.wrapped.read().withColumn("_owner", owner_scope("scope"))
    if not stored.where(F.contains("_owner", F.lit(MARK))).isEmpty() or any(MARK in s for s in scopes or ()):
        raise ValueError("the name of a scope holds the control character U+001F")
    if scopes is not None:
        wanted = spark.createDataFrame([(s,) for s in scopes], "_owner string")
        leaked = stored.join(wanted.distinct(), "_owner", "left_semi")
    else:
        leaked = stored
    number = F.max(F.coalesce(F.regexp_extract("scope", GENERATION, 1).try_cast("int"), F.lit(0))) + 1
    next_names = leaked.groupBy("_owner").agg(number.alias("_n"), F.first("key_name").alias("key_name"))
    keks = active_kek_rows(vault.ring.read()).where("usable").select("key_name", F.col("key_version").cast("int"), F.col("key").alias("_kek"))
    aads = vault.keys().select(F.col("scope").alias("_owner"), "aad")
    named = next_names.join(keks, "key_name").join(aads, "_owner")
    fresh = fresh_material(named.withColumn("scope", F.concat("_owner", F.lit(MARK), "_n")))
    wrapped = fresh.select("scope", "key_name", "key_version", *[wrap(p, F.col("_kek")).alias(f"wrapped_{p}") for p in ("dek", "iv", "aad")])
    vault.wrapped.write(stored.select(*WRAPPED_COLUMNS).unionByName(wrapped))

    # The names just given: those that the earlier snapshot lacks.
    both = vault.wrapped.read()
    new = both.join(stored.select("scope"), "scope", "left_anti").withColumn("_owner", owner_scope("scope"))
    targets = broadcast_if_bounded(new.select("_owner", F.col("scope").alias("_fresh")))
    before = table.read()
    aimed = before.withColumn("_of", owner_scope(SCOPE_COLUMN)).join(targets, F.col("_of") == F.col("_owner"), "left")
    table.write(move_cells(aimed, column, F.col("_fresh"), vault.keys()).select(*before.columns))

    expected = content_digest(before, column, key_column, vault.keys())
    if content_digest(table.read(), column, key_column, vault.keys()) != expected:
        table.write(before)
        raise RuntimeError("cells do not open to their content under the fresh data keys")

    kept = both.withColumn("_owner", owner_scope("scope")).join(new.select("_owner"), "_owner", "left_anti")
    plain = new.withColumn("scope", F.col("_owner"))
    vault.wrapped.write(kept.select(*WRAPPED_COLUMNS).unionByName(new.select(*WRAPPED_COLUMNS)).unionByName(plain.select(*WRAPPED_COLUMNS)))
