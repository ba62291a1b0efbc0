"""Persistent SQL functions for plain-SQL users: encrypt, decrypt, unwrap, owner filter.

The functions live in a database of the session catalog together with
two tables pointing at the key vault's current snapshots. Function
bodies read keys through scalar subqueries on those tables, so no key
material is ever part of a function's text, and because everything is
persistent, persistent views may call the functions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sealroll.operators.wrapping import KeyVault


def _q(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def register_sql_functions(spark: SparkSession, database: str, vault: KeyVault, scope: str,
                           principal: str | None = None, location: str | None = None) -> None:
    """Create ``database`` with ``unwrap_key``, ``encrypt``, ``decrypt``, ``owner_filter``.

    ``encrypt(text)`` and ``decrypt(text)`` use the data key of ``scope``;
    ``decrypt`` returns its input when a cell does not decrypt.
    ``owner_filter(owner)`` is true when ``owner`` equals ``principal``
    exactly (the current user when None), false for NULL. Re-running
    after a key rotation re-points the key tables at the new snapshots.
    """
    db = _ident(database)
    loc = f" LOCATION {_q(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}{loc}")
    for name, table in (("kek_ring", vault.ring), ("wrapped_keys", vault.wrapped)):
        location = _q(table.snapshot_path(table.current_version()))
        if spark.catalog.tableExists(f"{database}.{name}"):
            if spark.catalog.getTable(f"{database}.{name}").tableType != "EXTERNAL":
                raise ValueError(f"{database}.{name} exists and is not an external key table")
            spark.sql(f"ALTER TABLE {db}.{name} SET LOCATION {location}")
            spark.sql(f"REFRESH TABLE {db}.{name}")
        else:
            spark.sql(f"CREATE TABLE {db}.{name} USING parquet LOCATION {location}")
    spark.sql(f"""
CREATE OR REPLACE FUNCTION {db}.unwrap_key(wrapped STRING, name STRING, version INT)
RETURNS STRING
RETURN CAST(aes_decrypt(
    unbase64(wrapped),
    (SELECT max_by(k.key, k.id) FROM {db}.kek_ring k
     WHERE k.key_enabled AND k.key_name = name AND k.key_version = version),
    'GCM', 'DEFAULT') AS STRING)
""")
    s = _q(scope)

    def scope_material(part: str) -> str:
        # Spark does not expand a SQL function called inside a subquery of
        # another SQL function, so the unwrap is written out here.
        return (
            f"(SELECT max_by(CAST(aes_decrypt(unbase64(w.wrapped_{part}), k.key, 'GCM', 'DEFAULT')"
            f" AS STRING), k.id) FROM {db}.wrapped_keys w JOIN {db}.kek_ring k"
            f" ON k.key_name = w.key_name AND k.key_version = w.key_version AND k.key_enabled"
            f" WHERE w.scope = {s})"
        )

    dek = scope_material("dek")
    aad = scope_material("aad")
    spark.sql(f"""
CREATE OR REPLACE FUNCTION {db}.encrypt(text STRING)
RETURNS STRING
RETURN base64(aes_encrypt(text, {dek}, 'GCM', 'DEFAULT', '', {aad}))
""")
    spark.sql(f"""
CREATE OR REPLACE FUNCTION {db}.decrypt(text STRING)
RETURNS STRING
RETURN nvl(CAST(try_aes_decrypt(
    try_to_binary(regexp_replace(text, '[\\\\r\\\\n]', ''), 'base64'), {dek}, 'GCM', 'DEFAULT', {aad})
    AS STRING), text)
""")
    who = "current_user()" if principal is None else _q(principal)
    spark.sql(f"""
CREATE OR REPLACE FUNCTION {db}.owner_filter(owner STRING)
RETURNS BOOLEAN
RETURN coalesce(owner = {who}, false)
""")


def secure_view_query(encrypted: str, owners: str, wrapped_keys: str, kek_ring: str, columns: list[str],
                      owner_columns: list[str], on: str = "employee_id", principal: str | None = None,
                      decrypt: tuple[str, ...] = ("salary",), types: dict[str, str] | None = None) -> str:
    """SQL for the rows the reader owns, decrypted, over tables given as SQL names.

    As in the DataFrame view, the data key reaches a row only through a join on
    the scope that the ownership match releases, so a reader's predicate on a
    decrypted column cannot be evaluated on rows they do not own. The reader is
    ``current_user()`` unless a principal is given. ``types`` names the SQL types
    of decrypted columns that are not text; values that do not fit are NULL.
    """
    who = "current_user()" if principal is None else _q(principal)
    select = []
    for c in columns:
        if c in decrypt:
            text = (
                f"nvl(CAST(try_aes_decrypt(try_to_binary(regexp_replace(e.{_ident(c)}, '[\\\\r\\\\n]', ''), "
                f"'base64'), k.dek, 'GCM', 'DEFAULT', k.aad) AS STRING), e.{_ident(c)})"
            )
            value = f"TRY_CAST({text} AS {types[c]})" if c in (types or {}) else text
            select.append(f"{value} AS {_ident(c)}")
        else:
            select.append(f"e.{_ident(c)}")
    select += [f"m.{_ident(c)}" for c in owner_columns]
    return f"""
WITH data_keys AS (
  SELECT w.scope,
         max_by(CAST(aes_decrypt(unbase64(w.wrapped_dek), k.key, 'GCM', 'DEFAULT') AS STRING), k.id) AS dek,
         max_by(CAST(aes_decrypt(unbase64(w.wrapped_aad), k.key, 'GCM', 'DEFAULT') AS STRING), k.id) AS aad
  FROM {wrapped_keys} w JOIN {kek_ring} k
    ON k.key_name = w.key_name AND k.key_version = w.key_version AND k.key_enabled
  GROUP BY w.scope)
SELECT {', '.join(select)}
FROM {encrypted} e
JOIN {owners} m ON e.{_ident(on)} = m.{_ident(on)}
LEFT JOIN data_keys k ON k.scope = CASE WHEN m.manager_email = {who} THEN e.key_scope END
WHERE m.manager_email = {who}
"""


def create_secure_view(spark: SparkSession, database: str, view: str, encrypted_table: str,
                       owners_table: str, columns: list[str], owner_columns: list[str], **options) -> None:
    """Create a persistent SQL view of the rows the reader owns, decrypted.

    The view joins the ownership map as it is when queried. Takes the options of
    :func:`secure_view_query`. Requires :func:`register_sql_functions` on
    ``database`` first.
    """
    db = _ident(database)
    query = secure_view_query(encrypted_table, owners_table, f"{db}.wrapped_keys", f"{db}.kek_ring", columns, owner_columns, **options)
    spark.sql(f"CREATE OR REPLACE VIEW {db}.{_ident(view)} AS {query}")


def create_file_view(spark: SparkSession, view: str, encrypted: str, owners: str, vault: KeyVault,
                     columns: list[str], owner_columns: list[str], database: str | None = None, **options) -> None:
    """Create the view straight over the Parquet folders ``encrypted`` and ``owners``.

    With a ``database`` the view is stored there for later sessions, otherwise it
    lasts as long as this one. Both folders are listed anew by every query, so
    new files count at once. After a key rotation create the view again. Takes
    the options of :func:`secure_view_query`.
    """
    keys = [t.snapshot_path(t.current_version()) for t in (vault.wrapped, vault.ring)]
    files = [f"parquet.{_ident(path)}" for path in (encrypted, owners, *keys)]
    name = f"VIEW {_ident(database)}.{_ident(view)}" if database else f"TEMPORARY VIEW {_ident(view)}"
    spark.sql(f"CREATE OR REPLACE {name} AS {secure_view_query(*files, columns, owner_columns, **options)}")
