"""Column encryption jobs: formats, error modes, typed restore and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.functions.crypto import cell_bytes, cell_iv, open_cell, seal, unseal
from sealroll.operators.audit import ciphertext_audit as audit_cells, classify_cells, iv_reuse
from sealroll.operators.cells import (
    IV_DETERMINISTIC, IV_FIXED, SCOPE_COLUMN, broadcast_if_bounded, decrypt_by_scope, decrypt_columns,
    encrypt_by_scope, encrypt_columns, key_table, seal_clear_cells,
)
from sealroll.operators.changes import latest_changes
from sealroll.plans.deployment import DEFAULT_SCOPE, Deployment
from sealroll.plans.keys import PROVISIONED_SQL
from sealroll.sources.storage import SnapshotTable

ROSTER = ["employee_id", "first_name", "last_name", "salary", "unit"]


def column_encrypt(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Encrypt salary under one scope with a random IV per cell; show cell sizes."""
    dep = Deployment(spark, data_dir, "column_encrypt")
    enc = dep.encrypted_staff(scope, columns=ROSTER)
    key = dep.vault.scope_key(scope)
    return enc.select(
        "employee_id", "first_name", "last_name", "unit",
        F.octet_length(cell_bytes("salary")).alias("cell_bytes"),
        unseal("salary", key["dek"], key["aad"], on_error="null").alias("opened"),
    )


COLUMN_ENCRYPT_SQL = """
SELECT employee_id, first_name, last_name, unit,
       CAST(length(CAST(salary AS VARCHAR)) + 28 AS INTEGER) AS cell_bytes,
       CAST(salary AS VARCHAR) AS opened
FROM staff
"""


def multi_column_encrypt(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Encrypt names and salary text together; read back byte for byte."""
    dep = Deployment(spark, data_dir, "multi_column_encrypt")
    dep.require_scope(scope)
    cols = ["first_name", "last_name", "salary"]
    staff = dep.staff().select("employee_id", *cols)
    stored = dep.write(encrypt_columns(staff, cols, dep.vault.scope_key(scope), scope), "roster_encrypted")
    return decrypt_columns(stored, cols, dep.vault.scope_key(scope), on_error="null").select(
        "employee_id", *cols
    )


MULTI_COLUMN_ENCRYPT_SQL = """
SELECT employee_id, first_name, last_name, CAST(salary AS VARCHAR) AS salary FROM staff
"""


def unit_scoped_encrypt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt each row under its unit's key; quarantine rows without one."""
    dep = Deployment(spark, data_dir, "unit_scoped_encrypt")
    stored, quarantine = dep.unit_scoped_staff()
    opened = decrypt_by_scope(stored, dep.vault.keys(), ["salary"], on_error="null")
    return opened.select("employee_id", "unit", F.lit(True).alias("stored"), "salary").unionByName(
        quarantine.select("employee_id", "unit", F.lit(False).alias("stored"),
                          F.lit(None).cast("string").alias("salary"))
    )


UNIT_SCOPED_ENCRYPT_SQL = f"""
SELECT s.employee_id, s.unit, COALESCE(p.stored, false) AS stored,
       CASE WHEN p.stored THEN CAST(s.salary AS VARCHAR) END AS salary
FROM staff s LEFT JOIN ({PROVISIONED_SQL}) p ON s.unit = p.scope AND p.stored
"""


def deterministic_encrypt(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Opt-in deterministic cells: equal salaries in a scope share one cell."""
    dep = Deployment(spark, data_dir, "deterministic_encrypt")
    dep.require_scope(scope)
    key = dep.vault.scope_key(scope, with_iv_pads=True)
    staff = dep.staff().select("employee_id", "salary")
    stored = dep.write(encrypt_columns(staff, ["salary"], key, scope, IV_DETERMINISTIC), "salary_deterministic")
    opened = stored.where(F.col("salary").isNotNull()).select(
        F.col("salary").alias("cell"),
        unseal("salary", key["dek"], key["aad"], on_error="null").alias("opened"),
    )
    return opened.groupBy("opened").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("cell").alias("cells")
    ).select(F.col("opened").cast("int").alias("salary"), "rows", "cells", "opened")


DETERMINISTIC_ENCRYPT_SQL = """
SELECT salary, count(*) AS rows, CAST(1 AS BIGINT) AS cells, CAST(salary AS VARCHAR) AS opened
FROM staff WHERE salary IS NOT NULL GROUP BY salary
"""


def _mixed_cells(dep: Deployment, scope: str) -> DataFrame:
    """Staff salary cells under ``scope`` plus every imported sealed cell."""
    enc = dep.encrypted_staff(scope)
    staff_cells = enc.select(F.col("employee_id").alias("id"), F.lit("staff").alias("origin"),
                             F.col("salary").alias("cell"))
    sealed = dep.table("sealed_import").select(
        F.col("record_id").alias("id"), F.lit("sealed").alias("origin"), F.col("salary_cell").alias("cell")
    )
    return staff_cells.unionByName(sealed)


def column_decrypt_keep(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Decrypt; cells that do not decrypt pass through exactly as stored."""
    dep = Deployment(spark, data_dir, "column_decrypt_keep")
    key = dep.vault.scope_key(scope)
    return _mixed_cells(dep, scope).select(
        "id", "origin", unseal("cell", key["dek"], key["aad"], on_error="keep").alias("value")
    )


COLUMN_DECRYPT_KEEP_SQL = """
SELECT employee_id AS id, 'staff' AS origin, CAST(salary AS VARCHAR) AS value FROM staff
UNION ALL SELECT record_id, 'sealed', salary_cell FROM sealed_import
"""


def column_decrypt_null(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Decrypt; any cell that fails gives NULL."""
    dep = Deployment(spark, data_dir, "column_decrypt_null")
    key = dep.vault.scope_key(scope)
    return _mixed_cells(dep, scope).select(
        "id", "origin", unseal("cell", key["dek"], key["aad"], on_error="null").alias("value")
    )


COLUMN_DECRYPT_NULL_SQL = """
SELECT employee_id AS id, 'staff' AS origin, CAST(salary AS VARCHAR) AS value FROM staff
UNION ALL SELECT record_id, 'sealed', CAST(NULL AS VARCHAR) FROM sealed_import
"""


def column_decrypt_raise(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE,
                         with_sealed: bool = False) -> DataFrame:
    """Strict decryption: the job fails if any non-NULL cell does not decrypt.

    With ``with_sealed`` the imported sealed cells join the column, so the
    job must fail; the result is written only after every cell decrypted.
    """
    dep = Deployment(spark, data_dir, "column_decrypt_raise")
    key = dep.vault.scope_key(scope)
    cells = dep.encrypted_staff(scope).select(F.col("employee_id"), F.col("salary").alias("cell"))
    if with_sealed:
        cells = cells.unionByName(
            dep.table("sealed_import").select("employee_id", F.col("salary_cell").alias("cell"))
        )
    out = cells.select("employee_id", unseal("cell", key["dek"], key["aad"], on_error="raise",
                                              label="salary").alias("value"))
    return dep.write(out, "decrypted")


COLUMN_DECRYPT_RAISE_SQL = "SELECT employee_id, CAST(salary AS VARCHAR) AS value FROM staff"


def wrong_key_rejection(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Cells open only under their own key and AAD.

    Scope B is the smallest usable scope name above ``scope``. Decrypting
    with B's key (keep mode) returns the cell unchanged; with the right key
    but B's AAD (null mode) gives NULL.
    """
    dep = Deployment(spark, data_dir, "wrong_key_rejection")
    keys = dep.vault.keys()
    a = dep.vault.scope_key(scope)
    other = keys.where(F.col("scope") > F.lit(scope)).agg(F.min("scope")).scalar()
    b = keys.where(F.col("scope") == other).select(F.struct("dek", "iv", "aad")).scalar()
    enc = dep.encrypted_staff(scope).where(F.col("salary").isNotNull())
    return enc.select(
        "employee_id",
        unseal("salary", a["dek"], a["aad"], on_error="null").alias("right"),
        (unseal("salary", b["dek"], a["aad"], on_error="keep") == F.col("salary")).alias("wrong_key_is_cell"),
        unseal("salary", a["dek"], b["aad"], on_error="null").isNull().alias("wrong_aad_null"),
    )


WRONG_KEY_REJECTION_SQL = """
SELECT employee_id, CAST(salary AS VARCHAR) AS "right", true AS wrong_key_is_cell, true AS wrong_aad_null
FROM staff WHERE salary IS NOT NULL
"""


def _fixed_iv_cells(dep: Deployment) -> DataFrame:
    staff = dep.staff().select("employee_id", "salary", "unit")
    stored, _ = encrypt_by_scope(staff, "unit", dep.vault.keys(), ["salary"], iv_format=IV_FIXED)
    return dep.write(stored, "salary_fixed_iv")


def legacy_fixed_iv_decrypt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read cells of the legacy format where a scope's cells share one IV."""
    dep = Deployment(spark, data_dir, "legacy_fixed_iv_decrypt")
    stored = _fixed_iv_cells(dep).withColumn("iv", cell_iv("salary"))
    opened = decrypt_by_scope(stored, dep.vault.keys(), ["salary"], on_error="null")
    return opened.select("employee_id", "unit", "salary", "iv")


LEGACY_FIXED_IV_DECRYPT_SQL = f"""
SELECT s.employee_id, s.unit, CAST(s.salary AS VARCHAR) AS salary,
       CASE WHEN s.salary IS NOT NULL THEN to_base64(encode(m.iv)) END AS iv
FROM staff s JOIN ({PROVISIONED_SQL}) p ON s.unit = p.scope AND p.stored
JOIN dek_material m ON m.scope = s.unit
"""


def iv_reuse_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """IVs shared by two or more cells of a unit in the fixed-IV format."""
    dep = Deployment(spark, data_dir, "iv_reuse_detection")
    stored = _fixed_iv_cells(dep)
    return iv_reuse(stored.withColumnRenamed(SCOPE_COLUMN, "_scope"), "unit", "salary")


IV_REUSE_DETECTION_SQL = f"""
SELECT s.unit, to_base64(encode(m.iv)) AS iv, count(s.salary) AS cells
FROM staff s JOIN ({PROVISIONED_SQL}) p ON s.unit = p.scope AND p.stored
JOIN dek_material m ON m.scope = s.unit
GROUP BY s.unit, m.iv HAVING count(s.salary) >= 2
"""


def decrypt_typed_restore(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Decrypt salary back to the int type recorded with the table."""
    dep = Deployment(spark, data_dir, "decrypt_typed_restore")
    stored = dep.encrypted_staff(scope)
    return decrypt_columns(stored, ["salary"], dep.vault.scope_key(scope), restore_types=True).select(
        "employee_id", "salary"
    )


DECRYPT_TYPED_RESTORE_SQL = "SELECT employee_id, salary FROM staff"


def table_replace(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE,
                  keep_unit: str = "OPS-0001") -> DataFrame:
    """Write the encrypted roster, then replace it whole from a read of itself."""
    dep = Deployment(spark, data_dir, "table_replace")
    dep.require_scope(scope)
    table = SnapshotTable(spark, dep.path("payroll_table"))
    staff = dep.staff().select("employee_id", "salary", "unit")
    table.write(encrypt_columns(staff, ["salary"], dep.vault.scope_key(scope), scope))
    table.write(table.read().where(F.col("unit") == F.lit(keep_unit)))
    return decrypt_columns(table.read(), ["salary"], dep.vault.scope_key(scope), on_error="null").select(
        "employee_id", "salary"
    )


TABLE_REPLACE_SQL = """
SELECT employee_id, CAST(salary AS VARCHAR) AS salary FROM staff WHERE unit = 'OPS-0001'
"""


def ciphertext_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the unit-scoped encrypted table: shape, plaintext, IV reuse."""
    dep = Deployment(spark, data_dir, "ciphertext_audit")
    stored, _ = dep.unit_scoped_staff()
    clear = dep.table("staff").select("employee_id", F.col("salary").cast("string").alias("_clear"))
    cells = stored.select("employee_id", "unit", "salary").join(clear, "employee_id", "left")
    return audit_cells(cells, "unit", "salary", "_clear")


CIPHERTEXT_AUDIT_SQL = f"""
SELECT s.unit, count(*) AS rows, count(*) FILTER (WHERE s.salary IS NULL) AS null_cells,
       CAST(0 AS BIGINT) AS bad_cells, CAST(0 AS BIGINT) AS plain_cells, CAST(0 AS BIGINT) AS shared_iv_cells
FROM staff s JOIN ({PROVISIONED_SQL}) p ON s.unit = p.scope AND p.stored
GROUP BY s.unit
"""


def sealed_cell_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify imported sealed cells; quarantine every one not shaped as a cell."""
    dep = Deployment(spark, data_dir, "sealed_cell_triage")
    classified = dep.table("sealed_import").withColumn("class", classify_cells(F.col("salary_cell")))
    stored = dep.write(classified, "sealed_classified")
    dep.write(stored.where(F.col("class") != "cell"), "sealed_quarantine")
    return stored.select("record_id", "employee_id", "unit", "class")


SEALED_CELL_TRIAGE_SQL = r"""
WITH t AS (SELECT *, regexp_replace(salary_cell, '[\r\n]', '', 'g') AS flat FROM sealed_import)
SELECT record_id, employee_id, unit,
  CASE WHEN salary_cell IS NULL THEN 'null'
       WHEN salary_cell = '' THEN 'empty'
       WHEN regexp_full_match(salary_cell, '[0-9]+') THEN 'digits'
       WHEN regexp_full_match(flat, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')
            AND length(flat) / 4 * 3 - (length(flat) - length(replace(flat, '=', ''))) >= 28 THEN 'cell'
       WHEN regexp_full_match(flat, '(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?') THEN 'short'
       ELSE 'junk' END AS class
FROM t
"""


def unkeyed_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster rows per unit value that have no usable data key, and why."""
    dep = Deployment(spark, data_dir, "unkeyed_rows_report")
    material = dep.table("dek_material").select(F.col("scope"), F.lit(True).alias("_has_scope"))
    usable = dep.vault.wrapped.read().select(F.col("scope"), F.lit(True).alias("_usable"))
    per_unit = dep.table("staff").groupBy("unit").agg(F.count(F.lit(1)).alias("rows"))
    joined = (
        per_unit.join(material, per_unit["unit"] == material["scope"], "left").drop("scope")
        .join(usable, per_unit["unit"] == usable["scope"], "left").drop("scope")
    )
    reason = (
        F.when(F.col("unit").isNull(), "null_unit")
        .when(F.col("_has_scope").isNull(), "no_scope")
        .otherwise("no_usable_kek")
    )
    return joined.where(F.col("_usable").isNull()).select("unit", "rows", reason.alias("reason"))


UNKEYED_ROWS_REPORT_SQL = f"""
SELECT s.unit, count(*) AS rows,
  CASE WHEN s.unit IS NULL THEN 'null_unit'
       WHEN s.unit NOT IN (SELECT scope FROM dek_material) THEN 'no_scope'
       ELSE 'no_usable_kek' END AS reason
FROM staff s LEFT JOIN ({PROVISIONED_SQL}) p ON s.unit = p.scope AND p.stored
WHERE p.scope IS NULL
GROUP BY s.unit
"""


def unit_payroll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypted payroll totals per unit over the unit-scoped table."""
    dep = Deployment(spark, data_dir, "unit_payroll_summary")
    stored, _ = dep.unit_scoped_staff()
    opened = decrypt_by_scope(stored, dep.vault.keys(), ["salary"], restore_types=True)
    return opened.groupBy("unit").agg(
        F.count(F.lit(1)).alias("employees"),
        F.count("salary").alias("salaried"),
        F.sum(F.col("salary").cast("long")).alias("salary_total"),
        F.avg(F.col("salary").cast("double")).alias("mean_salary"),
    )


UNIT_PAYROLL_SUMMARY_SQL = f"""
SELECT s.unit, count(*) AS employees, count(s.salary) AS salaried,
       CAST(sum(s.salary) AS BIGINT) AS salary_total, avg(s.salary) AS mean_salary
FROM staff s JOIN ({PROVISIONED_SQL}) p ON s.unit = p.scope AND p.stored
GROUP BY s.unit
"""


def deterministic_equality_join(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Employees whose latest salary change equals their roster salary.

    Both sides are encrypted deterministically under the same scope and
    joined on the cells, without decrypting either side first.
    """
    dep = Deployment(spark, data_dir, "deterministic_equality_join")
    dep.require_scope(scope)
    key = dep.vault.scope_key(scope, with_iv_pads=True)
    staff = dep.table("staff").select("employee_id", "salary")
    latest = latest_changes(dep.table("salary_changes")).select("employee_id", "salary")
    a = dep.write(encrypt_columns(staff, ["salary"], key, scope, IV_DETERMINISTIC), "staff_det")
    b = dep.write(encrypt_columns(latest, ["salary"], key, scope, IV_DETERMINISTIC), "latest_det")
    same = a.select("employee_id", "salary").join(
        b.select("employee_id", F.col("salary").alias("_other")), "employee_id"
    ).where(F.col("salary") == F.col("_other"))
    return decrypt_columns(same, ["salary"], key, restore_types=True).select("employee_id", "salary")


DETERMINISTIC_EQUALITY_JOIN_SQL = """
WITH w AS (
  SELECT employee_id, arg_max(salary, (effective_at, ingested_at, change_id)) AS salary
  FROM salary_changes WHERE salary IS NOT NULL GROUP BY employee_id)
SELECT s.employee_id, s.salary FROM staff s JOIN w ON s.employee_id = w.employee_id
WHERE s.salary = w.salary
"""


def legacy_cell_reseal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-seal legacy fixed-IV cells with a fresh random IV per cell.

    The legacy format reuses one IV for every cell of a scope, which leaks
    the XOR of plaintexts. Each cell is opened with its own scope's key
    and sealed again under the same key with a random IV, in one pass that
    never writes plaintext. Reports per unit: cells before, cells re-sealed
    that open to the same text, and distinct IVs before and after.
    """
    dep = Deployment(spark, data_dir, "legacy_cell_reseal")
    legacy = _fixed_iv_cells(dep)
    k = broadcast_if_bounded(key_table(dep.vault.keys()))
    joined = legacy.join(k, legacy[SCOPE_COLUMN] == k["_k_scope"], "left")
    opened = unseal("salary", F.col("_k_dek"), F.col("_k_aad"), on_error="raise", label="salary")
    resealed = joined.select(
        "employee_id", "unit", SCOPE_COLUMN, F.col("salary").alias("old_cell"),
        seal(opened, F.col("_k_dek"), F.col("_k_aad")).alias("salary"),
    )
    stored = dep.write(resealed, "salary_resealed")
    check = stored.join(k, stored[SCOPE_COLUMN] == k["_k_scope"], "left").select(
        "unit", "old_cell", "salary",
        F.coalesce(
            open_cell("salary", F.col("_k_dek"), F.col("_k_aad"))
            == open_cell("old_cell", F.col("_k_dek"), F.col("_k_aad")),
            F.lit(False),
        ).alias("same"),
    ).where(F.col("old_cell").isNotNull())
    return check.groupBy("unit").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if("same").alias("resealed"),
        F.countDistinct(cell_iv("old_cell")).alias("ivs_before"),
        F.countDistinct(cell_iv("salary")).alias("ivs_after"),
    )


LEGACY_CELL_RESEAL_SQL = f"""
SELECT s.unit, count(s.salary) AS cells, count(s.salary) AS resealed,
       CAST(1 AS BIGINT) AS ivs_before, count(s.salary) AS ivs_after
FROM staff s JOIN ({PROVISIONED_SQL}) p ON s.unit = p.scope AND p.stored
GROUP BY s.unit HAVING count(s.salary) > 0
"""


def clear_cell_sealing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal the imported salary cells that are still in clear, and report every record.

    Records in clear whose unit has no usable key are held back from the table
    and listed on their own, without their text.
    """
    dep = Deployment(spark, data_dir, "clear_cell_sealing")
    sealed, held_back = seal_clear_cells(dep.table("sealed_import"), "salary_cell", "unit", dep.vault.keys())
    stored, held_back = dep.write(sealed, "salary_cells"), dep.write(held_back, "held_back")
    # Only cells sealed now have a key scope; the others belong to the older system's keys.
    now = F.col(SCOPE_COLUMN).isNotNull()
    status = F.when(F.col("salary_cell").isNull(), "null").when(now, "encrypted").otherwise("sealed")
    opened = decrypt_by_scope(stored.withColumn("status", status), dep.vault.keys(), ["salary_cell"], on_error="null")
    return opened.select("record_id", "status", F.col("salary_cell").alias("opened")).unionByName(
        held_back.select("record_id", F.lit("held_back").alias("status"), F.lit(None).cast("string").alias("opened"))
    )


CLEAR_CELL_SEALING_SQL = f"""
WITH t AS ({SEALED_CELL_TRIAGE_SQL}),
s AS (SELECT i.record_id, i.salary_cell,
        CASE WHEN t.class = 'null' THEN 'null' WHEN t.class = 'cell' THEN 'sealed'
             WHEN p.stored THEN 'encrypted' ELSE 'held_back' END AS status
      FROM sealed_import i JOIN t ON i.record_id = t.record_id
      LEFT JOIN ({PROVISIONED_SQL}) p ON i.unit = p.scope AND p.stored)
SELECT record_id, status, CASE WHEN status = 'encrypted' THEN salary_cell END AS opened FROM s
"""
