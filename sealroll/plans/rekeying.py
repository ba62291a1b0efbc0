"""Jobs that move stored salary cells to other data keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.functions.crypto import open_cell
from sealroll.operators.cells import SCOPE_COLUMN, broadcast_if_bounded, decrypt_by_scope, key_table
from sealroll.operators.rekeying import move_cells, rotate_data_keys
from sealroll.operators.wrapping import unwrap_keys
from sealroll.plans.deployment import Deployment
from sealroll.plans.keys import PROVISIONED_SQL
from sealroll.plans.roster import ROSTER_DEDUP_SQL, latest_roster_rows
from sealroll.sources.storage import SnapshotTable


def _payroll_by_unit(dep: Deployment) -> SnapshotTable:
    table = SnapshotTable(dep.spark, dep.path("payroll_by_unit"))
    table.write(dep.unit_scoped_rows()[0])
    return table


def dek_rotation(spark: SparkSession, data_dir: str, leaked: Iterable[str] | None = None) -> DataFrame:
    """Replace the data keys of leaked units (all by default) and seal their cells again.

    The result is the stored roster read afterwards, and for every cell whether
    the key that its unit had before still opens it.
    """
    leaked = None if leaked is None else sorted(set(leaked))
    dep = Deployment(spark, data_dir, "dek_rotation")
    table = _payroll_by_unit(dep)
    earlier = dep.vault.wrapped.read()
    rotate_data_keys(dep.vault, table, "salary", "employee_id", leaked)
    old = broadcast_if_bounded(key_table(unwrap_keys(earlier, dep.vault.ring.read()), "_old_"))
    stored = table.read().join(old, F.col("unit") == F.col("_old_scope"), "left")
    opens = F.when(F.col("salary").isNotNull(), open_cell("salary", F.col("_old_dek"), F.col("_old_aad")).isNotNull())
    rotated = F.lit(True) if leaked is None else F.col("unit").isin(leaked)
    marked = stored.select("employee_id", "unit", rotated.alias("rotated"), "salary", opens.alias("leaked_key_opens"), SCOPE_COLUMN)
    return decrypt_by_scope(marked, dep.vault.keys(), ["salary"], on_error="null").drop(SCOPE_COLUMN)


DEK_ROTATION_SQL = f"""
SELECT s.employee_id, s.unit, true AS rotated, CAST(s.salary AS VARCHAR) AS salary,
       CASE WHEN s.salary IS NOT NULL THEN false END AS leaked_key_opens
FROM staff s JOIN ({PROVISIONED_SQL}) p ON s.unit = p.scope AND p.stored
"""


def transfer_units(table: SnapshotTable, roster: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Move stored rows to the unit that ``roster`` gives them, and their cells to its key.

    Returns the rows to write and the transfers, ``employee_id``, ``old_unit``,
    ``new_unit`` and ``allowed``; a transfer to a unit without a key is not, and
    leaves its row as it is.
    """
    stored = table.read()
    units = broadcast_if_bounded(keys.select(F.col("scope").alias("_usable")))
    moved = roster.select("employee_id", F.col("unit").alias("_unit")).join(units, F.col("_unit") == F.col("_usable"), "left")
    joined = stored.join(moved.withColumn("_known", F.lit(True)), "employee_id", "left")
    differs = F.coalesce("_known", F.lit(False)) & ~F.col("unit").eqNullSafe(F.col("_unit"))
    transfers = joined.where(differs).select(
        "employee_id", F.col("unit").alias("old_unit"), F.col("_unit").alias("new_unit"), F.col("_usable").isNotNull().alias("allowed")
    )
    target = F.when(differs, F.col("_usable"))
    aimed = joined.withColumn("_to", target).withColumn("unit", F.coalesce("_to", "unit"))
    return move_cells(aimed, "salary", F.col("_to"), keys).select(*stored.columns), transfers


def unit_transfer_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring stored rows to the units of the landed roster, each cell under its unit's key."""
    dep = Deployment(spark, data_dir, "unit_transfer_rekey")
    table = _payroll_by_unit(dep)
    rows, transfers = transfer_units(table, latest_roster_rows(dep.table("roster_lines")), dep.vault.keys())
    transfers = dep.write(transfers, "transfers")
    dep.write(transfers.where("not allowed").drop("allowed"), "transfer_quarantine")
    table.write(rows)
    opened = decrypt_by_scope(table.read(), dep.vault.keys(), ["salary"], on_error="null")
    status = F.when(F.col("allowed"), "moved").when(~F.col("allowed"), "blocked").otherwise("unchanged")
    return opened.join(transfers, "employee_id", "left").select(
        "employee_id", F.coalesce("old_unit", "unit").alias("old_unit"), "unit", status.alias("status"), "salary"
    )


UNIT_TRANSFER_REKEY_SQL = f"""
WITH usable AS (SELECT scope FROM ({PROVISIONED_SQL}) WHERE stored),
w AS (SELECT employee_id, unit FROM ({ROSTER_DEDUP_SQL})),
s AS (SELECT s.employee_id, s.unit AS old_unit, CAST(s.salary AS VARCHAR) AS salary, w.unit AS new_unit,
             CASE WHEN w.employee_id IS NULL OR w.unit IS NOT DISTINCT FROM s.unit THEN 'unchanged'
                  WHEN w.unit IN (SELECT scope FROM usable) THEN 'moved' ELSE 'blocked' END AS status
      FROM staff s LEFT JOIN w ON s.employee_id = w.employee_id WHERE s.unit IN (SELECT scope FROM usable))
SELECT employee_id, old_unit, CASE WHEN status = 'moved' THEN new_unit ELSE old_unit END AS unit, status, salary FROM s
"""
