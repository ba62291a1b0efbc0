"""Ownership map reports and the reporting tree."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.operators.access import release_keys
from sealroll.operators.cells import SCOPE_COLUMN
from sealroll.operators.exposure import salary_exposure
from sealroll.operators.ownership import (
    edges_of, owner_email_anomalies as email_anomalies, ownership_drift, reachable_from,
    span_of_control as spans, transitive_closure,
)
from sealroll.plans.deployment import DEFAULT_READER, DEFAULT_SCOPE, Deployment
from sealroll.sources.tables import read_table

DRIFT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def unowned_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster employees no owner line covers: visible to nobody."""
    staff = read_table(spark, data_dir, "staff").select("employee_id", "unit")
    lines = read_table(spark, data_dir, "reporting_lines").select("employee_id")
    return staff.join(lines, "employee_id", "left_anti")


UNOWNED_ROWS_REPORT_SQL = """
SELECT employee_id, unit FROM staff
WHERE employee_id NOT IN (SELECT employee_id FROM reporting_lines)
"""


def ownership_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees owned by two or more managers."""
    lines = read_table(spark, data_dir, "reporting_lines")
    return lines.groupBy("employee_id").agg(
        F.countDistinct("manager_id").alias("managers"), F.count(F.lit(1)).alias("lines")
    ).where(F.col("managers") >= 2)


OWNERSHIP_FANOUT_REPORT_SQL = """
SELECT employee_id, count(DISTINCT manager_id) AS managers, count(*) AS lines
FROM reporting_lines GROUP BY employee_id HAVING count(DISTINCT manager_id) >= 2
"""


def orphan_ownership_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner lines naming employees that are not on the roster."""
    lines = read_table(spark, data_dir, "reporting_lines")
    staff = read_table(spark, data_dir, "staff").select("employee_id")
    return lines.join(staff, "employee_id", "left_anti").groupBy("manager_id", "employee_id").agg(
        F.count(F.lit(1)).alias("lines")
    )


ORPHAN_OWNERSHIP_REPORT_SQL = """
SELECT manager_id, employee_id, count(*) AS lines FROM reporting_lines
WHERE employee_id NOT IN (SELECT employee_id FROM staff)
GROUP BY manager_id, employee_id
"""


def owner_email_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner e-mails that are NULL, padded or not lower case."""
    return email_anomalies(read_table(spark, data_dir, "reporting_lines"))


OWNER_EMAIL_ANOMALIES_SQL = r"""
SELECT manager_id, manager_email, issue, count(*) AS lines FROM (
  SELECT manager_id, manager_email,
    CASE WHEN manager_email IS NULL THEN 'null'
         WHEN regexp_matches(manager_email, '^\s|\s$') THEN 'padded'
         WHEN manager_email <> lower(manager_email) THEN 'case' END AS issue
  FROM reporting_lines)
WHERE issue IS NOT NULL
GROUP BY 1, 2, 3
"""


def ownership_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The owner map without exact repeated rows."""
    return read_table(spark, data_dir, "reporting_lines").select(
        "manager_id", "employee_id", "manager_email", "assigned_at"
    ).distinct()


OWNERSHIP_DEDUP_SQL = """
SELECT DISTINCT manager_id, employee_id, manager_email, assigned_at FROM reporting_lines
"""


def ownership_drift_report(spark: SparkSession, data_dir: str, cutoff: dt.datetime = DRIFT_CUTOFF) -> DataFrame:
    """Employees whose owners changed since the table froze them at ``cutoff``."""
    lines = read_table(spark, data_dir, "reporting_lines")
    staff = read_table(spark, data_dir, "staff").select("employee_id")
    return ownership_drift(lines, cutoff).join(staff, "employee_id", "left_semi")


OWNERSHIP_DRIFT_REPORT_SQL = """
WITH o AS (
  SELECT employee_id,
    list_sort(list(DISTINCT manager_email) FILTER (WHERE manager_email IS NOT NULL
              AND assigned_at < TIMESTAMPTZ '2026-01-01 00:00:00+00')) AS frozen_owners,
    list_sort(list(DISTINCT manager_email) FILTER (WHERE manager_email IS NOT NULL)) AS current_owners
  FROM reporting_lines GROUP BY employee_id)
SELECT employee_id, COALESCE(frozen_owners, []) AS frozen_owners,
       COALESCE(current_owners, []) AS current_owners
FROM o WHERE employee_id IN (SELECT employee_id FROM staff)
  AND COALESCE(frozen_owners, []) <> COALESCE(current_owners, [])
"""


def reporting_chain_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manager above each employee, with the fewest steps."""
    dep = Deployment(spark, data_dir, "reporting_chain_closure")
    return transitive_closure(spark, edges_of(dep.table("reporting_lines")), dep.path("closure"))


CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT manager_id, employee_id FROM reporting_lines),
r(manager_id, employee_id, depth) AS (
  SELECT manager_id, employee_id, 1 FROM e
  UNION
  SELECT r.manager_id, e.employee_id, r.depth + 1 FROM r JOIN e ON r.employee_id = e.manager_id
  WHERE r.depth < 32)
SELECT manager_id, employee_id, CAST(min(depth) AS INTEGER) AS depth FROM r GROUP BY 1, 2
"""

REPORTING_CHAIN_CLOSURE_SQL = CLOSURE_SQL


def span_of_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct and total reports of each manager over the whole tree."""
    return spans(reporting_chain_closure(spark, data_dir))


SPAN_OF_CONTROL_SQL = f"""
SELECT manager_id, count(*) FILTER (WHERE depth = 1) AS direct, count(*) AS total
FROM ({CLOSURE_SQL}) GROUP BY manager_id
"""


def skip_level_visibility(spark: SparkSession, data_dir: str, principal: str = DEFAULT_READER,
                          scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Decrypted rows of everyone below the principal's managers in the tree.

    Roots are the manager ids of the principal's owner lines; the walk
    starts from them only. The data key is released by the reachability
    match, so unreachable rows are never decrypted.
    """
    dep = Deployment(spark, data_dir, "skip_level_visibility")
    lines = dep.table("reporting_lines")
    roots = lines.where(F.col("manager_email") == F.lit(principal)).select("manager_id")
    below = reachable_from(spark, edges_of(lines), roots, dep.path("reachable"))
    enc = dep.encrypted_staff(scope)
    rows = enc.join(below, "employee_id").select("employee_id", "depth", "salary", SCOPE_COLUMN)
    granted = F.when(F.col("depth").isNotNull(), F.col(SCOPE_COLUMN))
    return release_keys(rows, granted, dep.vault.keys(), ["salary"], "keep").select(
        "employee_id", "depth", "salary"
    )


SKIP_LEVEL_VISIBILITY_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT manager_id, employee_id FROM reporting_lines),
roots AS (SELECT DISTINCT manager_id FROM reporting_lines
          WHERE manager_email = '{DEFAULT_READER}'),
r(employee_id, depth) AS (
  SELECT e.employee_id, 1 FROM e JOIN roots ON e.manager_id = roots.manager_id
  UNION
  SELECT e.employee_id, r.depth + 1 FROM r JOIN e ON r.employee_id = e.manager_id WHERE r.depth < 32)
SELECT s.employee_id, CAST(min(r.depth) AS INTEGER) AS depth, CAST(s.salary AS VARCHAR) AS salary
FROM r JOIN staff s ON s.employee_id = r.employee_id
GROUP BY s.employee_id, s.salary
"""


def salary_exposure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers who could have seen each employee's salary, in how many sessions and when."""
    staff = read_table(spark, data_dir, "staff").select("employee_id")
    owners = read_table(spark, data_dir, "reporting_lines").join(staff, "employee_id", "left_semi")
    return salary_exposure(owners, read_table(spark, data_dir, "reader_sessions"))


SALARY_EXPOSURE_AUDIT_SQL = """
SELECT r.employee_id, s.principal, count(DISTINCT s.session_id) AS sessions,
       min(s.started_at) AS first_seen, max(s.started_at) AS last_seen
FROM reader_sessions s
JOIN reporting_lines r ON r.manager_email = s.principal AND r.assigned_at <= s.started_at
WHERE r.employee_id IN (SELECT employee_id FROM staff)
GROUP BY r.employee_id, s.principal
"""
