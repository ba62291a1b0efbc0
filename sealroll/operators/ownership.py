"""The ownership map: anomalies, duplicates, drift and the reporting tree.

The reporting tree is walked breadth-first with joins. Each step's
frontier is written to a ``depth=N`` folder and read back, which cuts the
lineage so a long chain of iterations neither grows the plan nor
recomputes earlier steps when an executor is lost. A pair found at an
earlier step is never revisited, so depths are shortest paths and cycles
end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def edges_of(lines: DataFrame) -> DataFrame:
    """Distinct ``manager_id -> employee_id`` edges."""
    return lines.select("manager_id", "employee_id").where(
        F.col("manager_id").isNotNull() & F.col("employee_id").isNotNull()
    ).distinct()


def _write_step(step: DataFrame, path: str) -> int:
    """Write one step and return its row count, observed during the write."""
    seen = Observation()
    step.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return seen.get["rows"]


def transitive_closure(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """All ``(manager_id, employee_id, depth)`` with depth the fewest edges.

    Semi-naive evaluation: only the newest pairs are extended each round.
    Returns the union of the per-depth folders written under ``work_dir``.
    """
    edges.select("manager_id", "employee_id").write.parquet(f"{work_dir}/depth=1")
    edges = frontier = spark.read.parquet(f"{work_dir}/depth=1")
    depth = 1
    while True:
        seen = spark.read.parquet(work_dir).select("manager_id", "employee_id")
        step = (
            frontier.alias("f")
            .join(edges.alias("e"), F.col("f.employee_id") == F.col("e.manager_id"))
            .select(F.col("f.manager_id").alias("manager_id"), F.col("e.employee_id").alias("employee_id"))
            .distinct()
            .join(seen, ["manager_id", "employee_id"], "left_anti")
        )
        depth += 1
        if _write_step(step, f"{work_dir}/depth={depth}") == 0:
            break
        frontier = spark.read.parquet(f"{work_dir}/depth={depth}")
    return spark.read.parquet(work_dir).select(
        "manager_id", "employee_id", F.col("depth").cast("int")
    )


def reachable_from(spark: SparkSession, edges: DataFrame, roots: DataFrame, work_dir: str) -> DataFrame:
    """Nodes reachable from any root by one or more edges, fewest edges.

    Breadth-first over nodes from all roots at once; ``roots`` has a
    ``manager_id`` column. Returns ``employee_id, depth``.
    """
    edges = edges.select("manager_id", "employee_id")
    start = roots.select("manager_id").distinct()
    edges.join(start, "manager_id").select("employee_id").distinct().write.parquet(f"{work_dir}/depth=1")
    frontier = spark.read.parquet(f"{work_dir}/depth=1")
    depth = 1
    while True:
        seen = spark.read.parquet(work_dir).select("employee_id")
        step = (
            frontier.select(F.col("employee_id").alias("manager_id"))
            .join(edges, "manager_id")
            .select("employee_id")
            .distinct()
            .join(seen, "employee_id", "left_anti")
        )
        depth += 1
        if _write_step(step, f"{work_dir}/depth={depth}") == 0:
            break
        frontier = spark.read.parquet(f"{work_dir}/depth={depth}")
    return spark.read.parquet(work_dir).select("employee_id", F.col("depth").cast("int"))


def span_of_control(closure: DataFrame) -> DataFrame:
    """Direct and total (direct and indirect) reports per manager."""
    return closure.groupBy("manager_id").agg(
        F.count_if(F.col("depth") == 1).alias("direct"),
        F.count(F.lit(1)).alias("total"),
    )


def email_issue(email) -> "Column":
    """First anomaly of an owner e-mail: null, padded, case; else NULL."""
    return (
        F.when(email.isNull(), "null")
        .when(email.rlike(r"^\s|\s$"), "padded")
        .when(email != F.lower(email), "case")
    )


def owner_email_anomalies(lines: DataFrame) -> DataFrame:
    """Owner e-mails that can never match a caller as intended."""
    issue = email_issue(F.col("manager_email"))
    return (
        lines.withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .groupBy("manager_id", "manager_email", "issue")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def ownership_drift(lines: DataFrame, cutoff) -> DataFrame:
    """Employees whose owners as of ``cutoff`` differ from their owners now.

    Owner sets are per employee (a handful of e-mails), so collecting them
    is bounded by the fan-out of one employee, not by data size.
    """
    email = F.col("manager_email")
    frozen = F.array_sort(F.collect_set(F.when(F.col("assigned_at") < F.lit(cutoff), email)))
    current = F.array_sort(F.collect_set(email))
    return (
        lines.groupBy("employee_id")
        .agg(frozen.alias("frozen_owners"), current.alias("current_owners"))
        .where(F.col("frozen_owners") != F.col("current_owners"))
    )
