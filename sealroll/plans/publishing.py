"""Payroll figures for readers who may not see any single salary."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.operators.anonymity import k_anonymous_groups
from sealroll.operators.privacy import private_totals, spend_privacy
from sealroll.operators.pseudonyms import KEY_LABEL, pseudonym, pseudonymized
from sealroll.plans.deployment import DEFAULT_SCOPE, Deployment
from sealroll.sources.storage import SnapshotTable


def salary_k_anonymity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ranges of units and salaries that each hold at least ``k`` employees, and together all of them."""
    dep = Deployment(spark, data_dir, "salary_k_anonymity")
    groups = k_anonymous_groups(dep.table("staff"), ["unit", "salary"], k, dep.path("groups"))
    return groups.withColumnRenamed("n_rows", "employees")


def private_unit_totals(spark: SparkSession, data_dir: str, epsilon: float = 1.0, cap: int = 250_000,
                        budget: float = 10.0, ledger: str | None = None) -> DataFrame:
    """Headcount and payroll of every key scope, with noise that hides each single employee.

    ``ledger`` is the folder in which all releases about this staff record the
    privacy they spend; a run that would exceed ``budget`` is refused. Without
    it the run keeps a ledger of its own, which suits single releases only.
    """
    dep = Deployment(spark, data_dir, "private_unit_totals")
    spend_privacy(SnapshotTable(spark, ledger or dep.path("ledger")), "private_unit_totals", epsilon, budget)
    scopes = dep.table("dek_material").select(F.col("scope").alias("unit"))
    totals = dep.write(private_totals(dep.table("staff"), scopes, "unit", "salary", cap, epsilon), "totals")
    return totals.select(F.col("unit").alias("scope"), F.col("n_rows").alias("employees"), F.col("total").alias("salary_total"))


#: Columns with ids of people, and those that name people, by table.
PERSON_IDS = {"staff": ["employee_id"], "reporting_lines": ["employee_id", "manager_id"], "salary_changes": ["employee_id"]}
PERSON_NAMES = {"staff": ["first_name", "last_name"], "reporting_lines": ["manager_email"]}
#: Name of the count of rows that hold a person, by table and column.
ROW_COUNTS = {
    ("staff", "employee_id"): "staff_rows",
    ("reporting_lines", "employee_id"): "owned_rows",
    ("reporting_lines", "manager_id"): "managed_rows",
    ("salary_changes", "employee_id"): "change_rows",
}


def payroll_pseudonymized_copy(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Copy the payroll tables with pseudonyms for people, and list who has which and how many rows.

    The copies are for analysts. The list names people, so it is returned and not stored.
    """
    dep = Deployment(spark, data_dir, "payroll_pseudonymized_copy")
    dep.require_scope(scope)
    key = dep.vault.derived_key(scope, KEY_LABEL)
    copies = {t: dep.write(pseudonymized(dep.table(t), key, ids, PERSON_NAMES.get(t)), t) for t, ids in PERSON_IDS.items()}
    people = [dep.table(t).select(F.col(c).alias("person_id")).where("person_id IS NOT NULL").distinct() for t, c in ROW_COUNTS]
    people = reduce(DataFrame.union, people).distinct().withColumn("pseudonym", pseudonym(key, "person_id"))
    counted = [copies[t].groupBy(F.col(c).alias("pseudonym")).agg(F.count(F.lit(1)).alias(n)) for (t, c), n in ROW_COUNTS.items()]
    counts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counted)
    counts = counts.groupBy("pseudonym").agg(*[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in ROW_COUNTS.values()])
    return people.join(counts, "pseudonym").select("person_id", "pseudonym", *ROW_COUNTS.values())


#: The same list without pseudonyms, from the original tables.
PERSON_ROW_COUNTS_SQL = """
SELECT person_id, count(*) FILTER (k = 1) AS staff_rows, count(*) FILTER (k = 2) AS owned_rows,
       count(*) FILTER (k = 3) AS managed_rows, count(*) FILTER (k = 4) AS change_rows
FROM (SELECT employee_id AS person_id, 1 AS k FROM staff UNION ALL SELECT employee_id, 2 FROM reporting_lines
      UNION ALL SELECT manager_id, 3 FROM reporting_lines UNION ALL SELECT employee_id, 4 FROM salary_changes)
WHERE person_id IS NOT NULL GROUP BY person_id
"""
