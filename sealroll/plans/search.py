"""Jobs that search the encrypted roster without decrypting all of it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.operators.search import RANGE_LABEL, TEXT_LABEL, search_range, search_text, write_range_searchable, write_text_searchable
from sealroll.plans.deployment import DEFAULT_SCOPE, Deployment

NAMES = ["first_name", "last_name"]


def encrypted_salary_range(
    spark: SparkSession, data_dir: str, low: int | None = 150_000, high: int | None = 200_000, scope: str = DEFAULT_SCOPE
) -> DataFrame:
    """Store the roster with searchable encrypted salaries; employees with a salary from ``low`` to ``high``."""
    dep = Deployment(spark, data_dir, "encrypted_salary_range")
    dep.require_scope(scope)
    keys = dep.vault.scope_key(scope), dep.vault.derived_key(scope, RANGE_LABEL)
    write_range_searchable(dep.staff().select("employee_id", "salary"), dep.path("payroll"), "salary", *keys)
    found = search_range(spark, dep.path("payroll"), "salary", *keys, low, high)
    return found.select("employee_id", F.col("salary").cast("int"))


ENCRYPTED_SALARY_RANGE_SQL = "SELECT employee_id, salary FROM staff WHERE salary BETWEEN 150000 AND 200000"


def encrypted_name_search(
    spark: SparkSession, data_dir: str, fragments: Iterable[str] = ("née", "mar"), scope: str = DEFAULT_SCOPE
) -> DataFrame:
    """Store the roster with searchable encrypted names; employees whose names contain a fragment."""
    dep = Deployment(spark, data_dir, "encrypted_name_search")
    dep.require_scope(scope)
    keys = dep.vault.scope_key(scope), dep.vault.derived_key(scope, TEXT_LABEL)
    write_text_searchable(dep.staff().select("employee_id", *NAMES), dep.path("names"), "employee_id", NAMES, *keys)
    found = search_text(spark, dep.path("names"), "employee_id", NAMES, fragments, *keys)
    return found.select("fragment", "employee_id", *NAMES)


ENCRYPTED_NAME_SEARCH_SQL = """
SELECT f.fragment, s.employee_id, s.first_name, s.last_name
FROM staff s JOIN (VALUES ('née'), ('mar')) f(fragment)
  ON contains(lower(nfc_normalize(s.first_name)), f.fragment) OR contains(lower(nfc_normalize(s.last_name)), f.fragment)
"""
