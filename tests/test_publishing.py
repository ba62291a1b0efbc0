"""Figures for publication against plain versions and their laws."""

from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from sealroll.operators.anonymity import k_anonymous_groups
from sealroll.operators.privacy import spend_privacy
from sealroll.plans.publishing import PERSON_ROW_COUNTS_SQL, payroll_pseudonymized_copy, private_unit_totals, salary_k_anonymity
from sealroll.session import shared_root
from sealroll.sources.storage import SnapshotTable, child_names
from sealroll.sources.tables import read_table


def order(value):
    return (value is not None, value if value is not None else 0)


def plain_groups(rows, k, turn=0):
    """Cut one group after the other, trying every value."""
    for by in (turn, 1 - turn):
        cuts = []
        for value in {r[by] for r in rows}:
            low = [r for r in rows if order(r[by]) <= order(value)]
            if k <= len(low) <= len(rows) - k:
                cuts.append((abs(2 * len(low) - len(rows)), order(value)))
        if cuts:
            at = min(cuts)[1]
            parts = [r for r in rows if order(r[by]) <= at], [r for r in rows if order(r[by]) > at]
            return [g for part in parts for g in plain_groups(part, k, 1 - by)]
    ends = [f((r[i] for r in rows), key=order) for i in (0, 1) for f in (min, max)]
    return [(*ends, len(rows))] if len(rows) >= k else []


@pytest.mark.parametrize("k", [1, 4, 500])
def test_groups_match_single_cuts(spark, scratch_dir, k):
    rng = random.Random(k)
    units = ["A", "a", "Bé", "\U0001f600", "￮", "", None]
    rows = [(rng.choice(units + ["hot"] * 5), rng.choice([None, 7, 7, rng.randrange(-5, 60)])) for _ in range(300)]
    table = spark.createDataFrame(rows, "path string, size int")
    got = [tuple(r) for r in k_anonymous_groups(table, ["path", "size"], k, scratch_dir).collect()]
    assert sorted(got, key=str) == sorted(plain_groups(rows, k), key=str)


@pytest.mark.parametrize("task_rows", [0, 40, 300])
def test_small_groups_take_no_further_levels(spark, scratch_dir, task_rows):
    rng = random.Random(7)
    rows = [(rng.choice(["A", "B", "é", None]), rng.choice([None, rng.randrange(900)])) for _ in range(300)]
    table = spark.createDataFrame(rows, "unit string, salary int")
    got = [tuple(r) for r in k_anonymous_groups(table, ["unit", "salary"], 3, scratch_dir, task_rows).collect()]
    assert sorted(got, key=str) == sorted(plain_groups(rows, 3), key=str)
    levels = len([n for n in child_names(spark, f"{scratch_dir}/levels") if n.startswith("level=")])
    assert {0: levels > 6, 40: 3 < levels < 7, 300: levels == 1}[task_rows]


def test_no_rows_give_no_groups(spark, scratch_dir):
    empty = spark.createDataFrame([], "unit string, salary int")
    assert k_anonymous_groups(empty, ["unit", "salary"], 2, scratch_dir).collect() == []


def test_salary_groups_hold_all_staff(spark, small_dir):
    groups = salary_k_anonymity(spark, small_dir).collect()
    assert min(g.employees for g in groups) >= 10
    assert sum(g.employees for g in groups) == read_table(spark, small_dir, "staff").count()


def test_noise_has_its_scale(spark, small_dir):
    cap = 100_000
    got = private_unit_totals(spark, small_dir, epsilon=0.5, cap=cap)
    assert got.collect() == got.collect()
    staff = read_table(spark, small_dir, "staff").select("unit", F.coalesce("salary", F.lit(0)).alias("salary")).collect()
    errors = []
    for r in got.collect():
        paid = [min(max(s.salary, 0), cap) for s in staff if s.unit == r.scope]
        errors.append((abs(r.employees - len(paid)) / 4, abs(r.salary_total - sum(paid)) / (4 * cap)))
    assert len(errors) == read_table(spark, small_dir, "dek_material").count()
    for found in zip(*errors, strict=True):
        assert 0.5 < sum(found) / len(found) < 1.5 and max(found) < 25


def test_budget_refuses_a_further_release(spark, small_dir, scratch_dir):
    for _ in range(2):
        private_unit_totals(spark, small_dir, epsilon=0.1, budget=0.2, ledger=scratch_dir)
    with pytest.raises(PermissionError):
        private_unit_totals(spark, small_dir, epsilon=0.1, budget=0.2, ledger=scratch_dir)
    ledger = SnapshotTable(spark, scratch_dir)
    assert ledger.read().count() == 2
    with pytest.raises(ValueError):
        spend_privacy(ledger, "free", 0.0, 1.0)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_pseudonymized_copies_join_like_the_originals(spark, data_root, folder):
    runs = f"{shared_root(spark)}/sealroll/payroll_pseudonymized_copy"
    before = set(child_names(spark, runs))
    got = payroll_pseudonymized_copy(spark, f"{data_root}/{folder}").collect()
    con = duckdb.connect()
    for t in ("staff", "reporting_lines", "salary_changes"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{folder}/{t}.parquet')")
    assert sorted((r[0], *r[2:]) for r in got) == sorted(con.execute(PERSON_ROW_COUNTS_SQL).fetchall())
    assert len({r.pseudonym for r in got}) == len(got)
    (run,) = set(child_names(spark, runs)) - before
    for t, left in {"staff": {"employee_id", "salary", "unit", "updated_at"}, "reporting_lines": {"employee_id", "manager_id", "assigned_at"}}.items():
        copy = spark.read.parquet(f"{runs}/{run}/{t}")
        assert set(copy.columns) == left and copy.where("employee_id RLIKE '^[0-9]{1,20}$'").isEmpty()
    again = payroll_pseudonymized_copy(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))
