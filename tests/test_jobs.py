"""Whole jobs against their reference SQL, on the odd tables and the smallest scale.

Each job with a SQL statement of what it returns is run on Spark and the
SQL on DuckDB over the same Parquet tables; the row multisets must match.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from sealroll.plans.deployment import Deployment
from sealroll.session import shared_root
from sealroll.sources.storage import child_names
from sealroll.plans import cells, keys, payroll, search, streams

TABLES = ["staff", "reporting_lines", "roster_lines", "salary_changes", "reader_sessions",
          "sealed_import", "kek_ring", "dek_material"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


# --- jobs without a SQL statement of their result: checked by their laws ---

@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_protected_preview(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = payroll.protected_preview(spark, path).collect()
    con = _duck(path)
    want_ids = [r[0] for r in con.execute(
        "SELECT s.employee_id FROM staff s LEFT JOIN reporting_lines r ON s.employee_id = r.employee_id "
        "ORDER BY 1 LIMIT 5").fetchall()]
    assert sorted(r.employee_id for r in rows) == sorted(want_ids)
    assert all(r.salary_hidden for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_owner_salary_quantiles(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    got = {r.manager_email: r for r in payroll.approx_owner_salary_quantiles(spark, path).collect()}
    con = _duck(path)
    values = {}
    for email, salary in con.execute(
            "SELECT r.manager_email, s.salary FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id "
            "WHERE r.manager_email IS NOT NULL AND s.salary IS NOT NULL").fetchall():
        values.setdefault(email, []).append(salary)
    assert set(got) == set(values)
    for email, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[email]
        assert r.n == n
        tol = math.ceil(0.01 * n)
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (email, p)


def test_leak_probes(spark, small_dir):
    rows = payroll.secure_view_leak_resistance(spark, small_dir).collect()
    assert {r.probe for r in rows} == {"view", "policy", "sql_view"}
    assert not any(r.leaked or r.key_in_plan or r.hidden_rows_returned for r in rows)


def test_stream_exactly_once_drill(spark, small_dir):
    row = streams.stream_encrypt_exactly_once(spark, small_dir).first()
    assert row.restarts == len(row.killed_batches.split(",")) >= 1
    assert row.exactly_once and row.duplicates == 0 and row.missing == 0
    fixed = streams.stream_encrypt_exactly_once(spark, small_dir, crash_batches=(0, 1)).first()
    assert fixed.killed_batches == "0,1" and fixed.restarts == 2 and fixed.exactly_once


def test_unknown_scope_writes_nothing(spark, small_dir):
    root = f"{shared_root(spark)}/sealroll/payroll_view_protection"
    before = child_names(spark, root)
    with pytest.raises(LookupError):
        payroll.payroll_view_protection(spark, small_dir, scope="NO-SUCH-SCOPE")
    assert child_names(spark, root) == before


def test_view_job_defines_the_view(spark, small_dir):
    rows = payroll.payroll_view_protection(spark, small_dir).collect()
    assert sorted(spark.table("payroll_decrypted").select(*payroll.PAYROLL_COLUMNS).collect()) == sorted(rows)


def test_view_follows_the_owner_map(spark, small_dir, scratch_dir):
    copy = Deployment(spark, small_dir, "test_view").table
    for name in ("staff", "kek_ring", "dek_material"):
        copy(name).write.parquet(f"{scratch_dir}/{name}.parquet")
    owners = f"{scratch_dir}/reporting_lines.parquet"
    lines = copy("reporting_lines").where(F.col("manager_email") == payroll.DEFAULT_READER).orderBy("employee_id", "manager_id")
    lines.limit(3).write.parquet(owners)
    assert payroll.payroll_view_protection(spark, scratch_dir).count() > 0
    before = spark.table("payroll_decrypted").count()
    lines.limit(40).write.mode("append").parquet(owners)
    assert spark.table("payroll_decrypted").count() > before


def test_strict_decrypt_fails_on_sealed_cells(spark, small_dir):
    with pytest.raises(Exception):
        cells.column_decrypt_raise(spark, small_dir, with_sealed=True).collect()
