"""Column encryption operators: per-scope keys, quarantine, laws of the cells."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from sealroll.functions.crypto import open_cell
from sealroll.operators.audit import classify_cells
from sealroll.operators.cells import (
    column_info, decrypt_by_scope, decrypt_columns, encrypt_by_scope, encrypt_columns,
)
from sealroll.operators.wrapping import KeyVault

RING_SCHEMA = (
    "id bigint, created_date date, created_time timestamp, last_modified_time timestamp, "
    "created_by string, managed_by string, key_name string, key_version int, key_enabled boolean, "
    "key_type string, key string"
)


def _k(label, n=32):
    # Test keys derived from a label; real keys never are.
    return hashlib.sha256(label.encode()).hexdigest()[:n]


def _vault(spark, root):
    t = dt.datetime(2024, 1, 1)
    ring = spark.createDataFrame([
        (1, t.date(), t, t, "a", "a", "kek_a", 1, True, "KEK", _k("ka")),
        (2, t.date(), t, t, "a", "a", "kek_b", 1, True, "KEK", _k("kb", 20)),
    ], RING_SCHEMA)
    material = spark.createDataFrame([
        ("U1", "kek_a", _k("d1"), "IVIVIVIVIVI1", "AAD00001"),
        ("U2", "kek_a", _k("d2"), "IVIVIVIVIVI2", "AAD00002"),
        ("U3", "kek_b", _k("d3"), "IVIVIVIVIVI3", "AAD00003"),
    ], "scope string, key_name string, dek string, iv string, aad string")
    return KeyVault.create(spark, f"{root}/keys", ring, material)


def _staff(spark):
    # Made-up roster rows; units with a usable key, an unusable KEK, no
    # scope at all, other letter case, a trailing space and NULL.
    units = ["U1", "U2", "U3", "U9", "u1", "U1 ", None]
    return spark.createDataFrame(
        [(i, 1000 + i if i % 5 else None, units[i % len(units)]) for i in range(70)],
        "employee_id long, salary int, unit string",
    )


def test_scope_per_row_and_quarantine(spark, scratch_dir):
    vault = _vault(spark, scratch_dir)
    stored, quarantine = encrypt_by_scope(_staff(spark), "unit", vault.keys(), ["salary"])
    stored.write.parquet(f"{scratch_dir}/s")
    stored = spark.read.parquet(f"{scratch_dir}/s")
    assert {r.unit for r in stored.select("unit").distinct().collect()} == {"U1", "U2"}
    assert {r.unit for r in quarantine.select("unit").distinct().collect()} == {"U3", "U9", "u1", "U1 ", None}
    assert column_info(stored, "salary")["type"] == "int"
    opened = decrypt_by_scope(stored, vault.keys(), ["salary"], on_error="raise", restore_types=True)
    assert all(r.salary == (1000 + r.employee_id if r.employee_id % 5 else None) for r in opened.collect())
    # A cell never opens under another scope's key.
    keys = {r.scope: r for r in vault.keys().collect()}
    for own, other in (("U1", "U2"), ("U2", "U1")):
        o = keys[other]
        crossed = stored.where(F.col("unit") == own).where("salary IS NOT NULL").select(
            open_cell("salary", F.lit(o.dek), F.lit(o.aad)).alias("x"),
            open_cell("salary", F.lit(o.dek), F.lit(keys[own].aad)).alias("y"))
        assert crossed.where("x IS NOT NULL OR y IS NOT NULL").count() == 0


def test_cells_differ_between_runs(spark, scratch_dir):
    vault = _vault(spark, scratch_dir)
    key = vault.scope_key("U1")
    staff = _staff(spark).where("salary IS NOT NULL")
    first = encrypt_columns(staff, ["salary"], key, "U1")
    first.write.parquet(f"{scratch_dir}/a")
    second = encrypt_columns(staff, ["salary"], key, "U1")
    second.write.parquet(f"{scratch_dir}/b")
    a = spark.read.parquet(f"{scratch_dir}/a").select("employee_id", F.col("salary").alias("ca"))
    b = spark.read.parquet(f"{scratch_dir}/b").select("employee_id", F.col("salary").alias("cb"))
    pairs = a.join(b, "employee_id")
    assert pairs.where("ca = cb").count() == 0
    assert a.select("ca").distinct().count() == a.count()
    back = decrypt_columns(spark.read.parquet(f"{scratch_dir}/a"), ["salary"], key, restore_types=True)
    assert back.join(staff, ["employee_id", "salary"]).count() == staff.count()


def test_encrypt_deterministic(spark, scratch_dir):
    from sealroll.operators.cells import encrypt_deterministic

    vault = _vault(spark, scratch_dir)
    key = vault.scope_key("U1", with_iv_pads=True)
    staff = _staff(spark).withColumn("salary", F.col("salary") % 3)
    cells = encrypt_deterministic(staff, ["salary"], key, "U1").where("salary IS NOT NULL")
    cells.write.parquet(f"{scratch_dir}/det")
    cells = spark.read.parquet(f"{scratch_dir}/det")
    per = cells.join(staff.select("employee_id", F.col("salary").alias("v")), "employee_id").groupBy("v").agg(
        F.countDistinct("salary").alias("n"))
    assert all(r.n == 1 for r in per.collect())
    assert cells.select("salary").distinct().count() == per.count()
    other = vault.scope_key("U2", with_iv_pads=True)
    again = encrypt_deterministic(staff, ["salary"], other, "U2").where("salary IS NOT NULL")
    assert again.join(cells, "salary").count() == 0


def test_digits_before_a_line_break_are_no_digits(spark):
    rows = spark.createDataFrame([("12",), ("12\n",), ("12\r\n",)], "cell string")
    assert [r[0] for r in rows.select(classify_cells(F.col("cell"))).collect()][0] == "digits"
    assert "digits" not in [r[0] for r in rows.select(classify_cells(F.col("cell"))).collect()][1:]


def test_cells_with_another_character_at_the_end_are_junk(spark):
    # Made-up text that looks like a cell up to its last character.
    body = "A" * 40
    rows = spark.createDataFrame([(body + end,) for end in ("", "\x85", "\u2028", "\x0b")], "cell string")
    assert [r[0] for r in rows.select(classify_cells(F.col("cell"))).collect()] == ["cell", "junk", "junk", "junk"]
