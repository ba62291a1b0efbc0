"""The integrity record notices every change of rows and of itself, and proves single rows."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from sealroll.operators.integrity import GROUP_ENTRIES, KEY_LABEL, check_record, check_root, find_damage, prove_row, row_digest, write_record
from sealroll.operators.rotation import rotate_kek
from sealroll.plans.deployment import DEFAULT_SCOPE, Deployment

PROTECTED = {"key_column": "employee_id", "columns": ["unit", "salary"]}


@pytest.fixture(scope="module")
def deployment(spark, small_dir):
    return Deployment(spark, small_dir, "test_integrity")


@pytest.fixture(scope="module")
def stored(deployment):
    return deployment.unit_scoped_staff()[0]


@pytest.fixture(scope="module")
def key(deployment):
    return deployment.vault.derived_key(DEFAULT_SCOPE, KEY_LABEL)


@pytest.fixture(scope="module")
def record(deployment, stored, key):
    path = deployment.path("record")
    write_record(stored, path, key, **PROTECTED)
    return path


def findings(rows):
    return {r.employee_id: r.finding for r in rows.collect()}


def test_untouched_table_is_intact_in_any_order(stored, record, key):
    assert stored.count() > 16 * GROUP_ENTRIES
    assert set(findings(find_damage(stored.orderBy(F.rand(1)).repartition(3), record, key, **PROTECTED)).values()) == {"intact"}


def test_each_kind_of_damage(spark, stored, record, key):
    rows = stored.where("salary IS NOT NULL").orderBy("employee_id").limit(5).collect()
    a, b, emptied, gone, moved = (r.employee_id for r in rows)
    cell = F.when(F.col("employee_id") == a, rows[1].salary).when(F.col("employee_id") == b, rows[0].salary)
    cell = F.when(F.col("employee_id") != emptied, F.coalesce(cell, "salary"))
    unit = F.when(F.col("employee_id") == moved, "OTHER").otherwise(F.col("unit"))
    copy = stored.where(F.col("employee_id") != gone).withColumn("salary", cell).withColumn("unit", unit)
    extra = stored.limit(1).withColumn("employee_id", F.lit(-1).cast("long"))
    found = findings(find_damage(copy.union(extra), record, key, **PROTECTED))
    damage = {a: "altered", b: "altered", emptied: "altered", gone: "removed", moved: "altered", -1: "added"}
    assert {i: f for i, f in found.items() if f != "intact"} == damage
    assert len(found) == stored.count() + 1


def test_a_changed_record_is_refused(spark, deployment, stored, record, key):
    entries = spark.read.parquet(f"{record}/entries")
    least = entries.agg(F.min("entry")).first()[0]
    changes = {
        "without": entries.where(F.col("entry") != least),
        "twice": entries.union(entries.limit(1)),
        "other": entries.withColumn("digest", F.when(F.col("entry") == least, F.sha2(F.lit("x").cast("binary"), 256)).otherwise(F.col("digest"))),
    }
    for name, rows in changes.items():
        path = deployment.path(f"record_{name}")
        shutil.copytree(f"{record}/root", f"{path}/root")
        rows.write.parquet(f"{path}/entries")
        with pytest.raises(ValueError, match="changed, added or removed"):
            find_damage(stored, path, key, **PROTECTED)


def test_only_the_key_makes_a_valid_record(spark, deployment, stored, record):
    scope = deployment.vault.wrapped.read().where(F.col("scope") != DEFAULT_SCOPE).first().scope
    other = deployment.vault.derived_key(scope, KEY_LABEL)
    with pytest.raises(ValueError, match="not made with this key"):
        check_record(spark, record, other)


def test_record_outlives_a_new_key_encryption_key(spark, small_dir):
    dep = Deployment(spark, small_dir, "test_integrity")
    rows = spark.range(50).select(F.col("id").alias("employee_id"), F.lit("u").alias("unit"), F.lit("c").alias("salary"))
    write_record(rows, dep.path("record"), dep.vault.derived_key(DEFAULT_SCOPE, KEY_LABEL), **PROTECTED)
    rotate_kek(dep.vault)
    check_record(spark, dep.path("record"), dep.vault.derived_key(DEFAULT_SCOPE, KEY_LABEL))


def test_one_row_is_proved_by_few_digests(spark, stored, record, key):
    row = stored.where("salary IS NOT NULL").first()
    digest = stored.where(F.col("employee_id") == row.employee_id).select(row_digest(**PROTECTED)).first()[0]
    proof = prove_row(spark, record, row.employee_id)
    assert check_root(spark, record, key) and proof.holds(digest)
    assert sum(map(len, proof.levels)) < 6 * GROUP_ENTRIES
    other = stored.where(F.col("employee_id") != row.employee_id).select(row_digest(**PROTECTED)).first()[0]
    assert not proof.holds(other)


def test_empty_table(spark, deployment, stored, key):
    path = deployment.path("record_of_nothing")
    write_record(stored.limit(0), path, key, **PROTECTED)
    assert findings(find_damage(stored.limit(0), path, key, **PROTECTED)) == {}
    assert set(findings(find_damage(stored, path, key, **PROTECTED)).values()) == {"added"}
