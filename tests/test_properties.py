"""Properties: repeated rotation with random stops, disjoint visibility."""

from __future__ import annotations

import datetime as dt
import hashlib

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from sealroll.operators import access, rotation
from sealroll.operators.cells import decrypt_by_scope, encrypt_by_scope
from sealroll.operators.wrapping import KeyVault
from sealroll.session import new_run_dir

RING_SCHEMA = (
    "id bigint, created_date date, created_time timestamp, last_modified_time timestamp, "
    "created_by string, managed_by string, key_name string, key_version int, key_enabled boolean, "
    "key_type string, key string"
)
SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _k(label):
    # Test keys derived from a label; real keys never are.
    return hashlib.sha256(label.encode()).hexdigest()[:32]


def _vault(spark, root):
    t = dt.datetime(2024, 1, 1)
    ring = spark.createDataFrame([
        (1, t.date(), t, t, "a", "a", "kek_a", 1, True, "KEK", _k("ka")),
        (2, t.date(), t, t, "a", "a", "kek_b", 1, True, "KEK", _k("kb")),
    ], RING_SCHEMA)
    material = spark.createDataFrame([
        ("U1", "kek_a", _k("d1"), "IVIVIVIVIVI1", "AAD00001"),
        ("U2", "kek_b", _k("d2"), "IVIVIVIVIVI2", "AAD00002"),
    ], "scope string, key_name string, dek string, iv string, aad string")
    return KeyVault.create(spark, f"{root}/keys", ring, material)


@SETTINGS
@given(stops=st.lists(st.sampled_from([None, 1, 2, 3]), min_size=1, max_size=3))
def test_repeated_rotation_with_stops(spark, stops):
    root = new_run_dir(spark, "prop_rotation")
    vault = _vault(spark, root)
    data = spark.createDataFrame([(i, 100 + i, "U1" if i % 2 else "U2") for i in range(20)],
                                 "employee_id long, salary int, unit string")
    stored, _ = encrypt_by_scope(data, "unit", vault.keys(), ["salary"])
    stored.write.parquet(f"{root}/data")
    stored = spark.read.parquet(f"{root}/data")
    finished = 0
    for stop in stops:
        rotation.rotate_kek(vault, stop_after=stop)
        opened = decrypt_by_scope(stored, vault.keys(), ["salary"], on_error="raise", restore_types=True)
        assert sorted(r.salary for r in opened.collect()) == list(range(100, 120))
        if rotation.pending_plan(vault) is None:
            finished += 1
    if rotation.pending_plan(vault) is not None:
        rotation.rotate_kek(vault)
        finished += 1
    ring = vault.ring.read()
    top = {r.key_name: r.v for r in ring.groupBy("key_name").agg(F.max("key_version").alias("v")).collect()}
    assert top == {"kek_a": 1 + finished, "kek_b": 1 + finished}
    enabled = ring.where("key_enabled").groupBy("key_name").count().collect()
    assert all(r["count"] == 1 for r in enabled)


OWNERS = ["a@x", "b@x", "A@x", " a@x", None]  # made-up owner addresses, odd forms included


@SETTINGS
@given(lines=st.lists(st.tuples(st.integers(0, 9), st.sampled_from(OWNERS)), max_size=25))
def test_visibility_is_disjoint_and_complete(spark, lines):
    root = new_run_dir(spark, "prop_visibility")
    vault = _vault(spark, root)
    staff = spark.createDataFrame([(i, 1000 + i, "U1") for i in range(10)], "employee_id long, salary int, unit string")
    owners = spark.createDataFrame([(1, e, m) for e, m in lines],
                                   "manager_id long, employee_id long, manager_email string")
    stored, _ = encrypt_by_scope(access.join_owners(staff, owners), "unit", vault.keys(), ["salary"])
    access.with_policy(stored, "manager_email", ["salary"]).write.parquet(f"{root}/t")
    table = spark.read.parquet(f"{root}/t")
    seen = []
    for who in sorted({m for _, m in lines if m is not None}):
        rows = access.apply_policy(table, vault.keys(), who).collect()
        assert all(r.manager_email == who for r in rows)
        assert all(r.salary == str(1000 + r.employee_id) for r in rows)
        seen += [(r.employee_id, r.manager_email) for r in rows]
    owned = sorted((e, m) for e, m in lines if m is not None)
    assert sorted(seen) == owned
