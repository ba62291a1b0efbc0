"""Laws of jobs that change stored cells: what must move, and what must stay byte for byte."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sealroll.operators import rekeying as operators
from sealroll.operators.access import apply_policy, refresh_owners
from sealroll.operators.cells import decrypt_by_scope, encrypt_by_scope, seal_clear_cells
from sealroll.operators.wrapping import KeyVault
from sealroll.plans.deployment import DEFAULT_READER, DEFAULT_SCOPE, Deployment
from sealroll.plans.rekeying import transfer_units
from sealroll.plans.roster import latest_roster_rows
from sealroll.sources.storage import SnapshotTable


@pytest.fixture
def deployment(spark, small_dir):
    return Deployment(spark, small_dir, "test_rekeying")


@pytest.fixture
def table(deployment):
    table = SnapshotTable(deployment.spark, deployment.path("payroll"))
    table.write(deployment.unit_scoped_rows()[0])
    return table


def _cells(df):
    return {r.employee_id: r.salary for r in df.collect()}


def _readable(deployment, table):
    return _cells(decrypt_by_scope(table.read(), deployment.vault.keys(), ["salary"], on_error="null"))


def test_rotation_of_one_scope_twice(deployment, table):
    clear, before = _readable(deployment, table), _cells(table.read())
    inside = {r.employee_id for r in table.read().where(F.col("unit") == DEFAULT_SCOPE).collect()}
    for _ in range(2):
        operators.rotate_data_keys(deployment.vault, table, "salary", "employee_id", [DEFAULT_SCOPE])
        after = _cells(table.read())
        assert {i for i in after if after[i] != before[i]} == {i for i in inside if before[i] is not None}
        assert _readable(deployment, table) == clear
        before = after
    own = deployment.vault.keys().where(operators.owner_scope("scope") == DEFAULT_SCOPE)
    assert own.select("dek").distinct().count() == 1


def test_scopes_named_like_numbered_ones_are_rotated(spark, scratch_dir, small_dir):
    ring = spark.read.parquet(f"{small_dir}/kek_ring.parquet")
    # Made-up key material for units whose names end like a running number.
    row = spark.read.parquet(f"{small_dir}/dek_material.parquet").where(F.col("scope") == DEFAULT_SCOPE)
    material = row.withColumn("scope", F.explode(F.array(F.lit("OPS"), F.lit("OPS#1"), F.lit("OPS#2"))))
    material = material.withColumn("dek", F.substring(F.sha2(F.col("scope").cast("binary"), 256), 1, 32))
    vault = KeyVault.create(spark, f"{scratch_dir}/keys", ring, material)
    leaked = {r.scope: r.dek for r in vault.keys().collect()}
    table = SnapshotTable(spark, f"{scratch_dir}/payroll")
    rows = spark.createDataFrame([(i, f"OPS{x}", i) for i, x in enumerate(["", "#1", "#2"] * 4)], "employee_id long, unit string, salary int")
    table.write(encrypt_by_scope(rows, "unit", vault.keys(), ["salary"])[0])
    before = _cells(table.read())
    operators.rotate_data_keys(vault, table, "salary", "employee_id", ["OPS#1"])
    after = _cells(table.read())
    assert {i for i in after if after[i] != before[i]} == {1, 4, 7, 10}
    opened = decrypt_by_scope(table.read(), vault.keys(), ["salary"], on_error="raise")
    assert _cells(opened) == {i: str(i) for i in range(12)}
    now = {r.scope: r.dek for r in vault.keys().collect()}
    assert {s for s in leaked if leaked[s] != now[s]} == {"OPS#1"}


def test_rotation_stays_readable_at_every_stop(deployment, table, monkeypatch):
    clear = _readable(deployment, table)
    for stop in (1, 2, 3):
        done = []
        plain = SnapshotTable.write

        def write(self, df, plain=plain, done=done, stop=stop):
            if len(done) == stop - 1:
                raise InterruptedError
            done.append(self.path)
            return plain(self, df)

        with monkeypatch.context() as patched:
            patched.setattr(SnapshotTable, "write", write)
            with pytest.raises(InterruptedError):
                operators.rotate_data_keys(deployment.vault, table, "salary", "employee_id")
        assert _readable(deployment, table) == clear
    operators.rotate_data_keys(deployment.vault, table, "salary", "employee_id")
    assert _readable(deployment, table) == clear


def test_second_transfer_changes_nothing(deployment, table):
    roster = latest_roster_rows(deployment.table("roster_lines"))
    first = table.read().collect()
    table.write(transfer_units(table, roster, deployment.vault.keys())[0])
    moved = table.read().collect()
    assert sorted(moved, key=str) != sorted(first, key=str)
    rows, transfers = transfer_units(table, roster, deployment.vault.keys())
    assert sorted(rows.collect(), key=str) == sorted(moved, key=str)
    assert transfers.where("allowed").count() == 0


def test_sealing_clear_cells_again_changes_nothing(deployment, scratch_dir):
    cells, keys = deployment.table("sealed_import"), deployment.vault.keys()
    seal_clear_cells(cells, "salary_cell", "unit", keys)[0].write.parquet(scratch_dir)
    stored = deployment.spark.read.parquet(scratch_dir)
    again, held_back = seal_clear_cells(stored, "salary_cell", "unit", keys)
    assert sorted(again.collect()) == sorted(stored.collect()) and held_back.isEmpty()
    clear = cells.where("salary_cell rlike '^[0-9]+$'").select("record_id")
    assert not clear.isEmpty()
    assert stored.join(clear, "record_id").where("salary_cell rlike '^[0-9]+$'").isEmpty()


def test_refreshed_owners_keep_the_policy(deployment, scratch_dir):
    lines = deployment.table("reporting_lines")
    table = SnapshotTable(deployment.spark, scratch_dir)
    table.write(deployment.policy_rows(owners=lines.limit(0)))
    keys = deployment.vault.keys()
    assert apply_policy(table.read(), keys, DEFAULT_READER).isEmpty()
    table.write(refresh_owners(table.read(), lines))
    seen = apply_policy(table.read(), keys, DEFAULT_READER).collect()
    assert seen and all(r.manager_email == DEFAULT_READER and (r.salary is None or r.salary.isdigit()) for r in seen)
    once = table.read().collect()
    assert sorted(refresh_owners(table.read(), lines).collect(), key=str) == sorted(once, key=str)
