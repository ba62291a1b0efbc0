"""Owner joins, the secure view, table policies and leak resistance."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from sealroll.operators import access
from sealroll.operators.cells import encrypt_by_scope
from sealroll.operators.wrapping import KeyVault

RING_SCHEMA = (
    "id bigint, created_date date, created_time timestamp, last_modified_time timestamp, "
    "created_by string, managed_by string, key_name string, key_version int, key_enabled boolean, "
    "key_type string, key string"
)
# A made-up owner address for the tests.
LEAD = "lead@corp.example.com"


def _k(label, n=32):
    # Test keys derived from a label; real keys never are.
    return hashlib.sha256(label.encode()).hexdigest()[:n]


@pytest.fixture
def setup(spark, scratch_dir):
    import datetime as dt
    t = dt.datetime(2024, 1, 1)
    ring = spark.createDataFrame([(1, t.date(), t, t, "a", "a", "kek_one", 1, True, "KEK", _k("kek"))], RING_SCHEMA)
    material = spark.createDataFrame([("U1", "kek_one", _k("dek"), "IVIVIVIVIVIV", "AAD00001")],
                                     "scope string, key_name string, dek string, iv string, aad string")
    vault = KeyVault.create(spark, f"{scratch_dir}/keys", ring, material)
    # Made-up roster and owner lines with the odd cases: an unowned employee,
    # a NULL owner, an owner in other letter case, a padded owner, a second
    # owner and an exact repeat.
    staff = spark.createDataFrame(
        [(1, "Ann", 100, "U1"), (2, "Bo", 200, "U1"), (3, "Cy", None, "U1"), (4, "Di", 400, "U1"),
         (5, "Ed", 500, "U1"), (6, "Fay", 600, "U1"), (7, "Gus", 700, "U1")],
        "employee_id long, first_name string, salary int, unit string",
    )
    owners = spark.createDataFrame(
        [(10, 1, LEAD), (10, 2, LEAD), (10, 2, LEAD), (11, 2, "other@corp.example.com"),
         (10, 3, LEAD), (12, 4, None), (13, 5, LEAD.upper()), (14, 6, " " + LEAD)],
        "manager_id long, employee_id long, manager_email string",
    )
    joined = access.join_owners(staff, owners)
    stored, _ = encrypt_by_scope(joined, "unit", vault.keys(), ["salary"])
    stored = access.with_policy(stored, "manager_email", ["salary"])
    stored.write.parquet(f"{scratch_dir}/payroll")
    enc, _ = encrypt_by_scope(staff, "unit", vault.keys(), ["salary"])
    enc.write.parquet(f"{scratch_dir}/enc")
    return vault, spark.read.parquet(f"{scratch_dir}/payroll"), spark.read.parquet(f"{scratch_dir}/enc"), owners


def test_owner_join_keeps_unowned_and_fanout(spark, setup):
    vault, stored, _, _ = setup
    rows = access.masked_read(stored, vault.keys()).collect()
    # One row per owner line (employee 2 has a repeat and a second owner),
    # plus one for employee 7, who has no line at all.
    assert len(rows) == 9
    unowned = {(r.employee_id, r.manager_id) for r in rows if r.manager_email is None}
    assert unowned == {(4, 12), (7, None)}
    assert {r.salary for r in rows if r.employee_id == 7} == {"700"}


def test_policy_read_exact_match(spark, setup):
    vault, stored, _, _ = setup
    rows = access.apply_policy(stored, vault.keys(), LEAD).collect()
    assert sorted((r.employee_id, r.salary) for r in rows) == [(1, "100"), (2, "200"), (2, "200"), (3, None)]
    for who in [LEAD.upper(), " " + LEAD, "nobody@corp.example.com"]:
        assert access.apply_policy(stored, vault.keys(), who).count() in (0, 1)
    assert access.apply_policy(stored, vault.keys(), "nobody@corp.example.com").count() == 0


def test_policy_stored_with_table(spark, setup):
    _, stored, _, _ = setup
    assert access.table_policy(stored) == ("manager_email", ["salary"])
    raw = stored.where("employee_id = 1").first()
    assert raw.salary != "100"


def test_every_owner_law(spark, setup):
    vault, stored, _, _ = setup
    owners = [r.manager_email for r in stored.select("manager_email").distinct().collect() if r.manager_email]
    union = None
    for o in owners:
        part = access.apply_policy(stored, vault.keys(), o)
        union = part if union is None else union.unionByName(part)
    every = access.read_as_every_owner(stored, vault.keys())
    assert sorted(map(tuple, union.collect())) == sorted(map(tuple, every.collect()))


def test_view_follows_ownership_changes(spark, setup, scratch_dir):
    vault, stored, enc, owners = setup
    owners.write.parquet(f"{scratch_dir}/owners_v1")
    first = access.secure_view(enc, spark.read.parquet(f"{scratch_dir}/owners_v1"), vault.keys(), LEAD)
    assert sorted(r.employee_id for r in first.collect()) == [1, 2, 2, 3]
    changed = owners.where("employee_id <> 1").unionByName(
        spark.createDataFrame([(10, 6, LEAD)], owners.schema))
    changed.write.parquet(f"{scratch_dir}/owners_v2")
    second = access.secure_view(enc, spark.read.parquet(f"{scratch_dir}/owners_v2"), vault.keys(), LEAD)
    assert sorted((r.employee_id, r.salary) for r in second.collect()) == [(2, "200"), (2, "200"), (3, None), (6, "600")]
    # The policy table froze its owners at write time.
    frozen = access.apply_policy(stored, vault.keys(), LEAD)
    assert sorted(r.employee_id for r in frozen.collect()) == [1, 2, 2, 3]


def test_visible_count(spark, setup):
    _, stored, _, _ = setup
    assert access.visible_count(stored, "manager_email", LEAD).first().visible == 4
    user = spark.range(1).select(F.current_user().alias("manager_email"))
    assert access.visible_count(user).first().visible == 1
    assert access.visible_count(user, principal=None).first().visible == 0


@pytest.mark.parametrize("reader", ["view", "policy", "naive"])
def test_hidden_rows_never_decrypted(spark, setup, reader):
    vault, stored, enc, owners = setup
    keys = vault.keys()
    if reader == "view":
        rows = access.secure_view(enc, owners, keys, LEAD)
    elif reader == "policy":
        rows = access.apply_policy(stored, keys, LEAD)
    else:
        # A negative control: the key as a scalar subquery and the owner
        # filter after the join, the design that leaks.
        from sealroll.functions.crypto import unseal
        key = keys.where("scope = 'U1'").select(F.struct("dek", "aad")).scalar()
        rows = enc.join(owners, "employee_id").where(F.col("manager_email") == LEAD).withColumn(
            "salary", unseal("salary", key["dek"], key["aad"], "keep"))
    # Employee 6 is not the lead's; its decrypted salary "600" would appear
    # in the cast error if decryption ran before the ownership check.
    # Employee 3 (owned, NULL salary) keeps the ownership join non-empty.
    attack = rows.where(F.col("employee_id").isin(6, 3) & F.col("salary").cast("boolean").isNotNull())
    if reader == "naive":
        with pytest.raises(Exception) as err:
            attack.collect()
        assert "600" in str(err.value)
        return
    assert attack.collect() == []
    own = rows.where((F.col("employee_id") == 1) & F.col("salary").cast("boolean").isNotNull())
    with pytest.raises(Exception) as err:
        own.collect()
    assert "100" in str(err.value)


def test_no_key_in_plans(spark, setup):
    vault, stored, enc, owners = setup
    plan = access.apply_policy(stored, vault.keys(), LEAD)._jdf.queryExecution().toString()
    assert _k("dek") not in plan and _k("kek") not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_column_mask_and_encrypt_with_owners(spark, setup, scratch_dir):
    from sealroll.functions.crypto import unseal

    vault, _, _, owners = setup
    staff = spark.createDataFrame([(1, 100), (7, 700)], "employee_id long, salary int")
    key = vault.scope_key("U1")
    stored = access.encrypt_with_owners(staff, owners, key, "U1")
    stored.write.parquet(f"{scratch_dir}/ewo")
    stored = spark.read.parquet(f"{scratch_dir}/ewo")
    assert sorted((r.employee_id, r.manager_id) for r in stored.collect()) == [(1, 10), (7, None)]
    masked = access.column_mask(stored, {"salary": lambda c: unseal(c, key["dek"], key["aad"])})
    assert sorted((r.employee_id, r.salary) for r in masked.collect()) == [(1, "100"), (7, "700")]
