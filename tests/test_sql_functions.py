"""Persistent SQL functions agree with the DataFrame forms."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from sealroll.functions.crypto import seal, unseal
from sealroll.functions.sql import register_sql_functions
from sealroll.operators import access, rotation
from sealroll.operators.wrapping import KeyVault

RING_SCHEMA = (
    "id bigint, created_date date, created_time timestamp, last_modified_time timestamp, "
    "created_by string, managed_by string, key_name string, key_version int, key_enabled boolean, "
    "key_type string, key string"
)


def _k(label):
    # Test keys derived from a label; real keys never are.
    return hashlib.sha256(label.encode()).hexdigest()[:32]


def test_sql_matches_dataframe_forms(spark, scratch_dir):
    t = dt.datetime(2024, 1, 1)
    ring = spark.createDataFrame([(1, t.date(), t, t, "a", "a", "kek_one", 1, True, "KEK", _k("kek"))], RING_SCHEMA)
    material = spark.createDataFrame([("U1", "kek_one", _k("dek"), "IVIVIVIVIVIV", "AAD00001")],
                                     "scope string, key_name string, dek string, iv string, aad string")
    vault = KeyVault.create(spark, f"{scratch_dir}/keys", ring, material)
    db = "sealroll_sql_test"
    # "lead@x" is a made-up principal for the test.
    register_sql_functions(spark, db, vault, "U1", principal="lead@x", location=f"{scratch_dir}/db")
    keys = vault.keys().where("scope = 'U1'").first()
    # Made-up values with NULL, empty and non-ASCII text.
    values = spark.createDataFrame([(i, v) for i, v in enumerate(["1", "", None, "Ñ", "x" * 100])], "id int, v string")
    values.createOrReplaceTempView("vals")
    by_sql = spark.sql(f"SELECT id, v, {db}.encrypt(v) AS c FROM vals")
    back = by_sql.select("id", "v", unseal("c", F.lit(keys.dek), F.lit(keys.aad), "raise").alias("b")).collect()
    assert all(r.v == r.b for r in back)
    by_df = values.select("id", "v", seal(F.col("v"), F.lit(keys.dek), F.lit(keys.aad)).alias("c"))
    by_df.createOrReplaceTempView("cells")
    rows = spark.sql(f"SELECT v, {db}.decrypt(c) AS d, {db}.decrypt('not a cell') AS k FROM cells").collect()
    assert all(r.v == r.d and r.k == "not a cell" for r in rows)
    wrapped = vault.wrapped.read().first()
    unwrapped = spark.sql(
        f"SELECT {db}.unwrap_key('{wrapped.wrapped_dek}', '{wrapped.key_name}', {wrapped.key_version})").first()[0]
    assert unwrapped == keys.dek
    owners = spark.createDataFrame([("lead@x",), ("LEAD@x",), (None,)], "manager_email string")
    owners.createOrReplaceTempView("owners")
    got = [r[0] for r in spark.sql(f"SELECT {db}.owner_filter(manager_email) FROM owners").collect()]
    want = [r.manager_email is not None for r in access.row_filter(owners, "manager_email", "lead@x").collect()]
    assert got == [True, False, False] and want == [True]
    funcs = spark.sql(f"SHOW USER FUNCTIONS IN {db}").collect()
    assert len(funcs) == 4
    for f in ("encrypt", "decrypt"):
        text = " ".join(r[0] for r in spark.sql(f"DESCRIBE FUNCTION EXTENDED {db}.{f}").collect())
        assert _k("dek") not in text and _k("kek") not in text
    # After a rotation, registering again re-points the key tables.
    rotation.rotate_kek(vault)
    register_sql_functions(spark, db, vault, "U1", principal="lead@x")
    rows = spark.sql(f"SELECT v, {db}.decrypt(c) AS d FROM cells").collect()
    assert all(r.v == r.d for r in rows)


def test_sql_secure_view(spark, scratch_dir):
    from sealroll.functions.sql import create_secure_view
    from sealroll.operators.cells import encrypt_by_scope

    t = dt.datetime(2024, 1, 1)
    ring = spark.createDataFrame([(1, t.date(), t, t, "a", "a", "kek_one", 1, True, "KEK", _k("kek"))], RING_SCHEMA)
    material = spark.createDataFrame([("U1", "kek_one", _k("dek"), "IVIVIVIVIVIV", "AAD00001")],
                                     "scope string, key_name string, dek string, iv string, aad string")
    vault = KeyVault.create(spark, f"{scratch_dir}/keys", ring, material)
    db = "sealroll_view_test"
    register_sql_functions(spark, db, vault, "U1", location=f"{scratch_dir}/db")
    # Made-up roster and owner lines; the session user owns employees 1 and 2.
    me = spark.sql("SELECT current_user()").first()[0]
    staff = spark.createDataFrame([(1, "Ann", 100, "U1"), (2, "Bo", 200, "U1"), (3, "Cy", 300, "U1"),
                                   (4, "Di", None, "U1")],
                                  "employee_id long, first_name string, salary int, unit string")
    enc, _ = encrypt_by_scope(staff, "unit", vault.keys(), ["salary"])
    enc.write.parquet(f"{scratch_dir}/enc")
    owners = spark.createDataFrame([(9, 1, me), (9, 2, me), (8, 3, "someone.else"), (9, 4, me)],
                                   "manager_id long, employee_id long, manager_email string")
    owners.write.parquet(f"{scratch_dir}/owners_v1")
    spark.sql(f"CREATE TABLE {db}.enc USING parquet LOCATION '{scratch_dir}/enc'")
    spark.sql(f"CREATE TABLE {db}.owners USING parquet LOCATION '{scratch_dir}/owners_v1'")
    create_secure_view(spark, db, "payroll_decrypted", f"{db}.enc", f"{db}.owners",
                       ["employee_id", "first_name", "salary"], ["manager_id", "manager_email"])
    rows = spark.sql(f"SELECT employee_id, salary FROM {db}.payroll_decrypted").collect()
    assert sorted((r.employee_id, r.salary) for r in rows) == [(1, "100"), (2, "200"), (4, None)]
    # Employee 3's decrypted salary would appear in a cast error if it were
    # ever decrypted before the ownership check; owned employee 4 (NULL
    # salary) keeps the ownership join from being empty.
    probe = spark.sql(f"SELECT * FROM {db}.payroll_decrypted WHERE employee_id IN (3, 4) "
                      "AND CAST(salary AS BOOLEAN) IS NOT NULL")
    assert probe.collect() == []
    # Ownership is read when the view is queried.
    owners.where("employee_id <> 1").write.parquet(f"{scratch_dir}/owners_v2")
    spark.sql(f"ALTER TABLE {db}.owners SET LOCATION '{scratch_dir}/owners_v2'")
    spark.sql(f"REFRESH TABLE {db}.owners")
    rows = spark.sql(f"SELECT employee_id FROM {db}.payroll_decrypted").collect()
    assert sorted(r.employee_id for r in rows) == [2, 4]
