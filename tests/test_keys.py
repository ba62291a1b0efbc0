"""Key ring rules, wrapping, strict unwrapping and rotation."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from sealroll.operators import keyring, rotation
from sealroll.operators.cells import decrypt_by_scope, encrypt_by_scope
from sealroll.operators.wrapping import KeyVault, material_status, unwrap_keys, wrap_keys
from sealroll.plans import keys as key_jobs

RING_SCHEMA = (
    "id bigint, created_date date, created_time timestamp, last_modified_time timestamp, "
    "created_by string, managed_by string, key_name string, key_version int, key_enabled boolean, "
    "key_type string, key string"
)


def _key(label: str, n: int = 32) -> str:
    # Test keys derived from a label; real keys never are.
    return hashlib.sha256(label.encode()).hexdigest()[:n]


def _ring(spark):
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 6, 1)
    t = dt.datetime(2024, 1, 1)
    rows = [
        # same-day pair: the higher version wins
        (1, d1, t, t, "a", "a", "alpha", 1, True, "KEK", _key("a1")),
        (2, d1, t, t, "a", "a", "alpha", 2, True, "KEK", _key("a2")),
        # a later disabled version does not count
        (3, d1, t, t, "a", "a", "beta", 1, True, "KEK", _key("b1")),
        (4, d2, t, t, "a", "a", "beta", 2, False, "KEK", _key("b2")),
        # nothing enabled
        (5, d1, t, t, "a", "a", "gamma", 1, False, "KEK", _key("g1")),
        # duplicated version, the enabled one has a 20-byte key, wrong type
        (6, d1, t, t, "a", "a", "delta", 1, False, "KEK", _key("d1")),
        (7, d1, t, t, "a", "a", "delta", 1, True, "kek", _key("d2", 20)),
    ]
    return spark.createDataFrame(rows, RING_SCHEMA)


def _material(spark):
    rows = [
        ("S-A", "alpha", _key("dek-a"), "IVIVIVIVIVIV", "AAD00001"),
        ("S-B", "beta", _key("dek-b"), "IVIVIVIVIVI2", "AAD00002"),
        ("S-C", "gamma", _key("dek-c"), "IVIVIVIVIVI3", "AAD00003"),
        ("S-D", "delta", _key("dek-d"), "IVIVIVIVIVI4", "AAD00004"),
        ("S-E", "missing", _key("dek-e"), "IVIVIVIVIVI5", "AAD00005"),
    ]
    return spark.createDataFrame(rows, "scope string, key_name string, dek string, iv string, aad string")


def test_active_keys(spark):
    got = {r.key_name: (r.key_version, r.id, r.usable) for r in keyring.active_keys(_ring(spark)).collect()}
    assert got == {"alpha": (2, 2, True), "beta": (1, 3, True), "delta": (1, 7, False)}


def test_validation(spark):
    got = {(r.key_name, r.issue): r.rows for r in keyring.keyring_validation(_ring(spark)).collect()}
    assert got == {
        ("alpha", "several_enabled"): 2,
        ("gamma", "none_enabled"): 1,
        ("delta", "duplicate_version"): 2,
        ("delta", "bad_key_length"): 1,
        ("delta", "bad_key_type"): 1,
    }


def test_material_status(spark):
    got = {r.scope: r.status for r in material_status(_material(spark), _ring(spark)).collect()}
    assert got == {"S-A": "ok", "S-B": "ok", "S-C": "no_active_kek", "S-D": "bad_kek", "S-E": "no_kek"}


def test_new_key_rows_numbering(spark):
    ring = _ring(spark)
    names = spark.createDataFrame([("beta",), ("alpha",), ("zeta",), ("alpha",)], "key_name string")
    rows = keyring.new_key_rows(ring, keyring.next_versions(ring, names)).collect()
    got = sorted((r.id, r.key_name, r.key_version, r.key_enabled, r.key_type, len(r.key)) for r in rows)
    assert got == [(8, "alpha", 3, True, "KEK", 32), (9, "beta", 3, True, "KEK", 32), (10, "zeta", 1, True, "KEK", 32)]
    assert len({r.key for r in rows}) == 3


def test_disable_keeps_only_active(spark):
    out = {r.id: (r.key_enabled, r.changed) for r in keyring.keyring_disable(_ring(spark)).collect()}
    assert out[1] == (False, True)
    assert out[2] == (True, False)
    assert out[3] == (True, False)
    assert out[6] == (False, False)


def test_wrap_unwrap_round_trip_and_wrong_kek(spark):
    ring, material = _ring(spark), _material(spark)
    wrapped = wrap_keys(material, ring).where("stored").drop("stored").cache()
    assert sorted(r.scope for r in wrapped.collect()) == ["S-A", "S-B"]
    back = unwrap_keys(wrapped, ring).join(material.select("scope", F.col("dek").alias("m")), "scope")
    assert all(r.dek == r.m for r in back.collect())
    # Re-point one wrapped key at another name's KEK: strict unwrapping fails.
    tampered = wrapped.withColumn("key_name", F.when(F.col("scope") == "S-A", "beta").otherwise(F.col("key_name")))
    tampered = tampered.withColumn("key_version", F.when(F.col("scope") == "S-A", 1).otherwise(F.col("key_version")))
    with pytest.raises(Exception):
        unwrap_keys(tampered, ring).collect()
    loose = unwrap_keys(tampered, ring, strict=False).where("scope = 'S-A'").first()
    assert loose.dek is None


def _listing_files(spark, path):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    out = {}
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out[str(st.getPath())] = (st.getLen(), st.getModificationTime())
    return out


def _digest(path):
    local = path.replace("file:", "")
    with open(local, "rb") as fh:
        return hashlib.sha256(fh.read()).hexdigest()


def _vault_with_data(spark, root):
    vault = KeyVault.create(spark, f"{root}/keys", _ring(spark), _material(spark))
    data = spark.createDataFrame(
        [(i, 1000 + i, "S-A" if i % 2 else "S-B") for i in range(40)] + [(99, None, "S-A")],
        "employee_id long, salary int, unit string",
    )
    stored, _ = encrypt_by_scope(data, "unit", vault.keys(), ["salary"])
    stored.write.parquet(f"{root}/data")
    return vault, spark.read.parquet(f"{root}/data"), data


def _all_decrypt(vault, stored, data):
    opened = decrypt_by_scope(stored, vault.keys(), ["salary"], on_error="null")
    expect = data.select("employee_id", F.col("salary").cast("string").alias("want"))
    bad = opened.join(expect, "employee_id").where(~F.col("salary").eqNullSafe(F.col("want")))
    return bad.count() == 0


def test_two_rotations_keep_data_files_and_readability(spark, scratch_dir):
    from sealroll.functions.crypto import unwrap

    vault, stored, data = _vault_with_data(spark, scratch_dir)
    files = lambda: {p: _digest(p) for p in _listing_files(spark, f"{scratch_dir}/data") if p.endswith(".parquet")}
    before = files()
    retired = []
    for _ in range(2):
        active = vault.ring.read().where("key_name = 'alpha' AND key_enabled").orderBy(F.col("key_version").desc()).first()
        retired.append(active.key)
        rotation.rotate_kek(vault)
        assert rotation.pending_plan(vault) is None
        assert _all_decrypt(vault, stored, data)
    assert files() == before
    enabled = vault.ring.read().where("key_name = 'alpha' AND key_enabled").collect()
    assert [r.key_version for r in enabled] == [4]
    w = vault.wrapped.read().where("scope = 'S-A'")
    for old in retired:
        assert w.select(unwrap("wrapped_dek", F.lit(old), strict=False)).first()[0] is None


@pytest.mark.parametrize("stop", [1, 2, 3])
def test_rotation_resumes_after_stop(spark, scratch_dir, stop):
    vault, stored, data = _vault_with_data(spark, scratch_dir)
    versions_before = {r.key_name: r.n for r in vault.ring.read().groupBy("key_name").agg(F.count("*").alias("n")).collect()}
    rotation.rotate_kek(vault, stop_after=stop)
    assert _all_decrypt(vault, stored, data)
    plan = rotation.pending_plan(vault)
    assert plan is not None and rotation.rotation_stage(vault, plan) == stop
    rotation.rotate_kek(vault)
    assert rotation.pending_plan(vault) is None
    assert _all_decrypt(vault, stored, data)
    after = {r.key_name: r.n for r in vault.ring.read().groupBy("key_name").agg(F.count("*").alias("n")).collect()}
    for name, n in after.items():
        assert n - versions_before.get(name, 0) <= 1
    enabled = vault.ring.read().where("key_enabled AND key_name IN ('alpha', 'beta')").collect()
    assert sorted((r.key_name, r.key_version) for r in enabled) == [("alpha", 3), ("beta", 3)]


def test_failed_check_never_retires_keys(spark, scratch_dir):
    vault, stored, data = _vault_with_data(spark, scratch_dir)
    enabled = lambda: {(r.key_name, r.key_version) for r in vault.ring.read().where("key_enabled").collect()}
    before = enabled()

    def fail(_):
        raise ValueError("a made-up cell does not decrypt")

    for _ in range(2):
        with pytest.raises(ValueError):
            rotation.rotate_kek(vault, verify=fail)
        assert before <= enabled()
    rotation.rotate_kek(vault, verify=lambda _: None)
    assert not before & {x for x in enabled() if x[0] in ("alpha", "beta")}
    assert _all_decrypt(vault, stored, data)


def test_disable_given_versions(spark):
    versions = spark.createDataFrame([("alpha", 1), ("gamma", 1)], "key_name string, key_version int")
    out = {r.id: (r.key_enabled, r.changed) for r in keyring.keyring_disable(_ring(spark), versions).collect()}
    assert out[1] == (False, True)
    assert out[2] == (True, False)
    assert out[5] == (False, False)


def test_resumed_rotations_decrypt_no_cell_twice_with_equal_keys(spark, small_dir, monkeypatch):
    decrypt, passes = key_jobs.decrypt_by_scope, []
    monkeypatch.setattr(key_jobs, "decrypt_by_scope", lambda *args, **options: passes.append(1) or decrypt(*args, **options))
    assert key_jobs.kek_rotation_resume(spark, small_dir).where("dek_matches").count() > 0
    assert len(passes) == 4  # one before old versions are retired in each rotation, one for all stop points


def test_every_stop_point_must_open_all_cells(spark):
    # Keys made up for the test.
    good = spark.createDataFrame([(s, s * 16, "i" * 12, "x") for s in "ab"], "scope string, dek string, iv string, aad string")
    rows = spark.createDataFrame([(s, i) for s in "ab" for i in range(3)], "unit string, salary int")
    stored = encrypt_by_scope(rows, "unit", good, ["salary"])[0].localCheckpoint()
    key_jobs._open_at_every_point(stored, [good, good])
    for bad in (good.where("scope = 'a'"), good.withColumn("dek", F.lit("c" * 16))):
        with pytest.raises(RuntimeError):
            key_jobs._open_at_every_point(stored, [good, bad])
