"""Key ring and data-key jobs: listing, validation, provisioning, rotation.

The key ring and the DEK table are small and do not grow with data; the
jobs that touch data (dependency counts, rotation checks) aggregate the
data first and join the small key tables to the aggregates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.functions.crypto import unwrap
from sealroll.operators.cells import SCOPE_COLUMN, decrypt_by_scope
from sealroll.operators.keyring import (
    LISTING_COLUMNS, RING_COLUMNS, active_keys as pick_active, kek_version_history as history,
    keyring_bootstrap_rows, keyring_disable as disable_others, keyring_listing as listing,
    keyring_validation as validate, new_key_rows, next_versions,
)
from sealroll.operators.rotation import rotate_kek, rotation_stage, pending_plan
from sealroll.operators.wrapping import MATERIAL_PARTS, KeyVault, material_status
from sealroll.plans.deployment import Deployment
from sealroll.sources.tables import read_table

USABLE = "strlen(key) IN (16, 24, 32)"

ACTIVE_KEK_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY key_name
            ORDER BY created_date DESC, key_version DESC, id DESC) AS rn
  FROM kek_ring WHERE key_enabled) WHERE rn = 1
"""


def active_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one active KEK per key name, and whether its key is usable."""
    return pick_active(read_table(spark, data_dir, "kek_ring"))


ACTIVE_KEYS_SQL = f"""
SELECT key_name, id, key_version, created_date, {USABLE} AS usable FROM ({ACTIVE_KEK_SQL})
"""


def keyring_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The key ring without key material."""
    return listing(read_table(spark, data_dir, "kek_ring"))


KEYRING_LISTING_SQL = "SELECT id, key_name, key_version, key_enabled, key_type FROM kek_ring"


def keyring_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key ring defects that break unwrapping, per key name and issue."""
    return validate(read_table(spark, data_dir, "kek_ring"))


KEYRING_VALIDATION_SQL = f"""
WITH per_name AS (
  SELECT key_name, count(*) AS all_rows, count(*) FILTER (WHERE key_enabled) AS enabled,
         count(*) FILTER (WHERE NOT ({USABLE})) AS bad_length,
         count(*) FILTER (WHERE key_type <> 'KEK') AS bad_type
  FROM kek_ring GROUP BY key_name),
dup AS (
  SELECT key_name, sum(n) AS rows FROM (
    SELECT key_name, key_version, count(*) AS n FROM kek_ring GROUP BY 1, 2) WHERE n > 1
  GROUP BY key_name)
SELECT key_name, 'duplicate_version' AS issue, CAST(rows AS BIGINT) AS rows FROM dup
UNION ALL SELECT key_name, 'several_enabled', enabled FROM per_name WHERE enabled > 1
UNION ALL SELECT key_name, 'none_enabled', all_rows FROM per_name WHERE enabled = 0
UNION ALL SELECT key_name, 'bad_key_length', bad_length FROM per_name WHERE bad_length > 0
UNION ALL SELECT key_name, 'bad_key_type', bad_type FROM per_name WHERE bad_type > 0
"""


def kek_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions, enabled rows, active version and dates per key name."""
    return history(read_table(spark, data_dir, "kek_ring"))


KEK_VERSION_HISTORY_SQL = f"""
SELECT k.key_name, count(*) AS rows, count(DISTINCT k.key_version) AS versions,
       count(*) FILTER (WHERE k.key_enabled) AS enabled_rows,
       any_value(a.key_version) AS active_version,
       min(k.created_time) AS first_created, max(k.last_modified_time) AS last_modified
FROM kek_ring k LEFT JOIN ({ACTIVE_KEK_SQL}) a ON k.key_name = a.key_name
GROUP BY k.key_name
"""


def keyring_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one new enabled version per key name the data keys use.

    The ring is written as a new snapshot with every old row kept; the new
    rows are returned, listed without key material.
    """
    dep = Deployment(spark, data_dir, "keyring_append")
    ring = dep.vault.ring.read()
    names = dep.table("dek_material").select("key_name")
    new_rows = new_key_rows(ring, next_versions(ring, names))
    top_id = ring.agg(F.max("id")).first()[0] or 0
    dep.vault.ring.write(ring.select(*RING_COLUMNS).unionByName(new_rows))
    return dep.vault.ring.read().where(F.col("id") > F.lit(top_id)).select(*LISTING_COLUMNS)


KEYRING_APPEND_SQL = """
WITH top AS (SELECT key_name, max(key_version) AS v FROM kek_ring GROUP BY key_name),
names AS (SELECT DISTINCT key_name FROM dek_material WHERE key_name IS NOT NULL)
SELECT (SELECT max(id) FROM kek_ring) + row_number() OVER (ORDER BY n.key_name) AS id,
       n.key_name, CAST(COALESCE(t.v, 0) + 1 AS INTEGER) AS key_version,
       true AS key_enabled, 'KEK' AS key_type
FROM names n LEFT JOIN top t ON n.key_name = t.key_name
"""


def keyring_disable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disable every enabled version that is not its name's active one."""
    dep = Deployment(spark, data_dir, "keyring_disable")
    result = disable_others(dep.vault.ring.read())
    dep.vault.ring.write(result.drop("changed"))
    changed_ids = result.where("changed").select("id", F.lit(True).alias("changed"))
    after = dep.vault.ring.read().join(changed_ids, "id", "left")
    return after.select(
        "id", "key_name", "key_version", "key_enabled",
        F.coalesce(F.col("changed"), F.lit(False)).alias("changed"),
    )


KEYRING_DISABLE_SQL = f"""
SELECT k.id, k.key_name, k.key_version,
       k.key_enabled AND a.id IS NOT NULL AS key_enabled,
       k.key_enabled AND a.id IS NULL AS changed
FROM kek_ring k LEFT JOIN ({ACTIVE_KEK_SQL}) a ON k.id = a.id
"""


def keyring_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create version 1 for every needed key name the ring lacks."""
    dep = Deployment(spark, data_dir, "keyring_bootstrap")
    ring = dep.vault.ring.read()
    new_rows = keyring_bootstrap_rows(ring, dep.table("dek_material"))
    dep.vault.ring.write(ring.select(*RING_COLUMNS).unionByName(new_rows))
    return listing(dep.vault.ring.read())


KEYRING_BOOTSTRAP_SQL = """
SELECT id, key_name, key_version, key_enabled, key_type FROM kek_ring
UNION ALL
SELECT (SELECT max(id) FROM kek_ring) + row_number() OVER (ORDER BY key_name), key_name, 1, true, 'KEK'
FROM (SELECT DISTINCT key_name FROM dek_material
      WHERE key_name IS NOT NULL AND key_name NOT IN (SELECT key_name FROM kek_ring))
"""


def _material_matches(keys: DataFrame, material: DataFrame) -> DataFrame:
    """Per scope: do unwrapped ``dek, iv, aad`` equal the material exactly."""
    m = material.select("scope", *[F.col(p).alias(f"_m_{p}") for p in MATERIAL_PARTS])
    same = None
    for p in MATERIAL_PARTS:
        cond = F.col(p).eqNullSafe(F.col(f"_m_{p}"))
        same = cond if same is None else same & cond
    return keys.join(m, "scope").select("scope", "key_version", same.alias("matches"))


def dek_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each scope's material under its active KEK and store only that.

    Reports per scope the KEK version used (NULL when none is usable) and
    whether the stored wrapped values unwrap back to the exact material.
    """
    dep = Deployment(spark, data_dir, "dek_provision")
    material = dep.table("dek_material")
    matches = _material_matches(dep.vault.keys(), material)
    return material.select("scope", "key_name").join(matches, "scope", "left").select(
        "scope", "key_name", F.col("key_version").cast("int").alias("key_version"),
        F.col("matches").isNotNull().alias("stored"), F.col("matches").alias("round_trip"),
    )


PROVISIONED_SQL = f"""
SELECT m.scope, m.key_name, a.key_version, a.key_name IS NOT NULL AS stored
FROM dek_material m LEFT JOIN ({ACTIVE_KEK_SQL}) a
  ON m.key_name = a.key_name AND strlen(a.key) IN (16, 24, 32)
"""

DEK_PROVISION_SQL = f"""
SELECT scope, key_name, CAST(key_version AS INTEGER) AS key_version, stored,
       CASE WHEN stored THEN true END AS round_trip
FROM ({PROVISIONED_SQL})
"""


def dek_unwrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly unwrap the stored material with its recorded KEK version."""
    dep = Deployment(spark, data_dir, "dek_unwrap")
    return dep.vault.keys(strict=True).select("scope", "key_name", "key_version", *MATERIAL_PARTS)


DEK_UNWRAP_SQL = f"""
SELECT p.scope, p.key_name, CAST(p.key_version AS INTEGER) AS key_version, m.dek, m.iv, m.aad
FROM ({PROVISIONED_SQL}) p JOIN dek_material m ON p.scope = m.scope WHERE p.stored
"""


def dek_material_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every scope's material and KEK, with its staff row count."""
    material = read_table(spark, data_dir, "dek_material")
    ring = read_table(spark, data_dir, "kek_ring")
    staff_units = read_table(spark, data_dir, "staff").groupBy("unit").agg(
        F.count(F.lit(1)).alias("staff_rows")
    )
    status = material_status(material, ring)
    joined = status.join(staff_units, status["scope"] == staff_units["unit"], "left")
    return joined.select(
        "scope", "key_name", "status", F.coalesce(F.col("staff_rows"), F.lit(0)).alias("staff_rows")
    )


DEK_MATERIAL_VALIDATION_SQL = f"""
SELECT m.scope, m.key_name,
  CASE WHEN m.key_name NOT IN (SELECT key_name FROM kek_ring) THEN 'no_kek'
       WHEN a.id IS NULL THEN 'no_active_kek'
       WHEN strlen(a.key) NOT IN (16, 24, 32) THEN 'bad_kek'
       WHEN strlen(m.dek) NOT IN (16, 24, 32) OR strlen(m.iv) <> 12 THEN 'bad_material'
       ELSE 'ok' END AS status,
  (SELECT count(*) FROM staff s WHERE s.unit = m.scope) AS staff_rows
FROM dek_material m LEFT JOIN ({ACTIVE_KEK_SQL}) a ON m.key_name = a.key_name
"""


def stale_wrap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrapped keys whose KEK version is no longer the active one.

    Provisions the wrapped keys, appends a new version to every name with a
    usable active KEK, then compares each wrapped key's recorded version
    with its name's active version.
    """
    dep = Deployment(spark, data_dir, "stale_wrap_report")
    vault = dep.vault
    ring = vault.ring.read()
    usable_names = pick_active(ring).where("usable").select("key_name")
    vault.ring.write(ring.select(*RING_COLUMNS).unionByName(new_key_rows(ring, next_versions(ring, usable_names))))
    active = pick_active(vault.ring.read()).select("key_name", F.col("key_version").alias("active_version"))
    wrapped = vault.wrapped.read()
    return wrapped.join(active, "key_name", "left").where(
        ~F.col("key_version").eqNullSafe(F.col("active_version"))
    ).select("scope", "key_name", F.col("key_version").alias("wrapped_version"), "active_version")


STALE_WRAP_REPORT_SQL = f"""
SELECT p.scope, p.key_name, CAST(p.key_version AS INTEGER) AS wrapped_version,
       CAST(t.v + 1 AS INTEGER) AS active_version
FROM ({PROVISIONED_SQL}) p JOIN (SELECT key_name, max(key_version) AS v FROM kek_ring GROUP BY 1) t
  ON p.key_name = t.key_name
WHERE p.stored
"""


def kek_dependency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key ring row: wrapped scopes and staff rows that depend on it."""
    dep = Deployment(spark, data_dir, "kek_dependency_report")
    units = dep.table("staff").groupBy("unit").agg(F.count(F.lit(1)).alias("_rows"))
    wrapped = dep.vault.wrapped.read().select("scope", "key_name", "key_version")
    per_version = wrapped.join(units, wrapped["scope"] == units["unit"], "left").groupBy(
        "key_name", "key_version"
    ).agg(F.count(F.lit(1)).alias("scopes"), F.coalesce(F.sum("_rows"), F.lit(0)).alias("staff_rows"))
    ring = dep.table("kek_ring")
    return ring.join(per_version, ["key_name", "key_version"], "left").select(
        "id", "key_name", "key_version", "key_enabled",
        F.coalesce(F.col("scopes"), F.lit(0)).alias("scopes"),
        F.coalesce(F.col("staff_rows"), F.lit(0)).cast("long").alias("staff_rows"),
    )


KEK_DEPENDENCY_REPORT_SQL = f"""
WITH w AS (SELECT scope, key_name, key_version FROM ({PROVISIONED_SQL}) WHERE stored),
u AS (SELECT unit, count(*) AS n FROM staff GROUP BY unit),
pv AS (SELECT w.key_name, w.key_version, count(*) AS scopes, COALESCE(sum(u.n), 0) AS staff_rows
       FROM w LEFT JOIN u ON w.scope = u.unit GROUP BY 1, 2)
SELECT k.id, k.key_name, k.key_version, k.key_enabled, COALESCE(pv.scopes, 0) AS scopes,
       CAST(COALESCE(pv.staff_rows, 0) AS BIGINT) AS staff_rows
FROM kek_ring k LEFT JOIN pv ON k.key_name = pv.key_name AND k.key_version = pv.key_version
"""


# --- rotation -----------------------------------------------------------------

def _open_all_cells(stored: DataFrame, keys: DataFrame) -> None:
    """Fail unless every stored salary cell decrypts with the keys of its scope."""
    cells = stored.withColumn("_cell", F.col("salary"))
    opened = decrypt_by_scope(cells, keys, ["salary"], on_error="null")
    if opened.where(F.col("_cell").isNotNull() & F.col("salary").isNull()).limit(1).count():
        raise RuntimeError("a stored salary cell no longer decrypts")


def _unit_cells_check(stored: DataFrame):
    """A check that every stored salary cell still decrypts through the vault."""
    return lambda vault: _open_all_cells(stored, vault.keys())


def _rotation_result(dep: Deployment, before: DataFrame, plan: DataFrame) -> DataFrame:
    material = dep.table("dek_material")
    keys_after = dep.vault.keys()
    matches = _material_matches(keys_after, material).select(
        "scope", F.col("key_version").alias("_after"), "matches"
    )
    rotated = plan.select("key_name", "new_version")
    out = (
        material.select("scope", "key_name")
        .join(before.select("scope", F.col("key_version").alias("old_version")), "scope", "left")
        .join(rotated, "key_name", "left")
        .join(matches, "scope", "left")
    )
    new_version = F.when(F.col("old_version").isNotNull(), F.col("new_version"))
    return out.select(
        "scope", "key_name", F.col("old_version").cast("int"), new_version.cast("int").alias("new_version"),
        F.when(new_version.isNotNull(), F.col("matches") & (F.col("_after") == new_version)).alias("dek_matches"),
    )


def _wrapped_before(dep: Deployment) -> DataFrame:
    return dep.write(dep.vault.wrapped.read().select("scope", "key_version"), "wrapped_before_rotation")


def _rotation_deployment(spark: SparkSession, data_dir: str, job: str):
    dep = Deployment(spark, data_dir, job)
    stored, _ = dep.unit_scoped_staff()
    return dep, stored, _wrapped_before(dep)


def kek_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate every usable KEK; re-wrap DEKs; verify; retire old versions.

    Encrypted salary files are written before the rotation and never
    touched by it.
    """
    dep, stored, before = _rotation_deployment(spark, data_dir, "kek_rotation")
    plan = rotate_kek(dep.vault, verify=_unit_cells_check(stored))
    return _rotation_result(dep, before, plan)


KEK_ROTATION_SQL = f"""
SELECT m.scope, m.key_name, CAST(p.key_version AS INTEGER) AS old_version,
       CASE WHEN p.stored THEN CAST(t.v + 1 AS INTEGER) END AS new_version,
       CASE WHEN p.stored THEN true END AS dek_matches
FROM dek_material m JOIN ({PROVISIONED_SQL}) p ON m.scope = p.scope
LEFT JOIN (SELECT key_name, max(key_version) AS v FROM kek_ring GROUP BY 1) t ON m.key_name = t.key_name
"""


def _open_at_every_point(stored: DataFrame, points: list[DataFrame]) -> None:
    """Fail unless every stored salary cell decrypts with the keys of each of the points in time.

    Points mostly hold the same keys, and each different key is tried once on a cell.
    """
    keys = reduce(DataFrame.unionByName, [p.select("scope", *MATERIAL_PARTS, F.lit(i).alias("point")) for i, p in enumerate(points)])
    keys = keys.groupBy("scope", *MATERIAL_PARTS).agg(F.collect_set("point").alias("points"))
    present = keys.groupBy("scope").agg(F.size(F.array_distinct(F.flatten(F.collect_list("points")))).alias("n"))
    if present.where(F.col("n") < len(points)).limit(1).count():
        raise RuntimeError("a data key is missing at a stop point")
    _open_all_cells(stored, keys)


def kek_rotation_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a rotation after each stage in turn, rerun it, and check it ends whole.

    At every stop point every stored cell must still decrypt; the rerun
    must finish from the stage reached without a second new version. The
    three runs, over the same stored cells, must agree; their common result
    is returned.
    """
    results, points = [], []
    stored, _ = Deployment(spark, data_dir, "kek_rotation_resume").unit_scoped_staff()
    check = _unit_cells_check(stored)
    for stop in (1, 2, 3):
        dep = Deployment(spark, data_dir, f"kek_rotation_resume_{stop}")
        before = _wrapped_before(dep)
        rotate_kek(dep.vault, verify=check, stop_after=stop)
        points.append(dep.vault.keys())  # of the snapshots current now
        plan = pending_plan(dep.vault)
        if plan is None or rotation_stage(dep.vault, plan) != stop:
            raise RuntimeError(f"rotation stopped after stage {stop} is not detected as such")
        rotate_kek(dep.vault, verify=check)
        points.append(dep.vault.keys())
        ring = dep.vault.ring.read()
        extra = ring.groupBy("key_name").count().join(
            dep.table("kek_ring").groupBy("key_name").count().withColumnRenamed("count", "_before"),
            "key_name",
        ).where(F.col("count") - F.col("_before") > 1)
        if extra.limit(1).count():
            raise RuntimeError("a key name gained more than one new version")
        results.append(dep.write(_rotation_result(dep, before, plan), "result"))
    _open_at_every_point(stored, points)
    first = results[0]
    for other in results[1:]:
        if first.exceptAll(other).limit(1).count() or other.exceptAll(first).limit(1).count():
            raise RuntimeError("resumed rotations disagree")
    return first


def rotation_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a rotation, per unit: stored cells that still decrypt correctly."""
    dep, stored, before = _rotation_deployment(spark, data_dir, "rotation_verify")
    ring_before = dep.vault.ring.read()
    rotate_kek(dep.vault)
    cells = stored.withColumn("_cell", F.col("salary"))
    opened = decrypt_by_scope(cells, dep.vault.keys(), ["salary"], on_error="null")
    clear = dep.table("staff").select("employee_id", F.col("salary").cast("string").alias("_clear"))
    per_unit = (
        opened.join(clear, "employee_id")
        .where(F.col("_cell").isNotNull())
        .groupBy(F.col(SCOPE_COLUMN).alias("unit"))
        .agg(F.count(F.lit(1)).alias("cells"),
             F.count_if(F.col("salary") == F.col("_clear")).alias("decrypted"))
    )
    # Does the KEK version that was active before the rotation still open
    # the stored (re-wrapped) material of any scope?
    old_keks = ring_before.select("key_name", F.col("key_version").alias("_old_v"), F.col("key").alias("_old_key"))
    wrapped_now = dep.vault.wrapped.read().join(before.withColumnRenamed("key_version", "_old_v"), "scope")
    opens = wrapped_now.join(old_keks, ["key_name", "_old_v"]).select(
        "scope", unwrap("wrapped_dek", F.col("_old_key"), strict=False).isNotNull().alias("_opens")
    ).groupBy("scope").agg(F.max("_opens").alias("old_kek_opens"))
    units = stored.select(F.col(SCOPE_COLUMN).alias("unit")).distinct()
    return per_unit.join(units, "unit", "right").join(
        opens.withColumnRenamed("scope", "unit"), "unit", "left"
    ).select(
        "unit", F.coalesce("cells", F.lit(0)).alias("cells"),
        F.coalesce("decrypted", F.lit(0)).alias("decrypted"),
        F.coalesce("old_kek_opens", F.lit(False)).alias("old_kek_opens"),
    )


ROTATION_VERIFY_SQL = f"""
SELECT s.unit, count(s.salary) AS cells, count(s.salary) AS decrypted, false AS old_kek_opens
FROM staff s JOIN ({PROVISIONED_SQL}) p ON s.unit = p.scope AND p.stored
GROUP BY s.unit
"""
