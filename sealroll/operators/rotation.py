"""KEK rotation without rewriting data, resumable after a stop.

Only the small wrapped-key table changes; encrypted data files are never
touched. A rotation runs in three stages, each a new snapshot of a small
table, in an order that keeps every wrapped key unwrappable at every
point in between:

1. save the new KEK versions in the key ring (old versions stay enabled);
2. re-wrap every DEK of a rotated name under its new version, verify the
   new snapshot unwraps to the same material, and only then let it stand;
3. disable the other enabled versions of each rotated name.

The plan (per name: old and new version) is written to a numbered
journal before stage 1. A rerun finds the latest unfinished plan, skips
the stages already done and never adds a second new version; a new
rotation starts a new journal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealroll.functions.crypto import wrap
from sealroll.operators.keyring import RING_COLUMNS, active_kek_rows, new_key_rows
from sealroll.operators.wrapping import MATERIAL_PARTS, WRAPPED_COLUMNS, KeyVault, unwrap_keys
from sealroll.sources.storage import child_names, path_exists, write_text_file

STAGES = ("keys_saved", "rewrapped", "disabled")


class RotationError(RuntimeError):
    pass


def rotation_plan(ring: DataFrame) -> DataFrame:
    """Per name with a usable active KEK: ``key_name, old_version, new_version``."""
    top = ring.groupBy("key_name").agg(F.max("key_version").alias("_top"))
    active = active_kek_rows(ring).where(F.col("usable")).select(
        "key_name", F.col("key_version").alias("old_version")
    )
    return active.join(top, "key_name").select(
        "key_name", "old_version", (F.col("_top") + 1).cast("int").alias("new_version")
    )


JOURNAL_PREFIX = "r-"
WRAPPED_BEFORE = "_wrapped_before_"


def _journals(vault: KeyVault) -> list[str]:
    root = f"{vault.root}/rotations"
    names = [n for n in child_names(vault.spark, root) if n.startswith(JOURNAL_PREFIX)]
    return [f"{root}/{n}" for n in sorted(names)]


def _pending(vault: KeyVault) -> tuple[str, DataFrame] | None:
    """The journal and plan of the latest rotation, if started and unfinished."""
    spark = vault.spark
    for j in reversed(_journals(vault)):
        if path_exists(spark, f"{j}/plan/_SUCCESS"):
            if path_exists(spark, f"{j}/_FINISHED"):
                return None
            return j, spark.read.parquet(f"{j}/plan")
    return None


def pending_plan(vault: KeyVault) -> DataFrame | None:
    """The plan of a started, unfinished rotation, if any."""
    found = _pending(vault)
    return None if found is None else found[1]


def _missing_versions(plan: DataFrame, ring: DataFrame) -> DataFrame:
    have = ring.select("key_name", F.col("key_version").alias("new_version"))
    return plan.join(have, ["key_name", "new_version"], "left_anti")


def _stale_wrapped(plan: DataFrame, wrapped: DataFrame) -> DataFrame:
    return wrapped.join(plan.select("key_name", "new_version"), "key_name").where(
        F.col("key_version") != F.col("new_version")
    )


def rotation_stage(vault: KeyVault, plan: DataFrame) -> int:
    """How many stages of ``plan`` are complete (0 to 3)."""
    ring = vault.ring.read()
    if _missing_versions(plan, ring).limit(1).count() > 0:
        return 0
    if _stale_wrapped(plan, vault.wrapped.read()).limit(1).count() > 0:
        return 1
    others = ring.join(plan.select("key_name", "new_version"), "key_name").where(
        F.col("key_enabled") & (F.col("key_version") != F.col("new_version"))
    )
    if others.limit(1).count() > 0:
        return 2
    return 3


def _save_new_versions(vault: KeyVault, plan: DataFrame) -> None:
    ring = vault.ring.read()
    missing = _missing_versions(plan, ring).select("key_name", F.col("new_version").alias("key_version"))
    vault.ring.write(ring.select(*RING_COLUMNS).unionByName(new_key_rows(ring, missing)))


def _material(vault: KeyVault, wrapped: DataFrame) -> DataFrame:
    return unwrap_keys(wrapped, vault.ring.read(), strict=True).select("scope", *MATERIAL_PARTS)


def _rewrap(vault: KeyVault, plan: DataFrame) -> None:
    ring = vault.ring.read()
    wrapped = vault.wrapped.read()
    stale = _stale_wrapped(plan, wrapped).select(*WRAPPED_COLUMNS)
    fresh = wrapped.join(stale.select("scope"), "scope", "left_anti")
    material = unwrap_keys(stale, ring, strict=True)
    new_keks = ring.where(F.col("key_enabled")).select(
        "key_name", F.col("key_version").alias("new_version"), F.col("key").alias("_kek")
    )
    target = material.join(plan.select("key_name", "new_version"), "key_name").join(
        new_keks, ["key_name", "new_version"]
    )
    rewrapped = target.select(
        "scope", "key_name", F.col("new_version").alias("key_version"),
        *[wrap(part, F.col("_kek")).alias(f"wrapped_{part}") for part in MATERIAL_PARTS],
    )
    vault.wrapped.write(fresh.select(*WRAPPED_COLUMNS).unionByName(rewrapped))


def _check_rewrapped(vault: KeyVault, before_version: int) -> None:
    """The wrapped keys must unwrap to exactly the material of an earlier snapshot."""
    old = _material(vault, vault.wrapped.read(before_version))
    new = _material(vault, vault.wrapped.read()).select(
        "scope", *[F.col(p).alias(f"_new_{p}") for p in MATERIAL_PARTS]
    )
    same = None
    for p in MATERIAL_PARTS:
        cond = F.col(p).eqNullSafe(F.col(f"_new_{p}"))
        same = cond if same is None else same & cond
    differs = old.join(new, "scope", "full").where(~same)
    if differs.limit(1).count():
        vault.wrapped.write(vault.wrapped.read(before_version))
        raise RotationError("re-wrapped keys do not unwrap to the original material")


def _disable_old(vault: KeyVault, plan: DataFrame) -> None:
    """Disable the enabled versions of rotated names other than the new one."""
    ring = vault.ring.read()
    targets = plan.select("key_name", F.col("new_version").alias("_keep"))
    joined = ring.join(targets, "key_name", "left")
    retire = F.col("key_enabled") & F.col("_keep").isNotNull() & (F.col("key_version") != F.col("_keep"))
    vault.ring.write(joined.select(*[
        F.when(retire, F.lit(False)).otherwise(F.col(c)).alias(c) if c == "key_enabled"
        else F.when(retire, F.current_timestamp()).otherwise(F.col(c)).alias(c)
        if c == "last_modified_time" else F.col(c)
        for c in RING_COLUMNS
    ]))


def rotate_kek(vault: KeyVault, verify: Callable[[KeyVault], None] | None = None,
               stop_after: int | None = None) -> DataFrame:
    """Rotate every key name with a usable active KEK, or resume a rotation.

    ``verify(vault)`` runs after re-wrapping, before old versions are
    disabled (for example a check that every stored cell still decrypts);
    it should raise to halt. ``stop_after`` (1, 2 or 3) stops after that
    stage, as a crash would. Returns the plan.
    """
    spark = vault.spark
    found = _pending(vault)
    if found is None:
        j = f"{vault.root}/rotations/{JOURNAL_PREFIX}{len(_journals(vault)) + 1:06d}"
        rotation_plan(vault.ring.read()).write.parquet(f"{j}/plan")
        plan = spark.read.parquet(f"{j}/plan")
        done = 0
    else:
        j, plan = found
        done = rotation_stage(vault, plan)
    # The journal names the wrapped keys from before the rotation, and records
    # a passed check. Old versions are retired only behind that record, so a
    # failed or interrupted check runs again on the next call.
    started = [n for n in child_names(spark, j) if n.startswith(WRAPPED_BEFORE)]
    before = int(started[0].removeprefix(WRAPPED_BEFORE)) if started else vault.wrapped.current_version()
    if not started:
        write_text_file(spark, f"{j}/{WRAPPED_BEFORE}{before}", "")
    if done < 1:
        _save_new_versions(vault, plan)
        if stop_after == 1:
            return plan
    if done < 2:
        _rewrap(vault, plan)
    if not path_exists(spark, f"{j}/_VERIFIED"):
        _check_rewrapped(vault, before)
        if verify is not None:
            verify(vault)
        write_text_file(spark, f"{j}/_VERIFIED", "passed\n")
    if stop_after in (1, 2):
        return plan
    if done < 3:
        _disable_old(vault, plan)
    if stop_after == 3:
        return plan
    write_text_file(spark, f"{j}/_FINISHED", "done\n")
    return plan
