"""Envelope keys: wrapping data keys (DEKs) under KEKs, and unwrapping them.

A *scope* (a business unit, tenant or column) owns one DEK triple
``(dek, iv, aad)``: the AES key of its cells, the IV of the legacy
fixed-IV format and the associated data bound into every cell. Only the
wrapped form is stored, one row per scope::

    scope, key_name, key_version, wrapped_dek, wrapped_iv, wrapped_aad

recording the KEK version that wrapped it, so unwrapping never depends on
which version happens to be active and a rotation can be resumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sealroll.functions.crypto import derived_pads, deterministic_iv_pads, key_usable, unwrap, wrap
from sealroll.operators.keyring import RING_COLUMNS, active_kek_rows
from sealroll.sources.storage import SnapshotTable

WRAPPED_COLUMNS = ["scope", "key_name", "key_version", "wrapped_dek", "wrapped_iv", "wrapped_aad"]
MATERIAL_PARTS = ("dek", "iv", "aad")
IV_TEXT_BYTES = 12


def wrap_keys(material: DataFrame, ring: DataFrame) -> DataFrame:
    """Wrap each scope's material under its name's active, usable KEK.

    Returns one row per material row with the wrapped columns and
    ``stored`` (false, with NULL ``key_version``, when no usable KEK
    exists). Wrapping draws random IVs: write the result once.
    """
    active = active_kek_rows(ring).where(F.col("usable")).select(
        "key_name", F.col("key_version").alias("_kek_version"), F.col("key").alias("_kek")
    )
    joined = material.join(active, "key_name", "left")
    stored = F.col("_kek").isNotNull()
    return joined.select(
        "scope",
        "key_name",
        F.col("_kek_version").cast("int").alias("key_version"),
        *[F.when(stored, wrap(part, F.col("_kek"))).alias(f"wrapped_{part}") for part in MATERIAL_PARTS],
        stored.alias("stored"),
    )


def _enabled_versions(ring: DataFrame) -> DataFrame:
    """One enabled row per (key_name, key_version), the highest id winning."""
    order = Window.partitionBy("key_name", "key_version").orderBy(F.col("id").desc())
    return (
        ring.where(F.col("key_enabled"))
        .withColumn("_n", F.row_number().over(order))
        .where(F.col("_n") == 1)
        .select("key_name", "key_version", F.col("key").alias("_kek"))
    )


def unwrap_keys(wrapped: DataFrame, ring: DataFrame, strict: bool = True) -> DataFrame:
    """Unwrap stored material with the enabled KEK version recorded beside it.

    Strict unwrapping fails the job when the version is missing or disabled,
    or when the KEK does not open the material; it never returns wrong
    material. ``strict=False`` gives NULLs instead.
    """
    joined = wrapped.join(_enabled_versions(ring), ["key_name", "key_version"], "left")
    kek = F.col("_kek")
    if strict:
        kek = F.when(
            kek.isNull(),
            F.raise_error(F.lit("no enabled key-encryption key for a stored wrapped key")),
        ).otherwise(kek)
    return joined.select(
        "scope", "key_name", "key_version",
        *[unwrap(f"wrapped_{part}", kek, strict=strict).alias(part) for part in MATERIAL_PARTS],
    )


def material_status(material: DataFrame, ring: DataFrame) -> DataFrame:
    """Status of every scope's material and KEK before encryption.

    ``status`` is the first of ``no_kek``, ``no_active_kek``, ``bad_kek``,
    ``bad_material`` that applies, else ``ok``.
    """
    names = ring.select("key_name").distinct().withColumn("_known", F.lit(True))
    active = active_kek_rows(ring).select("key_name", F.col("usable").alias("_kek_usable"))
    m = material.join(names, "key_name", "left").join(active, "key_name", "left")
    status = (
        F.when(F.col("_known").isNull(), "no_kek")
        .when(F.col("_kek_usable").isNull(), "no_active_kek")
        .when(~F.col("_kek_usable"), "bad_kek")
        .when(~key_usable("dek") | (F.coalesce(F.octet_length("iv"), F.lit(0)) != IV_TEXT_BYTES),
              "bad_material")
        .otherwise("ok")
    )
    return m.select("scope", "key_name", status.alias("status"))


class KeyVault:
    """The key ring and the wrapped-key table of one deployment.

    Both live as snapshot tables under ``root``; nothing here ever stores
    an unwrapped key. ``keys()`` is a lazy DataFrame of unwrapped material
    that only exists inside query execution.
    """

    def __init__(self, spark: SparkSession, root: str, ring_base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ring = SnapshotTable(spark, f"{self.root}/keyring", base=ring_base)
        self.wrapped = SnapshotTable(spark, f"{self.root}/wrapped_keys")

    @classmethod
    def create(cls, spark: SparkSession, root: str, ring: DataFrame,
               material: DataFrame) -> KeyVault:
        """Import a key ring (copied) and wrap every scope's material under it."""
        vault = cls(spark, root)
        vault.ring.write(ring.select(*RING_COLUMNS))
        vault.provision(material)
        return vault

    @classmethod
    def over_ring(cls, spark: SparkSession, root: str, ring_path: str,
                  material: DataFrame) -> KeyVault:
        """A vault whose first ring snapshot is the Parquet table at ``ring_path``.

        The ring is used in place, never modified; changes to it are
        written as new snapshots under ``root``.
        """
        vault = cls(spark, root, ring_base=ring_path)
        vault.provision(material)
        return vault

    def provision(self, material: DataFrame) -> None:
        """Wrap material under the active KEKs and store the wrapped rows."""
        wrapped = wrap_keys(material, self.ring.read())
        self.wrapped.write(wrapped.where(F.col("stored")).select(*WRAPPED_COLUMNS))

    def keys(self, strict: bool = True) -> DataFrame:
        """Unwrapped ``scope, key_name, key_version, dek, iv, aad`` (lazy)."""
        return unwrap_keys(self.wrapped.read(), self.ring.read(), strict=strict)

    def scope_key(self, scope: str, with_iv_pads: bool = False) -> Column:
        """Struct ``(dek, iv, aad)`` of one scope, as a scalar subquery.

        The key never appears as a literal in a plan. NULL when the scope
        has no stored key; call :meth:`require_scope` before writing.
        ``with_iv_pads`` adds the HMAC blocks of the deterministic-IV key,
        computed once inside the subquery.
        """
        fields = [F.col("dek"), F.col("iv"), F.col("aad")]
        if with_iv_pads:
            fields.append(deterministic_iv_pads(F.col("dek")).alias("iv_pads"))
        return (
            self.keys()
            .where(F.col("scope") == F.lit(scope))
            .select(F.struct(*fields).alias("k"))
            .scalar()
        )

    def derived_key(self, scope: str, label: str) -> Column:
        """HMAC blocks of a sub-key of one scope for one purpose, as a scalar subquery.

        It depends on the data key alone, so it survives new key-encryption keys.
        """
        return self.keys().where(F.col("scope") == F.lit(scope)).select(derived_pads(F.col("dek"), label).alias("k")).scalar()

    def require_scope(self, scope: str) -> None:
        """Fail unless ``scope`` has a stored, unwrappable data key."""
        found = self.wrapped.read().where(F.col("scope") == F.lit(scope)).limit(1).count()
        if found == 0:
            raise LookupError(f"scope {scope!r} has no data key wrapped under a usable KEK")
