"""A payroll deployment for one job run: source tables, run folder, key vault."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.operators.access import join_owners, with_policy
from sealroll.operators.cells import encrypt_by_scope, encrypt_columns, spread
from sealroll.operators.wrapping import KeyVault, wrap_keys
from sealroll.session import new_run_dir
from sealroll.sources.tables import read_table

DEFAULT_SCOPE = "OPS-0001"
# The reader used when a job is run without naming one: the payroll lead,
# who owns the largest share of rows.
DEFAULT_READER = "ops.payroll.lead@corp.example.com"

STAFF_COLUMNS = ["employee_id", "first_name", "last_name", "salary"]


class Deployment:
    """Source tables of ``data_dir`` and a run folder with its own key vault."""

    def __init__(self, spark: SparkSession, data_dir: str, job: str):
        self.spark = spark
        self.data_dir = data_dir
        self.run_dir = new_run_dir(spark, job)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def staff(self) -> DataFrame:
        """The roster as read, spread over the cores for encryption work."""
        return spread(self.table("staff"))

    def path(self, name: str) -> str:
        return f"{self.run_dir}/{name}"

    @cached_property
    def vault(self) -> KeyVault:
        return KeyVault.over_ring(
            self.spark, self.path("keys"), f"{self.data_dir.rstrip('/')}/kek_ring.parquet",
            self.table("dek_material"),
        )

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once under the run folder and read it back."""
        df.write.mode("errorifexists").parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    def require_scope(self, scope: str) -> None:
        """Fail unless ``scope`` gets a usable data key; reads only, so nothing is written before."""
        material = self.table("dek_material").where(F.col("scope") == scope)
        if wrap_keys(material, self.table("kek_ring")).where("stored").isEmpty():
            raise LookupError(f"scope {scope!r} has no data key wrapped under a usable KEK")

    # --- stored tables shared by several jobs -----------------------------

    def encrypted_staff(self, scope: str = DEFAULT_SCOPE, name: str = "payroll_encrypted",
                        columns: list[str] | None = None) -> DataFrame:
        """Staff with salary encrypted under one scope: names in clear."""
        self.require_scope(scope)
        staff = self.staff().select(*(columns or STAFF_COLUMNS))
        enc = encrypt_columns(staff, ["salary"], self.vault.scope_key(scope), scope)
        return self.write(enc, name)

    def policy_rows(self, scope: str = DEFAULT_SCOPE, owners: DataFrame | None = None) -> DataFrame:
        """Staff LEFT JOIN owners, salary encrypted, owners frozen, policy recorded."""
        self.require_scope(scope)
        owners = self.table("reporting_lines") if owners is None else owners
        joined = join_owners(self.staff().select(*STAFF_COLUMNS), owners)
        joined = joined.select(
            "employee_id", "first_name", "last_name", "manager_id", "manager_email", "salary"
        )
        enc = encrypt_columns(joined, ["salary"], self.vault.scope_key(scope), scope)
        return with_policy(enc, "manager_email", ["salary"])

    def policy_table(self, scope: str = DEFAULT_SCOPE, name: str = "payroll_data") -> DataFrame:
        """The protected table, written under the run folder."""
        return self.write(self.policy_rows(scope), name)

    def unit_scoped_rows(self) -> tuple[DataFrame, DataFrame]:
        """Staff salary encrypted under each row's unit scope, plus quarantine."""
        staff = self.staff().select("employee_id", "first_name", "last_name", "salary", "unit")
        return encrypt_by_scope(staff, "unit", self.vault.keys(), ["salary"])

    def unit_scoped_staff(self, name: str = "payroll_by_unit") -> tuple[DataFrame, DataFrame]:
        """Both of these tables, written under the run folder."""
        stored, quarantine = self.unit_scoped_rows()
        return self.write(stored, name), self.write(quarantine, f"{name}_quarantine")

    def owner_joined(self) -> DataFrame:
        """Staff LEFT JOIN reporting_lines, the rows a protected table holds."""
        return join_owners(self.table("staff").select("employee_id"), self.table("reporting_lines"))


def salary_int(col: str = "salary"):
    """Decrypted salary text back to int; anything else gives NULL."""
    return F.col(col).try_cast("int")
