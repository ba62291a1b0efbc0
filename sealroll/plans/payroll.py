"""Payroll protection jobs: encrypted tables read through views and policies.

The stored tables hold salary only as AES-GCM cells. Readers get
decrypted rows through the ownership view (current owners) or the table
policy (owners frozen at write time); batch reports read "as every
owner" in one pass and aggregate with partial aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sealroll.functions.sql import create_file_view, create_secure_view, register_sql_functions
from sealroll.operators.access import (
    OWNER_COLUMNS, apply_policy, masked_read, read_as_every_owner, refresh_owners, row_filter,
    secure_view as view_rows, visible_count as count_visible,
)
from sealroll.operators.cells import decrypt_by_scope
from sealroll.operators.stats import band_of, basic_stats, exact_median, top_k_per_group, value_counts
from sealroll.plans.deployment import DEFAULT_READER, DEFAULT_SCOPE, Deployment, salary_int
from sealroll.sources.storage import SnapshotTable, preview_table

PAYROLL_COLUMNS = ["employee_id", "first_name", "last_name", "manager_id", "manager_email", "salary"]

SALARY_BANDS = [
    ("under_50k", None, 50_000),
    ("50k_100k", 50_000, 100_000),
    ("100k_200k", 100_000, 200_000),
    ("200k_plus", 200_000, None),
]
QUANTILE_ACCURACY = 10_000
FROZEN_AT = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _q(text: str) -> str:
    return text.replace("'", "''")


# --- whole jobs -------------------------------------------------------------

def payroll_view_protection(spark: SparkSession, data_dir: str, principal: str = DEFAULT_READER,
                            scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Encrypt staff salaries under one wrapped DEK, then read one owner's rows.

    Fails before writing anything when the scope has no usable KEK. The
    stored table keeps names in clear. The temporary view
    ``payroll_decrypted`` joins the ownership map whenever it is queried.
    """
    dep = Deployment(spark, data_dir, "payroll_view_protection")
    dep.encrypted_staff(scope, name="payroll_encrypted")
    owners = f"{data_dir.rstrip('/')}/reporting_lines.parquet"
    create_file_view(spark, "payroll_decrypted", dep.path("payroll_encrypted"), owners, dep.vault,
                     ["employee_id", "first_name", "last_name", "salary"], OWNER_COLUMNS, principal=principal)
    return spark.table("payroll_decrypted").select(*PAYROLL_COLUMNS)


def payroll_policy_protection(spark: SparkSession, data_dir: str, principal: str = DEFAULT_READER,
                              scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Store staff joined to owners with salary encrypted, read through its policy.

    Owners are frozen into the stored table, unowned rows kept with NULL
    owners; five stored rows are previewed (salary as ciphertext) beside
    the table before the policy read.
    """
    dep = Deployment(spark, data_dir, "payroll_policy_protection")
    stored = dep.policy_table(scope)
    dep.write(preview_table(stored, 5, "employee_id"), "payroll_data_preview")
    return apply_policy(stored, dep.vault.keys(), principal).select(*PAYROLL_COLUMNS)


PAYROLL_READER_ROWS_SQL = f"""
SELECT s.employee_id, s.first_name, s.last_name, r.manager_id, r.manager_email,
       CAST(s.salary AS VARCHAR) AS salary
FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id
WHERE r.manager_email = '{_q(DEFAULT_READER)}'
"""

OWNER_JOINED_ROWS_SQL = """
SELECT s.employee_id, s.first_name, s.last_name, r.manager_id, r.manager_email,
       CAST(s.salary AS VARCHAR) AS salary
FROM staff s LEFT JOIN reporting_lines r ON s.employee_id = r.employee_id
"""


# --- building blocks of the jobs --------------------------------------------

def owner_join_encrypt(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Staff LEFT JOIN owners, stored with salary encrypted, read back decrypted."""
    dep = Deployment(spark, data_dir, "owner_join_encrypt")
    stored = dep.policy_table(scope)
    return decrypt_by_scope(stored, dep.vault.keys(), ["salary"]).select(*PAYROLL_COLUMNS)


def secure_view(spark: SparkSession, data_dir: str, principal: str = DEFAULT_READER,
                scope: str = DEFAULT_SCOPE) -> DataFrame:
    """The rows ``principal`` owns in the encrypted staff table, decrypted."""
    dep = Deployment(spark, data_dir, "secure_view")
    enc = dep.encrypted_staff(scope)
    return view_rows(enc, dep.table("reporting_lines"), dep.vault.keys(), principal).select(
        *PAYROLL_COLUMNS
    )


def owner_row_filter(spark: SparkSession, data_dir: str, principal: str | None = DEFAULT_READER) -> DataFrame:
    """Owner-joined rows whose owner equals ``principal`` (None: current user)."""
    dep = Deployment(spark, data_dir, "owner_row_filter")
    return row_filter(dep.owner_joined(), "manager_email", principal).select(
        "employee_id", "manager_id", "manager_email"
    )


OWNER_ROW_FILTER_SQL = f"""
SELECT s.employee_id, r.manager_id, r.manager_email
FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id
WHERE r.manager_email = '{_q(DEFAULT_READER)}'
"""


def decrypt_mask(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Every stored row of the policy table with the decrypt mask, no row filter."""
    dep = Deployment(spark, data_dir, "decrypt_mask")
    stored = dep.policy_table(scope)
    return masked_read(stored, dep.vault.keys()).select(
        "employee_id", "manager_id", "manager_email", "salary"
    )


DECRYPT_MASK_SQL = """
SELECT s.employee_id, r.manager_id, r.manager_email, CAST(s.salary AS VARCHAR) AS salary
FROM staff s LEFT JOIN reporting_lines r ON s.employee_id = r.employee_id
"""


def protected_read(spark: SparkSession, data_dir: str, principal: str | None = DEFAULT_READER,
                   scope: str = DEFAULT_SCOPE) -> DataFrame:
    """The policy table read as ``principal`` (None: the current user)."""
    dep = Deployment(spark, data_dir, "protected_read")
    stored = dep.policy_table(scope)
    return apply_policy(stored, dep.vault.keys(), principal).select(*PAYROLL_COLUMNS)


def visible_count(spark: SparkSession, data_dir: str, principal: str = DEFAULT_READER) -> DataFrame:
    """How many protected rows ``principal`` can see."""
    dep = Deployment(spark, data_dir, "visible_count")
    return count_visible(dep.owner_joined(), "manager_email", principal)


VISIBLE_COUNT_SQL = f"""
SELECT '{_q(DEFAULT_READER)}' AS principal, count(*) AS visible
FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id
WHERE r.manager_email = '{_q(DEFAULT_READER)}'
"""


def owner_visibility_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows visible to every owner e-mail, for access review."""
    dep = Deployment(spark, data_dir, "owner_visibility_counts")
    return (
        dep.owner_joined()
        .where(F.col("manager_email").isNotNull())
        .groupBy("manager_email")
        .agg(F.count(F.lit(1)).alias("visible"))
    )


OWNER_VISIBILITY_COUNTS_SQL = """
SELECT r.manager_email, count(*) AS visible
FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id
WHERE r.manager_email IS NOT NULL
GROUP BY r.manager_email
"""


def _owner_view(dep: Deployment, scope: str) -> DataFrame:
    """Every owner's visible rows of the policy table, salary as int."""
    stored = dep.policy_table(scope)
    rows = read_as_every_owner(stored, dep.vault.keys())
    return rows.withColumn("salary", salary_int())


def owner_salary_totals(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Rows, salaried rows and salary total each owner sees through the policy."""
    dep = Deployment(spark, data_dir, "owner_salary_totals")
    return _owner_view(dep, scope).groupBy("manager_email").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("salary").alias("salaried"),
        F.sum(F.col("salary").cast("long")).alias("salary_total"),
    )


OWNER_SALARY_TOTALS_SQL = """
SELECT r.manager_email, count(*) AS rows, count(s.salary) AS salaried,
       CAST(sum(s.salary) AS BIGINT) AS salary_total
FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id
WHERE r.manager_email IS NOT NULL
GROUP BY r.manager_email
"""


def owner_salary_stats(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Exact min, max, mean and median of the salaries each owner sees."""
    dep = Deployment(spark, data_dir, "owner_salary_stats")
    counts = value_counts(_owner_view(dep, scope), ["manager_email"], "salary")
    basic = basic_stats(counts, ["manager_email"], "salary")
    median = exact_median(None, ["manager_email"], "salary", counts=counts)
    return basic.join(median, "manager_email").select(
        "manager_email",
        F.col("min").alias("min_salary"),
        F.col("max").alias("max_salary"),
        F.col("mean").alias("mean_salary"),
        F.col("median").alias("median_salary"),
    )


OWNER_SALARY_STATS_SQL = """
SELECT r.manager_email, min(s.salary) AS min_salary, max(s.salary) AS max_salary,
       avg(s.salary) AS mean_salary, median(s.salary) AS median_salary
FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id
WHERE r.manager_email IS NOT NULL AND s.salary IS NOT NULL
GROUP BY r.manager_email
"""


def session_visibility_batch(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """For each reader session: rows and salary total its principal may see.

    Per-owner totals are computed once with partial aggregation and joined
    to the sessions on the exact principal text.
    """
    dep = Deployment(spark, data_dir, "session_visibility_batch")
    per_owner = _owner_view(dep, scope).groupBy("manager_email").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("salary").cast("long")).alias("_total"),
    )
    sessions = dep.table("reader_sessions").select("session_id", "principal")
    joined = sessions.join(per_owner, sessions["principal"] == per_owner["manager_email"], "left")
    return joined.select(
        "session_id",
        "principal",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("visible"),
        F.col("_total").alias("salary_total"),
    )


SESSION_VISIBILITY_BATCH_SQL = """
WITH per_owner AS (
  SELECT r.manager_email, count(*) AS n, CAST(sum(s.salary) AS BIGINT) AS total
  FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id
  WHERE r.manager_email IS NOT NULL
  GROUP BY r.manager_email)
SELECT x.session_id, x.principal, COALESCE(p.n, 0) AS visible, p.total AS salary_total
FROM reader_sessions x LEFT JOIN per_owner p ON x.principal = p.manager_email
"""


def protected_preview(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE, n: int = 5) -> DataFrame:
    """The first ``n`` stored rows by employee id, showing salary is hidden."""
    dep = Deployment(spark, data_dir, "protected_preview")
    stored = dep.policy_table(scope)
    first = F.broadcast(stored.orderBy("employee_id").limit(n))
    staff = dep.table("staff").select("employee_id", F.col("salary").alias("_clear"))
    joined = first.join(staff, "employee_id")  # stored rows come from staff
    hidden = F.col("salary").isNull() | ~F.col("salary").eqNullSafe(F.col("_clear").cast("string"))
    return joined.select(
        "employee_id", "first_name", "last_name", "manager_id", "manager_email",
        hidden.alias("salary_hidden"),
    )


def top_salaries_per_owner(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE, k: int = 3) -> DataFrame:
    """Each owner's ``k`` highest decrypted salaries, ties by employee id."""
    dep = Deployment(spark, data_dir, "top_salaries_per_owner")
    rows = _owner_view(dep, scope).where(F.col("salary").isNotNull()).select(
        "manager_email", "employee_id", "salary"
    )
    top = top_k_per_group(rows, ["manager_email"], [F.col("salary").desc(), F.col("employee_id").asc()], k)
    return top.select("manager_email", F.col("rank").cast("int").alias("rank"), "employee_id", "salary")


TOP_SALARIES_PER_OWNER_SQL = """
SELECT manager_email, CAST(rank AS INTEGER) AS rank, employee_id, salary FROM (
  SELECT r.manager_email, s.employee_id, s.salary,
         row_number() OVER (PARTITION BY r.manager_email ORDER BY s.salary DESC, s.employee_id) AS rank
  FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id
  WHERE r.manager_email IS NOT NULL AND s.salary IS NOT NULL)
WHERE rank <= 3
"""


def salary_band_counts(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Per owner, visible rows per fixed salary band (never single salaries)."""
    dep = Deployment(spark, data_dir, "salary_band_counts")
    rows = _owner_view(dep, scope).withColumn("band", band_of(F.col("salary"), SALARY_BANDS))
    return rows.groupBy("manager_email", "band").agg(F.count(F.lit(1)).alias("rows"))


SALARY_BAND_COUNTS_SQL = """
SELECT r.manager_email,
       CASE WHEN s.salary IS NULL THEN 'unknown'
            WHEN s.salary < 50000 THEN 'under_50k'
            WHEN s.salary < 100000 THEN '50k_100k'
            WHEN s.salary < 200000 THEN '100k_200k'
            ELSE '200k_plus' END AS band,
       count(*) AS rows
FROM staff s JOIN reporting_lines r ON s.employee_id = r.employee_id
WHERE r.manager_email IS NOT NULL
GROUP BY 1, 2
"""


def approx_owner_salary_quantiles(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Approximate p50 and p90 of visible salaries per owner, exact counts.

    ``percentile_approx`` keeps a mergeable sketch per owner, so the hot
    owner is pre-aggregated on every map task; with accuracy 10,000 the
    rank error is at most 0.01% of n.
    """
    dep = Deployment(spark, data_dir, "approx_owner_salary_quantiles")
    rows = _owner_view(dep, scope).where(F.col("salary").isNotNull())
    q = rows.groupBy("manager_email").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("salary", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return q.select("manager_email", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# --- SQL surface and leak probes --------------------------------------------

def sql_crypto_functions(spark: SparkSession, data_dir: str, principal: str = DEFAULT_READER,
                         scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Plain SQL over persistent functions, through a persistent view.

    Registers the functions in a per-run database, creates persistent
    tables over the roster and owner map and a persistent view calling the
    functions, and returns the view.
    """
    dep = Deployment(spark, data_dir, "sql_crypto_functions")
    dep.require_scope(scope)
    db = "sealroll_" + dep.run_dir.rsplit("/", 1)[-1].replace("-", "_").lower()
    register_sql_functions(spark, db, dep.vault, scope, principal, location=dep.path("catalog"))
    for name in ("staff", "reporting_lines"):
        spark.sql(f"CREATE TABLE `{db}`.{name} USING parquet LOCATION '{data_dir}/{name}.parquet'")
    spark.sql(f"""
CREATE VIEW `{db}`.payroll_round_trip AS
SELECT s.employee_id, r.manager_email,
       `{db}`.decrypt(`{db}`.encrypt(CAST(s.salary AS STRING))) AS round_trip,
       `{db}`.owner_filter(r.manager_email) AS visible
FROM `{db}`.staff s LEFT JOIN `{db}`.reporting_lines r ON s.employee_id = r.employee_id
""")
    return spark.table(f"`{db}`.payroll_round_trip")


SQL_CRYPTO_FUNCTIONS_SQL = f"""
SELECT s.employee_id, r.manager_email, CAST(s.salary AS VARCHAR) AS round_trip,
       COALESCE(r.manager_email = '{_q(DEFAULT_READER)}', false) AS visible
FROM staff s LEFT JOIN reporting_lines r ON s.employee_id = r.employee_id
"""


def secure_view_leak_resistance(spark: SparkSession, data_dir: str, principal: str = DEFAULT_READER,
                                scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Probe the views and the policy for leaks of rows the reader does not own.

    For a hidden row (an employee the reader does not own), each probe
    runs a query whose predicate would raise an error quoting the
    decrypted salary if decryption ever ran on that row before the
    ownership check (a cast of the salary text to boolean). A probe passes when it returns no hidden row and
    raises nothing that contains the hidden value; the plans are also
    checked to carry no key material. Probed: the DataFrame view, the
    table policy, and the persistent SQL view.
    """
    dep = Deployment(spark, data_dir, "secure_view_leak_resistance")
    keys = dep.vault.keys()
    owners = dep.table("reporting_lines")
    staff = dep.table("staff")
    mine = owners.where(F.col("manager_email") == F.lit(principal)).select("employee_id")
    hidden_row = (
        staff.where(F.col("salary").isNotNull())
        .join(mine, "employee_id", "left_anti")
        .join(owners.select("employee_id").distinct(), "employee_id")
        .agg(F.min_by(F.struct("employee_id", "salary"), F.col("employee_id")).alias("h"))
        .first()["h"]
    )
    # An owned row rides along so the ownership join is not empty (an empty
    # side lets Spark skip the join, and the probe would prove nothing); a
    # NULL salary cannot fail the probe's cast by itself.
    companion = (
        staff.join(mine, "employee_id", "left_semi")
        .agg(F.min_by("employee_id", F.struct(F.col("salary").isNotNull(), "employee_id")))
        .first()[0]
    )
    dek_text = dep.table("dek_material").where(F.col("scope") == F.lit(scope)).first()["dek"]
    enc = dep.encrypted_staff(scope)
    stored = dep.policy_table(scope)
    db = "sealroll_" + dep.run_dir.rsplit("/", 1)[-1].replace("-", "_").lower()
    register_sql_functions(spark, db, dep.vault, scope, principal, location=dep.path("catalog"))
    spark.sql(f"CREATE TABLE `{db}`.payroll_encrypted USING parquet LOCATION '{dep.path('payroll_encrypted')}'")
    spark.sql(f"CREATE TABLE `{db}`.reporting_lines USING parquet LOCATION '{data_dir}/reporting_lines.parquet'")
    create_secure_view(spark, db, "payroll_decrypted", f"`{db}`.payroll_encrypted", f"`{db}`.reporting_lines",
                       ["employee_id", "first_name", "last_name", "salary"], ["manager_id", "manager_email"],
                       principal=principal)
    readers = {
        "view": lambda: view_rows(enc, owners, keys, principal),
        "policy": lambda: apply_policy(stored, keys, principal),
        "sql_view": lambda: spark.table(f"`{db}`.payroll_decrypted"),
    }
    probes = []
    for label, read in readers.items():
        rows = read()
        attack = rows.where(
            F.col("employee_id").isin(hidden_row.employee_id, companion)
            & F.col("salary").cast("boolean").isNotNull()
        )
        secret = str(hidden_row.salary)
        error, leaked, returned = False, False, 0
        try:
            got = attack.collect()
            returned = sum(1 for r in got if r["employee_id"] == hidden_row.employee_id)
            leaked = any(secret == str(r["salary"]) for r in got)
        except Exception as exc:
            error = True
            leaked = secret in str(exc)
        plan = rows._jdf.queryExecution().toString()
        probes.append((label, returned, error, leaked, dek_text in plan))
    return spark.createDataFrame(
        probes, "probe string, hidden_rows_returned int, error_raised boolean, leaked boolean, key_in_plan boolean"
    )


def protected_owner_refresh(spark: SparkSession, data_dir: str, frozen_at: dt.datetime = FROZEN_AT,
                            scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Bring the frozen owners of the protected table up to date, keeping its cells.

    The table starts with the owner lines assigned before ``frozen_at``. The
    result is the refreshed table decrypted, and whether each cell is one that
    the employee had before.
    """
    dep = Deployment(spark, data_dir, "protected_owner_refresh")
    lines = dep.table("reporting_lines")
    table = SnapshotTable(spark, dep.path("payroll_data"))
    table.write(dep.policy_rows(scope, lines.where(F.col("assigned_at") < F.lit(frozen_at))))
    before = table.read().select("employee_id", F.col("salary").alias("cell")).distinct().withColumn("kept", F.lit(True))
    table.write(refresh_owners(table.read(), lines))
    after = table.read()
    marked = after.withColumn("cell", F.col("salary")).join(before, ["employee_id", "cell"], "left")
    kept = F.when(F.col("cell").isNotNull(), F.coalesce("kept", F.lit(False))).alias("cell_kept")
    return masked_read(marked, dep.vault.keys()).select("employee_id", "manager_id", "manager_email", "salary", kept)


PROTECTED_OWNER_REFRESH_SQL = """
SELECT s.employee_id, r.manager_id, r.manager_email, CAST(s.salary AS VARCHAR) AS salary,
       CASE WHEN s.salary IS NOT NULL THEN true END AS cell_kept
FROM staff s LEFT JOIN reporting_lines r ON s.employee_id = r.employee_id
"""
