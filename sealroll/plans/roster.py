"""Roster loads from landed CSV lines: parse, quarantine, dedup, merge, encrypt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from sealroll.functions.crypto import seal
from sealroll.operators.cells import SCOPE_COLUMN, decrypt_columns
from sealroll.plans.deployment import DEFAULT_SCOPE, Deployment
from sealroll.sources.csv_files import load_csv_table
from sealroll.sources.roster_csv import ROSTER_SCHEMA, latest_per_key, line_counts, parse_csv_lines
from sealroll.sources.storage import SnapshotTable, replace_table

# The reference SQL knows lines without stray quotes only; its regular expressions lack lookahead.
_FIELD = r'(?:\s*"(?:[^"]|"")*"\s*|[^,"]*)'
PARSED_COLUMNS = ["file_name", "line_no", "employee_id", "first_name", "last_name", "salary", "unit",
                  "status", "reason"]
ROSTER_COLUMNS = ["employee_id", "first_name", "last_name", "salary", "unit"]
STAFF_FILE_SCHEMA = StructType([*ROSTER_SCHEMA.fields, StructField("updated_at", TimestampType())])
OWNER_FILE_SCHEMA = StructType([
    StructField("manager_id", LongType()),
    StructField("employee_id", LongType()),
    StructField("manager_email", StringType()),
    StructField("assigned_at", TimestampType()),
])


def load_employee_files(spark: SparkSession, roster_files: str, owner_files: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load CSV files into the tables ``staff`` and ``reporting_lines`` below ``folder``.

    The first step of both protection jobs. Each table is replaced whole.
    """
    return (
        load_csv_table(spark, roster_files, STAFF_FILE_SCHEMA, f"{folder}/staff"),
        load_csv_table(spark, owner_files, OWNER_FILE_SCHEMA, f"{folder}/reporting_lines"),
    )


def _load(dep: Deployment) -> DataFrame:
    """Parse once, write ok rows (replacing the roster) and the quarantine.

    Both tables are snapshot tables: a rerun replaces their content.
    """
    parsed = dep.write(parse_csv_lines(dep.table("roster_lines")), "roster_parsed")
    replace_table(parsed.where(F.col("status") == "ok").select(*PARSED_COLUMNS[:7]), dep.path("roster"))
    replace_table(
        parsed.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason"),
        dep.path("roster_quarantine"),
    )
    return parsed


def roster_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse landed roster lines with the fixed schema; quarantine the rest."""
    dep = Deployment(spark, data_dir, "roster_csv_load")
    return _load(dep).select(*PARSED_COLUMNS)


def roster_quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, blank lines, loaded and rejected lines."""
    dep = Deployment(spark, data_dir, "roster_quarantine_report")
    lines = dep.table("roster_lines")
    return line_counts(lines, parse_csv_lines(lines))


def latest_roster_rows(lines: DataFrame) -> DataFrame:
    """Of the landed lines that load, the latest one of each employee."""
    ok = parse_csv_lines(lines).where(F.col("status") == "ok").select(*PARSED_COLUMNS[:7])
    return latest_per_key(ok, "employee_id", ["file_name", "line_no"])


def roster_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One roster row per employee: the latest line delivered."""
    dep = Deployment(spark, data_dir, "roster_dedup")
    return latest_roster_rows(dep.table("roster_lines")).select(*ROSTER_COLUMNS, "file_name", "line_no")


def merge_roster(table: SnapshotTable, winners: DataFrame) -> None:
    """Upsert winners into the roster table as a new snapshot.

    Known employees take the winner's values (NULLs included), new ones
    are inserted, the rest stay. ``origin`` records what the last merge
    that changed a row did, so a rerun with the same winners leaves the
    table as it was.
    """
    current = table.read()
    w = winners.select(*[F.col(c).alias(f"_w_{c}") if c != "employee_id" else F.col(c) for c in ROSTER_COLUMNS])
    j = current.join(w.withColumn("_winner", F.lit(True)), "employee_id", "full")
    has_w = F.col("_winner").isNotNull()
    exists = F.col("origin").isNotNull()
    same = F.lit(True)
    for c in ROSTER_COLUMNS[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"_w_{c}"))
    origin = (
        F.when(~has_w, F.col("origin"))
        .when(~exists, "inserted")
        .when((F.col("origin") == "staff") | ~same, "updated")
        .otherwise(F.col("origin"))
    )
    merged = j.select(
        "employee_id",
        *[F.when(has_w, F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) for c in ROSTER_COLUMNS[1:]],
        origin.alias("origin"),
    )
    table.write(merged)


def roster_merge_into_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deduplicated landed roster into staff."""
    dep = Deployment(spark, data_dir, "roster_merge_into_staff")
    table = SnapshotTable(spark, dep.path("staff"))
    table.write(dep.table("staff").select(*ROSTER_COLUMNS).withColumn("origin", F.lit("staff")))
    winners = dep.write(latest_roster_rows(dep.table("roster_lines")), "roster_winners")
    merge_roster(table, winners)
    return table.read()


def roster_csv_encrypted_load(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Load landed roster lines straight into an encrypted table.

    One pass parses the lines and writes a table partitioned by status:
    accepted rows with salary sealed, and rejected lines for quarantine
    with their raw text sealed too (a line rejected for its id still holds
    a salary). No plaintext salary is ever written.
    """
    dep = Deployment(spark, data_dir, "roster_csv_encrypted_load")
    dep.require_scope(scope)
    key = dep.vault.scope_key(scope)
    parsed = parse_csv_lines(dep.table("roster_lines"))
    rejected = F.col("status") == "rejected"
    sealed = parsed.select(
        *PARSED_COLUMNS[:5],
        seal(F.col("salary"), key["dek"], key["aad"]).alias("salary"),
        "unit",
        F.when(rejected, seal(F.col("line"), key["dek"], key["aad"])).alias("line"),
        "reason",
        "status",
    ).withColumn(SCOPE_COLUMN, F.lit(scope))
    sealed.write.partitionBy("status").parquet(dep.path("roster_encrypted"))
    stored = spark.read.parquet(dep.path("roster_encrypted")).where(F.col("status") == "ok")
    return decrypt_columns(stored, ["salary"], key, on_error="null").select(
        "file_name", "line_no", "employee_id", "first_name", "last_name", "salary", "unit"
    )


def _duck_clean(x: str) -> str:
    t = f"trim({x})"
    return (f"nullif(CASE WHEN {t} LIKE '\"%\"' AND length({t}) >= 2 "
            f"THEN replace(substr({t}, 2, length({t}) - 2), '\"\"', '\"') ELSE {t} END, '')")


def _duck_int(x: str, t: str) -> str:
    return (f"({x} IS NOT NULL AND (NOT regexp_full_match({x}, '[+-]?[0-9]+') "
            f"OR TRY_CAST({x} AS {t}) IS NULL))")


ROSTER_PARSE_SQL = f"""
WITH l AS (SELECT file_name, line_no, line, regexp_replace(line, '\\r$', '') AS t
           FROM roster_lines WHERE line_no > 1),
p AS (SELECT file_name, line_no, regexp_full_match(t, '{_FIELD}(?:,{_FIELD})*') AS shape,
             list_transform(regexp_extract_all(',' || t, ',({_FIELD})', 1), lambda x: {_duck_clean('x')}) AS f
      FROM l WHERE t <> ''),
q AS (SELECT *, CASE WHEN NOT shape THEN 'malformed quoting'
                     WHEN len(f) <> 5 THEN 'expected 5 fields, found ' || len(f)
                     WHEN {_duck_int('f[1]', 'BIGINT')} THEN 'employee_id is not an integer in range'
                     WHEN f[1] IS NULL THEN 'employee_id is empty'
                     WHEN {_duck_int('f[4]', 'INTEGER')} THEN 'salary is not an integer in range' END AS reason
      FROM p),
q2 AS (SELECT *, reason IS NULL AS ok FROM q)
SELECT file_name, line_no,
       CASE WHEN ok THEN CAST(f[1] AS BIGINT) END AS employee_id,
       CASE WHEN ok THEN f[2] END AS first_name, CASE WHEN ok THEN f[3] END AS last_name,
       CASE WHEN ok THEN CAST(f[4] AS INTEGER) END AS salary, CASE WHEN ok THEN f[5] END AS unit,
       CASE WHEN ok THEN 'ok' ELSE 'rejected' END AS status, reason
FROM q2
"""

ROSTER_CSV_LOAD_SQL = ROSTER_PARSE_SQL

ROSTER_QUARANTINE_REPORT_SQL = f"""
WITH p AS ({ROSTER_PARSE_SQL}),
s AS (SELECT file_name, count(*) FILTER (WHERE status = 'ok') AS ok,
             count(*) FILTER (WHERE status = 'rejected') AS rejected FROM p GROUP BY 1)
SELECT r.file_name, count(*) AS lines,
       count(*) FILTER (WHERE r.line_no > 1 AND regexp_replace(r.line, '\\r$', '') = '') AS blank,
       COALESCE(any_value(s.ok), 0) AS ok, COALESCE(any_value(s.rejected), 0) AS rejected
FROM roster_lines r LEFT JOIN s ON r.file_name = s.file_name
GROUP BY r.file_name
"""

ROSTER_DEDUP_SQL = f"""
SELECT employee_id, w.first_name, w.last_name, w.salary, w.unit, w.file_name, w.line_no FROM (
  SELECT employee_id, arg_max({{'first_name': first_name, 'last_name': last_name, 'salary': salary,
         'unit': unit, 'file_name': file_name, 'line_no': line_no}}, (file_name, line_no)) AS w
  FROM ({ROSTER_PARSE_SQL}) WHERE status = 'ok' GROUP BY employee_id)
"""

ROSTER_MERGE_INTO_STAFF_SQL = f"""
WITH w AS ({ROSTER_DEDUP_SQL})
SELECT COALESCE(s.employee_id, w.employee_id) AS employee_id,
       CASE WHEN w.employee_id IS NOT NULL THEN w.first_name ELSE s.first_name END AS first_name,
       CASE WHEN w.employee_id IS NOT NULL THEN w.last_name ELSE s.last_name END AS last_name,
       CASE WHEN w.employee_id IS NOT NULL THEN w.salary ELSE s.salary END AS salary,
       CASE WHEN w.employee_id IS NOT NULL THEN w.unit ELSE s.unit END AS unit,
       CASE WHEN w.employee_id IS NULL THEN 'staff' WHEN s.employee_id IS NULL THEN 'inserted'
            ELSE 'updated' END AS origin
FROM staff s FULL JOIN w ON s.employee_id = w.employee_id
"""

ROSTER_CSV_ENCRYPTED_LOAD_SQL = f"""
SELECT file_name, line_no, employee_id, first_name, last_name, CAST(salary AS VARCHAR) AS salary, unit
FROM ({ROSTER_PARSE_SQL}) WHERE status = 'ok'
"""
