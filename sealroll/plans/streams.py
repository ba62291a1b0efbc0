"""Streaming jobs over the change feed and the session log, run to completion.

Each job lands its source table as an ordered file feed (ingestion or
start time), streams it with a few files per micro-batch, and returns the
sink's final content read back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException

from sealroll.operators.cells import decrypt_columns
from sealroll.plans.deployment import DEFAULT_SCOPE, Deployment
from sealroll.sources.storage import replace_table
from sealroll.streaming.bursts import burst_alert_stream, read_alerts
from sealroll.streaming.changes import (
    encrypt_change_stream, file_stream, first_arrivals, land_in_order, latest_salary_stream, read_batches, read_latest_salaries,
    read_reader_activity, reader_activity_stream,
)

#: Fewest micro-batches that a landed table is replayed in, the most rows of one file of it, and the most files of a batch.
BATCHES = 8
FILE_ROWS = 500_000
BATCH_FILES = 32


def _feed(dep: Deployment, table: str, order_col: str, ties: Sequence[str] = ()) -> DataFrame:
    """A table as an ordered stream; files grow in number with the table, not in size."""
    source = dep.table(table)
    files = BATCHES * math.ceil(max(1, source.count()) / (BATCHES * FILE_ROWS))
    feed = land_in_order(source, order_col, dep.path(f"{table}_landing"), files, ties)
    return file_stream(dep.spark, feed, source.schema, min(files // BATCHES, BATCH_FILES))


#: Order of changes that arrived together, as in ``arrival_order``.
CHANGE_TIES = ("effective_at", "employee_id", "source", "salary")


def _decrypted_sink(dep: Deployment, sink: str, key) -> DataFrame:
    stored = read_batches(dep.spark, sink)
    return decrypt_columns(stored, ["salary"], key, on_error="null").select(
        "change_id", "employee_id", "effective_at", "ingested_at", "source", "salary"
    )


def salary_change_stream_encrypt(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Stream the change feed into an encrypted sink, each change once."""
    dep = Deployment(spark, data_dir, "salary_change_stream_encrypt")
    dep.require_scope(scope)
    key = dep.vault.scope_key(scope)
    sink, ckpt = dep.path("changes_encrypted"), dep.path("changes_checkpoint")
    encrypt_change_stream(_feed(dep, "salary_changes", "ingested_at", CHANGE_TIES), key, sink, ckpt).awaitTermination()
    return _decrypted_sink(dep, sink, key)


FIRST_ARRIVALS_SQL = """
SELECT change_id, r.employee_id, r.effective_at, r.ingested_at, r.source,
       CAST(r.salary AS VARCHAR) AS salary FROM (
  SELECT change_id,
         arg_min({'employee_id': employee_id, 'effective_at': effective_at, 'ingested_at': ingested_at,
                  'source': source, 'salary': salary},
                 (ingested_at IS NULL, ingested_at, effective_at IS NULL, effective_at,
                  employee_id IS NULL, employee_id, source IS NULL, source, salary IS NULL, salary)) AS r
  FROM salary_changes GROUP BY change_id)
"""

SALARY_CHANGE_STREAM_ENCRYPT_SQL = FIRST_ARRIVALS_SQL


def salary_change_stream_latest(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE) -> DataFrame:
    """Keep each employee's latest salary, encrypted, upserted per micro-batch."""
    dep = Deployment(spark, data_dir, "salary_change_stream_latest")
    dep.require_scope(scope)
    key = dep.vault.scope_key(scope)
    deltas, ckpt = dep.path("latest_salary_deltas"), dep.path("latest_checkpoint")
    latest_salary_stream(_feed(dep, "salary_changes", "ingested_at", CHANGE_TIES), key, deltas, ckpt).awaitTermination()
    latest = replace_table(read_latest_salaries(spark, deltas), dep.path("latest_salary"))
    return decrypt_columns(latest, ["salary"], key, restore_types=True).select(
        "employee_id", "change_id", F.col("salary").try_cast("int").alias("salary"), "effective_at"
    )


def reader_daily_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and distinct clients per principal and UTC day, from a stream."""
    dep = Deployment(spark, data_dir, "reader_daily_activity_stream")
    sink, ckpt = dep.path("reader_activity"), dep.path("reader_activity_checkpoint")
    reader_activity_stream(_feed(dep, "reader_sessions", "started_at"), sink, ckpt).awaitTermination()
    return read_reader_activity(spark, sink)


READER_DAILY_ACTIVITY_STREAM_SQL = """
SELECT CAST(timezone('UTC', started_at) AS DATE) AS day, principal, count(*) AS sessions,
       count(DISTINCT client) AS clients
FROM reader_sessions GROUP BY 1, 2
"""


def reader_burst_alerts(spark: SparkSession, data_dir: str, burst: int = 5, history: int = 10) -> DataFrame:
    """Sessions that end a burst of payroll reading unlike the reader's own past."""
    dep = Deployment(spark, data_dir, "reader_burst_alerts")
    sink, ckpt = dep.path("alerts"), dep.path("alerts_checkpoint")
    burst_alert_stream(_feed(dep, "reader_sessions", "started_at", ["session_id"]), sink, ckpt, burst, history).awaitTermination()
    return read_alerts(spark, sink)


READER_BURST_ALERTS_SQL = """
WITH s AS (
  SELECT session_id, principal, started_at, epoch_us(started_at) AS t, row_number() OVER w AS r,
         epoch_us(first_value(started_at) OVER w) AS t0,
         lag(epoch_us(started_at), 4) OVER w AS burst_start, lag(epoch_us(started_at), 5) OVER w AS past_end
  FROM reader_sessions WINDOW w AS (PARTITION BY principal ORDER BY started_at, session_id))
SELECT session_id, principal, started_at, (t - burst_start) / 1e6 AS burst_seconds,
       (past_end - t0) / 1e6 / (r - 6) AS usual_gap_seconds
FROM s WHERE r - 5 >= 10 AND (t - burst_start) * (r - 6) < past_end - t0
"""


class _Crash(RuntimeError):
    pass


def stream_encrypt_exactly_once(spark: SparkSession, data_dir: str, scope: str = DEFAULT_SCOPE,
                                crash_batches: tuple[int, ...] | None = None) -> DataFrame:
    """Kill the encrypted change stream mid-run, restart it, and audit the sink.

    The job is killed during two micro-batches, drawn at random unless
    ``crash_batches`` names them, each time after the batch's output is
    written and before Spark commits the batch, the moment at which a
    replay could duplicate rows. After the restarts the sink must hold
    exactly one row per change_id, equal to the first arrival of each
    change. Returns one row with the kills and the checks.
    """
    import random

    dep = Deployment(spark, data_dir, "stream_encrypt_exactly_once")
    dep.require_scope(scope)
    key = dep.vault.scope_key(scope)
    sink, ckpt = dep.path("changes_encrypted"), dep.path("changes_checkpoint")
    source = _feed(dep, "salary_changes", "ingested_at", CHANGE_TIES)
    if crash_batches is None:
        crash_batches = tuple(sorted(random.sample(range(BATCHES // 2), 2)))
    crashes = set(crash_batches)
    fired = set()

    def after_write(batch_id: int) -> None:
        if batch_id in crashes and batch_id not in fired:
            fired.add(batch_id)
            raise _Crash(f"drill: stop during batch {batch_id}")

    restarts = 0
    while True:
        query = encrypt_change_stream(source, key, sink, ckpt, after_write=after_write)
        try:
            query.awaitTermination()
            break
        except StreamingQueryException:
            restarts += 1
            if restarts > len(crashes):
                raise
    got = _decrypted_sink(dep, sink, key)
    want = first_arrivals(dep.table("salary_changes")).select(
        "change_id", "employee_id", "effective_at", "ingested_at", "source",
        F.col("salary").cast("string").alias("salary"),
    )
    rows = got.agg(F.count(F.lit(1))).scalar()
    ids = got.agg(F.countDistinct("change_id")).scalar()
    want_rows = want.agg(F.count(F.lit(1))).scalar()
    missing = want.exceptAll(got).agg(F.count(F.lit(1))).scalar()
    extra = got.exceptAll(want).agg(F.count(F.lit(1))).scalar()
    report = got.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(",".join(str(b) for b in sorted(fired))).alias("killed_batches"),
        F.lit(restarts).alias("restarts"),
        rows.alias("rows"),
        want_rows.alias("want_rows"),
        (rows - ids).alias("duplicates"),
        missing.alias("missing"),
        extra.alias("extra"),
    )
    return report.withColumn(
        "exactly_once",
        (F.col("rows") == F.col("want_rows")) & (F.col("duplicates") == 0)
        & (F.col("missing") == 0) & (F.col("extra") == 0),
    )
