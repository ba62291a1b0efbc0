"""Streaming jobs: encrypted change sink, latest-salary upserts, reader activity.

Every sink is written by ``foreachBatch``. Each attempt at a micro-batch
writes a folder of its own, and an empty marker file named after batch and
attempt commits it. Readers take committed attempts only. Spark replays a
batch whose commit it has not recorded, with the same input and id; a replay
finds the marker and writes nothing, or finds none and writes a new attempt.
So the sinks hold each row exactly once wherever the job stopped. Only offsets
are checkpointed; salaries are encrypted before anything is written.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sealroll.functions.crypto import seal
from sealroll.sources.storage import child_names, stamp_in_name_order, write_text_file

BATCH_COLUMN = "batch_id"
COMMITS = "_committed"
MAX_BROADCAST_IDS = 5_000_000
CHANGE_COLUMNS = ["change_id", "employee_id", "salary", "effective_at", "ingested_at", "source"]


def _committed(spark: SparkSession, sink: str) -> dict[int, str]:
    """Folder of each committed batch."""
    markers = (name.split(".") for name in child_names(spark, f"{sink}/{COMMITS}"))
    return {int(m[0]): f"{sink}/{BATCH_COLUMN}={m[0]}/attempt={m[1]}" for m in markers if len(m) == 2}


def write_batch_once(df: DataFrame, sink: str, batch_id: int) -> None:
    """Write and commit one micro-batch, unless an earlier attempt is committed."""
    spark = df.sparkSession
    if batch_id in _committed(spark, sink):
        return
    attempt = f"a{uuid.uuid4().hex}"
    df.write.parquet(f"{sink}/{BATCH_COLUMN}={batch_id}/attempt={attempt}")
    write_text_file(spark, f"{sink}/{COMMITS}/{batch_id}.{attempt}", "")


def read_batches(spark: SparkSession, sink: str, before: int | None = None) -> DataFrame | None:
    """Rows of the committed batches (with ids under ``before``); None without any."""
    paths = [path for batch, path in sorted(_committed(spark, sink).items()) if before is None or batch < before]
    return spark.read.option("basePath", sink).parquet(*paths).drop("attempt") if paths else None


def arrival_order() -> Column:
    """Earliest ingested_at first; rows arriving together prefer filled values."""
    keys = []
    for c in ["ingested_at", "effective_at", "employee_id", "source", "salary"]:
        keys += [F.col(c).isNull(), F.col(c)]
    return F.struct(*keys)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """Per change_id the earliest-ingested row of a batch (repeats are one)."""
    others = [c for c in CHANGE_COLUMNS if c != "change_id"]
    first = F.min_by(F.struct(*others), arrival_order())
    return batch.groupBy("change_id").agg(first.alias("r")).select(
        "change_id", *[F.col(f"r.{c}").alias(c) for c in others]
    )


def encrypt_change_stream(changes: DataFrame, key: Column, sink: str, checkpoint: str,
                          after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Append each change once, salary encrypted, to ``sink``.

    A change_id is written from its first arriving row; re-sends arriving
    in later batches are dropped by an anti join against the sink's
    earlier batches (only its ``change_id`` column is read). ``key`` is a
    ``(dek, aad)`` struct column, e.g. :meth:`KeyVault.scope_key`.
    ``after_write(batch_id)`` runs after a batch is written and before it
    is committed (a hook for failure drills).
    """
    spark = changes.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = first_arrivals(batch)
        earlier = read_batches(spark, sink, before=batch_id)
        if earlier is not None:
            # The batch is small and the sink large: probe the sink's id
            # column with the batch's ids (broadcast when their number is
            # within bounds) instead of shuffling the whole sink.
            ids = rows.select("change_id")
            ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
            seen = earlier.select("change_id").join(ids, "change_id", "left_semi")
            rows = rows.join(seen, "change_id", "left_anti")
        sealed = rows.withColumn("salary", seal(F.col("salary"), key["dek"], key["aad"]))
        write_batch_once(sealed, sink, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return (
        changes.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def latest_salary_stream(changes: DataFrame, key: Column, table: str, checkpoint: str,
                         after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Upsert each employee's winning change into an encrypted table per batch.

    Each batch writes its per-employee winners (salary encrypted) as a
    delta keyed by batch id; :func:`read_latest_salaries` resolves the
    deltas with the same winner order, so a late row with an older
    effective_at never replaces a newer one.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        order = F.struct("effective_at", "ingested_at", "change_id")
        winners = (
            batch.where(F.col("salary").isNotNull())
            .groupBy("employee_id")
            .agg(F.max_by(F.struct("change_id", "salary", "effective_at", "ingested_at"), order).alias("w"))
            .select("employee_id", "w.change_id", "w.salary", "w.effective_at", "w.ingested_at")
            .withColumn("salary", seal(F.col("salary"), key["dek"], key["aad"]))
        )
        write_batch_once(winners, table, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return (
        changes.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_latest_salaries(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table: per employee the winner over all batch deltas."""
    deltas = read_batches(spark, table)
    order = F.struct("effective_at", "ingested_at", "change_id")
    return deltas.groupBy("employee_id").agg(
        F.max_by(F.struct("change_id", "salary", "effective_at"), order).alias("w")
    ).select("employee_id", "w.change_id", "w.salary", "w.effective_at")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def reader_activity_stream(sessions: DataFrame, sink: str, checkpoint: str,
                           after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Count sessions per (UTC day, principal, client) of every batch.

    Each batch stores its own counts and :func:`read_reader_activity` adds them
    up. So the job keeps no state, and sessions count however late they come.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        day = utc_day(F.col("started_at")).alias("day")
        write_batch_once(batch.groupBy(day, "principal", "client").agg(F.count(F.lit(1)).alias("sessions")), sink, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return (
        sessions.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_reader_activity(spark: SparkSession, sink: str) -> DataFrame:
    """Sessions and distinct clients per (day, principal) over all batches."""
    return read_batches(spark, sink).groupBy("day", "principal").agg(
        F.sum("sessions").alias("sessions"), F.count_distinct("client").alias("clients")
    )


def land_in_order(df: DataFrame, order_col: str, path: str, files: int, ties: Sequence[str] = ()) -> str:
    """Land ``df`` as a file feed in ``order_col`` order, rows alike in it by ``ties``.

    Range partitioning cuts the table into ``files`` ordered ranges, each is
    sorted, and all are written in one distributed pass. File names follow the
    order of ranges and, where a range fills several files, of its rows; each
    file gets a later time than the one before. So a file source that takes the
    oldest files first replays the table in order. Returns the feed folder.
    """
    feed = f"{path}/feed"
    order = [F.col(c).asc_nulls_last() for c in (order_col, *ties)]
    df.repartitionByRange(files, order[0]).sortWithinPartitions(*order).write.parquet(feed)
    stamp_in_name_order(df.sparkSession, feed, int(time.time() * 1000))
    return feed


def file_stream(spark: SparkSession, feed: str, schema, files_per_batch: int = 1) -> DataFrame:
    """Read a landed feed as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(feed)
    )
