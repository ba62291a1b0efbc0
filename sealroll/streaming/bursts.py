"""Alerts about readers who open payroll far more often than they used to."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from sealroll.streaming.changes import BATCH_COLUMN, read_batches, write_batch_once

SESSION = ["session_id", "principal", "started_at"]


def burst_alert_stream(sessions: DataFrame, sink: str, checkpoint: str, burst: int = 5, history: int = 10,
                       lateness: dt.timedelta = dt.timedelta(0),
                       after_write: Callable[[int], None] | None = None) -> StreamingQuery:
    """Write an alert for each session that ends a burst.

    A principal's last ``burst`` sessions are a burst when they lie closer
    together than two sessions usually did before them, on average over at least
    ``history`` earlier ones. The sink of a batch holds its alerts and all that
    the next batch needs: the last ``burst`` sessions of every principal, their
    numbers, and when the first one was. So alerts and state commit together.

    A session is judged once one that started ``lateness`` after it has arrived,
    and so in its right place if it is at most that late. Later ones are judged
    among the last sessions of their principal. ``after_write(batch_id)`` runs
    after a batch is written and before it is committed.
    """
    if burst < 2 or history < 2:
        raise ValueError("A burst and a history need two sessions or more")
    spark = sessions.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SESSION, F.lit(None).cast("long").alias("position"), F.lit(None).cast("timestamp").alias("first_at"))
        earlier = read_batches(spark, sink, before=batch_id)
        if earlier is not None:
            last = earlier.where((F.col(BATCH_COLUMN) == batch_id - 1) & (F.col("recent") | F.col("waiting")))
            rows = rows.unionByName(last.select(rows.columns))
        newest = rows.agg(F.max("started_at")).first()[0]
        due = F.col("position").isNotNull() | (F.col("started_at") <= F.lit(newest) - F.lit(lateness))
        waiting = rows.where(~due).withColumn("waiting", F.lit(True))
        judged = _judge(rows.where(due), burst, history).where("alert OR recent")
        write_batch_once(judged.unionByName(waiting, allowMissingColumns=True), sink, batch_id)
        if after_write is not None:
            after_write(batch_id)

    return (
        sessions.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _judge(rows: DataFrame, burst: int, history: int) -> DataFrame:
    """Number the sessions on from those with a ``position`` and compare each new one's burst with its past."""
    whole = Window.partitionBy("principal")
    ordered = whole.orderBy("started_at", "session_id")
    place = F.row_number().over(ordered)
    micros = F.unix_micros("started_at")
    rows = rows.select(
        *SESSION,
        F.col("position").isNull().alias("new"),
        (F.coalesce(F.min("position").over(whole), F.lit(1)) - 1 + place).alias("position"),
        F.least(F.min("first_at").over(whole), F.min("started_at").over(whole)).alias("first_at"),
        (F.count(F.lit(1)).over(whole) - place < burst).alias("recent"),
        (micros - F.lag(micros, burst - 1).over(ordered)).alias("burst_micros"),
        F.lag(micros, burst).over(ordered).alias("past_end"),
    )
    past, gaps = F.col("past_end") - F.unix_micros("first_at"), F.col("position") - burst - 1
    alert = F.col("new") & (gaps + 1 >= history) & (F.col("burst_micros") * gaps < past)
    return rows.select(
        *SESSION,
        "position",
        "first_at",
        "recent",
        F.lit(False).alias("waiting"),
        F.coalesce(alert, F.lit(False)).alias("alert"),
        (F.col("burst_micros") / 1e6).alias("burst_seconds"),
        F.when(gaps > 0, past / 1e6 / gaps).alias("usual_gap_seconds"),
    )


def read_alerts(spark: SparkSession, sink: str) -> DataFrame:
    """All alerts written so far."""
    return read_batches(spark, sink).where("alert").select(*SESSION, "burst_seconds", "usual_gap_seconds")
