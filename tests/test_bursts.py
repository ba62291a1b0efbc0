"""Burst alerts against a plain reading of each principal's whole log."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.errors import StreamingQueryException

from sealroll.streaming.bursts import burst_alert_stream, read_alerts
from sealroll.streaming.changes import file_stream, land_in_order

START = dt.datetime(2025, 3, 1)
SCHEMA = "session_id long, principal string, started_at timestamp, arrived long"


def made_up_sessions(delay):
    """Sessions with bursts, ties and a principal without a name, up to ``delay`` minutes late."""
    rng = random.Random(3)
    rows = []
    for principal, n in (("hot", 200), ("a", 40), ("A", 13), (None, 40), ("new", 3)):
        minute = 0
        for _ in range(n):
            minute += rng.choice([0, 1, 1, 60, 90, 400]) if rng.random() < 0.5 else 200
            rows.append((len(rows) * 7 % 1009, principal, START + dt.timedelta(minutes=minute), minute + rng.randint(0, delay)))
    return rows


def plain_alerts(rows, burst, history):
    found = set()
    for principal in {r[1] for r in rows}:
        log = sorted((r[2], r[0]) for r in rows if r[1] == principal)
        for i in range(burst - 1, len(log)):
            past = log[: i - burst + 1]
            if len(past) >= history and log[i][0] - log[i - burst + 1][0] < (past[-1][0] - past[0][0]) / (len(past) - 1):
                found.add(log[i][1])
    return found


@pytest.mark.parametrize("files,delay,burst", [(1, 0, 5), (6, 0, 3), (6, 300, 5)])
def test_alerts_do_not_depend_on_batches(spark, scratch_dir, files, delay, burst):
    rows = made_up_sessions(delay)
    want = plain_alerts(rows, burst, 10)
    # A last session, long after all others, lets late ones be judged.
    table = spark.createDataFrame([*rows, (5000, "last", START + dt.timedelta(days=900), 10**7)], SCHEMA)
    feed = file_stream(spark, land_in_order(table, "arrived", scratch_dir, files, ["started_at", "session_id"]), table.schema)
    stops = {0, files - 1}

    def stop(batch_id):
        if batch_id in stops:
            stops.remove(batch_id)
            raise RuntimeError("made-up stop after the write, before the commit")

    def run():
        burst_alert_stream(feed, f"{scratch_dir}/sink", f"{scratch_dir}/ck", burst, lateness=dt.timedelta(minutes=delay), after_write=stop).awaitTermination()

    while stops:
        with pytest.raises(StreamingQueryException):
            run()
    run()
    got = [r.session_id for r in read_alerts(spark, f"{scratch_dir}/sink").collect()]
    assert want and sorted(got) == sorted(want)
