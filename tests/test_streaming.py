"""Streaming sinks: exactly once across restarts, upserts, activity counts."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from sealroll.functions.crypto import unseal
from sealroll.streaming.changes import (
    encrypt_change_stream, file_stream, land_in_order, latest_salary_stream, read_batches, read_latest_salaries,
    read_reader_activity, reader_activity_stream,
)

SCHEMA = ("change_id long, employee_id long, salary int, effective_at timestamp, "
          "ingested_at timestamp, source string")
DEK = hashlib.sha256(b"stream test").hexdigest()[:32]  # a test key, not a real one


def _changes(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(60):
        rows.append((i, i % 7, 1000 + i, t0 + dt.timedelta(days=i), t0 + dt.timedelta(days=i, hours=1), "hris"))
    rows.append((3, 3, 999, t0 + dt.timedelta(days=3), t0 + dt.timedelta(days=70), "hris"))   # re-send
    rows.append((5, 5, 1005, t0 + dt.timedelta(days=5), t0 + dt.timedelta(days=5, hours=1), "hris"))  # repeat
    rows.append((100, 2, 5, t0 + dt.timedelta(days=1), t0 + dt.timedelta(days=80), "manual"))  # late, older
    rows.append((101, 2, None, t0 + dt.timedelta(days=90), t0 + dt.timedelta(days=90), "manual"))
    return spark.createDataFrame(rows, SCHEMA)


def _key(spark):
    return spark.createDataFrame([(DEK, "AAD00000")], "dek string, aad string").select(
        F.struct("dek", "aad").alias("k")).scalar()


def test_encrypt_stream_exactly_once_with_crash(spark, scratch_dir):
    changes = _changes(spark)
    feed = land_in_order(changes, "ingested_at", f"{scratch_dir}/land", 5)
    source = file_stream(spark, feed, changes.schema)
    key = _key(spark)
    fired = []

    def crash(batch_id):
        if batch_id == 1 and not fired:
            fired.append(batch_id)
            raise RuntimeError("made-up crash after the write, before the commit")

    with pytest.raises(StreamingQueryException):
        encrypt_change_stream(source, key, f"{scratch_dir}/sink", f"{scratch_dir}/ck", crash).awaitTermination()
    encrypt_change_stream(source, key, f"{scratch_dir}/sink", f"{scratch_dir}/ck", crash).awaitTermination()
    sink = spark.read.parquet(f"{scratch_dir}/sink")
    assert sink.where(F.col("salary").rlike("^[0-9]+$")).count() == 0
    out = {r.change_id: r for r in sink.select(
        "change_id", "ingested_at", unseal("salary", key["dek"], key["aad"], "raise").alias("s")).collect()}
    assert len(out) == sink.count() == 62
    assert out[3].s == "1003"
    assert out[101].s is None


def test_latest_stream_late_rows(spark, scratch_dir):
    changes = _changes(spark)
    feed = land_in_order(changes, "ingested_at", f"{scratch_dir}/land", 4)
    key = _key(spark)
    latest_salary_stream(file_stream(spark, feed, changes.schema), key, f"{scratch_dir}/t", f"{scratch_dir}/ck").awaitTermination()
    got = read_latest_salaries(spark, f"{scratch_dir}/t").select(
        "employee_id", "change_id", unseal("salary", key["dek"], key["aad"], "raise").alias("s")).collect()
    rows = [r for r in changes.collect() if r.salary is not None]
    want = {}
    for r in rows:
        k = (r.effective_at, r.ingested_at, r.change_id)
        if r.employee_id not in want or k > want[r.employee_id][0]:
            want[r.employee_id] = (k, r.change_id, str(r.salary))
    assert {r.employee_id: (r.change_id, r.s) for r in got} == {e: (v[1], v[2]) for e, v in want.items()}


def test_reader_activity_resumes(spark, scratch_dir):
    t0 = dt.datetime(2024, 3, 1, 22, 0)
    rows = [(i, f"p{i % 3}", t0 + dt.timedelta(hours=3 * i), f"c{i % 2}") for i in range(40)]
    sessions = spark.createDataFrame(rows, "session_id long, principal string, started_at timestamp, client string")
    feed = land_in_order(sessions, "started_at", f"{scratch_dir}/land", 4)
    src = file_stream(spark, feed, sessions.schema)
    q = reader_activity_stream(src, f"{scratch_dir}/sink", f"{scratch_dir}/ck")
    q.awaitTermination()
    again = reader_activity_stream(src, f"{scratch_dir}/sink", f"{scratch_dir}/ck")
    again.awaitTermination()
    got = {(r.day, r.principal): (r.sessions, r.clients) for r in read_reader_activity(spark, f"{scratch_dir}/sink").collect()}
    want = {}
    for _, p, ts, c in rows:
        k = (ts.date(), p)
        n, cs = want.get(k, (0, set()))
        want[k] = (n + 1, cs | {c})
    assert got == {k: (n, len(cs)) for k, (n, cs) in want.items()}


def _crash_once(at):
    fired = []

    def hook(batch_id):
        if batch_id == at and not fired:
            fired.append(batch_id)
            raise RuntimeError("made-up crash after the write, before the commit")
    return hook


def test_latest_stream_resumes_after_crash(spark, scratch_dir):
    changes = _changes(spark)
    feed = land_in_order(changes, "ingested_at", f"{scratch_dir}/land", 4)
    key = _key(spark)
    src = file_stream(spark, feed, changes.schema)
    hook = _crash_once(1)
    with pytest.raises(StreamingQueryException):
        latest_salary_stream(src, key, f"{scratch_dir}/t", f"{scratch_dir}/ck", hook).awaitTermination()
    latest_salary_stream(src, key, f"{scratch_dir}/t", f"{scratch_dir}/ck", hook).awaitTermination()
    got = {r.employee_id: r.change_id for r in read_latest_salaries(spark, f"{scratch_dir}/t").collect()}
    rows = [r for r in changes.collect() if r.salary is not None]
    want = {}
    for r in rows:
        k = (r.effective_at, r.ingested_at, r.change_id)
        if r.employee_id not in want or k > want[r.employee_id][0]:
            want[r.employee_id] = (k, r.change_id)
    assert got == {e: v[1] for e, v in want.items()}


def test_reader_activity_no_double_count_after_crash(spark, scratch_dir):
    t0 = dt.datetime(2024, 3, 1, 22, 0)
    rows = [(i, f"p{i % 3}", t0 + dt.timedelta(hours=3 * i), f"c{i % 2}") for i in range(40)]
    sessions = spark.createDataFrame(rows, "session_id long, principal string, started_at timestamp, client string")
    feed = land_in_order(sessions, "started_at", f"{scratch_dir}/land", 4)
    src = file_stream(spark, feed, sessions.schema)
    hook = _crash_once(2)
    with pytest.raises(StreamingQueryException):
        reader_activity_stream(src, f"{scratch_dir}/sink", f"{scratch_dir}/ck", after_write=hook).awaitTermination()
    reader_activity_stream(src, f"{scratch_dir}/sink", f"{scratch_dir}/ck", after_write=hook).awaitTermination()
    got = {(r.day, r.principal): (r.sessions, r.clients) for r in read_reader_activity(spark, f"{scratch_dir}/sink").collect()}
    want = {}
    for _, p, ts, c in rows:
        k = (ts.date(), p)
        n, cs = want.get(k, (0, set()))
        want[k] = (n + 1, cs | {c})
    assert got == {k: (n, len(cs)) for k, (n, cs) in want.items()}


def test_feed_of_many_files_keeps_order_and_rows(spark, scratch_dir):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 3)
    try:
        changes = _changes(spark).repartition(16)
        feed = land_in_order(changes, "ingested_at", f"{scratch_dir}/land", 4, ("effective_at", "employee_id", "source", "salary"))
        t0 = dt.datetime(2024, 3, 1)
        rows = [(i, f"p{i % 3}", t0 + dt.timedelta(hours=7 * i), f"c{i % 2}") for i in range(90)]
        sessions = spark.createDataFrame(rows, "session_id long, principal string, started_at timestamp, client string")
        visits = land_in_order(sessions.repartition(16), "started_at", f"{scratch_dir}/visits", 4)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    key = _key(spark)
    encrypt_change_stream(file_stream(spark, feed, changes.schema), key, f"{scratch_dir}/sink", f"{scratch_dir}/ck").awaitTermination()
    got = read_batches(spark, f"{scratch_dir}/sink").select("change_id", "ingested_at").collect()
    want = {r.change_id: r[1] for r in changes.groupBy("change_id").agg(F.min("ingested_at")).collect()}
    assert len(got) == len(want) and dict(map(tuple, got)) == want
    reader_activity_stream(file_stream(spark, visits, sessions.schema, 5), f"{scratch_dir}/seen", f"{scratch_dir}/ck2").awaitTermination()
    assert read_reader_activity(spark, f"{scratch_dir}/seen").agg(F.sum("sessions")).first()[0] == 90


@pytest.mark.parametrize("batch", [0, 2])
def test_stop_between_write_and_commit_of_the_sink(spark, scratch_dir, monkeypatch, batch):
    import sealroll.streaming.changes as module

    changes = _changes(spark)
    feed = land_in_order(changes, "ingested_at", f"{scratch_dir}/land", 4)
    run = lambda: encrypt_change_stream(file_stream(spark, feed, changes.schema), _key(spark), f"{scratch_dir}/sink", f"{scratch_dir}/ck").awaitTermination()
    commit, stopped = module.write_text_file, []

    def stop(session, path, text):
        if f"/{batch}." in path and not stopped:
            stopped.append(path)
            raise RuntimeError("made-up stop before the marker is written")
        commit(session, path, text)

    monkeypatch.setattr(module, "write_text_file", stop)
    with pytest.raises(StreamingQueryException):
        run()
    run()
    sink = read_batches(spark, f"{scratch_dir}/sink")
    assert stopped and sink.count() == sink.select("change_id").distinct().count() == 62
