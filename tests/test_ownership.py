"""Reporting-tree closure and owner reports against brute force."""

from __future__ import annotations

import random
from collections import deque

from pyspark.sql import functions as F

from sealroll.operators.ownership import (
    email_issue, reachable_from, span_of_control, transitive_closure,
)


def _edges(seed=3):
    rng = random.Random(seed)
    edges = {(rng.randint(0, 40), rng.randint(0, 60)) for _ in range(120)}
    edges |= {(5, 5), (7, 8), (8, 7)}  # a self-loop and a two-node cycle
    return sorted(edges)


def _bfs(edges, start):
    adj = {}
    for m, e in edges:
        adj.setdefault(m, []).append(e)
    dist, q = {}, deque((e, 1) for e in adj.get(start, []))
    while q:
        node, d = q.popleft()
        if node in dist:
            continue
        dist[node] = d
        q.extend((n, d + 1) for n in adj.get(node, []))
    return dist


def test_closure_matches_bfs(spark, scratch_dir):
    edges = _edges()
    df = spark.createDataFrame(edges, "manager_id long, employee_id long")
    got = {(r.manager_id, r.employee_id): r.depth for r in transitive_closure(spark, df, f"{scratch_dir}/c").collect()}
    want = {}
    for m in {m for m, _ in edges}:
        for e, d in _bfs(edges, m).items():
            want[(m, e)] = d
    assert got == want
    spans = {r.manager_id: (r.direct, r.total) for r in span_of_control(
        spark.createDataFrame([(m, e, d) for (m, e), d in got.items()], "manager_id long, employee_id long, depth int")
    ).collect()}
    assert spans[5][1] == len(_bfs(edges, 5))


def test_reachable_from_roots(spark, scratch_dir):
    edges = _edges(9)
    df = spark.createDataFrame(edges, "manager_id long, employee_id long")
    roots = spark.createDataFrame([(7,), (12,)], "manager_id long")
    got = {r.employee_id: r.depth for r in reachable_from(spark, df, roots, f"{scratch_dir}/r").collect()}
    want = {}
    for root in (7, 12):
        for e, d in _bfs(edges, root).items():
            want[e] = min(d, want.get(e, d))
    assert got == want


def test_email_issue(spark):
    # Made-up owner e-mails with the anomalies the report must catch.
    emails = [None, " a@x.com", "a@x.com\t", "A@x.com", "a@x.com"]
    df = spark.createDataFrame([(e,) for e in emails], "e string")
    got = [r[0] for r in df.select(email_issue(F.col("e"))).collect()]
    assert got == ["null", "padded", "padded", "case", None]
