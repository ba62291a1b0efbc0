"""Distributed statistics against brute force, with one hot group."""

from __future__ import annotations

import random
import statistics

from pyspark.sql import functions as F

from sealroll.operators.stats import band_of, exact_median, top_k_per_group


def _rows(seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(4000):
        g = "hot" if rng.random() < 0.4 else f"g{rng.randint(0, 30)}"
        v = None if rng.random() < 0.05 else rng.choice([rng.randint(-5000, 400000), 28000, 28000])
        rows.append((g, i % 97, v))
    rows += [("single", 1, 5), ("pair", 1, 10), ("pair", 2, 11), ("nulls", 1, None)]
    rows += rows[:50]  # exact repeats
    return rows


import pytest


@pytest.mark.parametrize("value_type", ["int", "double"])
def test_exact_median(spark, value_type):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, e int, v int").withColumn("v", F.col("v").cast(value_type))
    got = {r.g: r.median for r in exact_median(df, ["g"], "v").collect()}
    groups = {}
    for g, _, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g] == statistics.median(vals), g


@pytest.mark.parametrize("threshold", ["1000", "1"])
def test_top_k_per_group(spark, threshold):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "g string, e int, v int").where("v IS NOT NULL")
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", threshold)
    try:
        top = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("e").asc()], 3).cache()
        top.count()
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    got = {}
    for r in top.collect():
        got.setdefault(r.g, []).append((r.rank, r.v, r.e))
    want = {}
    for g, e, v in rows:
        if v is not None:
            want.setdefault(g, []).append((-v, e))
    for g, vals in want.items():
        best = sorted(vals)[:3]
        assert [(rank, v, e) for rank, v, e in sorted(got[g])] == [(i + 1, -nv, e) for i, (nv, e) in enumerate(best)]


def test_bands(spark):
    df = spark.createDataFrame([(None,), (49999,), (50000,), (99999,), (100000,), (200000,)], "v int")
    bands = [("low", None, 50000), ("mid", 50000, 100000), ("high", 100000, None)]
    got = [r[0] for r in df.select(band_of(F.col("v"), bands)).collect()]
    assert got == ["unknown", "low", "mid", "mid", "high", "high"]
