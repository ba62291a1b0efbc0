"""Broadcasts are allowed by rows and by bytes."""

from __future__ import annotations

from pyspark.sql import functions as F

from sealroll.llm.common import small


def test_small_tables_are_bounded_in_both_ways(spark):
    table = spark.range(100).select("id", F.array(F.repeat(F.lit("x"), 1000)).alias("words"))
    marked = lambda df: "ResolvedHint" in df._jdf.queryExecution().analyzed().toString()
    assert marked(small(table))
    assert not marked(small(table, max_rows=99))
    assert marked(small(table, max_rows=100))
    assert not marked(small(table, max_bytes=100_000))
    assert marked(small(table.limit(0)))
