"""Removal of repeated runs of lines by a suffix array over line numbers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sealroll.llm.common import Stages


def _ranked(suffixes: DataFrame, stages: Stages) -> DataFrame:
    """Rank the suffixes by their pair ``a``, ``b``; drop those whose pair is unique.

    Equal pairs get one rank, and ranks ascend with the pairs: partitions of a
    sorted table follow each other in order, and so do the numbers given there.
    A suffix whose beginning occurs once can't be part of a repeated run.
    """
    pairs = suffixes.groupBy("a", "b").agg(F.count("*").alias("copies"), F.min(F.struct("key", "line")).alias("first"))
    pairs = pairs.where("copies > 1").orderBy("a", "b").withColumn("rank", F.monotonically_increasing_id())
    pairs = stages.keep(pairs.drop("copies"))
    return stages.keep(suffixes.join(pairs, ["a", "b"]).select("key", "line", "own", "size", "rank", "first"))


def repeated_runs(lines: DataFrame, min_lines: int, stages: Stages, min_bytes: int | None = None) -> DataFrame:
    """Runs (``key``, ``line``, ``length`` in lines) that also start earlier.

    ``lines`` has ``key``, ``line`` (its number), ``id`` (its content) and
    ``own`` (its bytes). The suffix array is built by prefix doubling: the rank
    of a suffix by its first ``2n`` lines follows from two ranks by ``n`` lines.
    It is carried to the depth of ``min_lines``, where suffixes of equal rank
    are the intervals whose longest common prefix has that length or more; a
    longer common prefix shows as equal ranks at all of its lines.

    With ``min_bytes``, shorter runs of so many bytes count as well. The depth
    then grows line by line, so that none of their lengths is passed over.
    """
    lines = lines.select("key", "line", "own", F.col("own").alias("size"), F.col("id").alias("a"), F.lit(0).cast("long").alias("b"))
    ranked = _ranked(lines, stages)
    later = F.expr("first.key != key or first.line != line")
    found = []
    depth = 1
    while depth < min_lines:
        if min_bytes is not None:
            found.append(ranked.where(later & (F.col("size") >= min_bytes)).select("key", "line", F.lit(depth).alias("length")))
        step = min(depth, min_lines - depth) if min_bytes is None else 1
        ahead = F.max(F.struct("rank", "size")).over(Window.partitionBy("key").orderBy("line").rangeBetween(step, step))
        # Only steps of one line keep sizes right, and only they need them.
        ranked = ranked.withColumn("ahead", ahead).where("ahead is not null")
        ranked = ranked.select("key", "line", "own", (F.col("own") + F.col("ahead.size")).alias("size"), F.col("rank").alias("a"), F.col("ahead.rank").alias("b"))
        ranked = _ranked(ranked, stages)
        depth += step
    found.append(ranked.where(later).select("key", "line", F.lit(depth).alias("length")))
    return reduce(DataFrame.union, found)


def remove_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", min_lines: int = 3, min_bytes: int | None = None) -> DataFrame:
    """Delete later copies of every run of ``min_lines`` or more lines.

    With ``min_bytes``, runs of fewer lines are deleted too if their lines have
    so many bytes of UTF-8 together, as a passage may stand on a single line.

    A line is deleted if it stands in a run of lines that also starts earlier:
    in a document with a smaller key, or sooner in the same one. Runs are judged
    on the input and end with their document; lines are compared as they are.

    Returns per row ``key``, ``n_lines``, ``n_removed`` and ``kept_text`` (null
    if no line is left). A null text has no lines and stays null. Rows with a
    null key keep all lines and serve as no reference. Repeated rows are one
    document and get the same result each. Other columns are not read.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    stages = Stages(documents.sparkSession, "line_runs")
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    hashed = F.transform(F.split("text", "\n"), lambda x: F.struct(F.xxhash64(x).alias("id"), F.octet_length(x).cast("long").alias("own")))
    lines = texts.where("key is not null").select("key", F.posexplode(hashed).alias("line", "content"))
    lines = stages.keep(lines.select("key", "line", "content.id", "content.own"))
    starts = repeated_runs(lines, min_lines, stages, min_bytes)
    # Neighbouring starts of one length make one maximal run.
    run = F.col("line") - F.dense_rank().over(Window.partitionBy("key", "length").orderBy("line"))
    runs = starts.withColumn("run", run).groupBy("key", "length", "run")
    runs = runs.agg(F.min("line").alias("start"), (F.max("line") + F.col("length")).alias("end"))
    runs = stages.keep(runs.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("runs")))
    # Always a join by shuffle: runs grow with the documents, so a broadcast would fail some day.
    joined = texts.join(runs.hint("merge"), "key", "left").withColumn("lines", F.split("text", "\n"))
    kept = F.filter("lines", lambda x, i: ~F.exists("runs", lambda r: (r.start <= i) & (i < r.end)))
    kept = F.when(F.col("runs").isNull(), F.col("lines")).otherwise(kept)
    joined = joined.select("key", F.coalesce(F.size("lines"), F.lit(0)).alias("size"), F.col("lines").isNull().alias("none"), kept.alias("kept"))
    n_lines = F.when(F.col("none"), 0).otherwise(F.col("size")).cast("long")
    n_kept = F.when(F.col("none"), 0).otherwise(F.size("kept")).cast("long")
    return joined.select(
        F.col("key").alias(key),
        n_lines.alias("n_lines"),
        (n_lines - n_kept).alias("n_removed"),
        F.when(n_kept > 0, F.array_join("kept", "\n", "")).alias("kept_text"),
    )
