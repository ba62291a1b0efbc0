"""Per-group statistics that stay distributed when one group is huge.

One owner may see a third of all rows, so nothing here gathers a group's
rows into one task: exact medians aggregate per-value counts (bounded by
distinct values, not rows), and top-k relies on Spark's partial window
group limit, or on salted sub-groups for large k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.types import IntegralType
from pyspark.sql import functions as F

QUANTILE_BUCKET_WIDTH = 1024
TOP_K_SALT = 64


def value_counts(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """``groups, value, _m``: how often each non-NULL value occurs per group.

    A partial aggregation, so a hot group is pre-counted on every map task
    and shuffled as at most one row per distinct value and task.
    """
    return (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_m"))
    )


def basic_stats(counts: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Min, max and mean per group from :func:`value_counts`."""
    v = F.col(value)
    return counts.groupBy(*groups).agg(
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        (F.sum(v.cast("long") * F.col("_m")) / F.sum("_m")).cast("double").alias("mean"),
    )


def exact_median(df: DataFrame, groups: Sequence[str], value: str,
                 counts: DataFrame | None = None) -> DataFrame:
    """Exact median of ``value`` per group (NULLs ignored, repeats counted).

    The middle value, or the mean of the two middle values for an even
    count, as double. Works on per-value counts (pass ``counts`` from
    :func:`value_counts` to share them). Integer columns use the exact
    ``percentile`` aggregate weighted by the counts. Other columns select
    ranks through a histogram: counts per coarse bucket find the bucket
    holding each middle rank, then counts per distinct value inside those
    buckets find the value; window partitions hold at most one group's
    buckets, or one bucket's distinct values, never a group's rows.
    """
    groups = list(groups)
    if counts is None:
        counts = value_counts(df, groups, value)
    if isinstance(counts.schema[value].dataType, IntegralType):
        # Integer values: Spark's exact percentile over the per-value counts
        # is one mergeable aggregate whose state per group is bounded by
        # the number of distinct values, not by the group's rows; at the
        # middle it interpolates the two middle values, as the median does.
        return counts.groupBy(*groups).agg(
            F.percentile(F.col(value), 0.5, F.col("_m")).cast("double").alias("median")
        )
    per_value = counts.select(*groups, F.col(value).alias("_v"), "_m").withColumn(
        "_b", F.floor(F.col("_v") / QUANTILE_BUCKET_WIDTH)
    )
    per_bucket = per_value.groupBy(*groups, "_b").agg(F.sum("_m").alias("_n"))
    g = Window.partitionBy(*groups)
    running = g.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = per_bucket.withColumn("_cum", F.sum("_n").over(running)).withColumn(
        "_total", F.sum("_n").over(g)
    )
    wanted = per_bucket.select(
        *groups, "_b", "_n", "_cum",
        F.explode(F.array(
            F.struct(F.lit(0).alias("which"), F.floor((F.col("_total") + 1) / 2).alias("rank")),
            F.struct(F.lit(1).alias("which"), (F.floor(F.col("_total") / 2) + 1).alias("rank")),
        )).alias("t"),
    ).where((F.col("_cum") - F.col("_n") < F.col("t.rank")) & (F.col("t.rank") <= F.col("_cum")))
    wanted = wanted.select(
        *groups, "_b", (F.col("_cum") - F.col("_n")).alias("_before"),
        F.col("t.which").alias("_which"), F.col("t.rank").alias("_rank"),
    )
    inside = Window.partitionBy(*groups, "_b").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    candidates = per_value.join(wanted.select(*groups, "_b").distinct(), [*groups, "_b"])
    candidates = candidates.withColumn("_cum2", F.sum("_m").over(inside))
    picked = candidates.join(wanted, [*groups, "_b"]).where(
        (F.col("_before") + F.col("_cum2") - F.col("_m") < F.col("_rank"))
        & (F.col("_rank") <= F.col("_before") + F.col("_cum2"))
    )
    return picked.groupBy(*groups).agg(F.avg(F.col("_v").cast("double")).alias("median"))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt: int = TOP_K_SALT) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their rank.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    Spark plans ``row_number() <= k`` with a partial group limit on every
    map task, so at most ``k`` rows per group and task are shuffled and a
    hot group costs no more than any other. Beyond that threshold rows are
    first ranked inside ``salt`` hash sub-groups, and only each
    sub-group's top ``k`` reach the final ranking. Identical rows stay
    separate rows.
    """
    groups = list(groups)
    order = list(order)
    final = Window.partitionBy(*groups).orderBy(*order)
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if k <= threshold:
        return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt)))
    first = Window.partitionBy(*groups, "_salt").orderBy(*order)
    local = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    return (
        local.drop("_salt", "_r")
        .withColumn(rank_col, F.row_number().over(final))
        .where(F.col(rank_col) <= k)
    )


def band_of(value: Column, bands: Sequence[tuple[str, int | None, int | None]],
            unknown: str = "unknown") -> Column:
    """Label of the half-open band ``[low, high)`` holding ``value``."""
    expr = None
    for label, low, high in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (value >= low)
        if high is not None:
            cond = cond & (value < high)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return F.when(value.isNull(), unknown).otherwise(expr)
