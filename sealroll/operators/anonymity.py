"""Tables for publication in which every line stands for a minimum number of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

#: Rows up to which a group is cut to the end by one task.
TASK_ROWS = 100_000


def k_anonymous_groups(rows: DataFrame, columns: list[str], k: int, work_dir: str, task_rows: int = TASK_ROWS) -> DataFrame:
    """Divide ``rows`` into groups of at least ``k`` by cuts between values of ``columns``.

    A cut separates the rows up to a value of one column from those above it,
    in two parts that differ least in size, at the lowest such value. The
    columns take turns, beginning with the first; one that allows no cut
    passes its turn on. A group that no column can cut is final. Returns for
    each final group ``<column>_from`` and ``<column>_to``, its first and last
    value, and ``n_rows``. NULL comes before all values. Fewer than ``k`` rows
    give no groups.

    Groups of more than ``task_rows`` rows are cut level by level, all groups
    of a level at once. Only counts of distinct value combinations move, and a
    group's cut is found in a running sum over the distinct values of one
    column. Each level is written under ``work_dir``. Smaller groups are then
    spread over the cluster, and one task makes all further cuts of a group.
    """
    spark = rows.sparkSession
    values = [f"value_{i}" for i in range(len(columns))]
    counts = rows.groupBy(*[F.col(c).alias(v) for c, v in zip(columns, values, strict=True)]).agg(F.count(F.lit(1)).alias("n"))
    counts.write.parquet(f"{work_dir}/counts")
    counts = spark.read.parquet(f"{work_dir}/counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    groups = counts.select("*", F.lit("").alias("path"), F.lit(total).cast("long").alias("size"), F.lit(0).alias("turn"))
    level = 0
    while True:
        folder = f"{work_dir}/levels/level={level}"
        groups.join(_best_cuts(groups.where(F.col("size") > task_rows), values, k), "path", "left").write.parquet(folder)
        divided = spark.read.parquet(folder).where("cut IS NOT NULL")
        if divided.isEmpty():
            break
        lower = _value_of(F.col("cut.by"), values) <= F.col("cut.value")
        groups = divided.select(
            *values,
            "n",
            F.concat("path", F.when(lower, "0").otherwise("1")).alias("path"),
            F.when(lower, F.col("cut.below")).otherwise(F.col("size") - F.col("cut.below")).alias("size"),
            ((F.col("cut.by") + 1) % len(columns)).alias("turn"),
        )
        level += 1
    # Inside a struct NULL is the smallest value, whereas min() and max() of a column ignore it.
    ends = [f(F.struct(v))[v].alias(f"{c}_{end}") for c, v in zip(columns, values, strict=True) for f, end in ((F.min, "from"), (F.max, "to"))]
    final = spark.read.parquet(f"{work_dir}/levels").where("cut IS NULL")
    large = final.where(F.col("size") > task_rows).groupBy("path").agg(*ends, F.sum("n").alias("n_rows")).drop("path")
    return large.unionByName(_cut_to_the_end(final.where(F.col("size") <= task_rows), columns, values, k)).where(F.col("n_rows") >= k)


def _value_of(by, values: list[str]):
    """The value of the column numbered ``by``, comparable among rows of the same ``by``."""
    return F.struct(*[F.when(by == i, F.col(v)).alias(v) for i, v in enumerate(values)])


def _best_cuts(groups: DataFrame, values: list[str], k: int) -> DataFrame:
    """``path`` and ``cut`` of every group that can be cut."""
    each = groups.withColumn("by", F.explode(F.array(*[F.lit(i) for i in range(len(values))])))
    counts = each.groupBy("path", "size", "turn", "by", _value_of(F.col("by"), values).alias("value")).agg(F.sum("n").alias("n"))
    upto = Window.partitionBy("path", "by").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    possible = counts.withColumn("below", F.sum("n").over(upto)).where((F.col("below") >= k) & (F.col("size") - F.col("below") >= k))
    wait = F.pmod(F.col("by") - F.col("turn"), F.lit(len(values)))
    gap = F.abs(2 * F.col("below") - F.col("size"))
    return possible.groupBy("path").agg(F.min(F.struct(wait.alias("wait"), gap.alias("gap"), "value", "by", "below")).alias("cut"))


def _cut_to_the_end(groups: DataFrame, columns: list[str], values: list[str], k: int) -> DataFrame:
    """The final groups within groups that each fit a task.

    Tasks compare ranks, so that values keep Spark's order whatever their type.
    """
    ranks = [f"rank_{i}" for i in range(len(values))]
    ranked = groups.select("path", "turn", "n", *values, *[F.dense_rank().over(Window.partitionBy("path").orderBy(v)).alias(r) for v, r in zip(values, ranks, strict=True)])
    ends = [(f"{c}_{end}", v) for c, v in zip(columns, values, strict=True) for end in ("from", "to")]
    schema = StructType([*[StructField(name, groups.schema[v].dataType) for name, v in ends], StructField("n_rows", LongType())])

    def cut(group: pa.Table) -> pa.Table:
        n, by_rank = group["n"].to_numpy(), [group[r].to_numpy() for r in ranks]
        found = _final_parts(by_rank, n, k, group["turn"][0].as_py())
        at = [[part[f(rank[part])] for part in found] for rank in by_rank for f in (np.argmin, np.argmax)]
        out = [group[v].take(pa.array(rows, pa.int64())) for (_, v), rows in zip(ends, at, strict=True)]
        return pa.table([*out, pa.array([n[part].sum() for part in found], pa.int64())], names=schema.names)

    return ranked.groupBy("path").applyInArrow(cut, schema)


def _final_parts(ranks: list[np.ndarray], n: np.ndarray, k: int, turn: int) -> list[np.ndarray]:
    """Row numbers of each part that no column can cut; ``n`` counts how often a row occurs."""
    final, waiting = [], [(np.arange(len(n)), turn)]
    while waiting:
        part, turn = waiting.pop()
        for by in [*range(turn, len(ranks)), *range(turn)]:
            ordered = part[np.argsort(ranks[by][part])]
            upto = np.cumsum(n[ordered])
            below, size = upto[:-1], upto[-1]
            cuts = np.flatnonzero((np.diff(ranks[by][ordered]) > 0) & (below >= k) & (size - below >= k))
            if len(cuts):
                end = cuts[np.argmin(np.abs(2 * below[cuts] - size))] + 1
                waiting += [(rows, (by + 1) % len(ranks)) for rows in (ordered[:end], ordered[end:])]
                break
        else:
            final.append(part)
    return final
