"""Mix of sources, languages and topics by iterative proportional fitting."""

from __future__ import annotations

import warnings
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sealroll.llm.common import Stages, small

WORDS = r"[^\x20\x09-\x0D]+"


def rake(
    cells: DataFrame,
    dimensions: Sequence[str],
    stages: Stages,
    targets: Mapping[str, Mapping[str, float]] | None = None,
    temper: float = 0.8,
    keep: float = 0.4,
    tolerance: float = 1e-4,
    max_cycles: int = 50,
) -> DataFrame:
    """Add to cells with ``tokens`` the ``probability`` of keeping each of them.

    ``targets`` gives shares by value for some dimensions; cells of values it
    does not name are left out. For the others, the tokens of the cells to the
    power ``temper``, which raises small cells, are scaled to the given targets,
    and their sums by value are the shares. So all shares come from one mix and
    can be met together. ``keep`` is the share of the tokens to keep. A value
    with fewer tokens than its share asks for keeps them all, and the other
    values share the rest in proportion.

    Each cycle scales the cells to one dimension after the other, none above
    its own tokens, until the marginals are met within ``tolerance`` or a cycle
    brings them less than a tenth nearer. Given targets that are then missed by
    more than a hundredth of the tokens contradict each other and raise an error.
    Where full cells keep another dimension that far from its shares, a warning
    says so.
    """
    given = [d for d in dimensions if d in (targets or {})]
    for d in given:
        shares = F.create_map(*[F.lit(x) for pair in targets[d].items() for x in pair])
        share = F.coalesce(F.try_element_at(shares, F.col(d).cast("string")), F.lit(0.0)).cast("double")
        cells = cells.withColumn(f"target_{d}", share).where(F.col(f"target_{d}") > 0)
    budget = keep * (cells.agg(F.sum("tokens")).first()[0] or 1)
    cells = cells.withColumn("room", F.col("tokens") / budget).withColumn("weight", F.pow("room", F.lit(temper)))
    for d in given:
        cells = cells.withColumn("weight", F.col("weight") * F.col(f"target_{d}") / F.sum("weight").over(Window.partitionBy(d)))
    for d in dimensions:
        cells = cells.withColumn(f"room_{d}", F.sum("room").over(Window.partitionBy(d)))
        if d not in given:
            cells = cells.withColumn(f"target_{d}", F.sum("weight").over(Window.partitionBy(d)))
    cells = _within_room(stages.keep(cells.withColumn("weight", F.col("room"))), dimensions)
    order = [d for d in dimensions if d not in given] + given
    missed = float("inf")
    for _ in range(max_cycles):
        for d in order:
            # Cells fill up in the order of room by weight. The factor that meets the
            # target is the largest of those found with the first 0, 1, 2, ... cells full.
            unfilled = Window.partitionBy(d).orderBy(F.desc(F.col("room") / F.col("weight"))).rowsBetween(Window.unboundedPreceding, 0)
            full = F.col(f"room_{d}") - F.sum("room").over(unfilled)
            cells = cells.withColumn("factor", (F.col(f"target_{d}") - full) / F.sum("weight").over(unfilled))
            cells = cells.withColumn("weight", F.col("weight") * F.max("factor").over(Window.partitionBy(d)))
        cells = stages.keep(cells.drop("factor"))
        now = {d: F.sum(F.least("weight", "room")).over(Window.partitionBy(d)) for d in dimensions}
        gaps = cells.select(*[F.abs(now[d] - F.col(f"target_{d}")).alias(d) for d in dimensions])
        off = gaps.agg(*[F.coalesce(F.max(d), F.lit(0.0)).alias(d) for d in dimensions]).first().asDict()
        before, missed = missed, max(off.values())
        if missed <= tolerance or missed > 0.9 * before:
            break
    if max((off[d] for d in given), default=0) > 0.01:
        raise ValueError(f"The given targets contradict each other: a share is missed by {max(off[d] for d in given):.1%}")
    if missed > 0.01:
        warnings.warn(f"Values without more tokens keep a share of the mix {missed:.1%} from its target", stacklevel=2)
    extra = [f"{kind}_{d}" for kind in ("target", "room") for d in dimensions]
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("weight") / F.col("room"))).drop("room", "weight", *extra)


def _within_room(cells: DataFrame, dimensions: Sequence[str], max_steps: int = 50) -> DataFrame:
    """Scale the targets of each dimension to a sum of one, none above the room of its value."""
    scales = dict.fromkeys(dimensions, 0.0)
    for _ in range(max_steps):
        sums = []
        for d in dimensions:
            part, target, room = F.col("room") / F.col(f"room_{d}"), F.col(f"target_{d}"), F.col(f"room_{d}")
            full = target * scales[d] >= room
            sums += [F.sum(F.when(full, part * room).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(part * target))]
        found = cells.agg(*[x.alias(str(i)) for i, x in enumerate(sums)]).first()
        new = {d: (1 - found[2 * i]) / found[2 * i + 1] if found[2 * i + 1] else scales[d] for i, d in enumerate(dimensions)}
        done = all(new[d] <= scales[d] * (1 + 1e-9) for d in dimensions)
        scales = {d: max(new[d], scales[d]) for d in dimensions}
        if done:
            break
    return cells.withColumns({f"target_{d}": F.least(F.col(f"target_{d}") * scales[d], f"room_{d}") for d in dimensions})


def sample_mix(
    documents: DataFrame,
    dimensions: Sequence[str],
    key: str = "doc_id",
    text: str = "text",
    targets: Mapping[str, Mapping[str, float]] | None = None,
    temper: float = 0.8,
    seed: int = 17,
    keep: float = 0.4,
) -> DataFrame:
    """Sample documents so that token shares meet targets in every dimension.

    The sample has the share ``keep`` of the tokens, whatever the mix. Where a
    value has fewer tokens than its target asks for, all its documents are kept
    and the other values make up the rest, so rare values never shrink the
    sample. All documents of a cell have the same probability.
    Returns the sampled rows with all input columns, ``n_tokens`` and
    ``probability`` (columns of these names are replaced). The draw depends on
    the key and ``seed`` alone, so repeated rows are drawn together.

    Null values of a dimension are a value of their own. Documents without
    words have no tokens to weigh and are left out, null texts included.
    """
    stages = Stages(documents.sparkSession, "mixing")
    names = [f"mix_{i}" for i in range(len(dimensions))]
    values = {n: F.coalesce(F.col(d).cast("string"), F.lit("\0null")) for n, d in zip(names, dimensions, strict=True)}
    counted = documents.withColumn("n_tokens", F.regexp_count(text, F.lit(WORDS)).cast("long")).withColumns(values)
    cells = stages.keep(counted.where("n_tokens > 0").groupBy(*names).agg(F.sum("n_tokens").alias("tokens")))
    wanted = {n: targets[d] for n, d in zip(names, dimensions, strict=True) if d in (targets or {})}
    chances = stages.keep(rake(cells, names, stages, wanted, temper, keep).drop("tokens"))
    drawn = counted.drop("probability").where("n_tokens > 0").join(small(chances), names)
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 11) / float(1 << 53)
    return drawn.where(uniform < F.col("probability")).drop(*names)
