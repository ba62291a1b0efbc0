"""Totals with noise that hides every single row, and the record of privacy spent on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sealroll.sources.storage import SnapshotTable

LEDGER_SCHEMA = "released_at timestamp, release string, epsilon double"


def spend_privacy(ledger: SnapshotTable, release: str, epsilon: float, budget: float) -> float:
    """Record a privacy loss of ``epsilon`` in the ledger and return the total spent with it.

    Raises, recording nothing, when the total would exceed ``budget``. Call it
    before the release, so that a release that fails half-way counts too. Of two
    runs that record at the same time, one fails or both count twice. If a run
    dies while it records, later ones fail until its unfinished folder is removed.
    """
    if not epsilon > 0:
        raise ValueError(f"The privacy loss must be positive, not {epsilon}")
    entry = ledger.spark.createDataFrame([(dt.datetime.now(dt.timezone.utc), release, float(epsilon))], LEDGER_SCHEMA)
    spent, version = 0.0, ledger.current_version()
    if version is not None:
        earlier = ledger.read(version)
        spent = earlier.agg(F.sum("epsilon")).first()[0]
        entry = earlier.unionByName(entry)
    if spent + epsilon > budget * (1 + 1e-9):
        raise PermissionError(f"{release} would spend {epsilon} of a privacy budget of {budget}, of which {spent} is spent")
    # Naming the version makes the write fail if another run has recorded since the read.
    entry.coalesce(1).write.mode("errorifexists").parquet(ledger.snapshot_path((version or 0) + 1))
    return spent + epsilon


def private_totals(rows: DataFrame, groups: DataFrame, group: str, value: str, cap: float, epsilon: float) -> DataFrame:
    """Noisy ``n_rows`` and ``total`` of ``value`` for every value of ``group`` in ``groups``.

    Each value counts within 0 and ``cap``, NULL as 0. Half of ``epsilon`` goes to
    each number: their noise has the Laplace distribution with scales
    ``2 / epsilon`` and ``2 * cap / epsilon``. Adding or removing one row then
    changes the probability of any result at most by the factor ``e ** epsilon``.
    Which groups appear depends on ``groups`` alone, as a missing group would
    tell that it has no rows.

    Every evaluation draws new noise, and averaging several uncovers the exact
    totals: write the result once and read only that.
    """
    capped = F.greatest(F.lit(0), F.least(F.coalesce(F.col(value), F.lit(0)), F.lit(cap)))
    exact = rows.groupBy(group).agg(F.count(F.lit(1)).alias("n_rows"), F.sum(capped).alias("total"))
    numbers = [F.coalesce(F.col(c), F.lit(0)).cast("double").alias(c) for c in ("n_rows", "total")]
    listed = groups.select(group).distinct().join(exact, group, "left").select(group, *numbers)
    scales = {"n_rows": 2 / epsilon, "total": 2 * cap / epsilon}

    def add_noise(batches):
        import math
        import secrets

        source = secrets.SystemRandom()

        def noise(scale: float) -> float:
            drawn = scale * (math.log(1.0 - source.random()) - math.log(1.0 - source.random()))
            # In steps of 1/1024 sums of whole numbers stay exact; the last digits
            # of unrounded noise would tell which total it was added to.
            return round(drawn * 1024) / 1024

        for batch in batches:
            yield batch.assign(**{c: [x + noise(scale) for x in batch[c]] for c, scale in scales.items()})

    return listed.mapInPandas(add_noise, listed.schema)
