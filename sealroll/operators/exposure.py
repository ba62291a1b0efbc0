"""Who could have seen an employee's salary, from the owner map and the session log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def salary_exposure(owners: DataFrame, sessions: DataFrame, period: str = "day") -> DataFrame:
    """Per employee and principal: ``sessions``, ``first_seen`` and ``last_seen``.

    A session could see an employee from the moment that an owner line naming
    its principal was assigned. Owner lines are first reduced to the earliest
    one per employee and principal, so repeats change nothing. Pairs without
    such a session have no row.

    Lines and sessions are never paired: each line looks up the sessions that
    follow it within its ``period``, and totals of later periods are added. A
    principal with very many lines and sessions is thus spread over many tasks.
    """
    lines = owners.where("manager_email is not null").groupBy("employee_id", F.col("manager_email").alias("principal"))
    lines = lines.agg(F.min("assigned_at").alias("at")).withColumn("session", F.lit(0))
    opened = sessions.where("principal is not null").select(
        F.lit(None).cast("long").alias("employee_id"), "principal", F.col("started_at").alias("at"), F.lit(1).alias("session")
    )
    per_period = opened.groupBy("principal", F.date_trunc(period, "at").alias("period")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    events = lines.unionByName(opened).withColumn("period", F.date_trunc(period, "at"))
    # Latest first; of equal times sessions come first, since a line counts from its own instant on.
    following = Window.partitionBy("principal", "period").orderBy(F.desc("at"), F.desc("session"))
    following = following.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    session_at = F.when(F.col("session") == 1, F.col("at"))
    near = events.select(
        "employee_id", "principal", "period", "session",
        F.sum("session").over(following).alias("near_n"),
        F.min(session_at).over(following).alias("near_first"),
        F.max(session_at).over(following).alias("near_last"),
    ).where("session = 0")

    # Periods with lines but no session need the totals of later ones too.
    periods = lines.select("principal", F.date_trunc(period, "at").alias("period")).distinct()
    later = Window.partitionBy("principal").orderBy(F.desc("period")).rowsBetween(Window.unboundedPreceding, -1)
    far = periods.join(per_period, ["principal", "period"], "full").select(
        "principal", "period",
        F.sum("n").over(later).alias("far_n"), F.min("first").over(later).alias("far_first"), F.max("last").over(later).alias("far_last"),
    )
    return near.join(far, ["principal", "period"]).select(
        "employee_id", "principal",
        (F.col("near_n") + F.coalesce("far_n", F.lit(0))).alias("sessions"),
        F.least("near_first", "far_first").alias("first_seen"),
        F.greatest("near_last", "far_last").alias("last_seen"),
    ).where("sessions > 0")
