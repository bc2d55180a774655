"""Back-to-back runs: consecutive events of one user in the same group, each starting at most
a gap after the previous event's end.

A plain ``lag`` over ``Window.partitionBy(user)`` sends all of a user's events to one task, so a
single heavy user could hold a third of the data in one sorted partition. Instead the events are
split into (user, day) buckets:

1. Within each bucket a window links every event to its predecessor and keeps a running count
   of run starts.
2. A per-bucket summary (first event, last event, run starts after the first event) is small:
   one row per user and active day. A window over it carries each bucket's last event into the
   next bucket, decides whether the bucket's first event continues that run, and turns the
   per-bucket run counts into offsets (a two-level prefix sum).
3. The summary joins back on (user, bucket), which the bucket window already partitioned by.

Run ids are 1-based and increase with time within a user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _links(prev_group: Column, prev_end: Column, group: Column, start: Column, gap_seconds: int) -> Column:
    """True when an event continues the run of the previous one."""
    return F.coalesce(
        group.isNotNull()
        & prev_group.isNotNull()
        & (group == prev_group)
        & prev_end.isNotNull()
        & start.isNotNull()
        & (start <= prev_end + F.make_dt_interval(secs=F.lit(gap_seconds))),
        F.lit(False),
    )


def back_to_back_runs(
    df: DataFrame,
    user: str,
    group: str,
    start: str,
    end: str,
    tiebreak: str,
    gap_minutes: int = 20,
) -> DataFrame:
    """Adds ``run_id`` to every event; events of one run share (user, run_id).

    Events are ordered per user by (start, tiebreak), NULL start first. An event continues the
    previous event's run when both have the same non-NULL group, the previous end is not NULL
    and the event starts at most ``gap_minutes`` after it (an overlap counts).
    """
    gap = int(gap_minutes * 60)
    g, s, e = F.col(group), F.col(start), F.col(end)
    ev = df.withColumn("__bucket", F.to_date(s))
    in_bucket = Window.partitionBy(user, "__bucket").orderBy(s.asc_nulls_first(), F.col(tiebreak).asc())
    ev = (
        ev.withColumn("__rn", F.row_number().over(in_bucket))
        .withColumn(
            "__new",
            F.when(F.col("__rn") == 1, F.lit(0)).otherwise(
                (~_links(F.lag(g).over(in_bucket), F.lag(e).over(in_bucket), g, s, gap)).cast("int")
            ),
        )
        .withColumn("__cum", F.sum("__new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    )
    order = F.struct(s.alias("s"), F.col(tiebreak).alias("t"))
    summary = ev.groupBy(user, "__bucket").agg(
        F.min_by(F.struct(g.alias("g"), s.alias("s")), order).alias("__first"),
        F.max_by(F.struct(g.alias("g"), e.alias("e")), order).alias("__last"),
        F.sum("__new").alias("__rest"),
    )
    across = Window.partitionBy(user).orderBy(F.col("__bucket").asc_nulls_first())
    prev_last = F.lag("__last").over(across)
    summary = summary.withColumn(
        "__flag",
        (~_links(prev_last.getField("g"), prev_last.getField("e"),
                 F.col("__first.g"), F.col("__first.s"), gap)).cast("int"),
    )
    runs_here = F.col("__flag") + F.col("__rest")
    summary = summary.withColumn(
        "__offset",
        F.coalesce(F.sum(runs_here).over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select(user, "__bucket", "__flag", "__offset")
    joined = ev.join(summary, on=[ev[user] == summary[user], ev["__bucket"].eqNullSafe(summary["__bucket"])])
    joined = joined.drop(summary[user]).drop(summary["__bucket"])
    return joined.withColumn(
        "run_id", (F.col("__offset") + F.col("__flag") + F.col("__cum")).cast("long")
    ).drop("__bucket", "__rn", "__new", "__cum", "__flag", "__offset")
