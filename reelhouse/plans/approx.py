"""Approximate KPIs for cheap dashboard refreshes, built on mergeable sketches.

- Distinct viewers: HyperLogLog sketches (Apache DataSketches) per (day, episode); the daily
  figure is the union of that day's sketches, so no second distinct pass runs. Small sets stay
  in the sketch's exact list mode.
- Completion percentiles: ``percentile_approx``, whose rank error is bounded by 1 / accuracy.
- Heavy hitters: ``approx_top_k``, a frequent-items sketch with bounded count error.

All of them aggregate partially on the map side; no group is gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 14  # 16,384 buckets: about 0.8% relative standard error
PERCENTILE_ACCURACY = 10_000
TOP_K_TRACKED = 10_000


def approx_daily_unique_viewers(S: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct viewers per (viewing_date, content_id), plus one row per day with a
    NULL content_id for the whole day (the union of that day's sketches)."""
    sketches = S.groupBy("viewing_date", "content_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    per_episode = sketches.select(
        "viewing_date", "content_id", F.hll_sketch_estimate("sketch").alias("approx_viewers")
    )
    per_day = sketches.groupBy("viewing_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_viewers")
    ).select("viewing_date", F.lit(None).cast("string").alias("content_id"), "approx_viewers")
    return per_episode.unionByName(per_day).select(
        "viewing_date", "content_id", F.col("approx_viewers").cast("long")
    )


def approx_completion_percentiles(S: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact sessions and approximate median and 90th percentile of completion per genre."""
    q = F.percentile_approx("completion_rate", [0.5, 0.9], accuracy)
    return S.groupBy("genre").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q")).select(
        "genre", "sessions", F.col("q")[0].alias("p50_completion"), F.col("q")[1].alias("p90_completion")
    )


def approx_top_programmes(S: DataFrame, k: int = 10, tracked: int = TOP_K_TRACKED) -> DataFrame:
    """The ``k`` most played episodes with estimated session counts."""
    top = S.agg(F.call_function("approx_top_k", F.col("content_id"), F.lit(k), F.lit(tracked)).alias("top"))
    items = top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("content_id"), F.col("t.count").cast("long").alias("est_sessions")
    )
    order = Window.orderBy(F.col("est_sessions").desc(), F.col("content_id").asc())
    return items.select(F.row_number().over(order).cast("long").alias("rank_position"), "content_id", "est_sessions")
