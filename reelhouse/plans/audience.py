"""Who watches, when and what next: dashboard visuals, charts, growth, recruitment and reach.

Inputs are the enriched sessions ``S``, one row per session. NULL series, genres and countries are
values of their own.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.bands import age_band
from reelhouse.functions.calendar import day_name
from reelhouse.operators.joins import broadcast_if_fits
from reelhouse.plans.kpis import dashboard_sessions, hours
from reelhouse.sources.files import fresh_dir

GRAINS = ("day", "week", "month")
#: What a trait becomes when too few viewers share it.
BLURRED = "*"


def period_start(day: Column, grain: str) -> Column:
    """First day of the day, week (from Sunday) or month that ``day`` lies in."""
    return {"day": day, "week": F.date_sub(day, F.dayofweek(day) - 1), "month": F.trunc(day, "month")}[grain]


def next_period(start: Column, grain: Column) -> Column:
    """First day of the period after the one that begins on ``start``."""
    return (F.when(grain == "day", F.date_add(start, 1)).when(grain == "week", F.date_add(start, 7))
            .otherwise(F.add_months(start, 1)))


def in_every_grain(S: DataFrame, *columns: str) -> DataFrame:
    """Dated sessions once for each grain, with ``grain`` and ``period_start``."""
    day = F.col("viewing_date")
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("period_start")) for g in GRAINS])
    return S.where(day.isNotNull()).select(F.explode(periods).alias("p"), *columns).select("p.*", *columns)


def dashboard_refresh(
    S: DataFrame,
    date_range: tuple[dt.date, dt.date] | None = (dt.date(2026, 11, 1), dt.date(2026, 11, 30)),
    device_types: Sequence[str] | None = ("smartphone", "tablette"),
    production_type: str | None = None,
    grain: str = "week",
) -> DataFrame:
    """All visuals of the dashboard under one choice of filters, in one pass over the sessions.

    A filter given as None keeps everything. Returns (visual, item, sub_item) and the measures of the
    sessions in it; each visual's sessions add up to those of 'total'.
    """
    none = F.lit(None).cast("string")
    visuals = {
        "total": (none, none),
        "production_type": (F.col("production_type"), none),
        "device": (F.col("device_type"), none),
        "genre_trend": (period_start(F.col("viewing_date"), grain).cast("string"), F.col("genre")),
        "peak_hours": (day_name(F.col("viewing_date")), F.hour("start_timestamp").cast("string")),
    }
    placed = F.explode(F.array(*[
        F.struct(F.lit(name).alias("visual"), item.alias("item"), sub.alias("sub_item")) for name, (item, sub) in visuals.items()]))
    return (
        dashboard_sessions(S, date_range, device_types, production_type)
        .select(placed.alias("v"), "user_id", "view_duration_minutes", "completion_rate")
        .groupBy("v.visual", "v.item", "v.sub_item")
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("unique_viewers"), hours().alias("total_hours"),
             F.avg("completion_rate").alias("avg_completion_rate"))
    )


def programme_charts(S: DataFrame) -> DataFrame:
    """The rank of every episode by unique viewers in each day, week and month, and how it moves."""
    period = Window.partitionBy("grain", "period_start").orderBy(F.desc("unique_viewers"))
    history = Window.partitionBy("grain", "content_id").orderBy("period_start")
    follows = next_period(F.lag("period_start").over(history), F.col("grain")) == F.col("period_start")
    return (
        in_every_grain(S, "content_id", "user_id", "view_duration_minutes").groupBy("grain", "period_start", "content_id")
        .agg(F.count_distinct("user_id").alias("unique_viewers"), hours().alias("total_hours"))
        .withColumn("rank_position", F.rank().over(period).cast("long"))
        .withColumn("previous_rank", F.when(follows, F.lag("rank_position").over(history)))
        .withColumn("best_rank", F.min("rank_position").over(history.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("periods_charted", F.row_number().over(history).cast("long"))
    )


def viewer_growth(S: DataFrame) -> DataFrame:
    """Per period, the viewers who are new, stayed, came back, or were lost since the period before.

    A viewer's active periods are at most as many as the calendar has; each one also tells whether the
    viewer is missing from the period after it.
    """
    active = in_every_grain(S, "user_id").distinct()
    own = Window.partitionBy("grain", "user_id").orderBy("period_start")
    after = next_period(F.col("period_start"), F.col("grain"))
    before, later = F.lag("period_start").over(own), F.lead("period_start").over(own)
    kind = (F.when(before.isNull(), "new").when(next_period(before, F.col("grain")) == F.col("period_start"), "retained")
            .otherwise("returning"))
    stays = F.struct("period_start", kind.alias("kind"))
    leaves = F.when(later.isNull() | (later != after), F.struct(after.alias("period_start"), F.lit("lost").alias("kind")))
    events = active.select("grain", F.array_compact(F.array(stays, leaves)).alias("e")).select("grain", F.inline("e"))
    count = {k: F.count_if(F.col("kind") == k) for k in ("new", "retained", "returning", "lost")}
    return events.groupBy("grain", "period_start").agg(
        F.count_if(F.col("kind") != "lost").alias("active_viewers"), *[c.alias(f"{k}_viewers") for k, c in count.items()])


def series_recruitment(S: DataFrame) -> DataFrame:
    """Per series and production type, its viewers, those whose first session it was, and how many of
    these came back on a later day and went on to another series.

    Sessions are summed up per viewer and series first, so a viewer is one short list of series.
    """
    pair = F.struct("series_name", "production_type")
    series = S.where(F.col("start_timestamp").isNotNull()).groupBy("user_id", pair.alias("pair")).agg(
        F.min(F.struct("start_timestamp", "session_id", "viewing_date")).alias("first"),
        F.max("start_timestamp").alias("last"), F.max("viewing_date").alias("last_day"))
    viewers = series.groupBy("user_id").agg(
        F.min_by("pair", "first").alias("recruiter"), F.min("first").alias("first"), F.max("last_day").alias("last_day"),
        F.collect_list(F.struct("pair", "last")).alias("seen"))
    other = F.exists("seen", lambda s: ~s["pair"]["series_name"].eqNullSafe(F.col("recruiter.series_name"))
                     & (s["last"] > F.col("first.start_timestamp")))
    viewers = viewers.withColumn("returned", F.col("last_day") > F.col("first.viewing_date")).withColumn("explored", other)
    here = F.col("s.pair").eqNullSafe(F.col("recruiter"))
    return (
        viewers.select("recruiter", "returned", "explored", F.explode("seen").alias("s"))
        .groupBy("s.pair.series_name", "s.pair.production_type")
        .agg(F.count(F.lit(1)).alias("viewers"), F.count_if(here).alias("recruited_viewers"),
             F.count_if(here & F.col("returned")).alias("returned_viewers"), F.count_if(here & F.col("explored")).alias("exploring_viewers"))
    )


def campaign_reach_plan(spark: SparkSession, S: DataFrame, k: int = 10) -> DataFrame:
    """The episodes for a campaign of ``k``: each reaches the most viewers that the ones before do not.

    Viewers are stored once, each with the list of episodes watched. A round leaves out those whose
    list holds an earlier pick and counts the rest, so nothing is joined and the driver sees one row a
    pick. Ties take the smallest id; picking ends when no episode adds a viewer.
    """
    path = fresh_dir(spark, "viewers")
    S.groupBy("user_id").agg(F.collect_set("content_id").alias("watched")).write.parquet(path)
    viewers = spark.read.parquet(path)
    everyone, picks, reached = viewers.count(), [], 0
    while len(picks) < k:
        chosen = F.array(*[F.lit(p[1]) for p in picks]).cast("array<string>")
        best = (viewers.where(~F.arrays_overlap("watched", chosen)).select(F.explode("watched").alias("content_id"))
                .groupBy("content_id").count().orderBy(F.desc("count"), "content_id").first())
        if best is None:
            break
        reached += best["count"]
        picks.append((len(picks) + 1, best["content_id"], best["count"], reached, reached / everyone))
    return spark.createDataFrame(picks, "pick long, content_id string, new_viewers long, reached_viewers long, reached_share double")


def anonymised_session_export(S: DataFrame, k: int = 5) -> DataFrame:
    """Sessions without ids, exact ages and times, in which every viewer shares their traits with k - 1 others.

    Country and age band of a viewer are blurred step by step: first the country where fewer than ``k``
    viewers share both, then the age band where fewer than ``k`` such viewers share it. If fewer than
    ``k`` are left with both blurred, their sessions are withheld. What happens to a viewer depends on the
    two traits alone, so it is decided on the table of their combinations.
    """
    traits = S.select("user_id", F.col("user_country").alias("country"), age_band("user_age").alias("band"))
    groups = traits.groupBy("country", "band").agg(F.count_distinct("user_id").alias("n"))
    rare = F.col("n") < k
    alone = rare & (F.sum(F.when(rare, F.col("n"))).over(Window.partitionBy("band")) < k)
    decided = groups.withColumn("rare", rare).withColumn("alone", alone)
    withheld = F.col("alone") & (F.sum(F.when(F.col("alone"), F.col("n"))).over(Window.partitionBy()) < k)
    shown = decided.withColumn("withheld", withheld).where("not withheld").select(
        F.col("country").alias("__country"), F.col("band").alias("__band"),
        F.when(F.col("rare"), BLURRED).otherwise(F.col("country")).alias("country"),
        F.when(F.col("alone"), BLURRED).otherwise(F.col("band")).alias("age_band"))
    same = F.col("user_country").eqNullSafe(F.col("__country")) & age_band("user_age").eqNullSafe(F.col("__band"))
    return S.join(broadcast_if_fits(shown), same).select(
        "country", "age_band", "content_id", "viewing_date", "device_type", "view_duration_minutes", "completion_rate")
