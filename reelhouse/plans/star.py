"""The star schema: enriched sessions, five dimensions and the viewing fact.

Aggregates are computed before they are joined to a dimension (joining first would multiply
sessions by mentions). The catalogue and account sides of the enrichment join are broadcast
only after their measured size is within the limit; otherwise Spark shuffles both sides and
adaptive execution splits skewed keys such as the flagship episode.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.calendar import date_key, day_name, is_weekend, sunday_week
from reelhouse.functions.keys import surrogate_key
from reelhouse.operators.joins import attach_stats, broadcast_if_fits
from reelhouse.plans.base import score_mentions

AS_OF = dt.date(2026, 12, 1)
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)  # excluded

ENRICHED_COLUMNS = [
    "session_id", "user_id", "content_id", "series_sk", "watch_duration_seconds",
    "total_duration_minutes", "view_duration_minutes", "completion_rate", "is_completed_view",
    "start_timestamp", "end_timestamp", "viewing_date", "device_type", "os", "user_country",
    "user_age", "registration_date", "title", "series_name", "genre", "target_age_group",
    "production_type", "release_date", "duration_minutes",
]


def viewing_metrics(seconds: str = "watch_duration_seconds", duration: str = "duration_minutes"):
    """Minutes watched, completion rate (0.0 without a positive duration; never clamped) and
    the completed flag (rate >= 0.9, never NULL)."""
    sec = F.col(seconds).cast("double")
    minutes = sec / F.lit(60.0)
    rate = F.when(F.col(duration) > 0, sec / (F.col(duration) * F.lit(60.0))).otherwise(F.lit(0.0))
    return minutes, rate


def viewing_enriched(
    logs: DataFrame,
    users: DataFrame,
    contents: DataFrame,
    users_bound: DataFrame | None = None,
    contents_bound: DataFrame | None = None,
    users_bytes: int | None = None,
    contents_bytes: int | None = None,
) -> DataFrame:
    """Sessions inner-joined to their account and episode, with minutes, completion and keys.

    ``logs``, ``users`` and ``contents`` are the base models. Each side is broadcast only when
    its size is within the limit: ``*_bytes`` is a known upper bound, else the size is measured
    on ``*_bound`` (a cheaper superset, such as the raw latest snapshot) or on the side itself.
    """
    u = users.select(
        "user_id",
        F.col("country").alias("user_country"),
        F.col("age").alias("user_age"),
        "registration_date",
    )
    c = contents.select(
        "content_id", "title", "series_name", "genre", "target_age_group", "production_type",
        "release_date", "duration_minutes",
    )
    u_cols = ["user_id", "country", "age", "registration_date"]
    c_cols = c.columns
    u = broadcast_if_fits(
        u, bound_from=(users_bound if users_bound is not None else users).select(*u_cols), measured=users_bytes
    )
    c = broadcast_if_fits(
        c, bound_from=(contents_bound if contents_bound is not None else contents).select(*c_cols),
        measured=contents_bytes,
    )
    sessions = logs.select(
        "session_id", "user_id", "content_id", "start_timestamp", "end_timestamp",
        "watch_duration_seconds", "device_type", "os",
    )
    joined = sessions.join(u, "user_id", "inner").join(c, "content_id", "inner")
    minutes, rate = viewing_metrics()
    return joined.select(
        "session_id",
        "user_id",
        "content_id",
        surrogate_key("series_name").alias("series_sk"),
        "watch_duration_seconds",
        F.col("duration_minutes").alias("total_duration_minutes"),
        minutes.alias("view_duration_minutes"),
        rate.alias("completion_rate"),
        (rate >= F.lit(0.9)).alias("is_completed_view"),
        "start_timestamp",
        "end_timestamp",
        F.to_date("start_timestamp").alias("viewing_date"),
        "device_type",
        "os",
        "user_country",
        "user_age",
        "registration_date",
        "title",
        "series_name",
        "genre",
        "target_age_group",
        "production_type",
        "release_date",
        "duration_minutes",
    )


def dim_users(users: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """One row per cleaned account: key, country, age and whole days since registration."""
    return users.select(
        surrogate_key("user_id").alias("user_sk"),
        "user_id",
        "country",
        "age",
        F.datediff(F.lit(as_of), F.col("registration_date")).cast("long").alias("days_since_registration"),
    )


def content_viewing_hours(enriched: DataFrame) -> DataFrame:
    """Hours watched per episode: total minutes / 60."""
    return enriched.groupBy("content_id").agg(
        (F.sum("view_duration_minutes") / F.lit(60.0)).alias("total_viewing_hours")
    )


def sentiment_stats(mentions: DataFrame) -> DataFrame:
    """Per episode id: mention count, mean score and polarity counts (NULL ids skipped)."""
    scored = score_mentions(mentions.where(F.col("content_id").isNotNull()))
    s = F.col("sentiment_score")
    return scored.groupBy("content_id").agg(
        F.count(F.lit(1)).alias("total_mentions"),
        F.avg(s).alias("avg_sentiment_score"),
        F.count_if(s > 0).alias("positive_mentions"),
        F.count_if(s < 0).alias("negative_mentions"),
        F.count_if(s == 0).alias("neutral_mentions"),
    )


def dim_content(contents: DataFrame, enriched: DataFrame, mentions: DataFrame) -> DataFrame:
    """Every cleaned episode with hours, cost per viewing hour and mention sentiment."""
    hours = content_viewing_hours(enriched)
    senti = sentiment_stats(mentions)
    base = contents.select(
        "content_id", "title", "season_number", "episode_number", "release_date",
        "production_type", "duration_minutes", "production_cost_euros",
    )
    withh = attach_stats(base, hours, "content_id", zero_fill=["total_viewing_hours"])
    withs = attach_stats(
        withh, senti, "content_id",
        zero_fill=["total_mentions", "positive_mentions", "negative_mentions", "neutral_mentions"],
    )
    h = F.col("total_viewing_hours")
    n = F.col("total_mentions")
    return withs.select(
        surrogate_key("content_id").alias("content_sk"),
        "content_id", "title", "season_number", "episode_number", "release_date",
        "production_type",
        F.year("release_date").cast("long").alias("release_year"),
        "duration_minutes", "production_cost_euros",
        h.alias("total_viewing_hours"),
        F.when(h > 0, F.col("production_cost_euros") / h).alias("cost_per_viewing_hour"),
        n.alias("total_mentions"),
        "avg_sentiment_score",
        "positive_mentions", "negative_mentions", "neutral_mentions",
        F.when(n > 0, F.col("positive_mentions") / n).alias("positive_rate"),
        F.when(n > 0, F.col("negative_mentions") / n).alias("negative_rate"),
    )


def daily_episodes_watched(enriched: DataFrame) -> DataFrame:
    """Distinct episodes per (user, day, series)."""
    return enriched.groupBy("user_id", "viewing_date", "series_name").agg(
        F.count_distinct("content_id").alias("episodes_watched")
    )


def binge_stats(enriched: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Per series: users with some day of ``min_episodes`` or more episodes, and all viewers.

    Two-level grouping: first per (series, user) (the max daily episode count), then per
    series, so both figures are plain counts and no distinct aggregate needs an Expand.
    """
    daily = daily_episodes_watched(enriched)
    per_user = daily.groupBy("series_name", "user_id").agg(F.max("episodes_watched").alias("best_day"))
    return per_user.groupBy("series_name").agg(
        F.count_if(F.col("best_day") >= min_episodes).alias("binge_watchers_count"),
        F.count(F.lit(1)).alias("total_viewers"),
    )


def series_catalog_stats(contents: DataFrame) -> DataFrame:
    """Per (series, genre, age group): first release year, distinct seasons, distinct episode numbers."""
    return contents.groupBy("series_name", "genre", "target_age_group").agg(
        F.year(F.min("release_date")).cast("long").alias("first_release_year"),
        F.count_distinct("season_number").alias("total_seasons"),
        F.count_distinct("episode_number").alias("total_episodes"),
    )


def dim_series(contents: DataFrame, enriched: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Series rows with catalogue figures and binge figures attached by series name.

    The NULL-name group gets 0 and 0, as equality never matches NULL.
    """
    cat = series_catalog_stats(contents)
    binge = binge_stats(enriched, min_episodes).where(F.col("series_name").isNotNull())
    joined = attach_stats(cat, binge, "series_name", zero_fill=["binge_watchers_count", "total_viewers"])
    return joined.select(
        surrogate_key("series_name").alias("series_sk"),
        "series_name", "genre", "target_age_group", "first_release_year", "total_seasons",
        "total_episodes", "binge_watchers_count", "total_viewers",
    )


def dim_devices(logs: DataFrame) -> DataFrame:
    """Distinct (device_type, os) pairs of cleaned sessions, NULL parts left out."""
    pairs = logs.select("device_type", "os").dropna(how="any").distinct()
    return pairs.select(
        F.md5(F.concat_ws("-", "device_type", "os")).alias("device_sk"), "device_type", "os"
    )


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1))).alias("full_date")
    )


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Calendar dimension: key, year, quarter, month, Sunday-based week, day name, weekend flag."""
    d = F.col("full_date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_sk"),
        d,
        F.year(d).cast("long").alias("year"),
        F.quarter(d).cast("long").alias("quarter"),
        F.month(d).cast("long").alias("month"),
        sunday_week(d).alias("week_number"),
        day_name(d).alias("day_of_week"),
        is_weekend(d).alias("is_weekend"),
    )


def series_keys(contents: DataFrame) -> DataFrame:
    """The key column of ``dim_series``: one row per (series, genre, age group) group.

    A series with two genres appears twice, which the fact keeps (it repeats those sessions).
    """
    return (
        contents.select("series_name", "genre", "target_age_group").distinct()
        .select(surrogate_key("series_name").alias("series_fk"))
    )


def fct_viewings(
    enriched: DataFrame,
    contents: DataFrame,
    calendar_start: dt.date = CALENDAR_START,
    calendar_end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Sessions resolved to their five dimension keys.

    Enriched sessions already matched a cleaned account and episode, and every device pair of a
    cleaned session is in ``dim_devices``; so the user, content and device lookups reduce to
    hashing the session's own values plus a non-NULL device test, and the date lookup to a
    calendar range test. Only the series lookup can change row counts (a series with several
    rows repeats its sessions) and stays a join, against a catalogue-sized key table.
    """
    keys = series_keys(contents)
    keys = broadcast_if_fits(keys, bound_from=contents.select("series_name", "genre", "target_age_group"))
    last_day = calendar_end - dt.timedelta(days=1)
    resolved = enriched.where(
        F.col("device_type").isNotNull()
        & F.col("os").isNotNull()
        & F.col("viewing_date").between(F.lit(calendar_start), F.lit(last_day))
    )
    joined = resolved.join(keys, resolved["series_sk"] == keys["series_fk"], "inner")
    return joined.select(
        surrogate_key("session_id").alias("viewing_sk"),
        surrogate_key("user_id").alias("user_fk"),
        surrogate_key("content_id").alias("content_fk"),
        "series_fk",
        date_key("viewing_date").alias("date_fk"),
        F.md5(F.concat_ws("-", "device_type", "os")).alias("device_fk"),
        "view_duration_minutes",
        "completion_rate",
        "is_completed_view",
        "start_timestamp",
        "end_timestamp",
    )
