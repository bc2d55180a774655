"""Audience, retention, engagement and cost KPIs over the star schema.

Inputs are the enriched sessions (``S``, one row per session), the cleaned mentions (``M``) and
the cleaned catalogue. Every KPI is a grouped aggregate with map-side partial aggregation;
shares and scaling use totals from a scalar subquery (``DataFrame.scalar``) instead of a cross
join, and top-k lists use ``orderBy().limit()`` (a per-partition top-k merged once).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.bands import age_band, tenure_band
from reelhouse.functions.calendar import day_name, monday_week_start, month_start, sunday_week
from reelhouse.functions.text import letter_words, lexicon_score, nfc
from reelhouse.operators.intervals import open_intervals
from reelhouse.operators.joins import attach_stats
from reelhouse.operators.runs import back_to_back_runs
from reelhouse.plans.star import AS_OF

ORIGINALS_LABEL = "Original Studio"

# Words left out of the word cloud.
STOP_WORDS = (
    "les", "des", "une", "est", "pour", "pas", "par", "sur", "que", "qui", "dans", "avec",
    "mais", "plus", "tout", "très", "cette", "son", "ses", "aux",
)


def hours() -> Column:
    """Hours watched (0.0 over no sessions).

    Whole seconds are summed and divided once, so equal totals tie however they are split.
    """
    seconds = F.sum(F.round(F.col("view_duration_minutes") * 60).cast("long"))
    return F.coalesce(seconds, F.lit(0)) / F.lit(3600.0)


def audience_measures() -> list[Column]:
    """Views, active users, hours, completed views and mean completion."""
    return [
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("active_users"),
        hours().alias("total_hours"),
        F.count_if(F.col("is_completed_view")).alias("completed_views"),
        F.avg("completion_rate").alias("avg_completion_rate"),
    ]


def audience_summary(S: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Audience measures overall (one row, also over no sessions) or per ``by`` group."""
    if not by:
        return S.agg(*audience_measures())
    return S.groupBy(*by).agg(*audience_measures())


def audience_by_country(S: DataFrame) -> DataFrame:
    return audience_summary(S, ["user_country"])


def audience_by_age_band(S: DataFrame) -> DataFrame:
    return audience_summary(S, [age_band("user_age").alias("age_band")])


def audience_by_tenure(S: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    tenure = F.datediff(F.lit(as_of), F.col("registration_date"))
    return audience_summary(S, [tenure_band(tenure).alias("tenure_band")])


def dashboard_sessions(
    S: DataFrame,
    date_range: tuple[dt.date, dt.date] | None,
    device_types: Sequence[str] | None,
    production_type: str | None,
) -> DataFrame:
    """Sessions that pass the dashboard's filters; a filter given as None is not applied."""
    cond = F.lit(True)
    if date_range is not None:
        cond = cond & F.col("viewing_date").between(F.lit(date_range[0]), F.lit(date_range[1]))
    if device_types is not None:
        cond = cond & F.col("device_type").isin(list(device_types))
    if production_type is not None:
        cond = cond & (F.col("production_type") == F.lit(production_type))
    return S.where(cond)


def filtered_dashboard_kpis(
    S: DataFrame,
    date_range: tuple[dt.date, dt.date] | None = (dt.date(2026, 11, 1), dt.date(2026, 11, 30)),
    device_types: Sequence[str] | None = ("smartphone", "tablette"),
    production_type: str | None = ORIGINALS_LABEL,
) -> DataFrame:
    """Headline audience figures under the dashboard's date, device and production filters;
    a filter given as None is not applied."""
    return audience_summary(dashboard_sessions(S, date_range, device_types, production_type))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank_position") -> DataFrame:
    """The first ``k`` rows under ``order`` with their 1-based position.

    ``orderBy().limit()`` plans a per-partition top-k merged once; the numbering then runs
    over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("long"))


def top_original_series(S: DataFrame, originals_label: str = ORIGINALS_LABEL, k: int = 10) -> DataFrame:
    """In-house series by hours watched, with unique viewers and mean completion."""
    groups = (
        S.where(F.col("production_type") == F.lit(originals_label))
        .groupBy("series_name", "genre", "production_type")
        .agg(
            hours().alias("total_hours_watched"),
            F.count_distinct("user_id").alias("unique_viewers"),
            F.avg("completion_rate").alias("avg_completion_rate"),
        )
    )
    order = [
        F.col("total_hours_watched").desc(),
        F.col("series_name").asc_nulls_last(),
        F.col("genre").asc_nulls_last(),
    ]
    return top_k(groups, order, k).select(
        "rank_position", "series_name", "genre", "production_type", "total_hours_watched",
        "unique_viewers", "avg_completion_rate",
    )


def programme_stats(S: DataFrame) -> DataFrame:
    """Per episode: title, unique viewers, hours and sessions."""
    return S.groupBy("content_id").agg(
        F.max("title").alias("title"),
        F.count_distinct("user_id").alias("unique_viewers"),
        hours().alias("total_hours"),
        F.count(F.lit(1)).alias("sessions"),
    )


def top_programmes(S: DataFrame, by: str = "unique_viewers", k: int = 10) -> DataFrame:
    """Episodes ranked by ``unique_viewers`` or ``total_hours``; ties by content id."""
    order = [F.col(by).desc(), F.col("content_id").asc()]
    return top_k(programme_stats(S), order, k).select(
        "rank_position", "content_id", "title", "unique_viewers", "total_hours", "sessions"
    )


def unique_viewers_by_genre(S: DataFrame) -> DataFrame:
    return S.groupBy("genre").agg(
        F.count_distinct("user_id").alias("unique_viewers"),
        F.count(F.lit(1)).alias("sessions"),
        hours().alias("total_hours"),
    )


def unique_viewers_by_month(S: DataFrame) -> DataFrame:
    return S.groupBy(month_start("viewing_date").alias("month_start")).agg(
        F.count_distinct("user_id").alias("unique_viewers"),
        F.count(F.lit(1)).alias("sessions"),
    )


def daily_viewing_hours(S: DataFrame) -> DataFrame:
    return S.groupBy("viewing_date").agg(
        hours().alias("total_hours"),
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("is_completed_view")).alias("completed_views"),
    )


def weekly_viewing_hours_by_genre(S: DataFrame) -> DataFrame:
    return S.groupBy(
        F.year("viewing_date").cast("long").alias("year"),
        sunday_week("viewing_date").alias("week_number"),
        "genre",
    ).agg(hours().alias("total_hours"), F.count(F.lit(1)).alias("sessions"))


def completion_measures() -> list[Column]:
    return [
        F.avg("completion_rate").alias("avg_completion_rate"),
        (F.count_if(F.col("is_completed_view")) / F.count(F.lit(1))).alias("completed_share"),
        F.count(F.lit(1)).alias("sessions"),
    ]


def average_completion_by_series(S: DataFrame) -> DataFrame:
    return S.groupBy("series_name").agg(*completion_measures())


def average_completion_by_device(S: DataFrame) -> DataFrame:
    return S.groupBy("device_type", "os").agg(*completion_measures())


def daily_active_users(S: DataFrame) -> DataFrame:
    return S.groupBy("viewing_date").agg(
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("sessions"),
    )


def device_share(S: DataFrame) -> DataFrame:
    """Sessions and share of all sessions per device type."""
    per = S.groupBy("device_type").agg(F.count(F.lit(1)).alias("sessions"))
    total = per.agg(F.sum("sessions")).scalar()
    return per.select("device_type", "sessions", (F.col("sessions") / total).alias("share"))


def peak_hours(S: DataFrame) -> DataFrame:
    """Sessions and distinct viewers per (weekday name, start hour), read as stored."""
    return S.groupBy(
        day_name(F.to_date("start_timestamp")).alias("day_of_week"),
        F.hour("start_timestamp").cast("long").alias("start_hour"),
    ).agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("viewers"))


def return_rate(S: DataFrame) -> DataFrame:
    """Share of viewers active on 2+ days and the pooled mean gap between consecutive active days.

    The gaps of one viewer telescope to (last day - first day) over (days - 1), so the pooled
    mean needs only per-viewer min, max and distinct-day count: no per-viewer window.
    """
    per_user = (
        S.where(F.col("viewing_date").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("viewing_date").alias("days"),
            F.datediff(F.max("viewing_date"), F.min("viewing_date")).alias("span"),
        )
    )
    viewers = S.select("user_id").distinct()
    per_user = viewers.join(per_user, "user_id", "left").fillna(0, ["days", "span"])
    returning = F.col("days") >= 2
    return per_user.agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(returning).alias("returning_viewers"),
        F.try_divide(F.count_if(returning), F.count(F.lit(1))).alias("return_rate"),
        F.try_divide(
            F.sum(F.when(returning, F.col("span"))).cast("double"),
            F.sum(F.when(returning, F.col("days") - 1)),
        ).alias("avg_days_between_visits"),
    )


def weekly_cohort_retention(S: DataFrame) -> DataFrame:
    """Share of each first-viewing week's users active again n weeks later (Monday weeks)."""
    weeks = (
        S.where(F.col("viewing_date").isNotNull())
        .select("user_id", monday_week_start("viewing_date").alias("week"))
        .distinct()
    )
    cohorts = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = cohorts.groupBy(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("long").alias("week_offset")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    sizes = active.where(F.col("week_offset") == 0).select(
        "cohort_week", F.col("active_users").alias("cohort_size")
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "cohort_size", "active_users",
        (F.col("active_users") / F.col("cohort_size")).alias("retention"),
    )


def originals_vs_purchased(S: DataFrame, M: DataFrame, contents: DataFrame) -> DataFrame:
    """Per production type of the catalogue: episodes, cost, viewers, hours, completion,
    cost per viewing hour and mean sentiment; each episode's cost counted once."""
    cat = contents.groupBy("production_type").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.sum("production_cost_euros").alias("total_cost"),
    )
    aud = S.groupBy("production_type").agg(
        F.count_distinct("user_id").alias("viewers"),
        hours().alias("total_hours"),
        F.avg("completion_rate").alias("avg_completion_rate"),
    )
    ep_type = contents.select("content_id", "production_type")
    # Summed per episode first: a much discussed episode is one row in the join.
    senti = (
        M.where(F.col("content_id").isNotNull())
        .groupBy("content_id").agg(F.sum(lexicon_score("mention_text")).alias("score"), F.count(F.lit(1)).alias("n"))
        .join(ep_type, "content_id")
        .groupBy("production_type")
        .agg((F.sum("score") / F.sum("n")).alias("avg_sentiment"))
    )
    a = aud.withColumnRenamed("production_type", "__a_type")
    s = senti.withColumnRenamed("production_type", "__s_type")
    out = (
        cat.join(a, cat["production_type"].eqNullSafe(a["__a_type"]), "left")
        .join(s, cat["production_type"].eqNullSafe(s["__s_type"]), "left")
    )
    h = F.coalesce(F.col("total_hours"), F.lit(0.0))
    return out.select(
        "production_type",
        "episodes",
        F.coalesce(F.col("viewers"), F.lit(0)).alias("viewers"),
        h.alias("total_hours"),
        "avg_completion_rate",
        "total_cost",
        F.when(h > 0, F.col("total_cost") / h).alias("cost_per_viewing_hour"),
        "avg_sentiment",
    )


def engagement(M: DataFrame, by: str) -> DataFrame:
    """Mentions, likes, shares and likes + shares per ``by`` value (NULL counts add nothing)."""
    likes = F.coalesce(F.sum("likes_count"), F.lit(0)).cast("long")
    shares = F.coalesce(F.sum("shares_count"), F.lit(0)).cast("long")
    agg = M.groupBy(by).agg(
        F.count(F.lit(1)).alias("mentions"), likes.alias("likes"), shares.alias("shares")
    )
    return agg.withColumn("engagement", F.col("likes") + F.col("shares"))


def engagement_by_content(M: DataFrame) -> DataFrame:
    return engagement(M.where(F.col("content_id").isNotNull()), "content_id")


def engagement_by_platform(M: DataFrame) -> DataFrame:
    return engagement(M, "platform")


def episode_buzz(S: DataFrame, M: DataFrame, contents: DataFrame) -> DataFrame:
    """Per catalogue episode: sessions, mentions and likes (0 when none)."""
    views = S.groupBy("content_id").agg(F.count(F.lit(1)).alias("views"))
    buzz = (
        M.where(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(F.count(F.lit(1)).alias("mentions"), F.sum("likes_count").alias("likes"))
    )
    eps = contents.select("content_id")
    out = attach_stats(eps, views, "content_id", zero_fill=["views"])
    out = attach_stats(out, buzz, "content_id", zero_fill=["mentions", "likes"])
    return out.select("content_id", "views", "mentions", "likes")


def pearson(x: str, y: str) -> Column:
    """Sample Pearson correlation; NULL for fewer than two rows or a constant side."""
    denom = F.stddev_samp(x) * F.stddev_samp(y)
    return F.when(denom > 0, F.try_divide(F.covar_samp(x, y), denom))


def buzz_view_correlation(S: DataFrame, M: DataFrame, contents: DataFrame) -> DataFrame:
    ep = episode_buzz(S, M, contents)
    return ep.agg(
        F.count(F.lit(1)).alias("episodes"),
        pearson("mentions", "views").alias("corr_mentions_views"),
        pearson("likes", "views").alias("corr_likes_views"),
    )


def normalized_popularity(S: DataFrame, M: DataFrame, contents: DataFrame) -> DataFrame:
    """Views and likes per episode, each min-max scaled across episodes, and their mean."""
    ep = episode_buzz(S, M, contents)
    bounds = ep.agg(
        F.struct(
            F.min("views").alias("vmin"), F.max("views").alias("vmax"),
            F.min("likes").alias("lmin"), F.max("likes").alias("lmax"),
        )
    ).scalar()
    withb = ep.withColumn("__b", bounds)

    def scaled(c: str, lo: str, hi: str) -> Column:
        b_lo, b_hi = F.col(f"__b.{lo}"), F.col(f"__b.{hi}")
        return F.when(b_hi > b_lo, (F.col(c) - b_lo) / (b_hi - b_lo))

    out = withb.select(
        "content_id", "views", "likes",
        scaled("views", "vmin", "vmax").alias("views_scaled"),
        scaled("likes", "lmin", "lmax").alias("likes_scaled"),
    )
    return out.withColumn("popularity", (F.col("views_scaled") + F.col("likes_scaled")) / 2)


def genre_age_affinity(S: DataFrame) -> DataFrame:
    """Views per (genre, viewer age band), the band's share of the genre and its lift over the
    band's share of all sessions. Shares are window sums over the small aggregate."""
    per = S.groupBy("genre", age_band("user_age").alias("age_band")).agg(
        F.count(F.lit(1)).alias("views")
    )
    total = per.agg(F.sum("views")).scalar()
    genre_total = F.sum("views").over(Window.partitionBy("genre"))
    band_total = F.sum("views").over(Window.partitionBy("age_band"))
    share = F.col("views") / genre_total
    return per.select(
        "genre", "age_band", "views",
        share.alias("share_of_genre"),
        (share / (band_total / total)).alias("lift"),
    )


def monthly_content_summary(S: DataFrame) -> DataFrame:
    return S.groupBy("content_id", month_start("viewing_date").alias("month_start")).agg(
        *audience_measures()
    )


def content_scorecard(S: DataFrame, M: DataFrame, contents: DataFrame) -> DataFrame:
    """One row per catalogue episode: audience, completion, buzz, sentiment, cost efficiency
    and dense rank by hours within its series."""
    aud = S.groupBy("content_id").agg(*audience_measures())
    senti = (
        M.where(F.col("content_id").isNotNull())
        .groupBy("content_id")
        .agg(
            F.count(F.lit(1)).alias("mentions"),
            F.avg(lexicon_score("mention_text")).alias("avg_sentiment"),
        )
    )
    eps = contents.select("content_id", "series_name", "production_cost_euros")
    out = attach_stats(eps, aud, "content_id", zero_fill=["views", "active_users", "total_hours", "completed_views"])
    out = attach_stats(out, senti, "content_id", zero_fill=["mentions"])
    h = F.col("total_hours")
    rank = F.dense_rank().over(Window.partitionBy("series_name").orderBy(h.desc()))
    return out.select(
        "content_id", "series_name", "views", "active_users", "total_hours", "completed_views",
        "avg_completion_rate", "mentions", "avg_sentiment",
        F.when(h > 0, F.col("production_cost_euros") / h).alias("cost_per_viewing_hour"),
        rank.cast("long").alias("rank_in_series"),
    )


def series_binge_ranking(series: DataFrame) -> DataFrame:
    """Series with viewers ranked by the share of viewers who binge them on one day.

    The input is the series dimension, so the ranking runs over one row per series name.
    """
    per = (
        series.where(F.col("total_viewers") > 0)
        .groupBy("series_name")
        .agg(F.max("binge_watchers_count").alias("binge_watchers_count"), F.max("total_viewers").alias("total_viewers"))
        .withColumn("binge_share", F.col("binge_watchers_count") / F.col("total_viewers"))
    )
    order = [F.col("binge_share").desc(), F.col("total_viewers").desc(), F.col("series_name").asc()]
    return per.select(
        F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank_position"),
        "series_name", "binge_watchers_count", "total_viewers", "binge_share",
    )


def consecutive_binge_watchers(S: DataFrame, gap_minutes: int = 20, min_episodes: int = 3) -> DataFrame:
    """Per series: back-to-back runs of ``min_episodes``+ distinct episodes by one user, and
    the users with such a run."""
    runs = binge_runs(S, gap_minutes, min_episodes)
    return runs.groupBy("series_name").agg(
        F.count(F.lit(1)).alias("binge_runs"),
        F.count_distinct("user_id").alias("binge_users"),
    )


def binge_runs(S: DataFrame, gap_minutes: int = 20, min_episodes: int = 3) -> DataFrame:
    """Each binge run: user, series, first start, last end and distinct episodes."""
    linked = back_to_back_runs(
        S.select("user_id", "series_name", "content_id", "session_id", "start_timestamp", "end_timestamp"),
        user="user_id",
        group="series_name",
        start="start_timestamp",
        end="end_timestamp",
        tiebreak="session_id",
        gap_minutes=gap_minutes,
    )
    runs = linked.groupBy("user_id", "run_id").agg(
        F.first("series_name", ignorenulls=True).alias("series_name"),
        F.min("start_timestamp").alias("run_start"),
        F.max("end_timestamp").alias("run_end"),
        F.count_distinct("content_id").alias("episodes"),
    )
    return runs.where(F.col("series_name").isNotNull() & (F.col("episodes") >= min_episodes)).select(
        "user_id", "series_name", "run_start", "run_end", "episodes"
    )


def top_terms_per_programme(M: DataFrame, k: int = 10, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words (3+ letters, not stop words) of each episode's posts."""
    texts = M.where(F.col("content_id").isNotNull()).select("content_id", "mention_text")
    tokens = texts.select(
        "content_id", F.explode(letter_words(F.lower(nfc(F.col("mention_text"))))).alias("word")
    )
    kept = tokens.where((F.length("word") >= 3) & ~F.col("word").isin(list(stop_words)))
    counts = kept.groupBy("content_id", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("content_id").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank_position", F.row_number().over(w).cast("long"))
    return ranked.where(F.col("rank_position") <= k).select(
        "content_id", "rank_position", "word", "occurrences"
    )


def completion_drilldown(S: DataFrame) -> DataFrame:
    """Sessions, mean completion and completed share at every level of the catalogue.

    ``level`` is 'all', 'genre', 'series' or 'content'; the columns below a row's level are NULL. It
    comes from the grouping itself, so the group of a NULL genre or series is not taken for a total.
    Sums per episode are formed first; only they are repeated for the higher levels.
    """
    episodes = S.groupBy("genre", "series_name", "content_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("completion_rate").alias("rates"),
        F.count_if("is_completed_view").alias("completed"),
    )
    levels = F.array(*[F.lit(name) for name in ("all", "genre", "series", "content")])
    # The grouping id has a bit for each column that a row sums over: 7, 3, 1 and 0 from the top down.
    depth = 4 - F.length(F.bin(F.grouping_id() * 2 + 1)).cast("int")
    return (
        episodes.rollup("genre", "series_name", "content_id")
        .agg(F.element_at(levels, depth + 1).alias("level"), F.sum("n").alias("sessions"),
             (F.sum("rates") / F.sum("n")).alias("avg_completion_rate"), (F.sum("completed") / F.sum("n")).alias("completed_share"))
        .select("level", "genre", "series_name", "content_id", "sessions", "avg_completion_rate", "completed_share")
    )


def series_viewer_dropoff(S: DataFrame, contents: DataFrame) -> DataFrame:
    """For every episode of a series, its viewers and how many of them went on to the next episode.

    A viewer went on if any session of the next episode starts after their first one of this episode,
    that is, if their last start of the next is later than their first start of this. Both are single
    times per viewer and episode; each such row is counted for its own episode and handed to the one
    before it, so one grouping brings them together and sessions are never joined to each other.
    """
    order = Window.partitionBy("series_name").orderBy("season_number", "episode_number", "content_id")
    episodes = contents.dropna(subset=["series_name", "season_number", "episode_number"]).select(
        "content_id", "series_name", "season_number", "episode_number",
        F.lead("content_id").over(order).alias("next_content_id"), F.lag("content_id").over(order).alias("previous_id"),
    )
    seen = S.where(F.col("start_timestamp").isNotNull()).groupBy("user_id", "content_id").agg(
        F.min("start_timestamp").alias("first"), F.max("start_timestamp").alias("last"))
    own = F.struct("content_id", "first", F.lit(None).cast("timestamp_ntz").alias("next_last"))
    handed = F.struct(F.col("previous_id").alias("content_id"), F.lit(None).cast("timestamp_ntz").alias("first"),
                      F.col("last").alias("next_last"))
    viewers = (
        seen.join(episodes.select("content_id", "previous_id"), "content_id")
        .select("user_id", F.explode(F.array(own, handed)).alias("seen")).select("user_id", "seen.*")
        .where(F.col("content_id").isNotNull())
        .groupBy("user_id", "content_id").agg(F.min("first").alias("first"), F.max("next_last").alias("next_last"))
        .groupBy("content_id").agg(F.count("first").alias("viewers"),
                                   F.count_if(F.col("next_last") > F.col("first")).alias("continued_viewers"))
    )
    counted = attach_stats(episodes, viewers, "content_id", zero_fill=["viewers", "continued_viewers"])
    continued = F.when(F.col("next_content_id").isNotNull(), F.col("continued_viewers"))
    return counted.select(
        "content_id", "series_name", "season_number", "episode_number", "next_content_id", "viewers",
        continued.alias("continued_viewers"), F.when(F.col("viewers") > 0, continued / F.col("viewers")).alias("continuation_rate"),
    )


def peak_concurrent_sessions(logs: DataFrame) -> DataFrame:
    """Per day on which sessions start: their number, the most playing at once, and when first reached.

    A session plays from its start for the seconds watched; its end time is not used.
    """
    played = logs.select("start_timestamp", (
        F.col("start_timestamp") + F.make_dt_interval(secs=F.col("watch_duration_seconds"))).alias("stop"))
    peak = F.struct(-F.col("open"), "moment")
    return (
        open_intervals(played, "start_timestamp", "stop")
        .groupBy(F.to_date("moment").alias("viewing_date"))
        .agg(F.sum("started").alias("sessions_started"), F.max("open").alias("peak_sessions"), F.min_by("moment", peak).alias("peak_at"))
    )
