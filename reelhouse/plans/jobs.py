"""Runnable jobs: each takes a SparkSession and the root folder of the raw feeds
(``root/<feed>.parquet``) and returns the result DataFrame, unexecuted.

These are the entry points a scheduler or notebook calls; the model and KPI logic lives in the
other ``plans`` modules as functions of DataFrames.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators.history import VersionedTable
from reelhouse.operators.quality import enforce
from reelhouse.plans import approx as A
from reelhouse.plans import audience as AU
from reelhouse.plans import base as B
from reelhouse.plans import catalog as CAT
from reelhouse.plans import checks as C
from reelhouse.plans import graph as G
from reelhouse.plans import history as H
from reelhouse.plans import kpis as K
from reelhouse.plans import predictions as P
from reelhouse.plans import refresh as RF
from reelhouse.plans import reports as R
from reelhouse.plans import star
from reelhouse.plans import warehouse as W
from reelhouse.plans.context import Models
from reelhouse.sources import landing as L
from reelhouse.sources.files import fresh_dir
from reelhouse.sources.schemas import FEEDS

AS_OF = star.AS_OF


# -- base models ---------------------------------------------------------------------------

def base_contents(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned catalogue: latest snapshot, one row per trimmed episode id."""
    return Models(spark, root).contents


def base_users(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned accounts: latest snapshot, one row per trimmed account id."""
    return Models(spark, root).users


def base_viewing_logs(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sessions: latest snapshot, one row per trimmed session id."""
    return Models(spark, root).logs


def base_social_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned mentions: latest snapshot, one row per trimmed mention id."""
    return Models(spark, root).mentions


def mention_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon score and polarity of every cleaned mention."""
    return B.mention_sentiment(Models(spark, root).mentions)


# -- star schema ---------------------------------------------------------------------------

def viewing_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sessions with account and episode attributes, minutes and completion."""
    return Models(spark, root).enriched


def dim_users(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """User dimension with days since registration at ``as_of``."""
    return star.dim_users(Models(spark, root).users, as_of)


def dim_content(spark: SparkSession, root: str) -> DataFrame:
    """Episode dimension with hours, cost per viewing hour and mention sentiment."""
    m = Models(spark, root)
    return star.dim_content(m.contents, m.enriched, m.mentions)


def dim_series(spark: SparkSession, root: str) -> DataFrame:
    """Series dimension with catalogue and same-day binge figures."""
    return Models(spark, root).dim_series


def dim_devices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct cleaned (device type, OS) pairs with their key."""
    return star.dim_devices(Models(spark, root).logs)


def fct_viewings(spark: SparkSession, root: str) -> DataFrame:
    """Viewing fact resolved to the five dimension keys."""
    m = Models(spark, root)
    return star.fct_viewings(m.enriched, m.contents)


# -- KPIs ----------------------------------------------------------------------------------

def top_original_series(
    spark: SparkSession, root: str, originals_label: str = K.ORIGINALS_LABEL, k: int = 10
) -> DataFrame:
    """Top in-house series by hours watched."""
    return K.top_original_series(Models(spark, root).enriched, originals_label, k)


def top_programmes_by_viewers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top episodes by unique viewers."""
    return K.top_programmes(Models(spark, root).enriched, "unique_viewers", k)


def top_programmes_by_hours(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top episodes by hours watched."""
    return K.top_programmes(Models(spark, root).enriched, "total_hours", k)


def unique_viewers_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return K.unique_viewers_by_genre(Models(spark, root).enriched)


def unique_viewers_by_month(spark: SparkSession, root: str) -> DataFrame:
    return K.unique_viewers_by_month(Models(spark, root).enriched)


def daily_viewing_hours(spark: SparkSession, root: str) -> DataFrame:
    return K.daily_viewing_hours(Models(spark, root).enriched)


def weekly_viewing_hours_by_genre(spark: SparkSession, root: str) -> DataFrame:
    return K.weekly_viewing_hours_by_genre(Models(spark, root).enriched)


def average_completion_by_series(spark: SparkSession, root: str) -> DataFrame:
    return K.average_completion_by_series(Models(spark, root).enriched)


def average_completion_by_device(spark: SparkSession, root: str) -> DataFrame:
    return K.average_completion_by_device(Models(spark, root).enriched)


def consecutive_binge_watchers(
    spark: SparkSession, root: str, gap_minutes: int = 20, min_episodes: int = 3
) -> DataFrame:
    return K.consecutive_binge_watchers(Models(spark, root).enriched, gap_minutes, min_episodes)


def return_rate(spark: SparkSession, root: str) -> DataFrame:
    return K.return_rate(Models(spark, root).enriched)


def device_share(spark: SparkSession, root: str) -> DataFrame:
    return K.device_share(Models(spark, root).enriched)


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return K.peak_hours(Models(spark, root).enriched)


def originals_vs_purchased(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return K.originals_vs_purchased(m.enriched, m.mentions, m.contents)


def engagement_by_content(spark: SparkSession, root: str) -> DataFrame:
    return K.engagement_by_content(Models(spark, root).mentions)


def engagement_by_platform(spark: SparkSession, root: str) -> DataFrame:
    return K.engagement_by_platform(Models(spark, root).mentions)


def buzz_view_correlation(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return K.buzz_view_correlation(m.enriched, m.mentions, m.contents)


def top_terms_per_programme(
    spark: SparkSession, root: str, k: int = 10, stop_words: Sequence[str] = K.STOP_WORDS
) -> DataFrame:
    return K.top_terms_per_programme(Models(spark, root).mentions, k, stop_words)


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return K.daily_active_users(Models(spark, root).enriched)


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return K.weekly_cohort_retention(Models(spark, root).enriched)


def normalized_popularity(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return K.normalized_popularity(m.enriched, m.mentions, m.contents)


def genre_age_affinity(spark: SparkSession, root: str) -> DataFrame:
    return K.genre_age_affinity(Models(spark, root).enriched)


def monthly_content_summary(spark: SparkSession, root: str) -> DataFrame:
    return K.monthly_content_summary(Models(spark, root).enriched)


def audience_overview(spark: SparkSession, root: str) -> DataFrame:
    return K.audience_summary(Models(spark, root).enriched)


def audience_by_country(spark: SparkSession, root: str) -> DataFrame:
    return K.audience_by_country(Models(spark, root).enriched)


def audience_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    return K.audience_by_age_band(Models(spark, root).enriched)


def audience_by_tenure(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return K.audience_by_tenure(Models(spark, root).enriched, as_of)


def content_scorecard(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return K.content_scorecard(m.enriched, m.mentions, m.contents)


def filtered_dashboard_kpis(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Headline figures under the dashboard filters (see ``kpis.filtered_dashboard_kpis``)."""
    return K.filtered_dashboard_kpis(Models(spark, root).enriched, **filters)


def series_binge_ranking(spark: SparkSession, root: str) -> DataFrame:
    return K.series_binge_ranking(Models(spark, root).dim_series)


def completion_drilldown(spark: SparkSession, root: str) -> DataFrame:
    """Mean completion from the whole catalogue down to single episodes."""
    return K.completion_drilldown(Models(spark, root).enriched)


def series_viewer_dropoff(spark: SparkSession, root: str) -> DataFrame:
    """How many viewers of each episode go on to the next one."""
    m = Models(spark, root)
    return K.series_viewer_dropoff(m.enriched, m.contents)


def peak_concurrent_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The most sessions playing at once on each day."""
    return K.peak_concurrent_sessions(Models(spark, root).logs)


def dashboard_refresh(spark: SparkSession, root: str, **filters) -> DataFrame:
    """Every visual of the dashboard under one choice of filters (see ``audience.dashboard_refresh``)."""
    return AU.dashboard_refresh(Models(spark, root).enriched, **filters)


def programme_charts(spark: SparkSession, root: str) -> DataFrame:
    """Daily, weekly and monthly ranks of every episode."""
    return AU.programme_charts(Models(spark, root).enriched)


def viewer_growth(spark: SparkSession, root: str) -> DataFrame:
    """New, retained, returning and lost viewers per day, week and month."""
    return AU.viewer_growth(Models(spark, root).enriched)


def series_recruitment(spark: SparkSession, root: str) -> DataFrame:
    """The viewers that each series brings to the service, and what becomes of them."""
    return AU.series_recruitment(Models(spark, root).enriched)


def campaign_reach_plan(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` episodes that together reach many different viewers."""
    return AU.campaign_reach_plan(spark, Models(spark, root).enriched, k)


def anonymised_session_export(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Sessions for analysis in which at least ``k`` viewers share each combination of traits."""
    return AU.anonymised_session_export(Models(spark, root).enriched, k)


def content_recommendations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For every viewer, the ``k`` unseen episodes that similar viewers watch most."""
    return P.content_recommendations(spark, Models(spark, root).enriched, k)


def viewer_segments(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The segment of every viewer, by hours, completion, genres, devices and time of day."""
    return P.viewer_segments(Models(spark, root).enriched, k)


def viewing_hours_forecast(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Hours expected per genre for the two weeks from ``as_of`` on, with the error of a trial run."""
    return P.viewing_hours_forecast(Models(spark, root).enriched, as_of)


def completion_propensity_model(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """The chance of every session to be completed, by what is known when it starts, with the model's
    error on the two weeks before ``as_of``, which it was not trained on."""
    return P.completion_propensity(Models(spark, root).enriched, as_of)


# -- data quality and reports ------------------------------------------------------------------

def _latest_all(m: Models) -> dict[str, DataFrame]:
    return {feed: m.latest(feed) for feed in FEEDS}


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of every column of each feed's latest snapshot."""
    return C.not_null_report(_latest_all(Models(spark, root)))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Raw key values repeated within each feed's latest snapshot."""
    return C.unique_report(_latest_all(Models(spark, root)))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared lists in the cleaned catalogue, accounts and mentions."""
    m = Models(spark, root)
    return C.accepted_values_report(
        {"base_contents": m.contents, "base_users": m.users, "base_social_mentions": m.mentions}
    )


def check_accepted_range(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with an age outside 13..70 and sessions with completion outside 0..1."""
    m = Models(spark, root)
    return C.accepted_range_report({"base_users": m.users, "viewing_enriched": m.enriched})


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sessions whose account or episode has no cleaned parent row."""
    m = Models(spark, root)
    return C.relationships_report(m.logs, m.users, m.contents)


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse rule suite over the models, one report row per rule (unpublished run:
    the models are evaluated in place; ``build_warehouse`` runs it on published tables).

    The report is one plan, so the rules that read the same model share its shuffle stages
    (adaptive execution reuses identical exchanges) instead of re-running its cleaning and
    joins once per rule. A failed error-level rule raises ``QualityCheckError``.
    """
    m = Models(spark, root)
    models = {
        **{name: m.stg(feed) for name, feed in W.STAGED.items()},
        "base_contents": m.contents, "base_users": m.users, "base_viewing_logs": m.logs,
        "base_social_mentions": m.mentions, "viewing_enriched": m.enriched,
        "dim_users": star.dim_users(m.users, AS_OF),
        "dim_content": star.dim_content(m.contents, m.enriched, m.mentions),
        "dim_series": m.dim_series, "dim_devices": star.dim_devices(m.logs),
        "dim_date": star.dim_date(spark), "fct_viewings": star.fct_viewings(m.enriched, m.contents),
    }
    report = C.quality_report(spark, models)
    rows = report.collect()
    enforce(rows)
    return spark.createDataFrame(rows, report.schema)


def quarantine_invalid_rows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Latest-snapshot rows that cleaning rejects or supersedes, with the reason, written as a
    table beside the base models (``out_root``, default a fresh folder under the checkpoint
    root) and read back."""
    df = R.quarantine_invalid_rows(_latest_all(Models(spark, root)))
    target = out_root or fresh_dir(spark, "quarantine")
    return VersionedTable(spark, f"{target}/quarantine").commit(df)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed keys with several valid rows, with copies and distinct versions."""
    return R.duplicate_key_report(_latest_all(Models(spark, root)))


def fact_coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned sessions that do not reach the fact, with the first reason."""
    m = Models(spark, root)
    return R.fact_coverage_report(
        m.logs, m.users, m.contents,
        users_bytes=m.latest_bytes("users"), contents_bytes=m.latest_bytes("contents"),
    )


def source_freshness(spark: SparkSession, root: str, as_of: dt.date = AS_OF, max_age_days: int = 1) -> DataFrame:
    """Latest snapshot, its age and row count per raw feed."""
    m = Models(spark, root)
    return R.source_freshness({f: m.raw(f) for f in FEEDS}, as_of, max_age_days)


# -- cleaning rules and catalogue operators -------------------------------------------------

def standardize_device_labels(spark: SparkSession, root: str) -> DataFrame:
    return CAT.standardize_device_labels(Models(spark, root).logs)


def standardize_countries(spark: SparkSession, root: str) -> DataFrame:
    return CAT.standardize_countries(Models(spark, root).users)


def fill_series_name(spark: SparkSession, root: str) -> DataFrame:
    return CAT.fill_series_name(Models(spark, root).contents)


def match_mentions_by_title(spark: SparkSession, root: str) -> DataFrame:
    m = Models(spark, root)
    return CAT.match_mentions_by_title(m.mentions, m.contents)


def titles_in_posts(spark: SparkSession, root: str) -> DataFrame:
    """Every episode that a post names in its text; posts without a mentioned title count too."""
    m = Models(spark, root)
    posts = B.clean_snapshot(m.latest("social_media_mentions"), "social_media_mentions", required=["mention_id", "mention_text"])
    return CAT.titles_in_posts(posts, m.contents)


def strip_mention_html(spark: SparkSession, root: str) -> DataFrame:
    return CAT.strip_mention_html(Models(spark, root).mentions)


def user_age_band(spark: SparkSession, root: str) -> DataFrame:
    return CAT.user_age_band(Models(spark, root).users)


def sample_show_titles(spark: SparkSession, root: str, n: int = 30, seed: int = 0) -> DataFrame:
    return CAT.sample_show_titles(Models(spark, root).title_list(), n, seed)


def episode_identifiers(spark: SparkSession, root: str) -> DataFrame:
    return CAT.episode_identifiers(Models(spark, root).contents)


def episodes_by_series(spark: SparkSession, root: str) -> DataFrame:
    return CAT.episodes_by_series(Models(spark, root).contents)


# -- snapshot history ------------------------------------------------------------------------

def snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Accounts added, removed or changed between the two newest user snapshots."""
    return H.snapshot_changes(Models(spark, root).stg("users"))


def users_history(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Type-2 account history written as a table (default: a fresh folder under the
    checkpoint root) and read back."""
    df = H.users_history(Models(spark, root).stg("users"))
    target = out_root or fresh_dir(spark, "users_history")
    return VersionedTable(spark, f"{target}/users_history").commit(df)


def snapshot_archive(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The snapshots of all feeds archived as differences under ``out_root`` (default: a fresh folder
    under the checkpoint root), and what each day added. Days already archived are not stored again."""
    m = Models(spark, root)
    return H.archive_snapshots({f: m.stg(f) for f in FEEDS}, out_root or fresh_dir(spark, "snapshot_archive"))


def incremental_session_upsert(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """The newest snapshot upserted into the sessions table under ``out_root``; a new table starts
    from the previous snapshot, if there is one."""
    stg = Models(spark, root).stg("viewing_logs")
    days = H.latest_days(stg, 2)
    target = out_root or fresh_dir(spark, "sessions")
    return H.incremental_session_upsert(VersionedTable(spark, f"{target}/sessions"), stg, days[-1], days[0])


def late_session_report(spark: SparkSession, root: str) -> DataFrame:
    """Sessions first seen in the newest snapshot that started before the previous one."""
    stg = Models(spark, root).stg("viewing_logs")
    days = H.latest_days(stg, 2)
    return H.late_session_report(stg, days[-1], days[0])


# -- landing and the full build -------------------------------------------------------------

def ingest_daily_snapshot(
    spark: SparkSession, root: str, out_root: str | None = None, day: dt.date = AS_OF
) -> DataFrame:
    """Land ``day``'s rows of the four feeds as dated CSV / JSON Lines partitions under
    ``out_root`` (default: a fresh folder under the checkpoint root) and report them."""
    m = Models(spark, root)
    target = out_root or fresh_dir(spark, "landing")
    return L.ingest_daily_snapshot(spark, {f: m.raw(f) for f in FEEDS}, target, day)


def build_warehouse(
    spark: SparkSession, root: str, out_root: str | None = None, as_of: dt.date = AS_OF
) -> DataFrame:
    """Full refresh of every model and the checks; returns per-model row counts."""
    target = out_root or fresh_dir(spark, "warehouse")
    return W.build_warehouse(spark, Models(spark, root, as_of=as_of), target, as_of).report


def refresh_warehouse(
    spark: SparkSession, root: str, out_root: str, as_of: dt.date = AS_OF, until: dt.date | None = None
) -> DataFrame:
    """Bring the warehouse published under ``out_root`` to the state of the snapshots up to ``until``
    (default: all), and report the rows added and removed per table."""
    return RF.refresh_warehouse(spark, Models(spark, root, as_of=as_of, until=until), out_root, as_of)


def incremental_warehouse_refresh(
    spark: SparkSession, root: str, out_root: str | None = None, before: dt.date = dt.date(2026, 11, 30)
) -> DataFrame:
    """What the snapshots after ``before`` change in a warehouse published from those up to it."""
    target = out_root or fresh_dir(spark, "refreshed")
    refresh_warehouse(spark, root, target, until=before)
    return refresh_warehouse(spark, root, target)


# -- approximate KPIs ------------------------------------------------------------------------

def approx_daily_unique_viewers(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct viewers per day and episode, and per day."""
    return A.approx_daily_unique_viewers(Models(spark, root).enriched)


def approx_completion_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of completion per genre."""
    return A.approx_completion_percentiles(Models(spark, root).enriched)


def approx_top_programmes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The most played episodes by a frequent-items sketch."""
    return A.approx_top_programmes(Models(spark, root).enriched, k)


# -- co-viewing graph ------------------------------------------------------------------------

def series_co_viewing_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank and neighbour count of every series on the shared-viewer graph."""
    m = Models(spark, root)
    # Series names come from the catalogue, so its measured size bounds the name index.
    return G.series_co_viewing_rank(spark, m.enriched, names_bytes=m.latest_bytes("contents"))


def series_audience_components(spark: SparkSession, root: str, min_shared: int = G.MIN_SHARED_VIEWERS) -> DataFrame:
    """Series grouped into audience clusters: linked when at least ``min_shared`` distinct users
    watched both, one row per series with its component's smallest name and size."""
    m = Models(spark, root)
    return G.series_audience_components(spark, m.enriched, min_shared, names_bytes=m.latest_bytes("contents"))
