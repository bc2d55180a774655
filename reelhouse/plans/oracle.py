"""Reference SQL (DuckDB dialect) stating what each query returns, over the raw feeds
registered as views under their names.

Each ``sql/<name>.sql`` holds one SELECT that may read the raw feeds and the models it depends
on; ``reference_sql`` prefixes the dependencies as CTEs so every statement stands alone.
``{ws}`` in a file stands for the set of Unicode white-space characters trimmed by the models.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

from reelhouse.functions.text import UNICODE_WHITESPACE

# Direct dependencies of each SQL model on other SQL models.
DEPENDS: dict[str, tuple[str, ...]] = {
    "viewing_enriched": ("base_viewing_logs", "base_users", "base_contents"),
    "dim_users": ("base_users",),
    "mention_scores": ("base_social_mentions",),
    "mention_sentiment": ("mention_scores",),
    "dim_content": ("base_contents", "viewing_enriched", "mention_scores"),
    "dim_series": ("base_contents", "viewing_enriched"),
    "dim_devices": ("base_viewing_logs",),
    "fct_viewings": ("viewing_enriched", "dim_users", "dim_content", "dim_series", "dim_devices", "dim_date"),
    "originals_vs_purchased": ("base_contents", "viewing_enriched", "mention_scores"),
    "engagement_by_content": ("base_social_mentions",),
    "engagement_by_platform": ("base_social_mentions",),
    "episode_buzz": ("base_contents", "viewing_enriched", "base_social_mentions"),
    "buzz_view_correlation": ("episode_buzz",),
    "normalized_popularity": ("episode_buzz",),
    "content_scorecard": ("base_contents", "viewing_enriched", "mention_scores"),
    "series_binge_ranking": ("dim_series",),
    "top_terms_per_programme": ("base_social_mentions",),
    "check_accepted_values": ("base_contents", "base_users", "base_social_mentions"),
    "check_accepted_range": ("base_users", "viewing_enriched"),
    "check_relationships": ("base_viewing_logs", "base_users", "base_contents"),
    "fact_coverage_report": ("base_viewing_logs", "base_users", "base_contents"),
    "standardize_device_labels": ("base_viewing_logs",),
    "standardize_countries": ("base_users",),
    "user_age_band": ("base_users",),
    "fill_series_name": ("base_contents",),
    "episode_identifiers": ("base_contents",),
    "episodes_by_series": ("base_contents",),
    "strip_mention_html": ("base_social_mentions",),
    "series_viewer_dropoff": ("base_contents", "viewing_enriched"),
    "peak_concurrent_sessions": ("base_viewing_logs",),
    "match_mentions_by_title": ("base_contents", "base_social_mentions"),
    "titles_in_posts": ("base_contents",),
}
SESSION_KPIS = (
    "top_original_series", "top_programmes_by_viewers", "top_programmes_by_hours",
    "unique_viewers_by_genre", "unique_viewers_by_month", "daily_viewing_hours",
    "weekly_viewing_hours_by_genre", "average_completion_by_series", "average_completion_by_device",
    "daily_active_users", "device_share", "peak_hours", "return_rate", "weekly_cohort_retention",
    "genre_age_affinity", "monthly_content_summary", "audience_overview", "audience_by_country",
    "audience_by_age_band", "audience_by_tenure", "filtered_dashboard_kpis", "consecutive_binge_watchers",
    "series_audience_components", "completion_drilldown", "dashboard_refresh", "programme_charts", "viewer_growth",
    "series_recruitment", "anonymised_session_export",
)
for _name in SESSION_KPIS:
    DEPENDS[_name] = ("viewing_enriched",)

# SQL models that only serve as building blocks of others.
HELPERS = ("mention_scores", "episode_buzz", "dim_date")


def _ws_literal() -> str:
    return "(" + " || ".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE) + ")"


@cache
def model_sql(name: str) -> str:
    """The SELECT of one SQL model, placeholders filled."""
    text = resources.files("reelhouse.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
    return text.replace("{ws}", _ws_literal())


def _closure(name: str, seen: list[str]) -> None:
    for dep in DEPENDS.get(name, ()):
        if dep not in seen:
            _closure(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    """A standalone statement for ``name``: its dependencies as CTEs, then its SELECT."""
    deps: list[str] = []
    _closure(name, deps)
    ctes = [f"{d} AS (\n{model_sql(d)}\n)" for d in deps] + [f"__result AS (\n{model_sql(name)}\n)"]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM __result"


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files("reelhouse.plans").joinpath("sql").iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n not in HELPERS)


def reference_sql() -> dict[str, str]:
    """Query name -> standalone DuckDB statement, for every query that has reference SQL."""
    return {n: statement(n) for n in available()}
