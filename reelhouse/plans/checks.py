"""The warehouse's declared data-quality rules and the check reports built from them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.quality import (
    Rule,
    check_accepted_range,
    check_accepted_values,
    check_relationships,
    check_unique,
    null_counts,
    run_checks,
)
from reelhouse.plans.base import BASE_RULES

# Accepted values of the catalogue, account and mention columns.
GENRES = ("Action", "Aventure", "Comédie", "Éducatif", "Science-Fiction", "Fantaisie", "Documentaire")
AGE_GROUPS = ("3-5 ans", "6-8 ans", "9-12 ans", "13-17 ans", "18-24 ans", "25-34 ans", "35-44 ans", "45-54 ans")
PRODUCTION_TYPES = ("Original Studio", "Achat")
COUNTRIES = ("FR", "BE", "CH", "LU")
SUBSCRIPTIONS = ("Gratuit",)
PLATFORMS = ("Twitter", "Facebook", "TikTok", "Instagram")

VALUE_RULES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("base_contents", "genre", GENRES),
    ("base_contents", "target_age_group", AGE_GROUPS),
    ("base_contents", "production_type", PRODUCTION_TYPES),
    ("base_users", "country", COUNTRIES),
    ("base_users", "subscription_type", SUBSCRIPTIONS),
    ("base_social_mentions", "platform", PLATFORMS),
)

RANGE_RULES: tuple[tuple[str, str, str, float, float], ...] = (
    ("base_users", "age", "user_id", 13, 70),
    ("viewing_enriched", "completion_rate", "session_id", 0, 1),
)

FEED_KEYS = {feed: rules["key"] for feed, rules in BASE_RULES.items()}


def not_null_report(latest: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, failures, passed) for every column of each feed's latest
    snapshot except the snapshot date; one aggregate pass per feed."""
    parts = []
    for name, df in latest.items():
        cols = [c for c in df.columns if c != "ingestion_date"]
        parts.append(null_counts(df, cols).select(F.lit(name).alias("table_name"), "column_name", "failures"))
    out = _union(parts)
    return out.withColumn("passed", F.col("failures") == 0)


def unique_report(latest: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, occurrences) for raw key values repeated in a latest snapshot."""
    parts = [
        check_unique(df, FEED_KEYS[name]).select(
            F.lit(name).alias("table_name"), F.col(FEED_KEYS[name]).alias("key_value"), "occurrences"
        )
        for name, df in latest.items()
    ]
    return _union(parts)


def accepted_values_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model, column_name, value, occurrences) for values outside the declared lists."""
    parts = [
        check_accepted_values(models[m], c, vals).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("value"), "occurrences"
        )
        for m, c, vals in VALUE_RULES
    ]
    return _union(parts)


def accepted_range_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """(model, column_name, row_key, value) for rows outside the inclusive bounds."""
    parts = [
        check_accepted_range(models[m], c, lo, hi).select(
            F.lit(m).alias("model"), F.lit(c).alias("column_name"),
            F.col(key).alias("row_key"), F.col(c).cast("double").alias("value"),
        )
        for m, c, key, lo, hi in RANGE_RULES
    ]
    return _union(parts)


def relationships_report(logs: DataFrame, users: DataFrame, contents: DataFrame) -> DataFrame:
    """(rule, session_id, key_value) for cleaned sessions whose user or episode is unknown."""
    parts = [
        check_relationships(logs, col, parent, col).select(
            F.lit(col).alias("rule"), "session_id", F.col(col).alias("key_value")
        )
        for col, parent in (("user_id", users), ("content_id", contents))
    ]
    return _union(parts)


#: Columns of each model that may not be null. Cleaning guarantees those before the bar, so a null there
#: is an error; the others pass on whatever the feeds hold.
NOT_NULL = {
    "stg_contents": "| content_id title series_name season_number episode_number genre target_age_group "
                    "production_type release_date duration_minutes production_cost_euros",
    "stg_users": "| user_id registration_date country age subscription_type",
    "stg_viewing_logs": "| session_id user_id content_id start_timestamp end_timestamp watch_duration_seconds device_type os",
    "stg_social_mentions": "| mention_id content_title_mentioned content_id platform author_id mention_text likes_count "
                           "shares_count publication_timestamp",
    "base_contents": "content_id | title series_name season_number episode_number genre target_age_group "
                     "production_type release_date duration_minutes production_cost_euros",
    "base_users": "user_id registration_date age | country subscription_type",
    "base_viewing_logs": "session_id watch_duration_seconds | user_id content_id start_timestamp end_timestamp device_type os",
    "base_social_mentions": "mention_id mention_text content_title_mentioned | content_id platform author_id likes_count "
                            "shares_count publication_timestamp",
    "viewing_enriched": "session_id user_id content_id watch_duration_seconds view_duration_minutes completion_rate "
                        "is_completed_view | total_duration_minutes start_timestamp end_timestamp viewing_date device_type os",
    "dim_users": "user_sk user_id days_since_registration | country age",
    "dim_content": "content_sk content_id | title season_number episode_number release_date release_year duration_minutes "
                   "production_cost_euros",
    "dim_series": "series_sk | series_name genre target_age_group first_release_year total_seasons total_episodes",
    "dim_devices": "device_sk device_type os |",
    "dim_date": "date_sk full_date year quarter month week_number day_of_week is_weekend |",
    "fct_viewings": "viewing_sk user_fk content_fk series_fk date_fk device_fk view_duration_minutes completion_rate "
                    "is_completed_view | start_timestamp end_timestamp",
}
#: Columns whose values may not repeat. A series with two genres repeats its key, and so its sessions.
UNIQUE = {
    "base_contents": "content_id |", "base_users": "user_id |", "base_viewing_logs": "session_id |",
    "base_social_mentions": "mention_id |", "dim_users": "user_sk user_id |", "dim_content": "content_sk content_id |",
    "dim_series": "| series_sk", "dim_devices": "device_sk |", "dim_date": "date_sk full_date |", "fct_viewings": "| viewing_sk",
}
STAGED_KEYS = {"stg_contents": "content_id", "stg_users": "user_id", "stg_viewing_logs": "session_id",
               "stg_social_mentions": "mention_id"}


def _columns(declared: dict[str, str]) -> Iterator[tuple[str, str, str]]:
    """(model, column, severity) of a declaration."""
    for model, names in declared.items():
        sure, open_ = names.split("|")
        yield from ((model, c, "error") for c in sure.split())
        yield from ((model, c, "warning") for c in open_.split())


def warehouse_rules() -> list[Rule]:
    """The rule suite run after each build.

    A rule that faulty feeds can break is a warning; one that only a fault of the build can break is an
    error. Staged feeds hold every snapshot as it came, so their ids are unique within a snapshot day.
    """
    rules = [Rule(m, c, "not_null", severity) for m, c, severity in _columns(NOT_NULL)]
    rules += [Rule(m, c, "unique", severity) for m, c, severity in _columns(UNIQUE)]
    rules += [Rule(m, c, "unique", "warning", within=("ingestion_date",)) for m, c in STAGED_KEYS.items()]
    cleaned = ("genre", "subscription_type", "platform")
    for model, column, values in VALUE_RULES:
        models = [model.replace("base_", "stg_"), *([model] if column in cleaned else [])]
        rules += [Rule(m, column, "accepted_values", "warning", values=values) for m in models]
    rules += [
        Rule("dim_series", "genre", "accepted_values", "warning", values=GENRES),
        Rule("stg_users", "age", "accepted_range", "warning", lo=13, hi=70),
        Rule("base_users", "age", "accepted_range", "warning", lo=13, hi=70),
        Rule("viewing_enriched", "completion_rate", "accepted_range", "warning", lo=0, hi=1),
        Rule("fct_viewings", "completion_rate", "accepted_range", "warning", lo=0, hi=1),
        Rule("dim_date", "quarter", "accepted_range", lo=1, hi=4),
        Rule("dim_date", "month", "accepted_range", lo=1, hi=12),
    ]
    for layer in ("stg", "base"):
        for column, parent in (("user_id", "users"), ("content_id", "contents")):
            rules.append(Rule(f"{layer}_viewing_logs", column, "relationships", "warning", parent=f"{layer}_{parent}",
                              parent_field=column))
    for name, parent in (("user", "dim_users"), ("content", "dim_content"), ("series", "dim_series"), ("date", "dim_date"),
                         ("device", "dim_devices")):
        rules.append(Rule("fct_viewings", f"{name}_fk", "relationships", parent=parent, parent_field=f"{name}_sk"))
    return rules


def quality_report(spark: SparkSession, models: Mapping[str, DataFrame]) -> DataFrame:
    """The warehouse rule suite over published models: one row per rule with its status."""
    rules = [r for r in warehouse_rules() if r.model in models and (r.parent is None or r.parent in models)]
    return run_checks(spark, models, rules)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
