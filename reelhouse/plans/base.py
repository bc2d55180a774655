"""Staging and base models of the four snapshot feeds.

Staging fixes each feed's column list and types. Base keeps the latest snapshot, drops rows
missing a required field, trims strings (folding case where the model says so) and keeps one
row per trimmed key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from reelhouse.functions.text import lexicon_score, polarity
from reelhouse.operators.cleaning import (
    keep_first,
    normalize_columns,
    require_valid,
)

# Staged column order of each feed.
STG_COLUMNS: dict[str, list[str]] = {
    "contents": [
        "content_id", "title", "series_name", "season_number", "episode_number", "genre",
        "target_age_group", "production_type", "release_date", "duration_minutes",
        "production_cost_euros", "ingestion_date",
    ],
    "users": ["user_id", "registration_date", "country", "age", "subscription_type", "ingestion_date"],
    "viewing_logs": [
        "session_id", "user_id", "content_id", "start_timestamp", "end_timestamp",
        "watch_duration_seconds", "device_type", "os", "ingestion_date",
    ],
    "social_media_mentions": [
        "mention_id", "content_title_mentioned", "content_id", "platform", "author_id",
        "mention_text", "likes_count", "shares_count", "publication_timestamp", "ingestion_date",
    ],
}

# Per feed: key, required columns, positive measures, case folding and the dedup order.
BASE_RULES: dict[str, dict] = {
    "contents": {
        "key": "content_id",
        "not_null": ["content_id"],
        "positive": [],
        "upper": [],
        "lower": [],
        "order": [("release_date", "desc")],
    },
    "users": {
        "key": "user_id",
        "not_null": ["user_id", "registration_date", "age"],
        "positive": [],
        "upper": ["country"],
        "lower": [],
        "order": [("registration_date", "asc")],
    },
    "viewing_logs": {
        "key": "session_id",
        "not_null": ["session_id"],
        "positive": ["watch_duration_seconds"],
        "upper": [],
        "lower": ["device_type", "os"],
        "order": [("start_timestamp", "desc")],
    },
    "social_media_mentions": {
        "key": "mention_id",
        "not_null": ["mention_id", "mention_text", "content_title_mentioned"],
        "positive": [],
        "upper": [],
        "lower": [],
        "order": [("publication_timestamp", "desc")],
    },
}


def stage(raw: DataFrame, feed: str) -> DataFrame:
    """The staged relation of a feed: its declared columns in staged order."""
    return raw.select(*STG_COLUMNS[feed])


def clean_snapshot(
    stg: DataFrame, feed: str, loaded_at: Column | None = None, required: Sequence[str] | None = None
) -> DataFrame:
    """Base rules on rows already restricted to one snapshot: validate, normalise, deduplicate.

    ``required`` replaces the columns that may not be NULL.
    """
    r = BASE_RULES[feed]
    valid = require_valid(stg, r["not_null"] if required is None else required, r["positive"])
    norm = normalize_columns(valid, upper=r["upper"], lower=r["lower"], loaded_at=loaded_at)
    return keep_first(norm, [r["key"]], r["order"], exclude=["_loaded_at"])


def score_mentions(mentions: DataFrame) -> DataFrame:
    """Adds ``sentiment_score`` (lexicon: 1.0, -1.0 or 0.0) to cleaned mentions."""
    return mentions.withColumn("sentiment_score", lexicon_score("mention_text"))


def mention_sentiment(base_mentions: DataFrame) -> DataFrame:
    """Every cleaned mention with its lexicon score and polarity label."""
    scored = score_mentions(base_mentions)
    return scored.select(
        "mention_id", "content_id", "sentiment_score", polarity("sentiment_score").alias("polarity")
    )
