"""Declared schemas of the raw feeds.

Raw feeds are never inferred: every reader passes one of these, so a value that does not
fit its type fails the read instead of silently turning into NULL.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SNAPSHOT_COL = "ingestion_date"


def _s(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# File columns of each landed feed, in file order (the snapshot date comes from the path).
CONTENTS = _s(
    ("content_id", StringType()),
    ("title", StringType()),
    ("series_name", StringType()),
    ("season_number", LongType()),
    ("episode_number", LongType()),
    ("genre", StringType()),
    ("target_age_group", StringType()),
    ("production_type", StringType()),
    ("release_date", DateType()),
    ("duration_minutes", LongType()),
    ("production_cost_euros", LongType()),
)

USERS = _s(
    ("user_id", StringType()),
    ("registration_date", DateType()),
    ("country", StringType()),
    ("age", LongType()),
    ("subscription_type", StringType()),
)

VIEWING_LOGS = _s(
    ("session_id", StringType()),
    ("user_id", StringType()),
    ("content_id", StringType()),
    ("start_timestamp", TimestampNTZType()),
    ("end_timestamp", TimestampNTZType()),
    ("watch_duration_seconds", LongType()),
    ("device_type", StringType()),
    ("os", StringType()),
)

SOCIAL_MENTIONS = _s(
    ("mention_id", StringType()),
    ("content_id", StringType()),
    ("content_title_mentioned", StringType()),
    ("platform", StringType()),
    ("author_id", StringType()),
    ("mention_text", StringType()),
    ("likes_count", LongType()),
    ("shares_count", LongType()),
    ("publication_timestamp", TimestampNTZType()),
)

TITLE_LIST = _s(
    ("title_id", StringType()),
    ("type", StringType()),
    ("title", StringType()),
    ("release_year", LongType()),
)

# Feed name -> file schema. The four snapshot feeds also carry ``ingestion_date``.
FEEDS: dict[str, StructType] = {
    "contents": CONTENTS,
    "users": USERS,
    "viewing_logs": VIEWING_LOGS,
    "social_media_mentions": SOCIAL_MENTIONS,
}

# How each snapshot feed lands: CSV for the catalogue and accounts, JSON Lines for events.
LANDING_FORMAT: dict[str, str] = {
    "contents": "csv",
    "users": "csv",
    "viewing_logs": "json",
    "social_media_mentions": "json",
}


def with_snapshot(schema: StructType) -> StructType:
    """The file schema plus the ``ingestion_date`` DATE column."""
    return StructType(list(schema.fields) + [StructField(SNAPSHOT_COL, DateType(), True)])
