"""Operational reports: rejected rows, duplicate keys, fact coverage and source freshness."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators.cleaning import dedup_order, invalid_reason, normalize_columns, require_valid
from reelhouse.operators.joins import broadcast_if_fits
from reelhouse.plans.base import BASE_RULES
from reelhouse.plans.star import CALENDAR_END, CALENDAR_START


def quarantine(latest: DataFrame, feed: str) -> DataFrame:
    """Rows of one feed's latest snapshot that do not become base rows, with the reason.

    'missing_required' (a required field is NULL), 'non_positive_<measure>' (a measure is zero
    or negative) or 'superseded' (valid, but another row won deduplication for its trimmed key).
    ``record_key`` is the untrimmed key. Quarantined rows plus base rows equal the snapshot.
    """
    r = BASE_RULES[feed]
    key = r["key"]
    reason = invalid_reason(r["not_null"], r["positive"])
    tagged = latest.withColumn("__reason", reason).withColumn("__record_key", F.col(key))
    rejected = tagged.where(F.col("__reason").isNotNull()).select(
        F.lit(feed).alias("source"), F.col("__record_key").alias("record_key"), F.col("__reason").alias("reason")
    )
    valid = require_valid(tagged.drop("__reason"), r["not_null"], r["positive"])
    norm = normalize_columns(valid, upper=r["upper"], lower=r["lower"], untouched=["__record_key"])
    # Rows equal after trimming tie on every output column; the untrimmed key settles them.
    order = dedup_order(norm, [key], r["order"], exclude=["_loaded_at", "__record_key"])
    w = Window.partitionBy(key).orderBy(*order, F.col("__record_key").asc_nulls_first())
    ranked = norm.withColumn("dedup_rank", F.row_number().over(w))
    superseded = ranked.where(F.col("dedup_rank") > 1).select(
        F.lit(feed).alias("source"), F.col("__record_key").alias("record_key"), F.lit("superseded").alias("reason")
    )
    return rejected.unionByName(superseded)


def quarantine_invalid_rows(latest: Mapping[str, DataFrame]) -> DataFrame:
    """``quarantine`` over every feed's latest snapshot."""
    parts = [quarantine(df, feed) for feed, df in latest.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_keys(latest: DataFrame, feed: str) -> DataFrame:
    """Trimmed keys with several rows after the base filters, before deduplication:
    copies = rows, versions = distinct rows over the trimmed columns (snapshot date excluded)."""
    r = BASE_RULES[feed]
    key = r["key"]
    valid = require_valid(latest, r["not_null"], r["positive"])
    norm = normalize_columns(valid, upper=r["upper"], lower=r["lower"]).drop("_loaded_at")
    others = [c for c in norm.columns if c != "ingestion_date"]
    return (
        norm.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.struct(*others)).alias("versions"),
        )
        .where(F.col("copies") > 1)
        .select(F.lit(feed).alias("source"), F.col(key).alias("key_value"), "copies", "versions")
    )


def duplicate_key_report(latest: Mapping[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(df, feed) for feed, df in latest.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fact_coverage_report(
    logs: DataFrame,
    users: DataFrame,
    contents: DataFrame,
    users_bytes: int | None = None,
    contents_bytes: int | None = None,
    calendar_start: dt.date = CALENDAR_START,
    calendar_end: dt.date = CALENDAR_END,
) -> DataFrame:
    """Cleaned sessions absent from the fact, with the first reason that drops them:
    'unknown_user', 'unknown_content', 'missing_device' or 'off_calendar'.

    ``*_bytes`` are known upper bounds of the key sides' sizes; without them each side is
    measured before it may be broadcast."""
    uk = users.select(F.col("user_id").alias("__uid"), F.lit(True).alias("__user_ok"))
    ck = contents.select(F.col("content_id").alias("__cid"), F.lit(True).alias("__content_ok"))
    uk = broadcast_if_fits(uk, measured=users_bytes)
    ck = broadcast_if_fits(ck, measured=contents_bytes)
    s = logs.select("session_id", "user_id", "content_id", "device_type", "os", "start_timestamp")
    j = s.join(uk, s["user_id"] == uk["__uid"], "left").join(ck, s["content_id"] == ck["__cid"], "left")
    day = F.to_date("start_timestamp")
    last_day = calendar_end - dt.timedelta(days=1)
    reason = (
        F.when(F.col("__user_ok").isNull(), "unknown_user")
        .when(F.col("__content_ok").isNull(), "unknown_content")
        .when(F.col("device_type").isNull() | F.col("os").isNull(), "missing_device")
        .when(day.isNull() | ~day.between(F.lit(calendar_start), F.lit(last_day)), "off_calendar")
    )
    return j.select("session_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def source_freshness(raw: Mapping[str, DataFrame], as_of: dt.date, max_age_days: int = 1) -> DataFrame:
    """Per feed: latest snapshot date, its age at ``as_of``, a staleness flag and its row count.

    Each feed is grouped by snapshot date (one small row per day) and the newest day is kept,
    so each feed is read once.
    """
    parts = []
    for name, df in raw.items():
        per_day = df.groupBy("ingestion_date").agg(F.count(F.lit(1)).alias("n"))
        latest = per_day.agg(
            F.max("ingestion_date").alias("latest_snapshot"),
            F.max_by("n", "ingestion_date").alias("latest_rows"),
        )
        parts.append(latest.select(F.lit(name).alias("source"), "latest_snapshot", "latest_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = F.datediff(F.lit(as_of), F.col("latest_snapshot")).cast("long")
    return out.select(
        "source", "latest_snapshot", age.alias("age_days"), (age > max_age_days).alias("stale"),
        F.coalesce(F.col("latest_rows"), F.lit(0)).cast("long").alias("latest_rows"),
    )
