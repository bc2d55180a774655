"""Snapshot-to-snapshot views of the feeds: account changes, account history, session upserts
and late-arriving sessions.

Each snapshot is cleaned alone by its feed's base rules (validation, trimming, one row per key),
so these compare like with like.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.archive import SnapshotArchive
from reelhouse.operators.cleaning import keep_first, normalize_columns, require_valid, snapshot_at
from reelhouse.operators.history import VersionedTable, scd2_history, snapshot_diff
from reelhouse.plans.base import BASE_RULES, clean_snapshot

USER_ATTRS = ["registration_date", "country", "age", "subscription_type"]
SESSION_COLUMNS = [
    "session_id", "user_id", "content_id", "start_timestamp", "end_timestamp",
    "watch_duration_seconds", "device_type", "os", "ingestion_date",
]


def latest_days(stg: DataFrame, n: int = 2) -> list[dt.date]:
    """The ``n`` newest snapshot dates, newest first (reads the snapshot column only)."""
    rows = stg.select("ingestion_date").distinct().orderBy(F.col("ingestion_date").desc()).limit(n).collect()
    return [r[0] for r in rows]


def clean_every_snapshot(stg: DataFrame, feed: str) -> DataFrame:
    """Base rules applied to each snapshot on its own: one row per (snapshot day, key)."""
    r = BASE_RULES[feed]
    valid = require_valid(stg, r["not_null"], r["positive"])
    norm = normalize_columns(valid, upper=r["upper"], lower=r["lower"]).drop("_loaded_at")
    return keep_first(norm, ["ingestion_date", r["key"]], r["order"])


def snapshot_changes(stg_users: DataFrame, older: dt.date | None = None, newer: dt.date | None = None) -> DataFrame:
    """Accounts added, removed or changed between two user snapshots (default: the two newest)."""
    if older is None or newer is None:
        days = latest_days(stg_users, 2)
        newer = newer or days[0]
        older = older or (days[1] if len(days) > 1 else days[0])
    o = clean_snapshot(snapshot_at(stg_users, older), "users")
    n = clean_snapshot(snapshot_at(stg_users, newer), "users")
    return snapshot_diff(o, n, "user_id", USER_ATTRS)


def users_history(stg_users: DataFrame) -> DataFrame:
    """Type-2 history of accounts over all user snapshots."""
    per_snapshot = clean_every_snapshot(stg_users, "users").select("ingestion_date", "user_id", *USER_ATTRS)
    # A day whose rows were all rejected is a snapshot still, and ends the versions before it.
    return scd2_history(per_snapshot, "user_id", USER_ATTRS, days=stg_users)


def cleaned_sessions(stg_logs: DataFrame, day: dt.date) -> DataFrame:
    """One snapshot of sessions cleaned by the base rules, without the load stamp."""
    return clean_snapshot(snapshot_at(stg_logs, day), "viewing_logs").select(*SESSION_COLUMNS)


def incremental_session_upsert(
    table: VersionedTable, stg_logs: DataFrame, older: dt.date, newer: dt.date
) -> DataFrame:
    """Upsert the cleaned ``newer`` snapshot into the sessions table by session id. A table that
    does not exist yet is first built from the ``older`` snapshot."""
    if table.current() is None:
        table.commit(cleaned_sessions(stg_logs, older))
    return table.merge(cleaned_sessions(stg_logs, newer), "session_id")


def late_session_report(stg_logs: DataFrame, previous: dt.date, latest: dt.date) -> DataFrame:
    """Sessions first seen in ``latest`` whose start lies before ``previous`` 00:00, with how
    many days after their start date the ``latest`` snapshot was taken."""
    r = BASE_RULES["viewing_logs"]

    def valid_ids(day: dt.date) -> DataFrame:
        rows = require_valid(snapshot_at(stg_logs, day), r["not_null"], r["positive"])
        return normalize_columns(rows).drop("_loaded_at")

    new = keep_first(valid_ids(latest), ["session_id"], r["order"]).select("session_id", "start_timestamp")
    old_ids = valid_ids(previous).select("session_id")
    first_seen = new.join(old_ids, "session_id", "left_anti")
    cutoff = dt.datetime.combine(previous, dt.time())
    late = first_seen.where(F.col("start_timestamp") < F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz"))
    return late.select(
        "session_id", "start_timestamp",
        F.datediff(F.lit(latest), F.to_date("start_timestamp")).cast("long").alias("days_late"),
    )


def archive_snapshots(feeds: dict[str, DataFrame], path: str) -> DataFrame:
    """Add the new days of every feed to its archive under ``path``; one row per feed and archived
    day tells how many rows it has and how many were stored or removed for it."""
    report = None
    for feed, snapshots in feeds.items():
        archive = SnapshotArchive(snapshots.sparkSession, f"{path}/{feed}")
        archive.add(snapshots)
        rows = archive.report().select(F.lit(feed).alias("source"), "*")
        report = rows if report is None else report.union(rows)
    return report
