"""Snapshot differences, type-2 history and the versioned upsert table."""

from __future__ import annotations

import datetime as dt

from reelhouse.operators.history import VersionedTable, scd2_history, snapshot_diff
from reelhouse.plans.history import incremental_session_upsert, users_history

D = dt.date


def test_snapshot_diff(spark):
    old = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("c", 3, "y")], "k string, v long, w string")
    new = spark.createDataFrame([("a", 1, None), ("b", 5, "x"), ("d", 3, "y")], "k string, v long, w string")
    got = {r["k"]: (r["change"], r["changed_columns"]) for r in snapshot_diff(old, new, "k", ["v", "w"]).collect()}
    assert got == {"b": ("changed", ["v"]), "c": ("removed", []), "d": ("added", [])}


def test_scd2_versions_with_an_absence(spark):
    rows = [
        (D(2026, 1, 1), "u", "FR"), (D(2026, 1, 2), "u", "FR"),  # one version over two snapshots
        (D(2026, 1, 4), "u", "FR"),  # absent on 01-03: a new version starts
        (D(2026, 1, 5), "u", None),  # value changes to NULL
        (D(2026, 1, 3), "v", "BE"),
    ]
    df = spark.createDataFrame(rows, "ingestion_date date, user_id string, country string")
    got = sorted(tuple(r) for r in scd2_history(df, "user_id", ["country"]).collect())
    assert got == [
        ("u", D(2026, 1, 1), D(2026, 1, 3), False, "FR"),
        ("u", D(2026, 1, 4), D(2026, 1, 5), False, "FR"),
        ("u", D(2026, 1, 5), None, True, None),
        ("v", D(2026, 1, 3), D(2026, 1, 4), False, "BE"),
    ]


def test_snapshot_without_valid_rows_ends_a_version(spark):
    rows = [(D(2026, 1, 1), "u", D(2025, 1, 1), "FR", 20, "Gratuit"), (D(2026, 1, 2), "u", None, "FR", 20, "Gratuit")]
    df = spark.createDataFrame(rows, "ingestion_date date, user_id string, registration_date date, country string, "
                                     "age long, subscription_type string")
    assert [(r["valid_from"], r["valid_to"]) for r in users_history(df).collect()] == [(D(2026, 1, 1), D(2026, 1, 2))]


def test_upsert_keeps_sessions_of_an_existing_table(spark, scratch):
    def logs(day: int, *ids: str):
        rows = [(i, "u", "c", None, None, 60, "pc", "linux", D(2026, 1, day)) for i in ids]
        return spark.createDataFrame(rows, "session_id string, user_id string, content_id string, start_timestamp "
                                           "timestamp_ntz, end_timestamp timestamp_ntz, watch_duration_seconds long, "
                                           "device_type string, os string, ingestion_date date")

    table = VersionedTable(spark, f"{scratch}/sessions")
    incremental_session_upsert(table, logs(1, "a"), D(2026, 1, 1), D(2026, 1, 1))
    later = incremental_session_upsert(table, logs(2, "b").union(logs(3, "c")), D(2026, 1, 2), D(2026, 1, 3))
    assert sorted(r["session_id"] for r in later.collect()) == ["a", "c"]


def test_versioned_merge_is_idempotent(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.commit(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"))
    source = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v long")
    first = sorted(tuple(r) for r in table.merge(source, "k").collect())
    second = sorted(tuple(r) for r in table.merge(source, "k").collect())
    assert first == second == [("a", 1), ("b", 20), ("c", 30)]


def test_uncommitted_version_is_ignored(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.commit(spark.createDataFrame([("a", 1)], "k string, v long"))
    # A stopped run: data written without the commit marker.
    spark.createDataFrame([("z", 9)], "k string, v long").write.parquet(f"{scratch}/t/v=1")
    assert [tuple(r) for r in table.read().collect()] == [("a", 1)]
    assert [tuple(r) for r in table.commit(spark.createDataFrame([("b", 2)], "k string, v long")).collect()] == [("b", 2)]
