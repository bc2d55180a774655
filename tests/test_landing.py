"""Landing zone: CSV / JSON Lines round trips, day replacement, manifest and strict reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.sources import landing, register_sources, schemas, source_report

D1, D2 = dt.date(2026, 11, 30), dt.date(2026, 12, 1)


def tricky_users(spark, day):
    # Made-up accounts whose values stress the CSV writer: padding, tabs, quotes, commas,
    # accents, line breaks, backslashes, empty strings and NULLs.
    rows = [
        (" u1 ", dt.date(2025, 1, 1), "fr\t", 10, 'Gra"tuit, ou pas', day),
        ("u2", dt.date(2024, 3, 2), "", None, None, day),
        ("u3", None, "Éire ", 30, "Gratuit", day),
        ("u3", None, "Éire ", 30, "Gratuit", day),
        (None, None, "\\N", 31, "two\nlines\r\nor \\ three", day),
    ]
    return spark.createDataFrame(rows, schemas.with_snapshot(schemas.USERS))


def multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_round_trip_keeps_values(spark, scratch):
    users = tricky_users(spark, D2)
    landing.land_snapshots(users, scratch, "users", byte_order_mark=True)
    back = landing.scan_snapshots(spark, scratch, "users").select(*users.columns)
    assert multiset(back) == multiset(users)


def test_jsonl_round_trip_keeps_microseconds(spark, scratch):
    ts = dt.datetime(2026, 11, 30, 20, 15, 1, 123456)
    rows = [("s1", "u1", "c1", ts, None, 42, " pc ", None, D2), ("s1", "u1", "c1", ts, None, 42, " pc ", None, D2)]
    logs = spark.createDataFrame(rows, schemas.with_snapshot(schemas.VIEWING_LOGS))
    landing.land_snapshots(logs, scratch, "viewing_logs")
    back = landing.scan_snapshots(spark, scratch, "viewing_logs").select(*logs.columns)
    assert multiset(back) == multiset(logs)


def test_rerun_replaces_only_that_day(spark, scratch):
    landing.land_snapshots(tricky_users(spark, D1).union(tricky_users(spark, D2)), scratch, "users")
    changed = tricky_users(spark, D2).limit(1)
    landing.land_snapshot(changed, scratch, "users", D2)
    back = landing.scan_snapshots(spark, scratch, "users")
    counts = {r["ingestion_date"]: r["count"] for r in back.groupBy("ingestion_date").count().collect()}
    assert counts == {D1: 5, D2: 1}


def test_malformed_value_fails_the_read(spark, scratch):
    path = f"{scratch}/users/ingestion_date=2026-12-01"
    spark.createDataFrame([("u1", "not-a-date", "FR", "x", "Gratuit")], "a string, b string, c string, d string, e string") \
        .write.options(header=True).csv(path)
    with pytest.raises(Exception):
        landing.scan_snapshots(spark, scratch, "users").collect()


def test_header_only_newest_snapshot_leaves_previous_in_force(spark, scratch):
    from reelhouse.operators.cleaning import latest_day

    landing.land_snapshot(tricky_users(spark, D1), scratch, "users", D1)
    landing.land_snapshot(tricky_users(spark, D2).limit(0), scratch, "users", D2)
    assert latest_day(landing.scan_snapshots(spark, scratch, "users")) == D1


def test_ingest_and_manifest(spark, scratch):
    feeds = {
        "users": tricky_users(spark, D2).union(tricky_users(spark, D1)),
        "contents": spark.createDataFrame([], schemas.with_snapshot(schemas.CONTENTS)),
    }
    report = {r["source"]: r for r in landing.ingest_daily_snapshot(spark, feeds, scratch, D2).collect()}
    assert report["users"]["row_count"] == 5 and not report["users"]["missing"]
    assert report["users"]["byte_count"] > 0
    manifest = {r["source"]: r for r in landing.landing_manifest(spark, scratch, D1).collect()}
    assert set(manifest) == set(schemas.FEEDS)
    assert all(r["missing"] and r["total_bytes"] == 0 for r in manifest.values())


def test_sources_by_environment_see_only_their_own_days(spark, scratch):
    users = spark.createDataFrame(
        [("u1", D1, "FR", 9, "a, \"b\"\nc", D1), ("u1", D1, None, 9, "", D1), ("u2", D1, "BE", 30, "x", D2)],
        schemas.with_snapshot(schemas.USERS))
    dev, prod = f"{scratch}/dev", f"{scratch}/it's prod"
    landing.land_snapshots(users.where(F.col("ingestion_date") == D1), dev, "users")
    landing.land_snapshots(users, prod, "users")
    roots = {"dev": dev, "prod": prod, "test": dev}
    for _ in range(2):
        report = {tuple(r[:2]): tuple(r[2:]) for r in source_report(spark, roots).collect()}
        assert len(report) == 8
        assert report["dev", "raw_users"] == (1, D1, 2) and report["prod", "raw_users"] == (2, D2, 3)
        assert report["dev", "raw_contents"] == report["prod", "raw_viewing_logs"] == (0, None, 0)
    assert sorted(map(str, spark.table("prod.raw_users").collect())) == sorted(map(str, users.collect()))
    landing.land_snapshots(users.where(F.col("ingestion_date") == D2), dev, "users")
    assert spark.table("prod.raw_users").count() == 3
    register_sources(spark, "dev", dev)
    assert spark.table("dev.raw_users").count() == 3
