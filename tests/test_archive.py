"""Archived snapshots come back exactly, and nothing is stored twice."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from reelhouse.operators.archive import SnapshotArchive
from reelhouse.operators.history import VersionedTable
from reelhouse.plans import jobs
from reelhouse.plans.context import Models

D1, D2, D3 = (dt.date(2026, 1, n) for n in (1, 2, 3))
ROWS = [("a", 1, D1), ("a", 1, D1), ("a", 1, D1), ("b", None, D1), ("", 2, D1), (None, 2, D1),
        ("a", 1, D2), ("b", None, D2), ("b", None, D2), ("A", 1, D2), (None, 2, D2),
        ("a", 1, D3)]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_any_day_is_restored_exactly(spark, scratch, monkeypatch):
    snapshots = spark.createDataFrame(ROWS, "k string, n int, ingestion_date date")
    archive = SnapshotArchive(spark, f"{scratch}/a")
    assert archive.report().count() == 0
    assert archive.add(snapshots.where("ingestion_date = '2026-01-01'")) == [D1]
    with monkeypatch.context() as m:  # a run that stops before it commits a day
        m.setattr(VersionedTable, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            archive.add(snapshots)
    assert archive.add(snapshots) == [D2, D3] and archive.add(snapshots) == []
    for day in (D1, D2, D3):
        assert rows(archive.restore(day)) == Counter(r for r in ROWS if r[2] == day)
    assert rows(archive.report()) == Counter([(D1, 6, 6, 0, 0), (D2, 5, 2, 3, 3), (D3, 1, 0, 4, 1)])
    with pytest.raises(ValueError):
        archive.add(spark.createDataFrame([("a", 1, dt.date(2025, 1, 1))], snapshots.schema))


def test_feeds_are_archived_and_restored(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    report = jobs.snapshot_archive(spark, root, scratch).collect()
    assert {r["source"] for r in report} == {"contents", "users", "viewing_logs", "social_media_mentions"}
    raw = Models(spark, root).stg("users")
    for r in report:
        if r["source"] == "users":
            day = raw.where(raw["ingestion_date"] == r["ingestion_date"])
            restored = SnapshotArchive(spark, f"{scratch}/users").restore(r["ingestion_date"])
            assert rows(restored) == rows(day) and r["row_count"] == day.count()
    assert rows(jobs.snapshot_archive(spark, root, scratch)) == Counter(tuple(r) for r in report)
