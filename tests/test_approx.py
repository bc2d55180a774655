"""Approximate KPIs stay within their stated error bounds of the exact figures."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from reelhouse.plans import approx, kpis
from reelhouse.plans.context import Models


@pytest.fixture(scope="module")
def sessions(spark, data_dir):
    return Models(spark, os.path.join(data_dir, "sf0.01")).enriched


def test_daily_unique_viewers_within_bounds(sessions):
    est = {(r[0], r[1]): r[2] for r in approx.approx_daily_unique_viewers(sessions).collect()}
    exact = {
        (r[0], r[1]): r[2]
        for r in sessions.groupBy("viewing_date", "content_id").agg(F.count_distinct("user_id")).collect()
    }
    exact.update({(r[0], None): r[1] for r in sessions.groupBy("viewing_date").agg(F.count_distinct("user_id")).collect()})
    assert set(est) == set(exact)
    for key, n in exact.items():
        if n < 20:
            assert est[key] == n, key
        else:
            assert abs(est[key] - n) <= 0.05 * n, key


def test_completion_percentiles_within_rank_bounds(sessions):
    got = {r["genre"]: r for r in approx.approx_completion_percentiles(sessions).collect()}
    values = {}
    for r in sessions.select("genre", "completion_rate").collect():
        values.setdefault(r[0], []).append(r[1])
    for genre, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[genre]["sessions"] == n
        for q, col in ((0.5, "p50_completion"), (0.9, "p90_completion")):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[genre][col]]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (genre, q)


def test_top_programmes_heavy_hitters(sessions):
    counts = {r[0]: r[1] for r in sessions.groupBy("content_id").count().collect()}
    n = sum(counts.values())
    c10 = sorted(counts.values(), reverse=True)[9]
    got = approx.approx_top_programmes(sessions).collect()
    assert [r["rank_position"] for r in got] == list(range(1, len(got) + 1))
    ids = {r["content_id"] for r in got}
    for r in got:
        assert abs(r["est_sessions"] - counts[r["content_id"]]) <= 0.001 * n
    for cid, c in counts.items():
        if c > c10 + 0.002 * n:
            assert cid in ids
        if c < c10 - 0.002 * n:
            assert cid not in ids
    exact_top = kpis.top_programmes(sessions, "total_hours", 10)
    assert exact_top.count() == 10
