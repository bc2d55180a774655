"""Back-to-back runs: the bucketed distributed detector against a brute-force sequential one."""

from __future__ import annotations

import datetime as dt
import random

from reelhouse.operators.runs import back_to_back_runs


def brute_force(rows, gap_minutes):
    """Sequential reference: walk each user's events in (start, id) order."""
    gap = dt.timedelta(minutes=gap_minutes)
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], []).append(r)
    for user, events in by_user.items():
        events.sort(key=lambda e: (e[3] is not None, e[3] or dt.datetime.min, e[2]))
        run, prev = 0, None
        for e in events:
            linked = (
                prev is not None and e[1] is not None and prev[1] is not None and e[1] == prev[1]
                and prev[4] is not None and e[3] is not None and e[3] <= prev[4] + gap
            )
            run += 0 if linked else 1
            out[e[2]] = (user, run)
            prev = e
    return out


def random_sessions(seed, n=400):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 11, 1, 22, 0)
    rows = []
    for i in range(n):
        user = f"u{rnd.randint(0, 6)}"  # few users, so each has many events; u0 is hot
        if rnd.random() < 0.3:
            user = "u0"
        series = rnd.choice(["A", "B", None]) if rnd.random() < 0.1 else rnd.choice(["A", "B"])
        start = base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 3))  # crosses several midnights
        if rnd.random() < 0.03:
            start = None
        end = start + dt.timedelta(minutes=rnd.randint(1, 50)) if start is not None else None
        if rnd.random() < 0.05:
            end = None
        rows.append((user, series, f"s{i:04d}", start, end))
    return rows


def test_runs_match_brute_force(spark):
    for seed in range(3):
        rows = random_sessions(seed)
        df = spark.createDataFrame(rows, "user_id string, series_name string, session_id string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz")
        got = back_to_back_runs(df, "user_id", "series_name", "start_timestamp", "end_timestamp", "session_id", 20)
        got = {r["session_id"]: (r["user_id"], r["run_id"]) for r in got.collect()}
        assert got == brute_force(rows, 20)


def test_run_spanning_midnight(spark):
    t = dt.datetime
    rows = [
        ("u", "A", "s1", t(2026, 11, 1, 23, 30), t(2026, 11, 1, 23, 55)),
        ("u", "A", "s2", t(2026, 11, 2, 0, 5), t(2026, 11, 2, 0, 30)),
        ("u", "A", "s3", t(2026, 11, 2, 0, 40), t(2026, 11, 2, 1, 0)),
        ("u", "A", "s4", t(2026, 11, 2, 3, 0), t(2026, 11, 2, 3, 20)),
    ]
    df = spark.createDataFrame(rows, "user_id string, series_name string, session_id string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz")
    got = {r["session_id"]: r["run_id"] for r in back_to_back_runs(df, "user_id", "series_name", "start_timestamp", "end_timestamp", "session_id").collect()}
    assert got == {"s1": 1, "s2": 1, "s3": 1, "s4": 2}
