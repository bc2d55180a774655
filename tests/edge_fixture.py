"""A small hand-built set of raw feeds that exercises every cleaning and model rule.

All ids, names and texts are made up for the tests. Snapshot and as-of date: 2025-03-02.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources import schemas

D = dt.date
TS = dt.datetime
DAY = D(2025, 3, 2)
OLD = D(2025, 3, 1)


def _content(cid, series, season, episode, release, duration, cost, day=DAY, genre="Action", ptype="Original Studio"):
    return (cid, f"{series} - S{season:02d}E{episode:02d}", series, season, episode, genre, "9-12 ans", ptype,
            release, duration, cost, day)


def contents_rows():
    return [
        _content("a1", "Alpha", 1, 1, D(2024, 1, 1), 20, 60000),
        _content(" a1 ", "Alpha", 1, 1, D(2023, 1, 1), 99, 1),  # padded duplicate, older release: loses
        _content("a2", "Alpha", 1, 2, D(2024, 1, 8), 20, 60000),
        _content("a3", "Alpha", 2, 1, D(2024, 2, 7), 20, 60000),  # episode number repeats
        _content("b1", "Beta", 1, 1, D(2023, 6, 1), 0, 10000, genre="Aventure", ptype="Achat"),  # zero duration
        _content("b2", "Beta", 1, 2, D(2023, 6, 8), 30, 10000, genre="Aventure", ptype="Achat"),  # never viewed
        _content("z1", "Zeta", 1, 1, D(2022, 1, 1), 30, 10000, day=OLD),  # older snapshot only
        _content(None, "Nul", 1, 1, D(2022, 1, 1), 30, 10000),  # no id: dropped
    ]


def users_rows():
    return [
        ("u1", D(2025, 1, 1), " fr ", 10, "Gratuit", DAY),  # earliest registration wins, trimmed and upper-cased
        ("u1", D(2025, 2, 1), "BE", 10, "Gratuit", DAY),
        ("u2", D(2024, 3, 2), "CH", 30, "Gratuit", DAY),
        ("u3", D(2024, 1, 1), "LU", None, "Gratuit", DAY),  # no age: dropped
    ]


def logs_rows():
    def log(sid, uid, cid, start, seconds, device, os_):
        end = start + dt.timedelta(seconds=seconds) if seconds is not None else None
        return (sid, uid, cid, start, end, seconds, device, os_, DAY)

    return [
        log("s1", "u1", "a1", TS(2025, 3, 1, 10, 0), 1080, " PC ", "Linux"),  # exactly 90%
        log("s2", "u1", "a2", TS(2025, 3, 1, 10, 30), 1079, "pc", "linux"),  # just under 90%
        log("s3", "u1", "a3", TS(2025, 3, 1, 11, 0), 1800, "pc", "linux"),  # over 100%, third of a binge day
        log("s4", "u2", "a1", TS(2025, 3, 1, 23, 59), 720, "pc", None),  # no OS: enriched, not in the fact
        log("s5", "u2", "b1", TS(2025, 3, 2, 9, 0), 600, "tablette", "ios"),
        log("s5", "u2", "b1", TS(2025, 3, 2, 9, 30), 0, "tablette", "ios"),  # filtered before dedup
        log("s6", "u3", "a1", TS(2025, 3, 2, 10, 0), 600, "smartphone", "android"),  # orphan user
        log("s7", "u2", "a2", TS(2019, 12, 31, 12, 0), 721, "pc", "linux"),  # off the calendar
    ]


def mentions_rows():
    def m(mid, cid, text):
        return (mid, cid, "Alpha - S01E01", "Twitter", "auth", text, 1, 0, TS(2025, 3, 1, 12, 0), DAY)

    return [
        m("m1", "a1", "Bravo, mais un peu DÉÇU"),  # positive wins
        m("m2", "a1", "Épisode annulé"),  # negative by substring
        m("m3", "a1", "On attend la suite"),  # neutral
        m("m4", "a1", "J'adore"),  # positive
        m("m5", None, "super"),  # kept in base, not in the statistics
        m("m6", "b1", None),  # no text: dropped
    ]


def feeds(spark: SparkSession) -> dict[str, DataFrame]:
    rows = {
        "contents": contents_rows(),
        "users": users_rows(),
        "viewing_logs": logs_rows(),
        "social_media_mentions": mentions_rows(),
    }
    return {
        name: spark.createDataFrame(r, schemas.with_snapshot(schemas.FEEDS[name]))
        for name, r in rows.items()
    }


def write_root(spark: SparkSession, root: str) -> str:
    """Write the fixture feeds as ``root/<feed>.parquet``."""
    for name, df in feeds(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root
