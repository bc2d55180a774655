"""Helpers to compare a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = ("contents", "users", "viewing_logs", "social_media_mentions", "title_list")
OPEN_COLUMNS = {"_loaded_at"}


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value, digits: int = 6):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if hasattr(value, "item") and not isinstance(value, str):
        return normalize(value.item(), digits)
    return value


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def compare(spark_df, sql: str, data_dir: str, digits: int = 6) -> tuple[bool, str]:
    """(equal, explanation) comparing columns by name and rows as multisets."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    keep = [c for c in s_cols if c not in OPEN_COLUMNS]
    if set(keep) - set(d_cols):
        return False, f"columns differ: spark {s_cols} duckdb {d_cols}"
    si = [s_cols.index(c) for c in keep]
    di = [d_cols.index(c) for c in keep]
    sc = Counter(tuple(normalize(r[i], digits) for i in si) for r in s_rows)
    dc = Counter(tuple(normalize(r[i], digits) for i in di) for r in d_rows)
    if sc == dc:
        return True, f"{sum(sc.values())} rows equal"
    only_s = list((sc - dc).elements())[:3]
    only_d = list((dc - sc).elements())[:3]
    return False, (
        f"spark {sum(sc.values())} rows, duckdb {sum(dc.values())} rows; columns {keep}\n"
        f"only in spark: {only_s}\nonly in duckdb: {only_d}"
    )
