"""Cleaning operators: snapshot selection, validation, normalisation and deduplication.

Every base model applies them in this order: ``latest_snapshot``, ``require_valid``,
``normalize_columns``, ``keep_first``. Filtering before deduplication means an invalid newer
duplicate can never hide a valid older one, and deduplication sees trimmed keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from reelhouse.functions.text import utrim

SNAPSHOT_COL = "ingestion_date"


def latest_day(df: DataFrame, col: str = SNAPSHOT_COL) -> dt.date | None:
    """The table's overall maximum snapshot date (NULL for an empty table).

    Only the snapshot column is read, so this is a narrow scan; on a partitioned layout it
    touches partition values only.
    """
    return df.agg(F.max(col).alias("d")).first()["d"]


def latest_snapshot(df: DataFrame, col: str = SNAPSHOT_COL, day: dt.date | None = None) -> DataFrame:
    """Rows at the table's overall latest snapshot (not the latest row per key).

    The date is resolved first and applied as a literal, so the scan gets a pushed filter
    (row-group skipping on Parquet statistics, partition pruning on a partitioned layout).
    An explicit ``day`` skips the lookup.
    """
    if day is None:
        day = latest_day(df, col)
    if day is None:
        return df.limit(0)
    return df.where(F.col(col) == F.lit(day))


def snapshot_at(df: DataFrame, day: dt.date, col: str = SNAPSHOT_COL) -> DataFrame:
    """Rows of one given snapshot."""
    return df.where(F.col(col) == F.lit(day))


def require_valid(
    df: DataFrame, not_null: Sequence[str] = (), positive: Sequence[str] = ()
) -> DataFrame:
    """Drop rows with a NULL required column or a NULL / non-positive measure (untrimmed values)."""
    cond = F.lit(True)
    for c in not_null:
        cond = cond & F.col(c).isNotNull()
    for c in positive:
        cond = cond & F.col(c).isNotNull() & (F.col(c) > 0)
    return df.where(cond)


def invalid_reason(
    not_null: Sequence[str] = (), positive: Sequence[str] = ()
) -> Column:
    """Why ``require_valid`` would reject a row: 'missing_required', 'non_positive_seconds'-style
    label for the positive columns, or NULL when the row passes.

    A NULL positive column counts as missing; the first fault listed wins.
    """
    expr = None
    for c in list(not_null) + list(positive):
        cond = F.col(c).isNull()
        expr = F.when(cond, "missing_required") if expr is None else expr.when(cond, "missing_required")
    for c in positive:
        cond = F.col(c) <= 0
        label = f"non_positive_{c.split('_')[-1]}"
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr if expr is not None else F.lit(None).cast("string")


def normalize_columns(
    df: DataFrame,
    upper: Iterable[str] = (),
    lower: Iterable[str] = (),
    loaded_at: Column | None = None,
    untouched: Iterable[str] = (),
) -> DataFrame:
    """Trim every string column (Unicode white space), fold the named ones, stamp ``_loaded_at``.

    Column order is kept; ``_loaded_at`` is appended. ``loaded_at`` defaults to the query's
    local timestamp, the same on every row. Columns in ``untouched`` pass through as they are.
    """
    upper, lower, untouched = set(upper), set(lower), set(untouched)
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType) and f.name not in untouched:
            c = utrim(c)
            if f.name in upper:
                c = F.upper(c)
            if f.name in lower:
                c = F.lower(c)
        cols.append(c.alias(f.name))
    stamp = loaded_at if loaded_at is not None else F.localtimestamp()
    return df.select(*cols, stamp.cast("timestamp_ntz").alias("_loaded_at"))


# Sort directions accepted by ``keep_first``.
_DIRECTIONS = {
    "asc": Column.asc_nulls_first,
    "asc_nulls_last": Column.asc_nulls_last,
    "desc": Column.desc_nulls_last,
    "desc_nulls_first": Column.desc_nulls_first,
}


def dedup_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    exclude: Sequence[str] = (),
) -> list[Column]:
    """Full ordering for ``keep_first``: ``order`` as (column, direction) pairs, then every
    remaining column ascending with NULL first, so ties are broken deterministically.

    Directions: 'asc' (NULL first), 'asc_nulls_last', 'desc' (NULL last), 'desc_nulls_first'.
    """
    used = set(keys) | set(exclude) | {c for c, _ in order}
    head = [_DIRECTIONS[d](F.col(c)) for c, d in order]
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in used]
    return head + rest


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[tuple[str, str]],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the first under ``order``, ties broken on the remaining columns.

    ``row_number() = 1`` lets Spark plan a partial ``WindowGroupLimit`` before the shuffle, so
    even a key holding a third of all rows ships at most one row per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*dedup_order(df, keys, order, exclude))
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")
