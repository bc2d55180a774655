"""Join helpers: a broadcast guarded by a measured size, and left joins of statistics.

A broadcast hint is only given after the side's actual size has been measured against a limit;
beyond it the join is left to Spark (sort-merge, with adaptive skew splitting). The measure can
be taken on a cheaper superset of the side (for example the raw latest snapshot a deduplicated
table is built from), since that bounds the side from above.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Per-row and per-field overhead used to turn measured string bytes into an upper bound on the
# in-memory size of a broadcast hash relation (row header, fixed-width slots, word alignment).
_ROW_OVERHEAD = 24
_FIELD_BYTES = 8


def row_bytes(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Per-row upper bound, in bytes, of the row held as an unsafe row (an expression)."""
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    strings = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) + 7
               for f in fields if isinstance(f.dataType, StringType)]
    fixed = F.lit(_ROW_OVERHEAD + _FIELD_BYTES * len(fields))
    return sum(strings, fixed)


def measured_bytes(df: DataFrame, columns: Sequence[str] | None = None) -> int:
    """Upper bound, in bytes, of ``df`` held as unsafe rows: one aggregate pass over it."""
    row = df.agg(F.sum(row_bytes(df, columns)).alias("s")).first()
    return int(row["s"] or 0)


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold (negative: never broadcast), or the library default
    when it cannot be read."""
    spark = df.sparkSession
    raw = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None)
    try:
        return _parse_bytes(raw) if raw is not None else DEFAULT_BROADCAST_BYTES
    except ValueError:
        return DEFAULT_BROADCAST_BYTES


def broadcast_if_fits(
    df: DataFrame,
    bound_from: DataFrame | None = None,
    max_bytes: int | None = None,
    measured: int | None = None,
) -> DataFrame:
    """``broadcast(df)`` when its measured size is within the limit.

    The size is ``measured`` when the caller already knows an upper bound, else it is measured
    on ``bound_from`` (a superset of ``df``) or on ``df`` itself. Beyond the limit ``df`` is
    returned unchanged and Spark plans a shuffle join.
    """
    limit = max_bytes if max_bytes is not None else broadcast_limit(df)
    if measured is None:
        measured = measured_bytes(bound_from if bound_from is not None else df)
    if measured <= limit:
        return F.broadcast(df)
    return df


def attach_stats(
    dim: DataFrame,
    stats: DataFrame,
    on: str | Sequence[str],
    zero_fill: Sequence[str] = (),
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Left join per-key statistics onto a dimension; counts in ``zero_fill`` become 0 when
    missing, other statistics stay NULL. ``derived`` adds columns computed after the join."""
    joined = dim.join(stats, on=on, how="left")
    for c in zero_fill:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(stats.schema[c].dataType)))
    for name, expr in (derived or {}).items():
        joined = joined.withColumn(name, expr)
    return joined


def _parse_bytes(text: str) -> int:
    t = text.strip().lower()
    units = {"b": 1, "k": 1024, "kb": 1024, "m": 1024**2, "mb": 1024**2, "g": 1024**3, "gb": 1024**3}
    for suffix in sorted(units, key=len, reverse=True):
        if t.endswith(suffix):
            return int(float(t[: -len(suffix)]) * units[suffix])
    return int(t)
