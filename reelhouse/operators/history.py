"""History operators: snapshot differences, type-2 history and key-based upserts.

Plain Parquet has no MERGE, so ``VersionedTable`` keeps each state of a table in its own
``v=<n>`` folder and commits a version by writing a marker file after the data. Readers take the
newest committed version, so a run stopped part-way leaves no partial or doubled table, and a
rerun of the same merge produces the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.sources.files import list_dir, path_exists, write_marker

COMMIT_MARKER = "_COMMITTED"


def null_safe_equal(cols: Sequence[str], left: str = "o", right: str = "n") -> Column:
    """All ``cols`` equal between two aliased sides, NULL equal to NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def snapshot_diff(older: DataFrame, newer: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """(key, change, changed_columns) for keys added, removed or changed between two tables
    with one row per key. ``changed_columns`` lists differing ``compare`` columns in order."""
    o = older.select(key, *compare).alias("o")
    n = newer.select(key, *compare).alias("n")
    j = o.join(n, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}")), F.lit(c)) for c in compare])
    )
    in_old, in_new = F.col(f"o.{key}").isNotNull(), F.col(f"n.{key}").isNotNull()
    change = F.when(in_old & ~in_new, "removed").when(~in_old & in_new, "added").when(F.size(diffs) > 0, "changed")
    empty = F.array().cast("array<string>")
    out = j.select(
        F.coalesce(F.col(f"o.{key}"), F.col(f"n.{key}")).alias(key),
        change.alias("change"),
        F.when(in_old & in_new, diffs).otherwise(empty).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


def scd2_history(
    snapshots: DataFrame, key: str, attrs: Sequence[str], day: str = "ingestion_date", days: DataFrame | None = None
) -> DataFrame:
    """Type-2 versions from per-snapshot states (one row per key and snapshot day).

    ``days`` holds every snapshot day in its ``day`` column, if some have no row in ``snapshots``.
    Consecutive snapshots (in the list of all snapshot days) with equal ``attrs`` (NULLs equal)
    form one version. ``valid_to`` is the first later snapshot day where the value differs or
    the key is absent; NULL for the current version. The window per key runs over at most one
    row per snapshot day.
    """
    days = (snapshots if days is None else days).select(day).where(F.col(day).isNotNull()).distinct()
    days = days.withColumn("__idx", F.row_number().over(Window.orderBy(day)).cast("long"))
    rows = snapshots.join(F.broadcast(days), day)
    w = Window.partitionBy(key).orderBy("__idx")
    prev = F.struct(*[F.lag(c).over(w).alias(c) for c in attrs])
    cur = F.struct(*[F.col(c) for c in attrs])
    new_version = (
        F.lag("__idx").over(w).isNull()
        | (F.lag("__idx").over(w) != F.col("__idx") - 1)
        | ~prev.eqNullSafe(cur)
    )
    rows = rows.withColumn("__new", new_version.cast("int"))
    rows = rows.withColumn("__version", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = rows.groupBy(key, "__version").agg(
        F.min(day).alias("valid_from"),
        F.max("__idx").alias("__last"),
        *[F.first(c).alias(c) for c in attrs],
    )
    nxt = days.select(F.col("__idx").alias("__next_idx"), F.col(day).alias("valid_to"))
    out = versions.join(F.broadcast(nxt), F.col("__last") + 1 == F.col("__next_idx"), "left")
    return out.select(
        key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *attrs
    )


class VersionedTable:
    """A Parquet table whose states live in committed ``v=<n>`` folders under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.path):
            if name.startswith("v=") and name[2:].isdigit():
                if path_exists(self.spark, f"{self.path}/{name}/{COMMIT_MARKER}"):
                    out.append(int(name[2:]))
        return sorted(out)

    def current(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current() if version is None else version
        if v is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and mark it committed; returns the committed data.

        An uncommitted folder left by a stopped run is overwritten, never read.
        """
        cur = self.current()
        nxt = 0 if cur is None else cur + 1
        target = f"{self.path}/v={nxt}"
        df.write.mode("overwrite").parquet(target)
        write_marker(self.spark, f"{target}/{COMMIT_MARKER}")
        return self.read(nxt)

    def merge(self, source: DataFrame, key: str) -> DataFrame:
        """Upsert by ``key``: source rows replace matching rows, new keys are inserted, other
        rows are kept. Both sides are shuffled on the key once (anti join, then union)."""
        current = self.read()
        kept = current.join(source.select(key), key, "left_anti")
        merged = source.select(*current.columns).unionByName(kept)
        return self.commit(merged)
