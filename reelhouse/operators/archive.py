"""Dated snapshots of one table, kept as the differences between them.

The first snapshot is stored in full, every later one as the rows that came and went since the one
before. A stored row carries its number of copies, negative where copies went. So any day is the sum
of all differences up to it, and a new day never touches what is stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.operators.history import VersionedTable
from reelhouse.sources.files import list_dir


class SnapshotArchive:
    """The archive under ``path`` of a table whose snapshots are named by the date column ``day``.

    All snapshots need the same columns. Every day has a folder of its own that counts once it is
    committed, so a run that was stopped can simply be repeated.
    """

    def __init__(self, spark: SparkSession, path: str, day: str = "ingestion_date"):
        self.spark, self.path, self.day = spark, path.rstrip("/"), day

    def _stored(self, day: dt.date) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{day.isoformat()}")

    def days(self) -> list[dt.date]:
        """Archived days in order."""
        named = sorted(dt.date.fromisoformat(name) for name in list_dir(self.spark, self.path))
        return [day for day in named if self._stored(day).current() is not None]

    def _differences(self, days: list[dt.date]) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.path}/{day.isoformat()}/v=0" for day in days))

    def add(self, snapshots: DataFrame) -> list[dt.date]:
        """Archive the days of ``snapshots`` that are later than all archived ones; returns them.

        Rows are equal if all their other columns are, NULL equal to NULL, and repeats count singly.
        Archived days are final; a missing day before the last one raises an error.
        """
        known = self.days()
        given = [r[0] for r in snapshots.select(self.day).where(F.col(self.day).isNotNull()).distinct().collect()]
        new = sorted(set(given) - set(known))
        if new and known and new[0] < known[-1]:
            raise ValueError(f"{new[0]} lies before {known[-1]}, which is archived already")
        columns = [c for c in snapshots.columns if c != self.day]
        for day in new:
            rows = snapshots.where(F.col(self.day) == F.lit(day)).select(*columns, F.lit(1).cast("long").alias("__copies"))
            if known:
                rows = rows.union(self._differences(known).select(*columns, -F.col("__copies")))
            self._stored(day).commit(rows.groupBy(*columns).agg(F.sum("__copies").alias("__copies")).where("__copies <> 0")
                                     .withColumn("__day", F.lit(day)))
            known.append(day)
        return new

    def restore(self, day: dt.date) -> DataFrame:
        """All rows of an archived day, repeats included; the date column comes last."""
        days = self.days()
        if day not in days:
            raise ValueError(f"{day} is not archived")
        stored = self._differences([d for d in days if d <= day])
        columns = [c for c in stored.columns if c not in ("__copies", "__day")]
        held = stored.groupBy(*columns).agg(F.sum("__copies").alias("__copies")).where("__copies > 0")
        return (held.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), "__copies")))
                .select(*columns, F.lit(day).alias(self.day)))

    def report(self) -> DataFrame:
        """Rows of every archived day (row_count), and how many were added, removed and unchanged."""
        days = self.days()
        out = self.spark.createDataFrame([(d,) for d in days], f"{self.day} date")
        changes = {"rows_added": F.greatest("__copies", F.lit(0)), "rows_removed": F.greatest(-F.col("__copies"), F.lit(0))}
        if days:
            stored = self._differences(days).groupBy(F.col("__day").alias(self.day)).agg(
                *[F.sum(n).alias(name) for name, n in changes.items()])
            out = out.join(stored, self.day, "left")
        else:
            out = out.select("*", *[F.lit(None).cast("long").alias(name) for name in changes])
        out = out.fillna(0, list(changes))
        until = Window.orderBy(self.day).rowsBetween(Window.unboundedPreceding, 0)  # one row for each day
        return (out.withColumn("row_count", F.sum(F.col("rows_added") - F.col("rows_removed")).over(until))
                .select(self.day, "row_count", "rows_added", "rows_removed",
                        (F.col("row_count") - F.col("rows_added")).alias("rows_unchanged")))
