"""Stored tables in parts, of which an update replaces only those that changed.

Every part is a folder of Parquet files written by some version of the table. A manifest lists which
version holds each part, with its row count and a checksum of its rows. An update compares these
figures with those of the new rows, writes only the parts that differ, and then commits a new manifest.
Readers follow the newest manifest, so a stop at any point leaves the former state whole, and a rerun
finds nothing to do.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType
from pyspark.storagelevel import StorageLevel

from reelhouse.operators.history import VersionedTable


@dataclass(frozen=True)
class Changes:
    """Row counts of one update; a changed row counts as one added and one removed."""

    before: int
    added: int
    removed: int
    after: int


def row_changes(old: DataFrame, new: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """One row (added, removed): rows of ``new`` without an equal in ``old``, and the reverse.

    Repeated rows count singly. NULLs equal each other, and so do doubles within the relative
    ``tolerance``. Rows equal to the last bit cancel out in one grouping; only what is left is paired up
    by its other columns, in the order of its doubles. Those columns take part as two 64-bit hashes, so
    that wide rows are never shuffled.
    """
    doubles = [f.name for f in new.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]
    others = [c for c in new.columns if c not in doubles]
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    values = [F.concat_ws("", *[F.col(c).isNull().cast("int").cast("string") for c in others]), *others] if others else [F.lit(0)]
    key = [F.xxhash64(*values).alias("__h1"), F.xxhash64(F.lit(1), *values).alias("__h2")]
    sides = old.select(*key, *doubles, F.lit(-1).alias("__side")).union(new.select(*key, *doubles, F.lit(1).alias("__side")))
    left = sides.groupBy("__h1", "__h2", *doubles).agg(F.sum("__side").alias("__net")).where("__net <> 0")
    rows = (left.repartition("__h1", "__h2").withColumn("__new", F.col("__net") > 0)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.abs("__net").cast("int")))))
    order = Window.partitionBy("__h1", "__h2", "__new").orderBy(*doubles, "__copy")
    sides = [F.max(F.when(F.col("__new") == is_new, F.struct(F.lit(1), *doubles))).alias(name)
             for name, is_new in (("__n", True), ("__o", False))]
    pairs = rows.withColumn("__at", F.row_number().over(order)).groupBy("__h1", "__h2", "__at").agg(*sides)
    equal = F.col("__n").isNotNull() & F.col("__o").isNotNull()
    for c in doubles:
        n, o = F.col(f"__n.{c}"), F.col(f"__o.{c}")
        equal = equal & (n.eqNullSafe(o) | F.coalesce(F.abs(n - o) <= tolerance * F.greatest(F.abs(n), F.abs(o)), F.lit(False)))
    return pairs.agg(F.count_if(F.col("__n").isNotNull() & ~equal).alias("added"),
                     F.count_if(F.col("__o").isNotNull() & ~equal).alias("removed"))


class PartedTable:
    """A Parquet table under ``path``, stored in parts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.manifest = VersionedTable(spark, f"{self.path}/manifest")

    def read(self, parts: list[str] | None = None) -> DataFrame:
        """All rows, or those of the given parts."""
        entries = self.manifest.read().collect()
        schema = StructType.fromJson(json.loads(entries[0]["schema"]))
        return self._read([e for e in entries if e["part"] is not None and (parts is None or e["part"] in parts)], schema)

    def _read(self, entries: list, schema: StructType) -> DataFrame:
        folders = [f"{self.path}/data/version={e['version']}/__part={e['part']}" for e in entries]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def update(self, rows: DataFrame, part: Column | None = None, together: bool = False) -> Changes:
        """Bring the table to the state ``rows``, replacing the parts whose rows changed.

        ``part`` names the part of a row (a short text without separators, such as a date; NULL is a
        part of its own). Without it the table is one part, whose rows are kept while it is compared and
        written. The number of parts, not of rows, bounds what the driver sees. ``together``
        says that rows of a part already lie together, as when they come from a table with the same parts;
        others are shuffled by part first, so that every part has few files.
        """
        if part is not None:
            return self._update(rows, part, together)
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return self._update(rows, F.lit("all"), together)
        finally:
            rows.unpersist()

    def _update(self, rows: DataFrame, part: Column, together: bool) -> Changes:
        version = self.manifest.current()
        entries = [] if version is None else self.manifest.read().collect()
        old = {e["part"]: e for e in entries if e["part"] is not None}
        before = sum(e["rows"] for e in old.values())
        marked = rows.withColumn("__part", F.coalesce(part.cast("string"), F.lit("none")))
        checksum = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).cast("string")
        new = {e["part"]: e for e in marked.groupBy(F.col("__part").alias("part")).agg(
            F.count(F.lit(1)).alias("rows"), checksum.alias("checksum")).collect()}
        differ = [p for p, e in new.items() if p not in old or (old[p]["rows"], old[p]["checksum"]) != (e["rows"], e["checksum"])]
        gone = [old[p] for p in old if p not in new or p in differ]
        if version is not None and not differ and not gone:
            return Changes(before, 0, 0, before)
        target = (version if version is not None else -1) + 1
        if differ:
            changed = marked.where(F.col("__part").isin(differ))
            ((changed if together else changed.hint("rebalance", "__part")).write.mode("overwrite")
             .partitionBy("__part").parquet(f"{self.path}/data/version={target}"))
        written = [{"part": p, "version": target, "rows": new[p]["rows"], "checksum": new[p]["checksum"]} for p in differ]
        if gone:
            change = row_changes(self._read(gone, rows.schema), self._read(written, rows.schema)).first()
            added, removed = change["added"], change["removed"]
        else:
            added, removed = sum(e["rows"] for e in written), 0
        if version is None or added or removed:
            kept = [(p, e["version"], e["rows"], e["checksum"]) for p, e in old.items() if p in new and p not in differ]
            lines = [(None, target, 0, None), *kept, *(tuple(e.values()) for e in written)]
            self.manifest.commit(self.spark.createDataFrame(lines, "part string, version long, rows long, checksum string")
                                 .withColumn("schema", F.lit(rows.schema.json())).coalesce(1))
        return Changes(before, added, removed, before + added - removed)
