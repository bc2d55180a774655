"""Bring a published warehouse up to date instead of building it anew.

Every table is computed from the newest snapshots and compared with its published state; only parts
that differ are written. Sessions and the fact are stored by viewing day, as a new snapshot mostly
changes recent days; each dimension is one part. The result equals a full rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.parts import PartedTable
from reelhouse.plans import star
from reelhouse.plans.context import Models
from reelhouse.plans.warehouse import BASE, materialize_table


def refresh_warehouse(spark: SparkSession, models: Models, out_root: str, as_of: dt.date = star.AS_OF) -> DataFrame:
    """Publish the state that ``models`` give under ``out_root``, replacing what changed.

    Returns one row per table: (table_name, rows_before, rows_added, rows_removed, rows_after). A table
    not published yet is written whole. After a stop part-way, each table is in its former or its new
    state, and the next run completes the rest.
    """
    root = out_root.rstrip("/")
    contents, users, logs, mentions = (
        materialize_table(spark, models.base(feed).drop("_loaded_at"), f"{root}/cleaned", name) for name, feed in BASE.items())
    report = []

    def publish(name: str, rows: DataFrame, part=None, together=False) -> DataFrame:
        table = PartedTable(spark, f"{root}/{name}")
        changes = table.update(rows, part, together)
        report.append((name, changes.before, changes.added, changes.removed, changes.after))
        return table.read()

    enriched = publish("viewing_enriched", star.viewing_enriched(
        logs, users, contents, users_bytes=models.latest_bytes("users"), contents_bytes=models.latest_bytes("contents"),
    ), F.col("viewing_date"))
    publish("dim_users", star.dim_users(users, as_of))
    publish("dim_content", star.dim_content(contents, enriched, mentions))
    publish("dim_series", star.dim_series(contents, enriched))
    publish("dim_devices", star.dim_devices(logs))
    publish("dim_date", star.dim_date(spark))
    publish("fct_viewings", star.fct_viewings(enriched, contents), F.col("date_fk"), together=True)
    return spark.createDataFrame(
        report, "table_name string, rows_before long, rows_added long, rows_removed long, rows_after long")
