"""The raw feeds by name in the session catalogue, for each environment over its own landing zone.

``register_sources(spark, "dev", root)`` makes ``dev.raw_contents``, ``dev.raw_users``,
``dev.raw_viewing_logs`` and ``dev.raw_social_media_mentions``: external tables over the dated
folders under ``root``. No data is copied or moved, and each environment sees only its own days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.quality import union_all
from reelhouse.sources import schemas
from reelhouse.sources.files import path_exists
from reelhouse.sources.landing import CSV_READ_OPTIONS, JSON_READ_OPTIONS

ENVIRONMENTS = ("dev", "prod")


def source_table(environment: str, feed: str) -> str:
    """The name under which a feed is registered."""
    return f"{environment}.raw_{feed}"


def register_sources(spark: SparkSession, environment: str, root: str) -> list[str]:
    """Register the landed feeds under ``root`` for one environment; returns the tables' names.

    An unknown environment registers nothing. Registering again points the tables to ``root`` and
    picks up days landed since. A feed that has not landed yet is an empty table.
    """
    if environment not in ENVIRONMENTS:
        return []
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {environment}")
    names = []
    for feed, schema in schemas.FEEDS.items():
        name, kind = source_table(environment, feed), schemas.LANDING_FORMAT[feed]
        options = CSV_READ_OPTIONS if kind == "csv" else JSON_READ_OPTIONS
        location = f"{root.rstrip('/')}/{feed}"
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.with_snapshot(schema).fields)
        listed = ", ".join(f"'{k}' = {_literal(v)}" for k, v in options.items())
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} holds data of its own")
            spark.sql(f"DROP TABLE {name}")  # forgets the name; the files of an external table stay
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {kind} OPTIONS ({listed}) "
                  f"PARTITIONED BY ({schemas.SNAPSHOT_COL}) LOCATION {_literal(location)}")
        if path_exists(spark, location):
            spark.catalog.recoverPartitions(name)
        names.append(name)
    return names


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def source_report(spark: SparkSession, roots: Mapping[str, str]) -> DataFrame:
    """Register each environment's sources and report what they hold, read by their names.

    ``roots`` names the landing zone of each environment. Returns (environment, source_name, snapshots,
    latest_snapshot, row_count), with 0, NULL and 0 for a source without landed days.
    """
    day = schemas.SNAPSHOT_COL
    parts = [
        spark.table(name).agg(F.count_distinct(day).alias("snapshots"), F.max(day).alias("latest_snapshot"),
                              F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(environment).alias("environment"), F.lit(name.split(".")[1]).alias("source_name"),
                "snapshots", "latest_snapshot", "row_count")
        for environment, root in roots.items() for name in register_sources(spark, environment, root)
    ]
    empty = spark.createDataFrame([], "environment string, source_name string, snapshots long, latest_snapshot date, row_count long")
    return union_all([empty, *parts])
