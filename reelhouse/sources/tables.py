"""Readers for the raw feeds stored as Parquet tables under one root folder.

``root/<feed>.parquet`` holds every snapshot of a feed, with ``ingestion_date`` as a column
(or as a ``ingestion_date=D`` partition folder: Spark's partition discovery handles both).
Reads pass the declared schema, so Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources import schemas


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One snapshot feed, all snapshots, with the declared column types."""
    schema = schemas.with_snapshot(schemas.FEEDS[name])
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_title_list(spark: SparkSession, root: str) -> DataFrame:
    """The static list of known titles."""
    return spark.read.schema(schemas.TITLE_LIST).parquet(f"{root.rstrip('/')}/title_list.parquet")
