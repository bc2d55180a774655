"""Intermediate tables of multi-step operators.

They are Parquet folders under the session's shared checkpoint folder, so a lost executor costs
only its running tasks, and the planner knows their true size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.files import fresh_dir


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return the stored table."""
    spark: SparkSession = df.sparkSession
    path = fresh_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")
