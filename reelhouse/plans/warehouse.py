"""Full daily refresh of the warehouse: raw feeds to staging and base views, the enriched
sessions, five dimensions and the fact as tables, then the quality checks.

Stored models are written once and read back: each cleaned feed sits in a table behind its base
view, so that the dimensions, the checks and the counts do not clean it again, and the enriched
sessions feed the content dimension, the series dimension and the fact from Parquet. Each table is committed as a new version (``operators.history.VersionedTable``): a run
stopped part-way leaves the previous version in force and a rerun writes the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.history import VersionedTable
from reelhouse.operators.quality import enforce
from reelhouse.plans import star
from reelhouse.plans.checks import quality_report
from reelhouse.plans.context import Models

STAGED = {
    "stg_contents": "contents",
    "stg_users": "users",
    "stg_viewing_logs": "viewing_logs",
    "stg_social_mentions": "social_media_mentions",
}
BASE = {
    "base_contents": "contents",
    "base_users": "users",
    "base_viewing_logs": "viewing_logs",
    "base_social_mentions": "social_media_mentions",
}
MODEL_ORDER = [
    *STAGED, *BASE, "viewing_enriched", "dim_users", "dim_content", "dim_series", "dim_devices",
    "dim_date", "fct_viewings",
]


@dataclass
class BuildResult:
    """Published models (views and read-back tables), the per-model report and the checks."""

    models: dict[str, DataFrame]
    report: DataFrame
    checks: DataFrame


def materialize_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temp view under its name."""
    df.createOrReplaceTempView(name)
    return df


def materialize_table(spark: SparkSession, df: DataFrame, out_root: str, name: str) -> DataFrame:
    """Replace a stored model in full (as a new committed version) and read it back."""
    return VersionedTable(spark, f"{out_root.rstrip('/')}/{name}").commit(df)


def build_warehouse(
    spark: SparkSession,
    models: Models,
    out_root: str,
    as_of: dt.date = star.AS_OF,
    fail_on_error: bool = True,
) -> BuildResult:
    """Run the whole chain for one environment and return what was published."""
    published: dict[str, DataFrame] = {}
    for name, feed in STAGED.items():
        published[name] = materialize_view(models.stg(feed), name)

    def table(name: str, df: DataFrame) -> DataFrame:
        published[name] = materialize_view(materialize_table(spark, df, out_root, name), name)
        return published[name]

    for name, feed in BASE.items():
        table(name, models.base(feed))

    contents, users, logs, mentions = (published[n] for n in BASE)
    enriched = table(
        "viewing_enriched",
        star.viewing_enriched(
            logs, users, contents,
            users_bytes=models.latest_bytes("users"), contents_bytes=models.latest_bytes("contents"),
        ),
    )
    table("dim_users", star.dim_users(users, as_of))
    table("dim_content", star.dim_content(contents, enriched, mentions))
    table("dim_series", star.dim_series(contents, enriched))
    table("dim_devices", star.dim_devices(logs))
    table("dim_date", star.dim_date(spark))
    table("fct_viewings", star.fct_viewings(enriched, contents))

    checks = quality_report(spark, published)
    checks = materialize_table(spark, checks, out_root, "quality_report")
    check_rows = checks.collect()

    counts = [
        published[name].agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("model"), "row_count"
        )
        for name in MODEL_ORDER
    ]
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    rows = union.collect()
    report = spark.createDataFrame(
        [(r["model"], int(r["row_count"]), True) for r in rows],
        "model string, row_count bigint, published boolean",
    )
    if fail_on_error:
        enforce(check_rows)
    return BuildResult(published, report, checks)
