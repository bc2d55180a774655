"""The full refresh on the hand-built feeds, and the sample of show titles."""

from __future__ import annotations

import pytest

import edge_fixture as fx
from reelhouse.operators.history import VersionedTable
from reelhouse.operators.quality import QualityCheckError, Rule
from reelhouse.plans import catalog, checks
from reelhouse.plans.context import Models
from reelhouse.plans.warehouse import build_warehouse

ROW_COUNTS = {
    "stg_contents": 8, "stg_users": 4, "stg_viewing_logs": 8, "stg_social_mentions": 6,
    "base_contents": 5, "base_users": 2, "base_viewing_logs": 7, "base_social_mentions": 5,
    "viewing_enriched": 6, "dim_users": 2, "dim_content": 5, "dim_series": 2, "dim_devices": 3,
    "dim_date": 4017, "fct_viewings": 4,
}


def test_refresh_publishes_every_model_and_can_run_again(spark, scratch):
    root = fx.write_root(spark, f"{scratch}/raw")
    for version in (0, 1):
        result = build_warehouse(spark, Models(spark, root, as_of=fx.DAY), f"{scratch}/out", fx.DAY)
        assert {r["model"]: r["row_count"] for r in result.report.collect()} == ROW_COUNTS
        assert VersionedTable(spark, f"{scratch}/out/fct_viewings").current() == version
    assert spark.table("fct_viewings").count() == ROW_COUNTS["fct_viewings"]


def test_refresh_raises_on_a_failed_error_rule(spark, scratch, monkeypatch):
    # No model value breaks an error-level rule after cleaning, so the test declares one that fails.
    monkeypatch.setattr(checks, "warehouse_rules", lambda: [Rule("dim_users", "age", "accepted_range", lo=20)])
    root = fx.write_root(spark, f"{scratch}/raw")
    with pytest.raises(QualityCheckError, match="dim_users.age:accepted_range=1"):
        build_warehouse(spark, Models(spark, root, as_of=fx.DAY), f"{scratch}/out", fx.DAY)


def test_show_title_sample(spark):
    rows = [(f"Show {i}", "SHOW") for i in range(50)] * 2 + [("Film", "MOVIE"), (None, "SHOW")]
    titles = spark.createDataFrame(rows, "title string, type string")
    first = [r["title"] for r in catalog.sample_show_titles(titles, 30, seed=7).collect()]
    again = [r["title"] for r in catalog.sample_show_titles(titles.repartition(5), 30, seed=7).collect()]
    assert first == again and len(set(first)) == 30 and all(t.startswith("Show ") for t in first)
    assert set(first) != {r["title"] for r in catalog.sample_show_titles(titles, 30, seed=8).collect()}
    assert catalog.sample_show_titles(titles, 80).count() == 50
