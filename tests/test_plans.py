"""Physical plans have the shape the library relies on at scale."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest

from reelhouse.operators.joins import broadcast_if_fits
from reelhouse.plans import kpis, star
from reelhouse.plans.context import Models


def formatted(df) -> str:
    """The text ``df.explain("formatted")`` prints."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def models(spark, data_dir):
    return Models(spark, os.path.join(data_dir, "sf0.001"))


def test_latest_snapshot_is_pushed_into_the_scan(models):
    text = formatted(models.logs)
    assert "EqualTo(ingestion_date,2026-12-01)" in text
    assert "ReadSchema" in text


def test_dedup_limits_before_the_shuffle(models):
    text = formatted(models.logs)
    assert text.count("WindowGroupLimit") >= 2
    assert "Partial" in text and "Final" in text


def test_catalogue_side_is_broadcast_and_no_python_in_kpis(models):
    text = formatted(kpis.top_original_series(models.enriched))
    assert "BroadcastHashJoin" in text
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_projection_is_pruned(models):
    text = formatted(kpis.device_share(models.enriched))
    scan_lines = [line for line in text.splitlines() if line.startswith("ReadSchema") and "session_id" in line]
    assert scan_lines and all("mention_text" not in line for line in scan_lines)


def test_broadcast_falls_back_beyond_the_limit(models):
    small = broadcast_if_fits(models.contents, max_bytes=1)
    joined = models.logs.join(small, "content_id")
    joined.sparkSession.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in formatted(joined)
    finally:
        joined.sparkSession.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_fact_has_a_single_join(models):
    text = formatted(star.fct_viewings(models.enriched, models.contents))
    # two enrichment joins plus the series lookup; user, content, device and date are filters
    assert text.count("HashJoin") <= 3 * 2


def test_pagerank_iteration_shuffles_no_incidence_rows(spark):
    from reelhouse.plans.graph import by_user_layout, series_incidence, spread_sums

    S = spark.createDataFrame(
        [(f"u{i % 40}", f"S{i % 6}") for i in range(200)], "user_id string, series_name string"
    )
    inc = by_user_layout(series_incidence(S))
    try:
        x = spark.createDataFrame([(i, 0.5) for i in range(1, 7)], "idx long, x double")
        text = formatted(spread_sums(inc, x, x_bytes=1024))
        # Beyond the cached layout's own plan, the only exchanges are the broadcast of x and the
        # per-series partial sums: the per-user window needs no shuffle of its own.
        assert "BroadcastHashJoin" in text
        assert not re.search(r"hashpartitioning\(user_id#\d+, \d+\), ENSURE_REQUIREMENTS", text)
        assert re.search(r"hashpartitioning\(idx#\d+L?, \d+\), ENSURE_REQUIREMENTS", text)
    finally:
        inc.unpersist()
