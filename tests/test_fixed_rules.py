"""Ties, zones, nested tags and enforcement, against hand-written values."""

from __future__ import annotations

import datetime as dt

import pytest

from reelhouse.functions.text import strip_tags
from reelhouse.operators.quality import QualityCheckError
from reelhouse.plans import catalog, checks, jobs, kpis


def test_equal_seconds_tie_however_they_are_split(spark):
    rows = [("b", s / 60.0) for s in (7, 11, 13)] + [("a", s / 60.0) for s in (1, 30)]
    df = spark.createDataFrame(rows, "id string, view_duration_minutes double")
    hours = {r["id"]: r["h"] for r in df.groupBy("id").agg(kpis.hours().alias("h")).collect()}
    assert hours["a"] == hours["b"] == 31 / 3600


def test_nested_tags_vanish_in_one_call(spark):
    df = spark.createDataFrame([("a <<b>i> z",), (None,), ("<p>x</p>",)], "t string")
    assert [r[0] for r in df.select(strip_tags("t")).collect()] == ["a  z", None, "x"]


def test_many_nested_tags_take_time_in_proportion(spark):
    n = 200_000
    texts = {"<" * n + "b" + ">" * n + "c": "c", "a" + "<b" * n: "a" + "<b" * n, "x" + "<<b>>" * n + "> y <": "x> y <"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(strip_tags("t")).collect()] == list(texts.values())


def test_quality_run_raises_on_a_failed_rule(spark, data_dir, monkeypatch):
    failed = spark.createDataFrame([("users", "id", "not_null", "error", 3, "fail")],
                                   "model string, column_name string, rule string, severity string, failures long, status string")
    monkeypatch.setattr(checks, "quality_report", lambda *_: failed)
    with pytest.raises(QualityCheckError):
        jobs.run_quality_checks(spark, f"{data_dir}/sf0.001")


def test_sampled_titles_are_repeatable(spark, data_dir):
    first, again = (sorted(map(str, jobs.sample_show_titles(spark, f"{data_dir}/sf0.001").collect())) for _ in range(2))
    assert first and first == again


def test_titles_are_found_only_as_whole_words(spark):
    contents = spark.createDataFrame(
        [("e2", "Les Ours - S01E01"), ("e1", "les  ours - s01e01"), ("e3", "Ours"), ("e4", "?!"), ("e5", "Été.*"), ("e6", ""), ("e7", None)],
        "content_id string, title string")
    mentions = spark.createDataFrame([
        ("m1", "e1", "J'adore LES OURS\t- S01E01, encore les ours - S01E01"), ("m2", None, "Les Ours - S01E011 et oursons"),
        ("m3", "e9", "Quoi ?!"), ("m4", None, "E\u0301te\u0301.* enfin"), ("m5", None, "été chaud"), ("m6", None, ""), ("m7", None, None)],
        "mention_id string, content_id string, mention_text string")
    got = {tuple(r) for r in catalog.titles_in_posts(mentions, contents).collect()}
    assert got == {("m1", "e1", True), ("m1", "e3", False), ("m2", "e3", None), ("m3", "e4", False), ("m4", "e5", None)}
