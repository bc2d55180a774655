"""The models on the hand-built edge-case feeds, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import edge_fixture as fx
from reelhouse.plans import star
from reelhouse.plans.context import Models


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("edge"))
    fx.write_root(spark, root)
    return Models(spark, root, as_of=fx.DAY)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_base_row_counts(models):
    assert models.contents.count() == 5
    assert models.users.count() == 2
    assert models.logs.count() == 7
    assert models.mentions.count() == 5


def test_base_cleaning_rules(models):
    contents = by_key(models.contents, "content_id")
    assert set(contents) == {"a1", "a2", "a3", "b1", "b2"}
    assert contents["a1"]["release_date"] == dt.date(2024, 1, 1)  # the padded older copy lost
    users = by_key(models.users, "user_id")
    assert users["u1"]["country"] == "FR" and users["u1"]["registration_date"] == dt.date(2025, 1, 1)
    logs = by_key(models.logs, "session_id")
    assert logs["s1"]["device_type"] == "pc" and logs["s1"]["os"] == "linux"
    assert logs["s5"]["watch_duration_seconds"] == 600  # the newer 0-second report was filtered first
    assert "m6" not in by_key(models.mentions, "mention_id")


def test_enriched_metrics(models):
    e = by_key(models.enriched, "session_id")
    assert set(e) == {"s1", "s2", "s3", "s4", "s5", "s7"}
    assert e["s1"]["completion_rate"] == pytest.approx(0.9) and e["s1"]["is_completed_view"] is True
    assert e["s2"]["completion_rate"] == pytest.approx(1079 / 1200) and e["s2"]["is_completed_view"] is False
    assert e["s3"]["completion_rate"] == pytest.approx(1.5) and e["s3"]["is_completed_view"] is True
    assert e["s5"]["completion_rate"] == 0.0 and e["s5"]["is_completed_view"] is False
    assert e["s1"]["view_duration_minutes"] == pytest.approx(18.0)
    assert e["s1"]["viewing_date"] == dt.date(2025, 3, 1)


def test_fact_keys_and_rows(models):
    fact = star.fct_viewings(models.enriched, models.contents)
    rows = fact.collect()
    import hashlib

    sk = {hashlib.md5(s.encode()).hexdigest(): s for s in ("s1", "s2", "s3", "s5")}
    assert {r["viewing_sk"] for r in rows} == set(sk)
    by = {sk[r["viewing_sk"]]: r for r in rows}
    assert by["s1"]["user_fk"] == "e4774cdda0793f86414e8b9140bb6db4"
    assert by["s1"]["device_fk"] == "5693c0ed9e21bba604ec706423b7d984"
    assert by["s1"]["date_fk"] == 20250301


def test_fact_repeats_sessions_of_a_two_genre_series(spark, tmp_path):
    rows = fx.contents_rows()
    rows = [r if r[0] != "a3" else r[:5] + ("Comédie",) + r[6:] for r in rows]
    feeds = fx.feeds(spark)
    feeds["contents"] = spark.createDataFrame(rows, feeds["contents"].schema)
    for name, df in feeds.items():
        df.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
    m = Models(spark, str(tmp_path), as_of=fx.DAY)
    assert star.fct_viewings(m.enriched, m.contents).count() == 7
    series = m.dim_series.where(F.col("series_name") == "Alpha").collect()
    assert len(series) == 2 and len({r["series_sk"] for r in series}) == 1


def test_dim_users(models):
    d = by_key(star.dim_users(models.users, fx.DAY), "user_id")
    assert (d["u1"]["country"], d["u1"]["days_since_registration"]) == ("FR", 60)
    assert (d["u2"]["country"], d["u2"]["days_since_registration"]) == ("CH", 365)
    assert d["u1"]["user_sk"] == "e4774cdda0793f86414e8b9140bb6db4"


def test_dim_content(models):
    d = by_key(star.dim_content(models.contents, models.enriched, models.mentions), "content_id")
    for cid in ("a1", "a2", "a3"):
        assert d[cid]["total_viewing_hours"] == pytest.approx(0.5)
        assert d[cid]["cost_per_viewing_hour"] == pytest.approx(120000)
    assert d["b1"]["total_viewing_hours"] == pytest.approx(1 / 6)
    assert d["b1"]["cost_per_viewing_hour"] == pytest.approx(60000)
    assert d["b2"]["total_viewing_hours"] == 0 and d["b2"]["cost_per_viewing_hour"] is None
    a1 = d["a1"]
    assert (a1["total_mentions"], a1["positive_mentions"], a1["negative_mentions"], a1["neutral_mentions"]) == (4, 2, 1, 1)
    assert a1["avg_sentiment_score"] == pytest.approx(0.25)
    assert (a1["positive_rate"], a1["negative_rate"]) == (pytest.approx(0.5), pytest.approx(0.25))
    b2 = d["b2"]
    assert b2["total_mentions"] == 0 and b2["avg_sentiment_score"] is None and b2["positive_rate"] is None


def test_dim_series(models):
    d = by_key(models.dim_series, "series_name")
    pick = lambda r: (r["first_release_year"], r["total_seasons"], r["total_episodes"], r["binge_watchers_count"], r["total_viewers"])
    assert pick(d["Alpha"]) == (2024, 2, 2, 1, 2)
    assert pick(d["Beta"]) == (2023, 1, 2, 0, 1)


def test_dim_devices(models):
    d = star.dim_devices(models.logs).collect()
    assert {(r["device_type"], r["os"]) for r in d} == {("pc", "linux"), ("tablette", "ios"), ("smartphone", "android")}


def test_dim_date(spark):
    d = star.dim_date(spark)
    assert d.count() == 4017
    days = by_key(d.where(F.col("full_date").isin(dt.date(2020, 1, 1), dt.date(2020, 1, 5), dt.date(2023, 12, 31))), "full_date")
    assert days[dt.date(2020, 1, 1)]["day_of_week"] == "Wednesday"
    assert days[dt.date(2020, 1, 1)]["week_number"] == 0
    assert days[dt.date(2020, 1, 5)]["week_number"] == 1
    assert days[dt.date(2023, 12, 31)]["week_number"] == 53
    assert days[dt.date(2020, 1, 5)]["is_weekend"] is True


def test_polarity_counts_sum_to_mentions(models):
    d = star.dim_content(models.contents, models.enriched, models.mentions)
    bad = d.where(F.col("positive_mentions") + F.col("negative_mentions") + F.col("neutral_mentions") != F.col("total_mentions"))
    assert bad.count() == 0


def test_binge_watchers_never_exceed_viewers(models):
    assert models.dim_series.where(F.col("binge_watchers_count") > F.col("total_viewers")).count() == 0
