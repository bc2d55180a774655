"""Column builders: trimming, lexicon, keys, calendar parts and bands."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reelhouse.functions import (
    age_band,
    lexicon_score,
    monday_week_start,
    normalize_title,
    strip_tags,
    sunday_week,
    surrogate_key,
    tenure_band,
    utrim,
)


def one(spark, value, fn, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(fn(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw, expected",
    [
        (" a ", "a"),
        ("\ta\t", "a"),
        ("\u00a0a\u00a0", "a"),  # no-break space
        ("\u3000a b\u2009", "a b"),  # ideographic and thin space
        ("a", "a"),
        ("", ""),
        (None, None),
    ],
)
def test_utrim(spark, raw, expected):
    assert one(spark, raw, utrim) == expected


@pytest.mark.parametrize(
    "text, score",
    [
        ("Bravo, mais un peu DÉÇU", 1.0),  # positive wins
        ("Épisode annulé", -1.0),  # 'nul' inside 'annulé'
        ("De\u0301c\u0327u", 0.0),  # decomposed accents do not match the composed stem
        ("DÉCEVANT", -1.0),  # case does not matter
        ("On attend la suite", 0.0),
        (None, 0.0),
    ],
)
def test_lexicon_score(spark, text, score):
    assert one(spark, text, lexicon_score) == score


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("u1", "pc", "linux"), (None, None, None)], "a string, b string, c string")
    rows = df.select(surrogate_key("a").alias("k"), F.md5(F.concat_ws("-", "b", "c")).alias("d")).collect()
    assert rows[0]["k"] == "e4774cdda0793f86414e8b9140bb6db4"
    assert rows[0]["d"] == "5693c0ed9e21bba604ec706423b7d984"
    assert rows[1]["k"] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_sunday_week_matches_percent_u(spark):
    days = [dt.date(2020, 1, 1) + dt.timedelta(days=i) for i in range(0, 4017, 7)] + [dt.date(2023, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = {r["d"]: r["w"] for r in df.select("d", sunday_week("d").alias("w")).collect()}
    for d in days:
        assert got[d] == int(d.strftime("%U")), d


def test_monday_week_start(spark):
    for d in [dt.date(2026, 11, 30), dt.date(2026, 12, 6), dt.date(2026, 12, 1)]:
        got = one(spark, d, monday_week_start, "v date")
        assert got == d - dt.timedelta(days=d.weekday())


@pytest.mark.parametrize("age, band", [(3, "3-5"), (5, "3-5"), (12, "9-12"), (25, "18-25"), (70, "51-70"), (71, "other"), (0, "other"), (None, "other")])
def test_age_band(spark, age, band):
    assert one(spark, age, age_band, "v long") == band


@pytest.mark.parametrize("days, band", [(-1, "future"), (0, "0-29"), (29, "0-29"), (30, "30-89"), (364, "90-364"), (729, "365-729"), (730, "730+")])
def test_tenure_band(spark, days, band):
    assert one(spark, days, tenure_band, "v long") == band


def test_normalize_title_and_tags(spark):
    assert one(spark, "  Le  Récit - S01E02 ", normalize_title) == "le récit - s01e02"
    assert one(spark, " <b>Bravo</b> <a href='x'>lien</a> ", strip_tags) == "Bravo lien"
    assert one(spark, "a < b > c", strip_tags) == "a  c"
