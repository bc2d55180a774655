"""Data-quality checks find planted violations; the suite reports and enforces them."""

from __future__ import annotations

from collections import Counter

import pytest

from reelhouse.operators.quality import (
    QualityCheckError,
    Rule,
    check_accepted_range,
    check_accepted_values,
    check_not_null,
    check_relationships,
    check_unique,
    enforce,
    run_checks,
)
from reelhouse.plans.checks import warehouse_rules


@pytest.fixture()
def tables(spark):
    child = spark.createDataFrame(
        [("k1", "a", 0.5), ("k2", "b", 1.5), ("k2", None, None), (None, "zz", -0.1)],
        "id string, parent string, rate double",
    )
    parent = spark.createDataFrame([("a",), ("b",)], "parent string")
    return {"child": child, "parent": parent}


def test_single_checks(tables):
    child, parent = tables["child"], tables["parent"]
    assert check_not_null(child, "id").count() == 1
    assert [tuple(r) for r in check_unique(child, "id").collect()] == [("k2", 2)]
    assert [tuple(r) for r in check_accepted_values(child, "parent", ["a", "b"]).collect()] == [("zz", 1)]
    assert sorted(r["rate"] for r in check_accepted_range(child, "rate", 0, 1).collect()) == [-0.1, 1.5]
    assert [r["parent"] for r in check_relationships(child, "parent", parent, "parent").collect()] == ["zz"]


def test_suite_report_and_enforce(spark, tables):
    rules = [
        Rule("child", "id", "not_null"),
        Rule("child", "id", "unique", "warning"),
        Rule("child", "parent", "accepted_values", "warning", values=("a", "b")),
        Rule("child", "rate", "accepted_range", lo=0, hi=1),
        Rule("child", "parent", "relationships", parent="parent", parent_field="parent"),
        Rule("parent", "parent", "unique"),
    ]
    report = {(r["column_name"], r["rule"], r["model"]): r for r in run_checks(spark, tables, rules).collect()}
    assert report[("id", "not_null", "child")]["failures"] == 1
    assert report[("id", "unique", "child")][3:] == ("warning", 1, "fail")
    assert report[("rate", "accepted_range", "child")]["failures"] == 2
    assert report[("parent", "relationships", "child")]["failures"] == 1
    assert report[("parent", "unique", "parent")]["status"] == "pass"
    with pytest.raises(QualityCheckError):
        enforce(list(report.values()))
    enforce([r for r in report.values() if r["severity"] == "warning"])


def test_repeated_bad_values_and_ids_repeated_across_days(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "x"), ("b", 2, None), ("c", 2, "ok"), (None, 2, "y"), (None, 2, "y")]
    tables = {"feed": spark.createDataFrame(rows, "id string, day int, kind string")}
    rules = [Rule("feed", "id", "unique", within=("day",)), Rule("feed", "id", "not_null"), Rule("feed", "kind", "accepted_values", values=("ok",)),
             Rule("feed", "day", "accepted_values", values=("1", "2"))]
    report = {(r["column_name"], r["rule"]): r["failures"] for r in run_checks(spark, tables, rules).collect()}
    assert report == {("id", "unique"): 1, ("id", "not_null"): 2, ("kind", "accepted_values"): 2, ("day", "accepted_values"): 0}


def test_declared_rules():
    rules = warehouse_rules()
    assert len({(r.model, r.column, r.kind) for r in rules}) == len(rules) == 164
    assert Counter(r.kind for r in rules) == {"not_null": 122, "unique": 17, "accepted_values": 10, "accepted_range": 6, "relationships": 9}
