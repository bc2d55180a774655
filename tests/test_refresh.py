"""Tables updated part by part, and a refreshed warehouse that equals a rebuilt one."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from compare import normalize
from reelhouse.operators import parts
from reelhouse.operators.parts import Changes, PartedTable, row_changes
from reelhouse.plans import jobs

SCHEMA = "k string, day date, x double"
D1, D2 = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_row_changes_count_repeats_and_near_doubles(spark):
    old = spark.createDataFrame([("a", D1, 1.0), ("a", D1, 1.0), ("b", None, None), ("c", D1, 3.0), ("d", D1, 1.0), ("d", D1, 2.0)], SCHEMA)
    new = spark.createDataFrame([("a", D1, 1.0), ("b", None, None), ("c", D1, 3.0 + 1e-12), ("d", D1, 2.0 + 1e-12), ("d", D1, 1.5), ("e", D1, 0.0)], SCHEMA)
    assert tuple(row_changes(old, new).first()) == (2, 2)
    assert tuple(row_changes(new, old).first()) == (2, 2)
    assert tuple(row_changes(old, old).first()) == (0, 0)


def test_row_changes_shuffle_no_wide_columns(spark):
    old = spark.createDataFrame([("a", None, 1.0), (None, "a", 1.0)], "k string, text string, x double")
    new = spark.createDataFrame([("a", None, 1.0), ("a", None, 1.0)], old.schema)
    changes = row_changes(old, new)
    assert tuple(changes.first()) == (1, 1)
    shuffles = [line for line in changes._jdf.queryExecution().executedPlan().toString().splitlines() if "hashpartitioning" in line]
    assert shuffles and not any("text#" in line for line in shuffles)


def test_update_replaces_only_changed_parts(spark, scratch, monkeypatch):
    table = PartedTable(spark, f"{scratch}/t")
    first = spark.createDataFrame([("a", D1, 1.0), ("a", D1, 1.0), ("b", D2, 2.0), ("c", None, 3.0)], SCHEMA)
    assert table.update(first, first["day"]) == Changes(0, 4, 0, 4)
    assert table.update(first, first["day"]) == Changes(4, 0, 0, 4) and table.manifest.current() == 0
    second = spark.createDataFrame([("a", D1, 1.0), ("a", D1, 1.0), ("b", D2, 9.0)], SCHEMA)
    with monkeypatch.context() as m:  # a run that stops after writing data leaves the former state
        m.setattr(parts.VersionedTable, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt()))
        with pytest.raises(KeyboardInterrupt):
            table.update(second, second["day"])
    assert rows(table.read()) == rows(first)
    assert table.update(second, second["day"]) == Changes(4, 1, 2, 3)
    assert rows(table.read()) == rows(second)
    assert {r["part"]: r["version"] for r in table.manifest.read().collect() if r["part"]} == {"2026-01-01": 0, "2026-01-02": 1}
    assert table.update(first.limit(0), first["day"]) == Changes(3, 0, 3, 0)
    assert table.read().schema == first.schema and table.read().count() == 0


def test_refreshed_warehouse_equals_a_rebuild(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    report = {r[0]: tuple(r[1:]) for r in jobs.incremental_warehouse_refresh(spark, root, f"{scratch}/w").collect()}
    assert len(report) == 7 and report["dim_date"] == (4017, 0, 0, 4017)
    for name, build in (("dim_content", jobs.dim_content), ("dim_users", jobs.dim_users), ("fct_viewings", jobs.fct_viewings)):
        stored, whole = (Counter(tuple(map(normalize, r)) for r in df.collect())
                         for df in (PartedTable(spark, f"{scratch}/w/{name}").read(), build(spark, root)))
        before, added, removed, after = report[name]
        assert stored == whole and after == whole.total() == before + added - removed and added and removed
    again = jobs.refresh_warehouse(spark, root, f"{scratch}/w").collect()
    assert all((r["rows_added"], r["rows_removed"]) == (0, 0) and r["rows_after"] == report[r["table_name"]][3] for r in again)
