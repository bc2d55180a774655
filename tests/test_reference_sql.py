"""Every job with reference SQL returns the same rows as DuckDB over the same raw tables,
on the dirty copy of the tables (NULLs, repeats, padded keys) and on the smallest scale."""

from __future__ import annotations

import os

import pytest

from compare import compare
from reelhouse.plans import jobs
from reelhouse.plans.oracle import available, statement

NAMES = [n for n in available() if hasattr(jobs, n)]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, folder, name):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    ok, msg = compare(getattr(jobs, name)(spark, root), statement(name), root)
    assert ok, msg
