"""The session of the other tests, for text operators."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC")
               .config("spark.log.level", "ERROR").getOrCreate())
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


DOCUMENT = "doc_id long, text string, lang string, source string, score string, copy string, shard string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from (doc_id, text) rows to documents with extra columns of clashing names."""
    return lambda rows: spark.createDataFrame([(i, t, "en", "s", "x", "x", "x") for i, t in rows], DOCUMENT)


@pytest.fixture()
def scratch_tables(spark, tmp_path) -> str:
    """A folder with small documents, labels and benchmark tables. All texts are made up for the tests."""
    word = ["tree", "river", "stone", "cloud", "bread", "window", "garden", "letter", "summer", "village"]
    exam = "secret exam words that no training text may ever hold again here"
    rows = [(i, " ".join(word[(i * 7 + k * k * (i % 13 + 1)) % 10] + str((i * k) % 17) for k in range(60)), "en", f"s{i % 3}", 0) for i in range(54)]
    rows += [(54, rows[0][1], "en", "s0", 0), (55, rows[2][1] + " " + exam, "en", "s1", 0), (56, None, None, None, None), (57, "", "en", "s1", 0)]
    rows = [(i, "you stupid idiot shut up you vile scum " * 8 + str(i) if i in (1, 3, 5, 7, 9, 11) else t, *r) for i, t, *r in rows]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in (7, 9, 11))) for i in range(6, 40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, exam)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)
