"""Exact copies by radix partitioning from the first byte on.

Documents are split into groups by the length of their text and its first bytes, groups by the
bytes that follow, and so on, until a group is a single document or its texts have ended. Texts that
are still together then agree in every byte, so no digest decides on equality. As most texts part
from all others early, only copies are read to their end; and each round takes more bytes than the
one before, so the rounds grow with the logarithm of the longest copy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import save, table

#: Bytes that the first round looks at; each later one takes ``GROWTH`` times as many, up to ``WIDEST``.
FIRST, GROWTH, WIDEST = 64, 16, 1 << 20
#: Rows of one group are dealt over this many keys wherever they are shuffled.
SLICES = 64
_ADDED = ("keep_id", "group_size", "kept", "text_group")


def _name(number: Column) -> Column:
    return F.concat(number.cast("string"), F.lit(":")).cast("binary")


def _shared(rows: DataFrame, *group: str) -> DataFrame:
    """Groups of two or more rows, once for each of their slices: size, largest id, highest row."""
    whole = Window.partitionBy(*group)
    return (rows.groupBy(*group, "slice")
            .agg(F.count("*").alias("n"), F.max("id").alias("top"), F.max("row").alias("last"))
            .select(*group, "slice", F.sum("n").over(whole).alias("size"), F.max("top").over(whole).alias("keep"),
                    F.max("last").over(whole).alias("last"))
            .where("size > 1").hint("merge"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """For every document, which of the documents with exactly its text is to stay.

    ``docs`` has doc_id and text. Returns a row for every row, with all its columns but the text, and
    keep_id (largest doc_id of the rows with this text), group_size (their number), kept (doc_id is
    keep_id) and text_group (a number that equal texts share); input columns of these names are
    replaced. A null text counts as an empty one. A null doc_id is smaller than all others. Rows that
    repeat the kept id and its text are all marked as kept; text_group tells them apart from other
    texts. An empty table gives an empty result.
    """
    others = [c for c in docs.columns if c.lower() not in ("text", *_ADDED)]
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = (docs.select(F.struct(*others).alias("doc"), F.col("doc_id").alias("id"), data.alias("data"))
            .withColumn("node", F.concat(_name(F.octet_length("data")), F.substring("data", 1, FIRST)))
            .withColumn("slice", F.expr(f"pmod(xxhash64(id), {SLICES})")))
    shared = _shared(rows.withColumn("row", F.lit(0)), "node").select("node", "slice", "size")
    rows = save(rows.join(shared, ["node", "slice"], "left")
                .select("doc", "id", F.monotonically_increasing_id().alias("row"), F.when(F.col("size") > 1, F.col("node")).alias("node"),
                        F.when(F.col("size") > 1, F.expr(f"substring(data, {FIRST + 1})")).alias("rest")), "heads")
    alone = (F.col("id").alias("keep"), F.lit(1).cast("long").alias("size"), F.col("row").alias("text_group"))
    found = [rows.where("node is null").select("doc", "id", *alone)]
    rows, width = rows.where("node is not null"), FIRST * GROWTH
    while not rows.isEmpty():
        cut = rows.select("doc", "id", "row", "node", F.substring("rest", 1, width).alias("digit"),
                          F.expr(f"substring(rest, {width + 1})").alias("rest"), F.expr(f"pmod(row, {SLICES})").alias("slice"))
        split = save(cut.join(_shared(cut, "node", "digit"), ["node", "digit", "slice"], "left")
                     .select("doc", "id", "row", "keep", "size", "last", F.when(F.col("size") > 1, F.col("rest")).alias("rest")), "split")
        ended = F.octet_length("rest") == 0
        found += [split.where("size is null").select("doc", "id", *alone),
                  split.where(ended).select("doc", "id", "keep", "size", F.col("last").alias("text_group"))]
        rows = split.where(~ended).select("doc", "id", "row", _name(F.col("last")).alias("node"), "rest")
        width = min(width * GROWTH, WIDEST)
    return reduce(DataFrame.union, found).select(
        "doc.*", F.col("keep").alias("keep_id"), F.col("size").alias("group_size"),
        F.expr("id <=> keep").alias("kept"), "text_group")


def one_of_each_text(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, that with the largest doc_id; all columns stay."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("__whole"))
    return copy_groups(whole).where("kept").dropDuplicates(["text_group"]).select("__whole.*")


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """The exact copies among all documents under ``root``, with the SHA-256 of every text."""
    docs = table(spark, root, "documents").select(
        "doc_id", "text", F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))
    return copy_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
