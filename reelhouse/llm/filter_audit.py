"""What each of several filters removes, in whatever order they are applied.

Whether a document fails a filter does not depend on the other filters, so all orders follow from one
small table: how many documents each set (coalition) of filters removes together. The step counts of
an order are differences between coalitions that follow each other. A filter's average share over
all orders, its Shapley value, is the solution of a least squares problem over the same table:
additive shares that come nearest to all coalitions under Shapley's kernel weights and add up to
what all filters remove. It is solved in rational numbers, so the shares are exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import tokens
from reelhouse.llm.tables import save, table

#: A: few words, B: few different words, C: many capitals, D: symbols, E: a copy of an earlier text.
FILTERS = "ABCDE"
FEWEST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
SYMBOLS = b"#$%&*|"

_STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def _bytes_in(t: tokens.Texts, chosen: np.ndarray) -> np.ndarray:
    """How many bytes of each text belong to the chosen ones."""
    upto = np.concatenate([[0], np.cumsum(chosen[t.data])])
    return upto[t.offsets[1:]] - upto[t.offsets[:-1]]


def _failures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    codes = np.arange(256)
    starts, capitals, symbols = codes & 0xC0 != 0x80, (codes >= 65) & (codes <= 90), np.isin(codes, list(SYMBOLS))
    for batch in batches:
        for piece in tokens.pieces(batch, "text"):
            t = tokens.texts(piece.column("text"))
            w = tokens.words(t)
            h, n = tokens.word_hashes(t, w, lower=False), np.diff(w.bounds)
            distinct = np.array([len(np.unique(h[a:b])) for a, b in zip(w.bounds[:-1], w.bounds[1:], strict=True)])
            fails = ((n < FEWEST_WORDS) * 1
                     + (100 * distinct < LEAST_DISTINCT_PERCENT * n) * 2
                     + (100 * _bytes_in(t, capitals) > MOST_CAPITALS_PERCENT * _bytes_in(t, starts)) * 4
                     + (_bytes_in(t, symbols) > 0) * 8)
            digests = [hashlib.sha256(t.data[a:b]).digest() for a, b in zip(t.offsets[:-1], t.offsets[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), piece.column("lang"), pa.array(fails, pa.int32()), pa.array(digests, pa.binary())],
                ["doc_id", "lang", "fails", "digest"])


def failures(docs: DataFrame) -> DataFrame:
    """The filters that each document fails: doc_id, lang and fails, whose bit i stands for filter i.

    A null text counts as an empty one. A document fails E if a smaller doc_id has the same text; one
    with a null doc_id never does.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = save(docs.select("doc_id", F.col("lang").cast("string"), "text").mapInArrow(
        _failures, f"doc_id {kind}, lang string, fails int, digest binary"), "failures")
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first.hint("merge"), ["digest", "doc_id"], "left").select(
        "doc_id", "lang", F.when(copy, F.col("fails") + 16).otherwise(F.col("fails")).alias("fails"))


def shapley_values(removed: list[int]) -> list[Fraction]:
    """Each filter's share of ``removed[all]``; ``removed[s]`` is what the filters in the bits of s remove.

    Minimises the sum over all coalitions s but the empty and the full one of
    weight(s) * (removed[s] - shares of s)^2, with shares that add up to removed[all].
    """
    n, everything = len(removed).bit_length() - 1, len(removed) - 1
    if n == 1:
        return [Fraction(removed[1])]
    matrix = [[Fraction(0)] * (n + 2) for _ in range(n)]
    for s in range(1, everything):
        size = s.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        inside = [i for i in range(n) if s >> i & 1]
        for i in inside:
            matrix[i][n] += weight * removed[s]
            for j in inside:
                matrix[i][j] += weight
    for row in matrix:
        row[n + 1] = Fraction(1)
    for i in range(n):
        pivot = next(r for r in range(i, n) if matrix[r][i])
        matrix[i], matrix[pivot] = matrix[pivot], matrix[i]
        matrix[i] = [x / matrix[i][i] for x in matrix[i]]
        for r in range(n):
            if r != i:
                matrix[r] = [x - matrix[r][i] * y for x, y in zip(matrix[r], matrix[i], strict=True)]
    # The last two columns now solve the system without the constraint, and for a constant change of all shares.
    free, constant = [row[n] for row in matrix], [row[n + 1] for row in matrix]
    change = (removed[everything] - sum(free)) / sum(constant)
    return [f + change * c for f, c in zip(free, constant, strict=True)]


def _steps(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    size, everything = len(FILTERS), (1 << len(FILTERS)) - 1
    for part in (row for frame in frames for row in frame.itertuples(index=False)):
        docs, good, toxic = (
            [sum(int(c[name]) for c in part.counts if c["fails"] & s) for s in range(everything + 1)]
            for name in ("docs", "good", "toxic"))
        total = sum(int(c["docs"]) for c in part.counts)
        shares = [int(factorial(size) * x) for x in shapley_values(docs)]
        rows = []
        for order in permutations(range(size)):
            before, name = 0, "".join(FILTERS[i] for i in order)
            for step, i in enumerate(order, 1):
                after = before | 1 << i
                removed = docs[after] - docs[before]
                rows.append((part.part, name, step, total - docs[after], removed, docs[1 << i] - removed,
                             docs[everything] - docs[everything ^ 1 << i], good[after] - good[before],
                             toxic[after] - toxic[before], shares[i]))
                before = after
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in _STEPS.split(", ")])


def removal_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Step counts of every order of the filters, for each language of ``docs``.

    ``docs`` has doc_id, lang and text; ``labels`` has doc_id, quality and toxic; other columns are
    ignored. Returns for each part (a language; null is the empty string), order and step: kept (left
    after it), removed (by it), redundant (fail its filter, but went before), unique_fails (fail no
    other filter), good_lost and toxic_lost (removed here, labelled quality = 1 and toxic = 1), and
    shapley (removed by its filter, summed over all orders). A document is good or toxic if any of its
    labels says so. Empty ``docs`` give an empty result.
    """
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (failures(docs).join(marks.hint("merge"), "doc_id", "left")
              .groupBy(F.coalesce("lang", F.lit("")).alias("part"), "fails")
              .agg(F.count("*").alias("docs"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                   F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))
    return (counts.groupBy("part").agg(F.collect_list(F.struct("fails", "docs", "good", "toxic")).alias("counts"))
            .mapInPandas(_steps, _STEPS))


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit over all documents and labels under ``root``."""
    return removal_audit(table(spark, root, "documents"), table(spark, root, "labels"))
