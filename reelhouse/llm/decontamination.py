"""Find benchmark phrases in training texts with an FM-index of each shard.

A phrase is ten consecutive words of a benchmark item, or all words of a shorter item. Every task
indexes its texts piece by piece: a suffix array gives the Burrows-Wheeler transform, a wavelet
matrix counts words in its prefixes, and backward search narrows the rows of all phrases at once.
Positions follow from suffixes sampled along the text. Words that no phrase uses split the text,
and stretches too short for any phrase stay out of the index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import tokens
from reelhouse.llm.tables import save, table

PHRASE_WORDS = 10
#: ASCII characters that are neither letters nor digits.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Bytes of benchmark texts that a task holds at a time; larger benchmarks take several passes.
BLOCK_BYTES = 8 << 20
_SHARD_BYTES = 4 << 20
_SAMPLE_EVERY = 8


class Phrases(NamedTuple):
    """Distinct phrases as word numbers, right-aligned and padded with -1, and their items."""

    vocabulary: np.ndarray
    rows: np.ndarray
    phrase: np.ndarray
    item: np.ndarray
    item_ids: list[str]


def phrases(item_ids: list[str], texts: pa.Array) -> Phrases:
    """The phrases of some benchmark items."""
    t = tokens.texts(texts)
    w = tokens.words(t, SEPARATORS)
    vocabulary, word = np.unique(tokens.word_hashes(t, w), return_inverse=True)
    rows, items = [], []
    for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:], strict=True)):
        if b > a:
            size = min(PHRASE_WORDS, b - a)
            windows = np.lib.stride_tricks.sliding_window_view(word[a:b], size)
            rows.append(np.pad(windows, ((0, 0), (PHRASE_WORDS - size, 0)), constant_values=-1))
            items.append(np.full(len(windows), i))
    if not rows:
        return Phrases(vocabulary, np.empty((0, PHRASE_WORDS), np.int64), *np.empty((2, 0), np.int64), item_ids)
    distinct, phrase = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    return Phrases(vocabulary, distinct, phrase.ravel(), np.concatenate(items), item_ids)


class FmIndex:
    """Full-text index of a sequence of word numbers; -1 separates stretches."""

    def __init__(self, text: np.ndarray, words: int):
        n = len(text)
        order = self._suffixes(text)
        before = text[order - 1]
        before[order == 0] = -1
        self.bwt = before + 1
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text + 1, minlength=words + 1))])
        self.levels, column = [], self.bwt
        for bit in range(max(1, int(words).bit_length()))[::-1]:
            ones = (column >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        self.sample = np.where((order % _SAMPLE_EVERY == 0) | (self.bwt == 0), order, -1)

    @staticmethod
    def _suffixes(text: np.ndarray) -> np.ndarray:
        """Suffix array by prefix doubling; separators differ, so no comparison passes one."""
        gaps = np.cumsum(text < 0)
        _, rank = np.unique(np.where(text < 0, gaps - gaps[-1] - 1, text), return_inverse=True)
        width, n = 1, len(text)
        while True:
            following = np.zeros(n, np.int64)
            following[: n - width] = rank[width:] + 1
            key = rank * (n + 1) + following
            order = np.argsort(key)
            new = np.empty(n, np.int64)
            new[order] = np.cumsum(np.concatenate([[0], key[order][1:] != key[order][:-1]]))
            if new[order[-1]] == n - 1 or width >= n:
                return order
            rank, width = new, 2 * width

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands in the transform before ``row``."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            row = np.where(one, zeros + ones[row], row - ones[row])
            low = np.where(one, zeros + ones[low], low - ones[low])
        return row - low

    def search(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one suffix that begin with each right-aligned pattern."""
        lo, hi = np.zeros(len(rows), np.int64), np.full(len(rows), len(self.bwt))
        for column in rows.T[::-1]:
            live = np.flatnonzero((column >= 0) & (lo < hi))
            symbol = column[live] + 1
            lo[live] = self.first[symbol] + self.rank(symbol, lo[live])
            hi[live] = self.first[symbol] + self.rank(symbol, hi[live])
        return lo, hi

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back to a sampled one and count the steps."""
        out, row = np.zeros(len(row), np.int64), row.copy()
        left = np.arange(len(row))
        while len(left):
            known = self.sample[row[left]]
            out[left[known >= 0]] += known[known >= 0]
            left = left[known < 0]
            symbol = self.bwt[row[left]]
            row[left] = self.first[symbol] + self.rank(symbol, row[left])
            out[left] += 1
        return out


def occurrences(words: np.ndarray, bounds: np.ndarray, p: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, number of words, phrase) of every occurrence; texts end at ``bounds``."""
    none = np.empty(0, np.int64)
    if not len(p.rows) or not len(words):
        return none, none, none
    at = np.minimum(np.searchsorted(p.vocabulary, words), len(p.vocabulary) - 1)
    known = p.vocabulary[at] == words
    edge = known & ~np.concatenate([[False], known[:-1]])
    edge[bounds[:-1][bounds[:-1] < len(words)]] = True
    stretch = np.cumsum(edge | ~known)
    lengths = (p.rows >= 0).sum(axis=1)
    keep = np.flatnonzero(known & (np.bincount(stretch, known)[stretch] >= lengths.min()))
    if not len(keep):
        return none, none, none
    new = np.flatnonzero(np.concatenate([[True], stretch[keep][1:] != stretch[keep][:-1]]))
    text = np.append(np.insert(at[keep], new, -1), -1)
    source = np.append(np.insert(keep, new, -1), -1)
    index = FmIndex(text, len(p.vocabulary))
    lo, hi = index.search(p.rows)
    count = np.maximum(hi - lo, 0)
    phrase = np.repeat(np.arange(len(p.rows)), count)
    row = np.arange(count.sum()) + np.repeat(lo - np.concatenate([[0], np.cumsum(count)[:-1]]), count)
    return source[index.locate(row)], lengths[phrase], phrase


def _scan(broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add what a block of phrases finds to the columns n_words, hits and items."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = broadcast.value
        order = np.argsort(p.phrase, kind="stable")
        heads = np.searchsorted(p.phrase[order], np.arange(len(p.rows) + 1))
        for batch in batches:
            for part in tokens.pieces(batch, "text", _SHARD_BYTES):
                t = tokens.texts(part.column("text"))
                w = tokens.words(t, SEPARATORS)
                first, length, phrase = occurrences(tokens.word_hashes(t, w), w.bounds, p)
                cover = np.cumsum(np.bincount(first, minlength=len(w.starts) + 1)
                                  - np.bincount(first + length, minlength=len(w.starts) + 1))[:-1] > 0
                hits, items = part.column("hits").to_pylist(), part.column("items").to_pylist()
                owner = np.searchsorted(w.bounds, first, "right") - 1
                for i in np.unique(owner):
                    a, b = w.bounds[i], w.bounds[i + 1]
                    hits[i] = hits[i] + [{"start": int(s), "stop": int(e)} for s, e in zip(
                        w.starts[a:b][cover[a:b]] - t.offsets[i], w.ends[a:b][cover[a:b]] - t.offsets[i], strict=True)]
                    found = {p.item_ids[p.item[k]] for f in np.unique(phrase[owner == i])
                             for k in order[heads[f] : heads[f + 1]]}
                    items[i] = sorted(found.union(items[i]))
                values = {"n_words": pa.array(np.diff(w.bounds), pa.int64()),
                          "hits": pa.array(hits, part.schema.field("hits").type),
                          "items": pa.array(items, part.schema.field("items").type)}
                yield pa.RecordBatch.from_arrays(
                    [values.get(n, part.column(n)) for n in part.schema.names], schema=part.schema)

    return scan


def find_phrases(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with n_words, hits (byte spans of words that lie in an occurrence) and items.

    ``benchmark`` has item_id and text. Words are runs of letters, digits and non-ASCII characters
    with A-Z lower-cased. Texts or items without words, or null, match nothing; items without an
    id are named by the empty string and repeated ids count once. Columns of ``docs`` with the
    added names are replaced. The benchmark is searched in blocks of bounded size.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "hits", "items")]
    found = docs.select(*kept, F.lit(0).cast("long").alias("n_words"),
                        F.expr("cast(array() as array<struct<start: long, stop: long>>)").alias("hits"),
                        F.expr("cast(array() as array<string>)").alias("items"))
    for block in range(blocks):
        part = items.where(F.expr(f"pmod(xxhash64(item_id, text), {blocks}) = {block}")).toArrow()
        part = part.combine_chunks()
        texts = part.column("text").combine_chunks() if part.num_rows else pa.array([], pa.string())
        held = spark.sparkContext.broadcast(phrases(part.column("item_id").to_pylist(), texts))
        found = found.mapInArrow(_scan(held), found.schema)
        if block + 1 < blocks:
            found = save(found, "found")
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit (distinct words hit), n_items, items_sha256
    (of the sorted item ids, comma-joined) and contaminated. See ``find_phrases`` for odd rows."""
    found = find_phrases(docs.select("doc_id", "text"), benchmark)
    n_hit = F.size(F.array_distinct("hits")).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def without_phrases(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with the words of every occurrence cut out of ``text``, gaps between them included.

    Texts without an occurrence are returned unchanged, as are all other columns.
    """
    merged = """aggregate(array_sort(array_distinct(hits)),
        struct(cast('' as binary) as kept, 0L as at, -1L as last),
        (s, h) -> struct(
            if(s.last >= 0 and not cast(substring(bytes, cast(s.last + 1 as int), cast(h.start - s.last as int)) as string)
                   rlike '[0-9A-Za-z\\\\x{80}-\\\\x{10FFFF}]',
               s.kept, concat(s.kept, substring(bytes, cast(s.at + 1 as int), cast(h.start - s.at as int)))) as kept,
            h.stop as at, h.stop as last),
        s -> cast(concat(s.kept, substring(bytes, cast(s.at + 1 as int))) as string))"""
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("__whole"))
    found = find_phrases(packed, benchmark).withColumn("bytes", F.col("text").cast("binary"))
    text = F.when(F.size("hits") == 0, F.col("text")).otherwise(F.expr(merged)).alias("text")
    return found.select(*(text if c == "text" else F.col("__whole").getField(c).alias(c) for c in docs.columns))


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark phrases in all documents under ``root``."""
    return contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))
