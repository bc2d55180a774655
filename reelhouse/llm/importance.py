"""Choose documents that look like a target collection, by importance resampling.

Every run of one to three words is a feature, and falls into one of 10,000 buckets by its CRC-32.
A bucket's gain is the logarithm of how much more frequent it is in the target than in the documents.
A document weighs the gains of all its features; random noise, seeded by its id, turns the highest
weights into a weighted draw without replacement.

Checksums are looked up for the head of the vocabulary and computed for its tail. Words and pairs that
are frequent in some stretch of text are counted over all documents; the checksums of the most frequent
words and the checksums and buckets of the most frequent pairs are broadcast, in tables of fixed size.
Whatever is not in them takes its checksum from its own bytes. Both ways give the same bucket, so the
tables only save time.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm import crc, tokens
from reelhouse.llm.tables import save, table

BUCKETS = 10_000
#: Documents with fewer words are weighed, but never drawn.
FEWEST_WORDS = 20
PERCENT = 5
SEED = 42
#: Everything below 0x80 but digits and letters separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: Most entries of the tables of frequent words and of frequent pairs.
HEAD = 1 << 16
#: A word or pair is frequent if it makes up this share of some stretch of text.
FREQUENT = 1 / (1 << 15)
_SLOT_BITS = 18
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ADDED = ("n_features", "weight", "score", "rank")


class Head(NamedTuple):
    """Frequent words and pairs in tables with one entry a slot; an empty slot matches nothing."""

    words: np.ndarray  # the first 8 and the next 8 bytes of the word in each slot
    word_crc: np.ndarray
    pairs: np.ndarray  # slot of the first word * 2^_SLOT_BITS + slot of the second one
    pair_crc: np.ndarray
    pair_bucket: np.ndarray


def _split(column: pa.Array) -> tuple[tokens.Texts, tokens.Words]:
    t = tokens.texts(column)
    t = t._replace(data=_LOWER[t.data])
    return t, tokens.words(t, SEPARATORS)


def _spelling(t: tokens.Texts, w: tokens.Words) -> np.ndarray:
    """Two numbers a word that spell words of up to 16 bytes exactly; longer ones get zeros."""
    padded = np.concatenate([t.data, np.zeros(16, np.uint8)])
    eight = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
    size = w.ends - w.starts
    out = np.stack([eight[w.starts] & masks[np.minimum(size, 8)], eight[w.starts + 8 * (size > 8)] & masks[np.clip(size - 8, 0, 8)]])
    out[:, size > 16] = 0
    return out


def _slot(key: np.ndarray) -> np.ndarray:
    return (tokens.mix(key) >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)


def _word_slot(spelling: np.ndarray) -> np.ndarray:
    return _slot(spelling[0] ^ tokens.mix(spelling[1]))


def head_tables(words: list[str], pairs: list[str]) -> Head:
    """Tables of words and of pairs (two words and a space), most frequent first.

    Of those that share a slot the first one stays. Words of more than 16 bytes are left out.
    """
    size = 1 << _SLOT_BITS
    head = Head(np.zeros((2, size), np.uint64), np.zeros(size, np.uint32), np.full(size, -1), np.zeros(size, np.uint32),
                np.zeros(size, np.int64))
    t, w = _split(pa.array(words, pa.string()))
    spelling = _spelling(t, w)
    slot, first = np.unique(_word_slot(spelling), return_index=True)
    head.words[:, slot] = spelling[:, first]
    head.word_crc[slot] = [zlib.crc32(words[i].encode()) for i in first]
    t, w = _split(pa.array(pairs, pa.string()))
    slots = _word_slot(_spelling(t, w)).reshape(-1, 2)
    known = (head.words[:, slots] == _spelling(t, w).reshape(2, -1, 2)).all(axis=(0, 2))
    key = np.where(known, (slots[:, 0] << _SLOT_BITS) + slots[:, 1], -1)
    slot, first = np.unique(_slot(key.view(np.uint64)), return_index=True)
    head.pairs[slot] = key[first]
    head.pair_crc[slot] = [zlib.crc32(pairs[i].encode()) for i in first]
    head.pair_bucket[slot] = head.pair_crc[slot] % BUCKETS
    return head


def _buckets(t: tokens.Texts, w: tokens.Words, head: Head) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of one, two and three words: the number of their first word, and their bucket."""
    spelling = _spelling(t, w)
    slot = _word_slot(spelling)
    known = (head.words[:, slot] == spelling).all(axis=0) & (spelling[0] != 0)
    word = head.word_crc[slot]
    raw = t.data.tobytes()
    tail = np.flatnonzero(~known)
    word[tail] = [zlib.crc32(raw[a:b]) for a, b in zip(w.starts[tail].tolist(), w.ends[tail].tolist(), strict=True)]
    yield np.arange(len(word)), (word % BUCKETS).astype(np.int64)

    size = w.ends - w.starts
    last = np.repeat(w.bounds[1:], np.diff(w.bounds)) - 1
    spaced = crc.shift(np.full(len(word), crc.SPACE), size) ^ word
    at = np.flatnonzero(np.arange(len(word)) < last)
    key = np.where(known[at] & known[at + 1], (slot[at] << _SLOT_BITS) + slot[at + 1], -2)
    place = _slot(key.view(np.uint64))
    frequent = head.pairs[place] == key
    pair, bucket = head.pair_crc[place], head.pair_bucket[place]
    tail = np.flatnonzero(~frequent)
    pair[tail] = crc.shift(word[at[tail]], size[at[tail] + 1] + 1) ^ spaced[at[tail] + 1]
    bucket[tail] = pair[tail] % BUCKETS
    yield at, bucket

    more = at + 1 < last[at]
    at, pair = at[more], pair[more]
    yield at, ((crc.shift(pair, size[at + 2] + 1) ^ spaced[at + 2]) % BUCKETS).astype(np.int64)


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in tokens.pieces(batch, "text"):
            t, w = _split(piece.column("text"))
            h, raw = tokens.word_hashes(t, w), t.data.tobytes()
            least = max(2, FREQUENT * len(h))
            inner = np.flatnonzero(np.arange(len(h)) + 1 < np.repeat(w.bounds[1:], np.diff(w.bounds)))
            for run, (start, keys) in enumerate(((np.arange(len(h)), h), (inner, h[inner] * np.uint64(3) + h[inner + 1])), 1):
                _, first, count = np.unique(keys, return_index=True, return_counts=True)
                first, count = start[first[count >= least]], count[count >= least]
                found = [b" ".join(raw[a:b] for a, b in zip(w.starts[i : i + run], w.ends[i : i + run], strict=True)) for i in first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), run), pa.int32()), pa.array(found, pa.binary()).cast(pa.string()), pa.array(count, pa.int64())],
                    ["run", "feature", "n"])


def frequent_features(docs: DataFrame) -> Head:
    """The head of the vocabulary of all ``docs``.

    It has the words that make up at least one in ``HEAD`` of all words counted, and such pairs, so
    there are at most ``HEAD`` of each, however large the corpus is.
    """
    counts = save(docs.select("text").mapInArrow(_frequent, "run int, feature string, n long")
                  .groupBy("run", "feature").agg(F.sum("n").alias("n")), "frequent")
    total = counts.groupBy("run").agg(F.sum("n").alias("total"))
    rows = counts.join(F.broadcast(total), "run").where(F.col("n") * HEAD >= F.col("total")).collect()
    rows.sort(key=lambda r: (-r["n"], r["feature"]))
    return head_tables(*([r["feature"] for r in rows if r["run"] == run] for run in (1, 2)))


def _count(head: Head) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in tokens.pieces(batch, "text"):
                for _, bucket in _buckets(*_split(piece.column("text")), head):
                    total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    return count


def bucket_totals(docs: DataFrame, head: Head) -> DataFrame:
    """How many features of all ``docs`` fall into each bucket: (bucket, n), without empty buckets."""
    return docs.select("text").mapInArrow(_count(head), "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(docs: DataFrame, target: DataFrame, head: Head) -> np.ndarray:
    """What a feature of each bucket adds to a document's weight, in thousandths."""
    rows = (docs.sparkSession.range(BUCKETS).withColumnRenamed("id", "bucket")
            .join(bucket_totals(docs, head).withColumnRenamed("n", "s"), "bucket", "left")
            .join(bucket_totals(target, head).withColumnRenamed("n", "t"), "bucket", "left")
            .fillna(0, ["s", "t"]).orderBy("bucket").select("s", "t").toPandas())
    s, t = rows["s"].to_numpy(np.float64), rows["t"].to_numpy(np.float64)
    ratio = ((t + 1) * (s.sum() + BUCKETS)) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(head: Head, gains: np.ndarray, names: list[str]) -> Callable:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in tokens.pieces(batch, "text"):
                t, w = _split(piece.column("text"))
                n, gain = np.diff(w.bounds), np.zeros(len(w.starts) + 1, np.int64)
                for at, bucket in _buckets(t, w, head):
                    gain[at + 1] += gains[bucket]
                upto = np.cumsum(gain)
                features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
                added = [pa.array(x.astype(np.int64)) for x in (n, features, upto[w.bounds[1:]] - upto[w.bounds[:-1]])]
                yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in names), *added], [*names, "__words", "n_features", "weight"])

    return weigh


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """The documents long enough to be drawn, in the order of their scores, with the ranks of those drawn.

    They are sorted by ranges; a range's first rank follows from the sizes of the ranges before it.
    """
    ordered = save(scored.where(F.col("__words") >= FEWEST_WORDS).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
                   .withColumn("__place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("__place", 33)
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("__part")).agg(F.count("*").alias("n")).select(
        "__part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"),
        F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100).alias("__drawn"))
    rank = F.col("__before") + F.col("__place").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.join(F.broadcast(parts), part == F.col("__part"))
            .withColumn("rank", F.when(rank <= F.col("__drawn"), rank)).select(*scored.columns, "rank"))


def importance_scores(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Weigh every document by its likeness to ``target``, and draw ``percent`` % of them.

    ``docs`` has doc_id and text, ``target`` has text. Returns a row for every row of ``docs``, with all
    its columns but the text, and n_features, weight, score and rank (1, 2, ... by falling score for
    drawn documents, ties by the smaller doc_id, else null); input columns of these names are replaced.
    Words are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. A null text has
    none, and weighs 0. Only documents of 20 words or more are drawn, and ``percent`` refers to their
    number. A null doc_id draws its noise as an empty one would, and comes last in ties. Rows that
    repeat a doc_id and its text get the same score and ranks of their own. Either table may be empty.
    """
    head = frequent_features(docs)
    gains = bucket_gains(docs, target, head)
    names = [c for c in docs.columns if c.lower() not in ("text", "__words", *_ADDED)]
    schema = (docs.select(*names).withColumns({c: F.lit(0).cast("long") for c in ("__words", "n_features", "weight")})).schema
    weighed = docs.select(*names, "text").mapInArrow(_weigh(head, gains, names), schema)
    draw = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(draw, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = save(weighed.withColumn("score", F.col("weight") + noise), "scored")
    short = scored.where(F.col("__words") < FEWEST_WORDS).withColumn("rank", F.lit(None).cast("long"))
    return _ranked(scored, percent).union(short).drop("__words")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """The drawn rows of ``docs``; all columns stay."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("__whole"))
    return importance_scores(whole, target, percent, seed).where("rank is not null").select("__whole.*")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root``, weighed and drawn by their likeness to the benchmark."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return importance_scores(docs, table(spark, root, "benchmark"))
