"""Toxicity of texts: a bidirectional recurrent network reads every overlapping window of a text.

A word enters by itself, if the training texts have it often enough, and by its four-letter pieces,
so inflected and disguised forms are recognised too. Labels belong to whole texts; training looks
for the windows that carry them. A text is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import tokens
from reelhouse.llm.gru import Adam, Bags, Network
from reelhouse.llm.tables import table

#: Labelled texts of each class that training uses at most, and their largest size.
SAMPLE_ROWS = 2000
SAMPLE_BYTES = 30_000
#: Words in a window; windows start this many words apart in scoring, so that any 16 words in a row are
#: whole in one of them, and in training.
WINDOW, STRIDE, TRAINING_STRIDE = 32, 16, 24
#: Training texts that must have a feature.
LEAST_TEXTS = 3
PIECE = 4
#: Training steps, and after how many the network chooses the windows anew.
STEPS, CHOICE_STEPS, BATCH = 320, 80, 128
#: One text in so many is never learnt from.
FOLDS = 5

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


class Classifier(NamedTuple):
    """Known words and pieces (sorted), the network, and what to subtract from its scores."""

    words: np.ndarray
    pieces: np.ndarray
    net: Network
    offset: float


def _pieces(t: tokens.Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the four-byte pieces of each word, its edges counted as a byte, and their owners."""
    size = np.maximum(ends - starts + 2 - PIECE + 1, 1)
    owner = np.repeat(np.arange(len(starts)), size)
    at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + starts[owner] - 1
    code = np.zeros(len(at), np.int64)
    data = np.append(_FOLD[t.data], np.uint8(0))
    for k in range(PIECE):
        inside = (at + k >= starts[owner]) & (at + k < ends[owner])
        code = code * 256 + np.where(inside, data[np.minimum(at + k, len(data) - 1)], 0)
    return code, owner


def _numbers(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Place of each value in ``known`` plus one; 0 if it is not there."""
    if not len(known):
        return np.zeros(len(values), np.int64)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return np.where(known[at] == values, at + 1, 0)


#: Words are runs of letters, digits and non-ASCII characters.
_SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())


def _read(column: pa.Array, words: np.ndarray, pieces: np.ndarray) -> tuple[Bags, np.ndarray, np.ndarray]:
    """Features of the distinct words, the number of every word, and the words' bounds by text."""
    t = tokens.texts(column)
    w = tokens.words(t, _SEPARATORS)
    h, first, number = np.unique(tokens.word_hashes(t, w), return_index=True, return_inverse=True)
    code, owner = _pieces(t, w.starts[first], w.ends[first])
    piece = _numbers(pieces, code)
    owner, piece = owner[piece > 0], piece[piece > 0] + len(words)
    owner = np.concatenate([np.arange(len(h)), owner])
    order = np.argsort(owner, kind="stable")
    features = np.concatenate([_numbers(words, h), piece])[order]
    return Bags(features, np.searchsorted(owner[order], np.arange(len(h) + 1))), number, w.bounds


def _windows(number: np.ndarray, bounds: np.ndarray, stride: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """All overlapping windows, padded with -1, and the text of each."""
    count = np.diff(bounds)
    windows = np.where(count > 0, 1 + np.maximum(-(-(count - WINDOW) // stride), 0), 0)
    owner = np.repeat(np.arange(len(count)), windows)
    start = bounds[owner] + stride * (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows))
    at = start[:, None] + np.arange(WINDOW)
    padded = np.append(number, -1)
    return np.where(at < bounds[owner + 1][:, None], padded[np.minimum(at, len(number))], -1), owner


def _logits(net: Network, bags: Bags, windows: np.ndarray) -> np.ndarray:
    gates = net.gates(bags.sums(net.p["E"]))
    return np.concatenate([net.logits(gates, windows[i : i + 1024]) for i in range(0, len(windows), 1024)]
                          or [np.empty(0)])


def train(texts: pa.Array, toxic: np.ndarray) -> Classifier:
    """Fit a classifier to labelled texts.

    The features' log-odds choose the first windows: the two most suspicious of each text. Later
    the network itself chooses them. A sample of one class scores everything alike.
    """
    t = tokens.texts(texts)
    w = tokens.words(t, _SEPARATORS)
    h, first, number = np.unique(tokens.word_hashes(t, w), return_index=True, return_inverse=True)
    code, owner = _pieces(t, w.starts[first], w.ends[first])
    codes, piece = np.unique(code, return_inverse=True)
    pieces_of = Bags(piece, np.searchsorted(owner, np.arange(len(h) + 1)))
    with_word, with_piece = np.zeros((2, len(h)), np.int64), np.zeros((2, len(codes)), np.int64)
    for k, a, b in zip(toxic, w.bounds[:-1], w.bounds[1:], strict=True):
        seen = np.unique(number[a:b])
        with_word[k, seen] += 1
        with_piece[k, np.unique(pieces_of.take(seen).features)] += 1
    known, odds = [], [np.zeros(1)]
    sizes = np.array([max(1, (toxic == k).sum()) for k in (0, 1)])
    for values, count in ((h, with_word), (codes, with_piece)):
        often = count.sum(axis=0) >= LEAST_TEXTS
        known.append(values[often])
        odds.append(np.log((count[1][often] + 0.5) / sizes[1]) - np.log((count[0][often] + 0.5) / sizes[0]))
    net = Network(sum(map(len, odds)))
    net.p["E"][:, 0] = np.concatenate(odds) * 0.3
    bags, number, bounds = _read(texts, *known)
    windows, of = _windows(number, bounds, TRAINING_STRIDE)
    if not len(windows) or toxic.min() == toxic.max():
        return Classifier(*known, net, 0.0)
    strength = np.maximum(bags.sums(np.concatenate(odds)[:, None])[:, 0], 0)
    score = np.where(windows >= 0, strength[windows], 0).max(axis=1)
    random, adam = np.random.default_rng(1), Adam(net)
    clean = np.flatnonzero(toxic[of] == 0)
    for step in range(STEPS):
        if step % CHOICE_STEPS == 0:
            if step:
                score = _logits(net, bags, windows)
            order = np.lexsort((-score, of))
            rank = np.arange(len(of)) - np.searchsorted(of[order], of[order])
            chosen = order[rank < np.where(toxic[of[order]] == 1, 1, 2)]
        batch = np.concatenate([random.choice(chosen, BATCH), random.choice(clean, BATCH // 4)])
        distinct, local = np.unique(windows[batch], return_inverse=True)
        if distinct[0] < 0:
            distinct, local = distinct[1:], local - 1
        adam.step(net.gradients(bags.take(distinct), local.reshape(-1, WINDOW), toxic[of[batch]]))
    score = _logits(net, bags, windows)
    highest = np.full(len(texts), -30.0)
    np.maximum.at(highest, of, score)
    cut = np.sort(highest)
    middle = (cut[1:] + cut[:-1]) / 2
    below = np.searchsorted(np.sort(highest[toxic == 1]), middle), np.searchsorted(np.sort(highest[toxic == 0]), middle)
    wrong = below[0] + (toxic == 0).sum() - below[1]
    best = np.flatnonzero(wrong == wrong.min())
    return Classifier(*known, net, float(middle[best[len(best) // 2]]))


def _score(broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        for batch in batches:
            for part in tokens.pieces(batch, "text"):
                bags, number, bounds = _read(part.column("text"), model.words, model.pieces)
                windows, of = _windows(number, bounds)
                highest = np.full(part.num_rows, -30.0)
                np.maximum.at(highest, of, _logits(model.net, bags, windows) - model.offset)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-highest)))],
                                                 [*part.schema.names, "score"])

    return score


def held_out() -> F.Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Train on a bounded sample of labelled documents that are not held out.

    At most 2,000 texts of each class and 30,000 bytes each; which ones depends on their ids only.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").where(~held_out()).select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    short = docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id")
    drawn = known.join(short, "doc_id", "left_semi").withColumn("draw", F.xxhash64("doc_id"))
    sample = None
    for k in (0, 1):
        part = drawn.where(F.col("toxic") == k).orderBy("draw", "doc_id").limit(SAMPLE_ROWS)
        sample = part if sample is None else sample.union(part)
    rows = (docs.select("doc_id", "text").where(F.octet_length("text") <= SAMPLE_BYTES)
            .join(F.broadcast(sample), "doc_id").dropDuplicates(["doc_id"]).orderBy("draw", "doc_id")
            .select("text", "toxic").toArrow())
    texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([""], pa.string())
    toxic = rows.column("toxic").to_numpy().astype(np.int64) if rows.num_rows else np.zeros(1, np.int64)
    return train(texts, toxic)


def with_toxicity(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for every row; an existing score is replaced.

    Only ``text`` is read. Null texts and texts without words score next to 0.
    """
    kept = docs.select(*[c for c in docs.columns if c.lower() != "score"])
    schema = kept.withColumn("score", F.lit(0.0).cast("double")).schema
    return kept.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(model)), schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents under ``root``: doc_id, held_out, score and predicted (0 or 1)."""
    docs = table(spark, root, "documents")
    scored = with_toxicity(docs.select("doc_id", "text"), fit(docs, table(spark, root, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
