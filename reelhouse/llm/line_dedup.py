"""Remove passages of lines that repeat across documents.

A passage is a run of whole lines with 50 words or more. Every line starts the shortest passage that
begins with it and ends the shortest one that closes with it. Those depend on their own lines only,
and together they cover any longer run, so a run is found whole whatever stands around it.

Most passages occur once. To find the others cheaply, texts are cut into chunks at boundaries that
the content itself defines. A rolling hash runs over the hashes of neighbouring lines, and its
smallest value within a passage is the passage's boundary. Equal passages have equal boundaries
wherever they stand. A chunk is a boundary with the passages that chose it. Only chunks whose
boundary repeats go on; their passages are compared byte by byte, and all occurrences but the first
are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import tokens
from reelhouse.llm.tables import save, table

#: Lines that repeat with fewer words than this in a row stay.
PASSAGE_WORDS = 50
#: Passages handed to Spark at a time, so that their bytes stay few in memory.
_ROWS = 4096


def _shortest(begin: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last line of the shortest passages from and up to each line.

    Line i has the words begin[i] to end[i]; text k has the lines bounds[k] to bounds[k + 1].
    """
    line = np.arange(len(begin))
    text = np.searchsorted(bounds, line, "right") - 1
    last = np.searchsorted(end, begin + PASSAGE_WORDS)
    first = np.searchsorted(begin, end - PASSAGE_WORDS, "right") - 1
    down, up = last < bounds[text + 1], first >= bounds[text]
    pairs = np.concatenate([np.stack([line[down], last[down]]), np.stack([first[up], line[up]])], axis=1)
    first, last = np.unique(pairs, axis=1)
    return first, last


def _boundaries(hashes: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The boundary of each passage and its line: the smallest rolling hash of two lines in a row.

    The boundary of a passage of one line is the hash of that line.
    """
    rolling = tokens.mix(hashes[:-1] * np.uint64(3) + hashes[1:])
    value, line = hashes[first], first.copy()
    open_ = np.flatnonzero(last > first)
    value[open_] = rolling[first[open_]]
    step = 1
    # A shortest passage has at most PASSAGE_WORDS lines that count, so this ends soon.
    while len(open_ := open_[first[open_] + step < last[open_]]):
        at = first[open_] + step
        less = rolling[at] < value[open_]
        value[open_[less]], line[open_[less]] = rolling[at[less]], at[less]
        step += 1
    return value, line


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tokens.pieces(batch, "text"):
            t = tokens.texts(part.column("text"))
            words, lines = tokens.words(t).starts, tokens.words(t, b"\n")
            begin, end = np.searchsorted(words, lines.starts), np.searchsorted(words, lines.ends)
            filled = end > begin
            bounds = np.concatenate([[0], np.cumsum(filled)])[lines.bounds]
            first, last = _shortest(begin[filled], end[filled], bounds)
            if not len(first):
                continue
            value, line = _boundaries(tokens.word_hashes(t, lines, lower=False)[filled], first, last)
            order = np.argsort(line * 2 + (first == last), kind="stable")
            first, last, value, line = first[order], last[order], value[order], line[order]
            head = np.flatnonzero(np.append(True, (line[1:] != line[:-1]) | (value[1:] != value[:-1])))
            owner = np.searchsorted(bounds, first, "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(lines.starts[filled][first] - t.offsets[owner]), pa.array(lines.ends[filled][last] - t.offsets[owner])],
                ["start", "stop"])
            rows = pa.array(owner[head])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(rows), part.column("text_hash").take(rows), pa.array(value[head].view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(np.append(head, len(first)), pa.int32()), spans)],
                ["doc_id", "text_hash", "boundary", "spans"])


def _contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each passage in ``spans``: its lines with words, and the newlines between them."""
    for batch in batches:
        for part in tokens.pieces(batch, "text"):
            t = tokens.texts(part.column("text"))
            words, lines = tokens.words(t).starts, tokens.words(t, b"\n")
            filled = np.searchsorted(words, lines.ends) > np.searchsorted(words, lines.starts)
            size = len(t.data) + 2
            edges = np.bincount(lines.starts[filled], minlength=size) - np.bincount(lines.ends[filled] + 1, minlength=size)
            used = np.cumsum(edges)[: len(t.data)] > 0
            place, raw = np.concatenate([[0], np.cumsum(used)]), memoryview(t.data[used])
            spans = part.column("spans")
            owner, flat = pc.list_parent_indices(spans).to_numpy(), spans.flatten()
            start, stop = (flat.field(name).to_numpy() for name in ("start", "stop"))
            cut = list(zip(place[start + t.offsets[owner]].tolist(), place[stop + t.offsets[owner]].tolist(), strict=True))
            for i in range(0, len(cut), _ROWS):
                content = [bytes(raw[a:b]) for a, b in cut[i : i + _ROWS]]
                rows = pa.array(owner[i : i + _ROWS])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(rows), part.column("text_hash").take(rows), pa.array(start[i : i + _ROWS]),
                     pa.array(stop[i : i + _ROWS]), pa.array([blake2b(c, digest_size=16).digest() for c in content], pa.binary()),
                     pa.array(content, pa.binary())],
                    ["doc_id", "text_hash", "start", "stop", "digest", "content"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """Every occurrence but the first of each shortest passage: doc_id, text_hash, start, stop (bytes).

    The first is the one with the smallest doc_id, then text and place; what overlaps it in its own
    text is no repetition. Digests bring equal passages together, and the smallest and the largest
    content under a digest must be the same bytes; if they ever differ, nothing under it is cut. The
    joins are merge joins at every size: what repeats grows with the corpus, too large to send
    everywhere.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    chunks = save(texts.mapInArrow(_chunks, f"doc_id {kind}, text_hash long, boundary long, "
                                            "spans array<struct<start: long, stop: long>>"), "chunks")
    again = chunks.groupBy("boundary").count().where("count > 1").select("boundary")
    candidates = (chunks.join(again.hint("merge"), "boundary", "left_semi").groupBy("doc_id", "text_hash")
                  .agg(F.flatten(F.collect_set("spans")).alias("spans"))
                  .select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans"))
    passages = save(texts.join(candidates.hint("merge"), F.expr("doc_id <=> id and text_hash = hash"))
                    .select("doc_id", "text_hash", "text", "spans")
                    .mapInArrow(_contents, f"doc_id {kind}, text_hash long, start long, stop long, digest binary, "
                                           "content binary"), "passages")
    first = (passages.groupBy("digest")
             .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "text_hash", "start", "stop")).alias("first"),
                  F.min("content").alias("least"), F.max("content").alias("most"))
             .where("n > 1 and least = most").select("digest", "first"))
    return (passages.join(first.hint("merge"), "digest")
            .where("not (doc_id <=> first.doc_id and text_hash = first.text_hash and start < first.stop)")
            .select("doc_id", "text_hash", "start", "stop"))


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) without repeated passages, and n_removed, the runs of lines cut from a text.

    A line ends at a newline; empty lines within a passage go with it. What is cut are the lines
    themselves, so the newline at the end of a run stays. Rows that repeat both id and text count
    as one document and are cut alike. Null and empty texts stay as they are. A column n_removed
    of the input is replaced; all others are kept.
    """
    cuts = save(repeated_passages(docs).distinct().groupBy("doc_id", "text_hash")
                .agg(F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("__cuts"))
                .select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), "__cuts"), "cuts")
    # Passages that overlap or follow each other line by line are one run.
    rest = """aggregate(__cuts, struct(cast('' as binary) as kept, -2L as at, 0 as n),
        (s, c) -> if(c.start <= s.at + 1, struct(s.kept as kept, greatest(s.at, c.stop) as at, s.n as n),
                     struct(concat(s.kept, substring(cast(text as binary), cast(greatest(s.at, 0L) + 1 as int),
                                                     cast(c.start - greatest(s.at, 0L) as int))) as kept,
                            c.stop as at, s.n + 1 as n)),
        s -> struct(cast(concat(s.kept, substring(cast(text as binary), cast(s.at + 1 as int))) as string) as text, s.n as n))"""
    kept = [c for c in docs.columns if c.lower() != "n_removed"]
    return (docs.join(cuts.hint("merge"), F.expr("doc_id <=> __id and xxhash64(text) = __hash"), "left")
            .withColumn("__rest", F.when(F.col("__cuts").isNotNull(), F.expr(rest)))
            .withColumn("text", F.when(F.col("__cuts").isNull(), F.col("text")).otherwise(F.col("__rest.text")))
            .select(*kept, F.coalesce("__rest.n", F.lit(0)).alias("n_removed")))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root`` without the passages that an earlier document has."""
    return remove_repeated_passages(table(spark, root, "documents"))
