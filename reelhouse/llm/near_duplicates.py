"""Near-duplicate documents: MinHash bands find candidates, odd sketches sift them, full shingle
sets confirm them.

1. One pass over the texts gives each document its distinct five-word shingles and, from them, a
   key of the whole set, a MinHash signature cut into bands, and an odd sketch: the signature's
   samples toggle bits of a bitmap, so the bits in which two bitmaps differ count the samples in
   which two documents differ.
2. Documents with the same set are one node from here on, however many copies there are.
3. Nodes that share a band meet in a bucket. Within it the sketches are compared, and each node
   names only its most similar partner in another group. Large buckets are cut into tiles.
4. Named pairs are confirmed on the full sets, and confirmed links joined into groups.
5. Buckets that still hold several groups are gone through once more with much finer sketches, now
   naming every pair of different groups that these leave open, so no link that would join two
   groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import tokens
from reelhouse.llm.components import connected_components
from reelhouse.llm.tables import save, table

SHINGLE_WORDS = 5
#: Two sets are linked from this percentage of shared shingles on.
SIMILAR_PERCENT = 75
#: At 75 % similarity a pair shares none of the bands with a chance of about one in a million.
BANDS, ROWS = 51, 5
#: Members of a bucket that are compared in one piece; larger buckets are cut into pairs of slices.
TILE = 4096
_PAIRS_AT_ONCE = 1 << 20


class OddSketch:
    """MinHash samples of a shingle set, folded into a bitmap of parities."""

    def __init__(self, samples: int, bits: int):
        random = np.random.default_rng(5)
        self.samples, self.bits = samples, bits
        self.factors = random.integers(0, 1 << 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.salts = random.integers(1, 1 << 63, samples, dtype=np.uint64)

    def minima(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The samples of each set; sets are not empty and begin at ``starts``."""
        low = np.zeros((len(starts), self.samples), np.uint64)
        for k in range(self.samples if len(starts) else 0):
            low[:, k] = np.minimum.reduceat(values * self.factors[k], starts)
        return low

    def fold(self, low: np.ndarray) -> np.ndarray:
        """Toggle one bit for each sample; bytes of each bitmap."""
        bits = (tokens.mix(low + self.salts) % np.uint64(self.bits)).astype(np.int64)
        hits = np.bincount((bits + np.arange(len(low))[:, None] * self.bits).ravel(), minlength=low.shape[0] * self.bits)
        return np.packbits((hits & 1).astype(bool).reshape(len(low), self.bits), axis=1)

    def limit(self) -> float:
        """Differing bits that a pair at the threshold practically never exceeds.

        A pair at similarity s differs in about 2 * samples * (1 - s) toggles. The limit takes a
        similarity 4.5 standard deviations of the sampling below the threshold, and adds three
        standard deviations of the bitmap's own noise.
        """
        s = SIMILAR_PERCENT / 100
        x = 8 * self.samples * (1 - s + 4.5 * (s * (1 - s) / self.samples) ** 0.5) / self.bits
        mean = self.bits / 2 * (1 - np.exp(-x / 2))
        return float(mean + 3 * (self.bits / 4 * (1 - np.exp(-x) * (1 + x))) ** 0.5)


#: For every document; its samples also make the bands.
COARSE = OddSketch(BANDS * ROWS, 1024)
#: For the few documents whose buckets stay open: leaves out what is less than about 70 % alike.
FINE = OddSketch(2040, 8192)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and their bounds."""
    t = tokens.texts(column)
    w = tokens.words(t)
    h, bounds = tokens.window_hashes(tokens.word_hashes(t, w), w.bounds, SHINGLE_WORDS)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        s = np.sort(h[a:b])
        sets.append(s[np.concatenate([[True], s[1:] != s[:-1]])] if b > a else s)
    return np.concatenate([*sets, h[:0]]), np.cumsum([0, *map(len, sets)])


def set_keys(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16 bytes that tell one shingle set from another; zeros for an empty set."""
    out = np.zeros((len(bounds) - 1, 2), np.uint64)
    full = np.diff(bounds) > 0
    if full.any():
        starts = bounds[:-1][full]
        for k in (0, 1):
            out[full, k] = np.add.reduceat(tokens.mix(values + np.uint64(k + 1)), starts)
    return out


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tokens.pieces(batch, "text"):
            values, bounds = shingle_sets(part.column("text"))
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            low = np.zeros((len(counts), COARSE.samples), np.uint64)
            low[full] = COARSE.minima(values, bounds[:-1][full])
            bands = np.zeros((len(counts), BANDS), np.uint64)
            for r in range(ROWS):
                bands = tokens.mix(bands + low[:, r::ROWS] + np.arange(BANDS, dtype=np.uint64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), _binary(set_keys(values, bounds)),
                 pa.ListArray.from_arrays(np.arange(len(counts) + 1, dtype=np.int32) * BANDS,
                                          bands.view(np.int64).ravel()),
                 _binary(COARSE.fold(low))],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _fine_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tokens.pieces(batch, "text"):
            values, bounds = shingle_sets(part.column("text"))
            full = np.flatnonzero(np.diff(bounds))
            sketch = FINE.fold(FINE.minima(values, bounds[:-1][full]))
            yield pa.RecordBatch.from_arrays([_binary(set_keys(values, bounds)[full]), _binary(sketch)],
                                             ["node", "sketch"])


def _binary(rows: np.ndarray) -> pa.Array:
    """A binary column of the bytes of each row."""
    width = rows.shape[1] * rows.itemsize
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.Array.from_buffers(pa.binary(), len(rows),
                                 [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(rows.tobytes())])


def _matrix(column: pd.Series, dtype: type) -> np.ndarray:
    """The inverse of ``_binary``."""
    return np.frombuffer(b"".join(column), dtype).reshape(len(column), -1)


def _whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Regroup sorted frames so that no group of equal keys is cut."""
    held: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        same = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        start = len(frame) - int(same[::-1].cumprod().sum())
        if start or (held and (held[-1][keys].iloc[-1] != frame[keys].iloc[0]).any()):
            yield pd.concat([*held, frame.iloc[:start]])
            held = []
        held.append(frame.iloc[start:])
    if held:
        yield pd.concat(held)


def _name_pairs(every: bool):
    """Pairs of a tile whose groups differ and whose sketches may be similar enough.

    Without ``every``, only the most similar partner of each member. With it, a pair is named only
    in the first bucket that it shares, so the number of shared buckets does not multiply it.
    """
    keys, limit = ["bucket", "tile"], (FINE if every else COARSE).limit()

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in _whole_groups(frames, keys):
            node, label = f["node"].to_numpy(), _matrix(f["label"], np.uint64)
            sketch, n = _matrix(f["sketch"], np.uint64), f["n_shingles"].to_numpy()
            if every:
                bands, bucket = np.stack(f["bands"].to_numpy()), f["bucket"].to_numpy()
            part, within = f["slice"].to_numpy(), (f["tile"] % 65536 == f["tile"] // 65536).to_numpy()
            changed = np.concatenate([[True], (f[keys].to_numpy()[1:] != f[keys].to_numpy()[:-1]).any(axis=1)])
            heads = np.flatnonzero(changed)
            end = np.append(heads[1:], len(f))[np.cumsum(changed) - 1]
            best, partner = np.full(len(f), COARSE.bits + 1), np.full(len(f), -1)
            found, held, active, step = [], 0, np.arange(len(f)), 1
            while len(active := active[active + step < end[active]]):
                other = active + step
                ok = ((label[active] != label[other]).any(axis=1)
                      & (100 * np.minimum(n[active], n[other]) >= SIMILAR_PERCENT * np.maximum(n[active], n[other]))
                      & (within[active] | (part[active] != part[other])))
                a, b = active[ok], other[ok]
                bits = np.bitwise_count(sketch[a] ^ sketch[b]).sum(axis=1, dtype=np.int64)
                near = bits <= limit
                a, b, bits = a[near], b[near], bits[near]
                if every:
                    first = bands[a, (bands[a] == bands[b]).argmax(axis=1)] == bucket[a]
                    a, b = a[first], b[first]
                    found.append((a, b))
                    held += len(a)
                    if held > _PAIRS_AT_ONCE:
                        yield _pairs(node, found)
                        found, held = [], 0
                else:
                    for x, y in ((a, b), (b, a)):
                        nearer = bits < best[x]
                        best[x[nearer]], partner[x[nearer]] = bits[nearer], y[nearer]
                step += 1
            if not every:
                found = [(np.flatnonzero(partner >= 0), partner[partner >= 0])]
            yield _pairs(node, found)

    return pairs


def _pairs(node: np.ndarray, found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    a = node[np.concatenate([np.empty(0, int), *(x for x, _ in found)])]
    b = node[np.concatenate([np.empty(0, int), *(y for _, y in found)])]
    return pd.DataFrame({"a": np.where(a < b, a, b), "b": np.where(a < b, b, a)}).drop_duplicates()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tokens.pieces(batch, "text"):
            values, bounds = shingle_sets(part.column("text"))
            raw = values.tobytes()
            sets = [raw[8 * a : 8 * b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([_binary(set_keys(values, bounds)), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("left"), batch.column("right"), strict=True):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            both = np.sort(np.concatenate([x, y]))
            shared = int((both[1:] == both[:-1]).sum())
            keep.append(100 * shared >= SIMILAR_PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _from_texts(docs: DataFrame, nodes: DataFrame, wanted: DataFrame, make: Callable, column: str) -> DataFrame:
    """What ``make`` derives from the texts of the ``wanted`` nodes: (node, column)."""
    wanted = save(wanted.join(nodes.select("node", "doc_id"), "node"), "wanted")
    ids = wanted.select(F.col("doc_id").alias("id")).distinct()
    made = docs.join(ids, F.expr("doc_id <=> id"), "left_semi").select("text").mapInArrow(
        make, f"node binary, {column} binary")
    return save(made.join(wanted.select("node"), "node", "left_semi").dropDuplicates(["node"]), column)


def _confirmed(docs: DataFrame, nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    ends = pairs.select("a").union(pairs.select("b")).toDF("node").distinct()
    sets = _from_texts(docs, nodes, ends, _sets, "shingles")
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(
        _similar, "a binary, b binary")


def _open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members of buckets that hold several groups, with their group and the bucket's slices."""
    labelled = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    mixed = (labelled.groupBy("bucket").agg(F.min("label").alias("lo"), F.max("label").alias("hi"),
                                            F.count("*").alias("size"))
             .where("lo <> hi").select("bucket", F.ceil(F.col("size") / TILE).cast("long").alias("slices")))
    return save(labelled.join(mixed, "bucket"), "open")


def _candidates(members: DataFrame, sketches: DataFrame, every: bool) -> DataFrame:
    """Distinct pairs of nodes that the buckets name, between different groups only."""
    placed = (members.join(sketches, "node")
              .withColumn("slice", F.expr("pmod(xxhash64(node), slices)"))
              .withColumn("to", F.explode(F.expr("sequence(0L, slices - 1)")))
              .select("bucket", (F.least("slice", "to") * 65536 + F.greatest("slice", "to")).alias("tile"),
                      "slice", "label", *sketches.columns))
    return (placed.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile")
            .mapInPandas(_name_pairs(every), "a binary, b binary").distinct())


def document_sets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, set_key, bands and sketch."""
    return docs.select("doc_id", "text").mapInArrow(
        _features, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles long, "
                   "set_key binary, bands array<long>, sketch binary")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose five-word shingle sets are at least 75 % alike, in chains.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns a row for every row:
    doc_id, n_shingles, component_id (the group's smallest doc_id), kept (doc_id is that smallest
    one), group_key (equal within a group) and set_key (equal for equal shingle sets).

    Words are runs of non-space characters with A-Z lower-cased. A text of one to four words has
    one shingle of all of them. A null text or one without words has none and is a group of its
    own (group_key null). Rows with a null doc_id are grouped by their text; component_id is null
    only if all ids of the group are. Rows that repeat a doc_id stay separate rows. An empty
    table gives an empty result.
    """
    features = save(document_sets(docs), "features")
    filled = features.where("n_shingles > 0")
    nodes = save(filled.select(F.col("set_key").alias("node"), "doc_id", "n_shingles", "bands", "sketch")
                 .dropDuplicates(["node"]), "nodes")
    placed = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket")
    members = save(placed.join(shared, "bucket"), "members")
    labels = nodes.limit(0).select("node", F.col("node").alias("label"))
    for every in (False, True):
        contested = _open_members(members, labels)
        sketches = nodes.select("node", "n_shingles", "sketch")
        if every:
            fine = _from_texts(docs, nodes, contested.select("node").distinct(), _fine_sketches, "sketch")
            sketches = nodes.select("node", "n_shingles", "bands").join(fine, "node")
        pairs = save(_candidates(contested, sketches, every), "pairs")
        links = _confirmed(docs, nodes, pairs).union(labels.select("node", "label").toDF("a", "b"))
        labels = connected_components(links).withColumnRenamed("root", "label")
    keyed = features.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_key")).alias("node"))
    grouped = keyed.join(labels, "node", "left").withColumn("group_key", F.coalesce("label", "node"))
    lowest = grouped.where("group_key is not null").groupBy("group_key").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(lowest, "group_key", "left")
            .withColumn("component_id", F.when(F.col("group_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"), "group_key",
                    F.col("node").alias("set_key")))


def _with_set_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in tokens.pieces(batch, "text"):
            yield pa.RecordBatch.from_arrays([*part.columns, _binary(set_keys(*shingle_sets(part.column("text"))))],
                                             [*part.schema.names, "__set"])


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest doc_id.

    All columns stay. Rows without words are no duplicates of others and all stay. Of rows that repeat
    the smallest doc_id one stays.
    """
    decided = save(near_duplicates(docs).where("set_key is not null")
                   .select("set_key", "component_id", "group_key").distinct(), "decided")
    packed = docs.select("doc_id", "text", F.struct(*docs.columns).alias("__whole"))
    keyed = packed.mapInArrow(_with_set_key, packed.withColumn("__set", F.lit(b"")).schema).drop("text")
    return (keyed.join(decided, F.expr("__set = set_key"), "left")
            .where("set_key is null or doc_id <=> component_id")
            .withColumn("wordless", F.when(F.col("set_key").isNull(), F.monotonically_increasing_id()))
            .dropDuplicates(["group_key", "doc_id", "wordless"]).select("__whole.*"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``root``."""
    return near_duplicates(table(spark, root, "documents"))
