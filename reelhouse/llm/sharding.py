"""Byte-balanced shards by Karmarkar-Karp differencing.

Documents with equal texts form a group that stays together. Differencing keeps partial
partitions (one byte sum per shard) and again and again merges the two with the largest spread,
the fullest shards of one with the emptiest of the other. Blocks of groups are differenced in
parallel; each leaves one partial partition, and those are differenced in turn, level by level.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import save, table

SHARDS = 40
#: Bytes counted for each document beside its text.
ROW_BYTES = 16
#: Partial partitions that one task merges.
BLOCK = 2000
#: Rows of a slice, the unit in which positions within shards are counted.
SLICE_ROWS = 1_000_000


def difference(sums: list[np.ndarray], shards: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Merge partial partitions into one.

    Returns, for each input, the merged shard of each of its own shards, and the merged byte sums
    in falling order. Equal spreads merge in input order, so the result is repeatable.
    """
    n = len(sums)
    total = np.zeros((2 * n - 1, shards), np.int64)
    place = np.tile(np.arange(shards), (2 * n - 1, 1))
    for i, s in enumerate(sums):
        padded = np.zeros(shards, np.int64)
        padded[: len(s)] = s
        place[i] = np.argsort(-padded, kind="stable")
        total[i] = padded[place[i]]
    heap = [(int(total[i, -1] - total[i, 0]), i) for i in range(n)]
    heapq.heapify(heap)
    merged: list[tuple[int, int]] = []
    for k in range(n, 2 * n - 1):
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = total[a] + total[b, ::-1]
        place[k] = order = np.argsort(-both, kind="stable")
        total[k] = both[order]
        merged.append((a, b))
        heapq.heappush(heap, (int(total[k, -1] - total[k, 0]), k))
    final = np.tile(np.arange(shards), (2 * n - 1, 1))
    for k in range(2 * n - 2, n - 1, -1):
        a, b = merged[k - n]
        at = np.empty(shards, np.int64)
        at[place[k]] = final[k]
        final[a], final[b] = at, at[::-1]
    bins = []
    for i, s in enumerate(sums):
        at = np.empty(shards, np.int64)
        at[place[i]] = final[i]
        bins.append(at[: len(s)])
    return bins, total[-1]


def _merge_block(shards: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def merge(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("item")
        bins, sums = difference(list(block["sums"]), shards)
        return pd.DataFrame({"item": block["item"], "block": block["block"], "bins": bins,
                             "merged": [sums] + [None] * (len(block) - 1)})

    return merge


def _difference_all(items: DataFrame, count: int, shards: int) -> DataFrame:
    """``bins`` of every item: the shard of each of its byte sums."""
    blocks = -(-count // BLOCK)
    placed = save(items.withColumn("block", F.expr(f"pmod(xxhash64(item), {max(1, blocks)})"))
                  .groupBy("block").applyInPandas(_merge_block(shards),
                                                  "item binary, block long, bins array<int>, merged array<long>"), "blocks")
    if blocks <= 1:
        return placed.select("item", "bins")
    key = F.col("block").cast("string").cast("binary")
    upper = _difference_all(placed.where("merged is not null").select(key.alias("item"), F.col("merged").alias("sums")),
                            blocks, shards)
    upper = upper.select(F.col("item").alias("upper"), F.col("bins").alias("to"))
    return placed.join(upper, key == F.col("upper")).select("item", F.expr("transform(bins, b -> to[b])").alias("bins"))


def text_key(text: str = "text") -> F.Column:
    """Equal for equal texts; null counts as the empty text."""
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def document_bytes(text: str = "text") -> F.Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def group_shards(sizes: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The shard of every text: (text_key, shard) from rows of (text_key, size)."""
    groups = save(sizes.groupBy("text_key").agg(F.sum("size").alias("bytes")), "groups")
    bins = _difference_all(groups.select(F.col("text_key").alias("item"), F.array("bytes").alias("sums")),
                           groups.count(), shards)
    return save(bins.select(F.col("item").alias("text_key"), F.expr("bins[0]").alias("shard")), "shards")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents to ``shards`` shards of nearly equal bytes and number each shard's rows.

    Returns a row for every row of ``docs`` (doc_id, text): doc_id, size (UTF-8 bytes and 16),
    text_crc32, law (``bytes``), shard, slot (0, 1, ... within the shard) and grown_shard (null:
    this law does not foresee more shards). Rows with equal texts share a shard, also when they
    alone exceed its fair share. A null text counts as empty. Repeated or null ids are separate
    rows. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = save(docs.select("doc_id", document_bytes().alias("size"), F.crc32(text).alias("text_crc32"),
                            text_key().alias("text_key")), "sizes")
    slices = max(64, rows.count() // SLICE_ROWS)
    placed = save(rows.join(group_shards(rows.select("text_key", "size"), shards), "text_key").drop("text_key")
                  .withColumn("slice", F.floor(F.rand(11) * slices)), "placed")
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("shard", "slice").agg(F.count("*").alias("n"))
              .select("shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    within = Window.partitionBy("slice", "shard").orderBy("doc_id", "text_crc32")
    return (placed.repartition("slice").withColumn("rank", F.row_number().over(within))
            .join(starts, ["slice", "shard"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("rank") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard")))


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with the ``shard`` of every row, by the same law; an existing shard is replaced."""
    kept = [c for c in docs.columns if c.lower() != "shard"]
    where = group_shards(docs.select(text_key().alias("text_key"), document_bytes().alias("size")), shards)
    return (docs.select(*kept, text_key().alias("__key")).join(where.toDF("__text", "__shard"), F.expr("__key = __text"))
            .select(*kept, F.col("__shard").alias("shard")))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and position of all documents under ``root``."""
    return shard_documents(table(spark, root, "documents"))
