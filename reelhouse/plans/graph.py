"""Series co-viewing graph: weighted PageRank and neighbour counts, without emitting pairs.

Two series are joined by an edge weighted by the number of distinct users who watched both:
w_ij = sum_u A_ui A_uj over the user x series incidence A. The pairs themselves are never
generated, so a user who watched every series costs no more than their own incidence rows:

- PageRank propagates mass with two sparse products per iteration,
  sum_{j != i} w_ij x_j = sum_u A_ui y_u - d_i x_i with y_u = sum_j A_uj x_j, and the total edge
  weight of a series is W_j = sum_u A_uj (k_u - 1) (d_i: users of i, k_u: series of u).
- The neighbour count of a series is the number of distinct series its users watched, minus
  itself: each user's series become a bitmap, the bitmaps are OR-ed per series and their bits
  counted (Spark's bitmap aggregates), which is linear in the incidence.

Each iteration is one pass over the incidence stored partitioned by user, with the
catalogue-sized spread vector joined on; ranks stay a checkpointed DataFrame and the driver reads
only the change and the dangling mass.

Audience components need the exact number of shared viewers of every linked pair, so there the
co-occurrence matrix A^T A is computed as a matrix product: each task adds its users' outer
products into a dense catalogue x catalogue accumulator (row tiles of it when the catalogue is
large) and emits only the non-zero cells, which a shuffle sums. No row per pair and user is ever
produced; the shuffle is bounded by the catalogue squared per task. Components then come from
min-label propagation over the linked pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from reelhouse.operators.joins import broadcast_if_fits
from reelhouse.sources.files import checkpoint_root

DAMPING = 0.85
TOLERANCE = 1e-10
MIN_SHARED_VIEWERS = 25

# Cells of one task's co-occurrence accumulator (int32: 64 MiB) and pair indices generated at
# once while filling it.
TILE_CELLS = 1 << 24
PAIR_CHUNK = 1 << 22


def series_incidence(S: DataFrame, names_bytes: int | None = None) -> DataFrame:
    """Distinct (user_id, series_name) pairs of sessions with a series name, with each series'
    1-based dense index.

    The index has one row per series name and is broadcast when it fits: ``names_bytes`` is a
    known upper bound of its size (the catalogue the names come from); without one the index is
    measured.
    """
    pairs = S.where(F.col("series_name").isNotNull()).select("user_id", "series_name").distinct()
    names = pairs.select("series_name").distinct()
    index = names.withColumn("idx", F.row_number().over(Window.orderBy("series_name")).cast("long"))
    return pairs.join(broadcast_if_fits(index, measured=names_bytes), "series_name")


def neighbour_counts(incidence: DataFrame) -> DataFrame:
    """(series_name, degree): distinct other series watched by the series' users.

    Both sides of the join grow with the users, and a bitmap takes 4 KB, far more than the planner
    assumes. So it is a merge join, which never collects a side for a broadcast.
    """
    per_user = incidence.groupBy("user_id", F.bitmap_bucket_number("idx").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("idx")).alias("bits")
    )
    reach = incidence.select("user_id", "series_name").join(per_user.hint("merge"), "user_id").groupBy(
        "series_name", "bucket"
    ).agg(F.bitmap_count(F.bitmap_or_agg("bits")).alias("n"))
    return reach.groupBy("series_name").agg((F.sum("n") - 1).cast("long").alias("degree"))


def _stored(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once: it is cached while
    the checkpoint copy is written, then released."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint()
    df.unpersist()
    return out


def by_user_layout(incidence: DataFrame) -> DataFrame:
    """(user_id, idx) rows of a stored incidence, cached hash-partitioned and sorted by user.

    A filled cache keeps its partitioning for the planner (a checkpoint does not), so per-user
    windows over it need no shuffle or sort; the cache is filled here. Lost cached blocks are
    rebuilt from the stored incidence. The caller unpersists it.
    """
    layout = (
        incidence.select("user_id", "idx")
        .repartition("user_id")
        .sortWithinPartitions("user_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    layout.count()
    return layout


def spread_sums(inc: DataFrame, x: DataFrame, x_bytes: int) -> DataFrame:
    """(idx, z) with z_i = sum over the users u of series i of y_u = sum of x over u's series.

    ``inc`` is the by-user layout; ``x`` is (idx, x) per series, at most ``x_bytes`` in memory.
    """
    spread = inc.join(broadcast_if_fits(x, measured=x_bytes), "idx")
    y = spread.withColumn("y", F.sum("x").over(Window.partitionBy("user_id")))
    return y.groupBy("idx").agg(F.sum("y").alias("z"))


def weighted_pagerank(
    spark: SparkSession,
    incidence: DataFrame,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """(series_name, pagerank) on the co-viewing graph, iterated from uniform until the L1
    change is below ``tolerance``. A series without edges spreads its rank over all series.

    The incidence is stored once and cached hash-partitioned and sorted by user, so each
    iteration is one pass over it with no shuffle of incidence rows: the per-series spread
    x = rank / W is joined on (broadcast when its catalogue-sized size fits), y_u is a window
    sum over the user's rows, and z_i a partially aggregated sum per series. Ranks stay a DataFrame,
    checkpointed each iteration; only the L1 change and the dangling mass reach the driver.
    """
    checkpoint_root(spark)
    inc = by_user_layout(_stored(incidence.select("user_id", "idx")))
    by_user = Window.partitionBy("user_id")
    per_series = (
        inc.withColumn("others", F.count(F.lit(1)).over(by_user) - 1)
        .groupBy("idx")
        .agg(F.count(F.lit(1)).alias("d"), F.sum("others").cast("double").alias("w"))
    )
    names = incidence.select("idx", "series_name").distinct()
    series = _stored(per_series.join(names, "idx"))
    n = series.count()
    if n == 0:
        return spark.createDataFrame([], "series_name string, pagerank double")
    # x is (idx long, x double) per series: an unsafe row of two fixed fields.
    x_bytes = n * (24 + 2 * 8)
    rank = series.withColumn("rank", F.lit(1.0 / n))
    dangling = 1.0 * rank.where(F.col("w") == 0).count() / n
    w, r = F.col("w"), F.col("rank")
    while True:
        x = rank.select("idx", F.when(w > 0, r / w).otherwise(F.lit(0.0)).alias("x"))
        z = spread_sums(inc, x, x_bytes)
        own = F.when(w > 0, r / w).otherwise(F.lit(0.0))
        new_rank = F.lit((1 - damping) / n) + damping * (
            (F.coalesce(F.col("z"), F.lit(0.0)) - F.col("d") * own) + F.lit(dangling / n)
        )
        new = _stored(
            rank.join(z, "idx", "left").select(
                "idx", "series_name", "d", "w", new_rank.alias("rank"), F.abs(new_rank - r).alias("delta")
            )
        )
        stats = new.agg(
            F.sum("delta").alias("change"),
            F.sum(F.when(F.col("w") == 0, F.col("rank"))).alias("dangling"),
        ).first()
        rank = new.drop("delta")
        dangling = float(stats["dangling"] or 0.0)
        if float(stats["change"] or 0.0) < tolerance:
            break
    inc.unpersist()
    return rank.select("series_name", F.col("rank").alias("pagerank"))


def series_co_viewing_rank(spark: SparkSession, S: DataFrame, names_bytes: int | None = None) -> DataFrame:
    """(series_name, pagerank, degree) for every series name with sessions; ``names_bytes``
    bounds the size of the series-name index (see ``series_incidence``)."""
    checkpoint_root(spark)
    inc = _stored(series_incidence(S, names_bytes))
    ranks = weighted_pagerank(spark, inc)
    degrees = neighbour_counts(inc)
    return ranks.join(degrees, "series_name", "left").select(
        "series_name", "pagerank", F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("degree")
    )


# -- audience components ---------------------------------------------------------------------

def _co_counts(lo: int, hi: int, n: int, pair_chunk: int):
    """Per partition of (user, series indices) rows: the users' co-occurrence counts for row
    series lo..hi-1 (0-based) against every later series, as (i, j, c) cells with i < j."""
    rows = hi - lo

    def add_pairs(acc, flat, lengths):
        # Every ordered pair (a, b) of series of the same user, generated for one chunk of users.
        rep = np.repeat(lengths, lengths)
        a = np.repeat(flat, rep)
        first = np.repeat(np.repeat(np.cumsum(lengths) - lengths, lengths), rep)
        offset = np.arange(rep.sum()) - np.repeat(np.cumsum(rep) - rep, rep)
        b = flat[first + offset]
        keep = (a >= lo) & (a < hi) & (b > a)
        cells, counts = np.unique((a[keep] - lo) * n + b[keep], return_counts=True)
        acc.ravel()[cells] += counts.astype(np.int32)

    def run(batches):
        acc = np.zeros((rows, n), dtype=np.int32)
        for batch in batches:
            items = [np.sort(np.asarray(v, dtype=np.int64) - 1) for v in batch["items"]]
            lengths = np.array([len(v) for v in items], dtype=np.int64)
            start = 0
            while start < len(items):
                if lengths[start] ** 2 > pair_chunk:
                    # A user with very many series: add the outer product block directly.
                    v = items[start]
                    r = v[(v >= lo) & (v < hi)]
                    if len(r):
                        acc[np.ix_(r - lo, v)] += (v[None, :] > r[:, None]).astype(np.int32)
                    start += 1
                    continue
                stop = start + 1
                total = lengths[start] ** 2
                while stop < len(items) and total + lengths[stop] ** 2 <= pair_chunk:
                    total += lengths[stop] ** 2
                    stop += 1
                if total:
                    add_pairs(acc, np.concatenate(items[start:stop]), lengths[start:stop])
                start = stop
        i, j = np.nonzero(acc)
        yield pd.DataFrame({"i": i + lo + 1, "j": j + 1, "c": acc[i, j].astype(np.int64)})

    return run


def shared_viewer_pairs(
    spark: SparkSession,
    incidence: DataFrame,
    min_shared: int,
    tile_cells: int = TILE_CELLS,
    pair_chunk: int = PAIR_CHUNK,
) -> DataFrame:
    """(i, j, shared) for series indices i < j watched by at least ``min_shared`` common users.

    The catalogue size n sets the row tiles: each tile of rows keeps at most ``tile_cells``
    cells per task, and the tiles run as one union job over the checkpointed per-user series lists.
    """
    checkpoint_root(spark)
    adjacency = _stored(incidence.groupBy("user_id").agg(F.collect_list("idx").alias("items")))
    n = incidence.agg(F.max("idx")).first()[0] or 0
    if n == 0:
        return spark.createDataFrame([], "i long, j long, shared long")
    tile = max(1, tile_cells // n)
    parts = [
        adjacency.select("items").mapInPandas(
            _co_counts(lo, min(lo + tile, n), n, pair_chunk), "i long, j long, c long"
        )
        for lo in range(0, n, tile)
    ]
    cells = reduce(DataFrame.unionAll, parts)
    return (
        cells.groupBy("i", "j")
        .agg(F.sum("c").alias("shared"))
        .where(F.col("shared") >= min_shared)
    )


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node (string order) reachable from each node over the
    undirected ``edges`` (a, b), by min-label propagation with pointer jumping.

    Each round a node takes the smallest label among itself and its neighbours, then the label
    of its label; rounds stop when no label changes. Labels are checkpointed every round so the
    plan stays one round long.
    """
    checkpoint_root(spark)
    links = _stored(
        edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
        .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    labels = _stored(nodes.select("node", F.col("node").alias("component")).distinct())
    while True:
        offered = links.join(labels, links.src == labels.node).select(
            F.col("dst").alias("node"), "component"
        )
        spread = labels.unionByName(offered).groupBy("node").agg(F.min("component").alias("component"))
        hop = labels.select(F.col("node").alias("component"), F.col("component").alias("hop"))
        jumped = _stored(spread.join(hop, "component", "left").select(
            "node", F.least("component", F.coalesce("hop", "component")).alias("component")
        ))
        changed = (
            jumped.alias("n").join(labels.alias("o"), "node")
            .where(F.col("n.component") != F.col("o.component"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def series_audience_components(
    spark: SparkSession, S: DataFrame, min_shared: int = MIN_SHARED_VIEWERS, names_bytes: int | None = None
) -> DataFrame:
    """(series_name, component, component_size): series linked when at least ``min_shared``
    distinct users watched both, grouped into connected components named by their smallest
    series name. A series with no link is its own component. ``names_bytes`` bounds the size of
    the series-name index (see ``series_incidence``)."""
    checkpoint_root(spark)
    inc = _stored(series_incidence(S, names_bytes))
    names = inc.select("idx", "series_name").distinct()
    pairs = shared_viewer_pairs(spark, inc, min_shared)
    edges = (
        pairs.join(names.select(F.col("idx").alias("i"), F.col("series_name").alias("a")), "i")
        .join(names.select(F.col("idx").alias("j"), F.col("series_name").alias("b")), "j")
        .select("a", "b")
    )
    labels = connected_components(spark, names.select(F.col("series_name").alias("node")), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("series_name"), "component", F.col("component_size").cast("long")
    )
