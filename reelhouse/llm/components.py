"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import save


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node (``root``) of every ``node`` in ``links(a, b)``.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to its
    larger neighbours, then to its smaller ones. Every step keeps the components and at most the
    number of links, and their number of rounds grows with the logarithm of a chain's length.
    Minima are combined before the shuffle, so a node with very many links is no bottleneck.
    A table without links gives an empty result.
    """
    links = save(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = (both.where("b > a").join(lowest, "a")
                   .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        nearest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = (outward.join(nearest, "a")
                  .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                                            F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("x"))
                  .select("x.a", "x.b").where("a <> b").distinct())
        links = save(inward, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
