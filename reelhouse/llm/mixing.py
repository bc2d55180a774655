"""Mix sources to target weights by Poisson replication.

Every source gets a mean repetition rate that brings its bytes to its target share. A document's
number of copies inverts a Poisson distribution with that mean at a number hashed from the
document, so a rerun repeats the same draw without any shared state. Copies are then shuffled
over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import save, table

#: Shares follow bytes to this power: 1 keeps the natural shares, 0 makes them equal.
EXPONENT = 0.5
SEED = 17
#: A larger mean is drawn as a sum of independent draws with means up to this one.
LARGEST_MEAN = 16
#: Terms of the cumulative distribution; at a mean of 16 the rest is below double precision.
_TERMS = 80


def tempered_weights(docs: DataFrame, exponent: float = EXPONENT) -> DataFrame:
    """Target weight of every source: its bytes to the power ``exponent``."""
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    return docs.groupBy("source").agg(F.pow(size.cast("double"), F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """Mean number of copies per document of each source: (source, rate).

    The mixture keeps the total bytes of the sources that have a weight.
    """
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    found = docs.groupBy("source").agg(size.alias("bytes"))
    wanted = weights.select(F.col("source").alias("wanted"), "weight").where("weight > 0")
    known = save(found.join(wanted, F.expr("source <=> wanted")).select("source", "bytes", "weight"), "weights")
    total = known.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    return known.join(F.broadcast(total)).select(
        "source", (F.col("weight") / F.col("all_weight") * F.col("all_bytes") / F.col("bytes")).alias("rate"))


def mix_sources(docs: DataFrame, weights: DataFrame, seed: int = SEED) -> DataFrame:
    """Repeat documents so that each source's share of bytes nears its weight, in random order.

    ``docs`` has doc_id, text and source; ``weights`` has one row (source, weight) per source.
    Returns all columns of ``docs`` and ``copy`` (0, 1, ...); a column ``copy`` of the input is
    replaced. Sources without a positive weight leave the mixture. Null is a source like any
    other; null or empty texts count one byte. Rows that agree in id and text get the same number
    of copies. An empty table gives an empty result.
    """
    rates = save(
        repetition_rates(docs, weights)
        .withColumn("draws", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
        .withColumn("mean", F.col("rate") / F.col("draws"))
        .select(F.col("source").alias("__source"), F.struct(
            "draws",
            F.expr(f"""aggregate(sequence(1, {_TERMS}),
                         struct(exp(-mean) as term, array(exp(-mean)) as upto),
                         (s, k) -> struct(s.term * mean / k as term,
                                          concat(s.upto, array(element_at(s.upto, -1) + s.term * mean / k)) as upto),
                         s -> s.upto)""").alias("upto")).alias("__draw")), "rates")
    uniform = f"shiftrightunsigned(xxhash64({seed}, doc_id, text, i), 11) / power(2D, 53)"
    copies = f"""aggregate(sequence(1, __draw.draws), 0,
                   (n, i) -> n + size(filter(__draw.upto, c -> c <= {uniform})))"""
    kept = [c for c in docs.columns if c.lower() != "copy"]
    return (docs.join(rates, F.expr("source <=> __source"))
            .withColumn("__copies", F.expr(copies)).where("__copies > 0")
            .select(*kept, F.explode(F.expr("sequence(0, __copies - 1)")).alias("copy"))
            .withColumn("__order", F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy"))
            .repartition("__order").sortWithinPartitions("__order").drop("__order"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents under ``root``, mixed so that large sources weigh less than their bytes."""
    docs = table(spark, root, "documents")
    return mix_sources(docs, tempered_weights(docs))
