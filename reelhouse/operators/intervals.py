"""How many intervals are open at the same time.

A sweep over time: each interval adds one where it starts and takes one away where it ends, so the
running sum of these changes is the number open. Changes at the same moment are summed first. Time is
cut into buckets, each swept on its own; the number still open when a bucket begins is the sum of all
changes before it, taken from one total per bucket. So no task sorts more than one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def open_intervals(df: DataFrame, start: str, end: str, bucket: str = "HOUR") -> DataFrame:
    """Every moment at which an interval starts: (moment, started, open).

    An interval holds its start but not its end; ``open`` counts those that start at the moment too.
    Intervals that end where they start, or earlier, and those with a NULL bound are left out.
    ``bucket`` is a unit of ``date_trunc``.
    """
    valid = df.where(F.col(start) < F.col(end))
    change = F.explode(F.array(
        F.struct(F.col(start).alias("moment"), F.lit(1).alias("started"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("moment"), F.lit(0).alias("started"), F.lit(-1).alias("change"))))
    moments = (valid.select(change.alias("c")).select("c.*").groupBy("moment")
               .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
               .withColumn("bucket", F.date_trunc(bucket, "moment")))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = moments.groupBy("bucket").agg(F.sum("change").alias("total")).select(
        "bucket", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("carried"))
    within = Window.partitionBy("bucket").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    swept = moments.withColumn("open", F.sum("change").over(within))
    return (swept.where("started > 0").join(carried, "bucket")
            .select("moment", "started", (F.col("open") + F.col("carried")).alias("open")))
