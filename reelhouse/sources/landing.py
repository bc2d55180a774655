"""Landing zone: dated CSV / JSON Lines snapshots, their staging readers and the manifest.

Layout: ``<root>/<source>/ingestion_date=YYYY-MM-DD/part-*``. Each source has its own folder,
so replacing one day of one source never touches another source or day. The snapshot date is
not stored in the files; readers take it from the folder name through partition discovery.

NULL is written as nothing and the empty string as ``""``; both read back as they were, as do line
breaks and white space. Readers pass the declared schema with
``mode=FAILFAST``: a value that does not fit its type fails the read instead of becoming NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, LongType, StringType, StructField, StructType

from reelhouse.sources import schemas
from reelhouse.sources.files import path_exists

#: What the parser puts in place of an empty unquoted field; it never stands in a file.
CSV_NULL = "\ufdd0"
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": CSV_NULL,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}
JSON_WRITE_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "ignoreNullFields": "true",
    "encoding": "UTF-8",
}
JSON_READ_OPTIONS = {
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def day_dir(root: str, source: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{source}/ingestion_date={day.isoformat()}"


BYTE_ORDER_MARK = "\ufeff"


def with_byte_order_mark(df: DataFrame) -> DataFrame:
    """Prefix the first column name with U+FEFF, so every header line (and file) starts with a
    UTF-8 byte-order mark. Readers ignore header names, so the data reads back unchanged."""
    first = df.columns[0]
    return df.withColumnRenamed(first, BYTE_ORDER_MARK + first)


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """UTF-8 CSV with a header; NULL and empty strings stay distinct; white space kept."""
    data = with_byte_order_mark(df) if byte_order_mark else df
    data.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def write_jsonl(df: DataFrame, path: str) -> None:
    """One UTF-8 JSON object per line, zone-less ISO timestamps with microseconds."""
    df.write.mode("overwrite").options(**JSON_WRITE_OPTIONS).json(path)


def land_snapshots(df: DataFrame, root: str, source: str, byte_order_mark: bool = False) -> str:
    """Publish every snapshot day present in ``df`` (by its ``ingestion_date``) in one write.

    Dynamic partition overwrite replaces exactly the days being written and keeps the others.
    Each task writes the days its rows belong to, so no day is funnelled through one task.
    """
    cols = [f.name for f in schemas.FEEDS[source].fields]
    data = df.select(*cols, "ingestion_date")
    csv = schemas.LANDING_FORMAT[source] == "csv"
    if csv and byte_order_mark:
        data = with_byte_order_mark(data)
    writer = (
        data.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ingestion_date")
    )
    target = f"{root.rstrip('/')}/{source}"
    if csv:
        writer.options(**CSV_WRITE_OPTIONS).csv(target)
    else:
        writer.options(**JSON_WRITE_OPTIONS).json(target)
    return target


def land_snapshot(df: DataFrame, root: str, source: str, day: dt.date) -> str:
    """Publish one day of one source, replacing only that day's folder; returns the folder.

    ``df`` holds the file columns (a ``ingestion_date`` column, if present, is dropped: the
    folder name carries it).
    """
    cols = [f.name for f in schemas.FEEDS[source].fields]
    target = day_dir(root, source, day)
    data = df.select(*cols)
    if schemas.LANDING_FORMAT[source] == "csv":
        write_csv(data, target)
    else:
        write_jsonl(data, target)
    return target


def scan_snapshots(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Every landed snapshot of a source with its declared types and the partition date."""
    schema = schemas.with_snapshot(schemas.FEEDS[source])
    path = f"{root.rstrip('/')}/{source}"
    if schemas.LANDING_FORMAT[source] == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(schema).options(**JSON_READ_OPTIONS).json(path)


def read_day(spark: SparkSession, root: str, source: str, day: dt.date) -> DataFrame:
    """One landed day of one source, without the partition column."""
    schema = schemas.FEEDS[source]
    path = day_dir(root, source, day)
    if schemas.LANDING_FORMAT[source] == "csv":
        return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return spark.read.schema(schema).options(**JSON_READ_OPTIONS).json(path)


MANIFEST_SCHEMA = StructType(
    [
        StructField("source", StringType()),
        StructField("ingestion_date", DateType()),
        StructField("file_count", LongType()),
        StructField("total_bytes", LongType()),
        StructField("missing", BooleanType()),
    ]
)


def landing_manifest(
    spark: SparkSession,
    root: str,
    day: dt.date,
    sources: Sequence[str] = tuple(schemas.FEEDS),
) -> DataFrame:
    """Per expected source: data files landed for ``day``, their total size, and whether the
    source is missing. Sizes come from a ``binaryFile`` scan of path and length (no content is
    read); hidden and marker files are skipped by Spark's file listing."""
    expected = spark.createDataFrame([(s, day) for s in sources], "source string, ingestion_date date")
    found = []
    for s in sources:
        path = day_dir(root, s, day)
        if path_exists(spark, path):
            files = spark.read.format("binaryFile").load(path).select("length")
            found.append(files.select(F.lit(s).alias("source"), "length"))
    if found:
        files = found[0]
        for f in found[1:]:
            files = files.unionByName(f)
        sizes = files.groupBy("source").agg(
            F.count(F.lit(1)).alias("file_count"), F.sum("length").alias("total_bytes")
        )
        out = expected.join(sizes, "source", "left")
    else:
        out = expected.withColumn("file_count", F.lit(None).cast("long")).withColumn(
            "total_bytes", F.lit(None).cast("long")
        )
    n = F.coalesce(F.col("file_count"), F.lit(0)).cast("long")
    return out.select(
        "source", "ingestion_date", n.alias("file_count"),
        F.coalesce(F.col("total_bytes"), F.lit(0)).cast("long").alias("total_bytes"),
        (n == 0).alias("missing"),
    )


def ingest_daily_snapshot(
    spark: SparkSession,
    feeds: dict[str, DataFrame],
    out_root: str,
    day: dt.date,
) -> DataFrame:
    """Land ``day``'s rows of each feed under ``out_root`` and report what landed.

    Returns (source, ingestion_date, row_count, missing, file_count, byte_count); row_count is
    counted from the files read back.
    """
    for source, df in feeds.items():
        land_snapshot(df.where(F.col("ingestion_date") == F.lit(day)), out_root, source, day)
    manifest = landing_manifest(spark, out_root, day, tuple(feeds))
    counts = None
    for source in feeds:
        c = read_day(spark, out_root, source, day).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(source).alias("source"), "row_count"
        )
        counts = c if counts is None else counts.unionByName(c)
    return manifest.join(counts, "source").select(
        "source", "ingestion_date", F.col("row_count").cast("long"), "missing",
        "file_count", F.col("total_bytes").alias("byte_count"),
    )
