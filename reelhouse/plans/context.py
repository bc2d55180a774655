"""Lazily built models of one raw root, shared by the jobs of one run.

Each model is built once per ``Models`` object and reused, so a job that needs the enriched
sessions and the cleaned mentions plans each of them once. Nothing is executed until a job's
result is written or collected, apart from small jobs over the feeds that it needs: the newest
snapshot day, which becomes a literal filter, and the size of a side that may be broadcast.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.cleaning import latest_day, snapshot_at
from reelhouse.operators.joins import measured_bytes
from reelhouse.plans import base as B
from reelhouse.plans import star
from reelhouse.sources.tables import read_feed, read_title_list


class Models:
    """The models of the feeds under ``root`` (``root/<feed>.parquet``)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        as_of: dt.date = star.AS_OF,
        loaded_at: Column | None = None,
        until: dt.date | None = None,
    ):
        """``until`` leaves out the snapshots after that day."""
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.loaded_at = loaded_at
        self.until = until
        self._raw: dict[str, DataFrame] = {}
        self._days: dict[str, dt.date | None] = {}
        self._bytes: dict[str, int] = {}

    def raw(self, feed: str) -> DataFrame:
        if feed not in self._raw:
            raw = read_feed(self.spark, self.root, feed)
            self._raw[feed] = raw if self.until is None else raw.where(F.col("ingestion_date") <= F.lit(self.until))
        return self._raw[feed]

    def title_list(self) -> DataFrame:
        return read_title_list(self.spark, self.root)

    def stg(self, feed: str) -> DataFrame:
        return B.stage(self.raw(feed), feed)

    def latest_day(self, feed: str) -> dt.date | None:
        """The feed's newest snapshot day, looked up when first needed."""
        if feed not in self._days:
            self._days[feed] = latest_day(self.raw(feed))
        return self._days[feed]

    def latest_bytes(self, feed: str) -> int:
        """Upper bound of the in-memory size of the feed's latest snapshot, measured when a join
        first asks for it."""
        if feed not in self._bytes:
            self._bytes[feed] = measured_bytes(self.latest(feed))
        return self._bytes[feed]

    def latest(self, feed: str) -> DataFrame:
        """Staged rows of the feed's latest snapshot."""
        day = self.latest_day(feed)
        stg = self.stg(feed)
        return snapshot_at(stg, day) if day is not None else stg.limit(0)

    def base(self, feed: str) -> DataFrame:
        return B.clean_snapshot(self.latest(feed), feed, self.loaded_at)

    @cached_property
    def contents(self) -> DataFrame:
        return self.base("contents")

    @cached_property
    def users(self) -> DataFrame:
        return self.base("users")

    @cached_property
    def logs(self) -> DataFrame:
        return self.base("viewing_logs")

    @cached_property
    def mentions(self) -> DataFrame:
        return self.base("social_media_mentions")

    @cached_property
    def enriched(self) -> DataFrame:
        return star.viewing_enriched(
            self.logs,
            self.users,
            self.contents,
            users_bytes=self.latest_bytes("users"),
            contents_bytes=self.latest_bytes("contents"),
        )

    @cached_property
    def dim_series(self) -> DataFrame:
        return star.dim_series(self.contents, self.enriched)
