"""Readers, the landing zone and the catalogue names of the raw feeds."""

from reelhouse.sources.environments import register_sources, source_report
from reelhouse.sources.tables import read_feed, read_title_list

__all__ = ["read_feed", "read_title_list", "register_sources", "source_report"]
