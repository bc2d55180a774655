"""reelhouse: a PySpark warehouse build and KPI library for video-on-demand data.

The library turns daily full snapshots of four raw feeds (episode catalogue, user
accounts, playback sessions and social-media mentions) into a star schema, and
computes audience, retention, cost-efficiency and sentiment figures on top of it.

Layout:

- ``functions``: Column builders (Unicode trim, surrogate keys, lexicon scores,
  calendar parts, age and tenure bands).
- ``sources``: declared schemas, feed readers, CSV / JSON Lines landing and the
  landing manifest.
- ``operators``: reusable DataFrame operators (snapshot selection, validation,
  deduplication, size-checked broadcast, back-to-back runs, data-quality checks,
  history and upsert).
- ``plans``: the models (base, enriched, dimensions, fact), KPIs and reports,
  each a function of DataFrames, plus ``jobs`` taking ``(spark, root)``.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
