"""Surrogate keys: lower-case hex MD5 of the key values as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in hashed for a NULL key part, so NULL keys still get a stable key
# (md5 of it is f14cc5cdce0420f4a5a6b6d9d7b85f39).
NULL_KEY_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 of the parts cast to string, NULL parts replaced by the sentinel, joined by '-'."""
    parts = [
        F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_KEY_SENTINEL))
        for c in cols
    ]
    joined = parts[0] if len(parts) == 1 else F.concat_ws("-", *parts)
    return F.md5(joined)
