"""Banding Column builders: viewer age bands and account tenure bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Documented viewer age groups, inclusive bounds; any other or NULL age is 'other'.
AGE_BANDS: tuple[tuple[int, int], ...] = (
    (3, 5), (6, 8), (9, 12), (13, 17), (18, 25), (26, 35), (36, 50), (51, 70),
)

# Tenure bands in days from registration to the as-of date: lower bound and label.
TENURE_BANDS: tuple[tuple[int, str], ...] = (
    (730, "730+"), (365, "365-729"), (90, "90-364"), (30, "30-89"), (0, "0-29"),
)


def age_band(age: Column | str, bands: Sequence[tuple[int, int]] = AGE_BANDS) -> Column:
    """'lo-hi' label of the band holding the age, else 'other'."""
    a = _col(age)
    expr = None
    for lo, hi in bands:
        cond = a.between(lo, hi)
        label = f"{lo}-{hi}"
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise("other")


def tenure_band(days: Column | str, bands: Sequence[tuple[int, str]] = TENURE_BANDS) -> Column:
    """Tenure label for a day count; 'future' when negative. NULL stays NULL."""
    d = _col(days)
    expr = F.when(d < 0, "future")
    for lo, label in bands:
        expr = expr.when(d >= lo, label)
    return expr


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
