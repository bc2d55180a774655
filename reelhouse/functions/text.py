"""String Column builders: Unicode trim, lexicon sentiment, title normalisation, markup removal.

Everything except ``nfc`` is a built-in Spark expression and stays inside whole-stage code
generation. Spark SQL has no Unicode normalisation function, so ``nfc`` is an Arrow-batched
pandas UDF; callers project only the columns it needs before applying it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Every code point with the Unicode White_Space property: U+0009..U+000D, space, next line,
# no-break space, ogham space mark, U+2000..U+200A, line separator, paragraph separator,
# narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Word stems of the sentiment lexicon. A text is positive when its lower-cased form contains
# any positive stem, otherwise negative when it contains any negative stem, otherwise neutral.
POSITIVE_STEMS = ("ador", "super", "incroyable", "magnifique", "excellent", "bravo")
NEGATIVE_STEMS = ("déçu", "nul", "mauvais", "décevant")

# Markup tag: '<', then any characters other than angle brackets, then '>'.
TAG_PATTERN = r"<[^<>]*>"


def utrim(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (Spark's ``trim`` strips only spaces)."""
    return F.btrim(_col(col), F.lit(UNICODE_WHITESPACE))


def lexicon_score(
    text: Column | str,
    positive: Sequence[str] = POSITIVE_STEMS,
    negative: Sequence[str] = NEGATIVE_STEMS,
) -> Column:
    """1.0 / -1.0 / 0.0 by plain substring tests on the lower-cased text; positive wins.

    A NULL text scores 0.0, like a text with no stem.
    """
    low = F.lower(_col(text))
    return (
        F.when(_any_contains(low, positive), F.lit(1.0))
        .when(_any_contains(low, negative), F.lit(-1.0))
        .otherwise(F.lit(0.0))
    )


def polarity(score: Column | str) -> Column:
    """Label of a lexicon score: 'positive', 'negative' or 'neutral'."""
    s = _col(score)
    return F.when(s > 0, "positive").when(s < 0, "negative").otherwise("neutral")


@pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode canonical composition (NFC), one Arrow batch at a time."""
    return s.str.normalize("NFC")


def normalize_title(col: Column | str) -> Column:
    """NFC, lower case, inner white-space runs collapsed to one space, then trimmed."""
    collapsed = F.regexp_replace(F.lower(nfc(_col(col))), r"(?U)\s+", " ")
    return utrim(collapsed)


@pandas_udf(StringType())
def _without_nested_tags(s: pd.Series) -> pd.Series:
    """Texts without anything between an angle bracket and the one that closes it."""
    return s.map(_outside_brackets, na_action="ignore")


def _outside_brackets(text: str) -> str:
    kept: list[str] = []
    opened: list[int] = []
    for part in re.split("([<>])", text):
        if part == ">" and opened:
            del kept[opened.pop() :]
            continue
        if part == "<":
            opened.append(len(kept))
        kept.append(part)
    return "".join(kept)


def strip_tags(col: Column | str) -> Column:
    """Remove every markup tag, then trim Unicode white space.

    Removing a tag can join the halves of another. The few texts in which that happens are gone through
    once more, matching brackets, so the work grows with the length of a text and not with its tags.
    """
    once = F.regexp_replace(_col(col), TAG_PATTERN, "")
    nested = _without_nested_tags(F.when(once.rlike(TAG_PATTERN), once))
    return utrim(F.coalesce(nested, once))


def has_tag(col: Column | str) -> Column:
    """True when the text holds at least one markup tag."""
    return _col(col).rlike(TAG_PATTERN)


def letter_words(col: Column | str) -> Column:
    """Array of the maximal runs of letters of a string (apply ``nfc`` and ``lower`` first)."""
    return F.regexp_extract_all(_col(col), F.lit(r"(\p{L}+)"), 1)


def _any_contains(low: Column, stems: Sequence[str]) -> Column:
    cond = F.lit(False)
    for stem in stems:
        cond = cond | F.coalesce(low.contains(stem), F.lit(False))
    return cond


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
