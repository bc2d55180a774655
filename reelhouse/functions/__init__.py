"""Column builders shared by the models, KPIs and checks."""

from reelhouse.functions.bands import AGE_BANDS, TENURE_BANDS, age_band, tenure_band
from reelhouse.functions.calendar import (
    date_key,
    day_name,
    is_weekend,
    monday_week_start,
    month_start,
    sunday_week,
)
from reelhouse.functions.keys import NULL_KEY_SENTINEL, surrogate_key
from reelhouse.functions.text import (
    NEGATIVE_STEMS,
    POSITIVE_STEMS,
    UNICODE_WHITESPACE,
    has_tag,
    letter_words,
    lexicon_score,
    nfc,
    normalize_title,
    polarity,
    strip_tags,
    utrim,
)

__all__ = [
    "AGE_BANDS", "TENURE_BANDS", "age_band", "tenure_band",
    "date_key", "day_name", "is_weekend", "monday_week_start", "month_start", "sunday_week",
    "NULL_KEY_SENTINEL", "surrogate_key",
    "NEGATIVE_STEMS", "POSITIVE_STEMS", "UNICODE_WHITESPACE", "has_tag", "letter_words",
    "lexicon_score", "nfc", "normalize_title", "polarity", "strip_tags", "utrim",
]
