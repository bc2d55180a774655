"""Opt-in cleaning rules and catalogue operators.

None of these changes the base models; each returns a new DataFrame keyed like its input.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions.bands import age_band
from reelhouse.functions.text import has_tag, normalize_title, strip_tags
from reelhouse.operators.cleaning import keep_first
from reelhouse.operators.joins import broadcast_if_fits

# Spellings of device types and operating systems seen in session reports, mapped onto the
# twelve canonical labels (values are already trimmed and lower-cased).
DEVICE_TYPE_MAP: dict[str, str] = {
    "tv connectée": "télévision connectée",
    "smart tv": "télévision connectée",
    "ordinateur": "pc",
    "mobile": "smartphone",
    "tablet": "tablette",
    "console": "console de jeux",
}
OS_MAP: dict[str, str] = {
    "androidtv": "android tv",
    "windows 11": "windows",
    "win": "windows",
    "mac os": "macos",
    "ipados": "ios",
    "ps5": "playstation os",
    "xbox": "xbox os",
}

# Spelled-out country names (upper-cased) mapped to their two-letter codes.
COUNTRY_MAP: dict[str, str] = {
    "FRANCE": "FR",
    "BELGIQUE": "BE",
    "SUISSE": "CH",
    "LUXEMBOURG": "LU",
    "ALLEMAGNE": "DE",
    "ITALIE": "IT",
    "ESPAGNE": "ES",
    "PAYS-BAS": "NL",
    "NORVÈGE": "NO",
}

# Trailing ' - S<digits>E<digits>' episode suffix of a display title.
EPISODE_SUFFIX = r" - S[0-9]+E[0-9]+$"


def standardize_values(col: Column | str, mapping: Mapping[str, str]) -> Column:
    """Map known variants to one label; unknown values and NULL pass through.

    The mapping is a literal map expression evaluated inside the scan stage (no join).
    """
    c = F.col(col) if isinstance(col, str) else col
    if not mapping:
        return c
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.element_at(m, c), c)


def standardize_device_labels(
    logs: DataFrame,
    device_map: Mapping[str, str] = DEVICE_TYPE_MAP,
    os_map: Mapping[str, str] = OS_MAP,
) -> DataFrame:
    return logs.select(
        "session_id",
        standardize_values("device_type", device_map).alias("device_type"),
        standardize_values("os", os_map).alias("os"),
    )


def standardize_countries(users: DataFrame, mapping: Mapping[str, str] = COUNTRY_MAP) -> DataFrame:
    return users.select("user_id", standardize_values("country", mapping).alias("country"))


def fill_series_name(contents: DataFrame) -> DataFrame:
    """Fill NULL series names from the title without its episode suffix."""
    derived = F.regexp_replace(F.col("title"), EPISODE_SUFFIX, "")
    filled = F.col("series_name").isNull() & F.col("title").isNotNull()
    return contents.select(
        "content_id",
        F.coalesce(F.col("series_name"), derived).alias("series_name"),
        filled.alias("filled"),
    )


def match_mentions_by_title(mentions: DataFrame, contents: DataFrame) -> DataFrame:
    """Resolve mentions to catalogue episodes by normalised title (smallest id on a tie),
    keeping an existing episode id."""
    titles = (
        contents.where(F.col("title").isNotNull())
        .select(normalize_title("title").alias("norm_title"), "content_id")
        .groupBy("norm_title")
        .agg(F.min("content_id").alias("matched_content_id"))
    )
    titles = broadcast_if_fits(titles, bound_from=contents.select("title", "content_id"))
    m = mentions.select(
        "mention_id", "content_id", normalize_title("content_title_mentioned").alias("norm_title")
    )
    joined = m.join(titles, "norm_title", "left")
    return joined.select(
        "mention_id", "content_id", "matched_content_id",
        F.coalesce(F.col("content_id"), F.col("matched_content_id")).alias("resolved_content_id"),
    )


def _title_clue(words: Column, title: Column) -> Column:
    """What a text that holds the title must hold as well: its last two words, its only word, or,
    for a title without letters and digits, its first character."""
    return (F.when(F.size(words) > 1, F.array_join(F.slice(words, -2, 2), " "))
            .when(F.size(words) == 1, words[0]).otherwise(F.substring(title, 1, 1)))


def titles_in_posts(mentions: DataFrame, contents: DataFrame) -> DataFrame:
    """Every catalogue episode that a mention names in its text.

    Case, Unicode form and the width of white space don't matter. No letter or digit may touch the
    title on either side, and titles may overlap. Episodes that share a title count as the one with the
    smallest id. Returns mention_id, content_id and ``agrees``: whether the mention's own episode is this
    one, NULL if it has none. Texts meet only titles whose last words they hold, never all of them.
    """
    word, symbol = r"[\p{L}\p{Nd}]+", r"[^\p{L}\p{Nd}\s]"
    titles = (contents.select(normalize_title("title").alias("title"), "content_id").where("title <> ''")
              .groupBy("title").agg(F.min("content_id").alias("named_id")))
    titles = titles.withColumn("clue", _title_clue(F.regexp_extract_all("title", F.lit(word), F.lit(0)), F.col("title")))
    titles = broadcast_if_fits(titles, bound_from=contents.select("title", "title", "content_id"))
    posts = mentions.select("mention_id", "content_id", normalize_title("mention_text").alias("text"))
    found = posts.select("mention_id", F.regexp_extract_all("text", F.lit(word), F.lit(0)).alias("words"),
                         F.regexp_extract_all("text", F.lit(symbol), F.lit(0)).alias("symbols"))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    clues = F.array_distinct(F.concat("words", pairs, "symbols"))
    named = found.select("mention_id", F.explode(clues).alias("clue")).join(titles, "clue").select("mention_id", "named_id", "title")
    # Titles are in lower case, so none can hold the \E that ends the quotation.
    pattern = F.concat(F.lit(r"(?<![\p{L}\p{Nd}])\Q"), "title", F.lit(r"\E(?![\p{L}\p{Nd}])"))
    return (named.join(posts, "mention_id").where(F.rlike("text", pattern))
            .select("mention_id", F.col("named_id").alias("content_id"), (F.col("content_id") == F.col("named_id")).alias("agrees")))


def strip_mention_html(mentions: DataFrame) -> DataFrame:
    return mentions.select(
        "mention_id",
        strip_tags("mention_text").alias("clean_text"),
        F.coalesce(has_tag("mention_text"), F.lit(False)).alias("had_markup"),
    )


def user_age_band(users: DataFrame) -> DataFrame:
    return users.select("user_id", "age", age_band("age").alias("age_band"))


def sample_show_titles(title_list: DataFrame, n: int = 30, seed: int = 0) -> DataFrame:
    """A repeatable sample of at most ``n`` distinct show titles.

    Titles are ordered by a seeded 64-bit hash (ties by title) and the first ``n`` kept: a
    per-partition top-n merged once, so the list is never gathered in full.
    """
    eligible = (
        title_list.where((F.col("type") == F.lit("SHOW")) & F.col("title").isNotNull())
        .select("title")
        .distinct()
    )
    h = F.xxhash64(F.lit(int(seed)), F.col("title"))
    return eligible.orderBy(h, F.col("title")).limit(n)


def episode_identifiers(contents: DataFrame) -> DataFrame:
    """Episode ids (``<slug>_sSSeEE``) and display titles (``<name> - SSSeEE``)."""
    rows = contents.where(
        F.col("series_name").isNotNull() & F.col("season_number").isNotNull() & F.col("episode_number").isNotNull()
    ).select("series_name", "season_number", "episode_number")
    slug = F.regexp_replace(F.replace(F.lower("series_name"), F.lit(" "), F.lit("_")), "[,:]", "")
    season = F.format_string("%02d", F.col("season_number"))
    episode = F.format_string("%02d", F.col("episode_number"))
    keyed = rows.select(
        F.concat(slug, F.lit("_s"), season, F.lit("e"), episode).alias("episode_key"),
        F.concat(F.col("series_name"), F.lit(" - S"), season, F.lit("E"), episode).alias("episode_title"),
        "series_name", "season_number", "episode_number",
    )
    first = keep_first(
        keyed, ["episode_key"],
        [("series_name", "asc"), ("season_number", "asc"), ("episode_number", "asc")],
    )
    return first.select("episode_key", "episode_title", "series_name", "season_number", "episode_number")


def episodes_by_series(contents: DataFrame) -> DataFrame:
    """Episode ids grouped under the id part before the first ``_sNN`` token."""
    ids = contents.select("content_id").where(F.col("content_id").rlike("_s[0-9]{2}"))
    # Cleaned catalogue ids are already unique, so no distinct pass is needed.
    keyed = ids.select(
        F.regexp_extract("content_id", r"^(.*?)_s[0-9]{2}", 1).alias("series_key"), "content_id"
    )
    return keyed.groupBy("series_key").agg(
        F.sort_array(F.collect_list("content_id")).alias("episode_ids"),
        F.count(F.lit(1)).alias("episodes"),
    )
