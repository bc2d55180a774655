"""Licences of files: compare their notices with known wordings, then inherit along directories.

A notice is a line, or a block of lines up to one without letters or digits, so a header is recognised
wrapped, commented out or on one line. Of a licence file the whole text is compared as well. Only those
that speak of a licence, permission or rights are compared, by the cosine of their words, weighted by
how rare they are among all notices. Everything is DataFrame code.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.licence_texts import RESERVED, TEMPLATES
from reelhouse.llm.tables import save

#: Least cosine of a match.
SIMILAR = 0.8
#: What every notice speaks of.
_SUBJECT = "(?i)licen[cs]e|permission|redistribut|free software|rights reserved"
#: Lines that name the holder of the rights; they differ from file to file.
_HOLDER = r"(?im)^.*copyright[ \t]*(\(c\)|©|[0-9]{4}).*$"
_WORDS = "[^0-9a-z]+"
#: Names of files that speak for their directory.
LICENCE_FILES = "(?i)^(licen[cs]e|copying|notice)([.-].*)?$"


def _words(text: str) -> F.Column:
    return F.expr(f"array_distinct(filter(split(lower({text}), '{_WORDS}'), w -> w <> ''))")


def _notices(files: DataFrame) -> DataFrame:
    """Distinct words of each notice: (path, place, words, edge); edge marks a text's first and last line."""
    text = F.regexp_replace(F.regexp_replace("text", _HOLDER, ""), r"^\s+|\s+$", "")
    lines, blocks = F.split("text", "\n"), F.split("text", r"\n[^0-9A-Za-z\n]*\n")
    named = F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILES)
    places = F.concat(
        F.transform(lines, lambda line, i: F.struct(line.alias("notice"), ((i == 0) | (i == F.size(lines) - 1)).alias("edge"))),
        F.transform(F.concat(blocks, F.when(named, F.array("text")).otherwise(F.array().cast("array<string>"))),
                    lambda block: F.struct(block.alias("notice"), F.lit(False).alias("edge"))))
    return (files.where(F.col("text").rlike(_SUBJECT)).select("path", text.alias("text"))
            .select("path", F.explode(F.filter(places, lambda n: n["notice"].rlike(_SUBJECT))).alias("n"))
            .select("path", F.monotonically_increasing_id().alias("place"), _words("n.notice").alias("words"), "n.edge"))


def own_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """The licence that every path with a known notice declares: (path, licence, similarity).

    Of several matches the one that agrees in most words, and differs in fewest, counts; then the earlier
    template.
    The driver sees only the words of the templates.
    """
    spark = files.sparkSession
    notices = save(_notices(files), "notices")
    known = (spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, licence string, text string")
             .select("template", "licence", _words("text").alias("words"), (F.col("text") == RESERVED[1]).alias("at_edge")).collect())
    vocabulary = sorted({w for t in known for w in t["words"]})
    words = notices.select("path", "place", "edge", F.explode("words").alias("word"))
    seen = {r["word"]: r["n"] for r in words.where(F.col("word").isin(vocabulary)).groupBy("word").agg(F.count("*").alias("n")).collect()}
    total = notices.count() + 1
    weight = {w: 1 + math.log(total / (seen.get(w, 0) + 1)) for w in vocabulary}
    rows = []
    for t in known:
        norm = math.sqrt(sum(weight[w] ** 2 for w in t["words"]))
        rows += [(t["template"], t["licence"], t["at_edge"], norm, w, weight[w] / norm) for w in t["words"]]
    shares = spark.createDataFrame(rows, "template int, licence string, at_edge boolean, norm double, word string, share double")
    rarity = spark.createDataFrame(list(weight.items()), "word string, weight double")
    # A word that no template has weighs as much as the rarest that one has.
    weighed = save(words.join(F.broadcast(rarity), "word", "left").fillna(max(weight.values()), ["weight"]), "words")
    length = weighed.groupBy("place").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    matched = (
        weighed.join(F.broadcast(shares), "word").where("edge or not at_edge")
        .groupBy("path", "place", "template", "licence", "norm").agg(F.sum(F.col("weight") * F.col("share")).alias("product"))
        .join(length, "place").withColumn("similarity", F.round(F.col("product") / F.col("length"), 6)).where(F.col("similarity") >= SIMILAR))
    # Squared weight of the words in both, less that of the words in only one of them.
    agreement = F.round(3 * F.col("product") * F.col("norm") - F.pow("norm", F.lit(2)) - F.pow("length", F.lit(2)), 6)
    best = F.max(F.struct(agreement, (-F.col("template")).alias("order"), "licence", "similarity"))
    return matched.groupBy("path").agg(best.alias("best")).select("path", "best.licence", "best.similarity")


def scan_licences(files: DataFrame) -> DataFrame:
    """The licence that applies to every row of ``files`` (path, text).

    Returns path, own_licence and similarity (null without a notice of its own), licence (its own,
    or that of the nearest directory above with a licence file that has one) and licence_path (the
    file it comes from). Of several licence files in a directory the first by name counts. Rows
    that repeat a path share the best notice among them. A null path, or a null or empty text, has
    no notice; a null path inherits nothing.
    """
    own = save(own_licences(files.select("path", "text").where("path is not null")), "own")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    first = Window.partitionBy("folder").orderBy("path")
    speaking = save(own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENCE_FILES))
                    .withColumn("folder", folder).withColumn("rank", F.row_number().over(first)).where("rank = 1")
                    .select("folder", F.struct("licence", "path").alias("source")), "speaking")
    above = F.expr("""transform(sequence(0, size(split(inner, '/'))),
                                n -> struct(n as depth, array_join(slice(split(inner, '/'), 1, n), '/') as folder))""")
    folders = files.where("path is not null").select(folder.alias("inner")).distinct()
    nearest = (folders.select("inner", F.inline(above)).join(speaking, "folder").groupBy("inner")
               .agg(F.max_by("source", "depth").alias("source")))
    own = own.select(F.col("path").alias("own_path"), F.col("licence").alias("own_licence"), "similarity")
    return (files.select("path", folder.alias("folder"))
            .join(own, F.col("path") == F.col("own_path"), "left")
            .join(nearest, F.col("folder") == F.col("inner"), "left")
            .select("path", "own_licence", "similarity", F.coalesce("own_licence", "source.licence").alias("licence"),
                    F.coalesce("own_path", "source.path").alias("licence_path")))
