"""Quality rules for texts: simple counts, and perplexity bands of a language model.

Every language has a model of its own, with modified Kneser-Ney smoothing on two levels. Words are
predicted from the word before, or from the two before where the last one is frequent. What the
corpus has not shown falls back to the letters of the word, each predicted from the three before.

The letter model has at most 32**4 n-grams of 32 classes of symbols, so every task gets it whole.
The word n-grams grow with the corpus and stay partitioned by their context: tasks send the words of
their texts to the partitions, which count them and send back one sum for each text. Languages too
rare for a model of their own share one, which bounds the number of letter models.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import tokens
from reelhouse.llm.tables import save, table

FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
#: The band reaches this many interquartile ranges beyond the quartiles of a language.
BAND_RANGES = 4.0
#: It reaches at least this many standard errors of a text's own mean, which are larger in short texts.
BAND_ERRORS = 3.0
#: Words in a likely order gain from their context. A text's mean gain may lie below 0 by this, divided by
#: the root of its number of words: two standard errors, if the gain of a word varies by about 1.
GAIN_ERRORS = 2.0
ORDER, CLASSES = 4, 32
#: A language with at least this share of all letters has its own model.
OWN_MODEL_SHARE = 1 / 32
#: Languages counted at a time by a task, 8 MB each.
_OPEN_COUNTS = 16
#: Words that one partition of the word n-grams holds on average.
PARTITION_WORDS = 5_000_000
#: A word with at least this share of all words, which fills a sixteenth of a partition or more, is a
#: context only together with the word before it, so no context gathers a large part of the corpus.
FREQUENT_SHARE = 1 / 1024
#: Bytes of text whose words are sent together.
_SENT_BYTES = 16 << 20

_SYMBOLS = b"#*$%&|<>"
#: 0 marks the edge of a word, 1 to 26 letters, 27 other ASCII, 28 to 31 parts of other letters.
_CLASS = np.full(256, 27, np.int64)
_CLASS[97:123] = _CLASS[65:91] = np.arange(1, 27)
_CLASS[128:] = 28 + np.arange(128) % 4


def _ngrams(t: tokens.Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each symbol of each word, its end mark included, and word bounds."""
    size = ends - starts + 1
    bounds = np.concatenate([[0], np.cumsum(size)])
    within = np.arange(bounds[-1]) - np.repeat(bounds[:-1], size)
    data = np.append(_CLASS[t.data], 0)
    at = within + np.repeat(starts, size)
    symbol = np.where(within < np.repeat(size - 1, size), data[at], 0)
    code = symbol.copy()
    for k in range(1, ORDER):
        code[k:] += np.where(within[k:] >= k, symbol[:-k], 0) * CLASSES**k
    return code, bounds


def _by_kind(hashes: np.ndarray, w: tokens.Words, kind: np.ndarray) -> np.ndarray:
    """Word hashes that differ between texts of different kinds."""
    return hashes ^ np.repeat(tokens.mix(kind.astype(np.uint64)), np.diff(w.bounds))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letter n-grams by language, and the words (by hash) that are frequent in some part of the texts."""
    totals: dict[str | None, np.ndarray] = {}

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.nulls(len(seen), pa.int64()),
                 pa.array(total[seen])], ["lang", "ngram", "word", "n"])
        totals.clear()

    for batch in batches:
        for part in tokens.pieces(batch, "text"):
            t = tokens.texts(part.column("text"))
            w = tokens.words(t)
            if not len(w.starts):
                continue
            names = part.column("lang").dictionary_encode(null_encoding="encode")
            kind = names.indices.to_numpy(zero_copy_only=False)
            hashes = tokens.word_hashes(t, w)
            _, first, counts = np.unique(_by_kind(hashes, w, kind), return_index=True, return_counts=True)
            often = counts >= max(2, len(hashes) * FREQUENT_SHARE / 8)
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(often.sum(), pa.string()), pa.nulls(often.sum(), pa.int64()),
                 pa.array(hashes[first[often]].view(np.int64)), pa.array(counts[often])], ["lang", "ngram", "word", "n"])
            code, bounds = _ngrams(t, w.starts[first], w.ends[first])
            times, of = (np.repeat(x, np.diff(bounds)) for x in (counts, np.repeat(kind, np.diff(w.bounds))[first]))
            for i in np.unique(of):
                lang = names.dictionary[int(i)].as_py()
                if lang not in totals:
                    if len(totals) == _OPEN_COUNTS:
                        yield from counted()
                    totals[lang] = np.zeros(CLASSES**ORDER, np.int64)
                mine = of == i
                totals[lang] += np.bincount(code[mine], times[mine], CLASSES**ORDER).astype(np.int64)
    yield from counted()


class Model(NamedTuple):
    """Log-probabilities: of seen n-grams of each order, and the weights of contexts to back off."""

    ngrams: list[np.ndarray]
    logs: list[np.ndarray]
    contexts: list[np.ndarray]
    weights: list[np.ndarray]

    def log_probability(self, code: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each n-gram's last symbol after those before it."""
        out, left = np.zeros(len(code)), np.arange(len(code))
        for order in range(ORDER, 0, -1):
            short = code[left] % CLASSES**order
            at, found = _find(self.ngrams[order - 1], short)
            out[left[found]] += self.logs[order - 1][at[found]]
            left, short = left[~found], short[~found]
            at, found = _find(self.contexts[order - 1], short // CLASSES)
            out[left[found]] += self.weights[order - 1][at[found]]
        out[left] -= np.log(CLASSES)
        return out


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return at, values[at] == wanted


def _discounts(count: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney smoothing takes from n-grams seen never, once, twice and more often."""
    seen = [max(1, int((count == c).sum())) for c in (1, 2, 3, 4)]
    y = seen[0] / (seen[0] + 2 * seen[1])
    return np.clip([0, *(c - (c + 1) * y * seen[c] / seen[c - 1] for c in (1, 2, 3))], 0, [0, 0.99, 1.9, 2.9])


def kneser_ney(ngram: np.ndarray, n: np.ndarray) -> Model:
    """Modified Kneser-Ney model of counted n-grams of the highest order.

    Lower orders count how many different symbols stand before an n-gram. Discounts follow from
    the numbers of n-grams seen once to four times.
    """
    order = np.argsort(ngram)
    levels = [(ngram[order], n[order])]
    for k in range(ORDER - 1, 0, -1):
        levels.append(np.unique(levels[-1][0] % CLASSES**k, return_counts=True))
    out = Model([], [], [], [])
    for grams, count in levels[::-1]:
        less = _discounts(count)[np.minimum(count, 3)]
        contexts, at = np.unique(grams // CLASSES, return_inverse=True)
        total = np.bincount(at, count)
        weight = np.maximum(np.bincount(at, less) / np.maximum(total, 1), 1e-9)
        shorter = np.full(len(grams), 1 / CLASSES)
        if out.ngrams:
            suffix = grams % CLASSES ** len(out.ngrams)
            shorter = np.exp(out.logs[-1][np.searchsorted(out.ngrams[-1], suffix)])
        out.ngrams.append(grams)
        out.logs.append(np.log((count - less) / total[at] + weight[at] * shorter))
        out.contexts.append(contexts)
        out.weights.append(np.log(weight))
    return out


def context_gains(context: np.ndarray, word: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """How much each word's context adds to its log-probability by ``letters`` alone.

    All occurrences of a context are given (32-bit numbers). An occurrence is judged by the others: it
    does not count for itself, or every text would make its own word order likely.
    """
    _, first, at, count = np.unique(context.astype(np.uint64) << np.uint64(32) | word,
                                    return_index=True, return_inverse=True, return_counts=True)
    # With few n-grams a later discount may come out as 0, which would make any other word impossible.
    discount = np.maximum.accumulate(_discounts(count))
    starts = np.flatnonzero(np.append(True, np.diff(context[first].astype(np.int64)) != 0))
    size = np.diff(np.append(starts, len(first)))
    own, rest = discount[np.minimum(count, 3)], discount[np.minimum(count - 1, 3)]
    total = np.repeat(np.add.reduceat(count, starts), size) - 1
    spare = np.repeat(np.add.reduceat(own, starts), size) - own + rest
    with np.errstate(divide="ignore"):
        gain = (np.logaddexp(np.log(count - 1 - rest) - letters[first], np.log(spare))
                - np.log(np.maximum(total, 1)))
    return np.where(total > 0, gain, 0)[at]


class Models(NamedTuple):
    """A letter model for each of ``languages``, and after them one that all other languages share.

    ``frequent`` has the sorted hashes of frequent words; the word n-grams take ``partitions`` parts.
    """

    languages: list[str | None]
    models: list[Model]
    frequent: np.ndarray
    partitions: int

    def of(self, langs: pa.Array) -> np.ndarray:
        """The position of the model for each language."""
        place = {lang: i for i, lang in enumerate(self.languages)}
        return np.array([place.get(lang, len(place)) for lang in langs.to_pylist()], np.int64)


def fit_models(docs: DataFrame) -> Models:
    """Letter models of ``docs`` (text, lang). The driver gets at most 33 models' n-grams, never texts."""
    counts = save(docs.select("text", F.col("lang").cast("string").alias("lang"))
                  .mapInArrow(_count, "lang string, ngram long, word long, n long")
                  .groupBy("lang", "ngram", "word").agg(F.sum("n").alias("n")), "ngrams")
    ngrams = counts.where("word is null")
    words = ngrams.where(F.col("ngram") % CLASSES == 0).agg(F.sum("n")).first()[0] or 0
    least = max(words * FREQUENT_SHARE, PARTITION_WORDS / 16)
    frequent = counts.where(F.col("word").isNotNull() & (F.col("n") >= least)).select("word").toArrow()
    total = ngrams.agg(F.sum("n")).first()[0] or 0
    common = (ngrams.groupBy("lang").agg(F.sum("n").alias("n")).where(F.col("n") >= total * OWN_MODEL_SHARE)
              .orderBy("lang").collect())
    languages = [r["lang"] for r in common]
    model = F.lit(len(languages))
    for i, lang in enumerate(languages):
        model = F.when(F.col("lang").eqNullSafe(F.lit(lang)), i).otherwise(model)
    counts = ngrams.groupBy(model.alias("model"), "ngram").agg(F.sum("n").alias("n")).toArrow()
    of, ngram, n = (counts.column(c).to_numpy() for c in ("model", "ngram", "n"))
    return Models(languages, [kneser_ney(ngram[of == i], n[of == i]) for i in range(len(languages) + 1)],
                  np.sort(frequent.column("word").to_numpy().view(np.uint64)), 1 + words // PARTITION_WORDS)


def _repeats(h: np.ndarray, bounds: np.ndarray, texts: int) -> np.ndarray:
    """Whether each hash occurs twice or more within its own text."""
    out = np.zeros(len(h), bool)
    for a, b in zip(bounds[:texts], bounds[1:], strict=True):
        if b - a > 1:
            order = np.argsort(h[a:b])
            same = h[a:b][order][1:] == h[a:b][order][:-1]
            out[a:b][order] = np.append(same, False) | np.append(False, same)
    return out


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with equal bytes of all numbers side by side."""
    planes = numbers.astype(np.uint32).view(np.uint8).reshape(-1, 4).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    data = pa.CompressedInputStream(pa.BufferReader(packed.as_buffer()), "zstd").read()
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.uint32).ravel()


class Sequence(NamedTuple):
    """Words of consecutive texts: hashes, contexts, log-probabilities by letters, and their texts."""

    words: np.ndarray
    contexts: np.ndarray
    letters: np.ndarray
    texts: np.ndarray


def _contexts(hashes: np.ndarray, by_kind: np.ndarray, w: tokens.Words, frequent: np.ndarray) -> np.ndarray:
    """A hash of what stands before each word: one word, or two if the nearer one is frequent."""
    heads = w.bounds[:-1][np.diff(w.bounds) > 0]
    often = np.append(False, np.isin(hashes[:-1], frequent))
    one = np.append(np.uint64(0), by_kind[:-1])
    one[heads], often[heads] = 0, False
    two = np.append(np.uint64(0), one[:-1])
    # The salt of the text's kind, which the start of a text lacks.
    salt = hashes ^ by_kind
    return tokens.mix(one + np.where(often, tokens.mix(two + np.uint64(1)), np.uint64(0)) + salt)


def _sent(piece: int, measures: pa.RecordBatch, s: Sequence, partitions: int) -> pa.RecordBatch:
    """One row for each partition of the word n-grams, with the words whose contexts belong to it.

    Distinct contexts and words are listed once. Within a text the order no longer matters, so sorted
    contexts save space. 28 bits tell the contexts of a partition apart, 26 the words after a context.
    One row also carries the measures of the texts.
    """
    part, context, word = s.contexts % np.uint64(partitions), s.contexts >> np.uint64(36), s.words >> np.uint64(38)
    order = np.lexsort((context, s.texts, part))
    bounds = np.searchsorted(part[order], np.arange(partitions + 1, dtype=np.uint64))
    columns: list[list[bytes]] = [[] for _ in range(6)]
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        mine = order[a:b]
        contexts, of_context = np.unique(context[mine], return_inverse=True)
        words, first, of_word = np.unique(word[mine], return_index=True, return_inverse=True)
        for column, numbers in zip(columns, (
                np.bincount(s.texts[mine], minlength=measures.num_rows), np.diff(contexts, prepend=np.uint64(0)),
                np.diff(of_context, prepend=0), words - np.append(np.uint64(0), words[:-1]), of_word,
                np.rint(-4 * s.letters[mine][first])), strict=True):
            column.append(_packed(numbers))
    carrier = piece % partitions
    ends = np.where(np.arange(partitions + 1) > carrier, measures.num_rows, 0)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(partitions, piece)), pa.array(np.arange(partitions)), *(pa.array(c, pa.binary()) for c in columns),
         pa.ListArray.from_arrays(pa.array(ends, pa.int32()), measures.to_struct_array())],
        ["piece", "part", *_SENT, "measures"])


_SENT = ["sizes", "contexts", "of_context", "words", "of_word", "letters"]


def _judge_order(sent: pa.Table) -> pa.Table:
    """The gains from context of all words of one partition, summed for each text."""
    columns = []
    for row in zip(*(sent.column(c) for c in _SENT), strict=True):
        sizes, contexts, of_context, words, of_word, letters = map(_unpacked, row)
        columns.append((sizes, np.cumsum(contexts, dtype=np.uint32)[np.cumsum(of_context, dtype=np.uint32)],
                        np.cumsum(words, dtype=np.uint32)[of_word], (letters / np.float32(-4))[of_word]))
    ends = np.cumsum([len(c[0]) for c in columns])
    sizes, contexts, words, letters = (np.concatenate(c) for c in zip(*columns, strict=True))
    del columns
    gains = context_gains(contexts, words, letters) if len(words) else np.zeros(0)
    sums = np.bincount(np.repeat(np.arange(len(sizes)), sizes), gains, len(sizes)).astype(np.float32)
    return pa.table({"piece": sent.column("piece"), "gains": pa.ListArray.from_arrays(
        pa.array(np.append(0, ends), pa.int32()), pa.array(sums)), "measures": sent.column("measures")})


def _add_up(judged: pa.Table) -> pa.Table:
    """The measures of each text of a piece with the sum of its gains over all partitions."""
    gains = np.sum([g.values.to_numpy() for g in judged.column("gains")], axis=0, dtype=np.float64)
    measures = pa.Table.from_struct_array(judged.column("measures").combine_chunks().flatten())
    return measures.append_column("gain", pa.array(gains))


def _measure(broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, piece = broadcast.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for large in tokens.pieces(batch, "text", _SENT_BYTES):
                measured, read, before = [], [], 0
                for part in tokens.pieces(large, "text"):
                    measures, s = _measures(part, models)
                    measured.append(measures)
                    read.append(s._replace(texts=s.texts + before))
                    before += part.num_rows
                yield _sent(piece, pa.Table.from_batches(measured).combine_chunks().to_batches()[0],
                            Sequence(*map(np.concatenate, zip(*read, strict=True))), models.partitions)
                piece += 1

    return measure


def _measures(part: pa.RecordBatch, models: Models) -> tuple[pa.RecordBatch, Sequence]:
    """Counts and letter perplexity of each text, and the words of the texts that pass the base rules."""
    t, n = tokens.texts(part.column("text")), part.num_rows
    w, lines = tokens.words(t), tokens.words(t, b"\n")

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])

    filled = np.searchsorted(w.starts, lines.ends) > np.searchsorted(w.starts, lines.starts)
    line_bounds = np.concatenate([[0], np.cumsum(filled)])[lines.bounds]
    line_hash = tokens.word_hashes(t, lines, lower=False)[filled]
    again = np.zeros(len(line_hash), bool)
    for a, b in zip(line_bounds[:-1], line_bounds[1:], strict=True):
        if b - a > 1:
            again[a:b] = True
            again[a + np.unique(line_hash[a:b], return_index=True)[1]] = False

    hashes = tokens.word_hashes(t, w)
    windows, window_bounds = tokens.window_hashes(tokens.word_hashes(t, w, lower=False), w.bounds, REPEAT_WINDOW)
    repeated = np.flatnonzero(_repeats(windows, window_bounds, n))
    owner = np.searchsorted(window_bounds, repeated, "right") - 1
    first = repeated - window_bounds[owner] + w.bounds[owner]
    cover = np.cumsum(np.bincount(first, minlength=len(w.starts) + REPEAT_WINDOW + 1)
                      - np.bincount(first + REPEAT_WINDOW, minlength=len(w.starts) + REPEAT_WINDOW + 1)) > 0

    symbol, inside = np.zeros(256, bool), np.ones(256, bool)
    symbol[list(_SYMBOLS)] = True
    inside[list(tokens.WHITESPACE)] = inside[128:192] = False
    n_words, n_repeated = np.diff(w.bounds), per_text(cover[: len(w.starts)], w.bounds)
    failed = (n_words < FEWEST_WORDS) | (100 * n_repeated > MOST_REPEATED_PERCENT * n_words)
    log, variance, read = np.zeros((3, n))
    words = Sequence(hashes, hashes, np.zeros(0), np.zeros(0, np.int64))
    if len(w.starts):
        kind, texts = models.of(part.column("lang")), np.repeat(np.arange(n), n_words)
        by_kind = _by_kind(hashes, w, kind)
        _, distinct, inverse = np.unique(by_kind, return_index=True, return_inverse=True)
        code, bounds = _ngrams(t, w.starts[distinct], w.ends[distinct])
        of, likely = np.repeat(kind[texts[distinct]], np.diff(bounds)), np.zeros(len(code))
        for i in np.unique(of):
            likely[of == i] = models.models[i].log_probability(code[of == i])
        both = np.stack([np.add.reduceat(likely, bounds[:-1]), np.diff(bounds)])[:, inverse]
        read = np.bincount(texts, both[1], n)
        log = -np.bincount(texts, both[0], n) / np.maximum(read, 1)
        variance = np.bincount(texts, (both[0] + log[texts] * both[1]) ** 2, n) / np.maximum(read, 1)
        judged = ~failed[texts]
        words = Sequence(*(x[judged] for x in (by_kind, _contexts(hashes, by_kind, w, models.frequent), both[0], texts)))
    measures = pa.RecordBatch.from_arrays(
        [part.column("doc_id"), part.column("lang"), pa.array(n_words, pa.int64()),
         pa.array(per_text(inside[t.data], t.offsets)), pa.array(per_text(symbol[t.data], t.offsets)),
         pa.array(per_text(again, line_bounds)), pa.array(n_repeated), pa.array(failed), pa.array(log),
         pa.array(variance), pa.array(read, pa.float64())],
        ["doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
         "letter_perplexity", "variance", "n_read"])
    return measures, words


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, perplexity and a verdict for every row of ``docs`` (doc_id, text, lang).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under
    ten words, or over a fifth of them in repeated five-word windows), kept, log_perplexity (per
    letter, by the model of the text's language) and context_gain (the part of a word's mean
    log-probability that comes from the words before it). Texts that fail the base rules neither
    teach the word model nor gain from it.

    A document that passes is kept if its words look like its language and stand in a likely order:
    its log-perplexity by letters alone lies within the language's band, and its words are not clearly
    less likely after one another than alone. The band is the quartiles of the documents that pass, widened on either
    side by four times their distance or by three standard errors of the text's mean, whichever is
    more. The error follows from the text's length and from how much words differ in the language, so
    short texts have more room. Null is a language of its own. A null text has no words and fails. An
    empty table gives an empty result.
    """
    spark = docs.sparkSession
    fields = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, n_words long, word_chars long, "
              "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, letter_perplexity double, "
              "variance double, n_read double")
    packed = ", ".join(f"{c} binary" for c in _SENT)
    measured = save(
        docs.select("doc_id", F.col("lang").cast("string").alias("lang"), "text")
        .mapInArrow(_measure(spark.sparkContext.broadcast(fit_models(docs))),
                    f"piece long, part long, {packed}, measures array<struct<{fields}>>")
        .groupBy("part").applyInArrow(_judge_order, f"piece long, gains array<float>, measures array<struct<{fields}>>")
        .groupBy("piece").applyInArrow(_add_up, f"{fields}, gain double")
        .withColumn("context_gain", F.expr("gain / greatest(n_words, 1)")), "measured")
    bands = save(
        measured.where("not base_failed").groupBy("lang")
        .agg(F.percentile_approx("letter_perplexity", [0.25, 0.75], 1000).alias("q"),
             F.percentile_approx("variance", 0.5, 1000).alias("usual"))
        .select(F.col("lang").alias("band"), F.expr("q[0]").alias("low"), F.expr("q[1]").alias("high"), "usual"),
        "bands")
    # Spark may divide before it looks at base_failed, also for texts without words.
    reach = f"greatest({BAND_RANGES} * (high - low), {BAND_ERRORS} * sqrt(usual / greatest(n_read, 1)))"
    return (measured.join(bands, F.expr("lang <=> band"), "left")
            .withColumn("kept", F.expr(
                f"not base_failed and letter_perplexity between low - {reach} and high + {reach} "
                f"and context_gain >= -{GAIN_ERRORS} / sqrt(greatest(n_words, 1))"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.coalesce("kept", F.lit(False)).alias("kept"),
                    F.expr("letter_perplexity - gain / greatest(n_read, 1)").alias("log_perplexity"), "context_gain"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdicts for all documents under ``root``."""
    return judge_quality(table(spark, root, "documents"))
