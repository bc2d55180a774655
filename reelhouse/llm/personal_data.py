"""Personal data in texts: fixed patterns, and a sequence model for what they miss.

The patterns find e-mail and IP addresses, card and phone numbers in their usual form. A linear
chain over word shapes, trained from a small labelled table, adds those written otherwise, such as
``ann dot lee at example dot org`` or a phone number without a country code.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import tokens
from reelhouse.llm.crf import Crf, word_features
from reelhouse.llm.tables import table

KINDS = ["email", "ip", "card", "phone"]
#: Longer lines are decoded in parts that start every so many words and share some with the next.
PART_WORDS, SHARED_WORDS = 128, 64
#: A contact counts only where it is this far from a cut; one of up to 32 words is so in some part.
EDGE_WORDS = SHARED_WORDS // 4
MOST_CONTACT_WORDS = 12
#: Words that the labelled table uses less often count by their shape only, so names and hosts are not learned by heart.
FEWEST_USES = 4

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGITS = re.compile(r"[0-9]")
_NUMBER = re.compile(r"(?<![+(])[+(]*+[0-9](?:.*[0-9])?", re.S)
#: Only matched from the start: a search would go through a text without a dot again from every place.
_SPELLED = re.compile(r".*(?:\.|\bdot\b\W*)\w[\w-]*", re.S | re.I)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each @ sign; this looks at no character twice, however long the text."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything in its usual form, by kind and place."""
    out = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text) if "." in text else ():
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            out.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                out.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGITS.findall(m[0])) <= 15:
            out.append((3, *m.span()))
    return out


def contact_in(kind: int, text: str) -> tuple[int, int] | None:
    """Where in a span that the model found the contact lies, without words before or after it.

    An address ends with the name after its last dot, a number with its last digit. None if the span
    lacks what its kind needs (enough digits, or an at and a dot) or has more words than any contact.
    """
    m = _NUMBER.search(text) if kind else _SPELLED.match(text)
    if not m or len(m[0].split()) > MOST_CONTACT_WORDS:
        return None
    if kind:
        least, most = ((4, 12), (13, 19), (8, 15))[kind - 1]
        return m.span() if least <= len(_DIGITS.findall(m[0])) <= most else None
    return m.span() if re.search(r"@|\bat\b", m[0], re.I) else None


def read_labelled(lines: list[str]) -> tuple[list[list[str]], list[list[int]]]:
    """Words and labels of lines that mark spans as ``[kind:words]``."""
    sentences, labels = [], []
    for line in lines:
        words, marks = [], []
        for kind, span, plain in re.findall(rf"\[({'|'.join(KINDS)}):((?:[^\[\]]|\[[^\]]*\])*)\]|(\S+)", line):
            new = (span or plain).split()
            first = 1 + 2 * KINDS.index(kind) if kind else 0
            words += new
            marks += [first + (i > 0) if kind else 0 for i in range(len(new))]
        if words:
            sentences.append(words)
            labels.append(marks)
    return sentences, labels


def train(lines: list[str]) -> Crf:
    """A model with a first-word and a further-word label for each kind, and 0 for plain text."""
    sentences, labels = read_labelled(lines)
    t = tokens.texts(pa.array([" ".join(words) for words in sentences]))
    w = tokens.words(t)
    at = np.arange(max(map(len, sentences)))
    real = at < np.diff(w.bounds)[:, None]
    gold = np.zeros(real.shape, np.int64)
    gold[real] = np.concatenate(labels)
    features = word_features(t, w)
    _, number, times = np.unique(features[:, 0], return_inverse=True, return_counts=True)
    rare = times[number] < FEWEST_USES
    features[rare, 0] = features[rare, 1]
    model = Crf(1 + 2 * len(KINDS))
    model.fit(features, np.where(real, w.bounds[:-1, None] + at, -1), gold)
    for k in range(len(KINDS)):
        allowed = [1 + 2 * k, 2 + 2 * k]
        model.next[[i for i in range(model.labels) if i not in allowed], 2 + 2 * k] = -1e4
    return model


def labelled_lines() -> list[str]:
    """The small labelled table that comes with the library; all its contacts are invented."""
    return (Path(__file__).parent / "labelled_contacts.txt").read_text().splitlines()


def _model_spans(t: tokens.Texts, model: Crf) -> list[tuple[int, int, int]]:
    """(kind, first byte, end) of the runs of words that the model labels."""
    w, lines = tokens.words(t), tokens.words(t, b"\n")
    if not len(w.starts):
        return []
    _, first, number = np.unique(tokens.word_hashes(t, w, lower=False), return_index=True, return_inverse=True)
    scored = model.word_scores(word_features(t, w)[first])
    begin = np.searchsorted(w.starts, lines.starts)
    size = np.searchsorted(w.starts, lines.ends) - begin
    parts = np.where(size > 0, np.maximum(-(-(size - SHARED_WORDS) // PART_WORDS), 1), 0)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    rest = np.repeat(size, parts) - nth * PART_WORDS
    begin, size = np.repeat(begin, parts) + nth * PART_WORDS, np.minimum(rest, PART_WORDS + SHARED_WORDS)
    least, most = np.where(nth > 0, EDGE_WORDS, 0), np.where(rest > size, size - EDGE_WORDS, size)
    order, found, i = np.argsort(size, kind="stable"), [], 0
    while i < len(order):
        rows = order[i : i + max(1, 1 << 14 >> int(size[order[i]]).bit_length())]
        at = begin[rows, None] + np.arange(size[rows].max())
        inside = at < (begin + size)[rows, None]
        label = model.decode(model.scores(scored, np.where(inside, number[np.minimum(at, len(number) - 1)], -1)))
        for r, c in np.argwhere(inside & (label % 2 == 1)):
            end = c + 1
            while end < label.shape[1] and inside[r, end] and label[r, end] == label[r, c] + 1:
                end += 1
            if c >= least[rows[r]] and end <= most[rows[r]]:
                found.append(((int(label[r, c]) - 1) // 2, int(w.starts[at[r, c]]), int(w.ends[at[r, end - 1]])))
        i += len(rows)
    return _apart(found)


def _apart(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The spans by place, without those that overlap an earlier or longer one: parts may share some."""
    out: list[tuple[int, int, int]] = []
    for span in sorted(spans, key=lambda s: (s[1], -s[2])):
        if not out or span[1] >= out[-1][2]:
            out.append(span)
    return out


def _search(broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast.value
        for batch in batches:
            for part in tokens.pieces(batch, "text"):
                t = tokens.texts(part.column("text"))
                base = [pattern_spans(x or "") for x in part.column("text").to_pylist()]
                added: list[list] = [[] for _ in base]
                if spans := _model_spans(t, model):
                    points = np.concatenate([[0], np.cumsum((t.data & 0xC0) != 0x80)])
                    for kind, a, b in spans:
                        i = int(np.searchsorted(t.offsets, a, "right")) - 1
                        within = contact_in(kind, t.data[a:b].tobytes().decode("utf-8", "replace"))
                        if within is None:
                            continue
                        a, b = (int(points[a] - points[t.offsets[i]]) + x for x in within)
                        if all(b <= s or a >= e for _, s, e in base[i]):
                            added[i].append((kind, a, b))
                kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
                columns = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in sorted(x)] for x in y], kind)
                           for y in (base, added)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "base", "added"])

    return search


def find_personal_data(docs: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """Spans of personal data in every text of ``docs`` (doc_id, text).

    Returns doc_id, ``base`` (spans of the patterns) and ``added`` (spans of the model that touch
    none of them), each a list of kind (place in ``KINDS``), start and end in code points. Null
    and empty texts have no spans. ``labelled`` replaces the training lines of the library.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(labelled or labelled_lines()))
    spans = "array<struct<kind: int, start: long, end: long>>"
    return docs.select("doc_id", "text").mapInArrow(
        _search(model), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, base {spans}, added {spans}")


def _joined(spans: str) -> str:
    names = ", ".join(f"'{k}'" for k in KINDS)
    return f"array_join(transform({spans}, s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')"


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents under ``root``: counts of each kind's usual form, a checksum
    of those spans, and all spans as ``kind:start:end``."""
    found = find_personal_data(table(spark, root, "documents"))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = {k})) as long)").alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.expr(f"sha2({_joined('base')}, 256)").alias("base_sha256"),
                        F.expr(_joined("array_sort(concat(base, added))")).alias("spans"))
