"""Exact copies, the filter audit and importance resampling against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from reelhouse.llm import exact_copies, filter_audit, importance

LONG = "word " * 30000
ODD = [(None, None), (None, "a b"), (7, ""), (7, " \t\n"), (8, "é" * 40), (8, "é" * 40), (9, LONG), (10, LONG), (11, LONG[:-1] + "x")]


def prose(seed: int, n: int, letters: str = "abcdefgh") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice(letters) for _ in range(r.randint(1, 9))) for _ in range(n))


def test_exact_copies_match_a_dictionary_of_texts(spark, documents):
    rows = [*ODD, *((100 + i, prose(i % 7, 300) + str(i % 3)) for i in range(60)), *((200 + i, prose(3, 9)) for i in range(300))]
    rows += [(600 + i, prose(1, 2000)[: 6000 + i // 2]) for i in range(8)]
    size, top = Counter(t or "" for _, t in rows), {}
    for i, t in rows:
        top[t or ""] = max(top.get(t or "", -1), -1 if i is None else i)
    docs = documents(rows).selectExpr("*", "text as body", "'x' as kept", "'x' as rest")
    got = exact_copies.copy_groups(docs).collect()
    assert len(got) == len(rows)
    assert Counter((r["doc_id"], r["body"], r["keep_id"], r["group_size"], r["kept"], r["rest"]) for r in got) == Counter(
        (i, t, None if top[t or ""] < 0 else top[t or ""], size[t or ""], top[t or ""] == (-1 if i is None else i), "x") for i, t in rows)
    assert len({(r["text_group"], r["body"] or "") for r in got}) == len({r["text_group"] for r in got}) == len(size)
    kept = exact_copies.one_of_each_text(docs)
    assert kept.columns == docs.columns
    assert Counter(r["text"] or "" for r in kept.collect()) == Counter(set(size))


def test_exact_copies_of_an_empty_table(spark, documents):
    assert exact_copies.copy_groups(documents([])).count() == 0


def test_every_order_of_filters_matches_brute_force(spark):
    r = random.Random(5)
    rows = [(i, r.choice(["en", "de", None, ""]), r.choice([
        None, "", prose(i, 120), prose(i % 5, 110), prose(i, 120).upper(), prose(i, 99) + " #", "a b " * 60, "É" * 9 + "A", prose(i % 3, 130) + "|"]))
        for i in range(150)]
    marks = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 150, 2)] + [(None, 1, 1), (4, 1, 1)]
    good, toxic = ({i for i, *m in marks if m[k] == 1} for k in (0, 1))
    first: dict = {}
    for i, _, t in rows:
        first.setdefault(t or "", i)

    def fails(i: int, text: str) -> str:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), first[text] < i)
        return "".join(name for name, failed in zip("ABCDE", tests, strict=True) if failed)

    parts: dict = {}
    for i, lang, t in rows:
        parts.setdefault(lang or "", []).append((i, fails(i, t or "")))
    want, shares = {}, Counter()
    for part, members in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, f in enumerate(order, 1):
                gone = [i for i, failed in left if f in failed]
                left = [m for m in left if f not in m[1]]
                want[part, order, step] = (len(left), len(gone), sum(f in m[1] for m in members) - len(gone),
                                           sum(m[1] == f for m in members), len(good & set(gone)), len(toxic & set(gone)))
                shares[part, f] += len(gone)
    docs = spark.createDataFrame([(i, lang, t, "x") for i, lang, t in rows], "doc_id long, lang string, text string, fails string")
    labels = spark.createDataFrame(marks, "doc_id long, quality int, toxic int")
    got = filter_audit.removal_audit(docs, labels).collect()
    assert {(r[0], r[1], r[2]): tuple(r[3:9]) for r in got} == want and len(got) == len(want)
    assert all(r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
    assert filter_audit.removal_audit(docs.limit(0), labels).count() == 0


def test_copies_without_ids_or_with_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (3, "a"), (3, "a"), (5, "a")], "doc_id long, text string").selectExpr("*", "null as lang")
    assert sorted((r["doc_id"] or 0, r["fails"] >> 4) for r in filter_audit.failures(docs).collect()) == [(0, 0), (3, 0), (3, 0), (5, 1)]


def test_importance_scores_match_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(importance, "HEAD", 40)
    rows = [*ODD[:7], (12, "Ünïcode-" + "x" * 40 + " A1"), *((100 + i, prose(i, 15 + i % 40, "aBc") + ", the Cat. sat") for i in range(80))]
    target = ["the cat sat on the mat " * 9, None, prose(1, 50, "abc")]

    def features(text: str | None) -> list[int]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return [zlib.crc32(" ".join(words[i : i + k]).encode()) % 10000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    s, t = Counter(b for _, x in rows for b in features(x)), Counter(b for x in target for b in features(x))
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in s}
    want = []
    for i, text in rows:
        f = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        want.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long = sorted((w for w in want if w[1] >= 57), key=lambda w: (-w[3], w[0]))
    for rank, w in enumerate(long[: 20 * len(long) // 100], 1):
        w[4] = rank
    docs, like = documents(rows), spark.createDataFrame([(x,) for x in target], "text string")
    got = importance.importance_scores(docs, like, percent=20)
    assert Counter(map(tuple, got.select("doc_id", "n_features", "weight", "score", "rank").collect())) == Counter(map(tuple, want))
    drawn = importance.draw_like(docs, like, percent=20)
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == {w[0] for w in want if w[4]}


@pytest.mark.parametrize("side", ["docs", "target"])
def test_importance_of_empty_tables(spark, documents, side):
    some, none = documents([(1, prose(1, 30)), (2, None)]), documents([])
    got = importance.importance_scores(none if side == "docs" else some, some if side == "docs" else none).collect()
    assert len(got) == (0 if side == "docs" else 2)
