"""Text operators against brute force, round trips and hand-written values, odd rows included.

All texts are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import (
    decontamination,
    licences,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    sharding,
    toxicity,
    web_archives,
)
from reelhouse.llm.gru import Bags, Network
from reelhouse.sources.files import fresh_dir

ODD = [(None, None), (None, "a b"), (7, ""), (7, " \t\n"), (8, "é" * 40), (8, "é" * 40), (9, "word " * 30000)]


def prose(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(n)]


def test_near_duplicates_match_brute_force(spark, documents):
    base, rows = prose(1, 120), list(ODD[4:])
    for i in range(60):
        words, r = list(base), random.Random(i)
        for _ in range(i % 8):
            words[r.randrange(len(words))] = f"new{i}"
        rows.append((100 + i, " ".join(words)))
    rows += [(500 + i, " ".join(prose(50 + i, 40))) for i in range(10)]

    def shingles(text: str) -> frozenset:
        w = text.split()
        return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))

    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    for _ in range(len(sets)):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[a]] == root[a] for a in root):
            break
    got = near_duplicates.near_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(sets[i]), root[i]) for i in sets}
    kept = near_duplicates.one_of_each_group(documents(rows)).collect()
    assert Counter(r["doc_id"] for r in kept) == Counter(set(root.values()))


def test_rows_without_words_stay_alone(spark, documents):
    got = near_duplicates.near_duplicates(documents(ODD[:4])).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["kept"]) for r in got) == [(0, 0, True), (0, 1, True), (7, 0, True), (7, 0, True)]


def test_phrases_match_brute_force_and_can_be_cut(spark, documents):
    long, short = prose(2, 14), prose(3, 3)
    rows = [*ODD, (1, "x " + " ".join(long).upper() + ", end"), (2, "-".join(short)), (3, " ".join(long[:9])),
            (4, " ".join(["x", *long[2:12], *short, "tail"]))]
    items = spark.createDataFrame([("b", " ".join(long)), ("a", " ".join(short)), ("c", None), (None, "")], "item_id string, text string")
    found = {r["doc_id"]: r for r in decontamination.contamination(documents(rows), items).collect()}
    assert {i: (r["n_hit"], r["n_items"]) for i, r in found.items() if r["contaminated"]} == {1: (14, 1), 2: (3, 1), 4: (13, 2)}
    assert found[4]["items_sha256"] == hashlib.sha256(b"a,b").hexdigest()
    cut = {r["doc_id"]: r["text"] for r in decontamination.without_phrases(documents(rows), items).collect()}
    assert cut[1] == "x , end" and cut[4] == "x  tail" and cut[3] == rows[-2][1]


def test_archives_round_trip_in_small_ranges(spark):
    pages = [(3, "http://a/é x", "<p>é</p>"), (5, None, "<p>é</p>"), (5, "u", "<p>é</p>"), (6, "v", None), (None, "w", "z" * 200000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    archives = web_archives.write_archives(df, fresh_dir(spark, "warc"))
    whole, parts = (web_archives.read_archives(archives, n).collect() for n in (1 << 20, 64))
    assert sorted(map(str, whole)) == sorted(map(str, parts))
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    same = [r for r in whole if r["payload_digest"] == digest]
    assert Counter(r["record_type"] for r in same) == {"response": 1, "revisit": 2}
    assert all(r["payload_bytes"] == 9 for r in same) and max(r["payload_bytes"] for r in whole) == 200000


def test_network_gradients_match_differences():
    net = Network(6, 4, 3)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    bags, windows, target = Bags(np.array([1, 2, 3, 0, 4, 5]), np.array([0, 2, 3, 4, 6])), np.array([[0, 1, 2], [3, 1, -1]]), np.array([1, 0])

    def loss() -> float:
        x = net.logits(net.gates(bags.sums(net.p["E"])), windows)
        return float(np.mean(np.log1p(np.exp(x)) - target * x))

    for k, g in net.gradients(bags, windows, target).items():
        flat, i = net.p[k].reshape(-1), min(7, net.p[k].size - 1)
        start = flat[i]
        flat[i] = start + 1e-3
        up = loss()
        flat[i] = start - 1e-3
        assert abs((up - loss()) / 2e-3 - g.reshape(-1)[i]) < 1e-5
        flat[i] = start


def test_toxicity_on_held_out_texts(spark, documents):
    rows = [(i, " ".join(prose(i, 60) + (["vilest" + "abc"[i % 3]] if i % 3 == 0 else []) + prose(-i, 40))) for i in range(1, 400)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i, _ in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = documents(rows + ODD)
    scored = toxicity.with_toxicity(docs, toxicity.fit(docs, labels)).withColumn("held", toxicity.held_out()).collect()
    assert len(scored) == len(rows) + len(ODD) and all(0 <= r["score"] <= 1 for r in scored)
    held = [(r["score"] >= 0.5) == (r["doc_id"] % 3 == 0) for r in scored if r["held"] and r["doc_id"] not in (None, 7, 8, 9)]
    assert sum(held) >= 0.95 * len(held)


def test_shards_are_even_and_keep_equal_texts_together(spark, documents):
    rows = [(i, " ".join(prose(i, 1 + i % 50))) for i in range(3000)] + ODD
    got = sharding.shard_documents(documents(rows), 7).collect()
    sizes, slots = Counter(), {}
    for r in got:
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r["shard"] for r in got if r["doc_id"] == 8}) == 1
    others = sorted(sizes.values())[:-1]
    assert max(others) - min(others) < 100


def test_difference_places_every_item():
    sums = [np.array([int(x)]) for x in np.random.default_rng(1).integers(1, 1000, 200)]
    bins, total = sharding.difference(sums, 5)
    again = np.bincount([int(b[0]) for b in bins], [int(s[0]) for s in sums], 5)
    assert (again == total).all() and total.max() - total.min() <= 2


def test_mixture_nears_its_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 4 else "small") for i in range(8000)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), ("absent", 5.0)], "source string, weight double")
    count = {r["source"]: r["count"] for r in mixing.mix_sources(docs, weights).groupBy("source").count().collect()}
    assert set(count) == {"big", "small"} and all(abs(n - 4000) < 250 for n in count.values())


def test_repeated_passages_are_cut_once(spark, documents):
    passage = " ".join(prose(4, 60))
    rows = [(1, f"one\n{passage}\ntwo"), (2, f"{passage}\nthree"), (3, "one"), *ODD]
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_passages(documents(rows)).collect()}
    assert got[1] == (rows[0][1], 0) and got[2] == ("\nthree", 1) and got[3] == ("one", 0)


def test_passages_of_short_lines_are_cut_whole(spark, documents):
    rows, expected = [], {}
    for n in range(3, 11):
        for k in range(4):
            words = prose(100 * n + k, 60)
            passage = "\n".join(" ".join(words[60 * i // n : 60 * (i + 1) // n]) for i in range(n))
            before, after = (" ".join(prose(5000 + 100 * n + 10 * k + i, 8)) for i in (0, 1))
            i = 1000 * n + 10 * k
            rows += [(i, f"start {i}\n{passage}\nend {i}"), (i + 1, f"{before}\n{passage}\n{after}"),
                     (i + 2, passage.replace("\n", "\n\n", 1))]
            expected |= {i: (rows[-3][1], 0), i + 1: (f"{before}\n\n{after}", 1), i + 2: ("", 1)}
    short = "\n".join(" ".join(prose(i, 9)) for i in range(5))
    turn = "\n".join(["ten words that come again and again in this text"] * 12)
    rows += [(1, f"a\n{short}\nb"), (2, f"c\n{short}\nd"), (3, turn)]
    expected |= {1: (rows[-3][1], 0), 2: (rows[-2][1], 0), 3: (turn[: 5 * 49], 1)}
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_passages(documents(rows)).collect()}
    assert got == expected


def _without_repeats(texts: dict[int, str]) -> dict[int, str]:
    """What is left of ASCII texts, found by comparing every passage with every other."""
    found = []
    for i, text in texts.items():
        lines = [(m.start(), m.end(), len(m[0].split())) for m in re.finditer(r"[^\n]+", text) if m[0].split()]
        spans = set()
        for a in range(len(lines)):
            down = next((b for b in range(a, len(lines)) if sum(x[2] for x in lines[a : b + 1]) >= 50), None)
            up = next((b for b in range(a, -1, -1) if sum(x[2] for x in lines[b : a + 1]) >= 50), None)
            spans |= {(lines[a][0], lines[down][1])} if down is not None else set()
            spans |= {(lines[up][0], lines[a][1])} if up is not None else set()
        found += [(i, a, b, "\n".join(x for x in text[a:b].split("\n") if x.split())) for a, b in spans]
    first = {}
    for i, a, b, content in sorted(found):
        first.setdefault(content, (i, a, b))
    left = {}
    for i, text in texts.items():
        cut = [False] * len(text)
        for j, a, b, content in found:
            if j == i and not (first[content][0] == i and a < first[content][2]):
                cut[a:b] = [True] * (b - a)
        for k in range(1, len(text) - 1):
            cut[k] |= cut[k - 1] and cut[k + 1] and text[k] == "\n"
        left[i] = "".join(c for c, gone in zip(text, cut, strict=True) if not gone)
    return left


def test_repeated_passages_match_brute_force(spark, documents):
    r = random.Random(8)
    pool = [" ".join(prose(9000 + i, r.choice([1, 2, 6, 9, 15, 55]))) for i in range(40)]
    runs = [[r.choice(pool) for _ in range(r.randrange(1, 12))] for _ in range(12)]
    texts = {}
    for i in range(120):
        own = [" ".join(prose(20000 + 10 * i + k, r.randrange(1, 12))) for k in range(6)]
        lines = own[:3] + r.choice(runs) + own[3 : 3 + i % 3] + r.choice(runs)[i % 2 :] + own[5:]
        texts[i] = "\n".join(lines)
    got = {r["doc_id"]: r["text"] for r in line_dedup.remove_repeated_passages(documents(list(texts.items()))).collect()}
    expected = _without_repeats(texts)
    assert sum(expected[i] != texts[i] for i in texts) > 50
    assert got == expected


def test_usual_forms_and_others_are_found(spark, documents):
    text = "é a.b@c.de, 1.2.3.4 999.1.1.1, 4111 1111 1111 1111, +1 (736) 555-2678"
    assert personal_data.pattern_spans(text) == [(0, 2, 10), (1, 12, 19), (2, 31, 50), (3, 52, 69)]
    rows = [(1, text), (2, "é write to bob dot ray at example dot org today"), (3, "to. To.\nThe end"), *ODD]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(documents(rows)).collect()}
    assert len(got[1]["base"]) == 4 and not got[3]["added"]
    assert [(s["start"], s["end"]) for s in got[2]["added"]] == [(11, 41)]


def test_contacts_are_found_whole_anywhere_in_a_long_line(spark, documents):
    # The address is made up for this test.
    rows = [(n, " ".join(["plain"] * n + ["write to bob dot ray at example dot org today"] + ["plain"] * (400 - n)))
            for n in range(100, 340)]
    for r in personal_data.find_personal_data(documents(rows)).collect():
        start = 6 * r["doc_id"] + len("write to ")
        assert [(s["start"], s["end"]) for s in r["added"]] == [(start, start + len("bob dot ray at example dot org"))], r["doc_id"]


def test_long_spans_without_a_contact_are_read_once():
    began = time.process_time()
    assert personal_data.contact_in(0, "plain " * 40_000) is None
    assert personal_data.contact_in(3, "(" * 200_000) is None
    assert time.process_time() - began < 5


def test_contacts_with_new_names_in_new_sentences_are_found(spark, documents):
    # All contacts are made up for this test. None of their names, hosts and numbers is in the labelled table.
    r = random.Random(21)
    names, hosts = "mia noah olga pedro quentin rosa sven tara ugo vera".split(), "library bakery riverside northfield studio".split()
    before = ["please reach", "for tickets ask", "reply to", "you may also try", "bookings through", "my cousin uses"]
    after = ["if it rains", "before Friday", "for more details.", "when you arrive", ""]

    def digits(n: int) -> str:
        return "".join(r.choice("0123456789") for _ in range(n))

    def name() -> str:
        return r.choice(names)

    forms = [
        (0, lambda: f"{name()} at {r.choice(hosts)} dot {r.choice(['org', 'com', 'fr'])}"),
        (0, lambda: f"{name()} dot {name()} at {r.choice(hosts)} dot net"),
        (0, lambda: f"{name()} [at] {r.choice(hosts)} [dot] org"),
        (1, lambda: " dot ".join(str(r.randrange(256)) for _ in range(4))),
        (1, lambda: "[.]".join(str(r.randrange(256)) for _ in range(4))),
        (2, lambda: r.choice("./_").join(["4" + digits(3), digits(4), digits(4), digits(4)])),
        (3, lambda: f"({digits(3)}) {digits(3)}-{digits(4)}"),
        (3, lambda: f"{digits(3)}-{digits(3)}-{digits(4)}"),
        (3, lambda: f"0{digits(1)} {digits(2)} {digits(2)} {digits(2)} {digits(2)}"),
    ]
    rows, wanted = [], {}
    for i in range(900):
        kind, form = forms[i % len(forms)]
        start, contact = r.choice(before) + " ", form()
        rows.append((i, f"{start}{contact} {r.choice(after)}"))
        wanted[i] = (kind, len(start), len(start) + len(contact))
    found = Counter()
    for row in personal_data.find_personal_data(documents(rows)).collect():
        found[row["doc_id"] % len(forms)] += wanted[row["doc_id"]] in [tuple(s) for s in row["base"] + row["added"]]
    assert all(found[i] >= 85 for i in range(len(forms))), found
    by_kind = Counter()
    for i, (kind, _) in enumerate(forms):
        by_kind[kind] += found[i] / sum(k == kind for k, _ in forms)
    assert all(by_kind[kind] >= 90 for kind in range(4)), by_kind


def test_quality_counts_match_plain_python(spark, documents):
    rows = [(100 + i, " ".join(prose(i, 80))) for i in range(40)] + [(90, "same line\nsame line\n\n" * 30), (91, "a#b $ é"), *ODD]
    for r in quality.judge_quality(documents(rows).where("doc_id is not null and doc_id <> 7")).collect():
        text = dict(rows)[r["doc_id"]]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip()]
        seen = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        cover = {i + k for i in range(len(words) - 4) if seen[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(cover))
        assert r["kept"] == (r["doc_id"] >= 100)


def test_texts_without_words_are_judged_among_others(spark, documents):
    rows = [(i, " ".join(prose(i, 80))) for i in range(40)] + [(100, None), (101, ""), (102, " \n")]
    got = {r["doc_id"]: (r["n_words"], r["base_failed"], r["kept"]) for r in quality.judge_quality(documents(rows)).collect()}
    assert got == {i: (80, False, True) if i < 100 else (0, True, False) for i, _ in rows}


def test_short_gibberish_is_rejected_and_short_prose_kept(spark, documents):
    # All texts are made up for this test; the gibberish is deliberate.
    known = ("the river runs past old houses and children play near water while their parents talk about dinner "
             "some people walk home after work others wait for trains that never come on time in winter").split()
    r = random.Random(5)
    rows = [(i, " ".join(r.choice(known) for _ in range(12 + i % 30 if i < 60 else 200))) for i in range(300)]
    rows += [(1000 + n, " ".join("".join(r.choice("qxzjvkwpy") for _ in range(6)) for _ in range(n))) for n in range(10, 50)]
    got = {r["doc_id"]: r for r in quality.judge_quality(documents(rows)).collect()}
    assert all(r["kept"] == (i < 1000) for i, r in got.items() if not r["base_failed"])
    assert not any(got[i]["base_failed"] for i in range(1000 + 10, 1000 + 50))


def test_texts_under_a_wrong_language_are_rejected(spark):
    # Two languages made up for this test, each with syllables of its own, and a rare third one.
    syllables = {"aa": "ka to mi re sun dal for".split(), "bb": "sch ung hei ver zu ein lich".split(), None: "xo pu qa".split()}

    def text(lang: str | None, seed: int) -> str:
        r = random.Random(seed)
        return " ".join("".join(r.choice(syllables[lang]) for _ in range(r.randrange(1, 4))) for _ in range(r.randrange(30, 120)))

    rows = [(i, text(lang, i), lang) for i in range(800) for lang in [None if i % 100 == 0 else "aa" if i % 3 else "bb"]]
    rows += [(1000 + i, text("aa" if i % 2 else "bb", 1000 + i), "bb" if i % 2 else "aa") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert quality.fit_models(docs).languages == ["aa", "bb"]
    kept = Counter((r["doc_id"] >= 1000, r["kept"]) for r in quality.judge_quality(docs).collect() if not r["base_failed"])
    assert kept[True, False] >= 0.9 * 20 and kept[False, True] >= 0.95 * (kept[False, True] + kept[False, False])


def ordered_prose(seed: int, n: int) -> list[str]:
    """Made-up prose in which each word allows only a few next ones."""
    r, at, out = random.Random(seed), seed % 400, []
    for _ in range(n):
        out.append(f"{'bcdfglmnpr'[at % 10]}a{'stvkz'[at // 10 % 5]}o{'lnrstmdp'[at // 50]}")
        at = (at * 7 + r.choice((1, 5, 11, 60))) % 400
    return out


@pytest.mark.parametrize("partition_words", [5_000_000, 5_000])
def test_texts_with_shuffled_words_are_rejected(spark, documents, monkeypatch, partition_words):
    # The shuffled texts are deliberately broken for this test.
    monkeypatch.setattr(quality, "PARTITION_WORDS", partition_words)
    rows = [(i, " ".join(ordered_prose(i, 60 + i % 150))) for i in range(600)]
    for i in range(1000, 1040):
        words = ordered_prose(i, 60 + i % 150)
        random.Random(i).shuffle(words)
        rows.append((i, " ".join(words)))
    got = [r for r in quality.judge_quality(documents(rows)).collect() if not r["base_failed"]]
    kept = Counter((r["doc_id"] >= 1000, r["kept"]) for r in got)
    assert kept[True, False] >= 0.9 * 40 and kept[False, True] >= 0.95 * 600, kept


def test_context_gains_match_plain_kneser_ney():
    r = random.Random(3)
    pairs = [(r.randrange(12), int(r.paretovariate(0.7)) % 40) for _ in range(900)] + [(99, 1)]
    letters = {w: math.log((w + 1) / 900) for w in range(40)}
    seen = Counter(Counter(pairs).values())
    y = seen[1] / (seen[1] + 2 * seen[2])
    discount = [0, *(c - (c + 1) * y * seen[c + 1] / seen[c] for c in (1, 2, 3))]
    got = quality.context_gains(*(np.array(x, np.uint32) for x in zip(*pairs, strict=True)), np.array([letters[w] for _, w in pairs]))
    for i, (context, word) in enumerate(pairs):
        others = Counter(w for k, (c, w) in enumerate(pairs) if c == context and k != i)
        by_letters, total = math.exp(letters[word]), sum(others.values())
        spared = sum(discount[min(n, 3)] for n in others.values())
        expected = (others[word] - discount[min(others[word], 3)] + spared * by_letters) / total if total else by_letters
        assert got[i] == pytest.approx(math.log(expected) - letters[word], abs=1e-6)


def test_language_model_probabilities_sum_to_one():
    random_codes = np.random.default_rng(2).integers(0, quality.CLASSES**4, 5000)
    grams, n = np.unique(random_codes % 6 + random_codes // 99 % 6 * 32 + random_codes // 9999 % 6 * 1024, return_counts=True)
    model = quality.kneser_ney(grams, n)
    for context in (0, 1, 37, 31 * 32 + 5):
        total = np.exp(model.log_probability(context * quality.CLASSES + np.arange(quality.CLASSES))).sum()
        assert total == pytest.approx(1, abs=0.02)


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/x.txt", "plain words"), ("a/b/COPYING", "All rights reserved."),
             ("a/b/c/y.txt", None), ("z.txt", "so.\nLicensed under the Apache License, Version 2.0."), (None, "x"), ("q.txt", "")]
    got = {r["path"]: r["licence"] for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {"a/LICENSE": "MIT", "a/x.txt": "MIT", "a/b/COPYING": "LicenseRef-Proprietary",
                   "a/b/c/y.txt": "LicenseRef-Proprietary", "z.txt": "Apache-2.0", None: None, "q.txt": None}


def test_empty_tables_give_empty_results(spark, documents):
    none = documents([(1, "x")]).where("doc_id = 0")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id string, text string")
    for made in (near_duplicates.one_of_each_group(none), decontamination.without_phrases(none, items),
                 toxicity.with_toxicity(none, toxicity.fit(none, labels)), sharding.shard_documents(none), sharding.with_shards(none),
                 mixing.mix_sources(none, mixing.tempered_weights(none)), line_dedup.remove_repeated_passages(none),
                 personal_data.find_personal_data(none), quality.judge_quality(none),
                 licences.scan_licences(none.select(F.col("source").alias("path"), "text"))):
        assert made.count() == 0
