"""Stages that filter or change documents leave everything else about them alone. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import decontamination, near_duplicates, sharding, toxicity, web_archives
from reelhouse.sources.files import fresh_dir

CLASHING = ("n_words", "hits", "items", "bytes", "component_id", "group_key", "set_key", "text_key", "size", "wordless")


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(n))


def test_stages_keep_columns_of_any_name(spark, documents):
    rows = [(1, prose(1, 40)), (2, prose(1, 40)), (3, prose(2, 30)), (4, None), (None, ""), (None, " "), (None, None)]
    docs = documents(rows).select("*", *(F.concat(F.lit(name), F.coalesce("doc_id", F.lit(0))).alias(name) for name in CLASHING))
    items = spark.createDataFrame([(1, prose(2, 12))], "item_id long, text string")
    same = Counter(map(tuple, docs.collect()))
    grouped = near_duplicates.one_of_each_group(docs)
    assert grouped.columns == docs.columns
    assert Counter(map(tuple, grouped.collect())) == same - Counter(r for r in same if r[0] == 2)
    cut = decontamination.without_phrases(docs, items)
    assert cut.columns == docs.columns and Counter(map(tuple, cut.drop("text").collect())) == Counter(map(tuple, docs.drop("text").collect()))
    assert [r["text"] for r in cut.where("doc_id = 3").collect()] == [" " + prose(2, 30)[60:]]
    dealt = sharding.with_shards(docs, 3)
    assert Counter(map(tuple, dealt.drop("shard").collect())) == Counter(map(tuple, docs.drop("shard").collect()))


def test_pipeline_runs_all_stages(spark, scratch_tables):
    kept = corpus_pipeline.run(spark, scratch_tables).collect()
    assert {"doc_id", "text", "shard"} <= set(kept[0].asDict())
    assert {r["doc_id"] for r in kept} <= set(range(60)) and not {r["doc_id"] for r in kept} & {1, 3, 5}
    assert not any("secret exam words" in (r["text"] or "") for r in kept)


def test_many_ranges_are_read_in_many_tasks_and_revisits_name_the_last_copy(spark, monkeypatch):
    pages = [(i, f"http://x/{i}", None if i % 10 == 0 else prose(i % 7, 400)) for i in range(200)]
    archives = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), fresh_dir(spark, "warc"))
    read = web_archives.read_archives(archives, range_bytes=100)
    assert read.rdd.getNumPartitions() > 100
    last = {html or "": i for i, _, html in pages}
    got = {web["record_id"]: web for web in read.collect()}
    name = {r["record_id"]: int(r["record_id"].split(":")[2]) for r in got.values()}
    assert sorted(name.values()) == list(range(200))
    for key, r in got.items():
        target = last[pages[name[key]][2] or ""]
        assert (r["record_type"], name.get(r["refers_to_id"])) == (("response", None) if target == name[key] else ("revisit", target))


def test_any_sixteen_words_are_whole_in_a_window():
    bounds = np.array([0, 100, 100, 131, 150])
    windows, of = toxicity._windows(np.arange(150), bounds)
    for text in (0, 2, 3):
        inside = [set(w.tolist()) for w in windows[of == text]]
        for start in range(bounds[text], max(bounds[text] + 1, bounds[text + 1] - 15)):
            assert any(set(range(start, min(start + 16, bounds[text + 1]))) <= w for w in inside)
