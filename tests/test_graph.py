"""Co-viewing PageRank and neighbour counts against a brute-force computation that builds the
full weighted adjacency matrix."""

from __future__ import annotations

import random

import numpy as np
import pytest

from reelhouse.plans.graph import neighbour_counts, series_incidence, weighted_pagerank


def brute_force(pairs, damping=0.85, tol=1e-12):
    series = sorted({s for _, s in pairs})
    users = sorted({u for u, _ in pairs})
    si, ui = {s: i for i, s in enumerate(series)}, {u: i for i, u in enumerate(users)}
    A = np.zeros((len(users), len(series)))
    for u, s in pairs:
        A[ui[u], si[s]] = 1
    W = A.T @ A
    np.fill_diagonal(W, 0)
    n = len(series)
    tot = W.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        spread = np.where(tot > 0, r / np.where(tot > 0, tot, 1), 0.0)
        new = (1 - damping) / n + damping * (W @ spread + r[tot == 0].sum() / n)
        done = np.abs(new - r).sum() < tol
        r = new
        if done:
            break
    degree = (W > 0).sum(axis=1)
    return {s: (r[si[s]], int(degree[si[s]])) for s in series}


@pytest.mark.parametrize("seed", [0, 1])
def test_pagerank_and_degree_match_brute_force(spark, seed):
    rnd = random.Random(seed)
    series = [f"S{i}" for i in range(9)]
    pairs = set()
    for u in range(60):
        k = rnd.choice([1, 1, 2, 3, 5]) if u else len(series)  # user 0 watches every series
        for s in rnd.sample(series, k):
            pairs.add((f"u{u}", s))
    pairs.add(("loner", "S_alone"))  # a series whose only viewer watched nothing else
    S = spark.createDataFrame(sorted(pairs), "user_id string, series_name string")
    inc = series_incidence(S)
    got_rank = {r[0]: r[1] for r in weighted_pagerank(spark, inc).collect()}
    got_deg = {r[0]: r[1] for r in neighbour_counts(inc).collect()}
    expected = brute_force(sorted(pairs))
    assert set(got_rank) == set(expected)
    assert sum(got_rank.values()) == pytest.approx(1.0, abs=1e-9)
    for s, (rank, degree) in expected.items():
        assert got_rank[s] == pytest.approx(rank, abs=1e-9), s
        assert got_deg[s] == degree, s


def test_neighbour_counts_broadcast_no_viewers(spark):
    pairs = spark.createDataFrame([("u1", "a", 1), ("u1", "b", 2), ("u2", "b", 2)], "user_id string, series_name string, idx long")
    counts = neighbour_counts(pairs)
    assert {tuple(r) for r in counts.collect()} == {("a", 1), ("b", 1)}
    assert "Broadcast" not in counts._jdf.queryExecution().executedPlan().toString()


def brute_force_components(pairs, min_shared):
    series = sorted({s for _, s in pairs})
    viewers = {s: {u for u, t in pairs if t == s} for s in series}
    parent = {s: s for s in series}

    def find(s):
        while parent[s] != s:
            s = parent[s]
        return s

    for i, a in enumerate(series):
        for b in series[i + 1:]:
            if len(viewers[a] & viewers[b]) >= min_shared:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for s in series:
        members.setdefault(find(s), []).append(s)
    return {s: (min(members[find(s)]), len(members[find(s)])) for s in series}


@pytest.mark.parametrize(
    "seed,min_shared,tile_cells,pair_chunk",
    [(0, 3, 1 << 24, 1 << 22), (1, 2, 20, 1 << 22), (2, 4, 1 << 24, 10), (3, 1, 7, 6)],
)
def test_audience_components_match_brute_force(spark, seed, min_shared, tile_cells, pair_chunk):
    from reelhouse.plans.graph import connected_components, shared_viewer_pairs

    rnd = random.Random(seed)
    series = [f"S{i}" for i in range(12)] + ["Émile", "Zoé", "a"]  # non-ASCII names sort by code point
    pairs = set()
    for u in range(80):
        k = rnd.choice([1, 2, 2, 3, 4]) if u else len(series)  # user 0 watches every series
        for s in rnd.sample(series, k):
            pairs.add((f"u{u}", s))
    pairs.add(("loner", "S_alone"))
    S = spark.createDataFrame(sorted(pairs), "user_id string, series_name string")
    inc = series_incidence(S)
    names = {r["idx"]: r["series_name"] for r in inc.select("idx", "series_name").distinct().collect()}
    got_pairs = {
        (names[r["i"]], names[r["j"]]): r["shared"]
        for r in shared_viewer_pairs(spark, inc, min_shared, tile_cells, pair_chunk).collect()
    }
    viewers = {}
    for u, s in pairs:
        viewers.setdefault(s, set()).add(u)
    expected_pairs = {}
    for a in viewers:
        for b in viewers:
            shared = len(viewers[a] & viewers[b])
            if a < b and shared >= min_shared:
                expected_pairs[(a, b)] = shared
    assert got_pairs == expected_pairs

    edges = spark.createDataFrame(sorted(expected_pairs), "a string, b string")
    nodes = spark.createDataFrame([(s,) for s in sorted(viewers)], "node string")
    got = {r["node"]: r["component"] for r in connected_components(spark, nodes, edges).collect()}
    expected = brute_force_components(sorted(pairs), min_shared)
    assert got == {s: c for s, (c, _) in expected.items()}


def test_audience_components_of_a_chain_take_the_smallest_name(spark):
    from reelhouse.plans.graph import connected_components

    # A long path whose smallest name sits at one end: labels must travel the whole chain.
    chain = [f"n{i:02d}" for i in range(30, 0, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a string, b string")
    nodes = spark.createDataFrame([(s,) for s in chain + ["z_alone"]], "node string")
    got = {r["node"]: r["component"] for r in connected_components(spark, nodes, edges).collect()}
    assert got == {**{s: "n01" for s in chain}, "z_alone": "z_alone"}
