"""Hierarchy and graph jobs against brute-force versions on small built rows."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from placestats.operators import graphs as gr
from placestats.sources.schemas import PHOTOS, PLACES


def _place(pid, url, name="N", typ="7"):
    return (pid, 1, 0.0, 0.0, name, typ, url)


def test_ancestors_follow_listed_prefixes(spark):
    places = spark.createDataFrame([
        _place("a", "/A"), _place("c", "/A/B/C"), _place("d", "/A/B/C/D/"), _place("d2", "A/B/C/D", typ="22"),
        _place("x", "/X/Y"), _place("z", ""), _place("c", "/A/B/C", name="Older"),
    ], PLACES)
    near = {r.place_id: (r.ancestor_id, r.ancestor_url, r.depth) for r in gr.nearest_listed_ancestor(places).collect()}
    assert near == {"a": (None, None, None), "c": ("a", "A", 2), "d": ("c", "A/B/C", 1),
                    "d2": ("c", "A/B/C", 1), "x": (None, None, None)}
    closure = sorted((r.place_id, r.ancestor_id, r.distance) for r in gr.place_ancestor_closure(places).collect())
    assert closure == [("c", "a", 1), ("d", "a", 2), ("d", "c", 1), ("d2", "a", 2), ("d2", "c", 1)]


def test_tag_pairs_count_every_pair_of_every_row(spark):
    many = " ".join(f"t{i:03d}" for i in range(120))
    rows = [("1", "u", "a b c", "d", "p", None), ("2", "u", "a b b", "d", "p", None),
            ("2", "u", "a b b", "d", "p", None), ("3", "u", many + " a", "d", "p", None),
            ("4", "u", many, "d", "p", None), ("5", "u", None, "d", "p", None)]
    photos = spark.createDataFrame(rows, PHOTOS)
    got = {(r.tag_a, r.tag_b): r.photo_count for r in gr.tag_pair_counts(photos, 2).collect()}
    expected = {}
    for r in rows:
        tags = sorted({t for t in (r[2] or "").split(" ") if t})
        for pair in itertools.combinations(tags, 2):
            expected[pair] = expected.get(pair, 0) + 1
    assert got == {k: v for k, v in expected.items() if v >= 2}


def test_components_equal_union_find(spark):
    edges = [("a", "b"), ("b", "c"), ("d", "e"), ("f", "e"), ("g", "h"), ("h", "i"), ("i", "g"), ("c", "j")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in gr.connected_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    assert got == {x: find(x) for x in parent}


def test_components_follow_a_long_chain(spark):
    order = np.random.default_rng(2).permutation(300).tolist()
    chain = [(a, b) for a, b in zip(order, order[1:])] + [(400, 400), (5, 5), (None, 7), (500, None)]
    df = spark.createDataFrame(chain, "src long, dst long")
    got = {r.node: r.component for r in gr.connected_components(df).collect()}
    assert got == {**{x: 0 for x in range(300)}, 400: 400}
    assert gr.connected_components(df.limit(0)).count() == 0


def test_pagerank_equals_power_iteration(spark):
    nodes = ["a", "b", "c", "d", "e"]
    edges = [("a", "b", 3.0), ("b", "a", 3.0), ("b", "c", 5.0), ("c", "b", 5.0), ("a", "c", 4.0), ("c", "a", 4.0)]
    nd = spark.createDataFrame([(n,) for n in nodes], "node string")
    ed = spark.createDataFrame(edges, "src string, dst string, weight double")
    got = {r.node: r.rank_score for r in gr.pagerank(nd, ed, iterations=30).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((5, 5))
    for s, d, x in edges:
        w[idx[s], idx[d]] = x
    out = w.sum(1)
    r = np.full(5, 0.2)
    for _ in range(30):
        flow = sum(r[i] * w[i] / out[i] for i in range(5) if out[i] > 0)
        r = 0.15 / 5 + 0.85 * (flow + r[out == 0].sum() / 5)
    assert all(abs(got[n] - r[idx[n]]) < 1e-12 for n in nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_of_nothing_is_empty(spark):
    none = spark.createDataFrame([], "node string, src string, dst string, weight double")
    assert gr.pagerank(none.select("node"), none.select("src", "dst", "weight")).count() == 0


def test_no_whole_list_is_shuffled_for_pairs(spark):
    # One made-up list of 1000 items, in blocks of 10.
    lists = spark.createDataFrame([("k", [f"{i:04d}" for i in range(1000)])], "k string, items array<string>")
    pairs = gr._block_pairs(lists, "k", "items", 10)
    assert pairs.count() == 1000 * 999 // 2
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    shuffled = plan[plan.index("RepartitionByExpression"):].splitlines()[1]
    assert "Project" in shuffled and "slice(" in shuffled and ", items#" not in shuffled


def test_shared_visitor_edges_need_three_owners(spark):
    visits = spark.createDataFrame(
        [(o, loc) for o in ("u1", "u2", "u3") for loc in ("/A", "/B")] + [("u1", "/C"), ("u2", "/C")],
        "owner string, locality_url string")
    edges = {(r.src, r.dst): r.weight for r in gr.shared_visitor_edges(visits).collect()}
    assert edges == {("/A", "/B"): 3, ("/B", "/A"): 3}
    assert visits.where(F.col("owner") == "u1").count() == 3


def test_shared_visitor_edges_are_the_same_in_small_blocks(spark):
    # Made-up visits: one owner with many localities, so lists span blocks.
    rng = np.random.default_rng(7)
    rows = [("hot", f"/L{i:02d}") for i in range(23)]
    rows += [(f"u{k}", f"/L{int(j):02d}") for k in range(12) for j in rng.choice(23, size=int(rng.integers(2, 15)))]
    visits = spark.createDataFrame(rows, "owner string, locality_url string")
    owners = {}
    for o, loc in rows:
        owners.setdefault(o, set()).add(loc)
    expected = {}
    for locs in owners.values():
        for a, b in itertools.permutations(sorted(locs), 2):
            expected[(a, b)] = expected.get((a, b), 0) + 1
    expected = {k: v for k, v in expected.items() if v >= 3}
    for block in (2, 5, 256):
        got = {(r.src, r.dst): r.weight for r in gr.shared_visitor_edges(visits, block=block).collect()}
        assert got == expected, block
