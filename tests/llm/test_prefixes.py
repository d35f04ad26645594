"""The tree of first turns against one built from lists of turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from placestats.llm.prefixes import member_digests, prefix_tree


def brute_force(turns, named=()):
    """{(conv_id, depth): the node's other columns} and {member: node}."""
    scripts = {c: [] for c in named}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")
    for conv, _, role, text in sorted((t for t in turns if t[0] is not None), key=order):
        scripts.setdefault(conv, []).append((role or "", text or ""))
    members = {}
    for conv in sorted(scripts):
        for d in range(len(scripts[conv]) + 1):
            members.setdefault(tuple(scripts[conv][:d]), []).append(conv)
    nodes = {}
    for start, convs in members.items():
        under = [s for s in members if s[:len(start)] == start]
        inner = {s[:-1] for s in members if s}
        nodes[convs[0], len(start)] = (
            members[start[:-1]][0] if start else None, len(convs), sum(s[:-1] == start and s != start for s in members),
            sum(s not in inner for s in under), sum((len(members[s]) - 1) * len(s[-1][1]) for s in under if s))
    return nodes, {c: (members[tuple(s)][0], len(s)) for c, s in scripts.items()}


def result(spark, turns, named=None, **sizes):
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(3)
    named = named and spark.createDataFrame([(n,) for n in named], "conv_id long")
    return prefix_tree(table, named, **sizes)


def check(spark, turns, named=None, **sizes):
    nodes, ends = result(spark, turns, named, **sizes)
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")
    rows = nodes.collect()
    want = brute_force(turns, named or ())
    assert {(r.conv_id, r.depth): tuple(r[c] for c in columns) for r in rows} == want[0] and len(rows) == len(want[0])
    assert {r.member: (r.conv_id, r.depth) for r in ends.collect()} == want[1]


@pytest.mark.parametrize("small, block", [(3, 2), (40, 7), (5_000, 10_000)])
def test_tree_matches_brute_force(spark, small, block):
    # Made-up turns: few different ones, so that many conversations start alike.
    rng = random.Random(small)
    turns = [(c, t, rng.choice("ua"), rng.choice(["", "x", "long"])) for c in range(60) for t in range(rng.choice([1, 2, 3, 9]))]
    turns += [(c, t, "u", str(t)) for c in (70, 71) for t in range(40 - c % 2)]
    turns += [(3, None, None, None), (3, 0, "a", "tie"), turns[5], turns[5], (None, 0, "u", "no id"), (-4, 0, "u", "x")]
    check(spark, turns, [3, 99, -8, 99], small=small, block=block)


def test_few_conversations(spark):
    check(spark, [(5, 0, "user", "hello")])
    check(spark, [], [7])
    nodes, ends = result(spark, [])
    assert (nodes.count(), ends.count()) == (0, 0)


def test_member_digests(spark):
    # Two nodes with members far enough apart to be listed in several pieces.
    lists = {(1, 0): [-70_000, -5, 3, 20, 100, 66_000, 140_000], (1, 1): [1]}
    rows = [(m, *node) for node, ids in lists.items() for m in ids]
    found = member_digests(spark.createDataFrame(rows[::-1], "member long, conv_id long, depth long")).collect()
    assert {(r.conv_id, r.depth): r.sha256 for r in found} == {
        node: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest() for node, ids in lists.items()}
