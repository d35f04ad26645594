"""SimHash groups against all pairs of built texts."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from placestats.llm import near_copies as nc


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def components(values, distance):
    """Least index reachable, by repeated relabelling over all pairs."""
    label = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(values):
            for j, b in enumerate(values):
                if (a ^ b).bit_count() <= distance and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_texts_match_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "One", "one", "one Two", "É É é"]
    for _ in range(12):
        words = [rng.choice("abcdefghijÅ") * rng.randrange(1, 4) for _ in range(150)]
        for _ in range(5):
            texts.append(rng.choice([" ", "\n"]).join(words))
            words[rng.randrange(150)] = "Changed"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = {r.doc_id: r for r in nc.near_copies(docs).collect()}
    values = [fingerprint(t) for t in texts]
    assert [rows[i].fingerprint % 2**64 for i in range(len(texts))] == values
    assert [rows[i].component_id for i in range(len(texts))] == components(values, 3)


def test_dense_and_split_cells(spark, monkeypatch):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(4)]
    values = sorted({c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5)))
                     for c in centres for _ in range(80)} | {rng.getrandbits(64) for _ in range(50)})
    monkeypatch.setattr(nc, "PART", 7)
    rows = spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "fingerprint long")
    found = nc.connected_components(nc.linked(rows)).collect()
    groups = {r.node % 2**64: r.component for r in found}
    expected = components(values, 3)
    for i, v in enumerate(values):
        same = {w for j, w in enumerate(values) if expected[j] == expected[i]}
        assert {w for w in values if v in groups and groups.get(w) == groups[v]} == (same if len(same) > 1 else set())


def test_odd_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, fingerprint string")
    assert nc.near_copies(empty).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "x")], "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.component_id) for r in nc.near_copies(rows).collect() if r.component_id) == \
        [(0, 7), (7, 7), (7, 7)]


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d", 1), (2, "a b c d", 2), (2, "a b c d", 3), (9, "quite another text", 4), (None, "a b c d", 5)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, component_id int")
    kept = nc.drop_near_copies(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(2, "a b c d"), (9, "quite another text")]
    assert kept[0].asDict().keys() == {"doc_id", "text", "component_id"}
    assert sorted(r.doc_id for r in nc.drop_near_copies(docs.where("component_id in (1, 4)")).collect()) == [3, 9]


def test_repeated_and_missing_ids_lose_no_text(spark):
    rows = [(1, "a b c d"), (1, "quite another text"), (None, "a b c d"), (None, "one more of these"), (None, "one more of these")]
    kept = nc.drop_near_copies(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, "one more of these"), (1, "a b c d"), (1, "quite another text")]
