"""Benchmark search against edit distances between all built texts and items."""

from __future__ import annotations

import random
import time

import numpy as np

from placestats.llm import contamination as cn


def distance(item, text):
    """Fewest edits to any run of whole words and marks of the text, cell by cell."""
    inner = lambda b: b > 127 or chr(b).isalnum()
    edge = [not (0 < i < len(text) and inner(text[i - 1]) and inner(text[i])) for i in range(len(text) + 1)]
    row = [0 if e else 10 ** 6 for e in edge]
    for a in item:
        new = [row[0] + 1]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[j - 1] + 1))
        row = new
    return min(n for n, e in zip(row, edge) if e)


def test_finds_every_item_within_budget(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randrange(2, 8)))
    items = [" ".join(word() for _ in range(n)) for n in (12, 20, 30, 30)] + ["short", None]
    texts = [None, "", "short"]
    for i in range(40):
        edited = list(items[i % 4])
        for _ in range(rng.randrange(9)):
            at = rng.randrange(len(edited))
            edited[at: at + rng.randrange(2)] = rng.choice(["", "z", "zz"])
        texts.append(" ".join(word() for _ in range(9)) + "\n" + "".join(edited).upper().replace("É", "é") + "  " + word())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r.doc_id, r.item_id): r.edits for r in cn.find_benchmarks(docs, benchmark).collect()}
    expected = {(2, 4): 0}
    for i, text in enumerate(texts):
        for j, item in enumerate(items[:4]):
            n = distance(item.encode(), " ".join((text or "").lower().split()).encode())
            if n <= cn.budget(len(item.encode())):
                expected[i, j] = n
    assert found == expected and len({n for n in found.values()}) > 3


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, "word " * 20)], "item_id int, text string")
    assert cn.find_benchmarks(docs, benchmark.limit(0)).count() == 0
    assert cn.find_benchmarks(docs.limit(0), benchmark).count() == 0


def test_short_items(spark):
    items = ["What is the capital of Peru?", "name a gas", "pi", "a - b"]
    texts = ["Q: what is the capital\nof Peru? Lima", "(Name a gas)", "name a gasket, a-b", "“Pi” and a - b", "pie"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    assert sorted(map(tuple, cn.find_benchmarks(docs, benchmark).collect())) == [(0, 0, 0), (1, 1, 0), (3, 2, 0), (3, 3, 0)]


def test_items_are_whole_words_at_any_length(spark):
    docs = spark.createDataFrame([("a", "what is lovely"), ("b", "So: what is love? what is love")], "doc_id string, text string")
    benchmark = spark.createDataFrame([("love", "What is love"), ("love", "What is love"), ("2nd", "what is love")], "item_id string, text string")
    assert sorted(map(tuple, cn.find_benchmarks(docs, benchmark).collect())) == [("b", "2nd", 0), ("b", "love", 0)]


def test_shared_preambles_cost_little():
    rng = random.Random(3)
    ask = lambda: " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(5)) for _ in range(rng.choice([6, 12])))
    preamble = "read the passage below with care and then answer the question: "
    items = [(preamble + ask()).encode() for _ in range(10_000)]
    index = cn.Index(items)
    text = b"some words first. " + preamble.encode() + b"but nothing that is asked anywhere follows here. "
    data = np.frombuffer(text * 20 + items[7] + b" ", np.uint8)
    start = time.process_time()
    assert index.found(data, np.array([0, len(data)])) == {(0, 7): 0}
    # Two hundred thousand pairs of a place and an item; aligning each took minutes.
    assert time.process_time() - start < 10


def test_items_that_differ_little_are_all_found():
    items = [f"what is the sum of {a} and {b} when both are counted twice".encode() for a in range(10, 40) for b in range(10, 40)]
    data = np.frombuffer(b"x " * 50_000 + items[0] + b" ", np.uint8)
    found = cn.Index(items).found(data, np.array([0, len(data)]))
    assert found == {(0, i): n for i, item in enumerate(items) if (n := distance(item, items[0])) <= cn.budget(len(item))}
    assert len(found) > 50


def test_short_items_drop_no_documents(spark):
    docs = spark.createDataFrame([(1, "yes it is"), (2, "name the longest river of europe")], "doc_id int, text string")
    benchmark = spark.createDataFrame([(1, "yes"), (2, "Name the longest river")], "item_id int, text string")
    assert [r.doc_id for r in cn.drop_benchmarks(docs, benchmark).collect()] == [1]


def test_rows_are_judged_by_their_own_text(spark):
    item = "how many bones does a grown horse have in all of its legs"
    docs = spark.createDataFrame([(None, "x " + item), (None, "clean"), (1, item), (1, "clean too")], "doc_id int, text string")
    kept = cn.drop_benchmarks(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert sorted(r.text for r in kept.collect()) == ["clean", "clean too"]
