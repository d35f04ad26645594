"""Repeated passages against a brute-force search over built texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from placestats.llm import repeats
from placestats.llm.repeats import remove_repeats


def brute_force(texts, width):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    windows = Counter(tuple(w[i: i + width]) for w in words for i in range(len(w) - width + 1))
    result = []
    for w in words:
        gone = set()
        for i in range(len(w) - width + 1):
            if windows[tuple(w[i: i + width])] > 1:
                gone.update(range(i, i + width))
        result.append((len(w), len(gone), [x for i, x in enumerate(w) if i not in gone]))
    return result


def check(spark, texts, width):
    docs = spark.createDataFrame(list(enumerate(texts)), "key int, text string").repartition(3).checkpoint()
    rows = {r.key: r for r in remove_repeats(docs, width=width).collect()}
    assert len(rows) == len(texts)
    for i, (n_words, n_removed, kept) in enumerate(brute_force(texts, width)):
        assert (rows[i].n_words, rows[i].n_removed) == (n_words, n_removed), texts[i]
        assert re.findall(r"[^\x20\x09-\x0D]+", rows[i].text or "") == kept
        assert (rows[i].text is None) == (texts[i] is None)


def test_matches_brute_force(spark):
    rng = random.Random(5)
    word = lambda: rng.choice(["a", "b", "é", "x y", "lång"]) + str(rng.randrange(40))
    passages = [[word() for _ in range(n)] for n in (6, 7, 8, 15, 30)]
    texts = [None, "", "  \n", "one", "one"]
    for _ in range(60):
        words = [word() for _ in range(rng.randrange(40))]
        for p in rng.sample(passages, 2):
            at = rng.randrange(len(words) + 1)
            words[at:at] = p[rng.randrange(3):]
        texts.append("".join(w + rng.choice([" ", "\n", " \t "]) for w in words))
    texts += texts[10:14] * 3
    for width in (7, 8):
        check(spark, texts, width)


def test_repeat_within_one_text(spark):
    check(spark, ["a b c d e " * 4, "a a a a a a a a", "a b c d"], 5)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "text string, starts int")).count() == 0


def test_windows_that_differ_in_the_upper_bytes_only_are_not_repeats():
    def found(*hashes):
        size, at = repeats.WINDOW_BYTES, np.zeros(1, np.uint32).tobytes()
        table = pa.table({"slice": [0, 1], "hashes": [repeats._pack(np.array([h], np.uint64), size) for h in hashes],
                          "located": [at, at], "known": pa.nulls(2, pa.binary()), "keys": pa.nulls(2, pa.binary()),
                          "bounds": pa.nulls(2, pa.binary())})
        return [bool(x) for x in repeats._meet(size)(table)["found"].to_pylist()]

    assert found(77, 77) == [True, True]
    assert found(77, 77 + (1 << 50)) == [False, False]
