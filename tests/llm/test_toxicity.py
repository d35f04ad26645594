"""Segments against a quadratic search, and accuracy on held-out texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from placestats.llm import jobs, toxicity


def best_segments(scores):
    """Maximal segments by definition: take the best, then search on both sides."""
    if not scores or max(scores) <= 0:
        return []
    every = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, _, a, b = max(every, key=lambda x: (round(x[0], 9), x[1], -x[2]))
    after = [(b + x, b + y, s) for x, y, s in best_segments(scores[b:])]
    return best_segments(scores[:a]) + [(a, b, total)] + after


def test_segments_match_search():
    rng = random.Random(1)
    for _ in range(200):
        scores = [rng.choice([-0.7, -0.7, rng.random() * 3]) for _ in range(rng.randrange(25))]
        at = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.segments(at, [scores[i] for i in at], -0.7)
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in best_segments(scores)]


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    labels = jobs.read(spark, folder, "labels").select("doc_id", "toxic")
    scored = jobs.toxic_documents(spark, folder).join(labels, "doc_id").where("held_out")
    share = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    # A few toxic labels belong to texts whose words are noise now.
    assert dict(map(tuple, share))[0] > 0.99 and dict(map(tuple, share))[1] > 0.9


def test_odd_rows(spark):
    # Made-up examples.
    rows = [("good day to all", 0), (None, 0), ("", 0), ("x", None), ("x", 3)] + [(f"you {i} FOOL, fool! fo-ol", 1) for i in range(9)]
    examples = spark.createDataFrame(rows + [(f"nice {i} words here", 0) for i in range(30)], "text string, toxic int")
    model = toxicity.train(examples)
    docs = spark.createDataFrame([("a fool", 1), ("fool fool fool", 2), (None, 3), ("", 4)], "text string, evidence int")
    got = {r.evidence: r for r in toxicity.score(docs, model).collect()}
    assert got[2].toxicity > 0.5 > got[3].toxicity == got[4].toxicity
    assert [(p.start, p.end) for p in got[2].passages] == [(0, 3)]
    nothing = toxicity.train(examples.limit(0))
    assert toxicity.score(docs, nothing).first().toxicity == 0.5
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_every_significant_term_has_a_score(spark):
    # Made-up words: each toxic text has all of one kind, each other text all of the other.
    letters = "abcdefghijklmnopqrs"
    words = ["".join(letters[n // 19 ** i % 19] for i in range(4)) for n in range(101_000)]
    rows = [(" ".join(words) + " x" * n, 1) for n in range(20)] + [("z" + " z".join(words) + " y" * n, 0) for n in range(20)]
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int"))
    assert all(model.terms.get(word, 0) > 0 for word in words)
