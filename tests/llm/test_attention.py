"""The attention network's slopes, its passages, and accuracy on held-out texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from placestats.llm import attention, jobs


def test_slopes_match_differences():
    rng = np.random.default_rng(1)
    x, bounds, good = rng.normal(size=(9, attention.FEATURES)), np.array([0, 1, 5, 9]), np.array([1.0, 0, 1])
    network = attention.fit(x, bounds, good)

    def loss():
        p = network.forward(x, bounds)["good"]
        return -np.mean(good * np.log(p) + (1 - good) * np.log(1 - p))

    network.weights = {n: np.asarray(rng.normal(0, 0.3, np.shape(w))) for n, w in network.weights.items()}
    for name, slope in network.slopes(x, bounds, good).items():
        weight = network.weights[name]
        at = tuple(rng.integers(n) for n in weight.shape)
        old, ends = weight[at].copy(), []
        for change in (1e-5, -1e-5):
            weight[at] = old + change
            ends.append(loss())
        weight[at] = old
        assert abs((ends[0] - ends[1]) / 2e-5 - np.asarray(slope)[at]) < 1e-6


def test_passages_do_not_depend_on_neighbours():
    texts = ["", None, " \n ", "one two", "a b " * 75, "word " * 100_000, "  Éa !!\n", "one two"]
    x, bounds = attention.encode(pa.array(texts))
    assert np.diff(bounds).tolist() == [1, 1, 1, 1, 2, attention.MOST, 1, 1]
    for i, text in enumerate(texts):
        alone, _ = attention.encode(pa.array([text], pa.string()))
        assert np.array_equal(alone, x[bounds[i]: bounds[i + 1]])


def test_one_bad_passage_gets_the_attention(spark):
    # Made-up texts: bad ones have a passage in capitals among ordinary ones.
    rng = np.random.default_rng(2)
    plain = lambda n: " ".join("".join(rng.choice(list("abcdeimnost"), 5)) for _ in range(n))
    texts = [(plain(300), 1) for _ in range(60)] + [
        (f"{plain(100 * i)} {plain(100).upper()} {plain(200 - 100 * i)}", 0) for i in (0, 1, 2) for _ in range(20)]
    network = attention.train(spark.createDataFrame(texts, "text string, quality int"))
    docs = [(plain(300), 0), (f"{plain(200)} {plain(100).upper()}", 1), ("", 2), (None, 3)]
    rated = attention.rate(spark.createDataFrame(docs, "text string, attention int").withColumn("id", F.col("attention")), network)
    good, bad, empty, null = sorted(rated.collect(), key=lambda r: r.id)
    assert good.quality > 0.7 > 0.3 > bad.quality
    assert max(bad.attention) == bad.attention[2] and abs(sum(bad.attention) - 1) < 1e-5
    assert (empty.quality, empty.attention) == (null.quality, [1.0])
    assert attention.rate(spark.createDataFrame([], "text string"), network).count() == 0


def test_labels_of_one_kind(spark):
    docs = spark.createDataFrame([("a b", 1), ("c", None), ("d", 7)], "text string, quality int")
    assert [r.quality for r in attention.rate(docs, attention.train(docs)).collect()] == [2 / 3] * 3
    assert attention.rate(docs, attention.train(docs.limit(0))).first().quality == 0.5


def test_held_out_accuracy(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    rated = jobs.rated_documents(spark, folder).join(jobs.read(spark, folder, "labels"), "doc_id").where("held_out")
    right = rated.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).collect()
    assert all(share > 0.97 for _, share in right)
