"""Statistics against plain Python, and trees on held-out texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from placestats.llm import jobs, quality


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i: i + 3]) for i in range(len(words) - 2))
    inside = {j for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]


def test_counts_match_plain_python():
    rng = random.Random(9)
    texts = [None, "", "\n\n", "a", "a\na", "a\na\n", "a b c", "a b c a b c", "a a a a"]
    texts += ["".join(rng.choice(["a", "é", "b ", " ", "\n", "x y\n", "$", "|", "\t", "中"]) for _ in range(rng.randrange(60)))
              for _ in range(500)]
    assert quality.count_texts(pa.array(texts))[:, :5].tolist() == [plain(t) for t in texts]
    assert quality.count_texts(pa.array([None], pa.string())).tolist() == [[0] * 7]


def test_held_out_accuracy_and_order(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    trees = jobs.quality_model(jobs.read(spark, folder, "documents"), folder)
    labels = jobs.read(spark, folder, "labels").select("doc_id", F.col("quality").alias("good")).where(jobs.held_out())
    rows = quality.rate(jobs.read(spark, folder, "documents"), trees).join(labels, "doc_id").toPandas()
    right = (rows.quality >= 0.5) == (rows.good == 1)
    assert right[rows.good == 1].mean() > 0.98 and right[rows.good == 0].mean() > 0.9
    x = quality.features(rows[quality.COUNTS].to_numpy(float))
    for f, direction in enumerate(quality.FEATURES.values()):
        if direction:
            more = x.copy()
            more[:, f] += np.random.default_rng(f).random(len(x)) * x[:, f].max()
            assert (direction * (trees.predict(more) - trees.predict(x)) >= -1e-12).all()


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, 1, "x"), ("", None, "x"), ("a b", 5, "x")], "text string, quality int, n_words string")
    trees = quality.train(docs)
    assert [r.n_words for r in quality.rate(docs, trees).orderBy("n_words").collect()] == [0, 0, 2]
    assert quality.rate(docs.limit(0), quality.train(docs.limit(0))).count() == 0
