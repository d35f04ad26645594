"""The as-of join against a search through all versions."""

from __future__ import annotations

import random

from placestats.operators.asof import latest_version_at


def test_latest_version_matches_search(spark):
    rng = random.Random(4)
    versions = {(rng.choice("abc"), rng.randrange(-300, 300)): i for i in range(60)}
    rows = [(i, rng.choice(["a", "b", "c", "d", None]), rng.randrange(-320, 320)) for i in range(200)]
    found = latest_version_at(spark.createDataFrame(rows + rows[:3], "id int, key string, at long"), spark.createDataFrame(
        [(k, at, v) for (k, at), v in versions.items()], "key string, at long, name int"), "key", period=50).collect()
    best = lambda key, at: max(((t, v) for (k, t), v in versions.items() if k == key and t <= at), default=None)
    assert sorted((r.id, r.version and tuple(r.version)) for r in found) == sorted(
        (i, best(key, at)) for i, key, at in rows + rows[:3])


def test_empty_sides(spark):
    rows, versions = spark.createDataFrame([(1, "a", 5)], "id int, key string, at long"), spark.createDataFrame(
        [], "key string, at long, name int")
    assert latest_version_at(rows, versions, "key").first().version is None
    assert latest_version_at(rows.limit(0), versions, "key").count() == 0
