"""Routes on trips that are made up for the test."""

from __future__ import annotations

from collections import defaultdict

from placestats.operators import routes
from placestats.sources.schemas import PHOTOS, PLACES


def test_routes_of_any_length(spark, monkeypatch):
    # Small blocks, so that trips cross their borders.
    monkeypatch.setattr(routes, "BLOCK", 3)
    trips = {"ann": ["abcabcd", "xyz"], "bob": ["zabcabd"], "cy": ["aabbccabbc", "xy", "z"], "": ["abcabcd"], "di": ["d"]}
    rows = [(f"2010-{1 + t:02}-{1 + i:02}T00:00:0{i % 3}", p, owner) for owner, made in trips.items()
            for t, trip in enumerate(made) for i, p in enumerate(trip)]
    photos = spark.createDataFrame([(str(i), o, "", taken, p, None) for i, (taken, p, o) in enumerate(rows * 2)], PHOTOS)
    places = spark.createDataFrame([(p, None, None, None, p, "7", f"/{p}") for p in "abcdxyz"], PLACES)
    users = defaultdict(set)
    for owner in filter(None, trips):
        for trip in trips[owner]:
            stops = [p for i, p in enumerate(trip) if i == 0 or trip[i - 1] != p]
            for i in range(len(stops)):
                for j in range(i + 3, len(stops) + 1):
                    users[tuple(f"/{p}" for p in stops[i:j])].add(owner)
    found = [(tuple(r.route), r.user_count) for r in routes.frequent_routes(photos, places).collect()]
    assert sorted(found) == sorted((r, len(o)) for r, o in users.items() if len(o) >= 2)
    assert max(len(r) for r, _ in found) == 6
    assert routes.frequent_routes(photos.limit(0), places).count() == 0
