"""Neighbours and merged places against a search over all pairs, on made-up places."""

from __future__ import annotations

import math
import random

import pytest

from placestats.operators import neighbours
from placestats.operators.graphs import connected_components
from placestats.operators.neighbours import main_place_ids, nearest_localities
from placestats.sources.schemas import PLACES


def km(a, b):
    (lat, lon), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat - lat2) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j - 1] + (x != y), row[j] + 1, new[j - 1] + 1))
        row = new
    return row[-1]


@pytest.mark.parametrize("count", [4, 400])
def test_nearest_matches_all_pairs(spark, count):
    rng = random.Random(count)
    spots = [(89.9, 10.0), (89.9, -170.0), (10.0, 179.99), (10.0, -179.99), (-90.0, 3.0)]
    # A dense town, copies at one point and remote places all over the world.
    spots += [(48 + rng.random() / 50, 11 + rng.random() / 50) for _ in range(count // 2)] + [(5.5, 5.5)] * (count // 20)
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count - len(spots))]
    points = {f"p{i:03}": p for i, p in enumerate(spots[:count])}
    places = spark.createDataFrame([(i, None, *p, f"name {i}", "7", f"/C/R/{i}") for i, p in points.items()] + [
        ("x", None, None, 1.0, "x", "7", "/x"), ("y", None, 91.0, 1.0, "y", "7", "/y"), ("z", None, 0.0, 0.0, "z", "7", "/z")], PLACES)
    found = {}
    for r in sorted(nearest_localities(places).collect(), key=lambda r: (r.place_id, r.rank)):
        found.setdefault(r.place_id, []).append(r)
    assert set(found) == set(points)
    for i, rows in found.items():
        best = sorted((round(km(points[i], p), 7), j) for j, p in points.items() if j != i)[:5]
        assert [r.rank for r in rows] == list(range(1, len(best) + 1))
        assert all(abs(r.distance_km - d) < 1e-4 for r, (d, _) in zip(rows, best))
        assert [r.near_id for r in rows if r.distance_km == 0] == [j for d, j in best if d == 0]
        assert all(r.near_name == f"name {r.near_id}" for r in rows)


def test_merged_places_match_all_pairs(spark):
    rng = random.Random(8)
    names = ["Old Harbour Quarter, Big City", "Rye", "Market Square, Town"]
    rows = []
    for i in range(120):
        name = list(rng.choice(names))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name))
            name[at: at + rng.randrange(2)] = rng.choice(["", "é", " ", "X"])
        spot = rng.choice([(50.0, 179.99), (50.02, -179.99), (50.0, 20.0), (50.044, 20.0)])
        rows.append((f"i{i:03}", None, *spot, "".join(name), rng.choice(["7", "22"]), "/u"))
    main = {r[0]: r[0] for r in rows}
    clean = {r[0]: r[4].lower().replace(" ", "").replace(",", "") for r in rows}
    changed = True
    while changed:
        changed = False
        for a in rows:
            for b in rows:
                if main[b[0]] < main[a[0]] and a[5] == b[5] and km(a[2:4], b[2:4]) <= 5 and edits(clean[a[0]], clean[b[0]]) <= 2:
                    main[a[0]], changed = main[b[0]], True
    assert {r.place_id: r.main_id for r in main_place_ids(spark.createDataFrame(rows, PLACES)).collect()} == main
    assert 1 < len(set(main.values())) < 100


def test_looked_up_places_are_not_broadcast(spark, monkeypatch):
    # Few places make many rows to look up; the plan must not copy them to every task.
    seen = []
    monkeypatch.setattr(neighbours, "connected_components", lambda links: seen.append(links) or connected_components(links))
    rows = [(f"i{i}", None, 50.0, 20.0 + i / 1000, f"Old Harbour Quarter {i}", "7", f"/{i}") for i in range(5)]
    assert {r.main_id for r in main_place_ids(spark.createDataFrame(rows, PLACES)).collect()} == {"i0"}
    assert "Broadcast" not in seen[0]._jdf.queryExecution().executedPlan().toString()
