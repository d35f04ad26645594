"""Versions of places on deliveries that are made up for the test."""

from __future__ import annotations

from datetime import datetime

from placestats.operators.feeds import place_name_history
from placestats.sources.schemas import FEED, PLACES


def test_versions_follow_each_other(spark):
    days = [datetime(2013, 1, d) for d in range(1, 6)]
    places = spark.createDataFrame([(p, None, None, None, name, "7", f"/{name}") for p, name in (
        ("a", "Old"), ("a", "Old"), ("a", "Alt"), ("b", "Only"))], PLACES)
    line = lambda place, name: f"{place}\t1\t0\t0\t{name}\t7\t/{name}"
    feed = [(2, "a", "New"), (1, "a", "Old"), (3, "a", "New"), (4, "a", "Old"), (2, "c", "First")]
    rows = [("f", i, days[day], line(place, name)) for i, (day, place, name) in enumerate(feed)] + [("f", 9, days[0], "a\tshort")]
    found = place_name_history(places, spark.createDataFrame(rows, FEED)).orderBy("place_id", "version").collect()
    # A delivery that repeats the version before it starts none of its own.
    assert [(r.place_id, r.version, r.place_name, r.source, r.is_current) for r in found] == [
        ("a", 1, "Alt", "stored", False), ("a", 2, "Old", "stored", False), ("a", 3, "New", "delivered", False),
        ("a", 4, "Old", "delivered", True), ("b", 1, "Only", "stored", True), ("c", 1, "First", "delivered", True)]
    starts = [(r.valid_from, r.valid_to) for r in found]
    assert [(a and a.day, b and b.day) for a, b in starts] == [(None, None), (None, 3), (3, 5), (5, None), (None, None), (3, None)]
