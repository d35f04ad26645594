"""Moves, hotspot names, classifier figures and stored tables on small inputs
that are made up for the tests."""

from __future__ import annotations

from collections import Counter

from placestats.operators import feeds, hotspots, tag_model
from placestats.sources.tables import read_photo_feed, read_photos, read_place_feed, read_places

PLACES = ("place_id string, woeid long, latitude double, longitude double, place_name string, "
          "place_type_id string, place_url string")
PHOTOS = "photo_id string, owner string, tags string, date_taken string, place_id string, accuracy int"


def test_hotspots_join_touching_cells_and_keep_those_without_tags(spark):
    spots = {"p": (10.001, 20.001), "q": (10.011, 19.991), "r": (-5.0, -179.999), "s": (-5.0, 179.999), "t": (0.0, 0.0)}
    places = spark.createDataFrame([(p, 1, lat, lon, f"{p}town", "7", "/C/R/x") for p, (lat, lon) in spots.items()], PLACES)
    rows = [(str(i), "me", {"p": "sun sun ptown 2010x", "q": "Sea sun"}.get(p), "2010-01-01", p, None)
            for i, p in enumerate("ppqqrrsstt")]
    got = hotspots.hotspot_top_tags(spark.createDataFrame(rows, PHOTOS), places, min_photos=2).collect()
    assert {(r.cell_lat, r.cell_lon, r.photo_count, tuple(map(tuple, r.top_tags))) for r in got} == {
        (1000, 2000, 4, (("sun", 6), ("Sea", 2))), (-500, -18000, 2, ()), (-500, 17999, 2, ())}


def test_classifier_report_counts_the_predictions(spark):
    # Every photo is tested on photos of other ids, of which enough share its tag.
    places = spark.createDataFrame([(p, 1, 1.0, 1.0, p, "7", f"/C/R/{p}") for p in "abc"], PLACES)
    tags = [("a", "sea")] * 40 + [("b", "hill")] * 30 + [("b", "sea")] * 10 + [("a", "")] * 5 + [("c", "once")]
    photos = spark.createDataFrame([(str(i), "me", t, "2010-01-01", p, None) for i, (p, t) in enumerate(tags)], PHOTOS)
    report = tag_model.locality_classifier_report(photos, places)
    # Photos without a tag, or with one nobody else uses, have no prediction.
    assert {tuple(r) for r in report.select("locality", "support", "predicted_count", "correct_count").collect()} == {
        ("a", 45, 50, 40), ("b", 40, 30, 30), ("c", 1, 0, 0)}
    assert {r.locality: (r.precision, r.recall) for r in report.collect()} == {
        "a": (0.8, 40 / 45), "b": (1.0, 0.75), "c": (None, 0.0)}


def test_a_delivery_taken_twice_changes_nothing(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    feed = read_photo_feed(spark, folder), read_place_feed(spark, folder)
    once = feeds.take_delivery(read_photos(spark, folder), read_places(spark, folder), *feed, str(scratch))
    twice = feeds.take_delivery(*once, *feed, str(scratch))
    for a, b in zip(once, twice):
        assert Counter(a.collect()) == Counter(b.collect())
