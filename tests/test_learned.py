"""Hotspot clustering and the tag classifier against brute-force versions on
small built rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from placestats.operators import hotspots as hs
from placestats.operators import tag_model as tm
from placestats.sources.schemas import PHOTOS, PLACES


def _place(pid, lat, lon, url):
    return (pid, 1, lat, lon, url.rsplit("/", 1)[-1], "7", url)


def _photo(pid, owner, tags, place):
    return (pid, owner, tags, "2010-01-01 00:00:00", place, 16)


def test_touching_dense_cells_form_one_hotspot(spark):
    # Made-up places: two touching cells, one lone cell, one sparse cell, and
    # two cells either side of the date line.
    places = spark.createDataFrame([
        _place("a", 10.005, 20.005, "/C/R/A"), _place("b", 10.015, 20.015, "/C/R/B"),
        _place("c", 11.005, 20.005, "/C/R/C"), _place("d", 12.005, 20.005, "/C/R/D"),
        _place("e", 5.005, 179.995, "/C/R/E"), _place("f", 5.005, -179.995, "/C/R/F"),
        _place("z", 0.0, 0.0, "/C/R/Z")], PLACES)
    rows = []
    for place, n in (("a", 3), ("b", 2), ("c", 2), ("d", 1), ("e", 2), ("f", 2), ("z", 5)):
        rows += [_photo(f"{place}{i}", f"u{i % 2}", "", place) for i in range(n)]
    photos = spark.createDataFrame(rows, PHOTOS)
    hotspots = hs.photo_hotspot_clusters(photos, places, 0.01, min_photos=2).collect()
    got = sorted((r.cell_count, r.photo_count, r.user_count) for r in hotspots)
    assert got == [(1, 2, 2), (2, 4, 2), (2, 5, 2)]
    across = [r for r in hotspots if r.photo_count == 4][0]
    assert abs(abs(across.center_longitude) - 180.0) < 1e-6


def _brute_force_votes(train, min_photos=2):
    n = len(train)
    by_tag = defaultdict(Counter)
    for loc, tags in train:
        for t in set(tags):
            by_tag[t][loc] += 1
    votes = {}
    for t, c in by_tag.items():
        df = sum(c.values())
        if df >= min_photos:
            loc, k = min(c.items(), key=lambda x: (-x[1], x[0]))
            votes[t] = (loc, k / df * math.log(n / df))
    prior = min(Counter(loc for loc, _ in train).items(), key=lambda x: (-x[1], x[0]))[0]
    return votes, prior


def _brute_force_predict(votes, prior, tags):
    score = Counter()
    for t in set(tags):
        if t in votes:
            score[votes[t][0]] += votes[t][1]
    if not score:
        return prior
    return min(score.items(), key=lambda x: (-x[1], x[0]))[0]


def test_out_of_fold_predictions_equal_brute_force(spark):
    # Made-up photos whose tags hint at their town, with noise tags.
    places = spark.createDataFrame([_place("p1", 1.0, 1.0, "/C/R/North"), _place("p2", 2.0, 2.0, "/C/R/South"),
                                    _place("p3", 3.0, 3.0, "/C/R/East")], PLACES)
    words = {"p1": "snow ski", "p2": "beach sun", "p3": "temple Market"}
    rows = []
    for i in range(90):
        place = ("p1", "p2", "p3")[i % 3 if i % 7 else (i + 1) % 3]
        noise = ("bridge", "night", "", "Snow")[i % 4]
        rows.append(_photo(str(i), "u", f"{words[place]} {noise} x{i % 5}", place))
    rows.append(_photo("90", "u", None, "p1"))
    photos = spark.createDataFrame(rows, PHOTOS)
    got = {r.photo_id: r for r in tm.tag_locality_classifier(photos, places).collect()}
    assert len(got) == 91

    urls = {"p1": "/C/R/North", "p2": "/C/R/South", "p3": "/C/R/East"}
    fold = {r.photo_id: r.fold for r in got.values()}
    examples = [(str(r[0]), urls[r[4]], [t.lower() for t in (r[2] or "").split(" ") if t]) for r in rows]
    for pid, loc, tags in examples:
        votes, prior = _brute_force_votes([(l2, t2) for p2, l2, t2 in examples if fold[p2] != fold[pid]])
        assert got[pid].predicted_locality == _brute_force_predict(votes, prior, tags), pid
        assert got[pid].correct == (got[pid].predicted_locality == loc)


def test_guesses_cover_every_unplaced_photo(spark):
    places = spark.createDataFrame([_place("p1", 1.0, 1.0, "/C/R/North"), _place("p2", 2.0, 2.0, "/C/R/South"),
                                    ("p9", 1, 0.0, 0.0, "Region", "8", "/C/R")], PLACES)
    rows = [_photo(str(i), "u", ("snow" if i % 2 else "beach") + " trip", ("p1", "p2")[i % 2 == 0])
            for i in range(20)]
    rows += [_photo("a", "u", "snow", ""), _photo("b", "u", "beach", None),
             _photo("c", "u", "nothing", "p9"), _photo("d", "u", "", "gone")]
    photos = spark.createDataFrame(rows, PHOTOS)
    # A repeated row is reported as often, with the votes of one.
    twice = tm.unmatched_photo_locality_guess(photos.unionByName(photos.where("photo_id = 'a'")), places)
    assert [r.voting_tags for r in twice.where("photo_id = 'a'").collect()] == [1, 1]
    got = {r.photo_id: (r.guessed_locality_url, r.voting_tags)
           for r in tm.unmatched_photo_locality_guess(photos, places).collect()}
    assert got == {"a": ("/C/R/North", 1), "b": ("/C/R/South", 1),
                   "c": ("/C/R/North", 0), "d": ("/C/R/North", 0)}


def test_classifier_beats_the_most_common_locality(spark, data_dir):
    from placestats.sources.tables import read_photos, read_places

    folder = str(data_dir / "sf0.001")
    photos, places = read_photos(spark, folder), read_places(spark, folder)
    pred = tm.tag_locality_classifier(photos, places)
    accuracy = pred.agg(F.avg(F.col("correct").cast("double"))).collect()[0][0]
    majority = (tm.labelled_photos(photos, places).groupBy("locality_url").count()
                .agg(F.max("count") / F.sum("count")).collect()[0][0])
    assert accuracy > majority + 0.1


def _few_photos(spark):
    # Made-up photos of two localities; one has no tags.
    places = spark.createDataFrame([_place("a", 1.0, 1.0, "/C/R/A"), _place("b", 2.0, 2.0, "/C/R/B")], PLACES)
    rows = [_photo(str(i), "u", "" if i == 7 else "sea sun" if i % 2 else "hill sun", "ab"[i % 2]) for i in range(12)]
    return spark.createDataFrame(rows, PHOTOS), places


def test_the_text_of_a_photo_is_not_grouped_with_each_of_its_tags(spark):
    plan = tm.tag_locality_classifier(*_few_photos(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "tags#" in plan
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "tags#" in line]


def test_the_report_on_localities_keeps_no_text(spark):
    plan = tm.locality_classifier_report(*_few_photos(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "tags#" not in plan
