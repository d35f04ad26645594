"""Approximate jobs stay within their stated error of brute-force answers."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from placestats.functions.tags import tag_list
from placestats.operators import approx as ap
from placestats.operators.places import place_dimension
from placestats.sources.tables import read_photos, read_places


def _inputs(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    return read_photos(spark, folder), read_places(spark, folder)


def test_quantiles_within_one_percent_of_rank(spark, data_dir):
    photos, _ = _inputs(spark, data_dir)
    ns = sorted(r.n for r in photos.where(F.col("owner") != "").groupBy("owner")
                .agg(F.count(F.lit(1)).alias("n")).collect())
    q = ap.approx_owner_activity_quantiles(photos).collect()[0]
    assert q.owner_count == len(ns) and q.max_photos == ns[-1]
    for value, level in ((q.p50, 0.5), (q.p90, 0.9), (q.p99, 0.99)):
        ranks = [i + 1 for i, x in enumerate(ns) if x == value]
        target = math.ceil(level * len(ns))
        assert min(abs(r - target) for r in ranks) <= 0.01 * len(ns)


def test_distinct_tags_per_year_within_five_percent(spark, data_dir):
    photos, _ = _inputs(spark, data_dir)
    got = {r.year: (r.tag_estimate, r.photo_count) for r in ap.approx_distinct_tags_per_year(photos).collect()}
    from placestats.functions.dates import calendar_year
    rows = photos.select(calendar_year("date_taken").alias("year"), tag_list("tags").alias("t")) \
                 .where(F.col("year").isNotNull())
    exact = {r.year: (r.d, r.n) for r in rows.groupBy("year").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("t")))).alias("d"),
        F.count(F.lit(1)).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for y, (d, n) in exact.items():
        assert got[y][1] == n and abs(got[y][0] - d) <= 0.05 * d


def test_heavy_tags_keep_every_tag_above_the_share(spark, data_dir):
    photos, places = _inputs(spark, data_dir)
    country = {r.place_id: r.place_url.lstrip("/").split("/")[0] for r in place_dimension(places).collect()}
    uses = defaultdict(Counter)
    for r in photos.collect():
        if country.get(r.place_id):
            uses[country[r.place_id]].update(t for t in (r.tags or "").split(" ") if t)
    got = {(r.country, r.tag): r.tag_estimate for r in ap.approx_country_heavy_tags(photos, places).collect()}
    for name, tags in uses.items():
        total = sum(tags.values())
        assert {t for t, n in tags.items() if n > 0.01 * total} <= {t for c, t in got if c == name}
        assert all(tags[t] >= 0.005 * total and abs(n - tags[t]) <= 0.001 * total for (c, t), n in got.items() if c == name)
    assert got and {c for c, _ in got} <= set(uses)
