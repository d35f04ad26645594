"""Stored summaries and cleaned tables on inputs that are made up for the tests."""

from __future__ import annotations
from datetime import date

import pytest
from pyspark.sql import functions as F

from placestats.functions.dates import calendar_date
from placestats.operators import day_summaries
from placestats.operators.activity import placed_photos
from placestats.operators.feeds import photo_feed_upsert
from placestats.operators.places import place_dimension
from placestats.operators.tags import locality_counts_and_tags
from placestats.sources.tables import read_photos, read_places


def test_day_summaries_answer_any_range(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.01")
    photos, places = read_photos(spark, folder), read_places(spark, folder)
    half = F.xxhash64("photo_id") % 2 == 0
    for delivery, part in (("one", photos.where(half)), ("two", photos.where(~half)), ("none", photos.limit(0))):
        day_summaries.store_days(part, places, f"{scratch}/days", delivery)
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        day_summaries.store_days(photos, places, f"{scratch}/days", "two")
    rows = placed_photos(photos.where("owner != ''"), places, ["owner", "date_taken"], ["locality_url"]).withColumn(
        "day", calendar_date("date_taken")).where("locality_url != ''").cache()
    for first, last in ((date(2008, 3, 15), date(2010, 8, 20)), (date(2009, 7, 1), date(2009, 7, 1)), (date(1900, 1, 1), date(2999, 1, 1))):
        exact = rows.where(F.col("day").between(first, last)).groupBy("locality_url").agg(
            F.count(F.lit(1)), F.count_distinct("owner")).collect()
        found = {r.locality_url: r for r in day_summaries.visitors_between(spark, f"{scratch}/days", first, last).collect()}
        assert len(found) == len(exact) > 0
        assert all(found[u].photo_count == n and abs(found[u].user_estimate - users) <= 0.05 * users for u, n, users in exact)
