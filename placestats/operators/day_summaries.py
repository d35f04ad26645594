"""Distinct photographers for any range of days, from stored daily summaries.

A summary row holds a locality's photos of one day: their number and a sketch
of their owners.  Sketches can be merged, so an owner seen on several days or in
several deliveries counts once, and the photos are never read again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.functions.dates import calendar_date
from placestats.operators.activity import placed_photos

# Sketches have 2 to this many cells: a standard error of 0.8 %, so that an
# estimate is practically never 5 % off, in at most 16 KB.
SKETCH_SIZE = 14


def summarise_days(photos: DataFrame, places: DataFrame) -> DataFrame:
    """(locality_url, day, photo_count, owners) of photos with an owner, a real
    date and a locality."""
    rows = placed_photos(photos.where(F.col("owner") != ""), places, ["owner", "date_taken"], ["locality_url"])
    return (rows.select("locality_url", calendar_date("date_taken").alias("day"), "owner")
            .where((F.col("locality_url") != "") & F.col("day").isNotNull())
            .groupBy("locality_url", "day")
            .agg(F.count(F.lit(1)).alias("photo_count"), F.hll_sketch_agg("owner", SKETCH_SIZE).alias("owners")))


def store_days(photos: DataFrame, places: DataFrame, store: str, delivery: str) -> None:
    """Add the summaries of a delivery's photos to the folder ``store``.

    Earlier deliveries are not read.  A delivery that is already there is an
    error, so that nothing counts twice.  Rows are laid out by day, which lets a
    range of days skip the files of other ones.
    """
    (summarise_days(photos, places).repartitionByRange("day", "locality_url").sortWithinPartitions("day")
     .write.mode("errorifexists").parquet(f"{store}/delivery={delivery}"))


def visitors_between(spark: SparkSession, store: str, first_day: date, last_day: date) -> DataFrame:
    """(locality_url, photo_count, user_estimate) of the photos taken from
    ``first_day`` to ``last_day``, both included, from the summaries in ``store``."""
    return (spark.read.parquet(store).where(F.col("day").between(first_day, last_day)).groupBy("locality_url")
            .agg(F.sum("photo_count").alias("photo_count"),
                 F.hll_sketch_estimate(F.hll_union_agg("owners")).cast("double").alias("user_estimate")))
