"""Approximate answers that stay cheap for every group at once.

Distinct counts use Spark's HyperLogLog++ sketch (one small register array
per group, merged map-side); quantiles use the Greenwald-Khanna summary of
``percentile_approx``; a sample scales counts up.  Each states its error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.functions.dates import calendar_year
from placestats.functions.places import url_country
from placestats.functions.tags import tag_list
from placestats.operators.joins import DEFAULT_BROADCAST_LIMIT, join_dimension
from placestats.operators.places import place_dimension

# Relative standard deviation of the distinct-count sketches (2^14 registers).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summary: rank error at most 1/10000 of the rows.
QUANTILE_ACCURACY = 10_000
# Sketch estimates below this are replaced by an exact recount.
EXACT_BELOW = 200


def approx_locality_photographers(photos: DataFrame, places: DataFrame,
                                  exact_below: int = EXACT_BELOW,
                                  limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """(locality_url, user_estimate, photo_count): sketched distinct owners
    and exact photos per locality URL.

    Localities whose sketch estimate is under ``exact_below`` are recounted
    exactly (their owner sets are small by definition), so small counts are
    exact and large ones carry the sketch's error.
    """
    dim = place_dimension(places).select("place_id", "locality_url")
    j = join_dimension(photos.select("place_id", "owner"), dim, "place_id", limit=limit)
    owner = F.when(F.col("owner") != "", F.col("owner"))
    sketched = j.groupBy("locality_url").agg(
        F.approx_count_distinct(owner, DISTINCT_RSD).alias("_sketch"),
        F.count(F.lit(1)).alias("photo_count"))
    small = sketched.where(F.col("_sketch") < exact_below).select("locality_url")
    exact = (join_dimension(j, small, "locality_url", "left_semi", limit)
             .groupBy("locality_url").agg(F.count_distinct(owner).alias("_exact")))
    return (sketched.join(exact, "locality_url", "left")
                    .select("locality_url",
                            F.coalesce("_exact", "_sketch").cast("double").alias("user_estimate"),
                            "photo_count"))


def approx_country_heavy_tags(photos: DataFrame, places: DataFrame, share: float = 0.01,
                              limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """(country, tag, tag_estimate): tags above ``share`` of their country's
    tag uses.

    Counts per (country, tag) are combined map-side, so each task ships one
    row per distinct pair it saw; the per-country totals are a second small
    aggregation of the same counts.  The estimates are the exact counts.
    """
    dim = place_dimension(places).withColumn("country", url_country("place_url")) \
        .select("place_id", "country")
    j = join_dimension(photos.select("place_id", "tags"), dim, "place_id", limit=limit) \
        .where(F.col("country").isNotNull())
    counts = (j.select("country", F.explode_outer(tag_list("tags")).alias("tag"))
               .where(F.col("tag").isNotNull())
               .groupBy("country", "tag").agg(F.count(F.lit(1)).alias("n")))
    totals = counts.groupBy("country").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "country")
                  .where(F.col("n") > share * F.col("_total"))
                  .select("country", "tag", F.col("n").cast("double").alias("tag_estimate")))


def approx_owner_activity_quantiles(photos: DataFrame) -> DataFrame:
    """One row: owners, approximate median / 90th / 99th percentile of photos
    per owner, and the exact maximum."""
    per_owner = (photos.where(F.col("owner") != "").groupBy("owner")
                       .agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return per_owner.agg(F.count(F.lit(1)).alias("owner_count"), q.alias("_q"),
                         F.max("n").alias("max_photos")) \
        .select("owner_count", F.col("_q")[0].cast("bigint").alias("p50"),
                F.col("_q")[1].cast("bigint").alias("p90"), F.col("_q")[2].cast("bigint").alias("p99"),
                F.col("max_photos").cast("bigint").alias("max_photos"))


def approx_distinct_tags_per_year(photos: DataFrame) -> DataFrame:
    """(year, tag_estimate, photo_count): sketched distinct tags and exact
    photo rows per year taken, in one pass (a row's first tag position, or
    its empty tag list, counts the row)."""
    rows = photos.select(calendar_year("date_taken").alias("year"), tag_list("tags").alias("_t")) \
                 .where(F.col("year").isNotNull())
    occ = rows.select("year", F.posexplode_outer("_t").alias("_pos", "tag"))
    return occ.groupBy("year").agg(
        F.approx_count_distinct("tag", DISTINCT_RSD).cast("double").alias("tag_estimate"),
        F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), 1)).alias("photo_count"))


def sampled_locality_counts(photos: DataFrame, places: DataFrame, fraction: float = 0.1,
                            seed: int = 42, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """(locality_url, sample_count, photo_estimate, standard_error, fraction):
    photos per locality URL estimated from a Bernoulli sample of photo rows.

    The estimate is sample_count / fraction; its standard error is
    sqrt(sample_count * (1 - fraction)) / fraction.  Sampling happens at the
    scan, before the join, so only the sample is joined and shuffled.
    """
    dim = place_dimension(places).select("place_id", "locality_url")
    sample = photos.select("place_id").sample(withReplacement=False, fraction=fraction, seed=seed)
    j = join_dimension(sample, dim, "place_id", limit=limit)
    return (j.groupBy("locality_url").agg(F.count(F.lit(1)).alias("sample_count"))
             .select("locality_url", "sample_count",
                     (F.col("sample_count") / fraction).alias("photo_estimate"),
                     (F.sqrt(F.col("sample_count") * (1 - fraction)) / fraction).alias("standard_error"),
                     F.lit(fraction).alias("fraction")))
