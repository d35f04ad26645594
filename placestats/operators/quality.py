"""Data-quality reports: what the reports cannot use, and why.

Photos and places arrive dirty: repeated and conflicting ids, unknown or
empty place ids, padded types, names and URLs that disagree, odd dates and
owners.  These reports size each problem so a team can see what the ranking
reports silently skip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.functions.dates import DATETIME_FULL, calendar_date
from placestats.functions.places import (
    LOCALITY_TYPE, NEIGHBOURHOOD_TYPE, is_usable_type, locality_from_name, url_segments,
)
from placestats.operators.joins import DEFAULT_BROADCAST_LIMIT, join_dimension
from placestats.operators.places import dedupe_places

_PHOTO_COLUMNS = ["photo_id", "owner", "tags", "date_taken", "place_id", "accuracy"]
_PLACE_COLUMNS = ["place_id", "woeid", "latitude", "longitude", "place_name", "place_type_id", "place_url"]


def unmatched_photos(photos: DataFrame, places: DataFrame,
                     limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Photos whose place_id has no usable place row, with the reason:
    ``empty`` (blank id), ``not_found`` (no place row) or ``other_type``."""
    status = places.groupBy("place_id").agg(F.max(is_usable_type("place_type_id")).alias("_usable"))
    j = join_dimension(photos.select("photo_id", "owner", "place_id"), status, "place_id", "left", limit)
    reason = (F.when(F.trim(F.col("place_id")) == "", "empty")
               .when(F.col("_usable").isNull(), "not_found")
               .otherwise("other_type"))
    return (j.where(F.col("_usable").isNull() | ~F.col("_usable"))
             .select("photo_id", "owner", "place_id", reason.alias("reason")))


def missing_place_ids(photos: DataFrame, places: DataFrame,
                      limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Place ids used by photos but absent from the place table, with the
    photos and distinct photographers they strand."""
    known = places.select("place_id").distinct()
    stranded = join_dimension(photos.select("place_id", "owner"), known, "place_id", "left_anti", limit)
    owner = F.when(F.col("owner") != "", F.col("owner"))
    return stranded.groupBy("place_id").agg(F.count(F.lit(1)).alias("photo_count"),
                                            F.count_distinct(owner).alias("user_count"))


def duplicate_photo_ids(photos: DataFrame) -> DataFrame:
    """Photo ids with two or more rows: ``exact`` repeats or ``conflict``."""
    versions = photos.groupBy(*_PHOTO_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (versions.groupBy("photo_id")
                    .agg(F.sum("_n").cast("bigint").alias("row_count"),
                         F.count(F.lit(1)).alias("version_count"))
                    .where(F.col("row_count") >= 2)
                    .withColumn("kind", F.when(F.col("version_count") == 1, "exact").otherwise("conflict")))


def place_id_conflicts(places: DataFrame) -> DataFrame:
    """Place ids with more than one distinct row, and the version the reports use."""
    versions = places.select(*_PLACE_COLUMNS).distinct()
    return (versions.groupBy("place_id")
                    .agg(F.count(F.lit(1)).alias("version_count"),
                         F.max(F.struct("place_url", "place_name", "place_type_id")).alias("_best"))
                    .where(F.col("version_count") >= 2)
                    .select("place_id", "version_count",
                            F.col("_best.place_name").alias("chosen_name"),
                            F.col("_best.place_url").alias("chosen_url")))


def place_name_url_mismatch(places: DataFrame) -> DataFrame:
    """Usable places whose name hierarchy and URL hierarchy disagree on depth
    or on the leaf (URL leaf read with ``+`` as space and %-escapes decoded)."""
    d = dedupe_places(places)
    seg = url_segments("place_url")
    stripped = F.regexp_replace("place_url", r"\A/+|/+\z", "")
    out = d.select(
        "place_id", "place_name", "place_url",
        F.size(F.split("place_name", ",")).cast("int").alias("name_depth"),
        F.when(stripped == "", 0).otherwise(F.size(seg)).cast("int").alias("url_depth"),
        F.trim(F.substring_index("place_name", ",", 1)).alias("name_leaf"),
        F.try_url_decode(F.element_at(seg, -1)).alias("url_leaf"))
    return out.where((F.col("name_depth") != F.col("url_depth"))
                     | ~F.col("name_leaf").eqNullSafe(F.col("url_leaf")))


def localities_without_place_row(places: DataFrame) -> DataFrame:
    """Parent names of neighbourhoods that no locality row carries."""
    d = dedupe_places(places)
    hoods = (d.where((F.col("place_type_id") == NEIGHBOURHOOD_TYPE) & F.col("place_name").contains(","))
              .select(locality_from_name("place_name", "place_type_id").alias("locality")))
    named = d.where(F.col("place_type_id") == LOCALITY_TYPE).select(F.col("place_name").alias("locality"))
    return (hoods.join(named, "locality", "left_anti")
                 .groupBy("locality").agg(F.count(F.lit(1)).alias("neighbourhood_count")))


def places_without_photos(places: DataFrame, photos: DataFrame,
                          limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Usable places that no photo refers to.

    Photo place ids are first reduced to their distinct values (a partial
    aggregation bounded by the number of places referenced).
    """
    used = photos.select("place_id").distinct()
    return join_dimension(dedupe_places(places).select("place_id", "place_name", "place_type_id"),
                          used, "place_id", "left_anti", limit)


def date_class(date_taken: str = "date_taken"):
    """Shape of a date_taken value: null, empty, zero, datetime, datetime_t,
    date or other."""
    t = F.col(date_taken)
    real = calendar_date(t, None).isNotNull()
    return (F.when(t.isNull(), "null")
             .when(t == "", "empty")
             .when(t.startswith("0000-00-00"), "zero")
             .when(t.rlike(DATETIME_FULL) & (F.substring(t, 11, 1) == " ") & real, "datetime")
             .when(t.rlike(DATETIME_FULL) & (F.substring(t, 11, 1) == "T") & real, "datetime_t")
             .when(t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & real, "date")
             .otherwise("other"))


def date_taken_quality(photos: DataFrame) -> DataFrame:
    """Photo rows per date_taken shape."""
    return photos.groupBy(date_class().alias("date_class")).agg(F.count(F.lit(1)).alias("photo_count"))


def place_type_profile(places: DataFrame) -> DataFrame:
    """Place rows and distinct ids per raw type value, and whether it is used."""
    return (places.groupBy("place_type_id")
                  .agg(F.count(F.lit(1)).alias("row_count"),
                       F.count_distinct("place_id").alias("distinct_places"))
                  .withColumn("accepted", is_usable_type("place_type_id")))


def owner_class(owner: str = "owner"):
    """null, empty, short (one character), comma, space or ok; first match."""
    o = F.col(owner)
    return (F.when(o.isNull(), "null")
             .when(o == "", "empty")
             .when(F.length(o) == 1, "short")
             .when(o.contains(","), "comma")
             .when(o.rlike(r"\s"), "space")
             .otherwise("ok"))


def owner_quality(photos: DataFrame) -> DataFrame:
    """Photo rows and distinct owner values per owner class (null is a value)."""
    return (photos.groupBy(owner_class().alias("owner_class"))
                  .agg(F.count(F.lit(1)).alias("photo_count"),
                       (F.count_distinct("owner")
                        + F.max(F.col("owner").isNull().cast("int"))).cast("bigint").alias("owner_count")))
