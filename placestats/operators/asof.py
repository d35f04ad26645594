"""As-of joins: for each row, the version of its key that was valid at its time.

Rows are matched within periods of an hour.  The version that a key carries
into an hour comes from a small table with one row per key and hour, so no
task has to go through the whole history, or all rows, of a busy key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestats.sources.lines import parse_photo_lines, parse_place_lines

HOUR_MICROS = 3_600_000_000
# Stands for the time of versions that were always there.
ALWAYS = -(2 ** 62)


def latest_version_at(rows: DataFrame, versions: DataFrame, key: str, period: int = HOUR_MICROS) -> DataFrame:
    """``rows`` with ``version``: the struct of ``versions`` with the same ``key``
    and the greatest ``at`` not after the row's own, or null without one.

    ``at`` is in microseconds.  Several versions of a key at one time are not
    told apart, so give one.
    """
    hour = F.floor(F.col("at") / period).alias("hour")
    kept = F.struct(*[c for c in versions.columns if c != key]).alias("version")
    versions = versions.select(key, "at", hour, kept)
    # What a key carries out of an hour, and the hours for which rows need it.
    left = versions.groupBy(key, "hour").agg(F.max_by("version", "at").alias("version"))
    asked = rows.select(key, hour).distinct().select(key, "hour", F.lit(None).cast(versions.schema["version"].dataType).alias("version"))
    earlier = Window.partitionBy(key).orderBy("hour").rangeBetween(Window.unboundedPreceding, -1)
    carried = (left.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)))
               .withColumn("version", F.last("version", ignorenulls=True).over(earlier)).where("asked"))
    none = F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType)
    events = (versions.select(key, "hour", "at", "version", none.alias("row"))
              .unionByName(carried.select(key, "hour", F.lit(ALWAYS).alias("at"), "version", none.alias("row")))
              .unionByName(rows.select(key, hour, "at", F.lit(None).cast(versions.schema["version"].dataType).alias("version"),
                                       F.struct("*").alias("row"))))
    so_far = Window.partitionBy(key, "hour").orderBy("at", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("version", F.last("version", ignorenulls=True).over(so_far))
            .where(F.col("row").isNotNull()).select("row.*", "version"))


def arrived_photos_with_place(photo_feed: DataFrame, places: DataFrame, place_feed: DataFrame) -> DataFrame:
    """Every delivered photo record with the name and URL its place had when the
    record arrived.

    Delivered place records count from the moment they arrive (``valid_from``);
    before the first one, the stored place counts, of which the greatest URL and
    name hold.  All three columns are null while the place was unknown.
    """
    at = F.unix_micros("received_at").alias("at")
    stored = places.groupBy("place_id").agg(F.max(F.struct("place_url", "place_name")).alias("p")).select(
        "place_id", F.lit(ALWAYS).alias("at"), "p.place_name", "p.place_url")
    last = F.max(F.struct("file_name", "line_no", "place_name", "place_url")).alias("p")
    delivered = (parse_place_lines(place_feed, carry=("file_name", "line_no", "received_at"))
                 .groupBy("place_id", at).agg(last).select("place_id", "at", "p.place_name", "p.place_url"))
    photos = parse_photo_lines(photo_feed, carry=("file_name", "line_no", "received_at")).select(
        "file_name", "line_no", "photo_id", "place_id", "received_at", at)
    return latest_version_at(photos, stored.unionByName(delivered), "place_id").select(
        "file_name", "line_no", "photo_id", "place_id", "received_at", "version.place_name", "version.place_url",
        F.when(F.col("version.at") > ALWAYS, F.timestamp_micros("version.at")).alias("valid_from"))
