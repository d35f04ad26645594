"""Delivered feeds: merging into the stored tables, history and monitoring.

A feed row is one received line with its file, line number and arrival time.
The latest delivery of an id (by arrival, then file name, then line number)
replaces the stored rows of that id; rerunning a merge with the same feed
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestats.functions.dates import date_time_timestamp
from placestats.functions.text import fields
from placestats.operators.activity import placed_photos
from placestats.operators.joins import DEFAULT_BROADCAST_LIMIT, join_dimension
from placestats.operators.ranking import global_rank
from placestats.sources.lines import (
    PHOTO_COLUMNS, PHOTO_FIELDS, PLACE_COLUMNS, feed_rejects, parse_photo_lines, parse_place_lines,
)
from placestats.sources.snapshots import replace_table

DELIVERY_ORDER = ("received_at", "file_name", "line_no")


def _latest(records: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per ``key``: the record of the latest delivery."""
    best = F.max(F.struct(*DELIVERY_ORDER, *[c for c in columns if c != key])).alias("_best")
    return records.groupBy(key).agg(best).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in columns if c != key]).select(*columns)


def upsert(stored: DataFrame, records: DataFrame, key: str, columns: list[str],
           limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Stored rows whose ``key`` has no delivered record, unchanged with their
    repeats, plus the latest delivered record of every delivered key."""
    latest = _latest(records, key, columns)
    kept = join_dimension(stored.select(*columns), latest.select(key), key, "left_anti", limit)
    return kept.unionByName(latest)


def photo_feed_upsert(photos: DataFrame, photo_feed: DataFrame,
                      limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The photo table after merging the delivered photo lines."""
    records = parse_photo_lines(photo_feed, carry=DELIVERY_ORDER)
    return upsert(photos, records, "photo_id", PHOTO_COLUMNS, limit)


def place_feed_upsert(places: DataFrame, place_feed: DataFrame,
                      limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The place table after merging the delivered place lines."""
    records = parse_place_lines(place_feed, carry=DELIVERY_ORDER)
    return upsert(places, records, "place_id", PLACE_COLUMNS, limit)


def place_name_history(places: DataFrame, place_feed: DataFrame) -> DataFrame:
    """Versions of each place's name and URL with their validity periods.

    Stored rows come first (valid from the beginning, ``valid_from`` null);
    several stored versions of one id are ordered so that the one the reports
    use (greatest url, name, type) is the latest.  Delivered records follow in
    delivery order.  Consecutive deliveries of the same (name, url, type)
    collapse into one version; ``valid_to`` is the start of the next version
    and null for the current one (``is_current``) and for stored versions that
    another stored version replaced, as the time of that is not known.
    """
    stored = (places.select("place_id", "place_name", "place_url", "place_type_id")
                    .distinct()
                    .select("*", F.lit(None).cast("timestamp").alias("valid_from"),
                            F.lit("stored").alias("source"),
                            F.lit(None).cast("string").alias("_file"),
                            F.lit(None).cast("bigint").alias("_line")))
    delivered = (parse_place_lines(place_feed, carry=DELIVERY_ORDER)
                 .select("place_id", "place_name", "place_url", "place_type_id",
                         F.col("received_at").alias("valid_from"), F.lit("delivered").alias("source"),
                         F.col("file_name").alias("_file"), F.col("line_no").alias("_line")))
    rows = stored.unionByName(delivered)
    # A place's versions form one small window partition.
    order = [F.col("valid_from").asc_nulls_first(), F.col("_file"), F.col("_line"),
             F.col("place_url"), F.col("place_name"), F.col("place_type_id")]
    w = Window.partitionBy("place_id").orderBy(*order)
    version_key = F.struct("place_name", "place_url", "place_type_id")
    changed = F.coalesce(F.lag(version_key).over(w) != version_key, F.lit(True))
    marked = rows.withColumn("_new", changed).where("_new")
    w2 = Window.partitionBy("place_id").orderBy(*order)
    return (marked.withColumn("version", F.row_number().over(w2))
                  .withColumn("valid_to", F.lead("valid_from").over(w2))
                  .withColumn("is_current", F.lead("version").over(w2).isNull())
                  .select("place_id", "version", "place_name", "place_url", "place_type_id",
                          "source", "valid_from", "valid_to", "is_current"))


def feed_file_summary(photo_feed: DataFrame, photos: DataFrame) -> DataFrame:
    """Per delivered photo file: lines, records, rejects, updates of stored
    photos, re-sent lines and the arrival span.

    A re-sent line is a record whose whole text occurs in an earlier feed
    row; the first occurrence of each text is found by an aggregation (map-
    side combined, so a text delivered very often does not pile onto one
    task) and joined back.
    """
    rows = photo_feed.withColumn("_record", F.size(fields(F.col("line"))) >= PHOTO_FIELDS)
    first = (rows.groupBy("line")
                 .agg(F.min(F.struct(*DELIVERY_ORDER)).alias("_first")))
    flagged = (rows.join(first, "line")
                   .withColumn("_repeat", F.col("_record") & (F.struct(*DELIVERY_ORDER) != F.col("_first"))))
    per_file = flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(F.col("_record"), 1)).alias("record_count"),
        F.count(F.when(~F.col("_record"), 1)).alias("reject_count"),
        F.count(F.when(F.col("_repeat"), 1)).alias("repeat_count"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    records = parse_photo_lines(photo_feed, carry=("file_name",))
    updates = (records.join(photos.select("photo_id"), "photo_id", "left_semi")
                      .groupBy("file_name").agg(F.count(F.lit(1)).alias("update_count")))
    return (per_file.join(updates, "file_name", "left")
                    .select("file_name", "line_count", "record_count", "reject_count",
                            F.coalesce("update_count", F.lit(0)).cast("bigint").alias("update_count"),
                            "repeat_count", "first_received", "last_received"))


def late_feed_records(photo_feed: DataFrame, max_days: int = 30) -> DataFrame:
    """Photo records taken more than ``max_days`` days before they arrived."""
    records = parse_photo_lines(photo_feed, carry=DELIVERY_ORDER)
    taken = date_time_timestamp(F.col("date_taken"))
    micros = F.unix_micros("received_at") - F.unix_micros("taken")
    day = 86_400_000_000
    return (records.select("file_name", "line_no", "photo_id", taken.alias("taken"), "received_at")
                   .where(F.col("taken").isNotNull())
                   .withColumn("_micros", micros)
                   .where(F.col("_micros") > max_days * day)
                   .select("file_name", "line_no", "photo_id", "taken", "received_at",
                           F.floor(F.col("_micros") / day).cast("bigint").alias("lateness_days")))


def rejects_by_file(feed: DataFrame, min_fields: int) -> DataFrame:
    """Per delivered file and reason, the lines that cannot be read, and their
    share of the file's lines."""
    line = F.regexp_replace("line", r"\t+\z", "")
    reason = F.when(line == "", "empty").when(F.size(F.split(line, "\t")) < min_fields, "short")
    # One row per file and reason, so the window over a file has three at most.
    counts = feed.groupBy("file_name", reason.alias("reason")).agg(F.count(F.lit(1)).alias("reject_count"))
    lines = F.sum("reject_count").over(Window.partitionBy("file_name"))
    return (counts.withColumn("line_count", lines).where(F.col("reason").isNotNull())
            .withColumn("reject_share", F.col("reject_count") / F.col("line_count")))


def take_delivery(photos: DataFrame, places: DataFrame, photo_feed: DataFrame, place_feed: DataFrame,
                  store: str) -> tuple[DataFrame, DataFrame]:
    """Merge a delivery into both tables and store them, with the lines that
    can't be read, as ``photos``, ``places`` and ``rejects`` under ``store``.

    Returns the stored photos and places.  Taking the same delivery again
    leaves their rows as they are.
    """
    replace_table(feed_rejects(photo_feed, place_feed), f"{store}/rejects")
    return (replace_table(photo_feed_upsert(photos, photo_feed), f"{store}/photos"),
            replace_table(place_feed_upsert(places, place_feed), f"{store}/places"))


def locality_changes(before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Photo count and rank of every locality URL in two states of the
    (photos, places) tables; without photos the count is 0 and the rank null."""
    order = [F.col("photo_count").desc(), F.col("locality_url").asc()]
    sides = []
    for name, (photos, places) in (("before", before), ("after", after)):
        counts = (placed_photos(photos, places, [], ["locality_url"])
                  .groupBy("locality_url").agg(F.count(F.lit(1)).alias("photo_count")))
        sides.append(global_rank(counts, order).select(
            "locality_url", F.col("photo_count").alias(f"{name}_count"), F.col("rank").alias(f"{name}_rank")))
    count = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    return sides[0].join(sides[1], "locality_url", "full").select(
        "locality_url", count("before_count"), count("after_count"), "before_rank", "after_rank")
