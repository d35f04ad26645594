"""Delivered tab-separated lines: parsing into records and quarantining the rest.

A line is split on tabs after its trailing tabs are removed, so trailing
empty fields do not count.  Photo records need 5 fields, place records 7;
extra fields are ignored and field text is kept exactly as delivered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.functions.text import (
    decimal_or_null, field, fields, int32_or_null, long_digits_or_null,
)

PHOTO_FIELDS = 5
PLACE_FIELDS = 7
PHOTO_COLUMNS = ["photo_id", "owner", "tags", "date_taken", "place_id", "accuracy"]
PLACE_COLUMNS = ["place_id", "woeid", "latitude", "longitude", "place_name",
                 "place_type_id", "place_url"]


def _parts(df: DataFrame, line: str) -> DataFrame:
    return df.withColumn("_parts", fields(F.col(line)))


def photo_columns(parts: Column) -> list[Column]:
    """The photo fields of a split line, typed as the photos table."""
    return [
        field(parts, 0).alias("photo_id"),
        field(parts, 1).alias("owner"),
        field(parts, 2).alias("tags"),
        field(parts, 3).alias("date_taken"),
        field(parts, 4).alias("place_id"),
        int32_or_null(field(parts, 5)).alias("accuracy"),
    ]


def place_columns(parts: Column) -> list[Column]:
    """The place fields of a split line, typed as the places table."""
    return [
        field(parts, 0).alias("place_id"),
        long_digits_or_null(field(parts, 1)).alias("woeid"),
        decimal_or_null(field(parts, 2)).alias("latitude"),
        decimal_or_null(field(parts, 3)).alias("longitude"),
        field(parts, 4).alias("place_name"),
        field(parts, 5).alias("place_type_id"),
        field(parts, 6).alias("place_url"),
    ]


def parse_photo_lines(lines: DataFrame, line: str = "line",
                      carry: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Photo records from lines with at least 5 fields; ``carry`` columns kept."""
    df = _parts(lines, line)
    keep = [c for c in carry if c in lines.columns]
    return (df.where(F.size("_parts") >= PHOTO_FIELDS)
              .select(*keep, *photo_columns(F.col("_parts"))))


def parse_place_lines(lines: DataFrame, line: str = "line",
                      carry: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Place records from lines with at least 7 fields; ``carry`` columns kept."""
    df = _parts(lines, line)
    keep = [c for c in carry if c in lines.columns]
    return (df.where(F.size("_parts") >= PLACE_FIELDS)
              .select(*keep, *place_columns(F.col("_parts"))))


def line_rejects(lines: DataFrame, source: str, min_fields: int,
                 line: str = "line") -> DataFrame:
    """Lines that cannot be read as a record, with their field count and reason.

    ``reason`` is ``empty`` for a line with nothing left after its trailing
    tabs are removed, else ``short``.
    """
    stripped = F.regexp_replace(F.col(line), r"\t+\z", "")
    return (_parts(lines, line)
            .where(F.size("_parts") < min_fields)
            .select(F.lit(source).alias("source"), "file_name", "line_no",
                    F.size("_parts").cast("int").alias("field_count"),
                    F.when(stripped == "", "empty").otherwise("short").alias("reason"),
                    F.col(line).alias("line")))


def feed_rejects(photo_feed: DataFrame, place_feed: DataFrame) -> DataFrame:
    """The quarantine of both feeds: every photo or place line short of fields."""
    return (line_rejects(photo_feed, "photo", PHOTO_FIELDS)
            .unionByName(line_rejects(place_feed, "place", PLACE_FIELDS)))


def read_photo_text(spark: SparkSession, path: str) -> DataFrame:
    """Photos from tab-separated text files (one record per line)."""
    lines = spark.read.text(path)
    return parse_photo_lines(lines, line="value", carry=())


def read_place_text(spark: SparkSession, path: str) -> DataFrame:
    """Places from tab-separated text files (one record per line)."""
    lines = spark.read.text(path)
    return parse_place_lines(lines, line="value", carry=())
