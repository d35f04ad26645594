"""Stored tables, read as Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placestats.sources.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``).

    The schema is declared, so the scan neither infers nor widens types, and
    filters and projections downstream are pushed into the Parquet reader.
    """
    return spark.read.schema(TABLES[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_photos(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photos")


def read_places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def read_photo_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "photo_feed")


def read_place_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "place_feed")


def read_saved_stages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_stages")
