"""Jobs over delivered text lines, saved stage output and feed merges.

Each takes a SparkSession and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from placestats.operators import asof, erasure, feeds
from placestats.operators import saved_stages as ss
from placestats.plans import reports, stages
from placestats.session import scratch_path
from placestats.sources import saved
from placestats.sources.lines import (
    PHOTO_COLUMNS, PLACE_COLUMNS, PLACE_FIELDS, feed_rejects, parse_photo_lines, parse_place_lines,
)
from placestats.sources.tables import (
    read_photo_feed, read_photos, read_place_feed, read_places, read_saved_stages,
)


# Delivered lines ------------------------------------------------------------

def read_photo_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered photo lines parsed into the photo schema (5 fields or more)."""
    return parse_photo_lines(read_photo_feed(spark, folder))


def read_place_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered place lines parsed into the place schema (7 fields or more)."""
    return parse_place_lines(read_place_feed(spark, folder))


def feed_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: delivered photo and place lines short of fields."""
    return feed_rejects(read_photo_feed(spark, folder), read_place_feed(spark, folder))


def _line_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    photos = parse_photo_lines(read_photo_feed(spark, folder), carry=()).select(*PHOTO_COLUMNS)
    places = parse_place_lines(read_place_feed(spark, folder), carry=()).select(*PLACE_COLUMNS)
    return photos, places


def popular_localities_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report A straight from delivered place and photo lines."""
    photos, places = _line_inputs(spark, folder)
    return reports.popular_localities(photos, places)


def locality_visitors_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report B straight from delivered place and photo lines."""
    photos, places = _line_inputs(spark, folder)
    return reports.locality_visitors(photos, places)


# Saved stage output ---------------------------------------------------------

def read_saved_stage(spark: SparkSession, folder: str,
                     stage_dir: str = saved.PHOTO_COUNTS) -> DataFrame:
    """All part files of one saved stage as (file_name, line_no, key, value)."""
    return saved.stage_lines(read_saved_stages(spark, folder), stage_dir)


def read_saved_counts(spark: SparkSession, folder: str,
                      stage_dir: str = saved.PHOTO_COUNTS) -> DataFrame:
    """Saved per-key counts of one stage, integer counts only."""
    return ss.read_saved_counts(read_saved_stages(spark, folder), stage_dir)


def sorted_saved_counts(spark: SparkSession, folder: str, stage_dir: str = saved.PHOTO_COUNTS,
                        descending: bool = False) -> DataFrame:
    """Saved per-locality photo counts in count order, ranked."""
    return ss.sorted_saved_counts(read_saved_stages(spark, folder), stage_dir, descending)


def merge_saved_tag_histograms(spark: SparkSession, folder: str,
                               stage_dir: str = saved.TAG_HISTOGRAMS) -> DataFrame:
    """Saved per-shard tag histograms merged per (locality, tag)."""
    return ss.merged_histograms(read_saved_stages(spark, folder), stage_dir)


def saved_histogram_top_tags(spark: SparkSession, folder: str,
                             stage_dir: str = saved.TAG_HISTOGRAMS, k: int = 10) -> DataFrame:
    """Each locality's top tags from merged saved histograms."""
    return ss.saved_histogram_top_tags(read_saved_stages(spark, folder), stage_dir, k)


def saved_counts_with_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Report A's final stage on saved counts and histograms."""
    return ss.saved_counts_with_top_tags(read_saved_stages(spark, folder),
                                         saved.PHOTO_COUNTS, saved.TAG_HISTOGRAMS)


def top_localities_from_saved_counts(spark: SparkSession, folder: str,
                                     stage_dir: str = saved.URL_COUNTS, k: int = 10) -> DataFrame:
    """The k locality URLs with the largest saved counts."""
    return ss.top_saved_counts(read_saved_stages(spark, folder), stage_dir, k)


def saved_place_users_report(spark: SparkSession, folder: str,
                             stage_dir: str = saved.PLACE_USERS) -> DataFrame:
    """Report B's final stages on saved place user sets."""
    return ss.saved_place_users_report(read_saved_stages(spark, folder), stage_dir)


def popular_localities_by_stage(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Run report A as saved text stages and return the lines of its join, counts
    and top tags.  The stages and the report go to ``store`` (default: a new
    folder beside the checkpoints)."""
    store = store or scratch_path(spark, "stages")
    stages.run_stages(read_photos(spark, folder), read_places(spark, folder), store)
    return stages.saved_lines(spark, store)


# Feed merges and monitoring -------------------------------------------------

def photo_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The photo table with the latest delivery of each photo id merged in."""
    return feeds.photo_feed_upsert(read_photos(spark, folder), read_photo_feed(spark, folder))


def place_feed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The place table with the latest delivery of each place id merged in."""
    return feeds.place_feed_upsert(read_places(spark, folder), read_place_feed(spark, folder))


def place_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Name and URL versions of each place with validity periods."""
    return feeds.place_name_history(read_places(spark, folder), read_place_feed(spark, folder))


def arrived_photos_with_place(spark: SparkSession, folder: str) -> DataFrame:
    """Arriving photo records with the name and URL their place had at that moment."""
    return asof.arrived_photos_with_place(read_photo_feed(spark, folder), read_places(spark, folder),
                                          read_place_feed(spark, folder))


def popular_localities_from_changes(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Report A after a photo delivery, from the changed photos and the counts
    kept in ``store`` (default: a new folder beside the checkpoints)."""
    return reports.popular_localities_from_changes(
        read_photos(spark, folder), read_places(spark, folder), read_photo_feed(spark, folder),
        store or scratch_path(spark, "report-counts"))


def erase_photographer(spark: SparkSession, folder: str, owner: str | None = None, store: str | None = None) -> DataFrame:
    """Remove a photographer (default: the one with most delivered records) from
    the photos, the delivered lines and the saved user sets.  The cleaned tables
    go to ``store`` (default: a new folder beside the checkpoints)."""
    feed = read_photo_feed(spark, folder)
    owner = owner or erasure.most_delivered_owner(feed) or "nobody"
    return erasure.erase_photographer(read_photos(spark, folder), feed, read_saved_stages(spark, folder), owner,
                                      store or scratch_path(spark, "erased"))


def feed_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Ingestion monitor per delivered photo file."""
    return feeds.feed_file_summary(read_photo_feed(spark, folder), read_photos(spark, folder))


def late_feed_records(spark: SparkSession, folder: str, max_days: int = 30) -> DataFrame:
    """Delivered photo records taken more than max_days before arrival."""
    return feeds.late_feed_records(read_photo_feed(spark, folder), max_days)


def place_feed_rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Unreadable place lines per delivered file and reason."""
    return feeds.rejects_by_file(read_place_feed(spark, folder), PLACE_FIELDS)


def locality_delivery_impact(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Take in the delivered lines and compare the localities' photo counts and
    ranks before and after.  The merged tables go to ``store`` (default: a new
    folder beside the checkpoints)."""
    before = read_photos(spark, folder), read_places(spark, folder)
    after = feeds.take_delivery(*before, read_photo_feed(spark, folder), read_place_feed(spark, folder),
                                store or scratch_path(spark, "delivery"))
    return feeds.locality_changes(before, after)
