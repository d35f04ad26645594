"""Ready-made jobs: each takes a SparkSession and the folder holding the
tables (``photos.parquet``, ``places.parquet``, ...) and returns the result as
a lazy DataFrame.  The stages of the two reports are jobs too, so a team can
run, inspect or save any one of them on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.operators import places as pl
from placestats.operators import tags as tg
from placestats.operators import visitors as vs
from placestats.operators.ranking import global_rank, top_k
from placestats.plans import reports
from placestats.sources.tables import read_photos, read_places


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_photos(spark, folder), read_places(spark, folder)


# Report A and its stages ---------------------------------------------------

def popular_localities_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report A: the 50 localities with most photos and their 10 top tags."""
    photos, places = _inputs(spark, folder)
    return reports.popular_localities(photos, places)


def named_places(spark: SparkSession, folder: str) -> DataFrame:
    """Localities and neighbourhoods with their names (no deduplication)."""
    return pl.named_places(read_places(spark, folder))


def dedupe_places(spark: SparkSession, folder: str) -> DataFrame:
    """One usable place row per place_id."""
    return pl.dedupe_places(read_places(spark, folder)).select(
        "place_id", "place_name", "place_url", "place_type_id")


def place_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable place with its locality by name and URL and path parts."""
    return pl.place_rollup(read_places(spark, folder))


def photo_locality_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each placed photo with its locality, clean tags and whether it counts."""
    photos, places = _inputs(spark, folder)
    return tg.photo_locality_tags(photos, pl.place_dimension(places))


def photo_clean_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each placed photo's tags without own-year and own-place tags."""
    photos, places = _inputs(spark, folder)
    return tg.photo_clean_tags(photos, pl.place_dimension(places))


def locality_tag_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rankable tag occurrence with its locality."""
    photos, places = _inputs(spark, folder)
    j1 = tg.photo_locality_tags(photos, pl.place_dimension(places))
    return tg.locality_tag_occurrences(j1).select("photo_id", "locality", "tag")


def locality_photo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Countable photos per locality, over all localities."""
    photos, places = _inputs(spark, folder)
    agg = tg.locality_counts_and_tags(photos, pl.place_dimension(places))
    return tg.split_counts_and_tags(agg)[0]


def ranked_locality_photo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All localities ranked by countable photos."""
    counts = locality_photo_counts(spark, folder)
    return global_rank(counts, [F.col("photo_count").desc(), F.col("locality").asc()]) \
        .select("rank", "locality", "photo_count")


def locality_tag_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Each locality's histogram of rankable tags."""
    photos, places = _inputs(spark, folder)
    agg = tg.locality_counts_and_tags(photos, pl.place_dimension(places))
    return tg.split_counts_and_tags(agg)[1]


def all_locality_top_tags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Every locality's ten most frequent rankable tags."""
    hist = locality_tag_histogram(spark, folder)
    return tg.top_tags(hist, "locality", k)


# Report B and its stages ---------------------------------------------------

def locality_visitors_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report B: distinct photographers of the 10 most photographed localities."""
    photos, places = _inputs(spark, folder)
    return reports.locality_visitors(photos, places)


def all_locality_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Report B without its top-10 cutoff."""
    photos, places = _inputs(spark, folder)
    return reports.locality_visitors(photos, places, k=None)


def url_places(spark: SparkSession, folder: str) -> DataFrame:
    """Localities and neighbourhoods with their URLs (no deduplication)."""
    return pl.url_places(read_places(spark, folder))


def _visits(spark: SparkSession, folder: str, with_path: bool = False) -> DataFrame:
    photos, places = _inputs(spark, folder)
    return vs.photo_visits(photos, pl.place_dimension(places), with_path=with_path)


def photo_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Each placed photo as a visit with its place URL, locality URL and owner."""
    return _visits(spark, folder)


def locality_url_photo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All placed photos per locality URL."""
    return vs.locality_url_photo_counts(_visits(spark, folder))


def top_localities_by_url(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k locality URLs with most placed photos, ranked."""
    return reports.top_locality_urls(_visits(spark, folder), k)


def top_locality_visits(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Visits with a non-empty owner inside the k most photographed localities."""
    visits = _visits(spark, folder)
    return vs.visits_in(visits, reports.top_locality_urls(visits, k)) \
        .select("place_url", "locality_url", "owner")


def place_user_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct photographers of every place URL."""
    return vs.place_user_sets(_visits(spark, folder))


def place_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct photographers per place, keyed by the locality path."""
    users = vs.path_users(_visits(spark, folder, with_path=True))
    return vs.place_user_counts(users)


def locality_user_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct photographers (two characters or more) per locality path."""
    users = vs.path_users(_visits(spark, folder, with_path=True))
    return vs.locality_user_counts(users)


def locality_place_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Per locality path, its places with their distinct photographer counts."""
    users = vs.path_users(_visits(spark, folder, with_path=True))
    return vs.locality_place_breakdown(vs.place_user_counts(users))
