"""Place filter, deduplication and roll-up.

The reports use localities (type 7) and neighbourhoods (type 22) only.  A
``place_id`` can repeat (exact copies or revisions), so it is deduplicated
before any join: the row with the greatest (place_url, place_name, type) wins,
which is deterministic whatever the file layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.functions.places import (
    USABLE_TYPES, is_usable_type, locality_from_name, locality_from_url, locality_key,
    name_tokens, path_place, stripped_type, url_segments,
)


def usable_places(places: DataFrame, types: tuple[str, ...] = USABLE_TYPES) -> DataFrame:
    """Places rows whose type, white space removed, is one of ``types``;
    the type column holds the stripped value.  Repeated rows stay."""
    return (places.where(is_usable_type("place_type_id", types))
                  .withColumn("place_type_id", stripped_type("place_type_id")))


def named_places(places: DataFrame, country: str | None = None) -> DataFrame:
    """Place filter stage of report A: (place_id, place_name, place_type_id).

    ``country`` is accepted for callers of the original filter stage and has
    no effect, as there.
    """
    return usable_places(places).select("place_id", "place_name", "place_type_id")


def url_places(places: DataFrame) -> DataFrame:
    """Place filter stage of report B: (place_id, place_url, place_type_id)."""
    return usable_places(places).select("place_id", "place_url", "place_type_id")


def latest_version(places: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per place_id: the greatest (place_url, place_name, place_type_id).

    Runs as a partial and final aggregation on place_id, so repeated ids are
    merged map-side before the shuffle.
    """
    best = F.max(F.struct("place_url", "place_name", "place_type_id", *extra)).alias("_best")
    return (places.groupBy("place_id").agg(best)
                  .select("place_id", *[F.col(f"_best.{c}").alias(c) for c in
                                        ("place_name", "place_url", "place_type_id", *extra)]))


def dedupe_places(places: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Usable places, one row per place_id (greatest url, name, type)."""
    return latest_version(usable_places(places), extra)


def with_rollups(places: DataFrame) -> DataFrame:
    """Add the roll-up columns of each (deduplicated, usable) place.

    locality: the name roll-up; locality_url: the URL roll-up; tokens: the
    lower-cased name pieces that own-place tags are compared with; segments
    of the URL give locality_key, path_country, path_locality and path_place
    (null under three segments).  Each is computed once per place, before
    any join with photos.
    """
    seg = url_segments("place_url")
    return (places
            .withColumn("locality", locality_from_name("place_name", "place_type_id"))
            .withColumn("locality_url", locality_from_url("place_url", "place_type_id"))
            .withColumn("tokens", name_tokens("place_name"))
            .withColumn("_seg", seg)
            .withColumn("locality_key", locality_key(F.col("_seg")))
            .withColumn("path_country", F.when(F.size("_seg") >= 3, F.get(F.col("_seg"), 0)))
            .withColumn("path_locality", F.when(F.size("_seg") >= 3, F.get(F.col("_seg"), 2)))
            .withColumn("path_place", path_place(F.col("_seg")))
            .drop("_seg"))


def place_dimension(places: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The place dimension every photo join uses: deduplicated usable places
    with their roll-ups.  Unused columns are pruned by Catalyst per query."""
    return with_rollups(dedupe_places(places, extra))


def place_rollup(places: DataFrame) -> DataFrame:
    """Each usable place with its locality by name and URL and its path parts."""
    return place_dimension(places).select(
        "place_id", "locality", "locality_url", "locality_key",
        F.col("path_country").alias("country"), F.col("path_place").alias("place"))
