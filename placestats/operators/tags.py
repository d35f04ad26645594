"""Tag cleaning, locality tag histograms and top tags (report A's stages).

A photo's tags lose empty pieces, tags containing the photo's own year and
tags naming its own place (before roll-up).  A photo counts for its locality
when its tags were empty to begin with or one clean tag survives.  Only
wholly ASCII clean tags are ranked, per occurrence and case-sensitively.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placestats.functions.tags import is_ascii, keep_tag, tag_list, year_of
from placestats.operators.joins import DEFAULT_BROADCAST_LIMIT, join_dimension


def _clean(tags: Column, date_taken: Column, tokens: Column) -> Column:
    year = year_of(date_taken)
    return F.filter(tag_list(tags), lambda t: keep_tag(t, year, tokens))


def photo_clean_tags(photos: DataFrame, dim: DataFrame,
                     limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """(photo_id, place_id, clean_tags) of each placed photo."""
    j = join_dimension(photos.select("photo_id", "tags", "date_taken", "place_id"),
                       dim.select("place_id", "tokens"), "place_id", limit=limit)
    return j.select("photo_id", "place_id",
                    _clean(F.col("tags"), F.col("date_taken"), F.col("tokens")).alias("clean_tags"))


def photo_locality_tags(photos: DataFrame, dim: DataFrame,
                        limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Join stage of report A: (photo_id, locality, clean_tags, countable)."""
    j = join_dimension(photos.select("photo_id", "tags", "date_taken", "place_id"),
                       dim.select("place_id", "locality", "tokens"), "place_id", limit=limit)
    clean = _clean(F.col("tags"), F.col("date_taken"), F.col("tokens"))
    return (j.select("photo_id", "locality", clean.alias("clean_tags"),
                     F.coalesce(F.col("tags"), F.lit("")).alias("_tags"))
             .select("photo_id", "locality", "clean_tags",
                     ((F.col("_tags") == "") | (F.size("clean_tags") > 0)).alias("countable")))


def locality_tag_occurrences(j1: DataFrame, group: str = "locality") -> DataFrame:
    """One row per rankable (clean, wholly ASCII) tag occurrence."""
    return (j1.select("photo_id", group, F.explode_outer("clean_tags").alias("tag"))
              .where(F.col("tag").isNotNull() & is_ascii(F.col("tag"))))


def locality_photo_counts(j1: DataFrame) -> DataFrame:
    """Counting stage of report A: countable photos per locality name."""
    return (j1.where("countable").groupBy("locality")
              .agg(F.count(F.lit(1)).alias("photo_count")))


def tag_histogram(occurrences: DataFrame, group: str = "locality") -> DataFrame:
    """(group, tag, tag_count): occurrences per group and tag, partial + final."""
    return occurrences.groupBy(group, "tag").agg(F.count(F.lit(1)).alias("tag_count"))


def top_tags(histogram: DataFrame, group: str = "locality", k: int = 10,
             count_col: str = "tag_count") -> DataFrame:
    """(group, top_tags): each group's ``k`` most frequent tags, ties by tag.

    A ranking window per group; Spark applies the ``rn <= k`` limit inside
    each partition before the window's shuffle, so at most ``k`` rows per
    group and partition move.
    """
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col("tag").asc())
    ranked = histogram.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
    return (ranked.groupBy(group)
                  .agg(F.array_sort(F.collect_list(F.struct(
                      F.col("_rn"), F.col("tag"), F.col(count_col).cast("bigint").alias("tag_count"))))
                       .alias("_top"))
                  .select(group, F.transform("_top", lambda x: F.struct(
                      x["tag"].alias("tag"), x["tag_count"].alias("tag_count"))).alias("top_tags")))


# A tag is never a single space (tags are split on spaces), so a space can
# stand for "this photo counts" in the same column as the tags.
_COUNT_MARKER = " "


def locality_counts_and_tags(photos: DataFrame, dim: DataFrame, group: str = "locality",
                             limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Photo counts and tag histograms of report A in one scan and one shuffle.

    Each placed photo contributes a marker row when it counts, and one row
    per rankable tag occurrence; the rows are filtered after the explode by
    plain (code-generated) predicates.  After a single (group, tag)
    aggregation the null-tag rows hold ``photo_count`` and the others the
    histogram.  Returns (group, tag, n).
    """
    j = join_dimension(photos.select("tags", "date_taken", "place_id"),
                       dim.select("place_id", group, "tokens"), "place_id", limit=limit)
    tags = tag_list("tags")
    year = year_of("date_taken")
    countable = (F.coalesce(F.col("tags"), F.lit("")) == "") | \
        F.exists(tags, lambda t: keep_tag(t, year, F.col("tokens")))
    items = F.when(countable, F.concat(F.array(F.lit(_COUNT_MARKER)), tags)).otherwise(tags)
    # explode_outer keeps Catalyst from copying the tag lambdas into an
    # inferred size filter; the null row it adds for an empty list is dropped.
    rows = j.select(group, year.alias("_year"), "tokens", F.explode_outer(items).alias("tag"))
    tag = F.col("tag")
    kept = rows.where((tag == _COUNT_MARKER) | (keep_tag(tag, F.col("_year"), F.col("tokens")) & is_ascii(tag)))
    return (kept.select(group, F.when(tag != _COUNT_MARKER, tag).alias("tag"))
                .groupBy(group, "tag").agg(F.count(F.lit(1)).alias("n")))


def split_counts_and_tags(agg: DataFrame, group: str = "locality") -> tuple[DataFrame, DataFrame]:
    """(counts, histogram) from :func:`locality_counts_and_tags`; use one of
    them per plan (see :func:`counts_with_top_tags` for both at once)."""
    counts = agg.where(F.col("tag").isNull()).select(group, F.col("n").alias("photo_count"))
    hist = agg.where(F.col("tag").isNotNull()).select(group, "tag", F.col("n").alias("tag_count"))
    return counts, hist


def counts_with_top_tags(agg: DataFrame, group: str = "locality", k: int = 10) -> DataFrame:
    """(group, photo_count, top_tags) from :func:`locality_counts_and_tags` in
    one pass: a ranking window per group puts the photo-count row (null tag)
    first and the ``k`` most frequent tags after it, ties by tag.

    Taking both from the same window keeps the plan a single branch (two
    filters on the grouping key would be pushed below the aggregation and
    compute it twice).  Groups without a rankable tag drop out.
    """
    w = Window.partitionBy(group).orderBy(F.col("tag").isNull().desc(), F.col("n").desc(), F.col("tag").asc())
    ranked = agg.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k + 1)
    entry = F.when(F.col("tag").isNotNull(),
                   F.struct(F.col("_rn"), F.col("tag"), F.col("n").cast("bigint").alias("tag_count")))
    rows = ranked.groupBy(group).agg(
        F.max(F.when(F.col("tag").isNull(), F.col("n"))).cast("bigint").alias("photo_count"),
        F.array_sort(F.collect_list(entry)).alias("_top"))
    return (rows.where(F.col("photo_count").isNotNull() & (F.size("_top") > 0))
                .select(group, "photo_count",
                        F.slice(F.transform("_top", lambda x: F.struct(
                            x["tag"].alias("tag"), x["tag_count"].alias("tag_count"))), 1, k).alias("top_tags")))


def merge_tag_histograms(entries: DataFrame) -> DataFrame:
    """Sum saved histogram entries per (locality, tag): merging the shards of
    a histogram equals histogramming the whole."""
    return (entries.groupBy(F.col("key").alias("locality"), "tag")
                   .agg(F.sum("n").cast("bigint").alias("tag_count")))
