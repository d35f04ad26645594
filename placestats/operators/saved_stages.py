"""Stages of the reports run on saved text output of earlier runs.

These let a team re-run one step (a sort, a tag ranking, the final join) on
results that were saved as ``key<TAB>value`` part files, with the same rules
as the full reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.functions.tags import is_ascii, tag_list
from placestats.operators.ranking import global_rank, top_k
from placestats.operators.tags import merge_tag_histograms, top_tags
from placestats.operators.visitors import locality_visitors_from_users, split_path
from placestats.sources.saved import histogram_entries, saved_counts, stage_lines, user_set_entries


def read_saved_counts(saved: DataFrame, stage_dir: str) -> DataFrame:
    """(file_name, line_no, key, count_value) of integer-valued lines."""
    return saved_counts(stage_lines(saved, stage_dir))


def sorted_saved_counts(saved: DataFrame, stage_dir: str, descending: bool = False) -> DataFrame:
    """(rank, key, photo_count): every valid saved count in count order, ties by key."""
    counts = read_saved_counts(saved, stage_dir).select("key", F.col("count_value").alias("photo_count"))
    count_order = F.col("photo_count").desc() if descending else F.col("photo_count").asc()
    return global_rank(counts, [count_order, F.col("key").asc()]).select("rank", "key", "photo_count")


def summed_saved_counts(saved: DataFrame, stage_dir: str, key_name: str) -> DataFrame:
    """(key_name, photo_count): valid saved counts summed over shards."""
    return (read_saved_counts(saved, stage_dir)
            .groupBy(F.col("key").alias(key_name))
            .agg(F.sum("count_value").cast("bigint").alias("photo_count")))


def top_saved_counts(saved: DataFrame, stage_dir: str, k: int = 10,
                     key_name: str = "locality_url") -> DataFrame:
    """(rank, key_name, photo_count): the ``k`` largest summed saved counts."""
    sums = summed_saved_counts(saved, stage_dir, key_name)
    return top_k(sums, [F.col("photo_count").desc(), F.col(key_name).asc()], k) \
        .select("rank", key_name, "photo_count")


def merged_histograms(saved: DataFrame, stage_dir: str) -> DataFrame:
    """(locality, tag, tag_count) summed over every shard of saved histograms."""
    return merge_tag_histograms(histogram_entries(stage_lines(saved, stage_dir)))


def saved_histogram_top_tags(saved: DataFrame, stage_dir: str, k: int = 10) -> DataFrame:
    """(locality, top_tags) from merged saved histograms."""
    return top_tags(merged_histograms(saved, stage_dir), "locality", k)


def saved_counts_with_top_tags(saved: DataFrame, counts_dir: str, histograms_dir: str,
                               k: int = 50, tags_k: int = 10) -> DataFrame:
    """Report A's final stage on saved results: summed counts joined with the
    top tags of merged histograms; the best ``k`` rows."""
    counts = summed_saved_counts(saved, counts_dir, "locality")
    tags = saved_histogram_top_tags(saved, histograms_dir, tags_k)
    rows = counts.join(tags, "locality").select("locality", "photo_count", "top_tags")
    return top_k(rows, [F.col("photo_count").desc(), F.col("locality").asc()], k, rank_col=None)


def saved_place_users_report(saved: DataFrame, stage_dir: str) -> DataFrame:
    """Report B's final stages on saved place user sets, ordered by locality_key."""
    users = (split_path(user_set_entries(stage_lines(saved, stage_dir)))
             .select("locality_key", "place_url", "place", "owner").distinct())
    return locality_visitors_from_users(users).orderBy("locality_key")


def saved_join_photo_counts(lines: DataFrame) -> DataFrame:
    """(locality, photo_count) from the saved join stage, whose (key, value)
    lines hold a photo's locality and its clean tags."""
    return lines.groupBy(F.col("key").alias("locality")).agg(F.count(F.lit(1)).alias("photo_count"))


def saved_join_tag_histogram(lines: DataFrame) -> DataFrame:
    """(locality, tag, tag_count) of the rankable tags in the saved join stage."""
    tags = lines.select(F.col("key").alias("locality"), F.explode(tag_list("value")).alias("tag"))
    return tags.where(is_ascii("tag")).groupBy("locality", "tag").agg(F.count(F.lit(1)).alias("tag_count"))
