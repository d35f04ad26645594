"""The popular localities report as a chain of stages saved as text.

Every stage reads what earlier ones saved and writes ``key<TAB>value`` lines to
a new folder, so that a team can look at a step's output, mend it by hand or
run only the steps after it.  Text that would break a line or a field (tabs and
line breaks in names and tags) is saved with spaces instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.functions.tags import clean_tags
from placestats.functions.text import long_digits_or_null
from placestats.operators.joins import join_dimension
from placestats.operators.places import place_dimension
from placestats.operators.ranking import top_k
from placestats.operators.saved_stages import saved_join_photo_counts, saved_join_tag_histogram
from placestats.operators.tags import merge_tag_histograms, top_tags
from placestats.plans.reports import POPULAR_LOCALITIES, TOP_TAGS
from placestats.sources.lines import read_photo_text, read_place_text
from placestats.sources.saved import histogram_entries, read_stage_folder, saved_counts
from placestats.sources.sinks import render_tag_counts, write_tsv


def save_join(photos: DataFrame, places: DataFrame, out: str) -> str:
    """A line per placed photo: its locality and its clean tags, each followed by
    a space.  Photos that had no tags have one space, those that lost all of them
    an empty value."""
    dim = place_dimension(places).select("place_id", "locality", "tokens")
    rows = join_dimension(photos.select("tags", "date_taken", "place_id"), dim, "place_id")
    flat = lambda c: F.regexp_replace(c, r"[\t\r\n]", " ")
    kept = F.transform(clean_tags("tags", "date_taken", "tokens"), lambda t: F.concat(flat(t), F.lit(" ")))
    value = F.when(F.coalesce("tags", F.lit("")) == "", " ").otherwise(F.array_join(kept, ""))
    return write_tsv(rows, out, [flat(F.col("locality")), value])


def save_counts(spark: SparkSession, joined: str, out: str) -> str:
    """Photos per locality from the saved join, without those that lost all tags."""
    return write_tsv(saved_join_photo_counts(read_stage_folder(spark, joined)), out)


def save_top_tags(spark: SparkSession, joined: str, out: str, k: int = TOP_TAGS) -> str:
    """Each locality's ``k`` most frequent ASCII tags from the saved join."""
    top = top_tags(saved_join_tag_histogram(read_stage_folder(spark, joined)), k=k)
    return write_tsv(top, out, [F.col("locality"), render_tag_counts("top_tags")])


def _summed(spark: SparkSession, counts: str) -> DataFrame:
    """Saved counts per locality; a locality in several files is added up."""
    return (saved_counts(read_stage_folder(spark, counts), long_digits_or_null).groupBy(F.col("key").alias("locality"))
            .agg(F.sum("count_value").alias("photo_count")))


def _by_count() -> list[Column]:
    return [F.col("photo_count").desc(), F.col("locality").asc()]


def save_sorted(spark: SparkSession, counts: str, out: str) -> str:
    """The saved counts, localities with most photos first."""
    return write_tsv(_summed(spark, counts).orderBy(*_by_count()), out)


def save_report(spark: SparkSession, counts: str, tags: str, out: str, k: int = POPULAR_LOCALITIES) -> str:
    """The ``k`` localities with most photos of those with a tag, as lines of
    locality, photo count and tags, from saved counts and saved top tags."""
    top = top_tags(merge_tag_histograms(histogram_entries(read_stage_folder(spark, tags), long_digits_or_null)))
    rows = top_k(_summed(spark, counts).join(top, "locality"), _by_count(), k, rank_col=None)
    return write_tsv(rows, out, [F.col("locality"), F.col("photo_count"), render_tag_counts("top_tags")], single_file=True)


def _save_join_of_text(spark: SparkSession, places: str, photos: str, out: str) -> str:
    return save_join(read_photo_text(spark, photos), read_place_text(spark, places), out)


# Stages that can be run alone: what each reads, in order, and the function.
STAGES: dict[str, tuple[list[str], Callable[..., str]]] = {
    "join": (["places", "photos"], _save_join_of_text),
    "counts": (["join"], save_counts),
    "top_tags": (["join"], save_top_tags),
    "sorted": (["counts"], save_sorted),
    "report": (["counts", "top_tags"], save_report),
}


def run_stages(photos: DataFrame, places: DataFrame, out: str) -> None:
    """Save all stages to new folders under ``out``, named as in ``STAGES``."""
    save_join(photos, places, f"{out}/join")
    for name, (inputs, save) in STAGES.items():
        if name != "join":
            save(photos.sparkSession, *[f"{out}/{i}" for i in inputs], f"{out}/{name}")


def saved_lines(spark: SparkSession, out: str, names: tuple[str, ...] = ("join", "counts", "top_tags")) -> DataFrame:
    """(stage, key, value) of every line of the named stages under ``out``; the
    value is all text after the first tab."""
    stages = [spark.read.text(f"{out}/{name}").select(
        F.lit(name).alias("stage"), F.substring_index("value", "\t", 1).alias("key"),
        F.regexp_replace("value", r"\A[^\t]*\t", "").alias("value")) for name in names]
    lines = stages[0]
    for more in stages[1:]:
        lines = lines.unionByName(more)
    return lines
