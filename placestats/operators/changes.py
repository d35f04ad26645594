"""The popular localities report, kept up to date from changed photos only.

The report rests on counts: photos per locality and uses per locality and tag.
A delivery takes back what the replaced records had added to them and adds what
the new ones do.  The photo table itself is neither rewritten nor counted again;
the latest record of every photo that was ever delivered is kept beside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.operators.feeds import DELIVERY_ORDER
from placestats.operators.joins import join_dimension
from placestats.operators.places import place_dimension
from placestats.operators.tags import locality_counts_and_tags
from placestats.sources.lines import PHOTO_COLUMNS, PHOTO_FIELDS, line_rejects, parse_photo_lines
from placestats.sources.snapshots import read_newest_tables, replace_tables


def take_photo_changes(photos: DataFrame, places: DataFrame, photo_feed: DataFrame, store: str) -> DataFrame:
    """Merge delivered photo lines into the counts kept in ``store`` and return
    them: (locality, tag, n), where a null tag stands for the photos themselves.

    ``photos`` is the table the store was started with; the first call counts it.
    Of several records of a photo id the latest delivery holds, whichever call
    brought it, so that taking a delivery again changes nothing.  ``store`` has the
    tables ``counts``, ``records`` and ``rejects`` (lines short of fields), which
    are replaced together.  Places are expected to stay as they are: after a change
    to them, start a new store.
    """
    dim, spark = place_dimension(places), photos.sparkSession
    count = lambda rows: locality_counts_and_tags(rows, dim)
    delivered = parse_photo_lines(photo_feed, carry=DELIVERY_ORDER).select(*DELIVERY_ORDER, *PHOTO_COLUMNS)
    short = line_rejects(photo_feed, "photo", PHOTO_FIELDS)
    known = read_newest_tables(spark, store, ["counts", "records", "rejects"]) or replace_tables(
        {"counts": count(photos), "records": delivered.limit(0), "rejects": short.limit(0)}, store)
    records, ids = known["records"], delivered.select("photo_id").distinct()
    rest = [c for c in records.columns if c != "photo_id"]
    latest = records.unionByName(delivered).groupBy("photo_id").agg(F.max(F.struct(*rest)).alias("r")).select("photo_id", "r.*")
    before = join_dimension(records, ids, "photo_id", "left_semi").select(*PHOTO_COLUMNS)
    stored = join_dimension(join_dimension(photos, ids, "photo_id", "left_semi"), records.select("photo_id"), "photo_id", "left_anti")
    gone = count(before.unionByName(stored.select(*PHOTO_COLUMNS))).withColumn("n", -F.col("n"))
    came = count(join_dimension(latest, ids, "photo_id", "left_semi"))
    counts = (known["counts"].unionByName(gone).unionByName(came).groupBy("locality", "tag")
              .agg(F.sum("n").alias("n")).where("n > 0"))
    return replace_tables({"counts": counts, "records": latest.select(*records.columns),
                           "rejects": known["rejects"].unionByName(short).distinct()}, store)["counts"]
