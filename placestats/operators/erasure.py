"""Removing one photographer from all stored tables, as a deletion request asks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.sources.lines import parse_photo_lines
from placestats.sources.saved import PLACE_USERS, stage_match
from placestats.sources.snapshots import replace_table


def most_delivered_owner(photo_feed: DataFrame) -> str | None:
    """The owner of most delivered photo records, the least of several."""
    owners = parse_photo_lines(photo_feed).where(F.trim("owner") != "")
    best = owners.groupBy("owner").count().orderBy(F.col("count").desc(), "owner").first()
    return best and best["owner"]


def erase_photographer(photos: DataFrame, photo_feed: DataFrame, saved_stages: DataFrame, owner: str,
                       store: str) -> DataFrame:
    """Write the tables without ``owner`` as ``photos``, ``photo_feed`` and
    ``saved_stages`` under ``store`` and tell what was changed.

    Photos and delivered lines of the owner go, lines too short to be records
    included; in saved user sets only the owner's entries go.  Spaces around an
    owner don't matter, case does.  Returns (table_name, removed_count,
    edited_count, kept_count).  Each table is replaced as a whole once it is
    finished, so a stopped run can be started again, and a second run finds
    nothing left to remove.  Earlier versions under ``store`` are not deleted.
    """
    if not owner.strip(" "):
        raise ValueError("an owner to erase is needed")
    mine = lambda c: F.coalesce(F.trim(c) == owner.strip(" "), F.lit(False))
    fields = F.split("line", "\t")
    users = F.get(fields, 1)
    listed = stage_match(PLACE_USERS) & F.col("file_name").startswith("part") & F.coalesce(
        F.exists(F.split(users, ","), mine), F.lit(False))
    left = F.array_join(F.filter(F.split(users, ","), lambda o: ~mine(o)), ",")
    line = F.array_join(F.concat(F.slice(fields, 1, 1), F.array(left), F.slice(fields, 3, F.greatest(F.size(fields), F.lit(1)))), "\t")
    never, count_if = F.lit(False), lambda c: F.count(F.when(c, 1))
    edited = saved_stages.withColumn("line", F.when(listed, line).otherwise(F.col("line")))
    counts = []
    for name, table, gone, changed, cleaned in (
            ("photos", photos, mine(F.col("owner")), never, photos), ("photo_feed", photo_feed, mine(users), never, photo_feed),
            ("saved_stages", saved_stages, never, listed, edited)):
        counts.append(table.agg(F.lit(name).alias("table_name"), count_if(gone).alias("removed_count"),
                                count_if(changed).alias("edited_count"), count_if(~gone).alias("kept_count")))
        replace_table(cleaned.where(~gone), f"{store}/{name}")
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
