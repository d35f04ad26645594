"""Routes that several photographers have travelled, by growing frequent ones.

A route can only be frequent if its first and its last part are.  Starting from
three stops, each step joins the routes that two neighbouring stops begin with
and counts those only.  All stops have numbers in one order, so a route is known
by the number of the stop where it occurs first, and no photographer's history
has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestats.functions.dates import date_time_timestamp
from placestats.operators.activity import placed_photos
from placestats.operators.ranking import global_rank
from placestats.session import scratch_path

DAY_SECONDS = 86_400
# Rows that follow each other and are compared in one task.
BLOCK = 50_000


def _saved(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _with_previous(rows: DataFrame) -> DataFrame:
    """``rows``, numbered by ``rank``, with the row before each as ``before``."""
    block = F.floor(F.col("rank") / BLOCK).alias("block")
    copies = rows.where(F.col("rank") % BLOCK == BLOCK - 1).select("*", (block + 1).alias("block"), F.lit(True).alias("copy"))
    order = Window.partitionBy("block").orderBy("rank")
    return (rows.select("*", block, F.lit(False).alias("copy")).unionByName(copies)
            .withColumn("before", F.lag(F.struct(*rows.columns)).over(order)).where(~F.col("copy")).drop("block", "copy"))


def stops(photos: DataFrame, places: DataFrame, max_days: int) -> DataFrame:
    """(rank, owner, locality_url, new_trip): every photographer's stops in order.

    Photos in one locality that follow each other are one stop; more than
    ``max_days`` without a photo start a new trip."""
    seen = (placed_photos(photos.where(F.col("owner") != ""), places, ["owner", "date_taken"], ["locality_url"])
            .where(F.col("locality_url") != "")
            .select("owner", F.unix_seconds(date_time_timestamp("date_taken", 1900)).alias("taken"), "locality_url")
            .where(F.col("taken").isNotNull()).distinct())
    order = [F.col(c).asc() for c in ("owner", "taken", "locality_url")]
    new_trip = F.coalesce((F.col("before.owner") != F.col("owner"))
                          | (F.col("taken") - F.col("before.taken") > max_days * DAY_SECONDS), F.lit(True))
    moves = (_with_previous(global_rank(seen, order)).withColumn("new_trip", new_trip)
             .where(F.col("new_trip") | (F.col("before.locality_url") != F.col("locality_url"))))
    return global_rank(moves.drop("rank", "before"), order).select("rank", "owner", "locality_url", "new_trip")


def _frequent(routes: DataFrame, parts: list[str], min_users: int) -> DataFrame:
    """(route, user_count, parts): routes of at least ``min_users`` owners, named
    by the first stop at which they occur."""
    return (routes.groupBy(*parts, "owner").agg(F.min("rank").alias("rank")).groupBy(*parts)
            .agg(F.min("rank").alias("route"), F.count(F.lit(1)).alias("user_count")).where(F.col("user_count") >= min_users))


def frequent_routes(photos: DataFrame, places: DataFrame, max_days: int = 7, min_users: int = 2) -> DataFrame:
    """(route, user_count): all runs of three or more stops within a trip that at
    least ``min_users`` photographers made, as lists of locality URLs."""
    run = scratch_path(photos.sparkSession, "routes")
    every = _saved(stops(photos, places, max_days), f"{run}/stops")
    here = every.select("rank", "owner", F.col("locality_url").alias("a"))
    following = lambda by, name: every.where(~F.col("new_trip")).select(
        (F.col("rank") - by).alias("rank"), F.col("locality_url").alias(name))
    routes = here.join(following(1, "b"), "rank").join(following(2, "c"), "rank")
    parts, length, found = ["a", "b", "c"], 3, []
    while True:
        routes = _saved(routes, f"{run}/routes={length}")
        frequent = _saved(_frequent(routes, parts, min_users), f"{run}/frequent={length}")
        if frequent.isEmpty():
            break
        found.append(frequent.select("route", F.lit(length).alias("length"), "user_count"))
        # The route at each stop and the one at the stop after it make a longer one.
        named = routes.join(frequent.drop("user_count"), parts).select("rank", "owner", "route")
        routes = named.withColumnRenamed("route", "first").join(
            named.select((F.col("rank") - 1).alias("rank"), F.col("owner"), F.col("route").alias("last")), ["rank", "owner"])
        parts, length = ["first", "last"], length + 1
    if not found:
        return photos.sparkSession.createDataFrame([], "route array<string>, user_count bigint")
    every_route = found[0]
    for more in found[1:]:
        every_route = every_route.unionByName(more)
    names = every.select("rank", "locality_url")
    return (every_route.select("*", F.explode(F.sequence(F.col("route"), F.col("route") + F.col("length") - 1)).alias("rank"))
            .join(names, "rank").groupBy("route", "length", "user_count")
            .agg(F.array_sort(F.collect_list(F.struct("rank", "locality_url"))).alias("stops"))
            .select(F.col("stops.locality_url").alias("route"), "user_count"))
