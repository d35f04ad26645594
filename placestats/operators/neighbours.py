"""Places near each other: nearest neighbours, and the same place under several ids.

Places are points on the unit sphere in three dimensions, laid into cubes.  A
point's neighbours within a cube's length all lie in its own cube or one of the
26 around it, near the poles and across the 180th meridian too.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from placestats.functions.places import LOCALITY_TYPE
from placestats.operators.graphs import connected_components
from placestats.operators.joins import join_dimension
from placestats.operators.places import dedupe_places
from placestats.session import checkpoint_dir, scratch_path
from placestats.sources.snapshots import replace_table

EARTH_KM = 6371.0
# Points that one cube may hold at first, and how much cubes grow from round to round.
CROWD, GROWTH = 200, 4


def located_places(places: DataFrame) -> DataFrame:
    """Localities and neighbourhoods with usable coordinates, one row per id: the
    one with the greatest URL, name, type and coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    return dedupe_places(places, ("latitude", "longitude")).where(
        lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)))


def _on_sphere(rows: DataFrame) -> DataFrame:
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return rows.withColumns({"px": F.cos(lat) * F.cos(lon), "py": F.cos(lat) * F.sin(lon), "pz": F.sin(lat)})


def _cube(side: float) -> list[Column]:
    return [F.floor(F.col(f"p{a}") / side).alias(a) for a in "xyz"]


def _around() -> Column:
    """A row for each of the 27 steps to a cube and those around it."""
    return F.explode(F.array(*[F.struct(*[F.lit(d).alias(a) for a, d in zip("xyz", step)])
                               for step in product((-1, 0, 1), repeat=3)])).alias("by")


def _near(side: float) -> list[Column]:
    """The 27 cubes in and around a point's own."""
    return [(F.floor(F.col(f"p{a}") / side) + F.col(f"by.{a}")).alias(a) for a in "xyz"]


def _reached_cubes(points: DataFrame, reach: float, side: float) -> DataFrame:
    """A row for each cube that holds anything within ``reach`` of a point."""
    for a in "xyz":
        p = F.col(f"p{a}")
        points = points.withColumn(a, F.explode(F.sequence(F.floor((p - reach) / side), F.floor((p + reach) / side))))
    return points


def _chord(a: str, b: str) -> Column:
    """Straight distance of two points on the unit sphere."""
    return F.sqrt(sum((F.col(f"{a}.p{c}") - F.col(f"{b}.p{c}")) ** 2 for c in "xyz"))


def _km(chord: Column) -> Column:
    return 2 * EARTH_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def nearest_localities(places: DataFrame, k: int = 5) -> DataFrame:
    """(place_id, rank, near_id, near_name, distance_km): the ``k`` nearest other
    localities of each, by great circle, ties by id.

    Cubes start so small that none is crowded and grow until ``k`` others are
    surely found, which takes dense regions one round and remote ones a few more.
    Localities at one point are searched for together, and only the ``k`` + 1 with
    the least ids can be anybody's neighbour, so many ids at a point cost little.
    """
    spark, run = places.sparkSession, scratch_path(places.sparkSession, "nearest")
    _on_sphere(located_places(places).where(F.col("place_type_id") == LOCALITY_TYPE)).select(
        "place_id", "place_name", "latitude", "longitude", "px", "py", "pz").write.parquet(f"{run}/points")
    points = spark.read.parquet(f"{run}/points")
    at = ["latitude", "longitude"]
    first = Window.partitionBy(*at).orderBy("place_id")
    offered = points.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).drop("n")
    asked = points.select(*at, "px", "py", "pz").distinct()
    side = 2.0
    while side > 1e-6 and (asked.groupBy(*_cube(side)).count().agg(F.max("count")).first()[0] or 0) > CROWD:
        side /= GROWTH
    found = []
    while True:
        # Spark takes exploded rows for as few as before and would broadcast them.
        pairs = asked.select(F.struct(*asked.columns).alias("a"), _around(), "px", "py", "pz").select(
            "a", *_near(side)).hint("merge").join(offered.select(F.struct(*offered.columns).alias("b"), *_cube(side)), ["x", "y", "z"])
        best = Window.partitionBy("a").orderBy("chord", "b.place_id")
        near = (pairs.select("a", "b", F.when((F.col("a.latitude") == F.col("b.latitude")) & (F.col("a.longitude") == F.col("b.longitude")), 0.0)
                             .otherwise(_chord("a", "b")).alias("chord"))
                .withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1))
        near.write.parquet(f"{run}/side={len(found)}")
        near = spark.read.parquet(f"{run}/side={len(found)}")
        # All that lies within a side's length was seen, so k others in it are the nearest.
        done = near.where((F.col("n") == k + 1) & (F.col("chord") < side) if side < 2 else F.col("n") == 1).select("a.*")
        found.append(near.join(done, [F.col(f"a.{c}") == done[c] for c in at], "left_semi"))
        if side >= 2:
            break
        asked = asked.join(done, at, "left_anti")
        asked.write.parquet(f"{run}/asked={len(found)}")
        asked = spark.read.parquet(f"{run}/asked={len(found)}")
        if asked.isEmpty():
            break
        side = min(side * GROWTH, 2.0)
    near = found[0]
    for more in found[1:]:
        near = near.unionByName(more)
    rank = Window.partitionBy("place_id").orderBy("n")
    return (points.select("place_id", *at).join(near.select("a.latitude", "a.longitude", "b", "chord", "n"), at)
            .where(F.col("place_id") != F.col("b.place_id")).withColumn("rank", F.row_number().over(rank))
            .where(F.col("rank") <= k)
            .select("place_id", F.col("rank").cast("int").alias("rank"), F.col("b.place_id").alias("near_id"),
                    F.col("b.place_name").alias("near_name"), _km(F.col("chord")).alias("distance_km")))


def _pieces(name: str) -> tuple[Column, Column]:
    """Keys to look a name up by, and to look for it: names with at most two
    single-character edits have one in common.

    Either the first four characters are whole or the last four, or both have one
    edit and what lies between is whole, shifted by one place at most.  Names too
    short for that share an empty key."""
    start, end = F.concat(F.lit("^"), F.substring(name, 1, 4)), F.concat(F.lit("$"), F.substring(name, -4, 4))
    inner = [F.when(F.length(name) >= 12, F.substring(name, at, 4)) for at in (5, 4, 6)]
    short = lambda least: F.when(F.length(name) < least, F.lit(""))
    return (F.array_compact(F.array(start, end, inner[0], short(12))),
            F.array_distinct(F.array_compact(F.array(start, end, *[F.when(F.length(name) >= 10, F.substring(name, at, 4)) for at in (4, 5, 6)],
                                                     short(14)))))


def main_place_ids(places: DataFrame, max_km: float = 5.0) -> DataFrame:
    """(place_id, main_id) of all places with coordinates; places held under
    several ids have the least of them as their main id.

    Two ids are one place when their types are equal, they lie at most ``max_km``
    apart and their names, without case, white space and commas, differ by at most
    two characters; so are places linked through others.  Ids with equal names at
    one point are taken together first, and pairs are only formed of places in
    cubes within reach whose names share a piece.
    """
    checkpoint_dir(places.sparkSession)
    name = F.regexp_replace(F.lower("place_name"), r"[\s,]", "").alias("name")
    alike = ["place_type_id", "latitude", "longitude", "name"]
    reach = 2 * math.sin(max_km / EARTH_KM / 2) * (1 + 1e-9)
    # Most points reach few cubes of this size besides their own.
    side = 4 * reach
    ids = located_places(places).select("place_id", "place_type_id", "latitude", "longitude", name)
    groups = _on_sphere(ids.groupBy(*alike).agg(F.min("place_id").alias("least"))).select(
        "least", F.col("place_type_id").alias("type"), "name", "px", "py", "pz").checkpoint()
    kept, asked = _pieces("name")
    one = F.struct("least", "name", "px", "py", "pz")
    left = groups.select("type", one.alias("a"), *_cube(side), F.explode(kept).alias("piece"))
    right = _reached_cubes(groups.select("type", one.alias("b"), asked.alias("pieces"), "px", "py", "pz"), reach, side).select(
        "type", "b", F.explode("pieces").alias("piece"), "x", "y", "z")
    # Spark takes exploded rows for as few as before and would broadcast them.
    links = (left.join(right.hint("merge"), ["type", "piece", "x", "y", "z"])
             .where((F.col("a.least") != F.col("b.least")) & (_km(_chord("a", "b")) <= max_km)
                    & (F.levenshtein("a.name", "b.name", 2) >= 0))
             .select(F.col("a.least").alias("src"), F.col("b.least").alias("dst")))
    merged = connected_components(links).select(F.col("node").alias("least"), F.col("component").alias("main_id"))
    named = ids.withColumn("least", F.min("place_id").over(Window.partitionBy(*alike)))
    return named.join(merged, "least", "left").select("place_id", F.coalesce("main_id", "least").alias("main_id"))


def merge_duplicate_places(photos: DataFrame, places: DataFrame, store: str) -> DataFrame:
    """(main_id, place_ids, photo_count) of every place held under several ids.

    The table of all ids and their main ids (see :func:`main_place_ids`) is
    written to ``store``, ready to be joined with photos.
    """
    main = replace_table(main_place_ids(places), store)
    counts = join_dimension(photos.select("place_id"), main, "place_id").groupBy("main_id").agg(
        F.count(F.lit(1)).alias("photo_count"))
    groups = main.groupBy("main_id").agg(F.array_sort(F.collect_list("place_id")).alias("place_ids")).where(
        F.size("place_ids") > 1)
    return groups.join(counts, "main_id", "left").select(
        "main_id", "place_ids", F.coalesce("photo_count", F.lit(0)).alias("photo_count"))
