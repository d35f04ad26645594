"""Photo hotspots: dense areas found from the coordinates of photos' places.

Each placed photo sits at its place's latitude and longitude.  The globe is
cut into square cells of ``cell_degrees``; a cell with at least
``min_photos`` photos is dense, and dense cells that touch (including
diagonally, wrapping at the date line) form one hotspot.  Every dense cell
looks up only its eight neighbours, so linking cells never pairs all cells
of an area; the linked cells are grouped by label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placestats.functions.tags import is_ascii, keep_tag, tag_list, year_of
from placestats.operators.graphs import connected_components
from placestats.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast, join_dimension
from placestats.operators.places import place_dimension
from placestats.operators.tags import top_tags
from placestats.session import checkpoint_dir


def _cell_id(cell_lat, cell_lon, cell_degrees: float):
    """One non-negative id per cell: rows from the south pole, columns from 0."""
    lat_offset = int(round(90 / cell_degrees)) + 1
    return (cell_lat + lat_offset) * int(round(360 / cell_degrees)) + cell_lon


def _usable_coordinates():
    lat, lon = F.col("latitude"), F.col("longitude")
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
            & ~((lat == 0) & (lon == 0)))


def photo_cells(photos: DataFrame, places: DataFrame, cell_degrees: float = 0.01,
                limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """(owner, latitude, longitude, cell_lat, cell_lon, cell) for each photo
    whose usable place has usable coordinates; ``cell`` is one bigint id."""
    lon_cells = int(round(360 / cell_degrees))
    dim = (place_dimension(places, extra=("latitude", "longitude")).where(_usable_coordinates())
           .select("place_id", "latitude", "longitude",
                   F.floor(F.col("latitude") / cell_degrees).cast("long").alias("cell_lat"),
                   F.pmod(F.floor(F.col("longitude") / cell_degrees).cast("long"), F.lit(lon_cells))
                   .alias("cell_lon")))
    j = join_dimension(photos.select("place_id", "owner"), dim, "place_id", limit=limit)
    return j.withColumn("cell", _cell_id(F.col("cell_lat"), F.col("cell_lon"), cell_degrees))


def dense_cells(cells: DataFrame, min_photos: int) -> DataFrame:
    """Per dense cell: photos and the coordinate sums and bounds of its photos."""
    return (cells.groupBy("cell", "cell_lat", "cell_lon")
                 .agg(F.count(F.lit(1)).alias("photo_count"),
                      F.sum("latitude").alias("lat_sum"),
                      F.sum(F.sin(F.radians("longitude"))).alias("lon_sin"),
                      F.sum(F.cos(F.radians("longitude"))).alias("lon_cos"),
                      F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
                      F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"))
                 .where(F.col("photo_count") >= min_photos))


def cell_links(dense: DataFrame, cell_degrees: float = 0.01) -> DataFrame:
    """(src, dst) for every pair of touching dense cells."""
    lon_cells = int(round(360 / cell_degrees))
    steps = F.array(*[F.struct(F.lit(a).alias("dl"), F.lit(b).alias("dn"))
                      for a in (-1, 0, 1) for b in (-1, 0, 1) if (a, b) != (0, 0)])
    asks = (dense.select("cell", "cell_lat", "cell_lon", F.explode(steps).alias("s"))
                 .select(F.col("cell").alias("src"),
                         _cell_id(F.col("cell_lat") + F.col("s.dl"),
                                  F.pmod(F.col("cell_lon") + F.col("s.dn"), F.lit(lon_cells)), cell_degrees)
                         .alias("dst")))
    targets = dense.select(F.col("cell").alias("dst"))
    return asks.join(F.broadcast(targets) if fits_broadcast(targets) else targets, "dst").select("src", "dst")


def photo_hotspot_clusters(photos: DataFrame, places: DataFrame, cell_degrees: float = 0.01,
                           min_photos: int = 20, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """One row per hotspot: its id (least cell id), cells, photos, distinct
    photographers, photo-weighted centre and bounding box (for a hotspot
    across the date line the longitude bounds are -180 and 180)."""
    cells = photo_cells(photos, places, cell_degrees, limit)
    dense = dense_cells(cells, min_photos).checkpoint()
    linked = connected_components(cell_links(dense, cell_degrees))
    # Dense cells without a dense neighbour are hotspots of their own.
    component = (dense.select("cell").join(linked.withColumnRenamed("node", "cell"), "cell", "left")
                      .select("cell", F.coalesce("component", "cell").alias("hotspot_id")))
    per_cell = dense.join(component, "cell")
    shape = per_cell.groupBy("hotspot_id").agg(
        F.count(F.lit(1)).alias("cell_count"), F.sum("photo_count").alias("photo_count"),
        (F.sum("lat_sum") / F.sum("photo_count")).alias("center_latitude"),
        # A circular mean, so a hotspot across the date line is centred on it.
        F.degrees(F.atan2(F.sum("lon_sin"), F.sum("lon_cos"))).alias("center_longitude"),
        F.min("min_latitude").alias("min_latitude"), F.max("max_latitude").alias("max_latitude"),
        F.min("min_longitude").alias("min_longitude"), F.max("max_longitude").alias("max_longitude"))
    owners = (join_dimension(cells.where(F.col("owner") != "").select("cell", "owner"), component, "cell",
                             limit=limit)
              .groupBy("hotspot_id").agg(F.count_distinct("owner").alias("user_count")))
    return (shape.join(owners, "hotspot_id", "left")
                 .select("hotspot_id", "cell_count", F.col("photo_count").cast("bigint").alias("photo_count"),
                         F.coalesce("user_count", F.lit(0)).cast("bigint").alias("user_count"),
                         "center_latitude", "center_longitude", "min_latitude", "max_latitude",
                         "min_longitude", "max_longitude"))


# Columns of the named hotspots' grid: one spare on either side of the date
# line, so that a cell's neighbours never reach the next row.
_GRID_WIDTH = 36_003


def hotspot_top_tags(photos: DataFrame, places: DataFrame, min_photos: int = 20, k: int = 10,
                     limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Each hotspot's photos and its ``k`` most frequent rankable tags.

    Cells measure a hundredth of a degree and don't join across the date line;
    a hotspot is named by its least cell.
    """
    checkpoint_dir(photos.sparkSession)
    cell = (F.floor(F.col("latitude") * 100) + 9_001) * _GRID_WIDTH + F.floor(F.col("longitude") * 100) + 18_001
    dim = (place_dimension(places, extra=("latitude", "longitude")).where(_usable_coordinates())
           .select("place_id", cell.alias("cell"), "tokens"))
    j = join_dimension(photos.select("place_id", "tags", "date_taken"), dim, "place_id", limit=limit)
    # A null among the tags counts the photo itself.
    rows = j.select("cell", "tokens", year_of("date_taken").alias("year"),
                    F.explode(F.concat(F.array(F.lit(None).cast("string")), tag_list("tags"))).alias("tag"))
    tag = F.col("tag")
    counts = (rows.where(tag.isNull() | (keep_tag(tag, F.col("year"), F.col("tokens")) & is_ascii(tag)))
              .groupBy("cell", "tag").agg(F.count(F.lit(1)).alias("n")).checkpoint())
    dense = counts.where(tag.isNull() & (F.col("n") >= min_photos)).select("cell", "n")
    steps = F.array(*[F.lit(a * _GRID_WIDTH + b) for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))])
    links = (dense.select(F.col("cell").alias("src"), F.explode(steps).alias("step"))
             .select("src", (F.col("src") + F.col("step")).alias("dst"))
             .join(dense.select(F.col("cell").alias("dst")), "dst"))
    linked = connected_components(links).select(F.col("node").alias("cell"), "component")
    hotspot = dense.join(linked, "cell", "left").select("cell", "n", F.coalesce("component", "cell").alias("hotspot"))
    sizes = hotspot.groupBy("hotspot").agg(F.sum("n").alias("photo_count"))
    tags = (counts.where(tag.isNotNull()).join(hotspot.select("cell", "hotspot"), "cell")
            .groupBy("hotspot", "tag").agg(F.sum("n").alias("tag_count")))
    none = F.array().cast("array<struct<tag:string,tag_count:bigint>>")
    return sizes.join(top_tags(tags, "hotspot", k), "hotspot", "left").select(
        (F.floor(F.col("hotspot") / _GRID_WIDTH) - 9_001).cast("int").alias("cell_lat"),
        (F.col("hotspot") % _GRID_WIDTH - 18_001).cast("int").alias("cell_lon"),
        "photo_count", F.coalesce("top_tags", none).alias("top_tags"))
