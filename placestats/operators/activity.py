"""Analyses over placed photos: countries, years and months, photographers,
tag statistics and geography.

All start from the same join of photos with the deduplicated usable places
(:func:`placed_photos`), which computes each place's roll-ups once and
broadcasts the place side only after measuring it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from placestats.functions.dates import calendar_date, calendar_year, date_time_timestamp, taken_hour, taken_timestamp
from placestats.functions.places import is_usable_type, url_country, url_segments
from placestats.functions.tags import is_ascii, keep_tag, tag_list, year_of
from placestats.operators.joins import DEFAULT_BROADCAST_LIMIT, join_dimension
from placestats.operators.places import place_dimension
from placestats.operators.ranking import global_rank
from placestats.operators.tags import top_tags
from placestats.session import checkpoint_dir


def _owner():
    return F.when(F.col("owner") != "", F.col("owner"))


def placed_photos(photos: DataFrame, places: DataFrame, photo_cols: list[str],
                  place_cols: list[str], how: str = "inner",
                  limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Photos joined with the place dimension on place_id, with only the given
    columns on each side (so the scan reads only those)."""
    dim = place_dimension(places).withColumn("country", url_country("place_url"))
    return join_dimension(photos.select(*dict.fromkeys(["place_id", *photo_cols])),
                          dim.select(*dict.fromkeys(["place_id", *place_cols])), "place_id", how, limit)


# Countries ----------------------------------------------------------------

def country_photo_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Placed photos and distinct photographers per URL country."""
    j = placed_photos(photos, places, ["owner"], ["country"]).where(F.col("country").isNotNull())
    return j.groupBy("country").agg(F.count(F.lit(1)).alias("photo_count"),
                                    F.count_distinct(_owner()).alias("user_count"))


def rankable_tags(j: DataFrame, group: str) -> DataFrame:
    """(group, tag) per rankable tag occurrence of joined photos (needs tags,
    date_taken, tokens).  The tags are exploded first and filtered as rows,
    so the filters are plain generated code rather than array lambdas."""
    rows = j.select(group, year_of("date_taken").alias("_year"), "tokens",
                    F.explode_outer(tag_list("tags")).alias("tag"))
    tag = F.col("tag")
    return rows.where(keep_tag(tag, F.col("_year"), F.col("tokens")) & is_ascii(tag)).select(group, "tag")


def country_top_tags(photos: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent rankable tags per country."""
    j = placed_photos(photos, places, ["tags", "date_taken"], ["country", "tokens"]) \
        .where(F.col("country").isNotNull())
    hist = rankable_tags(j, "country").groupBy("country", "tag").agg(F.count(F.lit(1)).alias("tag_count"))
    return top_tags(hist, "country", k)


# Time series ----------------------------------------------------------------

def locality_yearly_photo_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photos and distinct photographers per locality and year taken."""
    j = placed_photos(photos, places, ["owner", "date_taken"], ["locality"])
    return (j.withColumn("year", calendar_year("date_taken")).where(F.col("year").isNotNull())
             .groupBy("locality", "year")
             .agg(F.count(F.lit(1)).alias("photo_count"), F.count_distinct(_owner()).alias("user_count")))


def locality_monthly_photo_counts(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Monthly placed photos per locality from its first to its last month,
    gap months as zero."""
    j = placed_photos(photos, places, ["date_taken"], ["locality"])
    counts = (j.withColumn("month", F.trunc(calendar_date("date_taken"), "month"))
               .where(F.col("month").isNotNull())
               .groupBy("locality", "month").agg(F.count(F.lit(1)).alias("photo_count")))
    # Every month is followed by the empty ones up to the next with photos.
    following = F.lead("month").over(Window.partitionBy("locality").orderBy("month"))
    last = F.coalesce(F.add_months(following, -1), F.col("month"))
    return (counts.withColumn("_last", last).select("locality", "month", "photo_count", F.explode(
                F.sequence("month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_each"))
                  .select("locality", F.col("_each").alias("month"),
                          F.when(F.col("_each") == F.col("month"), F.col("photo_count")).otherwise(0).cast("bigint")
                          .alias("photo_count")))


def _tag_years(photos: DataFrame) -> DataFrame:
    """(tag, year, tag_count, photo_count), with a null tag for years whose photos
    may have none.

    A photo's tags are sorted, so that the first of several equal ones is known by
    its neighbour; it counts the photo."""
    tags = F.array_sort(tag_list("tags"))
    marked = F.transform(tags, lambda t, i: F.struct(t.alias("tag"), ((i == 0) | (t != F.get(tags, i - 1))).alias("first")))
    return (photos.select(calendar_year("date_taken").alias("year"), F.explode(
                F.concat(marked, F.array(F.struct(F.lit(None).cast("string").alias("tag"), F.lit(True).alias("first"))))).alias("t"))
                  .where(F.col("year").isNotNull()).groupBy("t.tag", "year")
                  .agg(F.count(F.lit(1)).alias("tag_count"), F.count(F.when(F.col("t.first"), 1)).alias("photo_count")))


def tag_year_counts(photos: DataFrame) -> DataFrame:
    """(tag, year, tag_count, photo_count) over all photos with a real year."""
    return _tag_years(photos).where(F.col("tag").isNotNull())


def rising_tags(photos: DataFrame, k: int = 20, min_count: int = 20) -> DataFrame:
    """Per year, the ``k`` tags whose photo count grew most over the previous
    year, among tags with at least ``min_count`` photos the year before."""
    checkpoint_dir(photos.sparkSession)
    # Saved, as each year is compared with the one before it.
    saved = _tag_years(photos).checkpoint()
    years = saved.where(F.col("tag").isNull()).select("year")
    counts = saved.where(F.col("tag").isNotNull()).select("tag", "year", "photo_count")
    prev = (counts.where(F.col("photo_count") >= min_count)
                  .select("tag", (F.col("year") + 1).alias("year"), F.col("photo_count").alias("prev_count")))
    grown = (prev.join(F.broadcast(years), "year")
                 .join(counts, ["tag", "year"], "left")
                 .select("year", "tag", "prev_count",
                         F.coalesce("photo_count", F.lit(0)).cast("bigint").alias("photo_count")))
    grown = grown.withColumn("growth", F.col("photo_count") / F.col("prev_count"))
    w = Window.partitionBy("year").orderBy(F.col("growth").desc(), F.col("photo_count").desc(), F.col("tag"))
    return (grown.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k)
                 .select(F.col("year").cast("int").alias("year"), "tag", "prev_count", "photo_count", "growth"))


def locality_hour_profile(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Photos per locality and hour of day taken."""
    j = placed_photos(photos, places, ["date_taken"], ["locality"])
    return (j.withColumn("hour", taken_hour("date_taken")).where(F.col("hour").isNotNull())
             .groupBy("locality", "hour").agg(F.count(F.lit(1)).alias("photo_count")))


# Photographers ----------------------------------------------------------------

def locality_photographer_ranking(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Every locality URL ranked by distinct photographers, then photos."""
    j = placed_photos(photos, places, ["owner"], ["locality_url"])
    counts = j.groupBy("locality_url").agg(F.count_distinct(_owner()).alias("user_count"),
                                           F.count(F.lit(1)).alias("photo_count"))
    order = [F.col("user_count").desc(), F.col("photo_count").desc(), F.col("locality_url").asc()]
    return global_rank(counts, order).select("rank", "locality_url", "user_count", "photo_count")


def owner_photo_counts(photos: DataFrame, places: DataFrame,
                       limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Activity per photographer: photos, distinct photo ids, placed photos,
    distinct places and the range of real dates taken."""
    usable = places.where(is_usable_type("place_type_id")).select("place_id").distinct() \
                   .withColumn("_placed", F.lit(True))
    j = join_dimension(photos.where(F.col("owner") != "").select("owner", "photo_id", "place_id", "date_taken"),
                       usable, "place_id", "left", limit)
    taken = taken_timestamp("date_taken")
    return j.groupBy("owner").agg(
        F.count(F.lit(1)).alias("photo_count"),
        F.count_distinct("photo_id").alias("distinct_photos"),
        F.count(F.col("_placed")).alias("placed_count"),
        F.count_distinct(F.when(F.col("_placed"), F.col("place_id"))).alias("place_count"),
        F.min(taken).alias("first_taken"),
        F.max(taken).alias("last_taken"))


def owner_travel_spread(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Distinct countries and locality paths per photographer, and the
    country most of their photos were taken in (ties by name)."""
    j = placed_photos(photos.where(F.col("owner") != ""), places, ["owner"], ["place_url", "locality_key"])
    seg = url_segments("place_url")
    j = j.withColumn("country", F.when(F.get(seg, 0) != "", F.get(seg, 0)))
    # A locality path lies in one country, so each step counts the groups of the last.
    per_country = (j.groupBy("owner", "country", "locality_key").agg(F.count(F.lit(1)).alias("n"))
                    .groupBy("owner", "country").agg(F.sum("n").alias("n"), F.count("locality_key").alias("localities")))
    home = F.when(F.col("country").isNotNull(), F.struct((-F.col("n")).alias("n"), "country"))
    return (per_country.groupBy("owner")
            .agg(F.count("country").alias("country_count"), F.sum("localities").alias("locality_count"),
                 F.sum("n").alias("photo_count"), F.min(home).alias("_home"))
            .select("owner", "country_count", "locality_count", "photo_count", F.col("_home.country").alias("home_country")))


def top_photographers_per_locality(photos: DataFrame, places: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` photographers with most photos in each locality."""
    j = placed_photos(photos.where(F.col("owner") != ""), places, ["owner"], ["locality"])
    counts = j.groupBy("locality", "owner").agg(F.count(F.lit(1)).alias("photo_count"))
    w = Window.partitionBy("locality").orderBy(F.col("photo_count").desc(), F.col("owner"))
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                  .select("locality", F.col("rank").cast("int").alias("rank"), "owner", "photo_count"))


def locality_visit_spans(photos: DataFrame, places: DataFrame) -> DataFrame:
    """First and last day and distinct days per photographer and locality URL."""
    j = placed_photos(photos.where(F.col("owner") != ""), places, ["owner", "date_taken"], ["locality_url"])
    j = j.withColumn("day", calendar_date("date_taken")).where(F.col("day").isNotNull())
    return j.groupBy("owner", "locality_url").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count_distinct("day").alias("day_count"), F.count(F.lit(1)).alias("photo_count"))


def repeat_visitors(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Per locality URL, photographers who came back in two or more years."""
    j = placed_photos(photos.where(F.col("owner") != ""), places, ["owner", "date_taken"], ["locality_url"])
    per_owner = (j.withColumn("year", calendar_year("date_taken")).where(F.col("year").isNotNull())
                  .groupBy("locality_url", "owner").agg(F.count_distinct("year").alias("_years")))
    return (per_owner.groupBy("locality_url")
                     .agg(F.count(F.lit(1)).alias("user_count"),
                          F.count(F.when(F.col("_years") >= 2, 1)).alias("repeat_count"))
                     .withColumn("repeat_share", F.col("repeat_count") / F.col("user_count")))


# Tags ----------------------------------------------------------------

def photos_with_tag(photos: DataFrame, places: DataFrame, tag: str = "beach") -> DataFrame:
    """Photos carrying ``tag`` in any letter case, with their locality URL
    (null for photos without a usable place)."""
    wanted = tag.lower()
    hits = photos.where(F.exists(tag_list("tags"), lambda t: F.lower(t) == F.lower(F.lit(wanted))))
    j = placed_photos(hits, places, ["photo_id", "owner", "date_taken"], ["locality_url"], how="left")
    return j.select("photo_id", "owner", "date_taken", "locality_url")


def tag_locality_spread(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Per tag: occurrences, distinct locality URLs and distinct countries."""
    j = placed_photos(photos, places, ["tags"], ["locality_url", "country"])
    occ = j.select("locality_url", "country", F.explode_outer(tag_list("tags")).alias("tag")) \
           .where(F.col("tag").isNotNull())
    return occ.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count"),
                                  F.count_distinct("locality_url").alias("locality_count"),
                                  F.count_distinct("country").alias("country_count"))


def tag_case_variants(photos: DataFrame) -> DataFrame:
    """Tags that differ only in letter case, with their spellings and uses."""
    occ = photos.select(F.explode_outer(tag_list("tags")).alias("tag")).where(F.col("tag").isNotNull())
    spellings = occ.groupBy("tag").agg(F.count(F.lit(1)).alias("_n"))
    return (spellings.groupBy(F.lower("tag").alias("tag_lower"))
                     .agg(F.sort_array(F.collect_list("tag")).alias("variants"),
                          F.sum("_n").cast("bigint").alias("tag_count"))
                     .where(F.size("variants") >= 2))


def distinctive_locality_tags(photos: DataFrame, places: DataFrame, k: int = 10) -> DataFrame:
    """Per locality the ``k`` tags with the highest tf-idf over localities.

    tf is the tag's share of the locality's rankable tag uses; idf is
    ln(N / df) with N the localities having a tag and df those using it.
    """
    checkpoint_dir(photos.sparkSession)
    j = placed_photos(photos, places, ["tags", "date_taken"], ["locality", "tokens"])
    # The histogram is used for N, df and the totals: computed once and saved
    # (it is far smaller than the photos), so the photos are scanned once.
    hist = (rankable_tags(j, "locality").groupBy("locality", "tag")
            .agg(F.count(F.lit(1)).alias("tag_count")).checkpoint())
    n_localities = hist.select("locality").distinct().count()
    scored = (hist.withColumn("_df", F.count(F.lit(1)).over(Window.partitionBy("tag")))
                  .withColumn("_total", F.sum("tag_count").over(Window.partitionBy("locality")))
                  .withColumn("score", F.col("tag_count") / F.col("_total")
                              * F.ln(F.lit(float(n_localities)) / F.col("_df"))))
    w = Window.partitionBy("locality").orderBy(F.col("score").desc(), F.col("tag"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                  .select("locality", F.col("rank").cast("int").alias("rank"), "tag", "tag_count", "score"))


def neighbourhood_photo_share(photos: DataFrame, places: DataFrame) -> DataFrame:
    """Each place's share of its locality URL's photos."""
    j = placed_photos(photos, places, [], ["locality_url", "place_url"])
    counts = j.groupBy("locality_url", "place_url").agg(F.count(F.lit(1)).alias("photo_count"))
    w = Window.partitionBy("locality_url")
    return counts.withColumn("share", F.col("photo_count") / F.sum("photo_count").over(w))


# Geography ----------------------------------------------------------------

def _usable_coordinates():
    lat, lon = F.col("latitude"), F.col("longitude")
    return (lat.isNotNull() & lon.isNotNull() & lat.between(-90, 90) & lon.between(-180, 180)
            & ~((lat == 0) & (lon == 0)))


def geo_grid_photo_density(photos: DataFrame, places: DataFrame,
                           limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Photos, photographers and places per one-degree grid cell."""
    dim = place_dimension(places, extra=("latitude", "longitude")).where(_usable_coordinates()) \
        .select("place_id", F.floor("latitude").cast("int").alias("cell_lat"),
                F.floor("longitude").cast("int").alias("cell_lon"))
    j = join_dimension(photos.select("place_id", "owner"), dim, "place_id", limit=limit)
    return j.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("photo_count"),
                                                 F.count_distinct(_owner()).alias("user_count"),
                                                 F.count_distinct("place_id").alias("place_count"))


def locality_centroids(photos: DataFrame, places: DataFrame,
                       limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Photo-weighted mean coordinates per locality URL."""
    dim = place_dimension(places, extra=("latitude", "longitude")).where(_usable_coordinates()) \
        .select("place_id", "locality_url", "latitude", "longitude")
    j = join_dimension(photos.select("place_id"), dim, "place_id", limit=limit)
    return j.groupBy("locality_url").agg(F.avg("latitude").alias("latitude"),
                                         F.avg("longitude").alias("longitude"),
                                         F.count(F.lit(1)).alias("photo_count"))


def photo_analysis_table(photos: DataFrame, places: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Distinct photo records with the time taken, tags as a list and the
    place's URL, locality URL and country (null without a usable place).

    Conflicting records of a photo id all stay.
    """
    day = F.when(F.length("date_taken") == 10, taken_timestamp("date_taken"))
    rows = placed_photos(photos.distinct(), places, ["photo_id", "owner", "date_taken", "tags", "accuracy"],
                         ["place_url", "locality_url", "country"], "left", limit)
    return (rows.withColumn("taken", F.coalesce(date_time_timestamp("date_taken", 1900), day))
            .select("photo_id", "owner", "taken", calendar_year(F.substring("date_taken", 1, 10)).alias("year"),
                    tag_list("tags").alias("tag_list"), "accuracy", "place_id", "place_url", "locality_url", "country")
            .withColumn("year", F.when(F.col("taken").isNotNull(), F.col("year"))))


def owner_home_locality(photos: DataFrame, places: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Each photographer's most photographed locality URL and the share of all
    their photos taken there; photographers without a placed photo have no row.

    Photos are counted per owner and locality first, so only those counts meet
    per owner.
    """
    rows = placed_photos(photos.where(F.col("owner") != ""), places, ["owner"], ["locality_url"], "left", limit)
    counts = rows.groupBy("owner", "locality_url").agg(F.count(F.lit(1)).alias("n"))
    home = F.min(F.when(F.col("locality_url") != "", F.struct((-F.col("n")).alias("n"), "locality_url")))
    return (counts.groupBy("owner").agg(home.alias("home"), F.sum("n").alias("photo_count"))
            .where(F.col("home").isNotNull())
            .select("owner", F.col("home.locality_url").alias("home_locality_url"),
                    (-F.col("home.n")).alias("home_count"), "photo_count",
                    (-F.col("home.n") / F.col("photo_count")).alias("home_share")))


def locality_visitors_by_year(photos: DataFrame, places: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """The visitors report of every locality for each year taken: distinct
    photographers of the locality and of each of its places.

    As in the report, owners of one character count for places only.
    """
    year = calendar_year("date_taken")
    users = (placed_photos(photos.where(F.col("owner") != ""), places, ["owner", "date_taken"],
                           ["place_url", "locality_key", "path_place"], limit=limit)
             .select("locality_key", year.alias("year"), "place_url", F.col("path_place").alias("place"), "owner")
             .where(F.col("locality_key").isNotNull() & F.col("year").isNotNull()).distinct())
    known = F.when(F.length("owner") >= 2, F.col("owner"))
    totals = users.groupBy("locality_key", "year").agg(F.count_distinct(known).alias("user_count")).where("user_count > 0")
    each = users.groupBy("locality_key", "year", "place_url", "place").agg(F.count(F.lit(1)).alias("user_count"))
    lists = each.groupBy("locality_key", "year").agg(
        F.array_sort(F.collect_list(F.struct("place_url", "place", "user_count"))).alias("p"))
    return totals.join(lists, ["locality_key", "year"]).select(
        "locality_key", "year", F.substring_index("locality_key", "/", 1).alias("country"),
        F.substring_index("locality_key", "/", -1).alias("locality"), "user_count",
        F.transform("p", lambda x: F.struct(x["place"].alias("place"), x["user_count"].alias("user_count"))).alias("places"))
