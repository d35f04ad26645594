"""Predicting a photo's locality from its tags.

The model is a tag vote: every tag that appears on at least ``min_photos``
training photos votes for the locality URL where it is most often used, with
weight P(locality | tag) * log(N / photos with the tag), so a tag used
everywhere carries no weight and a tag used in one place carries a lot.  A
photo's prediction is the locality with the largest summed vote; a photo
without any voting tag gets the most common training locality.

Everything is a Spark aggregation: the model has one row per tag, so
scoring joins each photo tag with at most one vote and never pairs photos
with all localities.  A hot tag or locality is combined map-side before
any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from placestats.functions.tags import tag_list
from placestats.operators.joins import DEFAULT_BROADCAST_LIMIT, fits_broadcast, join_dimension
from placestats.operators.places import place_dimension
from placestats.session import checkpoint_dir, scratch_path

FOLDS = 5


def tag_set(tags: Column | str = "tags") -> Column:
    """The photo's distinct tags, lower-cased."""
    return F.array_distinct(F.transform(tag_list(tags), F.lower))


def labelled_photos(photos: DataFrame, places: DataFrame, limit: int = DEFAULT_BROADCAST_LIMIT,
                    label: str = "locality_url") -> DataFrame:
    """(photo_id, tags, locality_url, tag_set) for every photo with a usable
    place.  ``label`` is the place column to predict in place of the URL."""
    dim = place_dimension(places).select("place_id", F.col(label).alias("locality_url"))
    return (join_dimension(photos.select("photo_id", "tags", "place_id"), dim, "place_id", limit=limit)
            .select("photo_id", "tags", "locality_url", tag_set("tags").alias("tag_set")))


def unplaced_photos(photos: DataFrame, places: DataFrame,
                    limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Photos whose place_id is blank, null or has no usable place row."""
    dim = place_dimension(places).select("place_id")
    return join_dimension(photos.select("photo_id", "owner", "tags", "place_id"), dim, "place_id",
                          "left_anti", limit)


def _fold(photo_id: Column, folds: int) -> Column:
    """A fixed fold number per photo id (all copies of an id share it)."""
    return F.pmod(F.xxhash64(F.coalesce(photo_id, F.lit(""))), F.lit(folds)).cast("int")


def _scalar_map(pairs: dict[int, object]) -> Column:
    """A literal map column from a small dict (one entry per fold)."""
    flat = []
    for key, value in pairs.items():
        flat += [F.lit(key), F.lit(value)]
    return F.create_map(*flat)


def _votes(counts: DataFrame, n: Column, keys: list[str], min_photos: int) -> DataFrame:
    """One vote per (*keys, tag) from (*keys, tag, locality_url, c) counts;
    ``n`` is the number of training photos (an expression over ``keys``)."""
    per_tag = counts.groupBy(*keys, "tag").agg(
        F.sum("c").alias("df"),
        F.min(F.struct((-F.col("c")).alias("nc"), F.col("locality_url"))).alias("best"))
    return (per_tag.where(F.col("df") >= min_photos)
                   .select(*keys, "tag", F.col("best.locality_url").alias("locality_url"),
                           ((-F.col("best.nc") / F.col("df")) * F.log(n / F.col("df"))).alias("weight")))


def train_tag_model(examples: DataFrame, min_photos: int = 2) -> tuple[DataFrame, str | None]:
    """Train on (locality_url, tag_set) rows.

    Returns the model, (tag, locality_url, weight) with one row per voting
    tag, and the most common locality (the answer when no tag votes).
    """
    checkpoint_dir(examples.sparkSession)
    # Photos per locality (small) give both N and the most common locality.
    per_locality = examples.groupBy("locality_url").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    summary = per_locality.agg(
        F.sum("c").alias("n"),
        F.min(F.struct((-F.col("c")).alias("nc"), F.col("locality_url"))).alias("b")).collect()[0]
    counts = (examples.select("locality_url", F.explode("tag_set").alias("tag"))
                      .groupBy("tag", "locality_url").agg(F.count(F.lit(1)).alias("c")))
    # Saved once: the broadcast size check and the scoring both read it.
    model = _votes(counts, F.lit(float(summary["n"] or 0)), [], min_photos).checkpoint()
    return model, (summary["b"]["locality_url"] if summary["b"] else None)


def predict(rows: DataFrame, keys: list[str], model: DataFrame, fallback: Column,
            model_keys: list[str] = (), limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Add predicted_locality, score and voting_tags to ``rows`` (which have
    ``keys`` and ``tag_set``).  ``model_keys`` pick the model per row (the
    fold); ``fallback`` answers rows without any voting tag."""
    model_keys = list(model_keys)
    # Saved with a number per row: each tag then carries the number, not the row's text.
    path = scratch_path(rows.sparkSession, "tagged-rows")
    (rows.select(*keys, *model_keys, "tag_set").withColumn("_row", F.monotonically_increasing_id())
     .write.parquet(path))
    rows = rows.sparkSession.read.parquet(path)
    tagged = rows.select("_row", *model_keys, F.explode("tag_set").alias("tag"))
    votes = model.select(*model_keys, "tag", F.col("locality_url").alias("_cand"), "weight")
    if fits_broadcast(votes, limit):
        votes = F.broadcast(votes)
    per_cand = (tagged.join(votes, [*model_keys, "tag"]).groupBy("_row", "_cand")
                .agg(F.sum("weight").alias("_score"), F.count("weight").alias("_n")))
    # Highest score first, then the smaller URL.
    order = F.struct(F.when(F.col("_cand").isNull(), 1).otherwise(0).alias("none"),
                     (-F.col("_score")).alias("neg"), F.col("_cand").alias("cand"), F.col("_n").alias("n"))
    best = per_cand.groupBy("_row").agg(F.min(order).alias("_b"))
    return rows.join(best, "_row", "left").select(
        *keys, *model_keys,
        F.coalesce(F.col("_b.cand"), fallback).alias("predicted_locality"),
        F.coalesce(F.col("_b.neg") * -1.0, F.lit(0.0)).alias("score"),
        F.coalesce(F.col("_b.n"), F.lit(0)).cast("bigint").alias("voting_tags"))


def cross_validated_predictions(examples: DataFrame, folds: int = FOLDS, min_photos: int = 2) -> DataFrame:
    """Every labelled photo predicted by a model trained on the other folds.

    ``examples`` has photo_id, locality_url, tag_set and, if it is to be
    returned, the tags' text.  Fold counts
    are taken once; each fold's model uses the totals minus its own fold, so
    all folds are trained in the same aggregation pass.
    """
    checkpoint_dir(examples.sparkSession)
    ex = examples.withColumn("fold", _fold(F.col("photo_id"), folds))
    # Photos per (locality, fold), saved (small): fold sizes and priors.
    loc_counts = ex.groupBy("locality_url", "fold").agg(F.count(F.lit(1)).alias("c")).checkpoint()
    fold_sizes = {r["fold"]: r["n"] for r in loc_counts.groupBy("fold").agg(F.sum("c").alias("n")).collect()}
    total = sum(fold_sizes.values())
    train_n = {f: float(total - fold_sizes.get(f, 0)) for f in range(folds)}
    all_folds = F.sequence(F.lit(0), F.lit(folds - 1))

    def held_out(counts: DataFrame, group: list[str]) -> DataFrame:
        """Per group and fold, the count over the other folds."""
        per_group = counts.groupBy(*group).agg(
            F.sum("c").alias("_total"),
            F.map_from_entries(F.collect_list(F.struct("fold", "c"))).alias("_by_fold"))
        return (per_group.select(*group, "_total", "_by_fold", F.explode(all_folds).alias("fold"))
                         .select(*group, "fold",
                                 (F.col("_total") - F.coalesce(F.element_at("_by_fold", F.col("fold")), F.lit(0)))
                                 .alias("c"))
                         .where(F.col("c") > 0))

    pair_counts = (ex.select("fold", "locality_url", F.explode("tag_set").alias("tag"))
                     .groupBy("tag", "locality_url", "fold").agg(F.count(F.lit(1)).alias("c")))
    model = _votes(held_out(pair_counts, ["tag", "locality_url"]),
                   F.element_at(_scalar_map(train_n), F.col("fold")), ["fold"], min_photos).checkpoint()
    priors = (held_out(loc_counts, ["locality_url"])
              .groupBy("fold").agg(F.min(F.struct((-F.col("c")).alias("nc"), F.col("locality_url"))).alias("b"))
              .collect())
    fallback = F.element_at(_scalar_map({r["fold"]: r["b"]["locality_url"] for r in priors}), F.col("fold"))
    keys = [c for c in ("photo_id", "tags", "locality_url") if c in examples.columns]
    scored = predict(ex, keys, model, fallback, model_keys=["fold"])
    return scored.select(*keys, "fold", "predicted_locality", "score",
                         "voting_tags",
                         F.coalesce(F.col("predicted_locality") == F.col("locality_url"), F.lit(False))
                         .alias("correct"))


def tag_locality_classifier(photos: DataFrame, places: DataFrame, folds: int = FOLDS,
                            min_photos: int = 2) -> DataFrame:
    """Out-of-fold predictions for every placed photo (accuracy is the mean
    of ``correct``).  Repeated rows train with their copies and are each
    reported."""
    return cross_validated_predictions(labelled_photos(photos, places), folds, min_photos)


def locality_classifier_report(photos: DataFrame, places: DataFrame, folds: int = FOLDS,
                               min_photos: int = 2) -> DataFrame:
    """How well the tags' votes find each locality (by name): its photos, the
    photos predicted as it, and the precision and recall that follow.  Photos
    without a tag that votes have no prediction."""
    examples = labelled_photos(photos, places, label="locality").drop("tags")
    guesses = cross_validated_predictions(examples, folds, min_photos)
    guesses = guesses.withColumn("predicted_locality", F.when(F.col("voting_tags") > 0, F.col("predicted_locality")))
    one, none = F.lit(1), F.lit(0)
    hit = F.coalesce(F.col("predicted_locality") == F.col("locality_url"), F.lit(False)).cast("int")
    # Each photo counts once for its own locality and once for the predicted one.
    sides = F.array(F.struct(F.col("locality_url").alias("locality"), one.alias("own"), none.alias("as"), hit.alias("hit")),
                    F.struct(F.col("predicted_locality").alias("locality"), none.alias("own"), one.alias("as"),
                             none.alias("hit")))
    counts = (guesses.select(F.explode(sides).alias("s")).where(F.col("s.locality").isNotNull())
              .groupBy("s.locality").agg(F.sum("s.own").alias("support"), F.sum("s.as").alias("predicted_count"),
                                         F.sum("s.hit").alias("correct_count")))
    return (counts.withColumn("precision", F.try_divide("correct_count", "predicted_count"))
            .withColumn("recall", F.col("correct_count") / F.col("support")))


def unmatched_photo_locality_guess(photos: DataFrame, places: DataFrame, min_photos: int = 2) -> DataFrame:
    """A suggested locality URL for each photo without a usable place, from a
    model trained on all placed photos; ``voting_tags`` 0 means the guess is
    only the most common locality."""
    model, top = train_tag_model(labelled_photos(photos, places), min_photos)
    rows = unplaced_photos(photos, places).withColumn("tag_set", tag_set("tags"))
    keys = ["photo_id", "owner", "tags", "place_id"]
    return predict(rows, keys, model, F.lit(top)).select(
        "photo_id", "owner", "place_id", "tags",
        F.col("predicted_locality").alias("guessed_locality_url"), "score", "voting_tags")
