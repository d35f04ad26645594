"""Jobs for data quality and analysis: each takes a SparkSession and the folder
holding the tables and returns a lazy DataFrame."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placestats.operators import activity as act
from placestats.operators import approx as ap
from placestats.operators import day_summaries
from placestats.operators import graphs as gr
from placestats.operators import hotspots as hs
from placestats.operators import neighbours
from placestats.operators import quality as qa
from placestats.operators import regions, routes
from placestats.operators import suggestions
from placestats.operators import tag_model as tm
from placestats.operators import themes as theme_model
from placestats.operators import travel
from placestats.operators.places import place_dimension
from placestats.operators.visitors import photo_visits
from placestats.plans import reports
from placestats.session import scratch_path
from placestats.sources.snapshots import replace_table
from placestats.sources.tables import read_photos, read_places


def unmatched_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Photos whose place id has no usable place row, with the reason."""
    return qa.unmatched_photos(read_photos(spark, folder), read_places(spark, folder))


def missing_place_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place ids used by photos but absent from the place table."""
    return qa.missing_place_ids(read_photos(spark, folder), read_places(spark, folder))


def duplicate_photo_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Photo ids delivered more than once: exact repeats or conflicts."""
    return qa.duplicate_photo_ids(read_photos(spark, folder))


def place_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Place ids with more than one distinct row and the version used."""
    return qa.place_id_conflicts(read_places(spark, folder))


def place_name_url_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Places whose name and URL hierarchies disagree."""
    return qa.place_name_url_mismatch(read_places(spark, folder))


def localities_without_place_row(spark: SparkSession, folder: str) -> DataFrame:
    """Locality names known only as parents of neighbourhoods."""
    return qa.localities_without_place_row(read_places(spark, folder))


def places_without_photos(spark: SparkSession, folder: str) -> DataFrame:
    """Usable places that no photo refers to."""
    return qa.places_without_photos(read_places(spark, folder), read_photos(spark, folder))


def date_taken_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Photo rows per date_taken shape."""
    return qa.date_taken_quality(read_photos(spark, folder))


def place_type_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Place rows per raw type value and whether it is used."""
    return qa.place_type_profile(read_places(spark, folder))


def owner_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Photo rows per owner class (null, empty, short, comma, space, ok)."""
    return qa.owner_quality(read_photos(spark, folder))


def country_photo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Placed photos and distinct photographers per country."""
    return act.country_photo_counts(read_photos(spark, folder), read_places(spark, folder))


def country_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent rankable tags per country."""
    return act.country_top_tags(read_photos(spark, folder), read_places(spark, folder))


def locality_yearly_photo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Photos and distinct photographers per locality and year."""
    return act.locality_yearly_photo_counts(read_photos(spark, folder), read_places(spark, folder))


def locality_monthly_photo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly photos per locality, gap months as zero."""
    return act.locality_monthly_photo_counts(read_photos(spark, folder), read_places(spark, folder))


def locality_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Photos per locality and hour of day taken."""
    return act.locality_hour_profile(read_photos(spark, folder), read_places(spark, folder))


def locality_photographer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Locality URLs ranked by distinct photographers."""
    return act.locality_photographer_ranking(read_photos(spark, folder), read_places(spark, folder))


def owner_photo_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Activity per photographer."""
    return act.owner_photo_counts(read_photos(spark, folder), read_places(spark, folder))


def owner_travel_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Countries and locality paths per photographer, and home country."""
    return act.owner_travel_spread(read_photos(spark, folder), read_places(spark, folder))


def top_photographers_per_locality(spark: SparkSession, folder: str) -> DataFrame:
    """The five most active photographers of each locality."""
    return act.top_photographers_per_locality(read_photos(spark, folder), read_places(spark, folder))


def locality_visit_spans(spark: SparkSession, folder: str) -> DataFrame:
    """First and last day and distinct days per photographer and locality."""
    return act.locality_visit_spans(read_photos(spark, folder), read_places(spark, folder))


def repeat_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Photographers who came back in two or more years, per locality."""
    return act.repeat_visitors(read_photos(spark, folder), read_places(spark, folder))


def photos_with_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Photos carrying the tag 'beach' in any case, with their locality URL."""
    return act.photos_with_tag(read_photos(spark, folder), read_places(spark, folder))


def tag_locality_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag, its uses and how many localities and countries use it."""
    return act.tag_locality_spread(read_photos(spark, folder), read_places(spark, folder))


def distinctive_locality_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Per locality the ten tags with the highest tf-idf."""
    return act.distinctive_locality_tags(read_photos(spark, folder), read_places(spark, folder))


def neighbourhood_photo_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's share of its locality's photos."""
    return act.neighbourhood_photo_share(read_photos(spark, folder), read_places(spark, folder))


def geo_grid_photo_density(spark: SparkSession, folder: str) -> DataFrame:
    """Photos, photographers and places per one-degree cell."""
    return act.geo_grid_photo_density(read_photos(spark, folder), read_places(spark, folder))


def locality_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Photo-weighted centre of each locality URL."""
    return act.locality_centroids(read_photos(spark, folder), read_places(spark, folder))


def tag_yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Uses and photos per tag and year taken, over all photos."""
    return act.tag_year_counts(read_photos(spark, folder))


def rising_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags whose photo count grew most over the previous year."""
    return act.rising_tags(read_photos(spark, folder))


def tag_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Tags differing only in letter case."""
    return act.tag_case_variants(read_photos(spark, folder))


def popular_localities_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Report A per country: five localities per country with their top tags."""
    return reports.popular_localities_by_country(read_photos(spark, folder), read_places(spark, folder))


# Hierarchy and graphs ----------------------------------------------------------

def nearest_listed_ancestor(spark: SparkSession, folder: str) -> DataFrame:
    """Each place's nearest URL ancestor that has its own row."""
    return gr.nearest_listed_ancestor(read_places(spark, folder))


def place_ancestor_closure(spark: SparkSession, folder: str) -> DataFrame:
    """All (place, ancestor, distance) pairs of the URL hierarchy."""
    return gr.place_ancestor_closure(read_places(spark, folder))


def tag_cooccurrence_pairs(spark: SparkSession, folder: str, min_photos: int = 5) -> DataFrame:
    """Tag pairs used together on at least five photo rows."""
    return gr.tag_pair_counts(read_photos(spark, folder), min_photos)


def tag_graph_components(spark: SparkSession, folder: str, min_photos: int = 20) -> DataFrame:
    """Connected components of tags linked by co-use on twenty photo rows."""
    return gr.tag_graph_components(read_photos(spark, folder), min_photos)


def locality_shared_visitor_rank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of localities linked by shared photographers."""
    photos, places = read_photos(spark, folder), read_places(spark, folder)
    visits = photo_visits(photos, place_dimension(places))
    return gr.locality_shared_visitor_rank(visits)


# Approximations ----------------------------------------------------------------

def approx_locality_photographers(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct photographers per locality URL."""
    return ap.approx_locality_photographers(read_photos(spark, folder), read_places(spark, folder))


def approx_country_heavy_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags above 1% of their country's tag uses."""
    return ap.approx_country_heavy_tags(read_photos(spark, folder), read_places(spark, folder))


def approx_owner_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of photos per photographer."""
    return ap.approx_owner_activity_quantiles(read_photos(spark, folder))


def approx_distinct_tags_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Sketched distinct tags per year taken."""
    return ap.approx_distinct_tags_per_year(read_photos(spark, folder))


def sampled_locality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Photos per locality URL estimated from a 10% sample."""
    return ap.sampled_locality_counts(read_photos(spark, folder), read_places(spark, folder))


# Learned and clustered ---------------------------------------------------------

def photo_hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Touching dense 0.01-degree cells of placed photos, grouped into hotspots."""
    return hs.photo_hotspot_clusters(read_photos(spark, folder), read_places(spark, folder))


def tag_locality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold locality predictions from tags for every placed photo."""
    return tm.tag_locality_classifier(read_photos(spark, folder), read_places(spark, folder))


def unmatched_photo_locality_guess(spark: SparkSession, folder: str) -> DataFrame:
    """Suggested localities for photos without a usable place."""
    return tm.unmatched_photo_locality_guess(read_photos(spark, folder), read_places(spark, folder))


def owner_home_locality(spark: SparkSession, folder: str) -> DataFrame:
    """Each photographer's most photographed locality and its share."""
    return act.owner_home_locality(read_photos(spark, folder), read_places(spark, folder))


def locality_visitors_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct photographers of every locality and its places per year taken."""
    return act.locality_visitors_by_year(read_photos(spark, folder), read_places(spark, folder))


def locality_visitor_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct photographers per locality and home country."""
    return travel.locality_visitor_origins(read_photos(spark, folder), read_places(spark, folder))


def locality_travel_flows(spark: SparkSession, folder: str, max_days: int = 7) -> DataFrame:
    """Moves of photographers from one locality straight to another."""
    return travel.locality_travel_flows(read_photos(spark, folder), read_places(spark, folder), max_days)


def locality_tag_bursts(spark: SparkSession, folder: str, min_users: int = 3, factor: float = 5) -> DataFrame:
    """Local events: weeks in which unusually many photographers use a tag."""
    return travel.locality_tag_bursts(read_photos(spark, folder), read_places(spark, folder), min_users, factor)


def hotspot_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent tags of each photo hotspot."""
    return hs.hotspot_top_tags(read_photos(spark, folder), read_places(spark, folder))


def locality_classifier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the tag classifier per locality."""
    return tm.locality_classifier_report(read_photos(spark, folder), read_places(spark, folder))


def photo_analysis_table(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Typed, distinct photo records, stored by year taken as the new content of
    ``table`` (default: a new folder beside the checkpoints)."""
    rows = act.photo_analysis_table(read_photos(spark, folder), read_places(spark, folder))
    # Dealt by year, so that a task writes to few of the years' folders.
    rows = rows.repartitionByRange("year", F.xxhash64("photo_id"))
    return replace_table(rows, table or scratch_path(spark, "photo-analysis"), ("year",))


def locality_visitors_between_dates(spark: SparkSession, folder: str, first_day: date = date(2008, 3, 15),
                                    last_day: date = date(2010, 8, 20), store: str | None = None) -> DataFrame:
    """Distinct photographers per locality URL from ``first_day`` to ``last_day``,
    from daily summaries, which are first stored in the new folder ``store``."""
    store = store or scratch_path(spark, "day-summaries")
    day_summaries.store_days(read_photos(spark, folder), read_places(spark, folder), store, "first")
    return day_summaries.visitors_between(spark, store, first_day, last_day)


def nearest_localities(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` nearest other localities of each locality and their distance."""
    return neighbours.nearest_localities(read_places(spark, folder), k)


def frequent_routes(spark: SparkSession, folder: str, max_days: int = 7, min_users: int = 2) -> DataFrame:
    """Routes through three or more localities that several photographers travelled."""
    return routes.frequent_routes(read_photos(spark, folder), read_places(spark, folder), max_days, min_users)


def travel_regions(spark: SparkSession, folder: str, min_shared: int = 3) -> DataFrame:
    """Localities divided into regions that share more photographers than the rest."""
    visits = photo_visits(read_photos(spark, folder), place_dimension(read_places(spark, folder)))
    return regions.travel_regions(visits, min_shared)


def locality_suggestions(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Localities that each photographer doesn't know but similar ones do."""
    return suggestions.suggest(suggestions.known_localities(read_photos(spark, folder), read_places(spark, folder)), k)


def locality_suggestion_hits(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """How often suggestions name a locality that was hidden from the model, and
    how often the most photographed localities do."""
    known = suggestions.known_localities(read_photos(spark, folder), read_places(spark, folder))
    return suggestions.measure_suggestions(known, k)


def locality_themes(spark: SparkSession, folder: str, themes: int = 8) -> DataFrame:
    """Themes learnt from the tags of all localities, and each locality's share of them."""
    return theme_model.locality_themes(read_photos(spark, folder), read_places(spark, folder), themes)
