"""Declared schemas of the stored and delivered tables.  Nothing is inferred."""

from pyspark.sql import types as T

PHOTOS = T.StructType([
    T.StructField("photo_id", T.StringType()),
    T.StructField("owner", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("date_taken", T.StringType()),
    T.StructField("place_id", T.StringType()),
    T.StructField("accuracy", T.IntegerType()),
])

PLACES = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("woeid", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("place_name", T.StringType()),
    T.StructField("place_type_id", T.StringType()),
    T.StructField("place_url", T.StringType()),
])

# A delivered text line: photo_feed and place_feed share this layout.
FEED = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SAVED_STAGES = T.StructType([
    T.StructField("stage_dir", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TAG_COUNT = T.StructType([
    T.StructField("tag", T.StringType()),
    T.StructField("tag_count", T.LongType()),
])

PLACE_COUNT = T.StructType([
    T.StructField("place", T.StringType()),
    T.StructField("user_count", T.LongType()),
])

TABLES = {
    "photos": PHOTOS,
    "places": PLACES,
    "photo_feed": FEED,
    "place_feed": FEED,
    "saved_stages": SAVED_STAGES,
}
