"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay in the JVM and inside whole-stage code generation."""

from placestats.functions.text import (
    fields, field, int32_or_null, is_int32_text, long_digits_or_null, decimal_or_null,
)
from placestats.functions.places import (
    stripped_type, is_usable_type, locality_from_name, locality_from_url,
    url_segments, name_tokens, url_country, locality_key, path_place,
)
from placestats.functions.tags import (
    tag_list, year_of, keep_tag, clean_tags, is_ascii,
)
from placestats.functions.dates import (
    calendar_date, calendar_year, taken_timestamp, date_time_timestamp, taken_hour,
)

__all__ = [
    "fields", "field", "int32_or_null", "is_int32_text", "long_digits_or_null", "decimal_or_null",
    "stripped_type", "is_usable_type", "locality_from_name", "locality_from_url",
    "url_segments", "name_tokens", "url_country", "locality_key", "path_place",
    "tag_list", "year_of", "keep_tag", "clean_tags", "is_ascii",
    "calendar_date", "calendar_year", "taken_timestamp", "date_time_timestamp", "taken_hour",
]
