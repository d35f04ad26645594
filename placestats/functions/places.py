"""Place hierarchy expressions: type filter and the two roll-ups.

A locality is never looked up: it is derived from a neighbourhood's own text,
by name (drop the first comma piece) or by URL (drop the last segment).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Place types the reports use: 7 is a locality, 22 a neighbourhood in one.
LOCALITY_TYPE = "7"
NEIGHBOURHOOD_TYPE = "22"
USABLE_TYPES = (LOCALITY_TYPE, NEIGHBOURHOOD_TYPE)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def stripped_type(place_type_id: Column | str = "place_type_id") -> Column:
    """The type with every white-space character removed (``' 22 '`` is 22)."""
    return F.regexp_replace(_c(place_type_id), r"\s", "")


def is_usable_type(place_type_id: Column | str = "place_type_id",
                   types: tuple[str, ...] = USABLE_TYPES) -> Column:
    """True for localities and neighbourhoods; ``07`` and empty types fail."""
    return F.coalesce(stripped_type(place_type_id).isin(*types), F.lit(False))


def locality_from_name(place_name: Column | str, place_type: Column | str) -> Column:
    """The locality name: a neighbourhood's name minus its first comma piece
    and one following space; unchanged without a comma or for a locality."""
    name = _c(place_name)
    return F.when(_c(place_type) == NEIGHBOURHOOD_TYPE,
                  F.regexp_replace(name, r"\A[^,]*, ?", "")).otherwise(name)


def locality_from_url(place_url: Column | str, place_type: Column | str) -> Column:
    """The locality URL: a neighbourhood's URL minus its last ``/`` and what
    follows; unchanged without ``/`` or for a locality."""
    url = _c(place_url)
    return F.when(_c(place_type) == NEIGHBOURHOOD_TYPE,
                  F.regexp_replace(url, r"/[^/]*\z", "")).otherwise(url)


def url_segments(place_url: Column | str) -> Column:
    """URL segments after leading and trailing ``/`` are removed; not decoded."""
    return F.split(F.regexp_replace(_c(place_url), r"\A/+|/+\z", ""), "/")


def locality_key(segments: Column) -> Column:
    """``country/region/locality``: the first three segments, or null when fewer."""
    return F.when(F.size(segments) >= 3, F.array_join(F.slice(segments, 1, 3), "/"))


def path_place(segments: Column) -> Column:
    """The last segment (the place itself), null under three segments."""
    return F.when(F.size(segments) >= 3, F.element_at(segments, -1))


def url_country(place_url: Column | str) -> Column:
    """First URL segment after leading ``/`` characters; null when empty."""
    first = F.substring_index(F.regexp_replace(_c(place_url), r"\A/+", ""), "/", 1)
    return F.when(first != "", first)


def name_tokens(place_name: Column | str) -> Column:
    """Pieces of the lower-cased, space-free place name, split on ``,``.

    A tag equal (ignoring case) to one of them names the photo's own place.
    """
    return F.split(F.translate(F.lower(_c(place_name)), " ", ""), ",")
