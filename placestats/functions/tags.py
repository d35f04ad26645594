"""Tag expressions: splitting, the own-year and own-place filters, ASCII test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def tag_list(tags: Column | str = "tags") -> Column:
    """Tags split on single spaces with empty pieces dropped; null is ''."""
    return F.filter(F.split(F.coalesce(_c(tags), F.lit("")), " "), lambda t: t != "")


def year_of(date_taken: Column | str = "date_taken") -> Column:
    """The text before the first ``-`` of date_taken ('' for null)."""
    return F.substring_index(F.coalesce(_c(date_taken), F.lit("")), "-", 1)


def keep_tag(tag: Column, year: Column, tokens: Column) -> Column:
    """A tag survives unless it contains the photo's (non-empty) year or equals,
    ignoring case, a piece of the photo's own place name."""
    return ~((year != "") & tag.contains(year)) & ~F.array_contains(tokens, F.lower(tag))


def clean_tags(tags: Column | str, date_taken: Column | str, tokens: Column | str) -> Column:
    """The photo's tags without empty pieces, own-year tags and own-place tags,
    in their original order with repeats."""
    year = year_of(date_taken)
    tok = _c(tokens)
    return F.filter(tag_list(tags), lambda t: keep_tag(t, year, tok))


def is_ascii(tag: Column | str) -> Column:
    """True when the tag is non-empty and made only of US-ASCII characters
    (in UTF-8 exactly those take one byte each)."""
    t = _c(tag)
    return (F.length(t) > 0) & (F.octet_length(t) == F.length(t))
