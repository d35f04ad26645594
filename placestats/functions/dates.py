"""date_taken is text as delivered.  These expressions read it only when it is
a real calendar date (and time), and give null otherwise; timestamps are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PREFIX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATETIME_FULL = DATE_PREFIX + r"[ T]" + TIME + r"\z"
DATETIME_PREFIX = DATE_PREFIX + r"[ T]" + TIME


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_date(date_taken: Column | str, min_year: int | None = 1900) -> Column:
    """The date when the text starts with a real ``YYYY-MM-DD`` (year at least
    ``min_year``), else null."""
    text = _c(date_taken)
    head = F.substring(text, 1, 10)
    parsed = F.try_to_date(head, "yyyy-MM-dd")
    ok = text.rlike(DATE_PREFIX) & (F.date_format(parsed, "yyyy-MM-dd") == head)
    if min_year is not None:
        ok = ok & (F.year(parsed) >= min_year)
    return F.when(ok, parsed)


def calendar_year(date_taken: Column | str, min_year: int | None = 1900) -> Column:
    """The year of :func:`calendar_date`, as an int."""
    return F.year(calendar_date(date_taken, min_year))


def _utc_timestamp(text: Column, date: Column, with_time: Column) -> Column:
    hour = F.when(with_time, F.substring(text, 12, 2).cast("int")).otherwise(F.lit(0))
    minute = F.when(with_time, F.substring(text, 15, 2).cast("int")).otherwise(F.lit(0))
    second = F.when(with_time, F.substring(text, 18, 2).cast("decimal(8,6)")).otherwise(F.lit(0).cast("decimal(8,6)"))
    return F.try_make_timestamp(F.year(date), F.month(date), F.dayofmonth(date),
                                hour, minute, second, F.lit("UTC"))


def date_time_timestamp(text: Column | str, min_year: int | None = None) -> Column:
    """The UTC timestamp of text that is exactly ``YYYY-MM-DD HH:MM:SS`` (or
    with ``T``) and a real date and time, else null."""
    t = _c(text)
    date = calendar_date(t, min_year)
    ok = t.rlike(DATETIME_FULL) & date.isNotNull()
    return F.when(ok, _utc_timestamp(t, date, F.lit(True)))


def taken_timestamp(date_taken: Column | str, min_year: int | None = 1900) -> Column:
    """A real calendar date (year at least ``min_year``) at the valid time that
    follows it after a space or ``T``, else at midnight; null without a date."""
    t = _c(date_taken)
    date = calendar_date(t, min_year)
    return F.when(date.isNotNull(), _utc_timestamp(t, date, t.rlike(DATETIME_PREFIX)))


def taken_hour(date_taken: Column | str) -> Column:
    """Hour of day of an exact, real ``YYYY-MM-DD HH:MM:SS`` (or ``T``) value."""
    t = _c(date_taken)
    ok = t.rlike(DATETIME_FULL) & calendar_date(t, None).isNotNull()
    return F.when(ok, F.substring(t, 12, 2).cast("int"))
