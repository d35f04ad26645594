"""Splitting and typing of tab-separated text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TRAILING_TABS = r"\t+\z"
_INT_TEXT = r"\A[+-]?[0-9]+\z"
_DIGITS = r"\A[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"


def fields(line: Column | str) -> Column:
    """The fields of a tab-separated line; trailing empty fields do not count.

    An empty line (or one of tabs only) yields one empty field.
    """
    return F.split(F.regexp_replace(F.col(line) if isinstance(line, str) else line,
                                    _TRAILING_TABS, ""), "\t")


def field(parts: Column, index: int) -> Column:
    """Field ``index`` (0-based) or null when the line is shorter."""
    return F.get(parts, index)


def is_int32_text(text: Column) -> Column:
    """True when ``text`` is an optional sign and ASCII digits within 32 bits."""
    return F.coalesce(text.rlike(_INT_TEXT) & text.try_cast("int").isNotNull(), F.lit(False))


def int32_or_null(text: Column) -> Column:
    """``text`` as an int when it is an optional sign and digits fitting 32 bits."""
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def long_digits_or_null(text: Column) -> Column:
    """``text`` as a 64-bit integer when it is digits only, else null."""
    return F.when(text.rlike(_DIGITS), text.try_cast("bigint"))


def decimal_or_null(text: Column) -> Column:
    """``text`` as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))
