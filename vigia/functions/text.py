"""Text predicates and conversions for dirty feed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \A and \z anchor the whole string; '$' would also accept a trailing newline.
ALL_DIGITS = r"\A[0-9]+\z"
DECIMAL_TEXT = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_all_digits(text: Column | str) -> Column:
    """True when the text is one or more ASCII digits; NULL for NULL text."""
    return _col(text).rlike(ALL_DIGITS)


def decimal_or_null(text: Column | str) -> Column:
    """Text holding a plain decimal number (optional sign, digits, optional fraction) as a double.

    Anything else, including a decimal comma, is NULL.
    """
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def whole_number_or_null(text: Column | str) -> Column:
    """All-digit text as an int, NULL when it is not all digits or does not fit."""
    t = _col(text)
    return F.when(is_all_digits(t), t.try_cast("int"))


def number_text(value: Column | str) -> Column:
    """A number as text, without a fraction when it is whole (101.0 -> '101')."""
    v = _col(value)
    return F.when(v == F.floor(v), F.floor(v).cast("long").cast("string")).otherwise(v.cast("string"))
