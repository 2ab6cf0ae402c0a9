"""Lenient parsing, safe arithmetic and fixed-width formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Surrounding characters removed before a text field is parsed.
PAD_CHARACTERS = " \t"


def trim_pad(text: Column) -> Column:
    """Remove spaces and tabs around ``text``."""
    return F.trim(text, F.lit(PAD_CHARACTERS))


def lenient_number(text: Column) -> Column:
    """Read text as a decimal number after trimming white space.

    NULL for NULL, empty or non-numeric text, so '2007.5' gives 2007.5 and
    'x' gives NULL; never raises, whatever the ANSI setting.
    """
    return F.trim(text, F.lit(" \t\n\r\f\x0b")).try_cast("double")


def digits_as(text: Column, type_name: str) -> Column:
    """Digits-only text as an integer type, else NULL."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast(type_name))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL on a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def sqrt_or_nan(value: Column) -> Column:
    """Square root; NaN for negative input and NULL for NULL."""
    return F.sqrt(value.cast("double"))


def pad_left(value: Column, width: int, fill: str) -> Column:
    """Right-align ``value`` in at least ``width`` characters, never cutting it."""
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.lit(width), F.length(text)), fill)


def pad_right(value: Column, width: int, fill: str = " ") -> Column:
    """Left-align ``value`` in at least ``width`` characters, never cutting it."""
    text = value.cast("string")
    return F.rpad(text, F.greatest(F.lit(width), F.length(text)), fill)


def english_date(value: Column) -> Column:
    """A date as 'February 28, 2019'."""
    return F.date_format(value, "MMMM dd, yyyy")
