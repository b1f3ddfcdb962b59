"""Parse supplier-provided strings into typed values. Malformed input yields null instead of raising an error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.text import trim

# Accepted formats: yyyy-MM-dd, mm:ss (trailing colons allowed), and a decimal number or blank.
_PAD = r"[\x00-\x20]*+"
_DATE = rf"\A{_PAD}((?!0000)\d{{4}}-\d\d-\d\d){_PAD}\z"
_DURATION = rf"\A{_PAD}([+-]?\d++){_PAD}:{_PAD}([+-]?\d++){_PAD}:*+{_PAD}\z"
_NUMBER_OR_BLANK = rf"{_PAD}(?:[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)?{_PAD}"

_DOUBLE_DIGITS = 15


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE), trim(text).try_cast("date"))


def parse_duration_ms(text: Column) -> Column:
    """Parse 'minutes:seconds' into milliseconds. Seconds must be 0-59 and the result must fit in a 32-bit integer."""
    minutes, seconds = (
        F.regexp_extract(text, _DURATION, group).try_cast("int") for group in (1, 2)
    )
    millis = (minutes.cast("bigint") * 60 + seconds) * 1000
    return F.when(
        text.rlike(_DURATION) & (minutes >= 0) & seconds.between(0, 59),
        millis.try_cast("int"),
    )


def parse_explicit(text: Column) -> Column:
    """Return true only for a case-insensitive 'yes' with no surrounding whitespace."""
    return F.coalesce(text.rlike(r"(?i)\Ayes\z"), F.lit(False))


def all_numbers_or_blank(columns: Sequence[Column]) -> Column:
    """Check that every column is null, blank or a decimal number, using a single regex match."""
    joined = F.array_join(F.array(*columns), ";", "")
    return joined.rlike(
        rf"\A{_NUMBER_OR_BLANK}(?:;{_NUMBER_OR_BLANK}){{{len(columns) - 1}}}\z"
    )


def parse_double(number: Column) -> Column:
    """Cast a string already validated by `all_numbers_or_blank` to double."""
    return number.try_cast("double")


def parse_for_truncation(number: Column) -> Column:
    """Like `parse_double`, for a value that will be truncated to an integer.

    A fractional part that exceeds double precision is removed before the cast, since trailing nines would round up.
    """
    without_fraction = F.regexp_replace(number, r"\.\d++(?![eE])", ".0")
    return parse_double(
        F.when(F.octet_length(number) <= _DOUBLE_DIGITS, number).otherwise(
            without_fraction
        )
    )
