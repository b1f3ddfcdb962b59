"""Column expressions for cleaning and splitting free text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters to trim: all code points up to and including U+0020. Other Unicode whitespace is preserved.
PADDING = "".join(map(chr, range(0x21)))


def trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(PADDING))


def clean(text: Column | str) -> Column:
    """Trim the text and convert an empty result to null."""
    trimmed = trim(text)
    return F.when(trimmed != "", trimmed)


def split_names(names: Column | str) -> Column:
    """Split a comma-separated list into trimmed, non-empty names, preserving order. Null yields an empty array."""
    parts = F.split(F.coalesce(names, F.lit("")), ",")
    return F.array_remove(F.transform(parts, trim), "")


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def genre_tags(genre: Column | str) -> Column:
    """Return the distinct, ASCII-lowercased tags in a genre list such as 'Rock, folk'."""
    return F.array_remove(F.array_distinct(_split_genre_tags(genre)), "")


def leading_genre(genre: Column | str) -> Column:
    """Return the first tag in a genre list, or null if that tag is empty."""
    return F.nullif(_split_genre_tags(genre)[0], F.lit(""))


def label(value: Column | str, null_label: str) -> Column:
    """Cast a value to string for reporting, replacing null with `null_label`."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(value.cast("string"), F.lit(null_label))


def _split_genre_tags(genre: Column | str) -> Column:
    return F.transform(F.split(ascii_lower(genre), ","), lambda tag: F.trim(tag))
