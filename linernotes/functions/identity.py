"""Normalized match keys that resolve different spellings to the same artist, album or track."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from linernotes.functions.text import ascii_lower

# Characters removed from match keys: everything except a-z, 0-9 and Hangul.
_NON_KEY_CHARS = r"[^a-z0-9\p{IsHangul}]+"


@F.arrow_udf(ArrayType(StringType()))
def _strip_accents(lists: pa.Array) -> pa.Array:
    """Lowercase names and strip accents. Uses a UDF because Spark has no built-in Unicode normalization."""

    def normalize_name(name):
        if name.isascii():
            return name.lower()
        decomposed = unicodedata.normalize(
            "NFD", unicodedata.normalize("NFKC", name).lower()
        )
        unaccented = "".join(
            char for char in decomposed if unicodedata.category(char)[0] != "M"
        )
        return unicodedata.normalize("NFC", unaccented)

    # Dictionary-encode so that only distinct names are converted to Python objects; the rows stay in Arrow.
    names = lists.values.dictionary_encode()
    normalized = pa.array(
        [normalize_name(name) for name in names.dictionary.to_pylist()], pa.string()
    )
    return pa.ListArray.from_arrays(
        lists.offsets.to_numpy(), normalized.take(names.indices), mask=lists.is_null()
    )


def normalize_names(names: Column) -> Column:
    """Apply NFKC normalization, lowercasing and accent stripping to each name in an array.

    ASCII-only arrays, which are the vast majority, are not sent to Python.
    """
    has_non_ascii = F.concat_ws("", names).rlike(r"[^\x00-\x7f]")
    return F.coalesce(
        _strip_accents(F.when(has_non_ascii, names)), F.transform(names, ascii_lower)
    )


def key_characters(plain: Column) -> Column:
    """Remove all characters except a-z, 0-9 and Hangul from a normalized name."""
    return F.regexp_replace(plain, _NON_KEY_CHARS, "")


def to_match_keys(names: Column) -> Column:
    """Return the match key of each name in an array, ignoring case, accents, width, whitespace and punctuation.

    A name consisting only of symbols or unsupported scripts maps to '', which is treated as a regular key.
    """
    return F.transform(normalize_names(names), key_characters)


def fold(name: Column | str) -> Column:
    """Return the match key of a single name. See `to_match_keys`."""
    return to_match_keys(F.array(name))[0]


def album_key(name_key: Column, release_date: Column) -> Column:
    """Build the album key 'name|date', using the string 'null' for a missing date. Return null if the name is null."""
    return F.concat(
        name_key, F.lit("|"), F.coalesce(release_date.cast("string"), F.lit("null"))
    )


def track_key(
    title_key: Column, album_name_key: Column, release_date: Column, artist_keys: Column
) -> Column:
    """Build the track key 'title|album|date|artists', with missing parts left empty and artist keys sorted."""
    artists = F.array_join(F.sort_array(artist_keys), ",")
    return F.array_join(
        F.array(title_key, album_name_key, release_date.cast("string"), artists),
        "|",
        "",
    )


def track_hash(key: Column | str) -> Column:
    """Hash a track key of any length to a 64-character SHA-256 hex digest."""
    return F.sha2(key, 256)
