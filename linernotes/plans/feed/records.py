"""Transformations from raw lines to records with natural keys. None of them shuffles a large feed."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions import identity, parsing
from linernotes.functions.strict_json import (
    has_nested_value,
    parse_object,
    quote_numbers,
)
from linernotes.functions.text import clean, split_names, trim
from linernotes.operators.relational import (
    with_columns_evaluated_once,
    ensure_min_parallelism,
)
from linernotes.schemas import AUDIO_SCORE_COLUMNS, TRACK_FEED
from linernotes.sources.store import open_tables

# Record schema: maps our column names to the suppliers' field names.
TEXT_FIELDS = {
    "artists": "Artist(s)",
    "song": "song",
    "lyrics": "text",
    "length_text": "Length",
    "emotion": "emotion",
    "genre": "Genre",
    "album": "Album",
    "release_text": "Release Date",
    "musical_key": "Key",
    "time_signature": "Time signature",
    "explicit_text": "Explicit",
}
FLOAT_FIELDS = {"tempo": "Tempo", "loudness": "Loudness (db)"}
INTEGER_FIELDS = {
    name: name.capitalize() for name in ("popularity", *AUDIO_SCORE_COLUMNS)
}
FIELDS = {**TEXT_FIELDS, **FLOAT_FIELDS, **INTEGER_FIELDS}

# Parse statuses: the possible values of the `verdict` column.
RECORD = "record"
BLANK = "blank"
BAD_JSON = "bad_json"
BAD_VALUE = "bad_value"


def decode(lines: DataFrame) -> DataFrame:
    """Add each line's parse status (`verdict`) and typed fields, which are only valid when the status is `RECORD`."""
    parsed_json, columns = _decode_expressions()
    return (
        with_columns_evaluated_once(ensure_min_parallelism(lines), _parsed=parsed_json)
        .withColumns(columns)
        .drop("_parsed")
    )


@cache
def _decode_expressions() -> tuple[Column, dict[str, Column]]:
    """Build the decoding expressions. Cached so that streams do not repeat thousands of JVM calls per micro-batch."""
    line = F.col("raw_line")
    parsed_json = parse_object(
        quote_numbers(line), dict.fromkeys(FIELDS.values(), "string")
    )
    raw_values = {name: F.col(f"_parsed.`{field}`") for name, field in FIELDS.items()}
    integer_values = {
        name: parsing.parse_for_truncation(raw_values[name]) for name in INTEGER_FIELDS
    }

    has_valid_numbers = parsing.all_numbers_or_blank(
        [raw_values[name] for name in (*FLOAT_FIELDS, *INTEGER_FIELDS)]
    )
    has_overflow = (F.greatest(*integer_values.values()) >= 2**31) | (
        F.least(*integer_values.values()) <= -(2**31) - 1
    )
    # A second parse is needed to distinguish a string that starts with a bracket from a nested JSON value.
    starts_with_bracket = reduce(
        or_, (F.left(raw_values[name], F.lit(1)).isin("[", "{") for name in TEXT_FIELDS)
    )
    is_nested = starts_with_bracket & has_nested_value(line, TEXT_FIELDS.values())
    parse_status = (
        F.when(
            F.col("_parsed").isNull(),
            F.when(trim(line) == "", BLANK).otherwise(BAD_JSON),
        )
        .when(~has_valid_numbers | has_overflow | is_nested, BAD_VALUE)
        .otherwise(RECORD)
    )
    typed_fields = {
        **{name: raw_values[name] for name in TEXT_FIELDS},
        **{name: parsing.parse_double(raw_values[name]) for name in FLOAT_FIELDS},
        **{name: value.try_cast("int") for name, value in integer_values.items()},
    }
    return F.when(F.is_valid_utf8(line), parsed_json), {
        "verdict": parse_status,
        **typed_fields,
    }


def normalize(decoded_df: DataFrame) -> DataFrame:
    """Trim the text fields, parse the date, duration and explicit flag, and default a missing title to ''."""
    release_date = parsing.parse_date(F.col("release_text"))
    normalized_columns = {
        "title": F.coalesce(trim("song"), F.lit("")),
        "album_name": clean("album"),
        "release_date": release_date,
        "release_year": F.year(release_date),
        "duration_str": clean("length_text"),
        "duration_ms": parsing.parse_duration_ms(F.col("length_text")),
        "explicit": parsing.parse_explicit(F.col("explicit_text")),
        **{
            name: clean(name)
            for name in ("genre", "emotion", "musical_key", "time_signature", "lyrics")
        },
    }
    return decoded_df.withColumns(normalized_columns)


def add_natural_keys(records: DataFrame) -> DataFrame:
    """Add the album and track natural keys, and `credits`, an array of (artist_name, name_key)."""
    with_artist_names = with_columns_evaluated_once(
        records, artist_name=split_names("artists")
    )
    names = F.concat(F.array("title", "album_name"), "artist_name")
    with_match_keys = with_columns_evaluated_once(
        with_artist_names, _folded=identity.to_match_keys(names)
    )
    title = F.col("_folded")[0]
    album = F.col("_folded")[1]
    release_date = F.col("release_date")
    keyed_df = with_match_keys.withColumn(
        "name_key", F.slice("_folded", 3, F.size("artist_name"))
    ).withColumns(
        {
            "credits": F.arrays_zip("artist_name", "name_key"),
            "album_key": identity.album_key(album, release_date),
            "track_key": identity.track_key(
                title, album, release_date, F.col("name_key")
            ),
        }
    )
    hashed_df = keyed_df.withColumn("track_hash", identity.track_hash("track_key"))
    return hashed_df.drop("_folded", "artist_name", "name_key")


def is_record() -> Column:
    return F.col("verdict") == RECORD


def is_malformed() -> Column:
    return F.col("verdict").isin(BAD_JSON, BAD_VALUE)


def explode_credits(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return one row per credit with `passthrough_columns`, a 1-based `credit_no`, `artist_name` and `name_key`."""
    credits = records.select(
        *passthrough_columns, F.posexplode("credits").alias("_place", "_credit")
    )
    return credits.select(
        *passthrough_columns, (F.col("_place") + 1).alias("credit_no"), "_credit.*"
    )


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archived feed, which has one row per raw line."""
    return open_tables(spark, folder).read(TRACK_FEED)


def parse_records(lines: DataFrame) -> DataFrame:
    """Decode the lines and keep only the valid records."""
    return decode(lines).filter(is_record())


def parse_keyed_records(lines: DataFrame) -> DataFrame:
    """Decode and normalize the valid records, and add their natural keys."""
    return add_natural_keys(normalize(parse_records(lines)))


def decode_track_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid line as a typed record. Text is left unchanged; numbers may arrive as strings."""
    return parse_records(read_feed(spark, data_dir)).select("line_no", *FIELDS)


def normalize_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with the normalized values that a load stores."""
    return normalize(parse_records(read_feed(spark, data_dir))).select(
        "line_no",
        "title",
        "album_name",
        "release_date",
        "release_year",
        "duration_str",
        "duration_ms",
        "genre",
        "emotion",
        "explicit",
        "popularity",
        "musical_key",
        "time_signature",
        "lyrics",
    )


def split_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each record's artist list into one row per name, with its position and match key."""
    return explode_credits(parse_keyed_records(read_feed(spark, data_dir)), "line_no")


def derive_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the natural keys used to match records that describe the same album or track."""
    return parse_keyed_records(read_feed(spark, data_dir)).select(
        "line_no", "album_key", "track_key", "track_hash"
    )
