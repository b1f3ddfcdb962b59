"""Stage a feed so that it is parsed only once per load, and quarantine its malformed lines."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.ordering import add_global_row_number
from linernotes.plans.feed.records import (
    BLANK,
    decode,
    add_natural_keys,
    is_malformed,
    is_record,
    normalize,
)
from linernotes.schemas import AUDIO_SCORE_COLUMNS, TRACK_FEED, Table
from linernotes.session import materialize
from linernotes.sources import ndjson
from linernotes.sources.store import Transaction, open_tables, open_output_store

log = logging.getLogger(__name__)

# For lines read from files, `origin` is 'path:line' and `file_line_no` is the line number within that file.
# `line_key` is a hash of the line's position and raw text.
QUARANTINE = Table(
    "feed_quarantine",
    {
        "line_no": "bigint",
        "file_no": "bigint",
        "reason": "string",
        "raw_line": "string",
        "origin": "string",
        "file_line_no": "bigint",
        "line_key": "bigint",
    },
    key=("line_key", "line_no"),
)

FEED_BOOKMARKS = LAST_LINE_NO, LAST_FILE_NO = "last_line_no", "last_file_no"
KEY_COLUMNS = ("credits", "album_key", "album_name", "release_date", "track_hash")
TRACK_VALUE_COLUMNS = (
    "title",
    "duration_ms",
    "duration_str",
    "genre",
    "emotion",
    "explicit",
    "popularity",
)
AUDIO_VALUE_COLUMNS = (
    "tempo",
    "loudness",
    *AUDIO_SCORE_COLUMNS,
    "musical_key",
    "time_signature",
)
ALL_VALUE_COLUMNS = (*TRACK_VALUE_COLUMNS, *AUDIO_VALUE_COLUMNS, "lyrics")


@dataclass(frozen=True)
class StagedFeed:
    """All lines of a feed with their parse status, keys and values, materialized for repeated reads.

    If the files were restored from a table, `archived` is the result of `write_lines`, and line numbers continue
    from `after_line_no`. `track_count` is the value of `approx_track_count`, if it was collected during staging.
    """

    lines: DataFrame
    archived: DataFrame | None = None
    after_line_no: int = 0
    track_count: int | None = None

    @property
    def records(self) -> DataFrame:
        return self.lines.filter(is_record())

    @property
    def malformed(self) -> DataFrame:
        """Rows for `QUARANTINE`. Restored lines join to the archive by position for their line and file numbers."""
        malformed_df = self.lines.filter(is_malformed()).withColumnRenamed(
            "verdict", "reason"
        )
        if self.archived is not None:
            numbered_archive = add_global_row_number(
                self.archived, ["line_no"], "place", self.after_line_no
            ).rows
            malformed_df = materialize(
                malformed_df.selectExpr(
                    "line_no AS place", "reason", "raw_line AS restored"
                ),
                "malformed",
            )
            source_columns = {
                "raw_line": F.coalesce("raw_line", "restored"),
                "origin": F.lit(None).cast("string"),
            }
            malformed_df = malformed_df.join(numbered_archive, "place").withColumns(
                source_columns
            )
        file_line_no = F.substring_index("origin", ":", -1).cast("bigint")
        return malformed_df.withColumns(
            {
                "file_line_no": file_line_no,
                "line_key": F.xxhash64(line_position(), "raw_line"),
            }
        )


def line_position() -> Column:
    """Return a line's position. `origin` takes precedence because redelivered files get new line numbers."""
    return F.coalesce("origin", F.col("line_no").cast("string"))


def approx_track_count(condition: Column | bool = True) -> Column:
    """Return an approximate distinct count of staged tracks. It only affects data layout, never results."""
    return F.approx_count_distinct(F.when(is_record() & condition, F.col("track_hash")))


def stage_table(
    feed: DataFrame, values: tuple[str, ...] = ALL_VALUE_COLUMNS
) -> StagedFeed:
    """Stage a feed that already has `line_no` and `file_no`, keeping the key columns and those in `values`."""
    lines = materialize(_parse_lines(feed, values), "feed")
    return StagedFeed(lines.withColumn("origin", F.lit(None).cast("string")))


def stage_files(
    lines: DataFrame,
    draft: Transaction,
    archived: DataFrame | None = None,
    count_tracks: bool = False,
) -> StagedFeed:
    """Stage lines read from files, continuing the line and file numbering from the store's previous loads.

    If `count_tracks` is set, the feed's `track_count` is collected in the same pass.
    """
    line_offset, file_offset = (draft.progress.get(name, 0) for name in FEED_BOOKMARKS)
    parsed_df = _parse_lines(ndjson.with_read_order(lines), ALL_VALUE_COLUMNS)
    observation = Observation()
    if count_tracks:
        parsed_df = parsed_df.observe(observation, approx_track_count().alias("tracks"))
    numbered_df, *new_offsets = ndjson.assign_line_numbers(
        parsed_df, line_offset, file_offset
    )
    draft.progress.update(zip(FEED_BOOKMARKS, new_offsets))
    return StagedFeed(
        numbered_df,
        archived,
        line_offset,
        observation.get["tracks"] if count_tracks else None,
    )


def quarantine(draft: Transaction, feed: DataFrame) -> dict[str, int]:
    """Overwrite the quarantine with a feed table's malformed lines. Return the blank, malformed and record counts."""
    observation = Observation()
    lines = decode(feed).select(
        *TRACK_FEED.columns, "verdict", F.lit(None).cast("string").alias("origin")
    )
    observed_df = lines.observe(
        observation,
        F.count_if(F.col("verdict") == BLANK).alias("blank_lines"),
        F.count_if(is_malformed()).alias("malformed_lines"),
        F.count_if(is_record()).alias("records"),
    )
    draft.replace(QUARANTINE, StagedFeed(observed_df).malformed)
    log.info("checked the feed: %s", observation.get)
    return observation.get


def quarantine_feed_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the lines that cannot be decoded, unmodified, so that they can be fixed and resubmitted.

    The reason is 'bad_json' if a line is not a single JSON object, and 'bad_value' if a known field contains a
    nested value or an unparsable number.
    """
    draft = open_output_store(spark, output_dir).begin()
    draft.progress.update(
        quarantine(draft, open_tables(spark, data_dir).read(TRACK_FEED))
    )
    return (
        draft.commit()
        .read(QUARANTINE)
        .select("line_no", "file_no", "reason", "raw_line")
    )


def _parse_lines(lines: DataFrame, values: tuple[str, ...]) -> DataFrame:
    """Decode, normalize and key the lines. Only malformed lines keep `raw_line`, to avoid doubling the staged size."""
    decoded_df = decode(lines).withColumn(
        "raw_line", F.when(is_malformed(), F.col("raw_line"))
    )
    return add_natural_keys(normalize(decoded_df)).select(
        *lines.columns, "verdict", *KEY_COLUMNS, *values
    )
