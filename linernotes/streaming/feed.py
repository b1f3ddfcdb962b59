"""Streaming jobs that process incoming feed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.relational import filter_by_keys
from linernotes.plans.albums.counts import rebuild_year_counts, refresh_year_counts
from linernotes.plans.catalog.tracks import wide_tracks
from linernotes.plans.feed.records import explode_credits, parse_keyed_records
from linernotes.plans.feed.staging import stage_files
from linernotes.plans.ingest.changes import merge_and_log_deliveries
from linernotes.plans.ingest.loads import merge_feed
from linernotes.plans.ingest.merge import partition_catalog_for_merge
from linernotes.schemas import ALBUM_ARTIST, YEAR_COUNT, Table
from linernotes.session import materialize
from linernotes.sources.store import Transaction
from linernotes.streaming.backfill import DEFAULT_BATCHES, backfill_feed

# Without a catalog there are no surrogate ids, so these tables are partitioned by a hash of their key.
COUNTED_CREDIT = Table(
    "counted_album_credit",
    {
        "album_key": "string",
        "name_key": "string",
        "release_year": "int",
        "credit_hash": "bigint",
    },
    key=("album_key", "name_key"),
    found_by="credit_hash",
)
NAME_YEAR_COUNT = Table(
    "name_album_count_year",
    {
        "release_year": "int",
        "name_key": "string",
        "album_count": "int",
        "count_hash": "bigint",
    },
    key=("release_year", "name_key"),
    divided_by="release_year",
    found_by="count_hash",
)
# Migration marker, set once the hash column is populated for every row of both tables.
_HASHED_CREDITS_NAME = "album_credits_hashed"


def load_lines(draft: Transaction, lines: DataFrame) -> None:
    """Merge a batch of feed lines into the catalog and update the yearly counts.

    A small batch reads only the partitions containing its keys and does not read stored lyrics.
    """
    feed = stage_files(lines, draft, count_tracks=True)
    partition_catalog_for_merge(draft, feed.records, feed.track_count)
    merge_feed(draft, feed)
    if draft.base.has(ALBUM_ARTIST) and not draft.has(YEAR_COUNT):
        rebuild_year_counts(draft)
    else:
        refresh_year_counts(draft)


def log_lines(draft: Transaction, lines: DataFrame) -> None:
    """Like `load_lines`, but also write each file's changes to a change log for catalog replicas."""
    merge_and_log_deliveries(draft, stage_files(lines, draft))


def count_album_credits(draft: Transaction, lines: DataFrame) -> None:
    """Add a batch of feed lines to the album counts per year and artist key. No catalog is required.

    A small batch reads only the partitions containing its credits and counts.
    """
    album_records = parse_keyed_records(lines).dropna(
        subset=["album_key", "release_year"]
    )
    credits = (
        explode_credits(album_records, "album_key", "release_year")
        .select(*COUNTED_CREDIT.key, "release_year")
        .distinct()
    )
    credits = materialize(_repartition_by_key(credits, COUNTED_CREDIT), "credits")
    if _HASHED_CREDITS_NAME not in draft.progress:
        for table in filter(draft.has, (COUNTED_CREDIT, NAME_YEAR_COUNT)):
            draft.replace(table, _repartition_by_key(draft.read(table), table))
        draft.progress[_HASHED_CREDITS_NAME] = 1
    draft.prepare_for_batches(credits, COUNTED_CREDIT, NAME_YEAR_COUNT)
    existing_credits = filter_by_keys(
        draft.read_for(COUNTED_CREDIT, credits), credits, COUNTED_CREDIT.key
    )
    draft.append(
        COUNTED_CREDIT,
        credits.join(existing_credits, list(COUNTED_CREDIT.key), "left_anti"),
    )
    count_deltas = (
        draft.written(COUNTED_CREDIT)
        .groupBy(*NAME_YEAR_COUNT.key)
        .agg(F.count("*").alias("album_count"))
    )
    draft.accumulate(
        NAME_YEAR_COUNT,
        _repartition_by_key(count_deltas, NAME_YEAR_COUNT),
        album_count=F.sum,
        count_hash=F.max,
    )


def stream_ingest_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the archived feed into a new catalog in micro-batches and return its tracks."""
    return wide_tracks(
        backfill_feed(spark, data_dir, output_dir, load_lines, batches)
    ).select(
        "track_hash",
        "track_id",
        "title",
        "duration_ms",
        "genre",
        "popularity",
        "album_key",
        "artist_names",
        "lyrics_chars",
    )


def stream_artist_year_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the archived feed and return album counts per year and artist key. Duplicate credits count once."""
    snapshot = backfill_feed(spark, data_dir, output_dir, count_album_credits, batches)
    return snapshot.read(NAME_YEAR_COUNT).drop(NAME_YEAR_COUNT.found_by)


def _repartition_by_key(df: DataFrame, table: Table) -> DataFrame:
    """Add the hash column used for partitioning. Hashing the full key avoids skew from a hot artist or year."""
    return df.withColumn(table.found_by, F.xxhash64(*table.key))
