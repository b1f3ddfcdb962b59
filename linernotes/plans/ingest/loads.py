"""Single-commit loads. Each atomically publishes the seven catalogue tables, the quarantine and the yearly counts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.relational import lookup, filter_by_keys, union_all
from linernotes.plans.albums.counts import rebuild_year_counts
from linernotes.plans.catalog.tracks import wide_tracks
from linernotes.plans.feed.records import is_malformed, is_record, read_feed
from linernotes.plans.feed.staging import (
    QUARANTINE,
    StagedFeed,
    line_position,
    stage_files,
    stage_table,
)
from linernotes.plans.ingest.merge import FeedMerge
from linernotes.schemas import CATALOG_TABLES, ENTITIES, TRACK, TRACK_FEED, Table
from linernotes.session import run_concurrently, materialize, scratch_path, workspace
from linernotes.sources import ndjson
from linernotes.sources.store import (
    Transaction,
    Snapshot,
    Store,
    open_tables,
    open_output_store,
)

FILE_REPORT = Table(
    "feed_file_report",
    {
        "file_no": "bigint",
        "status": "string",
        "first_bad_line_no": "bigint",
        "records_loaded": "bigint",
        "new_artists": "bigint",
        "new_albums": "bigint",
        "new_tracks": "bigint",
        "first_bad_origin": "string",
    },
    key=("file_no",),
)


def merge_feed(draft: Transaction, feed: StagedFeed) -> None:
    """Merge a feed's records into the catalogue and quarantine its malformed lines, within the given transaction."""
    run_concurrently(
        draft.spark,
        lambda: FeedMerge(feed.records, draft.base).write(draft),
        partial(set_aside, draft, feed),
    )


def set_aside(draft: Transaction, feed: StagedFeed) -> None:
    """Quarantine a feed's malformed lines, skipping any already quarantined with the same text and position."""
    malformed = feed.malformed
    quarantined = filter_by_keys(
        draft.base.read_for(QUARANTINE, malformed), malformed, "line_key", or_more=True
    )
    quarantined = quarantined.select("line_key", line_position().alias("place"))
    draft.append(
        QUARANTINE,
        malformed.withColumn("place", line_position()).join(
            quarantined, quarantined.columns, "left_anti"
        ),
    )


def load_files(
    store: Store, feed_path: str, archived: DataFrame | None = None
) -> Snapshot:
    """Merge NDJSON files into the store's existing data. A missing path raises an error.

    If `write_lines` restored the files, pass its result as `archived` so quarantined lines keep their original numbers.
    """
    draft = store.begin()
    with workspace(store.spark):
        merge_feed(
            draft,
            stage_files(ndjson.read_lines(store.spark, feed_path), draft, archived),
        )
    rebuild_year_counts(draft)
    return draft.commit()


def load_files_strictly(store: Store, feed_path: str) -> Snapshot:
    """Like `load_files`, but reject any file that contains a malformed line; see `load_valid_files`."""
    draft = store.begin()
    with workspace(store.spark):
        return load_valid_files(
            draft, stage_files(ndjson.read_lines(store.spark, feed_path), draft)
        )


def load_feed_table(store: Store, feed: DataFrame) -> Snapshot:
    """Merge a feed table (line_no, file_no, raw_line) into the store's existing data."""
    draft = store.begin()
    with workspace(store.spark):
        merge_feed(draft, stage_table(feed))
    rebuild_year_counts(draft)
    return draft.commit()


def load_valid_files(draft: Transaction, feed: StagedFeed) -> Snapshot:
    """Load only the delivery files with no malformed lines, as if applied sequentially in `file_no` order.

    Files are validated independently, so a single pass is equivalent to loading them one at a time.
    Each file's outcome is written to `FILE_REPORT`.
    """
    bad_line = F.when(is_malformed(), F.struct("line_no", "origin"))
    file_aggs = [
        F.min(bad_line).alias("first_bad"),
        F.count_if(is_record()).alias("records"),
    ]
    file_stats = materialize(feed.lines.groupBy("file_no").agg(*file_aggs), "files")
    is_failed = F.col("first_bad").isNotNull()
    valid_records = lookup(
        feed.records, file_stats.filter(is_failed), "file_no", "left_anti"
    )
    merge = FeedMerge(
        valid_records, draft.base, position=F.struct("file_no", "line_no")
    )

    new_keys = union_all(
        merge.new_keys(entity).select(
            "position.file_no", F.lit(entity.name).alias("entity")
        )
        for entity in ENTITIES
    )
    new_key_aggs = {
        f"new_{entity.name}s": F.count_if(F.col("entity") == entity.name)
        for entity in ENTITIES
    }
    new_key_counts = new_keys.groupBy("file_no").agg(
        *(count.alias(name) for name, count in new_key_aggs.items())
    )
    report = (
        file_stats.join(new_key_counts, "file_no", "left")
        .fillna(0, list(new_key_aggs))
        .withColumns(
            {
                "status": F.when(is_failed, "failed").otherwise("loaded"),
                "first_bad_line_no": F.col("first_bad.line_no"),
                "first_bad_origin": F.col("first_bad.origin"),
                "records_loaded": F.when(is_failed, 0).otherwise(F.col("records")),
            }
        )
    )
    run_concurrently(
        draft.spark,
        partial(merge.write, draft),
        partial(draft.replace, FILE_REPORT, report),
    )
    if any(draft.rows_written[table.name] for table in CATALOG_TABLES):
        rebuild_year_counts(draft)
    return draft.commit()


def ingest_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore the archived feed as NDJSON files, load them into a new catalogue and return its tracks."""
    store = open_output_store(spark, output_dir)
    archive = read_feed(spark, data_dir)
    with workspace(spark):
        deliveries_dir = scratch_path(spark, "deliveries")
        published = load_files(
            store, deliveries_dir, ndjson.write_lines(archive, deliveries_dir)
        )
    return wide_tracks(published).select(
        "track_hash",
        "track_id",
        "title",
        "duration_ms",
        "genre",
        "explicit",
        "popularity",
        "tempo",
        "energy",
        "album_name",
        "release_date",
        "artist_names",
        "lyrics_chars",
    )


def ingest_catalog_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed into the stored catalogue, preserving existing ids, and return the new version's tracks."""
    source = open_tables(spark, data_dir)
    store = open_output_store(spark, output_dir, seed=source)
    existing_tracks = (
        store.snapshot().read(TRACK).select("track_id", F.lit(False).alias("is_new"))
    )
    published = load_feed_table(store, source.read(TRACK_FEED))
    return (
        wide_tracks(published)
        .join(existing_tracks, "track_id", "left")
        .fillna({"is_new": True})
        .select(
            "track_hash",
            "track_id",
            "is_new",
            "title",
            "popularity",
            "energy",
            "album_name",
            "artist_names",
            "lyrics_chars",
        )
    )


def ingest_catalog_strict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feed into a new catalogue, rejecting files with malformed lines, and return the per-file report."""
    draft = open_output_store(spark, output_dir).begin()
    with workspace(spark):
        published = load_valid_files(draft, stage_table(read_feed(spark, data_dir)))
    return published.read(FILE_REPORT).drop("first_bad_origin")
