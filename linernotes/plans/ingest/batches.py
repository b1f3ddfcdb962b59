"""Resumable loads that commit in batches of consecutive lines, so a failure loses at most one batch.

Each batch commits with a bookmark keyed by the feed's content digest, and the final batch clears it. An interrupted
feed therefore resumes where it stopped, while a different feed, or a rerun of a completed one, is loaded in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.ordering import (
    bucket_index,
    add_global_row_number,
    quantile_boundaries,
)
from linernotes.operators.relational import content_digest
from linernotes.plans.albums.counts import rebuild_year_counts
from linernotes.plans.feed.records import read_feed
from linernotes.plans.feed.staging import (
    FEED_BOOKMARKS,
    LAST_LINE_NO,
    StagedFeed,
    approx_track_count,
    stage_files,
    stage_table,
)
from linernotes.plans.ingest.ledger import (
    LAST_LOAD_NO,
    LOAD_LEDGER,
    ChangeTrackingDraft,
    enter_load,
    record_batch_changes,
)
from linernotes.plans.ingest.loads import merge_feed
from linernotes.plans.ingest.merge import partition_catalog_for_merge
from linernotes.schemas import ARTIST, TRACK_FEED, YEAR_COUNT
from linernotes.session import run_concurrently, workspace, write_partitioned_scratch
from linernotes.sources import ndjson
from linernotes.sources.files import FileSystemClient
from linernotes.sources.store import (
    DELIVERIES_DIR,
    Transaction,
    Snapshot,
    Store,
    compute_files_digest,
    open_tables,
    open_output_store,
)

BatchStager = Callable[[], StagedFeed]

# Evenly spaced lines sampled per batch when choosing boundaries, so batch sizes differ by about 1%.
_SAMPLES_PER_BATCH = 100


def iter_batch_drafts(
    store: Store,
    lines: DataFrame,
    digest: str,
    batches: int,
    staged_count: int | None = None,
    ledger: bool = False,
) -> Iterator[Transaction]:
    """Write the lines after the bookmark in up to `batches` transactions, which the caller must commit in order.

    `lines` is either a feed table or already staged lines with a `place` column from 1 to `staged_count`.
    The final transaction rebuilds the yearly counts and, if `ledger` is set, records the load in the ledger.
    """
    if staged_count is None:
        offset_col, offsets, split_batches = "line_no", lines, _stage_batches_lazily
    else:
        step = max(staged_count // (_SAMPLES_PER_BATCH * max(batches, 1)), 1)
        offset_col, offsets, split_batches = (
            "place",
            store.spark.range(1, staged_count + 1, step, 1).toDF("place"),
            _partition_into_batches,
        )
    bookmark = f"loaded_through:{digest}"
    if (loaded_through := store.snapshot().progress.get(bookmark)) is not None:
        lines, offsets = (
            df.filter(F.col(offset_col) > loaded_through) for df in (lines, offsets)
        )

    def write_batch(stager: BatchStager) -> Transaction:
        draft = (
            ChangeTrackingDraft(store, store.snapshot()) if ledger else store.begin()
        )
        with workspace(store.spark):
            feed = stager()
            partition_catalog_for_merge(draft, feed.records, feed.track_count)
            merge_feed(draft, feed)
        if ledger:
            record_batch_changes(draft, digest)
        return draft

    boundaries = quantile_boundaries(offsets, offset_col, batches)
    *stagers, final_stager = split_batches(lines, boundaries)
    for boundary, stager in zip(boundaries, stagers):
        draft = write_batch(stager)
        draft.progress[bookmark] = boundary
        yield draft
    draft = write_batch(final_stager)
    draft.progress.pop(bookmark, None)
    ledger_tasks = [partial(enter_load, draft, digest)] if ledger else []
    run_concurrently(store.spark, partial(rebuild_year_counts, draft), *ledger_tasks)
    yield draft


def load_in_batches(store: Store, feed: DataFrame, batches: int) -> Snapshot:
    """Load a feed table in batches, resuming an interrupted load of the same feed."""
    for draft in iter_batch_drafts(store, feed, content_digest(feed), batches):
        draft.commit()
    return store.snapshot()


def load_files_in_batches(store: Store, feed_path: str, batches: int = 2) -> Snapshot:
    """Load NDJSON files in batches, resuming if interrupted, and record the row counts in `LOAD_LEDGER`."""
    staging_draft = store.begin()
    with workspace(store.spark):
        raw_lines = ndjson.read_lines(store.spark, feed_path).withColumn(
            "line_hash", F.xxhash64("raw_line")
        )
        feed = stage_files(raw_lines, staging_draft)
        lines = feed.lines.withColumn("place", F.col("line_no") - feed.after_line_no)
        digest = content_digest(lines.select("place", "line_hash"))
        line_count = staging_draft.progress[LAST_LINE_NO] - feed.after_line_no
        for draft in iter_batch_drafts(
            store, lines, digest, batches, line_count, ledger=True
        ):
            if LOAD_LEDGER.name in draft.rows_written:
                draft.progress |= {
                    name: staging_draft.progress[name] for name in FEED_BOOKMARKS
                }
            draft.commit()
    return store.snapshot()


def ingest_catalog_in_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the feed in batches, resuming if interrupted, and return the yearly counts."""
    published = load_in_batches(
        open_output_store(spark, output_dir), read_feed(spark, data_dir), batches
    )
    counts = published.read(YEAR_COUNT).join(published.read(ARTIST), "artist_id")
    return counts.select("release_year", "name_key", "artist_name", "album_count")


def ingest_successive_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the earlier half of the archived files, the later half, then the earlier again, and return the ledger.

    This shows how a supplier's redelivery affects the stored catalogue. Rerunning after a failure with
    the same `output_dir` completes the remaining loads.
    """
    source = open_tables(spark, data_dir)
    store = open_output_store(spark, output_dir, seed=source)
    feed = source.read(TRACK_FEED)
    files, file_count = add_global_row_number(
        feed.select("file_no").distinct(), ["file_no"], "nth"
    )
    median_file = files.filter(F.col("nth") == (file_count + 1) // 2).first()
    is_earlier = F.col("file_no") <= (median_file.file_no if median_file else 0)
    deliveries_dir = f"{store.root}/{DELIVERIES_DIR}/halves-{compute_files_digest(source, TRACK_FEED)}"
    for name, predicate in (("earlier", is_earlier), ("later", ~is_earlier)):
        store.files.create_folder(
            f"{deliveries_dir}/{name}",
            partial(ndjson.write_deliveries, feed.filter(predicate)),
        )

    last_load_no = store.snapshot().progress.get(LAST_LOAD_NO, 0)
    base_load_no = store.files.remembered(
        f"{deliveries_dir}.json", lambda: last_load_no
    )
    for name in ("earlier", "later", "earlier")[last_load_no - base_load_no :]:
        load_files_in_batches(store, f"{deliveries_dir}/{name}")
    return store.snapshot().read(LOAD_LEDGER).filter(F.col("load_no") > base_load_no)


def _stage_batches_lazily(feed: DataFrame, borders: list[int]) -> list[BatchStager]:
    """Return one stager per batch. Predicate pushdown skips other batches' lines, so each is parsed on demand."""
    batch_dfs = []
    for boundary in borders:
        batch_dfs.append(feed.filter(F.col("line_no") <= boundary))
        feed = feed.filter(F.col("line_no") > boundary)
    return [partial(stage_table, batch_df) for batch_df in (*batch_dfs, feed)]


def _partition_into_batches(lines: DataFrame, borders: list[int]) -> list[BatchStager]:
    """Write staged lines partitioned by batch and verdict in a single pass, and return one stager per batch.

    Line numbers come from a join, so filters on them cannot be pushed down and every merge pass would otherwise
    scan the whole feed. Partitioning by verdict lets the quarantine step read only malformed lines.
    """
    if not borders:
        return [partial(StagedFeed, lines)]
    spark = lines.sparkSession
    observation = Observation()
    batch_numbers = range(len(borders) + 1)
    lines = lines.withColumn("batch_no", bucket_index("place", borders)).drop(
        "place", "line_hash"
    )
    track_counts = F.array(
        *(
            approx_track_count(F.col("batch_no") == batch_no)
            for batch_no in batch_numbers
        )
    )
    scratch_dir = write_partitioned_scratch(
        lines.observe(observation, track_counts.alias("tracks")),
        "batch",
        "batch_no",
        "verdict",
    )

    def stage_batch(batch_no: int) -> StagedFeed:
        paths = filter(
            FileSystemClient(spark, scratch_dir).exists,
            [f"{scratch_dir}/batch_no={batch_no}"],
        )
        batch_df = spark.read.schema(lines.drop("batch_no").schema).parquet(*paths)
        return StagedFeed(batch_df, track_count=observation.get["tracks"][batch_no])

    return [partial(stage_batch, batch_no) for batch_no in batch_numbers]
