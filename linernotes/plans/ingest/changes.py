"""Change data capture: a row-level change log per delivery, and catalogue replicas that replay it.

A delivery is the set of lines with one `file_no`. Its log entries are computed first, then applied to the catalogue
in the same commit by the code that also applies them to replicas. The log therefore always matches the catalogue.
"""

from __future__ import annotations

import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.operators.ordering import quantile_boundaries
from linernotes.operators.relational import last_per_key, filter_by_keys, union_all
from linernotes.plans.albums.counts import refresh_year_counts
from linernotes.plans.feed.records import is_malformed, is_record
from linernotes.plans.feed.staging import LAST_FILE_NO, StagedFeed, stage_table
from linernotes.plans.ingest.ids import last_id_bookmark, record_new_ids
from linernotes.plans.ingest.loads import set_aside
from linernotes.plans.ingest.merge import (
    UPSERT_COLUMNS,
    UNCHANGED,
    UPDATED,
    FeedMerge,
    partition_catalog_for_merge,
)
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ARTIST,
    CATALOG_TABLES,
    ENTITIES,
    TRACK_ARTIST,
    TRACK_FEED,
    TRACKS,
    YEAR_COUNT,
    Table,
)
from linernotes.session import run_concurrently, materialize_and_measure, workspace
from linernotes.sources.store import (
    Transaction,
    Snapshot,
    Store,
    open_tables,
    open_output_store,
)

log = logging.getLogger(__name__)

INSERT, UPDATE = "insert", "update"
# The last delivery applied to a catalogue or replica.
LAST_DELIVERY_BOOKMARK = "last_logged_file_no"
# Limits skew: all versions of a track within one commit are processed by a single task.
MAX_DELIVERIES_PER_COMMIT = 10_000

_CHANGE_METADATA_COLUMNS = {
    "file_no": "bigint",
    "table_name": "string",
    "row_key": "string",
    "operation": "string",
    "changed_columns": "string",
    "previous_file_no": "bigint",
}
# Each entry holds the row's full after-image in its own table's columns. Other tables' columns are null.
CHANGE_LOG = Table(
    "catalog_change",
    _CHANGE_METADATA_COLUMNS
    | {
        name: dtype for table in CATALOG_TABLES for name, dtype in table.columns.items()
    },
    key=("file_no", "table_name", "row_key"),
)
LAST_CHANGE = Table(
    "track_last_change",
    {"track_id": "bigint", "table_name": "string", "file_no": "bigint"},
    key=("track_id", "table_name"),
)
DELIVERY_REPORT = Table(
    "delivery_report",
    dict.fromkeys(
        ("file_no", "records", "malformed_lines", "inserted_rows", "updated_rows"),
        "bigint",
    ),
    key=("file_no",),
)

_ROW_KEYS = {
    ARTIST: ["name_key"],
    ALBUM: ["album_key"],
    ALBUM_ARTIST: ["album_key", "name_key"],
    TRACK_ARTIST: ["track_hash", "name_key"],
    **{table: ["track_hash"] for table in UPSERT_COLUMNS},
}


def merge_and_log_deliveries(draft: Transaction, feed: StagedFeed) -> None:
    """Merge deliveries as if applied sequentially in `file_no` order, and write `CHANGE_LOG` and `DELIVERY_REPORT`."""
    partition_catalog_for_merge(draft, feed.records)
    draft.prepare_for_batches(feed.records.select("track_hash"), LAST_CHANGE)
    merge = FeedMerge(
        feed.records,
        draft.base,
        position=F.struct("file_no", "line_no"),
        stepwise="file_no",
    )
    track_ids = merge.key_ids(TRACKS, known_only=True)
    last_changes = filter_by_keys(
        draft.base.read_for(LAST_CHANGE, track_ids), track_ids, "track_id"
    )
    draft.append(
        CHANGE_LOG,
        union_all(
            _build_change_entries(merge, table, last_changes)
            for table in CATALOG_TABLES
        ),
    )

    entries = draft.written(CHANGE_LOG)
    upserts = entries.filter(
        F.col("table_name").isin([table.name for table in UPSERT_COLUMNS])
    )
    run_concurrently(
        draft.spark,
        partial(_apply_changes, draft, entries),
        partial(
            draft.upsert,
            LAST_CHANGE,
            upserts.groupBy(*LAST_CHANGE.key).agg(F.max("file_no").alias("file_no")),
        ),
        partial(_report, draft, feed, entries),
        partial(set_aside, draft, feed),
        partial(merge.note_ids, draft),
    )


def load_deliveries(store: Store, feed: DataFrame, commits: int = 1) -> Snapshot:
    """Load a feed table's deliveries and log their changes, in approximately `commits` commits.

    Deliveries are identified by `file_no`. Those up to the last logged one are skipped, so an interrupted load resumes.
    """
    pending = _filter_new_deliveries(feed, store.snapshot())
    with workspace(store.spark):
        files, file_count = materialize_and_measure(
            pending.select("file_no").distinct(), "files", F.count("*")
        )
        boundaries = quantile_boundaries(
            files,
            "file_no",
            max(commits, math.ceil(file_count / MAX_DELIVERIES_PER_COMMIT)),
        )
    for batch_filter in (
        [*(F.col("file_no") <= boundary for boundary in boundaries), F.lit(True)]
        if file_count
        else []
    ):
        draft = store.begin()
        with workspace(store.spark):
            merge_and_log_deliveries(
                draft,
                stage_table(_filter_new_deliveries(feed, draft).filter(batch_filter)),
            )
        draft.commit()
        change_counts = draft.written(DELIVERY_REPORT).select(
            "file_no", F.col("inserted_rows") + F.col("updated_rows")
        )
        log.info(
            "committed deliveries, with their changed rows: %s",
            dict(sorted(change_counts.collect())),
        )
    return store.snapshot()


def follow(replica: Store, entries: DataFrame) -> Snapshot:
    """Apply the log entries of complete deliveries to a replica in one commit, skipping those already applied.

    The replica must have started from the catalogue's initial state or from a snapshot of the catalogue.
    """
    draft = replica.begin()
    entries = _filter_new_deliveries(entries, draft)
    last_delivery, *last_ids = entries.agg(
        F.max("file_no"), *(F.max(entity.id) for entity in ENTITIES)
    ).first()
    if last_delivery is None:
        return draft.base
    _apply_changes(draft, entries)
    draft.progress[LAST_DELIVERY_BOOKMARK] = last_delivery
    for entity, last_id in zip(ENTITIES, last_ids):
        # Advance the id bookmark so that a direct load into the replica cannot reuse these ids.
        if last_id is not None and last_id > draft.progress.get(
            last_id_bookmark(entity), last_id
        ):
            new_keys = entries.filter(
                (F.col("table_name") == entity.name) & (F.col("operation") == INSERT)
            )
            record_new_ids(draft, entity, new_keys, last_id)
    return draft.commit()


def replicate_catalog_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    copy_dir: str | None = None,
    commits: int = 2,
) -> DataFrame:
    """Load each delivery with a change log, replay the log on a replica, and return the log.

    Rerunning after a failure with the same directories resumes both the load and the replication.
    """
    source = open_tables(spark, data_dir)
    published = load_deliveries(
        open_output_store(spark, output_dir, seed=source),
        source.read(TRACK_FEED),
        commits,
    )
    follow(open_output_store(spark, copy_dir, seed=source), published.read(CHANGE_LOG))
    return published.read(CHANGE_LOG).select(*_CHANGE_METADATA_COLUMNS)


def _filter_new_deliveries(df: DataFrame, snapshot: Snapshot) -> DataFrame:
    return (
        df.filter(F.col("file_no") > snapshot.progress[LAST_DELIVERY_BOOKMARK])
        if LAST_DELIVERY_BOOKMARK in snapshot.progress
        else df
    )


def _build_change_entries(
    merge: FeedMerge, table: Table, last_changes: DataFrame
) -> DataFrame:
    changed = merge.offered(table).filter(F.col("outcome") != UNCHANGED)
    is_update = F.col("outcome") == UPDATED
    column_exprs = {
        "file_no": F.col("position.file_no"),
        "table_name": F.lit(table.name),
        "row_key": F.concat_ws("|", *_ROW_KEYS[table]),
        "operation": F.when(is_update, UPDATE).otherwise(INSERT),
        **{name: F.col(name) for name in table.columns},
    }
    if table in UPSERT_COLUMNS:
        last_logged = last_changes.filter(F.col("table_name") == table.name).selectExpr(
            "track_id", "file_no AS logged"
        )
        changed = changed.join(last_logged, "track_id", "left")
        previous_in_commit = F.lag("file_no").over(
            Window.partitionBy("track_hash").orderBy("file_no")
        )
        changed_columns = (
            F.when(F.expr(f"NOT before.{name} <=> after.{name}"), name)
            for name in sorted(UPSERT_COLUMNS[table])
        )
        column_exprs["previous_file_no"] = F.coalesce(previous_in_commit, "logged")
        column_exprs["changed_columns"] = F.when(
            is_update, F.concat_ws(",", *changed_columns)
        )
    null = F.lit(None)
    return changed.select(
        *(
            column_exprs.get(name, null).cast(dtype).alias(name)
            for name, dtype in CHANGE_LOG.columns.items()
        )
    )


def _apply_changes(draft: Transaction, entries: DataFrame) -> None:
    """Write each row's latest entry to its table without reading that table, and refresh any yearly counts."""

    def apply_to_table(table: Table) -> None:
        rows = entries.filter(F.col("table_name") == table.name).select(
            "file_no", *table.columns
        )
        if table in UPSERT_COLUMNS:
            draft.upsert(table, last_per_key(rows, table.key, "file_no"))
        else:
            draft.append(table, rows)

    counts_are_complete = draft.has(YEAR_COUNT) or not draft.has(ALBUM_ARTIST)
    run_concurrently(
        draft.spark, *(partial(apply_to_table, table) for table in CATALOG_TABLES)
    )
    if counts_are_complete:
        refresh_year_counts(draft)


def _report(draft: Transaction, feed: StagedFeed, entries: DataFrame) -> None:
    line_counts = F.count_if(is_record()).alias("records"), F.count_if(
        is_malformed()
    ).alias("malformed_lines")
    change_counts = entries.groupBy("file_no").agg(
        F.count_if(F.col("operation") == INSERT).alias("inserted_rows"),
        F.count_if(F.col("operation") == UPDATE).alias("updated_rows"),
    )
    draft.append(
        DELIVERY_REPORT,
        feed.lines.groupBy("file_no")
        .agg(*line_counts)
        .join(change_counts, "file_no", "left")
        .fillna(0),
    )
    if (
        last_file_no := draft.written(DELIVERY_REPORT).agg(F.max("file_no")).first()[0]
    ) is not None:
        draft.progress.update(
            {
                LAST_DELIVERY_BOOKMARK: last_file_no,
                LAST_FILE_NO: max(last_file_no, draft.progress.get(LAST_FILE_NO, 0)),
            }
        )
