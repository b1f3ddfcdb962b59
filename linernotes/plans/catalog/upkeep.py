"""Table maintenance: consistent snapshots, compaction and cascading deletes."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.text import label
from linernotes.operators.relational import lookup, filter_by_keys, union_all
from linernotes.plans.albums.counts import rebuild_year_counts
from linernotes.plans.ingest.ids import KEY_MAPS, last_id_bookmark, last_used_id
from linernotes.plans.likes.events import note_last_event_id
from linernotes.schemas import (
    ARTIST_REDIRECT,
    DELETE_REQUEST,
    ENTITIES,
    LIKE_ARCHIVE,
    STORED_TABLES,
    TRACKS,
    YEAR_COUNT,
    Entity,
    Table,
)
from linernotes.session import run_concurrently, materialize
from linernotes.sources.store import (
    Snapshot,
    Store,
    collect_epoch_days,
    open_tables,
    open_output_store,
)

DELETED, CLEARED = "deleted", "album_cleared"


class SchemaViolation(ValueError):
    """Raised when a table's data violates its declared schema or constraints."""


def check_table(tables: Snapshot, table: Table) -> None:
    """Raise `SchemaViolation` on a missing column, a type mismatch, or a null in a key or required column."""
    for folder in tables.folders.get(table.name, []):
        actual_types = dict(tables.spark.read.parquet(folder.path).dtypes)
        expected_columns = [
            name
            for name in table.columns
            if not (folder.divided and name == table.partition)
        ]
        schema_errors = [
            f"{name} is {actual_types.get(name, 'missing')}, not {table.columns[name]}"
            for name in expected_columns
            if actual_types.get(name) != table.columns[name]
        ]
        if schema_errors:
            raise SchemaViolation(f"{table.name}: {'; '.join(schema_errors)}")
    null_counts = tables.read(table).agg(
        *(
            F.count_if(F.isnull(name)).alias(name)
            for name in (*table.key, *table.required)
        )
    )
    null_errors = [
        f"{name} is null in {count} rows"
        for name, count in null_counts.first().asDict().items()
        if count
    ]
    if null_errors:
        raise SchemaViolation(f"{table.name}: {'; '.join(null_errors)}")


def publish_snapshot(store: Store, source: Snapshot) -> Snapshot:
    """Validate the stored tables, then copy them into one new version that shares no files with `source`.

    Artist redirects are copied too, so that a load into the copy does not split merged artists again.
    """
    draft = store.begin()
    tables = [*primary_tables(source), *filter(source.has, [ARTIST_REDIRECT])]
    run_concurrently(
        store.spark, *(partial(check_table, source, table) for table in tables)
    )
    for stale_table in (LIKE_ARCHIVE, ARTIST_REDIRECT, *KEY_MAPS.values()):
        draft.folders.pop(stale_table.name, None)
    run_concurrently(
        store.spark,
        *(partial(draft.replace, table, source.read(table)) for table in tables),
    )
    draft.progress = dict(source.progress)
    if draft.has(YEAR_COUNT):
        rebuild_year_counts(draft)
    return draft.commit()


def publish_catalog_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a snapshot with albums partitioned by year and likes by day, and return row counts per partition."""
    snapshot = publish_snapshot(
        open_output_store(spark, output_dir), open_tables(spark, data_dir)
    )

    def read_partition_labels(table: Table) -> DataFrame:
        partition_label = (
            label(table.partition, "undated") if table.partition else F.lit("all")
        )
        return snapshot.read(table).select(
            F.lit(table.name).alias("table_name"), partition_label.alias("slice_label")
        )

    labels_df = union_all(
        read_partition_labels(table) for table in primary_tables(snapshot)
    )
    return labels_df.groupBy("table_name", "slice_label").agg(
        F.count("*").alias("row_count")
    )


def compact_tables(store: Store, tables: Iterable[Table]) -> Snapshot:
    """Compact any of `tables` that batch loads or streaming writes have fragmented across multiple folders."""
    draft = store.begin()
    fragmented_tables = [
        table for table in tables if len(draft.folders.get(table.name, [])) > 1
    ]
    run_concurrently(
        store.spark, *(partial(draft.compact, table) for table in fragmented_tables)
    )
    return draft.commit() if fragmented_tables else draft.base


def apply_deletes(store: Store, requests: DataFrame) -> DataFrame:
    """Delete the requested artists, albums and tracks, ignoring unknown ids, and return the affected rows.

    Deletes cascade through required foreign keys. Optional foreign keys are set to null instead, so the tracks
    of a deleted album are kept. Every chart reads the like log, so its affected days are rewritten immediately.
    Other tables only get deltas written, and `compact_tables` physically removes the deleted rows later.
    """
    draft = store.begin()
    snapshot = draft.base
    note_last_event_id(draft)

    def resolve_deleted_ids(entity: Entity) -> DataFrame:
        # Record the high-water mark so that the ids of deleted rows are not reused.
        draft.progress[last_id_bookmark(entity)] = last_used_id(snapshot, entity)
        matched_df = filter_by_keys(snapshot.read(entity.table), requests, entity.id)
        return materialize(
            matched_df.select(entity.id, F.lit(True).alias(f"{entity.name}_deleted")),
            "deleted",
        )

    deleted_ids = dict(
        zip(
            ENTITIES,
            run_concurrently(
                store.spark, *(partial(resolve_deleted_ids, e) for e in ENTITIES)
            ),
        )
    )

    def cascade_to_table(table: Table) -> DataFrame:
        if table.dated_by:
            join_deleted_tracks = partial(
                lookup, snapshot.read(table), deleted_ids[TRACKS], "track_id"
            )
            changes = {DELETED: materialize(join_deleted_tracks("left_semi"), "likes")}
            draft.replace_days(
                table,
                join_deleted_tracks("left_anti"),
                collect_epoch_days(changes[DELETED], table.dated_by),
            )
        else:
            flagged_df = _with_delete_effect(snapshot.read(table), table, deleted_ids)
            effect = F.col("effect")
            draft.upsert(
                table,
                flagged_df.filter(effect == CLEARED),
                removed=flagged_df.filter(effect == DELETED),
            )
            changes = {DELETED: draft.removed(table), CLEARED: draft.written(table)}
        return union_all(
            df.select(*row_identifier_columns(table), F.lit(name).alias("effect"))
            for name, df in changes.items()
        )

    affected_dfs = run_concurrently(
        store.spark,
        *(partial(cascade_to_table, table) for table in primary_tables(snapshot)),
    )
    if draft.has(YEAR_COUNT):
        rebuild_year_counts(draft)
    draft.commit()
    return union_all(affected_dfs)


def delete_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the pending delete requests to all stored tables in one commit and return the affected rows."""
    snapshot = open_tables(spark, data_dir)
    return apply_deletes(
        open_output_store(spark, output_dir, seed=snapshot),
        snapshot.read(DELETE_REQUEST),
    )


def row_identifier_columns(table: Table) -> list[Column]:
    """Return the columns that identify a row in reports: `table_name` and the pipe-delimited key, `row_key`."""
    return [
        F.lit(table.name).alias("table_name"),
        F.concat_ws("|", *table.key).alias("row_key"),
    ]


def primary_tables(tables: Snapshot) -> tuple[Table, ...]:
    """Return the tables that cannot be derived from others: the nine stored tables and the like archive, if any."""
    return (*STORED_TABLES, LIKE_ARCHIVE) if tables.has(LIKE_ARCHIVE) else STORED_TABLES


def _with_delete_effect(
    df: DataFrame, table: Table, deleted_ids: dict[Entity, DataFrame]
) -> DataFrame:
    """Add an `effect` column (null for unaffected rows) and null out optional references to deleted entities."""
    parents = [entity for entity in ENTITIES if entity.id in table.columns]
    is_deleted = {
        entity: F.col(f"{entity.name}_deleted").isNotNull() for entity in parents
    }
    for entity in parents:
        df = lookup(df, deleted_ids[entity], entity.id, "left")
    required_parents = [
        entity for entity in parents if entity.id in (*table.key, *table.required)
    ]
    effect = F.when(
        reduce(or_, (is_deleted[entity] for entity in required_parents)), DELETED
    )
    for entity in parents:
        if entity not in required_parents:
            effect = effect.when(is_deleted[entity], CLEARED)
            df = df.withColumn(entity.id, F.when(~is_deleted[entity], F.col(entity.id)))
    return df.withColumn("effect", effect)
