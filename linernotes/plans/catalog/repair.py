"""Repair the inconsistencies that audits only report. Removed rows are quarantined and every change is logged."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.relational import lookup, union_all
from linernotes.plans.albums.counts import rebuild_year_counts
from linernotes.plans.catalog.upkeep import (
    SchemaViolation,
    primary_tables,
    row_identifier_columns,
)
from linernotes.plans.ingest.ids import last_id_bookmark, last_used_id
from linernotes.plans.likes.counters import aggregate_like_counters
from linernotes.plans.likes.events import note_last_event_id, read_all_events
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ENTITIES,
    LIKE_COUNTER,
    TRACK,
    TRACK_ARTIST,
    Table,
)
from linernotes.session import run_concurrently, materialize, workspace
from linernotes.sources.store import (
    Transaction,
    Snapshot,
    collect_epoch_days,
    open_tables,
    open_output_store,
)

REPAIR_LOG = Table(
    "repair_log",
    {
        "version": "int",
        "table_name": "string",
        "row_key": "string",
        "action": "string",
        "old_value": "bigint",
        "new_value": "bigint",
    },
    key=("version", "table_name", "row_key"),
)
_LINK_TABLES = (ALBUM_ARTIST, TRACK_ARTIST)


def orphan_table_for(table: Table) -> Table:
    """Return the quarantine table for orphan rows removed from `table`."""
    return replace(table, name=f"{table.name}_orphan")


def repair_tables(draft: Transaction) -> None:
    """Repair the tables within the transaction and append the changes to `REPAIR_LOG`.

    Rows that require a missing artist, album or track are quarantined, and dangling album ids on tracks are set
    to null. Each album's release year is derived from its release date, and its tracks' artists are added to its
    credits. Like counters are recomputed from the event log.
    """
    # Record the id high-water marks so that ids referenced only by orphan rows are not reused either.
    draft.progress |= {
        last_id_bookmark(entity): last_used_id(draft.base, entity)
        for entity in ENTITIES
    }
    note_last_event_id(draft)
    child_tables = [
        table
        for table in primary_tables(draft)
        if _parent_tables(table) and table is not TRACK
    ]
    with workspace(draft.spark):
        removal_tasks = (
            partial(_remove_orphans, draft, table) for table in child_tables
        )
        changes = run_concurrently(
            draft.spark,
            *removal_tasks,
            partial(_clear_dangling_album_ids, draft),
            partial(_fix_release_years, draft),
        )
        changes += run_concurrently(
            draft.spark,
            partial(_add_album_credits, draft),
            partial(_recount_likes, draft),
        )
        repair_log = union_all(changes).withColumn("version", F.lit(draft.version))
        final_tasks = (
            partial(draft.append, REPAIR_LOG, repair_log),
            partial(rebuild_year_counts, draft),
            partial(verify, draft),
        )
        run_concurrently(draft.spark, *final_tasks)


def verify(tables: Snapshot) -> None:
    """Raise `SchemaViolation` on dangling foreign keys or duplicate rows in a link table."""
    violations = [
        (t, _missing(tables, t, parent))
        for t in primary_tables(tables)
        for parent in _parent_tables(t)
    ]
    violations += [
        (t, tables.read(t).groupBy(*t.key).count().filter(F.col("count") > 1))
        for t in _LINK_TABLES
    ]
    invalid_tables = (
        union_all(
            df.select(F.lit(table.name).alias("name")) for table, df in violations
        )
        .distinct()
        .collect()
    )
    if invalid_tables:
        raise SchemaViolation(
            f"rows dangle or repeat in {', '.join(sorted(row.name for row in invalid_tables))}"
        )


def repair_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a repaired version of the stored tables and return the log of changed rows."""
    draft = open_output_store(
        spark, output_dir, seed=open_tables(spark, data_dir)
    ).begin()
    repair_tables(draft)
    draft.commit()
    return draft.written(REPAIR_LOG).drop("version")


def _parent_tables(table: Table) -> list[Table]:
    return [
        entity.table
        for entity in ENTITIES
        if entity.id in table.columns and entity.table is not table
    ]


def _missing(tables: Snapshot, table: Table, parent: Table) -> DataFrame:
    """Return the foreign keys in `table` that have no match in `parent`.

    Uses an outer join because the optimizer does not push it below the deduplication of the keys.
    """
    parent_ids = tables.read(parent).select(*parent.key, F.lit(True).alias("held"))
    referenced_ids = tables.read(table).select(*parent.key).dropna().distinct()
    return (
        referenced_ids.join(parent_ids, list(parent.key), "left")
        .filter(F.isnull("held"))
        .drop("held")
    )


def _flag_orphans(tables: Snapshot, table: Table) -> DataFrame:
    """Flag orphan rows in a `dangles` column. Only the missing ids, usually few, are joined to the table."""
    df = tables.read(table).withColumn("dangles", F.lit(False))
    for parent in _parent_tables(table):
        missing_ids = materialize(
            _missing(tables, table, parent).withColumn("missing", F.lit(True)),
            "missing",
        )
        df = lookup(df, missing_ids, parent.key, "left")
        df = df.withColumn("dangles", F.coalesce("missing", "dangles")).drop("missing")
    return df


def _to_repair_log(
    df: DataFrame,
    table: Table,
    action: str,
    old_value: Column | None = None,
    new_value: Column | None = None,
) -> DataFrame:
    value_columns = (
        F.lit(value).cast("bigint").alias(name)
        for name, value in (("old_value", old_value), ("new_value", new_value))
    )
    return df.select(
        *row_identifier_columns(table), F.lit(action).alias("action"), *value_columns
    )


def _remove_orphans(draft: Transaction, table: Table) -> DataFrame:
    flagged_df = _flag_orphans(draft.base, table)
    flagged_df = flagged_df.distinct() if table in _LINK_TABLES else flagged_df
    draft.append(orphan_table_for(table), flagged_df.filter("dangles"))
    orphan_df = draft.written(orphan_table_for(table))
    valid_df = flagged_df.filter(~F.col("dangles"))
    if table.dated_by:
        draft.replace_days(
            table, valid_df, collect_epoch_days(orphan_df, table.dated_by)
        )
    elif table in _LINK_TABLES or draft.rows_written[orphan_table_for(table).name]:
        draft.replace(table, valid_df)
    return _to_repair_log(orphan_df, table, "removed")


def _clear_dangling_album_ids(draft: Transaction) -> DataFrame:
    orphan_tracks = materialize(
        _flag_orphans(draft.base, TRACK).filter("dangles"), "tracks"
    )
    draft.upsert(
        TRACK, orphan_tracks.withColumn("album_id", F.lit(None).cast("bigint"))
    )
    return _to_repair_log(orphan_tracks, TRACK, "album_cleared", F.col("album_id"))


def _fix_release_years(draft: Transaction) -> DataFrame:
    albums = draft.base.read(ALBUM)
    expected_year = F.year("release_date")
    mismatched_albums = albums.filter(~expected_year.eqNullSafe(F.col("release_year")))
    if not mismatched_albums.isEmpty():
        draft.replace(ALBUM, albums.withColumn("release_year", expected_year))
    return _to_repair_log(
        mismatched_albums, ALBUM, "year_set", F.col("release_year"), expected_year
    )


def _add_album_credits(draft: Transaction) -> DataFrame:
    join_keys = list(ALBUM_ARTIST.key)
    expected_links = (
        lookup(draft.read(TRACK_ARTIST), draft.read(TRACK), "track_id")
        .select(*join_keys)
        .dropna()
        .distinct()
    )
    draft.append(
        ALBUM_ARTIST,
        expected_links.join(draft.read(ALBUM_ARTIST), join_keys, "left_anti"),
    )
    return _to_repair_log(draft.written(ALBUM_ARTIST), ALBUM_ARTIST, "link_added")


def _recount_likes(draft: Transaction) -> DataFrame:
    previous_counts = draft.read(LIKE_COUNTER).select(
        "track_id", F.col("like_count").alias("before")
    )
    draft.replace(LIKE_COUNTER, aggregate_like_counters(read_all_events(draft)))
    joined_df = previous_counts.join(
        draft.read(LIKE_COUNTER), "track_id", "full"
    ).fillna(0, ["before", "like_count"])
    old_count = F.col("before")
    new_count = F.col("like_count")
    return _to_repair_log(
        joined_df.filter(old_count != new_count),
        LIKE_COUNTER,
        "recounted",
        old_count,
        new_count,
    )
