"""Rules for merging feed records into the catalogue.

* Artists and albums keep the first spelling seen.
* Tracks and audio features take every value from the latest record, including nulls.
* Lyrics take the latest non-null text; a null never overwrites stored lyrics.
* Link tables are append-only.

"First" and "latest" are aggregates over the records' `position`, so the whole feed is merged in parallel with
the same result as loading it sequentially.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.text import ascii_lower
from linernotes.operators.relational import last_per_key, lookup, filter_by_keys
from linernotes.plans.feed.records import explode_credits
from linernotes.plans.feed.staging import (
    AUDIO_VALUE_COLUMNS,
    QUARANTINE,
    TRACK_VALUE_COLUMNS,
)
from linernotes.plans.ingest.ids import (
    KEY_MAPS,
    assign_ids,
    build_key_map,
    has_key_map,
    last_used_id,
    record_new_ids,
)
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ALBUMS,
    ARTIST,
    ARTIST_REDIRECT,
    ARTISTS,
    AUDIO_FEATURE,
    CATALOG_TABLES,
    ENTITIES,
    TRACK,
    TRACK_ARTIST,
    TRACK_LYRICS,
    TRACKS,
    YEAR_COUNT,
    Entity,
    Table,
)
from linernotes.session import run_concurrently
from linernotes.sources.store import FRESH, SHA256, Transaction, Snapshot, digest

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"

# The tables that a feed upserts into, and the columns it sets in each.
UPSERT_COLUMNS = {
    TRACK: (*TRACK_VALUE_COLUMNS, "album_id"),
    TRACK_LYRICS: ("lyrics",),
    AUDIO_FEATURE: AUDIO_VALUE_COLUMNS,
}
UPSERT_TABLES = tuple(UPSERT_COLUMNS)


def partition_catalog_for_merge(
    txn: Transaction, records: DataFrame, track_count: int | None = None
) -> None:
    """Partition the catalogue so that batches like `records` read only the partitions containing their keys.

    This rewrites each large folder once, so it only pays off for jobs with more batches to process. Passing an
    estimated `track_count` avoids an extra pass over the records.
    """
    keys = records.select("track_hash")
    txn.prepare_for_batches(
        keys,
        *CATALOG_TABLES,
        ARTIST_REDIRECT,
        YEAR_COUNT,
        QUARANTINE,
        key_count=track_count,
    )
    large_entities = [
        e
        for e in ENTITIES
        if txn.is_ranged(e.table) or (e is ARTISTS and txn.is_ranged(ARTIST_REDIRECT))
    ]
    unmapped_entities = [
        entity for entity in large_entities if not has_key_map(txn, entity)
    ]
    run_concurrently(
        txn.spark,
        *(partial(build_key_map, txn, entity) for entity in unmapped_entities),
    )
    txn.prepare_for_batches(keys, *KEY_MAPS.values(), key_count=track_count)


class FeedMerge:
    """A planned merge of staged `records` into the given `tables` of a catalogue `snapshot`.

    Ids are assigned on construction. Missing parent entities are inserted to preserve referential integrity,
    but existing ones are updated only if their own table is in `tables`.

    `stepwise` names a column that increases with `position`. If set, each upserted key yields one row per value
    of that column, as if those values were loaded as consecutive batches.
    """

    def __init__(
        self,
        records: DataFrame,
        snapshot: Snapshot,
        tables: Sequence[Table] = CATALOG_TABLES,
        position: Column | None = None,
        stepwise: str | None = None,
    ):
        self._steps = [stepwise] if stepwise else []
        self._records = records.withColumn(
            "position", F.col("line_no") if position is None else position
        )
        self._stored = snapshot
        self._used_ids: dict[Entity, int] = {}
        self._now = F.lit(datetime.now(timezone.utc))
        self._asked_for = tables
        self.tables = _with_parent_tables(tables)
        entities = [entity for entity in ENTITIES if entity.table in self.tables]

        def assign_entity_ids(entity: Entity):
            self._used_ids[entity] = last_used_id(snapshot, entity)
            return assign_ids(self._records, snapshot, entity, self._used_ids[entity])

        self._ids = dict(
            zip(
                entities,
                run_concurrently(
                    snapshot.spark, *(partial(assign_entity_ids, e) for e in entities)
                ),
            )
        )

    def offered(self, table: Table) -> DataFrame:
        """Return the feed's rows for `table` in their merged state, with natural keys, `mentions` and `outcome`.

        `position` is that of the record that determines the row. Upserted rows also have their content `before`
        and `after` the merge.
        """
        if table is ARTIST:
            return self._named(ARTISTS)
        if table is ALBUM:
            return self._named(ALBUMS).withColumn(
                "release_year", F.year("release_date")
            )
        if table is ALBUM_ARTIST:
            return self._links(table, ALBUMS)
        if table is TRACK_ARTIST:
            return self._links(table, TRACKS)
        if table is TRACK:
            records = lookup(self._records, self.key_ids(ALBUMS), "album_key", "left")
            tracks = self._compared(
                table, self._latest(records, *UPSERT_COLUMNS[TRACK]), "created_at"
            )
            return tracks.withColumn("created_at", F.coalesce("created_at", self._now))
        if table is AUDIO_FEATURE:
            return self._compared(
                table, self._latest(self._records, *AUDIO_VALUE_COLUMNS)
            )
        if table is TRACK_LYRICS:
            latest = self._latest(self._records.dropna(subset="lyrics"), "lyrics")
            return self._compared(table, latest.withColumn(SHA256, digest(table)))
        raise ValueError(f"a feed does not fill {table.name}")

    def new_keys(self, entity: Entity) -> DataFrame:
        """Return the keys not yet stored, each with its new id and the `position` of its first occurrence."""
        return self._ids[entity].rows.filter("is_new")

    def write(self, txn: Transaction) -> None:
        """Write the inserted and updated rows. Unchanged rows stay in their existing files."""

        def write_changes(table: Table) -> None:
            outcomes = [INSERTED, UPDATED] if table in self._asked_for else [INSERTED]
            changes = self.offered(table).filter(F.col("outcome").isin(outcomes))
            if table in UPSERT_TABLES:
                txn.upsert(
                    table,
                    changes.withColumn(
                        FRESH, F.col(TRACKS.id) > self._used_ids[TRACKS]
                    ),
                )
            else:
                txn.append(table, changes)

        write_tasks = (partial(write_changes, table) for table in self.tables)
        run_concurrently(txn.spark, *write_tasks, partial(self.note_ids, txn))

    def note_ids(self, txn: Transaction) -> None:
        """Record the ids assigned by this merge."""
        for entity, ids in self._ids.items():
            record_new_ids(txn, entity, self.new_keys(entity), ids.last)

    def key_ids(self, entity: Entity, known_only: bool = False) -> DataFrame:
        """Return the feed's natural keys with their ids, limited to already stored keys if `known_only` is set."""
        ids = self._ids[entity].rows
        return (ids.filter(~F.col("is_new")) if known_only else ids).select(
            entity.natural_key, entity.id
        )

    def _named(self, entity: Entity) -> DataFrame:
        outcome = F.when(F.col("is_new"), INSERTED).otherwise(UNCHANGED)
        return self._ids[entity].rows.withColumns(
            {"created_at": self._now, "outcome": outcome}
        )

    def _links(self, table: Table, parent: Entity) -> DataFrame:
        key = parent.natural_key
        credits = explode_credits(self._records.dropna(subset=key), key, "position")
        pairs = lookup(
            lookup(
                _pack_track_hash(credits), _pack_track_hash(self.key_ids(parent)), key
            ),
            self.key_ids(ARTISTS),
            "name_key",
        )
        # Group by ids only, so writes can prune the long natural keys. Several keys can map to one merged artist.
        links = pairs.groupBy(*table.key).agg(
            F.count("*").alias("mentions"),
            F.min("position").alias("position"),
            F.min(key).alias(key),
            F.min_by("name_key", F.struct("position", "name_key")).alias("name_key"),
        )
        existing_parents = self.key_ids(parent, known_only=True)
        existing_links = filter_by_keys(
            self._stored.read_for(table, links),
            existing_parents,
            parent.id,
            or_more=True,
        )
        joined = links.join(
            existing_links.withColumn("outcome", F.lit(UNCHANGED)),
            list(table.key),
            "left",
        )
        # A corrupt table may contain duplicate links. Deduplicate after the join, when only the feed's links remain.
        return _unpack_track_hash(joined.dropDuplicates(list(table.key))).fillna(
            {"outcome": INSERTED}
        )

    def _latest(self, records: DataFrame, *value_columns: str) -> DataFrame:
        key_columns = ["track_hash", *self._steps]
        packed = _pack_track_hash(
            records.select(*key_columns, "position", *value_columns)
        )
        return last_per_key(
            packed, key_columns, "position", F.count("*").alias("mentions")
        )

    def _compared(
        self, table: Table, latest: DataFrame, *extra_columns: str
    ) -> DataFrame:
        """Compare the latest feed rows with the stored rows and add their `outcome`.

        Narrow rows are joined on id. Stored digests are joined to the feed's texts on `track_hash`, so the texts
        are shuffled only once.
        """
        ids = _pack_track_hash(self.key_ids(TRACKS))
        existing_ids = self.key_ids(TRACKS, known_only=True)
        existing = read_stored_content(
            self._stored, table, existing_ids, *extra_columns
        )
        if table.digested:
            existing = filter_by_keys(existing, existing_ids, "track_id", or_more=True)
            joined = latest.join(ids.join(existing, "track_id", "left"), "track_hash")
        else:
            # Applying patches shuffles the stored rows, so filter them first to avoid shuffling them all again.
            existing = filter_by_keys(
                existing,
                existing_ids,
                "track_id",
                or_more=not self._stored.is_patched(table),
            )
            joined = latest.join(ids, "track_hash").join(existing, "track_id", "left")
        joined = joined.withColumnRenamed("content", "before").withColumn(
            "after", _content_struct(table)
        )
        if self._steps:
            previous_content = F.lag("after").over(
                Window.partitionBy("track_hash").orderBy(*self._steps)
            )
            joined = joined.withColumn("before", F.coalesce(previous_content, "before"))
        is_unchanged = F.col("before").eqNullSafe(F.col("after"))
        outcome = (
            F.when(F.isnull("before"), INSERTED)
            .when(is_unchanged, UNCHANGED)
            .otherwise(UPDATED)
        )
        return _unpack_track_hash(joined).withColumn("outcome", outcome)


def read_stored_content(
    snapshot: Snapshot, table: Table, tracks: DataFrame, *extra_columns: str
) -> DataFrame:
    """Read the stored rows for at least the given tracks.

    `content` is a struct of the columns that a feed sets, with lyrics represented by their digest.
    """
    df = (
        snapshot.digests_for(table, tracks)
        if table.digested
        else snapshot.read_for(table, tracks)
    )
    return df.select(
        "track_id", _content_struct(table).alias("content"), *extra_columns
    )


def _pack_track_hash(df: DataFrame) -> DataFrame:
    """Convert `track_hash`, if present, to binary. Hex text is twice as long and compresses poorly in a shuffle."""
    return (
        df.withColumn("track_hash", F.unhex("track_hash"))
        if "track_hash" in df.columns
        else df
    )


def _unpack_track_hash(df: DataFrame) -> DataFrame:
    return (
        df.withColumn("track_hash", ascii_lower(F.hex("track_hash")))
        if "track_hash" in df.columns
        else df
    )


def _content_struct(table: Table) -> Column:
    return F.struct(
        *(
            F.col(SHA256 if name == table.digested else name).alias(name)
            for name in UPSERT_COLUMNS[table]
        )
    )


def _with_parent_tables(tables: Sequence[Table]) -> list[Table]:
    required = set(tables)
    for entity in (TRACKS, ALBUMS, ARTISTS):
        if required.intersection(entity.children):
            required.add(entity.table)
    return [table for table in CATALOG_TABLES if table in required]
