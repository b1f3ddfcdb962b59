"""Single-table loads, and a dry run of the full load."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.relational import lookup, union_all
from linernotes.plans.albums.counts import rebuild_year_counts, refresh_year_counts
from linernotes.plans.feed.staging import (
    AUDIO_VALUE_COLUMNS,
    TRACK_VALUE_COLUMNS,
    stage_table,
)
from linernotes.plans.ingest.merge import INSERTED, UNCHANGED, UPDATED, FeedMerge
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ALBUMS,
    ARTIST,
    ARTISTS,
    AUDIO_FEATURE,
    CATALOG_TABLES,
    TRACK,
    TRACK_ARTIST,
    TRACK_FEED,
    TRACK_LYRICS,
    TRACKS,
    YEAR_COUNT,
    Entity,
    Table,
)
from linernotes.session import workspace
from linernotes.sources.store import Transaction, open_tables, open_output_store


@dataclass(frozen=True)
class _MergeResult:
    """The result of a committed single-table merge, read back from the store."""

    draft: Transaction
    table: Table

    def with_outcome(self) -> DataFrame:
        """Return the new version of the table with each row's merge `outcome`."""
        key_columns = list(self.table.key)
        before = self.draft.base.read(self.table)
        written = self.draft.written(self.table)
        existing_keys = before.select(*key_columns, F.lit(UPDATED).alias("outcome"))
        changed = written.join(existing_keys, key_columns, "left").fillna(
            {"outcome": INSERTED}
        )
        return changed.unionByName(
            before.join(written, key_columns, "left_anti").withColumn(
                "outcome", F.lit(UNCHANGED)
            )
        )

    def with_is_new(self) -> DataFrame:
        """Return the new version of an append-only table with an `is_new` flag."""
        before = self.draft.base.read(self.table).withColumn("is_new", F.lit(False))
        return before.unionByName(
            self.draft.written(self.table).withColumn("is_new", F.lit(True))
        )

    def keyed(self, df: DataFrame, *entities: Entity, how: str = "inner") -> DataFrame:
        """Join in each entity's natural key by id. The default inner join drops rows with a dangling id."""
        for entity in entities:
            df = lookup(
                df,
                self.draft.read(entity.table).select(entity.id, entity.natural_key),
                entity.id,
                how,
            )
        return df


def _merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    table: Table,
    value_columns: tuple[str, ...] = (),
) -> _MergeResult:
    snapshot = open_tables(spark, data_dir)
    txn = open_output_store(spark, output_dir, seed=snapshot).begin()
    with workspace(spark):
        FeedMerge(
            stage_table(snapshot.read(TRACK_FEED), value_columns).records,
            txn.base,
            [table],
        ).write(txn)
    if table is ALBUM_ARTIST and txn.has(YEAR_COUNT):
        refresh_year_counts(txn)
    txn.commit()
    return _MergeResult(txn, table)


def merge_artists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new artists using the first spelling seen. Existing artists keep their spelling."""
    artists = _merge(spark, data_dir, output_dir, ARTIST).with_is_new()
    return artists.select("name_key", "artist_id", "artist_name", "is_new")


def merge_albums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the feed's new albums, keyed by normalised name and release date regardless of artist."""
    albums = _merge(spark, data_dir, output_dir, ALBUM).with_is_new()
    return albums.select(
        "album_key", "album_id", "album_name", "release_date", "release_year", "is_new"
    )


def merge_album_artists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each album in the feed to all artists credited on its records, and return all links by natural key."""
    result = _merge(spark, data_dir, output_dir, ALBUM_ARTIST)
    return (
        result.keyed(result.with_is_new(), ALBUMS, ARTISTS)
        .select("album_key", "name_key", "is_new")
        .distinct()
    )


def merge_track_artists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each track in the feed to its credited artists, and return all links by natural key."""
    result = _merge(spark, data_dir, output_dir, TRACK_ARTIST, TRACK_VALUE_COLUMNS)
    return (
        result.keyed(result.with_is_new(), ARTISTS, TRACKS)
        .select("track_hash", "name_key", "is_new")
        .distinct()
    )


def merge_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert tracks by hash. The latest record overwrites every value except the id and creation time."""
    result = _merge(spark, data_dir, output_dir, TRACK, TRACK_VALUE_COLUMNS)
    tracks = result.keyed(result.with_outcome(), ALBUMS, how="left")
    return tracks.select(
        "track_hash", "track_id", *TRACK_VALUE_COLUMNS, "album_key", "outcome"
    )


def merge_lyrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each track's latest non-null lyrics. A null never overwrites stored lyrics."""
    result = _merge(
        spark, data_dir, output_dir, TRACK_LYRICS, (*TRACK_VALUE_COLUMNS, "lyrics")
    )
    return result.keyed(result.with_outcome(), TRACKS).select(
        "track_hash", "lyrics", "outcome"
    )


def merge_audio_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert audio features. The latest record replaces the whole row, so values from different records never mix."""
    result = _merge(
        spark,
        data_dir,
        output_dir,
        AUDIO_FEATURE,
        (*TRACK_VALUE_COLUMNS, *AUDIO_VALUE_COLUMNS),
    )
    return result.keyed(result.with_outcome(), TRACKS).select(
        "track_hash", *AUDIO_VALUE_COLUMNS, "outcome"
    )


def refresh_artist_year_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the feed's album credits, incrementally update the yearly counts, and return those that increased."""
    snapshot = open_tables(spark, data_dir)
    txn = open_output_store(spark, output_dir, seed=snapshot).begin()
    if not txn.has(YEAR_COUNT):
        rebuild_year_counts(txn)
    old_counts = txn.read(YEAR_COUNT).withColumnRenamed("album_count", "old_count")
    with workspace(spark):
        FeedMerge(
            stage_table(snapshot.read(TRACK_FEED), values=()).records,
            txn.base,
            [ALBUM_ARTIST],
        ).write(txn)
    refresh_year_counts(txn)
    txn.commit()
    new_counts = txn.written(YEAR_COUNT).withColumnRenamed("album_count", "new_count")
    changes = new_counts.join(old_counts, list(YEAR_COUNT.key), "left").fillna(
        {"old_count": 0}
    )
    return changes.join(txn.read(ARTIST), "artist_id").select(
        "release_year", "name_key", "old_count", "new_count"
    )


def ingest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and return the counts of incoming, inserted, updated and unchanged rows per table."""
    snapshot = open_tables(spark, data_dir)
    merge = FeedMerge(stage_table(snapshot.read(TRACK_FEED)).records, snapshot)
    outcome_counts = [
        F.count_if(F.col("outcome") == o).alias(f"{o}_rows")
        for o in (INSERTED, UPDATED, UNCHANGED)
    ]
    incoming_count = F.coalesce(F.sum("mentions"), F.lit(0)).alias("offered_rows")
    return union_all(
        merge.offered(table).agg(
            F.lit(table.name).alias("table_name"), incoming_count, *outcome_counts
        )
        for table in CATALOG_TABLES
    )
