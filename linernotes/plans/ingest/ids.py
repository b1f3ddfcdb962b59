"""Map natural keys to surrogate ids by looking up existing ids and assigning new ones.

Large tables are partitioned by id, so a batch that has only natural keys cannot prune partitions. Each such table
gets a narrow key map, partitioned by key hash. The map only supplies candidate ids and the table remains the source
of truth, so deleted rows and hash collisions are harmless, and only jobs that assign ids need to update the map.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.ordering import NumberedRows, add_global_row_number
from linernotes.operators.relational import (
    first_per_key,
    lookup,
    filter_by_keys,
    union_all,
)
from linernotes.plans.feed.records import (
    explode_credits,
    parse_keyed_records,
    read_feed,
)
from linernotes.plans.feed.staging import stage_table
from linernotes.schemas import (
    ALBUMS,
    ARTIST_REDIRECT,
    ARTISTS,
    ENTITIES,
    TRACK_FEED,
    TRACKS,
    Entity,
    Table,
)
from linernotes.session import run_concurrently
from linernotes.sources.ranges import collect_distinct_ids
from linernotes.sources.store import (
    Transaction,
    Snapshot,
    open_tables,
    open_output_store,
)

UNRESOLVED_ALBUM = Table(
    "unresolved_album",
    {
        "album_key": "string",
        "album_name": "string",
        "release_date": "date",
        "first_line_no": "bigint",
        "mentions": "bigint",
    },
    key=("album_key",),
)
KEY_MAPS = {
    entity: Table(
        f"{entity.name}_key_map",
        {"key_hash": "bigint", entity.id: "bigint"},
        key=("key_hash", entity.id),
    )
    for entity in ENTITIES
}


def last_id_bookmark(entity: Entity) -> str:
    """Return the name of the bookmark that holds the entity's last assigned id."""
    return f"last_{entity.id}"


def last_used_id(snapshot: Snapshot, entity: Entity) -> int:
    """Return the highest id ever assigned or referenced by any row, and at least 0.

    New ids start above it, so an orphaned foreign key can never match a new row. Tables are scanned
    only if no bookmark exists yet, and child tables only where Parquet statistics show an id above
    the maximum in the entity's own table.
    """
    if last_id_bookmark(entity) in snapshot.progress:
        return snapshot.progress[last_id_bookmark(entity)]
    max_assigned_id = max(_max_id(snapshot, entity, [entity.table]), 0)
    return max(
        _max_id(snapshot, entity, entity.children, above=max_assigned_id),
        max_assigned_id,
    )


def has_key_map(snapshot: Snapshot, entity: Entity) -> bool:
    """Return whether a key map exists and covers every assigned id."""
    last_mapped_id = snapshot.progress.get(_key_map_bookmark(entity))
    return snapshot.has(KEY_MAPS[entity]) and last_mapped_id == snapshot.progress.get(
        last_id_bookmark(entity), -1
    )


def build_key_map(draft: Transaction, entity: Entity) -> None:
    """Build the key map from all stored keys. A merged artist's key keeps its old id, which identifies its redirect."""
    tables = (entity.table, ARTIST_REDIRECT) if entity is ARTISTS else (entity.table,)
    keys = union_all(
        draft.read(table).select(entity.natural_key, entity.id) for table in tables
    )
    draft.replace(KEY_MAPS[entity], _with_key_hash(keys, entity))
    draft.progress |= dict.fromkeys(
        (last_id_bookmark(entity), _key_map_bookmark(entity)),
        last_used_id(draft, entity),
    )


def record_new_ids(
    draft: Transaction, entity: Entity, new_keys: DataFrame, last_id: int
) -> None:
    """Bookmark the last assigned id, and append the new keys to the key map if there is one."""
    if has_key_map(draft, entity):
        draft.append(KEY_MAPS[entity], _with_key_hash(new_keys, entity))
        draft.progress[_key_map_bookmark(entity)] = last_id
    draft.progress[last_id_bookmark(entity)] = last_id


def first_occurrences(records: DataFrame, entity: Entity) -> DataFrame:
    """Return each natural key with its `mentions` count and the `position` and spelling of its first occurrence."""
    mention_count = F.count("*").alias("mentions")
    if entity is ARTISTS:
        return first_per_key(
            explode_credits(records, "position"),
            ["name_key"],
            F.struct("position", "credit_no"),
            mention_count,
        )
    if entity is ALBUMS:
        albums = records.select(
            "position", "album_key", "album_name", "release_date"
        ).dropna(subset="album_key")
        return first_per_key(albums, ["album_key"], "position", mention_count)
    return records.groupBy("track_hash").agg(
        F.min("position").alias("position"), mention_count
    )


def assign_ids(
    records: DataFrame, snapshot: Snapshot, entity: Entity, after: int
) -> NumberedRows:
    """Return `first_occurrences` with each key's id and an `is_new` flag. New keys are numbered in first-seen order.

    The result is materialized, so the ids stay stable when a task is retried.
    """
    join_key = entity.natural_key
    incoming_keys = first_occurrences(records, entity)
    existing_keys = filter_by_keys(
        _read_existing_keys(snapshot, entity, incoming_keys),
        incoming_keys,
        join_key,
        or_more=True,
    )
    resolved = _min_id_per_key(
        incoming_keys.join(existing_keys, join_key, "left"), entity
    ).withColumn("is_new", F.col(entity.id).isNull())
    order_by = ["position", "credit_no"] if entity is ARTISTS else ["position"]
    numbered = add_global_row_number(
        resolved, order_by, "_new_id", after, only=F.col("is_new")
    )
    ids = numbered.rows.withColumn(entity.id, F.coalesce(entity.id, "_new_id")).drop(
        "_new_id"
    )
    return NumberedRows(ids, numbered.last)


def assign_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive ids to the feed's new artists, albums and tracks, starting after each table's maximum id."""
    snapshot = open_tables(spark, data_dir)
    records = _staged_keys(snapshot)

    def assign_new_ids(entity: Entity) -> DataFrame:
        ids = assign_ids(
            records, snapshot, entity, after=_max_id(snapshot, entity, [entity.table])
        ).rows
        return ids.filter("is_new").select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.natural_key).alias("natural_key"),
            F.col("position").alias("first_line_no"),
            F.col(entity.id).alias("new_id"),
        )

    return union_all(
        run_concurrently(
            spark, *(partial(assign_new_ids, entity) for entity in ENTITIES)
        )
    )


def resolve_feed_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up each record's stored track, album and artists, and write unmatched albums to `UNRESOLVED_ALBUM`."""
    snapshot = open_tables(spark, data_dir)
    records = _staged_keys(snapshot)
    artists, albums, tracks = (
        _min_id_per_key(_read_existing_keys(snapshot, e), e)
        for e in (ARTISTS, ALBUMS, TRACKS)
    )

    draft = open_output_store(spark, output_dir).begin()
    draft.replace(UNRESOLVED_ALBUM, _find_unresolved_albums(records, snapshot))
    draft.commit()

    name_keys = F.array_distinct("credits.name_key")
    credits = records.select("line_no", F.explode(name_keys).alias("name_key"))
    match_counts = (
        lookup(credits, artists, "name_key", "left_semi")
        .groupBy("line_no")
        .agg(F.count("*").alias("known"))
    )
    lines = records.select(
        "line_no", "track_hash", "album_key", F.size(name_keys).alias("artists")
    )
    resolved = lookup(
        lookup(lines, tracks, "track_hash", "left"), albums, "album_key", "left"
    )
    album_status = (
        F.when(F.col("album_key").isNull(), "none")
        .when(F.col("album_id").isNull(), "unresolved")
        .otherwise("resolved")
    )
    known_artists = F.coalesce("known", F.lit(0)).cast("int")
    return resolved.join(match_counts, "line_no", "left").select(
        "line_no",
        "track_id",
        "album_id",
        album_status.alias("album_status"),
        known_artists.alias("known_artists"),
        (F.col("artists") - known_artists).alias("unknown_artists"),
    )


def unresolved_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's albums that are missing from the catalogue, each with its first record and mention count."""
    records = parse_keyed_records(read_feed(spark, data_dir)).withColumn(
        "position", F.col("line_no")
    )
    return _find_unresolved_albums(records, open_tables(spark, data_dir))


def _find_unresolved_albums(records: DataFrame, snapshot: Snapshot) -> DataFrame:
    unmatched = first_occurrences(records, ALBUMS).join(
        snapshot.read(ALBUMS.table), "album_key", "left_anti"
    )
    return unmatched.withColumnRenamed("position", "first_line_no").select(
        *UNRESOLVED_ALBUM.columns
    )


def _staged_keys(snapshot: Snapshot) -> DataFrame:
    return stage_table(snapshot.read(TRACK_FEED), values=()).records.withColumn(
        "position", F.col("line_no")
    )


def _read_existing_keys(
    snapshot: Snapshot, entity: Entity, lookup_keys: DataFrame | None = None
) -> DataFrame:
    """Read stored keys and ids, covering at least `lookup_keys`. A merged artist's key resolves to the survivor's id."""
    use_key_map = lookup_keys is not None and has_key_map(snapshot, entity)
    key_hashes = (
        collect_distinct_ids(_with_key_hash(lookup_keys, entity), ["key_hash"])
        if use_key_map
        else None
    )

    def read_pruned(table: Table, *extra_ids: DataFrame) -> DataFrame:
        if key_hashes is None:
            return snapshot.read(table)
        candidate_ids = snapshot.read_ids(KEY_MAPS[entity], key_hashes).select(
            entity.id
        )
        return snapshot.read_for(table, union_all([candidate_ids, *extra_ids]))

    if entity is not ARTISTS or not snapshot.has(ARTIST_REDIRECT):
        return read_pruned(entity.table).select(entity.natural_key, entity.id)
    redirects = read_pruned(ARTIST_REDIRECT).select(
        "name_key", F.col("survivor_id").alias("artist_id")
    )
    keys = read_pruned(entity.table, redirects.select("artist_id")).select(
        *redirects.columns
    )
    return keys.unionByName(redirects.join(keys.select("artist_id"), "artist_id"))


def _with_key_hash(df: DataFrame, entity: Entity) -> DataFrame:
    return df.withColumn("key_hash", F.xxhash64(entity.natural_key))


def _key_map_bookmark(entity: Entity) -> str:
    return f"last_mapped_{entity.id}"


def _min_id_per_key(df: DataFrame, entity: Entity) -> DataFrame:
    """Keep the lowest id per key, so duplicate keys in a corrupt table cannot fan out records in a join.

    Any other columns must be functionally dependent on the key.
    """
    return df.groupBy(*df.drop(entity.id).columns).agg(
        F.min(entity.id).alias(entity.id)
    )


def _max_id(
    snapshot: Snapshot,
    entity: Entity,
    tables: Iterable[Table],
    above: int | None = None,
) -> int:
    id_filter = F.lit(True) if above is None else F.col(entity.id) > above
    id_dfs = [
        snapshot.read(table).select(entity.id).filter(id_filter)
        for table in tables
        if snapshot.has(table)
    ]
    return (union_all(id_dfs).agg(F.max(entity.id)).first()[0] if id_dfs else None) or 0
