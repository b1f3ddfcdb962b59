"""Merge artists that are spelling variants of the same performer, so that rankings count them together."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.contraction import connected_components
from linernotes.operators.graph import shared_neighbor_keys
from linernotes.operators.relational import lookup, union_all
from linernotes.plans.albums.counts import rebuild_year_counts
from linernotes.plans.catalog.duplicates import find_alias_candidates
from linernotes.plans.ingest.ids import last_id_bookmark, last_used_id
from linernotes.plans.network.collaborations import track_credits
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ARTIST,
    ARTIST_REDIRECT,
    ARTISTS,
    TRACK_ARTIST,
    YEAR_COUNT,
)
from linernotes.session import run_concurrently, materialize
from linernotes.sources.store import (
    Transaction,
    Snapshot,
    open_tables,
    open_output_store,
)


def find_duplicate_artists(tables: Snapshot) -> DataFrame:
    """Return (src, dst) artist pairs at edit distance 1 that share an album or a collaborator but no track.

    Artists credited on the same track are treated as distinct, however similar their names are.
    """
    pairs = (
        find_alias_candidates(tables.read(ARTIST))
        .select("artist_a", "artist_b")
        .toDF("src", "dst")
    )
    endpoints = materialize(
        pairs.withColumn("node", F.explode(F.array("src", "dst"))), "candidates"
    )
    credits = materialize(track_credits(tables).distinct(), "credits")
    album_credits = lookup(
        tables.read(ALBUM_ARTIST), tables.read(ALBUM), "album_id", "left_semi"
    )
    neighbors_by_kind = {
        "track": credits.select("node", "group_id"),
        "album": album_credits.select("artist_id", "album_id"),
        "artist": shared_neighbor_keys(credits, endpoints),
    }
    neighbors = union_all(
        df.toDF("node", "other").withColumn("kind", F.lit(kind))
        for kind, df in neighbors_by_kind.items()
    )
    is_shared = (F.min("node") != F.max("node")).alias("shared")
    overlaps = (
        lookup(neighbors, endpoints, "node")
        .groupBy("src", "dst", "kind", "other")
        .agg(is_shared)
        .filter("shared")
    )
    return (
        overlaps.groupBy("src", "dst")
        .agg(F.every(F.col("kind") != "track").alias("apart"))
        .filter("apart")
        .drop("apart")
    )


def merge_duplicate_artists(txn: Transaction) -> None:
    """Merge each connected component of duplicates into its lowest id, remapping credits and redirecting later loads."""
    snapshot = txn.base
    duplicates = materialize(find_duplicate_artists(snapshot), "duplicates")
    nodes = duplicates.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    components = connected_components(nodes, duplicates)
    id_mapping = (
        components.filter(F.col("node") != F.col("part_id"))
        .select("node", "part_id")
        .toDF("artist_id", "survivor_id")
    )
    id_mapping = materialize(id_mapping, "moves")

    def remap_ids(df: DataFrame, column: str) -> DataFrame:
        df = lookup(df, id_mapping.toDF(column, "moved"), column, "left")
        return (
            df.withColumn(column, F.coalesce("moved", column)).drop("moved").distinct()
        )

    new_redirects = (
        snapshot.read(ARTIST)
        .join(id_mapping, "artist_id")
        .select(*ARTIST_REDIRECT.columns)
    )
    updated_tables = {
        ARTIST: snapshot.read(ARTIST).join(id_mapping, "artist_id", "left_anti"),
        ARTIST_REDIRECT: remap_ids(
            snapshot.read(ARTIST_REDIRECT), "survivor_id"
        ).unionByName(new_redirects),
        **{
            link_table: remap_ids(snapshot.read(link_table), "artist_id")
            for link_table in (ALBUM_ARTIST, TRACK_ARTIST)
        },
    }
    # Record the id high-water mark so that removed ids are never reused.
    txn.progress[last_id_bookmark(ARTISTS)] = last_used_id(snapshot, ARTISTS)
    run_concurrently(
        txn.spark,
        *(partial(txn.replace, table, df) for table, df in updated_tables.items()),
    )
    rebuild_year_counts(txn)


def consolidate_artists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge duplicate artists and map each original artist to its survivor, with the survivor's album and track counts."""
    txn = open_output_store(
        spark, output_dir, seed=open_tables(spark, data_dir)
    ).begin()
    merge_duplicate_artists(txn)
    snapshot = txn.commit()

    album_counts = (
        snapshot.read(YEAR_COUNT)
        .groupBy("artist_id")
        .agg(F.sum("album_count").alias("album_count"))
    )
    track_counts = (
        track_credits(snapshot)
        .groupBy(F.col("node").alias("artist_id"))
        .agg(F.count("*").alias("track_count"))
    )
    survivors = (
        snapshot.read(ARTIST)
        .join(album_counts, "artist_id", "left")
        .join(track_counts, "artist_id", "left")
        .fillna(0)
    )
    survivors = survivors.withColumnsRenamed(
        {"artist_id": "survivor_id", "artist_name": "survivor_name"}
    )
    id_mapping = txn.base.read(ARTIST).join(
        snapshot.read(ARTIST_REDIRECT), "artist_id", "left"
    )
    id_mapping = id_mapping.select(
        "artist_id", F.coalesce("survivor_id", "artist_id").alias("survivor_id")
    )
    columns = "artist_id", "survivor_id", "survivor_name", "album_count", "track_count"
    return lookup(id_mapping, survivors, "survivor_id").select(*columns)
