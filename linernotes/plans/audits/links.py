"""Audits of missing or inconsistent links between artists, albums and tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.relational import lookup, union_all
from linernotes.schemas import (
    ALBUM_ARTIST,
    ALBUMS,
    ARTISTS,
    AUDIO_FEATURE,
    TRACK,
    TRACK_ARTIST,
    TRACKS,
    Entity,
)
from linernotes.sources.store import Snapshot, open_tables


def audit_album_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find album credits with no matching track credit, and track credits with no matching album credit."""
    tables = open_tables(spark, data_dir)
    album_tracks = tables.read(TRACK).select("track_id", "album_id").dropna()
    track_credits = lookup(tables.read(TRACK_ARTIST), album_tracks, "track_id")
    pairs = (
        track_credits.unionByName(tables.read(ALBUM_ARTIST), allowMissingColumns=True)
        .groupBy("album_id", "artist_id")
        .agg(
            F.count("track_id").alias("credited_tracks"),
            F.bool_or(F.isnull("track_id")).alias("linked"),
        )
    )
    mismatches = pairs.filter(F.col("linked") != (F.col("credited_tracks") > 0))
    finding = F.when(F.col("linked"), "unsupported_link").otherwise("missing_link")
    return _filter_existing(
        _filter_existing(mismatches, tables, ALBUMS), tables, ARTISTS
    ).select("album_id", "artist_id", finding.alias("finding"), "credited_tracks")


def audit_unused_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unreferenced artists and albums, and tracks without artists or audio features. Ignores dangling links."""
    tables = open_tables(spark, data_dir)
    track_links = tables.read(TRACK_ARTIST)
    album_links = tables.read(ALBUM_ARTIST)

    def find_unreferenced(
        entity: Entity, relation: str, references: DataFrame
    ) -> DataFrame:
        unreferenced = tables.read(entity.table).join(
            references.select(entity.id).distinct(), entity.id, "left_anti"
        )
        finding = F.lit(f"{entity.name}_without_{relation}")
        return unreferenced.select(
            finding.alias("finding"), F.col(entity.id).alias("entity_id")
        )

    return union_all(
        [
            find_unreferenced(
                ARTISTS, "tracks", _filter_existing(track_links, tables, TRACKS)
            ),
            find_unreferenced(
                ARTISTS, "albums", _filter_existing(album_links, tables, ALBUMS)
            ),
            find_unreferenced(ALBUMS, "tracks", tables.read(TRACK)),
            find_unreferenced(
                ALBUMS, "artists", _filter_existing(album_links, tables, ARTISTS)
            ),
            find_unreferenced(
                TRACKS, "artists", _filter_existing(track_links, tables, ARTISTS)
            ),
            find_unreferenced(TRACKS, "audio", tables.read(AUDIO_FEATURE)),
        ]
    )


def _filter_existing(df: DataFrame, tables: Snapshot, entity: Entity) -> DataFrame:
    return lookup(df, tables.read(entity.table), entity.id, "left_semi")
