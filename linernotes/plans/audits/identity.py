"""Natural key audits: stale keys that no longer match their names, and collisions between different names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions import identity
from linernotes.operators.relational import (
    with_columns_evaluated_once,
    lookup,
    union_all,
)
from linernotes.plans.feed.records import parse_keyed_records, read_feed
from linernotes.schemas import (
    ALBUM,
    ALBUMS,
    ARTIST,
    ARTISTS,
    TRACK,
    TRACK_ARTIST,
    TRACKS,
    Entity,
)
from linernotes.sources.store import open_tables


def audit_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose stored key differs from the key derived from their names. Reloading would duplicate them."""
    tables = open_tables(spark, data_dir)
    artists = with_columns_evaluated_once(
        tables.read(ARTIST), folded_name=identity.fold("artist_name")
    )
    albums = with_columns_evaluated_once(
        tables.read(ALBUM).drop("created_at"), folded_album=identity.fold("album_name")
    )
    credits = lookup(tables.read(TRACK_ARTIST), artists, "artist_id")
    artist_keys = credits.groupBy("track_id").agg(
        F.collect_list("folded_name").alias("name_keys")
    )
    normalized_tracks = with_columns_evaluated_once(
        tables.read(TRACK), folded_title=identity.fold("title")
    )
    tracks = lookup(normalized_tracks, albums, "album_id", "left").join(
        artist_keys, "track_id", "left"
    )

    def find_stale_keys(
        df: DataFrame, entity: Entity, expected_key: Column
    ) -> DataFrame:
        comparison = df.select(
            F.lit(entity.name).alias("entity"),
            F.col(entity.id).alias("entity_id"),
            F.col(entity.natural_key).alias("stored_key"),
            expected_key.alias("expected_key"),
        )
        return comparison.filter(F.col("stored_key") != F.col("expected_key"))

    normalized_album = F.col("folded_album")
    release_date = F.col("release_date")
    track_key = identity.track_key(
        F.col("folded_title"), normalized_album, release_date, F.col("name_keys")
    )
    return union_all(
        [
            find_stale_keys(artists, ARTISTS, F.col("folded_name")),
            find_stale_keys(
                albums, ALBUMS, identity.album_key(normalized_album, release_date)
            ),
            find_stale_keys(tracks, TRACKS, identity.track_hash(track_key)),
        ]
    )


def audit_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find artist and album keys in the feed that have multiple spellings or an empty normalized name."""

    def build_mention(
        entity: Entity, key: Column, spelling: Column, position: Column
    ) -> Column:
        fields = {
            "entity": F.lit(entity.name),
            "natural_key": key,
            "spelling": spelling,
            "place": position,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    artists = F.transform(
        "credits",
        lambda credit, i: build_mention(
            ARTISTS, credit.name_key, credit.artist_name, i
        ),
    )
    album = build_mention(ALBUMS, F.col("album_key"), F.col("album_name"), F.lit(0))
    mentions = parse_keyed_records(read_feed(spark, data_dir)).select(
        "line_no", F.inline(F.array_append(artists, album))
    )
    spellings = (
        mentions.dropna(subset="natural_key")
        .groupBy("entity", "natural_key", "spelling")
        .agg(
            F.count("*").alias("uses"),
            F.min(F.struct("line_no", "place")).alias("first_use"),
        )
    )
    key_stats = spellings.groupBy("entity", "natural_key").agg(
        (F.substring_index("natural_key", "|", 1) == "").alias("empty_fold"),
        F.sum("uses").alias("mentions"),
        F.count("*").alias("spellings"),
        F.min_by("spelling", "first_use").alias("kept_spelling"),
        F.min(F.struct(-F.col("uses"), "spelling"))["spelling"].alias(
            "commonest_spelling"
        ),
    )
    return key_stats.filter(F.col("empty_fold") | (F.col("spellings") > 1))
