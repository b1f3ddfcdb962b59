"""Summaries per album, artist and genre. Measures are aggregated separately to avoid join fan-out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.text import label
from linernotes.operators.relational import lookup
from linernotes.plans.catalog.tracks import with_album
from linernotes.plans.likes.events import with_likes
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ARTIST,
    AUDIO_FEATURE,
    TRACK,
    TRACK_ARTIST,
)
from linernotes.sources.store import open_tables


def album_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each album's track counts, total duration, average popularity, artist count and likes."""
    tables = open_tables(spark, data_dir)
    track_stats = (
        with_likes(tables.read(TRACK), tables)
        .groupBy("album_id")
        .agg(
            F.count("*").alias("track_count"),
            F.count_if("explicit").alias("explicit_tracks"),
            F.sum("duration_ms").alias("total_duration_ms"),
            F.avg("popularity").alias("avg_popularity"),
            F.sum("likes").alias("likes"),
        )
    )
    valid_links = lookup(
        tables.read(ALBUM_ARTIST), tables.read(ARTIST), "artist_id", "left_semi"
    )
    artist_counts = valid_links.groupBy("album_id").agg(
        F.count("*").alias("artist_count")
    )
    summary = (
        tables.read(ALBUM)
        .join(track_stats, "album_id", "left")
        .join(artist_counts, "album_id", "left")
    )
    return summary.fillna(
        0, ["track_count", "explicit_tracks", "artist_count", "likes"]
    ).select(
        "album_id",
        "album_name",
        "release_year",
        "track_count",
        "explicit_tracks",
        "total_duration_ms",
        "avg_popularity",
        "artist_count",
        "likes",
    )


def artist_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's track count, most frequent genre, total likes and most liked track."""
    tables = open_tables(spark, data_dir)
    # The likes join already partitions the tracks by id, and a plain join reuses that partitioning.
    artist_tracks = tables.read(TRACK_ARTIST).join(
        with_likes(tables.read(TRACK), tables), "track_id"
    )
    genre_stats = artist_tracks.groupBy("artist_id", "genre").agg(
        F.count("*").alias("tracks"),
        F.sum("likes").alias("likes"),
        F.min(F.when(F.col("likes") > 0, F.struct(-F.col("likes"), "track_id"))).alias(
            "top"
        ),
    )
    top_genre = F.min(
        F.when(F.col("genre").isNotNull(), F.struct(-F.col("tracks"), "genre"))
    )
    profiles = genre_stats.groupBy("artist_id").agg(
        F.sum("tracks").alias("track_count"),
        top_genre["genre"].alias("main_genre"),
        F.sum("likes").alias("likes"),
        F.min("top")["track_id"].alias("top_track_id"),
    )
    artists = tables.read(ARTIST).select("artist_id", "artist_name")
    return artists.join(profiles, "artist_id", "left").fillna(
        0, ["track_count", "likes"]
    )


def genre_year_audio_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tracks, likes and mean audio features by genre and release year, with subtotals and a grand total."""
    tables = open_tables(spark, data_dir)
    tracks = with_likes(with_album(tables), tables).join(
        tables.read(AUDIO_FEATURE), "track_id", "left"
    )
    labelled_tracks = tracks.withColumns(
        {
            "genre_label": label("genre", "(none)"),
            "year_label": label("release_year", "undated"),
        }
    )
    grains = F.array(*map(F.lit, ("genre_year", "genre", "year", "total")))
    cube = labelled_tracks.cube("genre_label", "year_label").agg(
        grains[F.grouping_id().cast("int")].alias("grain"),
        F.count("*").alias("track_count"),
        F.sum("likes").alias("likes"),
        *(
            F.avg(name).alias(f"avg_{name}")
            for name in ("tempo", "energy", "danceability")
        ),
    )
    return cube.fillna("all", ["genre_label", "year_label"]).select(
        "grain", *cube.drop("grain").columns
    )
