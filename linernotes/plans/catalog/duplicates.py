"""Detection of likely duplicate artists and recordings whose natural keys differ."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.functions.clock import floor_div
from linernotes.functions.identity import fold
from linernotes.operators.intervals import sessionize_intervals
from linernotes.operators.relational import (
    with_columns_evaluated_once,
    lookup,
    set_fingerprint,
)
from linernotes.operators.similarity import one_edit_pairs
from linernotes.plans.likes.events import with_likes
from linernotes.schemas import ARTIST, TRACK, TRACK_ARTIST
from linernotes.session import materialize
from linernotes.sources.store import open_tables

# Shorter keys produce too many false positives at edit distance 1.
MIN_ALIAS_CHARS = 5


def artist_alias_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of artists whose name keys differ by one character insertion, deletion or substitution."""
    return find_alias_candidates(open_tables(spark, data_dir).read(ARTIST))


def find_alias_candidates(artists: DataFrame) -> DataFrame:
    artists = artists.filter(F.length("name_key") >= MIN_ALIAS_CHARS)
    pairs = one_edit_pairs(artists.select(F.col("name_key").alias("word")))
    for side in "ab":
        artist_lookup = artists.select(
            "name_key", F.struct("artist_id", "artist_name")
        ).toDF(f"word_{side}", side)
        pairs = pairs.join(artist_lookup, f"word_{side}")
    artist_a = F.least("a", "b")
    artist_b = F.greatest("a", "b")
    return pairs.select(
        artist_a["artist_id"].alias("artist_a"),
        artist_b["artist_id"].alias("artist_b"),
        artist_a["artist_name"].alias("name_a"),
        artist_b["artist_name"].alias("name_b"),
        F.when(F.length("word_a") == F.length("word_b"), "replace")
        .otherwise("insert")
        .alias("edit_kind"),
    )


def duplicate_recordings(
    spark: SparkSession, data_dir: str, tolerance_ms: int = 2000
) -> DataFrame:
    """Group tracks that are releases of the same recording, with each group's total likes.

    Tracks match if their normalized titles and artist sets are equal and their durations differ by at
    most `tolerance_ms`. Matches are grouped transitively. To avoid pairwise comparison, durations are
    bucketed and neighboring buckets are merged by sessionization.
    """
    tables = open_tables(spark, data_dir)
    credits = tables.read(TRACK_ARTIST).distinct()
    artist_fingerprints = credits.groupBy("track_id").agg(
        set_fingerprint("artist_id").alias("line_up")
    )
    tracks_with_duration = (
        tables.read(TRACK)
        .select("track_id", "title", "duration_ms")
        .dropna(subset="duration_ms")
    )
    normalized_tracks = (
        with_columns_evaluated_once(tracks_with_duration, title_key=fold("title"))
        .filter(F.col("title_key") != "")
        .drop("title")
    )
    duration = F.col("duration_ms").cast("bigint")
    tracks = with_likes(normalized_tracks.join(artist_fingerprints, "track_id"), tables)
    tracks = materialize(
        tracks.withColumn("cell", floor_div(duration, tolerance_ms + 1)), "recordings"
    )

    match_keys = ["title_key", "line_up"]
    buckets = tracks.groupBy(*match_keys, "cell").agg(
        F.min(duration).alias("low"),
        F.max(duration).alias("high"),
        F.min("track_id").alias("lowest_id"),
        F.count("*").alias("tracks"),
        F.sum("likes").alias("likes"),
    )
    group_window = Window.partitionBy(*match_keys, "chain_no")
    groups = sessionize_intervals(buckets, match_keys, tolerance_ms).select(
        *match_keys,
        "cell",
        F.min("lowest_id").over(group_window).alias("canonical_track_id"),
        F.sum("tracks").over(group_window).alias("group_size"),
        F.sum("likes").over(group_window).alias("group_likes"),
    )
    duplicates = lookup(
        tracks, groups.filter(F.col("group_size") > 1), [*match_keys, "cell"]
    )
    return duplicates.select(
        "track_id", "canonical_track_id", "group_size", "group_likes"
    )
