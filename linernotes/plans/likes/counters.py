"""Cumulative like counters. A track without a counter row has a count of 0."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.clock import max_timestamp_micros
from linernotes.plans.likes.events import (
    filter_existing_tracks,
    is_at_or_after,
    read_all_events,
)
from linernotes.schemas import LIKE_COUNTER, TRACK
from linernotes.session import materialize
from linernotes.sources.store import (
    Transaction,
    Snapshot,
    open_tables,
    open_output_store,
)


def aggregate_like_counters(events: DataFrame) -> DataFrame:
    """Aggregate `events` into one counter row per track."""
    return events.groupBy("track_id").agg(
        F.count("*").alias("like_count"), F.max("created_at").alias("updated_at")
    )


def add_to_counters(draft: Transaction, events: DataFrame) -> None:
    """Increment the counters of the tracks in `events`. `updated_at` never decreases."""
    draft.accumulate(
        LIKE_COUNTER,
        aggregate_like_counters(events),
        like_count=F.sum,
        updated_at=F.max,
    )


def get_like_counts(snapshot: Snapshot, tracks: DataFrame) -> DataFrame:
    """Return the like counter for each track in `tracks`."""
    return (
        tracks.select("track_id")
        .join(snapshot.read(LIKE_COUNTER), "track_id", "left")
        .fillna({"like_count": 0})
    )


def current_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every track's current like count from the counter table."""
    snapshot = open_tables(spark, data_dir)
    return get_like_counts(snapshot, snapshot.read(TRACK))


def rebuild_like_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the counters from the full event log, and return every track's count."""
    draft = open_output_store(
        spark, output_dir, seed=open_tables(spark, data_dir)
    ).begin()
    draft.replace(
        LIKE_COUNTER,
        filter_existing_tracks(aggregate_like_counters(read_all_events(draft)), draft),
    )
    committed = draft.commit()
    return get_like_counts(committed, committed.read(TRACK))


def merge_like_counters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update stale counters with the events logged after their latest `updated_at`.

    Only events after that watermark are read, so counts that were already wrong are not corrected.
    """
    draft = open_output_store(
        spark, output_dir, seed=open_tables(spark, data_dir)
    ).begin()
    watermark = max_timestamp_micros(draft.read(LIKE_COUNTER), "updated_at")
    events = read_all_events(draft)
    new_events = (
        events if watermark is None else events.filter(is_at_or_after(watermark + 1))
    )
    increments = materialize(
        filter_existing_tracks(aggregate_like_counters(new_events), draft), "added"
    )
    draft.accumulate(LIKE_COUNTER, increments, like_count=F.sum, updated_at=F.max)
    added_likes = increments.select(
        "track_id", F.col("like_count").alias("added_likes")
    )
    merged = (
        draft.commit()
        .read(LIKE_COUNTER)
        .join(added_likes, "track_id", "left")
        .fillna({"added_likes": 0})
    )
    return merged.select("track_id", "like_count", "added_likes", "updated_at")
