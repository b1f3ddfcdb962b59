"""Helpers for reading the like log. It is the largest table, so it is always filtered and aggregated before joins."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    timestamp_literal,
    max_timestamp_micros,
    to_micros,
    utc_date,
)
from linernotes.schemas import LIKE_ARCHIVE, LIKE_DATE, LIKE_EVENT, TRACK
from linernotes.sources.store import Transaction, Snapshot

LAST_EVENT_ID = "last_event_id"


def read_all_events(snapshot: Snapshot) -> DataFrame:
    """Read all like events, including archived ones. Only charts of the last day can skip the archive."""
    events = snapshot.read(LIKE_EVENT)
    return (
        events.unionByName(snapshot.read(LIKE_ARCHIVE))
        if snapshot.has(LIKE_ARCHIVE)
        else events
    )


def resolve_now_micros(snapshot: Snapshot, now: datetime | None = None) -> int:
    """Return `now` in microseconds, defaulting to the latest event time so that reports are reproducible.

    A store records each folder's maximum timestamp, so its log is scanned only if the entire last day was deleted.
    """
    if now is not None:
        return to_micros(now)
    folders = snapshot.folders.get(LIKE_EVENT.name, [])
    if folders and all(
        folder.latest is not None and not folder.patch for folder in folders
    ):
        last_day = max(folder.latest for folder in folders) // MICROS_PER_DAY
        timestamps = [
            folder.latest
            for folder in folders
            if folder.latest // MICROS_PER_DAY == last_day
            and last_day not in folder.replaced_days
        ]
        if timestamps:
            return max(timestamps)
    return max_timestamp_micros(snapshot.read(LIKE_EVENT), "created_at") or 0


def note_last_event_id(draft: Transaction) -> int:
    """Record and return the event id high-water mark, so ids are not reused after events are removed from the log."""
    if LAST_EVENT_ID not in draft.progress:
        draft.progress[LAST_EVENT_ID] = max(
            draft.base.read(LIKE_EVENT).agg(F.max("event_id")).first()[0] or 0, 0
        )
    return draft.progress[LAST_EVENT_ID]


def is_at_or_after(micros: int) -> Column:
    """Return a predicate for events at or after `micros`. The date condition enables partition pruning."""
    return (F.col("created_at") >= timestamp_literal(micros)) & (
        F.col(LIKE_DATE) >= utc_date(timestamp_literal(micros))
    )


def within(now_micros: int, minutes: int) -> Column:
    """Return a predicate for events in the last `minutes`, with an inclusive lower bound."""
    return is_at_or_after(now_micros - minutes * MICROS_PER_MINUTE)


def filter_existing_tracks(counts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Drop the counts of unknown tracks. Unlike a semi join, an inner join can broadcast either side."""
    return counts.join(snapshot.read(TRACK).select("track_id"), "track_id")


def likes_per_track(snapshot: Snapshot) -> DataFrame:
    return (
        read_all_events(snapshot).groupBy("track_id").agg(F.count("*").alias("likes"))
    )


def with_likes(tracks: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add `likes`, the number of logged events, to a DataFrame with one row per track."""
    return tracks.join(likes_per_track(snapshot), "track_id", "left").fillna(
        {"likes": 0}
    )
