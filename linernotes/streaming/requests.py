"""Streaming jobs that process like requests, which are delivered at least once and may arrive out of order.

A batch reads only the id ranges containing its tracks, regardless of how many tracks and counters are stored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linernotes.plans.likes.recording import COUNTED, LOGGED, apply_likes
from linernotes.schemas import ARTIST, LIKE_COUNTER, LIKE_EVENT, TRACK, TRACK_ARTIST
from linernotes.session import run_concurrently
from linernotes.sources.store import Transaction
from linernotes.streaming.alerts import (
    LIKE_CHAIN,
    RUNNING_COUNT,
    announce_milestones,
    detect_bursts,
)
from linernotes.streaming.backfill import DEFAULT_BATCHES, backfill_requests
from linernotes.streaming.charts import (
    ARTIST_HOUR,
    SLOT_LIKES,
    update_artist_hours,
    update_rolling_chart,
)


def log_requests(draft: Transaction, requests: DataFrame) -> None:
    """Append a batch's new likes to the accepted log and quarantine rejected requests. Counters are not updated."""
    draft.prepare_for_batches(requests.select("track_id"), TRACK)
    LOGGED.note(draft, LOGGED.unseen(draft, requests))


def count_requests(draft: Transaction, requests: DataFrame) -> None:
    """Append an event and increment the counter for each like in the batch that has not already been counted."""
    draft.prepare_for_batches(requests.select("track_id"), TRACK, LIKE_COUNTER)
    apply_likes(draft, COUNTED.unseen(draft, requests))


def count_and_chart_requests(draft: Transaction, requests: DataFrame) -> None:
    """Like `count_requests`, but also update charts and alerts from the new events in the same transaction."""
    state_tables = (LIKE_COUNTER, RUNNING_COUNT, SLOT_LIKES, ARTIST_HOUR, LIKE_CHAIN)
    draft.prepare_for_batches(
        requests.select("track_id"), TRACK, TRACK_ARTIST, ARTIST, *state_tables
    )
    events = apply_likes(draft, COUNTED.unseen(draft, requests)).select(
        *LIKE_EVENT.columns
    )
    steps = (
        update_rolling_chart,
        update_artist_hours,
        announce_milestones,
        detect_bursts,
    )
    run_concurrently(draft.spark, *(partial(step, draft, events) for step in steps))


def stream_like_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the pending requests into a deduplicated log of accepted likes, partitioned by day."""
    snapshot = backfill_requests(spark, data_dir, output_dir, log_requests, batches)
    return snapshot.read(LOGGED.accepted)


def stream_like_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the pending requests into the stored counters, keeping them consistent with the event log."""
    snapshot = backfill_requests(spark, data_dir, output_dir, count_requests, batches)
    return snapshot.read(LIKE_COUNTER)
