"""Milestone and burst detection on the stream of like events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.functions.clock import (
    MICROS_PER_MINUTE,
    timestamp_literal,
    period_index,
    utc_date,
)
from linernotes.operators.intervals import sessionize_intervals
from linernotes.operators.ordering import SLICE_COLUMN, bigint_array, slice_by_quantiles
from linernotes.operators.relational import filter_by_keys
from linernotes.schemas import LIKE_DATE, Table
from linernotes.session import run_concurrently, materialize, materialize_and_measure
from linernotes.sources.store import Transaction
from linernotes.streaming.backfill import DEFAULT_BATCHES, backfill_events

MILESTONES = [10**power for power in range(1, 19)]
BURST_GAP = 5 * MICROS_PER_MINUTE
BURST_LIKES = 5

RUNNING_COUNT = Table(
    "track_running_count", {"track_id": "bigint", "likes": "bigint"}, key=("track_id",)
)
MILESTONE = Table(
    "like_milestone",
    {
        "track_id": "bigint",
        "milestone": "bigint",
        "event_id": "bigint",
        "reached_at": "timestamp",
    },
    key=("track_id", "milestone"),
)
BURST = Table(
    "like_burst",
    {
        "track_id": "bigint",
        "burst_start": "timestamp",
        "burst_end": "timestamp",
        "likes": "bigint",
    },
    key=("track_id", "burst_end"),
)
# Stores every session of closely spaced likes, since a late event can still turn a short session into a burst.
LIKE_CHAIN = Table("like_chain", BURST.columns, key=BURST.key, dated_by="burst_end")


def announce_milestones(draft: Transaction, events: DataFrame) -> None:
    """Append a milestone for each power of ten that a track's like count reaches. Batches must arrive in `event_id` order.

    Running counts per track and id slice identify the slices that cross a milestone; only their events are ranked.
    """
    sliced_events = slice_by_quantiles(events, "event_id")
    running_total = F.sum("added").over(
        Window.partitionBy("track_id").orderBy(SLICE_COLUMN)
    ) + F.coalesce("likes", F.lit(0))
    counts = sliced_events.groupBy("track_id", SLICE_COLUMN).agg(
        F.count("*").alias("added")
    )
    draft.prepare_for_batches(events.select("track_id"), RUNNING_COUNT)
    stored_counts = filter_by_keys(
        draft.read_for(RUNNING_COUNT, events), events, "track_id"
    )
    counts = materialize(
        counts.join(stored_counts, "track_id", "left").withColumn(
            "likes", running_total
        ),
        "counts",
    )

    prior_total = F.col("likes") - F.col("added")
    milestone_slices = counts.filter(
        F.exists(
            bigint_array(MILESTONES),
            lambda milestone: milestone.between(prior_total + 1, F.col("likes")),
        )
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("track_id", SLICE_COLUMN).orderBy("event_id")
    )
    ranked_events = sliced_events.join(
        milestone_slices, ["track_id", SLICE_COLUMN]
    ).withColumn("milestone", prior_total + rank_in_slice)
    milestone_events = ranked_events.filter(
        F.col("milestone").isin(MILESTONES)
    ).withColumnRenamed("created_at", "reached_at")
    run_concurrently(
        draft.spark,
        partial(draft.append, MILESTONE, milestone_events),
        partial(
            draft.upsert,
            RUNNING_COUNT,
            counts.groupBy("track_id").agg(F.max("likes").alias("likes")),
        ),
    )


def detect_bursts(draft: Transaction, events: DataFrame) -> None:
    """Merge a batch of events into each track's like sessions and update the burst table to match."""
    event_micros = F.unix_micros("created_at")
    buckets = events.groupBy(
        "track_id", period_index("created_at", BURST_GAP).alias("cell")
    ).agg(
        F.min(event_micros).alias("low"),
        F.max(event_micros).alias("high"),
        F.count("*").alias("likes"),
    )
    buckets, earliest_micros = materialize_and_measure(
        buckets.drop("cell"), "cells", F.min("low")
    )
    if earliest_micros is None:
        return
    cutoffs = buckets.groupBy("track_id").agg(
        F.timestamp_micros(F.min("low") - BURST_GAP).alias("reach")
    )
    draft.prepare_for_batches(buckets.select("track_id"), LIKE_CHAIN)
    # Sessions that ended more than `BURST_GAP` before their track's earliest event in the batch cannot be extended.
    recent_sessions = draft.read_for(LIKE_CHAIN, buckets).filter(
        F.col(LIKE_DATE) >= utc_date(timestamp_literal(earliest_micros - BURST_GAP))
    )
    reopened_sessions = recent_sessions.join(cutoffs, "track_id").filter(
        F.col("burst_end") >= F.col("reach")
    )
    stored_intervals = reopened_sessions.select(
        "track_id",
        F.unix_micros("burst_start").alias("low"),
        F.unix_micros("burst_end").alias("high"),
        "likes",
    )
    intervals = stored_intervals.withColumn("stored", F.lit(True)).unionByName(
        buckets.withColumn("stored", F.lit(False))
    )
    sessions = (
        sessionize_intervals(intervals, ["track_id"], BURST_GAP)
        .groupBy("track_id", "chain_no")
        .agg(
            F.timestamp_micros(F.min("low")).alias("burst_start"),
            F.timestamp_micros(F.max("high")).alias("burst_end"),
            F.sum("likes").alias("likes"),
            F.bool_and("stored").alias("untouched"),
            F.collect_list(F.when(F.col("stored"), F.timestamp_micros("high"))).alias(
                "old_ends"
            ),
        )
    )
    changed_sessions = materialize(sessions.filter(~F.col("untouched")), "chains")
    superseded_sessions = changed_sessions.withColumn(
        "burst_end", F.explode(F.array_remove("old_ends", F.col("burst_end")))
    )
    run_concurrently(
        draft.spark,
        partial(draft.upsert, LIKE_CHAIN, changed_sessions, superseded_sessions),
        partial(
            draft.upsert,
            BURST,
            changed_sessions.filter(F.col("likes") >= BURST_LIKES),
            superseded_sessions,
        ),
    )


def stream_like_milestones(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the like log and record the event at which each track reaches 10, 100, 1000 ... likes."""
    snapshot = backfill_events(
        spark, data_dir, output_dir, announce_milestones, RUNNING_COUNT, batches
    )
    return snapshot.read(MILESTONE)


def stream_like_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the like log and detect bursts: five or more likes of a track, with gaps of at most five minutes."""
    snapshot = backfill_events(
        spark, data_dir, output_dir, detect_bursts, LIKE_CHAIN, batches
    )
    return snapshot.read(BURST)
