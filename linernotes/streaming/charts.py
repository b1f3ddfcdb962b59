"""Incrementally update charts from streaming like events. Late events update the windows they belong to.

A small batch reads only the counts for its own tracks or artists and dates, regardless of the total daily volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.clock import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    period_index,
    period_start,
)
from linernotes.operators.ordering import top_n_per_group
from linernotes.operators.relational import lookup, filter_by_keys
from linernotes.plans.likes.charts import chart_order
from linernotes.plans.requests.parameters import TOP_LIMIT
from linernotes.schemas import ARTIST, LIKE_DATE, TRACK, TRACK_ARTIST, Table
from linernotes.session import materialize
from linernotes.sources.store import Transaction, build_day_filter_from_rows
from linernotes.streaming.backfill import DEFAULT_BATCHES, backfill_events

WINDOW = MICROS_PER_HOUR
SLIDE = 5 * MICROS_PER_MINUTE
SLOTS_PER_WINDOW = WINDOW // SLIDE

# Append-only: each version stores its batch's like count delta per slot and track.
SLOT_LIKES = Table(
    "track_likes_slot",
    {
        "slot_start": "timestamp",
        "track_id": "bigint",
        "version": "bigint",
        "likes": "bigint",
    },
    key=("slot_start", "track_id", "version"),
    dated_by="slot_start",
    found_by="track_id",
)
ROLLING_CHART = Table(
    "rolling_chart",
    {
        "window_start": "timestamp",
        "rank_no": "int",
        "track_id": "bigint",
        "inc_count": "bigint",
        "title": "string",
    },
    key=("window_start", "rank_no"),
    dated_by="window_start",
)
ARTIST_HOUR = Table(
    "artist_likes_hourly",
    {
        "hour_start": "timestamp",
        "artist_id": "bigint",
        "artist_name": "string",
        "likes": "bigint",
        "last_like_at": "timestamp",
    },
    key=("hour_start", "artist_id"),
    dated_by="hour_start",
    found_by="artist_id",
)


def update_rolling_chart(draft: Transaction, events: DataFrame) -> None:
    """Update the chart of every sliding window affected by a batch.

    Counts never decrease, so a window's new top ten can only come from its previous top ten and the tracks
    in the batch. Only the batch's tracks are recounted, using five-minute aggregates rather than raw events.
    """
    slot_counts = events.groupBy(
        period_start("created_at", SLIDE).alias("slot_start"), "track_id"
    ).agg(
        F.lit(draft.version).cast("bigint").alias("version"),
        F.count("*").alias("likes"),
    )
    draft.prepare_for_batches(events.select("track_id"), TRACK, SLOT_LIKES)
    tracks = draft.read_for(TRACK, events).select("track_id", "title")
    draft.append(SLOT_LIKES, slot_counts.join(tracks, "track_id"))
    new_slots = draft.written(SLOT_LIKES)
    tracks = filter_by_keys(tracks, new_slots, "track_id")

    day_filter = build_day_filter_from_rows(new_slots, "slot_start", margin_days=1)
    window_counts = _recompute_window_counts(
        new_slots,
        draft.base.read_for(SLOT_LIKES, new_slots.select("track_id")).filter(
            day_filter
        ),
    )
    affected_windows = (
        new_slots.select("slot_start")
        .distinct()
        .select(_explode_window_starts("slot_start").alias("window_start"))
    )
    previous_top = (
        draft.read(ROLLING_CHART)
        .filter(day_filter)
        .join(affected_windows, "window_start", "left_semi")
    )
    batch_top = top_n_per_group(
        window_counts, ["window_start"], chart_order(), TOP_LIMIT.default
    ).join(tracks, "track_id")
    candidates = (
        batch_top.unionByName(previous_top, allowMissingColumns=True)
        .groupBy("window_start", "track_id")
        .agg(
            F.max("inc_count").alias("inc_count"),
            F.max_by("title", "inc_count").alias("title"),
        )
    )
    draft.upsert(
        ROLLING_CHART,
        top_n_per_group(candidates, ["window_start"], chart_order(), TOP_LIMIT.default),
    )


def update_artist_hours(draft: Transaction, events: DataFrame) -> None:
    """Add a batch to the hourly like counts per artist, pre-aggregating by track before the catalog join."""
    per_track = events.groupBy(
        period_start("created_at", MICROS_PER_HOUR).alias("hour_start"), "track_id"
    ).agg(F.count("*").alias("likes"), F.max("created_at").alias("last_like_at"))
    draft.prepare_for_batches(
        events.select("track_id"), TRACK, TRACK_ARTIST, ARTIST, ARTIST_HOUR
    )
    per_track = materialize(
        per_track.join(draft.read_for(TRACK, events).select("track_id"), "track_id"),
        "tracks",
    )
    per_track_artist = lookup(
        draft.read_for(TRACK_ARTIST, per_track), per_track, "track_id"
    )
    per_artist = (
        per_track_artist.groupBy(*ARTIST_HOUR.key)
        .agg(F.sum("likes").alias("likes"), F.max("last_like_at").alias("last_like_at"))
        .join(
            draft.read_for(ARTIST, per_track_artist).select("artist_id", "artist_name"),
            "artist_id",
        )
    )
    draft.accumulate(
        ARTIST_HOUR,
        materialize(per_artist, "hours"),
        artist_name=F.max,
        likes=F.sum,
        last_like_at=F.max,
    )


def stream_top_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the like log and return the top ten tracks per 60-minute window, sliding every five minutes."""
    snapshot = backfill_events(
        spark, data_dir, output_dir, update_rolling_chart, SLOT_LIKES, batches
    )
    return snapshot.read(ROLLING_CHART).drop(LIKE_DATE)


def stream_artist_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the like log and return like counts per artist and clock hour."""
    snapshot = backfill_events(
        spark, data_dir, output_dir, update_artist_hours, ARTIST_HOUR, batches
    )
    return snapshot.read(ARTIST_HOUR).drop(LIKE_DATE)


def _recompute_window_counts(
    new_slots: DataFrame, existing_slots: DataFrame
) -> DataFrame:
    """Return the total `inc_count` for each (window_start, track_id) that has new likes and could chart.

    All windows starting in the same clock hour are aggregated into one array per track. Most tracks have only
    one or two likes, so many share the same array. Only the lowest track ids among those ties can chart, so
    the rest are pruned before the arrays are exploded into one row per window.
    """

    def explode_start_hours(slots: DataFrame) -> DataFrame:
        hour = period_index("slot_start", WINDOW)
        return slots.withColumn("hour", F.explode(F.array(hour - 1, hour)))

    def sum_window_likes(first_slot: int) -> Column:
        in_window = (F.col("slot") - first_slot).between(0, SLOTS_PER_WINDOW - 1)
        return F.when(
            F.bool_or(in_window & F.col("fresh")),
            F.sum(F.when(in_window, F.col("likes"))),
        )

    new_by_hour = explode_start_hours(new_slots)
    existing_by_hour = filter_by_keys(
        explode_start_hours(existing_slots), new_by_hour, ["track_id", "hour"]
    )
    counts_by_hour = (
        new_by_hour.withColumn("fresh", F.lit(True))
        .unionByName(existing_by_hour.withColumn("fresh", F.lit(False)))
        .withColumn(
            "slot", period_index("slot_start", SLIDE) - F.col("hour") * SLOTS_PER_WINDOW
        )
        .groupBy("track_id", "hour")
        .agg(F.array(*map(sum_window_likes, range(SLOTS_PER_WINDOW))).alias("counts"))
    )
    candidates = top_n_per_group(
        counts_by_hour, ["hour", "counts"], ["track_id"], TOP_LIMIT.default
    )
    windows = candidates.select(
        "track_id", "hour", F.posexplode("counts").alias("slot", "inc_count")
    ).dropna()
    window_start = F.timestamp_micros(
        F.col("hour") * WINDOW + F.col("slot").cast("bigint") * SLIDE
    )
    return windows.select(window_start.alias("window_start"), "track_id", "inc_count")


def _explode_window_starts(slot_start: str) -> Column:
    """Explode a slot into the start times of all windows that contain it."""
    starts = (
        F.timestamp_micros(F.unix_micros(slot_start) - offset)
        for offset in range(0, WINDOW, SLIDE)
    )
    return F.explode(F.array(*starts))
