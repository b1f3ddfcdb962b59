"""Jobs over the full like log: daily history, peak windows and archiving."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.functions.clock import MICROS_PER_MINUTE, period_index
from linernotes.operators.ordering import top_n_per_group
from linernotes.operators.relational import lookup
from linernotes.plans.likes.events import (
    resolve_now_micros,
    note_last_event_id,
    read_all_events,
    within,
)
from linernotes.plans.requests.parameters import WINDOW_MINUTES
from linernotes.schemas import LIKE_ARCHIVE, LIKE_DATE, LIKE_EVENT, Table
from linernotes.session import run_concurrently, materialize
from linernotes.sources.store import open_tables, open_output_store

DAILY_LIKES = Table(
    "track_likes_daily",
    {
        "track_id": "bigint",
        LIKE_DATE: "date",
        "likes": "bigint",
        "likes_so_far": "bigint",
        "previous_day_likes": "bigint",
    },
    key=(LIKE_DATE, "track_id"),
    divided_by=LIKE_DATE,
)


def daily_like_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each track's daily likes, with the running total and the previous day's likes."""
    events = read_all_events(open_tables(spark, data_dir))
    date_window = Window.partitionBy("track_id").orderBy(LIKE_DATE)
    is_consecutive_day = F.datediff(LIKE_DATE, F.lag(LIKE_DATE).over(date_window)) == 1
    history = (
        events.groupBy("track_id", LIKE_DATE)
        .agg(F.count("*").alias("likes"))
        .withColumns(
            {
                "likes_so_far": F.sum("likes").over(date_window),
                "previous_day_likes": F.when(
                    is_consecutive_day, F.lag("likes").over(date_window)
                ).otherwise(0),
            }
        )
    )
    txn = open_output_store(spark, output_dir).begin()
    txn.replace(DAILY_LIKES, history)
    return txn.commit().read(DAILY_LIKES)


def peak_like_windows(
    spark: SparkSession, data_dir: str, window_minutes: int = WINDOW_MINUTES.default
) -> DataFrame:
    """Return each track's peak like count in a sliding window, and the time it first reached that peak.

    The window spans `window_minutes`, inclusive at both ends. Events are pre-aggregated by track and minute.
    A window ending in minute m covers the minutes after m - `window_minutes` plus part of that boundary minute.
    If the boundary minute is empty, the count is highest at the last event of m. Individual events of the two
    minutes are examined only if the boundary minute is non-empty and m could still contain the peak.
    """
    WINDOW_MINUTES.check(window_minutes)
    events = read_all_events(open_tables(spark, data_dir))
    events = events.select(
        "track_id",
        "created_at",
        period_index("created_at", MICROS_PER_MINUTE).alias("minute"),
    )
    track_window = Window.partitionBy("track_id")
    minute_window = track_window.orderBy("minute")
    boundary_likes = F.sum("likes").over(
        minute_window.rangeBetween(-window_minutes, -window_minutes)
    )
    minute_counts = (
        events.groupBy("track_id", "minute")
        .agg(F.count("*").alias("likes"), F.max("created_at").alias("created_at"))
        .withColumns(
            {
                "rolling": F.sum("likes").over(
                    minute_window.rangeBetween(1 - window_minutes, 0)
                ),
                "border_likes": F.coalesce(boundary_likes, F.lit(0)),
            }
        )
        .withColumns(
            {
                "assured": F.max("rolling").over(track_window),
                "total_likes": F.sum("likes").over(track_window),
            }
        )
    )
    candidates = materialize(
        minute_counts.filter(
            F.col("rolling") + F.col("border_likes") >= F.col("assured")
        ),
        "minutes",
    )
    exact_minute_counts = candidates.filter(F.col("border_likes") == 0).select(
        "track_id", "total_likes", "created_at", "rolling"
    )
    per_event_counts = _rolling_counts_per_event(
        events, candidates.filter(F.col("border_likes") > 0), window_minutes
    )
    earliest_peak = F.min(F.struct(-F.col("rolling"), "created_at"))
    return (
        exact_minute_counts.unionByName(per_event_counts)
        .groupBy("track_id")
        .agg(
            F.max("rolling").alias("peak_likes"),
            earliest_peak["created_at"].alias("peak_at"),
            F.max("total_likes").alias("total_likes"),
        )
    )


def _rolling_counts_per_event(
    events: DataFrame, candidate_minutes: DataFrame, window_minutes: int
) -> DataFrame:
    """Compute the exact rolling count at each event in the candidate minutes using a sweep line.

    An event in the candidate minute increments the count. An event in the boundary minute decrements it one
    microsecond after the start of the window reaches that event.
    """
    source_minutes = candidate_minutes.select(
        "track_id",
        "total_likes",
        F.col("minute").alias("swept"),
        (F.col("rolling") + F.col("border_likes") - F.col("likes")).alias("at_start"),
        F.explode(F.array("minute", F.col("minute") - window_minutes)).alias("minute"),
    )
    enters_window = F.col("minute") == F.col("swept")
    change_micros = F.unix_micros("created_at") + F.when(enters_window, 0).otherwise(
        window_minutes * MICROS_PER_MINUTE + 1
    )
    changes = (
        lookup(events, source_minutes, ["track_id", "minute"])
        .groupBy(
            "track_id",
            "total_likes",
            "swept",
            "at_start",
            F.timestamp_micros(change_micros).alias("created_at"),
        )
        .agg(
            F.count_if(enters_window).alias("entered"),
            F.count_if(~enters_window).alias("left"),
        )
    )
    net_change = F.sum(F.col("entered") - F.col("left")).over(
        Window.partitionBy("track_id", "swept").orderBy("created_at")
    )
    counts = changes.withColumn("rolling", F.col("at_start") + net_change).filter(
        F.col("entered") > 0
    )
    return counts.select("track_id", "total_likes", "created_at", "rolling")


def trim_like_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime | None = None,
    keep_latest: int = 10,
) -> DataFrame:
    """Archive old events, and return the retained and archived event counts per track.

    The log retains events within the maximum chart window, plus each track's `keep_latest` most recent events.
    """
    txn = open_output_store(
        spark, output_dir, seed=open_tables(spark, data_dir)
    ).begin()
    events = txn.read(LIKE_EVENT)
    is_recent = within(resolve_now_micros(txn, now), WINDOW_MINUTES.highest)
    latest_events = top_n_per_group(
        events, ["track_id"], [F.desc("created_at"), F.desc("event_id")], keep_latest
    )
    retained_old_events = materialize(
        latest_events.filter(~is_recent).drop("rank_no"), "spared"
    )
    run_concurrently(
        spark,
        partial(note_last_event_id, txn),
        partial(
            txn.replace,
            LIKE_EVENT,
            events.filter(is_recent).unionByName(retained_old_events),
        ),
        partial(
            txn.append,
            LIKE_ARCHIVE,
            events.filter(~is_recent).join(
                retained_old_events, "event_id", "left_anti"
            ),
        ),
    )
    committed = txn.commit()

    oldest_event = F.min(F.struct("created_at", "event_id")).alias("oldest")
    retained_counts = (
        committed.read(LIKE_EVENT)
        .groupBy("track_id")
        .agg(F.count("*").alias("kept_events"), oldest_event)
    )
    archived_counts = (
        committed.read(LIKE_ARCHIVE)
        .groupBy("track_id")
        .agg(F.count("*").alias("archived_events"))
    )
    return (
        retained_counts.join(archived_counts, "track_id", "left")
        .fillna({"archived_events": 0})
        .select(
            "track_id",
            "kept_events",
            "archived_events",
            F.col("oldest.created_at").alias("oldest_kept_at"),
            F.col("oldest.event_id").alias("oldest_kept_event_id"),
        )
    )
