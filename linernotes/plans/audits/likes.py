"""Reconciliation of like counters against the event log, and metrics on late-arriving events."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.functions.clock import MICROS_PER_MINUTE, max_timestamp_micros
from linernotes.operators.ordering import SLICE_COLUMN, bigint_array, slice_by_quantiles
from linernotes.plans.likes.events import is_at_or_after, read_all_events
from linernotes.schemas import LIKE_COUNTER, LIKE_DATE
from linernotes.sources.store import open_tables


def audit_like_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tracks whose like counter differs from their event count as of the latest update to any counter."""
    tables = open_tables(spark, data_dir)
    counters = tables.read(LIKE_COUNTER)
    events = read_all_events(tables)
    cutoff_micros = max_timestamp_micros(counters, "updated_at")
    events_to_cutoff = (
        events
        if cutoff_micros is None
        else events.filter(~is_at_or_after(cutoff_micros + 1))
    )
    event_counts = events_to_cutoff.groupBy("track_id").agg(
        F.count("*").alias("logged")
    )
    stored_likes = F.coalesce("like_count", F.lit(0))
    logged_likes = F.coalesce("logged", F.lit(0))
    finding = (
        F.when(F.col("like_count").isNull(), "missing_counter")
        .when(stored_likes > logged_likes, "too_high")
        .otherwise("too_low")
    )
    return (
        counters.join(event_counts, "track_id", "full")
        .filter(stored_likes != logged_likes)
        .select(
            "track_id",
            stored_likes.alias("stored_likes"),
            logged_likes.alias("logged_likes"),
            (stored_likes - logged_likes).alias("difference"),
            finding.alias("finding"),
        )
    )


def audit_like_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts and lateness of out-of-order events, to show what a watermark would drop.

    Lateness is measured against the running maximum of event time, in event id order. That maximum is
    computed within each slice of the id range, then combined with the maximum of all preceding slices.
    """
    events = read_all_events(open_tables(spark, data_dir))
    sliced = slice_by_quantiles(events, "event_id").withColumn(
        "micros", F.unix_micros("created_at")
    )
    # Each slice's upper bound is an existing event id, so only the last slice can be empty.
    slice_maxima = sorted(sliced.groupBy(SLICE_COLUMN).agg(F.max("micros")).collect())
    prefix_maxima = bigint_array(
        [None, *accumulate((slice_max for _, slice_max in slice_maxima), max)]
    )
    running_max = F.max("micros").over(
        Window.partitionBy(SLICE_COLUMN).orderBy("event_id")
    )
    lateness = F.col("late")
    return (
        sliced.withColumn(
            "late",
            F.greatest(running_max, F.get(prefix_maxima, SLICE_COLUMN))
            - F.col("micros"),
        )
        .groupBy(LIKE_DATE)
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(lateness > 0).alias("late_events"),
            F.count_if(lateness > 5 * MICROS_PER_MINUTE).alias("over_5m"),
            F.count_if(lateness > 60 * MICROS_PER_MINUTE).alias("over_60m"),
            F.max(lateness).alias("max_late_us"),
        )
    )
