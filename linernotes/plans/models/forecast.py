"""Next-day like forecasts per track."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.clock import MICROS_PER_DAY, period_index
from linernotes.plans.likes.events import resolve_now_micros, read_all_events
from linernotes.schemas import TRACK
from linernotes.session import materialize_and_measure
from linernotes.sources.store import open_tables

log = logging.getLogger(__name__)

# Candidate lookback windows for the median, and the number of past days they are backtested on.
LOOKBACK_DAYS = (28, 14, 7, 3, 1)
BACKTEST_DAYS = 3


def forecast_daily_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast likes for the log's last day from the preceding days, and return them with the actual counts.

    The forecast is the median of the track's recent daily likes, which minimises absolute error and is robust
    to spikes. The lookback window is selected by backtesting on the days before the last.
    """
    snapshot = open_tables(spark, data_dir)
    events = read_all_events(snapshot)
    days_ago = resolve_now_micros(snapshot) // MICROS_PER_DAY - period_index(
        "created_at", MICROS_PER_DAY
    )
    daily_counts = [
        F.count_if(F.col("days_ago") == day)
        for day in range(max(LOOKBACK_DAYS) + BACKTEST_DAYS + 1)
    ]
    series = (
        events.withColumn("days_ago", days_ago)
        .groupBy("track_id")
        .agg(F.array(*daily_counts).alias("likes"), F.max("days_ago").alias("age"))
        .filter(F.col("age") > 0)
        .join(snapshot.read(TRACK), "track_id", "left_semi")
    )
    series, history_days = materialize_and_measure(
        series, "series", F.coalesce(F.max("age"), F.lit(1))
    )

    def forecast(day: int, lookback: int) -> Column:
        window_size = min(lookback, history_days - day)
        sorted_likes = F.sort_array(F.slice("likes", day + 2, window_size))
        return (
            sorted_likes[(window_size - 1) // 2] + sorted_likes[window_size // 2]
        ) / 2

    def compute_backtest_error(lookback: int) -> Column:
        days = range(1, min(BACKTEST_DAYS, history_days - 1) + 1)
        return F.sum(
            sum(
                (F.abs(forecast(day, lookback) - F.col("likes")[day]) for day in days),
                F.lit(0),
            )
        )

    errors = dict(
        zip(
            LOOKBACK_DAYS,
            series.agg(*map(compute_backtest_error, LOOKBACK_DAYS)).first(),
        )
    )
    best_lookback = min(LOOKBACK_DAYS, key=lambda lookback: errors[lookback] or 0)
    log.info(
        "forecasting from the last %d days; absolute errors on trial: %s",
        best_lookback,
        errors,
    )
    return series.select(
        "track_id",
        F.col("likes")[1].alias("previous_day_likes"),
        F.col("likes")[0].alias("actual_likes"),
        forecast(0, best_lookback).alias("forecast_likes"),
    )
