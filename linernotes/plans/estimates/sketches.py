"""Approximate aggregates from fixed-size sketches, built independently per task and merged without loss."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.text import label
from linernotes.plans.feed.records import parse_keyed_records, read_feed
from linernotes.plans.likes.events import read_all_events, with_likes
from linernotes.schemas import AUDIO_FEATURE, LIKE_DATE, TRACK, Table
from linernotes.sources.store import Snapshot, open_tables, open_output_store

# 2**14 HyperLogLog buckets: 16 KB per sketch and a standard error of 0.8 percent.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
MERGE_GROUPS = 512

DAILY_TRACK_SKETCH = Table(
    "liked_tracks_sketch",
    {LIKE_DATE: "date", "likes": "bigint", "sketch": "binary"},
    key=(LIKE_DATE,),
)


def approx_heavy_tracks(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Return the heavy hitters: every track with over 1 / `one_in` of all likes, and none with under half that share.

    A frequent-items sketch with 20 * `one_in` counters has an error below a quarter of that share regardless of
    row order, so a threshold at three quarters satisfies both guarantees. Only sketches are shuffled.
    """
    events = read_all_events(open_tables(spark, data_dir))
    max_items_tracked = F.lit(20 * one_in)
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("track_id"), max_items_tracked
    )
    partial_sketches = events.groupBy(_merge_group()).agg(
        sketch.alias("sketch"), F.count("*").alias("likes")
    )
    # Group by a constant so that an empty event log yields no rows rather than an untyped sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("likes").alias("total_likes"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(2 * one_in))
    candidates = merged_sketch.select(F.inline(top_k), "total_likes")
    heavy_hitters = candidates.filter(
        F.col("count") >= F.col("total_likes") * (0.75 / one_in)
    )
    return heavy_hitters.toDF("track_id", "est_likes", "total_likes")


def approx_distinct_liked_tracks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish daily HyperLogLog sketches and estimate the distinct liked tracks per day and trailing week."""
    events = read_all_events(open_tables(spark, data_dir))
    aggregates = [
        F.count("*").alias("likes"),
        F.hll_sketch_agg("track_id", HLL_BITS).alias("sketch"),
    ]
    draft = open_output_store(spark, output_dir).begin()
    draft.replace(DAILY_TRACK_SKETCH, events.groupBy(LIKE_DATE).agg(*aggregates))
    daily_sketches = draft.commit().read(DAILY_TRACK_SKETCH)

    exploded_sketches = daily_sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("days_later") == 0
    estimates = exploded_sketches.groupBy(
        F.date_add(LIKE_DATE, "days_later").alias(LIKE_DATE)
    ).agg(
        F.max(F.when(is_same_day, F.col("likes"))).alias("likes"),
        F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
            "est_day_tracks"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_week_tracks"),
    )
    return estimates.dropna(subset="likes")


def distinct_liked_tracks_between(
    tables: Snapshot, start_date: date, end_date: date
) -> int:
    """Estimate the number of distinct tracks liked in an inclusive date range, using only the published sketches."""
    daily_sketches = tables.read(DAILY_TRACK_SKETCH).filter(
        F.col(LIKE_DATE).between(start_date, end_date)
    )
    return daily_sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[
        0
    ]


def approx_feed_entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct artists, albums and tracks in a feed, to size a load before running it."""
    records = parse_keyed_records(read_feed(spark, data_dir))
    name_keys = F.posexplode_outer("credits.name_key").alias("place", "name_key")
    credits = records.select("album_key", "track_hash", name_keys)
    is_first_row_of_record = F.coalesce("place", F.lit(0)) == 0
    entity_keys = {
        "artist": F.col("name_key"),
        "album": F.when(is_first_row_of_record, F.col("album_key")),
        "track": F.when(is_first_row_of_record, F.col("track_hash")),
    }
    # Append a suffix because the sketch ignores empty strings and '' is a valid key.
    partial_sketches = credits.groupBy(_merge_group()).agg(
        *(
            F.hll_sketch_agg(F.concat(key, F.lit("|")), HLL_BITS).alias(entity)
            for entity, key in entity_keys.items()
        ),
        *(
            F.count(key).alias(f"{entity}_mentions")
            for entity, key in entity_keys.items()
        ),
    )
    entity_counts = (
        F.struct(
            F.lit(entity).alias("entity"),
            F.coalesce(F.sum(f"{entity}_mentions"), F.lit(0)).alias("mentions"),
            F.hll_sketch_estimate(F.hll_union_agg(entity)).alias("est_distinct"),
        )
        for entity in entity_keys
    )
    return partial_sketches.agg(F.array(*entity_counts).alias("counts")).select(
        F.inline("counts")
    )


def approx_track_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of track duration, popularity, tempo and likes per genre."""
    tables = open_tables(spark, data_dir)
    tracks = with_likes(tables.read(TRACK), tables).join(
        tables.read(AUDIO_FEATURE), "track_id", "left"
    )
    unpivoted_df = tracks.withColumn("genre_label", label("genre", "(none)")).unpivot(
        "genre_label",
        ["duration_ms", "popularity", "tempo", "likes"],
        "measure_name",
        "value",
    )
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "value", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        unpivoted_df.dropna(subset="value")
        .groupBy("genre_label", "measure_name")
        .agg(
            F.count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def _merge_group() -> Column:
    """Return a grouping key for two-stage aggregation, so no single task merges all the sketches of a large scan."""
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")
