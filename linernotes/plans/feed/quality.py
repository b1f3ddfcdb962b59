"""Data quality reports on what a load would silently drop: unparsable values and overwritten versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.text import clean
from linernotes.operators.ordering import aggregate_preceding_rows, slice_by_quantiles
from linernotes.plans.feed.records import (
    parse_records,
    parse_keyed_records,
    normalize,
    read_feed,
)
from linernotes.session import materialize

VERSIONED_COLUMNS = (
    "title",
    "duration_ms",
    "genre",
    "emotion",
    "explicit",
    "popularity",
)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparsable and distinct values of each main field, per feed file."""

    def build_field_struct(
        name: str, value: Column, raw_value: Column | None = None
    ) -> Column:
        is_missing = (value if raw_value is None else raw_value).isNull()
        return F.struct(
            F.lit(name).alias("field_name"),
            is_missing.alias("missing"),
            value.cast("string").alias("value"),
        )

    fields = F.array(
        build_field_struct("title", clean("song")),
        build_field_struct(
            "release_date", F.col("release_date"), raw_value=clean("release_text")
        ),
        build_field_struct(
            "duration_ms", F.col("duration_ms"), raw_value=F.col("duration_str")
        ),
        # Lyrics make up most of a feed's bytes, so shuffle their hashes instead of the full text.
        build_field_struct("lyrics", F.sha2("lyrics", 256), raw_value=F.col("lyrics")),
        *(
            build_field_struct(name, F.col(name))
            for name in ("album_name", "genre", "emotion", "popularity")
        ),
    )
    field_values = normalize(parse_records(read_feed(spark, data_dir))).select(
        "file_no", F.inline(fields)
    )
    value_counts = field_values.groupBy(
        "file_no", "field_name", "missing", "value"
    ).agg(F.count("*").alias("records"))
    is_unparsable = ~F.col("missing") & F.col("value").isNull()
    return value_counts.groupBy("file_no", "field_name").agg(
        F.sum("records").alias("record_count"),
        F.sum(F.when(F.col("missing"), F.col("records")).otherwise(0)).alias(
            "missing_rows"
        ),
        F.sum(F.when(is_unparsable, F.col("records")).otherwise(0)).alias(
            "unparsed_rows"
        ),
        F.count("value").alias("distinct_values"),
    )


def track_overwrite_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each track in the feed; a load keeps only the latest version.

    A new version starts when a record's values differ from the previous record for the same track. The feed may
    be heavily skewed towards one track, so both change detection and version numbering run per `line_no` range.
    """
    versioned_values = F.struct(*VERSIONED_COLUMNS).alias("values")
    records = materialize(
        parse_keyed_records(read_feed(spark, data_dir)).select(
            "track_hash", "line_no", versioned_values
        ),
        "records",
    )
    window_kwargs = {"by": ["track_hash"], "order": ["line_no"]}

    bucketed_df = slice_by_quantiles(records, "line_no")
    lagged_df = aggregate_preceding_rows(
        bucketed_df,
        **window_kwargs,
        value=F.struct("line_no", "values"),
        name="prior",
        aggregate=F.max,
    )
    change_flag = (~F.col("prior.values").eqNullSafe(F.col("values"))).cast("int")
    flagged_df = materialize(
        lagged_df.withColumn("changed", change_flag).drop("prior"), "changes"
    )
    cumulative_df = aggregate_preceding_rows(
        flagged_df, **window_kwargs, value=F.col("changed"), name="earlier_changes"
    )
    version_no = (F.coalesce("earlier_changes", F.lit(0)) + F.col("changed")).cast(
        "int"
    )

    # Emit a version's first record twice, because it also marks the end of the previous version.
    closes_previous = F.explode(F.sequence(F.lit(0), F.col("changed"))).alias("closes")
    exploded_df = cumulative_df.select(
        "track_hash",
        "line_no",
        "values",
        version_no.alias("version_no"),
        closes_previous,
    )
    is_in_version = F.col("closes") == 0
    versions = exploded_df.groupBy(
        "track_hash", (F.col("version_no") - F.col("closes")).alias("version_no")
    ).agg(
        F.min("line_no").alias("from_line_no"),
        F.min(F.when(~is_in_version, F.col("line_no"))).alias("to_line_no"),
        F.count_if(is_in_version).alias("record_count"),
        F.min_by("values", "line_no").alias("values"),
    )
    return (
        versions.filter(F.col("version_no") > 0).select("*", "values.*").drop("values")
    )
