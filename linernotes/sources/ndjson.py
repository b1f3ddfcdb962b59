"""Parallel reads and writes of NDJSON delivery files that preserve line order.

A delivery file may be split into part files so that many tasks can write it. All files under a `file=NAME` directory
are treated as one logical file, ordered by path, and their lines are numbered consecutively.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.operators.ordering import (
    SLICE_COLUMN,
    aggregate_preceding_rows,
    slice_by_quantiles,
    slice_by_sorting,
)
from linernotes.session import materialize_and_measure, shuffle_partitions
from linernotes.sources.inbox import inbox_reader

# Split lines on line feeds only; JSON treats a carriage return as whitespace.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_PARTITION_DIR_PATTERN = "^(.*/file=[^/]*)/.*$"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Enough splits for 25 TB of input; their offsets take about 40 MB.
MAX_BROADCAST_SPLITS = 200_000
# Enough for 125 TB of input, at three numbers per split.
_MAX_BROADCAST_RUNS = 1_000_000


class NumberedLines(NamedTuple):
    """Numbered lines, plus the last line and file numbers for the next delivery to continue from."""

    lines: DataFrame
    last_line_no: int
    last_file_no: int


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory or glob, with their source `file_path` and `split_start`."""
    try:
        return _with_split_metadata(spark.read.options(**_TEXT_OPTIONS).text(path))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise FileNotFoundError(f"no feed at {path}") from error
        raise


def stream_lines(spark: SparkSession, folder: str, **limits: int | None) -> DataFrame:
    """Stream lines like `read_lines` as complete files arrive in `folder`. `limits` are passed to `inbox_reader`."""
    return _with_split_metadata(
        inbox_reader(spark, **limits).options(**_TEXT_OPTIONS).text(folder)
    )


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add a column that records the read order of the lines. Must be called before any shuffle or filter."""
    return lines.withColumn("_slot", F.monotonically_increasing_id())


def assign_line_numbers(
    ordered_lines: DataFrame, after_line_no: int = 0, after_file_no: int = 0
) -> NumberedLines:
    """Add a feed-wide `line_no`, a `file_no` and an `origin` ('path:line') to lines from `with_read_order`.

    Files are numbered in natural sort order of their paths (feed-2 before feed-10). The lines are materialized
    once, along with any columns derived after `with_read_order`, because a second scan might split the
    files differently. Only the per-split line counts are sorted and summed.
    """
    split_keys = ["file_path", "split_start"]
    lines, split_count = materialize_and_measure(
        ordered_lines, "lines", F.approx_count_distinct(F.xxhash64(*split_keys))
    )
    can_broadcast = split_count <= MAX_BROADCAST_SPLITS
    splits = lines.groupBy(*split_keys).agg(
        F.min("_slot").alias("_first"), F.count("*").alias("_size")
    )
    totals = F.array(
        *(F.coalesce(total, F.lit(0)) for total in (F.sum("_size"), F.max("_nth_file")))
    )
    splits, (line_count, file_count) = materialize_and_measure(
        _with_offsets(splits, can_broadcast), "splits", totals
    )

    line_in_split = F.col("_slot") - F.col("_first") + 1
    numbered = lines.join(
        F.broadcast(splits) if can_broadcast else splits, split_keys
    ).select(
        *(name for name in lines.columns if name not in (*split_keys, "_slot")),
        (after_file_no + F.col("_nth_file")).alias("file_no"),
        (after_line_no + F.col("_in_feed") + line_in_split).alias("line_no"),
        F.concat_ws(":", "_file", F.col("_in_file") + line_in_split).alias("origin"),
    )
    return NumberedLines(
        numbered, after_line_no + line_count, after_file_no + file_count
    )


def escaped_raw_line() -> Column:
    """Escape an archived `raw_line` so that it reads back as a single, equivalent line.

    Embedded line feeds become carriage returns. A leading byte order mark is prefixed with a space, because
    readers strip it at the start of a file.
    """
    line = F.replace("raw_line", F.lit("\n"), F.lit("\r"))
    return F.when(
        line.startswith(_BYTE_ORDER_MARK), F.concat(F.lit(" "), line)
    ).otherwise(line)


def write_lines(feed: DataFrame, folder: str) -> DataFrame:
    """Write a scan of an archived feed table to text files whose paths and lines are ordered by `line_no`.

    If the splits hold non-overlapping line ranges, as in an archive written in arrival order, the lines are not shuffled.
    Returns the per-line data that the files lose: `line_no`, `file_no` and, for escaped lines only, the original `raw_line`.
    """
    split_id = F.spark_partition_id().alias("split")
    line_ranges = (
        feed.groupBy(split_id)
        .agg(F.min("line_no").alias("place"), F.max("line_no").alias("last"))
        .coalesce(1)
    )
    line_ranges = line_ranges.withColumn(
        "overlaps", F.lag("last").over(Window.orderBy("place")) >= F.col("place")
    )
    broadcastable_and_disjoint = F.count("*").between(1, _MAX_BROADCAST_RUNS) & (
        F.count_if("overlaps") == 0
    )
    line_ranges, can_skip_shuffle = materialize_and_measure(
        line_ranges, "runs", broadcastable_and_disjoint
    )
    if can_skip_shuffle:
        in_range = F.col("line_no").between(F.col("place"), F.col("last"))
        range_start = F.when(in_range, F.col("place")).otherwise(
            F.raise_error("the feed's splits changed")
        )
        partitioned = (
            feed.select("*", split_id)
            .join(F.broadcast(line_ranges), "split", "left")
            .withColumn("place", _to_non_negative(range_start))
        )
    else:
        partitioned = _repartition_by_line_chunks(feed).withColumnRenamed(
            SLICE_COLUMN, "place"
        )

    raw_line = F.col("raw_line")
    observation = Observation()
    needs_escaping = raw_line.contains("\n") | raw_line.startswith(_BYTE_ORDER_MARK)
    lines = partitioned.sortWithinPartitions("place", "line_no").observe(
        observation, F.count_if(needs_escaping).alias("altered")
    )
    lines.select("place", escaped_raw_line()).write.partitionBy("place").text(
        folder, lineSep="\n"
    )
    # If no line was escaped, the optimizer prunes `raw_line` from the scan instead of reading it again.
    return feed.select(
        "line_no",
        "file_no",
        F.when(needs_escaping & (observation.get["altered"] > 0), raw_line).alias(
            "raw_line"
        ),
    )


def write_deliveries(feed: DataFrame, folder: str) -> None:
    """Restore an archived feed table to its original deliveries: one logical file per `file_no`, with paths in that order.

    Lines are sliced independently of file boundaries, so a large file is written as part files by many tasks.
    """
    partition_cols = {
        "place": _to_non_negative(F.col("file_no")),
        "file": F.col("file_no"),
        "part": F.col(SLICE_COLUMN),
    }
    lines = (
        _repartition_by_line_chunks(feed)
        .withColumns(partition_cols)
        .sortWithinPartitions(*partition_cols, "line_no")
    )
    lines.select(*partition_cols, escaped_raw_line()).write.partitionBy(
        *partition_cols
    ).text(folder, lineSep="\n")


def _repartition_by_line_chunks(feed: DataFrame) -> DataFrame:
    """Split the feed into equal chunks of consecutive lines and assign them to partitions round-robin."""
    return slice_by_quantiles(feed, "line_no").repartitionById(
        shuffle_partitions(feed.sparkSession), SLICE_COLUMN
    )


def _with_offsets(splits: DataFrame, single_partition: bool) -> DataFrame:
    """Add each split's logical file (`_file`), file number (`_nth_file`) and line offsets (`_in_file`, `_in_feed`)."""
    line_count = F.col("_size")
    is_first_split = (F.col("_in_file") == 0).cast("bigint")
    file_window = Window.partitionBy("_file").orderBy(
        _natural_sort_key("file_path"), "file_path", "split_start"
    )
    splits = (splits.coalesce(1) if single_partition else splits).withColumn(
        "_file", F.regexp_replace("file_path", _PARTITION_DIR_PATTERN, "$1")
    )
    splits = splits.withColumn(
        "_in_file", F.sum(line_count).over(file_window) - line_count
    )
    sort_keys = [_natural_sort_key("_file"), "_file", "_in_file"]
    prefix_sums = {"_in_feed": line_count, "_nth_file": is_first_split}
    if single_partition:
        preceding_window = Window.orderBy(*sort_keys).rowsBetween(
            Window.unboundedPreceding, -1
        )
        splits = splits.withColumns(
            {
                name: F.sum(value).over(preceding_window)
                for name, value in prefix_sums.items()
            }
        )
    else:
        splits = slice_by_sorting(splits, sort_keys)
        for name, value in prefix_sums.items():
            splits = aggregate_preceding_rows(splits, [], sort_keys, value, name)
    return splits.fillna(0, list(prefix_sums)).withColumn(
        "_nth_file", F.col("_nth_file") + is_first_split
    )


def _to_non_negative(number: Column) -> Column:
    """Shift a bigint into the non-negative range for use in paths, because natural sort order ignores signs."""
    return number.cast("decimal(20, 0)") - F.lit(-(2**63))


def _with_split_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("value").alias("raw_line"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
    )


def _natural_sort_key(path: str) -> Column:
    """Return the path with every number zero-padded to a fixed width."""
    return F.regexp_replace(
        F.regexp_replace(path, "[0-9]+", "0" * 20 + "$0"), "0*([0-9]{20,})", "$1"
    )
