"""Parquet data range-partitioned by id, so that looking up a few ids avoids a full scan::

    FOLDER/up_to_id=200000/part-....parquet

Partition pruning selects the files, and Parquet statistics select the pages within them.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Sequence
from functools import lru_cache, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.ordering import (
    bigint_array,
    bucket_index,
    quantile_boundaries,
)
from linernotes.sources.files import FileSystemClient

UP_TO_ID = "up_to_id"
# A folder is fully scanned unless its row count exceeds both thresholds: in total and per batch key.
SCAN_ROWS, ROWS_PER_BATCH_KEY = 20_000, 10
RANGE_ROWS = 200_000
RANGE_BYTES = 64 << 20
MAX_RANGES = 20_000
PAGE_ROWS = 1000
# More ids than this would touch most ranges anyway.
MAX_LISTED_IDS = 20_000

# A longer IN list is pushed down to Parquet only as a min/max range.
_IDS_PER_FILTER = 10
_MAX_FILTERS = 50
_MAX_ID = 2**63 - 1

IdsByColumn = dict[str, list[int]]


def should_use_range_pruning(rows: int, count_keys: Callable[[], int]) -> bool:
    """Return whether range pruning would let a batch skip most rows. `count_keys` is called only if needed."""
    return (
        rows > SCAN_ROWS
        and count_keys() <= MAX_LISTED_IDS
        and rows > ROWS_PER_BATCH_KEY * count_keys()
    )


def compute_range_count(rows: int, size: int) -> int:
    """Return the number of range partitions for the given row count and size in bytes."""
    return min(math.ceil(max(rows / RANGE_ROWS, size / RANGE_BYTES, 1)), MAX_RANGES)


def with_range_partition(rows: DataFrame, column: str, count: int) -> DataFrame:
    """Add the `UP_TO_ID` partition column. Boundaries are quantiles, so gaps in the ids do not cause skew."""
    boundaries = quantile_boundaries(rows, column, count)
    return rows.withColumn(
        UP_TO_ID, bigint_array([*boundaries, _MAX_ID])[bucket_index(column, boundaries)]
    )


def collect_distinct_ids(rows: DataFrame, columns: Sequence[str]) -> IdsByColumn | None:
    """Collect each column's distinct values, or return None if there are over `MAX_LISTED_IDS` distinct combinations."""
    distinct_rows = (
        rows.select(*columns).dropna().distinct().limit(MAX_LISTED_IDS + 1).toArrow()
    )
    return (
        None
        if len(distinct_rows) > MAX_LISTED_IDS
        else {name: sorted(set(distinct_rows[name].to_pylist())) for name in columns}
    )


def partitions(
    spark: SparkSession, folder: str, ids: Sequence[int] | None
) -> list[str]:
    """Return the paths of the partitions that may contain any of `ids`, or of all partitions if `ids` is None."""
    boundaries = _list_range_boundaries(spark, folder)
    indices = (
        range(len(boundaries))
        if ids is None
        else sorted({bisect_left(boundaries, id_value) for id_value in ids})
    )
    return [
        f"{folder}/{UP_TO_ID}={boundaries[index]}"
        for index in indices
        if index < len(boundaries)
    ]


def build_id_filter(ids: IdsByColumn) -> Column:
    """Build a filter for the given ids that can be pushed down to Parquet for page skipping."""

    def build_in_filter(column: str, values: list[int]) -> Column:
        chunk_size = max(_IDS_PER_FILTER, math.ceil(len(values) / _MAX_FILTERS))
        chunks = (
            values[start : start + chunk_size]
            for start in range(0, len(values), chunk_size)
        )
        predicates = (
            F.expr(f"{column} IN ({', '.join(f'{value}L' for value in chunk)})")
            for chunk in chunks
        )
        return reduce(or_, predicates, F.lit(False))

    return reduce(
        and_, (build_in_filter(column, values) for column, values in ids.items())
    )


@lru_cache(maxsize=256)
def _list_range_boundaries(spark: SparkSession, folder: str) -> list[int]:
    """List a folder's sorted range boundaries. Folders are immutable, so a stream can reuse the cached result."""
    parsed_names = (
        name.partition("=") for name in FileSystemClient(spark, folder).names(folder)
    )
    return sorted(
        int(boundary) for column, _, boundary in parsed_names if column == UP_TO_ID
    )
