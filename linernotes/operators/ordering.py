"""Row numbers and running aggregates that never send a whole table or group to a single task.

A regular window processes all rows of a group in one task. These operators range-partition the rows into
slices, compute within each slice, and combine the results using one summary row per slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.operators.relational import lookup
from linernotes.session import materialize, shuffle_partitions

SLICE_COLUMN = "slice_no"

# Slice boundaries are estimated from a sample. They only affect which task processes a row, never the result.
_MIN_SAMPLE_SIZE = 10_000
_SAMPLES_PER_SLICE = 50

Order = Sequence[Column | str]


class NumberedRows(NamedTuple):
    """Numbered rows and the last row number assigned."""

    rows: DataFrame
    last: int


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Order, limit: int, name: str = "rank_no"
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(name, row_number).filter(F.col(name) <= limit)


def add_global_row_number(
    df: DataFrame, order: Order, name: str, after: int = 0, only: Column | None = None
) -> NumberedRows:
    """Add consecutive row numbers starting at `after + 1`. `order` must have no ties.

    Rows where `only` is false are kept with a null row number. Collects one count per slice to the driver.
    """
    only = F.lit(True) if only is None else only
    slices = _materialize_range_slices(df, [only, *order])
    extents = {
        row[SLICE_COLUMN]: row
        for row in _slice_extents(slices.filter(only), []).collect()
    }
    offsets, last = [], after
    for slice_no in range(max(extents, default=0) + 1):
        extent = extents.get(slice_no, {"_first": 0, "_size": 0})
        offsets.append(last + 1 - extent["_first"])
        last += extent["_size"]
    row_number = F.when(
        only, F.col("_slot") + bigint_array(offsets)[F.col(SLICE_COLUMN)]
    )
    return NumberedRows(
        slices.withColumn(name, row_number).drop(SLICE_COLUMN, "_slot"), last
    )


def add_group_row_number(
    df: DataFrame, by: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add row numbers within each group, starting at 1. `order` must have no ties."""
    slices = _materialize_range_slices(df, [*by, *order])
    running_count = F.sum("_size").over(Window.partitionBy(*by).orderBy(SLICE_COLUMN))
    offset = running_count - F.col("_size") + 1 - F.col("_first")
    offsets = _slice_extents(slices, by).select(
        *by, SLICE_COLUMN, offset.alias("_shift")
    )
    numbered = lookup(slices, offsets, [*by, SLICE_COLUMN]).withColumn(
        name, F.col("_slot") + F.col("_shift")
    )
    return numbered.drop(SLICE_COLUMN, "_slot", "_shift")


def slice_by_sorting(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition rows into similar-sized slices by any sort order, adding a `slice_no` that increases with it."""
    return _materialize_range_slices(df, order).drop("_slot")


def slice_by_quantiles(df: DataFrame, column: str) -> DataFrame:
    """Bucket rows into similar-sized slices by a column of distinct integers, adding an increasing `slice_no`.

    Reads only that column and does not shuffle the rows, which suits large stored tables.
    """
    boundaries = quantile_boundaries(df, column, get_slice_count(df.sparkSession))
    return df.withColumn(SLICE_COLUMN, bucket_index(column, boundaries))


def bucket_index(column: str, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` that are less than the column's value, using binary search."""
    steps = bigint_array(
        1 << bit for bit in reversed(range(len(boundaries).bit_length()))
    )

    def bisect(index: Column, step: Column) -> Column:
        boundary = F.get(bigint_array(boundaries), (index + step - 1).cast("int"))
        return F.when(boundary < F.col(column), index + step).otherwise(index)

    return F.aggregate(steps, F.lit(0).cast("bigint"), bisect).cast("int")


def aggregate_preceding_rows(
    sliced: DataFrame,
    by: Sequence[str],
    order: Order,
    value: Column,
    name: str,
    aggregate: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add the running sum, minimum or maximum of `value` over the group's preceding rows, or null if there are none.

    `sliced` is read twice and must have a `slice_no` that increases with `order` within each group.
    """
    frame = (Window.unboundedPreceding, -1)
    preceding_slices = Window.partitionBy(*by).orderBy(SLICE_COLUMN).rowsBetween(*frame)
    data_rows = sliced.withColumns({"_value": value, "_is_row": F.lit(True)})
    totals = data_rows.groupBy(*by, SLICE_COLUMN).agg(
        aggregate("_value").alias("_value")
    )
    seed_rows = totals.withColumns(
        {"_value": aggregate("_value").over(preceding_slices), "_is_row": F.lit(False)}
    )
    # Seed each slice with an extra row that sorts first and holds the aggregate of all preceding slices.
    combined = data_rows.unionByName(
        seed_rows.dropna(subset="_value"), allowMissingColumns=True
    )
    preceding_rows = (
        Window.partitionBy(*by, SLICE_COLUMN)
        .orderBy("_is_row", *order)
        .rowsBetween(*frame)
    )
    return (
        combined.withColumn(name, aggregate("_value").over(preceding_rows))
        .filter("_is_row")
        .drop("_value", "_is_row")
    )


def get_slice_count(spark: SparkSession) -> int:
    """Return the slice count: several per shuffle partition, so that hash partitioning distributes them evenly."""
    return 4 * shuffle_partitions(spark)


def quantile_boundaries(df: DataFrame, column: str, num_buckets: int) -> list[int]:
    """Return up to `num_buckets - 1` ascending values that split an integer column into similar-sized buckets."""
    if num_buckets < 2:
        return []
    sample_size = max(_MIN_SAMPLE_SIZE, _SAMPLES_PER_SLICE * num_buckets)
    sample = df.select(column).sample(
        min(1.0, sample_size / max(df.count(), 1)), seed=0
    )
    quantiles = F.expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )
    boundaries = sample.agg(
        F.percentile_approx(column, quantiles, sample_size // 5)
    ).first()[0]
    return sorted(set(boundaries or []))


def bigint_array(values: Iterable[int | None]) -> Column:
    """Build an array literal that is constant-folded from one string; `F.lit` makes a JVM call per element."""
    items = [str(value) for value in values]
    return F.slice(F.split(F.lit(",".join(items)), ","), 1, len(items)).try_cast(
        "array<bigint>"
    )


def _materialize_range_slices(df: DataFrame, order: Order) -> DataFrame:
    """Sort rows into slices and materialize them, so all readers see the same sampled range boundaries."""
    slice_columns = {
        SLICE_COLUMN: F.spark_partition_id(),
        "_slot": F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(slice_columns), "sorted")


def _slice_extents(slices: DataFrame, by: Sequence[str]) -> DataFrame:
    return slices.groupBy(*by, SLICE_COLUMN).agg(
        F.min("_slot").alias("_first"), F.count("*").alias("_size")
    )
