"""Helpers for joins, per-key aggregation and evaluating expensive columns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def lookup(
    rows: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose keys may be skewed, to `other` using null-safe equality.

    Adaptive query execution (AQE) splits a hot key across tasks only if both sides are shuffled solely for the join.
    It skips this when `other` is aggregated on the join key, or when the next step reuses the join's
    partitioning. Null-safe equality is hashed differently from the plain key, which prevents both cases.
    `other` is still broadcast if Spark measures it to be small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(other.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def filter_by_keys(
    stored: DataFrame, rows: DataFrame, on: str | Sequence[str], or_more: bool = False
) -> DataFrame:
    """Return the rows of `stored` whose key appears in `rows` (a left semi join).

    An outer join cannot broadcast its preserved side, so even a small batch would shuffle the entire stored
    table. Pre-filtering that table only scans it, and adds no extra shuffle of it if the batch is large.

    The filter costs a second pass over `rows` and saves nothing if both sides are too large to broadcast. Set
    `or_more` to return `stored` unfiltered in that case, if the next join ignores unmatched rows anyway.
    """
    keys = [on] if isinstance(on, str) else list(on)
    distinct_keys = rows.select(*keys).distinct()
    if or_more and not (_fits_broadcast(distinct_keys) or _fits_broadcast(stored)):
        return stored
    return stored.join(distinct_keys, keys, "left_semi")


def _fits_broadcast(rows: DataFrame) -> bool:
    """Check the broadcast threshold as Spark's join planner does, using file sizes without reading any rows."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key by `order`, along with any extra aggregates."""
    return _select_row_per_key(F.min_by, rows, key, order, extra_aggs)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Column | str, *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key by `order`, including its null values, along with any extra aggregates."""
    return _select_row_per_key(F.max_by, rows, key, order, extra_aggs)


def _select_row_per_key(
    agg_fn,
    rows: DataFrame,
    key: Sequence[str],
    order: Column | str,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    """Deduplicate by key with an aggregate rather than a window, so duplicates are combined before the shuffle."""
    values = F.struct(*(name for name in rows.columns if name not in key))
    deduped = rows.groupBy(*key).agg(agg_fn(values, order).alias("_row"), *extra_aggs)
    return deduped.select("*", "_row.*").drop("_row")


def set_fingerprint(column: str) -> Column:
    """Build an aggregate that fingerprints a set of distinct values without collecting them.

    The fingerprint consists of the set's size and 192 bits of order-independent hashes.
    """
    return F.array(
        F.count("*"), *(F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in range(3))
    )


def content_digest(rows: DataFrame) -> str:
    """Return a short, order-independent hash of the rows, which lets a restarted job identify its input."""
    summary = rows.agg(
        F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38, 0)"))
    ).first()
    return hashlib.sha256(f"{summary[0]} {summary[1]}".encode()).hexdigest()[:16]


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated only once per row.

    With `withColumn`, the optimizer inlines the expression into every filter that references it. A generator
    acts as a barrier to that optimization.
    """
    fields = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(fields)))


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a plain scan that has too few splits to use all cores. Call before expensive per-row work."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() <= cores else scan
