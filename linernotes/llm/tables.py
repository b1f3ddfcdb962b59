"""Helpers for reading corpus tables, deriving row keys, and taking bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SAMPLING_HASH_BITS = 62
MAX_BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sanitize_text(column: Column | str) -> Column:
    """Replace null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def document_key() -> Column:
    """Return a non-null key that identifies a document by its `doc_id` and a hash of its `text`."""
    return F.concat_ws(
        ":",
        F.col("doc_id").cast("string"),
        F.xxhash64(sanitize_text("text")).cast("string"),
    )


def content_hash(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, usable as an identifier and as a deterministic sort key."""
    return F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), *columns)) for seed in (0, 1))
    )


def draw(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic, seeded hash of the columns in the range [0, 2 ** `SAMPLING_HASH_BITS`)."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *columns), 64 - SAMPLING_HASH_BITS
    )


def broadcast_if_small(narrow_df: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint if the measured row `count` is small enough. Assumes rows of a few dozen bytes."""
    return F.broadcast(narrow_df) if count <= MAX_BROADCAST_ROWS else narrow_df


def bounded_sample(
    rows: DataFrame, limit: int, seed: int = 0, total: int | None = None
) -> DataFrame:
    """Deterministically sample at most `limit` distinct rows, selected and ordered by a hash of their values.

    Rows are filtered map-side, so only about `limit` of them are shuffled. Pass `total` to avoid a count.
    """
    total = rows.count() if total is None else total
    fraction = min(1.0, (1.2 * limit + 50) / max(total, 1))
    hashed = rows.select(F.struct("*").alias("row")).withColumn(
        "draw", draw(seed, "row")
    )
    sampled = hashed.filter(
        F.col("draw") <= int(fraction * 2**SAMPLING_HASH_BITS)
    ).distinct()
    return sampled.orderBy("draw").limit(limit).select("row.*")
