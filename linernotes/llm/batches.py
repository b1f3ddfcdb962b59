"""Helpers for running Python functions over Arrow batches in size-limited chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Intermediate arrays need tens of bytes per character, so these limits keep per-task memory low.
MAX_BATCH_BYTES = 1 << 20
RUN_CHARACTERS = 1 << 19


def split_batch(
    batch: pa.RecordBatch, limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into ordered chunks of at most `limit` bytes. An oversized row is yielded as its own chunk."""
    if batch.nbytes <= limit or len(batch) <= 1:
        yield batch
    else:
        yield from split_batch(batch.slice(0, len(batch) // 2), limit)
        yield from split_batch(batch.slice(len(batch) // 2), limit)


def runs(length: int) -> Iterator[slice]:
    """Yield consecutive slices covering `length` characters, to bound intermediate array size for very large rows."""
    return (
        slice(start, min(start + RUN_CHARACTERS, length))
        for start in range(0, length, RUN_CHARACTERS)
    )


def apply_batch_udf(
    func: Callable[..., Sequence], return_type: str, *columns: Column
) -> Column:
    """Apply `func` as an Arrow UDF. It takes one list per column and returns one `return_type` value per row."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(index) for index in range(len(arrays))]
        )
        results = (
            func(*(column.to_pylist() for column in chunk.columns))
            for chunk in split_batch(batch)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter and projection that uses it.
    return F.arrow_udf(apply, spark_type).asNondeterministic()(*columns)


def apply_row_udf(func: Callable, return_type: str, *columns: Column) -> Column:
    """Like `apply_batch_udf`, but call `func` once per row."""
    return apply_batch_udf(
        lambda *values: list(map(func, *values)), return_type, *columns
    )


def encode_characters(
    text: str, encode_char: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Encode each code point as an integer, calling `encode_char` once per distinct character in each chunk."""
    encoded = np.empty(len(text), dtype)
    for chunk in runs(len(text)):
        code_points = np.frombuffer(text[chunk].encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        counts = np.bincount(code_points)
        distinct_code_points = np.flatnonzero(counts)
        lookup_table = np.zeros(len(counts), dtype)
        lookup_table[distinct_code_points] = [
            encode_char(chr(code_point)) for code_point in distinct_code_points
        ]
        encoded[chunk] = lookup_table.take(code_points)
    return encoded
