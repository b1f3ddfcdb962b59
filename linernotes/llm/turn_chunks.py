"""Split conversations into ordered chunks of turns, so that no task has to hold a long conversation in memory."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linernotes.llm.batches import split_batch
from linernotes.llm.tables import broadcast_if_small
from linernotes.operators.ordering import add_group_row_number
from linernotes.operators.relational import lookup
from linernotes.session import materialize, materialize_and_measure

# Number of chunk mappings composed in a single row.
SPAN_CHUNKS = 128
_DIGESTS_PER_BATCH = 10_000


class Chunks(NamedTuple):
    """DataFrames of (conv_id, zero-based chunk_no, chunks, turns), and the maximum chunk count per conversation.

    `whole` holds single-chunk conversations, which need no boundary reconciliation. `parts` holds all others.
    """

    whole: DataFrame
    parts: DataFrame
    longest: int


def chunk_conversations(rows: DataFrame, chunk_turns: int) -> Chunks:
    """Collect each conversation's rows into arrays of at most `chunk_turns`, sorted by the other columns, nulls first.

    Rows with a null `conv_id` are treated as one conversation.
    """
    if chunk_turns < 1:
        raise ValueError("a chunk holds at least one turn")
    fields = [name for name in rows.columns if name != "conv_id"]
    turns = F.sort_array(F.collect_list(F.struct(*fields))).alias("turns")
    chunk_counts = (
        rows.groupBy("conv_id")
        .agg(F.ceil(F.count("*") / chunk_turns).alias("chunks"))
        .where("chunks > 1")
    )
    chunk_counts, (n_multi_chunk, max_chunks) = materialize_and_measure(
        chunk_counts, "sizes", F.array(F.count("*"), F.max("chunks"))
    )
    chunk_counts = broadcast_if_small(chunk_counts, n_multi_chunk)

    single_chunk_df = (
        (lookup(rows, chunk_counts, "conv_id", "left_anti") if n_multi_chunk else rows)
        .groupBy("conv_id")
        .agg(turns)
    )
    single_chunk_df = single_chunk_df.selectExpr(
        "conv_id", "0L AS chunk_no", "1L AS chunks", "turns"
    )
    if not n_multi_chunk:
        return Chunks(single_chunk_df, single_chunk_df.limit(0), 1)
    # Salt the sort key so that a long run of identical rows can be split across partitions.
    salted = lookup(
        rows.withColumn("_salt", F.spark_partition_id()), chunk_counts, "conv_id"
    )
    numbered = add_group_row_number(salted, ["conv_id"], [*fields, "_salt"], "_place")
    chunk_no = F.expr(f"(_place - 1) DIV {chunk_turns}").alias("chunk_no")
    return Chunks(
        single_chunk_df,
        materialize(
            numbered.groupBy("conv_id", chunk_no, "chunks").agg(turns), "chunks"
        ),
        max_chunks,
    )


def hand_on(links: DataFrame, first: str, longest: int) -> DataFrame:
    """Propagate a value through each conversation's (conv_id, zero-based place, mapping) rows, starting with `first`.

    Returns (conv_id, place, received), where `received` is the input to that row's mapping. A missing key falls back
    to the mapping's entry for `first`. This is a parallel prefix scan: each span of adjacent mappings is composed into
    one mapping at the next level, so the work is distributed even within a conversation.
    """

    def apply_mapping(mapping: Column, value: Column) -> Column:
        return F.coalesce(F.try_element_at(mapping, value), mapping[first])

    def compose(acc: Column, mapping: Column) -> Column:
        return F.transform_values(acc, lambda _, value: apply_mapping(mapping, value))

    def append_next_value(values: Column, mapping: Column) -> Column:
        return F.array_append(values, apply_mapping(mapping, F.element_at(values, -1)))

    sorted_links = F.array_sort(
        F.collect_list(F.struct("place", "mapping")),
        lambda a, b: (a.place - b.place).cast("int"),
    )
    span = F.expr(f"place DIV {SPAN_CHUNKS}").alias("span")
    spans = links.groupBy("conv_id", span).agg(
        sorted_links["mapping"].alias("mappings")
    )
    n_steps = F.size("mappings") - 1
    if longest > SPAN_CHUNKS:
        composed = F.aggregate(
            F.slice("mappings", 2, n_steps), F.col("mappings")[0], compose
        )
        span_links = spans.select("conv_id", "span", composed).toDF(
            "conv_id", "place", "mapping"
        )
        span_inputs = hand_on(span_links, first, math.ceil(longest / SPAN_CHUNKS)).toDF(
            "conv_id", "span", "received"
        )
        spans = lookup(spans, span_inputs, ["conv_id", "span"])
    else:
        spans = spans.withColumn("received", F.lit(first))
    values = F.aggregate(
        F.slice("mappings", 1, n_steps), F.array("received"), append_next_value
    )
    exploded = spans.select(
        "conv_id", "span", F.posexplode(values).alias("nth", "received")
    )
    return exploded.select(
        "conv_id",
        (F.col("span") * SPAN_CHUNKS + F.col("nth")).alias("place"),
        "received",
    )


def sha256_by_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Column | str,
    text: Column,
    separator: str,
) -> DataFrame:
    """Compute a `sha256` column per group from its texts, sorted by `order` and joined by `separator`.

    SHA-256 cannot be parallelized, so each group is streamed through a single task without being held in memory.
    """
    texts = rows.select(
        *by,
        (F.col(order) if isinstance(order, str) else order).alias("_order"),
        text.alias("sha256"),
    )
    ordered = texts.repartition(*by).sortWithinPartitions(*by, "_order").drop("_order")
    schema = to_arrow_schema(ordered.schema)

    def hash_group(group: Iterable[tuple]) -> str:
        hasher = hashlib.sha256()
        for idx, row in enumerate(group):
            hasher.update((separator + row[-1] if idx else row[-1]).encode())
        return hasher.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (
            row
            for batch in batches
            for sub_batch in split_batch(batch)
            for row in zip(*sub_batch.to_pydict().values())
        )
        digests = (
            (*key, hash_group(group))
            for key, group in groupby(stream, lambda row: row[:-1])
        )
        while output_rows := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                [list(column) for column in zip(*output_rows)], schema=schema
            )

    return ordered.mapInArrow(hash_partition, ordered.schema)
