"""Approximate nearest neighbour search over low-dimensional points with small integer coordinates.

Nearby points are usually close on a Z-order curve, and points separated on one curve tend to stay close on
another with a shifted origin (Zhang, Li and Jestes, 2012). Points are therefore sorted along several curves
and split into equal-sized blocks, with an exact search inside each block. Blocks adapt to the point density
automatically, and the cost is linear in the number of points.
"""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.clock import floor_div
from linernotes.operators.ordering import (
    bigint_array,
    add_global_row_number,
    top_n_per_group,
)
from linernotes.operators.relational import lookup

# Coordinates and shifts are each below 128, so their sum fits in a byte, and seven such bytes fit in a bigint.
_RANGE = 128
_BITS = 8
MAX_DIMENSIONS = 7


def nearest_neighbors(
    points: DataFrame,
    id_column: str,
    coordinates: list[str],
    k: int,
    curves: int = 8,
    block_size: int = 512,
) -> DataFrame:
    """Return `k` approximate neighbours per point as `neighbor_id`, with `rank_no` and the exact `squared_distance`."""
    if len(coordinates) > MAX_DIMENSIONS or block_size <= k:
        raise ValueError(
            f"need at most {MAX_DIMENSIONS} coordinates and blocks of more than k points"
        )
    # Pack each point into one bigint, a byte per coordinate, which is far cheaper to sort than an array.
    point = sum(
        F.shiftleft(F.col(name).cast("bigint"), _BITS * axis)
        for axis, name in enumerate(coordinates)
    )
    packed = points.select(F.col(id_column).alias("id"), point.alias("point"))
    # Ties are broken by lowest id, so only the first k + 1 of a set of identical points can be neighbours.
    eligible = top_n_per_group(packed, ["point"], ["id"], k + 1)
    replicated = eligible.select(
        "id", "point", F.explode(F.sequence(F.lit(0), F.lit(curves - 1))).alias("curve")
    )
    keyed = replicated.withColumn("code", _z_order_key(len(coordinates), curves))
    numbered, num_rows = add_global_row_number(keyed, ["code", "id"], "place")

    # The last block of each curve absorbs the remainder, so that every block has enough candidates.
    per_curve = max(num_rows // curves, 1)
    block = F.least(
        floor_div((F.col("place") - 1) % per_curve, block_size),
        F.lit(max(per_curve // block_size - 1, 0)),
    )
    blocks = numbered.select("curve", block.alias("block"), "id", "point").groupBy(
        "curve", "block"
    )
    schema = "point bigint, found array<struct<squared_distance: bigint, neighbor_id: bigint>>"
    block_results = blocks.applyInArrow(_make_block_search(k + 1), schema)
    candidates = F.sort_array(F.array_distinct(F.flatten(F.collect_set("found"))))
    nearest = block_results.groupBy("point").agg(
        F.slice(candidates, 1, k + 1).alias("nearest")
    )

    neighbors = F.slice(
        F.filter("nearest", lambda candidate: candidate.neighbor_id != F.col("id")),
        1,
        k,
    )
    ranked = lookup(packed, nearest, "point").select(
        "id", F.posexplode(neighbors).alias("place", "other")
    )
    rank_no = (F.col("place") + 1).alias("rank_no")
    return ranked.select(
        F.col("id").alias(id_column),
        rank_no,
        "other.neighbor_id",
        "other.squared_distance",
    )


def _z_order_key(dimensions: int, curves: int) -> Column:
    """Build a sort key with the `curve` number in the high bits and the Morton code of `point` in the low bits.

    Each curve has its own random origin and axis order, generated once from a fixed seed.
    """
    axis_codes = []
    for curve in range(curves):
        rng = random.Random(curve)
        for bit_offset in rng.sample(range(dimensions), dimensions):
            shift = rng.randrange(_RANGE)
            axis_codes += [
                _spread_bits(value + shift, dimensions) << bit_offset
                for value in range(_RANGE)
            ]
    lookup_table = bigint_array(axis_codes)
    curve = F.col("curve")
    code = F.shiftleft(curve.cast("bigint"), _BITS * dimensions)
    for axis in range(dimensions):
        value = F.shiftright("point", _BITS * axis).bitwiseAND(_RANGE - 1).cast("int")
        code += lookup_table[(curve * dimensions + axis) * _RANGE + value]
    return code


def _spread_bits(value: int, stride: int) -> int:
    return sum((value >> bit & 1) << (bit * stride) for bit in range(_BITS))


def _make_block_search(max_neighbors: int):
    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        size = block.num_rows
        k = min(max_neighbors, block.num_rows)
        points = (
            block["point"]
            .to_numpy()
            .view(np.uint8)
            .reshape(size, -1)
            .astype(np.float64)
        )
        squared_norms = (points**2).sum(axis=1)
        # A single sort key orders each row's candidates by distance, then id; float64 represents it exactly.
        keys = points @ (-2.0 * size * points.T)
        keys += squared_norms * size + np.arange(size)
        keys.partition(k - 1, axis=1)
        top_keys = np.sort(keys[:, :k]) + size * squared_norms[:, None]
        distances, neighbor_indices = np.divmod(top_keys.astype(np.int64).ravel(), size)
        fields = {
            "squared_distance": distances,
            "neighbor_id": block["id"].to_numpy()[neighbor_indices],
        }
        candidates = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        offsets = np.arange(size + 1, dtype=np.int32) * k
        return pa.table(
            {
                "point": block["point"],
                "found": pa.ListArray.from_arrays(offsets, candidates),
            }
        )

    return search_block
