"""Connected components by iterative graph contraction.

Each iteration shrinks the graph by a constant fraction, so the number of iterations is logarithmic in its size
and does not grow with its diameter. Random choices are derived from hashes, so the output is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.relational import lookup
from linernotes.session import materialize, materialize_and_measure


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with `part_id`, the lowest node connected to it by `edges` (src, dst), and `part_size`.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each iteration draws a new random ordering and
    relabels every node with the minimum of itself and its neighbours in that ordering.
    """
    edges = edges.select("src", "dst").union(edges.select("dst", "src"))
    mappings: list[DataFrame] = []

    def random_sort_key(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(len(mappings)), node_col).alias("draw"),
            F.col(node_col).alias("node"),
        )

    while True:
        non_loop_edges = edges.filter(F.col("src") != F.col("dst")).distinct()
        edges, edge_count = materialize_and_measure(
            non_loop_edges, "edges", F.count("*")
        )
        if not edge_count:
            return _resolve_components(nodes, mappings)
        representative = F.least(F.min(random_sort_key("dst")), random_sort_key("src"))[
            "node"
        ]
        mappings.append(
            materialize(
                edges.groupBy("src").agg(representative).toDF("node", "target"), "moves"
            )
        )
        edges = _relabel_edges(edges, mappings[-1])


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return _relabel_nodes(_relabel_nodes(edges, "src", mapping), "dst", mapping)


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their targets in `mapping`, leaving unmapped nodes unchanged."""
    joined = lookup(df, mapping.toDF(column, "_moved"), column, "left")
    return joined.withColumn(column, F.coalesce("_moved", column)).drop("_moved")


def _resolve_components(nodes: DataFrame, mappings: list[DataFrame]) -> DataFrame:
    labelled = nodes.withColumn("_label", F.col("node"))
    for mapping in mappings:
        labelled = _relabel_nodes(labelled, "_label", mapping)
    labelled = materialize(labelled, "labels")
    components = labelled.groupBy("_label").agg(
        F.min("node").alias("part_id"), F.count("*").alias("part_size")
    )
    return lookup(labelled, components, "_label").drop("_label")
