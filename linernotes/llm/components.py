"""Group duplicates by computing the connected components of an edge list.

Each iteration connects every node to its smallest neighbour, shortcuts to the grandparent (Liu and Tarjan, 2019),
and then contracts the edges within each partition. The edge count never grows, and high-degree nodes only appear
in joins and aggregations, which Spark can split across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.relational import lookup
from linernotes.session import (
    materialize,
    materialize_and_measure,
    scratch_path,
    workspace,
)

# Target number of edges per task, and the limit on how many a task buffers. Larger values need fewer iterations.
_LINKS_AT_ONCE = 500_000


def label_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each node with the minimum `node` (`root`) and `first_id` (`component_id`) in its connected component.

    `node` must be a unique long. `links` has two columns of node ids; edges are undirected and may be duplicated.
    """
    spark = nodes.sparkSession
    output_dir = scratch_path(spark, "components")
    with workspace(spark):
        nodes_with_root = nodes.join(_compute_roots(links), "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        nodes_with_root = materialize(nodes_with_root, "nodes", output_dir)
    component_ids = nodes_with_root.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return lookup(nodes_with_root, component_ids, "root")


def find_component_roots(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of an edge list and the minimum node in each one's connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _compute_roots(links: DataFrame) -> DataFrame:
    """Return (node, root) for every non-root node with an edge. The root is the component's minimum node."""
    links = links.toDF("src", "dst").withColumn("moved", F.lit(True))
    links, link_count = materialize_and_measure(links, "links", F.count("*"))
    while True:
        coalesced = links.coalesce(1 + link_count // _LINKS_AT_ONCE)
        contracted = coalesced.mapInArrow(
            _contract_partition, "node long, lower long, moved boolean"
        )
        forest, (link_count, changed_count) = materialize_and_measure(
            contracted, "links", F.array(F.count("*"), F.count_if("moved"))
        )
        parents = forest.groupBy("node").agg(F.min("lower").alias("parent"))
        if not changed_count:
            return parents.toDF("node", "root")
        with_ancestors = lookup(
            lookup(forest, parents, "node"),
            parents.toDF("lower", "above"),
            "lower",
            "left",
        )
        is_parent_edge = F.col("lower") == F.col("parent")
        links = with_ancestors.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("src"),
            F.coalesce("above", "lower").alias("dst"),
            (~is_parent_edge | F.isnotnull("above")).alias("moved"),
        )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= _LINKS_AT_ONCE:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, row_count = [], 0
    if buffer:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(links: pa.Table) -> pa.RecordBatch:
    nodes, roots = find_component_roots(
        links["src"].to_numpy(), links["dst"].to_numpy()
    )
    is_leaf = nodes != roots
    changed = np.full(is_leaf.sum(), links["moved"].to_numpy().any())
    return pa.record_batch(
        {"node": nodes[is_leaf], "lower": roots[is_leaf], "moved": changed}
    )
