"""Find near-duplicate embeddings using range search over a robust-pruned flat graph.

1. Identical vectors are deduplicated into one node. Each node is a member of its primary and secondary cluster,
   and oversized clusters are split into multiple shards.
2. Each shard builds a robust-pruned graph, and each node's adjacency lists are merged across its shards.
3. Each node searches the merged graph starting from the medoids of its nearest clusters. If an in-range neighbour
   has edges into another cluster, the search extends to that cluster.
4. Candidate pairs are verified in double precision. Tasks emit counts and a spanning forest, never the pairs.
5. Recall is audited against brute force, and the search is retried with wider settings until it meets the target.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linernotes.llm.batches import apply_batch_udf, split_batch
from linernotes.llm.components import label_components, find_component_roots
from linernotes.llm.tables import bounded_sample, content_hash
from linernotes.llm.vector_clusters import SAMPLES_PER_CENTRE, Clusters, l2_normalize
from linernotes.llm.vector_graph import SearchGraph, pair_cosines, robust_prune
from linernotes.operators.relational import lookup, union_all
from linernotes.session import materialize, materialize_and_measure, shuffle_partitions

log = logging.getLogger(__name__)

# The search runs in single precision, so relax the threshold slightly to allow for rounding error.
_SEARCH_TOLERANCE = 0.005
_CLUSTERS_PER_NODE = 2
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("node", "root", "linked_nodes", "linked_rows"), pa.int64())
)
# Vector components per block of audit queries shipped with each task, and queries per comparison batch.
_AUDIT_BLOCK_VALUES = 1 << 22
_AUDIT_QUERIES_AT_ONCE = 512


@dataclass(frozen=True)
class GraphSettings:
    """Settings for graph construction, range search and the recall audit.

    A task holds at most about `shard_size` members and `visitors_per_task` query nodes, regardless of the data.
    Each node initially searches its `probes` nearest clusters, regardless of the cluster count. The audit compares
    every row whose id is divisible by `audit_every` against all rows, so increase that value for larger tables.
    With `min_recall=1` and `audit_every=1`, the result is exact.
    """

    threshold: float = 0.95
    shard_size: int = 2048
    visitors_per_task: int = 4096
    degree: int = 20
    alpha: float = 1.2
    beam: int = 12
    probes: int = 5
    audit_every: int = 20
    min_recall: float = 0.95


class EmbeddingGroups(NamedTuple):
    """Grouped rows and the results of the recall audit.

    `links` counts ground-truth links from audited vectors to different vectors; `recall` is None if there are none.
    Recall is the lower of the micro-average over all links and the macro-average over vectors, so that one dense
    group cannot mask missed isolated pairs.
    """

    rows: DataFrame
    recall: float | None
    links: int


class _ShardedGraph(NamedTuple):
    """The nodes with their `neighbours` merged across shards, and the shard count of each cluster (`parts`)."""

    nodes: DataFrame
    parts: DataFrame


def group_similar_embeddings(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> EmbeddingGroups:
    """Group near-duplicate (vec_id, embedding) rows, returning `vec_id`, `n_links`, `component_id` and `kept` for each.

    Two rows are linked if their cosine similarity is at least the threshold. `n_links` counts the other directly
    linked rows, `component_id` is the minimum id in the connected component, and `kept` marks the rows with that id.

    Vectors that are null, empty or all zero, or that contain a null or non-finite value, are never linked. Shorter
    vectors are zero-padded. Duplicate rows are linked to each other. A row with a null id is linked as usual, but
    never supplies the component id and is never kept. Other columns are ignored. Empty input gives empty output.
    """
    grouped = embeddings.where(_is_valid_embedding()).groupBy("embedding")
    key = content_hash("embedding")
    is_audited = F.bool_or(
        (F.col("vec_id") % settings.audit_every).eqNullSafe(0)
    ).alias("audited")
    nodes = grouped.agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), is_audited
    )
    nodes = nodes.withColumns({"key": key, "node": F.monotonically_increasing_id()})
    stats = F.array(F.count("*"), F.greatest(F.max(F.size("embedding")), F.lit(2)))
    nodes, (count, dim) = materialize_and_measure(nodes, "nodes", stats)
    found = nodes.selectExpr(
        "node", "node AS root", "0L AS linked_nodes", "0L AS linked_rows"
    )
    audit = (None, 0)
    if count:
        found, *audit = _search_until_target_recall(nodes, count, dim, settings)

    labelled = label_components(nodes.drop("embedding"), found.select("node", "root"))
    labelled = labelled.join(
        found.groupBy("node").agg(F.sum("linked_rows").alias("linked")), "node", "left"
    )
    rows = lookup(
        embeddings.select("vec_id", F.when(_is_valid_embedding(), key).alias("key")),
        labelled,
        "key",
        "left",
    )
    link_count = F.coalesce("linked", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    rows = rows.select(
        "vec_id",
        link_count.alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
    )
    return EmbeddingGroups(
        rows.withColumn(
            "kept", (F.col("vec_id") == F.col("component_id")).eqNullSafe(True)
        ),
        *audit,
    )


def _is_valid_embedding() -> Column:
    all_finite = F.forall(
        "embedding", lambda value: F.isnotnull(value) & (F.abs(value) < math.inf)
    )
    return all_finite & F.exists("embedding", lambda value: value != 0)


def _search_until_target_recall(
    nodes: DataFrame, count: int, dim: int, settings: GraphSettings
) -> tuple[DataFrame, float | None, int]:
    # With two memberships per node, shards are half full on average.
    num_centres = Clusters.centres_for(4 * count / settings.shard_size)
    clusters = Clusters.fit(
        _vectors(_sample_nodes(nodes, count, SAMPLES_PER_CENTRE * num_centres), dim),
        num_centres,
    )
    ground_truth = _count_ground_truth_links(nodes, dim, settings.threshold)
    while True:
        assigned_nodes = _place(nodes, clusters, dim, settings)
        found = materialize(
            _search_graph(_build_graph(assigned_nodes, dim, settings), dim, settings),
            "found",
        )
        recall, link_count = _measure_recall(found, ground_truth)
        log.info(
            "recall %s on %d audited links, with %d probes",
            recall,
            link_count,
            settings.probes,
        )
        if recall is None or recall >= settings.min_recall:
            return found, recall, link_count
        if settings.beam >= settings.shard_size and settings.probes >= clusters.count:
            raise RuntimeError(
                f"even the widest search has a recall of only {recall:.3f}"
            )
        probes = min(2 * settings.probes, clusters.count)
        settings = replace(
            settings, degree=settings.degree + 8, beam=2 * settings.beam, probes=probes
        )


def _measure_recall(
    found: DataFrame, ground_truth: DataFrame
) -> tuple[float | None, int]:
    found_counts = found.groupBy("node").agg(F.sum("linked_nodes").alias("found"))
    joined = ground_truth.join(found_counts, "node", "left").fillna(0)
    recall = F.least(
        F.sum("found") / F.sum("links"), F.avg(F.col("found") / F.col("links"))
    )
    return tuple(joined.agg(recall, F.coalesce(F.sum("links"), F.lit(0))).first())


def _sample_nodes(nodes: DataFrame, count: int, limit: int) -> pa.Table:
    keys = bounded_sample(nodes.select("key"), limit, total=count)
    return nodes.join(F.broadcast(keys), "key").toArrow().sort_by("key")


def _place(
    nodes: DataFrame, clusters: Clusters, dim: int, settings: GraphSettings
) -> DataFrame:
    """Add the `clusters` each node probes, starting with those it is a member of."""
    radius = math.sqrt(2 - 2 * settings.threshold)
    find_nearest = partial(
        clusters.near, probes=max(settings.probes, _CLUSTERS_PER_NODE), radius=radius
    )
    nearest_clusters = apply_batch_udf(
        lambda vectors: find_nearest(l2_normalize(vectors, dim)),
        "array<int>",
        F.col("embedding"),
    )
    return materialize(
        nodes.select(
            "node", "key", "copies", "embedding", nearest_clusters.alias("clusters")
        ),
        "placed",
    )


def _build_graph(
    assigned_nodes: DataFrame, dim: int, settings: GraphSettings
) -> _ShardedGraph:
    members = assigned_nodes.withColumn(
        "clusters", F.slice("clusters", 1, _CLUSTERS_PER_NODE)
    )
    members = members.withColumn("cluster", F.explode("clusters"))
    shard_counts = materialize(
        _count_buckets(members, settings.shard_size, "parts"), "parts"
    )
    members = lookup(members, shard_counts, "cluster").withColumn(
        "part", _hash_bucket("parts")
    )

    def prune_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("key")
        ids = shard["node"].to_numpy()
        vectors = _vectors(shard, dim).astype(np.float32)
        adjacency = robust_prune(vectors, settings.degree, settings.alpha)
        in_range = (vectors @ vectors.T)[
            np.arange(len(ids))[:, None], adjacency
        ] >= settings.threshold - _SEARCH_TOLERANCE
        other_cluster = (
            _get_cluster_memberships(shard).sum(axis=0) - shard["cluster"].to_numpy()
        )
        neighbours = pa.array(
            [ids[row[row >= 0]] for row in adjacency], pa.list_(pa.int64())
        )
        extra_clusters = [
            other_cluster[row[mask]].tolist()
            for row, mask in zip(adjacency, in_range & (adjacency >= 0))
        ]
        return pa.table(
            {
                "node": ids,
                "neighbours": neighbours,
                "beyond": pa.array(extra_clusters, pa.list_(pa.int32())),
            }
        )

    shards = _repartition_and_group(
        members.select("cluster", "part", "node", "key", "embedding", "clusters"),
        "cluster",
        "part",
    )
    adjacency_lists = shards.applyInArrow(
        prune_shard, "node long, neighbours array<long>, beyond array<int>"
    )
    merge_exprs = (
        F.array_distinct(F.flatten(F.array_sort(F.collect_list(name)))).alias(name)
        for name in adjacency_lists.columns[1:]
    )
    nodes = assigned_nodes.join(
        materialize(adjacency_lists.groupBy("node").agg(*merge_exprs), "graph"), "node"
    )
    return _ShardedGraph(
        nodes.withColumn("clusters", F.array_union("clusters", "beyond")).drop(
            "beyond"
        ),
        shard_counts,
    )


def _search_graph(graph: _ShardedGraph, dim: int, settings: GraphSettings) -> DataFrame:
    """Search every combination of query block and shard within each cluster."""
    queries = graph.nodes.select("*", F.posexplode("clusters").alias("nth", "cluster"))
    grid = materialize(
        graph.parts.join(
            _count_buckets(queries, settings.visitors_per_task, "blocks"), "cluster"
        ),
        "grid",
    )
    assignments = lookup(queries, grid, "cluster")
    member_shard = F.when(F.col("nth") < _CLUSTERS_PER_NODE, _hash_bucket("parts"))
    query_block = _hash_bucket("blocks")
    assignments = assignments.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    is_member = F.col("part") == member_shard
    blocks = F.when(is_member, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(query_block)
    )
    role_columns = {
        "neighbours": F.when(is_member, F.col("neighbours")),
        "searches": F.col("block") == query_block,
    }
    replicated = (
        assignments.withColumn("block", F.explode(blocks))
        .withColumns(role_columns)
        .drop("nth", "parts", "blocks")
    )

    def search(rows: pa.Table) -> pa.Table:
        return _search_shard(rows.sort_by("key"), dim, settings)

    return _repartition_and_group(replicated, "cluster", "part", "block").applyInArrow(
        search, from_arrow_schema(_SEARCH_RESULT_SCHEMA)
    )


def _count_buckets(rows: DataFrame, size: int, name: str) -> DataFrame:
    return rows.groupBy("cluster").agg(F.ceil(F.count("*") / size).alias(name))


def _hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("key"), num_buckets_col)


def _repartition_and_group(rows: DataFrame, *key: str) -> GroupedData:
    """Group with a fixed partition count so AQE does not coalesce these small but compute-heavy partitions."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), *key).groupBy(*key)


def _search_shard(rows: pa.Table, dim: int, settings: GraphSettings) -> pa.Table:
    """Return the shard-local link counts (nodes and rows) and component root of each linked member or query node."""
    vectors = _vectors(rows, dim)
    ids = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    is_member = rows["neighbours"].is_valid().to_numpy()
    member_indices = np.flatnonzero(is_member)
    query_indices = np.flatnonzero(rows["searches"].to_numpy())
    if not (len(member_indices) and len(query_indices)):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    adjacency_lists = rows["neighbours"].take(member_indices).combine_chunks()

    def find_member_positions(nodes: pa.Array, default: int) -> np.ndarray:
        return (
            pc.index_in(nodes, pa.array(ids[member_indices]))
            .fill_null(default)
            .to_numpy()
            .astype(np.intp)
        )

    src = adjacency_lists.value_parent_indices().to_numpy()
    dst = find_member_positions(adjacency_lists.flatten(), -1)
    graph = SearchGraph(
        vectors[member_indices].astype(np.float32),
        src[dst >= 0],
        dst[dst >= 0],
        2 * settings.degree,
    )
    entry_points = find_member_positions(pa.array(ids[query_indices]), graph.medoid)
    should_count_pair = _build_pair_dedup_filter(rows)

    roots, linked_nodes, linked_rows = np.arange(len(rows)), *np.zeros(
        (2, len(rows)), np.int64
    )
    queries = vectors[query_indices].astype(np.float32)
    for batch, query_hits, member_hits in graph.within(
        queries, entry_points, settings.threshold - _SEARCH_TOLERANCE, settings.beam
    ):
        verified = (
            pair_cosines(
                vectors[query_indices[batch]],
                query_hits,
                vectors[member_indices],
                member_hits,
            )
            >= settings.threshold
        )
        pairs = np.stack(
            [query_indices[batch][query_hits], member_indices[member_hits]]
        )
        pairs = pairs[:, verified & should_count_pair(*pairs)]
        np.add.at(linked_nodes, pairs.ravel(), 1)
        np.add.at(linked_rows, pairs.ravel(), copies[pairs[::-1]].ravel())
        roots = find_component_roots(
            np.r_[pairs[0], np.arange(len(rows))], np.r_[pairs[1], roots]
        )[1]
    result = pa.table(
        {
            "node": ids,
            "root": ids[roots],
            "linked_nodes": linked_nodes,
            "linked_rows": linked_rows,
        }
    )
    return result.filter(linked_nodes > 0)


def _build_pair_dedup_filter(
    rows: pa.Table,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a predicate on (query indices, member indices) that counts each pair exactly once across all searches.

    A pair can be found in either node's primary or secondary cluster. It is counted in a primary cluster if possible,
    otherwise in a secondary one. Ties go to the search whose query node has the lower key.
    """
    clusters = rows["clusters"].combine_chunks()
    ids = rows["node"].to_numpy()
    memberships = _get_cluster_memberships(rows)
    in_primary = memberships[0] == rows["cluster"].to_numpy()
    # Boolean matrix of which rows probe which clusters, limited to clusters that have members in this group.
    cluster_ids, cluster_indices = np.unique(memberships, return_inverse=True)
    primary, secondary = cluster_indices.reshape(memberships.shape)
    probe_matrix = np.zeros((len(rows), len(cluster_ids) + 1), bool)
    probed_indices = pc.index_in(clusters.flatten(), pa.array(cluster_ids)).fill_null(
        len(cluster_ids)
    )
    probe_matrix[
        clusters.value_parent_indices().to_numpy(), probed_indices.to_numpy()
    ] = True

    def should_count_pair(query: np.ndarray, member: np.ndarray) -> np.ndarray:
        probes_query_primary = probe_matrix[member, primary[query]]
        is_mutual = np.where(
            in_primary[member],
            probes_query_primary,
            probe_matrix[member, secondary[query]],
        )
        has_priority = in_primary[member] | ~(
            probes_query_primary | probe_matrix[query, primary[member]]
        )
        return (
            has_priority & (ids[query] != ids[member]) & (~is_mutual | (query < member))
        )

    return should_count_pair


def _get_cluster_memberships(rows: pa.Table) -> np.ndarray:
    """Return each row's primary and secondary cluster. They are equal if the row has only one cluster."""
    clusters = rows["clusters"].combine_chunks()
    offsets = clusters.offsets.to_numpy()
    return clusters.values.to_numpy()[
        np.stack([offsets[:-1], np.minimum(offsets[:-1] + 1, offsets[1:] - 1)])
    ]


def _count_ground_truth_links(
    nodes: DataFrame, dim: int, threshold: float
) -> DataFrame:
    """Count each audited node's `links` by brute force, one block at a time. Nodes without links are omitted."""
    audited = nodes.where("audited").select("node", "embedding")
    num_blocks = 1 + audited.count() * dim // _AUDIT_BLOCK_VALUES

    def count_block_links(block_index: int) -> DataFrame:
        block = audited.where(
            F.pmod(F.xxhash64("node"), F.lit(num_blocks)) == block_index
        ).toArrow()
        queries = _vectors(block, dim)
        ids = block["node"].to_numpy()

        def count_partition_links(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            link_counts = np.zeros(len(ids), np.int64)
            for chunk in (chunk for batch in batches for chunk in split_batch(batch)):
                vectors = _vectors(chunk, dim)
                candidate_ids = chunk["node"].to_numpy()
                for start in range(0, len(ids), _AUDIT_QUERIES_AT_ONCE):
                    query_slice = slice(start, start + _AUDIT_QUERIES_AT_ONCE)
                    link_counts[query_slice] += (
                        (queries[query_slice] @ vectors.T >= threshold)
                        & (ids[query_slice, None] != candidate_ids)
                    ).sum(axis=1)
            yield pa.record_batch(
                {"node": ids[link_counts > 0], "links": link_counts[link_counts > 0]}
            )

        partial_counts = nodes.select("node", "embedding").mapInArrow(
            count_partition_links, "node long, links long"
        )
        return materialize(
            partial_counts.groupBy("node").agg(F.sum("links").alias("links")), "truth"
        )

    return union_all(map(count_block_links, range(num_blocks)))


def _vectors(rows: pa.Table | pa.RecordBatch, dim: int) -> np.ndarray:
    return l2_normalize(rows["embedding"].to_numpy(zero_copy_only=False), dim)
