"""Co-membership graph, in which two nodes are neighbours if they share a group, and algorithms over it.

Every step is a join and an aggregation. Lineage is truncated by materializing tables to the shared directory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.operators.ordering import top_n_per_group
from linernotes.operators.relational import lookup, set_fingerprint, union_all
from linernotes.session import materialize, materialize_and_measure, scratch_path

# Larger groups are not expanded into pairs; they are processed as membership lists, with exact results.
MAX_PAIRED_GROUP = 64
# Iterations within one query reuse the edge shuffle, but planning slows down as the plan gets deeper.
ITERATIONS_PER_QUERY = 5
# BFS reaches most nodes within a few hops; pruning stops the remaining iterations from rescanning their edges.
HOPS_PER_PRUNING = 5


@dataclass(frozen=True)
class Graph:
    """`pairs` (src, dst, weight) holds the edges from small groups in both directions, weighted by the number
    of shared groups. `crowds` (group_id, node, size) holds the members of large groups, or None if there are none.
    """

    pairs: DataFrame
    crowds: DataFrame | None

    @classmethod
    def of_groups(cls, members: DataFrame, max_paired: int = MAX_PAIRED_GROUP) -> Graph:
        """Build the graph from distinct (group_id, node) rows. Its size is linear in the number of rows."""
        sizes = (
            members.groupBy("group_id")
            .agg(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
        )
        sized, max_size = materialize_and_measure(
            lookup(members, sizes, "group_id"), "members", F.max("size")
        )
        is_small = F.col("size") <= max_paired
        groups = (
            sized.filter(is_small)
            .groupBy("group_id")
            .agg(F.collect_list("node").alias("nodes"))
        )
        edges = groups.select(F.explode("nodes").alias("src"), "nodes").select(
            "src", F.explode("nodes").alias("dst")
        )
        pairs = (
            edges.filter(F.col("src") != F.col("dst"))
            .groupBy("src", "dst")
            .agg(F.count("*").alias("weight"))
        )
        return cls(
            materialize(pairs, "pairs"),
            sized.filter(~is_small) if (max_size or 0) > max_paired else None,
        )

    def strengths(self) -> DataFrame:
        """Return the `strength` (sum of edge weights) of each `node` that has a neighbour."""
        weights = self.pairs.select(F.col("src").alias("node"), "weight")
        if self.crowds is not None:
            weights = weights.union(self.crowds.select("node", F.col("size") - 1))
        return weights.groupBy("node").agg(F.sum("weight").alias("strength"))

    def degrees(self) -> DataFrame:
        """Return the `degree` (number of distinct neighbours) of each `node` that has a neighbour.

        Nodes in the same set of large groups form an equivalence class (`circle`) and reach the same nodes
        through those groups, so large groups are expanded into pairs of classes rather than pairs of members.
        """
        if self.crowds is None:
            return self.pairs.groupBy(F.col("src").alias("node")).agg(
                F.count("*").alias("degree")
            )
        classes = materialize(
            self.crowds.groupBy("node").agg(
                set_fingerprint("group_id").alias("circle")
            ),
            "circles",
        )
        group_classes = (
            lookup(self.crowds, classes, "node").select("group_id", "circle").distinct()
        )
        group_classes = lookup(
            group_classes,
            group_classes.groupBy("group_id").agg(F.count("*").alias("size")),
            "group_id",
        )
        group_classes = materialize(group_classes, "present")
        class_pairs = salted_group_join(
            group_classes, group_classes.withColumnRenamed("circle", "other"), "circle"
        )
        class_pairs = materialize(
            class_pairs.select("circle", "other").distinct(), "touching"
        )
        class_sizes = classes.groupBy(F.col("circle").alias("other")).count()
        class_degrees = (
            lookup(class_pairs, class_sizes, "other")
            .groupBy("circle")
            .agg((F.sum("count") - 1).alias("degree"))
        )
        edges = lookup(self.pairs, classes.toDF("src", "circle"), "src", "left")
        edges = lookup(edges, classes.toDF("dst", "other"), "dst", "left")
        uncounted_edges = lookup(
            edges, class_pairs, ["circle", "other"], "left_anti"
        ).select("src", F.lit(1))
        counts = (
            lookup(classes, class_degrees, "circle")
            .select("node", "degree")
            .union(uncounted_edges)
        )
        return counts.groupBy("node").agg(F.sum("degree").alias("degree"))


def star_edges(members: DataFrame) -> DataFrame:
    """Link each group's smallest node (`src`) to its other nodes (`dst`), giving the same connectivity as all pairs."""
    centres = members.groupBy("group_id").agg(F.min("node").alias("src"))
    edges = lookup(members, centres, "group_id").withColumnRenamed("node", "dst")
    return edges.filter(F.col("src") != F.col("dst"))


def salted_group_join(rows: DataFrame, other: DataFrame, salt_column: str) -> DataFrame:
    """Join `rows` to `other` on `group_id`, salting the key to spread large groups across tasks.

    Both sides need `size`, the group's row count in `rows`. `rows` is hashed into buckets; `other` is copied to each.
    """
    num_buckets = F.ceil(F.col("size") / MAX_PAIRED_GROUP)
    salted = rows.withColumn("block", F.pmod(F.xxhash64(salt_column), num_buckets))
    replicated = other.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    ).drop("size")
    return salted.join(replicated.hint("merge"), ["group_id", "block"]).drop("block")


def shared_neighbor_keys(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return (node, companion) rows where two `nodes` share a `companion` key if and only if they share a neighbour.

    Nodes with identical group memberships have the same neighbours. Three representatives per class are enough,
    since excluding any pair still leaves one, so a large group is never expanded into pairs.
    """
    classes = members.groupBy("node").agg(set_fingerprint("group_id").alias("circle"))
    representatives = lookup(
        members, top_n_per_group(classes, ["circle"], ["node"], 3), "node", "left_semi"
    )
    query_members = materialize(
        lookup(members, nodes.select("node").distinct(), "node"), "asking"
    )
    sizes = query_members.groupBy("group_id").agg(F.count("*").alias("size"))
    representatives = lookup(
        representatives.withColumnRenamed("node", "companion"), sizes, "group_id"
    )
    joined = salted_group_join(
        lookup(query_members, sizes, "group_id"), representatives, "node"
    )
    return (
        joined.filter(F.col("node") != F.col("companion"))
        .select("node", "companion")
        .distinct()
    )


def page_rank(graph: Graph, iterations: int, damping: float) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node` that has a neighbour, starting from uniform scores."""
    strengths, num_nodes = materialize_and_measure(
        graph.strengths().toDF("src", "strength"), "nodes", F.count("*")
    )
    edges = graph.pairs
    if graph.crowds is not None:
        # Each member of a large group receives the group's total contribution; a negative self-loop cancels its own.
        edges = edges.union(graph.crowds.select("node", "node", F.lit(-1)))
    edges = lookup(edges, strengths, "src").select(
        "src", "dst", (F.col("weight") / F.col("strength")).alias("share")
    )
    edges = materialize(edges, "links")

    scores = strengths.select("src", F.lit(1 / max(num_nodes, 1)).alias("score"))
    for iteration in range(iterations):
        if iteration and (
            graph.crowds is not None or iteration % ITERATIONS_PER_QUERY == 0
        ):
            scores = materialize(scores, "scores")
        inflow = lookup(edges, scores, "src").select(
            "dst", (F.col("score") * F.col("share")).alias("amount")
        )
        if graph.crowds is not None:
            contribs = scores.join(strengths, "src").selectExpr(
                "src AS node", "score / strength AS amount"
            )
            group_sums = (
                lookup(graph.crowds, contribs, "node")
                .groupBy("group_id")
                .agg(F.sum("amount").alias("amount"))
            )
            inflow = inflow.union(
                lookup(graph.crowds, group_sums, "group_id").select("node", "amount")
            )
        score = (1 - damping) / max(num_nodes, 1) + damping * F.sum("amount")
        scores = inflow.groupBy(F.col("dst").alias("src")).agg(score.alias("score"))
    return scores.toDF("node", "score")


def shortest_hops(graph: Graph, sources: DataFrame) -> DataFrame:
    """Run BFS from `sources`, returning each reachable `node` with its `hops` and smallest predecessor (`via`)."""
    spark = sources.sparkSession
    path = scratch_path(spark, "levels")
    levels = [
        materialize(
            sources.select("node", F.when(F.lit(False), F.col("node")).alias("via")),
            "hops=0",
            path,
        )
    ]
    frontier_size = True
    while frontier_size:
        if len(levels) % HOPS_PER_PRUNING == 0:
            graph = _prune_settled_nodes(
                graph, union_all(levels[-1 - HOPS_PER_PRUNING : -1])
            )
        neighbors = _expand_frontier(graph, levels[-1])
        # The graph is undirected, so only the last two levels can be revisited. A null `via` marks them as visited.
        candidates = union_all(
            [
                neighbors,
                *(level.withColumn("via", F.lit(None)) for level in levels[-2:]),
            ]
        )
        deduped = candidates.groupBy("node").agg(
            F.min("via").alias("via"), F.bool_or(F.isnull("via")).alias("known")
        )
        unvisited = deduped.filter(~F.col("known")).drop("known")
        level, frontier_size = materialize_and_measure(
            unvisited, f"hops={len(levels)}", F.count("*"), path
        )
        levels.append(level)
    return spark.read.schema(f"{levels[0].schema.toDDL()}, hops int").parquet(path)


def _prune_settled_nodes(graph: Graph, settled: DataFrame) -> Graph:
    """Remove the outgoing edges of nodes whose neighbours have all been visited."""
    pairs = lookup(
        graph.pairs, settled.select(F.col("node").alias("src")), "src", "left_anti"
    )
    if graph.crowds is None:
        return Graph(materialize(pairs, "pairs"), None)
    return Graph(
        materialize(pairs, "pairs"),
        materialize(lookup(graph.crowds, settled, "node", "left_anti"), "crowds"),
    )


def _expand_frontier(graph: Graph, frontier: DataFrame) -> DataFrame:
    """Return candidate (node, via) rows that include every neighbour of the frontier with its smallest `via`."""
    neighbors = lookup(
        graph.pairs, frontier.select(F.col("node").alias("src")), "src", "left_semi"
    ).select("dst", "src")
    if graph.crowds is not None:
        frontier_members = lookup(graph.crowds, frontier, "node", "left_semi")
        frontier_groups = frontier_members.groupBy("group_id").agg(
            F.min("node").alias("src")
        )
        neighbors = neighbors.union(
            lookup(graph.crowds, frontier_groups, "group_id").select("node", "src")
        )
    return neighbors.toDF("node", "via")
