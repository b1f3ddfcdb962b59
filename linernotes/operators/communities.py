"""Community detection on a graph whose edge weights are the number of groups that two nodes share.

Implements the Louvain method (Blondel et al., 2008) with parallel moves. It works directly on group memberships,
for groups of any size: a node's edge weight to a community is the number of that community's members in the
node's groups. Random choices are derived from hashes, so the output is deterministic.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linernotes.operators.graph import salted_group_join
from linernotes.operators.relational import lookup, set_fingerprint
from linernotes.session import materialize, materialize_and_measure

# Convergence threshold: stop when all proposed moves together would raise modularity by less than this fraction.
MIN_RELATIVE_GAIN = 0.01


class _CommunityAssignment(NamedTuple):
    """(node, strength, community) rows, and their modularity scaled by the square of the total strength."""

    nodes: DataFrame
    modularity: float


def detect_communities(members: DataFrame) -> DataFrame:
    """Return `strength`, `part_id` (the community's lowest node) and `part_size` for each non-isolated `node`.

    `members` must have distinct (group_id, node) rows. Moves individual nodes first, then merges whole communities
    while modularity improves, and finally refines the result by moving individual nodes again.
    """
    edge_weight = F.col("copies") * (F.col("size") - 1)
    members, total_strength = materialize_and_measure(
        _deduplicate_groups(members), "members", F.sum(edge_weight)
    )
    strengths = members.groupBy("node").agg(F.sum(edge_weight).alias("strength"))
    if not total_strength:
        return strengths.withColumns(
            {"part_id": F.col("node"), "part_size": F.col("strength")}
        )

    initial = assignment = _optimize_modularity(
        members,
        _initial_communities(members, strengths, total_strength),
        total_strength,
    )
    while (merged := _merge(members, assignment, total_strength)) is not assignment:
        assignment = merged
    nodes = (
        assignment.nodes
        if assignment is initial
        else _optimize_modularity(members, assignment.nodes, total_strength).nodes
    )
    communities = nodes.groupBy("community").agg(
        F.min("node").alias("part_id"), F.count("*").alias("part_size")
    )
    return lookup(nodes, communities, "community").drop("community")


def _deduplicate_groups(members: DataFrame) -> DataFrame:
    """Keep one group per distinct set of two or more members, with the number of such groups as `copies`."""
    groups = members.groupBy("group_id").agg(
        set_fingerprint("node").alias("line_up"), F.count("*").alias("size")
    )
    distinct_groups = groups.filter(F.col("size") > 1).groupBy("line_up", "size")
    distinct_groups = distinct_groups.agg(
        F.min("group_id").alias("group_id"), F.count("*").alias("copies")
    )
    return lookup(members, distinct_groups, "group_id").withColumn("heads", F.lit(1))


def _initial_communities(
    members: DataFrame, strengths: DataFrame, total_strength: int
) -> DataFrame:
    """Seed communities with the nodes that share a highest-gain group, so a large group starts as few communities."""
    members = lookup(members, materialize(strengths, "strengths"), "node")
    volumes = members.groupBy("group_id").agg(F.sum("strength").alias("volume"))
    gain = _modularity_gain(
        F.col("copies") * (F.col("size") - 1),
        F.col("volume") - F.col("strength"),
        total_strength,
    )
    best_group = F.max(F.struct(gain, -F.col("volume"), "line_up"))["line_up"].alias(
        "line_up"
    )
    seeds = materialize(
        lookup(members, volumes, "group_id")
        .groupBy("node", "strength")
        .agg(best_group),
        "favourites",
    )
    community_ids = seeds.groupBy("line_up").agg(F.min("node").alias("community"))
    return lookup(seeds, community_ids, "line_up").drop("line_up")


def _merge(
    members: DataFrame, assignment: _CommunityAssignment, total_strength: int
) -> _CommunityAssignment:
    """Merge communities by moving each as one supernode. Returns `assignment` itself if modularity does not improve."""
    assigned = lookup(members, assignment.nodes, "node").withColumn(
        "node", F.col("community")
    )
    coarse_members = assigned.groupBy("group_id", "size", "copies", "node").agg(
        F.sum("heads").alias("heads")
    )
    coarse_members = materialize(
        coarse_members.filter(F.col("heads") < F.col("size")), "blocs"
    )
    supernodes = assignment.nodes.groupBy("community").agg(
        F.sum("strength").alias("strength")
    )
    merged = _optimize_modularity(
        coarse_members,
        supernodes.withColumn("node", F.col("community")),
        total_strength,
        assignment.modularity,
    )
    if merged.modularity == assignment.modularity:
        return assignment
    targets = merged.nodes.select("node", "community").toDF("community", "target")
    community = F.coalesce("target", "community").alias("community")
    nodes = lookup(assignment.nodes, targets, "community", "left").select(
        "node", "strength", community
    )
    return _CommunityAssignment(materialize(nodes, "division"), merged.modularity)


def _optimize_modularity(
    members: DataFrame,
    nodes: DataFrame,
    total_strength: int,
    modularity: float | None = None,
) -> _CommunityAssignment:
    """Move nodes to their best communities until modularity converges.

    Each gain assumes that no other node moves. An iteration is therefore accepted only if the actual modularity
    increases, and is otherwise retried with fewer moves, down to the single best one.
    """
    moves, stats = _propose_moves(members, nodes, total_strength)
    modularity = stats.score if modularity is None else modularity
    move_fraction = 1.0
    for iteration in count():
        if (
            stats.on_offer <= max(MIN_RELATIVE_GAIN * modularity, 0)
            or move_fraction * stats.nodes < 0.01
        ):
            break
        community = F.when(
            _is_move_allowed(stats.best, move_fraction, iteration), F.col("target")
        ).otherwise(F.col("community"))
        new_moves, new_stats = _propose_moves(
            members,
            moves.select("node", "strength", community.alias("community")),
            total_strength,
        )
        if new_stats.score > stats.score:
            moves, stats, modularity, move_fraction = (
                new_moves,
                new_stats,
                modularity + new_stats.score - stats.score,
                min(1.0, 2 * move_fraction),
            )
        else:
            move_fraction /= 4
    return _CommunityAssignment(
        moves.select("node", "strength", "community"), modularity
    )


def _propose_moves(
    members: DataFrame, nodes: DataFrame, total_strength: int
) -> tuple[DataFrame, Row]:
    """Return each node's best `target` community and its `gain` over staying, plus a row of summary statistics.

    The summary's `score` is the modularity, excluding the constant contribution of edges internal to a node.
    """
    assigned = lookup(members, nodes, "node")
    member_counts = assigned.groupBy(
        "group_id", "size", F.col("community").alias("target")
    ).agg(F.sum("heads").alias("others"))
    is_current = F.col("target") == F.col("community")
    edge_weight = (
        F.col("copies")
        * F.col("heads")
        * (F.col("others") - F.col("heads") * is_current.cast("int"))
    )
    grouped_edges = salted_group_join(assigned, member_counts, "node").groupBy(
        "node", "strength", "community", "target"
    )
    volumes = nodes.groupBy(F.col("community").alias("target")).agg(
        F.sum("strength").alias("volume")
    )
    candidates = lookup(
        grouped_edges.agg(F.sum(edge_weight).alias("tie")), volumes, "target"
    )

    gain = _modularity_gain(
        F.col("tie"),
        F.col("volume") - F.col("strength") * is_current.cast("int"),
        total_strength,
    )
    current_gain = F.max(F.when(is_current, gain))
    moves = candidates.groupBy("node", "strength", "community").agg(
        F.max(F.struct(gain, is_current, F.xxhash64("target"), "target"))[
            "target"
        ].alias("target"),
        (F.max(gain) - current_gain).alias("gain"),
        (current_gain - F.col("strength") ** 2).alias("score"),
    )

    def exact_sum(column: str) -> Column:
        return F.sum(F.col(column).cast("decimal(38, 0)")).cast("double")

    summary = F.struct(
        F.count("*").alias("nodes"),
        F.coalesce(exact_sum("score"), F.lit(0.0)).alias("score"),
        F.coalesce(2 * exact_sum("gain"), F.lit(0.0)).alias("on_offer"),
        F.max(F.struct("gain", "node", "community", "target")).alias("best"),
    )
    return materialize_and_measure(moves, "wishes", summary)


def _modularity_gain(
    edge_weight: Column, volume: Column, total_strength: int
) -> Column:
    """Return a node's observed minus expected edge weight to nodes of a given `volume`, scaled by `total_strength`."""
    return (
        edge_weight * float(total_strength) - F.col("strength").cast("double") * volume
    )


def _is_move_allowed(best_move: Row, move_fraction: float, iteration: int) -> Column:
    """Allow the best move, plus a `move_fraction` sample of the moves in the same direction.

    Direction is defined by a random ordering of the communities, which prevents nodes from swapping communities.
    """

    def seeded_hash(value: Column) -> Column:
        return F.xxhash64(F.lit(iteration), value.cast("string"))

    def is_ascending(community: Column, target: Column) -> Column:
        return seeded_hash(community) < seeded_hash(target)

    same_direction = is_ascending(F.col("community"), F.col("target")) == is_ascending(
        F.lit(best_move.community), F.lit(best_move.target)
    )
    return (F.col("node") == best_move.node) | (
        same_direction
        & (F.pmod(seeded_hash(F.col("node")), F.lit(2**40)) < move_fraction * 2**40)
    )
