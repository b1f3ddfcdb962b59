import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from linernotes.definitions import get_definition_sql
from linernotes.operators import graph
from linernotes.operators.communities import detect_communities
from linernotes.operators.contraction import connected_components
from linernotes.operators.graph import (
    Graph,
    shared_neighbor_keys,
    salted_group_join,
    page_rank,
    shortest_hops,
)
from linernotes.plans.network.collaborations import artist_communities
from linernotes.plans.network.performers import match_artist_identities
from tests.brute_force import build_cooccurrence_edges, louvain_modularity, modularity
from tests.odd_tables import feed, line
from tests.support import create_df, run_sql, collect_sorted_tuples, write_tables

# Overlapping and duplicate large groups, small groups within and across them, a chain and a disconnected pair.
GROUPS = [[1, 2, 3, 4, 5], [1, 2, 3, 4, 5], [4, 5, 6, 7], [1, 2], [3, 7, 8]]
GROUPS += [[8, 9], [9, 10], [10, 11, 12, 13], [20, 21], [30]]


def create_members_df(spark, groups):
    members = [
        (group_id, node) for group_id, group in enumerate(groups) for node in group
    ]
    return create_df(spark, members, "group_id", "node")


def divide(spark, groups):
    return dict(
        collect_sorted_tuples(
            detect_communities(create_members_df(spark, groups)), "node", "part_id"
        )
    )


def modularity_ratio_to_louvain(groups, community_by_node):
    return modularity(
        build_cooccurrence_edges(groups), community_by_node
    ) / louvain_modularity(build_cooccurrence_edges(groups))


@pytest.fixture(scope="module")
def crowded(spark):
    return Graph.of_groups(create_members_df(spark, GROUPS), max_paired=3)


def test_large_groups_count_toward_degree_and_strength_without_pair_expansion(crowded):
    edges = build_cooccurrence_edges(GROUPS)
    assert crowded.pairs.count() == len(
        build_cooccurrence_edges([group for group in GROUPS if len(group) <= 3])
    )
    assert dict(collect_sorted_tuples(crowded.degrees())) == Counter(
        src for src, _ in edges
    )
    assert dict(collect_sorted_tuples(crowded.strengths())) == Counter(
        src for src, _ in edges.elements()
    )


def test_page_rank_with_large_groups(crowded):
    edges = build_cooccurrence_edges(GROUPS)
    strength = Counter(src for src, _ in edges.elements())
    scores = dict.fromkeys(strength, 1 / len(strength))
    for _ in range(3):
        contributions = Counter()
        for (src, dst), weight in edges.items():
            contributions[dst] += scores[src] * weight / strength[src]
        scores = {
            node: 0.15 / len(scores) + 0.85 * contributions[node] for node in scores
        }
    assert dict(collect_sorted_tuples(page_rank(crowded, 3, 0.85))) == pytest.approx(
        scores
    )


def test_shortest_hops_with_large_groups(spark, crowded):
    paths = collect_sorted_tuples(
        shortest_hops(crowded, create_df(spark, [(6,)], "node")), "hops", "node", "via"
    )
    within_two_hops = [
        (0, 6, None),
        (1, 4, 6),
        (1, 5, 6),
        (1, 7, 6),
        (2, 1, 4),
        (2, 2, 4),
        (2, 3, 4),
        (2, 8, 7),
    ]
    assert paths == [
        *within_two_hops,
        (3, 9, 8),
        (4, 10, 9),
        (5, 11, 10),
        (5, 12, 10),
        (5, 13, 10),
    ]


def test_connected_components_of_long_chain(spark):
    edges_df = create_df(
        spark, [(node, node + 1) for node in range(400) if node != 299], "src", "dst"
    )
    components_df = connected_components(
        create_df(spark, [(node,) for node in range(402)], "node"), edges_df
    )
    assert Counter(collect_sorted_tuples(components_df, "part_id", "part_size")) == {
        (0, 300): 300,
        (300, 101): 101,
        (401, 1): 1,
    }


def test_salted_join_spreads_large_group_across_partitions(spark, scattered):
    members_df = create_members_df(spark, [range(1000)]).withColumn("size", F.lit(1000))
    pairs_df = salted_group_join(
        members_df, members_df.withColumnRenamed("node", "other"), "node"
    )
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000**2 and max(partition_sizes) < 1000**2 / 2


def test_shared_neighbor_keys_detect_common_neighbors_without_expanding_large_groups(
    spark,
):
    groups = [*GROUPS, [13, *range(100, 400)]]
    query_nodes = [*range(1, 14), 20, 21, 30, 100, 101]
    edges = build_cooccurrence_edges(groups)
    neighbor_keys = set(
        collect_sorted_tuples(
            shared_neighbor_keys(
                create_members_df(spark, groups),
                create_df(spark, [(node,) for node in query_nodes], "node"),
            )
        )
    )
    assert neighbor_keys <= set(edges) and len(neighbor_keys) < 100

    def has_common_neighbor(edge_set, left, right):
        return any(
            (left, neighbor) in edge_set and (right, neighbor) in edge_set
            for neighbor in range(400)
        )

    assert all(
        has_common_neighbor(neighbor_keys, *pair) == has_common_neighbor(edges, *pair)
        for pair in combinations(query_nodes, 2)
    )


def test_hub_node_does_not_merge_all_communities(spark):
    triangles = [[0, 2 * i + 1, 2 * i + 2] for i in range(200)]
    assert modularity_ratio_to_louvain(triangles, divide(spark, triangles)) >= 0.85


def test_communities_of_large_overlapping_groups(spark):
    groups = [random.Random(seed).sample(range(200), 65) for seed in range(6)]
    assert modularity_ratio_to_louvain(groups, divide(spark, groups)) >= 0.9


@pytest.mark.parametrize(
    "seed",
    [
        0,
        1,
        *(pytest.param(seed, marks=pytest.mark.exhaustive) for seed in range(2, 20)),
    ],
)
def test_communities_of_small_random_graphs(spark, seed):
    rng = random.Random(seed)
    groups = [
        rng.sample(range(25), rng.randint(2, 2 + seed % 4))
        for _ in range(rng.randint(10, 50))
    ]
    assert modularity_ratio_to_louvain(groups, divide(spark, groups)) >= 0.8


def test_communities_do_not_depend_on_row_order_partitions_or_block_size(
    spark, configure, monkeypatch
):
    community_by_node = divide(spark, GROUPS)
    assert modularity_ratio_to_louvain(GROUPS, community_by_node) >= 0.8
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    monkeypatch.setattr(graph, "MAX_PAIRED_GROUP", 3)
    assert (
        divide(spark, random.Random(1).sample(GROUPS, len(GROUPS))) == community_by_node
    )


def test_artist_communities_modularity_is_close_to_louvain(spark, sample):
    edges = {
        (src, dst): weight
        for src, dst, weight in collect_sorted_tuples(
            run_sql(sample, get_definition_sql("artist_neighbours"))
        )
    }
    component_by_artist = dict(
        collect_sorted_tuples(
            run_sql(sample, get_definition_sql("artist_components")),
            "artist_id",
            "component_id",
        )
    )
    rows = collect_sorted_tuples(artist_communities(spark, sample))
    community_by_artist = {artist: community for artist, _, community, _ in rows}
    assert modularity(edges, community_by_artist) >= 0.85 * louvain_modularity(edges)
    for artist, total_weight, community, size in rows:
        members = [
            other
            for other in community_by_artist
            if community_by_artist[other] == community
        ]
        assert (community, size, component_by_artist[community]) == (
            min(members),
            len(members),
            component_by_artist[artist],
        )
        assert total_weight == sum(
            weight for (src, _), weight in edges.items() if src == artist
        )


def test_name_variants_merge_on_similarity_and_cooccurrence_and_split_by_script(
    spark, tmp_path
):
    records = [
        line("1", "Marlow Finch, Ida Stone"),
        line("2", "Marlow Finch"),
        line("3", "Marlow Fynch, Ida Stone"),
        line("4", "Marlow Pinch, Otto Reed"),
        line("5", "The Night Owls", "Roost", "2020-01-01"),
        line("6", "Night Owls", "Roost", "2020-01-01"),
        line("7", "Весна"),
        line("8", "ВЕСНА!"),
        line("9", "Ηχώ, ?!"),
    ]
    existing_artists = [
        (1, "Juno Harbor", "junoharbor"),
        (2, "Juno Harbour", "junoharbour"),
        (3, "Весна", ""),
    ]
    existing_artists += [(4, "Otto Reed Trio", "ottoreed")]
    data_dir = write_tables(
        tmp_path,
        track_feed=feed(records),
        artist=existing_artists,
        album_artist=[(9, 1), (9, 2)],
    )
    rows = collect_sorted_tuples(
        match_artist_identities(spark, data_dir),
        "artist_name",
        "performer_name",
        "verdict",
        "artist_id",
    )
    assert rows == [
        ("?!", "?!", "separated", 3),
        ("Ida Stone", "Ida Stone", "confirmed", None),
        ("Juno Harbor", "Juno Harbor", "joined", 1),
        ("Juno Harbour", "Juno Harbor", "joined", 2),
        ("Marlow Finch", "Marlow Finch", "joined", None),
        ("Marlow Fynch", "Marlow Finch", "joined", None),
        ("Marlow Pinch", "Marlow Pinch", "confirmed", None),
        ("Night Owls", "Night Owls", "joined", None),
        ("Otto Reed", "Otto Reed", "confirmed", 4),
        ("Otto Reed Trio", "Otto Reed", "confirmed", 4),
        ("The Night Owls", "Night Owls", "joined", None),
        ("Ηχώ", "Ηχώ", "separated", 3),
        ("ВЕСНА!", "ВЕСНА!", "separated", 3),
        ("Весна", "ВЕСНА!", "separated", 3),
    ]


@pytest.mark.parametrize("block", [3, 64])
def test_shared_collaborator_is_detected_regardless_of_track_artist_count(
    spark, tmp_path, monkeypatch, block
):
    monkeypatch.setattr(graph, "MAX_PAIRED_GROUP", block)
    extra_artists = ", ".join(f"G{i}" for i in range(70))
    records = [
        line("1", f"Marlow Finch, Ida Stone, {extra_artists}"),
        line("2", "Marlow Fynch, Ida Stone"),
    ]
    data_dir = write_tables(
        tmp_path, track_feed=feed([*records, line("3", "Marlow Pinch, Otto Reed")])
    )
    merged_df = match_artist_identities(spark, data_dir).filter("verdict = 'joined'")
    assert collect_sorted_tuples(merged_df, "artist_name") == [
        ("Marlow Finch",),
        ("Marlow Fynch",),
    ]


@pytest.mark.parametrize("query", [artist_communities, match_artist_identities])
def test_empty_input_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
