import logging
import math
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from linernotes.llm import embedding_dedup
from linernotes.llm.embedding_dedup import GraphSettings, group_similar_embeddings
from linernotes.llm.queries import embedding_components
from linernotes.llm.vector_clusters import Clusters, l2_normalize
from linernotes.llm.vector_graph import SearchGraph, robust_prune
from tests.llm.support import (
    with_conflicting_columns,
    find_connected_components,
    read_parquet_rows,
    table,
)
from tests.support import collect_sorted_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
FULL_RECALL_SETTINGS = {"audit_every": 1, "min_recall": 1}


def random_vectors_at_cosine(vectors, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors,
        vectors.shape[1],
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_near_threshold_pairs(dimensions, count, seed=0):
    """Generate random vector pairs with a cosine similarity just above or just below the threshold."""
    rng = np.random.default_rng(seed)
    base_vectors = l2_normalize(rng.normal(size=(count, dimensions)), dimensions)
    return np.vstack(
        [
            base_vectors,
            random_vectors_at_cosine(
                base_vectors, rng.choice([0.9499, 0.9501, 0.97], (count, 1)), rng
            ),
        ]
    )


def search(spark, vectors, **settings):
    """Run the similarity search and return its rows, its audited recall and the brute-force adjacency matrix."""
    vectors = vectors.astype(np.float32)
    normalized = l2_normalize(vectors, vectors.shape[1])
    result = group_similar_embeddings(
        table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors))),
        GraphSettings(**settings),
    )
    return (
        collect_sorted_tuples(result.rows),
        result.recall,
        (normalized @ normalized.T >= 0.95) & ~np.eye(len(normalized), dtype=bool),
    )


def test_finds_near_threshold_pairs_across_shards_without_false_positives(
    spark, scattered
):
    rows, audited_recall, adjacency = search(
        spark, make_near_threshold_pairs(64, 3000), shard_size=400
    )
    _, neighbour_counts, component_ids, is_kept = map(np.array, zip(*rows))
    assert (neighbour_counts <= adjacency.sum(axis=1)).all() and (
        neighbour_counts[:3000] == neighbour_counts[3000:]
    ).all()
    assert neighbour_counts.sum() / adjacency.sum() >= 0.97
    assert audited_recall == pytest.approx(
        neighbour_counts.sum() / adjacency.sum(), abs=0.03
    )
    assert (
        component_ids
        == np.where(neighbour_counts, np.arange(6000) % 3000, np.arange(6000))
    ).all()
    assert (is_kept == (component_ids == np.arange(6000))).all()


def test_skewed_cluster_is_split_across_tasks_without_losing_edges(spark):
    rng = np.random.default_rng(1)
    background = l2_normalize(rng.normal(size=(800, 32)), 32)
    dense_centres = np.repeat(
        random_vectors_at_cosine(np.repeat(background[:1], 4, axis=0), 0.985, rng),
        100,
        axis=0,
    )
    arc = [[math.cos(step / 4), math.sin(step / 4), *[0] * 30] for step in range(12)]
    vectors = np.vstack(
        [
            background,
            random_vectors_at_cosine(dense_centres, 0.9999, rng),
            arc,
            background[:5],
            3 * background[5:10],
        ]
    )
    rows, _, adjacency = search(spark, vectors, shard_size=120, visitors_per_task=150)
    components = find_connected_components(len(vectors), lambda i, j: adjacency[i, j])
    assert rows == [
        (n, adjacency[n].sum(), min(component), n == min(component))
        for n, component in enumerate(components)
    ]


def test_failed_recall_audit_widens_search(spark, caplog):
    with caplog.at_level(logging.INFO, "linernotes.llm.embedding_dedup"):
        rows, audited_recall, adjacency = search(
            spark,
            make_near_threshold_pairs(64, 400),
            shard_size=60,
            beam=1,
            probes=2,
            **FULL_RECALL_SETTINGS,
        )
    assert len(caplog.records) > 1
    assert audited_recall == sum(row[1] for row in rows) / adjacency.sum() == 1


def test_query_audits_recall_on_every_twentieth_id_against_all_rows(
    spark, sample, tmp_path, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "_AUDIT_BLOCK_VALUES", 2000)
    sample_vectors = np.array(
        [vector for (vector,) in read_parquet_rows(sample, "embeddings", "embedding")]
    )
    vectors = np.vstack(
        [sample_vectors, make_near_threshold_pairs(sample_vectors.shape[1], 400)]
    ).astype(np.float32)
    table(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors))).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    normalized = l2_normalize(vectors, vectors.shape[1])
    adjacency = (normalized @ normalized.T >= 0.95) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = find_connected_components(len(vectors), lambda i, j: adjacency[i, j])
    audit_metrics = (1, adjacency[::20].sum())
    expected = [
        (n, adjacency[n].sum(), min(component), n == min(component), *audit_metrics)
        for n, component in enumerate(components)
    ]
    assert collect_sorted_tuples(embedding_components(spark, str(tmp_path))) == expected


def test_probe_count_for_anisotropic_vectors_does_not_grow_with_table_size():
    rng = np.random.default_rng(2)
    settings = GraphSettings()
    vectors = random_vectors_at_cosine(
        np.repeat(np.eye(1, 384), 5000, axis=0), math.sqrt(0.85), rng
    )
    for row_count in (50_000, 5_000_000):
        clusters = Clusters.fit(
            vectors[30:], Clusters.centres_for(4 * row_count / settings.shard_size)
        )
        assert set(
            map(len, clusters.near(vectors[:30], settings.probes, math.sqrt(0.1)))
        ) == {settings.probes}


def test_pair_is_counted_once_across_shared_clusters():
    for other_clusters in permutations(range(5), 3):
        probed_clusters = [[0, 1, 2], list(other_clusters)]
        keep_flags = []
        for query, member in ((0, 1), (1, 0)):
            for cluster in set(probed_clusters[query]) & set(
                probed_clusters[member][:2]
            ):
                rows = pa.table(
                    {
                        "node": [7, 8],
                        "clusters": probed_clusters,
                        "cluster": [cluster] * 2,
                    }
                )
                keep_flags += embedding_dedup._build_pair_dedup_filter(rows)(
                    np.array([query]), np.array([member])
                ).tolist()
        assert sum(keep_flags) == bool(keep_flags)


def test_beam_search_from_medoid_finds_near_duplicates_in_full_shard():
    vectors = make_near_threshold_pairs(64, 2000).astype(np.float32)
    settings = GraphSettings()
    neighbours = robust_prune(vectors[:2000], settings.degree, settings.alpha)
    graph = SearchGraph(
        vectors[:2000], np.nonzero(neighbours >= 0)[0], neighbours[neighbours >= 0], 40
    )
    matches = graph.within(
        vectors[2000:], np.full(2000, graph.medoid), 0.94, settings.beam
    )
    assert (
        sum(
            (batch.start + query_idx == match_idx).sum()
            for batch, query_idx, match_idx in matches
        )
        >= 0.97 * 2000
    )


def test_pruning_keeps_one_neighbour_per_direction():
    angles = np.array([0, 0.1, 0.2, 0.3, -0.25])
    neighbours = robust_prune(
        np.c_[np.cos(angles), np.sin(angles)].astype(np.float32), degree=3, alpha=1.2
    )
    assert neighbours[0].tolist() == [1, 4, -1]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
        [math.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, None),
        (None, [3e38, 0.0]),
        (11, [1.0]),
        (12, [1e-40, -0.0]),
        (13, [0.0, 1.0]),
    ]
    assert collect_sorted_tuples(
        group_similar_embeddings(
            with_conflicting_columns(table(spark, EMBEDDINGS_SCHEMA, rows + rows[-1:]))
        ).rows
    ) == [
        (None, 0, None, False),
        (None, 2, 11, False),
        *((vec_id, 0, vec_id, True) for vec_id in range(8)),
        (11, 2, 11, True),
        (12, 2, 11, False),
        *[(13, 1, 13, True)] * 2,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 1.0])]])
def test_zero_or_one_valid_vector(spark, rows):
    result = group_similar_embeddings(table(spark, EMBEDDINGS_SCHEMA, rows))
    assert (collect_sorted_tuples(result.rows), result.recall, result.links) == (
        [(1, 0, 1, True)] * len(rows),
        None,
        0,
    )
