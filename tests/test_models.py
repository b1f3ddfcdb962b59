from collections import Counter, defaultdict

import numpy as np
import pytest

from linernotes.operators import bayes
from linernotes.plans.models import suggestions
from linernotes.plans.models.forecast import forecast_daily_likes
from linernotes.plans.models.sound import approx_similar_tracks, cluster_tracks_by_sound
from linernotes.schemas import AUDIO_SCORE_COLUMNS
from linernotes.sources.store import open_tables
from tests.support import (
    timestamp_at,
    run_sql,
    sample_dir,
    collect_sorted_tuples,
    write_tables,
)

PREDICTORS = [
    suggestions.predict_genre,
    suggestions.predict_emotion,
    suggestions.predict_popularity,
]


def load_audio_vectors(data_dir):
    valid_condition = " AND ".join(
        f"{column} BETWEEN 0 AND 100" for column in AUDIO_SCORE_COLUMNS
    )
    query = f"SELECT track_id, {', '.join(AUDIO_SCORE_COLUMNS)} FROM audio_feature SEMI JOIN track USING (track_id) WHERE {valid_condition}"
    rows = np.array(collect_sorted_tuples(run_sql(data_dir, query)))
    return rows[:, 0], rows[:, 1:]


def write_tracks_with_vectors(folder, vectors):
    tracks = [
        (track_id, f"hash{track_id}", "", None, None, None, None, False)
        for track_id in range(len(vectors))
    ]
    return write_tables(
        folder,
        track=tracks,
        audio_feature=[(n, 0.0, 0.0, *vector) for n, vector in enumerate(vectors)],
    )


def check_neighbours_and_get_recall(spark, data_dir):
    """Validate each track's neighbour list and return recall@5, counting ties with the true fifth neighbour as hits."""
    ids, vectors = load_audio_vectors(data_dir)
    k = min(5, len(ids) - 1)
    neighbour_lists = np.array(
        collect_sorted_tuples(approx_similar_tracks(spark, data_dir))
    ).reshape(len(ids), k, 4)
    hits = 0
    for track_id, vector, rows in zip(ids, vectors, neighbour_lists):
        distances = ((vectors - vector) ** 2).sum(axis=1)
        neighbours = [
            (distances[np.searchsorted(ids, neighbour_id)], neighbour_id)
            for neighbour_id in set(rows[:, 2]) - {track_id}
        ]
        assert rows.tolist() == [
            [track_id, rank, neighbour_id, distance]
            for rank, (distance, neighbour_id) in enumerate(sorted(neighbours), 1)
        ]
        hits += (rows[:, 3] <= np.partition(distances, k)[k]).sum()
    return hits / (len(ids) * k)


def test_similar_tracks_have_high_recall(spark):
    assert check_neighbours_and_get_recall(spark, sample_dir("sf0.1")) >= 0.95


@pytest.mark.parametrize(
    "points",
    [[[5] * 7] * 40 + [[6] * 7, [100] * 7, [101] * 7, [None] * 7], [[0] * 7, [9] * 7]],
)
def test_similar_tracks_are_exact_with_duplicate_vectors_or_few_tracks(
    spark, tmp_path, points
):
    assert (
        check_neighbours_and_get_recall(
            spark, write_tracks_with_vectors(tmp_path, points)
        )
        == 1
    )


def reference_kmeans_cost(vectors, seed):
    centroids = vectors[
        np.random.default_rng(seed).choice(len(vectors), 12, replace=False)
    ].astype(float)
    for _ in range(100):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        assignments = distances.argmin(axis=1)
        centroids = np.array(
            [
                vectors[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    return distances.min(axis=1).sum()


def test_clusters_have_low_cost_and_report_distance_to_centroid(spark, sample):
    ids, vectors = load_audio_vectors(sample)
    track_ids, clusters, distances = map(
        np.array, zip(*collect_sorted_tuples(cluster_tracks_by_sound(spark, sample)))
    )
    assert track_ids.tolist() == ids.tolist()
    assert set(clusters) == set(range(1, 13))
    centroids = {
        cluster: vectors[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assert distances == pytest.approx(
        ((vectors - [centroids[cluster] for cluster in clusters]) ** 2).sum(axis=1)
    )
    assert distances.sum() <= 1.1 * min(
        reference_kmeans_cost(vectors, seed) for seed in range(10)
    )


def test_fewer_points_than_clusters(spark, tmp_path):
    rows = collect_sorted_tuples(
        cluster_tracks_by_sound(
            spark, write_tracks_with_vectors(tmp_path, [[1] * 7, [1] * 7, [90] * 7])
        )
    )
    assert rows[0][1] == rows[1][1] != rows[2][1]
    assert [distance for _, _, distance in rows] == [0, 0, 0]


@pytest.mark.parametrize(
    ("query", "margin"),
    [(suggestions.predict_genre, 0.25), (suggestions.predict_emotion, 0.35)],
)
def test_classifier_beats_majority_class_baseline_on_held_out_tracks(
    spark, sample, tmp_path, query, margin
):
    rows = collect_sorted_tuples(query(spark, sample, str(tmp_path / "model")))
    train_label_counts = Counter(
        label for _, held_out, label, _ in rows if label and not held_out
    )
    test_pairs = [
        (label, predicted)
        for _, held_out, label, predicted in rows
        if label and held_out
    ]
    majority_label = train_label_counts.most_common(1)[0][0]
    assert (
        np.mean(
            [
                (label == predicted) - (label == majority_label)
                for label, predicted in test_pairs
            ]
        )
        >= margin
    )
    # The new tracks are all held out, so their predictions can only come from the saved model.
    new_rows = collect_sorted_tuples(
        query(
            spark, write_tiny_catalog(tmp_path / "later", "a2"), str(tmp_path / "model")
        )
    )
    assert {predicted for *_, predicted in rows + new_rows} <= set(train_label_counts)


def test_popularity_beats_mean_baseline_and_saved_model_reproduces_predictions(
    spark, sample, tmp_path
):
    rows = collect_sorted_tuples(
        suggestions.predict_popularity(spark, sample, str(tmp_path / "model"))
    )
    train_labels = [
        value for _, held_out, value, _ in rows if value is not None and not held_out
    ]
    actual, predicted = np.array(
        [row[2:] for row in rows if row[1] and row[2] is not None]
    ).T
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(
        actual - np.mean(train_labels)
    )
    assert all(min(train_labels) <= row[3] <= max(train_labels) for row in rows)
    assert (
        collect_sorted_tuples(
            suggestions.POPULARITY_MODEL.score(
                open_tables(spark, sample), str(tmp_path / "model")
            )
        )
        == rows
    )


@pytest.mark.parametrize("query", PREDICTORS[:2])
def test_classifier_learns_300_labels_and_21000_discriminative_words(
    spark, tmp_path, monkeypatch, query
):
    monkeypatch.setattr(bayes, "LABELS_PER_BLOCK", 128)

    def make_words(label):
        return [f"w{label}x{i}" for i in range(70)]

    # Each label has three training songs containing all its words, plus one single-word held-out song per word.
    songs = [(label, "f", " ".join(make_words(label))) for label in range(300)] * 3
    songs += [(label, "0", word) for label in range(300) for word in make_words(label)]
    data_dir = write_tables(
        tmp_path,
        track=[
            (n, f"{n}{hash_suffix}", "", None, None, f"t{label}", f"t{label}", False)
            for n, (label, hash_suffix, _) in enumerate(songs)
        ],
        audio_feature=[
            (n, 0.0, 0.0, label % 20 * 5, label // 20 * 5)
            for n, (label, _, _) in enumerate(songs)
        ],
        track_lyrics=[(n, lyrics) for n, (_, _, lyrics) in enumerate(songs)],
    )
    assert [row[3] for row in collect_sorted_tuples(query(spark, data_dir))] == [
        f"t{label}" for label, _, _ in songs
    ]


def write_tiny_catalog(folder, first_hash):
    tracks = [(1, first_hash, "", None, None, "Pop,rap", "joy", False, 7)]
    tracks += [(2, "b0", "", 1, None, "jazz", "fear", True, 99)]
    audio_rows = [(1,), (2, float("nan"), float("-inf"), 2**31 - 1)]
    return write_tables(
        folder,
        track=tracks,
        audio_feature=audio_rows,
        track_lyrics=[(1, ""), (2, "未知 words")],
    )


@pytest.mark.parametrize(
    ("query", "learned"), list(zip(PREDICTORS, ["pop", "joy", 7.0]))
)
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, query, learned):
    assert [
        row[3]
        for row in collect_sorted_tuples(
            query(spark, write_tiny_catalog(tmp_path, "af"))
        )
    ] == [learned, learned]


@pytest.mark.parametrize("query", PREDICTORS)
def test_empty_training_set_returns_null_predictions(spark, tmp_path, query):
    assert [
        row[3]
        for row in collect_sorted_tuples(
            query(spark, write_tiny_catalog(tmp_path, "a2"))
        )
    ] == [None, None]


def test_forecast_beats_previous_day_baseline(spark, sample):
    query = "SELECT track_id, (max(e.created_at) OVER ())::DATE - e.created_at::DATE FROM track_like_event e"
    daily_counts_by_track = defaultdict(Counter)
    for track_id, days_ago in collect_sorted_tuples(
        run_sql(sample, f"{query} QUALIFY track_id IN (SELECT track_id FROM track)")
    ):
        daily_counts_by_track[track_id][days_ago] += 1
    rows = collect_sorted_tuples(forecast_daily_likes(spark, sample))
    assert [row[:3] for row in rows] == [
        (track_id, daily_counts[1], daily_counts[0])
        for track_id, daily_counts in daily_counts_by_track.items()
        if max(daily_counts) > 0
    ]
    _, previous, actual, forecast = np.array(rows).T
    assert forecast.min() >= 0
    assert abs(forecast - actual).sum() < 0.9 * abs(previous - actual).sum()


@pytest.mark.parametrize("earlier_days", [1, 6])
def test_target_day_does_not_leak_into_forecast(spark, tmp_path, earlier_days):
    likes = [
        (track_id, timestamp_at(days=day))
        for track_id in (1, 2)
        for day in range(earlier_days)
    ] * 2
    likes += [(2, timestamp_at(days=earlier_days))] * 50
    tracks = [
        (track_id, f"hash{track_id}", "", None, None, None, None, False)
        for track_id in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path,
        track=tracks,
        track_like_event=[(n, *like) for n, like in enumerate(likes)],
    )
    assert collect_sorted_tuples(forecast_daily_likes(spark, data_dir)) == [
        (1, 2, 0, 2.0),
        (2, 2, 50, 2.0),
    ]


@pytest.mark.parametrize(
    "query",
    [approx_similar_tracks, cluster_tracks_by_sound, forecast_daily_likes, *PREDICTORS],
)
def test_empty_catalog_returns_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []
