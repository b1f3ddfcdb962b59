"""Nearest-neighbour search and clustering of tracks, using their seven audio scores as feature vectors."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.neighbors import nearest_neighbors
from linernotes.schemas import AUDIO_FEATURE, AUDIO_SCORE_COLUMNS, TRACK
from linernotes.session import materialize_and_measure
from linernotes.sources.store import Snapshot, open_tables


def approx_similar_tracks(
    spark: SparkSession, data_dir: str, neighbors: int = 5
) -> DataFrame:
    """Return the approximate nearest neighbours of every track with valid audio scores."""
    return nearest_neighbors(
        _audio_feature_vectors(open_tables(spark, data_dir)),
        "track_id",
        list(AUDIO_SCORE_COLUMNS),
        neighbors,
    )


def cluster_tracks_by_sound(
    spark: SparkSession, data_dir: str, clusters: int = 12
) -> DataFrame:
    """Run k-means on tracks with valid scores, and return each one's cluster and squared distance to its centroid."""
    points, point_count = materialize_and_measure(
        _audio_feature_vectors(open_tables(spark, data_dir)), "points", F.count("*")
    )
    points = points.withColumn(
        "features", array_to_vector(F.array(*AUDIO_SCORE_COLUMNS))
    )
    if point_count:
        # The scores are integers, so a convergence tolerance of 0.25 is sufficient.
        # Only the row solver handles fewer distinct points than clusters.
        predictions = (
            KMeans(k=clusters, seed=1, maxIter=30, tol=0.25, solver="row")
            .fit(points)
            .transform(points)
        )
    else:
        predictions = points.withColumn("prediction", F.lit(0))
    # Recompute the centroids (one row per cluster), since the model's lag the final assignment by one iteration.
    centroids = predictions.groupBy("prediction").agg(
        *(F.avg(score).alias(f"mean_{score}") for score in AUDIO_SCORE_COLUMNS)
    )
    squared_distance = sum(
        (F.col(score) - F.col(f"mean_{score}")) ** 2 for score in AUDIO_SCORE_COLUMNS
    )
    return predictions.join(F.broadcast(centroids), "prediction").select(
        "track_id",
        (F.col("prediction") + 1).alias("cluster_no"),
        squared_distance.alias("squared_distance"),
    )


def _audio_feature_vectors(snapshot: Snapshot) -> DataFrame:
    has_valid_scores = reduce(
        and_, (F.col(score).between(0, 100) for score in AUDIO_SCORE_COLUMNS)
    )
    features = (
        snapshot.read(AUDIO_FEATURE)
        .filter(has_valid_scores)
        .select("track_id", *AUDIO_SCORE_COLUMNS)
    )
    return features.join(snapshot.read(TRACK), "track_id", "left_semi")
