"""Models that predict the genre, emotion or popularity of tracks where it is missing.

All three models are fitted in closed form from aggregates over the training set. Tracks whose hash ends in 0, 1
or 2 form the holdout set. The split is deterministic and stays stable as the catalogue grows, so holdout
predictions can be used to evaluate a model.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.text import leading_genre
from linernotes.operators.bayes import GaussianNaiveBayes, MultinomialNaiveBayes
from linernotes.plans.catalog.tracks import with_album
from linernotes.schemas import AUDIO_FEATURE, AUDIO_SCORE_COLUMNS, TRACK, TRACK_LYRICS
from linernotes.session import materialize, scratch_path
from linernotes.sources.files import FileSystemClient
from linernotes.sources.store import Snapshot, open_tables

# Minimum document frequency: the lyrics model ignores words that appear in fewer songs than this.
MIN_SONGS = 3

# (lower bound, upper bound, default for missing values) for each numeric feature.
AUDIO_RANGES = {
    "tempo": (0, 300, 120),
    "loudness": (-60, 10, -10),
    **dict.fromkeys(AUDIO_SCORE_COLUMNS, (0, 100, 50)),
}
TRACK_RANGES = {
    "duration_ms": (0, 900_000, 210_000),
    "release_year": (1900, 2100, 2010),
}

# Matches a word, or a single character in scripts that are written without spaces.
_TOKEN_PATTERN = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}]|[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class ModelSpec:
    """A model's target and prediction columns, with callables to build its dataset, fit and save it, and apply it."""

    target: str
    prediction: str
    prediction_type: str
    examples: Callable[[Snapshot], DataFrame]
    fit: Callable[[DataFrame, str], None]
    apply: Callable[[DataFrame, str], DataFrame]

    def suggest(self, tables: Snapshot, model_dir: str | None) -> DataFrame:
        model_dir = model_dir or scratch_path(tables.spark, "model")
        model_exists = FileSystemClient(tables.spark, model_dir).exists(model_dir)
        return (
            self.score(tables, model_dir)
            if model_exists
            else self.train(tables, model_dir)
        )

    def train(self, tables: Snapshot, model_dir: str) -> DataFrame:
        """Fit the model, save it atomically to `model_dir`, and score all tracks."""
        examples = materialize(self.examples(tables), "examples")
        training = examples.filter(~F.col("held_out") & F.col(self.target).isNotNull())
        if training.isEmpty():
            return self._report(
                examples.withColumn(
                    self.prediction, F.lit(None).cast(self.prediction_type)
                )
            )
        FileSystemClient(tables.spark, model_dir).create_folder(
            model_dir, partial(self.fit, training)
        )
        return self._report(self.apply(examples, model_dir))

    def score(self, tables: Snapshot, model_dir: str) -> DataFrame:
        """Score tracks with a model previously saved by `train`."""
        return self._report(self.apply(self.examples(tables), model_dir))

    def _report(self, predictions: DataFrame) -> DataFrame:
        return predictions.select("track_id", "held_out", self.target, self.prediction)


def _is_held_out() -> Column:
    return F.right("track_hash", F.lit(1)).isin("0", "1", "2").alias("held_out")


def _clamp_features(ranges: dict[str, tuple[int, int, int]]) -> list[Column]:
    """Impute missing values and clamp each feature, so that outliers and infinities cannot dominate the fit."""

    def clamp(name: str, lower_bound: int, upper_bound: int, default: int) -> Column:
        imputed = F.coalesce(
            F.nanvl(F.col(name).cast("double"), F.lit(None)), F.lit(default)
        )
        return F.least(
            F.greatest(imputed, F.lit(lower_bound)), F.lit(upper_bound)
        ).alias(name)

    return [clamp(name, *limits) for name, limits in ranges.items()]


def _build_classifier_spec(
    label_name: str,
    build_examples: Callable[[Snapshot], DataFrame],
    classifier: GaussianNaiveBayes | MultinomialNaiveBayes,
) -> ModelSpec:
    target_col = f"true_{label_name}"
    prediction_col = f"predicted_{label_name}"

    def fit(training: DataFrame, folder: str) -> None:
        for name, df in classifier.fit(
            training.withColumnRenamed(target_col, "label")
        ).items():
            df.write.parquet(f"{folder}/{name}")

    def predict(tracks: DataFrame, folder: str) -> DataFrame:
        model = {
            name: tracks.sparkSession.read.parquet(f"{folder}/{name}")
            for name in classifier.tables
        }
        predictions = classifier.predict(
            tracks.withColumnRenamed("track_id", "id"), model
        )
        return tracks.join(
            predictions.select("id", "label").toDF("track_id", prediction_col),
            "track_id",
        )

    return ModelSpec(target_col, prediction_col, "string", build_examples, fit, predict)


def _genre_examples(tables: Snapshot) -> DataFrame:
    tracks = tables.read(TRACK).join(tables.read(AUDIO_FEATURE), "track_id")
    return tracks.select(
        "track_id",
        _is_held_out(),
        leading_genre("genre").alias("true_genre"),
        *_clamp_features(AUDIO_RANGES),
    )


def _emotion_examples(tables: Snapshot) -> DataFrame:
    # Deduplicate tokens within each song so that repeated choruses do not inflate the counts.
    tokens = F.array_distinct(
        F.regexp_extract_all(F.lower("lyrics"), F.lit(_TOKEN_PATTERN), 0)
    )
    tokenized_lyrics = (
        tables.read(TRACK_LYRICS)
        .dropna(subset="lyrics")
        .select("track_id", tokens.alias("words"))
    )
    tracks = tables.read(TRACK).select(
        "track_id", _is_held_out(), F.col("emotion").alias("true_emotion")
    )
    return tracks.join(tokenized_lyrics, "track_id")


def _popularity_examples(tables: Snapshot) -> DataFrame:
    tracks = with_album(tables).join(tables.read(AUDIO_FEATURE), "track_id", "left")
    categorical_cols = [leading_genre("genre").alias("genre"), "emotion", "explicit"]
    return tracks.select(
        "track_id",
        _is_held_out(),
        "popularity",
        *categorical_cols,
        *_clamp_features(AUDIO_RANGES | TRACK_RANGES),
    )


def _fit_popularity(training: DataFrame, folder: str) -> None:
    min_label, max_label = training.agg(
        F.min("popularity"), F.max("popularity")
    ).first()
    clamp_sql = f"SELECT *, least(greatest(prediction, {min_label}), {max_label}) AS predicted_popularity FROM __THIS__"
    stages = [
        FeatureHasher(
            inputCols=["genre", "emotion"], outputCol="tags", numFeatures=512
        ),
        VectorAssembler(
            inputCols=["tags", "explicit", *AUDIO_RANGES, *TRACK_RANGES],
            outputCol="features",
        ),
        LinearRegression(labelCol="popularity", solver="normal", regParam=0.5),
        SQLTransformer(statement=clamp_sql),
    ]
    Pipeline(stages=stages).fit(training).write().session(training.sparkSession).save(
        folder
    )


def _predict_popularity(tracks: DataFrame, folder: str) -> DataFrame:
    return PipelineModel.load(folder).transform(tracks)


GENRE_MODEL = _build_classifier_spec(
    "genre", _genre_examples, GaussianNaiveBayes(list(AUDIO_RANGES))
)
EMOTION_MODEL = _build_classifier_spec(
    "emotion", _emotion_examples, MultinomialNaiveBayes(MIN_SONGS)
)
POPULARITY_MODEL = ModelSpec(
    "popularity",
    "predicted_popularity",
    "double",
    _popularity_examples,
    _fit_popularity,
    _predict_popularity,
)


def predict_genre(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each track's primary genre from its audio features.

    Loads the model from `model_dir` if it exists; otherwise trains one and saves it there.
    """
    return GENRE_MODEL.suggest(open_tables(spark, data_dir), model_dir)


def predict_emotion(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each track's emotion tag from its lyrics, skipping tracks that have none.

    Loads the model from `model_dir` if it exists; otherwise trains one and saves it there.
    """
    return EMOTION_MODEL.suggest(open_tables(spark, data_dir), model_dir)


def predict_popularity(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each track's popularity from its tags, duration, release year and audio features.

    Loads the model from `model_dir` if it exists; otherwise trains one and saves it there.
    """
    return POPULARITY_MODEL.suggest(open_tables(spark, data_dir), model_dir)
