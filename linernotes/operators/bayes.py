"""Naive Bayes classifiers that store their models as DataFrames, so they scale to any number of labels and words.

Fitting is an aggregation; scoring is a join and an aggregation. Examples need an `id` and, for training, a `label`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.operators.ordering import add_global_row_number
from linernotes.operators.relational import lookup
from linernotes.session import materialize

Model = dict[str, DataFrame]

LABELS_PER_BLOCK = 1000


@dataclass(frozen=True)
class GaussianNaiveBayes:
    """Models each feature column in `measures` as an independent normal distribution per label."""

    measures: Sequence[str]
    tables = ("labels",)

    def fit(self, training: DataFrame) -> Model:
        global_variances = training.agg(
            *(F.var_pop(name) for name in self.measures)
        ).first()
        statistics = [F.log(F.count("*")).alias("prior")]
        for name, global_variance in zip(self.measures, global_variances):
            # Variance smoothing: add one pseudo-example per label whose squared deviation is the global variance.
            variance = (F.var_pop(name) * F.count("*") + (global_variance or 1.0)) / (
                F.count("*") + 1
            )
            statistics += [
                F.avg(name).alias(f"{name}_mean"),
                variance.alias(f"{name}_variance"),
            ]
        return {
            "labels": add_global_row_number(
                training.groupBy("label").agg(*statistics), ["label"], "label_no"
            ).rows
        }

    def predict(self, examples: DataFrame, model: Model) -> DataFrame:
        def score(label: Column) -> Column:
            log_prob = label.prior
            for name in self.measures:
                variance = label[f"{name}_variance"]
                deviation = F.col(name) - label[f"{name}_mean"]
                log_prob -= (F.log(variance) + deviation * deviation / variance) / 2
            return log_prob

        return _predict_best_label(
            examples.select("id", *self.measures), "id", model["labels"], score
        )


@dataclass(frozen=True)
class MultinomialNaiveBayes:
    """A multinomial model over each example's distinct `words`, with chi-squared feature selection.

    A word is selected if it occurs in at least `min_examples` examples and its chi-squared statistic across labels
    exceeds twice the degrees of freedom, which is unlikely by chance. All other words would only add noise.
    """

    min_examples: int
    tables = ("labels", "words")

    def fit(self, training: DataFrame) -> Model:
        label_sizes = training.groupBy("label").agg(F.count("*").alias("examples"))
        labels, label_count = add_global_row_number(label_sizes, ["label"], "label_no")
        label_fraction = F.col("examples") / labels.agg(F.sum("examples")).first()[0]
        word_counts = (
            training.select("label", F.explode("words").alias("word"))
            .groupBy("word", "label")
            .count()
        )
        word_counts = materialize(lookup(word_counts, labels, "label"), "uses")

        total_count = F.sum("count")
        chi_squared = (
            F.sum(F.col("count") ** 2 / label_fraction) / total_count - total_count
        )
        is_selected = (total_count >= self.min_examples) & (
            chi_squared > 2 * (label_count - 1)
        )
        vocabulary = materialize(
            word_counts.groupBy("word")
            .agg(is_selected.alias("telling"))
            .filter("telling"),
            "telling",
        )
        word_counts = word_counts.join(vocabulary, "word", "left_semi")
        totals = labels.join(
            word_counts.groupBy("label_no").agg(total_count.alias("uses")),
            "label_no",
            "left",
        ).fillna(0, "uses")
        log_denominator = _fixed_point_log(
            F.col("uses") + max(vocabulary.count(), 1)
        ).alias("cost_per_word")
        return {
            "labels": totals.select(
                "label_no",
                "label",
                _fixed_point_log(F.col("examples")).alias("prior"),
                log_denominator,
            ),
            "words": word_counts.select(
                "word",
                "label_no",
                _fixed_point_log(F.col("count") + 1).alias("evidence"),
            ),
        }

    def predict(self, examples: DataFrame, model: Model) -> DataFrame:
        """Return the best label and its score for each example.

        The score of a label that shares no words with an example depends only on the example's number of known
        words, so the best fallback label is computed once per length.
        """
        words = examples.select("id", F.explode("words").alias("word"))
        known_words = materialize(
            lookup(words, model["words"].select("word").distinct(), "word"), "known"
        )
        lengths = (
            examples.select("id")
            .join(known_words.groupBy("id").count(), "id", "left")
            .fillna(0, "count")
        )
        lengths = materialize(lengths, "lengths")

        def base_score(label: Column | DataFrame) -> Column:
            return label["prior"] - F.col("count") * label["cost_per_word"]

        fallbacks = _predict_best_label(
            lengths.select("count").distinct(), "count", model["labels"], base_score
        )
        evidence = (
            lookup(known_words, model["words"], "word")
            .groupBy("id", "label_no")
            .agg(F.sum("evidence").alias("sum"))
        )
        candidates = lookup(evidence, model["labels"], "label_no").join(lengths, "id")
        scored = candidates.select(
            "id", "label", (base_score(candidates) + F.col("sum")).alias("score")
        )
        return _argmax_label(
            scored.unionByName(lookup(lengths, fallbacks, "count").drop("count")), "id"
        )


def _predict_best_label(
    rows: DataFrame, key: str, labels: DataFrame, score: Callable[[Column], Column]
) -> DataFrame:
    """Return the top-scoring label per key. Labels are scored in array blocks to avoid producing a row per label."""
    last_block = (labels.count() - 1) // LABELS_PER_BLOCK
    block_no = (
        F.floor((F.col("label_no") - 1) / LABELS_PER_BLOCK)
        .cast("int")
        .alias("block_no")
    )
    blocks = materialize(
        labels.groupBy(block_no).agg(F.collect_list(F.struct("*")).alias("block")),
        "blocks",
    )
    joined = lookup(
        rows.withColumn("block_no", F.explode(F.sequence(F.lit(0), F.lit(last_block)))),
        blocks,
        "block_no",
    )
    scored = F.transform(
        "block",
        lambda label: F.struct(
            score(label).alias("score"), label["label"].alias("label")
        ),
    )
    best_per_block = joined.select(key, F.inline(F.array(F.array_max(scored))))
    return _argmax_label(best_per_block, key) if last_block else best_per_block


def _argmax_label(scored: DataFrame, key: str) -> DataFrame:
    """Return the highest `score` and its `label` for each key."""
    return (
        scored.groupBy(key)
        .agg(F.max(F.struct("score", "label")).alias("best"))
        .select(key, "best.*")
    )


def _fixed_point_log(value: Column) -> Column:
    """Return the log in integer millionths, so sums are order-independent and identical examples get the same label."""
    return F.round(F.log(value) * 1e6).cast("long")
