"""Toxicity scoring with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The model follows Wang and Manning (2012). Each feature is the log-scaled frequency of a hashed n-gram multiplied
by its log-count ratio between toxic and clean texts. Logistic regression then learns the feature weights.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.llm.adam import Adam
from linernotes.llm.batches import (
    MAX_BATCH_BYTES,
    encode_characters,
    apply_batch_udf,
    split_batch,
    runs,
)
from linernotes.llm.tables import bounded_sample, sanitize_text
from linernotes.operators.relational import union_all
from linernotes.session import materialize, materialize_and_measure, workspace

NGRAM_SIZES = (3, 4, 5, 6)
THRESHOLD = 0.5
MAX_ROWS_PER_CLASS = 10_000
WINDOW_CHARACTERS, WINDOW_STRIDE = 4000, 3000

_HASH_BITS = 22
# An n-gram is selected as a feature if a G-test finds it more frequent in toxic texts at p < 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Rates are per 1,000 characters, smoothed by adding 500 to the length so that one word cannot dominate a short text.
_RATE_PER, _RATE_PADDING = 1000, 500
_L1, _L2, _STEPS = 0.5, 1.0, 200
# Cap the bias so that a text with no selected n-grams is never rejected, regardless of the class prior.
_MAX_BIAS = -0.5
_TEXTS_PER_TASK = 2500
_WINDOWS_AT_ONCE = 512


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the selected n-grams and their weights (log-count ratio times learned coefficient)."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic. Null and empty texts score below 0.5, from the bias alone.

        A long text gets the maximum score over its overlapping windows, so a toxic passage is not diluted.
        """
        return apply_batch_udf(self._score_texts, "double", sanitize_text(text))

    def _score_texts(self, texts: list[str]) -> np.ndarray:
        max_logits = np.full(len(texts), -np.inf)
        windows = (
            (text_idx, window)
            for text_idx, text in enumerate(texts)
            for window in _sliding_windows(text)
        )
        while batch := list(islice(windows, _WINDOWS_AT_ONCE)):
            text_indices, window_texts = map(list, zip(*batch))
            rows, columns, rates = _rates(window_texts, self.grams)
            np.maximum.at(
                max_logits,
                text_indices,
                np.bincount(rows, rates * self.weights[columns], len(batch)),
            )
        return _sigmoid(self.bias + max_logits)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int = MAX_ROWS_PER_CLASS
) -> ToxicityModel:
    """Train a model on (doc_id, text) documents and (doc_id, toxic) labels of 0 or 1.

    At most `max_rows_per_class` labelled documents per class are sampled by a hash of their ids. N-gram counting
    and model fitting run on the executors, one regression per shard. The per-shard coefficients are collected and
    averaged (Mann et al., 2009); the texts are never collected.

    Null ids and null labels are dropped. Documents are deduplicated by id and by text, and count as toxic if any of
    their labels is toxic. Other columns are ignored. Without labels, every text scores below `THRESHOLD`.
    """
    with workspace(docs.sparkSession):
        class_counts = F.array(
            F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)
        )
        sample = _sample_labelled_texts(docs, labels, max_rows_per_class)
        texts, (n_clean, n_toxic) = materialize_and_measure(
            sample, "labelled", class_counts
        )
        prior = float(np.log((n_toxic + 0.5) / (n_clean + 1)))
        if not (n_clean and n_toxic):
            return ToxicityModel(
                np.zeros(0, np.int64), np.zeros(0), min(prior, _MAX_BIAS)
            )
        n_shards = 1 + (n_clean + n_toxic) // _TEXTS_PER_TASK
        features = (
            _log_count_ratios(texts.coalesce(n_shards), n_clean, n_toxic)
            .toArrow()
            .sort_by("gram")
        )
        grams = features["gram"].to_numpy()
        ratios = features["ratio"].to_numpy()

        def fit_shard(shard: pa.Table) -> pa.Table:
            return _fit_logistic_regression(
                shard.sort_by("text"),
                grams,
                ratios,
                prior,
                len(shard) / (n_clean + n_toxic),
            )

        sharded = texts.withColumn(
            "shard", F.pmod(F.xxhash64("text"), F.lit(n_shards))
        ).groupBy("shard")
        shard_models = sorted(
            sharded.applyInArrow(
                fit_shard, "bias double, coefficients array<double>"
            ).collect()
        )
    bias, coefficients = (np.sum(values, axis=0) for values in zip(*shard_models))
    is_active = coefficients > 0
    return ToxicityModel(
        grams[is_active], (coefficients * ratios)[is_active], float(bias)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `text` scores below `threshold`, unchanged and including duplicates. Does not shuffle."""
    return docs.filter(model.score("text") < threshold)


def _sample_labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    valid_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    sampled_labels = union_all(
        bounded_sample(valid_labels.filter(F.col("toxic") == label), limit)
        for label in (0, 1)
    )
    joined = docs.select("doc_id", "text").join(
        F.broadcast(materialize(sampled_labels, "chosen")), "doc_id"
    )
    unique_docs = joined.groupBy("doc_id", "toxic").agg(
        F.max(sanitize_text("text")).alias("text")
    )
    unique_docs = materialize(
        unique_docs.withColumn("digest", F.sha2("text", 256)), "texts"
    )
    # Deduplicate on the digests (at most 2 * `limit` of them) to avoid shuffling the texts again.
    by_digest = unique_docs.coalesce(1).groupBy("digest")
    canonical_ids = by_digest.agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    return (
        unique_docs.drop("toxic")
        .join(F.broadcast(canonical_ids.drop("digest")), "doc_id")
        .select("text", "toxic")
    )


def _log_count_ratios(texts: DataFrame, clean: int, toxic: int) -> DataFrame:
    """Return (gram, ratio) for the n-grams with a significantly higher document frequency in toxic texts."""
    counts = texts.mapInArrow(
        _count_document_frequencies, "gram long, clean int, toxic int"
    )
    counts = counts.groupBy("gram").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )
    clean_freq = F.col("clean")
    toxic_freq = F.col("toxic")

    def log_likelihood(doc_freq: Column, total: int) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / total)).otherwise(0.0)
            for count in (doc_freq, total - doc_freq)
        )

    per_class_ll = log_likelihood(clean_freq, clean) + log_likelihood(toxic_freq, toxic)
    is_significant = (
        2 * (per_class_ll - log_likelihood(clean_freq + toxic_freq, clean + toxic))
        > _CHI_SQUARED_THRESHOLD
    )
    ratio = F.log((toxic_freq + 1) / (toxic + 2)) - F.log(
        (clean_freq + 1) / (clean + 2)
    )
    return counts.filter(is_significant & (ratio > 0)).select(
        "gram", ratio.alias("ratio")
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the clean and toxic texts in the partition that contain each n-gram."""
    counts = np.zeros((2, 1 << _HASH_BITS), np.int32)
    # Sorting all n-grams takes 100+ bytes per character, so use smaller batches than the default.
    for sub_batch in (
        sub_batch
        for batch in batches
        for sub_batch in split_batch(batch, MAX_BATCH_BYTES // 8)
    ):
        rows, grams, _ = _count_ngrams(*_normalise(sub_batch["text"].to_pylist()))
        np.add.at(
            counts.reshape(-1),
            sub_batch["toxic"].to_numpy()[rows] << _HASH_BITS | grams,
            np.int32(1),
        )
    seen_grams = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch(
        {
            "gram": seen_grams,
            "clean": counts[0, seen_grams],
            "toxic": counts[1, seen_grams],
        }
    )


def _fit_logistic_regression(
    shard: pa.Table, grams: np.ndarray, ratios: np.ndarray, prior: float, share: float
) -> pa.Table:
    """Fit an elastic-net logistic regression on one shard, scaling the result by its `share` of texts for averaging.

    Coefficients are constrained to be non-negative, so benign phrases cannot offset toxic ones.
    """
    # Keep the sparse matrix in blocks, at eight bytes per entry, so that each step needs little extra memory.
    blocks = []
    for sub_batch in (
        sub_batch for batch in shard.to_batches() for sub_batch in split_batch(batch)
    ):
        rows, columns, rates = _rates(sub_batch["text"].to_pylist(), grams)
        row_nnz = np.bincount(rows, minlength=len(sub_batch))
        blocks.append(
            (
                sub_batch["toxic"].to_numpy(),
                row_nnz,
                np.int32(columns),
                np.float32(rates * ratios[columns]),
            )
        )
    # Partially rebalance the classes, using the square root of the class ratio.
    class_weights = np.array([1, np.exp(-prior / 2)])
    coefficients = np.zeros(len(ratios))
    bias = np.array([prior])
    optimizer = Adam([coefficients, bias], [0.03, 0.2], _STEPS)
    for _ in range(_STEPS):
        coef_grads = share * (_L1 + _L2 * coefficients)
        bias_grad = np.zeros(1)
        for labels, row_nnz, columns, values in blocks:
            logits = bias.repeat(len(labels))
            nonempty = row_nnz > 0
            logits[nonempty] += np.add.reduceat(
                coefficients.take(columns) * values,
                (row_nnz.cumsum() - row_nnz)[nonempty],
            )
            errors = class_weights[labels] * (_sigmoid(logits) - labels)
            coef_grads += np.bincount(
                columns, errors.repeat(row_nnz) * values, len(ratios)
            )
            bias_grad += errors.sum()
        optimizer.step([coef_grads, bias_grad])
        np.maximum(coefficients, 0, out=coefficients)
        np.minimum(bias, _MAX_BIAS, out=bias)
    return pa.table(
        {
            "bias": share * bias,
            "coefficients": pa.array([share * coefficients], pa.list_(pa.float64())),
        }
    )


def _sliding_windows(text: str) -> Iterator[str]:
    last_start = max(len(text) - WINDOW_CHARACTERS, 0)
    return (
        text[start : start + WINDOW_CHARACTERS]
        for start in (*range(0, last_start, WINDOW_STRIDE), last_start)
    )


def _rates(
    texts: list[str], grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log-scaled frequencies of `grams` in `texts` as a sparse COO matrix (rows, columns, values)."""
    vocab_mask = np.zeros(1 << _HASH_BITS, bool)
    vocab_mask[grams] = True
    codes, ends = _normalise(texts)
    rows, matched_grams, counts = _count_ngrams(codes, ends, vocab_mask)
    lengths = np.diff(ends, prepend=0)
    return (
        rows,
        np.searchsorted(grams, matched_grams),
        np.log1p(counts * _RATE_PER / (lengths[rows] + _RATE_PADDING)),
    )


def _normalise(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Normalize texts to lowercase words surrounded by single spaces.

    Returns the concatenated code points and the end offset of each text.
    """
    codes = encode_characters("".join(f" {text} " for text in texts), _letter_or_space)
    lengths = np.array([len(text) + 2 for text in texts], np.intp)
    starts = np.cumsum(lengths) - lengths
    keep_mask = codes != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[starts] = True
    return codes[keep_mask], np.cumsum(
        np.add.reduceat(keep_mask, starts, dtype=np.intp)
    )


def _letter_or_space(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
    )


def _count_ngrams(
    codes: np.ndarray, ends: np.ndarray, vocab_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return sorted (text index, n-gram hash, count) arrays, restricted to the hashes in `vocab_mask` if given."""
    keys, counts = np.zeros((2, 0), np.int64)
    for chunk in runs(len(codes)):
        chunk_keys, chunk_counts = np.unique(
            _hash_ngrams(chunk, codes, ends, vocab_mask), return_counts=True
        )
        positions = np.searchsorted(keys, chunk_keys)
        exists = np.append(keys, -1)[positions] == chunk_keys
        counts[positions[exists]] += chunk_counts[exists]
        keys = np.insert(keys, positions[~exists], chunk_keys[~exists])
        counts = np.insert(counts, positions[~exists], chunk_counts[~exists])
    return keys >> _HASH_BITS, keys & ((1 << _HASH_BITS) - 1), counts


def _hash_ngrams(
    chunk: slice, codes: np.ndarray, ends: np.ndarray, vocab_mask: np.ndarray | None
) -> np.ndarray:
    """Return a packed (text index, hash) key for each n-gram that starts within `chunk`."""
    chunk_codes = codes[chunk.start : chunk.stop + max(NGRAM_SIZES) - 1]
    rolling_hash, keys = chunk_codes, []
    for size in range(2, max(NGRAM_SIZES) + 1):
        rolling_hash = (
            rolling_hash[:-1] * np.uint32(0x01000193) + chunk_codes[size - 1 :]
        )
        if size in NGRAM_SIZES:
            hashes = (
                rolling_hash[: chunk.stop - chunk.start] * np.uint32(0x9E3779B1)
            ) >> np.uint32(32 - _HASH_BITS)
            positions = (
                np.arange(len(hashes))
                if vocab_mask is None
                else np.flatnonzero(vocab_mask.take(hashes))
            )
            rows = np.searchsorted(ends, chunk.start + positions, side="right")
            keys.append(
                (rows << _HASH_BITS | hashes[positions])[
                    chunk.start + size + positions <= ends[rows]
                ]
            )
    return np.concatenate(keys)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
