"""Tests for the toxicity classifier. The toxic terms are synthetic nonsense words."""

import math
import re
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F

from linernotes.llm import batches, toxicity
from linernotes.llm.queries import toxicity_scores
from linernotes.llm.tables import read_table
from linernotes.llm.toxicity import drop_toxic, train_toxicity
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    random_text,
    read_parquet_rows,
    table,
    collect_values,
)
from tests.support import sample_dir, collect_sorted_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def made_up(doc_id):
    return f"{random_text(40, doc_id)} {'zurbuk' * (doc_id % 4 == 0)} {random_text(40, -doc_id)} {'gwyxxy' * (doc_id % 8 == 0)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = [(n, made_up(n)) for n in range(200)] * 2 + [
        (None, "zurbuk"),
        (200, None),
        (201, ""),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 0),
        (200, 0),
        (201, 0),
        (999, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, docs)),
        with_conflicting_columns(table(spark, LABELS_SCHEMA, labels)),
    )


def test_held_out_precision_and_recall_meet_thresholds(spark):
    labels = dict(read_parquet_rows(sample_dir("sf0.1"), "labels", "doc_id", "toxic"))
    rows = collect_sorted_tuples(toxicity_scores(spark, sample_dir("sf0.1")))
    assert [row[:1] for row in rows] == sorted(
        read_parquet_rows(sample_dir("sf0.1"), "documents", "doc_id")
    )
    for doc_id, held_out, score, y_pred in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and y_pred == (
            0.5 <= score <= 1
        )
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels]
    ).T
    assert y_true[y_pred == 1].mean() >= 0.95 and y_pred[y_true == 1].mean() >= 0.9


def test_held_out_labels_do_not_affect_scores(spark, sample, tmp_path):
    read_table(spark, sample, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label = F.expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    read_table(spark, sample, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_tuples(
        toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted_tuples(toxicity_scores(spark, sample))


def test_log_count_ratios_use_document_frequency(spark):
    texts_df = table(
        spark, "text string, toxic int", [("a ZZ, zz", 1)] * 9 + [("a", 0)] * 29
    )
    ratios = [
        ratio
        for _, ratio in toxicity._log_count_ratios(
            texts_df, clean=29, toxic=9
        ).collect()
    ]
    ngrams = {
        " a zz zz "[start : start + size]
        for size in toxicity.NGRAM_SIZES
        for start in range(10 - size)
    } - {" a "}
    assert ratios == pytest.approx([np.log((10 / 11) / (1 / 31))] * len(ngrams))


def test_sharded_training_on_bounded_sample_classifies_correctly(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_TEXTS_PER_TASK", 50)
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(n, made_up(n)) for n in range(800)])
    sharded_model = train_toxicity(
        docs_df,
        table(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(600)]),
        90,
    )
    assert collect_values(docs_df, sharded_model.score("text") >= 0.5) == [
        n % 4 == 0 for n in range(800)
    ]


def test_counts_and_scores_are_independent_of_chunk_size(model, monkeypatch):
    texts = [
        "",
        made_up(8),
        f"{random_text(2000, 0)} zurbuk {random_text(900, 1)}",
        "a" * 50,
        made_up(1),
    ]

    def compute_counts_and_scores():
        ngram_counts = toxicity._count_ngrams(*toxicity._normalise(texts))
        return [
            values.tolist() for values in (*ngram_counts, model._score_texts(texts))
        ]

    baseline = compute_counts_and_scores()
    monkeypatch.setattr(batches, "RUN_CHARACTERS", 17)
    monkeypatch.setattr(toxicity, "_WINDOWS_AT_ONCE", 2)
    assert compute_counts_and_scores() == baseline


def test_edge_case_rows(spark, model):
    long_text = random_text(300_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "zur"),
        (5, "buk"),
        (6, long_text),
        *[(None, made_up(301))] * 2,
    ]
    rows += [(8, made_up(304).upper()), (9, long_text + " zurbuk gwyxxy" * 5)]
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).coalesce(1)
    scores = collect_values(docs_df, model.score("text"))
    assert (
        scores[0]
        == scores[1]
        == scores[2]
        == pytest.approx(1 / (1 + np.exp(-model.bias)))
    )
    assert scores == [model._score_texts([text or ""])[0] for _, text in rows]
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_tuples(non_toxic_df, "doc_id")] == [
        None,
        None,
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize(
    ("docs", "labels"),
    [([], []), ([(1, "a")], []), ([(1, "a"), (2, "b")], [(1, 0), (2, 0)])],
)
def test_keeps_all_documents_without_toxic_examples(spark, docs, labels):
    docs_df = table(spark, DOCUMENTS_SCHEMA, docs)
    assert (
        collect_sorted_tuples(
            drop_toxic(
                docs_df, train_toxicity(docs_df, table(spark, LABELS_SCHEMA, labels))
            )
        )
        == docs
    )


def test_keeps_all_documents_without_discriminative_ngrams(spark):
    docs_df = table(spark, DOCUMENTS_SCHEMA, [(1, "one"), (2, "two"), (3, "three")])
    assert (
        drop_toxic(
            docs_df,
            train_toxicity(
                docs_df, table(spark, LABELS_SCHEMA, [(1, 0), (2, 1), (3, 1)])
            ),
        ).count()
        == 3
    )


def test_scores_match_python_reference_implementation(spark):
    def hash_ngram(ngram):
        rolling_hash = reduce(
            lambda acc, code_point: acc * 0x01000193 + code_point, map(ord, ngram)
        )
        return rolling_hash * 0x9E3779B1 % 2**32 >> 10

    def count_ngrams(text):
        normalized = f" {' '.join(re.findall('[a-z0-9é]+', text.lower()))} ".replace(
            "  ", " "
        )
        return len(normalized), Counter(
            hash_ngram(normalized[i : i + n])
            for n in (3, 4, 5, 6)
            for i in range(len(normalized) - n + 1)
        )

    def compute_expected_score(text):
        last_start, logits = max(len(text) - 4000, 0), []
        for length, counts in (
            count_ngrams(text[start : start + 4000])
            for start in (*range(0, last_start, 3000), last_start)
        ):
            logits.append(
                sum(
                    weights[ngram] * math.log1p(1000 * counts[ngram] / (length + 500))
                    for ngram in weights
                )
            )
        return 1 / (1 + math.exp(3 - max(logits)))

    weights = {
        ngram: 0.01 * (ngram % 7)
        for ngram in sorted(count_ngrams("zurbuk é gwyxxy rate")[1])
    }
    model = toxicity.ToxicityModel(
        np.array(list(weights)), np.array(list(weights.values())), -3.0
    )
    texts = [
        "",
        "?",
        "ZURBUK, É -- gwyxxy!",
        f"{random_text(2000, 0)} zurbuk {random_text(900, 1)}",
        *map(made_up, range(20)),
    ]
    scores = collect_values(
        table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))), model.score("text")
    )
    assert scores == pytest.approx(list(map(compute_expected_score, texts)))
