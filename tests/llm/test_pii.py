"""Test PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re
from itertools import product
from types import SimpleNamespace

import numpy as np
import pytest

from linernotes.llm import pii
from linernotes.llm.chain_crf import decode_best_path, compute_nll_gradients, viterbi
from linernotes.llm.lstm import BiLstm
from linernotes.llm.pii import detect_pii_spans, redact_pii, train_pii_tagger
from linernotes.llm.pii_examples import collect_annotated_examples, inject_synthetic_pii
from linernotes.llm.pii_patterns import PII_KINDS, find_pattern_spans
from linernotes.llm.queries import pii_report
from linernotes.llm.span_tagger import STRIDE, Span, fit_tagger
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    random_text,
    read_parquet_rows,
    table,
    collect_values,
)
from tests.support import collect_sorted_tuples

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(
            sum(map(int, str(digit * (1 + position % 2))))
            for position, digit in enumerate(reversed(digits))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    spans = [
        (kind, *m.span())
        for kind in PATTERNS
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]
    return sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0])))


@pytest.fixture(scope="module")
def tagger(spark):
    """Train a tagger on an empty corpus, which is the hardest case."""
    return train_pii_tagger(table(spark, DOCUMENTS_SCHEMA, []))


def test_linear_time_scans_match_reference_regexes():
    rng = random.Random(0)
    fragments = [
        *"@@..  -+(aé",
        "a.b",
        "@c.d",
        "1",
        "0255",
        "256",
        "1.2.",
        "4111 1111 1111 1111",
        "+1 (555) 010",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ]
    assert {span.kind for text in texts for span in find_pattern_spans(text)} == set(
        PII_KINDS
    )
    assert [find_pattern_spans(text) for text in texts] == [
        expected_spans(text) for text in texts
    ]
    assert (
        find_pattern_spans(
            "a" * 500_000 + "@ " + "1" * 500_000 + " " + "0" * 9000 + "1.2.3.4"
        )[0].kind
        == "ip"
    )


def test_gradients_match_finite_differences_of_brute_force_nll():
    rng = np.random.default_rng(0)
    initial_network = BiLstm.initial(5, 2, 3, 3, rng)
    network = BiLstm(
        *(
            param + rng.normal(0, 0.3, param.shape)
            for param in initial_network.parameters
        )
    )
    symbols = rng.integers(5, size=(4, 2))
    tags = rng.integers(3, size=(4, 2))
    transitions = rng.normal(size=(3, 3))

    def compute_loss():
        def score_path(scores, path):
            return scores[range(4), path].sum() + transitions[path[:-1], path[1:]].sum()

        return sum(
            np.logaddexp.reduce(
                [score_path(scores, path) for path in product(range(3), repeat=4)]
            )
            - score_path(scores, gold_path)
            for scores, gold_path in zip(
                network.scores(symbols).transpose(2, 0, 1), tags.T
            )
        )

    tape = []
    score_grads, transition_grads = compute_nll_gradients(
        network.scores(symbols, tape), transitions, tags
    )
    gradients = [*network.gradients(symbols, tape, score_grads), transition_grads]
    for values, gradient in zip([*network.parameters, transitions], gradients):
        step = rng.normal(0, 1e-7, values.shape)
        loss_before = compute_loss()
        values += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_decoding_is_exact_with_and_without_fast_path():
    rng = np.random.default_rng(0)
    for bias in np.linspace(0, 6, 200):
        scores, transitions = rng.normal(0, 2, (60, 3)) + [bias, 0, 0], rng.normal(
            size=(3, 3)
        )
        assert decode_best_path(scores, transitions).tolist() == viterbi(
            scores, transitions
        )
        paths = [[0, *path, 0] for path in product(range(3), repeat=4)]
        path_scores = [
            scores[range(4), path[1:-1]].sum() + transitions[path[:-1], path[1:]].sum()
            for path in paths
        ]
        assert viterbi(scores[:4], transitions) == paths[np.argmax(path_scores)][1:-1]


def test_windows_are_decoded_as_one_sequence_without_padding():
    rng = np.random.default_rng(1)
    for length in range(1, 61):
        scores = rng.normal([[2], [0], [0]], 2, (12, 3, 5))
        transitions = rng.normal(size=(3, 3))
        flat_scores = scores.transpose(2, 0, 1).reshape(-1, 3)[:length]
        assert decode_best_path(scores, transitions, length).tolist() == viterbi(
            flat_scores, transitions
        )


def test_exact_match_accuracy_on_held_out_examples(tagger):
    examples = inject_synthetic_pii(
        [random_text(100, seed) for seed in range(50)], 1000, seed=7
    )
    texts, gold_spans = zip(*examples)
    assert (
        np.mean(
            [
                predicted == expected
                for predicted, expected in zip(tagger.find(texts), gold_spans)
            ]
        )
        >= 0.95
    )


def test_span_detection_is_independent_of_window_boundaries(tagger):
    starts = range(STRIDE - 45, STRIDE + 5)
    secret = 'token = "9d3c80a04c73dc9e548fee51b23b527780d4f20e"'
    predicted = tagger.find(
        [
            f"{random_text(100, 1)[: start - 1]} {secret} {random_text(100, 2)}"
            for start in starts
        ]
    )
    assert predicted == [[("secret", start + 9, start + 49)] for start in starts]


def test_tagger_learns_new_kind_from_annotated_rows(spark):
    rows = [
        (
            f"{random_text(30, n)[:n]} ZQ/XW/KJ {random_text(20, -n)}",
            [("badge", n + 1, n + 9)],
        )
        for n in range(120)
    ]
    rows += [
        (None, None),
        ("short", [("badge", 2, 99), (None, 0, 1), ("badge", 3, 3), None]),
    ]
    schema = "text string, spans array<struct<kind string, start int, end int>>"
    examples = collect_annotated_examples(table(spark, schema, rows))
    assert fit_tagger(examples, steps=60).find(["some ZQ/XW/KJ more", "none"]) == [
        [("badge", 5, 13)],
        [],
    ]


def test_report_includes_pattern_and_tagger_spans_without_flagging_prose(spark, sample):
    texts = dict(read_parquet_rows(sample, "documents", "doc_id", "text"))
    rows = collect_sorted_tuples(pii_report(spark, sample))
    secret_hits = []
    assert [row[0] for row in rows] == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        pattern_spans = [
            ":".join(map(str, span)) for span in expected_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans) for kind in PII_KINDS
        ]
        assert digest == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span.startswith(PII_KINDS)
        ] == pattern_spans
        assert spans == "" or re.search(r"\d\d", texts[doc_id])
        secret_matches = re.finditer(r"\b[0-9a-f]{40}\b", texts[doc_id])
        secret_hits += [
            f":{match.start()}:{match.end()}" in spans for match in secret_matches
        ]
    assert np.mean(secret_hits) >= 0.95


def test_implausible_tagger_predictions_are_dropped():
    text = "Unremarkable 1234 ann (at) host"
    predictions = [
        Span("secret", 0, 12),
        Span("contact", 0, 12),
        Span("number", 13, 17),
        Span("contact", 18, 31),
    ]
    stub_tagger = SimpleNamespace(
        find=lambda texts: [[*predictions, Span("name", 0, 12)]]
    )
    assert pii._detect_spans([text], stub_tagger) == [
        [("name", 0, 12, False), ("number", 13, 17, False), ("contact", 18, 31, False)]
    ]


def test_redacts_short_secrets_and_account_numbers_but_not_dates_decimals_isbns_or_years(
    spark, tagger
):
    clean_texts = [
        f"The job ran at 2024-{n % 12 + 1:02}-05T12:{n % 60:02}:45Z and took a minute."
        for n in range(100)
    ]
    clean_texts += [
        "Pi is about 3.14159265358979323 and the site lies at 48.8584, 2.2945 in Paris.",
        "See ISBN 978-3-16-148410-0 for the proof, or ISBN 0-306-40615-2.",
        "They won in 1990 1991 1992 1993 and again in 2001, 2002, 2005.",
        "Order 4041894974608796 was shipped on 2023-11-30 08:15:00.",
    ]
    expected_redactions = {
        "Log in with password='a9f3c1' today.": "Log in with password='[SECRET]' today.",
        "Pay from account 4041894974608796 by Friday.": "Pay from account [NUMBER] by Friday.",
    }
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, list(enumerate([*clean_texts, *expected_redactions]))
    )
    assert collect_values(redact_pii(docs_df, tagger), "text") == [
        *clean_texts,
        *expected_redactions.values(),
    ]


def test_redacts_only_selected_kinds(spark, tagger):
    docs_df = table(
        spark, DOCUMENTS_SCHEMA, [(1, "mail ann@host.example from 10.0.0.1")]
    )
    assert collect_values(redact_pii(docs_df, tagger, kinds={"email"}), "text") == [
        "mail [EMAIL] from 10.0.0.1"
    ]


def test_edge_case_rows(spark, tagger):
    long_text = random_text(200_000, 3)
    rows = [
        (None, None, 7),
        (1, "", None),
        *[(2, "😀 mail ann@host.example or call (555) 010-4477 now", 0)] * 2,
    ]
    rows += [
        (3, f"{long_text} 10.0.0.255", 0),
        (4, "see +10.20.30.140 here", 0),
        (5, "In 2019, version 2.0 cost $4.50.", 1),
    ]
    docs_df = with_conflicting_columns(
        table(spark, f"{DOCUMENTS_SCHEMA}, n_chars long", rows)
    )
    spans = [
        [tuple(span.values()) for span in doc_spans]
        for doc_spans in collect_values(docs_df, detect_pii_spans("text", tagger))
    ]
    assert spans[:3] == [[], [], [("email", 7, 23, True), ("number", 32, 46, False)]]
    assert spans[5] == [("phone", 4, 17, True), ("ip", 5, 17, True)]
    redacted_df = redact_pii(docs_df, tagger)
    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(redacted_df, "doc_id", "text", "n_chars") == [
        *rows[:2],
        *[(2, "😀 mail [EMAIL] or call [NUMBER] now", 35)] * 2,
        (3, f"{long_text} [IP]", len(long_text) + 5),
        (4, "see [PHONE] here", 16),
        rows[-1],
    ]
    assert redact_pii(docs_df.limit(0), tagger).collect() == []
