"""Test benchmark decontamination. The benchmark items and their corrupted copies are synthetic."""

import random
import re
from itertools import combinations, product

import pytest

from linernotes.llm import batches, decontamination, tables
from linernotes.llm.decontamination import (
    SEED_MASKS,
    WINDOW_TOKENS,
    flag_contamination,
    drop_contaminated,
    find_overlaps,
)
from linernotes.llm.queries import benchmark_contamination
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    random_text,
    read_parquet_rows,
    table,
)
from tests.support import collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_overlaps(text, item):
    """Yield the (start, end) character span of each alignment at which the item overlaps the text."""
    doc_tokens = list(re.finditer(r"[^\W_]+", text.lower()))
    item_tokens = re.findall(r"[^\W_]+", item.lower())
    min_matches = min(len(item_tokens), 16) - max(min(len(item_tokens), 16) - 8, 0) // 2
    for shift in range(-len(item_tokens), len(doc_tokens)):
        match_positions = [
            pos
            for pos, token in enumerate(item_tokens, shift)
            if 0 <= pos < len(doc_tokens) and doc_tokens[pos][0] == token
        ]
        windows = [
            (first, last)
            for first, last in zip(match_positions, match_positions[min_matches - 1 :])
            if last - first < 16
        ]
        if windows:
            yield doc_tokens[windows[0][0]].start(), doc_tokens[windows[-1][1]].end()


@pytest.mark.parametrize("length", range(8, WINDOW_TOKENS + 1))
def test_seed_masks_cover_all_allowed_substitutions(length):
    mask_pattern = re.compile("|".join(SEED_MASKS).replace("0", "."))
    for substitutions in combinations(range(length), (length - 8) // 2):
        assert mask_pattern.search(
            "".join("01"[pos not in substitutions] for pos in range(length))
        )


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_overlaps_match_brute_force(spark, scattered, monkeypatch, as_if_huge):
    if as_if_huge:
        monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", 64)
        monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(0)
    items = [
        (length, random_text(length, length))
        for length in (1, 3, 7, 8, 9, 10, 12, 13, 15, 16, 30, 150)
    ]

    def corrupt(words):
        rate = rng.choice([0, 0.1, 0.2, 0.3])
        return ", ".join(
            "zz" if rng.random() < rate else word.upper()
            for word in words[rng.choice([0, 0, 2]) :]
        )

    def random_padding():
        return random_text(rng.choice([0, 3, 60]), rng.random())

    docs = [
        (
            n,
            f"{random_padding()} {corrupt(rng.choice(items)[1].split())}\n{random_padding()}",
        )
        for n in range(250)
    ]
    pairs = product(docs, items)
    expected = [
        (n, item_id, *span)
        for (n, text), (item_id, item) in pairs
        for span in brute_force_overlaps(text, item)
    ]
    overlaps = find_overlaps(
        table(spark, DOCUMENTS_SCHEMA, docs), table(spark, ITEMS_SCHEMA, items)
    )
    assert 50 < len(expected) < 200
    assert collect_sorted_tuples(
        overlaps, "doc_id", "item_id", "start", "end"
    ) == sorted(expected)


def test_flags_exactly_the_documents_containing_an_item(spark, sample):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalize(text) for (text,) in read_parquet_rows(sample, "benchmark", "text")
    ]
    docs = [
        (doc_id, normalize(text))
        for doc_id, text in read_parquet_rows(sample, "documents", "doc_id", "text")
    ]
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in docs
    )
    assert any(is_contaminated for _, is_contaminated in expected)
    assert (
        collect_sorted_tuples(
            benchmark_contamination(spark, sample), "doc_id", "contaminated"
        )
        == expected
    )


def test_shared_passage_is_verified_once_with_per_document_offsets(spark, scattered):
    template = random_text(20, "template")
    items = table(spark, ITEMS_SCHEMA, [(n, f"{template} item{n}") for n in range(30)])
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, f"{'-' * n}{template} {random_text(40, 0)} page{n}") for n in range(200)],
    )
    passages, matches = decontamination._match_passages(docs, items)
    assert (passages.count(), matches.count()) == (200, 30)
    assert collect_sorted_tuples(flag_contamination(docs, items)) == [
        (n, True, 30, 0, n, n + len(template)) for n in range(200)
    ]
    assert drop_contaminated(docs, items).isEmpty()


def test_tokenization_is_independent_of_chunk_boundaries(monkeypatch):
    texts = ["", random_text(300, 0), f"{'x' * 40}, 一二三 É", "?"]
    expected = [values.tolist() for values in decontamination._tokenize(texts)]
    monkeypatch.setattr(batches, "RUN_CHARACTERS", 7)
    assert [values.tolist() for values in decontamination._tokenize(texts)] == expected


def test_handles_edge_case_rows(spark):
    item = random_text(20, 1)
    cjk_item = "一二三四五六七八九十百千"
    long_text = random_text(300_000, 2)
    words = item.split()
    items = with_conflicting_columns(
        table(
            spark,
            ITEMS_SCHEMA,
            [(1, item), (1, item), (2, item), (None, cjk_item), (3, None), (4, "")],
        )
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " ".join(words[:10])),
        (4, " ".join(words[10:])),
        (5, f"{long_text} {item}"),
    ]
    rows += [(None, f"😀 {item}"), *[(6, f"問：{cjk_item}。")] * 2, *[(6, "clean")] * 2]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows)).coalesce(1)
    no_match = (False, 0, None, None, None)
    assert collect_sorted_tuples(flag_contamination(docs, items)) == [
        (None, True, 2, 1, 2, 2 + len(item)),
        *((doc_id, *no_match) for doc_id in (1, 2, 3, 4)),
        (5, True, 2, 1, len(long_text) + 1, len(long_text) + 1 + len(item)),
        *[(6, *no_match)] * 2,
        *[(6, True, 1, None, 2, 14)] * 2,
    ]
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert collect_sorted_tuples(clean_docs, "doc_id", "text") == [
        *rows[:4],
        *rows[-2:],
    ]


def test_short_item_requires_full_match(spark):
    question = "Who wrote the novel Pride and Prejudice?"
    texts = [
        question,
        f"Quiz: {question.upper()} Austen.",
        "Who wrote the novel Emma and Prejudice?",
        "Who wrote",
    ]
    overlaps = find_overlaps(
        table(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))),
        table(spark, ITEMS_SCHEMA, [(1, question)]),
    )
    assert collect_sorted_tuples(overlaps, "doc_id", "start", "end") == [
        (0, 0, 39),
        (1, 6, 45),
    ]


def test_handles_empty_input(spark):
    rows = [(1, random_text(20, 1))]
    assert (
        collect_sorted_tuples(
            drop_contaminated(
                table(spark, DOCUMENTS_SCHEMA, rows), table(spark, ITEMS_SCHEMA, [])
            )
        )
        == rows
    )
    assert (
        flag_contamination(
            table(spark, DOCUMENTS_SCHEMA, []), table(spark, ITEMS_SCHEMA, rows)
        ).collect()
        == []
    )
