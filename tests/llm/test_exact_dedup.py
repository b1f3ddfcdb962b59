"""Test exact deduplication against a reference implementation that groups by full text."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from linernotes.llm import exact_dedup
from linernotes.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from linernotes.llm.queries import exact_duplicates
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    with_conflicting_columns,
    random_text,
    read_parquet_rows,
    table,
)
from tests.support import executed_plan, collect_sorted_tuples

LONG_TEXT = random_text(100_000, "long")
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "ab",
    "ba",
    "ab",
    LONG_TEXT + "x",
    LONG_TEXT + "y",
    LONG_TEXT + "x",
]
EDGE_CASE_ROWS = [
    *enumerate(TEXTS + ["hot"] * 9),
    (3, "a"),
    (3, "other"),
    (None, "ab"),
    (None, "nameless"),
    (None, "nameless"),
]


def expected_duplicate_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for doc_id, text in rows:
        group_ids = ids_by_text[text or ""]
        keep_id = max(
            (member_id for member_id in group_ids if member_id is not None),
            default=None,
        )
        yield doc_id, keep_id, len(group_ids), doc_id == keep_id, hashlib.sha256(
            (text or "").encode()
        ).hexdigest()


def test_sample_documents_match_reference_without_python_udfs(
    spark, sample, monkeypatch
):
    plans = []

    def capture_plan_and_write(writer, *args, original_write=DataFrameWriter.parquet):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = exact_duplicates(spark, sample)
    assert collect_sorted_tuples(result_df) == sorted(
        expected_duplicate_groups(
            read_parquet_rows(sample, "documents", "doc_id", "text")
        )
    )
    assert not re.search(
        "Python|Arrow|Pandas|ExistingRDD", "".join([*plans, executed_plan(result_df)])
    )


@pytest.mark.parametrize("filter_words, prefix_bytes", [(1 << 22, 256), (1, 1)])
def test_edge_case_rows_match_reference_even_with_saturated_filter(
    spark, scattered, monkeypatch, filter_words, prefix_bytes
):
    monkeypatch.setattr(exact_dedup, "MAX_FILTER_WORDS", filter_words)
    actual = collect_sorted_tuples(
        group_exact_duplicates(
            with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS)),
            prefix_bytes=prefix_bytes,
        )
    )
    assert sorted(actual, key=repr) == sorted(
        (row[:4] for row in expected_duplicate_groups(EDGE_CASE_ROWS)), key=repr
    )


def test_full_hash_is_computed_only_for_matching_length_and_prefix(spark, monkeypatch):
    full_hash = exact_dedup._full_hash()
    guarded_hash = F.when(F.col("doc_id") < 3, full_hash).otherwise(
        F.raise_error("hashed a text that was ruled out")
    )
    monkeypatch.setattr(exact_dedup, "_full_hash", lambda: guarded_hash)
    docs_df = table(
        spark,
        DOCUMENTS_SCHEMA,
        list(enumerate(["abcde", "abcde", "abcdX", "Xbcde", "abcdef"])),
    )
    assert collect_sorted_tuples(
        group_exact_duplicates(docs_df, prefix_bytes=4), "doc_id", "keep_id"
    ) == [(0, 1), (1, 1), (2, 2), (3, 3), (4, 4)]


def test_drop_duplicates_keeps_one_full_row_per_text_with_precomputed_length(spark):
    docs_df = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(
            {"length": F.length("text"), "survives": F.lit(0)}
        )
    )
    deduplicated_df = drop_exact_duplicates(docs_df, length=F.col("length"))
    expected = {
        (doc_id, text)
        for (doc_id, text), group in zip(
            EDGE_CASE_ROWS, expected_duplicate_groups(EDGE_CASE_ROWS)
        )
        if group[3]
    }
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(
        collect_sorted_tuples(deduplicated_df, "doc_id", "text"), key=repr
    ) == sorted(expected, key=repr)


def test_empty_input(spark):
    empty_df = table(spark, DOCUMENTS_SCHEMA, [])
    assert (
        group_exact_duplicates(empty_df).count()
        == drop_exact_duplicates(empty_df).count()
        == 0
    )
