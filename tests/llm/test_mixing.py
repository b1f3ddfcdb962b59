from collections import Counter, defaultdict

import pytest

from linernotes.llm.mixing import assign_cyclic_weights, mix_sources
from linernotes.llm.queries import source_mix, build_standard_mix
from tests.llm.support import with_conflicting_columns, read_parquet_rows, table
from tests.support import executed_plan, collect_sorted_tuples

SOURCED_DOCUMENTS_SCHEMA = "doc_id long, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The budget is 210 words: a is capped immediately, b only after receiving its share of a's excess,
    # and c and d split the remaining 130.
    sizes = {"a": 10, "b": 30, "c": 50, "d": 50}
    rows = [
        (100 * i + n, source, "word")
        for i, (source, size) in enumerate(sizes.items())
        for n in range(size)
    ]
    weights_df = table(
        spark,
        WEIGHTS_SCHEMA,
        [("a", 5.0), ("b", 2.0), ("c", 2.0), ("d", 1.0), ("d", 0.5), ("absent", 9.0)],
    )
    mix = mix_sources(table(spark, SOURCED_DOCUMENTS_SCHEMA, rows), weights_df)
    targets = dict(collect_sorted_tuples(mix.sources, "source", "target"))
    assert targets == pytest.approx({"a": 20, "b": 60, "c": 260 / 3, "d": 130 / 3})
    assert Counter(collect_sorted_tuples(mix.rows(), "source")) == {
        ("a",): 20,
        ("b",): 60,
        ("c",): 87,
        ("d",): 43,
    }


def test_sources_meet_reference_targets_computed_by_bisection(spark, sample):
    docs = read_parquet_rows(sample, "documents", "doc_id", "source", "text")
    doc_sizes = {doc_id: len(text.encode().split()) for doc_id, _, text in docs}
    source_sizes = Counter()
    for doc_id, source, _ in docs:
        source_sizes[source] += doc_sizes[doc_id]
    low, high = 0, source_sizes.total() * 2
    for _ in range(100):
        mid = (low + high) / 2
        targets = {
            name: min(2 * source_sizes[name], mid * (3, 1, 2)[i % 3])
            for i, name in enumerate(sorted(source_sizes))
        }
        low, high = (
            (mid, high)
            if sum(targets.values()) < 1.5 * source_sizes.total()
            else (low, mid)
        )

    rows_by_source = defaultdict(list)
    for row in source_mix(spark, sample).collect():
        assert (row.size, row.source_size) == (
            doc_sizes.pop(row.doc_id),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    assert not doc_sizes
    for source, rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


def test_large_source_meets_target_exactly_and_sample_depends_only_on_seed(spark):
    docs_df = spark.range(90_000).selectExpr(
        "id AS doc_id", "'hot' AS source", "'word' AS text"
    )

    def sample_doc_ids(df, seed):
        mixed_df = mix_sources(
            df, table(spark, WEIGHTS_SCHEMA, [("hot", 1.0)]), budget=0.4, seed=seed
        ).rows()
        assert "Python" not in executed_plan(mixed_df)
        return sorted(mixed_df.toArrow()["doc_id"].to_pylist())

    baseline_ids = sample_doc_ids(docs_df, 1)
    assert len(baseline_ids) == len(set(baseline_ids)) == 36_000
    assert (
        sample_doc_ids(docs_df.repartition(3), 1)
        == baseline_ids
        != sample_doc_ids(docs_df, 2)
    )


def test_edge_case_rows(spark, scattered):
    rows = [
        (1, None, "a b\x0bc"),
        (2, "é", None),
        (3, "é", " "),
        (None, "Z", "w " * 200_000),
    ]
    rows += [(5, "a", "x y")] * 2
    docs_df = with_conflicting_columns(table(spark, SOURCED_DOCUMENTS_SCHEMA, rows))
    assert collect_sorted_tuples(assign_cyclic_weights(docs_df, (3, 1, 2))) == [
        (None, 3),
        ("Z", 3),
        ("a", 1),
        ("é", 2),
    ]
    mix = build_standard_mix(docs_df)
    assert collect_sorted_tuples(
        mix.allotments(), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 200_000, 200_000, 299_997, 200_000),
        (1, 2, 2, 4, 4),
        (2, 0, 0, 0, 0),
        (3, 0, 0, 0, 0),
        *[(5, 2, 4, 8, 4)] * 2,
    ]
    assert mix.rows().columns == [*docs_df.columns, "epoch"]
    assert collect_sorted_tuples(mix.rows(), "doc_id", "epoch") == [
        (None, 0),
        (1, 0),
        (1, 1),
        (5, 0),
        (5, 0),
        (5, 1),
        (5, 1),
    ]


def test_sources_without_weights_are_skipped_and_budget_above_caps_is_unused(spark):
    docs_df = table(
        spark,
        SOURCED_DOCUMENTS_SCHEMA,
        [(1, "a", "x"), (2, "b", "x"), (3, "c", "x"), (4, "d", "x")],
    )
    mix = mix_sources(
        docs_df,
        table(spark, WEIGHTS_SCHEMA, [("a", 1.0), ("b", None), ("c", float("nan"))]),
    )
    assert collect_sorted_tuples(mix.allotments(), "doc_id", "taken") == [
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_empty_input(spark):
    mix = build_standard_mix(table(spark, SOURCED_DOCUMENTS_SCHEMA, []))
    assert mix.allotments().collect() == mix.rows().collect() == []
