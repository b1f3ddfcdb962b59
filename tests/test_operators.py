import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from linernotes.operators import ordering
from linernotes.operators.intervals import sessionize_intervals
from linernotes.operators.relational import last_per_key, lookup
from linernotes.operators.similarity import one_edit_pairs
from tests.support import executed_plan, create_df, collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return (key, seq, value) rows as a list and a DataFrame. Half share one key; `seq` is unique and highly skewed."""
    rng = random.Random(3)
    rows = [
        (rng.choice([0, 0, None, n % 50]), n**4 - 999, rng.randrange(-9, 99))
        for n in range(1500)
    ]
    return rows, create_df(spark, rng.sample(rows, len(rows)), "key", "seq", "value")


def test_add_global_row_number(skewed, scattered):
    rows, df = skewed
    numbered_df, last_row_number = ordering.add_global_row_number(
        df, [F.desc("value"), "seq"], "no", after=10, only=F.col("value") > 0
    )
    matching_rows = sorted(
        (row for row in rows if row[2] > 0), key=lambda row: (-row[2], row[1])
    )
    row_number_by_seq = {
        row[1]: row_number for row_number, row in enumerate(matching_rows, 11)
    }
    assert collect_sorted_tuples(numbered_df, "seq", "no") == [
        (seq, row_number_by_seq.get(seq)) for _, seq, _ in rows
    ]
    assert last_row_number == 10 + len(matching_rows)


def test_add_group_row_number(skewed, scattered):
    rows, df = skewed
    key_counts, expected = Counter(), []
    for key, seq, _ in rows:
        key_counts[key] += 1
        expected.append((seq, key_counts[key]))
    assert (
        collect_sorted_tuples(
            ordering.add_group_row_number(df, ["key"], ["seq"], "no"), "seq", "no"
        )
        == expected
    )


@pytest.mark.parametrize(("aggregate", "plain"), [(F.sum, sum), (F.max, max)])
def test_aggregate_preceding_rows(skewed, scattered, aggregate, plain):
    rows, df = skewed
    sliced_df = ordering.slice_by_quantiles(df, "seq")
    result_df = ordering.aggregate_preceding_rows(
        sliced_df, ["key"], ["seq"], F.col("value"), "before", aggregate
    )
    preceding_values = (
        (seq, [v for k, _, v in rows[:i] if k == key])
        for i, (key, seq, _) in enumerate(rows)
    )
    assert collect_sorted_tuples(result_df, "seq", "before") == [
        (seq, plain(values) if values else None) for seq, values in preceding_values
    ]


def test_quantile_slices_are_monotonic_and_balanced(skewed):
    slices = [
        slice_no
        for _, slice_no in collect_sorted_tuples(
            ordering.slice_by_quantiles(skewed[1], "seq"), "seq", "slice_no"
        )
    ]
    assert slices == sorted(slices)
    assert max(Counter(slices).values()) < 1.2 * len(slices) / 32


def test_sampled_quantile_boundaries_are_balanced_for_many_slices(spark):
    boundaries = ordering.quantile_boundaries(spark.range(200_000), "id", 200)
    assert (
        max(high - low for low, high in zip([0, *boundaries], [*boundaries, 200_000]))
        < 2000
    )


def test_last_per_key_preserves_nulls_in_last_row(spark):
    df = create_df(
        spark,
        [("a", 1, "old"), ("a", 2, None), ("b", 0, "only")],
        "key",
        "seq",
        "value",
    )
    assert collect_sorted_tuples(last_per_key(df, ["key"], "seq"), "key", "value") == [
        ("a", None),
        ("b", "only"),
    ]


def test_lookup_triggers_skew_join_optimization_unlike_plain_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id % 999) AS key"
    )
    key_counts_df = facts_df.groupBy("key").count()
    assert "skew=true" not in executed_plan(facts_df.join(key_counts_df, "key"))
    assert "skew=true" in executed_plan(lookup(facts_df, key_counts_df, "key"))


def test_one_edit_pairs(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("a가😀", repeat=length)
    ]

    def is_one_edit_apart(shorter, longer):
        if len(shorter) == len(longer):
            return sum(a != b for a, b in zip(shorter, longer)) == 1
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    expected = sorted(
        pair for pair in combinations(words, 2) if is_one_edit_apart(*pair)
    )
    assert (
        collect_sorted_tuples(
            one_edit_pairs(create_df(spark, [(word,) for word in words * 2], "word"))
        )
        == expected
    )


def test_sessionize_intervals_measures_gap_from_running_max_end(spark):
    intervals = [(1, 0, 100), (1, 10, 20), (1, 105, 106), (1, 112, 112), (2, 107, 111)]
    sessions_df = sessionize_intervals(
        create_df(spark, intervals, "key", "low", "high"), ["key"], 5
    )
    assert collect_sorted_tuples(sessions_df, "low", "chain_no") == [
        (0, 1),
        (10, 1),
        (105, 1),
        (107, 1),
        (112, 2),
    ]
