"""Test the prefix trie against a reference dictionary of all prefixes. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from linernotes.llm import prefix_trie as trie_module
from linernotes.llm.prefix_trie import build_prefix_trie
from linernotes.llm.queries import trie_report
from tests.llm.plain_conversations import (
    TURNS_SCHEMA,
    group_sorted_turns,
    sha256,
    expected_trie_rows,
)
from tests.llm.support import with_conflicting_columns, read_parquet_rows, table
from tests.support import assert_scalable_plan, collect_sorted_tuples


def make_shared_prefix_rows(seed, num_conversations=120):
    """Generate conversations that each extend a prefix of an earlier one. A third are duplicates of the first."""
    rng = random.Random(seed)
    messages = [
        ("user", "a"),
        ("user", "bé😀"),
        ("usera", ""),
        (None, None),
        ("", "ccc"),
        ("assistant", "a"),
    ]
    chats = [rng.choices(messages, k=6)]
    while len(chats) < num_conversations:
        extended_chat = rng.choice(chats)[: rng.randint(0, 14)] + rng.choices(
            messages, k=rng.randint(0, 5)
        )
        chats.append(chats[0] if len(chats) % 3 == 0 else extended_chat)
    conv_ids = rng.sample([None, *range(-5, num_conversations - 6)], num_conversations)
    return [
        (conv_id, turn or None, *row)
        for conv_id, chat in zip(conv_ids, chats)
        for turn, row in enumerate(chat)
    ], conv_ids


def assert_matches_reference(spark, rows, roster, **settings):
    chats = {
        conv_id: [row[1:] for row in chat]
        for conv_id, chat in group_sorted_turns(rows, roster).items()
    }
    conv_ids_df = table(spark, "conv_id long", [(conv_id,) for conv_id in roster])
    report_df = trie_report(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, rows)),
        conv_ids_df,
        **settings,
    )
    assert_scalable_plan(report_df)
    actual = collect_sorted_tuples(report_df)
    expected = expected_trie_rows(chats)
    assert set(actual) == expected and len(actual) == len(expected)


def test_matches_hand_computed_trie_with_word_tokens(spark):
    chats = {
        7: ["good day", "one two three"],
        3: ["good day", "one two three", "end"],
        5: ["good day", "no"],
        9: ["x"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, chat in chats.items()
        for turn, text in enumerate(chat)
    ]
    trie = build_prefix_trie(
        table(spark, TURNS_SCHEMA, rows), tokens=F.size(F.split("text", " "))
    )
    assert collect_sorted_tuples(trie.nodes) == [
        (3, 0, None, 4, 2, 3, 7),
        (3, 1, 3, 3, 2, 2, 7),
        (3, 2, 3, 2, 1, 1, 3),
        (3, 3, 3, 1, 0, 1, 0),
        (5, 2, 3, 1, 0, 1, 0),
        (9, 1, 3, 1, 0, 1, 0),
    ]
    assert collect_sorted_tuples(trie.endings) == [
        (3, 2, [7]),
        (3, 3, [3]),
        (5, 2, [5]),
        (9, 1, [9]),
    ]


@pytest.mark.parametrize(
    "chunk_turns, block_paths", [(128, 1024), (128, 1), (3, 7), (1, 2), (6, 50)]
)
def test_edge_case_conversations_match_reference_for_any_chunk_and_block_size(
    spark, scattered, monkeypatch, chunk_turns, block_paths
):
    monkeypatch.setattr(trie_module, "_CHUNKS_PER_SLICE", 2)
    rows, conv_ids = make_shared_prefix_rows(block_paths)
    assert_matches_reference(
        spark, rows, [*conv_ids, 900], chunk_turns=chunk_turns, block_paths=block_paths
    )


def test_handles_long_conversations_long_texts_and_duplicate_rows(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [
        (conv_id, turn, "user", str(turn % 7))
        for conv_id, length in enumerate((256, 300, 301))
        for turn in range(length)
    ]
    rows += [
        (conv_id, 0, "user", "x" * 200_000 + suffix)
        for conv_id, suffix in ((10, "a"), (11, "b"), (12, "a"), (12, "a"))
    ]
    assert_matches_reference(spark, rows, [])


def test_tied_turn_numbers_produce_same_trie_regardless_of_row_order(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 5, "user", "b"),
        (2, 5, "user", "a"),
    ]
    assert collect_sorted_tuples(
        build_prefix_trie(table(spark, TURNS_SCHEMA, rows)).nodes, "depth", "n_convs"
    ) == [(0, 2), (1, 2), (2, 2)]


def test_input_is_evaluated_only_once(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    turns_df = table(
        spark,
        TURNS_SCHEMA,
        [
            (conv_id, turn, "user", "Hi.")
            for conv_id in range(5)
            for turn in range(conv_id)
        ],
    )
    conv_ids_df = table(spark, "conv_id long", [(conv_id,) for conv_id in range(5)])
    report_df = trie_report(
        turns_df.mapInArrow(count_rows, turns_df.schema), conv_ids_df
    )
    assert collect_sorted_tuples(report_df, "depth", "ends_sha256") == [
        (depth, sha256(str(depth))) for depth in range(5)
    ]
    assert row_counter.value == 10


def test_sample_conversations_match_reference(spark, sample):
    assert_matches_reference(
        spark,
        read_parquet_rows(sample, "conversations", "conv_id", "turn", "role", "text"),
        [],
    )


def test_empty_input_yields_no_nodes_and_conversations_without_turns_yield_only_root(
    spark,
):
    empty_df = table(spark, TURNS_SCHEMA, [])
    assert trie_report(empty_df).count() == 0
    conv_ids_df = table(spark, "conv_id long", [(10,), (9,), (9,)])
    assert collect_sorted_tuples(trie_report(empty_df, conv_ids_df)) == [
        (9, 0, None, 2, 0, 1, 0, sha256("9,10"))
    ]
