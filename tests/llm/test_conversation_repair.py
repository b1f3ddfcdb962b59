"""Test conversation repair against a brute-force reference implementation. All turns are synthetic."""

import random
import re
from itertools import product

import pytest

from linernotes.llm import conversation_repair, repair_lattice, turn_chunks
from linernotes.llm.conversation_repair import repair_conversations
from linernotes.llm.queries import repair_report
from tests.llm.plain_conversations import (
    TURNS_SCHEMA,
    find_min_cost_repair,
    group_sorted_turns,
    expected_repair_row,
    sha256,
)
from tests.llm.support import with_conflicting_columns, read_parquet_rows, table
from tests.support import assert_scalable_plan, collect_sorted_tuples


def random_rows(seed, num_conversations=60, max_turns=30):
    rng, rows = random.Random(seed), []
    for conv_id in [None, *range(num_conversations)]:
        roles = rng.choice(
            [
                ["user", "assistant"] * 3 + ["system", "tool", None, "User", "agent"],
                ["user"],
            ]
        )
        for turn in range(rng.randint(1, max_turns)):
            text = rng.choice(
                [
                    f"{turn}.",
                    f"{turn}?\n",
                    f"{turn}!",
                    f"é{turn}",
                    "again.",
                    "a.\xa0",
                    " \t",
                    None,
                ]
            )
            turn_number = rng.choice([None, turn - 1, turn, turn, turn, 3 * turn])
            rows += [(conv_id, turn_number, rng.choice(roles), text)] * rng.choice(
                [1, 1, 1, 2]
            )
    return rows


def assert_matches_reference(spark, rows, roster=(), **options):
    chats = group_sorted_turns(rows, roster)
    conv_ids_df = table(spark, "conv_id long", [(conv_id,) for conv_id in chats])
    report = repair_report(
        with_conflicting_columns(table(spark, TURNS_SCHEMA, rows)),
        conv_ids_df,
        **options,
    )
    assert_scalable_plan(report)
    result = collect_sorted_tuples(report)
    assert len(result) == len(chats) and set(result) == {
        expected_repair_row(*item) for item in chats.items()
    }


def test_repairs_match_hand_computed_results(spark):
    chats = {
        1: [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Yes?")],
        2: [("user", "One."), ("user", "Two.")],
        3: [("assistant", "Hello.")],
        4: [
            ("user", "Hi."),
            ("user", "Hi."),
            ("assistant", " "),
            ("assistant", "It was"),
        ],
        5: [("system", "Alone.")],
    }
    rows = [
        (conv_id, 2 * turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    repairs = repair_conversations(table(spark, TURNS_SCHEMA, rows), chunk_turns=2)
    assert collect_sorted_tuples(repairs.report()) == [
        (1, 2, 0, 0, 0, 0, 0, "KKK"),
        (2, 1, 0, 0, 0, 1, 3, "KR"),
        (3, 0, 0, 0, 0, 0, 3, "IK"),
        (4, 3, 1, 1, 1, 2, 11, "KDDK"),
        (5, 0, 0, 0, 0, 0, 4, "D"),
    ]
    assert [
        (row[0], *row[2:])
        for row in collect_sorted_tuples(repairs.turns().filter("conv_id > 1"))
    ] == [
        (2, "user", "One.", "K", 0),
        (2, "assistant", "Two.", "R", 2),
        (3, "user", "", "I", None),
        (3, "assistant", "Hello.", "K", 0),
        (4, "user", "Hi.", "K", 0),
        (4, "assistant", "It was", "K", 6),
    ]


def test_lattice_finds_minimal_repair_for_all_short_conversations():
    roles = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "-": "user"}
    for symbols in (
        sequence
        for length in range(5)
        for sequence in product("suaoUA-", repeat=length)
    ):
        texts = (
            "" if symbol == "-" else f"{row}{'.' * symbol.islower()}"
            for row, symbol in enumerate(symbols)
        )
        chat = [
            (0, roles[symbol.lower()], text) for symbol, text in zip(symbols, texts)
        ]
        audit, cost, _ = repair_lattice.trace(
            "".join(symbols), repair_lattice.FINAL_SHAPE, repair_lattice.START, True
        )
        assert (cost, audit) == find_min_cost_repair(chat)[:2]


def test_fix_up_converges_early_and_matches_full_run(monkeypatch):
    calls = []
    original_step_back = repair_lattice._step_back
    symbols = "ua" * 500
    runs = repair_lattice.speculate(symbols)
    expected = repair_lattice.shape(
        repair_lattice.compute_backward_costs(symbols, "3,3,0,3")[0]
    )
    monkeypatch.setattr(
        repair_lattice,
        "_step_back",
        lambda *args: calls.append(1) or original_step_back(*args),
    )
    assert (
        dict(repair_lattice.fix_up(symbols, runs, ["3,3,0,3"]))["3,3,0,3"] == expected
    )
    assert len(calls) < 20


@pytest.mark.parametrize("chunk_turns", [1, 4, 128])
def test_malformed_conversations_match_reference_for_any_chunk_size(
    spark, scattered, monkeypatch, chunk_turns
):
    monkeypatch.setattr(turn_chunks, "SPAN_CHUNKS", 4)
    assert_matches_reference(
        spark, random_rows(chunk_turns), roster=[-1], chunk_turns=chunk_turns
    )


def test_pass_count_is_bounded_for_non_converging_runs(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passes, original_hand_on = [], turn_chunks.hand_on
    monkeypatch.setattr(
        conversation_repair,
        "hand_on",
        lambda *args: passes.append(1) or original_hand_on(*args),
    )
    user_only_rows = [(1, turn, "user", f"{turn}.") for turn in range(301)]
    duplicate_rows = [
        (2, 0, "system", "Go."),
        *[(2, 1, "user", "Again.")] * 400,
        (2, 2, "assistant", "x" * 300_000),
    ]
    assert_matches_reference(spark, user_only_rows + duplicate_rows, chunk_turns=2)
    assert len(passes) <= 5


def test_sample_conversations_match_reference(spark, sample):
    assert_matches_reference(
        spark,
        read_parquet_rows(sample, "conversations", "conv_id", "turn", "role", "text"),
    )


def test_repaired_turns_have_valid_role_order(spark):
    turns = repair_conversations(
        table(spark, TURNS_SCHEMA, random_rows(7)), chunk_turns=3
    ).turns()
    chats = group_sorted_turns(
        collect_sorted_tuples(turns, "conv_id", "turn", "role", "text")
    )
    assert chats and all(
        re.fullmatch("s?(ua)+", "".join(row[1][0] for row in chat))
        for chat in chats.values()
    )


def test_handles_empty_input(spark):
    empty_df = table(spark, TURNS_SCHEMA, [])
    assert repair_conversations(empty_df).turns().count() == 0
    assert collect_sorted_tuples(
        repair_report(empty_df, table(spark, "conv_id long", [(3,)]))
    ) == [(3, *[0] * 6, "", sha256(""))]
