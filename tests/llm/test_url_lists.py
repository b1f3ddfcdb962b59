"""Tests for URL blocklists and allowlists. All hosts and list entries are synthetic."""

import random

from linernotes.llm.queries import capture_report
from linernotes.llm.url_lists import (
    _bucket_intervals,
    classify_captures,
    build_validity_intervals,
)
from tests.llm.support import with_conflicting_columns, table
from tests.support import timestamp_at, executed_plan, collect_sorted_tuples

ENTRIES_SCHEMA = "list_name string, pattern string, action string, dated timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def collect_verdicts(spark, captures, entries):
    captures_df = with_conflicting_columns(table(spark, CAPTURES_SCHEMA, captures))
    entries_df = with_conflicting_columns(table(spark, ENTRIES_SCHEMA, entries))
    assert classify_captures(captures_df, entries_df).columns == [
        *captures_df.columns,
        "verdict",
    ]
    return collect_sorted_tuples(
        capture_report(captures_df, entries_df).select(
            "page_id", "blocked", "n_active", "pattern"
        )
    )


def test_builds_validity_intervals_from_entries(spark):
    history = [
        ("block", 0),
        ("block", 0),
        ("remove", 5),
        ("block", 5),
        ("allow", 9),
        ("block", 9),
        ("block", 400),
    ]
    entries = [
        ("l", "HTTP://Bad.Example./A/", action, timestamp_at(days=day))
        for action, day in history
    ]
    entries += [
        ("l", None, "block", timestamp_at()),
        ("l", "/", "block", timestamp_at()),
    ]
    entries += [("l", "x", "ban", timestamp_at()), ("l", "x", "block", None)]
    intervals_df = build_validity_intervals(table(spark, ENTRIES_SCHEMA, entries))
    assert collect_sorted_tuples(
        intervals_df, "valid_from", "valid_to", "action", "pattern"
    ) == [
        (timestamp_at(), timestamp_at(days=5), "block", "bad.example/a"),
        (timestamp_at(days=9), timestamp_at(days=400), "allow", "bad.example/a"),
        (timestamp_at(days=400), None, "block", "bad.example/a"),
    ]


def test_boundaries_subdomains_allow_overrides_and_edge_case_rows(spark):
    entries = [
        (None, "bad.example", "block", timestamp_at()),
        (None, "bad.example", "remove", timestamp_at(days=2)),
    ]
    entries += [
        ("ok", "bad.example/news", "allow", timestamp_at(days=1)),
        ("old", "[::1]", "block", timestamp_at(days=-30_000)),
    ]
    captures = [
        (1, "http://bad.example", timestamp_at(microseconds=-1)),
        *[(2, "HTTPS://me:pw@WWW.Bad.Example.:8080/news/1?q#f", timestamp_at())] * 2,
        (3, "bad.example/news/1", timestamp_at(days=1)),
        (4, "http://bad.example/newsletter", timestamp_at(days=2, microseconds=-1)),
        (5, "http://bad.example", timestamp_at(days=2)),
        (6, "http://notbad.example/?u=http://bad.example", timestamp_at()),
        (7, "http://bad.example@good.example/", timestamp_at()),
        (8, f"http://{'a.' * 50_000}bad.example{'/b' * 50_000}", timestamp_at()),
        (9, "http://[::1]:80/", timestamp_at(days=-29_000)),
        *[
            (None, url, fetched_at)
            for url, fetched_at in [
                (None, timestamp_at()),
                ("", timestamp_at()),
                ("http://bad.example", None),
            ]
        ],
    ]
    assert collect_verdicts(spark, captures, entries) == [
        *[(None, False, 0, None)] * 3,
        (1, False, 0, None),
        *[(2, True, 1, "bad.example")] * 2,
        (3, False, 2, "bad.example/news"),
        (4, True, 1, "bad.example"),
        *[(page_id, False, 0, None) for page_id in (5, 6, 7)],
        (8, True, 1, "bad.example"),
        (9, True, 1, "[::1]"),
    ]


def test_verdicts_match_brute_force_replay(spark, scattered):
    rng = random.Random(0)
    patterns = ["x", "a.x", "a.x/p", "a.x/p/q", "b.a.x", "c.x"]

    def random_timestamp():
        return timestamp_at(microseconds=rng.randint(-9, 9) * 30 ** rng.randrange(10))

    actions = ["block", "allow", "remove"]
    entries = [
        (
            rng.choice("LM"),
            rng.choice(patterns),
            rng.choice(actions),
            random_timestamp(),
        )
        for _ in range(400)
    ]
    captures = [
        (n, rng.choice([*patterns, "b.a.x/p", "y"]), random_timestamp())
        for n in range(1500)
    ]

    def compute_expected_verdict(page_id, url, fetched_at):
        latest_actions = {}
        for list_name, pattern, action, dated in sorted(
            entries, key=lambda entry: (entry[3], actions.index(entry[2]))
        ):
            if dated <= fetched_at and f".{pattern}/" in f".{url}/":
                latest_actions[list_name, pattern] = action
        active = [
            (p.count("."), p.count("/"), a == "allow", p)
            for (_, p), a in latest_actions.items()
            if a != "remove"
        ]
        return (
            page_id,
            bool(active) and not max(active)[2],
            len(active),
            max(active)[3] if active else None,
        )

    assert collect_verdicts(spark, captures, entries) == [
        compute_expected_verdict(*capture) for capture in captures
    ]


def test_frequently_updated_entry_has_bounded_join_fanout(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    entries_df = table(
        spark,
        ENTRIES_SCHEMA,
        [("l", "x", "block", timestamp_at(seconds=second)) for second in range(5000)],
    )
    bucket_counts_df = (
        _bucket_intervals(build_validity_intervals(entries_df))
        .groupBy("level", "cell")
        .count()
    )
    assert max(collect_sorted_tuples(bucket_counts_df, "count")) <= (17,)
    assert "NestedLoop" not in executed_plan(
        classify_captures(
            table(spark, CAPTURES_SCHEMA, [(1, "x", timestamp_at())]), entries_df
        )
    )


def test_empty_input(spark):
    assert collect_verdicts(spark, [(1, "x", timestamp_at())], []) == [
        (1, False, 0, None)
    ]
    assert collect_verdicts(spark, [], [("l", "x", "block", timestamp_at())]) == []
