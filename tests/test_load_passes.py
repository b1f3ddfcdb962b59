"""Tests for how many times a load scans its feed and the existing tables. Names and malformed rows are synthetic."""

import pytest

from linernotes.operators.relational import filter_by_keys
from linernotes.plans.feed.staging import QUARANTINE
from linernotes.plans.ingest.batches import load_files_in_batches
from linernotes.plans.ingest.ids import last_used_id
from linernotes.plans.ingest.ledger import LOAD_LEDGER
from linernotes.plans.ingest.loads import load_feed_table
from linernotes.schemas import (
    ARTIST,
    CATALOG_TABLES,
    TRACK,
    TRACK_ARTIST,
    TRACK_FEED,
    TRACK_LYRICS,
    TRACKS,
)
from linernotes.sources import ranges
from linernotes.sources.store import Store, open_tables
from linernotes.streaming.feed import load_lines
from tests.event_log import measured
from tests.odd_tables import digest, feed, line
from tests.support import frame, collect_sorted_tuples, write_tables

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def track(track_id, track_hash):
    return (track_id, track_hash, "Stored", *[None] * 4, False)


def test_table_is_prefiltered_only_if_one_side_can_be_broadcast(spark, configure):
    configure({BROADCAST_THRESHOLD_KEY: "1k"})
    small_df = spark.range(-2, 3)
    large_df = spark.range(1000)
    larger_df = spark.range(2000)
    assert [
        filter_by_keys(*sides, "id", or_more=True).count()
        for sides in ((larger_df, small_df), (small_df, larger_df))
    ] == [3, 3]
    assert filter_by_keys(larger_df, large_df, "id", or_more=True) is larger_df
    assert filter_by_keys(larger_df, large_df, "id").count() == 1000


def test_large_batches_are_scanned_once_per_id_type_and_table(
    spark, configure, tmp_path, monkeypatch
):
    configure({BROADCAST_THRESHOLD_KEY: "-1"})
    monkeypatch.setattr(ranges, "SCAN_ROWS", 5)
    monkeypatch.setattr(ranges, "MAX_LISTED_IDS", 5)
    tracks = [
        track(track_id, digest(f"song{track_id}|||")) for track_id in range(1, 3001)
    ]
    audio_rows = [(track_id, 90.0) for track_id in range(1, 3001)]
    like_events = [(event_id, 7) for event_id in range(500)]
    data_dir = write_tables(
        tmp_path / "in",
        track=tracks,
        audio_feature=audio_rows,
        track_like_event=like_events,
    )
    store = Store(spark, str(tmp_path / "store"), open_tables(spark, data_dir))
    (tmp_path / "feed").write_text(
        "\n".join(line(f"Song {i}", Tempo=120) for i in range(2971, 3011))
    )
    with measured(spark, tmp_path) as metrics:
        snapshot = load_files_in_batches(store, str(tmp_path / "feed"))
    assert (1, "audio_feature", 10, 30, 3010) in collect_sorted_tuples(
        snapshot.read(LOAD_LEDGER)
    )
    # One scan each for the three id types, the five tables that need more than ids, and the quarantine table.
    assert 0 < metrics.rows_from("/batch-") <= (3 + 5 + 1) * 40
    # One scan for the table's ledger total; then one per batch to compare rows.
    assert 0 < metrics.rows_from("/in/audio_feature") <= (1 + 2) * 3000
    assert metrics.rows_from("/in/track_like_event") == 0


def test_feed_is_split_into_batches_in_one_pass(spark, tmp_path):
    lines = [
        line("Dawn", "Ada", text="a"),
        "{cut",
        "",
        line(None),
        line("Dawn", "Ada"),
        "{cut",
    ]
    (tmp_path / "feed").write_text("\n".join(lines))
    with measured(spark, tmp_path) as metrics:
        snapshot = load_files_in_batches(
            Store(spark, str(tmp_path / "store")), str(tmp_path / "feed")
        )
    assert snapshot.version == 2
    assert collect_sorted_tuples(snapshot.read(TRACK), "track_id", "title") == [
        (1, "Dawn"),
        (2, ""),
    ]
    assert collect_sorted_tuples(snapshot.read(TRACK_LYRICS)) == [(1, "a")]
    assert collect_sorted_tuples(
        snapshot.read(QUARANTINE), "file_line_no", "reason"
    ) == [(2, "bad_json"), (6, "bad_json")]
    # One scan each to number the lines, identify the feed and split it into batches.
    assert 0 < metrics.rows_from("/lines-") <= 3 * len(lines)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("text, malformed", [("", 0), ("{cut", 1)])
def test_feed_with_fewer_lines_than_batches_is_recorded_in_ledger(
    spark, tmp_path, text, malformed
):
    (tmp_path / "feed").write_text(text)
    snapshot = load_files_in_batches(
        Store(spark, str(tmp_path / "store")), str(tmp_path / "feed")
    )
    totals = dict(
        collect_sorted_tuples(snapshot.read(LOAD_LEDGER), "table_name", "total_rows")
    )
    assert totals == {table.name: 0 for table in CATALOG_TABLES} | {
        "quarantine": malformed
    }


@pytest.mark.parametrize(
    "stored, liked, last",
    [([5], [None, 9, 9], 9), ([5, None], [3], 5), ([-4], [-2], 0), ([], [2], 2)],
)
def test_last_used_id_includes_dangling_foreign_keys(
    spark, tmp_path, stored, liked, last
):
    data_dir = write_tables(
        tmp_path,
        track=[track(track_id, "h") for track_id in stored],
        track_like_event=[*enumerate(liked)],
    )
    assert last_used_id(open_tables(spark, data_dir), TRACKS) == last


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_duplicate_and_null_keys_load_identically_with_and_without_broadcast(
    spark, configure, tmp_path, threshold
):
    configure({BROADCAST_THRESHOLD_KEY: threshold})
    existing_rows = {
        "artist": [(4, "ADA", "ada"), (2, "Ada", "ada"), (3, "Nobody", None)],
        "track": [
            track(6, digest("dawn|||ada")),
            track(5, digest("dawn|||ada")),
            track(7, None),
        ],
        "track_artist": [(5, 2), (5, 2), (5, None), (None, 2), (9, 2)],
        "track_lyrics": [(5, None), (9, "dangling"), (None, "lost")],
    }
    store = Store(
        spark,
        str(tmp_path / "store"),
        open_tables(spark, write_tables(tmp_path / "in", **existing_rows)),
    )
    lines = [
        line("Dawn", "Ada", text="a"),
        line("Noon", "Ada, Bo", text="b"),
        line("Noon", "Bo, Ada"),
        "{cut",
    ]
    snapshot = load_feed_table(store, frame(spark, TRACK_FEED, feed(lines)))
    assert [snapshot.rows_written[table.name] for table in CATALOG_TABLES] == [
        1,
        0,
        0,
        2,
        2,
        2,
        2,
    ]
    assert collect_sorted_tuples(snapshot.read(ARTIST), "artist_id", "name_key") == [
        (2, "ada"),
        (3, None),
        (4, "ada"),
        (5, "bo"),
    ]
    titles = collect_sorted_tuples(snapshot.read(TRACK), "track_id", "title")
    assert titles == [(5, "Dawn"), (6, "Stored"), (7, "Stored"), (10, "Noon")]
    assert collect_sorted_tuples(snapshot.read(TRACK_ARTIST)) == [
        (None, 2),
        (5, None),
        (5, 2),
        (5, 2),
        (9, 2),
        (10, 2),
        (10, 5),
    ]
    assert collect_sorted_tuples(snapshot.read(TRACK_LYRICS)) == [
        (None, "lost"),
        (5, "a"),
        (9, "dangling"),
        (10, "b"),
    ]
