"""Tests for the change log and the replicas that consume it. Names and malformed lines are synthetic."""

import pytest

from linernotes.cli import main
from linernotes.plans.albums.counts import year_counts
from linernotes.plans.ingest.changes import (
    CHANGE_LOG,
    DELIVERY_REPORT,
    follow,
    load_deliveries,
)
from linernotes.plans.ingest.loads import load_feed_table
from linernotes.schemas import CATALOG_TABLES, TRACK, TRACK_FEED, YEAR_COUNT
from linernotes.sources.store import Transaction, Store, open_tables
from tests.odd_tables import digest, feed, line
from tests.support import frame, collect_sorted_tuples, write_tables

DUSK = digest("dusk|||")
DAWN = digest("dawn|light||ada")
DELIVERIES = feed(
    [line("Dusk", Genre="rock", text="a"), line("Dawn", "Ada", "Light")],
    [line("Dusk", Genre="jazz", Tempo=1), "{cut", line("Dusk", Genre="rock")],
    [
        line("DAWN", "ADA", "Light", Tempo=90, Key="C"),
        line("Dusk", Genre="rock", text="b"),
    ],
    [line("Dusk", Popularity="3")],
)
EXPECTED_CHANGE_LOG = [
    (1, "album", "light|null", "insert", None, None),
    (1, "album_artist", "light|null|ada", "insert", None, None),
    (1, "artist", "ada", "insert", None, None),
    (1, "audio_feature", DAWN, "insert", None, None),
    (1, "audio_feature", DUSK, "insert", None, None),
    (1, "track", DAWN, "insert", None, None),
    (1, "track", DUSK, "update", "album_id,genre", None),
    (1, "track_artist", f"{DAWN}|ada", "insert", None, None),
    (1, "track_lyrics", DUSK, "insert", None, None),
    (3, "audio_feature", DAWN, "update", "musical_key,tempo", 1),
    (3, "track", DAWN, "update", "title", 1),
    (3, "track_lyrics", DUSK, "update", "lyrics", 1),
    (4, "track", DUSK, "update", "genre,popularity", 1),
]


def collect_catalog_rows(tables, *ignored_columns):
    return [
        collect_sorted_tuples(tables.read(table).drop(*ignored_columns))
        for table in CATALOG_TABLES
    ]


@pytest.fixture
def seed(spark, tmp_path):
    return open_tables(
        spark,
        write_tables(
            tmp_path / "in", track=[(1, DUSK, "Dusk", *[None] * 4, False, None, 9)]
        ),
    )


def test_interrupted_load_logs_changes_exactly_once_and_replicates_incrementally(
    spark, seed, tmp_path, monkeypatch
):
    store, replica = (
        Store(spark, str(tmp_path / name), seed) for name in ("store", "copy")
    )
    deliveries_df = frame(spark, TRACK_FEED, DELIVERIES)
    original_commit = Transaction.commit

    def fail_second_commit(txn):
        if txn.version == 2:
            raise OSError("made-up failure")
        return original_commit(txn)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up"):
        patched.setattr(Transaction, "commit", fail_second_commit)
        load_deliveries(store, deliveries_df, commits=2)
    assert collect_catalog_rows(
        follow(replica, store.snapshot().read(CHANGE_LOG))
    ) == collect_catalog_rows(store.snapshot())

    snapshot = load_deliveries(store, deliveries_df)
    changes_df = snapshot.read(CHANGE_LOG)
    assert collect_sorted_tuples(changes_df, *changes_df.columns[:6]) == sorted(
        EXPECTED_CHANGE_LOG
    )
    expected_reports = [
        (1, 2, 0, 8, 1),
        (2, 2, 1, 0, 0),
        (3, 2, 0, 0, 3),
        (4, 1, 0, 0, 1),
    ]
    assert collect_sorted_tuples(snapshot.read(DELIVERY_REPORT)) == expected_reports
    for replayed_df in (changes_df, changes_df, changes_df.filter("file_no = 1")):
        assert follow(replica, replayed_df).version == 2
    assert collect_catalog_rows(replica.snapshot()) == collect_catalog_rows(snapshot)
    assert load_deliveries(store, deliveries_df).version == snapshot.version


def test_single_commit_produces_same_change_log_and_matches_unlogged_load(
    spark, seed, tmp_path
):
    deliveries_df = frame(spark, TRACK_FEED, DELIVERIES)
    logged_snapshot = load_deliveries(
        Store(spark, str(tmp_path / "logged"), seed), deliveries_df
    )
    assert collect_sorted_tuples(
        logged_snapshot.read(CHANGE_LOG), *list(CHANGE_LOG.columns)[:6]
    ) == sorted(EXPECTED_CHANGE_LOG)
    unlogged_snapshot = load_feed_table(
        Store(spark, str(tmp_path / "plain"), seed), deliveries_df
    )
    assert collect_catalog_rows(logged_snapshot, "created_at") == collect_catalog_rows(
        unlogged_snapshot, "created_at"
    )


def test_cli_replicates_stream_and_replica_supports_failover(spark, tmp_path):
    store_dir, replica_dir, input_dir = (
        tmp_path / name for name in ("store", "copy", "inbox")
    )
    input_dir.mkdir()
    for title in ("Dawn", "Noon"):
        (input_dir / title).write_text(line(title, "Ada", title, "2020-01-01"))
        assert (
            main(
                [
                    "stream",
                    "logged-catalog",
                    str(input_dir),
                    str(store_dir),
                    "--bytes-per-batch",
                    "1m",
                ]
            )
            == 0
        )
        assert main(["follow", str(store_dir), str(replica_dir)]) == 0
    replica_tables = open_tables(spark, str(replica_dir))
    assert collect_catalog_rows(replica_tables) == collect_catalog_rows(
        open_tables(spark, str(store_dir))
    )
    assert (
        collect_sorted_tuples(year_counts(replica_tables))
        == collect_sorted_tuples(open_tables(spark, str(store_dir)).read(YEAR_COUNT))
        == [(2020, 1, 2)]
    )
    failover_snapshot = load_feed_table(
        Store(spark, str(replica_dir)), frame(spark, TRACK_FEED, feed([line("Dusk")]))
    )
    assert collect_sorted_tuples(
        failover_snapshot.read(TRACK), "track_id", "title"
    ) == [(1, "Dawn"), (2, "Noon"), (3, "Dusk")]
