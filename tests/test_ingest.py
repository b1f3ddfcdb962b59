"""Tests for the table contents produced by ingestion. All names and malformed lines are synthetic."""

from datetime import date

import pytest
from linernotes.plans.feed.staging import QUARANTINE
from linernotes.plans.ingest.batches import (
    ingest_successive_feeds,
    load_files_in_batches,
    load_in_batches,
)
from linernotes.plans.ingest.ledger import LOAD_LEDGER
from linernotes.plans.ingest.loads import (
    FILE_REPORT,
    ingest_catalog,
    load_files,
    load_files_strictly,
)
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ARTIST,
    AUDIO_FEATURE,
    CATALOG_TABLES,
    TRACK,
    TRACK_ARTIST,
    TRACK_FEED,
    TRACK_LYRICS,
    YEAR_COUNT,
)
from linernotes.sources.store import Transaction, Store, open_tables
from tests.event_log import measured
from tests.odd_tables import digest, feed, line
from tests.support import frame, collect_sorted_tuples, write_tables

LINES = [
    line(
        "Dawn",
        " Ada , Bo ",
        "  Light ",
        "2020-01-01",
        text=" first words ",
        Genre="pop",
        Tempo=100,
        Energy="9",
    ),
    "{oops",
    line("Noon", "ADA!", "LIGHT", "2020-01-01", Length="03:47", Explicit="Yes"),
    line(None, "Cy", " ", ""),
    "",
    line("DAWN!", "bo,Äda", "light?", "2020-01-01", text=" ", Tempo=150),
    line("Dusk", "Ada", "Light", "2020-06-01"),
    line("Dusk", "Ada", "Light"),
    line(Tempo="fast"),
]


def assert_all_lines_ingested(snapshot):
    assert collect_sorted_tuples(snapshot.read(ARTIST), "artist_id", "artist_name") == [
        (1, "Ada"),
        (2, "Bo"),
        (3, "Cy"),
    ]
    assert collect_sorted_tuples(
        snapshot.read(ALBUM), "album_id", "album_name", "release_date", "release_year"
    ) == [
        (1, "Light", date(2020, 1, 1), 2020),
        (2, "Light", date(2020, 6, 1), 2020),
        (3, "Light", None, None),
    ]
    assert collect_sorted_tuples(
        snapshot.read(TRACK),
        "track_id",
        "title",
        "genre",
        "duration_ms",
        "explicit",
        "album_id",
    ) == [
        (1, "DAWN!", None, None, False, 1),
        (2, "Noon", None, 227_000, True, 1),
        (3, "", None, None, False, None),
        (4, "Dusk", None, None, False, 2),
        (5, "Dusk", None, None, False, 3),
    ]
    assert collect_sorted_tuples(snapshot.read(ALBUM_ARTIST)) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 1),
    ]
    assert collect_sorted_tuples(snapshot.read(TRACK_ARTIST)) == [
        (1, 1),
        (1, 2),
        (2, 1),
        (3, 3),
        (4, 1),
        (5, 1),
    ]
    assert collect_sorted_tuples(snapshot.read(TRACK_LYRICS)) == [(1, "first words")]
    audio_rows = collect_sorted_tuples(
        snapshot.read(AUDIO_FEATURE), "track_id", "tempo", "energy"
    )
    assert audio_rows == [
        (1, 150.0, None),
        *((track_id, None, None) for track_id in (2, 3, 4, 5)),
    ]
    assert collect_sorted_tuples(snapshot.read(YEAR_COUNT)) == [
        (2020, 1, 2),
        (2020, 2, 1),
    ]
    assert collect_sorted_tuples(snapshot.read(QUARANTINE), "line_no", "reason") == [
        (2, "bad_json"),
        (9, "bad_value"),
    ]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_load_applies_merge_rules_and_is_idempotent(store, tmp_path):
    (tmp_path / "feed.ndjson").write_text("\n".join(LINES), encoding="utf-8")
    first_snapshot = load_files(store, str(tmp_path / "feed.ndjson"))
    assert_all_lines_ingested(first_snapshot)
    assert [
        first_snapshot.rows_written[table.name]
        for table in (*CATALOG_TABLES, YEAR_COUNT)
    ] == [3, 3, 4, 5, 6, 1, 5, 2]

    second_snapshot = load_files(store, str(tmp_path / "feed.ndjson"))
    for table in (*CATALOG_TABLES, QUARANTINE):
        assert second_snapshot.folders[table.name] == first_snapshot.folders[table.name]


def test_load_resumes_after_mid_batch_failure_and_next_feed_loads_in_full(
    spark, store, monkeypatch
):
    feed_df = frame(spark, TRACK_FEED, feed(LINES))
    original_upsert = Transaction.upsert

    def fail_in_second_batch(txn, table, rows):
        if txn.version == 2 and table is AUDIO_FEATURE:
            raise OSError("made-up failure")
        original_upsert(txn, table, rows)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up"):
        patched.setattr(Transaction, "upsert", fail_in_second_batch)
        load_in_batches(store, feed_df, batches=2)
    partial_snapshot = store.snapshot()
    assert collect_sorted_tuples(partial_snapshot.read(TRACK), "track_id", "title") == [
        (1, "Dawn"),
        (2, "Noon"),
        (3, ""),
    ]
    assert not partial_snapshot.has(YEAR_COUNT)

    final_snapshot = load_in_batches(Store(spark, store.root), feed_df, batches=1)
    assert_all_lines_ingested(final_snapshot)
    assert final_snapshot.version == 2 and not any(
        name.startswith("loaded_") for name in final_snapshot.progress
    )

    next_feed_df = frame(spark, TRACK_FEED, feed([line(f"New {i}") for i in range(4)]))
    assert load_in_batches(store, next_feed_df, batches=1).read(TRACK).count() == 5 + 4


def test_reloading_archive_quarantines_each_line_once_with_original_line_and_file_numbers(
    spark, tmp_path
):
    archive = [
        (10, 3, "{cut"),
        (20, 3, line("Dawn")),
        (35, 7, "{cut"),
        (40, 7, "\ufeff{\n"),
    ]
    data_dir = write_tables(tmp_path / "in", track_feed=archive)
    for _ in range(2):
        ingest_catalog(spark, data_dir, str(tmp_path / "out"))
    quarantine_df = open_tables(spark, str(tmp_path / "out")).read(QUARANTINE)
    assert collect_sorted_tuples(quarantine_df, "line_no", "file_no", "raw_line") == [
        archive[0],
        *archive[2:],
    ]


def test_successive_feeds_ledger_is_unaffected_by_failure_and_restart(
    spark, tmp_path, monkeypatch
):
    # The first file updates an existing track and the second reverts it, in another batch of the same load.
    archive = [
        (5, -2, line("Dusk", Genre="rock")),
        (6, -2, "{cut"),
        (7, -2, line("Dawn", "Ada", "Light", text="a")),
    ]
    archive += [
        (1, 9, ""),
        (2, 9, line("Dusk")),
        (3, 10, line("Dawn", "Ada", "Light", text="b", Tempo=9)),
    ]
    archive += [(4, 10, "{cut"), (8, 10, line("Noon", "Bo"))]
    existing_rows = {
        "track": [(1, digest("dusk|||"), "Dusk", None, None, None, None, False)],
        "track_artist": [(7, 7)] * 2,
    }
    data_dir = write_tables(tmp_path / "in", track_feed=archive, **existing_rows)
    original_commit = Transaction.commit

    def fail_in_second_load(txn):
        if txn.version == 4:
            raise OSError("made-up failure")
        return original_commit(txn)

    with monkeypatch.context() as patched, pytest.raises(OSError, match="made-up"):
        patched.setattr(Transaction, "commit", fail_in_second_load)
        ingest_successive_feeds(spark, data_dir, str(tmp_path / "out"))
    expected_counts = {
        "artist": [(1, 0, 1), (1, 0, 2), (0, 0, 2)],
        "album": [(1, 0, 1), (0, 0, 1), (0, 0, 1)],
        "album_artist": [(1, 0, 1), (0, 0, 1), (0, 0, 1)],
        "track": [(1, 0, 2), (1, 0, 3), (0, 0, 3)],
        "track_artist": [(1, 0, 2), (1, 0, 3), (0, 0, 3)],
        "track_lyrics": [(1, 0, 1), (0, 1, 1), (0, 1, 1)],
        "audio_feature": [(2, 0, 2), (1, 1, 3), (0, 1, 3)],
        "quarantine": [(1, 0, 1), (1, 0, 2), (0, 0, 2)],
    }
    expected_ledger = sorted(
        (load_no, name, *counts)
        for name in expected_counts
        for load_no, counts in enumerate(expected_counts[name], 1)
    )
    assert (
        collect_sorted_tuples(
            ingest_successive_feeds(spark, data_dir, str(tmp_path / "out"))
        )
        == expected_ledger
    )
    snapshot = open_tables(spark, str(tmp_path / "out"))
    source_locations = collect_sorted_tuples(
        snapshot.read(QUARANTINE), "origin", "file_line_no"
    )
    assert [
        (origin.split("/")[-1], line_no) for origin, line_no in source_locations
    ] == [("file=-2:2", 2), ("file=10:2", 2)]
    assert not any(
        name.startswith(("loaded_", "load_notes"))
        for name in (*snapshot.progress, *snapshot.folders)
    )


def test_ledger_carries_totals_forward_and_recounts_only_tables_changed_by_other_jobs(
    spark, store, tmp_path
):
    def run_load(file_name, *lines):
        (tmp_path / file_name).write_text("\n".join(lines), encoding="utf-8")
        with measured(spark, tmp_path) as metrics:
            ledger_df = load_files_in_batches(
                store, str(tmp_path / file_name), batches=1
            ).read(LOAD_LEDGER)
        scan_schemas = {
            schema
            for location, schema in metrics.scans
            if "/feed_quarantine/" in location
        }
        return (
            collect_sorted_tuples(ledger_df.filter("table_name = 'artist'"))[-1],
            scan_schemas,
        )

    assert run_load("first", line("Dawn", "Ada, Bo, Cy"), "{cut")[0] == (
        1,
        "artist",
        3,
        0,
        3,
    )
    txn = store.begin()
    txn.replace(ARTIST, txn.read(ARTIST).filter("name_key != 'bo'"))
    assert (
        ARTIST.name not in txn.commit().totals
        and store.snapshot().totals[QUARANTINE.name] == 1
    )
    ledger_entry, quarantine_scan_schemas = run_load("second", line("Noon", "Di"))
    assert (
        ledger_entry == (2, "artist", 1, 0, 3)
        and "struct<line_no:bigint,line_key:bigint>" not in quarantine_scan_schemas
    )


def test_rejected_file_skips_catalog_writes_and_year_count_rebuild(store, tmp_path):
    (tmp_path / "feed.ndjson").write_text("\n".join(LINES), encoding="utf-8")
    snapshot = load_files_strictly(store, str(tmp_path / "feed.ndjson"))
    assert not any(snapshot.has(table) for table in CATALOG_TABLES)
    assert YEAR_COUNT.name not in snapshot.rows_written
    report = snapshot.read(FILE_REPORT).first()
    assert report.status == "failed"
    assert report.first_bad_origin.endswith("/feed.ndjson:2")


def test_batches_patch_updated_rows_without_rewriting_others(store, tmp_path):
    lines = [line(f"Song {i}", text="a") for i in range(40)] + [
        line("Song 0", Genre="folk", text="b")
    ]
    (tmp_path / "feed").write_text("\n".join(lines), encoding="utf-8")
    snapshot = load_files_in_batches(store, str(tmp_path / "feed"), batches=2)
    for table_name in ("track", "track_lyrics"):
        assert [
            folder.rows for folder in snapshot.folders[table_name] if folder.patch
        ] == [1]
        assert (
            snapshot.folders[table_name][0] == store.snapshot(1).folders[table_name][0]
        )
        assert (1, table_name, 40, 0, 40) in collect_sorted_tuples(
            snapshot.read(LOAD_LEDGER)
        )


def test_batches_read_only_their_own_lines_and_ledger_does_not_rescan_existing_rows(
    spark, tmp_path
):
    tracks = [
        (track_id, digest(f"song{track_id}|||"), f"Song {track_id}", *[None] * 4, False)
        for track_id in range(1, 101)
    ]
    audio_rows = [(track_id, 90.0) for track_id in range(1, 101)]
    base_tables = open_tables(
        spark, write_tables(tmp_path / "in", track=tracks, audio_feature=audio_rows)
    )
    store = Store(spark, str(tmp_path / "store"), base_tables)
    (tmp_path / "feed").write_text(
        "\n".join(line(f"Song {n}", Tempo=120) for n in range(1, 41)), encoding="utf-8"
    )
    with measured(spark, tmp_path) as metrics:
        snapshot = load_files_in_batches(store, str(tmp_path / "feed"), batches=2)
    assert (1, "audio_feature", 0, 40, 100) in collect_sorted_tuples(
        snapshot.read(LOAD_LEDGER)
    )
    # Four scans to number the lines, identify the feed and split it into batches; then each batch reads its lines.
    assert 0 < metrics.rows_from("/lines-") <= (4 + 2) * 40
    # One scan each for the table's size, max id and ledger total; then one per batch to compare rows.
    assert 0 < metrics.rows_from("/in/audio_feature") <= (3 + 2) * 100


def test_ledger_distinguishes_null_values_from_missing_rows_across_compaction(
    spark, tmp_path
):
    tracks = [
        (track_id, digest(f"{title}|||"), title, *[None] * 4, False)
        for track_id, title in enumerate("abc", 1)
    ]
    existing_rows = {
        "track_lyrics": [(1, None)],
        "audio_feature": [(1,), (3, -0.0)],
        "track_artist": [(1, 7)] * 2,
    }
    base_tables = open_tables(
        spark, write_tables(tmp_path / "in", track=tracks, **existing_rows)
    )
    store = Store(spark, str(tmp_path / "store"), base_tables)
    lines = [line(title, text="x", Tempo=5) for title in "abc"] + [
        line("a"),
        line("b", text="y"),
        line("c", Tempo=0),
    ]
    (tmp_path / "feed").write_text("\n".join(lines), encoding="utf-8")
    snapshot = load_files_in_batches(store, str(tmp_path / "feed"), batches=2)
    counts_by_table = {
        name: counts
        for _, name, *counts in collect_sorted_tuples(snapshot.read(LOAD_LEDGER))
    }
    assert [counts_by_table[name] for name in existing_rows] == [
        [2, 1, 3],
        [1, 0, 3],
        [0, 0, 1],
    ]
    assert collect_sorted_tuples(snapshot.read(TRACK_LYRICS)) == [
        (1, "x"),
        (2, "y"),
        (3, "x"),
    ]
    compacted_folder = snapshot.folders[TRACK_LYRICS.name][0]
    assert (
        compacted_folder.rows == 3
        and "before" not in spark.read.parquet(compacted_folder.path).columns
    )
