from collections import Counter
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from linernotes.plans.albums.counts import rebuild_artist_year_counts
from linernotes.plans.audits.constraints import audit_foreign_keys
from linernotes.plans.catalog.consolidation import ARTIST_REDIRECT, consolidate_artists
from linernotes.plans.catalog.layout import arrange_catalog_for_lookups, read_rows_by_id
from linernotes.plans.catalog.repair import orphan_table_for, repair_catalog, verify
from linernotes.plans.catalog.upkeep import (
    SchemaViolation,
    apply_deletes,
    delete_cascade,
    publish_snapshot,
)
from linernotes.plans.ingest.ids import last_used_id
from linernotes.plans.ingest.loads import load_feed_table
from linernotes.plans.likes.events import likes_per_track
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ARTISTS,
    DELETE_REQUEST,
    LIKE_EVENT,
    STORED_TABLES,
    TRACK_ARTIST,
    TRACK_FEED,
    YEAR_COUNT,
)
from linernotes.sources.store import Store, open_tables
from tests.odd_tables import feed, line
from tests.support import (
    timestamp_at,
    executed_plan,
    frame,
    run_sql,
    count_scanned_files,
    count_scanned_rows,
    collect_sorted_tuples,
    write_tables,
)


def assert_prunes_to_one_year(df):
    partition_files = [
        path for path in df.inputFiles() if "/release_year=2019/" in path
    ]
    assert (
        0
        < count_scanned_files(df.filter("release_year = 2019"))
        == len(partition_files)
        < len(df.inputFiles())
    )


def test_snapshot_preserves_values_and_prunes_year_partitions(spark, odd, tmp_path):
    source = open_tables(spark, odd)
    published = publish_snapshot(Store(spark, str(tmp_path)), source)
    for table in STORED_TABLES:
        assert repr(collect_sorted_tuples(published.read(table))) == repr(
            collect_sorted_tuples(source.read(table))
        )
    assert_prunes_to_one_year(published.read(ALBUM))


def test_snapshot_rejects_schema_violations(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", artist=[(1, None, "key")])
    store = Store(spark, str(tmp_path / "out"))
    with pytest.raises(SchemaViolation, match="artist_name is null"):
        publish_snapshot(store, open_tables(spark, data_dir))
    pq.write_table(pa.table({"artist_id": ["1"]}), f"{data_dir}/artist.parquet")
    with pytest.raises(
        SchemaViolation, match="artist_id is string, not bigint; artist_name is missing"
    ):
        publish_snapshot(store, open_tables(spark, data_dir))
    assert store.latest_version() == 0


def test_rebuild_removes_stale_year_counts(spark, odd, tmp_path):
    txn = Store(spark, str(tmp_path), open_tables(spark, odd)).begin()
    txn.replace(YEAR_COUNT, frame(spark, YEAR_COUNT, [(1999, 1, 777)]))
    txn.commit()
    counts_df = rebuild_artist_year_counts(spark, str(tmp_path), str(tmp_path))
    assert {year for (year,) in collect_sorted_tuples(counts_df, "release_year")} == {
        1899,
        2018,
        2019,
        2020,
    }
    assert_prunes_to_one_year(counts_df)


def test_delete_cascade_matches_report_and_creates_no_orphans(spark, odd, tmp_path):
    report = collect_sorted_tuples(
        delete_cascade(spark, odd, str(tmp_path)), "table_name", "effect"
    )
    before = open_tables(spark, odd)
    after = open_tables(spark, str(tmp_path))
    for table in STORED_TABLES:
        assert before.read(table).count() - after.read(table).count() == report.count(
            (table.name, "deleted")
        )
    foreign_key_audits = [
        collect_sorted_tuples(audit_foreign_keys(spark, data_dir))
        for data_dir in (odd, str(tmp_path))
    ]
    assert all(
        after_row[4] <= before_row[4]
        for before_row, after_row in zip(*foreign_key_audits)
    )


def test_delete_updates_year_counts_and_prevents_id_reuse(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        artist=[(1, "Ada", "ada"), (2, "Bo", "bo")],
        album=[(1, "Light", None, "light|null", 2020)],
        album_artist=[(1, 1), (1, 2)],
        delete_request=[(1, timestamp_at(), 2)],
    )
    rebuild_artist_year_counts(spark, data_dir, str(tmp_path / "out"))
    delete_cascade(spark, data_dir, str(tmp_path / "out"))
    after = open_tables(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(after.read(YEAR_COUNT)) == [(2020, 1, 1)]
    assert last_used_id(after, ARTISTS) == 2


def test_delete_rewrites_only_affected_event_partitions_and_adds_no_join_on_read(
    spark, tmp_path, configure
):
    tracks = [
        (track_id, f"hash{track_id}", "", None, None, None, None, False)
        for track_id in (1, 2)
    ]
    store = Store(
        spark,
        str(tmp_path / "out"),
        open_tables(spark, write_tables(tmp_path / "in", track=tracks)),
    )
    txn = store.begin()
    txn.append(
        LIKE_EVENT,
        frame(
            spark,
            LIKE_EVENT,
            [
                (1, 1, timestamp_at()),
                (2, 2, timestamp_at()),
                (3, 2, timestamp_at(days=1)),
            ],
        ),
    )
    txn.commit()
    apply_deletes(
        store, frame(spark, DELETE_REQUEST, [(1, timestamp_at(), None, None, 1)])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_sorted_tuples(store.snapshot().read(LIKE_EVENT), "event_id") == [
        (2,),
        (3,),
    ]
    assert store.snapshot().rows_written[LIKE_EVENT.name] == 1
    assert "Join" not in executed_plan(likes_per_track(store.snapshot()))


def test_repair_quarantines_orphans_and_is_idempotent(spark, odd, tmp_path):
    with pytest.raises(SchemaViolation, match="album_artist, audio_feature, track, "):
        verify(open_tables(spark, odd))
    repair_catalog(spark, odd, str(tmp_path))
    after = open_tables(spark, str(tmp_path))
    valid_and_orphaned_df = after.read(LIKE_EVENT).union(
        after.read(orphan_table_for(LIKE_EVENT))
    )
    assert collect_sorted_tuples(valid_and_orphaned_df) == collect_sorted_tuples(
        open_tables(spark, odd).read(LIKE_EVENT)
    )
    assert repair_catalog(spark, str(tmp_path)).collect() == []


def test_duplicate_artists_merge_transitively_given_shared_album_or_collaborator_and_no_shared_track(
    spark, tmp_path
):
    # Artists 1 and 2 share an album, 2 and 3 share a collaborator, 4 and 5 share a track, and 6 only has a name similar to 1.
    artist_keys = ["marlow", "marlaw", "marlax", "stone", "stona", "merlow", "guest"]
    data_dir = write_tables(
        tmp_path / "in",
        artist=[
            (artist_id, key.title(), key)
            for artist_id, key in enumerate(artist_keys, 1)
        ],
        album=[(1, "A", None, "a|null", 2020), (2, "B", None, "b|null", 2021)],
        album_artist=[(1, 1), (1, 2), (2, 3), (2, 4), (2, 5), (9, 3), (9, 6), (9, 1)],
        track=[
            (track_id, f"hash{track_id}", "", None, None, None, None, False)
            for track_id in (1, 2, 3)
        ],
        track_artist=[(1, 2), (1, 7), (2, 3), (2, 7), (3, 4), (3, 5)],
    )
    assert collect_sorted_tuples(
        consolidate_artists(spark, data_dir, str(tmp_path / "out"))
    ) == [
        *((artist_id, 1, "Marlow", 2, 2) for artist_id in (1, 2, 3)),
        (4, 4, "Stone", 1, 1),
        (5, 5, "Stona", 1, 1),
        (6, 6, "Merlow", 0, 0),
        (7, 7, "Guest", 0, 2),
    ]
    after = open_tables(spark, str(tmp_path / "out"))
    assert collect_sorted_tuples(after.read(ARTIST_REDIRECT)) == [
        (2, "marlaw", 1),
        (3, "marlax", 1),
    ]
    assert collect_sorted_tuples(after.read(ALBUM_ARTIST)) == [
        (1, 1),
        (2, 1),
        (2, 4),
        (2, 5),
        (9, 1),
        (9, 6),
    ]

    alias_feed_df = frame(spark, TRACK_FEED, feed([line("Later", "Marlaw, Marlax")]))
    loaded = load_feed_table(Store(spark, str(tmp_path / "out")), alias_feed_df)
    assert loaded.rows_written["artist"] == 0
    assert collect_sorted_tuples(loaded.read(TRACK_ARTIST).filter("track_id = 4")) == [
        (4, 1)
    ]


def test_snapshot_copies_source_redirects_and_drops_stale_ones(spark, tmp_path):
    before = open_tables(
        spark, write_tables(tmp_path / "in", artist=[(1, "Marlow", "marlow")])
    )
    txn = Store(spark, str(tmp_path / "store"), before).begin()
    target_store = Store(spark, str(tmp_path / "copy"))
    txn.append(ARTIST_REDIRECT, frame(spark, ARTIST_REDIRECT, [(2, "marlaw", 1)]))
    assert collect_sorted_tuples(
        publish_snapshot(target_store, txn.commit()).read(ARTIST_REDIRECT)
    ) == [(2, "marlaw", 1)]
    assert not publish_snapshot(target_store, before).has(ARTIST_REDIRECT)


def test_lookup_layout_preserves_rows_in_sorted_blocks_and_enables_data_skipping(
    spark, sample, tmp_path
):
    report = collect_sorted_tuples(
        arrange_catalog_for_lookups(spark, sample, str(tmp_path))
    )
    after = open_tables(spark, str(tmp_path))
    for table in STORED_TABLES:
        expected = run_sql(
            sample, f"SELECT {', '.join(table.columns)} FROM {table.name}"
        )
        assert collect_sorted_tuples(
            after.read(table), *table.key
        ) == collect_sorted_tuples(expected, *table.key)
        _, lookup_ids, row_counts, first_blocks, last_blocks = zip(
            *(row for row in report if row[0] == table.name)
        )
        assert dict(zip(lookup_ids, row_counts)) == Counter(
            expected[table.lookup_order[0]].to_pylist()
        )
        block_sizes = [
            pq.read_metadata(urlparse(path).path).num_rows
            for path in after.read(table).inputFiles()
        ]
        assert (first_blocks[0], last_blocks[-1]) == (1, len(block_sizes)) and {
            b - a for a, b in zip(last_blocks, first_blocks[1:])
        } <= {0, 1}
        assert max(block_sizes) <= max(len(expected) / 8, 1000) and len(
            expected
        ) >= 100 * (len(block_sizes) - (len(block_sizes) == 1))
    track_id, like_count = min(
        collect_sorted_tuples(likes_per_track(after)), key=lambda row: row[1]
    )
    lookup_result_df = read_rows_by_id(after, LIKE_EVENT, track_id)
    assert (
        lookup_result_df.count() == like_count
        and count_scanned_rows(lookup_result_df) <= after.read(LIKE_EVENT).count() / 4
    )
