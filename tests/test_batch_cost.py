"""Tests that a small batch's read cost scales with its keys rather than the stored table size. All names are synthetic."""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from linernotes.plans.catalog.upkeep import compact_tables
from linernotes.plans.ingest.loads import load_feed_table
from linernotes.registry import all_queries
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ARTIST,
    AUDIO_FEATURE,
    LIKE_COUNTER,
    TRACK,
    TRACK_ARTIST,
    TRACK_FEED,
    TRACK_LYRICS,
    YEAR_COUNT,
)
from linernotes.sources import ranges
from linernotes.sources.store import MAX_FOLDERS, Store
from linernotes.streaming.alerts import LIKE_CHAIN
from linernotes.streaming.charts import ARTIST_HOUR, SLOT_LIKES
from linernotes.streaming.feed import (
    COUNTED_CREDIT,
    NAME_YEAR_COUNT,
    count_album_credits,
    load_lines,
    log_lines,
)
from linernotes.streaming.requests import count_and_chart_requests, count_requests
from tests.event_log import measured
from tests.odd_tables import feed, line
from tests.support import (
    assert_matches_definition,
    timestamp_at,
    frame,
    create_df,
    collect_sorted_tuples,
)

# Track n has title 's{n}', artist 'a{n}' and album 'b{n}'.
COLUMN_EXPRESSIONS = {
    "artist_name": "'a' || id",
    "name_key": "'a' || id",
    "album_name": "'b' || id",
    "release_date": "'2020-01-01'",
    "album_key": "'b' || id || '|2020-01-01'",
    "release_year": "2020",
    "album_count": "1",
    "track_hash": "sha2('s' || id || '|b' || id || '|2020-01-01|a' || id, 256)",
    "title": "'s' || id",
    "explicit": "false",
    "lyrics": "'words ' || id",
    "like_count": "5",
    **dict.fromkeys(("artist_id", "album_id", "track_id"), "id"),
    **dict.fromkeys(("created_at", "updated_at"), "0"),
}
CATALOG = (
    ARTIST,
    ALBUM,
    ALBUM_ARTIST,
    TRACK,
    TRACK_ARTIST,
    TRACK_LYRICS,
    AUDIO_FEATURE,
    YEAR_COUNT,
)


def create_populated_store(spark, folder, num_rows, tables, **overrides):
    txn = Store(spark, str(folder)).begin()
    expressions = COLUMN_EXPRESSIONS | overrides
    # Permute the IDs so that every file spans the full key range.
    ids_df = spark.range(0, num_rows, 1, 4).selectExpr(
        f"id * 7919 % {num_rows} + 1 AS id"
    )
    for table in tables:
        select_exprs = (
            f"CAST({expressions.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
        txn.replace(table, ids_df.selectExpr(*select_exprs))
    txn.commit()
    return txn.store


def song(track_id, **fields):
    return line(f"s{track_id}", f"a{track_id}", f"b{track_id}", "2020-01-01", **fields)


@pytest.fixture
def tiny_ranges(monkeypatch):
    """Lower the size thresholds so that small tables are range-partitioned like large ones."""
    for name, value in {
        "SCAN_ROWS": 2,
        "RANGE_ROWS": 20,
        "ROWS_PER_BATCH_KEY": 0,
    }.items():
        monkeypatch.setattr(ranges, name, value)


def test_bulk_load_compares_lyrics_by_stored_digest_including_patches(spark, tmp_path):
    store = create_populated_store(
        spark, tmp_path / "store", 3000, (TRACK, TRACK_LYRICS)
    )
    for text in ("second", "third"):
        txn = store.begin()
        txn.upsert(TRACK_LYRICS, frame(spark, TRACK_LYRICS, [(1, text), (2, None)]))
        txn.commit()
    feed_lines = [
        song(1, text="third"),
        song(2, text="new"),
        song(3, text="words 3"),
        song(4, text="Words 4"),
    ]
    with measured(spark, tmp_path) as metrics:
        snapshot = load_feed_table(store, frame(spark, TRACK_FEED, feed(feed_lines)))
    scanned_columns = {
        columns for location, columns in metrics.scans if "/track_lyrics/" in location
    }
    assert any("sha256" in columns for columns in scanned_columns) and not any(
        "lyrics" in columns for columns in scanned_columns
    )
    assert snapshot.rows_written[TRACK_LYRICS.name] == 2


def test_range_partitions_preserve_rows_across_patches_merges_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ranges, "RANGE_ROWS", 50_000)
    store = create_populated_store(spark, tmp_path, 200_000, (LIKE_COUNTER,))
    expected = {}
    txn = store.begin()
    subset_df = txn.read(LIKE_COUNTER).filter("track_id % 4 = 0")
    txn.upsert(
        LIKE_COUNTER, subset_df.withColumn("like_count", F.col("like_count") + 1)
    )
    txn.commit()
    ids = [-(2**63), 4, 5, 100_000, 2**63 - 1]
    keys_df = create_df(spark, [(key,) for key in [*ids, 8, 9, None]], "track_id")
    for batch in range(MAX_FOLDERS + 2):
        txn = store.begin()
        track_id = ids[batch % len(ids)]
        txn.prepare_for_batches(keys_df, LIKE_COUNTER)
        txn.upsert(
            LIKE_COUNTER,
            frame(spark, LIKE_COUNTER, [(track_id, batch)]),
            frame(spark, LIKE_COUNTER, [(9,)]),
        )
        latest_snapshot, expected[track_id] = txn.commit(), batch
    # The large patch was partitioned once, like the base table, and the many small patches did not trigger a rewrite.
    assert (
        latest_snapshot.folders[LIKE_COUNTER.name][:2]
        == store.snapshot(3).folders[LIKE_COUNTER.name][:2]
    )
    for snapshot in (latest_snapshot, compact_tables(store, [LIKE_COUNTER])):
        actual = collect_sorted_tuples(
            snapshot.read_for(LIKE_COUNTER, keys_df), "track_id", "like_count"
        )
        assert actual == sorted([*expected.items(), (8, 6)])
        assert snapshot.read(LIKE_COUNTER).count() == 200_001
    assert latest_snapshot.read_for(LIKE_COUNTER, keys_df.limit(0)).count() == 0
    assert (
        latest_snapshot.read_for(
            LIKE_COUNTER, spark.range(30_000).toDF("track_id")
        ).count()
        == 200_001
    )


@pytest.mark.parametrize(
    "name, tables",
    [
        ("stream_like_counters", [TRACK]),
        ("stream_artist_likes", [TRACK, ARTIST_HOUR]),
        ("stream_top_likes", [TRACK, SLOT_LIKES]),
        ("stream_like_bursts", [LIKE_CHAIN]),
        ("stream_artist_year_counts", [COUNTED_CREDIT, NAME_YEAR_COUNT]),
        ("replicate_catalog_changes", [TRACK]),
    ],
)
def test_edge_case_results_match_definition_when_range_partitioned(
    spark, odd, tiny_ranges, tmp_path, name, tables
):
    assert_matches_definition(all_queries()[name](spark, odd, str(tmp_path)), name, odd)
    assert all(map(Store(spark, str(tmp_path)).snapshot().is_ranged, tables))
