import pytest

from linernotes.functions.clock import to_micros
from linernotes.plans.catalog.upkeep import apply_deletes
from linernotes.plans.likes.counters import merge_like_counters
from linernotes.plans.likes.events import resolve_now_micros
from linernotes.plans.likes.history import (
    daily_like_history,
    peak_like_windows,
    trim_like_log,
)
from linernotes.plans.likes.recording import process_like_requests
from linernotes.schemas import (
    API_REQUEST,
    DELETE_REQUEST,
    LIKE_ARCHIVE,
    LIKE_COUNTER,
    LIKE_EVENT,
)
from linernotes.sources.store import Transaction, Store, open_tables
from tests.support import timestamp_at, frame, collect_sorted_tuples, write_tables


@pytest.fixture
def small(tmp_path):
    return write_tables(
        tmp_path / "in",
        artist=[(1, "bo", "bo"), (2, "Zed", "zed"), (3, "Zed", "other")],
        track=[
            (
                track_id,
                f"hash{track_id}",
                f"Song {track_id}",
                None,
                None,
                None,
                None,
                False,
            )
            for track_id in (1, 2, 3)
        ],
        track_artist=[(2, 1), (2, 2), (2, 3), (2, 404)],
        track_like_event=[
            (5, 3, timestamp_at()),
            (6, 2, timestamp_at(minutes=30)),
            (7, 1, timestamp_at(microseconds=-1)),
            (90, 404, timestamp_at(minutes=30)),
        ],
        track_like_counter=[(1, 40, timestamp_at())],
    )


def likes(spark, *requests):
    return frame(
        spark,
        API_REQUEST,
        [
            (request_id, timestamp, "like", track_id)
            for request_id, timestamp, track_id in requests
        ],
    )


def test_like_requests_update_log_and_counters_idempotently(spark, small, tmp_path):
    store = Store(spark, str(tmp_path / "out"), open_tables(spark, small))
    requests = [
        (1, timestamp_at(days=2), 1),
        (2, timestamp_at(days=1), 1),
        (3, timestamp_at(days=1), 2),
        (4, timestamp_at(days=1), 404),
    ]
    expected_responses = [
        (1, 1, "ok", 42),
        (2, 1, "ok", 41),
        (3, 2, "ok", 1),
        (4, 404, "unknown_track", None),
    ]
    assert (
        collect_sorted_tuples(
            process_like_requests(store, likes(spark, *requests, *requests))
        )
        == expected_responses
    )
    assert collect_sorted_tuples(
        process_like_requests(
            store, likes(spark, *requests, (5, timestamp_at(days=3), 2))
        )
    ) == [*expected_responses, (5, 2, "ok", 2)]

    snapshot = store.snapshot()
    assert collect_sorted_tuples(snapshot.read(LIKE_COUNTER)) == [
        (1, 42, timestamp_at(days=2)),
        (2, 2, timestamp_at(days=3)),
    ]
    appended_events = collect_sorted_tuples(
        snapshot.read(LIKE_EVENT), *LIKE_EVENT.columns
    )[4:]
    assert appended_events == [
        (91, 1, timestamp_at(days=1)),
        (92, 2, timestamp_at(days=1)),
        (93, 1, timestamp_at(days=2)),
        (94, 2, timestamp_at(days=3)),
    ]


def test_events_are_not_committed_if_counter_upsert_fails(
    spark, small, tmp_path, monkeypatch
):
    def failing_upsert(*_):
        raise OSError("made-up failure")

    store = Store(spark, str(tmp_path / "out"), open_tables(spark, small))
    monkeypatch.setattr(Transaction, "upsert", failing_upsert)
    with pytest.raises(OSError, match="made-up"):
        process_like_requests(store, likes(spark, (1, timestamp_at(days=1), 1)))
    assert store.snapshot().read(LIKE_EVENT).count() == 4


def test_deleted_event_ids_are_not_reused_and_their_timestamps_are_ignored(
    spark, small, tmp_path
):
    store = Store(spark, str(tmp_path / "out"), open_tables(spark, small))
    txn = store.begin()
    txn.replace(
        LIKE_EVENT,
        frame(
            spark, LIKE_EVENT, [(1, 1, timestamp_at()), (2, 2, timestamp_at(hours=5))]
        ),
    )
    assert resolve_now_micros(txn.commit()) == to_micros(timestamp_at(hours=5))
    apply_deletes(
        store, frame(spark, DELETE_REQUEST, [{"delete_id": 1, "track_id": 2}])
    )
    process_like_requests(store, likes(spark, (1, timestamp_at(hours=1), 1)))
    assert collect_sorted_tuples(
        store.snapshot().read(LIKE_EVENT), "event_id", "track_id"
    ) == [(1, 1), (3, 1)]
    assert resolve_now_micros(store.snapshot()) == to_micros(timestamp_at(hours=1))


def test_counter_merge_is_idempotent(spark, small, tmp_path):
    results = [
        collect_sorted_tuples(merge_like_counters(spark, small, str(tmp_path / "out")))
        for _ in range(2)
    ]
    assert results == [
        [(1, 40, 0, timestamp_at()), (2, 1, added, timestamp_at(minutes=30))]
        for added in (1, 0)
    ]


def test_rerun_overwrites_daily_history(spark, small, tmp_path):
    first_run, second_run = (
        collect_sorted_tuples(daily_like_history(spark, small, str(tmp_path / "out")))
        for _ in range(2)
    )
    assert first_run == second_run


def test_union_of_trimmed_log_and_archive_equals_original_log(spark, odd, tmp_path):
    trim_like_log(spark, odd, str(tmp_path))
    snapshot = open_tables(spark, str(tmp_path))
    all_events_df = snapshot.read(LIKE_EVENT).union(snapshot.read(LIKE_ARCHIVE))
    assert snapshot.has(LIKE_ARCHIVE)
    assert collect_sorted_tuples(all_events_df) == collect_sorted_tuples(
        open_tables(spark, odd).read(LIKE_EVENT)
    )


def test_peak_like_windows_with_single_bucket_window(spark, odd):
    events = collect_sorted_tuples(
        open_tables(spark, odd).read(LIKE_EVENT), "track_id", "created_at"
    )
    expected = []
    for track_id in sorted({track_id for track_id, _ in events}):
        timestamps = [ts for event_track_id, ts in events if event_track_id == track_id]
        counts = [
            sum(0 <= (window_end - ts).total_seconds() <= 60 for ts in timestamps)
            for window_end in timestamps
        ]
        expected.append(
            (
                track_id,
                max(counts),
                timestamps[counts.index(max(counts))],
                len(timestamps),
            )
        )
    assert (
        collect_sorted_tuples(peak_like_windows(spark, odd, window_minutes=1))
        == expected
    )
