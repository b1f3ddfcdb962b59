"""Check that every query with a SQL definition returns exactly the same result as that SQL."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from linernotes.definitions import definition_files
from linernotes.registry import all_queries
from linernotes.sources.store import Transaction
from tests.odd_tables import make_edge_case_rows
from tests.support import (
    assert_matches_definition,
    assert_scalable_plan,
    timestamp_at,
    write_tables,
)

DEFINED_QUERIES = {
    name: query for name, query in all_queries().items() if name in definition_files()
}
STREAMING_QUERY_NAMES = [name for name in DEFINED_QUERIES if name.startswith("stream_")]


@pytest.fixture
def written_plans_checked(monkeypatch):
    """Assert that the plan of every Parquet write is scalable.

    Most jobs write intermediate results, so the final plan only covers the steps after the last write.
    """

    def check_and_write(
        writer, *args, original_write=DataFrameWriter.parquet, **kwargs
    ):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.mark.parametrize(
    "name", [name for name in DEFINED_QUERIES if name not in STREAMING_QUERY_NAMES]
)
def test_matches_sql_on_edge_case_tables(
    spark, odd, scattered, written_plans_checked, name
):
    assert assert_matches_definition(DEFINED_QUERIES[name](spark, odd), name, odd) > 0


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_streams_recover_from_failures_before_and_after_second_commit(
    spark, odd, scattered, written_plans_checked, tmp_path, monkeypatch, name
):
    failure_points = ["before", "after"]

    def commit_or_fail(transaction, original_commit=Transaction.commit):
        if transaction.version != 2:
            return original_commit(transaction)
        if failure_points.pop(0) == "after":
            original_commit(transaction)
        raise OSError("made-up failure")

    monkeypatch.setattr(Transaction, "commit", commit_or_fail)
    while failure_points:
        with pytest.raises(StreamingQueryException, match="made-up"):
            DEFINED_QUERIES[name](spark, odd, str(tmp_path))
    assert (
        assert_matches_definition(
            DEFINED_QUERIES[name](spark, odd, str(tmp_path)), name, odd
        )
        > 0
    )


@pytest.mark.parametrize("name", ["audit_keys"])
def test_matches_sql_on_link_tables_with_duplicate_pairs(spark, tmp_path, name):
    rows = make_edge_case_rows()
    rows_with_duplicates = {
        table: rows[table] + rows[table][::3]
        for table in ("album_artist", "track_artist")
    }
    data_dir = write_tables(tmp_path, **rows | rows_with_duplicates)
    assert_matches_definition(DEFINED_QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_matches_sql_on_sample_tables(spark, sample, name):
    assert_matches_definition(DEFINED_QUERIES[name](spark, sample), name, sample)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_matches_sql_on_empty_tables(spark, empty, name):
    assert_matches_definition(DEFINED_QUERIES[name](spark, empty), name, empty)


@pytest.mark.parametrize("batches", [1, pytest.param(7, marks=pytest.mark.exhaustive)])
@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_streams_do_not_depend_on_micro_batch_boundaries(
    spark, tmp_path, name, batches
):
    data_dir = write_tables(tmp_path, **make_edge_case_rows(seed=batches))
    assert_matches_definition(
        DEFINED_QUERIES[name](spark, data_dir, batches=batches), name, data_dir
    )


@pytest.mark.exhaustive
@pytest.mark.parametrize("seed", range(5))
@pytest.mark.parametrize(
    "name", ["peak_like_windows", "trim_like_log", "audit_like_lateness"]
)
def test_matches_sql_on_events_near_minute_boundaries(spark, tmp_path, name, seed):
    rng = random.Random(seed)
    timestamps = [
        timestamp_at(
            minutes=rng.randrange(0, 200, seed + 1), microseconds=rng.randint(-1, 1)
        )
        for _ in range(1500)
    ]
    events = [
        (event_id, rng.randint(1, rng.randint(1, 42)), timestamp)
        for event_id, timestamp in enumerate(timestamps)
    ]
    data_dir = write_tables(
        tmp_path, **make_edge_case_rows(seed) | {"track_like_event": events}
    )
    assert_matches_definition(DEFINED_QUERIES[name](spark, data_dir), name, data_dir)
