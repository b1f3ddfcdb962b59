import os
import random
from contextlib import nullcontext
from itertools import permutations

import pytest

from linernotes.plans.likes.recording import record_likes
from linernotes.schemas import LIKE_COUNTER, LIKE_EVENT
from linernotes.sources.store import Store, open_tables
from linernotes.streaming.feed import load_lines
from linernotes.streaming.requests import (
    count_and_chart_requests,
    count_requests,
    stream_like_counters,
    stream_like_log,
)
from tests.support import timestamp_at, collect_sorted_tuples, write_table, write_tables


@pytest.fixture
def store(spark, tmp_path):
    tracks = [
        (track_id, f"hash{track_id}", f"Song {track_id}", None, None, None, None, False)
        for track_id in range(1, 13)
    ]
    return Store(
        spark,
        str(tmp_path / "store"),
        open_tables(spark, write_tables(tmp_path / "seed", track=tracks)),
    )


@pytest.mark.parametrize(
    "jobs", list(permutations([stream_like_log, stream_like_counters, record_likes]))
)
def test_like_jobs_in_any_order_count_exactly_once_or_raise(spark, tmp_path, jobs):
    data_dir = write_tables(
        tmp_path / "in",
        track=[(1, "hash", "Song", None, None, None, None, False)],
        track_like_counter=[(1, 5)],
        api_request=[
            (request_id, timestamp_at(), "like", 1) for request_id in range(3)
        ],
    )
    for job_index, job in enumerate(jobs):
        would_double_count = (
            job is record_likes and stream_like_counters in jobs[:job_index]
        )
        with (
            pytest.raises(ValueError, match="already counted")
            if would_double_count
            else nullcontext()
        ):
            result_df = job(
                spark,
                data_dir,
                str(tmp_path / "out"),
                *([] if job is record_likes else [1]),
            )
            assert result_df.count() == (1 if job is stream_like_counters else 3)
    published = open_tables(spark, str(tmp_path / "out"))
    assert (
        collect_sorted_tuples(published.read(LIKE_COUNTER), "like_count"),
        published.read(LIKE_EVENT).count(),
    ) == ([(8,)], 3)
