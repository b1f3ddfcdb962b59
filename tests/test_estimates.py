from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pytest

from linernotes.definitions import with_definitions
from linernotes.plans.estimates import sketches
from linernotes.sources.store import open_tables
from tests.support import run_sql, collect_sorted_tuples, write_tables


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, sql):
    return collect_sorted_tuples(run_sql(data_dir, with_definitions(sql)))


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_heavy_hitters_within_bounds(spark, data_dir):
    exact_counts = dict(
        run_exact_query(
            data_dir, "SELECT track_id, count(*) FROM track_like_event GROUP BY ALL"
        )
    )
    total = sum(exact_counts.values())
    rows = collect_sorted_tuples(sketches.approx_heavy_tracks(spark, data_dir))
    assert {
        track_id for track_id, likes in exact_counts.items() if likes > total / 500
    } <= {row[0] for row in rows}
    for track_id, estimate, total_likes in rows:
        assert total_likes == total
        assert (
            abs(estimate - exact_counts[track_id])
            <= total / 1000
            <= exact_counts[track_id]
        )


def test_heavy_tracks(spark, data_dir):
    assert_heavy_hitters_within_bounds(spark, data_dir)


def test_heavy_tracks_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    liked_track_ids = (
        [-1] * 210 + [-2] * 99 + list(range(100_000)) + [-3] * 99 + [-4] * 210
    )
    assert_heavy_hitters_within_bounds(
        spark, write_tables(tmp_path, track_like_event=list(enumerate(liked_track_ids)))
    )


def test_distinct_liked_tracks(spark, data_dir, tmp_path):
    tracks_by_day = defaultdict(list)
    for day, track_id in run_exact_query(
        data_dir, "SELECT like_date, track_id FROM aged_like_events"
    ):
        tracks_by_day[day].append(track_id)

    def expected_distinct(start, end):
        return about(
            len(
                {
                    track_id
                    for day in tracks_by_day
                    if start <= day <= end
                    for track_id in tracks_by_day[day]
                }
            )
        )

    expected = [
        (
            day,
            len(tracks_by_day[day]),
            expected_distinct(day, day),
            expected_distinct(day - timedelta(6), day),
        )
        for day in tracks_by_day
    ]
    assert (
        collect_sorted_tuples(
            sketches.approx_distinct_liked_tracks(spark, data_dir, str(tmp_path))
        )
        == expected
    )
    if tracks_by_day:
        date_range = min(tracks_by_day), max(tracks_by_day)
        assert sketches.distinct_liked_tracks_between(
            open_tables(spark, str(tmp_path)), *date_range
        ) == expected_distinct(*date_range)


def test_feed_entity_counts(spark, data_dir):
    sql = """
        SELECT 'album' AS entity, count(album_key), count(DISTINCT album_key) FROM derive_identity_keys
        UNION ALL SELECT 'artist', count(*), count(DISTINCT name_key) FROM split_artist_credits
        UNION ALL SELECT 'track', count(*), count(DISTINCT track_hash) FROM derive_identity_keys
    """
    expected = [
        (entity, mentions, about(distinct_keys))
        for entity, mentions, distinct_keys in run_exact_query(data_dir, sql)
    ]
    assert (
        collect_sorted_tuples(sketches.approx_feed_entity_counts(spark, data_dir))
        == expected
    )


def test_track_quantiles(spark, data_dir):
    sql = """
        SELECT genre_label, measure, list(value ORDER BY value) FROM (
            SELECT coalesce(genre, '(none)') AS genre_label,
                   unnest(['duration_ms', 'popularity', 'tempo', 'likes']) AS measure,
                   unnest([duration_ms, popularity, tempo, likes]) AS value
            FROM tracks_with_likes LEFT JOIN audio_feature USING (track_id)
        ) WHERE NOT isnan(value) GROUP BY ALL
    """
    groups = run_exact_query(data_dir, sql)
    rows = collect_sorted_tuples(sketches.approx_track_quantiles(spark, data_dir))
    assert [row[:3] for row in rows] == [
        (genre, measure, len(values)) for genre, measure, values in groups
    ]
    for (_, _, count, *quantiles), (_, _, values) in zip(rows, groups):
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, quantile) + 1, bisect_right(values, quantile) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )
