from functools import partial

import pytest

from linernotes.definitions import with_definitions
from linernotes.plans.albums.pages import (
    artist_albums_page,
    artist_stats_page,
    serve_artist_album_pages,
)
from linernotes.plans.requests.validation import REFUSED_REQUEST
from linernotes.sources.store import open_tables
from tests.odd_tables import HOT_ARTIST, cursor
from tests.support import run_sql, collect_sorted_tuples


def fetch_all_pages(fetch):
    """Collect every page of a paginated result by following next_cursor, as a client would."""
    pages = [fetch(cursor=None).collect()]
    while pages[-1][0].has_next:
        pages.append(fetch(cursor=pages[-1][0].next_cursor).collect())
    assert pages[-1][0].next_cursor is None
    return pages


def column(data_dir, query):
    return run_sql(data_dir, with_definitions(query)).column(0).to_pylist()


def test_ranking_pagination_has_no_gaps_or_duplicates(spark, odd):
    ranking = column(
        odd,
        "SELECT artist_id FROM yearly_artist_ranking WHERE release_year = 2020 ORDER BY rank_no",
    )
    pages = fetch_all_pages(partial(artist_stats_page, spark, odd, year=2020))
    assert [[row.artist_id for row in page] for page in pages] == [
        ranking[:20],
        ranking[20:],
    ]
    assert len(pages[-1]) == 20


@pytest.mark.parametrize(("year", "size", "total"), [(None, 10, 28), (2019, 5, 8)])
def test_album_pagination_has_no_gaps_or_duplicates(spark, odd, year, size, total):
    expected_sql = f"""
        SELECT album_id FROM album JOIN album_artist USING (album_id)
        WHERE artist_id = {HOT_ARTIST} AND release_year = {year or "release_year"} ORDER BY release_year DESC, album_id
    """
    rows = sum(
        fetch_all_pages(
            partial(artist_albums_page, spark, odd, HOT_ARTIST, year, page_size=size)
        ),
        [],
    )
    assert [row.album_id for row in rows] == column(odd, expected_sql)
    assert {row.total_albums for row in rows} == {total}


def test_empty_page_total_includes_undated_albums(spark, odd):
    assert collect_sorted_tuples(artist_albums_page(spark, odd, 50)) == [
        (0, None, None, None, 1, False, None)
    ]


def test_single_year_cursor_restarts_unfiltered_pagination(spark, odd):
    page = partial(artist_albums_page, spark, odd, HOT_ARTIST)
    assert collect_sorted_tuples(
        page(cursor=cursor(releaseYear=None, albumId=9))
    ) == collect_sorted_tuples(page())


@pytest.mark.parametrize(
    "wrong",
    [
        {"year": 1899},
        {"year": 2101},
        {"page_size": 0},
        {"page_size": 201},
        {"cursor": "%"},
    ],
)
def test_invalid_arguments_raise_value_error(spark, odd, wrong):
    with pytest.raises(ValueError):
        artist_stats_page(spark, odd, **wrong)
    with pytest.raises(ValueError):
        artist_albums_page(spark, odd, HOT_ARTIST, **wrong)


def test_unknown_artist_raises_instead_of_returning_empty_page(spark, odd):
    with pytest.raises(LookupError):
        artist_albums_page(spark, odd, 999)
    with pytest.raises(ValueError):
        artist_albums_page(spark, odd, 0)


def test_rejected_requests_are_quarantined_with_status(spark, odd, tmp_path):
    serve_artist_album_pages(spark, odd, str(tmp_path))
    rejected_sql = "SELECT request_id, status FROM validate_api_requests WHERE endpoint = 'artist_albums' AND status <> 'ok'"
    published_rows = collect_sorted_tuples(
        open_tables(spark, str(tmp_path)).read(REFUSED_REQUEST), "request_id", "status"
    )
    assert published_rows == collect_sorted_tuples(
        run_sql(odd, with_definitions(rejected_sql))
    )
    assert {status for _, status in published_rows} == {
        "invalid",
        "bad_cursor",
        "artist_not_found",
    }
