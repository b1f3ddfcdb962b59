"""Pagination of the artist ranking and artist album lists, for a single request or all pending requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.functions.cursors import ALBUM_LIST_CURSOR, RANKING_CURSOR
from linernotes.operators.ordering import top_n_per_group
from linernotes.operators.paging import PAGE_PARAMETERS, fetch_page, fetch_pages
from linernotes.operators.relational import lookup
from linernotes.plans.albums.counts import year_counts
from linernotes.plans.requests.parameters import (
    ARTIST_ALBUMS,
    ARTIST_STATS,
    PAGE_SIZE,
    RELEASE_YEAR,
)
from linernotes.plans.requests.validation import accept_valid_requests, with_cursor
from linernotes.schemas import ALBUM, ALBUM_ARTIST, ARTIST
from linernotes.sources.store import Snapshot, open_tables


def serve_artist_stats_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve all requests for a page of artists ranked by album count, for one year or all years.

    An empty page is returned as one row with `item_no` 0. Rejected requests are written to `output_dir`.
    """
    tables = open_tables(spark, data_dir)
    requests = accept_valid_requests(tables, ARTIST_STATS, output_dir).select(
        "request_id",
        F.col("release_year").alias("list_year"),
        F.col("cursor_count").alias("after_value"),
        F.col("cursor_id").alias("after_id"),
        PAGE_SIZE.or_default(),
    )
    counts = lookup(
        _add_list_year(year_counts(tables)),
        requests.select("list_year").distinct(),
        "list_year",
        "left_semi",
    )
    items = _ranking_items(counts, tables, "list_year")
    albums_per_year = tables.read(ALBUM).groupBy("release_year").count()
    totals = (
        _add_list_year(albums_per_year)
        .groupBy("list_year")
        .agg(F.sum("count").alias("total_albums"))
    )
    return _build_page_responses(requests, items, totals, ["list_year"]).select(
        "request_id", *_ranking_response_columns()
    )


def serve_artist_album_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serve all requests for a page of an artist's albums, latest year first, for one year or all years.

    An empty page is returned as one row with `item_no` 0. Requests for an unknown artist are rejected instead,
    and rejected requests are written to `output_dir`.
    """
    tables = open_tables(spark, data_dir)
    requests = accept_valid_requests(tables, ARTIST_ALBUMS, output_dir).select(
        "request_id",
        "artist_id",
        F.col("release_year").alias("list_year"),
        _album_cursor_year().alias("after_value"),
        F.when(_album_cursor_year().isNotNull(), F.col("cursor_id")).alias("after_id"),
        PAGE_SIZE.or_default(),
    )
    list_key = ["artist_id", "list_year"]
    album_artists = lookup(
        tables.read(ALBUM_ARTIST),
        requests.select("artist_id").distinct(),
        "artist_id",
        "left_semi",
    )
    albums = _add_list_year(lookup(album_artists, tables.read(ALBUM), "album_id"))
    totals = albums.groupBy(*list_key).agg(F.count("*").alias("total_albums"))
    responses = _build_page_responses(
        requests, _album_items(albums, *list_key), totals, list_key
    )
    return responses.select(
        "request_id", *_album_response_columns(all_years=F.col("list_year").isNull())
    )


def artist_stats_page(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    cursor: str | None = None,
    page_size: int = PAGE_SIZE.default,
) -> DataFrame:
    """Return one page of artists ranked by album count. Pass its `next_cursor` as `cursor` to get the next page."""
    request = _validate_page_request(spark, ARTIST_STATS, year, cursor, page_size)
    tables = open_tables(spark, data_dir)
    after = request and (request.cursor_count, request.cursor_id)
    page = fetch_page(
        _ranking_items(_filter_by_year(year_counts(tables), year), tables),
        after,
        page_size,
    )
    return _with_total_albums(page, _filter_by_year(tables.read(ALBUM), year)).select(
        *_ranking_response_columns()
    )


def artist_albums_page(
    spark: SparkSession,
    data_dir: str,
    artist_id: int,
    year: int | None = None,
    cursor: str | None = None,
    page_size: int = PAGE_SIZE.default,
) -> DataFrame:
    """Return one page of an artist's albums. Raises `LookupError` if the artist does not exist."""
    if artist_id <= 0:
        raise ValueError(f"artist_id must be positive, not {artist_id}")
    request = _validate_page_request(spark, ARTIST_ALBUMS, year, cursor, page_size)
    tables = open_tables(spark, data_dir)
    artist_filter = F.col("artist_id") == artist_id
    if tables.read(ARTIST).filter(artist_filter).isEmpty():
        raise LookupError(f"artist {artist_id} not found")
    albums = (
        tables.read(ALBUM_ARTIST)
        .filter(artist_filter)
        .join(_filter_by_year(tables.read(ALBUM), year), "album_id")
    )
    after = (
        (request.after_year, request.cursor_id)
        if request and request.after_year is not None
        else None
    )
    page = fetch_page(_album_items(albums), after, page_size)
    return _with_total_albums(page, albums).select(
        *_album_response_columns(all_years=F.lit(year is None))
    )


def artist_albums_first_pages(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE.default
) -> DataFrame:
    """Precompute the first page of every artist's album list, for serving from a cache."""
    PAGE_SIZE.check(page_size)
    tables = open_tables(spark, data_dir)
    albums = lookup(tables.read(ALBUM_ARTIST), tables.read(ALBUM), "album_id")
    totals = albums.groupBy("artist_id").agg(
        F.count("*").alias("total_albums"),
        (F.count("release_year") > page_size).alias("has_next"),
    )
    order = [F.desc("sort_value"), "item_id"]
    top_items = top_n_per_group(
        _album_items(albums, "artist_id"), ["artist_id"], order, page_size, "item_no"
    )
    window = Window.partitionBy("artist_id")
    cursor_cols = {
        "last_value": F.min("sort_value").over(window),
        "last_id": F.max_by("item_id", "item_no").over(window),
    }
    pages = (
        top_items.withColumns(cursor_cols)
        .join(totals, "artist_id")
        .join(tables.read(ARTIST), "artist_id", "left_semi")
    )
    return pages.select("artist_id", *_album_response_columns(all_years=F.lit(True)))


def _add_list_year(df: DataFrame) -> DataFrame:
    """Explode each row into the list for its release year and the all-years list, which has a null `list_year`."""
    years = F.array_distinct(F.array("release_year", F.lit(None)))
    return df.withColumn("list_year", F.explode(years))


def _filter_by_year(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.filter(F.col("release_year") == year)


def _ranking_items(counts: DataFrame, tables: Snapshot, *list_key: str) -> DataFrame:
    artist_totals = counts.groupBy(*list_key, "artist_id").agg(
        F.sum("album_count").alias("sort_value")
    )
    with_names = artist_totals.join(tables.read(ARTIST), "artist_id")
    return with_names.select(
        *list_key, "sort_value", F.col("artist_id").alias("item_id"), "artist_name"
    )


def _album_items(albums: DataFrame, *list_key: str) -> DataFrame:
    return albums.dropna(subset="release_year").select(
        *list_key,
        F.col("release_year").alias("sort_value"),
        F.col("album_id").alias("item_id"),
        "album_name",
    )


def _album_cursor_year() -> Column:
    """Return the year to resume from: the requested year, else the cursor's. Null restarts from the first page."""
    return F.when(
        F.col("cursor_state") == "ok", F.coalesce("release_year", "cursor_year")
    )


def _build_page_responses(
    requests: DataFrame, items: DataFrame, totals: DataFrame, list_key: Sequence[str]
) -> DataFrame:
    """Join each request to its page and totals, fetching each distinct page only once."""
    page_key = [*list_key, *PAGE_PARAMETERS]
    pages = fetch_pages(items, requests.select(*page_key).distinct(), list_key)
    return lookup(lookup(requests, totals, list_key, "left"), pages, page_key, "left")


def _with_total_albums(page: DataFrame, albums: DataFrame) -> DataFrame:
    """Add the row count of `albums` as `total_albums`. An empty page still returns one row with the total."""
    nested = page.agg(
        F.sort_array(
            F.collect_list(F.struct("item_no", *page.drop("item_no").columns))
        ).alias("items")
    )
    return nested.select(
        F.inline_outer("items"), albums.agg(F.count("*")).scalar().alias("total_albums")
    )


def _page_response_columns(
    item_columns: Sequence[Column | str], cursor: Column
) -> list[Column | str]:
    return [
        F.coalesce("item_no", F.lit(0)).alias("item_no"),
        *item_columns,
        F.coalesce("total_albums", F.lit(0)).alias("total_albums"),
        F.coalesce("has_next", F.lit(False)).alias("has_next"),
        F.when(F.col("has_next"), cursor).alias("next_cursor"),
    ]


def _ranking_response_columns() -> list[Column | str]:
    item_columns = [
        F.col("item_id").alias("artist_id"),
        "artist_name",
        F.col("sort_value").alias("album_count"),
    ]
    return _page_response_columns(
        item_columns, RANKING_CURSOR.encode(F.col("last_value"), F.col("last_id"))
    )


def _album_response_columns(all_years: Column) -> list[Column | str]:
    item_columns = [
        F.col("item_id").alias("album_id"),
        "album_name",
        F.col("sort_value").alias("release_year"),
    ]
    return _page_response_columns(
        item_columns,
        ALBUM_LIST_CURSOR.encode(
            F.when(all_years, F.col("last_value")), F.col("last_id")
        ),
    )


def _validate_page_request(
    spark: SparkSession,
    endpoint: str,
    year: int | None,
    cursor: str | None,
    page_size: int,
) -> Row | None:
    """Validate the arguments of a single-page request and decode its cursor by the same rules as batch requests."""
    RELEASE_YEAR.check(year)
    PAGE_SIZE.check(page_size)
    if cursor is None:
        return None
    params = {
        "endpoint": F.lit(endpoint),
        "page_cursor": F.lit(cursor),
        "release_year": F.lit(year).cast("int"),
    }
    decoded = with_cursor(spark.range(0, 1, 1, 1).withColumns(params))
    request = decoded.withColumn("after_year", _album_cursor_year()).first()
    if request.cursor_state == "bad":
        raise ValueError(f"not a cursor of {endpoint}: {cursor!r}")
    return request if request.cursor_state == "ok" else None
