"""Artist rankings by album count (descending), with ties broken by artist id (ascending)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.functions.clock import floor_div
from linernotes.functions.cursors import RANKING_CURSOR
from linernotes.operators.ordering import (
    add_global_row_number,
    add_group_row_number,
    top_n_per_group,
)
from linernotes.plans.albums.counts import year_counts
from linernotes.plans.requests.parameters import PAGE_SIZE
from linernotes.schemas import ALBUM, ARTIST
from linernotes.sources.store import Snapshot, open_tables


def artist_album_ranking(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE.default
) -> DataFrame:
    """Rank artists by their number of dated albums across all years and assign page numbers."""
    PAGE_SIZE.check(page_size)
    tables = open_tables(spark, data_dir)
    totals = (
        year_counts(tables)
        .groupBy("artist_id")
        .agg(F.sum("album_count").alias("album_count"))
    )
    ranked = add_global_row_number(
        _named(totals, tables), _ranking_order(), "rank_no"
    ).rows
    return ranked.select(
        "artist_id",
        "artist_name",
        "album_count",
        "rank_no",
        _page_no(page_size).alias("page_no"),
    )


def top_artists_per_year(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE.default
) -> DataFrame:
    """Return the first page of each year's ranking, with that year's total album count."""
    PAGE_SIZE.check(page_size)
    tables = open_tables(spark, data_dir)
    top_artists = top_n_per_group(
        _named(year_counts(tables), tables),
        ["release_year"],
        _ranking_order(),
        page_size,
    )
    totals = (
        tables.read(ALBUM)
        .groupBy("release_year")
        .agg(F.count("*").alias("total_albums"))
    )
    return top_artists.join(totals, "release_year").select(
        "release_year",
        "rank_no",
        "artist_id",
        "artist_name",
        "album_count",
        "total_albums",
    )


def artist_stats_page_index(
    spark: SparkSession, data_dir: str, page_size: int = PAGE_SIZE.default
) -> DataFrame:
    """Return the boundaries and next cursor of each page of each year's ranking, so clients can jump to any page."""
    PAGE_SIZE.check(page_size)
    ranked = _ranked_by_year(open_tables(spark, data_dir))
    # Also emit the first artist of each page for the previous page, where it sets `has_next`.
    starts_new_page = ((F.col("rank_no") - 1) % page_size == 0) & (F.col("rank_no") > 1)
    exploded = ranked.withColumn(
        "pages_back", F.explode(F.sequence(F.lit(0), starts_new_page.cast("int")))
    )
    rank_if_on_page = F.when(F.col("pages_back") == 0, F.col("rank_no"))
    page_no = (_page_no(page_size) - F.col("pages_back")).cast("int")
    pages = exploded.groupBy("release_year", page_no.alias("page_no")).agg(
        F.count(rank_if_on_page).cast("int").alias("item_count"),
        F.min_by("artist_id", rank_if_on_page).alias("first_artist_id"),
        F.max_by("artist_id", rank_if_on_page).alias("last_artist_id"),
        F.max_by("album_count", rank_if_on_page).alias("last_album_count"),
        (F.max("pages_back") == 1).alias("has_next"),
    )
    cursor = RANKING_CURSOR.encode(F.col("last_album_count"), F.col("last_artist_id"))
    return pages.withColumn("next_cursor", F.when(F.col("has_next"), cursor))


def artist_release_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's active years with the running album total, release gap, and current and previous rank."""
    artist_window = Window.partitionBy("artist_id").orderBy("release_year")
    return _ranked_by_year(open_tables(spark, data_dir)).select(
        "artist_id",
        "release_year",
        "album_count",
        F.sum("album_count").over(artist_window).alias("albums_so_far"),
        F.col("rank_no").alias("year_rank"),
        (F.col("release_year") - F.lag("release_year").over(artist_window)).alias(
            "years_since_previous"
        ),
        F.lag("rank_no").over(artist_window).alias("previous_rank"),
    )


def _ranking_order() -> list[Column]:
    return [F.desc("album_count"), F.asc("artist_id")]


def _page_no(page_size: int) -> Column:
    return floor_div(F.col("rank_no") - 1, page_size) + 1


def _named(counts: DataFrame, tables: Snapshot) -> DataFrame:
    """Add artist names. The inner join drops counts for artists that no longer exist, before ranking."""
    return counts.join(
        tables.read(ARTIST).select("artist_id", "artist_name"), "artist_id"
    )


def _ranked_by_year(tables: Snapshot) -> DataFrame:
    counts = year_counts(tables).join(tables.read(ARTIST), "artist_id", "left_semi")
    return add_group_row_number(counts, ["release_year"], _ranking_order(), "rank_no")
