"""Album counts: the aggregate table by year and artist, and the totals shown alongside the lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.text import label
from linernotes.operators.relational import lookup
from linernotes.schemas import ALBUM, ALBUM_ARTIST, ARTIST, YEAR_COUNT
from linernotes.sources.store import (
    Transaction,
    Snapshot,
    open_tables,
    open_output_store,
)


def count_by_year(album_artists: DataFrame, albums: DataFrame) -> DataFrame:
    """Count album-artist links by `release_year` and `artist_id`, excluding missing or undated albums."""
    dated = albums.select("album_id", "release_year").dropna()
    return (
        lookup(album_artists, dated, "album_id")
        .groupBy("release_year", "artist_id")
        .agg(F.count("*").alias("album_count"))
    )


def year_counts(tables: Snapshot) -> DataFrame:
    """Read the yearly counts from the aggregate table if it exists, or compute them from the album-artist links.

    Every job that changes albums or their credits updates that table in the same version; a batched load
    updates it with its final batch.
    """
    if tables.version and tables.has(YEAR_COUNT):
        return tables.read(YEAR_COUNT).withColumn(
            "album_count", F.col("album_count").cast("bigint")
        )
    return count_by_year(tables.read(ALBUM_ARTIST), tables.read(ALBUM))


def rebuild_year_counts(draft: Transaction) -> None:
    """Overwrite the yearly counts table with counts recomputed from the transaction's albums and links."""
    counts = count_by_year(draft.read(ALBUM_ARTIST), draft.read(ALBUM))
    draft.replace(
        YEAR_COUNT, counts.withColumn("album_count", F.col("album_count").cast("int"))
    )


def refresh_year_counts(draft: Transaction) -> None:
    """Increment the yearly counts for the links just added in the transaction, leaving other counts unchanged."""
    new_links = draft.written(ALBUM_ARTIST)
    # Keys are never null. The join in `accumulate` adds a not-null filter anyway, but to only one of its two uses of
    # the counts. Applying the same filter to both lets Spark reuse their scans and shuffles.
    has_key = F.isnotnull("release_year") & F.isnotnull("artist_id")
    draft.accumulate(
        YEAR_COUNT,
        count_by_year(new_links, draft.read_for(ALBUM, new_links)).filter(has_key),
        album_count=F.sum,
    )


def rebuild_artist_year_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the album counts per year and artist. Readers see the old table until the new one is committed."""
    draft = open_output_store(
        spark, output_dir, seed=open_tables(spark, data_dir)
    ).begin()
    rebuild_year_counts(draft)
    return draft.commit().read(YEAR_COUNT)


def album_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total albums and albums without an artist for each year, 'undated' and 'all'."""
    tables = open_tables(spark, data_dir)
    album_artists = lookup(
        tables.read(ALBUM_ARTIST), tables.read(ARTIST), "artist_id", "left_semi"
    )
    credited = album_artists.select(
        "album_id", F.lit(True).alias("credited")
    ).distinct()
    per_year = (
        tables.read(ALBUM)
        .join(credited, "album_id", "left")
        .groupBy(label("release_year", "undated").alias("year_label"))
        .agg(
            F.count("*").alias("albums"),
            F.count_if(F.col("credited").isNull()).alias("uncredited"),
        )
    )
    # Add a row of zeros so that 'undated' and 'all' appear in the report even when they have no albums.
    padded = per_year.union(
        spark.range(0, 1, 1, 1).select(F.lit("undated"), F.lit(0), F.lit(0))
    )
    labelled = padded.withColumn(
        "year_label", F.explode(F.array("year_label", F.lit("all")))
    )
    return labelled.groupBy("year_label").agg(
        F.sum("albums").alias("total_albums"),
        F.sum("uncredited").alias("albums_without_artist"),
    )


def artist_album_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's albums per year and for 'all'. Undated albums count towards the total but are not listed."""
    tables = open_tables(spark, data_dir)
    albums = lookup(tables.read(ALBUM_ARTIST), tables.read(ALBUM), "album_id")
    per_year = albums.groupBy("artist_id", "release_year").agg(
        F.count("*").alias("albums")
    )
    artists = (
        tables.read(ARTIST).join(per_year, "artist_id", "left").fillna({"albums": 0})
    )
    labels = F.array_compact(
        F.array(F.lit("all"), F.col("release_year").cast("string"))
    )
    dated_count = F.when(F.col("release_year").isNotNull(), F.col("albums")).otherwise(
        0
    )
    return (
        artists.withColumn("year_label", F.explode(labels))
        .groupBy("artist_id", "year_label")
        .agg(
            F.sum("albums").alias("total_albums"),
            F.sum(dated_count).alias("listed_albums"),
        )
    )
