"""Collaboration graph queries. Two artists are adjacent if a track credits both; orphaned links are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.communities import detect_communities
from linernotes.operators.contraction import connected_components
from linernotes.operators.graph import (
    Graph,
    salted_group_join,
    page_rank,
    shortest_hops,
    star_edges,
)
from linernotes.operators.relational import lookup
from linernotes.schemas import ALBUM, ARTIST, TRACK, TRACK_ARTIST
from linernotes.session import materialize
from linernotes.sources.store import Snapshot, open_tables


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of collaborating artists with their shared track and album counts and first and last year.

    The output is pairwise, so the self-join is unavoidable. Tracks with very many artists are salted to
    spread their pairs across tasks.
    """
    tables = open_tables(spark, data_dir)
    credits = track_credits(tables)
    artist_counts = credits.groupBy("group_id").count().filter(F.col("count") > 1)
    albums = tables.read(ALBUM).select(
        "album_id", F.col("album_id").alias("album"), "release_year"
    )
    tracks = lookup(
        artist_counts.join(tables.read(TRACK), F.col("group_id") == F.col("track_id")),
        albums,
        "album_id",
        "left",
    )
    tracks = tracks.select(
        "group_id", "album", "release_year", F.col("count").alias("size")
    )
    shared_credits = materialize(lookup(credits, tracks, "group_id"), "credits")

    right_credits = shared_credits.select(
        "group_id", "size", F.col("node").alias("artist_b")
    )
    pairs = salted_group_join(
        shared_credits.withColumnRenamed("node", "artist_a"), right_credits, "artist_a"
    )
    pairs = pairs.filter(F.col("artist_a") < F.col("artist_b"))
    return pairs.groupBy("artist_a", "artist_b").agg(
        F.count("*").alias("shared_tracks"),
        F.count_distinct("album").alias("shared_albums"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
    )


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's connected component, identified by its lowest artist id."""
    tables = open_tables(spark, data_dir)
    components = connected_components(
        _artist_nodes(tables), star_edges(track_credits(tables))
    )
    return components.select("node", "part_id", "part_size").toDF(
        "artist_id", "component_id", "component_size"
    )


def artist_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each collaborating artist's degree and PageRank, with edges weighted by shared track count."""
    graph = Graph.of_groups(track_credits(open_tables(spark, data_dir)))
    ranked = graph.degrees().join(page_rank(graph, iterations, damping), "node")
    return ranked.select("node", "degree", "score").toDF(
        "artist_id", "collaborators", "influence"
    )


def artist_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's hop count from the highest-degree artist, and its predecessor on the shortest path."""
    tables = open_tables(spark, data_dir)
    artists = _artist_nodes(tables)
    graph = Graph.of_groups(track_credits(tables))
    source_node = (
        artists.join(graph.degrees(), "node", "left")
        .orderBy(F.desc_nulls_last("degree"), "node")
        .limit(1)
    )
    paths = artists.join(shortest_hops(graph, source_node), "node", "left")
    return paths.select("node", "hops", "via").toDF(
        "artist_id", "hops", "via_artist_id"
    )


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities of collaborating artists, each identified by its lowest artist id."""
    communities = detect_communities(
        track_credits(open_tables(spark, data_dir))
    ).select("node", "strength", "part_id", "part_size")
    return communities.toDF(
        "artist_id", "total_weight", "community_id", "community_size"
    )


def _artist_nodes(tables: Snapshot) -> DataFrame:
    return tables.read(ARTIST).select(F.col("artist_id").alias("node"))


def track_credits(tables: Snapshot) -> DataFrame:
    """Return the track-artist links with valid foreign keys, with the track as `group_id` and the artist as `node`."""
    links = lookup(
        tables.read(TRACK_ARTIST), tables.read(ARTIST), "artist_id", "left_semi"
    )
    links = lookup(links, tables.read(TRACK), "track_id", "left_semi")
    return links.select("track_id", "artist_id").toDF("group_id", "node")
