"""Entity resolution for artist names, using more evidence than the identity key alone.

The key causes both false splits and false merges: a typo gets its own key, while names it cannot represent, such
as those in Greek, Cyrillic or kana, all collide. Here each variant is first normalized in a way that preserves
every script. Two normalized names then match only if they are similar and share an album or a collaborator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.identity import key_characters, normalize_names
from linernotes.operators.contraction import connected_components
from linernotes.operators.graph import shared_neighbor_keys, star_edges
from linernotes.operators.relational import (
    with_columns_evaluated_once,
    lookup,
    union_all,
)
from linernotes.operators.similarity import one_edit_pairs
from linernotes.plans.catalog.duplicates import MIN_ALIAS_CHARS
from linernotes.plans.feed.records import (
    explode_credits,
    parse_keyed_records,
    read_feed,
)
from linernotes.schemas import ALBUM_ARTIST, ARTIST, TRACK_ARTIST, Table
from linernotes.session import materialize
from linernotes.sources.store import Snapshot, open_tables

_NAME_COLUMNS = ["artist_name", "name_key"]


def match_artist_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per name variant in the feed or the catalogue, with the performer it resolves to.

    Names are similar if they are one edit apart, have the same words ignoring order and 'the', or share a
    non-empty key. To match, they must also share an album or a collaborator. `artist_id` is the stored artist
    that the key currently maps to, and `verdict` compares the key with the resolved performer: 'separated' if
    the key covers several performers, else 'joined' if the performer has several keys, else 'confirmed'.
    """
    tables = open_tables(spark, data_dir)
    credits = materialize(
        explode_credits(
            parse_keyed_records(read_feed(spark, data_dir)), "album_key", "track_hash"
        ),
        "credits",
    )
    variants = materialize(_name_variants(credits, tables), "spellings")
    blocking_keys = _blocking_keys(variants)
    context_keys = _context_keys(credits, variants, blocking_keys, tables)

    # Group names that share a blocking key and a context key. Star edges connect a group without generating all pairs.
    match_groups = lookup(context_keys, blocking_keys, "node").select(
        F.struct("likeness", "company").alias("group_id"), "node"
    )
    match_edges = star_edges(materialize(match_groups, "evidence")).select("src", "dst")
    # Link a renamed stored artist to its original key, so that both resolve to the same performer.
    rename_edges = variants.filter(F.col("edited") & (F.col("name_key") != "")).select(
        "node", "name_key"
    )
    performers = connected_components(
        variants.select("node").distinct(), match_edges.union(rename_edges)
    )
    performers = performers.withColumnRenamed("part_id", "performer_key")
    matched = materialize(lookup(variants, performers, "node"), "matched")

    per_performer = matched.groupBy("performer_key").agg(
        F.min(F.struct(-F.col("credits"), "artist_name"))["artist_name"].alias(
            "performer_name"
        ),
        (F.min("name_key") != F.max("name_key")).alias("joined"),
    )
    per_key = matched.groupBy("name_key").agg(
        F.min("stored_id").alias("artist_id"),
        (F.min("performer_key") != F.max("performer_key")).alias("separated"),
    )
    verdict = (
        F.when(F.col("separated"), "separated")
        .when(F.col("joined"), "joined")
        .otherwise("confirmed")
    )
    return lookup(
        lookup(matched, per_performer, "performer_key"), per_key, "name_key"
    ).select(
        *_NAME_COLUMNS,
        "artist_id",
        "credits",
        "performer_key",
        "performer_name",
        verdict.alias("verdict"),
    )


def _name_variants(credits: DataFrame, tables: Snapshot) -> DataFrame:
    """Return each name variant with its track count (`credits`), tokens (`words`) and normalized name (`node`)."""
    credit_counts = (
        tables.read(TRACK_ARTIST)
        .groupBy("artist_id")
        .agg(F.count("*").alias("credits"))
    )
    stored_artists = (
        tables.read(ARTIST)
        .join(credit_counts, "artist_id", "left")
        .fillna({"credits": 0})
    )
    all_names = stored_artists.unionByName(
        credits.withColumn("credits", F.lit(1)), allowMissingColumns=True
    )
    variants = all_names.groupBy(*_NAME_COLUMNS).agg(
        F.sum("credits").alias("credits"), F.min("artist_id").alias("stored_id")
    )
    normalized = with_columns_evaluated_once(
        variants, plain=normalize_names(F.array("artist_name"))[0]
    )
    tokens = F.array_remove(F.split("plain", r"[^\p{L}\p{N}]+"), "")
    symbols = F.regexp_replace("plain", r"[\s\p{Z}]+", "")
    normalized_name = F.when(F.size(tokens) > 0, F.array_join(tokens, "")).otherwise(
        symbols
    )
    is_renamed = key_characters(F.col("plain")) != F.col("name_key")
    return normalized.withColumns(
        {"words": tokens, "node": normalized_name, "edited": is_renamed}
    ).drop("plain")


def _blocking_keys(variants: DataFrame) -> DataFrame:
    """Return (node, likeness) rows, where `likeness` is a blocking key shared by similar names."""
    typo_pairs = one_edit_pairs(
        variants.select(F.col("node").alias("word")).filter(
            F.length("word") >= MIN_ALIAS_CHARS
        )
    )
    sorted_tokens = F.array_join(F.sort_array(F.array_remove("words", "the")), " ")
    candidate_keys = union_all(
        [
            typo_pairs.select(
                F.explode(F.array(*typo_pairs.columns)).alias("node"),
                _prefixed_key("likeness", "typo", *typo_pairs.columns),
            ),
            variants.filter(sorted_tokens != "").select(
                "node", _prefixed_key("likeness", "words", sorted_tokens)
            ),
            variants.filter(F.col("name_key") != "").select(
                "node", _prefixed_key("likeness", "key", "name_key")
            ),
        ]
    ).distinct()
    shared_keys = candidate_keys.groupBy("likeness").count().filter(F.col("count") > 1)
    return materialize(
        lookup(candidate_keys, shared_keys, "likeness", "left_semi"), "likenesses"
    )


def _context_keys(
    credits: DataFrame, variants: DataFrame, candidates: DataFrame, tables: Snapshot
) -> DataFrame:
    """Return (node, company) rows, where `company` identifies an album or collaborator in the feed or the catalogue."""
    feed_credits = lookup(credits, variants, _NAME_COLUMNS)
    stored_artists = (
        tables.read(ARTIST).join(variants, _NAME_COLUMNS).select("artist_id", "node")
    )

    def get_memberships(feed_column: str, link_table: Table) -> DataFrame:
        from_feed = feed_credits.dropna(subset=feed_column).select(
            _prefixed_key("group_id", feed_column, feed_column), "node"
        )
        parent_key = link_table.key[0]
        from_store = lookup(
            tables.read(link_table), stored_artists, "artist_id"
        ).select(_prefixed_key("group_id", parent_key, parent_key), "node")
        return from_feed.union(from_store).distinct()

    collaborators = shared_neighbor_keys(
        materialize(get_memberships("track_hash", TRACK_ARTIST), "members"), candidates
    )
    albums = get_memberships("album_key", ALBUM_ARTIST).select(
        "node", F.col("group_id").alias("company")
    )
    return albums.union(
        collaborators.select("node", _prefixed_key("company", "artist", "companion"))
    )


def _prefixed_key(output_col: str, prefix: str, *values: Column | str) -> Column:
    return F.concat_ws(":", F.lit(prefix), *values).alias(output_col)
