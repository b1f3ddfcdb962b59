"""Audits of unique key, foreign key and column length constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.relational import union_all
from linernotes.plans.feed.records import parse_keyed_records, read_feed
from linernotes.schemas import (
    ALBUM,
    API_REQUEST,
    ARTIST,
    AUDIO_FEATURE,
    DELETE_REQUEST,
    ENTITIES,
    STORED_TABLES,
    TRACK,
    Entity,
    Table,
)
from linernotes.sources.store import open_tables

# Column length limits in the serving database, in characters.
MAX_CHARS = {
    "artist_name": 255,
    "name_key": 255,
    "album_name": 255,
    "album_key": 300,
    "title": 255,
    "duration_str": 16,
    "genre": 64,
    "emotion": 32,
    "musical_key": 16,
    "time_signature": 8,
}


def audit_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate values of each primary and natural key. In request tables, duplicates indicate redelivery."""
    tables = open_tables(spark, data_dir)

    def count_duplicates(table: Table, key: tuple[str, ...]) -> DataFrame:
        key_counts = tables.read(table).groupBy(*key).agg(F.count("*").alias("rows"))
        return key_counts.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(key[0] if len(key) == 1 else "pair").alias("key_name"),
            F.sum("rows").alias("row_count"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
            F.max("rows").alias("largest_group"),
        )

    primary_keys = [
        (table, table.key) for table in (*STORED_TABLES, API_REQUEST, DELETE_REQUEST)
    ]
    natural_keys = [(entity.table, (entity.natural_key,)) for entity in ENTITIES]
    return union_all(
        count_duplicates(table, key) for table, key in primary_keys + natural_keys
    ).fillna(0)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each foreign key, count the orphan rows that reference a missing artist, album or track."""
    tables = open_tables(spark, data_dir)

    def count_orphans(entity: Entity, child: Table) -> DataFrame:
        fk_counts = (
            tables.read(child)
            .dropna(subset=entity.id)
            .groupBy(entity.id)
            .agg(F.count("*").alias("rows"))
        )
        parents = tables.read(entity.table).select(
            entity.id, F.lit(True).alias("found")
        )
        is_orphan = F.col("found").isNull()
        return fk_counts.join(parents, entity.id, "left").agg(
            F.lit(child.name).alias("table_name"),
            F.lit(entity.id).alias("column_name"),
            F.sum("rows").alias("checked_rows"),
            F.sum(F.when(is_orphan, F.col("rows"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
            F.min(F.when(is_orphan, F.col(entity.id))).alias("lowest_orphan_id"),
        )

    report = union_all(
        count_orphans(entity, child) for entity in ENTITIES for child in entity.children
    )
    return report.fillna(0, ["checked_rows", "orphan_rows"])


def audit_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and values over the length limit for each text column in the feed and the stored tables."""
    tables = open_tables(spark, data_dir)

    def length_struct(name: str, value: Column) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"), F.length(value).alias("chars")
        )

    def unpivot_lengths(df: DataFrame, origin: str, *extras: Column) -> DataFrame:
        lengths = F.array(
            *(
                length_struct(name, F.col(name))
                for name in MAX_CHARS
                if name in df.columns
            )
        )
        return df.select(
            F.lit(origin).alias("origin"),
            F.inline(F.concat(lengths, *extras)),
            F.lit(1).alias("values"),
        )

    def credit_lengths(credit: Column) -> Column:
        return F.array(
            length_struct("artist_name", credit["artist_name"]),
            length_struct("name_key", credit["name_key"]),
        )

    feed = unpivot_lengths(
        parse_keyed_records(read_feed(spark, data_dir)),
        "feed",
        F.flatten(F.transform("credits", credit_lengths)),
    )
    stored = [
        unpivot_lengths(tables.read(table), "stored")
        for table in (ARTIST, ALBUM, TRACK, AUDIO_FEATURE)
    ]
    # Zero-count placeholder rows keep a column in the report even when it has no values.
    null_row = spark.range(0, 1, 1, 1).withColumns(
        {name: F.lit(None).cast("string") for name in MAX_CHARS}
    )
    placeholders = [
        unpivot_lengths(null_row, origin).withColumn("values", F.lit(0))
        for origin in ("feed", "stored")
    ]
    limits = F.create_map(
        *(F.lit(item) for limit in MAX_CHARS.items() for item in limit)
    )
    return (
        union_all([feed, *stored, *placeholders])
        .withColumn("max_chars", limits[F.col("column_name")])
        .groupBy("origin", "column_name", "max_chars")
        .agg(
            F.sum("values").alias("checked_values"),
            (F.sum("values") - F.count("chars")).alias("null_values"),
            F.count_if(F.col("chars") > F.col("max_chars")).alias("too_long"),
            F.max("chars").alias("longest"),
        )
    )
