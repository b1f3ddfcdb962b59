"""Cluster the stored tables for efficient point lookups by artist, album or track id."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.ordering import add_group_row_number
from linernotes.operators.relational import union_all
from linernotes.schemas import STORED_TABLES, Table
from linernotes.session import run_concurrently, materialize
from linernotes.sources.store import Snapshot, Store, open_tables, open_output_store

# A block is one data file. It holds up to an eighth of the table's rows, with that limit clamped to these bounds.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 1000, 1_000_000


def cluster_by_lookup_key(store: Store) -> Snapshot:
    """Rewrite the stored tables sorted by lookup key, in a single commit. A frequent id can span several files.

    This removes the partitioning of albums by year and likes by day, which `publish_snapshot` restores.
    """
    txn = store.begin()

    def cluster_table(table: Table) -> None:
        row_count = txn.read(table).count()
        rows_per_file = min(max(row_count // 8, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
        # Range partition boundaries are sampled, so target 80% of the file limit to leave headroom.
        txn.arrange(
            table, max(math.ceil(row_count / (0.8 * rows_per_file)), 1), rows_per_file
        )

    run_concurrently(
        store.spark, *(partial(cluster_table, table) for table in STORED_TABLES)
    )
    return txn.commit()


def read_rows_by_id(tables: Snapshot, table: Table, lookup_id: int) -> DataFrame:
    """Read the rows for one id. The scan skips files whose Parquet min/max statistics exclude the id."""
    return tables.read_ids(table, {table.lookup_order[0]: [lookup_id]})


def arrange_catalog_for_lookups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the stored tables by lookup id and return each id's row count and block range in the written files."""
    snapshot = cluster_by_lookup_key(
        open_output_store(spark, output_dir, seed=open_tables(spark, data_dir))
    )
    row_locations = union_all(
        snapshot.read(table)
        .select(F.lit(table.name), table.lookup_order[0], F.input_file_name())
        .toDF("table_name", "lookup_id", "file")
        for table in STORED_TABLES
    )
    id_file_counts = materialize(
        row_locations.groupBy(*row_locations.columns).count(), "held"
    )
    file_ranges = id_file_counts.groupBy("table_name", "file").agg(
        F.min("lookup_id").alias("low"), F.max("lookup_id").alias("high")
    )
    blocks = add_group_row_number(
        file_ranges, ["table_name"], ["low", "high", "file"], "block_no"
    )
    return (
        id_file_counts.join(blocks, ["table_name", "file"])
        .groupBy("table_name", "lookup_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("block_no").cast("int").alias("first_block"),
            F.max("block_no").cast("int").alias("last_block"),
        )
    )
