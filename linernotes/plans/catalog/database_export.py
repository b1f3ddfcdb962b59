"""Export the catalog as bulk-load files that the serving database can load without modification::

    FOLDER/load_order/...              manifest of files to load, parents first, with columns and row counts
    FOLDER/TABLE/rows=exported/...
    FOLDER/TABLE/rows=unfit/...        quarantined rows in full, with the rejection reason as an extra field
    FOLDER/TABLE/rows=orphaned/...

A single overlong string or dangling foreign key would fail an entire load, so such rows are quarantined, never
truncated. The files are read back and validated before the folder is published.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.operators.ordering import add_global_row_number
from linernotes.operators.relational import lookup, union_all
from linernotes.plans.albums.counts import count_by_year
from linernotes.plans.audits.constraints import MAX_CHARS
from linernotes.plans.catalog.upkeep import SchemaViolation
from linernotes.plans.ingest.loads import load_feed_table
from linernotes.schemas import (
    ALBUM,
    ALBUM_ARTIST,
    ENTITIES,
    STORED_TABLES,
    TRACK_FEED,
    YEAR_COUNT,
    Entity,
    Table,
)
from linernotes.session import (
    run_concurrently,
    materialize,
    materialize_and_measure,
    scratch_path,
    workspace,
)
from linernotes.sources import delimited
from linernotes.sources.files import FileSystemClient
from linernotes.sources.store import Snapshot, open_tables, open_output_store

_ROW_STATUSES = EXPORTED, UNFIT, ORPHANED = "exported", "unfit", "orphaned"

# Omit `release_year`, which the database derives from the release date.
_EXPORT_ALBUM = replace(
    ALBUM,
    columns={
        name: dtype for name, dtype in ALBUM.columns.items() if name != "release_year"
    },
)
# Exported table schemas in dependency order, parents before children.
LOAD_ORDER = tuple(
    _EXPORT_ALBUM if table is ALBUM else table for table in (*STORED_TABLES, YEAR_COUNT)
)
LOAD_MANIFEST = Table(
    "load_order",
    {
        "load_no": "bigint",
        "table_name": "string",
        "path": "string",
        "columns": "string",
        "row_count": "bigint",
    },
    key=("load_no",),
)
_EXPORT_METRICS = ("exported_rows", "null_values", "text_chars")
# Placeholder file for a table with no exported rows.
_EMPTY_FILE = "part-00000.txt"
# Broadcasting this many missing ids takes about 40 MB per executor. Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 500_000


def export_load_files(tables: Snapshot, folder: str) -> DataFrame:
    """Atomically write the load files to a new `folder` and return per-table metrics.

    A row is `unfit` if a string exceeds its column's length limit or a float is not finite. Otherwise it is `orphaned`
    if it requires a missing or unfit parent row. A track with such an album is exported with a null album id instead.
    Raises `SchemaViolation` if the written files contain duplicate keys or dangling foreign keys.
    """
    spark = tables.spark
    fs = FileSystemClient(tables.spark, folder)
    if fs.exists(fs.root):
        raise FileExistsError(fs.root)

    def write_and_validate(staging_dir: str) -> None:
        with workspace(spark):
            status_counts = _write_tables(tables, staging_dir)
            summary = _file_stats_and_violations(
                union_all(
                    _summarize_export(spark, staging_dir, table) for table in LOAD_ORDER
                )
            )
            constraint = F.struct("table_name", "grouped_by")
            violations = (
                F.collect_set(F.when(F.col(flag), constraint)).alias(flag)
                for flag in ("repeats", "dangles")
            )
            summary, (duplicate_keys, dangling_keys) = materialize_and_measure(
                summary, "outline", F.struct(*violations)
            )
            verify = partial(
                _verify_constraints, spark, staging_dir, duplicate_keys, dangling_keys
            )
            run_concurrently(
                spark,
                verify,
                partial(_write_manifests, spark, staging_dir, summary, status_counts),
            )

    fs.create_folder(fs.root, write_and_validate)
    return spark.read.parquet(f"{fs.root}/summary")


def read_load_files(
    spark: SparkSession, folder: str, table: Table, rows: str = EXPORTED
) -> DataFrame:
    """Read the rows of a `LOAD_ORDER` table that have the status `rows`. Quarantined rows include a `reason` column."""
    path = f"{folder}/{table.name}/rows={rows}"
    schema = (
        table
        if rows == EXPORTED
        else replace(table, columns={**table.columns, "reason": "string"})
    )
    return delimited.read_rows(
        spark, schema, *([path] if FileSystemClient(spark, folder).exists(path) else [])
    )


def export_database_load_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load any pending feed, export the catalog and likes as bulk-load files, and return per-table metrics.

    `output_dir` must not exist yet. The feed is loaded into a scratch store, so `data_dir` is not modified.
    """
    tables = open_tables(spark, data_dir)
    if tables.has(TRACK_FEED):
        tables = load_feed_table(
            open_output_store(spark, None, seed=tables), tables.read(TRACK_FEED)
        )
    return export_load_files(tables, output_dir or scratch_path(spark, "export"))


def _write_tables(tables: Snapshot, folder: str) -> dict[Table, dict[str, int]]:
    """Write all tables and return their row counts by status. Only ids are shuffled for the foreign key checks."""

    def write_table(
        table: Table, source_df: DataFrame, parents: list[Entity]
    ) -> dict[str, int]:
        df = source_df.withColumns(
            {"_flaw": _flaw(table), "_lack": F.lit(None).cast("string")}
        )
        for entity in parents:
            df = lookup(df, missing_ids[entity][table], entity.id, "left")
            if entity.id in (*table.key, *table.required):
                df = df.withColumn(
                    "_lack",
                    F.coalesce("_lack", F.when(F.col("_missing"), f"no {entity.name}")),
                )
            else:
                df = df.withColumn(
                    entity.id, F.when(F.isnull("_missing"), F.col(entity.id))
                )
            df = df.drop("_missing")
        return _write_rows(df, table, f"{folder}/{table.name}")

    spark = tables.spark
    missing_ids = _find_missing_ids(tables)
    sources = zip(LOAD_ORDER, map(tables.read, STORED_TABLES))
    with _concurrent_output_writers(spark):
        status_counts = run_concurrently(
            spark,
            *(
                partial(write_table, table, df, _parent_entities(table))
                for table, df in sources
            ),
        )
        albums = read_load_files(spark, folder, _EXPORT_ALBUM).withColumn(
            "release_year", F.year("release_date")
        )
        # Year counts are derived from the exported links, so they need no foreign key check.
        status_counts.append(
            write_table(
                YEAR_COUNT,
                count_by_year(read_load_files(spark, folder, ALBUM_ARTIST), albums),
                [],
            )
        )
    return dict(zip(LOAD_ORDER, status_counts))


def _find_missing_ids(tables: Snapshot) -> dict[Entity, dict[Table, DataFrame]]:
    """Return foreign keys whose parent row is missing or invalid, by entity and child table. Reads each table once."""

    def extract_ids(table_no: int, table: Table) -> DataFrame:
        def tag_id(entity: Entity) -> Column:
            # Null when the id is a foreign key.
            is_valid = (
                _flaw(table).isNull()
                if entity.table is table
                else F.lit(None).cast("boolean")
            )
            entity_no = F.lit(ENTITIES.index(entity))
            return F.struct(
                entity_no.alias("entity_no"),
                F.col(entity.id).alias("id"),
                is_valid.alias("fit"),
            )

        entities = [entity for entity in ENTITIES if entity.id in table.columns]
        ids = tables.read(table).select(F.inline(F.array(*map(tag_id, entities))))
        ids_are_primary_key = table.key == tuple(entity.id for entity in entities)
        return (ids if ids_are_primary_key else ids.distinct()).withColumn(
            "table_no", F.lit(table_no)
        )

    def matches_foreign_key(child: Table, entity: Entity) -> Column:
        return (F.col("table_no") == STORED_TABLES.index(child)) & (
            F.col("entity_no") == ENTITIES.index(entity)
        )

    ids = union_all(
        extract_ids(*indexed_table) for indexed_table in enumerate(STORED_TABLES)
    )
    # Each id has one row per table here, so frequently referenced ids do not skew the window.
    ids = ids.withColumn(
        "found", F.count_if("fit").over(Window.partitionBy("id", "entity_no")) > 0
    )
    missing_ids = (
        ids.filter(F.isnull("fit") & ~F.col("found"))
        .select("entity_no", "id", "table_no")
        .distinct()
    )
    foreign_keys = [(child, entity) for entity in ENTITIES for child in entity.children]
    counts_expr = F.array(
        *(F.count_if(matches_foreign_key(*foreign_key)) for foreign_key in foreign_keys)
    )
    missing_ids, counts = materialize_and_measure(missing_ids, "missing", counts_expr)

    def select_missing_ids(child: Table, entity: Entity) -> DataFrame:
        ids = missing_ids.filter(matches_foreign_key(child, entity)).select(
            F.col("id").alias(entity.id), F.lit(True).alias("_missing")
        )
        return (
            F.broadcast(ids)
            if counts[foreign_keys.index((child, entity))] <= MAX_BROADCAST_IDS
            else ids
        )

    return {
        entity: {child: select_missing_ids(child, entity) for child in entity.children}
        for entity in ENTITIES
    }


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow more open files per task than output partitions, so that partitioned writes skip the sort."""
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, max(int(previous_value), len(_ROW_STATUSES) + 1))
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)


def _write_rows(rows: DataFrame, table: Table, folder: str) -> dict[str, int]:
    """Write rows partitioned by status and return the row count per status, in a single pass."""
    is_link_table = set(table.key) == set(table.columns)
    observation = Observation()
    status = (
        F.when(F.isnotnull("_flaw"), UNFIT)
        .when(F.isnotnull("_lack"), ORPHANED)
        .otherwise(EXPORTED)
    )
    line = F.concat_ws(
        "\t", delimited.serialize_row(table), F.coalesce("_flaw", "_lack")
    )
    lines = (rows.distinct() if is_link_table else rows).select(
        status.alias("rows"), line
    )
    lines = lines.observe(
        observation,
        *(F.count_if(F.col("rows") == name).alias(name) for name in _ROW_STATUSES),
    )
    lines.write.partitionBy("rows").text(folder, lineSep="\n")
    if not observation.get[EXPORTED]:
        FileSystemClient(rows.sparkSession, folder).create_text(
            f"{folder}/rows={EXPORTED}/{_EMPTY_FILE}", ""
        )
    return observation.get


def _flaw(table: Table) -> Column:
    """Return the reason the database would reject a row's column values, or null if they are valid."""
    float_columns = [name for name, dtype in table.columns.items() if dtype == "double"]
    return F.coalesce(
        *(
            F.when(F.length(name) > MAX_CHARS[name], f"{name} too long")
            for name in table.columns
            if name in MAX_CHARS
        ),
        *(
            F.when(F.isnan(F.col(name) * 0), f"{name} not finite")
            for name in float_columns
        ),
        F.lit(None).cast("string"),
    )


def _parent_entities(table: Table) -> list[Entity]:
    return [
        entity
        for entity in ENTITIES
        if entity.id in table.columns and entity.name != table.name
    ]


def _unique_keys(table: Table) -> list[tuple[str, ...]]:
    return [
        table.key,
        *((entity.natural_key,) for entity in ENTITIES if entity.name == table.name),
    ]


def _summarize_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Aggregate exported rows for both validation and the manifests, so that valid files are read back only once.

    The result has one row of metrics per file, one row per artist, album or track `id`, and one per duplicate value of
    any other key (flagged by `repeats`). `grouped_by` names the grouping columns. String keys are compared by hash.
    """
    string_columns = [
        name for name, dtype in table.columns.items() if dtype == "string"
    ]
    char_count = reduce(
        add,
        (F.zeroifnull(F.length(name)) for name in string_columns),
        F.lit(0).cast("bigint"),
    )
    null_count = reduce(add, (F.isnull(name).cast("bigint") for name in table.columns))
    id_columns = [entity.id for entity in ENTITIES if entity.id in table.columns]
    grouping_sets = list(
        dict.fromkeys(
            [*_unique_keys(table), *((name,) for name in (*id_columns, "file_name"))]
        )
    )
    keys = list(
        dict.fromkeys(name for grouping_set in grouping_sets for name in grouping_set)
    )
    key_exprs = (
        F.xxhash64(name).alias(name) if name in string_columns else name
        for name in keys
    )
    df = read_load_files(spark, folder, table).select(
        *key_exprs, null_count.alias("null_values"), char_count.alias("text_chars")
    )

    groups = df.groupingSets(grouping_sets, *keys).agg(
        F.concat_ws("/", *(F.when(F.grouping(name) == 0, name) for name in keys)).alias(
            "grouped_by"
        ),
        F.count("*").alias("exported_rows"),
        *(F.sum(name).alias(name) for name in ("null_values", "text_chars")),
    )
    has_multiple_rows = F.col("exported_rows") > 1
    is_unique_key = F.col("grouped_by").isin(*map("/".join, _unique_keys(table)))
    return groups.filter(
        F.col("grouped_by").isin(*id_columns, "file_name") | has_multiple_rows
    ).select(
        F.lit(table.name).alias("table_name"),
        "grouped_by",
        F.coalesce(*(name for name in keys if name != "file_name")).alias("id"),
        "file_name",
        (is_unique_key & has_multiple_rows).alias("repeats"),
        F.when(F.isnotnull("file_name"), F.struct(*_EXPORT_METRICS)).alias("figures"),
    )


def _file_stats_and_violations(outline: DataFrame) -> DataFrame:
    """Filter the export summary to per-file metrics, duplicate keys (`repeats`) and dangling foreign keys (`dangles`)."""
    is_id = F.col("grouped_by").isin([entity.id for entity in ENTITIES]) & F.isnotnull(
        "id"
    )
    is_parent = reduce(
        or_,
        (
            (F.col("table_name") == e.name) & (F.col("grouped_by") == e.id)
            for e in ENTITIES
        ),
    )
    parent_count = F.count_if(is_parent).over(
        Window.partitionBy("id", "grouped_by", "file_name")
    )
    flagged = outline.withColumn("dangles", is_id & (parent_count == 0))
    filtered = flagged.filter(
        F.isnotnull("file_name") | F.col("repeats") | F.col("dangles")
    )
    return filtered.select("*", "figures.*").drop("figures")


def _verify_constraints(
    spark: SparkSession,
    folder: str,
    repeated: list[tuple[str, str]],
    dangling: list[tuple[str, str]],
) -> None:
    """Raise `SchemaViolation` if the export has duplicate keys or dangling foreign keys.

    `repeated` and `dangling` list the (`table_name`, `grouped_by`) pairs flagged for each in the export summary.
    """

    def has_duplicates(table: Table, key: tuple[str, ...]) -> bool:
        """Confirm a flagged duplicate against the files, since it could be a hash collision."""
        if (table.name, "/".join(key)) not in repeated:
            return False
        return (
            not read_load_files(spark, folder, table)
            .groupBy(*key)
            .count()
            .filter("count > 1")
            .isEmpty()
        )

    keys = ((table, key) for table in LOAD_ORDER for key in _unique_keys(table))
    violations = [
        f"{table.name} repeats {'/'.join(key)}"
        for table, key in keys
        if has_duplicates(table, key)
    ]
    violations += [
        f"{table_name} has a dangling {column}" for table_name, column in dangling
    ]
    if violations:
        raise SchemaViolation("; ".join(sorted(violations)))


def _write_manifests(
    spark: SparkSession,
    folder: str,
    outline: DataFrame,
    tallies: dict[Table, dict[str, int]],
) -> None:
    def build_metadata(rank: int, table: Table) -> Column:
        fields = {
            "rank": rank,
            "table_name": table.name,
            "columns": ",".join(table.columns),
        }
        rejected_counts = (
            F.lit(tallies[table][status]).cast("bigint").alias(f"{status}_rows")
            for status in (UNFIT, ORPHANED)
        )
        return F.struct(
            *(F.lit(value).alias(name) for name, value in fields.items()),
            *rejected_counts,
        )

    table_metadata = spark.range(0, 1, 1, 1).select(
        F.inline(
            F.array(
                *(
                    build_metadata(*indexed_table)
                    for indexed_table in enumerate(LOAD_ORDER)
                )
            )
        )
    )
    files = table_metadata.join(
        outline.filter(F.isnotnull("file_name")), "table_name", "left"
    )
    file_stats = materialize(
        files.fillna({"file_name": _EMPTY_FILE, **dict.fromkeys(_EXPORT_METRICS, 0)}),
        "figures",
    )
    by_table = file_stats.groupBy("table_name", "unfit_rows", "orphaned_rows")
    by_table.agg(*(F.sum(name).alias(name) for name in _EXPORT_METRICS)).write.parquet(
        f"{folder}/summary"
    )
    path = F.concat_ws("/", "table_name", F.lit(f"rows={EXPORTED}"), "file_name")
    entries = file_stats.withColumns(
        {"path": path, "row_count": F.col("exported_rows")}
    )
    manifest = add_global_row_number(entries, ["rank", "path"], "load_no").rows.orderBy(
        "load_no"
    )
    manifest.select(delimited.serialize_row(LOAD_MANIFEST)).write.text(
        f"{folder}/{LOAD_MANIFEST.name}", lineSep="\n"
    )
