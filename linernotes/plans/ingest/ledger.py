"""The load ledger: inserted, updated and total row counts for each load and table.

Each batch records its changes in the commit that makes them. Insert-only tables need just a count. Updated rows
are recorded with before and after digests, because a later batch may revert them. The ledger's cost is therefore
proportional to what the load changed, and its counts are unaffected by batch boundaries or restarts.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linernotes.operators.relational import filter_by_keys, union_all
from linernotes.plans.feed.staging import QUARANTINE
from linernotes.plans.ingest.merge import UPSERT_COLUMNS, UPSERT_TABLES
from linernotes.schemas import CATALOG_TABLES, Table
from linernotes.sources.store import SHA256, Transaction, Snapshot

log = logging.getLogger(__name__)

LAST_LOAD_NO = "last_load_no"
LOAD_LEDGER = Table(
    "load_ledger",
    {
        "load_no": "int",
        "table_name": "string",
        "inserted_rows": "bigint",
        "updated_rows": "bigint",
        "total_rows": "bigint",
    },
    key=("load_no", "table_name"),
)

_LEDGER_TABLES = (*CATALOG_TABLES, QUARANTINE)


class ChangeTrackingDraft(Transaction):
    """A transaction whose patches store each row's before-image, so updated rows need no second lookup.

    The `before` column is hidden from table readers and dropped during compaction.
    """

    def upsert(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        super().upsert(_with_before_image(table), rows, removed)

    def compact(self, table: Table) -> None:
        super().compact(
            replace(
                table,
                columns={
                    name: dtype
                    for name, dtype in table.columns.items()
                    if name != "before"
                },
            )
        )


def record_batch_changes(draft: ChangeTrackingDraft, load: str) -> None:
    """Record the changes that the transaction has just merged as one batch of the given load."""
    changes_table = _batch_changes_table(load)
    batch_no = draft.progress.get(_load_bookmark(load, "batches"), 0) + 1
    changes = union_all(_upserted_rows(draft, table) for table in UPSERT_TABLES)
    observation = Observation()
    is_update = F.col("before").isNotNull()
    update_metrics = (
        F.count_if(is_update & (F.col("table_name") == t.name)).alias(t.name)
        for t in UPSERT_TABLES
    )
    draft.append(
        changes_table,
        changes.observe(observation, *update_metrics).withColumn(
            "batch_no", F.lit(batch_no)
        ),
    )
    draft.progress[_load_bookmark(load, "batches")] = batch_no

    update_counts = observation.get
    insert_counts = {
        table.name: draft.rows_written[table.name] - update_counts.get(table.name, 0)
        for table in _LEDGER_TABLES
    }
    for name, total in _distinct_key_counts(draft.base).items():
        draft.totals[name] = total + insert_counts[name]
        draft.progress[_load_bookmark(load, name)] = (
            draft.progress.get(_load_bookmark(load, name), 0) + insert_counts[name]
        )
    log.info(
        "batch %d inserts %s and updates %s", batch_no, insert_counts, update_counts
    )


def enter_load(draft: Transaction, load: str) -> None:
    """Aggregate a load's per-batch changes into `LOAD_LEDGER` rows, then drop the per-batch state."""
    changes_table = _batch_changes_table(load)
    net_change_aggs = F.min_by("before", "batch_no").alias("before"), F.max_by(
        "after", "batch_no"
    ).alias("after")
    key_cols = ["table_name", "track_id"]
    overwritten = filter_by_keys(
        draft.read(changes_table),
        draft.read(changes_table).filter(F.isnotnull("before")),
        key_cols,
    )
    update_counts = _count_by_table(
        overwritten.groupBy(*key_cols).agg(*net_change_aggs).filter("before != after")
    )
    load_no = draft.progress[LAST_LOAD_NO] = draft.progress.get(LAST_LOAD_NO, 0) + 1

    def build_entry(table: Table) -> Column:
        name = table.name
        insert_count = draft.progress.pop(_load_bookmark(load, table.name))
        counts = (
            F.lit(count).cast("bigint")
            for count in (insert_count, update_counts.get(name, 0), draft.totals[name])
        )
        values = (
            F.lit(load_no),
            F.lit("quarantine" if table is QUARANTINE else name),
            *counts,
        )
        return F.struct(
            *(value.alias(column) for column, value in zip(LOAD_LEDGER.columns, values))
        )

    draft.append(
        LOAD_LEDGER,
        draft.spark.range(0, 1, 1, 1).select(
            F.inline(F.array(*map(build_entry, _LEDGER_TABLES)))
        ),
    )
    del (
        draft.folders[changes_table.name],
        draft.rows_written[changes_table.name],
        draft.progress[_load_bookmark(load, "batches")],
    )


def _batch_changes_table(load: str) -> Table:
    columns = {
        "track_id": "bigint",
        "table_name": "string",
        "batch_no": "int",
        "before": "string",
        "after": "string",
    }
    return Table(
        f"load_notes_{load}", columns, key=("track_id", "table_name", "batch_no")
    )


def _load_bookmark(load: str, counter_name: str) -> str:
    return f"loaded_{counter_name}:{load}"


def _with_before_image(table: Table, **extra_columns: str) -> Table:
    struct_fields = ", ".join(
        f"{name}: {table.columns[name]}" for name in UPSERT_COLUMNS[table]
    )
    return replace(
        table,
        columns={
            **table.columns,
            "before": f"struct<{struct_fields}>",
            **extra_columns,
        },
    )


def _upserted_rows(draft: ChangeTrackingDraft, table: Table) -> DataFrame:
    """Return the rows that the transaction has just written. `before` is null for inserted rows.

    Only patches can update existing rows, so digests are not computed for other writes.
    """

    def hash_struct(struct_col: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, since the merge also treats them as equal.
        fields = (
            (F.col(struct_col)[name], table.columns[name])
            for name in UPSERT_COLUMNS[table]
        )
        values = (value + 0 if dtype == "double" else value for value, dtype in fields)
        return F.when(
            F.isnotnull(struct_col), F.sha2(F.to_json(F.struct(*values)), 256)
        ).alias(struct_col)

    after_image = F.struct(
        *(
            F.col(SHA256 if name == table.digested else name).alias(name)
            for name in UPSERT_COLUMNS[table]
        )
    )
    patched = draft.latest_writes(patch=True).read(
        _with_before_image(table, **{SHA256: "string"})
    )
    patch_digests = patched.withColumn("after", after_image).select(
        "track_id", hash_struct("before"), hash_struct("after")
    )
    appended = draft.latest_writes(patch=False).read(table).select("track_id")
    return patch_digests.unionByName(appended, allowMissingColumns=True).withColumn(
        "table_name", F.lit(table.name)
    )


def _distinct_key_counts(snapshot: Snapshot) -> dict[str, int]:
    """Count distinct keys per table. Loads carry totals forward, so only tables changed by other jobs are recounted."""
    uncounted_tables = [
        table
        for table in _LEDGER_TABLES
        if table.name not in snapshot.totals and snapshot.has(table)
    ]
    key_dfs = [
        snapshot.read(t)
        .select(*t.key)
        .distinct()
        .select(F.lit(t.name).alias("table_name"))
        for t in uncounted_tables
    ]
    totals = snapshot.totals | (_count_by_table(union_all(key_dfs)) if key_dfs else {})
    return {table.name: totals.get(table.name, 0) for table in _LEDGER_TABLES}


def _count_by_table(df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy("table_name").count().collect())
