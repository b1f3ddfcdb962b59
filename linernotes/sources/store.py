"""Atomic commits across multiple Parquet tables.

Spark can write at most one table atomically, but a load must update eight at once. Every write therefore goes to
a new folder, and a small manifest lists the folders that make up each version::

    ROOT/_versions/0000000007.json
    ROOT/track/0000000007-3f9c.../part-....parquet

Writing the manifest commits the version. Folders are immutable, so readers get a consistent snapshot, a
failed job leaves no visible changes, and a new version shares all unchanged folders with the previous one.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.clock import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    period_index,
    utc_date,
)
from linernotes.operators.relational import content_digest, union_all
from linernotes.schemas import LIKE_DATE, PENDING_TABLES, STORED_TABLES, Table
from linernotes.session import scratch_path, shuffle_partitions
from linernotes.sources import ranges
from linernotes.sources.files import FileSystemClient

log = logging.getLogger(__name__)

MANIFESTS_DIR = "_versions"
# Directory for the delivery files that backfills restore from tables.
DELIVERIES_DIR = "_deliveries"
# Once a table has this many folders, its small ones are compacted before another is added.
MAX_FOLDERS = 12
SHA256 = "sha256"
_PATCH_COLUMNS = "_patch_no int, _removed boolean"
# Flag column that splits a write into patch rows and inserts with new keys.
FRESH = "fresh_key"
# In a partitioned table each id range has a file per year or day, so the target range size is scaled by this factor.
_PARTITIONED_RANGE_FACTOR = 25
_MAX_LISTED_MINUTES = 100


class CommitConflictError(RuntimeError):
    """Raised when another job committed first, making the transaction's base version stale."""


@dataclass(frozen=True)
class DataFolder:
    """A folder of Parquet files for one table. Rows in a `patch` folder override earlier rows with the same key.

    If known, `size` is the size in bytes and `latest` is a dated table's maximum timestamp in microseconds.
    Rows on `replaced_days` (epoch days) are logically deleted. A `ranged` folder is range-partitioned by the
    table's lookup id, and a `digested` folder has the `SHA256` column. If a non-patch folder has a `patch_no`,
    only later patches can contain its keys.
    """

    path: str
    divided: bool = False
    patch: bool = False
    size: int | None = None
    latest: int | None = None
    replaced_days: tuple[int, ...] = ()
    rows: int | None = None
    patch_no: int = 0
    ranged: bool = False
    digested: bool = False

    def entry(self, root: str) -> dict:
        """Serialize to a manifest entry. Paths under `root` are relative, so the store can be moved or copied."""
        is_under_root = self.path.startswith(f"{root}/")
        return asdict(self) | {
            "path": f".{self.path.removeprefix(root)}" if is_under_root else self.path
        }

    @classmethod
    def of_entry(cls, entry: dict, root: str) -> DataFolder:
        path = (
            root + entry["path"][1:]
            if entry["path"].startswith("./")
            else entry["path"]
        )
        return cls(
            **entry
            | {"path": path, "replaced_days": tuple(entry.get("replaced_days", ()))}
        )


@dataclass
class Snapshot:
    """One version of a set of tables. A missing table reads as empty.

    `progress` holds job bookmarks, such as the last assigned id, and `last_batches` holds each stream's last batch
    id; both are committed with the data. `rows_written` is the number of rows written per table in this version.
    `totals` holds the distinct key count of each table whose last writer recorded it.
    """

    spark: SparkSession
    version: int = 0
    folders: dict[str, list[DataFolder]] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    rows_written: dict[str, int] = field(default_factory=dict)
    totals: dict[str, int] = field(default_factory=dict)
    _listed: dict[tuple, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def has(self, table: Table) -> bool:
        return bool(self.folders.get(table.name))

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns, plus `like_date` if it is dated. The file listing is cached."""
        cache_key = (table, *self.folders.get(table.name, []))
        if cache_key not in self._listed:
            self._listed[cache_key] = self._current_rows(table)
        return self._listed[cache_key]

    def read_for(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Read a superset of the rows that match `lookup_df` on the lookup id and any other shared key ids.

        After `prepare_for_batches`, a lookup of a few ids reads only the matching partitions and pages.
        """
        if not self.is_ranged(table):
            return self.read(table)
        lookup_col, *other_cols = table.lookup_order
        shared_cols = [
            name
            for name in other_cols
            if name in lookup_df.columns and table.columns[name] == "bigint"
        ]
        return self.read_ids(
            table, ranges.collect_distinct_ids(lookup_df, [lookup_col, *shared_cols])
        )

    def read_ids(self, table: Table, ids: ranges.IdsByColumn | None) -> DataFrame:
        """Read the rows with the given ids, or all rows if `ids` is None."""
        return (
            self.read(table)
            if ids is None
            else self._current_rows(table, ids).filter(ranges.build_id_filter(ids))
        )

    def digests_for(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Like `read_for`, but return only the key and `SHA256`. Text is read only for external data without digests."""
        if all(folder.digested for folder in self.folders.get(table.name, [])):
            columns = {
                **{name: table.columns[name] for name in table.key},
                SHA256: "string",
            }
            return self.read_for(replace(table, columns=columns), lookup_df)
        return self.read_for(table, lookup_df).select(*table.key, digest(table))

    def is_ranged(self, table: Table) -> bool:
        return any(folder.ranged for folder in self.folders.get(table.name, []))

    def is_patched(self, table: Table) -> bool:
        return any(folder.patch for folder in self.folders.get(table.name, []))

    def _current_rows(
        self, table: Table, ids: ranges.IdsByColumn | None = None
    ) -> DataFrame:
        folders = self.folders.get(table.name, [])
        patches, base_folders = (
            [folder for folder in folders if folder.patch is patch]
            for patch in (True, False)
        )
        unpatched = [
            folder
            for folder in base_folders
            if patches and folder.patch_no >= max(patches[-1].patch_no, 1)
        ]
        rows = self._scan(
            table,
            [folder for folder in base_folders if folder not in unpatched],
            table.ddl,
            ids,
        )
        if patches:
            changes, latest_changes = self._changes(table, patches, ids)
            upserts = latest_changes.filter(~F.col("_removed")).drop(
                "_patch_no", "_removed"
            )
            rows = rows.join(changes, _key_with_date(table), "left_anti").unionByName(
                upserts
            )
        if unpatched:
            rows = rows.unionByName(self._scan(table, unpatched, table.ddl, ids))
        return rows.select(*table.columns, *([LIKE_DATE] if table.dated_by else []))

    def _changes(
        self,
        table: Table,
        patches: list[DataFolder],
        ids: ranges.IdsByColumn | None = None,
    ) -> tuple[DataFrame, DataFrame]:
        """Return all patch rows, and the latest patch row for each key."""
        changes = self._scan(table, patches, f"{table.ddl}, {_PATCH_COLUMNS}", ids)
        # Aggregate each column separately so that column pruning still applies.
        latest_values = (
            F.max_by(name, "_patch_no").alias(name)
            for name in changes.columns
            if name not in _key_with_date(table)
        )
        return changes, (
            changes
            if len(patches) == 1
            else changes.groupBy(_key_with_date(table)).agg(*latest_values)
        )

    def _scan(
        self,
        table: Table,
        folders: list[DataFolder],
        ddl: str,
        ids: ranges.IdsByColumn | None = None,
    ) -> DataFrame:
        paths_by_layout = defaultdict(list)
        scans = []
        lookup_ids = ids and ids[table.lookup_order[0]]
        for folder in folders:
            for path in (
                ranges.partitions(self.spark, folder.path, lookup_ids)
                if folder.ranged
                else [folder.path]
            ):
                paths_by_layout[folder.divided, folder.replaced_days].append(path)
        for (divided, replaced_days), paths in paths_by_layout.items():
            if divided:
                reader = self.spark.read.schema(
                    f"{ddl}, {LIKE_DATE} date" if table.dated_by else ddl
                )
                # Allow a single scan to read partition directories under different base paths.
                rows = reader.option("ignoreInvalidPartitionPaths", True).parquet(
                    *paths
                )
            else:
                rows = _with_date_partition(
                    table, self.spark.read.schema(ddl).parquet(*paths)
                )
            scans.append(
                rows.filter(~build_day_filter(replaced_days)) if replaced_days else rows
            )
        if not scans:
            # The optimizer recognizes this as an empty relation and eliminates joins against it.
            empty_df = (
                self.spark.range(0)
                .selectExpr(f"inline(CAST(array() AS array<struct<{ddl}>>))")
                .limit(0)
            )
            scans.append(_with_date_partition(table, empty_df))
        return union_all(scans)


class UnversionedTables(Snapshot):
    """Tables in a plain directory. Reading a missing table raises an error instead of returning no rows."""

    def read(self, table: Table) -> DataFrame:
        if not self.has(table):
            raise FileNotFoundError(f"{table.name}.parquet is missing")
        return super().read(table)


class Transaction(Snapshot):
    """The uncommitted next version. It reads its own writes, which are invisible to other readers until `commit`.

    Different tables may be written from different threads.
    """

    def __init__(self, store: Store, base: Snapshot):
        super().__init__(
            base.spark,
            base.version + 1,
            dict(base.folders),
            dict(base.progress),
            dict(base.last_batches),
        )
        self.totals = dict(base.totals)
        self.store = store
        self.base = base
        self._last_written: dict[str, list[DataFolder]] = {}
        self._prepared: set[Table] = set()

    def prepare_for_batches(
        self, keys: DataFrame, *tables: Table, key_count: int | None = None
    ) -> None:
        """Optimize the tables for lookups by batches similar to `keys`. Call this before writing to them.

        Folders much larger than the batch are range-partitioned by id, and digests are added to external text
        data. Each rewrite happens once per folder and does not change any rows. If `key_count` is given,
        `keys` is not evaluated; an estimate is sufficient.
        """
        can_range_partition = key_count is None or key_count <= ranges.MAX_LISTED_IDS

        @cache
        def count_keys() -> int:
            return (
                keys.distinct().limit(ranges.MAX_LISTED_IDS + 1).count()
                if key_count is None
                else key_count
            )

        def prepare_folder(table: Table, folder: DataFolder) -> list[DataFolder]:
            if can_range_partition and folder.rows is None:
                folder = replace(
                    folder, rows=self._scan(table, [folder], table.ddl).count()
                )
            should_range_partition = (
                can_range_partition
                and not folder.ranged
                and ranges.should_use_range_pruning(folder.rows, count_keys)
            )
            if should_range_partition or (table.digested and not folder.digested):
                return self._merge(
                    table, [folder], folder.divided, should_range_partition
                )
            return [folder]

        for table in tables:
            if self.has(table) and table not in self._prepared:
                self._prepared.add(table)
                self.folders[table.name] = [
                    new
                    for old in self.folders[table.name]
                    for new in prepare_folder(table, old)
                ]
                self.base = replace(
                    self.base,
                    folders=self.base.folders | {table.name: self.folders[table.name]},
                )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self.folders[table.name] = self._write(
            table, rows, divided=table.partition is not None
        )

    def replace_days(self, table: Table, rows: DataFrame, days: Sequence[int]) -> None:
        """Overwrite the given days with `rows` without rewriting other days. The table must be dated and have no patches."""
        existing_folders = self.folders.get(table.name, [])
        updated_folders = [
            replace(folder, replaced_days=tuple(sorted({*folder.replaced_days, *days})))
            for folder in existing_folders
        ]
        self.folders[table.name] = updated_folders
        self.append(table, rows.filter(build_day_filter(days)))

    def arrange(self, table: Table, num_files: int, max_rows_per_file: int) -> None:
        """Rewrite the table unpartitioned, in lookup order, as about `num_files` files of at most `max_rows_per_file` rows."""
        rows = self.read(table).repartitionByRange(num_files, *table.lookup_order)
        self.folders[table.name] = self._write(
            table, rows, divided=False, max_file_rows=max_rows_per_file
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows whose keys have never existed in the table.

        An incremental batch spans few days but nearly all release years, so it is partitioned only for dated tables.
        """
        self._tidy(table)
        new_folders = self._write(table, rows, divided=table.dated_by is not None)
        self.folders[table.name] = [*self.folders.get(table.name, []), *new_folders]

    def upsert(
        self, table: Table, rows: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Upsert `rows` by key and delete the keys in `removed`. Only the changes are written.

        An optional `FRESH` column flags keys that have never existed in the table. Those rows are kept out of the patch,
        which every later read has to join to the table.
        """
        if not self.has(table):
            self.append(table, rows)
            return
        new_key_cols = [FRESH] if FRESH in rows.columns else []
        self._tidy(table, adding=2 if new_key_cols else 1)
        changes = rows.select(
            *table.columns, *new_key_cols, F.lit(False).alias("_removed")
        )
        if removed is not None:
            tombstone_cols = [
                name for name in table.columns if name in (*table.key, table.dated_by)
            ]
            tombstones = removed.select(*tombstone_cols, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        existing_folders = self.folders[table.name]
        patch_no = max(
            (folder.patch_no for folder in existing_folders), default=1
        ) + len(existing_folders)
        new_folders = self._write(table, changes, table.dated_by is not None, patch_no)
        self.folders[table.name] = [*existing_folders, *new_folders]

    def accumulate(
        self, table: Table, increments: DataFrame, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Merge `increments` into the table by key, combining each column with its aggregate function, such as `F.sum`."""
        key_cols = list(table.key)
        existing_rows = self.read_for(table, increments)
        if table.dated_by and self.has(table):
            existing_rows = existing_rows.filter(
                build_day_filter_from_rows(increments, table.dated_by)
            )
        matched_rows = existing_rows.join(increments, key_cols, "left_semi")
        combined_rows = union_all(
            rows.select(*table.columns) for rows in (matched_rows, increments)
        )
        agg_exprs = [
            agg_func(name).cast(table.columns[name]).alias(name)
            for name, agg_func in agg_funcs.items()
        ]
        self.upsert(table, combined_rows.groupBy(*key_cols).agg(*agg_exprs))

    def written(self, table: Table) -> DataFrame:
        """Read back the rows of this transaction's latest write to the table from their files."""
        return self.latest_writes().read(table)

    def latest_writes(self, patch: bool | None = None) -> Snapshot:
        """Return a snapshot of this transaction's latest write to each table, optionally filtered on the `patch` flag."""
        writes = self._last_written.items()
        folders = {
            name: [folder for folder in table_folders if patch in (None, folder.patch)]
            for name, table_folders in list(writes)
        }
        return Snapshot(self.spark, self.version, folders)

    def removed(self, table: Table) -> DataFrame:
        """Return the keys deleted by this transaction's latest write to the table."""
        changes = self._scan(
            table,
            self._last_written.get(table.name, []),
            f"{table.ddl}, {_PATCH_COLUMNS}",
        )
        return changes.filter("_removed").select(*table.key)

    def compact(self, table: Table) -> None:
        """Rewrite the table as a single folder without changing its rows."""
        divided = table.partition is not None
        range_count = (
            self._range_count(self.folders[table.name], divided)
            if self.is_ranged(table)
            else 0
        )
        self.folders[table.name] = self._write(
            table, self.read(table), divided, range_count=range_count
        )

    def commit(self) -> Snapshot:
        """Write the manifest, making this version visible to readers."""
        root = self.store.root
        metadata = {
            name: getattr(self, name)
            for name in ("progress", "last_batches", "rows_written", "totals")
        }
        manifest = {
            "folders": {
                name: [folder.entry(root) for folder in folders]
                for name, folders in self.folders.items()
            }
        }
        try:
            self.store.files.create_text(
                self.store.manifest_path(self.version), json.dumps(manifest | metadata)
            )
        except FileExistsError as error:
            raise CommitConflictError(
                f"version {self.version} of {root} already exists"
            ) from error
        log.info(
            "published version %d of %s, rows written: %s",
            self.version,
            root,
            self.rows_written,
        )
        return Snapshot(self.spark, self.version, self.folders, **metadata)

    def _tidy(self, table: Table, adding: int = 1) -> None:
        """Compact the table as needed to keep reads cheap, with write amplification that barely grows over time.

        The table is fully compacted once its patches are larger than its base folders. Otherwise, if there are too many
        folders, the newest patches are merged, as are the smallest base folders. A folder is retained if it is larger
        than all the folders it would be merged with combined.
        """
        folders = self.folders.get(table.name, [])
        prior_rows_written = self.rows_written.get(table.name, 0)
        patches, base_folders = (
            [folder for folder in folders if folder.patch is patch]
            for patch in (True, False)
        )
        if patches and self._bytes(*patches) > self._bytes(*base_folders):
            self.compact(table)
        elif len(folders) + adding > MAX_FOLDERS:
            compacted = []
            for candidates in (
                sorted(base_folders, key=self._bytes, reverse=True),
                patches,
            ):
                retained = []
                while (
                    candidates
                    and len(retained) < MAX_FOLDERS // 3
                    and self._bytes(candidates[0]) > self._bytes(*candidates[1:])
                ):
                    retained.append(candidates.pop(0))
                range_partitioned = any(folder.ranged for folder in candidates)
                compacted += retained + (
                    self._merge(
                        table, candidates, table.dated_by is not None, range_partitioned
                    )
                    if candidates
                    else []
                )
            self.folders[table.name] = compacted
        self.rows_written[table.name] = prior_rows_written

    def _merge(
        self,
        table: Table,
        folders: list[DataFolder],
        divided: bool,
        range_partitioned: bool,
    ) -> list[DataFolder]:
        """Merge base folders, or consecutive patches, into one equivalent folder."""
        range_count = self._range_count(folders, divided) if range_partitioned else 0
        if not folders[0].patch:
            return self._new_folder(
                table,
                self._scan(table, folders, table.ddl),
                divided,
                range_count=range_count,
            )
        merged = self._new_folder(
            table, self._changes(table, folders)[1], divided, True, range_count
        )
        return [replace(folder, patch_no=folders[-1].patch_no) for folder in merged]

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        divided: bool,
        patch_no: int = 0,
        **layout_options: int,
    ) -> list[DataFolder]:
        rows = rows.withColumn("_patch_no", F.lit(patch_no)) if patch_no else rows
        new_folders = self._new_folder(
            table, rows, divided, patch_no > 0, **layout_options
        )
        folders = self._last_written[table.name] = [
            replace(folder, patch_no=patch_no) for folder in new_folders
        ]
        self.rows_written[table.name] = self.rows_written.get(table.name, 0) + sum(
            folder.rows for folder in folders
        )
        self.totals.pop(table.name, None)
        return folders

    def _new_folder(
        self,
        table: Table,
        rows: DataFrame,
        divided: bool,
        patch: bool = False,
        range_count: int = 0,
        max_file_rows: int = 0,
    ) -> list[DataFolder]:
        """Write `rows` and return the non-empty folders. The `FRESH` rows of an unpartitioned patch go to a sibling base folder."""
        path = f"{self.store.root}/{table.name}/{self.version:010d}-{uuid.uuid4().hex}"
        extra_cols = [
            *(["_patch_no", "_removed"] if patch else []),
            *([digest(table)] if table.digested else []),
        ]
        split_new_keys = patch and not divided and FRESH in rows.columns
        extra_cols += (
            [F.when(F.col(FRESH), 1).otherwise(0).alias(FRESH)]
            if split_new_keys
            else []
        )
        rows = rows.select(*table.columns, *extra_cols)
        partition_cols = [table.partition] if divided else []
        options = {"maxRecordsPerFile": max_file_rows} if max_file_rows else {}
        if split_new_keys:
            rows = rows.sortWithinPartitions(FRESH, *table.lookup_order)
            partition_cols = [FRESH]
        elif range_count:
            rows = _with_date_partition(table, rows) if divided else rows
            rows = ranges.with_range_partition(
                rows, table.lookup_order[0], range_count
            ).hint("rebalance", ranges.UP_TO_ID)
            partition_cols = [ranges.UP_TO_ID, *partition_cols]
            options = {"parquet.page.row.count.limit": ranges.PAGE_ROWS}
            rows = rows.sortWithinPartitions(*partition_cols, *table.lookup_order)
        else:
            rows = (
                _repartition_for_write(table, rows)
                if divided
                else rows.sortWithinPartitions(*table.lookup_order)
            )
        observation = Observation()
        max_timestamp = F.max(
            F.unix_micros(table.dated_by)
            if table.dated_by
            else F.lit(None).cast("bigint")
        )
        new_key_metrics = [F.sum(FRESH).alias(FRESH)] if split_new_keys else []
        writer = rows.observe(
            observation,
            F.count("*").alias("rows"),
            max_timestamp.alias("latest"),
            *new_key_metrics,
        ).write
        writer.options(**options).parquet(path, partitionBy=partition_cols or None)
        if not observation.get["rows"]:
            return []
        metadata = {
            "ranged": range_count > 0,
            "digested": table.digested is not None,
            **observation.get,
        }
        row_count = metadata.pop("rows")
        new_key_count = metadata.pop(FRESH, 0)
        subfolders = [
            (f"{path}/{FRESH}=0", patch, row_count - new_key_count),
            (f"{path}/{FRESH}=1", False, new_key_count),
        ]
        return [
            DataFolder(
                folder_path,
                divided,
                is_patch,
                self.store.files.size(folder_path),
                rows=folder_rows,
                **metadata,
            )
            for folder_path, is_patch, folder_rows in (
                subfolders if split_new_keys else [(path, patch, row_count)]
            )
            if folder_rows
        ]

    def _range_count(self, folders: list[DataFolder], divided: bool) -> int:
        factor = _PARTITIONED_RANGE_FACTOR if divided else 1
        return ranges.compute_range_count(
            sum(folder.rows or 0 for folder in folders) // factor,
            self._bytes(*folders) // factor,
        )

    def _bytes(self, *folders: DataFolder) -> int:
        return sum(
            folder.size or FileSystemClient(self.spark, folder.path).size(folder.path)
            for folder in folders
        )


class Store:
    """A versioned table store located at `root`.

    A new store can be initialized from `seed`, whose files are referenced rather than copied. They must remain
    in place until every table has been replaced or compacted.
    """

    def __init__(self, spark: SparkSession, root: str, seed: Snapshot | None = None):
        self.spark = spark
        self.files = FileSystemClient(spark, root)
        self.root = self.files.root
        # Batch ids are not inherited: they belong to the stream checkpoints of the old store.
        self._seed = (
            Snapshot(spark, 0, seed.folders, seed.progress) if seed else Snapshot(spark)
        )

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFESTS_DIR}/{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest version. Versions are contiguous, so binary search avoids listing a stream's many manifests."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self.manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Load the given version, or the latest by default. Version 0 is the seed."""
        version = self.latest_version() if version is None else version
        if version == 0:
            return self._seed
        manifest = json.loads(self.files.read_text(self.manifest_path(version)))
        entries_by_table = manifest.pop("folders")
        folders = {
            name: [
                DataFolder.of_entry(entry, self.root)
                for entry in entries_by_table[name]
            ]
            for name in entries_by_table
        }
        return Snapshot(self.spark, version, folders, **manifest)

    def begin(self) -> Transaction:
        return Transaction(self, self.snapshot())

    def unused_folders(self, keep_versions: int) -> list[str]:
        """List unreferenced folders left by older versions or failed jobs. Deleting them is left to the operator."""
        if keep_versions < 1:
            raise ValueError("the latest version must be kept")
        latest = self.latest_version()
        retained_snapshots = [
            self.snapshot(version)
            for version in range(max(latest - keep_versions + 1, 1), latest + 1)
        ]
        paths = {
            folder.path
            for snapshot in retained_snapshots
            for folders in snapshot.folders.values()
            for folder in folders
        }
        referenced = {re.sub(f"/{FRESH}=[01]$", "", path) for path in paths}
        table_dirs = [
            f"{self.root}/{name}"
            for name in self.files.names(self.root)
            if not name.startswith("_")
        ]
        # Folders of a later version belong to jobs that are still running.
        candidates = {
            f"{table_dir}/{name}"
            for table_dir in table_dirs
            for name in self.files.names(table_dir)
            if _is_at_or_before_version(name, latest)
        }
        return sorted(candidates - referenced)


def open_tables(spark: SparkSession, data_dir: str) -> Snapshot:
    """Open a store at its latest version, or a plain directory that holds each table as `NAME.parquet`.

    `data_dir` may be a comma-separated list, such as a store and a directory of pending requests. If a table
    appears more than once, the last location takes precedence. A path that exists is never split on commas.
    """
    if "," in data_dir and not FileSystemClient(spark, data_dir).exists(data_dir):
        merged, *others = (open_tables(spark, path) for path in data_dir.split(","))
        for other in others:
            merged.folders = merged.folders | other.folders
        return merged
    files = FileSystemClient(spark, data_dir)
    names = files.names(files.root) if files.exists(files.root) else []
    if MANIFESTS_DIR in names:
        return Store(spark, data_dir).snapshot()
    table_names = [
        name.removesuffix(".parquet") for name in names if name.endswith(".parquet")
    ]
    if not table_names:
        raise FileNotFoundError(f"no tables in {data_dir}")
    return UnversionedTables(
        spark,
        folders={
            name: [DataFolder(f"{files.root}/{name}.parquet")] for name in table_names
        },
    )


def open_output_store(
    spark: SparkSession, output_dir: str | None, seed: Snapshot | None = None
) -> Store:
    """Open a job's output store at `output_dir`, or a new one in the shared scratch directory.

    A new store is initialized with the tables of `seed`, excluding pending input and unrelated files.
    """
    if seed is not None:
        table_names = (
            {table.name for table in STORED_TABLES}
            if isinstance(seed, UnversionedTables)
            else set(seed.folders)
        )
        table_names -= {table.name for table in PENDING_TABLES}
        seed = replace(
            seed,
            folders={
                name: folders
                for name, folders in seed.folders.items()
                if name in table_names
            },
        )
    return Store(spark, output_dir or scratch_path(spark, "store"), seed)


def collect_epoch_days(rows: DataFrame, timestamp_col: str) -> list[int]:
    """Collect the distinct UTC epoch days of `timestamp_col`."""
    return [
        row[0]
        for row in rows.select(period_index(timestamp_col, MICROS_PER_DAY))
        .distinct()
        .collect()
    ]


def build_day_filter(days: Sequence[int]) -> Column:
    """Build a partition filter that restricts a dated table to the given epoch days."""
    return F.unix_date(LIKE_DATE).isin(sorted(set(days)))


def build_day_filter_from_rows(
    rows: DataFrame, timestamp_col: str, margin_days: int = 0
) -> Column:
    """Build a partition filter that restricts a dated table to the days in `rows`, plus or minus `margin_days`."""
    return build_day_filter(
        [
            day + offset
            for day in collect_epoch_days(rows, timestamp_col)
            for offset in range(-margin_days, margin_days + 1)
        ]
    )


def make_minute_filter_builder(
    rows: DataFrame, timestamp_col: str
) -> Callable[[Table], Column]:
    """Return a function that builds a dated table's filter for the days in `rows`, narrowed to their minutes if there are few."""
    distinct_minutes = ranges.collect_distinct_ids(
        rows.select(period_index(timestamp_col, MICROS_PER_MINUTE).alias("minute")),
        ["minute"],
    )
    minute_starts = (
        [minute * MICROS_PER_MINUTE for minute in distinct_minutes["minute"]]
        if distinct_minutes
        else []
    )
    day_filter = (
        build_day_filter([start // MICROS_PER_DAY for start in minute_starts])
        if distinct_minutes
        else build_day_filter_from_rows(rows, timestamp_col)
    )
    if not 0 < len(minute_starts) <= _MAX_LISTED_MINUTES:
        return lambda _: day_filter
    between_clauses = [
        f"BETWEEN timestamp_micros({start}) AND timestamp_micros({start + MICROS_PER_MINUTE})"
        for start in minute_starts
    ]
    return lambda table: day_filter & F.expr(
        " OR ".join(f"{table.dated_by} {clause}" for clause in between_clauses)
    )


def digest(table: Table) -> Column:
    """Return the SHA-256 digest of the table's long text column, in its stored form."""
    return F.sha2(table.digested, 256).alias(SHA256)


def compute_files_digest(snapshot: Snapshot, *tables: Table) -> str:
    """Fingerprint the tables' file metadata, so that a restarted job can identify its input without reading it."""
    folders = [
        folder for table in tables for folder in snapshot.folders.get(table.name, [])
    ]
    reader = snapshot.spark.read.format("binaryFile").option(
        "recursiveFileLookup", True
    )
    listing = reader.load([folder.path for folder in folders]).select(
        "path", "length", "modificationTime"
    )
    return content_digest(
        listing.withColumn(
            "replaced", F.lit(str([folder.replaced_days for folder in folders]))
        )
    )


def _key_with_date(table: Table) -> list[str]:
    """Return the join key, including a dated table's date so that partition pruning applies to both sides of a join."""
    return [*table.key, LIKE_DATE] if table.dated_by else list(table.key)


def _repartition_for_write(table: Table, rows: DataFrame) -> DataFrame:
    """Repartition and sort rows for a partitioned write. A skewed year or day is split across many tasks."""
    if table.dated_by:
        # Few date partitions, of any size: rebalancing writes a small one as a single file.
        return (
            _with_date_partition(table, rows)
            .hint("rebalance", LIKE_DATE)
            .sortWithinPartitions(LIKE_DATE, table.dated_by)
        )
    # Many partitions, mostly small: spread them out so that one task does not write them all sequentially.
    sort_cols = list(dict.fromkeys([table.divided_by, *table.key]))
    return rows.repartitionByRange(
        shuffle_partitions(rows.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def _with_date_partition(table: Table, rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn(LIKE_DATE, utc_date(table.dated_by)) if table.dated_by else rows
    )


def _is_at_or_before_version(folder_name: str, max_version: int) -> bool:
    match = re.fullmatch(r"(\d{10})-[0-9a-f]{32}", folder_name)
    return bool(match) and int(match[1]) <= max_version
