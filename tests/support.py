"""Helpers for building small test tables and comparing query results with their SQL definitions."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from linernotes.definitions import get_definition_sql
from linernotes.schemas import PENDING_TABLES, STORED_TABLES, Table

INPUT_TABLES = (*STORED_TABLES, *PENDING_TABLES)
START = datetime(2025, 3, 1, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def sample_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def timestamp_at(**offset: float) -> datetime:
    return START + timedelta(**offset)


def to_arrow_table(table: Table, rows: list[tuple | dict]) -> pa.Table:
    """Build an Arrow table from dicts or tuples of the leading columns. Omitted timestamps default to `START`."""
    timestamp_defaults = {
        name: START for name, dtype in table.columns.items() if dtype == "timestamp"
    }
    records = [
        timestamp_defaults
        | (row if isinstance(row, dict) else dict(zip(table.columns, row)))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}),
    )


def frame(spark: SparkSession, table: Table, rows: list[tuple | dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows))


def create_df(spark: SparkSession, rows: list[tuple], *columns: str) -> DataFrame:
    return spark.createDataFrame(pa.table(dict(zip(columns, zip(*rows)))))


def write_table(path: Path, table: Table, rows: list[tuple | dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow_table(table, rows), path)


def write_tables(folder: Path, **rows: list[tuple | dict]) -> str:
    """Write all input tables to `folder` as Parquet. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        write_table(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_results_equal(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order. Doubles use a tolerance because summation order can vary."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    assert _column_types(actual) == _column_types(expected)
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def assert_matches_definition(result: DataFrame, name: str, data_dir: str) -> int:
    """Assert that the result matches its SQL definition and has a scalable plan. Return the number of rows compared."""
    expected = run_sql(data_dir, get_definition_sql(name))
    assert_results_equal(result, expected)
    assert_scalable_plan(result)
    return len(expected)


def assert_scalable_plan(rows: DataFrame) -> None:
    """Assert that the physical plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    plan = rows._jdf.queryExecution().sparkPlan().toString()
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def executed_plan(result: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    result.toArrow()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_files(result: DataFrame) -> int:
    """Return the number of files scanned by a query. The query must not shuffle."""
    return _sum_scan_metric(result, "numFiles")


def count_scanned_rows(result: DataFrame) -> int:
    """Return the number of rows output by a query's file scans. The query must not shuffle."""
    return _sum_scan_metric(result, "numOutputRows")


def _sum_scan_metric(result: DataFrame, metric: str) -> int:
    fresh_df = result.select("*")
    fresh_df.toArrow()
    leaves = fresh_df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply(metric).value() for i in range(leaves.size())
    )


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring the display time zone of timestamps."""
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
