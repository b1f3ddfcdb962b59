"""Test DataFrame helpers and brute-force reference implementations of the operators. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row key size draw weight epochs cut target score node root fingerprint component_id document_key changed found "
    "seed first item_id content payload capture copies cluster pattern moment action level toxic a.b"
).split()


def table(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names collide with the operators' internal columns."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_values(df: DataFrame, column) -> list:
    """Collect the values of a column expression in row order."""
    return df.select(column).toArrow()[0].to_pylist()


def read_parquet_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_text(num_words: int, seed: float | str) -> str:
    rng = random.Random(repr(seed))
    return " ".join(
        "".join(rng.choices("aeinorstlm", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def find_connected_components(
    num_nodes: int, has_edge: Callable[[int, int], bool]
) -> list[set[int]]:
    """Return the connected component of each node, indexed by node."""
    components = [{node} for node in range(num_nodes)]
    for i in range(num_nodes):
        for j in range(i):
            if components[i] is not components[j] and has_edge(i, j):
                merged = components[i] | components[j]
                for node in merged:
                    components[node] = merged
    return components


def min_group_id(ids: Sequence[int | None], group: set[int]) -> int | None:
    return min((ids[index] for index in group if ids[index] is not None), default=None)
