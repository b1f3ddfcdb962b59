"""Serialize and parse tab-separated UTF-8 text in the default format of MySQL's LOAD DATA.

Each line is a row and `\\N` is null. Tabs, line breaks, NUL and backslashes are backslash-escaped, so files are
splittable at any line boundary. Booleans are 1 and 0, and timestamps are UTC with microsecond precision.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.relational import with_columns_evaluated_once
from linernotes.schemas import Table

NULL = "\\N"
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", "\0": "\\0"}


def serialize_row(table: Table) -> Column:
    """Serialize the table's columns as one tab-separated line, without a trailing newline."""
    return F.concat_ws(
        "\t",
        *(
            F.coalesce(_serialize_field(name, data_type), F.lit(NULL))
            for name, data_type in table.columns.items()
        ),
    )


def read_rows(spark: SparkSession, table: Table, *paths: str) -> DataFrame:
    """Read the table's rows from the given files or directories, adding the source `file_name`."""
    lines = spark.read.text(list(paths), lineSep="\n").select(
        "value", "_metadata.file_name"
    )
    fields = F.transform(
        F.split("value", "\t"), lambda field: F.when(field != NULL, field)
    )
    parsed_cols = (
        _parse_field(F.col("fields")[i], data_type).alias(name)
        for i, (name, data_type) in enumerate(table.columns.items())
    )
    return with_columns_evaluated_once(lines, fields=fields).select(
        *parsed_cols, "file_name"
    )


def _serialize_field(name: str, data_type: str) -> Column:
    if data_type == "string":
        return _replace_all(F.col(name), {"\\": "\\\\", **_ESCAPES})
    if data_type == "timestamp":
        return F.expr(
            f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({name}) * INTERVAL '0.000001' SECOND"
        ).cast("string")
    return (F.col(name).cast("int") if data_type == "boolean" else F.col(name)).cast(
        "string"
    )


def _parse_field(field: Column, data_type: str) -> Column:
    if data_type == "string":
        # Split on escaped backslashes first, so that they are not misread as the start of another escape sequence.
        unescape_map = {escaped: char for char, escaped in _ESCAPES.items()}
        return F.array_join(
            F.transform(
                F.split(field, r"\\\\"),
                lambda segment: _replace_all(segment, unescape_map),
            ),
            "\\",
        )
    return (F.concat(field, F.lit("Z")) if data_type == "timestamp" else field).cast(
        data_type
    )


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    return reduce(
        lambda acc, old: F.replace(acc, F.lit(old), F.lit(replacements[old])),
        replacements,
        text,
    )
