"""Strict, standards-compliant JSON parsing on top of `from_json`.

Spark's parser ignores anything after the first object, so two concatenated lines would be accepted as one
record. When reading into a string column, it also reformats numbers (1.50 becomes 1.5) and returns arrays as
JSON text. These expressions handle those cases without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

_STRING = r'"[^"\\]*(?:\\.[^"\\]*)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
_NEXT_NUMBER_VALUE = rf'\G((?:{_STRING}|[^"\d-])*+)({_NUMBER})(?=\s*+[,\]}}])'


def quote_numbers(text: Column) -> Column:
    """Quote every number in a JSON string to preserve its original formatting. Invalid JSON stays invalid."""
    return F.regexp_replace(text, _NEXT_NUMBER_VALUE, '$1"$2"')


def parse_object(text: Column, fields: Mapping[str, str]) -> Column:
    """Parse `text` into a struct of `fields`, or null unless it is exactly one JSON object with matching types.

    The input is parsed as the middle element of an array, between two sentinel objects. The sentinels contain a
    hash of the input, so input that closes the array early cannot forge them.
    """
    fields_ddl = ", ".join(
        f"`{name}`: {data_type}" for name, data_type in fields.items()
    )
    schema = f"items array<struct<{fields_ddl}, _seal: string>>, broken string"

    def parse_with_sentinels(raw_json: Column) -> Column:
        checksum = F.xxhash64(raw_json).cast("string")
        sentinel = F.concat(F.lit('{"_seal":"'), checksum, F.lit('"}'))
        wrapped = F.concat(
            F.lit('{"items":['),
            sentinel,
            F.lit(","),
            raw_json,
            F.lit(","),
            sentinel,
            F.lit("]}"),
        )

        def extract_record(parsed: Column) -> Column:
            items = parsed["items"]
            sentinels_match = (F.get(items, 0)["_seal"] == checksum) & (
                F.get(items, 2)["_seal"] == checksum
            )
            return F.when(parsed["broken"].isNull() & sentinels_match, F.get(items, 1))

        return _let(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS), extract_record)

    return _let(text, parse_with_sentinels)


def has_nested_value(text: Column, field_names: Iterable[str]) -> Column:
    """Check whether any of the given fields of a JSON object contains an array or an object."""

    def is_nested(name: Column, value: Column) -> Column:
        return name.isin(*field_names) & F.schema_of_variant(value).rlike(
            "^(ARRAY|OBJECT)"
        )

    nested_fields = F.map_filter(F.from_json(text, "map<string, variant>"), is_nested)
    # The regex pre-check avoids parsing flat objects.
    return text.rlike(r":\s*+[\[{]") & (F.size(nested_fields) > 0)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return F.transform(F.array(value), body)[0]
