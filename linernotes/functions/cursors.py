"""Opaque pagination cursors, encoded as a small JSON object in unpadded URL-safe base64."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from linernotes.functions.strict_json import parse_object

_BASE64 = r"\A(?:[\w-]{4})*+(?:[\w-]{2}(?:==)?|[\w-]{3}=?)?\z"


@dataclass(frozen=True)
class CursorFormat:
    """Keyset pagination cursor that points just past an item in a list sorted by value descending, then by id."""

    value_field: str
    value_type: str
    id_field: str

    def encode(self, value: Column, item_id: Column) -> Column:
        fields = F.struct(value.alias(self.value_field), item_id.alias(self.id_field))
        payload = F.to_json(fields, {"ignoreNullFields": "false"})
        return F.translate(F.base64(payload.cast("binary")), "+/=\r\n", "-_")

    def decode(self, cursor: Column) -> Column:
        """Decode a cursor into a struct with the value and id, or null if it is malformed or has unknown fields."""
        encoded = F.when(cursor.rlike(_BASE64), F.translate(cursor, "-_", "+/"))
        payload = F.unbase64(encoded).cast("string")
        fields = {self.value_field: self.value_type, self.id_field: "bigint"}
        has_only_known_fields = F.forall(
            F.json_object_keys(payload), lambda name: name.isin(*fields)
        )
        return F.when(has_only_known_fields, parse_object(payload, fields))


# These field names are embedded in cursors held by clients.
RANKING_CURSOR = CursorFormat("albumCount", "bigint", "artistId")
ALBUM_LIST_CURSOR = CursorFormat("releaseYear", "int", "albumId")


def is_blank_cursor(cursor: Column) -> Column:
    """Check whether the cursor is null, empty or whitespace, all of which request the first page."""
    return cursor.isNull() | cursor.rlike(r"\A\p{javaWhitespace}*\z")
