"""Schemas, primary keys and foreign key relationships of the catalogue tables.

Schemas are never inferred: every reader and writer takes its columns from a `Table`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

LIKE_DATE = "like_date"


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema, primary key and storage layout.

    `required` lists the non-nullable columns outside the key. The table is partitioned by the `divided_by`
    column, or by `like_date`, the UTC date of the `dated_by` timestamp column. The lookup column is `found_by`,
    which defaults to the first key column. `digested` names a large text column that is stored with its
    SHA-256 hash, so that values can be compared without reading the text.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    divided_by: str | None = None
    dated_by: str | None = None
    found_by: str | None = None
    digested: str | None = None

    @property
    def lookup_order(self) -> list[str]:
        """The sort columns that enable data skipping for point lookups."""
        return list(dict.fromkeys([self.found_by or self.key[0], *self.key]))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def partition(self) -> str | None:
        return LIKE_DATE if self.dated_by else self.divided_by


# Audio features scored from 0 to 100.
AUDIO_SCORE_COLUMNS = (
    "energy",
    "danceability",
    "positiveness",
    "speechiness",
    "liveness",
    "acousticness",
    "instrumentalness",
)

TRACK_FEED = Table(
    "track_feed",
    {"line_no": "bigint", "file_no": "bigint", "raw_line": "string"},
    key=("line_no",),
    required=("file_no", "raw_line"),
)
ARTIST = Table(
    "artist",
    {
        "artist_id": "bigint",
        "artist_name": "string",
        "name_key": "string",
        "created_at": "timestamp",
    },
    key=("artist_id",),
    required=("artist_name", "name_key", "created_at"),
)
# Maps each merged artist to the surviving artist.
ARTIST_REDIRECT = Table(
    "artist_redirect",
    {"artist_id": "bigint", "name_key": "string", "survivor_id": "bigint"},
    key=("artist_id",),
)
ALBUM = Table(
    "album",
    {
        "album_id": "bigint",
        "album_name": "string",
        "release_date": "date",
        "album_key": "string",
        "release_year": "int",
        "created_at": "timestamp",
    },
    key=("album_id",),
    required=("album_name", "album_key", "created_at"),
    divided_by="release_year",
)
ALBUM_ARTIST = Table(
    "album_artist",
    {"album_id": "bigint", "artist_id": "bigint"},
    key=("album_id", "artist_id"),
    found_by="artist_id",
)
TRACK = Table(
    "track",
    {
        "track_id": "bigint",
        "track_hash": "string",
        "title": "string",
        "duration_ms": "int",
        "duration_str": "string",
        "genre": "string",
        "emotion": "string",
        "explicit": "boolean",
        "popularity": "int",
        "album_id": "bigint",
        "created_at": "timestamp",
    },
    key=("track_id",),
    required=("track_hash", "title", "explicit", "created_at"),
)
TRACK_ARTIST = Table(
    "track_artist",
    {"track_id": "bigint", "artist_id": "bigint"},
    key=("track_id", "artist_id"),
)
TRACK_LYRICS = Table(
    "track_lyrics",
    {"track_id": "bigint", "lyrics": "string"},
    key=("track_id",),
    digested="lyrics",
)
AUDIO_FEATURE = Table(
    "audio_feature",
    {
        "track_id": "bigint",
        "tempo": "double",
        "loudness": "double",
        **dict.fromkeys(AUDIO_SCORE_COLUMNS, "int"),
        "musical_key": "string",
        "time_signature": "string",
    },
    key=("track_id",),
)
LIKE_EVENT = Table(
    "track_like_event",
    {"event_id": "bigint", "track_id": "bigint", "created_at": "timestamp"},
    key=("event_id",),
    required=("track_id", "created_at"),
    dated_by="created_at",
    found_by="track_id",
)
LIKE_ARCHIVE = replace(LIKE_EVENT, name="track_like_archive")
LIKE_COUNTER = Table(
    "track_like_counter",
    {"track_id": "bigint", "like_count": "bigint", "updated_at": "timestamp"},
    key=("track_id",),
    required=("like_count", "updated_at"),
)
YEAR_COUNT = Table(
    "artist_album_count_year",
    {"release_year": "int", "artist_id": "bigint", "album_count": "int"},
    key=("release_year", "artist_id"),
    required=("album_count",),
    divided_by="release_year",
    found_by="artist_id",
)
API_REQUEST = Table(
    "api_request",
    {
        "request_id": "bigint",
        "received_at": "timestamp",
        "endpoint": "string",
        "track_id": "bigint",
        "artist_id": "bigint",
        "release_year": "int",
        "page_cursor": "string",
        "page_size": "int",
        "window_minutes": "int",
        "top_limit": "int",
    },
    key=("request_id",),
    required=("received_at",),
)
DELETE_REQUEST = Table(
    "delete_request",
    {
        "delete_id": "bigint",
        "requested_at": "timestamp",
        "artist_id": "bigint",
        "album_id": "bigint",
        "track_id": "bigint",
    },
    key=("delete_id",),
    required=("requested_at",),
)

CATALOG_TABLES = (
    ARTIST,
    ALBUM,
    ALBUM_ARTIST,
    TRACK,
    TRACK_ARTIST,
    TRACK_LYRICS,
    AUDIO_FEATURE,
)
STORED_TABLES = (*CATALOG_TABLES, LIKE_EVENT, LIKE_COUNTER)
PENDING_TABLES = (TRACK_FEED, API_REQUEST, DELETE_REQUEST)


@dataclass(frozen=True)
class Entity:
    """A table with a surrogate key and a natural key, and the child tables that reference it by foreign key."""

    table: Table
    natural_key: str
    children: tuple[Table, ...]

    @property
    def name(self) -> str:
        return self.table.name

    @property
    def id(self) -> str:
        return self.table.key[0]


ARTISTS = Entity(ARTIST, "name_key", (ALBUM_ARTIST, TRACK_ARTIST))
ALBUMS = Entity(ALBUM, "album_key", (ALBUM_ARTIST, TRACK))
TRACKS = Entity(
    TRACK,
    "track_hash",
    (TRACK_ARTIST, TRACK_LYRICS, AUDIO_FEATURE, LIKE_EVENT, LIKE_COUNTER),
)
ENTITIES = (ARTISTS, ALBUMS, TRACKS)
