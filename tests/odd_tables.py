"""A small catalog of edge-case test data. All names, texts and malformed lines are synthetic."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import random
from datetime import date, datetime, timezone

from tests.brute_force import normalize_name
from tests.support import timestamp_at

DOUBLE_UNSAFE_INT = 2**53 + 1
HOT_ARTIST, HOT_TRACK = 1, 1


def line(song=None, artists=None, album=None, release_date=None, **fields) -> str:
    base_fields = {
        "song": song,
        "Artist(s)": artists,
        "Album": album,
        "Release Date": release_date,
    }
    return json.dumps(base_fields | fields, ensure_ascii=False)


def feed(*files: list[str]) -> list[tuple]:
    lines = [
        (file_no, text)
        for file_no, file_lines in enumerate(files, 1)
        for text in file_lines
    ]
    return [(line_no, *entry) for line_no, entry in enumerate(lines, 1)]


def cursor(text: str | None = None, **fields) -> str:
    payload = json.dumps(fields, separators=(",", ":")) if text is None else text
    return base64.urlsafe_b64encode(payload.encode()).decode().rstrip("=")


def digest(track_key: str) -> str:
    return hashlib.sha256(track_key.encode()).hexdigest()


def make_edge_case_rows(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    return (
        _make_catalog_rows(rng)
        | _make_like_rows(rng)
        | {"track_feed": _make_feed_rows(rng), **_make_request_rows(rng)}
    )


def _make_catalog_rows(rng: random.Random) -> dict[str, list]:
    names = [
        "Ada Vale",
        "!!!",
        "Zoë Marr",
        "가나다라마",
        "가나다라바",
        "Ada Valle",
        "Ada Vael",
        "Da Vale",
        "zz",
        "Äb",
    ]
    names += [f"Guest {i:02d}" for i in range(70)]
    artists = [
        (artist_id, name, normalize_name(name))
        for artist_id, name in enumerate(names, 1)
    ]
    artists += [
        (0, "Zero", "zero"),
        (-4, "Below", "below"),
        (90, "Ada Vale", "renamed"),
        (DOUBLE_UNSAFE_INT, "😀 Far", "far"),
    ]
    albums = [
        (1, "First Light", date(2020, 1, 1), "firstlight|2020-01-01", 2020),
        (2, "?", None, "|null", None),
    ]
    albums += [
        (0, "Old", date(1899, 5, 5), "edited|1899-05-05", 1899),
        (3, "X", date(2001, 1, 1), "x|2001-01-01"),
    ]
    for album_id in range(4, 32):
        release_date = date(2018 + album_id % 3, 1, 1)
        albums.append(
            (
                album_id,
                f"Vol {album_id}",
                release_date,
                f"vol{album_id}|{release_date}",
                release_date.year,
            )
        )
    # Some foreign keys here and below are dangling, and several of those are just above the highest stored IDs.
    album_artists = (
        {(n, HOT_ARTIST) for n in range(28)}
        | {(1, n) for n in range(1, 41)}
        | {(4, n) for n in range(2, 25)}
    )
    album_artists |= {
        (0, 0),
        (6, -4),
        (7, DOUBLE_UNSAFE_INT),
        (2, 50),
        (500, 1),
        (32, 2),
        (29, DOUBLE_UNSAFE_INT + 1),
    }

    genres = ["pop", "Pop", " Rock , pop,rock,", ",folk", "all", "(none)", "É", None]
    tracks = [
        (
            1,
            digest("dawn|firstlight|2020-01-01|adavale"),
            "Dawn",
            200000,
            "03:20",
            "pop",
            "joy",
            False,
            50,
            1,
        ),
        (2, digest("dusk|||adavale"), "Dusk", None, None, None, None, False, None, 33),
        (3, digest("noon|||"), "Noon", None, None, None, None, False, None, None),
    ]
    durations_ms = [100000, 102000, 104000, 106001, 106001, 2**31 - 1, -(2**31), None]
    for track_id, duration_ms in enumerate(durations_ms, 4):
        tracks.append(
            (
                track_id,
                f"hash{track_id}",
                "ÉCHO!" if track_id % 2 else "echo",
                duration_ms,
                None,
                "pop",
                None,
                True,
            )
        )
    for track_id in range(12, 40):
        values = (
            1000,
            None,
            rng.choice(genres),
            None,
            track_id % 2 == 0,
            rng.choice([None, 0, 100]),
        )
        tracks.append(
            (
                track_id,
                f"hash{track_id}",
                "" if track_id < 15 else f"Song {track_id}",
                *values,
                track_id % 7,
            )
        )
    track_artists = (
        {(n, HOT_ARTIST) for n in (1, 2, *range(4, 20))}
        | {(20, n) for n in range(11, 79)}
        | {(21, 11), (21, 12)}
    )
    track_artists |= {
        (22 + n, artist_id) for n in range(9) for artist_id in (n + 2, n + 3)
    }
    track_artists |= {
        (1, 90),
        (15, 3),
        (15, DOUBLE_UNSAFE_INT),
        (16, 0),
        (32, 79),
        (32, -4),
        (40, 1),
        (500, 80),
        (500, 1),
        (33, DOUBLE_UNSAFE_INT + 2),
    }
    return {
        "artist": artists,
        "album": albums,
        "album_artist": sorted(album_artists),
        "track": tracks,
        "track_artist": sorted(track_artists),
        "track_lyrics": [
            (1, "la la"),
            (2, None),
            (4, ""),
            (5, 'say "hi"\r\n\\ \u2028😀\x00 '),
            (41, "orphan"),
        ],
        "audio_feature": [
            (1, 120.0, -0.0, 5),
            (2,),
            (3,),
            (12, math.nan, None, 255),
            (13, math.inf),
            (42, 1.0),
        ],
    }


def _make_like_rows(rng: random.Random) -> dict[str, list]:
    events = [
        (HOT_TRACK, timestamp_at(days=2, seconds=rng.randrange(9000)))
        for _ in range(300)
    ]
    events += [
        (rng.randrange(2, 42), timestamp_at(minutes=5 * rng.randrange(860)))
        for _ in range(400)
    ]
    events += [
        (track_id, timestamp_at(days=3, minutes=-30)) for track_id in range(10, 25)
    ]
    for minutes in (0, 5, 60, 1440):
        events += [
            (3, timestamp_at(days=3, minutes=-minutes)),
            (3, timestamp_at(days=3, minutes=-minutes, microseconds=-1)),
        ]
    events += [
        (DOUBLE_UNSAFE_INT, datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc))
    ] * 10
    rng.shuffle(events)
    # Two bursts that merge into one only when the final, late event arrives.
    burst_events = [
        (2, timestamp_at(days=-3, minutes=minute))
        for minute in (0, 1, 2, 3, 4, 14, 15, 16, 17, 18)
    ]
    events = [*burst_events, *events, (2, timestamp_at(days=-3, minutes=9))]
    counters = [
        (1, 7, timestamp_at(days=2, hours=1)),
        (3, 0, timestamp_at(days=1)),
        (5, 999, timestamp_at(days=2)),
        (45, 0, timestamp_at()),
        (43, 2, timestamp_at()),
    ]
    return {
        "track_like_event": [(i**5 - 3, *event) for i, event in enumerate(events)],
        "track_like_counter": counters,
    }


def _make_feed_rows(rng: random.Random) -> list[tuple]:
    dawn_fields = {
        "Length": "03:20",
        "Genre": "pop",
        "emotion": "joy",
        "Tempo": 120,
        "Loudness (db)": 0,
        "Energy": "5",
    }
    redelivered_lines = [
        line(
            "Dawn",
            "ADA VALE",
            "First Light",
            "2020-01-01",
            Popularity=rng.choice([1, 1, 2, None]),
            **dawn_fields,
        )
        for _ in range(30)
    ]
    valid_lines = [
        line(
            "New",
            " Béa Nox ,, bea nox, ＡＤＡ ＶＡＬＥ",
            " Fresh ",
            " 2020-02-29 ",
            text=" words ",
            Explicit="YES",
        ),
        "  \t",
        line(
            "NEW!",
            "Ada Vale,BEA NOX,Bea-Nox",
            "FRESH",
            "2020-02-29",
            text="  ",
            Length="3:47:",
        ),
        line("Dusk", "Ada Vale", text="[intro] now with words"),
        line("Noon"),
        line("Noon", "東京", "★"),
        line("Noon"),
        "{}",
        line(
            1987,
            "Москва, " + "x" * 300,
            "y" * 301,
            "2013-02-30",
            Length="61:60",
            Genre="g" * 65,
        ),
        line(
            "Dated",
            "Zoe Marr",
            None,
            "2019-03-03",
            Key=" C ",
            Tempo=" 1e2 ",
            Popularity="-7.9",
        ),
    ]
    malformed_file_lines = [
        line("Kept out", "Only Here", "Vol 4", "2019-01-01"),
        '{"song":"cut',
        line(["list"]),
        "{}{}",
        "null",
    ]
    last_file_lines = [
        line(
            "Dawn",
            "Ada Vale",
            "First Light",
            "2020-01-01",
            Popularity=50,
            text="la la",
            **dawn_fields,
        ),
        valid_lines[2],
    ]
    # File 5 comes before file 4, and the line numbers have gaps.
    rows = feed(
        valid_lines, malformed_file_lines, [""], redelivered_lines, last_file_lines
    )
    return [
        (line_no**2, {4: 5, 5: 4}.get(file_no, file_no), text)
        for line_no, file_no, text in reversed(rows)
    ]


def _make_request_rows(rng: random.Random) -> dict[str, list]:
    edge_case_cursors = [
        None,
        "",
        " ",
        "%%",
        cursor(),
        cursor("[]"),
        cursor("{}{}"),
        cursor(other=1),
        cursor() + "==",
    ]
    artist_cursors = [
        cursor(albumCount=count, artistId=after_id)
        for count, after_id in [(1, 20), (2, 0), (1, 40), (9, -1), (0, 0)]
    ]
    album_cursors = [
        cursor(releaseYear=year, albumId=after_id)
        for year, after_id in [(2019, 7), (None, 11), (2**31, 1), (1, 1)]
    ]
    request_params = []
    for page_cursor in edge_case_cursors + artist_cursors + album_cursors:
        for year, size in [
            (None, None),
            (2020, 20),
            (2020, 1),
            (2019, 200),
            (1950, 3),
            (None, 3),
        ]:
            page_params = {
                "page_cursor": page_cursor,
                "release_year": year,
                "page_size": size,
            }
            request_params.append({"endpoint": "artist_stats", **page_params})
            request_params.append(
                {"endpoint": "artist_albums", "artist_id": HOT_ARTIST, **page_params}
            )
    request_params += [
        {"endpoint": "artist_albums", "artist_id": artist_id}
        for artist_id in (None, 0, -4, 50, 60, DOUBLE_UNSAFE_INT, DOUBLE_UNSAFE_INT + 1)
    ]
    request_params += [
        {"endpoint": "artist_stats", "release_year": 1899},
        {"endpoint": "artist_stats", "page_size": 0},
    ]
    for minutes in (None, 0, 1, 5, 29, 30, 60, 700, 1440, 1441):
        request_params += [
            {"endpoint": "top_likes", "window_minutes": minutes, "top_limit": n}
            for n in (None, 1, 12, 201)
        ]
    liked_track_ids = [HOT_TRACK] * 40 + [
        None,
        0,
        -1,
        2,
        2,
        3,
        5,
        43,
        500,
        *range(10, 20),
    ]
    request_params += [
        {"endpoint": "like", "track_id": track_id, "page_size": -1, "page_cursor": "%"}
        for track_id in liked_track_ids
    ]
    request_params += [{"endpoint": None}, {"endpoint": "LIKE", "track_id": 1}]
    rng.shuffle(request_params)
    requests = [
        {
            "request_id": 3 * i,
            "received_at": timestamp_at(days=1, hours=12 * rng.randrange(8)),
            **params,
        }
        for i, params in enumerate(request_params)
    ]
    deletes = [
        (1, timestamp_at(), 3, 1, 15),
        (1, timestamp_at(), 3, 1, 15),
        (2, timestamp_at(), DOUBLE_UNSAFE_INT + 1, 33, 41),
        (3, timestamp_at()),
        (4, timestamp_at(), 3, None, 1),
    ]
    return {
        "api_request": requests + requests[::3] + requests[::9],
        "delete_request": deletes,
    }
