"""Tests for the bulk-load file export. Names and edge-case strings are synthetic."""

import math
import random
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from linernotes.plans.catalog import database_export
from linernotes.plans.catalog.database_export import (
    LOAD_MANIFEST,
    LOAD_ORDER,
    ORPHANED,
    UNFIT,
    export_load_files,
    read_load_files,
)
from linernotes.plans.catalog.upkeep import SchemaViolation
from linernotes.schemas import (
    ARTIST,
    AUDIO_FEATURE,
    LIKE_EVENT,
    TRACK,
    TRACK_ARTIST,
    TRACK_LYRICS,
    YEAR_COUNT,
    Table,
)
from linernotes.sources import delimited
from linernotes.sources.store import open_tables
from tests.event_log import measured
from tests.support import frame, collect_sorted_tuples, write_tables

COLUMN_TYPES = {
    "id": "bigint",
    "text": "string",
    "float": "double",
    "flag": "boolean",
    "day": "date",
    "moment": "timestamp",
}
ALL_TYPES_TABLE = Table("every_type", COLUMN_TYPES, key=("id",))


def test_serialized_rows_match_load_format_and_round_trip(spark, tmp_path):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59, 59, 999_999, timezone.utc)
    rows = [
        (-1, 'a\tb\n"c"\\N\r\0', -0.5, True, date(1899, 5, 5), pre_epoch_ts),
        (0, None, None, None, None, None),
    ]
    texts = [
        "",
        "\\N",
        "\\",
        "\\\\n",
        "\\\n",
        "N",
        "\ufeff😀\u2028\x1a'",
        " ",
        "x\\" * 100_000,
    ]
    far_future_ts = datetime(9999, 12, 30, 1, 2, 3, 4, timezone.utc)
    rows += [
        (2**62 + i, text, 5e-324 * 10.0 ** (30 * i), False, None, far_future_ts)
        for i, text in enumerate(texts)
    ]
    lines_df = frame(spark, ALL_TYPES_TABLE, rows).select(
        delimited.serialize_row(ALL_TYPES_TABLE)
    )
    assert [text.split("\t") for (text,) in collect_sorted_tuples(lines_df)[:2]] == [
        [
            "-1",
            r'a\tb\n"c"\\N\r\0',
            "-0.5",
            "1",
            "1899-05-05",
            "1969-12-31 23:59:59.999999",
        ],
        ["0", *[r"\N"] * 5],
    ]
    lines_df.write.text(str(tmp_path / "lines"))
    assert (
        collect_sorted_tuples(
            delimited.read_rows(spark, ALL_TYPES_TABLE, str(tmp_path / "lines")),
            *COLUMN_TYPES,
        )
        == rows
    )


def test_rejected_rows_are_preserved_and_manifest_lists_files_in_load_order(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "in",
        artist=[(1, "😀" * 255, "a"), (2, "x" * 256, "x")],
        album=[(1, "Light", date(2020, 1, 1), "l", 1999), (2, "Long", None, "k" * 301)],
        album_artist=[(1, 1), (1, 1), (1, 2), (2, 1)],
        track=[
            (1, "h1", "", *[None] * 4, False, None, 2),
            (2, "h2", "T", None, None, "g" * 65, None, False),
        ],
        track_artist=[(1, 1), (2, 1), (1, 3)],
        audio_feature=[(1, math.inf), (2, 1.0), (3, math.nan)],
        track_like_event=[(1, 1), (2, 2)],
    )
    output_dir = tmp_path / "out"
    assert collect_sorted_tuples(
        export_load_files(open_tables(spark, data_dir), str(output_dir))
    ) == [
        ("album", 1, 0, 1, 0, 6),
        ("album_artist", 0, 2, 1, 0, 0),
        ("artist", 1, 0, 1, 0, 256),
        ("artist_album_count_year", 0, 0, 1, 0, 0),
        ("audio_feature", 2, 1, 0, 0, 0),
        ("track", 1, 0, 1, 6, 2),
        ("track_artist", 0, 2, 1, 0, 0),
        ("track_like_counter", 0, 0, 0, 0, 0),
        ("track_like_event", 0, 1, 1, 0, 0),
        ("track_lyrics", 0, 0, 0, 0, 0),
    ]

    def read_export(table, *status):
        return read_load_files(spark, str(output_dir), table, *status).drop(
            "file_name", "created_at"
        )

    assert collect_sorted_tuples(read_export(ARTIST, UNFIT)) == [
        (2, "x" * 256, "x", "artist_name too long")
    ]
    assert collect_sorted_tuples(read_export(TRACK_ARTIST, ORPHANED)) == [
        (1, 3, "no artist"),
        (2, 1, "no track"),
    ]
    assert collect_sorted_tuples(read_export(AUDIO_FEATURE, UNFIT), "tempo", "reason")[
        0
    ] == (math.inf, "tempo not finite")
    assert (
        collect_sorted_tuples(read_export(TRACK), "title", "album_id"),
        collect_sorted_tuples(read_export(YEAR_COUNT)),
    ) == ([("", None)], [(2020, 1, 1)])

    manifest = collect_sorted_tuples(
        delimited.read_rows(spark, LOAD_MANIFEST, f"{output_dir}/load_order"),
        *LOAD_MANIFEST.columns,
    )
    assert {output_dir / row[2] for row in manifest} == set(
        output_dir.glob("*/rows=exported/part-*")
    )
    assert all(
        (output_dir / path).read_bytes().count(b"\n") == count
        for _, _, path, _, count in manifest
    )
    assert [row[1] for row in manifest] == [
        table.name for table in LOAD_ORDER if table.name in {r[1] for r in manifest}
    ]
    assert manifest[1][3] == "album_id,album_name,release_date,album_key,created_at"
    with pytest.raises(FileExistsError):
        export_load_files(open_tables(spark, data_dir), str(output_dir))


def test_nothing_is_published_on_unique_key_violation(spark, tmp_path):
    tables = open_tables(
        spark,
        write_tables(tmp_path / "in", artist=[(1, "Ada", "ada"), (2, "ADA", "ada")]),
    )
    with pytest.raises(SchemaViolation, match="artist repeats name_key"):
        export_load_files(tables, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_foreign_key_check_does_not_shuffle_text_columns(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lyrics = [
        (track_id, random.Random(track_id).randbytes(5000).hex())
        for track_id in range(201)
    ]
    tracks = [
        (track_id, f"h{track_id}", "", *[None] * 4, False) for track_id in range(200)
    ]
    tables = open_tables(
        spark, write_tables(tmp_path / "in", track=tracks, track_lyrics=lyrics)
    )
    with measured(spark, tmp_path) as metrics:
        export_load_files(tables, f"{tmp_path}/out")
    assert (
        collect_sorted_tuples(
            read_load_files(spark, f"{tmp_path}/out", TRACK_LYRICS),
            "track_id",
            "lyrics",
        )
        == lyrics[:200]
    )
    orphans_df = read_load_files(spark, f"{tmp_path}/out", TRACK_LYRICS, ORPHANED)
    assert collect_sorted_tuples(orphans_df, "track_id", "lyrics", "reason") == [
        (*lyrics[200], "no track")
    ]
    assert metrics.shuffled < sum(len(text) for _, text in lyrics) / 4


def test_hash_collision_is_not_reported_as_duplicate_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", F.length)
    tables = open_tables(
        spark,
        write_tables(tmp_path / "in", artist=[(1, "Ada", "ada"), (2, "Eve", "eve")]),
    )
    assert ("artist", 0, 0, 2, 0, 12) in collect_sorted_tuples(
        export_load_files(tables, str(tmp_path / "out"))
    )


def test_source_is_scanned_twice_and_output_is_read_back_once(spark, tmp_path):
    tracks = [
        (track_id, f"h{track_id}", "", *[None] * 4, False) for track_id in range(10)
    ]
    likes = [
        *((event_id, event_id % 10) for event_id in range(997)),
        (997, 11),
        (997, 11),
        (998, None),
    ]
    tables = open_tables(
        spark, write_tables(tmp_path / "in", track=tracks, track_like_event=likes)
    )
    with measured(spark, tmp_path) as metrics:
        summary_df = export_load_files(tables, f"{tmp_path}/out")
    assert ("track_like_event", 0, 3, 997, 0, 0) in collect_sorted_tuples(summary_df)
    orphans_df = read_load_files(spark, f"{tmp_path}/out", LIKE_EVENT, ORPHANED)
    assert collect_sorted_tuples(orphans_df, "event_id", "track_id") == likes[997:]
    assert metrics.rows_from("/in/track_like_event") == 2 * len(likes)
    assert metrics.rows < 3.5 * len(likes)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

    manifest = collect_sorted_tuples(
        delimited.read_rows(spark, LOAD_MANIFEST, f"{tmp_path}/out/load_order"),
        "table_name",
        "row_count",
    )
    assert dict(manifest) == {table.name: 0 for table in LOAD_ORDER} | {
        "track": 10,
        "track_like_event": 997,
    }


def test_foreign_keys_are_checked_in_one_pass_and_valid_ids_are_not_rescanned(
    spark, tmp_path
):
    tracks = [
        (
            track_id,
            f"h{track_id}",
            "",
            *[None] * 4,
            False,
            None,
            (None, 1, 2)[track_id % 3],
        )
        for track_id in range(300)
    ]
    track_artists = [
        *((track_id, 1) for track_id in range(300)),
        (1, 2),
        (1, 2),
        (None, 1),
        (2, None),
    ]
    other_tables = {
        "artist": [(1, "Ada", "ada")],
        "album": [(2, "Light", None, "l")],
        "track_like_counter": [(300, 1)] * 2,
    }
    tables = open_tables(
        spark,
        write_tables(
            tmp_path / "in", track=tracks, track_artist=track_artists, **other_tables
        ),
    )
    with measured(spark, tmp_path) as metrics:
        summary = collect_sorted_tuples(export_load_files(tables, f"{tmp_path}/out"))
    assert ("track_artist", 0, 3, 300, 0, 0) in summary and (
        "track_like_counter",
        0,
        2,
        0,
        0,
        0,
    ) in summary
    orphans = collect_sorted_tuples(
        read_load_files(spark, f"{tmp_path}/out", TRACK_ARTIST, ORPHANED).drop(
            "file_name"
        )
    )
    assert orphans == [
        (None, 1, "no track"),
        (1, 2, "no artist"),
        (2, None, "no artist"),
    ]
    assert (
        collect_sorted_tuples(
            read_load_files(spark, f"{tmp_path}/out", TRACK), "album_id"
        )
        == [(None,)] * 200 + [(2,)] * 100
    )
    assert metrics.rows_from("/in/track.parquet") == 2 * len(tracks)
    assert metrics.rows_from("/in/track_artist") == 2 * len(track_artists)
    assert metrics.rows_from("/outline-") <= len(LOAD_ORDER)


def test_output_validation_reports_all_duplicate_keys_and_dangling_foreign_keys(
    spark, tmp_path, monkeypatch
):
    def write_without_orphan_check(
        df, table, output_dir, original_write=database_export._write_rows
    ):
        return original_write(
            df.withColumn("_lack", F.lit(None).cast("string")), table, output_dir
        )

    monkeypatch.setattr(database_export, "_write_rows", write_without_orphan_check)
    data_dir = write_tables(
        tmp_path / "in",
        artist=[(2, "Ada", None), (3, "Bo", None)],
        track=[(1, "h1", "", *[None] * 4, False)],
        track_artist=[(1, 1), (1, 2)],
        track_lyrics=[(1, "a"), (1, "b")],
        track_like_event=[(None, 1), (None, 1), (3, None)],
        track_like_counter=[(2, 5)],
    )
    with pytest.raises(SchemaViolation) as exc_info:
        export_load_files(open_tables(spark, data_dir), str(tmp_path / "out"))
    assert str(exc_info.value).split("; ") == [
        "artist repeats name_key",
        "track_artist has a dangling artist_id",
        "track_like_counter has a dangling track_id",
        "track_like_event repeats event_id",
        "track_lyrics repeats track_id",
    ]
