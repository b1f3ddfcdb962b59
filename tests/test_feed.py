"""Tests for decoding feed lines and reading feed files. All malformed lines are synthetic."""

import gzip
import json
import random

import pyarrow as pa
import pytest

from linernotes.plans.feed.records import FIELDS, decode
from linernotes.plans.feed.staging import QUARANTINE, quarantine_feed_lines
from linernotes.schemas import TRACK_FEED
from linernotes.sources import ndjson
from linernotes.sources.store import open_tables
from tests.brute_force import decode_line
from tests.odd_tables import feed, line
from tests.support import frame, collect_sorted_tuples, write_table, write_tables

NUMBERS = ["7", "-0", "7.9", "-7.9", "1e2", "1E+999", "1e-999"]
NUMBERS += ["2147483647.99999999999999999", "2147483648", "-2147483648.5"]
NUMBER_TEXTS = [*NUMBERS, "", " ", " +007\t", "5.", ".5", ".", "1e", "1d", "0x10"]
NUMBER_TEXTS += ["NaN", "Infinity", "1;2", "1 2", "٣", "7\u00a0"]
JSON_VALUES = [*NUMBERS, *map(json.dumps, NUMBER_TEXTS), "1.50", "null", "true"]
JSON_VALUES += ["[]", "[1]", "{}", '"[1]"', '"{x"', "01", "1.", "NaN", "+1"]
EDGE_CASE_LINES = [
    "",
    " \t\x01",
    "\u00a0",
    "{}",
    " {}\r",
    "{}{}",
    "{},{}",
    "{} x",
    "{}]}",
    '{}],"items":[{}',
    '{},{"_seal":"0"}]}',
    "[{}]",
    "null",
    "7",
    '"text"',
    "{1:2}",
    "{'song':'x'}",
    '{"song":"x",}',
    '{"song":"tab\there"}',
    '{"song":"\\q"}',
    '{"other":"\\q"}',
    '{"song":"x"} // note',
    "\ufeff{}",
    '{"s\\u006fng":"\\ud83d\\ude00 \\"1\\", 2\\\\","Album":12.10}',
    '{"SONG":[1],"other":{"song":[1,2e5,{"Tempo":"fast"}]},"_seal":[3],"broken":1}',
    json.dumps({"text": 'line 1, "2"\n' * 20_000, "song": 3}),
]


def assert_decodes_like_python(spark, lines):
    for row in (
        decode(spark.createDataFrame(pa.table({"raw_line": lines})))
        .toArrow()
        .to_pylist()
    ):
        fields = (
            {name: row[name] for name in FIELDS} if row["verdict"] == "record" else None
        )
        assert (row["verdict"], fields) == decode_line(row["raw_line"]), row[
            "raw_line"
        ][:200]


def test_decode_edge_case_lines_and_values(spark):
    single_field_lines = [
        f'{{"{field}": {value} }}'
        for field in ("song", "Tempo", "Energy", "other")
        for value in JSON_VALUES
    ]
    assert_decodes_like_python(spark, EDGE_CASE_LINES + single_field_lines)


def test_decode_randomly_corrupted_lines(spark):
    rng = random.Random(1)
    numeric_fields = {"Tempo": -1.5e3, "Energy": "07", "Liveness": 3}
    valid_line = line(
        'A "B"',
        "Zoë, 가을",
        1.50,
        text="[x]\n",
        **numeric_fields,
        other=[{"a": None}, True],
    )

    def corrupt(text):
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ -.e019'])
                + text[pos + rng.randrange(3) :]
            )
        return text

    assert_decodes_like_python(spark, [corrupt(valid_line) for _ in range(5000)])


def test_quarantine_counts_all_lines_and_stores_malformed_lines(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        track_feed=feed(["{}", " ", " {oops "], [line(Tempo="fast"), "{}"]),
    )
    quarantine_feed_lines(spark, data_dir, str(tmp_path / "out"))
    output_tables = open_tables(spark, str(tmp_path / "out"))
    assert output_tables.progress == {
        "blank_lines": 1,
        "malformed_lines": 2,
        "records": 2,
    }
    quarantined = collect_sorted_tuples(
        output_tables.read(QUARANTINE), "line_no", "file_no", "reason", "raw_line"
    )
    assert quarantined == [
        (3, 1, "bad_json", " {oops "),
        (4, 2, "bad_value", line(Tempo="fast")),
    ]


def read_numbered_lines(spark, path):
    return ndjson.assign_line_numbers(
        ndjson.with_read_order(ndjson.read_lines(spark, str(path)))
    )


@pytest.mark.parametrize("few_splits", [0, 1000])
def test_line_order_is_preserved_across_splits_and_files(
    spark, configure, scattered, tmp_path, monkeypatch, few_splits
):
    monkeypatch.setattr(ndjson, "MAX_BROADCAST_SPLITS", few_splits)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    raw_lines = [f"line {i} é" if i % 50 else "" for i in range(600)]
    (tmp_path / "feed-2").write_text(
        "\n".join(raw_lines[:400]) + "\n", encoding="utf-8"
    )
    (tmp_path / "feed-10.gz").write_bytes(
        gzip.compress("\n".join(raw_lines[400:500]).encode())
    )
    (tmp_path / "feed-11").write_text("\n".join(raw_lines[500:]), encoding="utf-8")
    lines_df, last_line_no, last_file_no = read_numbered_lines(spark, tmp_path)
    assert (last_line_no, last_file_no) == (600, 3)
    assert collect_sorted_tuples(lines_df, "line_no", "raw_line") == list(
        enumerate(raw_lines, 1)
    )
    assert lines_df.filter("line_no = 403").first().origin.endswith("/feed-10.gz:3")


@pytest.mark.parametrize("splits_interleave", [False, True])
def test_restored_files_contain_one_line_per_row(
    spark, scattered, tmp_path, splits_interleave
):
    raw_lines = [
        "\ufeff{}",
        '{"song":\n"x"}',
        '{"song":"x\ny"}',
        "",
        "{}\r",
        *(line(i) for i in range(20)),
    ]
    rows = feed(raw_lines)[::-1]
    for part in range(3):
        part_rows = (
            rows[part::3] if splits_interleave else rows[10 * part : 10 * part + 10]
        )
        write_table(tmp_path / f"archive/{part}.parquet", TRACK_FEED, part_rows)
    ndjson.write_lines(spark.read.parquet(f"{tmp_path}/archive"), f"{tmp_path}/f")
    assert (tmp_path / f"f/place={2**63 + 6}").exists() != splits_interleave
    verdicts = collect_sorted_tuples(
        decode(read_numbered_lines(spark, tmp_path / "f").lines), "line_no", "verdict"
    )
    assert verdicts == [
        (line_no, decode_line(text)[0]) for line_no, text in enumerate(raw_lines, 1)
    ]


def test_large_feed_file_is_split_into_parts_and_preserves_line_numbers(
    spark, scattered, tmp_path
):
    lines_per_file = {-7: 300, 2: 1, 10: 299, 11: 300}
    positions = [
        (file_no, file_line_no)
        for file_no, line_count in lines_per_file.items()
        for file_line_no in range(1, line_count + 1)
    ]
    archive_rows = [
        (3 * i, file_no, f"{file_no}:{file_line_no}")
        for i, (file_no, file_line_no) in enumerate(positions)
    ]
    ndjson.write_deliveries(
        frame(spark, TRACK_FEED, archive_rows[::-1]), f"{tmp_path}/f"
    )
    part_files = list(tmp_path.glob("f/*/file=-7/*/part-*"))
    assert (
        len({part.name[:10] for part in part_files}) > 3
        and max(part.read_text().count("\n") for part in part_files) < 40
    )
    lines_df, last_line_no, last_file_no = read_numbered_lines(spark, tmp_path / "f")
    actual = collect_sorted_tuples(lines_df, "line_no", "raw_line", "origin")
    assert (last_line_no, last_file_no) == (900, 4) and [row[1] for row in actual] == [
        row[2] for row in archive_rows
    ]
    assert all(origin.endswith(f"/file={text}") for _, text, origin in actual)


def test_invalid_utf8_is_malformed(spark, tmp_path):
    (tmp_path / "feed").write_bytes(b'{"song":"caf\xe9"}\n')
    assert collect_sorted_tuples(
        decode(ndjson.read_lines(spark, str(tmp_path))).select("verdict")
    ) == [("bad_json",)]


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        ndjson.read_lines(spark, str(tmp_path / "nowhere"))
