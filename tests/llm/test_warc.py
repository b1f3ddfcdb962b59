import base64
import hashlib
import random
import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from linernotes.llm.queries import warc_round_trip
from linernotes.llm.tables import read_table
from linernotes.llm.warc import read_archives, write_archives
from tests.llm.support import (
    with_conflicting_columns,
    random_text,
    read_parquet_rows,
    table,
)
from tests.support import collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_warc_frames(path):
    """Yield each record and its compressed frame size, decoding frames independently of each other and of the reader under test."""
    data = path.read_bytes()
    magic, length = struct.unpack("<II", data[:8])
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(data[8 : 8 + length])
    )
    data = data[8 + length :]
    while data:
        assert zstandard.get_frame_parameters(data).dict_id == dictionary.dict_id() != 0
        decompressor = zstandard.ZstdDecompressor(dictionary).decompressobj()
        yield decompressor.decompress(data), len(data) - len(decompressor.unused_data)
        data = decompressor.unused_data


def test_pages_round_trip_with_one_dictionary_compressed_frame_per_record(
    spark, sample, tmp_path
):
    manifest = write_archives(
        read_table(spark, sample, "pages"), str(tmp_path), max_archive_bytes=100_000
    ).collect()
    pages = read_parquet_rows(sample, "pages", "page_id", "html")
    assert collect_sorted_tuples(
        read_archives(spark, str(tmp_path)), "page_id", "payload"
    ) == [(n, h.encode()) for n, h in pages]
    assert [(tmp_path / entry.name).stat().st_size for entry in manifest] == [
        entry.bytes for entry in manifest
    ]

    frames = [
        frame for entry in manifest for frame in read_warc_frames(tmp_path / entry.name)
    ]
    assert len(manifest) > 1 and len(frames) == len(pages) + len(manifest)
    for record, _ in frames:
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\nWARC-Type: ") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
    assert sum(size for _, size in frames) < 0.8 * sum(
        len(zstandard.compress(record, 6)) for record, _ in frames
    )


def test_dictionary_is_trained_on_large_page_records(spark, tmp_path):
    menu = random_text(300, "menu")
    footer = random_text(300, "footer")
    pages = [
        (n, None, f"<nav>{menu}</nav>{random_text(20_000, n)}<footer>{footer}</footer>")
        for n in range(20)
    ]
    entry = write_archives(
        table(spark, PAGES_SCHEMA, pages), str(tmp_path / "out")
    ).first()
    data = (tmp_path / "out" / entry.name).read_bytes()
    dictionary = zstandard.decompress(data[8 : 8 + struct.unpack("<I", data[4:8])[0]])
    for boilerplate in (menu, footer):
        assert any(
            boilerplate[start : start + 60].encode() in dictionary
            for start in range(0, 1500, 60)
        )


def test_responses_and_revisits_match_reference_deduplication(
    spark, scattered, tmp_path
):
    rng = random.Random(0)
    pages = [
        (
            n,
            f"http://h/{n}",
            rng.choice([None, "", random_text(9, n % 40), random_text(9, n)]),
        )
        for n in range(300, 0, -1)
    ]
    table(spark, PAGES_SCHEMA, pages).write.parquet(str(tmp_path / "pages.parquet"))
    min_id_by_payload = {html or "": page_id for page_id, _, html in pages}
    expected = [
        (
            n,
            len(html or ""),
            digest(html),
            *(("response", None) if original_id == n else ("revisit", original_id)),
        )
        for n, _, html in pages[::-1]
        for original_id in [min_id_by_payload[html or ""]]
    ]
    assert collect_sorted_tuples(warc_round_trip(spark, str(tmp_path))) == expected


def test_edge_case_rows(spark, scattered, tmp_path):
    # The URL and the payload that inject WARC syntax are synthetic test data.
    injected_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"
    long_text = random_text(400_000, 0)
    rows = [
        (7, "http://b", injected_payload),
        (3, "http://a\r\nWARC-Type: x", injected_payload),
        (None, None, injected_payload),
        (9, "", long_text),
    ]
    rows += [
        (5, None, None),
        (4, "http://é", ""),
        (4, "http://é", ""),
        (4, "http://é/2", ""),
    ]
    with_conflicting_columns(table(spark, PAGES_SCHEMA, rows)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert collect_sorted_tuples(
        warc_round_trip(spark, str(tmp_path), str(tmp_path / "an archive"))
    ) == [
        (None, 37, digest(injected_payload), "revisit", 3),
        (3, 37, digest(injected_payload), "response", None),
        *[(4, 0, digest(""), "response", None)] * 2,
        (4, 0, digest(""), "revisit", 4),
        (5, 0, digest(""), "revisit", 4),
        (7, 37, digest(injected_payload), "revisit", 3),
        (9, len(long_text), digest(long_text), "response", None),
    ]
    urls = dict(
        collect_sorted_tuples(
            read_archives(spark, str(tmp_path / "an archive")), "page_id", "url"
        )
    )
    assert (urls[3], urls[5]) == ("http://a%0D%0AWARC-Type:%20x", "about:blank")


def test_small_payloads_are_not_deduplicated_and_timestamps_are_preserved(
    spark, tmp_path
):
    pages_df = table(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
    )
    write_archives(
        pages_df,
        str(tmp_path),
        fetched_at=F.timestamp_seconds("page_id"),
        min_revisit_bytes=3,
    )
    records = collect_sorted_tuples(
        read_archives(spark, str(tmp_path)), "date", "record_type", "payload"
    )
    assert records[1:] == [
        ("1970-01-01T00:00:02Z", "response", b"ab"),
        ("1970-01-01T00:00:03Z", "response", b"abc"),
        ("1970-01-01T00:00:04Z", "revisit", None),
    ]


def test_ignores_orphan_files_and_raises_on_truncated_archive(spark, tmp_path):
    (entry,) = write_archives(
        table(spark, PAGES_SCHEMA, [(1, "u", random_text(500, 0))]), str(tmp_path)
    ).collect()
    data = (tmp_path / entry.name).read_bytes()
    (tmp_path / "leftover.warc.zst").write_bytes(data)
    assert read_archives(spark, str(tmp_path)).count() == 1
    (tmp_path / entry.name).write_bytes(data[:-10])
    with pytest.raises(PythonException, match="cut off|holds 0 of"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input(spark, tmp_path):
    assert write_archives(table(spark, PAGES_SCHEMA, []), str(tmp_path)).collect() == []
    assert read_archives(spark, str(tmp_path)).collect() == []
