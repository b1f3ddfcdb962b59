"""Read and write dictionary-compressed WARC archives, following the IIPC's "Zstandard Compression for WARC Files".

An archive begins with a skippable frame that holds a Zstandard dictionary trained on a sample of the records.
Each record is a separate frame, so it can be read independently while common markup still compresses well.

Tasks write archives under unique names and Spark commits a manifest listing them. Orphaned files from failed
or retried tasks are not in the manifest, so readers never see them.
"""

from __future__ import annotations

import base64
import hashlib
import io
import string
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import chain, islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linernotes.llm.batches import MAX_BATCH_BYTES, split_batch
from linernotes.llm.tables import bounded_sample, sanitize_text
from linernotes.operators.ordering import get_slice_count
from linernotes.session import materialize, shuffle_partitions, workspace
from linernotes.sources.files import FileSystemClient

MANIFEST_FILENAME = "manifest.parquet"
DICTIONARY_BYTES = 112_640
DICTIONARY_RECORDS = 1000
MAX_ARCHIVE_BYTES = 1 << 30

# Header of the skippable frame that holds the dictionary: magic number and length.
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Larger training samples are truncated to their head and tail, where pages share the most content.
_MAX_SAMPLE_BYTES = 1 << 16
_MIN_SAMPLES = 32
_COMPRESSION_LEVEL = 6
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        **dict.fromkeys(
            [
                "url",
                "date",
                "record_id",
                "record_type",
                "refers_to_id",
                "payload_digest",
            ],
            pa.string(),
        ),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 0,
    dictionary_records: int = DICTIONARY_RECORDS,
    max_archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new `folder` and return its manifest (name, records, bytes).

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the first capture by id (nulls last), URL
    and time is a response, and the rest are revisits of it. The dictionary is trained on at most `dictionary_records`
    records. Executors access `folder` through pyarrow, so it can be a shared mount, HDFS or an object store.

    Null html becomes an empty payload, a null or empty URL becomes `about:blank`, and a missing time becomes the
    epoch. Null ids are read back as null. Duplicate rows produce duplicate records, and payloads are never
    truncated. Other columns are ignored, and empty input gives an empty manifest.
    """
    spark = pages.sparkSession
    folder = FileSystemClient(spark, folder).root
    seconds = (
        F.lit(0)
        if fetched_at is None
        else F.coalesce(F.unix_seconds(fetched_at), F.lit(0))
    )
    capture = F.struct(
        "page_id", sanitize_text("url").alias("url"), seconds.alias("seconds")
    )
    captures = pages.select(
        capture.alias("capture"), sanitize_text("html").cast("binary").alias("payload")
    )
    dictionary = _train_dictionary(captures, dictionary_records)
    write = partial(
        _write_partition,
        folder=folder,
        dictionary=dictionary,
        max_bytes=max_archive_bytes,
    )
    with workspace(spark):
        records = _join_original_captures(captures, min_revisit_bytes)
        return materialize(
            records.mapInArrow(write, "name string, records long, bytes long"),
            MANIFEST_FILENAME,
            folder,
        )


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Stream the response and revisit records of the archives in a folder's manifest, in parallel.

    Columns: page_id, url, date, record_id, record_type, refers_to_id, payload_digest (base32 SHA-1),
    payload_bytes and payload. A revisit has the digest and size of the full payload but a null `payload`, as do
    all records if `payloads` is False. A truncated record or a digest mismatch fails the job.
    """
    folder = FileSystemClient(spark, folder).root
    manifest = spark.read.parquet(f"{folder}/{MANIFEST_FILENAME}").repartition(
        shuffle_partitions(spark)
    )
    return manifest.mapInArrow(
        partial(_read_partition, folder=folder, payloads=payloads),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _join_original_captures(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the first capture of each duplicated payload as `original`. Aggregates on digests, not on payloads.

    The join is salted because identical payloads compress so well that Spark would not detect a hot key as skewed.
    """
    salt = F.pmod(F.xxhash64("capture"), F.lit(get_slice_count(captures.sparkSession)))
    salted = captures.withColumns(
        {"content": F.unhex(F.sha2("payload", 256)), "salt": salt}
    )
    partials = salted.where(F.length("payload") >= min_bytes).groupBy("content", "salt")
    sort_key = F.struct(F.isnull("capture.page_id"), "capture")
    partials = partials.agg(F.min(sort_key).alias("first"), F.count("*").alias("rows"))
    window = Window.partitionBy("content")
    original = F.when(
        F.sum("rows").over(window) > 1, F.min("first").over(window)["capture"]
    ).alias("original")
    originals = materialize(
        partials.select("content", "salt", original).dropna(), "originals"
    )
    return salted.join(originals, ["content", "salt"], "left").drop("content", "salt")


def _train_dictionary(captures: DataFrame, max_records: int) -> bytes:
    def truncate_middle(column: str) -> Column:
        half = _MAX_SAMPLE_BYTES // 2
        head_and_tail = F.concat(
            F.substring(column, 1, half), F.substring(column, -half, half)
        )
        return F.when(F.length(column) > _MAX_SAMPLE_BYTES, head_and_tail).otherwise(
            F.col(column)
        )

    capture = F.col("capture").withField("url", truncate_middle("capture.url"))
    truncated = captures.withColumns(
        {"capture": capture, "payload": truncate_middle("payload")}
    )
    sample = bounded_sample(truncated, max_records).toArrow().to_pylist()
    records = [
        _build_warcinfo_record(""),
        *(_build_page_record(**row) for row in sample),
    ]
    # Repeat small samples, because dictionary training fails with too few records.
    records *= 1 + _MIN_SAMPLES // len(records)
    return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8).as_bytes()


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, dictionary: bytes, max_bytes: int
) -> Iterator:
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=zstd_dict, write_checksum=True
    ).compress
    compressed_dict = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_checksum=True
    ).compress(dictionary)
    rows = (
        row
        for batch in batches
        for chunk in split_batch(batch)
        for row in chunk.to_pylist()
    )
    frames = (compress(_build_page_record(**row)) for row in rows)
    for first_frame in frames:
        fs, root = _resolve_filesystem(folder)
        fs.create_dir(root)
        name, count = f"{uuid.uuid4().hex}.warc.zst", 0
        with fs.open_output_stream(
            f"{root}/{name}", compression=None, buffer_size=MAX_BATCH_BYTES
        ) as archive:
            size = archive.write(
                struct.pack(
                    _FRAME_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict)
                )
                + compressed_dict
            )
            size += archive.write(compress(_build_warcinfo_record(name)))
            for frame in chain([first_frame], frames):
                size, count = size + archive.write(frame), count + 1
                if size >= max_bytes:
                    break
        yield pa.record_batch({"name": [name], "records": [count], "bytes": [size]})


def _build_page_record(
    capture: dict, payload: bytes, original: dict | None = None
) -> bytes:
    digest = _payload_digest(payload)
    record_id, url, date = _get_capture_identifiers(capture, digest)
    is_revisit = original not in (None, capture)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    if not is_revisit:
        return _serialize_record(fields, http_header.encode() + payload)
    refers_to_fields = (
        "WARC-Refers-To",
        "WARC-Refers-To-Target-URI",
        "WARC-Refers-To-Date",
    )
    fields |= dict(zip(refers_to_fields, _get_capture_identifiers(original, digest)))
    return _serialize_record(
        fields | {"WARC-Profile": _REVISIT_PROFILE, "WARC-Truncated": "length"},
        http_header.encode(),
    )


def _build_warcinfo_record(filename: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(filename),
        "WARC-Date": _format_warc_date(0),
    }
    fields |= {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return _serialize_record(
        fields, b"software: linernotes\r\nformat: WARC File Format 1.1\r\n"
    )


def _serialize_record(fields: dict, block: bytes) -> bytes:
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def _get_capture_identifiers(capture: dict, digest: str) -> tuple[str, str, str]:
    """Return a capture's record id, URI and date. The URL is percent-encoded to prevent header injection."""
    url = quote(capture["url"], safe=string.punctuation) or "about:blank"
    date = _format_warc_date(capture["seconds"])
    return (
        _record_id(f"{capture['page_id']} {date} {digest} {capture['url']}"),
        url,
        date,
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(seconds: int) -> str:
    return f"{(datetime(1970, 1, 1) + timedelta(seconds=seconds)).isoformat()}Z"


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _read_partition(
    batches: Iterator[pa.RecordBatch], folder: str, payloads: bool
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, root = _resolve_filesystem(folder)
        with fs.open_input_stream(
            f"{root}/{entry['name']}", compression=None
        ) as archive:
            count = 0
            for batch in _to_record_batches(
                _parse_page_record(*record, payloads)
                for record in islice(_records(archive), 1, None)
            ):
                count += len(batch)
                yield batch
        if count != entry["records"]:
            raise ValueError(
                f"{entry['name']} holds {count} of its {entry['records']} records"
            )


def _records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record."""
    magic, length = struct.unpack(
        _FRAME_HEADER_FORMAT, archive.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary")
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive.read(length))
    )
    stream = io.BufferedReader(
        zstandard.ZstdDecompressor(dictionary).stream_reader(
            archive, read_across_frames=True
        )
    )
    while stream.readline():
        fields = _read_header_fields(stream)
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} is cut off")
        yield fields, block


def _read_header_fields(stream: BinaryIO) -> dict[str, str]:
    lines = iter(lambda: stream.readline().decode().rstrip("\r\n"), "")
    return dict(line.split(": ", 1) for line in lines)


def _parse_page_record(
    fields: dict[str, str], block: bytes, keep_payload: bool
) -> dict:
    response = io.BytesIO(block)
    response.readline()
    size = int(_read_header_fields(response)["Content-Length"])
    payload = response.read()
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and (len(payload), _payload_digest(payload)) != (size, digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "date": fields["WARC-Date"],
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "refers_to_id": fields.get("WARC-Refers-To"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload if is_response and keep_payload else None,
    }


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += len(row["payload"] or b"") + len(row["url"]) + len(row["record_id"])
        if size >= MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a pyarrow filesystem and path."""
    scheme, _, path = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
