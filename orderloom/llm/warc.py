"""Read and write web archives (WARC 1.1, ISO 28500) with one gzip member per record.

Executors stream the files directly through PyArrow file systems.
"""

from __future__ import annotations

import hashlib
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.batches import (
    BATCH_BYTES,
    Batches,
    Columns,
    as_columns,
    iter_rows,
    map_batches,
    map_stream,
    sanitize_text,
)
from orderloom.locations import Location
from orderloom.operators.frames import attach
from orderloom.scratch import materialize

_PAGE_URN = "urn:orderloom:page:"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}"
)
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 8 * 1024

_RECORD_SCHEMA = """
    record_id string, record_type string, url string, captured_at timestamp_ntz, refers_to string,
    payload_digest string, payload_bytes long, archive string, offset long, length long
"""


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: Column | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` is stored
    as a response and the others as revisits of it. ``captured_at`` is a timezone-naive UTC
    timestamp. Returns one row per new file: ``archive``, ``records`` and ``bytes``. Files are
    staged and renamed only once all are written, so failed or retried tasks add no duplicates.

    Null html becomes an empty payload, and pages are never split across records. A missing
    timestamp defaults to the epoch, and a missing URL to the record's URN. Duplicate rows are all
    written, and a row with a null id is always a response. Extra columns are ignored, and empty
    input produces no files.
    """
    target = Location(pages.sparkSession, folder)
    target.make_folder()
    records = _build_records(pages, F.lit(None) if captured_at is None else captured_at)
    first_page = F.min(F.struct("page_id", "url", "date"))
    originals = materialize(
        records.where(
            (F.length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
        )
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    is_revisit = F.col("page_id") > F.col("original.page_id")
    joined = records.join(originals, "digest", "left")
    staged_archives = map_stream(
        joined.withColumn("original", F.when(is_revisit, F.col("original"))),
        partial(_write_staged_archives, target.arrow_uri, archive_bytes),
        schema := "archive string, records long, bytes long",
    )
    publish = partial(_publish_archives, target.arrow_uri)
    return materialize(map_batches(materialize(staged_archives), publish, schema))


def read_archives(
    spark: SparkSession, folder: str, *, payloads: bool = False
) -> DataFrame:
    """Read response and revisit records, with their locations, from ``*.warc.gz`` in ``folder``.

    ``payload_digest`` is the SHA-256 of the payload read, or the declared digest for a revisit.
    Revisits have null ``payload_bytes``; use ``resolve_revisits`` to fill them in. Set ``payloads``
    to include the payload itself. A corrupt file raises an error that includes the file name.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz")
    file_names = reader.load(folder).select(
        F.substring_index("path", "/", -1).alias("archive")
    )
    read_fn = partial(_read_files, Location(spark, folder).arrow_uri)
    return map_stream(
        file_names, read_fn, _RECORD_SCHEMA + ", payload binary" * payloads
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill in each revisit's ``payload_bytes`` from the response with the same digest."""
    responses = captures.where(F.col("record_type") == "response")
    sizes = responses.groupBy("payload_digest").agg(
        F.max("payload_bytes").alias("full_bytes")
    )
    resolved = attach(captures, sizes, "payload_digest", "left")
    return resolved.withColumn("payload_bytes", F.col("full_bytes")).drop("full_bytes")


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by ``write_archives``, or null if absent."""
    return F.regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+)>$", 1).try_cast("long")


def _build_records(pages: DataFrame, captured_at: Column) -> DataFrame:
    payload = sanitize_text("html").cast("binary")
    timestamp_str = F.substring(captured_at.cast("timestamp_ntz").cast("string"), 1, 19)
    warc_date = F.concat(F.translate(timestamp_str, " ", "T"), F.lit("Z"))
    return pages.select(
        F.col("page_id").cast("long"),
        sanitize_text("url").alias("url"),
        F.coalesce(warc_date, F.lit(_UNKNOWN_DATE)).alias("date"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )


def _write_staged_archives(
    uri: str, archive_bytes: int, batches: Batches
) -> Iterator[Columns]:
    fs, root = FileSystem.from_uri(uri)
    members = (
        zlib.compress(_serialize_record(row), wbits=_GZIP_WBITS)
        for row in iter_rows(batches)
    )
    for first_member in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        num_records = 0
        size = 0
        with fs.open_output_stream(
            _get_staging_path(root, name), None, BATCH_BYTES
        ) as stream:
            for member in chain([first_member], members):
                stream.write(member)
                num_records, size = num_records + 1, size + len(member)
                if size >= archive_bytes:
                    break
        yield {"archive": [name], "records": [num_records], "bytes": [size]}


def _publish_archives(uri: str, drafts: pa.RecordBatch) -> Columns:
    fs, root = FileSystem.from_uri(uri)
    for name in drafts["archive"].to_pylist():
        path = posixpath.join(root, name)
        if fs.get_file_info(path).type == FileType.NotFound:
            fs.move(_get_staging_path(root, name), path)
    return drafts.to_pydict()


def _get_staging_path(root: str, name: str) -> str:
    return posixpath.join(root, f"_{name}.open")


def _serialize_record(page: dict[str, Any]) -> bytes:
    original = page["original"]
    block = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + _BLANK_LINE
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{_build_urn(page)}>",
        "WARC-Date": page["date"],
        "WARC-Target-URI": _encode_target_uri(page),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = f"<{_build_urn(original)}>"
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original)
        fields["WARC-Refers-To-Date"] = original["date"]
    else:
        block += page["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _build_urn(page: dict[str, Any]) -> str:
    has_page_id = page["page_id"] is not None
    return (
        f"{_PAGE_URN}{page['page_id']}"
        if has_page_id
        else f"urn:sha256:{page['digest']}"
    )


def _encode_target_uri(page: dict[str, Any]) -> str:
    """Return the URL, percent-encoding any characters that would break a header line."""
    url = page["url"] or _build_urn(page)
    return (
        url
        if min(url) > " "
        else "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    )


def _read_files(uri: str, batches: Batches) -> Iterator[Columns]:
    fs, root = FileSystem.from_uri(uri)
    captures, buffered_bytes = [], 0
    for name in (row["archive"] for row in iter_rows(batches)):
        for capture in _read_captures(fs, root, name):
            captures.append(capture)
            buffered_bytes += capture["length"] + (capture["payload_bytes"] or 0)
            if buffered_bytes >= 4 * BATCH_BYTES:
                yield as_columns(captures)
                captures, buffered_bytes = [], 0
    if captures:
        yield as_columns(captures)


def _read_captures(fs: FileSystem, root: str, name: str) -> Iterator[dict[str, Any]]:
    with fs.open_input_stream(posixpath.join(root, name), None, BATCH_BYTES) as stream:
        try:
            for offset, length, record in _iter_gzip_members(stream):
                if capture := _parse_record(record):
                    yield capture | {
                        "archive": name,
                        "offset": offset,
                        "length": length,
                    }
        except (zlib.error, ValueError, KeyError) as error:
            raise ValueError(f"The archive {name} is damaged: {error!r}") from error


def _iter_gzip_members(stream: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, pending = 0, b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        length = len(pending)
        chunks = [decompressor.decompress(pending)]
        while not decompressor.eof:
            if not (pending := stream.read(_READ_BYTES)):
                raise ValueError("it ends inside a record")
            length += len(pending)
            chunks.append(decompressor.decompress(pending))
        pending = decompressor.unused_data
        yield offset, length - len(pending), b"".join(chunks)
        offset += length - len(pending)


def _parse_record(record: bytes) -> dict[str, Any] | None:
    header, _, body = record.partition(_BLANK_LINE)
    lines = (line.partition(":") for line in header.decode().split("\r\n")[1:])
    fields = {name.lower(): value.strip(" \t") for name, _, value in lines}
    if int(fields["content-length"]) != len(body) - len(_BLANK_LINE):
        raise ValueError("a gzip member does not hold exactly one record")
    if fields["warc-type"] == "response":
        payload = body[: -len(_BLANK_LINE)].partition(_BLANK_LINE)[2]
        digest = hashlib.sha256(payload).hexdigest()
        size = len(payload)
    elif fields["warc-type"] == "revisit":
        payload, size = None, None
        digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
    else:
        return None
    return {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "url": fields["warc-target-uri"],
        "captured_at": datetime.fromisoformat(fields["warc-date"].removesuffix("Z")),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload_bytes": size,
        "payload": payload,
    }
