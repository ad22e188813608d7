"""Read and write web archives in the WARC 1.1 format (ISO 28500).

Each record is a separate gzip member. One task reads each archive sequentially: it decompresses
members incrementally, frames records by their ``Content-Length`` and verifies their digests.
Archives are written with Spark's own file writer, so task retries leave no partial or duplicate
files on any file system that Spark supports.
"""

import base64
import hashlib
import logging
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from nextread.llm.frames import arrow_schema, left_join_as_struct, broadcast_if_small
from nextread.llm.words import chunk_texts
from nextread.operators.joins import join_lookup
from nextread.sources import files
from nextread.sources.scratch import ScratchTable

logger = logging.getLogger(__name__)

RECORDS_SCHEMA = """
    archive string, offset long, record_type string, record_id string, date string, url string,
    page_id long, refers_to_record string, refers_to long, http_status int, payload binary,
    payload_bytes long, payload_digest string, error string
"""
MIN_REVISIT_BYTES = 1000
RECORDS_PER_ARCHIVE = 10_000
BYTES_PER_ARCHIVE = 128 << 20
MAX_RECORD_BYTES = 1 << 30

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_BATCH_BYTES = 1 << 22


class CorruptRecordError(ValueError):
    """Raised when an archive record is truncated or corrupt."""


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    archive_records: int = RECORDS_PER_ARCHIVE,
    rename: bool = True,
    archive_bytes: int = BYTES_PER_ARCHIVE,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``output_dir``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` becomes a response
    record, and the rest become revisit records that refer to it and omit the payload. Rows tied for
    the largest id are all responses, and null ids sort lowest. A null URL is written as
    ``about:blank``. Page ids are stored in extension fields.

    A task rolls over to a new archive after ``archive_records`` records, or when the next record
    would take it past ``archive_bytes``; an oversized record gets its own archive. Empty input
    writes no records.

    If ``rename`` is set and PyArrow can access the files, tasks then rename them to ``.warc.gz``.
    Disable this on object stores, where a rename is a copy; the reader accepts any file name.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    url = coalesce("url", lit("about:blank")).alias("url")
    records = pages.select(col("page_id").cast("long"), url, payload)
    # Archives record SHA-1 digests, but SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    content_hash = unhex(sha2("payload", 256))
    by_hash = records.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        content_hash.alias("content")
    )
    latest = by_hash.agg(
        F.max(struct("page_id", "url")).alias("page"), count("*").alias("n")
    )
    originals = ScratchTable(
        latest.filter(col("n") > 1).select("content", "page.*"), "originals"
    )
    lookup = broadcast_if_small(
        originals.rows, F.length("content") + octet_length("url")
    )
    records = left_join_as_struct(records, lookup, "original", content=content_hash)
    is_revisit = ~col("page_id").eqNullSafe(col("original.page_id"))
    records = records.withColumn("original", when(is_revisit, col("original")))

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        volume = volume_bytes = 0
        for chunk in (
            batch[span] for batch in batches for span in chunk_texts(batch["payload"])
        ):
            lines = [
                _encode_as_line(format_record(**page, date=date))
                for page in chunk.to_pylist()
            ]
            volumes = []
            for size in (len(line) + 1 for line in lines):
                if volume_bytes and volume_bytes + size > archive_bytes:
                    volume, volume_bytes = volume + 1, 0
                volume_bytes += size
                volumes.append(volume)
            yield pa.record_batch({"volume": volumes, "line": lines})

    lines = records.mapInArrow(compress_batches, "volume long, line binary")
    writer = lines.withColumn("line", col("line").cast("string")).write.partitionBy(
        "volume"
    )
    writer.option("maxRecordsPerFile", archive_records).text(
        output_dir, "none", lineSep="\0"
    )
    originals.drop()
    if rename and _is_arrow_accessible(pages.sparkSession, output_dir):
        _rename_archive_files(_list_archives(pages.sparkSession, output_dir))


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    payloads: bool = True,
    stream: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the archives at ``path`` into one ``RECORDS_SCHEMA`` row per record, if there are any.

    ``offset`` is the byte offset of the record's gzip member. ``payload_bytes`` and the hex-encoded
    ``payload_digest`` describe the full payload even for a revisit, whose own ``payload`` is null.
    If ``payloads`` is false, payloads are still verified but returned as null.

    A record that is corrupt or decompresses to more than ``max_record_bytes`` fails a ``strict``
    read. Otherwise it produces a row with an ``error``, and reading resumes at the next member.

    With ``stream``, tasks read through PyArrow and hold one record at a time. On a file system that
    only Spark can access, each archive is loaded whole, which suits up to a few hundred megabytes.
    """
    schema, stream = arrow_schema(RECORDS_SCHEMA), stream and _is_arrow_accessible(
        spark, path
    )

    def open_archive(batch: pa.RecordBatch, index: int) -> pa.NativeFile:
        if not stream:
            return pa.BufferReader(batch["content"][index].as_buffer())
        fs, fs_path = _resolve_filesystem(batch["path"][index].as_py())
        return fs.open_input_file(fs_path)

    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for batch in batches:
            for index, archive in enumerate(batch["path"].to_pylist()):
                with open_archive(batch, index) as source:
                    for record in read_records(source, max_record_bytes):
                        if strict and "error" in record:
                            raise CorruptRecordError(
                                "{} at {offset}: {error}".format(archive, **record)
                            )
                        payload = record.get("payload") if payloads else None
                        yield record | {"archive": archive, "payload": payload}

    archives = _list_archives(spark, path)
    archives = archives.select("path") if stream else archives.select("path", "content")
    return archives.mapInArrow(
        lambda batches: _batch_records(iter_records(batches), schema), RECORDS_SCHEMA
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from the response it refers to, or null if that is missing."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = records.filter(col("record_type") == "response")
    originals = responses.groupBy(col("record_id").alias("refers_to_record"))
    originals = originals.agg(F.min("payload").alias("payload"))
    revisits = records.filter(is_revisit).drop("payload")
    restored = join_lookup(revisits, originals, "refers_to_record", "left")
    return records.filter(~is_revisit).unionByName(restored)


def format_record(
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict[str, Any] | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record if an ``original`` page is given."""
    digest = _labelled_digest(payload)
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%s" % (len(payload), b"" if original else payload)
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page_id, url, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(url),
        "Page-ID": page_id,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(
            original["page_id"], original["url"], digest, date
        )
        fields["WARC-Refers-To-Target-URI"] = _escape_url(original["url"])
        fields["WARC-Refers-To-Date"] = date
        fields["Refers-To-Page-ID"] = original["page_id"]
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + _BLANK_LINE


def read_records(
    source: pa.NativeFile, max_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield an archive's records in order, with one ``error`` entry per corrupt byte range."""
    offset, buffer, is_recovering = 0, b"", False
    while buffer := buffer or source.read(_READ_BYTES):
        try:
            member, buffer = _inflate_member(source, buffer, max_bytes)
            records = [_parse_record(member)] if member else []
            is_recovering = False
        except (zlib.error, CorruptRecordError) as exc:
            records = [] if is_recovering else [{"error": str(exc)}]
            buffer, is_recovering = _skip_to_member(source, offset + 1), True
        yield from (record | {"offset": offset} for record in records)
        offset = source.tell() - len(buffer)


def _inflate_member(
    source: pa.NativeFile, buffer: bytes, max_bytes: int
) -> tuple[bytes, bytes]:
    """Decompress the gzip member starting in ``buffer``; return its content and leftover bytes."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    chunks = []
    size = 0
    while buffer:
        chunks.append(decompressor.decompress(buffer, max_bytes + 1 - size))
        size += len(chunks[-1])
        if size > max_bytes:
            raise CorruptRecordError(f"the record is larger than {max_bytes} bytes")
        if decompressor.eof:
            return b"".join(chunks), decompressor.unused_data
        buffer = source.read(_READ_BYTES)
    raise CorruptRecordError("the archive ends within a record")


def _skip_to_member(source: pa.NativeFile, offset: int) -> bytes:
    """Scan from ``offset`` for the gzip magic number and return the buffered bytes starting at it."""
    source.seek(offset)
    buffer = b""
    while chunk := source.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + chunk
        if _GZIP_MAGIC in buffer:
            return buffer[buffer.index(_GZIP_MAGIC) :]
    return b""


def _parse_record(member: bytes) -> dict[str, Any]:
    version, fields, body = _split_header(member)
    length = _parse_int64(fields.get("content-length"))
    if not version.startswith("WARC/") or length is None or length < 0:
        raise CorruptRecordError("the header lacks its version or its Content-Length")
    if body[length:] != _BLANK_LINE:
        raise CorruptRecordError("the record doesn't end where its Content-Length says")
    payload = body[:length]
    status_line = ""
    http_headers = {}
    _verify_digest(payload, fields.get("warc-block-digest"), "block")
    if fields.get("content-type", "").startswith("application/http"):
        status_line, http_headers, payload = _split_header(payload)
    declared_digest = fields.get("warc-payload-digest")
    if fields.get("warc-type") == "revisit":
        payload = None
        size = _parse_int64(http_headers.get("content-length"))
        digest = _decode_digest(declared_digest)[1] if declared_digest else None
    else:
        size = len(payload)
        digest = _verify_digest(payload, declared_digest, "payload")
    status_match = re.match(r"HTTP/\S+ (\d{3})\b", status_line)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "refers_to": _parse_int64(fields.get("refers-to-page-id")),
        "http_status": int(status_match[1]) if status_match else None,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest and digest.hex(),
    }


def _split_header(message: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its start line, header fields keyed by lower-case name, and body."""
    separator = re.search(rb"\n\r?\n", message)
    header, body = (
        (message[: separator.start()], message[separator.end() :])
        if separator
        else (message, b"")
    )
    start_line, *lines = re.sub(
        r"\r?\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\n")
    pairs = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.strip().lower(): value.strip(" \t\r") for name, _, value in pairs},
        body,
    )


def _verify_digest(content: bytes, declared_digest: str | None, part: str) -> bytes:
    """Verify ``content`` and return its digest, defaulting to SHA-1 if none is declared."""
    algorithm, expected = (
        _decode_digest(declared_digest) if declared_digest else ("sha1", None)
    )
    actual = hashlib.new(algorithm, content).digest()
    if expected not in (None, actual):
        raise CorruptRecordError(f"the {part} doesn't match its digest")
    return actual


def _decode_digest(declared_digest: str) -> tuple[str, bytes]:
    """Parse a hex or Base32 digest such as ``sha1:...`` into its algorithm name and raw bytes."""
    label, _, value = declared_digest.partition(":")
    try:
        hasher = hashlib.new(label.lower().replace("-", ""))
        if len(value.rstrip("=")) == 2 * hasher.digest_size:
            return hasher.name, bytes.fromhex(value)
        return hasher.name, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as exc:
        raise CorruptRecordError(
            f"the digest {declared_digest!r} can't be read"
        ) from exc


def _labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _record_id(*key_parts: Any) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _escape_url(url: str) -> str:
    """Percent-encode the spaces and control characters that would break a header."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _parse_int64(text: str | None) -> int | None:
    is_integer = text and re.fullmatch("-?[0-9]{1,19}", text)
    return int(text) if is_integer and -(2**63) <= int(text) < 2**63 else None


def _encode_as_line(record: bytes) -> bytes:
    """Gzip a record and strip the final zero byte, which the writer restores as the line separator.

    A gzip member ends with its uncompressed size in little-endian order, so the last byte is zero
    below 16 MiB. A larger record is followed by an empty member, which readers skip.
    """
    member = zlib.compress(record, wbits=_GZIP_FORMAT)
    return (member + zlib.compress(b"", wbits=_GZIP_FORMAT) if member[-1] else member)[
        :-1
    ]


def _list_archives(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )


def _resolve_filesystem(address: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark file URI to a PyArrow file system and a path within it."""
    return pyarrow.fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(address, safe="/:@"))
    )


def _is_arrow_accessible(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = files.resolve_hadoop_path(spark, path)
    try:
        _resolve_filesystem(fs.makeQualified(hadoop_path).toString())
    except (OSError, pa.ArrowException) as exc:
        logger.warning(
            "archives at %s can be neither streamed nor renamed: %s", path, exc
        )
        return False
    return True


def _rename_archive_files(archives: DataFrame) -> None:
    """On the executors, move new files out of their partition directories as ``*.warc.gz``."""

    def rename_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fs, path in map(_resolve_filesystem, batch["path"].to_pylist()):
                target = re.sub(r"volume=(\d+)/([^/]+)\.txt$", r"\2-\1.warc.gz", path)
                # A previous task attempt may have already moved the file.
                if not fs.get_file_info(target).is_file:
                    fs.move(path, target)
            yield batch

    renamed = archives.select("path").mapInArrow(rename_files, "path string")
    renamed.write.save(format="noop", mode="append")


def _batch_records(
    records: Iterable[dict[str, Any]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += 1024 + len(record.get("payload") or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
