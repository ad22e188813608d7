"""Test WARC archives: lossless round trips, the on-disk format and deliberately corrupted records."""

import gzip
import hashlib
import random
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from nextread.llm import warc
from tests.llm.support import (
    NO_BROADCAST_CONF,
    EDGE_CASE_TEXTS,
    CORPUS_SCHEMAS,
    collect_by_id,
    with_extra_columns,
)
from tests.support import create_df, get_physical_plan, session_options

DATE = "2024-01-01T00:00:00Z"
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n"
)


def make_record(page_id: int, payload: bytes = b"<p>hello</p>") -> bytes:
    return warc.format_record(page_id, "http://a.example/", payload, None, DATE)


def read_bytes(archive: bytes, **limits) -> list[dict]:
    return list(warc.read_records(pa.BufferReader(archive), **limits))


@pytest.mark.parametrize(
    ("options", "stream"), [({}, False), (NO_BROADCAST_CONF, True)]
)
def test_round_trip_with_revisits(spark, tmp_path, options, stream):
    pages = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_HEADER,
        *["é" * 500] * 30,
        "a" * 999,
        "a" * 999,
        "big" * 6_000_000,
    ]
    rows = [
        (i, f"http://a.example/{i}" if i else None, html)
        for i, html in enumerate(pages)
    ]
    rows[1] = (1, "http://a.example/ é\r\nPage-ID: 7", "")
    output_dir = str(tmp_path / "some archives")
    with session_options(spark, options):
        warc.write_archives(
            with_extra_columns(
                create_df(spark, rows, CORPUS_SCHEMAS["pages"]), "payload"
            ),
            output_dir,
        )
        records_df = warc.read_archives(spark, output_dir, stream=stream)
        actual = collect_by_id(warc.restore_payloads(records_df), "page_id")
    assert len(actual) == records_df.count() == len(pages)
    for page_id, html in enumerate(pages):
        payload = (html or "").encode()
        row = actual[page_id]
        assert (row["payload"], row["payload_bytes"]) == (payload, len(payload))
        assert row["payload_digest"] == hashlib.sha1(payload).hexdigest()
        expected = ("revisit", 38) if 9 <= page_id < 38 else ("response", None)
        assert (row["record_type"], row["refers_to"]) == expected
    assert actual[0]["url"] == "about:blank"
    assert actual[1]["url"] == "http://a.example/%20é%0D%0APage-ID:%207"


def test_writes_one_gzip_member_per_record_including_edge_case_ids(spark, tmp_path):
    rows = [(page_id, "u", "x" * 1000) for page_id in (None, -5, -2, -2)]
    pages_df = create_df(spark, rows, CORPUS_SCHEMAS["pages"]).coalesce(1)
    warc.write_archives(
        pages_df, str(tmp_path / "out"), captured_at=datetime(2024, 1, 1, tzinfo=UTC)
    )
    records = warc.read_archives(spark, str(tmp_path / "out")).collect()
    assert [row.page_id for row in records] == [None, -5, -2, -2]
    assert [row.refers_to for row in records] == [-2, -2, None, None]
    (archive,) = (path.read_bytes() for path in Path(tmp_path, "out").glob("*.warc.gz"))
    members = [
        zlib.decompressobj(31).decompress(archive[row.offset :]) for row in records
    ]
    assert b"".join(members) == gzip.decompress(archive)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and DATE.encode() in member
        for member in members
    )
    assert [b"x" * 1000 in member for member in members] == [False, False, True, True]
    assert records[0].refers_to_record == records[2].record_id


@pytest.mark.parametrize(
    ("member", "complaint"),
    [
        (
            gzip.compress(make_record(2).replace(b"hello", b"jello")),
            "block doesn't match",
        ),
        (
            gzip.compress(
                make_record(2).replace(b"hello", b"jello").replace(b"-Block", b"")
            ),
            "payload",
        ),
        (gzip.compress(make_record(2).replace(b"sha1:", b"sha0:")), "can't be read"),
        (gzip.compress(make_record(2).replace(b"hello", b"hi")), "Content-Length says"),
        (gzip.compress(make_record(2) + make_record(2)), "Content-Length says"),
        (gzip.compress(b"not a record"), "lacks"),
        (gzip.compress(make_record(2, bytes(10**6))), "larger than"),
        (gzip.compress(make_record(2))[:-6] + bytes(6), "check"),
        (b"junk \x1f\x8b\x08 junk" * 5000, "header"),
    ],
    ids=range(9),
)
def test_reader_resumes_after_corrupt_record(member, complaint):
    first = gzip.compress(make_record(1))
    last = gzip.compress(make_record(3, random.randbytes(90_000)))
    records = read_bytes(first + member + last, max_bytes=100_000)
    assert [row.get("page_id") for row in records] == [1, None, 3]
    assert [row["offset"] for row in records] == [0, len(first), len(first + member)]
    assert complaint in records[1]["error"]


def test_truncated_archive_raises_in_strict_mode(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        gzip.compress(make_record(1)) + gzip.compress(make_record(2))[:-9]
    )
    lenient_rows = warc.read_archives(spark, str(tmp_path), strict=False).collect()
    assert [row.error for row in lenient_rows] == [
        None,
        "the archive ends within a record",
    ]
    with pytest.raises(PythonException, match="ends within a record"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_reads_records_from_third_party_writers():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Payload-Digest: SHA-256:{digest}\r\n"
    (record,) = read_bytes(
        gzip.compress(f"{header}content-length: 3\r\n\r\nabc\r\n\r\n".encode())
    )
    assert (record["record_type"], record["payload"]) == ("resource", b"abc")
    assert (record["payload_digest"], record["page_id"]) == (digest, None)


@pytest.mark.parametrize("rename", [True, False])
def test_large_partition_is_split_into_multiple_archives(spark, tmp_path, rename):
    rows = [(page_id, None, f"<p>{page_id}</p>") for page_id in range(25)]
    pages_df = create_df(spark, rows, "page_id long, url string, html string")
    output_dir = tmp_path / "out"
    warc.write_archives(
        pages_df.coalesce(1), str(output_dir), archive_records=10, rename=rename
    )
    records_df = warc.read_archives(spark, str(output_dir))
    assert sorted(
        size for _, size in records_df.groupBy("archive").count().collect()
    ) == [5, 10, 10]
    assert (
        sorted(
            (row.page_id, None, row.payload.decode()) for row in records_df.collect()
        )
        == rows
    )
    assert len(list(output_dir.glob("*.warc.gz"))) == (3 if rename else 0)


def test_archives_with_skewed_page_sizes_respect_byte_limit_and_are_streamed(
    spark, tmp_path
):
    rng, max_bytes = random.Random(0), 4 << 20
    sizes = [
        {500: 5_000_000}.get(i, 100 if i % 300 else 1_500_000) for i in range(2000)
    ]
    rows = [(i, None, rng.randbytes(size).hex()) for i, size in enumerate(sizes)]
    pages_df = create_df(spark, rows, CORPUS_SCHEMAS["pages"]).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path / "out"), archive_bytes=max_bytes)
    records_df = warc.read_archives(spark, str(tmp_path / "out"), payloads=False)
    assert "content" not in get_physical_plan(records_df)
    actual = collect_by_id(records_df, "page_id")
    digests = [hashlib.sha1(html.encode()).hexdigest() for *_, html in rows]
    assert [actual[i]["payload_digest"] for i in range(2000)] == digests
    oversized_files = {
        path.name
        for path in tmp_path.rglob("*.warc.gz")
        if path.stat().st_size > max_bytes
    }
    assert [
        i for i, row in actual.items() if Path(row["archive"]).name in oversized_files
    ] == [500]
    assert 4 <= len({row["archive"] for row in actual.values()}) <= 6
