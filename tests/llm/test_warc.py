"""Tests for WARC record validity and for chunked reading and writing."""

import gzip
import hashlib
import io
import tracemalloc
import zlib

import pytest

from rainlane.llm import jobs, sql
from rainlane.llm.warc import list_records, read_chunks, write_archives, write_chunks
from rainlane.llm.warc_format import (
    CorruptArchiveError,
    compress_records,
    stream_chunks,
    verified,
    with_heads,
)
from rainlane.operators.frames import create_literal_df
from tests.llm.corpus import run_sql, with_conflicting_columns
from tests.support import assert_same_rows, assert_same_table

# Synthetic archive that mimics the output of a third-party crawler.
EXTERNAL_WARC = (
    b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n"
    b"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n http://example.org/\r\nWARC-Payload-Digest: sha1:ABC\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n"
    b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <urn:elsewhere>\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)


def test_job_matches_reference_sql(spark, any_corpus, as_if_large):
    assert_same_table(
        jobs.archived_pages(spark, any_corpus).toArrow(),
        run_sql(sql.ARCHIVED_PAGES, any_corpus),
    )


def test_chunks_have_running_digests_and_payloads_are_deduplicated(spark, tmp_path):
    html = "aé" * 70
    output_dir = tmp_path / "new archives 100%"
    pages_df = create_literal_df(
        spark,
        [(2, "http://example.org/a b", html), (1, None, html)],
        jobs.SCHEMAS["pages"],
    )
    write_archives(
        with_conflicting_columns(pages_df).coalesce(1), str(output_dir), chunk_bytes=16
    )
    payload = html.encode()
    expected = [
        (
            1,
            "about:blank",
            chunk_no,
            end > 210,
            payload[end - 100 : end],
            hashlib.sha256(payload[:end]).hexdigest(),
        )
        for chunk_no, end in enumerate([100, 200, 300])
    ]
    expected.append(
        (2, "http://example.org/a%20b", 0, True, b"", hashlib.sha256().hexdigest())
    )
    chunks_df = read_chunks(spark, str(output_dir), chunk_bytes=100)
    assert_same_rows(
        chunks_df.select(
            "page_id", "url", "chunk_no", "is_last", "chunk", "digest_so_far"
        ),
        expected,
    )

    decompressor = zlib.decompressobj(31)
    records = [
        decompressor.decompress(
            b"".join(map(type(output_dir).read_bytes, output_dir.glob("*.warc.gz")))
        )
    ]
    records.append(gzip.decompress(decompressor.unused_data))
    assert sorted(payload in record for record in records) == [False, True]
    for header, block in (record.split(b"\r\n\r\n", 1) for record in records):
        assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
            b"Content-Length: %d" % (len(block) - 4)
        )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir))


def test_streams_large_record_with_bounded_memory():
    chunk, count = bytes(1 << 16), 1000
    digest = hashlib.sha256()
    for _ in range(count):
        digest.update(chunk)
    record = {"name": "0" * 32, "original": None, "page_id": 1, "url": "u"}
    record |= {"size": count << 16, "digest": digest.hexdigest()}
    rows = (
        {"record": record, "chunk_no": n, "is_last": n == count - 1, "chunk": chunk}
        for n in range(count)
    )
    tracemalloc.start()
    archive = io.BytesIO(
        b"".join(compress_records(with_heads(rows, "2020-01-01T00:00:00Z")))
    )
    actual_digests = [
        row["digest_so_far"]
        for row in stream_chunks(archive, len(chunk))
        if row["is_last"]
    ]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert actual_digests == [digest.hexdigest()]
    assert peak_bytes < record["size"] / 20


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(EXTERNAL_WARC)
    df = list_records(read_chunks(spark, str(tmp_path))).select(
        "record_type", "url", "payload_bytes"
    )
    assert_same_rows(
        df,
        [
            ("warcinfo", None, 4),
            ("response", "http://example.org/", 4),
            ("revisit", None, None),
        ],
    )


def test_copies_filtered_records_byte_for_byte_from_shuffled_chunks(spark, tmp_path):
    (tmp_path / "crawl.warc").write_bytes(EXTERNAL_WARC)
    chunks_df = read_chunks(spark, str(tmp_path), chunk_bytes=1).filter(
        "record_type != 'warcinfo'"
    )
    write_chunks(
        with_conflicting_columns(chunks_df).repartition(3), str(tmp_path / "copy")
    )
    (output_path,) = (tmp_path / "copy").glob("*.warc.gz")
    assert (
        gzip.decompress(output_path.read_bytes())
        == EXTERNAL_WARC[EXTERNAL_WARC.index(b"WARC/1.0", 1) :]
    )


@pytest.mark.parametrize(
    "numbers",
    [[1, 2, 3], [0, 2, 3], [0, 1, 1, 2, 3], [0, 1, 2], [0, 1, 2, 7], [0, 1, 2, -1]],
)
def test_rejects_record_with_missing_duplicate_or_modified_chunk(numbers):
    rows = [
        row | {"archive": "crawl.warc"}
        for row in stream_chunks(io.BytesIO(EXTERNAL_WARC), 1)
    ]
    assert list(verified(rows)) == rows
    rows.append(rows[3] | {"chunk": b"?"})
    with pytest.raises(CorruptArchiveError, match="crawl.warc: record 0"):
        list(verified(rows[index] for index in numbers))


def test_non_strict_read_keeps_records_before_corruption(spark, tmp_path):
    # Deliberately corrupted for the test.
    (tmp_path / "cut.warc").write_bytes(
        EXTERNAL_WARC[: EXTERNAL_WARC.index(b"body") + 2]
    )
    (tmp_path / "garbled.warc.gz").write_bytes(gzip.compress(EXTERNAL_WARC) + b"junk")
    df = read_chunks(spark, str(tmp_path), chunk_bytes=1, strict=False)
    errors_df = df.filter("error IS NOT NULL").selectExpr(
        "substring_index(archive, '/', -1)"
    )
    assert_same_rows(errors_df, [("cut.warc",), ("garbled.warc.gz",)])
    assert_same_rows(
        list_records(df).select("record_type"),
        zip(["warcinfo", "warcinfo", "response", "revisit"]),
    )


@pytest.mark.parametrize(
    "archive",
    # Deliberately corrupted for the test.
    [
        EXTERNAL_WARC[:54],
        b"junk" + EXTERNAL_WARC,
        EXTERNAL_WARC[:25],
        EXTERNAL_WARC.replace(b"sha1:ABC", b"sha256:" + b"0" * 64),
    ],
    ids=["cut payload", "no version", "no length", "wrong digest"],
)
def test_rejects_corrupt_archive(archive):
    with pytest.raises(CorruptArchiveError):
        list(stream_chunks(io.BytesIO(archive), 100))
