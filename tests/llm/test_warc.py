import base64
import gzip
import hashlib
import io
import tracemalloc
from pathlib import Path

import pytest

from claimwright.llm import queries, warc, warc_format
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

CAPTURES_SCHEMA = "record_no long, uri string, payload string"
# Synthetic page content that mimics the end of one WARC record and the start of another.
INJECTED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Record-ID: <urn:test:666>\r\nContent-Length: 0\r\n\r\n"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write(spark, rows, output_dir, **options):
    records_df, chunks_df = warc.split_payloads(
        with_conflicting_columns(spark.createDataFrame(rows, CAPTURES_SCHEMA)), 1_000
    )
    return warc.ArchiveWriter("test", queries.CAPTURED_AT, **options).write(
        records_df, chunks_df, output_dir
    )


def test_payloads_round_trip_in_chunks_with_running_digests(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        INJECTED_WARC_RECORD,
        "é" * 700,
        "x" * 2_000,
        random_text(1, 60_000),
    ]
    output_dir = str(tmp_path / "with space")
    manifest_df = write(
        spark,
        [
            (i, f"http://a.example/{INJECTED_WARC_RECORD}", text)
            for i, text in enumerate(texts)
        ],
        output_dir,
    )
    payloads = dict.fromkeys((f"<urn:test:{i}>" for i in range(len(texts))), b"")
    for chunk in (
        warc.read_chunks(spark, output_dir, chunk_bytes=700).sort("chunk_no").collect()
    ):
        accumulated = payloads[chunk.record_id] = payloads[chunk.record_id] + chunk.data
        assert len(chunk.data) <= 700 and (chunk.bytes_so_far, chunk.digest_so_far) == (
            len(accumulated),
            digest(accumulated),
        )
    assert list(payloads.values()) == [text.encode() for text in texts]
    assert sum(row.records for row in manifest_df.collect()) == len(texts)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in Path(output_dir).glob("*.gz")
    )
    with pytest.raises(FileExistsError):
        write(spark, [], output_dir)


def test_duplicate_payloads_revisit_highest_record_no_unless_below_min_size(spark, out):
    rows = [(1, None, "same"), (1, None, "same"), (9, "u", "same"), (-2, "u", "same")]
    rows += [(3, "u", None), (4, "u", ""), (None, "u", "x")]
    write(spark, rows, out, min_revisit_bytes=4)
    index_rows = warc.record_index(warc.read_chunks(spark, out)).drop("uri").collect()
    assert sorted(map(tuple, index_rows)) == [
        ("<urn:test:-2>", "revisit", "<urn:test:9>", 4, digest(b"same"), True),
        ("<urn:test:1>", "revisit", "<urn:test:9>", 4, digest(b"same"), True),
        ("<urn:test:3>", "response", None, 0, digest(b""), True),
        ("<urn:test:4>", "response", None, 0, digest(b""), True),
        ("<urn:test:9>", "response", None, 4, digest(b"same"), True),
    ]


def test_empty_input_produces_no_records(spark, out):
    write(spark, [], out)
    assert warc.record_index(warc.read_chunks(spark, out)).collect() == []


def test_streams_large_record_with_bounded_memory():
    archive, chunk = io.BytesIO(), bytes(1 << 16)
    tracemalloc.start()
    written_digest = warc_format.write_record(
        archive, {"WARC-Record-ID": "<urn:a:1>"}, b"", 1 << 26, [chunk] * 1_024, 1
    )
    for last_chunk in warc_format.read_chunks(
        gzip.GzipFile(fileobj=io.BytesIO(archive.getvalue())), 1 << 16
    ):
        assert last_chunk.data == chunk
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert (
        last_chunk.digest_so_far == warc_format.base32(written_digest)
        and peak_bytes < 1 << 22
    )


@pytest.mark.parametrize(
    # Deliberately corrupted for the test.
    "content",
    [
        b"junk\r\n",
        b"WARC/1.0\r\n\r\n",
        b"WARC/1.0\r\nWARC-Record-ID: <a>\r\nContent-Length: 9\r\n\r\ncut",
    ],
)
def test_corrupt_archive_raises_value_error(content):
    with pytest.raises(ValueError):
        list(warc_format.read_chunks(io.BytesIO(content), 4))


def test_round_trip_query_returns_every_page(spark, sample_dir):
    payloads = {
        page["page_id"]: page["html"].encode()
        for page in read_table_rows(sample_dir, "pages")
    }
    expected = [
        (page_id, len(html), digest(html), "response", None, True)
        for page_id, html in payloads.items()
    ]
    assert sorted(
        map(tuple, queries.warc_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)
