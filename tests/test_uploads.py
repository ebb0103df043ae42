"""All file contents in these tests are synthetic, and many are intentionally corrupted."""

import gzip
import io
import json
import re
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimwright.fields import CLAIM_FIELDS
from claimwright.queries import curation, intake, streams
from claimwright.queries.cross_checks import load_cross_check_sql
from claimwright.sources import decoders
from claimwright.sources.decoders import (
    ColumnBatch,
    decode_csv,
    decode_json,
    decode_parquet,
)
from claimwright.sources.tables import table_path
from claimwright.sources.uploads import open_uploads
from tests.builders import (
    make_claim,
    csv_body,
    file,
    make_df,
    parquet_body,
    collect_sorted_rows,
    make_upload,
    write_tables,
)
from tests.compare import assert_same_rows, run_queries, run_sql

READERS = (intake.read_csv_claims, intake.read_json_claims, intake.read_parquet_claims)
CSV_FIELD_PATTERN = re.compile(r'(?:"((?:[^"]|"")*)"|([^,]*)),')


def decode_body(decoder, body):
    *_, last_batch = decoder(io.BytesIO(body))
    return ColumnBatch(
        last_batch.header,
        {name: column.to_pylist() for name, column in last_batch.columns.items()},
        last_batch.records,
    )


def test_decode_csv_preserves_raw_values():
    body = '\ufeffa,b,a,\r\n\r\n" x,""y""\nz",007,ignored,,surplus\n\nNA\n"",C:\\n\rx'.encode()
    columns = {"a": [' x,"y"\nz', "NA", None], "b": ["007", None, "C:\\n\rx"]}
    assert decode_body(decode_csv, body) == ColumnBatch(
        ["a", "b", "a", None], columns, 3
    )


def test_decode_csv_does_not_truncate_long_fields():
    assert decode_body(decode_csv, b"a\n" + b"x" * 500_000).columns == {
        "a": ["x" * 500_000]
    }


def test_decode_json_preserves_number_formatting():
    body = b'[{"a": 87.50, "b": true}, {"a": 1E+2, "c": null}, {"a": "", "b": "\\u00fc"}, {}]'
    columns = {
        "a": ["87.50", "1E+2", "", None],
        "b": ["true", None, "ü", None],
        "c": [None] * 4,
    }
    assert decode_body(decode_json, body) == ColumnBatch(["a", "b", "c"], columns, 4)
    assert decode_body(decode_json, b'{"a": -0}') == ColumnBatch(
        ["a"], {"a": ["-0"]}, 1
    )
    assert decode_body(decode_json, b"[]") == ColumnBatch([], {}, 0)


@pytest.mark.parametrize("read_chars", [1, 7, 64])
def test_decode_json_parses_arrays_incrementally(monkeypatch, read_chars):
    monkeypatch.setattr(decoders, "JSON_READ_CHARS", read_chars)
    monkeypatch.setattr(decoders, "SHEET_RECORDS", 100)
    records = [
        {"n": n * 1.5, "text": '🙂"}, ' * (n % 9), "flag": None} for n in range(1_000)
    ]
    stream = io.BytesIO(body := json.dumps(records, indent=1).encode())
    batches = decode_json(stream)
    first_batch = next(batches)
    assert stream.tell() < len(body) / 2
    decoded = [
        record
        for batch in (first_batch, *batches)
        for record in pa.table(batch.columns).to_pylist()
    ]
    assert decoded == [record | {"n": str(record["n"])} for record in records]


def test_decode_parquet_casts_values_to_strings():
    table = pa.table(
        {
            "day": [date(2024, 1, 5), None],
            "code": pa.array([100, -1], pa.int32()),
            "cents": pa.array([Decimal("87.5"), Decimal(0)], pa.decimal128(12, 2)),
            "fine": pa.array([Decimal("1e-8"), None], pa.decimal128(12, 8)),
            "text": pa.array(["", "x"]).dictionary_encode(),
        }
    )
    assert decode_body(decode_parquet, parquet_body(table)).columns == {
        "day": ["2024-01-05", None],
        "code": ["100", "-1"],
        "cents": ["87.50", "0.00"],
        "fine": ["0.00000001", None],
        "text": ["", "x"],
    }


def test_unreadable_files_yield_no_rows_and_do_not_affect_valid_files(spark):
    valid_body = csv_body([make_claim(1)])
    unreadable_bodies = {
        "empty.csv": b"\n\n",
        "latin.csv": "status\nrefusé\n".encode("latin-1"),
        "packed.csv": gzip.compress(valid_body),
        "other.zip": valid_body,
        "cut.json": b'[{"claim_id": "A"}, {"claim',
        "more.json": b'{"claim_id": "A"} {"claim_id": "B"}',
        "mixed.json": b'[{"claim_id": "A"}, 7]',
        "nan.json": b'{"amount": NaN}',
        "half.json": b'{"claim_id": "\\ud800"}',
        "deep.json": b"[" * 200_000,
        "cut.parquet": parquet_body(pa.table({"claim_id": ["A"]}))[:-9],
    }
    uploads = [
        make_upload(n, key, body)
        for n, (key, body) in enumerate(
            {"sound.CSV": valid_body, **unreadable_bodies}.items()
        )
    ]
    opened = open_uploads(make_df(spark, "claim_uploads", uploads).coalesce(1))
    assert collect_sorted_rows(opened.rows, "file_id", "row_no", "amount") == [
        (0, 1, "310.40")
    ]
    assert collect_sorted_rows(opened.unreadable.dropna(), "object_key") == [
        (key,) for key in sorted(unreadable_bodies)
    ]


def test_missing_file_is_reported_but_storage_error_is_raised(tmp_path):
    def get_error_type(path):
        request = {
            "file_id": 1,
            "uri": path.as_uri(),
            "file_format": "csv",
            "begin": 0,
            "end": 9,
        }
        (batch,) = decoders.decode_files(
            [pa.RecordBatch.from_pylist([request])],
            pa.schema({"error_type": "str"}),
            [],
        )
        return batch["error_type"][0].as_py()

    assert get_error_type(tmp_path / "gone.csv") == "FileNotFoundError"
    with pytest.raises(decoders.StorageError):
        get_error_type(tmp_path)


def read_with_reference_parser(key: str, body: bytes) -> tuple[list[str], list[dict]]:
    """Return a file's header and records using a naive parser, to cross-check the production decoders."""
    suffix = key.lower().rpartition(".")[2]
    if suffix == "parquet":
        table = pq.read_table(io.BytesIO(body))
        records = [
            {name: None if v is None else str(v) for name, v in row.items()}
            for row in table.to_pylist()
        ]
        return table.column_names, records
    text = body.decode().removeprefix("\ufeff")
    if suffix == "json":
        quoted_json = re.sub(
            r'"(?:[^"\\]|\\.)*"|(-?\d[\d.eE+-]*|true|false)',
            lambda m: f'"{m[1]}"' if m[1] else m[0],
            text,
        )
        records = json.loads(
            f"[{quoted_json}]" if quoted_json.lstrip().startswith("{") else quoted_json
        )
        return list({name: None for record in records for name in record}), records
    if suffix not in ("csv", "txt"):
        raise ValueError(suffix)
    header, *lines = [
        [
            (quoted.replace('""', '"') or unquoted or None)
            for quoted, unquoted in CSV_FIELD_PATTERN.findall(row)
        ]
        for row in (f"{line}," for line in re.findall(r'(?:"[^"]*"|[^"\r\n])+', text))
    ]
    return header, [dict(reversed(list(zip(header, line)))) for line in lines]


@pytest.fixture(scope="module")
def opened(sample_dir):
    """Parse the sample uploads into file metadata and rows with the reference parser."""
    files, rows = [], []
    for upload in pq.read_table(table_path(sample_dir, "claim_uploads")).to_pylist():
        try:
            header, records = read_with_reference_parser(
                upload["object_key"], upload["body"]
            )
        except ValueError:
            header, records = None, []
        files.append(
            file(
                upload["upload_id"],
                **upload,
                size_bytes=len(upload["body"]),
                header_fields=header,
            )
        )
        rows += [
            record | {"file_id": upload["upload_id"], "row_no": n}
            for n, record in enumerate(records, 1)
        ]
    return files, rows


@pytest.fixture(scope="module")
def opened_dir(spark, opened, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("opened"), claim_files=opened[0], claim_rows=opened[1]
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    jobs = [
        intake.unreadable_uploads,
        intake.merge_upload_schemas,
        curation.upload_etl_job,
    ]
    return run_queries(
        spark, sample_dir, [*READERS, *jobs, streams.stream_validated_ingest]
    )


def test_readers_match_reference_parser(results, opened_dir):
    records = pa.concat_tables(results[reader] for reader in READERS)
    sql = f"SELECT file_id AS upload_id, row_no, {', '.join(CLAIM_FIELDS)} FROM claim_rows"
    assert_same_rows(records, run_sql(sql, opened_dir))


def test_unreadable_uploads_match_reference_parser(results, opened):
    unreadable_ids = sorted(
        file_info["file_id"]
        for file_info in opened[0]
        if file_info["header_fields"] is None
    )
    assert (
        unreadable_ids
        and sorted(
            results[intake.unreadable_uploads].drop_null()["upload_id"].to_pylist()
        )
        == unreadable_ids
    )


def test_merged_schema_reports_field_usage(spark, results, opened):
    files, rows = opened
    expected = []
    for name in sorted(
        {name for file_info in files for name in file_info["header_fields"] or []}
    ):
        arrival_times = [
            file_info["arrived_at"]
            for file_info in files
            if name in (file_info["header_fields"] or [])
        ]
        non_null_count = sum(row.get(name) is not None for row in rows)
        expected.append(
            (
                name,
                len(arrival_times),
                min(arrival_times),
                max(arrival_times),
                non_null_count,
                len(rows) - non_null_count,
            )
        )
    assert (
        collect_sorted_rows(spark.createDataFrame(results[intake.merge_upload_schemas]))
        == expected
    )


def test_schema_merge_is_case_sensitive(spark, tmp_path):
    bodies = {
        "a.csv": b"status,STATUS\nx,\n",
        "b.json": b'{"STATUS": 1}',
        "c.txt": b"z",
    }
    uploads = [
        make_upload(n, key, body) for n, (key, body) in enumerate(bodies.items())
    ]
    usage_df = intake.merge_upload_schemas(
        spark, write_tables(tmp_path, claim_uploads=uploads)
    )
    assert collect_sorted_rows(
        usage_df, "field_name", "uploads", "filled_records", "null_records"
    ) == [
        ("STATUS", 2, 1, 1),
        ("status", 1, 1, 1),
        ("z", 1, 0, 2),
    ]


def test_upload_etl_job_matches_claims_etl_job(results, opened_dir):
    sql = f"""
        WITH figures AS (
            SELECT file_id, input_records, output_records, coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount,
                count(*) FILTER (risk_score <> 'Low') AS raised_risk_records, quality_score
            FROM ({load_cross_check_sql("etl_run_metrics")}) LEFT JOIN ({load_cross_check_sql("claims_etl_job")}) USING (file_id)
            GROUP BY ALL
        )
        SELECT claim_files.file_id AS upload_id, 's3://' || bucket_name || '/' || object_key AS input_file,
            if(header_fields IS NULL, 'etl_job_failed', 'etl_job_completed') AS event_type, figures.* EXCLUDE (file_id)
        FROM claim_files LEFT JOIN figures ON figures.file_id = claim_files.file_id AND header_fields IS NOT NULL"""
    assert_same_rows(results[curation.upload_etl_job], run_sql(sql, opened_dir))


def test_streaming_ingest_matches_validated_ingest_job(results, opened_dir):
    sql = f"""
        SELECT gated.file_id AS upload_id, outcome, total_records, error_records, loaded_records, loaded_amount
        FROM ({load_cross_check_sql("validated_ingest_job")}) AS gated
        LEFT JOIN ({load_cross_check_sql("file_validation_job")}) AS reports
            ON reports.file_id = gated.file_id AND outcome <> 'SKIPPED'"""
    assert_same_rows(results[streams.stream_validated_ingest], run_sql(sql, opened_dir))
