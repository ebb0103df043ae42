"""Tests for the folder source. All input files are synthetic, and some are deliberately corrupted."""

from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, substring_index, to_json

from claimwright.jobs.etl import run_folder_etl
from claimwright.jobs.validation import run_folder_validation
from claimwright.sources.avro import AVRO_SOURCE
from claimwright.sources.folders import open_folder
from tests.builders import (
    CONTEXT,
    make_claim,
    csv_body,
    parquet_body,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows


def extract_file_name(column):
    return substring_index(column, "/", -1).alias("name")


def records_by_file_name(source):
    joined_df = source.rows.join(
        source.files.select("file_id", extract_file_name("object_key")), "file_id"
    )
    return joined_df.withColumn("extra_fields", to_json("extra_fields"))


def make_avro_bytes(spark, output_dir, table):
    spark.createDataFrame(table).coalesce(1).write.format(AVRO_SOURCE).save(
        str(output_dir)
    )
    return next(output_dir.glob("*.avro")).read_bytes()


@pytest.fixture
def folder(tmp_path):
    claims = [make_claim(n) for n in range(1, 1_501)]
    typed_table = pa.table(
        {
            "amount": [Decimal(n).scaleb(-2) for n in range(1, 3_001)],
            "STATUS": ["x"] * 3_000,
        }
    )
    file_contents = {
        "plain.csv": csv_body(claims),
        "deep/re ordered [1]+ü.TXT": b"\xef\xbb\xbf"
        + csv_body(claims[:3], ["status", "amount", "claim_id"]),
        "quoted.csv": b'claim_id,note,Extra\r\n\r\nA,"two\nlines, ""quoted""",\\\r\nB\r\n"",,x,surplus\r\n',
        "header.csv": b"claim_id\n",
        "latin.csv": "status\nrefusé\n".encode("latin-1"),
        "no thing.csv": b"",
        "typed.parquet": parquet_body(typed_table, row_group_size=500),
        "cut.parquet": parquet_body(typed_table)[:-9],
        "one.json": b'{"claim_id": "J", "amount": 87.50}',
        "notes.md": b"hello",
    }
    (tmp_path / "in" / "deep").mkdir(parents=True)
    for name, content in file_contents.items():
        (tmp_path / "in" / name).write_bytes(content)
    return str(tmp_path / "in")


def test_split_read_matches_whole_file_read(spark, folder):
    unsplit_source = open_folder(spark, folder)
    split_source = open_folder(spark, folder, split_bytes=2_000)

    assert_same_rows(
        records_by_file_name(split_source), records_by_file_name(unsplit_source)
    )
    assert collect_sorted_rows(
        split_source.files, "object_key", "header_fields"
    ) == collect_sorted_rows(unsplit_source.files, "object_key", "header_fields")
    assert collect_sorted_rows(
        split_source.unreadable.select(extract_file_name("object_key"))
    ) == [
        ("cut.parquet",),
        ("latin.csv",),
        ("no thing.csv",),
        ("notes.md",),
    ]
    plain_csv_df = records_by_file_name(split_source).filter(col("name") == "plain.csv")
    assert collect_sorted_rows(plain_csv_df, "row_no", "claim_id") == [
        (n, make_claim(n)["claim_id"]) for n in range(1, 1_501)
    ]


@pytest.mark.parametrize("split_bytes", [9, 1 << 30])
def test_parsing_is_independent_of_split_size(spark, tmp_path, split_bytes):
    valid_parquet = parquet_body(
        pa.table({"status": ["a", "b"], "STATUS": ["x", "y"]}), row_group_size=1
    )
    second_page_offset = (
        pq.ParquetFile(pa.BufferReader(valid_parquet))
        .metadata.row_group(1)
        .column(0)
        .data_page_offset
    )
    file_contents = {
        "cased.parquet": valid_parquet,
        "corrupt.parquet": valid_parquet[:second_page_offset]
        + b"\xff" * 12
        + valid_parquet[second_page_offset + 12 :],
        "returns.csv": b'status\na\rb\n   \n\n5" disk\nlast',
        "breaks.csv": b'status\n"a long\nquoted\nvalue"\nnext\n',
        "late-damage.csv": b"status\n" + b"fine\n" * 9 + b"\xff\n",
        "array.json": b'[{"status": 1.50}, {"status": "z"}]',
    }
    for name, content in file_contents.items():
        (tmp_path / name).write_bytes(content)
    source = open_folder(spark, str(tmp_path), split_bytes)
    statuses_by_file = {
        "array.json": ["1.50", "z"],
        "breaks.csv": ["a long\nquoted\nvalue", "next"],
        "cased.parquet": ["a", "b"],
        "returns.csv": ["a\rb", "   ", '5" disk', "last"],
    }
    expected = [
        (name, *record)
        for name, values in statuses_by_file.items()
        for record in enumerate(values, 1)
    ]
    assert (
        collect_sorted_rows(records_by_file_name(source), "name", "row_no", "status")
        == expected
    )
    assert collect_sorted_rows(
        source.unreadable.select(extract_file_name("object_key"))
    ) == [("corrupt.parquet",), ("late-damage.csv",)]


def test_reads_each_avro_file_with_its_own_schema(spark, tmp_path):
    string_table = pa.table(
        {"claim_id": ["A", None, ""], "amount": ["abc", " 1", None]}
    )
    record = {
        "amount": Decimal("87.50"),
        "service_date": date(2024, 1, 5),
        "procedure_code": 100,
        "x": 1,
    }
    typed_table = pa.Table.from_pylist([record])
    file_contents = {
        name: make_avro_bytes(spark, tmp_path / name, table)
        for name, table in {"text": string_table, "typed": typed_table}.items()
    }
    file_contents |= {
        "again": file_contents["text"],
        "cut": file_contents["text"][:-5],
        "junk": b"not a container",
    }
    (tmp_path / "in").mkdir()
    for name, content in file_contents.items():
        (tmp_path / "in" / f"{name}.avro").write_bytes(content)

    source = open_folder(spark, str(tmp_path / "in"))
    expected_string_rows = [(1, "A", "abc"), (2, None, " 1"), (3, "", None)]
    columns = (
        "name",
        "row_no",
        "claim_id",
        "amount",
        "service_date",
        "procedure_code",
        "extra_fields",
    )
    assert collect_sorted_rows(records_by_file_name(source), *columns) == [
        *(
            (name, *record, None, None, None)
            for name in ("again.avro", "text.avro")
            for record in expected_string_rows
        ),
        ("typed.avro", 1, None, "87.50", "2024-01-05", "100", '{"x":"1"}'),
    ]
    assert collect_sorted_rows(
        source.unreadable.select(extract_file_name("object_key"))
    ) == [("cut.avro",), ("junk.avro",)]


def test_etl_and_validation_jobs_read_directly_from_folder(spark, folder, out):
    outputs = run_folder_etl(spark, folder, out, CONTEXT)
    assert collect_sorted_rows(outputs.claims.groupBy("source_file").count()) == [
        (f"file:{folder}/plain.csv", 1_500)
    ]
    assert collect_sorted_rows(outputs.report.groupBy("event_type").count()) == [
        ("etl_job_completed", 6),
        ("etl_job_failed", 4),
    ]

    reports_df = run_folder_validation(spark, folder, out, CONTEXT)
    valid_files_df = reports_df.filter("validation_results.is_valid").select(
        extract_file_name("report_metadata.file_path")
    )
    assert (reports_df.count(), collect_sorted_rows(valid_files_df)) == (
        6,
        [("plain.csv",)],
    )
