"""Builders for small test input tables. All claims, people and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimwright import RunContext
from claimwright.fields import CLAIM_FIELDS
from claimwright.sources.tables import SCHEMAS, table_path

AS_OF = datetime(2024, 6, 1, tzinfo=UTC)
CONTEXT = RunContext(AS_OF, "test")
TODAY = CONTEXT.today


def ago(**duration: float) -> datetime:
    return AS_OF - timedelta(**duration)


def make_claim(row_no: int, file_id: int = 1, **changes) -> dict:
    """Build a valid raw claim record with a claim ID derived from its file ID and row number."""
    return {
        "file_id": file_id,
        "row_no": row_no,
        "loaded_at": ago(days=10),
        "claim_id": f"CLM{file_id % 1000:03d}{row_no % 10**7:07d}",
        "patient_id": "PAT000007",
        "provider_id": "PRV000003",
        "service_date": "2024-03-09",
        "diagnosis_code": "J45.20",
        "procedure_code": "00100",
        "amount": "310.40",
        "status": "approved",
    } | changes


def make_claims_with(field: str, values: list, file_id: int = 1) -> list[dict]:
    """Build one otherwise valid claim record for each value of the given field."""
    return [
        make_claim(row_no, file_id, **{field: value})
        for row_no, value in enumerate(values, 1)
    ]


def file(file_id: int, **changes) -> dict:
    """Build a file listing record that passes admission checks and has all required fields."""
    return {
        "file_id": file_id,
        "bucket_name": "clinic",
        "object_key": f"claims/lot-{file_id}.csv",
        "size_bytes": 2_048,
        "arrived_at": ago(days=10, minutes=5),
        "header_fields": list(CLAIM_FIELDS),
    } | changes


def header_without(*fields: str) -> list[str]:
    return [name for name in CLAIM_FIELDS if name not in fields]


def make_upload(upload_id: int, key: str, body: bytes, **changes) -> dict:
    arrived_at = ago(days=100) + timedelta(hours=upload_id)
    metadata = {
        "upload_id": upload_id,
        "bucket_name": "clinic",
        "object_key": key,
        "arrived_at": arrived_at,
    }
    return metadata | {"body": body} | changes


def csv_body(records: list[dict], header: list[str] = CLAIM_FIELDS) -> bytes:
    lines = [header, *([record[name] or "" for name in header] for record in records)]
    return "".join(",".join(line) + "\n" for line in lines).encode()


def parquet_body(table: pa.Table, **options) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, **options)
    return sink.getvalue().to_pybytes()


def make_s3_record(
    key: object = "claims/a.csv", size: object = 2_048, bucket: object = "clinic"
) -> dict:
    return {"s3": {"bucket": {"name": bucket}, "object": {"key": key, "size": size}}}


def make_notification(event_id: int, sent_at: datetime, *records: dict | None) -> dict:
    return {
        "event_id": event_id,
        "sent_at": sent_at,
        "payload": json.dumps({"Records": records}),
    }


def status(
    message_id: int,
    sent_at: datetime,
    run_id: str | None,
    state: str,
    key: str = "claims/a.csv",
) -> dict:
    event = {
        "event_type": "job_status_update",
        "glue_job_run_id": run_id,
        "status": state,
    }
    payload = json.dumps(event | {"input_file": key and f"s3://clinic/{key}"})
    return {
        "message_id": message_id,
        "sent_at": sent_at,
        "topic": "processing",
        "payload": payload,
    }


def make_log(log_id: int, message: str, ts: datetime = ago(hours=1), **changes) -> dict:
    source = {"deployment": "prod", "component": "etl"}
    return (
        {"log_id": log_id, "ts": ts, "received_at": ts, "message": message}
        | source
        | changes
    )


def make_metric_point(
    metric: str, dimension: str | None, ts: datetime, value: object, **changes
) -> dict:
    series = {"deployment": "prod", "metric": metric, "dimension": dimension}
    return (
        series
        | {
            "ts": ts,
            "received_at": ts,
            "metric_value": None if value is None else Decimal(value),
        }
        | changes
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table under `folder` and return the folder path."""
    for table_name, rows in tables.items():
        path = Path(table_path(folder, table_name))
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table_name, rows),
            path / f"part-{len(list(path.iterdir()))}.parquet",
        )
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    selected_df = df.select(*columns) if columns else df
    table = selected_df.orderBy(*range(1, len(selected_df.columns) + 1)).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_as_dict(df: DataFrame, key: str, value: str) -> dict:
    pairs = collect_sorted_rows(df, key, value)
    assert len(dict(pairs)) == len(pairs), f"{key} is not unique"
    return dict(pairs)


def stop(*_: object) -> None:
    """Raise an error. Patch this over a job step to simulate a failure at that step."""
    raise RuntimeError("stopped")
