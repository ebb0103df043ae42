"""Schemas and readers for the landing tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "claim_rows": """
        file_id bigint, row_no bigint, loaded_at timestamp,
        claim_id string, patient_id string, provider_id string, service_date string,
        diagnosis_code string, procedure_code string, amount string, status string,
        payer_code string, replaces_claim_id string, note string""",
    "claim_files": """
        file_id bigint, bucket_name string, object_key string, size_bytes bigint,
        arrived_at timestamp, header_fields array<string>""",
    "claim_uploads": """
        upload_id bigint, bucket_name string, object_key string, arrived_at timestamp, body binary""",
    "arrival_events": "event_id bigint, sent_at timestamp, payload string",
    "validation_requests": "request_id bigint, sent_at timestamp, payload string",
    "topic_messages": "message_id bigint, sent_at timestamp, topic string, severity string, payload string",
    "log_records": """
        log_id bigint, ts timestamp, received_at timestamp, deployment string, component string,
        invocation string, record_type string, message string,
        duration_ms bigint, memory_mb bigint, max_memory_mb bigint""",
    "metric_points": """
        deployment string, metric string, dimension string, ts timestamp, received_at timestamp,
        metric_value decimal(18,2)""",
    "provider_feed": """
        change_id bigint, received_at timestamp, provider_id string, effective_date date,
        specialty string, region_code string, in_network boolean""",
    "patient_feed": """
        record_id bigint, received_at timestamp, patient_id string, plan_code string,
        cover_start date, cover_end date, prior_patient_id string, erase_requested boolean""",
}


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's folder as a stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(folder, name))
