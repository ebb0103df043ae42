"""Intake queries over arrival notifications, validation requests, storage listings and raw uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimwright.context import RunContext
from claimwright.fields import CLAIM_FIELDS
from claimwright.jobs.intake import (
    report_unreadable,
    run_arrival_trigger,
    run_error_routing,
    run_schema_merge,
)
from claimwright.operators import headers, intake
from claimwright.plans.staging import work_folder
from claimwright.queries.common import DEFAULT_CONTEXT
from claimwright.sources.tables import read_table
from claimwright.sources.uploads import file_format, open_uploads


def flatten_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten arrival events to one row per object, retaining malformed events and records."""
    return intake.flatten_arrivals(
        read_table(spark, data_dir, "arrival_events").distinct()
    )


def admit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each listed file is admitted for processing, with any rejection reason."""
    admission_results = intake.check_file_admission(
        read_table(spark, data_dir, "claim_files")
    )
    return admission_results.select("file_id", "admitted", "reject_reason", "watched")


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return admitted files with a mismatch between the storage listing and arrival notifications."""
    arrivals = intake.flatten_arrivals(read_table(spark, data_dir, "arrival_events"))
    return intake.reconcile_arrivals(
        read_table(spark, data_dir, "claim_files"), arrivals
    )


def resolve_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each validation request to a bucket and object key."""
    return intake.resolve_requests(
        read_table(spark, data_dir, "validation_requests")
    ).drop("sent_at")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each sender's consecutive files and flag breaking changes."""
    return headers.header_drift(read_table(spark, data_dir, "claim_files"))


def arrival_trigger_job(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Run the arrival trigger and return its manifest, with the outcome for each object in the events."""
    return run_arrival_trigger(
        spark, data_dir, work_folder(spark, "trigger"), context
    ).select(
        "event_id",
        "record_no",
        "outcome",
        "input_file",
        "output_bucket",
        "file_size",
        "target_partitions",
        "job_id",
    )


def error_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages from the error topic and return the outbox, with one row per message and channel."""
    outbox = run_error_routing(spark, data_dir, work_folder(spark, "error-routing"))
    return outbox.select(
        "message_id",
        "channel",
        "event_type",
        "error_type",
        "alert_level",
        "next_action",
    )


def read_csv_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all CSV and text uploads using each file's own header, preserving raw values."""
    return _read_uploads(spark, data_dir, "csv")


def read_json_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all JSON uploads, preserving the original formatting of numbers."""
    return _read_uploads(spark, data_dir, "json")


def read_parquet_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all Parquet uploads as strings, regardless of each file's column types."""
    return _read_uploads(spark, data_dir, "parquet")


def unreadable_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable uploads with their error type and message."""
    deliveries = open_uploads(read_table(spark, data_dir, "claim_uploads"))
    return deliveries.unreadable.withColumnRenamed("file_id", "upload_id")


def merge_upload_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uploads into one table and return a usage summary for each field name."""
    return run_schema_merge(spark, data_dir, work_folder(spark, "schema-merge"))


def _read_uploads(spark: SparkSession, data_dir: str, wanted_format: str) -> DataFrame:
    uploads = read_table(spark, data_dir, "claim_uploads").filter(
        file_format("object_key") == wanted_format
    )
    deliveries = open_uploads(uploads)
    report_unreadable(deliveries, work_folder(spark, f"{wanted_format}-uploads"))
    return deliveries.rows.select(
        col("file_id").alias("upload_id"), "row_no", *CLAIM_FIELDS
    )
