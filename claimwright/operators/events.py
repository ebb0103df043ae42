"""Build the status, validation and error events that jobs record. This module does not publish them.

All events share one schema. ``event_key`` is an idempotency key that identifies what an event
reports, so an event table can deduplicate repeated writes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    sha2,
    struct,
    to_json,
    unix_micros,
    when,
)

from claimwright.context import RunContext
from claimwright.functions.identifiers import job_id, object_uri
from claimwright.functions.logic import map_lookup, alias_columns
from claimwright.functions.times import format_iso_timestamp
from claimwright.operators.curation import file_run_id
from claimwright.operators.intake import STARTED

PROCESSING_TOPIC = "processing"
ERROR_TOPIC = "errors"

# The status update payload field that uniquely identifies a run attempt.
RUN_ID_FIELD = "glue_job_run_id"

EVENT_SCHEMA = "event_key string, event_type string, topic string, severity string, sent_at timestamp, payload string"

# Maps each event type to its topic and severity.
ROUTES = {
    "job_status_update": (PROCESSING_TOPIC, None),
    "validation_success": (PROCESSING_TOPIC, None),
    "etl_job_completed": (PROCESSING_TOPIC, None),
    "analytics_ready": (PROCESSING_TOPIC, None),
    "validation_failure": (ERROR_TOPIC, "medium"),
    "etl_job_failed": (ERROR_TOPIC, "high"),
    "alarm": (ERROR_TOPIC, "high"),
    "alarm_retracted": (ERROR_TOPIC, "low"),
    "error": (ERROR_TOPIC, "high"),
}

ARRIVAL_ERRORS = {
    "no_records": "The notification holds no records",
    "bad_record": "The record lacks a bucket, a key or a size",
}


def route_columns(event_type: Column) -> list[Column]:
    """Return the ``event_type`` column with its corresponding ``topic`` and ``severity``."""
    topics, severities = (
        {name: route[index] for name, route in ROUTES.items()} for index in (0, 1)
    )
    return alias_columns(
        {
            "event_type": event_type,
            "topic": map_lookup(topics, event_type),
            "severity": map_lookup(severities, event_type),
        }
    )


def to_events(
    df: DataFrame,
    event_type: Column | str,
    key_cols: Sequence[Column | str],
    sent_at: Column,
    environment: str,
    payload_cols: Sequence[Column | str],
) -> DataFrame:
    """Build one event per row, keyed by its type and ``key_cols``, with ``payload_cols`` in the JSON payload."""
    type_col = lit(event_type) if isinstance(event_type, str) else event_type
    payload = struct(
        type_col.alias("event_type"),
        *payload_cols,
        format_iso_timestamp(sent_at).alias("timestamp"),
        lit(environment).alias("environment"),
    )
    return df.select(
        sha2(to_json(struct(type_col.alias("event_type"), *key_cols)), 256).alias(
            "event_key"
        ),
        *route_columns(type_col),
        sent_at.alias("sent_at"),
        to_json(payload).alias("payload"),
    )


def status_updates(
    objects: DataFrame,
    status: str,
    key_cols: Sequence[str],
    sent_at: Column,
    environment: str,
) -> DataFrame:
    """Build a status update event for each object's job run."""
    status_col = lit(status).alias("status")
    payload_cols = [
        job_id(sent_at, col("object_key")).alias("job_id"),
        concat(lit("jr_"), sha2(to_json(struct(*key_cols)), 256)).alias(RUN_ID_FIELD),
        status_col,
        object_uri().alias("input_file"),
        col("size_bytes").alias("file_size"),
    ]
    return to_events(
        objects,
        "job_status_update",
        [*key_cols, status_col],
        sent_at,
        environment,
        payload_cols,
    )


def run_started(runs: DataFrame, environment: str) -> DataFrame:
    """Build a status update event for each planned run that starts."""
    started = runs.filter(col("outcome") == STARTED)
    return status_updates(
        started, STARTED, ["event_id", "record_no"], col("sent_at"), environment
    )


def arrival_errors(arrivals: DataFrame, environment: str) -> DataFrame:
    """Build an error event for each malformed notification or record."""
    malformed = arrivals.filter(col("problem").isNotNull()).withColumns(
        {
            "error_type": lit("MalformedNotification"),
            "error_message": map_lookup(ARRIVAL_ERRORS, col("problem")),
        }
    )
    return errors(
        malformed,
        "file_processing",
        ["event_id", "record_no"],
        col("sent_at"),
        environment,
    )


def file_outcomes(
    reports: DataFrame, files: DataFrame, context: RunContext
) -> DataFrame:
    """Build a validation event from each file's report, or an error event if the file has no header."""
    defaults = {
        "error_type": "UnreadableFile",
        "error_message": "The file could not be opened",
    }
    unreadable = files.filter(col("header_fields").isNull()).withColumns(
        {
            name: lit(value)
            for name, value in defaults.items()
            if name not in files.columns
        }
    )
    as_of = lit(context.as_of)
    return validation_outcomes(
        reports, ["file_id"], as_of, context.environment
    ).unionByName(
        errors(
            unreadable,
            "data_validation",
            ["file_id", "bucket_name", "object_key"],
            as_of,
            context.environment,
        )
    )


def errors(
    failures: DataFrame,
    stage: str,
    key_cols: Sequence[str],
    sent_at: Column,
    environment: str,
) -> DataFrame:
    """Build an error event from each row's ``error_type`` and ``error_message``."""
    context = struct(lit(stage).alias("context"), *key_cols).alias("context")
    return to_events(
        failures,
        "error",
        [context],
        sent_at,
        environment,
        ["error_message", "error_type", context],
    )


def validation_outcomes(
    reports: DataFrame, key_cols: Sequence[str], sent_at: Column, environment: str
) -> DataFrame:
    """Build a success or failure event for each validation report; failures include recommendations."""
    is_valid = col("validation_results.is_valid")
    payload_cols = [
        *key_cols,
        "report_metadata.report_id",
        "report_metadata.file_path",
        "report_key",
        "validation_results.summary",
        when(~is_valid, col("recommendations")).alias("recommendations"),
    ]
    event_type = when(is_valid, "validation_success").otherwise("validation_failure")
    return to_events(reports, event_type, key_cols, sent_at, environment, payload_cols)


def etl_completed(metrics: DataFrame, context: RunContext) -> DataFrame:
    """Build a completion event for each curated file, with all of its ``metrics`` columns in the payload."""
    payload_cols = [
        file_run_id(context).alias("job_run_id"),
        struct(*metrics.columns).alias("metrics"),
    ]
    return _etl_events(metrics, "etl_job_completed", ["file_id"], payload_cols, context)


def etl_failed(failures: DataFrame, context: RunContext) -> DataFrame:
    """Build a failure event from each row's ``file_id``, ``input_file``, ``error_type`` and ``error_message``."""
    payload_cols = [
        file_run_id(context).alias("job_run_id"),
        "error_message",
        "error_type",
        "input_file",
    ]
    return _etl_events(
        failures, "etl_job_failed", ["file_id", "error_type"], payload_cols, context
    )


def _etl_events(
    df: DataFrame,
    event_type: str,
    key_cols: list[str],
    payload_cols: list[Column | str],
    context: RunContext,
) -> DataFrame:
    as_of = lit(context.as_of)
    run_key_cols = [*key_cols, "input_file", unix_micros(as_of).alias("as_of")]
    return to_events(
        df, event_type, run_key_cols, as_of, context.environment, payload_cols
    )
