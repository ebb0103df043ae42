"""Classify error messages by alert level and next action, and route them to notification channels."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, explode, lit, lower, when

from claimwright.functions.logic import map_lookup
from claimwright.functions.times import utc_date
from claimwright.operators.events import ERROR_TOPIC
from claimwright.sources.payloads import extract_json_fields

# Notification channels by alert level, and next actions by error type.
CHANNELS_BY_LEVEL = {
    "critical": ["email", "sms", "pager"],
    "high": ["email", "sms"],
    "medium": ["email"],
    "low": ["email"],
}
DEFAULT_LEVEL = "high"
ACTIONS_BY_ERROR_TYPE = {
    "TimeoutError": "retry",
    "ThrottlingError": "retry",
    "ValidationError": "quarantine",
}
DEFAULT_ACTION = "alert"


def classify_errors(messages: DataFrame) -> DataFrame:
    """Assign an alert level and next action to each distinct error topic message, including unparsable ones."""
    error_messages = messages.filter(col("topic") == ERROR_TOPIC)
    parsed = extract_json_fields(
        error_messages, "payload", event_type="event_type", error_type="error_type"
    )
    severity = lower("severity")
    level = (
        when(col("event_type") == "etl_job_failed", "critical")
        .when(severity.isin(*CHANNELS_BY_LEVEL), severity)
        .otherwise(DEFAULT_LEVEL)
    )
    action = coalesce(
        map_lookup(ACTIONS_BY_ERROR_TYPE, col("error_type")), lit(DEFAULT_ACTION)
    )
    return parsed.select(
        "message_id",
        "sent_at",
        "event_type",
        "error_type",
        level.alias("alert_level"),
        action.alias("next_action"),
    ).distinct()


def route_errors(classified_errors: DataFrame) -> DataFrame:
    """Explode each classified error into one row per notification ``channel``."""
    return classified_errors.withColumn(
        "channel", explode(map_lookup(CHANNELS_BY_LEVEL, col("alert_level")))
    )


def daily_error_counts(classified_errors: DataFrame) -> DataFrame:
    """Count messages per UTC day and error type."""
    return classified_errors.groupBy(
        utc_date("sent_at").alias("error_date"), "error_type"
    ).agg(count("*").alias("errors"))
