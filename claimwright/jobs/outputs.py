"""Output paths and event table helpers shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.operators.events import EVENT_SCHEMA
from claimwright.operators.summaries import monthly_summary, provider_monthly_summary
from claimwright.plans.staging import union_all
from claimwright.sinks.files import append_new_keys, read_table_or_empty

CLAIMS = "processed/claims"
UNDATED_CLAIMS = "processed/undated_claims"
MONTHLY_SUMMARY = "processed/monthly_aggregations"
REPORTS = "validation-reports"
QUARANTINE = "quarantine"
QUARANTINED_FILES = "quarantined_files"
EVENTS = "events"

# Maps the path of each claims summary table to the operator that computes it.
SUMMARIES = {
    MONTHLY_SUMMARY: monthly_summary,
    "processed/provider_aggregations": provider_monthly_summary,
}


def record_events(output_dir: str, *events: DataFrame) -> None:
    """Append events to the event table, skipping any whose ``event_key`` already exists."""
    append_new_keys(union_all(events), f"{output_dir}/{EVENTS}", ["event_key"])


def read_events(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all events recorded in ``output_dir``."""
    return read_table_or_empty(spark, f"{output_dir}/{EVENTS}", EVENT_SCHEMA)
