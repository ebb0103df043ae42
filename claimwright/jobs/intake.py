"""Jobs that process file arrival notifications, raw uploads and error messages."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from claimwright.context import RunContext
from claimwright.jobs.outputs import record_events
from claimwright.operators import events, routing
from claimwright.operators.headers import field_usage
from claimwright.operators.intake import STARTED, flatten_arrivals, plan_runs
from claimwright.plans.staging import materialize, run_together
from claimwright.sinks.files import write_table
from claimwright.sources.tables import read_table
from claimwright.sources.uploads import Deliveries, open_uploads

_log = logging.getLogger(__name__)


def run_arrival_trigger(
    spark: SparkSession, input_dir: str, output_dir: str, context: RunContext
) -> DataFrame:
    """Build a run manifest from storage notifications, and emit events for started runs and malformed records."""
    arrivals = flatten_arrivals(
        read_table(spark, input_dir, "arrival_events").distinct()
    )
    manifest = write_table(plan_runs(arrivals), f"{output_dir}/run_manifest")
    event_dfs = [
        build(manifest, context.environment)
        for build in (events.run_started, events.arrival_errors)
    ]
    totals = manifest.agg(
        count("*").alias("records"),
        count_if(col("outcome") == STARTED).alias("runs_started"),
    )
    _, summary = run_together(
        spark,
        partial(record_events, output_dir, *event_dfs),
        partial(write_table, totals, f"{output_dir}/trigger_summary"),
    )
    _log.info("Started %d runs", summary.first().runs_started)
    return manifest


def run_schema_merge(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Merge uploads of all formats and schemas into one table, and report field usage."""
    deliveries = open_uploads(read_table(spark, input_dir, "claim_uploads"))
    usage, *_ = run_together(
        spark,
        partial(
            write_table,
            field_usage(deliveries.files, deliveries.rows),
            f"{output_dir}/field_usage",
        ),
        partial(write_table, deliveries.rows, f"{output_dir}/combined_records"),
        partial(report_unreadable, deliveries, output_dir),
    )
    return usage


def report_unreadable(deliveries: Deliveries, output_dir: str) -> DataFrame:
    """Write a table of unreadable files and their errors."""
    return write_table(deliveries.unreadable, f"{output_dir}/unreadable_files")


def run_error_routing(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Classify error topic messages, route them to each channel's outbox and count errors per day."""
    classified_errors = materialize(
        routing.classify_errors(read_table(spark, input_dir, "topic_messages"))
    )
    outbox, _ = run_together(
        spark,
        partial(
            write_table, routing.route_errors(classified_errors), f"{output_dir}/outbox"
        ),
        partial(
            write_table,
            routing.daily_error_counts(classified_errors),
            f"{output_dir}/daily_error_counts",
        ),
    )
    return outbox
