"""Monitoring jobs that extract metrics from logs and evaluate alarms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from claimwright.context import RunContext
from claimwright.jobs.outputs import record_events
from claimwright.operators import logs
from claimwright.operators.alarms import (
    STANDARD_ALARMS,
    Alarm,
    alert_events,
    evaluate_alarms,
)
from claimwright.sinks.files import write_table
from claimwright.sources.tables import read_table


def run_log_metrics(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Extract metric points from logs, and overwrite the metric point and five-minute series tables."""
    points = logs.metric_points(read_table(spark, input_dir, "log_records")).distinct()
    stored_points = write_table(points, f"{output_dir}/log_metric_points")
    return write_table(
        logs.aggregate_metric_series(stored_points), f"{output_dir}/log_metric_series"
    )


def run_alarm_evaluation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    context: RunContext,
    alarms: Sequence[Alarm] = STANDARD_ALARMS,
) -> DataFrame:
    """Write each alarm's state per time bin, and record an alert for each new transition to ALARM."""
    points = read_table(spark, input_dir, "metric_points")
    states = write_table(
        evaluate_alarms(points, context.as_of, alarms), f"{output_dir}/alarm_states"
    )
    record_events(output_dir, alert_events(states, context.environment))
    return states
