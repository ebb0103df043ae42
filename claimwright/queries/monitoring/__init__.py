"""Monitoring queries for logs, metrics, alarms and run health."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimwright.context import RunContext
from claimwright.jobs.monitoring import run_alarm_evaluation, run_log_metrics
from claimwright.operators import alarms, logs, metrics, runs
from claimwright.plans.staging import work_folder
from claimwright.queries.common import DEFAULT_CONTEXT
from claimwright.sources.tables import read_table

# Default time range for sizing function resources.
SIZING_START = datetime(2024, 5, 25, 12, tzinfo=UTC)
SIZING_END = datetime(2024, 5, 31, tzinfo=UTC)


def recent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent error log lines."""
    return logs.recent_errors(read_table(spark, data_dir, "log_records"))


def errors_per_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count error lines per log source and five-minute bin."""
    return logs.errors_per_bin(read_table(spark, data_dir, "log_records"))


def duration_per_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, maximum and minimum invocation duration per function and five-minute bin."""
    return logs.duration_per_bin(read_table(spark, data_dir, "log_records"))


def volume_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate logged record counts by source and hour."""
    return logs.volume_per_hour(read_table(spark, data_dir, "log_records"))


def runtime_per_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, maximum and minimum logged run time per source and five-minute bin."""
    return logs.runtime_per_bin(read_table(spark, data_dir, "log_records"))


def duration_in_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = SIZING_START,
    end: datetime = SIZING_END,
) -> DataFrame:
    """Return each function's average and maximum duration and peak memory usage between ``start`` and ``end``."""
    return logs.duration_in_range(
        read_table(spark, data_dir, "log_records"), start, end
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group recurring errors by signature and report how frequent, widespread and new each one is."""
    return logs.error_signatures(read_table(spark, data_dir, "log_records"))


def log_metric_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the custom metric data point emitted by each log record, removing duplicates."""
    return logs.metric_points(read_table(spark, data_dir, "log_records")).distinct()


def log_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the three custom metrics from the logs and return their stored five-minute series."""
    return run_log_metrics(spark, data_dir, work_folder(spark, "log-metrics"))


def metric_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all metrics into dashboard time series."""
    return metrics.metric_rollup(read_table(spark, data_dir, "metric_points"))


def cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and monthly cost per deployment."""
    return metrics.cost_rollup(read_table(spark, data_dir, "metric_points"))


def metric_anomaly_bands(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Estimate the expected range per metric series and bin, and flag bins that fall outside it."""
    return metrics.anomaly_bands(
        read_table(spark, data_dir, "metric_points"), context.as_of
    )


def alarm_evaluation_job(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Evaluate the standard alarms and return the stored state per alarm and bin."""
    return run_alarm_evaluation(
        spark, data_dir, work_folder(spark, "alarms"), context
    ).drop("previous_state")


def alarm_incidents(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return each continuous period in the alarm state, with the errors logged during it."""
    states = alarms.evaluate_alarms(
        read_table(spark, data_dir, "metric_points"), context.as_of
    )
    return alarms.find_incidents(
        states, read_table(spark, data_dir, "log_records"), context.as_of
    )


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run failure rate and run durations per day."""
    return runs.run_health(runs.summarize_runs(_read_statuses(spark, data_dir)))


def end_to_end_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each file's latency from arrival to first successful run against the 24-hour SLA."""
    return _read_latencies(spark, data_dir).drop("size_bytes")


def retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files whose runs have all failed, and whether they have retries remaining."""
    return runs.retry_queue(_read_latencies(spark, data_dir))


def run_backlog(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return the hourly backlog of admitted files and bytes awaiting a successful run."""
    return runs.run_backlog(_read_latencies(spark, data_dir), context.as_of)


def _read_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.parse_status_messages(read_table(spark, data_dir, "topic_messages"))


def _read_latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.end_to_end_latency(
        read_table(spark, data_dir, "claim_files"), _read_statuses(spark, data_dir)
    )
