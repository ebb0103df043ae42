"""Queries that replay each streaming job's full stored input in batches, stopping the job after each batch."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimwright.context import RunContext
from claimwright.fields import CLAIM_FIELDS, ROW_KEY, SERVICE_MONTH
from claimwright.operators.totals import patient_aggregates, provider_aggregates
from claimwright.plans.staging import work_folder
from claimwright.queries.common import DEFAULT_CONTEXT
from claimwright.sources.tables import read_table
from claimwright.streaming.claims import ClaimUpsert, DailySummary, PatientRisk
from claimwright.streaming.dashboards import LogDashboard, MetricDashboard
from claimwright.streaming.ingest import ClaimsIngest, ValidatedIngest
from claimwright.streaming.monitoring import ALLOWED_LATENESS, AlarmMonitor, LogMetrics
from claimwright.streaming.replay import replay
from claimwright.streaming.runs import ArrivalTrigger, RunStatus, UnstartedArrivals


def stream_claims_ingest(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Curate each admitted file on arrival and return the resulting claims table."""
    read_rows = partial(read_table, spark, data_dir, "claim_rows")
    return replay(
        ClaimsIngest(spark, work_folder(spark, "claims-ingest"), context, read_rows),
        data_dir,
    ).select(
        *ROW_KEY,
        *CLAIM_FIELDS,
        "source_file",
        *SERVICE_MONTH,
        "diagnosis_category",
        "amount_category",
        *provider_aggregates(),
        *patient_aggregates(),
        "risk_score",
    )


def stream_validated_ingest(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Parse and validate each upload on arrival and return its outcome."""
    return replay(
        ValidatedIngest(spark, work_folder(spark, "validated-ingest"), context),
        data_dir,
    )


def stream_arrival_trigger(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return the trigger manifest, with exactly one run per file in the arrival events."""
    return replay(
        ArrivalTrigger(spark, work_folder(spark, "arrival-trigger"), context), data_dir
    )


def stream_log_metrics(
    spark: SparkSession,
    data_dir: str,
    context: RunContext = DEFAULT_CONTEXT,
    allowed_delay: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Return log-derived metrics in five-minute bins, excluding late records."""
    return replay(
        LogMetrics(spark, work_folder(spark, "log-metrics"), context, allowed_delay),
        data_dir,
    )


def stream_log_dashboard(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return error counts, invocation durations, volumes and run times, one row per log source, bin and metric."""
    return replay(
        LogDashboard(spark, work_folder(spark, "log-dashboard"), context), data_dir
    )


def stream_metric_dashboard(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Roll up all metrics into dashboard time series."""
    return replay(
        MetricDashboard(spark, work_folder(spark, "metric-dashboard"), context),
        data_dir,
    )


def stream_alarm_transitions(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return all state transitions of the standard alarms up to the reporting time."""
    job = AlarmMonitor(
        spark, work_folder(spark, "alarm-monitor"), context, until=context.as_of
    )
    replay(job, data_dir)
    job.evaluate_until(context.as_of)
    return job.result()


def stream_run_status(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return the status of each run."""
    return replay(RunStatus(spark, work_folder(spark, "run-status"), context), data_dir)


def stream_unstarted_arrivals(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return admitted arrivals whose run did not start in time."""
    return replay(
        UnstartedArrivals(spark, work_folder(spark, "unstarted-arrivals"), context),
        data_dir,
    )


def stream_claim_upsert(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Upsert claims and return the current version of each."""
    return replay(
        ClaimUpsert(spark, work_folder(spark, "claim-upsert"), context), data_dir
    )


def stream_patient_risk(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return each patient's risk tier based on their current claims."""
    return replay(
        PatientRisk(spark, work_folder(spark, "patient-risk"), context), data_dir
    )


def stream_daily_summary(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Summarize claims by service date and diagnosis category."""
    return replay(
        DailySummary(spark, work_folder(spark, "daily-summary"), context), data_dir
    )
