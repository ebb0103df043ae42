"""Summaries, rankings, duplicates, estimates and samples of claims."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.context import RunContext
from claimwright.fields import ROW_KEY
from claimwright.operators import (
    distributions,
    duplicates,
    similar_files,
    summaries,
    totals,
)
from claimwright.plans.staging import work_folder
from claimwright.queries.common import DEFAULT_CONTEXT, read_claims, read_current_claims
from claimwright.sinks.files import write_table


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims, spend, patients and providers by service date and diagnosis category."""
    return summaries.daily_summary(read_claims(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims and patient counts by month and diagnosis category."""
    return summaries.monthly_summary(read_claims(spark, data_dir))


def provider_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize claims, spend, patients and distinct diagnoses by provider and month."""
    return summaries.provider_monthly_summary(read_claims(spark, data_dir))


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spend, patients and denials for current claims by period and category, with subtotals."""
    fields = ("patient_id", "service_date", "diagnosis_code", "amount", "status")
    return summaries.spend_rollup(read_current_claims(spark, data_dir, *fields))


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten providers by current claim totals per quarter and diagnosis category."""
    fields = ("provider_id", "service_date", "diagnosis_code", "amount")
    return summaries.top_providers(read_current_claims(spark, data_dir, *fields))


def rolling_patient_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's risk tier over a trailing 90-day window of current claims."""
    return totals.rolling_patient_risk(
        read_current_claims(spark, data_dir, "patient_id", "service_date", "amount")
    )


def open_claim_aging(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Summarize each provider's open claims by age."""
    current_claims = read_current_claims(
        spark, data_dir, "provider_id", "service_date", "amount", "status"
    )
    return summaries.open_claim_aging(current_claims, context.today)


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim ids that occur in multiple files and classify them as copies, updates or conflicts."""
    return duplicates.cross_file_duplicates(read_claims(spark, data_dir))


def duplicate_billing_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services that were billed under multiple claim ids."""
    return duplicates.duplicate_billing_suspects(read_claims(spark, data_dir)).drop(
        "provider_id"
    )


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of files that share at least 80% of their claim ids."""
    return similar_files.near_duplicate_files(read_claims(spark, data_dir))


def procedure_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find claim amounts that are outliers for their procedure."""
    return distributions.amount_outliers(
        read_claims(spark, data_dir).select(*ROW_KEY, "procedure_code", "amount")
    )


def approx_unique_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct patients per month, quarter and year from daily sketches written to ``output_dir``."""
    sketches = distributions.daily_patient_sketches(read_claims(spark, data_dir))
    path = f"{output_dir or work_folder(spark, 'sketches')}/patient_sketches"
    return distributions.estimate_unique_patients(write_table(sketches, path))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of amounts per year and diagnosis category."""
    return distributions.amount_quantiles(read_claims(spark, data_dir))


def frequent_code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnosis and procedure code pairs that make up at least 0.1% of claims."""
    pairs = distributions.frequent_code_pairs(read_claims(spark, data_dir))
    return pairs.withColumnRenamed("claim_count", "approx_claims")


def audit_sample(
    spark: SparkSession, data_dir: str, salt: str = "audit-1"
) -> DataFrame:
    """Return a reproducible 1% sample of current claims, stratified by diagnosis category and amount band."""
    return distributions.audit_sample(
        read_current_claims(spark, data_dir, "diagnosis_code", "amount"), salt
    )
