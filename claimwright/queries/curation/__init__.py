"""Queries that clean, enrich and store claims."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, trunc

from claimwright.context import RunContext
from claimwright.fields import CLAIM_FIELDS, ROW_KEY, SERVICE_MONTH
from claimwright.functions.times import utc_date
from claimwright.jobs import etl, maintenance
from claimwright.jobs.incremental import run_incremental_etl
from claimwright.jobs.post_processing import run_post_processing
from claimwright.jobs.warehouse import run_warehouse_load
from claimwright.operators import enrichment, totals, versions
from claimwright.plans.staging import work_folder
from claimwright.queries.common import DEFAULT_CONTEXT, DEFAULT_CUTOVER, read_claims
from claimwright.sources.tables import read_table


def clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim records after type casting, filtering and standardization."""
    return read_claims(spark, data_dir).select(*ROW_KEY, *CLAIM_FIELDS)


def rejected_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records rejected during cleaning, with their raw values and rejection reason."""
    return etl.run_reject_export(spark, data_dir, work_folder(spark, "rejects"))


def enrich_claims(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Enrich clean claims with calendar fields, days since service, and diagnosis and amount categories."""
    return enrichment.enrich_claims(
        clean_claims(spark, data_dir), context.today
    ).select(
        *ROW_KEY,
        "service_date",
        "diagnosis_code",
        "amount",
        *SERVICE_MONTH,
        "service_quarter",
        "days_since_service",
        "diagnosis_category",
        "amount_category",
    )


def provider_claim_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean claim with its provider's claim count and total and average amount across all files."""
    claims = read_claims(spark, data_dir).select(*ROW_KEY, "provider_id", "amount")
    return totals.add_provider_stats(claims).select(
        *claims.columns, *totals.provider_aggregates(), "provider_avg_amount"
    )


def patient_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each patient a risk tier based on claim count and spend across all files."""
    return totals.patient_risk_tiers(read_claims(spark, data_dir))


def dedupe_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by claim ID, returning the first record and the number of copies."""
    return versions.get_first_versions(
        read_claims(spark, data_dir), *CLAIM_FIELDS
    ).drop("loaded_at")


def claim_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each claim's status history, with the validity period of each status."""
    return versions.build_status_history(read_claims(spark, data_dir))


def claim_replacement_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each corrected claim back to the originally billed claim."""
    return versions.resolve_replacement_chains(read_claims(spark, data_dir))


def claims_etl_job(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Run the main ETL job and return the claims table it wrote."""
    return etl.run_claims_etl(
        spark, data_dir, work_folder(spark, "claims-etl"), context
    ).claims


def upload_etl_job(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Run the main ETL job on raw uploads and return the outcome and metrics for each upload."""
    return etl.run_upload_etl(
        spark, data_dir, work_folder(spark, "upload-etl"), context
    ).report.select(
        col("file_id").alias("upload_id"),
        "input_file",
        "event_type",
        "input_records",
        "output_records",
        "total_amount",
        "raised_risk_records",
        "quality_score",
    )


def curate_partial_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate files that lack required fields, skipping the steps that depend on those fields."""
    return etl.run_partial_file_etl(
        spark, data_dir, work_folder(spark, "partial-etl")
    ).select(
        *ROW_KEY,
        *CLAIM_FIELDS,
        *SERVICE_MONTH,
        "diagnosis_category",
        "amount_category",
        "risk_score",
        "layout",
    )


def incremental_etl_job(
    spark: SparkSession,
    data_dir: str,
    context: RunContext = DEFAULT_CONTEXT,
    cutover: datetime = DEFAULT_CUTOVER,
) -> DataFrame:
    """Return the stored monthly summary after a run up to the cutover, an incremental run and a no-op rerun."""
    output_dir = work_folder(spark, "incremental-etl")
    run_incremental_etl(spark, data_dir, output_dir, context, before=cutover)
    run_incremental_etl(spark, data_dir, output_dir, context)
    return run_incremental_etl(spark, data_dir, output_dir, context)


def warehouse_load_job(
    spark: SparkSession, data_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Build and return a new warehouse table of current claims in two loads, split at the cutover."""
    output_dir = work_folder(spark, "warehouse")
    table_name = f"current_claims_{uuid.uuid4().hex}"
    run_warehouse_load(spark, data_dir, output_dir, table_name, before=cutover)
    return run_warehouse_load(spark, data_dir, output_dir, table_name, since=cutover)


def post_processing_job(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Report the output, data quality and publication status of each successful run."""
    return run_post_processing(
        spark, data_dir, work_folder(spark, "post-processing"), context
    )


def compact_claims_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load claims in quarterly batches, compact the table and return statistics per service month."""
    rows = read_table(spark, data_dir, "claim_rows")
    output_dir = work_folder(spark, "compaction")
    quarters = rows.select(trunc(utc_date("loaded_at"), "quarter")).distinct().collect()
    for (quarter_start,) in sorted(quarters)[1:]:
        is_later_batch = col("loaded_at") >= datetime(
            quarter_start.year, quarter_start.month, 1, tzinfo=UTC
        )
        maintenance.append_clean_claims(rows.filter(~is_later_batch), output_dir)
        rows = rows.filter(is_later_batch)
    table = maintenance.append_clean_claims(rows, output_dir)

    file_counts = maintenance.compact(table)
    monthly_stats = (
        table.read()
        .groupBy(*SERVICE_MONTH)
        .agg(
            count("*").alias("claim_count"),
            F.sum("amount").alias("total_amount"),
            count_distinct("file_id").alias("source_files"),
        )
    )
    return monthly_stats.join(file_counts, list(SERVICE_MONTH))
