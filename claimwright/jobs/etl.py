"""Main ETL job: curate claims and write the claims table, summaries and per-file metrics."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from claimwright.context import RunContext
from claimwright.fields import CLAIM_FIELDS, ROW_KEY, SERVICE_MONTH
from claimwright.functions.categories import LOW_RISK
from claimwright.functions.identifiers import object_uri
from claimwright.functions.logic import alias_columns
from claimwright.jobs.outputs import CLAIMS, SUMMARIES, UNDATED_CLAIMS, record_events
from claimwright.operators import events
from claimwright.operators.cleaning import rejected_claims
from claimwright.operators.curation import curate_claims, curate_partial_claims
from claimwright.operators.quality import compute_run_metrics
from claimwright.plans.staging import materialize, run_together
from claimwright.sinks.files import write_table
from claimwright.sinks.partitioned import PartitionedTable
from claimwright.sources.folders import open_folder
from claimwright.sources.tables import read_table
from claimwright.sources.uploads import Deliveries, open_uploads

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EtlOutputs:
    """The curated claims and the per-file report, as written to storage."""

    claims: DataFrame
    report: DataFrame


def run_claims_etl(
    spark: SparkSession, input_dir: str, output_dir: str, context: RunContext
) -> EtlOutputs:
    """Curate all landed records and overwrite the claims table and its two summary tables.

    Each file is profiled and scored in ``run_metrics``, but quality scores never block a write.
    """
    start_time = time.monotonic()
    with _record_failure_on_error(spark, input_dir, output_dir, context):
        rows = read_table(spark, input_dir, "claim_rows")
        files = read_table(spark, input_dir, "claim_files")
        claims = write_claims(curate_claims(rows, files, context), output_dir)
        metrics = compute_run_metrics(files, rows, claims, context.today)
        file_uris = files.select("file_id", object_uri().alias("input_file"))
        _, report = run_together(
            spark,
            partial(write_summaries, claims, output_dir),
            partial(
                write_table,
                metrics.join(file_uris, "file_id", "left"),
                f"{output_dir}/run_metrics",
            ),
        )
        record_events(
            output_dir,
            _build_completion_events(report, output_dir, context, start_time),
        )
    return EtlOutputs(claims, report)


def run_upload_etl(
    spark: SparkSession, input_dir: str, output_dir: str, context: RunContext
) -> EtlOutputs:
    """Run the claims ETL on the raw payloads in ``claim_uploads``, reporting each as completed or failed."""
    with _record_failure_on_error(spark, input_dir, output_dir, context):
        return _curate_deliveries(
            open_uploads(read_table(spark, input_dir, "claim_uploads")),
            output_dir,
            context,
        )


def run_folder_etl(
    spark: SparkSession, input_dir: str, output_dir: str, context: RunContext
) -> EtlOutputs:
    """Run the claims ETL on a directory of CSV, JSON, Parquet and Avro files."""
    with _record_failure_on_error(spark, input_dir, output_dir, context):
        return _curate_deliveries(open_folder(spark, input_dir), output_dir, context)


def run_partial_file_etl(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Curate files with missing required fields; those without dates are written unpartitioned."""
    rows = read_table(spark, input_dir, "claim_rows")
    files = read_table(spark, input_dir, "claim_files")
    curated = materialize(curate_partial_claims(rows, files))
    is_flat = col("layout") == "flat"
    partitioned, unpartitioned = run_together(
        spark,
        partial(
            write_table,
            curated.filter(~is_flat),
            f"{output_dir}/processed/partial_claims",
            SERVICE_MONTH,
        ),
        partial(write_table, curated.filter(is_flat), f"{output_dir}/{UNDATED_CLAIMS}"),
    )
    return partitioned.unionByName(unpartitioned)


def run_reject_export(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Export the records rejected during cleaning, with their raw values and rejection reason."""
    rows = read_table(spark, input_dir, "claim_rows").select(*ROW_KEY, *CLAIM_FIELDS)
    return write_table(rejected_claims(rows), f"{output_dir}/rejected_claims")


def write_claims(curated: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the claims table, partitioned by service month if the claims have dates."""
    partition_by = [name for name in SERVICE_MONTH if name in curated.columns]
    table = PartitionedTable(
        curated.sparkSession, f"{output_dir}/{CLAIMS}", curated.schema, partition_by
    )
    return table.replace_all(curated)


def write_summaries(claims: DataFrame, output_dir: str) -> None:
    """Overwrite the summary tables. Pass the stored claims so the reads benefit from column pruning."""
    writes = [
        partial(
            write_table, summarize(claims), f"{output_dir}/{folder}", ["service_year"]
        )
        for folder, summarize in SUMMARIES.items()
    ]
    run_together(claims.sparkSession, *writes)


def _curate_deliveries(
    deliveries: Deliveries, output_dir: str, context: RunContext
) -> EtlOutputs:
    start_time = time.monotonic()
    files = deliveries.files.withColumn("input_file", object_uri())
    is_readable = col("header_fields").isNotNull()
    claims = write_claims(curate_claims(deliveries.rows, files, context), output_dir)

    claim_totals = claims.groupBy("file_id").agg(
        F.sum("amount").alias("total_amount"),
        count_if(col("risk_score") != LOW_RISK).alias("raised_risk_records"),
    )
    metrics = compute_run_metrics(
        files.filter(is_readable), deliveries.rows, claims, context.today
    )
    event_type = (
        when(is_readable, "etl_job_completed")
        .otherwise("etl_job_failed")
        .alias("event_type")
    )
    outcomes = files.select(
        "file_id", "input_file", event_type, "error_type", "error_message"
    ).join(
        metrics.join(claim_totals, "file_id", "left").fillna(0, claim_totals.columns),
        "file_id",
        "left",
    )
    _, report = run_together(
        claims.sparkSession,
        partial(write_summaries, claims, output_dir),
        partial(write_table, outcomes, f"{output_dir}/run_metrics"),
    )
    has_error = col("error_type").isNotNull()
    record_events(
        output_dir,
        _build_completion_events(
            report.filter(~has_error).drop("event_type"),
            output_dir,
            context,
            start_time,
        ),
        events.etl_failed(report.filter(has_error), context),
    )
    return EtlOutputs(claims, report)


def _build_completion_events(
    report: DataFrame, output_dir: str, context: RunContext, start_time: float
) -> DataFrame:
    run_columns = {
        "output_location": lit(f"{output_dir}/{CLAIMS}"),
        "processing_time_seconds": lit(time.monotonic() - start_time),
    }
    return events.etl_completed(report.withColumns(run_columns), context)


@contextmanager
def _record_failure_on_error(
    spark: SparkSession, input_dir: str, output_dir: str, context: RunContext
) -> Iterator[None]:
    """Record an ``etl_job_failed`` event if the block raises, then re-raise the exception."""
    try:
        yield
    except Exception as error:
        failure_columns = {
            "file_id": lit(0),
            "input_file": lit(str(input_dir)),
            "error_type": lit(type(error).__name__),
            "error_message": lit(str(error)),
        }
        try:
            record_events(
                output_dir,
                events.etl_failed(
                    spark.range(1).select(*alias_columns(failure_columns)), context
                ),
            )
        except Exception:
            _log.exception("The failure of the job could not be recorded")
        raise
