"""Validate files, write a report for each and emit validation events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from claimwright.context import RunContext
from claimwright.fields import OBJECT_KEY
from claimwright.functions.identifiers import report_key
from claimwright.functions.logic import first_matching_label, map_lookup
from claimwright.jobs.outputs import REPORTS, record_events
from claimwright.operators import events
from claimwright.operators.intake import (
    resolve_requests,
    filter_rows_by_files,
    with_file_version_as_of,
)
from claimwright.operators.reports import (
    validate_files_with_findings,
    build_file_reports,
    report_columns,
)
from claimwright.operators.rulebook import STANDARD_RULEBOOK, Rulebook
from claimwright.operators.verdicts import FAILED, PASSED
from claimwright.plans.skew import lookup_join
from claimwright.plans.staging import materialize
from claimwright.sinks.files import write_json, write_table
from claimwright.sources.folders import open_folder
from claimwright.sources.tables import read_table

# Error messages, by error type, for requests that cannot be processed.
REQUEST_ERRORS = {
    "UnresolvedRequest": "The request names no file",
    "FileNotFound": "No such file had arrived when the request was sent",
    "UnreadableFile": "The file could not be opened",
}


def run_file_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    context: RunContext,
    rulebook: Rulebook = STANDARD_RULEBOOK,
) -> DataFrame:
    """Validate every input file and return the stored JSON reports."""
    files = read_table(spark, input_dir, "claim_files")
    rows = read_table(spark, input_dir, "claim_rows")
    return _validate(files, rows, output_dir, context, rulebook)


def run_folder_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    context: RunContext,
    rulebook: Rulebook = STANDARD_RULEBOOK,
) -> DataFrame:
    """Validate a folder of CSV, JSON, Parquet and Avro files and return the stored JSON reports."""
    deliveries = open_folder(spark, input_dir)
    return _validate(deliveries.files, deliveries.rows, output_dir, context, rulebook)


def _validate(
    files: DataFrame,
    rows: DataFrame,
    output_dir: str,
    context: RunContext,
    rulebook: Rulebook,
) -> DataFrame:
    reports = write_json(
        build_file_reports(files, rows, context, rulebook), f"{output_dir}/{REPORTS}"
    )
    record_events(output_dir, events.file_outcomes(reports, files, context))
    return reports


def run_requested_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    context: RunContext,
    rulebook: Rulebook = STANDARD_RULEBOOK,
) -> DataFrame:
    """Respond to each validation request with a report on the file version as of the request time.

    Only requested files are validated, and each is validated once regardless of the number of requests.
    """
    files = read_table(spark, input_dir, "claim_files")
    rows = read_table(spark, input_dir, "claim_rows")
    resolved = materialize(
        resolve_requests(read_table(spark, input_dir, "validation_requests"))
    )
    requests = materialize(
        with_file_version_as_of(resolved, files, OBJECT_KEY, "sent_at").drop(
            *OBJECT_KEY
        )
    )
    requested_files = files.join(
        requests.select("file_id").distinct(), "file_id", "left_semi"
    )
    file_results = validate_files_with_findings(
        requested_files,
        filter_rows_by_files(rows, requested_files),
        context.today,
        rulebook,
    )
    results = lookup_join(requests, file_results, ["file_id"])

    sent_at = col("sent_at")
    status = col("overall_status")
    key_cols = ["request_id", "file_id"]
    reports = write_json(
        results.filter(status.isNotNull()).select(
            *key_cols, "sent_at", *report_columns(sent_at, context.environment)
        ),
        f"{output_dir}/{REPORTS}",
    )
    error_type = first_matching_label(
        {
            "UnresolvedRequest": col("origin") == "unresolved",
            "FileNotFound": col("file_id").isNull(),
        },
        "UnreadableFile",
    )
    failed_requests = results.filter(status.isNull()).withColumns(
        {
            "error_type": error_type,
            "error_message": map_lookup(REQUEST_ERRORS, error_type),
        }
    )
    record_events(
        output_dir,
        events.validation_outcomes(reports, key_cols, sent_at, context.environment),
        events.errors(
            failed_requests, "data_validation", key_cols, sent_at, context.environment
        ),
    )
    event_type_conditions = {
        "validation_success": status == PASSED,
        "validation_failure": status == FAILED,
    }
    responses = results.select(
        *key_cols,
        *events.route_columns(first_matching_label(event_type_conditions, "error")),
        "total_records",
        "error_records",
        when(status.isNotNull(), report_key(sent_at, col("object_key"))).alias(
            "report_key"
        ),
    )
    return write_table(responses, f"{output_dir}/validation_answers")
