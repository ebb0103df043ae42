"""Validation and data quality queries for delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from claimwright.context import RunContext
from claimwright.fields import KEY_FIELDS
from claimwright.jobs.ingest import run_claim_lineage, run_validated_ingest
from claimwright.jobs.quarantine import run_quarantine_replay
from claimwright.jobs.validation import run_file_validation, run_requested_validation
from claimwright.operators import headers, quality, row_rules, verdicts
from claimwright.operators.cleaning import cast_claim_types
from claimwright.operators.row_rules import (
    MESSAGE_SEPARATOR,
    WARNING,
    RowRule,
    standard_rules,
)
from claimwright.operators.rule_profiles import RuleProfile, find_profile_violations
from claimwright.operators.rulebook import Rulebook
from claimwright.plans.staging import work_folder
from claimwright.queries.common import DEFAULT_CONTEXT, read_claims, read_deliveries
from claimwright.sources.tables import read_table


def check_file_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header against the required fields."""
    return headers.check_schemas(read_table(spark, data_dir, "claim_files")).select(
        "file_id",
        "field_count",
        array_join("missing_fields", ",").alias("missing_fields"),
        array_join("extra_fields", ",").alias("extra_fields"),
        col("schema_valid").alias("is_valid"),
    )


def validate_claim_rows(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return the validation errors and warnings for each raw record."""
    files, rows = read_deliveries(spark, data_dir)
    return row_rules.validate_rows(rows, files, standard_rules(context.today))


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file for duplicate claim IDs, unknown statuses and amounts over the procedure limit."""
    return verdicts.check_business_rules(*read_deliveries(spark, data_dir)).select(
        "file_id",
        *verdicts.BUSINESS_RULES,
        array_join("violations", MESSAGE_SEPARATOR).alias("violations"),
        col("rules_valid").alias("is_valid"),
    )


def first_row_findings(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return the first 100 error rows and the first 100 warning rows of each file."""
    files, rows = read_deliveries(spark, data_dir)
    findings = row_rules.get_first_findings(rows, files, standard_rules(context.today))
    return findings.withColumn("messages", array_join("messages", MESSAGE_SEPARATOR))


def validate_config_profile(
    spark: SparkSession,
    data_dir: str,
    context: RunContext = DEFAULT_CONTEXT,
    profile_path: str | None = None,
) -> DataFrame:
    """Validate raw records against a configurable rule profile and return each violation."""
    return find_profile_violations(
        read_table(spark, data_dir, "claim_rows"),
        RuleProfile.load(profile_path),
        context.today,
    )


def rule_failure_trend(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Summarize validation failures by sender, rule and month."""
    files, rows = read_deliveries(spark, data_dir)
    return row_rules.rule_failure_trend(rows, files, standard_rules(context.today))


def failed_file_resolution(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Report whether a later delivery resolved each failed file, and the time to resolution."""
    files, rows = read_deliveries(spark, data_dir)
    return verdicts.failed_file_resolution(
        verdicts.validate_files(files, rows, standard_rules(context.today))
    )


def etl_run_metrics(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Compute profiling metrics and a quality score for each file's clean rows."""
    files, rows = read_deliveries(spark, data_dir)
    metrics = quality.compute_run_metrics(
        files, rows, read_claims(spark, data_dir), context.today
    )
    return metrics.drop(
        "negative_amounts", *(f"{name}_completeness" for name in KEY_FIELDS)
    )


def raw_quality_scores(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Score each file's quality before filtering, so that missing keys and negative amounts are counted."""
    return quality.profile_files(
        cast_claim_types(read_table(spark, data_dir, "claim_rows")), context.today
    ).select(
        "file_id",
        "total_records",
        *(f"{name}_completeness" for name in KEY_FIELDS),
        *quality.PENALTY_CAPS,
        "quality_score",
    )


def key_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of each key field per file, before any rows are dropped."""
    return quality.key_completeness(
        cast_claim_types(read_table(spark, data_dir, "claim_rows"))
    )


def acceptance_checks(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Each file against the thresholds for completeness, accuracy, duplicates and timeliness."""
    return quality.acceptance_checks(*read_deliveries(spark, data_dir), context.today)


def file_validation_job(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Validate every file and return a summary of each stored report."""
    reports = run_file_validation(
        spark, data_dir, work_folder(spark, "validation"), context
    )
    results = col("validation_results")
    quality_fields = (
        "total_records",
        "valid_records",
        "error_records",
        "warning_records",
        "error_rate",
    )
    return reports.select(
        "file_id",
        "report_metadata.file_path",
        "report_metadata.report_id",
        *(results["data_quality"][name].alias(name) for name in quality_fields),
        results["schema_validation"]["is_valid"].alias("schema_valid"),
        results["data_quality"]["is_valid"].alias("quality_valid"),
        results["business_rules"]["is_valid"].alias("rules_valid"),
        "validation_results.summary.overall_status",
        array_join("recommendations", MESSAGE_SEPARATOR).alias("recommendations"),
    )


def requested_validation_job(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Process validation requests and return the response to each."""
    return run_requested_validation(
        spark, data_dir, work_folder(spark, "requested-validation"), context
    )


def validated_ingest_job(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Run validated ingestion and return the outcome for each file and its records."""
    return run_validated_ingest(
        spark, data_dir, work_folder(spark, "validated-ingest"), context
    )


def quarantine_replay_job(
    spark: SparkSession,
    data_dir: str,
    context: RunContext = DEFAULT_CONTEXT,
    rulebook: Rulebook | None = None,
) -> DataFrame:
    """Run validated ingestion, then revalidate quarantined data. The default rules allow common sender variations."""
    output_dir = work_folder(spark, "quarantine-replay")
    is_placeholder = col("patient_id") == "PAT000000"
    lenient_rulebook = Rulebook(
        date_formats=("MM/dd/yyyy", "yyyy/MM/dd", "yyyyMMdd"),
        null_words=("", "NA", "N/A", "NaN", "NULL", "null"),
        statuses=(*verdicts.KNOWN_STATUSES, "cancelled"),
        custom_rules=[
            RowRule(
                "Placeholder patient id", "patient_id", is_placeholder, severity=WARNING
            )
        ],
    )
    run_validated_ingest(spark, data_dir, output_dir, context)
    return run_quarantine_replay(
        spark, output_dir, context, rulebook or lenient_rulebook
    )


def claim_lineage_job(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Return each landed record's final stage in validated ingestion and the current record for its claim."""
    return run_claim_lineage(spark, data_dir, work_folder(spark, "lineage"), context)
