"""Validate files against the schema, the error rate threshold and the business rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    format_string,
    lit,
    size,
    struct,
    when,
)

from claimwright.fields import ARRIVAL_ORDER, OBJECT_KEY
from claimwright.functions.logic import all_matching_labels, null_as_false, percent
from claimwright.functions.parsing import is_above, parse_number
from claimwright.functions.times import HOUR, seconds_between
from claimwright.operators.headers import MISSING_FIELDS, check_schemas
from claimwright.operators.row_rules import RowRule, count_findings
from claimwright.operators.tallies import aggregate_file_counts
from claimwright.plans.ordered import OrderedGroups, scan_time_ordered_groups
from claimwright.plans.staging import with_columns_no_inline, materialize

PASSED, FAILED = "PASSED", "FAILED"

# Allowed claim statuses and the maximum amount per procedure, in dollars.
KNOWN_STATUSES = ("submitted", "processed", "approved", "denied", "pending")
PROCEDURE_AMOUNT_LIMIT = 50_000

# Error rate thresholds, in percent of records: a file fails above the first and needs review above the second.
MAX_ERROR_RATE = 5
WARNING_ERROR_RATE = 1

# Rule name -> (required fields, message template for the row count). A rule is skipped if a field is missing.
BUSINESS_RULES = {
    "duplicate_rows": (["claim_id"], "Found %s duplicate claim IDs"),
    "invalid_status_rows": (["status"], "Found %s records with invalid status"),
    "large_amount_rows": (
        ["procedure_code", "amount"],
        f"Found %s procedures with amounts over ${PROCEDURE_AMOUNT_LIMIT:,}",
    ),
}

# Recommendation shown in the report for each type of finding.
RECOMMENDATIONS = {
    "schema": "Fix schema issues before reprocessing",
    "errors": "Review data quality issues",
    "rules": "Address business rule violations",
    "warnings": "Review warnings for potential data issues",
}


def count_business_rule_violations(
    rows: DataFrame, statuses: Sequence[str] = KNOWN_STATUSES
) -> DataFrame:
    """Return ``total_records`` and the violation count per business rule for each non-empty file."""
    amount = col("amount")
    return aggregate_file_counts(
        with_columns_no_inline(rows, {"number": parse_number(amount)}),
        invalid_status_rows=count_if(~null_as_false(col("status").isin(*statuses))),
        large_amount_rows=count_if(
            is_above(amount, col("number"), PROCEDURE_AMOUNT_LIMIT)
        ),
    ).withColumnRenamed("repeated_id_rows", "duplicate_rows")


def check_business_rules(
    files: DataFrame,
    rows: DataFrame,
    statuses: Sequence[str] = KNOWN_STATUSES,
    rule_counts: DataFrame | None = None,
) -> DataFrame:
    """Count duplicate ids, invalid statuses and amounts over the limit in each readable file.

    Pass a precomputed ``count_business_rule_violations`` result as ``rule_counts`` to avoid an extra scan.
    """
    if rule_counts is None:
        rule_counts = count_business_rule_violations(rows, statuses)
    counts = {
        name: coalesce(name, lit(0)) for name in ("total_records", *BUSINESS_RULES)
    }
    violations = []
    for name, (required_fields, message) in BUSINESS_RULES.items():
        counts[name] = when(
            arrays_overlap(MISSING_FIELDS, lit(required_fields)), 0
        ).otherwise(counts[name])
        violations.append(when(counts[name] > 0, format_string(message, counts[name])))
    return (
        check_schemas(files)
        .join(rule_counts.drop("repeated_ids"), "file_id", "left")
        .withColumns({**counts, "violations": array_compact(array(*violations))})
        .withColumn("rules_valid", size("violations") == 0)
    )


def validate_files(
    files: DataFrame,
    rows: DataFrame,
    rules: Sequence[RowRule],
    statuses: Sequence[str] = KNOWN_STATUSES,
) -> DataFrame:
    """Add schema, data quality and business rule results, a verdict and recommendations to each readable file."""
    return add_verdicts(
        check_business_rules(files, rows, statuses), count_findings(rows, files, rules)
    )


def add_verdicts(checked_files: DataFrame, finding_counts: DataFrame) -> DataFrame:
    """Add a pass/fail verdict to the ``check_business_rules`` output, given error and warning record counts."""
    joined = checked_files.join(finding_counts, "file_id", "left").fillna(
        0, ["error_records", "warning_records"]
    )
    error_rate = coalesce(percent(col("error_records"), col("total_records")), lit(0.0))
    quality_valid = error_rate <= MAX_ERROR_RATE
    is_valid = col("schema_valid") & quality_valid & col("rules_valid")
    conditions = {
        "schema": ~col("schema_valid"),
        "errors": error_rate > WARNING_ERROR_RATE,
        "rules": ~col("rules_valid"),
        "warnings": col("warning_records") > 0,
    }
    return joined.withColumns(
        {
            "valid_records": col("total_records") - col("error_records"),
            "error_rate": error_rate,
            "quality_valid": quality_valid,
            "overall_status": when(is_valid, PASSED).otherwise(FAILED),
            "recommendations": all_matching_labels(
                {RECOMMENDATIONS[name]: cond for name, cond in conditions.items()}
            ),
        }
    )


def failed_file_resolution(verdicts: DataFrame) -> DataFrame:
    """Return each failed file's next passing version, time to fix and number of failed retries."""

    def find_next_passing_version(
        versions: DataFrame, groups: OrderedGroups
    ) -> DataFrame:
        with_counts = groups.after(versions, later=(F.sum, lit(1))).fillna({"later": 0})
        passing_version = when(
            col("overall_status") == PASSED, struct(*ARRIVAL_ORDER, "later")
        )
        return groups.after(with_counts, fix=(F.min, passing_version)).filter(
            col("overall_status") == FAILED
        )

    versions = materialize(
        verdicts.select(*OBJECT_KEY, *ARRIVAL_ORDER, "overall_status", "total_records")
    )
    return scan_time_ordered_groups(
        versions, OBJECT_KEY, ARRIVAL_ORDER, find_next_passing_version
    ).select(
        "file_id",
        *OBJECT_KEY,
        col("fix.file_id").alias("fixed_by"),
        (seconds_between("arrived_at", "fix.arrived_at") / HOUR).alias("hours_to_fix"),
        (col("later") - coalesce(col("fix.later") + 1, lit(0))).alias("failed_retries"),
        col("total_records").alias("held_records"),
    )
