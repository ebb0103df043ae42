"""Build the nested validation report that senders receive for each file."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)

from claimwright.context import RunContext
from claimwright.fields import CLAIM_FIELDS
from claimwright.functions.identifiers import object_uri, report_id, report_key
from claimwright.functions.logic import alias_columns
from claimwright.functions.times import format_iso_timestamp
from claimwright.operators.row_rules import ERROR, WARNING, get_first_findings
from claimwright.operators.rulebook import STANDARD_RULEBOOK, Rulebook
from claimwright.operators.verdicts import PASSED, add_verdicts, check_business_rules

# Business rule names as they appear in reports.
RULES_CHECKED = ["duplicate_claims", "valid_status", "amount_ranges"]


def build_file_reports(
    files: DataFrame,
    rows: DataFrame,
    context: RunContext,
    rulebook: Rulebook = STANDARD_RULEBOOK,
    file_counts: DataFrame | None = None,
) -> DataFrame:
    """Build a validation report on the raw records of each readable file, keyed by ``file_id``.

    ``file_counts`` is passed to ``check_business_rules`` and must have been computed with the same rulebook.
    """
    validated = validate_files_with_findings(
        files, rows, context.today, rulebook, file_counts
    )
    return validated.select(
        "file_id", *report_columns(lit(context.as_of), context.environment)
    )


def validate_files_with_findings(
    files: DataFrame,
    rows: DataFrame,
    today: date,
    rulebook: Rulebook = STANDARD_RULEBOOK,
    file_counts: DataFrame | None = None,
) -> DataFrame:
    """Validate each readable file and collect its first findings in the ``errors`` and ``warnings`` arrays."""
    rule_results = check_business_rules(
        files, rulebook.translate_nulls(rows), rulebook.statuses, file_counts
    )
    rows, aggregates = rulebook.translate(rows), {}
    for severity in (ERROR, WARNING):
        matches_severity = col("kind") == severity
        finding = struct(
            col("row_no").alias("row"), col("messages").alias(f"{severity}s")
        )
        aggregates[f"{severity}s"] = sort_array(
            collect_list(when(matches_severity, finding))
        )
        aggregates[f"{severity}_records"] = F.max(
            when(matches_severity, col("total_findings"))
        )
    findings = (
        get_first_findings(rows, files, rulebook.row_rules(today))
        .groupBy("file_id")
        .agg(*alias_columns(aggregates))
    )
    validated = add_verdicts(rule_results, findings)
    return validated.withColumns(
        {name: coalesce(name, array()) for name in ("errors", "warnings")}
    )


def report_columns(generated_at: Column, environment: str) -> list[Column]:
    """Return the report sections as expressions over the output of ``validate_files_with_findings``."""
    object_key = col("object_key")
    results = _section(
        file_info=_section(
            name=object_key,
            size="size_bytes",
            rows="total_records",
            columns="field_count",
        ),
        schema_validation=_section(
            "missing_fields",
            "extra_fields",
            "field_count",
            required_fields=lit(list(CLAIM_FIELDS)),
            actual_fields="header_fields",
            is_valid="schema_valid",
        ),
        data_quality=_section(
            "total_records",
            "valid_records",
            "error_records",
            "warning_records",
            "error_rate",
            "errors",
            "warnings",
            is_valid="quality_valid",
        ),
        business_rules=_section(
            "violations", rules_checked=lit(RULES_CHECKED), is_valid="rules_valid"
        ),
        summary=_section(
            "total_records",
            "valid_records",
            "error_records",
            "warnings",
            "overall_status",
        ),
        is_valid=col("overall_status") == PASSED,
    )
    metadata = _section(
        report_id=report_id(generated_at, object_key),
        generated_at=format_iso_timestamp(generated_at),
        environment=lit(environment),
        file_path=object_uri(),
    )
    return alias_columns(
        {
            "report_key": report_key(generated_at, object_key),
            "report_metadata": metadata,
            "validation_results": results,
            "recommendations": col("recommendations"),
        }
    )


def _section(*columns: str, **aliased_columns: Column | str) -> Column:
    fields = {
        name: col(value) if isinstance(value, str) else value
        for name, value in aliased_columns.items()
    }
    return struct(*columns, *alias_columns(fields))
