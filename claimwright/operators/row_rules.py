"""Row-level validation of raw, uncleaned records."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    row_number,
    struct,
    trunc,
    when,
)

from claimwright.fields import CLAIM_FIELDS, ROW_KEY
from claimwright.functions.logic import (
    all_matching_labels,
    null_as_false,
    alias_columns,
    percent,
)
from claimwright.functions.parsing import (
    dollars,
    is_above,
    is_positive,
    is_full_match,
    parse_date,
    parse_number,
)
from claimwright.functions.times import utc_date
from claimwright.operators.headers import (
    MISSING_FIELDS,
    is_field_missing,
    mark_missing_fields,
    missing_fields,
)
from claimwright.plans.staging import with_columns_no_inline, materialize

ERROR, WARNING = "error", "warning"
MESSAGE_SEPARATOR = "; "

# Regex patterns for ids, ICD-10 diagnosis codes, CPT procedure codes and dollar amounts.
FIELD_PATTERNS = {
    "claim_id": r"CLM[0-9]{8,12}",
    "patient_id": r"PAT[0-9]{6,10}",
    "provider_id": r"PRV[0-9]{6,8}",
    "diagnosis_code": r"[A-Z][0-9]{2}\.[0-9X]{1,3}",
    "procedure_code": r"[0-9]{5}",
    "amount": r"[0-9]+\.[0-9]{2}",
}

# Amounts above this many dollars trigger a warning.
HIGH_AMOUNT_THRESHOLD = 100_000
# Maximum rows reported to the sender per file, applied separately to errors and warnings.
MAX_LISTED_FINDINGS = 100


@dataclass(frozen=True, eq=False)
class RowRule:
    """A validation rule for one field, skipped for files whose header lacks that field.

    ``violated`` may reference the raw fields, ``parsed_amount`` and ``parsed_date``. ``name`` must not
    contain claim data. ``detail`` is appended to it in the message and may reference the rule's own
    field, the required fields and the two parsed columns.
    """

    name: str
    field: str
    violated: Column
    detail: Column | None = None
    severity: str = ERROR

    @cached_property
    def fires(self) -> Column:
        """Whether the rule applies to a row and is violated; never null."""
        return null_as_false(self.violated) & ~is_field_missing(self.field)

    @cached_property
    def text(self) -> Column:
        """The message reported to the sender when a row violates the rule."""
        return (
            lit(self.name)
            if self.detail is None
            else concat(lit(f"{self.name}: "), self.detail)
        )


def standard_rules(today: date) -> list[RowRule]:
    """Return the required-field, format, amount and date rules in reporting order."""
    amount = col("amount")
    parsed_amount = col("parsed_amount")
    raw_date = col("service_date")
    parsed_date = col("parsed_date")
    return [
        *(
            RowRule(f"Missing required field: {name}", name, col(name).isNull())
            for name in CLAIM_FIELDS
        ),
        *(
            RowRule(
                f"Invalid format for {name}",
                name,
                ~is_full_match(col(name), pattern),
                col(name),
            )
            for name, pattern in FIELD_PATTERNS.items()
        ),
        RowRule(
            "Amount must be positive", "amount", ~is_positive(amount, parsed_amount)
        ),
        RowRule(
            "Invalid amount format",
            "amount",
            amount.isNotNull() & parsed_amount.isNull(),
            amount,
        ),
        RowRule(
            "Service date cannot be in the future", "service_date", parsed_date > today
        ),
        RowRule(
            "Invalid service date",
            "service_date",
            raw_date.isNotNull() & parsed_date.isNull(),
            raw_date,
        ),
        RowRule(
            "High amount detected",
            "amount",
            is_above(amount, parsed_amount, HIGH_AMOUNT_THRESHOLD),
            dollars(amount, parsed_amount),
            WARNING,
        ),
    ]


def with_parsed_values(rows: DataFrame) -> DataFrame:
    """Add ``parsed_amount`` (unrounded, of any magnitude) and ``parsed_date``."""
    return with_columns_no_inline(
        rows,
        {
            "parsed_amount": parse_number(col("amount")),
            "parsed_date": parse_date(col("service_date")),
        },
    )


def filter_violating_rows(
    rows: DataFrame, files: DataFrame, rules: Sequence[RowRule]
) -> DataFrame:
    """Return rows that violate any rule, with missing fields marked. Passing rows skip the join with ``files``."""
    violating = with_parsed_values(rows).filter(
        reduce(or_, (rule.violated for rule in rules), lit(False))
    )
    return mark_missing_fields(violating, files)


def has_finding(rules: Sequence[RowRule], severity: str) -> Column:
    """Return whether a row violates any rule of the given severity, without building messages."""
    return reduce(
        or_, (rule.fires for rule in rules if rule.severity == severity), lit(False)
    )


def validate_rows(
    rows: DataFrame, files: DataFrame, rules: Sequence[RowRule]
) -> DataFrame:
    """Return each record's errors and warnings as delimited strings. A record with only warnings is valid."""
    error_count = reduce(
        add,
        (rule.fires.cast("int") for rule in rules if rule.severity == ERROR),
        lit(0),
    )
    validated = with_parsed_values(mark_missing_fields(rows, files)).select(
        *ROW_KEY,
        concat_ws(MESSAGE_SEPARATOR, *_messages(rules, ERROR)).alias("errors"),
        concat_ws(MESSAGE_SEPARATOR, *_messages(rules, WARNING)).alias("warnings"),
        error_count.alias("error_count"),
    )
    return validated.withColumn("is_valid", col("error_count") == 0)


def count_findings(
    rows: DataFrame, files: DataFrame, rules: Sequence[RowRule]
) -> DataFrame:
    """Count ``error_records`` and ``warning_records`` per file. Files with no findings may be omitted."""
    counts = [
        count_if(has_finding(rules, severity)).alias(f"{severity}_records")
        for severity in (ERROR, WARNING)
    ]
    return filter_violating_rows(rows, files, rules).groupBy("file_id").agg(*counts)


def get_first_findings(
    rows: DataFrame,
    files: DataFrame,
    rules: Sequence[RowRule],
    limit: int = MAX_LISTED_FINDINGS,
) -> DataFrame:
    """Return the first ``limit`` violating rows per file and severity, with the total count for each group.

    Violating rows are materialized with one flag per rule. Messages are built only after ranking and limiting.
    """
    rules_by_flag = {f"_fired{index}": rule for index, rule in enumerate(rules)}
    flags_by_severity = {
        severity: [
            flag for flag, rule in rules_by_flag.items() if rule.severity == severity
        ]
        for severity in (ERROR, WARNING)
    }
    retained_columns = dict.fromkeys(
        [
            *ROW_KEY,
            *CLAIM_FIELDS,
            *(rule.field for rule in rules if rule.detail is not None),
        ]
    )
    flag_columns = alias_columns(
        {flag: rule.fires for flag, rule in rules_by_flag.items()}
    )
    flagged = materialize(
        filter_violating_rows(rows, files, rules).select(
            *retained_columns, *flag_columns
        )
    )
    severities = all_matching_labels(
        {
            severity: reduce(or_, map(col, flags), lit(False))
            for severity, flags in flags_by_severity.items()
        }
    )
    findings = flagged.withColumn("kind", explode(severities))

    def build_messages(severity: str) -> Column:
        return array(
            *(
                when(col(flag), rules_by_flag[flag].text)
                for flag in flags_by_severity[severity]
            )
        )

    totals = findings.groupBy("file_id", "kind").agg(count("*").alias("total_findings"))
    # Spark applies the rank limit before the shuffle, so no single task receives all of a large file's findings.
    file_window = Window.partitionBy("file_id", "kind").orderBy("row_no")
    first_findings = findings.withColumn(
        "finding_no", row_number().over(file_window)
    ).filter(col("finding_no") <= limit)
    messages = array_compact(
        when(col("kind") == ERROR, build_messages(ERROR)).otherwise(
            build_messages(WARNING)
        )
    )
    return with_parsed_values(first_findings.join(totals, ["file_id", "kind"])).select(
        "file_id",
        "kind",
        "finding_no",
        "row_no",
        messages.alias("messages"),
        "total_findings",
    )


def rule_failure_trend(
    rows: DataFrame, files: DataFrame, rules: Sequence[RowRule]
) -> DataFrame:
    """Count the rows and files that fail each error rule, per sender and arrival month."""
    error_rules = [rule for rule in rules if rule.severity == ERROR]
    counts = {
        f"rule_{index}": count_if(rule.violated)
        for index, rule in enumerate(error_rules)
    }
    per_file = (
        with_parsed_values(rows)
        .groupBy("file_id")
        .agg(count("*").alias("rows"), *alias_columns(counts))
    )

    def aggregate_failures(rule: RowRule, count_column: str) -> Column:
        failure_count = when(is_field_missing(rule.field), 0).otherwise(
            col(count_column)
        )
        return struct(
            lit(rule.name).alias("rule_name"),
            F.sum(failure_count).alias("failing_rows"),
            count_if(failure_count > 0).alias("failing_files"),
        )

    return (
        per_file.join(files.withColumn(MISSING_FIELDS, missing_fields()), "file_id")
        .groupBy(
            "bucket_name", trunc(utc_date("arrived_at"), "month").alias("arrival_month")
        )
        .agg(
            array(*map(aggregate_failures, error_rules, counts)).alias("rules"),
            F.sum("rows").alias("total_rows"),
        )
        .select("bucket_name", "arrival_month", inline("rules"), "total_rows")
        .filter(col("failing_rows") > 0)
        .withColumn("failure_pct", percent(col("failing_rows"), col("total_rows")))
    )


def _messages(rules: Sequence[RowRule], severity: str) -> list[Column]:
    return [when(rule.fires, rule.text) for rule in rules if rule.severity == severity]
