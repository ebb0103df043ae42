"""Per-file data quality profiling and scoring."""

from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    isnotnull,
    least,
    lit,
    size,
    when,
)

from claimwright.fields import CLAIM_FIELDS, KEY_FIELDS
from claimwright.functions.logic import (
    all_matching_labels,
    mean_from_total,
    alias_columns,
    percent,
)
from claimwright.functions.times import HOUR, seconds_between
from claimwright.operators.headers import (
    MISSING_FIELDS,
    check_schemas,
    is_field_missing,
)
from claimwright.operators.row_rules import (
    HIGH_AMOUNT_THRESHOLD,
    count_findings,
    standard_rules,
)
from claimwright.operators.tallies import aggregate_file_counts
from claimwright.plans.skew import skew_aware_join
from claimwright.plans.staging import materialize

# Service dates more than seven 365-day years ago count as very old.
VERY_OLD_DAYS = 2_555

# Each issue deducts one point per percent of records affected, up to its cap.
PENALTY_CAPS = {"duplicate_claims": 20, "negative_amounts": 10, "future_dates": 10}
# A key field below the completeness target incurs this penalty per percent of values missing.
COMPLETENESS_TARGET = 95
INCOMPLETENESS_PENALTY = 0.5


@dataclass(frozen=True)
class AcceptanceCriteria:
    """Acceptance thresholds (in percent and hours) and the weights of the four rates in the overall score."""

    min_completeness: float = 95
    min_accuracy: float = 98
    max_duplicates: float = 1
    max_hours: float = 24
    completeness_weight: float = 0.3
    accuracy_weight: float = 0.4
    consistency_weight: float = 0.2
    timeliness_weight: float = 0.1


def profile_files(claims: DataFrame, today: date) -> DataFrame:
    """Profile typed or cleaned claims per file in one pass, and score each file from 0 to 100."""
    amount = col("amount")
    service_date = col("service_date")
    total_records = col("total_records")
    file_stats = aggregate_file_counts(
        claims,
        **{f"{name}_filled": count(name) for name in (*KEY_FIELDS, "amount")},
        total_amount=F.sum(amount),
        negative_amounts=count_if(amount <= 0),
        high_amounts=count_if(amount > HIGH_AMOUNT_THRESHOLD),
        future_dates=count_if(service_date > today),
        very_old_dates=count_if(service_date < date_sub(lit(today), VERY_OLD_DAYS)),
    ).withColumnRenamed("repeated_ids", "duplicate_claims")

    completeness = {
        f"{name}_completeness": percent(col(f"{name}_filled"), total_records)
        for name in KEY_FIELDS
    }
    penalties = [
        *(
            least(percent(col(name), total_records), lit(cap))
            for name, cap in PENALTY_CAPS.items()
        ),
        *(
            when(
                rate < COMPLETENESS_TARGET, (100 - rate) * INCOMPLETENESS_PENALTY
            ).otherwise(0)
            for rate in completeness.values()
        ),
    ]
    return file_stats.select(
        "file_id",
        "total_records",
        *alias_columns(completeness),
        "duplicate_claims",
        "negative_amounts",
        "high_amounts",
        mean_from_total(col("total_amount"), col("amount_filled")).alias("avg_amount"),
        "future_dates",
        "very_old_dates",
        greatest(100 - reduce(add, penalties), lit(0.0)).alias("quality_score"),
    )


def key_completeness(claims: DataFrame) -> DataFrame:
    """Compute the null count and completeness percentage of each key field per file of typed claims."""
    counts = claims.groupBy("file_id").agg(
        count("*").alias("records"), *(count(n).alias(n) for n in KEY_FIELDS)
    )
    total = col("records")
    non_null = col("filled")
    return counts.unpivot(
        ["file_id", "records"], list(KEY_FIELDS), "field", "filled"
    ).select(
        "file_id",
        "field",
        (total - non_null).alias("null_count"),
        percent(non_null, total).alias("completeness_rate"),
    )


def compute_run_metrics(
    files: DataFrame, rows: DataFrame, claims: DataFrame, today: date
) -> DataFrame:
    """Compute input and output counts, profile and quality score for every file that is listed or has raw ``rows``."""
    combined = files.select("file_id", lit(0).alias("records")).union(
        rows.select("file_id", lit(1))
    )
    input_counts = combined.groupBy("file_id").agg(
        F.sum("records").alias("input_records")
    )

    def zero_if_null(name: str) -> Column:
        return coalesce(name, lit(0)).alias(name)

    return input_counts.join(profile_files(claims, today), "file_id", "left").select(
        "file_id",
        "input_records",
        zero_if_null("total_records").alias("output_records"),
        zero_if_null("duplicate_claims"),
        zero_if_null("high_amounts"),
        "avg_amount",
        zero_if_null("future_dates"),
        zero_if_null("very_old_dates"),
        zero_if_null("quality_score"),
        zero_if_null("negative_amounts"),
        *(f"{name}_completeness" for name in KEY_FIELDS),
    )


def acceptance_checks(
    files: DataFrame,
    rows: DataFrame,
    today: date,
    criteria: AcceptanceCriteria = AcceptanceCriteria(),
) -> DataFrame:
    """Validate the raw records of each readable file against the acceptance criteria."""
    listing = materialize(
        check_schemas(files).select("file_id", "arrived_at", MISSING_FIELDS)
    )
    load_counts = materialize(rows.groupBy("file_id", "loaded_at").count())
    late_counts = (
        skew_aware_join(load_counts, listing, ["file_id"], "inner")
        .filter(seconds_between("arrived_at", "loaded_at") > criteria.max_hours * HOUR)
        .groupBy("file_id")
        .agg(F.sum("count").alias("late_rows"))
    )
    file_stats = (
        aggregate_file_counts(
            rows,
            filled_values=F.sum(
                reduce(add, (isnotnull(name).cast("int") for name in CLAIM_FIELDS))
            ),
        )
        .join(listing, "file_id")
        .join(count_findings(rows, files, standard_rules(today)), "file_id", "left")
        .join(late_counts, "file_id", "left")
        .fillna(0, ["error_records", "late_rows"])
    )
    total_records = col("total_records")
    completeness = percent(col("filled_values"), total_records * len(CLAIM_FIELDS))
    accuracy = percent(total_records - col("error_records"), total_records)
    duplicate_rate = when(is_field_missing("claim_id"), 0.0).otherwise(
        percent(col("repeated_id_rows"), total_records)
    )
    timeliness = percent(total_records - col("late_rows"), total_records)
    failed_checks = all_matching_labels(
        {
            "completeness": completeness < criteria.min_completeness,
            "accuracy": accuracy < criteria.min_accuracy,
            "duplicates": duplicate_rate > criteria.max_duplicates,
            "timeliness": col("late_rows") > 0,
        }
    )
    score = (
        criteria.completeness_weight * completeness
        + criteria.accuracy_weight * accuracy
        + criteria.consistency_weight * (100 - duplicate_rate)
        + criteria.timeliness_weight * timeliness
    )
    return file_stats.select(
        "file_id",
        completeness.alias("completeness_rate"),
        accuracy.alias("accuracy_rate"),
        duplicate_rate.alias("duplicate_rate"),
        timeliness.alias("timeliness_rate"),
        array_join(failed_checks, ",").alias("failed_checks"),
        (size(failed_checks) == 0).alias("accepted"),
        score.alias("weighted_score"),
    )
