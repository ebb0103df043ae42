"""Summary tables over classified claims. Totals and distinct counts are exact."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_union,
    bit_count,
    bit_or,
    call_function,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    getbit,
    inline,
    lit,
    make_date,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    trunc,
    when,
    xxhash64,
)

from claimwright.fields import SERVICE_MONTH
from claimwright.functions.categories import ALL_DIAGNOSIS_CATEGORIES
from claimwright.functions.logic import first_matching_label, mean_from_total, percent
from claimwright.functions.parsing import TOTAL_TYPE
from claimwright.operators.enrichment import claim_age
from claimwright.plans.staging import materialize

ALL_LABEL = "All"
OPEN_STATUSES = ("SUBMITTED", "PENDING", "PROCESSED")

# Age bands for open claims, mapped to their inclusive upper bound in days.
AGE_BANDS = {"future": -1, "0-30": 30, "31-60": 60, "61-90": 90}
OLDEST_AGE_BAND = "over 90"


def daily_summary(claims: DataFrame) -> DataFrame:
    """Aggregate claim count, spend, and distinct patients and providers by service date and diagnosis category."""
    return claims.groupBy("service_date", "diagnosis_category").agg(
        *_spend_aggregates(),
        _avg_amount(),
        count_distinct("patient_id").alias("unique_patients"),
        count_distinct("provider_id").alias("unique_providers"),
        lit(True).alias("is_summary"),
    )


def monthly_summary(claims: DataFrame) -> DataFrame:
    """Aggregate claim count, spend and distinct patients by service month and diagnosis category."""
    return claims.groupBy(*SERVICE_MONTH, "diagnosis_category").agg(
        *_spend_aggregates(),
        _avg_amount(),
        count_distinct("patient_id").alias("unique_patients"),
    )


def provider_monthly_summary(claims: DataFrame) -> DataFrame:
    """Aggregate claim count, spend, and distinct patients and diagnosis categories by provider and service month."""
    # Count categories with a bitmask: a second distinct count would triple the shuffled rows.
    position = array_position(
        lit(list(ALL_DIAGNOSIS_CATEGORIES)), col("diagnosis_category")
    )
    category_bit = call_function("shiftleft", lit(1), position.cast("int"))
    return claims.groupBy("provider_id", *SERVICE_MONTH).agg(
        *_spend_aggregates(),
        count_distinct("patient_id").alias("unique_patients"),
        bit_count(bit_or(category_bit)).cast("long").alias("diagnosis_variety"),
    )


def spend_rollup(claims: DataFrame) -> DataFrame:
    """Roll up spend, patients and denial rate by month, quarter, year and all time, per category and overall.

    Subtotals explode only pre-aggregated tables bounded by the date range, never claim- or patient-level rows.
    """
    monthly = claims.groupBy(
        trunc("service_date", "month").alias("month"), "diagnosis_category"
    ).agg(
        *_spend_aggregates(),
        count_if(col("status") == "DENIED").alias("denied"),
        count_if(col("status").isin("APPROVED", "DENIED")).alias("decided"),
    )
    rollup_rows = with_subtotals(
        monthly, [*period_labels(col("month")), lit(ALL_LABEL)]
    )
    measures = ("claim_count", "total_amount", "denied", "decided", "unique_patients")
    return (
        rollup_rows.unionByName(
            _count_patients_by_period(claims), allowMissingColumns=True
        )
        .groupBy("period_label", "diagnosis_category")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "period_label",
            "diagnosis_category",
            "claim_count",
            col("total_amount").cast(TOTAL_TYPE),
            "unique_patients",
            percent(col("denied"), col("decided")).alias("denial_pct"),
        )
    )


def _count_patients_by_period(claims: DataFrame) -> DataFrame:
    """Return partial counts that sum to the exact ``unique_patients`` per period and category, including subtotals.

    Claims are reduced to one row per patient and year, with a month bitmask per category. Patients with the
    same bitmask are counted together, and contribute to the All period only in their first year.
    """
    month_bit = call_function("shiftleft", lit(1), F.month("service_date"))
    month_masks = [
        bit_or(when(col("diagnosis_category") == category, month_bit)).alias(category)
        for category in ALL_DIAGNOSIS_CATEGORIES
    ]
    patient_years = claims.groupBy(
        "patient_id", F.year("service_date").alias("year")
    ).agg(*month_masks, bit_or(month_bit).alias(ALL_LABEL))
    # Patient ids share a common prefix, so a leading hash speeds up the sort.
    patient_window = Window.partitionBy(xxhash64("patient_id"), "patient_id")
    category_activity = [
        struct(
            lit(category).alias("diagnosis_category"),
            col(category).alias("months"),
            (
                F.min(when(col(category).isNotNull(), col("year"))).over(patient_window)
                == col("year")
            ).alias("is_first"),
        )
        for category in (*ALL_DIAGNOSIS_CATEGORIES, ALL_LABEL)
    ]
    counts_by_mask = (
        patient_years.withColumn("sightings", array(*category_activity))
        .select("year", inline("sightings"))
        .filter(col("months").isNotNull())
        .groupBy("year", "diagnosis_category", "months", "is_first")
        .agg(count("*").alias("unique_patients"))
    )
    active_months = F.filter(
        sequence(lit(1), lit(12)), lambda month: getbit("months", month) == 1
    )
    labels = flatten(
        transform(
            active_months,
            lambda month: array(*period_labels(make_date("year", month, lit(1)))),
        )
    )
    overall_label = when(col("is_first"), array(lit(ALL_LABEL))).otherwise(array())
    return counts_by_mask.withColumn(
        "period_label", explode(array_union(labels, overall_label))
    )


def period_labels(date_column: Column) -> list[Column]:
    """Return a date's month, quarter and year labels, e.g. 2024-03, 2024-Q1 and 2024."""
    year = substring(date_column.cast("string"), 1, 4)
    quarter = concat(year, lit("-Q"), F.quarter(date_column).cast("string"))
    return [substring(date_column.cast("string"), 1, 7), quarter, year]


def with_subtotals(rows: DataFrame, periods: Sequence[Column]) -> DataFrame:
    """Explode each row across every ``period_label``, for both its own diagnosis category and All."""
    by_period = rows.withColumn("period_label", explode(array(*periods)))
    return by_period.withColumn(
        "diagnosis_category", explode(array("diagnosis_category", lit(ALL_LABEL)))
    )


def top_providers(claims: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` providers by spend per quarter and diagnosis category, with their share of the total."""
    group_keys = ["service_year", "service_quarter", "diagnosis_category"]
    per_provider = materialize(
        claims.groupBy(*group_keys, "provider_id").agg(*_spend_aggregates())
    )
    group_totals = per_provider.groupBy(*group_keys).agg(
        F.sum("total_amount").alias("group_amount")
    )
    # Spark applies the rank limit within each task before the shuffle.
    spend_window = Window.partitionBy(*group_keys).orderBy(
        desc("total_amount"), "provider_id"
    )
    top_ranked = per_provider.withColumn(
        "spend_rank", row_number().over(spend_window)
    ).filter(col("spend_rank") <= top_n)
    return top_ranked.join(group_totals, group_keys).select(
        *group_keys,
        "spend_rank",
        "provider_id",
        "claim_count",
        "total_amount",
        percent(col("total_amount"), col("group_amount")).alias("share_pct"),
    )


def open_claim_aging(claims: DataFrame, today: date) -> DataFrame:
    """Aggregate open claims by provider and age band."""
    age = claim_age(today)
    band = first_matching_label(
        {name: age <= max_days for name, max_days in AGE_BANDS.items()}, OLDEST_AGE_BAND
    )
    return (
        claims.filter(col("status").isin(*OPEN_STATUSES))
        .groupBy("provider_id", band.alias("age_band"))
        .agg(
            count("*").alias("open_claims"),
            F.sum("amount").alias("open_amount"),
            F.max(age).alias("oldest_days"),
        )
    )


def _spend_aggregates() -> list[Column]:
    return [count("*").alias("claim_count"), F.sum("amount").alias("total_amount")]


def _avg_amount() -> Column:
    return mean_from_total(F.sum("amount"), count("*")).alias("avg_amount")
