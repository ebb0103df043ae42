"""Quantiles, outliers, frequent codes, distinct-count sketches and samples of claims."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    sha2,
    substring,
    trunc,
    when,
    xxhash64,
)

from claimwright.functions.logic import first_matching_label
from claimwright.operators.summaries import period_labels, with_subtotals
from claimwright.plans.ordered import OrderedGroups
from claimwright.plans.skew import lookup_join
from claimwright.plans.staging import materialize

QUARTILES = {"q1": 1, "median_amount": 2, "q3": 3}
UPPER_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99, "p999": 0.999}


def amount_outliers(
    claims: DataFrame, min_claims: int = 20, iqr_multiplier: int = 3
) -> DataFrame:
    """Return claims whose amount is more than ``iqr_multiplier`` IQRs below Q1 or above Q3 for their procedure.

    Quartiles are exact. They are derived from cumulative counts over each procedure's distinct amounts,
    computed in $1,000 buckets so that the most frequent procedure is not processed by a single task.
    """
    coded_claims = claims.filter(col("procedure_code") != "")
    histogram = materialize(coded_claims.groupBy("procedure_code", "amount").count())
    procedure_counts = histogram.groupBy("procedure_code").agg(
        F.sum("count").alias("claims")
    )
    by_amount = OrderedGroups(
        ["procedure_code"], ["amount"], slices=[floor(col("amount") / 1_000)]
    )
    running_counts = by_amount.before(histogram, cheaper=(F.sum, col("count")))

    cumulative_count = coalesce("cheaper", lit(0)) + col("count")
    quartiles = (
        lookup_join(
            running_counts,
            procedure_counts.filter(col("claims") >= min_claims),
            ["procedure_code"],
            "inner",
        )
        .groupBy("procedure_code")
        .agg(
            *(
                F.min(
                    when(
                        cumulative_count * 4 >= col("claims") * quartile, col("amount")
                    )
                ).alias(name)
                for name, quartile in QUARTILES.items()
            )
        )
    )
    amount = col("amount")
    margin = iqr_multiplier * (col("q3") - col("q1"))
    side = first_matching_label(
        {"high": amount > col("q3") + margin, "low": amount < col("q1") - margin}
    )
    with_quartiles = lookup_join(coded_claims, quartiles, ["procedure_code"], "inner")
    return with_quartiles.select(
        *claims.columns, *QUARTILES, side.alias("side")
    ).filter(col("side").isNotNull())


def amount_quantiles(claims: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the median and upper percentiles per year and category, with a rank error of 1 / ``accuracy``."""
    estimates = percentile_approx("amount", list(UPPER_QUANTILES.values()), accuracy)
    return claims.groupBy("service_year", "diagnosis_category").agg(
        count("*").alias("claim_count"),
        *(estimates[index].alias(name) for index, name in enumerate(UPPER_QUANTILES)),
    )


def frequent_code_pairs(
    claims: DataFrame, min_support: Fraction = Fraction(1, 1_000)
) -> DataFrame:
    """Return the diagnosis and procedure pairs that make up at least ``min_support`` of all coded claims.

    Counts are partially aggregated before the shuffle, so exact counts cost no more than a sketch.
    """
    coded_claims = claims.filter(
        (col("diagnosis_code") != "") & (col("procedure_code") != "")
    )
    pairs = materialize(
        coded_claims.groupBy("diagnosis_code", "procedure_code").agg(
            count("*").alias("claim_count")
        )
    )
    with_total = pairs.withColumn(
        "total_claims", pairs.agg(F.sum("claim_count")).scalar()
    )
    return with_total.filter(
        col("claim_count") * min_support.denominator
        >= col("total_claims") * min_support.numerator
    )


def daily_patient_sketches(claims: DataFrame, precision: int = 13) -> DataFrame:
    """Compute the claim count and a mergeable HyperLogLog sketch of patients per service date and category.

    A sketch has at most 2 ** ``precision`` registers; 13 gives a standard error of about 1%.
    """
    # Hash the ids first: sketches ignore empty strings, which are valid ids here.
    return claims.groupBy("service_date", "diagnosis_category").agg(
        count("*").alias("claim_count"),
        hll_sketch_agg(xxhash64("patient_id"), precision).alias("patients"),
    )


def estimate_unique_patients(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into estimates per month, quarter and year, by category and with an "All" subtotal."""
    aggs = [
        F.sum("claim_count").alias("claim_count"),
        hll_union_agg("patients").alias("patients"),
    ]
    monthly = sketches.groupBy(
        trunc("service_date", "month").alias("month"), "diagnosis_category"
    ).agg(*aggs)
    grouped = with_subtotals(monthly, period_labels(col("month"))).groupBy(
        "period_label", "diagnosis_category"
    )
    return (
        grouped.agg(*aggs)
        .withColumn("approx_patients", hll_sketch_estimate("patients"))
        .drop("patients")
    )


def audit_sample(
    claims: DataFrame, salt: str, fraction: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Sample a fraction (rounded up) of distinct claims, stratified by diagnosis category and amount band.

    The sample takes the lowest SHA-256 digests of ``<salt>:<claim_id>``, so it is reproducible.
    Claim counts per digest prefix locate each stratum's cutoff. Only claims up to the cutoff are
    ranked, each within its own small prefix bucket.
    """
    strata_cols = ["diagnosis_category", "amount_category"]
    digest = sha2(concat(lit(f"{salt}:"), "claim_id"), 256)
    bucketed = materialize(
        claims.select(
            "claim_id", *strata_cols, "amount", substring(digest, 1, 4).alias("range")
        )
    )

    # At most 65,536 buckets per stratum, regardless of the number of claims.
    stratum_window = Window.partitionBy(*strata_cols)
    buckets = (
        bucketed.groupBy(*strata_cols, "range")
        .count()
        .select(
            *strata_cols,
            "range",
            (F.sum("count").over(stratum_window.orderBy("range")) - col("count")).alias(
                "earlier"
            ),
            F.sum("count").over(stratum_window).alias("stratum_claims"),
        )
    )
    sample_size = ceil(
        col("stratum_claims") * fraction.numerator / fraction.denominator
    )
    candidates = lookup_join(
        bucketed,
        buckets.filter(col("earlier") < sample_size),
        [*strata_cols, "range"],
        "inner",
    )
    rank = col("earlier") + row_number().over(
        Window.partitionBy(*strata_cols, "range").orderBy(digest)
    )
    return (
        candidates.withColumn("place", rank)
        .filter(col("place") <= sample_size)
        .select(
            "claim_id",
            *strata_cols,
            "amount",
            "stratum_claims",
            (col("stratum_claims") / sample_size).alias("weight"),
        )
    )
