"""Coverage checks, identity resolution and erasure requests based on the patient feed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit, when

from claimwright.fields import ROW_KEY
from claimwright.functions.categories import risk_tier
from claimwright.functions.logic import null_as_false
from claimwright.functions.parsing import TOTAL_TYPE, normalize_id
from claimwright.plans.graphs import connected_components
from claimwright.plans.ordered import as_of_join
from claimwright.plans.skew import lookup_join
from claimwright.plans.staging import materialize


def find_uncovered_claims(claims: DataFrame, feed: DataFrame) -> DataFrame:
    """Return claims whose patient is missing from the feed or had no coverage on the service date.

    A date is covered if and only if it is on or before the latest end date of the periods started by then.
    This avoids both merging overlapping coverage periods and a range join against claims.
    """
    coverage_end = coalesce("cover_end", lit(date.max))
    periods = _clean_patient_ids(feed).select(
        "patient_id",
        col("cover_start").alias("service_date"),
        when(col("cover_start") <= coverage_end, coverage_end).alias("covered_until"),
    )
    # Enrollment rows have a null date, so they sort before all of the patient's claims.
    enrolled = periods.select("patient_id", lit(True).alias("enrolled"))
    coverage = periods.filter(col("covered_until").isNotNull()).unionByName(
        enrolled, allowMissingColumns=True
    )

    claim_rows = claims.select(*ROW_KEY, "patient_id", "service_date", "amount")
    joined = as_of_join(claim_rows, coverage, ["patient_id"], "service_date")
    return joined.filter(
        ~null_as_false(col("covered_until") >= col("service_date"))
    ).select(
        *claim_rows.columns,
        when(col("enrolled"), "outside_cover")
        .otherwise("unknown_patient")
        .alias("reason"),
        col("covered_until").alias("last_covered"),
    )


def score_person_risk(feed: DataFrame, claims: DataFrame) -> DataFrame:
    """Resolve patient IDs to people by following prior-ID links transitively, then score risk per person."""
    edges = feed.select(
        normalize_id("patient_id").alias("node"),
        normalize_id("prior_patient_id").alias("neighbour"),
    )
    ids = (
        edges.select(explode(array("node", "neighbour")).alias("patient_id"))
        .dropna()
        .distinct()
    )
    patient_totals = claims.groupBy("patient_id").agg(
        count("*").alias("claims"), F.sum("amount").alias("amount")
    )
    members = materialize(
        ids.join(
            connected_components(edges).withColumnRenamed("node", "patient_id"),
            "patient_id",
            "left",
        )
        .join(patient_totals, "patient_id", "left")
        .withColumn("component", coalesce("component", "patient_id"))
    )
    person_totals = members.groupBy("component").agg(
        F.min("patient_id").alias("person_id"),
        count("*").alias("linked_ids"),
        coalesce(F.sum("claims"), lit(0)).alias("person_claims"),
        coalesce(F.sum("amount"), lit(0)).cast(TOTAL_TYPE).alias("person_amount"),
    )
    scored = person_totals.withColumn(
        "risk_score", risk_tier(col("person_claims"), col("person_amount"))
    )
    return lookup_join(
        members.select("patient_id", "component"), scored, ["component"]
    ).drop("component")


def get_erasure_requests(feed: DataFrame) -> DataFrame:
    """Return the distinct IDs of patients who requested deletion of their claims."""
    return (
        _clean_patient_ids(feed.filter("erase_requested"))
        .select("patient_id")
        .distinct()
    )


def _clean_patient_ids(feed: DataFrame) -> DataFrame:
    return feed.withColumn("patient_id", normalize_id("patient_id")).filter(
        col("patient_id").isNotNull()
    )
