"""Build the SCD Type 2 provider dimension and summarize claims by point-in-time provider attributes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lag,
    last,
    lit,
    month,
    struct,
    when,
    year,
)

from claimwright.functions.logic import first_matching_label
from claimwright.functions.parsing import TOTAL_TYPE, normalize_id
from claimwright.plans.skew import last_per_key

PROVIDER_ATTRIBUTES = ("specialty", "region_code", "in_network")
UNKNOWN = "unknown"


def get_rejected_changes(feed: DataFrame) -> DataFrame:
    """Return the raw feed records missing a provider ID or effective date, with a ``reason`` column added."""
    return feed.withColumn("reason", _reject_reason()).filter(col("reason").isNotNull())


def get_accepted_changes(feed: DataFrame) -> DataFrame:
    """Return the valid feed records with normalized provider IDs."""
    return feed.filter(_reject_reason().isNull()).withColumn(
        "provider_id", normalize_id("provider_id")
    )


def resolve_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate to the last received record per provider and effective date, and derive version boundaries.

    ``starts_version`` is false for a no-op record. These are retained because a late-arriving,
    backdated record may be inserted before them. ``valid_to`` is the date of the next attribute change.
    Each window partition holds at most one row per calendar day.
    """
    latest = last_per_key(
        changes, ["provider_id", "effective_date"], ["received_at", "change_id"]
    )
    provider_window = Window.partitionBy("provider_id")
    attributes = struct(*PROVIDER_ATTRIBUTES)
    starts_version = ~attributes.eqNullSafe(
        lag(attributes).over(provider_window.orderBy("effective_date"))
    )
    lookahead_window = provider_window.orderBy(desc("effective_date")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    valid_to = F.min(when(col("starts_version"), col("effective_date"))).over(
        lookahead_window
    )
    return latest.withColumn("starts_version", starts_version).withColumn(
        "valid_to", valid_to
    )


def build_scd2_versions(resolved_changes: DataFrame) -> DataFrame:
    """Return one row per provider and validity period, without gaps or overlaps. ``valid_to`` is exclusive."""
    return resolved_changes.filter("starts_version").select(
        "provider_id",
        col("effective_date").alias("valid_from"),
        "valid_to",
        *PROVIDER_ATTRIBUTES
    )


def build_provider_history(feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 provider table from the full change feed."""
    return build_scd2_versions(resolve_changes(get_accepted_changes(feed)))


def specialty_monthly_summary(claims: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate claims by month and by the provider's specialty and network status as of the service date.

    Claims are pre-aggregated per provider and day, then unioned with provider versions for a forward fill,
    so even the highest-volume provider's window partition holds at most two rows per calendar day.
    """
    daily_totals = claims.groupBy("provider_id", col("service_date").alias("day")).agg(
        count("*").alias("claims"), F.sum("amount").alias("amount")
    )
    versions = history.select(
        "provider_id",
        col("valid_from").alias("day"),
        struct("specialty", "in_network").alias("version"),
    )
    provider_window = Window.partitionBy("provider_id").orderBy(
        "day", asc_nulls_first("claims")
    )
    matched = (
        daily_totals.unionByName(versions, allowMissingColumns=True)
        .withColumn("version", last("version", ignorenulls=True).over(provider_window))
        .filter(col("claims").isNotNull())
    )
    in_network = col("version.in_network")
    return matched.groupBy(
        year("day").alias("service_year"),
        month("day").alias("service_month"),
        coalesce("version.specialty", lit(UNKNOWN)).alias("specialty"),
        first_matching_label(
            {"unlisted": col("version").isNull(), "in": in_network, "out": ~in_network},
            UNKNOWN,
        ).alias("network"),
    ).agg(
        F.sum("claims").alias("claim_count"),
        F.sum("amount").cast(TOTAL_TYPE).alias("total_amount"),
        count_distinct("provider_id").alias("unique_providers"),
    )


def _reject_reason() -> Column:
    return first_matching_label(
        {
            "missing_provider_id": normalize_id("provider_id").isNull(),
            "missing_effective_date": col("effective_date").isNull(),
        }
    )
