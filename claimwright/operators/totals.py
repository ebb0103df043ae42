"""Claim counts and amounts per provider and per patient."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    lag,
    lit,
    unix_date,
)

from claimwright.functions.categories import risk_tier
from claimwright.functions.logic import mean_from_total, alias_columns
from claimwright.functions.parsing import TOTAL_TYPE
from claimwright.plans.skew import (
    Transform,
    apply_by_group_size,
    lookup_join,
    skew_aware_join,
)
from claimwright.plans.staging import materialize


def provider_aggregates() -> dict[str, Column]:
    """Return the per-provider aggregate expressions, keyed by output column name."""
    return {
        "provider_claim_count": count("*"),
        "provider_total_amount": F.sum("amount"),
    }


def patient_aggregates() -> dict[str, Column]:
    """Return the per-patient aggregate expressions, keyed by output column name."""
    return {"patient_total_claims": count("*"), "patient_total_amount": F.sum("amount")}


def provider_avg_amount() -> Column:
    """Compute the mean claim amount from the ``provider_aggregates`` columns."""
    return mean_from_total(col("provider_total_amount"), col("provider_claim_count"))


def patient_risk() -> Column:
    """Compute the risk tier from the ``patient_aggregates`` columns."""
    return risk_tier(col("patient_total_claims"), col("patient_total_amount"))


def add_provider_stats(claims: DataFrame) -> DataFrame:
    """Add the provider's claim count, total amount and mean amount over the whole input to each claim."""
    provider_stats = claims.groupBy("provider_id").agg(
        *alias_columns(provider_aggregates())
    )
    return lookup_join(claims, provider_stats, ["provider_id"]).withColumn(
        "provider_avg_amount", provider_avg_amount()
    )


def patient_risk_tiers(claims: DataFrame) -> DataFrame:
    """Return one row per patient with the claim count, total amount and risk tier over the whole input."""
    return (
        claims.groupBy("patient_id")
        .agg(*alias_columns(patient_aggregates()))
        .withColumn("risk_score", patient_risk())
    )


def rolling_patient_risk(claims: DataFrame, days: int = 90) -> DataFrame:
    """Compute the trailing-window risk tier and the previous tier for each patient and service date.

    Claims are pre-aggregated by day, so a patient's window holds at most one row per calendar day.
    """
    daily_totals = claims.groupBy("patient_id", "service_date").agg(
        *alias_columns(patient_aggregates())
    )
    patient_window = Window.partitionBy("patient_id").orderBy(unix_date("service_date"))
    trailing_window = patient_window.rangeBetween(1 - days, 0)
    rolling_totals = daily_totals.select(
        "patient_id",
        "service_date",
        F.sum("patient_total_claims").over(trailing_window).alias("window_claims"),
        F.sum("patient_total_amount")
        .over(trailing_window)
        .cast(TOTAL_TYPE)
        .alias("window_amount"),
    )
    scored = rolling_totals.withColumn(
        "risk_score", risk_tier(col("window_claims"), col("window_amount"))
    )
    return scored.withColumn(
        "previous_risk_score", lag("risk_score").over(patient_window)
    )


def add_scoped_aggregates(
    claims: DataFrame,
    scope_keys: Sequence[str],
    aggregates_by_key: Mapping[str, Mapping[str, Column]],
    sized_by: DataFrame | None = None,
    then: Transform = lambda df: df,
    partitions: int | None = None,
) -> DataFrame:
    """Add aggregates per id column, e.g. ``{"patient_id": patient_aggregates()}``, within each scope.

    A scope (usually a file) that fits in one task is shuffled once for all of its windows and for any
    join on ``scope_keys`` that ``then`` adds. Larger scopes are pre-aggregated and joined back instead.
    If ``partitions`` is omitted, the session config determines the partition count for the windows.
    """

    def aggregate_with_windows(df: DataFrame) -> DataFrame:
        df = (
            df.repartition(partitions, *scope_keys)
            if partitions
            else df.repartition(*scope_keys)
        )
        for key, aggregates in aggregates_by_key.items():
            window = Window.partitionBy(*scope_keys, key)
            df = df.withColumns(
                {name: expr.over(window) for name, expr in aggregates.items()}
            )
        return then(df)

    def aggregate_with_joins(df: DataFrame) -> DataFrame:
        if not aggregates_by_key:
            return then(df)
        # Build non-null join keys, since null ids form a group too. All id columns are aggregated in one pass.
        join_keys = [concat_ws(":", lit(key), key) for key in aggregates_by_key]
        agg_exprs = [
            expr
            for aggregates in aggregates_by_key.values()
            for expr in alias_columns(aggregates)
        ]
        exploded = df.withColumn("_id", explode(array(*join_keys)))
        aggregated = materialize(exploded.groupBy(*scope_keys, "_id").agg(*agg_exprs))
        joined = df
        for (key, aggregates), join_key in zip(aggregates_by_key.items(), join_keys):
            lookup_df = aggregated.filter(col("_id").startswith(key)).select(
                *scope_keys, "_id", *aggregates
            )
            joined = skew_aware_join(
                joined.withColumn("_id", join_key), lookup_df, [*scope_keys, "_id"]
            ).drop("_id")
        return then(joined)

    return apply_by_group_size(
        claims, scope_keys, aggregate_with_windows, aggregate_with_joins, sized_by
    )
