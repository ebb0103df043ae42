"""Daily claim volume forecasts for capacity planning."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    collect_set,
    datediff,
    explode,
    floor,
    from_json,
    lit,
    map_from_entries,
    min_by,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    weekday,
    when,
)

from claimwright.plans.staging import materialize

# Candidate smoothing factors: the weight of the latest week in a category's level.
SMOOTHING_CHOICES = [0.15, 0.25, 0.4, 0.6, 0.8, 1.0]
# Weekly decay factor applied to older data when estimating weekday shares.
WEEKDAY_DECAY = 0.9


def forecast_volume(claims: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast daily claim counts per category from ``start``, alongside the actual counts.

    The forecast is the category's weekly level times the weekday's share of claims. Both use all earlier
    weeks, with weights that decay with age. The level is an exponentially smoothed weekly count, using the
    smoothing factor with the lowest historical error. A week with no claims at all is treated as a gap in
    the data feed and skipped. Claims are pre-aggregated by day, so the fit runs on a small dataset.
    """
    daily = materialize(
        claims.groupBy("diagnosis_category", "service_date").agg(
            F.count("*").alias("actual_claims")
        )
    )
    weeks_back = floor((datediff(lit(start), "service_date") - 1) / 7)
    history = daily.filter(col("service_date") < start).withColumn(
        "weeks_back", weeks_back
    )

    age_weeks = col("weeks_back") - history.agg(F.min("weeks_back")).scalar()
    weighted = history.withColumn(
        "claims", col("actual_claims") * F.pow(lit(WEEKDAY_DECAY), age_weeks)
    )
    by_weekday = weighted.groupBy(weekday("service_date").alias("weekday"))
    weekday_totals = materialize(by_weekday.agg(F.sum("claims").alias("claims")))
    weekday_share = coalesce(
        col("claims") / weekday_totals.agg(F.sum("claims")).scalar(), lit(0.0)
    )
    return (
        _weekly_levels(history)
        .withColumn(
            "service_date",
            explode(sequence(lit(start), lit(start + timedelta(days - 1)))),
        )
        .join(weekday_totals, weekday("service_date") == col("weekday"), "left")
        .join(daily, ["diagnosis_category", "service_date"], "left")
        .select(
            "diagnosis_category",
            "service_date",
            coalesce("actual_claims", lit(0)).alias("actual_claims"),
            (col("level") * weekday_share).alias("forecast_claims"),
        )
    )


def _weekly_levels(history: DataFrame) -> DataFrame:
    """Return each category's ``level``, using the smoothing factor with the lowest error across all categories."""

    def update_state(state: Column, count: Column) -> Column:
        # Initialize the level from the first week with claims.
        level = when(state["level"] > 0, state["level"]).otherwise(count)
        error = count - level
        return struct(
            (level + col("weight") * error).alias("level"),
            (state["error"] + F.abs(error)).alias("error"),
        )

    weekly = history.groupBy("diagnosis_category", "weeks_back").agg(
        F.sum("actual_claims").alias("claims")
    )
    counts_by_week = map_from_entries(collect_list(struct("weeks_back", "claims")))
    active_weeks = history.agg(
        sort_array(collect_set("weeks_back"), asc=False)
    ).first()[0]
    weeks = from_json(lit(str(active_weeks)), "array<bigint>")
    weekly_series = transform(
        weeks, lambda week: coalesce(try_element_at("by_week", week), lit(0))
    )
    fit = aggregate(
        weekly_series,
        struct(lit(0.0).alias("level"), lit(0.0).alias("error")),
        update_state,
    )
    fits = (
        weekly.groupBy("diagnosis_category")
        .agg(counts_by_week.alias("by_week"))
        .withColumn("weight", explode(lit(SMOOTHING_CHOICES)))
        .withColumn("fit", fit)
    )
    errors = fits.groupBy("weight").agg(F.sum("fit.error").alias("error"))
    best_weight = errors.agg(min_by("weight", struct("error", "weight"))).scalar()
    return fits.filter(col("weight") == best_weight).select(
        "diagnosis_category", "fit.level"
    )
