"""Build dashboard series, cost rollups and anomaly bands from raw metric points.

Points are aggregated into time bins before any window function runs, so a window partition holds
at most one row per bin regardless of a deployment's volume.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    sort_array,
    timestamp_seconds,
    trunc,
    unix_seconds,
    when,
)

from claimwright.functions.logic import first_matching_label, mean_from_total
from claimwright.functions.times import DAY, FIVE_MINUTES, HOUR, bin_start, utc_date

SERIES_KEYS = ("deployment", "metric", "dimension")

# Daily metrics are gauges reported a few times a day. Timing metrics hold durations rather than counts.
DAILY_METRICS = ("BucketSizeBytes", "EstimatedCharges")
TIMING_METRICS = ("Duration",)


def aggregate_bins(
    df: DataFrame, keys: Sequence[str], seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate by key and UTC-aligned tumbling window on ``ts``. Also supports streaming DataFrames."""
    binned = df.groupBy(*keys, F.window("ts", f"{seconds} seconds")).agg(*aggregates)
    return binned.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "bin_start"
    )


def metric_rollup(points: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Compute summary statistics per series and time bin. Daily metrics are binned by day."""
    period = when(col("metric").isin(*DAILY_METRICS), DAY).otherwise(seconds)
    non_null = points.filter(col("metric_value").isNotNull())
    bins = non_null.groupBy(
        *SERIES_KEYS,
        bin_start("ts", period).alias("bin_start"),
        period.alias("period_seconds"),
    )
    return bins.agg(*bin_statistics())


def bin_statistics() -> list[Column]:
    """Return the aggregate expressions computed for each bin of a dashboard series."""
    value = col("metric_value")
    return [
        count(value).alias("samples"),
        F.sum(value).alias("total"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
        mean_from_total(F.sum(value), count(value)).alias("average"),
    ]


def cost_rollup(points: DataFrame) -> DataFrame:
    """Compute daily, month-to-date and monthly cost per deployment. Charges are running totals within a day."""
    charges = points.filter(
        (col("metric") == "EstimatedCharges")
        & (col("dimension") == "USD")
        & col("metric_value").isNotNull()
    )
    daily = charges.groupBy("deployment", utc_date("ts").alias("cost_date")).agg(
        F.max("metric_value").alias("daily_cost")
    )
    mtd_window = Window.partitionBy("deployment", trunc("cost_date", "month")).orderBy(
        "cost_date"
    )
    month_window = mtd_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cost = F.sum("daily_cost")
    return daily.withColumns(
        {
            "month_to_date": cost.over(mtd_window),
            "monthly_cost": cost.over(month_window),
        }
    )


def anomaly_bands(
    points: DataFrame,
    until: datetime | None = None,
    lookback: int = 48,
    min_bins: int = 12,
    iqr_factor: float = 3.0,
) -> DataFrame:
    """Compute each series' expected range from its history and flag the bins outside it.

    Counts are summed and timings averaged per hour; daily metrics use the daily maximum. Missing hours in
    count series are zero-filled up to ``until`` (or the last point, if unset) so that outages are visible.

    The band extends ``iqr_factor`` interquartile ranges (IQR) below Q1 and above Q3 of the previous
    ``lookback`` bins. Using quartiles prevents one incident from widening the band and masking the next.
    The IQR is floored at the greater of 1 and 2% of the absolute median, so noise in a flat series is not
    flagged. After a few days of history, each hour is compared with the same hour over the past week to
    account for daily seasonality. ``verdict`` is learning, high, low or normal.
    """

    def quantile(column: str, q: float, min_samples: int) -> Column:
        return when(
            size(column) >= min_samples,
            element_at(column, ceil(size(column) * q).cast("int")),
        )

    def collect_history(value: Column, num_bins: int, *extra_keys: Column) -> Column:
        window = (
            Window.partitionBy(*SERIES_KEYS, *extra_keys)
            .orderBy("bin_start")
            .rowsBetween(-num_bins, -1)
        )
        return sort_array(collect_list(value).over(window))

    bins = _aggregate_and_fill_bins(points, until)
    observed = col("observed")
    with_history = (
        bins.withColumn(
            "same_hour", collect_history(observed, 7, unix_seconds("bin_start") % DAY)
        )
        .withColumn(
            "usual",
            when(
                col("period_seconds") == HOUR, quantile("same_hour", 0.5, min_samples=3)
            ),
        )
        .withColumns(
            {
                "levels": collect_history(observed, lookback),
                "departures": collect_history(observed - col("usual"), lookback),
            }
        )
    )
    q1, median, q3 = (
        coalesce(
            col("usual") + quantile("departures", q, min_bins),
            quantile("levels", q, min_bins),
        )
        for q in (0.25, 0.5, 0.75)
    )
    margin = iqr_factor * greatest(q3 - q1, F.abs(median) * 0.02, lit(1.0))
    with_bounds = with_history.select(
        *bins.columns,
        median.alias("expected"),
        (q1 - margin).alias("lower_bound"),
        (q3 + margin).alias("upper_bound"),
    )
    verdict = first_matching_label(
        {
            "learning": col("expected").isNull(),
            "high": observed > col("upper_bound"),
            "low": observed < col("lower_bound"),
        },
        "normal",
    )
    return with_bounds.withColumn("verdict", verdict)


def _aggregate_and_fill_bins(points: DataFrame, until: datetime | None) -> DataFrame:
    """Aggregate to one value per series and bin, zero-filling missing hours for count metrics."""
    metric = col("metric")
    start = unix_seconds("bin_start")
    observed = (
        when(col("hour") > start, 0.0)
        .when(metric.isin(*DAILY_METRICS), col("maximum").cast("double"))
        .when(metric.isin(*TIMING_METRICS), col("average"))
        .otherwise(col("total").cast("double"))
    )
    end = lit(until and int(until.timestamp())).cast("long")
    next_start = coalesce(
        lead(start).over(Window.partitionBy(*SERIES_KEYS).orderBy("bin_start")), end
    )
    last_fill_hour = when(
        ~metric.isin(*DAILY_METRICS, *TIMING_METRICS), least(next_start, end) - HOUR
    )
    return (
        metric_rollup(points, HOUR)
        .withColumn("last_hour", greatest(last_fill_hour, start))
        .withColumn("hour", explode(sequence(start, "last_hour", lit(HOUR))))
        .select(
            *SERIES_KEYS,
            timestamp_seconds("hour").alias("bin_start"),
            "period_seconds",
            observed.alias("observed"),
        )
    )
