"""Evaluate threshold alarms over metric series and derive incidents from their states."""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from decimal import Decimal
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from claimwright.functions.logic import (
    all_matching_labels,
    first_matching_label,
    map_lookup,
    mean_from_total,
)
from claimwright.functions.times import DAY, FIVE_MINUTES, HOUR, bin_number
from claimwright.operators import events
from claimwright.operators.logs import error_lines

OK = "OK"
ALARM = "ALARM"
INSUFFICIENT_DATA = "INSUFFICIENT_DATA"
SERIES_KEY = ("deployment", "alarm")

_COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
}
# Series are evaluated in chunks of this many bins, so task size does not depend on series length.
_STRETCH_BINS = 4_096


@dataclass(frozen=True)
class Alarm:
    """An alarm that fires when a statistic breaches its threshold in ``periods`` consecutive bins.

    ``empty_bins`` sets how bins without data points are treated; "unknown" yields INSUFFICIENT_DATA.
    """

    name: str
    metric: str
    dimension: str
    statistic: Literal["sum", "mean", "maximum"]
    period_seconds: int
    periods: int
    comparison: Literal[">", ">=", "<", "<="]
    threshold: Decimal | int
    empty_bins: Literal["unknown", "breach", "pass"] = "unknown"


# Alarms evaluated for every deployment.
STANDARD_ALARMS = (
    Alarm(
        "latency",
        "Duration",
        "trigger",
        "mean",
        FIVE_MINUTES,
        3,
        ">",
        240_000,
        empty_bins="pass",
    ),
    Alarm(
        "low_volume",
        "Invocations",
        "trigger",
        "sum",
        HOUR,
        2,
        "<",
        10,
        empty_bins="breach",
    ),
    Alarm("failed_tasks", "FailedTasks", "etl", "sum", FIVE_MINUTES, 1, ">=", 1),
    Alarm("storage_errors", "4xxErrors", "data", "sum", FIVE_MINUTES, 2, ">", 10),
    Alarm("cost", "EstimatedCharges", "USD", "maximum", DAY, 1, ">", 100),
    Alarm("trigger_errors", "Errors", "trigger", "sum", FIVE_MINUTES, 2, ">=", 1),
    Alarm("validator_errors", "Errors", "validator", "sum", FIVE_MINUTES, 2, ">=", 1),
)


def bin_points(points: DataFrame, alarms: Sequence[Alarm]) -> DataFrame:
    """Aggregate data points by deployment, alarm and ``bin`` number. Supports streaming DataFrames."""
    value = col("metric_value")
    matching_alarms = all_matching_labels(
        {
            alarm.name: (col("metric") == alarm.metric)
            & (col("dimension") == alarm.dimension)
            for alarm in alarms
        }
    )
    return (
        points.filter(
            value.isNotNull()
            & col("metric").isin(sorted({alarm.metric for alarm in alarms}))
        )
        .withColumn("alarm", explode(matching_alarms))
        .groupBy(*SERIES_KEY, alarm_bin_number(col("ts"), alarms).alias("bin"))
        .agg(
            count("*").alias("samples"),
            F.sum(value).alias("total"),
            F.max(value).alias("maximum"),
        )
    )


def alarm_bin_number(timestamp: Column, alarms: Sequence[Alarm]) -> Column:
    """Return the timestamp's bin number, using the period of the row's ``alarm``."""
    return bin_number(timestamp, _lookup_alarm_setting(alarms, "period_seconds"))


def evaluate_alarms(
    points: DataFrame, as_of: datetime, alarms: Sequence[Alarm] = STANDARD_ALARMS
) -> DataFrame:
    """Return each series' state in every bin from its first data point to ``as_of``, including empty bins."""
    bins = bin_points(points.filter(col("ts") < as_of), alarms)
    spans = bins.groupBy(*SERIES_KEY).agg(F.min("bin").alias("first_bin"))
    return evaluate_spans(
        bins,
        spans.withColumns(
            {"from_bin": col("first_bin"), "to_bin": last_bin_before(as_of, alarms)}
        ),
        alarms,
    )


def last_bin_before(timestamp: datetime, alarms: Sequence[Alarm]) -> Column:
    """Return the last bin that starts before the timestamp."""
    return alarm_bin_number(lit(timestamp - timedelta(microseconds=1)), alarms)


def evaluate_spans(
    bins: DataFrame, spans: DataFrame, alarms: Sequence[Alarm]
) -> DataFrame:
    """Evaluate each series from ``from_bin`` to ``to_bin``; ``first_bin`` marks the start of its history.

    Each chunk includes the lookback bins that its states depend on, so chunks are evaluated independently.
    """
    max_periods = max(alarm.periods for alarm in alarms)
    chunk_starts = sequence("from_bin", "to_bin", lit(_STRETCH_BINS))
    chunks = spans.filter(col("from_bin") <= col("to_bin")).withColumn(
        "stretch", explode(chunk_starts)
    )
    lookback_start = greatest(col("stretch") - max_periods, "first_bin")
    chunk_end = least(col("stretch") + _STRETCH_BINS - 1, "to_bin")
    grid = chunks.withColumn(
        "bin", explode(sequence(lookback_start, chunk_end))
    ).select(*SERIES_KEY, "stretch", "bin")
    flagged_bins = grid.join(bins, [*SERIES_KEY, "bin"], "left").withColumn(
        "breach", _per_alarm(alarms, _is_breaching)
    )

    chunk_window = Window.partitionBy(*SERIES_KEY, "stretch").orderBy("bin")
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)

    def has_consecutive_periods(is_reset: Column) -> Column:
        last_reset = coalesce(
            F.max(when(is_reset, col("bin"))).over(running_window),
            F.min("bin").over(running_window) - 1,
        )
        return col("bin") - last_reset >= _lookup_alarm_setting(alarms, "periods")

    state = first_matching_label(
        {
            INSUFFICIENT_DATA: ~has_consecutive_periods(col("breach").isNull()),
            ALARM: has_consecutive_periods(~col("breach")),
        },
        OK,
    )
    period = _lookup_alarm_setting(alarms, "period_seconds")
    return (
        flagged_bins.withColumn("alarm_state", state)
        .withColumn(
            "previous_state",
            lag("alarm_state", default=INSUFFICIENT_DATA).over(chunk_window),
        )
        .filter(col("bin") >= col("stretch"))
        .select(
            *SERIES_KEY,
            timestamp_seconds(col("bin") * period).alias("bin_start"),
            _per_alarm(alarms, _statistic).alias("statistic"),
            "previous_state",
            "alarm_state",
        )
    )


def transitions(states: DataFrame) -> DataFrame:
    """Return the bins in which a series changes state."""
    return states.filter(col("alarm_state") != col("previous_state"))


def transitions_to_alarm(states: DataFrame) -> DataFrame:
    """Return the bins in which a series enters ALARM."""
    return transitions(states).filter(col("alarm_state") == ALARM)


def alert_events(
    states: DataFrame, environment: str, event_type: str = "alarm", revision: int = 0
) -> DataFrame:
    """Build an event for each transition to ALARM. For a given bin, the highest revision takes precedence."""
    revision_cols = [lit(revision).alias("revision")] if revision else []
    key_cols = [
        *SERIES_KEY,
        unix_seconds("bin_start").alias("bin_start"),
        *revision_cols,
    ]
    payload_cols = [
        *SERIES_KEY,
        "statistic",
        "previous_state",
        "alarm_state",
        *revision_cols,
    ]
    return events.to_events(
        transitions_to_alarm(states),
        event_type,
        key_cols,
        col("bin_start"),
        environment,
        payload_cols,
    )


def find_incidents(
    states: DataFrame,
    logs: DataFrame,
    as_of: datetime,
    alarms: Sequence[Alarm] = STANDARD_ALARMS,
) -> DataFrame:
    """Group consecutive ALARM bins into incidents and count the deployment's error lines during each.

    Error lines are counted per bin first, which turns the range join into an equi-join on bins.
    """
    state_changes = transitions(states).withColumn(
        "bin", alarm_bin_number(col("bin_start"), alarms)
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("bin")
    incidents = state_changes.select(
        *SERIES_KEY,
        "alarm_state",
        _lookup_alarm_setting(alarms, "period_seconds").alias("period"),
        col("bin").alias("start_bin"),
        coalesce(
            lead("bin").over(series_window), last_bin_before(as_of, alarms) + 1
        ).alias("end_bin"),
        lead("alarm_state").over(series_window).alias("next_state"),
    ).filter(col("alarm_state") == ALARM)

    periods = sorted({alarm.period_seconds for alarm in alarms})
    errors_per_bin = (
        error_lines(logs, "deployment")
        .withColumn("period", explode(lit(periods)))
        .groupBy("deployment", "period", bin_number("ts", col("period")).alias("bin"))
        .agg(
            count("*").alias("lines"), F.min(struct("ts", "log_id")).alias("first_line")
        )
    )
    return (
        incidents.withColumn("bin", explode(sequence("start_bin", col("end_bin") - 1)))
        .join(errors_per_bin, ["deployment", "period", "bin"], "left")
        .groupBy(*incidents.columns)
        .agg(F.sum("lines").alias("lines"), F.min("first_line").alias("first_line"))
        .select(
            *SERIES_KEY,
            timestamp_seconds(col("start_bin") * col("period")).alias("started_at"),
            timestamp_seconds(col("end_bin") * col("period")).alias("ended_at"),
            (col("end_bin") - col("start_bin")).alias("bins"),
            "next_state",
            coalesce("lines", lit(0)).alias("error_lines"),
            col("first_line.log_id").alias("first_error_log_id"),
        )
    )


def _lookup_alarm_setting(alarms: Sequence[Alarm], attribute: str) -> Column:
    return map_lookup(
        {alarm.name: getattr(alarm, attribute) for alarm in alarms}, col("alarm")
    )


def _per_alarm(
    alarms: Sequence[Alarm], build_expr: Callable[[Alarm], Column]
) -> Column:
    return coalesce(
        *(when(col("alarm") == alarm.name, build_expr(alarm)) for alarm in alarms)
    )


def _statistic(alarm: Alarm) -> Column:
    total = col("total")
    statistics = {
        "sum": total,
        "mean": mean_from_total(total, col("samples")),
        "maximum": col("maximum"),
    }
    return statistics[alarm.statistic].cast("double")


def _is_breaching(alarm: Alarm) -> Column:
    """Return whether a bin breaches, or null if unknown. Compares decimals to stay exact at the threshold."""
    value = col("maximum" if alarm.statistic == "maximum" else "total")
    threshold = (
        col("samples") * alarm.threshold
        if alarm.statistic == "mean"
        else lit(alarm.threshold)
    )
    empty_bin_result = {"unknown": None, "breach": True, "pass": False}[
        alarm.empty_bins
    ]
    return coalesce(
        _COMPARISONS[alarm.comparison](value, threshold), lit(empty_bin_result)
    )
