"""Log metrics and alarms maintained incrementally from streams of log records and metric points."""

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter

from claimwright.jobs.outputs import record_events
from claimwright.operators import logs
from claimwright.operators.alarms import (
    SERIES_KEY,
    STANDARD_ALARMS,
    Alarm,
    transitions_to_alarm,
    alert_events,
    alarm_bin_number,
    bin_points,
    evaluate_spans,
    transitions,
)
from claimwright.plans.staging import materialize, union_all
from claimwright.sinks.keyed import KeyedTable
from claimwright.streaming.base import StreamJob

ALLOWED_LATENESS = timedelta(minutes=10)


def is_late(allowed_delay: timedelta) -> Column:
    """Flag rows received more than ``allowed_delay`` after their event time, regardless of batch boundaries."""
    return unix_micros("received_at") - unix_micros("ts") > allowed_delay // timedelta(
        microseconds=1
    )


@dataclass
class LogMetrics(StreamJob):
    """Maintain five-minute time series of log-derived metrics, including open bins.

    Late records go to ``late_log_records``; all others are aggregated regardless of arrival order.
    Records are deduplicated by ``log_id``, so the state store retains every ID.
    """

    inputs = ("log_records",)
    SCHEMA = "deployment string, metric string, bin_start timestamp, samples bigint, total double, maximum double"

    allowed_delay: timedelta = ALLOWED_LATENESS

    @cached_property
    def series(self) -> KeyedTable:
        return self._table(
            "log_metric_series", self.SCHEMA, ["deployment", "metric", "bin_start"]
        )

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        late_filter = is_late(self.allowed_delay)
        points = logs.metric_points(records.filter(~late_filter)).dropDuplicates(
            ["log_id"]
        )
        return {
            "series": self._per_batch(points, self._add_points),
            "late": self._to_folder(
                records.filter(late_filter).dropDuplicates(["log_id"]),
                "late_log_records",
            ),
        }

    def result(self) -> DataFrame:
        return self.series.read()

    def _add_points(self, points: DataFrame, batch_id: int) -> None:
        _merge_bins(self.series, logs.aggregate_metric_series(points), batch_id)


@dataclass
class AlarmMonitor(StreamJob):
    """Evaluate alarms as their bins close, and record one alert per transition to ALARM.

    A bin closes once its allowed lateness has elapsed. After each batch, evaluation of every series
    resumes where it left off, or from the earliest bin that the batch changed. No batches run without
    input, so call ``tick`` periodically to detect when all data has stopped arriving.
    ``until`` sets an end time for evaluation, as needed for backfills.

    A point that was received on time but reaches the job after its bin closed is still included. If it
    invalidates a transition to ALARM, an ``alarm_retracted`` event retracts the alert.
    """

    inputs = ("metric_points",)
    BIN_SCHEMA = """
        deployment string, alarm string, bin bigint, samples bigint, total decimal(28,2), maximum decimal(18,2)"""
    STATE_SCHEMA = """
        deployment string, alarm string, bin_start timestamp,
        previous_state string, alarm_state string, statistic double"""

    alarms: Sequence[Alarm] = STANDARD_ALARMS
    allowed_delay: timedelta = ALLOWED_LATENESS
    until: datetime | None = None
    _writing: Lock = field(default_factory=Lock, init=False, repr=False)

    @cached_property
    def bins(self) -> KeyedTable:
        return self._table("alarm_bins", self.BIN_SCHEMA, [*SERIES_KEY, "bin"])

    @cached_property
    def states(self) -> KeyedTable:
        return self._table(
            "alarm_states", self.STATE_SCHEMA, [*SERIES_KEY, "bin_start"]
        )

    @cached_property
    def progress(self) -> KeyedTable:
        """Table tracking the first bin and the last evaluated bin of each series."""
        return self._table(
            "alarm_progress",
            "deployment string, alarm string, first_bin bigint, done bigint",
            SERIES_KEY,
        )

    def writers(self, points: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_points = points.filter(~is_late(self.allowed_delay))
        eligible_points = (
            on_time_points
            if self.until is None
            else on_time_points.filter(col("ts") < self.until)
        )
        return {"alarms": self._per_batch(eligible_points, self._add_points)}

    def result(self) -> DataFrame:
        """Return all alarm state transitions so far."""
        return transitions(self.states.read())

    def tick(self) -> None:
        self.evaluate_until(self.context.as_of - self.allowed_delay)

    def evaluate_until(self, cutoff: datetime) -> None:
        """Evaluate all bins that end at or before ``cutoff``, including bins with no points."""
        with self._writing:
            self._evaluate(cutoff, changed=self.bins.read(before=0))

    def _add_points(self, points: DataFrame, batch_id: int) -> None:
        max_received_at = points.agg(unix_seconds(F.max("received_at"))).first()[0]
        if max_received_at is not None:
            with self._writing:
                changed = _merge_bins(
                    self.bins, bin_points(points, self.alarms), batch_id
                )
                self._evaluate(
                    datetime.fromtimestamp(max_received_at, UTC) - self.allowed_delay,
                    changed,
                )

    def _evaluate(self, cutoff: datetime, changed: DataFrame) -> None:
        last_bin = (
            alarm_bin_number(lit(min(cutoff, self.until or cutoff)), self.alarms) - 1
        )
        first_bin = least(F.min("first_bin"), F.min("changed"))
        spans = materialize(
            union_all(
                [
                    self.progress.read(),
                    changed.select(*SERIES_KEY, col("bin").alias("changed")),
                ]
            )
            .groupBy(*SERIES_KEY)
            .agg(
                first_bin.alias("first_bin"),
                least(greatest(F.max("done") + 1, first_bin), F.min("changed")).alias(
                    "from_bin"
                ),
                greatest(F.max("done"), last_bin).alias("to_bin"),
            )
        )
        # Build one lower bound per alarm for predicate pushdown into the bin and state table scans.
        lookback = max(alarm.periods for alarm in self.alarms)
        bin_filter = lit(False)
        state_filter = lit(False)
        period_seconds = {alarm.name: alarm.period_seconds for alarm in self.alarms}
        for name, from_bin in spans.groupBy("alarm").agg(F.min("from_bin")).collect():
            bin_filter |= (col("alarm") == name) & (col("bin") >= from_bin - lookback)
            start_time = timestamp_seconds(lit(from_bin * period_seconds[name]))
            state_filter |= (col("alarm") == name) & (col("bin_start") >= start_time)
        states = materialize(
            evaluate_spans(self.bins.read().filter(bin_filter), spans, self.alarms)
        )

        # Write alerts first: once the states are stored, a restart would detect no changes to alert on.
        revision = self.states.next_batch_id()
        keys = self.states.keys
        previous_alerts = transitions_to_alarm(self.states.read().filter(state_filter))
        current_alerts = transitions_to_alarm(states)
        retracted_alerts = previous_alerts.join(states, keys, "left_semi").join(
            current_alerts, keys, "left_anti"
        )
        record_events(
            self.output_dir,
            alert_events(
                current_alerts.join(previous_alerts, keys, "left_anti"),
                self.context.environment,
                revision=revision,
            ),
            alert_events(
                retracted_alerts, self.context.environment, "alarm_retracted", revision
            ),
        )
        self.states.upsert(states, revision)
        self.progress.upsert(
            spans.withColumnRenamed("to_bin", "done"), self.progress.next_batch_id()
        )


def _merge_bins(table: KeyedTable, bins: DataFrame, batch_id: int) -> DataFrame:
    """Merge a batch's sample counts, totals and maxima with the table's pre-batch values and upsert the result."""
    batch_bins = materialize(bins)
    previous_bins = table.read(before=batch_id, matching=batch_bins.select(*table.keys))
    merged = (
        batch_bins.unionByName(previous_bins)
        .groupBy(*table.keys)
        .agg(
            F.sum("samples").alias("samples"),
            F.sum("total").alias("total"),
            F.max("maximum").alias("maximum"),
        )
    )
    return table.upsert(merged, batch_id)
