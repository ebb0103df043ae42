"""Dashboard time series maintained with streaming windowed aggregations.

Open bins are stored too, and any bin is updated when a new row arrives for it. No watermark is used,
because one future-dated row would advance it past all valid rows. If ``allowed_delay`` is set, lateness
is determined per row from its receipt time, and late rows are written to ``late_rows`` instead.
"""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from claimwright.functions.times import DAY, FIVE_MINUTES
from claimwright.operators import logs
from claimwright.operators.metrics import (
    DAILY_METRICS,
    SERIES_KEYS,
    aggregate_bins,
    bin_statistics,
)
from claimwright.plans.staging import union_all
from claimwright.sinks.keyed import KeyedTable
from claimwright.streaming.base import StreamJob
from claimwright.streaming.monitoring import is_late

# Log aggregation functions, keyed by output table name.
LOG_STATISTICS = {
    "errors": logs.errors_per_bin,
    "durations": logs.duration_per_bin,
    "volumes": logs.volume_per_hour,
    "runtimes": logs.runtime_per_bin,
}


@dataclass
class _Dashboard(StreamJob):
    allowed_delay: timedelta | None = None

    def _set_late_aside(
        self, df: DataFrame
    ) -> tuple[DataFrame, dict[str, DataStreamWriter]]:
        """Return the on-time rows and, if ``allowed_delay`` is set, a writer for the late rows."""
        if self.allowed_delay is None:
            return df, {}
        late_filter = is_late(self.allowed_delay)
        return df.filter(~late_filter), {
            "late": self._to_folder(df.filter(late_filter), "late_rows")
        }


class LogDashboard(_Dashboard):
    """Track errors, invocation durations, volumes and runtimes per log source, one row per bin and statistic."""

    inputs = ("log_records",)
    SCHEMA = "deployment string, component string, bin_start timestamp, figure string, value double"

    @cached_property
    def tables(self) -> dict[str, KeyedTable]:
        return {
            name: self._table(
                name, self.SCHEMA, [*logs.SOURCE_KEYS, "bin_start", "figure"]
            )
            for name in LOG_STATISTICS
        }

    def writers(self, records: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_records, writers = self._set_late_aside(records)
        for name, aggregate_fn in LOG_STATISTICS.items():
            bins = aggregate_fn(on_time_records).withColumnRenamed(
                "hour_start", "bin_start"
            )
            unpivoted = bins.unpivot(
                [*logs.SOURCE_KEYS, "bin_start"], None, "figure", "value"
            )
            stats = unpivoted.withColumn("value", col("value").cast("double"))
            writers[name] = self._per_batch(stats, self.tables[name].upsert)
        return writers

    def result(self) -> DataFrame:
        return union_all(table.read() for table in self.tables.values())


class MetricDashboard(_Dashboard):
    """Maintain statistics for each metric series in five-minute bins, or daily bins for the daily metrics."""

    inputs = ("metric_points",)
    SCHEMA = """
        deployment string, metric string, dimension string, bin_start timestamp, period_seconds int, samples bigint,
        total decimal(28,2), minimum decimal(18,2), maximum decimal(18,2), average double"""

    @cached_property
    def tables(self) -> dict[int, KeyedTable]:
        keys = [*SERIES_KEYS, "bin_start"]
        return {
            period: self._table(f"series_{period}s", self.SCHEMA, keys)
            for period in (FIVE_MINUTES, DAY)
        }

    def writers(self, points: DataFrame) -> dict[str, DataStreamWriter]:
        on_time_points, writers = self._set_late_aside(
            points.filter(col("metric_value").isNotNull())
        )
        for period, table in self.tables.items():
            period_points = on_time_points.filter(
                col("metric").isin(*DAILY_METRICS) == (period == DAY)
            )
            bins = aggregate_bins(
                period_points,
                SERIES_KEYS,
                period,
                lit(period).alias("period_seconds"),
                *bin_statistics(),
            )
            writers[f"series_{period}s"] = self._per_batch(bins, table.upsert)
        return writers

    def result(self) -> DataFrame:
        return union_all(table.read() for table in self.tables.values())
