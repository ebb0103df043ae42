"""Running totals, lag/lead lookups and as-of joins over ordered groups of any size.

A window sends all rows for a key to one task. To avoid that, a group can be split into consecutive
slices: each slice is aggregated to one row, and a running aggregate over those rows seeds the
window of the next slice. No window partition then holds more than one slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from claimwright.functions.times import HOUR, bin_number
from claimwright.plans.skew import apply_by_group_size

Reducer = Callable[[str], Column]
Measure = tuple[Reducer, Column]

# A slice spans 2**16 consecutive ids.
_SLICE_BITS = 16
# Rows with the same key and time in an as-of join are salted across this many slices.
_TIE_SLICES = 4_096


@dataclass(frozen=True, eq=False)
class OrderedGroups:
    """Running aggregates over rows partitioned by ``keys`` and sorted by ``order``.

    ``slices`` go from coarse to fine and must be non-decreasing in the sort order. A measure pairs
    ``F.sum``, ``F.min`` or ``F.max`` with a column. For a struct that starts with the order columns,
    the max over preceding rows acts as ``lag`` and the min over following rows acts as ``lead``.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slices: Sequence[Column] = ()

    def before(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure aggregated over the group's preceding rows, or null if there are none."""
        return self._scan(rows, measures, asc)

    def after(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure aggregated over the group's following rows, or null if there are none."""
        return self._scan(rows, measures, desc)

    def _scan(
        self, rows: DataFrame, measures: Mapping[str, Measure], direction: Callable
    ) -> DataFrame:
        def accumulate(
            df: DataFrame, slice_cols: list[str], order_by: Sequence[str]
        ) -> DataFrame:
            sort_exprs = [direction(name) for name in order_by]
            if slice_cols:
                slice_aggs = df.groupBy(*self.keys, *slice_cols).agg(
                    *(
                        agg_fn(name).alias(name)
                        for name, (agg_fn, _) in measures.items()
                    )
                )
                seeds = accumulate(
                    slice_aggs, slice_cols[:-1], slice_cols[-1:]
                ).withColumn("_seed", lit(True))
                df = df.unionByName(seeds, allowMissingColumns=True)
                sort_exprs.insert(0, asc_nulls_last("_seed"))
            window = Window.partitionBy(*self.keys, *slice_cols).orderBy(*sort_exprs)
            preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
            df = df.withColumns(
                {
                    name: agg_fn(name).over(preceding_window)
                    for name, (agg_fn, _) in measures.items()
                }
            )
            return df.filter(col("_seed").isNull()).drop("_seed") if slice_cols else df

        slices = {f"_slice{depth}": column for depth, column in enumerate(self.slices)}
        values = {name: value for name, (_, value) in measures.items()}
        return accumulate(
            rows.withColumns(values | slices), list(slices), self.order
        ).drop(*slices)


def scan_time_ordered_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scan_fn: Callable[[DataFrame, OrderedGroups], DataFrame],
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``scan_fn`` to ordered groups. ``order_by`` must start with a time and end with a numeric id.

    Only skewed groups incur the cost of slicing: by hour, then by timestamp and id range within the hour.
    """
    slices = [
        bin_number(col(order_by[0]).cast("timestamp"), HOUR),
        struct(*order_by[:-1], shiftright(order_by[-1], _SLICE_BITS)),
    ]
    return apply_by_group_size(
        rows,
        keys,
        ordinary=lambda df: scan_fn(df, OrderedGroups(keys, order_by)),
        crowded=lambda df: scan_fn(df, OrderedGroups(keys, order_by, slices)),
        sized_by=sized_by,
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Add to each left row the max of every right value column for the same key, at or before its time.

    A struct that starts with the right row's time therefore yields the version in effect. Right rows
    with a null time sort first. Both sides are unioned and sorted, which avoids a pairwise range join.
    """
    value_cols = [name for name in right.columns if name not in (*keys, time_col)]
    combined = right.withColumn("_probe", lit(False)).unionByName(
        left.withColumn("_probe", lit(True)), allowMissingColumns=True
    )
    combined = combined.withColumn(
        "_tie", pmod(xxhash64(*combined.columns), lit(_TIE_SLICES << _SLICE_BITS))
    )

    def add_running_max(df: DataFrame, groups: OrderedGroups) -> DataFrame:
        return groups.before(df, **{name: (F.max, col(name)) for name in value_cols})

    scanned = scan_time_ordered_groups(
        combined, keys, [time_col, "_probe", "_tie"], add_running_max, sized_by
    )
    return scanned.filter("_probe").select(*left.columns, *value_cols)
