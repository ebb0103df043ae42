"""Mix sources according to target weights that change over the course of training.

Training runs from position 0 to 1. A source's weight is linearly interpolated between the given
positions. Its integral sets the source's share of the budget, and the integral up to a position sets its
cumulative word target. Each source's documents are concatenated in a seeded order, once per epoch, and a
document is assigned the position where the cumulative target reaches its midpoint. Sorting by position
then interleaves the sources according to their weights.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    posexplode,
    regexp_count,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from claimwright.llm.staging import stage, stage_result
from claimwright.llm.words import WORD_PATTERN
from claimwright.plans.ordered import OrderedGroups
from claimwright.plans.skew import skew_aware_join

# Running totals are bucketed by this many leading bits of the sort key, so no single task gets a whole source.
_SLICE_BITS = (10, 20)


def weight_schedule(weights: Mapping[float, float]) -> Column:
    """Build a ``schedule`` column from weights by position, such as ``{0: 7, 1: 3}`` for a decaying weight."""
    if len(weights) < 2 or not all(
        0 <= position <= 1 and weight >= 0 for position, weight in weights.items()
    ):
        raise ValueError(
            "A schedule needs weights of 0 or more at two or more positions from 0 to 1"
        )
    knots = (
        (lit(float(pos)).alias("at"), lit(float(weight)).alias("weight"))
        for pos, weight in weights.items()
    )
    return array(*(struct(*knot) for knot in knots))


@dataclass(frozen=True)
class Curriculum:
    """Samples ``budget`` times the corpus word count, capping each source at ``max_epochs`` epochs.

    ``docs`` has ``doc_id``, ``source`` and ``text``. ``schedules`` has one row per source, with
    ``source`` and ``schedule``. The weight is 0 outside a schedule's range and for a source without one.
    A capped source's shortfall is redistributed to the others by weight. Documents are never split,
    regardless of length, so a source misses its target by at most half a document.

    A null source is treated like any other. Null and blank texts have size 0 and are never sampled. Rows
    are deduplicated on id, source and text. Ties in position are broken by the smaller id, so the output is
    deterministic. Other columns do not affect sampling, and empty input gives empty output.
    """

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs <= 0:
            raise ValueError(
                "The budget cannot be negative, and max_epochs must be positive"
            )

    def plan(self, docs: DataFrame, schedules: DataFrame) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, positions)``, with one position per sample."""
        return self._plan(docs, schedules).drop("draw")

    def arrange(self, docs: DataFrame, schedules: DataFrame) -> DataFrame:
        """Return one row of ``docs`` per sample, with ``epoch`` and ``position`` set, globally sorted by position."""
        sampled = self._plan(docs, schedules).filter(size("positions") > 0)
        keyed = docs.select(
            xxhash64("doc_id").alias("id"), self._draw(), struct("*").alias("row")
        )
        output_row = (
            col("row")
            .withField("epoch", col("epoch"))
            .withField("position", col("position"))
        )
        return (
            keyed.join(
                sampled.select(xxhash64("doc_id").alias("id"), "draw", "positions"),
                ["id", "draw"],
            )
            .dropDuplicates(["id", "draw"])
            .select("row", posexplode("positions").alias("epoch", "position"))
            .select(output_row.alias("row"))
            .select("row.*")
            .orderBy("position", "doc_id", "epoch")
        )

    def _draw(self) -> Column:
        """Return the seeded hash used as a document's sort key."""
        return xxhash64(lit(self.seed), "doc_id", "source", "text").alias("draw")

    def _plan(self, docs: DataFrame, schedules: DataFrame) -> DataFrame:
        def build_plan() -> DataFrame:
            word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast(
                "long"
            )
            doc_sizes = stage(
                docs.select(
                    "doc_id",
                    "source",
                    _source_key(),
                    self._draw(),
                    word_count.alias("size"),
                )
            )
            buckets = [shiftright("draw", 64 - bits) for bits in _SLICE_BITS]
            ordered_groups = OrderedGroups(["source_key"], ["draw", "doc_id"], buckets)
            doc_sizes = stage(doc_sizes.distinct())
            doc_offsets = ordered_groups.before(doc_sizes, offset=(F.sum, col("size")))
            joined = skew_aware_join(
                doc_offsets, stage(self._targets(doc_sizes, schedules)), ["source_key"]
            )
            return joined.select(
                "doc_id",
                "source",
                "size",
                "source_size",
                "target",
                self._positions(),
                "draw",
            )

        return stage_result(docs.sparkSession, build_plan)

    def _targets(self, doc_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
        """Allocate per-source word targets by water-filling, until the budget is used or every source is capped."""
        source_sizes = doc_sizes.groupBy("source_key").agg(
            F.sum("size").alias("source_size")
        )
        sources = stage(
            source_sizes.join(
                _integrate_schedules(schedules), "source_key", "left"
            ).fillna(0.0, "area")
        )
        cap = col("source_size") * float(self.max_epochs)
        words_per_weight = 0.0
        prev_uncapped_count = None
        while True:
            is_capped = col("area") * words_per_weight >= cap
            total_words, capped_words, area, uncapped_count = sources.agg(
                F.sum("source_size"),
                F.sum(when(is_capped, cap).otherwise(0)),
                F.sum(when(~is_capped, col("area")).cast("decimal(38,18)")),
                count_if(~is_capped),
            ).first()
            if not area or uncapped_count == prev_uncapped_count:
                return sources.withColumn(
                    "target", least(cap, col("area") * words_per_weight)
                )
            words_per_weight = max(
                words_per_weight,
                (self.budget * total_words - capped_words) / float(area),
            )
            prev_uncapped_count = uncapped_count

    def _positions(self) -> Column:
        midpoint = coalesce("offset", lit(0)) + col("size") / 2
        midpoints = array(
            *(
                midpoint + col("source_size") * epoch
                for epoch in range(math.ceil(self.max_epochs))
            )
        )
        sampled = F.filter(
            midpoints, lambda offset: (offset < col("target")) & (col("size") > 0)
        )
        return transform(
            sampled,
            lambda offset: _invert_integral(offset / col("target") * col("area")),
        ).alias("positions")


def add_draw_numbers(mix: DataFrame) -> DataFrame:
    """Add ``draw_no``, the zero-based global row number of a mix that was written in order and read back.

    The number is the row's index in its Parquet file plus the row counts of the preceding files, which
    avoids sorting the texts again. A mix that is not read directly from files is staged first.
    """
    try:
        mix.metadataColumn("_metadata")
    except AnalysisException:
        mix = stage(mix)
    indexed = mix.select(
        struct("*").alias("row"), "_metadata.file_name", "_metadata.row_index"
    )
    row_counts = indexed.groupBy("file_name").agg(
        (F.max("row_index") + 1).alias("size")
    )
    preceding_rows = F.sum("size").over(
        Window.orderBy(length("file_name"), "file_name")
    ) - col("size")
    offsets = stage(row_counts.select("file_name", preceding_rows.alias("offset")))
    numbered_row = col("row").withField("draw_no", col("row_index") + col("offset"))
    return (
        indexed.join(offsets, "file_name")
        .select(numbered_row.alias("row"))
        .select("row.*")
    )


def _source_key() -> Column:
    """Return a non-null join key for the source."""
    return concat_ws(":", lit("source"), "source").alias("source_key")


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Return ``(source_key, area, segments)``: each schedule's integral and linear segments with their preceding area."""
    window = Window.partitionBy("source_key").orderBy("at", "weight")
    width = lead("at").over(window) - col("at")
    next_weight = lead("weight").over(window)
    segment_rows = (
        schedules.select(_source_key(), inline("schedule"))
        .withColumns(
            {
                "slope": try_divide(next_weight - col("weight"), width),
                "area": (col("weight") + next_weight) / 2 * width,
            }
        )
        .filter(col("area") > 0)
        .withColumn("before", F.sum("area").over(window) - col("area"))
    )
    segments = sort_array(collect_list(struct("at", "weight", "slope", "before")))
    return segment_rows.groupBy("source_key").agg(
        F.sum("area").alias("area"), segments.alias("segments")
    )


def _invert_integral(area: Column) -> Column:
    """Return the position at which the integral of the schedule in ``segments`` reaches ``area``."""

    def solve_segment(acc: Column, segment: Column) -> Column:
        remaining = area - segment["before"]
        end_weight = sqrt(
            greatest(
                segment["weight"] ** 2 + 2 * segment["slope"] * remaining, lit(0.0)
            )
        )
        return when(
            remaining > 0,
            segment["at"] + 2 * remaining / (segment["weight"] + end_weight),
        ).otherwise(acc)

    return aggregate("segments", lit(0.0), solve_segment)
