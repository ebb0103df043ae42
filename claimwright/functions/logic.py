"""Column helpers for conditional logic and metrics."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    create_map,
    lit,
    percentile,
    rint,
    try_divide,
    try_element_at,
    when,
)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items()),
        lit(otherwise),
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true, in mapping order."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def map_lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up a key in a small Python mapping, returning null if it is missing."""
    return try_element_at(
        create_map(*(lit(item) for entry in mapping.items() for item in entry)), key
    )


def percent(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is zero."""
    return try_divide(numerator.cast("double") * 100, denominator.cast("double"))


def mean_from_total(total: Column, count: Column) -> Column:
    """Compute the mean from an exact total, so the result does not depend on summation order."""
    return try_divide(total.cast("double"), count)


def round_to_thousandths(value: Column) -> Column:
    """Round a double to three decimal places."""
    return rint(value * 1_000) / 1_000


def rounded_percentile(value: Column, quantiles: float | list[float]) -> Column:
    """Compute one or more exact percentiles of values rounded to three decimal places.

    For values with a narrow range, such as logarithms, the aggregation buffer is a histogram of bounded size.
    Unlike an approximate sketch, the result does not depend on partitioning.
    """
    return percentile(round_to_thousandths(value), quantiles)
