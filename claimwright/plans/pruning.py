"""Pushdown filters that let a scan skip row groups and pages that cannot contain any of the join keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

MAX_IN_LIST_KEYS = 200


def collect_keys_if_small(keys_df: DataFrame, key: str) -> list | None:
    """Collect the values of ``key``, or return None if there are too many for an IN list."""
    values = [row[0] for row in keys_df.select(key).take(MAX_IN_LIST_KEYS + 1)]
    return values if len(values) <= MAX_IN_LIST_KEYS else None


def key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that checks whether ``key`` is between its min and max in ``keys_df``."""
    return col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())


def key_pushdown_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a predicate that pushes down to a Parquet scan and matches every non-null ``key`` in ``keys_df``."""
    values = collect_keys_if_small(keys_df, key)
    return key_range_filter(keys_df, key) if values is None else col(key).isin(values)
