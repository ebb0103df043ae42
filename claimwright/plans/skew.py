"""Skew-aware aggregations and joins that stay parallel when a hot key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, pmod, struct, xxhash64

from claimwright.functions.logic import alias_columns
from claimwright.plans.staging import materialize

MAX_GROUP_ROWS_SETTING = "spark.claimwright.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Maximum number of hot keys to select with an IN filter. Above this, a join is used instead.
MAX_LISTED_GROUPS = 10_000

# A task with up to this multiple of the mean row count is not considered skewed.
MAX_TASK_SKEW_RATIO = 1.5

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    crowded: Transform,
    sized_by: DataFrame | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to groups that fit in one task and ``crowded`` to skewed groups.

    Both must produce the same result: ``ordinary`` may use a window over a whole group, while ``crowded``
    must split it. Group sizes are counted first, on ``sized_by`` (a cheaper superset of the rows) if given.
    """
    max_group_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    # Filter on a single key directly to allow predicate pushdown. Composite keys are hashed; a
    # collision only routes a small group through the slower skew path.
    group_key = col(keys[0]) if len(keys) == 1 else xxhash64(*keys)
    group_sizes = (
        (rows if sized_by is None else sized_by)
        .groupBy(group_key.alias("_group"))
        .count()
    )
    hot_keys_df = group_sizes.filter(col("count") > max_group_rows).select("_group")
    hot_keys = [row[0] for row in hot_keys_df.take(MAX_LISTED_GROUPS + 1)]
    if not hot_keys:
        return ordinary(rows)
    if len(hot_keys) <= MAX_LISTED_GROUPS:
        is_hot = group_key.isin([value for value in hot_keys if value is not None])
        if None in hot_keys:
            regular_df = rows.filter(~is_hot & group_key.isNotNull())
            skewed_df = rows.filter(is_hot | group_key.isNull())
        else:
            regular_df = rows.filter(~is_hot | group_key.isNull())
            skewed_df = rows.filter(is_hot)
    else:
        staged_keys = materialize(hot_keys_df)
        join_condition = group_key.eqNullSafe(col("_group"))
        regular_df, skewed_df = (
            rows.join(staged_keys, join_condition, how)
            for how in ("left_anti", "left_semi")
        )
    return ordinary(regular_df).unionByName(crowded(skewed_df))


def is_evenly_distributed(rows: DataFrame, key: Column, partitions: int) -> bool:
    """Return whether hash partitioning by ``key`` would produce no skewed partitions, ignoring null keys."""
    max_group_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    partition_sizes = (
        rows.filter(key.isNotNull()).groupBy(pmod(F.hash(key), partitions)).count()
    )
    counts = [count for _, count in partition_sizes.collect()]
    return max(counts, default=0) <= max(
        max_group_rows, MAX_TASK_SKEW_RATIO * sum(counts) / partitions
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows that may have hot keys to a computed lookup table with one row per key.

    The lookup table is materialized first, so Spark knows its size and broadcasts it only if it is
    small. Otherwise adaptive query execution (AQE) splits the skewed partitions, which it cannot do
    when one side comes directly from an aggregation.
    """
    return skew_aware_join(rows, materialize(lookup_df), keys, how)


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Like ``lookup_join``, for a lookup table that is already materialized.

    Spark skips skew join optimization if the next operator reuses the join's partitioning. Adding a hash
    to the join keys prevents that reuse and speeds up the sort.
    """
    # Align the key types, since equal values of different types can hash differently.
    lookup_df = lookup_df.withColumns(
        {key: col(key).try_cast(rows.schema[key].dataType) for key in keys}
    )
    left, right = (df.withColumn("_hash", xxhash64(*keys)) for df in (rows, lookup_df))
    return left.join(right, ["_hash", *keys], how).drop("_hash")


def repartition_small_scan(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the first row per key in the given order, plus any additional per-key aggregates."""
    return _one_per_key(min_by, rows, keys, order_by, aggs)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the last row per key in the given order, plus any additional per-key aggregates."""
    return _one_per_key(max_by, rows, keys, order_by, aggs)


def _one_per_key(
    agg_fn: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggs: dict[str, Column],
) -> DataFrame:
    """Deduplicate with an aggregate, which reduces hot keys before the shuffle, unlike a ranking window."""
    values = struct(*(name for name in rows.columns if name not in keys))
    # Spark first sorts on an 8-byte prefix of the leading column, which ids like CLM000000123 all
    # share. A leading hash makes the prefix selective without changing the groups.
    grouped = rows.groupBy(xxhash64(*keys), *keys)
    return grouped.agg(
        agg_fn(values, struct(*order_by)).alias("_row"), *alias_columns(aggs)
    ).select(*keys, "_row.*", *aggs)
