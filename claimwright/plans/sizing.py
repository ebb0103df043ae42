"""Limit per-task memory use regardless of input size, without overriding the caller's settings."""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import SparkSession

from claimwright.plans.skew import DEFAULT_MAX_GROUP_ROWS
from claimwright.session import SHUFFLE_PARTITIONS_SETTING, session_defaults

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# A task buffers its rows uncompressed, once per window, which totals about 1 KB per claim.
WINDOW_ROWS_PER_TASK = 65_536
# A distinct count holds only a few ids and sums for each row.
DISTINCT_ROWS_PER_TASK = 500_000

_UNSORTED_WRITE_CONFIG = {
    # A task that writes to more partitions than this falls back to sorting its remaining rows.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # File writer buffers cannot spill, and a task that copies rows buffers as much as it reads.
    "spark.sql.files.maxPartitionBytes": "32m",
}


def without_write_sorts(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that uses concurrent file writers instead of sorting before partitioned writes.

    Sorting buffers all of a task's rows uncompressed, while a file writer buffers them encoded. Changing
    the setting on the original session would break in-progress writes in other threads.
    """
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for name, value in (_UNSORTED_WRITE_CONFIG | spark.conf.getAll).items():
        if inherited_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def window_partitions(spark: SparkSession, rows: int) -> int | None:
    """Return the partition count for windows over this many rows, or None to let Spark decide for small jobs."""
    if rows <= WINDOW_ROWS_PER_TASK:
        return None
    # Above this partition count, shuffle map tasks buffer their rows to sort them. Exceed it only if
    # the session config already does, or if the windows would otherwise not fit in a task.
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    configured_partitions = int(
        spark.conf.get(
            INITIAL_PARTITIONS_SETTING, spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )
    )
    max_partitions = max(
        bypass_threshold, configured_partitions, ceil(rows / DEFAULT_MAX_GROUP_ROWS)
    )
    return min(
        max(ceil(rows / WINDOW_ROWS_PER_TASK), spark.sparkContext.defaultParallelism),
        max_partitions,
    )


def size_shuffles_for_distinct_counts(
    spark: SparkSession, rows: int
) -> AbstractContextManager[None]:
    """Size shuffle partitions for high-cardinality aggregations with up to one group per input row.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, but a hash table is about 10x larger.
    """
    partitions = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        ceil(rows / DISTINCT_ROWS_PER_TASK),
    )
    return session_defaults(
        spark,
        {
            INITIAL_PARTITIONS_SETTING: str(partitions),
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
        },
    )
