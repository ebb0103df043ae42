"""Spark session configuration for the jobs in this package."""

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy INT96 default, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of every column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Start high: AQE coalesces small shuffle partitions but never splits large ones in an aggregation.
CLUSTER_INITIAL_PARTITIONS = 8_192

SPLITS_PER_CORE = 4


def build_session(
    app_name: str = "claimwright", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and ``spark-submit`` options override the defaults."""
    conf = SparkConf().setAppName(app_name).setAll(list((settings or {}).items()))
    spark_context = SparkContext.getOrCreate(conf)
    active_conf = spark_context.getConf()
    if is_local(spark_context):
        defaults = {
            **DEFAULT_SPARK_CONFIG,
            SHUFFLE_PARTITIONS_SETTING: str(spark_context.defaultParallelism),
            "spark.sql.files.openCostInBytes": "1m",
        }
    else:
        initial_partitions = active_conf.get(
            SHUFFLE_PARTITIONS_SETTING, str(CLUSTER_INITIAL_PARTITIONS)
        )
        defaults = {
            **DEFAULT_SPARK_CONFIG,
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum": initial_partitions,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256MB",
        }
    defaults_to_apply = {
        name: value
        for name, value in defaults.items()
        if not active_conf.contains(name)
    }
    return SparkSession.builder.config(map=defaults_to_apply).getOrCreate()


def is_local(spark_context: SparkContext) -> bool:
    """Return whether Spark is running in local mode."""
    return spark_context.master.startswith("local")


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    if is_local(spark.sparkContext):
        worker_env = spark.sparkContext.environment
        source_root = str(Path(__file__).resolve().parents[1])
        paths = [*worker_env.get("PYTHONPATH", "").split(os.pathsep), source_root]
        worker_env["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def fixed_partition_count(spark: SparkSession) -> int:
    """Return the partition count for bucketing, streaming state and other cases where AQE cannot coalesce."""
    num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_local(spark.sparkContext)
        else num_partitions
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for session settings that are not already set."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    try:
        for name in unset_names:
            spark.conf.set(name, settings[name])
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use several input splits per core so that clustered rows, such as a date range, are spread across all cores."""
    min_partitions = SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return session_defaults(
        spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
    )
