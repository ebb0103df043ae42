"""Parquet and JSON file sinks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, inline, lit
from pyspark.sql.types import StructType

from claimwright import storage

BATCH_ID = "batch_id"

# Restarts detect completed writes by the _SUCCESS marker, which some platforms disable by default.
_WRITE_OPTIONS = {
    "compression": "snappy",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Snappy-compressed Parquet table and read it back."""
    _build_writer(frame, partition_by).mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).save(path)
    return read_table_or_empty(frame.sparkSession, path, frame.schema)


def write_json(frame: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with JSON Lines output and read it back."""
    frame.write.mode("overwrite").json(path, ignoreNullFields=False)
    return frame.sparkSession.read.schema(frame.schema).json(path)


def append_rows(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows to a table as new files."""
    _build_writer(frame, partition_by).mode("append").save(path)


def append_new_keys(frame: DataFrame, path: str, keys: Sequence[str]) -> None:
    """Append only rows whose keys are not already in the table, making the write idempotent."""
    existing_keys = read_table_or_empty(frame.sparkSession, path, frame.schema).select(
        *keys
    )
    append_rows(frame.join(existing_keys, list(keys), "left_anti"), path)


def overwrite_partitions(
    frame: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool = True
) -> None:
    """Replace only the partitions present in ``frame``, using dynamic partition overwrite."""
    writer = _build_writer(frame, partition_by, rebalance)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(path)


def write_batch(
    frame: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Write a batch with ``batch_id`` as the innermost partition, so a replay overwrites only that batch."""
    overwrite_partitions(
        frame.withColumn(BATCH_ID, lit(batch_id)), path, [*partition_by, BATCH_ID]
    )


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table in schema column order, or return an empty DataFrame if it does not exist."""
    return read_folders(spark, [path] if storage.exists(spark, path) else [], schema)


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str, **options: str
) -> DataFrame:
    """Read Parquet folders into a single DataFrame, which is empty if no paths are given."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not paths:
        return spark.range(0).select(inline(array(lit(None).cast(schema)))).limit(0)
    return (
        spark.read.schema(schema)
        .options(**options)
        .parquet(*paths)
        .select(*schema.names)
    )


def _build_writer(
    frame: DataFrame, partition_by: Sequence[str], rebalance: bool = True
) -> DataFrameWriter:
    if partition_by and rebalance:
        # Rebalance so that each small partition is written as one file and large ones are split across tasks.
        frame = frame.hint("rebalance", *map(col, partition_by))
    return (
        frame.write.format("parquet")
        .options(**_WRITE_OPTIONS)
        .partitionBy(*partition_by)
    )
