"""Read a folder of delivered CSV, JSON, Parquet and Avro files, using each file's own header or schema.

File size affects only how many tasks read a file, never how it is parsed. CSV files are split at line
endings, and each byte range checks that it ends outside quotes, which guarantees that the next one starts
on a record boundary. The rare file that fails this check is reread unsplit; JSON is never split. Tasks
access files through PyArrow, so the folder must be reachable that way from every executor.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from claimwright.operators.intake import repartition_by_size
from claimwright.plans.skew import skew_aware_join
from claimwright.plans.staging import materialize, union_all
from claimwright.sources.avro import decode_avro
from claimwright.sources.decoders import (
    FILE_METADATA_ROW_NO,
    WHOLE_FILE_RANGE,
    CutRecord,
)
from claimwright.sources.listing import list_folder
from claimwright.sources.uploads import (
    FILE_COLUMNS,
    RECORD_COLUMNS,
    Deliveries,
    decode,
    file_format,
)

SPLIT_BYTES = 32 * 1_024**2

# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 64 * 1_024
# Broadcast the offsets (three numbers per range) up to this limit to avoid shuffling every record.
_MAX_BROADCAST_RANGES = 500_000
_DECODE_RESULT_FIELDS = ("header_fields", "error_type", "error_message")
_RANGE_COLUMNS = {
    **{name: FILE_COLUMNS[name] for name in _DECODE_RESULT_FIELDS},
    **dict.fromkeys(["begin", "records", "skipped"], "bigint"),
}


def open_folder(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> Deliveries:
    """Read all files under a folder. Each file's ``object_key`` is its path, and ``file_id`` is a hash of its URI."""
    null_bucket = lit(None).cast("string")
    id_cols = {
        "file_id": xxhash64("uri"),
        "bucket_name": null_bucket,
        "object_key": col("full_path"),
    }
    return open_files(list_folder(spark, folder).withColumns(id_cols), split_bytes)


def open_files(files_df: DataFrame, split_bytes: int = SPLIT_BYTES) -> Deliveries:
    """Read the files in a ``list_folder`` result extended with ``file_id``, ``bucket_name`` and ``object_key``.

    A file with a decoding error in any range yields no records and never affects other files.
    """
    files_df = files_df.withColumn(
        "file_format", coalesce(file_format("object_key"), lit(""))
    )
    format_col = col("file_format")
    size_col = col("size_bytes")
    is_large_json = (format_col == "json") & (size_col > split_bytes)
    total_cost_bytes, has_avro, has_large_json = files_df.agg(
        F.sum(size_col + _OPEN_COST_BYTES),
        bool_or(format_col == "avro"),
        bool_or(is_large_json),
    ).first()

    max_range_start = when(
        format_col.isin("csv", "parquet"), greatest(size_col - 1, lit(0))
    ).otherwise(0)
    num_partitions = max(
        math.ceil((total_cost_bytes or 0) / SPLIT_BYTES),
        files_df.sparkSession.sparkContext.defaultParallelism,
    )
    ranges_df = (
        files_df.filter((format_col != "avro") & ~is_large_json)
        .withColumn(
            "begin", explode(sequence(lit(0), max_range_start, lit(split_bytes)))
        )
        .withColumn("end", col("begin") + split_bytes)
        .repartition(num_partitions, "file_id", "begin")
    )
    decoded_df = materialize(_decode_ranges(ranges_df))
    split_errors_df = (
        decoded_df.filter(col("error_type") == CutRecord.__name__)
        .select("file_id")
        .distinct()
    )
    if has_large_json or not split_errors_df.isEmpty():
        unsplittable_df = materialize(
            files_df.filter(is_large_json).unionByName(
                files_df.join(split_errors_df, "file_id", "left_semi")
            )
        )
        retained_df = skew_aware_join(
            decoded_df, unsplittable_df.select("file_id"), ["file_id"], "left_anti"
        )
        decoded_df = retained_df.unionByName(_decode_unsplit(unsplittable_df))
    return _assemble_deliveries(
        files_df,
        (
            union_all([decoded_df, decode_avro(files_df.filter(format_col == "avro"))])
            if has_avro
            else decoded_df
        ),
    )


def _decode_ranges(ranges_df: DataFrame) -> DataFrame:
    return decode(
        ranges_df.select("file_id", "uri", "file_format", "begin", "end"),
        RECORD_COLUMNS | _RANGE_COLUMNS,
    )


def _decode_unsplit(files_df: DataFrame) -> DataFrame:
    """Stream each file in a single task, then repartition its records for downstream parallelism."""
    file_count, total_bytes = files_df.agg(count("*"), F.sum("size_bytes")).first()
    ranges_df = files_df.repartition(file_count).withColumns(
        {"begin": lit(0), "end": lit(WHOLE_FILE_RANGE.stop)}
    )
    return materialize(
        repartition_by_size(
            _decode_ranges(ranges_df), total_bytes // file_count, file_count
        )
    )


def _assemble_deliveries(files_df: DataFrame, decoded_df: DataFrame) -> Deliveries:
    """Derive each file's status from all its byte ranges, and number its records consecutively across them."""
    running_window = Window.partitionBy("file_id").orderBy("begin")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranges_df = materialize(
        decoded_df.filter(col("row_no") == FILE_METADATA_ROW_NO).select(
            "file_id",
            "begin",
            (
                F.sum("records").over(running_window)
                - col("records")
                - coalesce("skipped", lit(0))
            ).alias("offset"),
            (row_number().over(running_window) == 1).alias("opens_file"),
            *(
                first(name, ignorenulls=True).over(file_window).alias(name)
                for name in _DECODE_RESULT_FIELDS
            ),
        )
    )
    is_readable = col("error_type").isNull()
    file_status_df = ranges_df.filter("opens_file").withColumn(
        "header_fields", when(is_readable, col("header_fields"))
    )
    offsets_df = ranges_df.filter(is_readable).select("file_id", "begin", "offset")
    if ranges_df.count() <= _MAX_BROADCAST_RANGES:
        offsets_df = broadcast(offsets_df)
    records_df = skew_aware_join(
        decoded_df.filter(col("row_no") > FILE_METADATA_ROW_NO),
        offsets_df,
        ["file_id", "begin"],
        "inner",
    )
    return Deliveries(
        # Materialize this join, or Spark overestimates its size and shuffles all records joined with it.
        files=materialize(
            files_df.join(file_status_df, "file_id").select(*FILE_COLUMNS)
        ),
        rows=records_df.withColumn("row_no", col("row_no") + col("offset")).select(
            *RECORD_COLUMNS
        ),
    )
