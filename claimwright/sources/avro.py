"""Read Avro container files with Spark's built-in reader, using each file's own schema.

Tasks first scan each file's header and block headers for its schema and record count. One Spark scan then
runs per distinct schema. A file that does not yield all its declared records is marked unreadable without
affecting other files. Spark's reader needs explicit paths, so the Avro paths are collected to the driver.
"""

import io
import sys
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    from_json,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from claimwright import storage
from claimwright.functions.logic import alias_columns
from claimwright.plans.staging import materialize, union_all
from claimwright.session import fixed_partition_count, session_settings
from claimwright.sinks.files import read_folders
from claimwright.sources.decoders import FILE_METADATA_ROW_NO, open_file
from claimwright.sources.uploads import RECORD_COLUMNS, RECORD_FIELDS

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's Avro reader is part of spark-sql; only its short name needs the separate connector.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"
_MAGIC, _SYNC_BYTES = b"Obj\x01", 16


def decode_avro(files_df: DataFrame) -> DataFrame:
    """Decode Avro files into ``decoders.decode_files`` rows, with ``row_no`` offset by ``skipped`` in each split."""
    spark = files_df.sparkSession
    repartitioned_df = files_df.select("file_id", "uri", "full_path").repartition(
        fixed_partition_count(spark), "file_id"
    )
    metadata_df = materialize(
        repartitioned_df.mapInArrow(
            _read_avro_metadata,
            "file_id long, full_path string, schema string, declared long",
        )
    )
    schema_groups = (
        metadata_df.dropna().groupBy("schema").agg(collect_list("full_path")).collect()
    )
    with session_settings(spark, {"spark.sql.caseSensitive": "true"}):
        empty_dfs = [
            read_folders(spark, [], "full_path string, begin long, row_no long")
        ]
        scanned_df = materialize(
            union_all(
                [
                    *empty_dfs,
                    *(df for _, paths in schema_groups for df in _scan(spark, paths)),
                ]
            )
        )

    records_df = scanned_df.join(
        metadata_df.select("file_id", "full_path"), "full_path"
    ).drop("full_path")
    splits_df = materialize(
        records_df.groupBy("file_id", "begin").agg(
            count("*").alias("records"), (F.min("row_no") - 1).alias("skipped")
        )
    )
    header = from_json("schema", "fields array<struct<name string>>")["fields"]["name"]
    is_complete = (coalesce("read", lit(0)) == col("declared")) & header.isNotNull()
    file_status_df = metadata_df.join(
        splits_df.groupBy("file_id").agg(F.sum("records").alias("read")),
        "file_id",
        "left",
    ).select(
        "file_id",
        lit(-1).cast("long").alias("begin"),
        header.alias("header_fields"),
        when(is_complete, None).otherwise("UnreadableFile").alias("error_type"),
        when(is_complete, None)
        .otherwise("the file is not a whole Avro file of records")
        .alias("error_message"),
    )
    return union_all(
        [
            records_df,
            union_all([splits_df, file_status_df]).withColumn(
                "row_no", lit(FILE_METADATA_ROW_NO).cast("long")
            ),
        ]
    )


def _scan(spark: SparkSession, paths: list[str]) -> Iterator[DataFrame]:
    """Yield records as strings, mapped to claim fields by exact name, or nothing if Spark rejects the schema."""
    try:
        df = (
            spark.read.format(AVRO_SOURCE)
            .option("ignoreCorruptFiles", True)
            .load(storage.escape_globs(paths))
        )
    except (PySparkException, Py4JJavaError):
        return
    string_cols = {name: col(f"`{name}`").cast("string") for name in df.columns}
    claim_cols = {
        name: string_cols.pop(name, lit(None).cast("string")) for name in RECORD_FIELDS
    }
    extra_entries = [
        expr for name, value in string_cols.items() for expr in (lit(name), value)
    ]
    derived_cols = {
        "full_path": url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))),
        "begin": col("_metadata.file_block_start"),
        "row_no": monotonically_increasing_id() + 1,
        "extra_fields": (
            create_map(*extra_entries)
            if extra_entries
            else lit(None).cast(RECORD_COLUMNS["extra_fields"])
        ),
    }
    yield df.select(*alias_columns(derived_cols | claim_cols))


def _read_avro_metadata(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {
            "file_id": pa.int64(),
            "full_path": pa.string(),
            "schema": pa.string(),
            "declared": pa.int64(),
        }
    )
    for batch in batches:
        files = batch.to_pylist()
        for file in files:
            try:
                with open_file(file["uri"]) as stream:
                    file["schema"], file["declared"] = _scan_block_headers(stream)
            except (ValueError, LookupError, OSError):
                file["schema"] = None
        yield pa.RecordBatch.from_pylist(files, schema)


def _scan_block_headers(stream: BinaryIO) -> tuple[str, int]:
    """Return a container's schema and declared record count without reading the block data."""
    file_size = stream.seek(0, io.SEEK_END)

    def read_zigzag_varint() -> int:
        value = 0
        for shift in range(0, 56, 7):
            byte = stream.read(1)[0]
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return (value >> 1) ^ -(value & 1)
        raise ValueError("a number does not end")

    def read_bytes() -> bytes:
        return stream.read(min(abs(read_zigzag_varint()), file_size))

    stream.seek(0)
    if stream.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("not a container")
    metadata, record_count = {}, 0
    while entry_count := read_zigzag_varint():
        if entry_count < 0:
            read_zigzag_varint()
        metadata |= {read_bytes(): read_bytes() for _ in range(abs(entry_count))}
    sync_marker = stream.read(_SYNC_BYTES)
    while stream.tell() < file_size or len(sync_marker) < _SYNC_BYTES:
        record_count += read_zigzag_varint()
        stream.seek(abs(read_zigzag_varint()), io.SEEK_CUR)
        if stream.read(_SYNC_BYTES) != sync_marker:
            raise ValueError("a block does not end with the marker")
    return metadata[b"avro.schema"].decode(), record_count
