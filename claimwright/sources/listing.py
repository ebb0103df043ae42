"""List files and read their bytes on executors, without collecting per-file rows to the driver."""

import sys
from collections.abc import Iterator
from itertools import count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substr,
    timestamp_micros,
    url_decode,
)

from claimwright import storage
from claimwright.plans.staging import materialize
from claimwright.session import fixed_partition_count
from claimwright.sources.decoders import open_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Folders are distributed across tasks down to this depth. Below it, each task lists recursively.
_SHARED_LEVELS = 2
_CHUNK_BYTES = 4 << 20
_ENTRY_SCHEMA = "uri string, size_bytes long, modified long"
# Commit markers, checksums and temporary files that Spark writes alongside its data.
_WRITER_ARTIFACT_PATTERN = r"/(_SUCCESS|\.[^/]*\.crc|_temporary/.*)\z"


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, including empty ones, as ``(uri, full_path, relative_path, size_bytes, arrived_at)``."""
    if not storage.exists(spark, str(folder)):
        raise FileNotFoundError(folder)
    root_uri = storage.as_uri(spark, str(folder)).rstrip("/")
    entries_df = spark.range(1, numPartitions=1).select(lit(root_uri).alias("uri"))
    for _ in range(_SHARED_LEVELS):
        entries_df = entries_df.mapInArrow(
            lambda batches: _expand_folders(batches, False), _ENTRY_SCHEMA
        )
        entries_df = entries_df.repartition(fixed_partition_count(spark), "uri")
    files_df = entries_df.mapInArrow(
        lambda batches: _expand_folders(batches, True), _ENTRY_SCHEMA
    )

    # Match Spark's format, which uses a single slash for URIs without a host.
    path = replace(regexp_replace("uri", r"\A(\w+):///", "$1:/"), lit("+"), lit("%2B"))
    relative_uri = substr("uri", lit(len(root_uri) + 1))
    return materialize(
        files_df.filter(
            col("size_bytes").isNotNull()
            & ~relative_uri.rlike(_WRITER_ARTIFACT_PATTERN)
        ).select(
            "uri",
            url_decode(path).alias("full_path"),
            url_decode(substr(relative_uri, lit(2))).alias("relative_path"),
            "size_bytes",
            timestamp_micros("modified").alias("arrived_at"),
        )
    )


def read_file_chunks(files_df: DataFrame) -> DataFrame:
    """Read the file at each ``uri`` in chunks of bounded size, as ``(file_id, chunk_no, data)`` rows."""
    repartitioned_df = files_df.select("file_id", "uri").repartition(
        fixed_partition_count(files_df.sparkSession), "file_id"
    )
    return repartitioned_df.mapInArrow(
        _read_chunks, "file_id long, chunk_no long, data binary"
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder (an entry without a size) with its contents."""
    schema = pa.schema(
        {"uri": pa.string(), "size_bytes": pa.int64(), "modified": pa.int64()}
    )
    for batch in batches:
        entries = batch.to_pylist()
        yield pa.RecordBatch.from_pylist(
            [entry for entry in entries if entry.get("size_bytes") is not None], schema
        )
        for uri in (
            entry["uri"] for entry in entries if entry.get("size_bytes") is None
        ):
            file_system, path = FileSystem.from_uri(uri)
            child_entries = [
                {
                    "uri": uri + quote(info.path.removeprefix(path)),
                    "size_bytes": info.size,
                    "modified": (info.mtime_ns or 0) // 1_000,
                }
                for info in file_system.get_file_info(
                    FileSelector(path, allow_not_found=True, recursive=recursive)
                )
                if info.type in (FileType.File, FileType.Directory)
            ]
            yield pa.RecordBatch.from_pylist(child_entries, schema)


def _read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        try:
            stream = open_file(file["uri"])
        except FileNotFoundError:
            # The file was unreadable because it was deleted after listing, so there are no bytes to copy.
            continue
        with stream:
            for chunk_no, data in zip(
                count(), iter(lambda: stream.read(_CHUNK_BYTES), b"")
            ):
                yield pa.record_batch(
                    {
                        "file_id": [file["file_id"]],
                        "chunk_no": [chunk_no],
                        "data": [data],
                    }
                )
