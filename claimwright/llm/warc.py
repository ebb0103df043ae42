"""Write and read web archives as a chunked record table.

A payload is a sequence of ``(record_id, chunk_no, data)`` rows. Chunks are shuffled, compressed, decompressed
and hashed one at a time, so task memory usage does not depend on record size.
Tasks open files through PyArrow, so the folder must be accessible through PyArrow from every executor.
"""

import io
import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    octet_length,
    regexp_substr,
    sequence,
    sha1,
    spark_partition_id,
    struct,
    substring,
    unhex,
    upper,
)

from claimwright import storage
from claimwright.llm import warc_format
from claimwright.llm.staging import stage, stage_result
from claimwright.plans.skew import skew_aware_join

CHUNK_BYTES = 64 << 10
ARCHIVE_BYTES = 256 << 20

# WARC 1.1 values for the identical-payload revisit profile and the HTTP response content type.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_RESPONSE = "application/http; msgtype=response"

_HEADER_BYTES = 400
_BATCH_BYTES = 4 << 20
_CHUNK_COLUMNS = {
    "record_id": ("string", pa.string()),
    "chunk_no": ("long", pa.int64()),
    "data": ("binary", pa.binary()),
    "bytes_so_far": ("long", pa.int64()),
    "digest_so_far": ("string", pa.string()),
    "fields": ("map<string, string>", pa.map_(pa.string(), pa.string())),
    "http_head": ("string", pa.string()),
}


def split_payloads(
    captures: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``(record_no, uri, payload)`` rows into the record and chunk tables that ``ArchiveWriter`` expects.

    String payloads are encoded as UTF-8, and null payloads are treated as empty. Other columns are ignored.
    """
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    records = captures.select(
        "record_no",
        "uri",
        octet_length(payload).cast("long").alias("payload_bytes"),
        unhex(sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )
    chunk_numbers = sequence(
        lit(0), greatest(ceil(col("payload_bytes") / chunk_bytes) - 1, lit(0))
    )
    data = substring(
        "payload", (col("chunk_no") * chunk_bytes + 1).cast("int"), chunk_bytes
    )
    chunks = records.withColumn("chunk_no", explode(chunk_numbers)).withColumn(
        "data", data
    )
    return records.drop("payload"), chunks.select(
        "record_no", "sha1", "chunk_no", "data"
    )


@dataclass(frozen=True)
class ArchiveWriter:
    """Writes ``.warc.gz`` files with record ids of the form ``<urn:{collection}:{record_no}>``."""

    collection: str
    captured_at: datetime
    media_type: str = "text/html; charset=utf-8"
    min_revisit_bytes: int = 0
    archive_bytes: int = ARCHIVE_BYTES
    gzip_level: int = 3

    def write(self, records: DataFrame, chunks: DataFrame, folder: str) -> DataFrame:
        """Write archives to a new folder and return ``(path, records)`` for each file.

        ``records`` has ``(record_no, uri, payload_bytes, sha1)``, and ``chunks`` has ``(record_no, sha1,
        chunk_no, data)``. Identical payloads of at least ``min_revisit_bytes``, including empty ones, are
        deduplicated: the highest ``record_no`` is written as the response and the rest as revisit records.
        The job fails if a record's chunks do not match its length and digest.

        A null URI is written as ``about:blank``. Records with a null ``record_no`` are skipped, and for a
        duplicate ``record_no`` the record with the greatest digest is kept. Empty input produces a folder
        with no archives. Files are renamed into place only once complete, and task retries are idempotent.
        """
        spark = records.sparkSession
        if storage.exists(spark, folder):
            raise FileExistsError(folder)
        folder_uri = storage.as_uri(spark, folder)

        def write_archives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for archive_no, archive_rows in groupby(rows, itemgetter("archive")):
                path = f"{folder_uri}/part-{archive_no:06d}.warc.gz"
                yield pa.record_batch(
                    {"path": [path], "records": [self._write_file(path, archive_rows)]}
                )

        def build_manifest() -> DataFrame:
            return self._in_file_order(records, chunks).mapInArrow(
                write_archives, "path string, records long"
            )

        manifest = stage_result(spark, build_manifest)
        storage.touch(spark, f"{folder}/{storage.COMMIT_MARKER}")
        return manifest

    def _in_file_order(self, records: DataFrame, chunks: DataFrame) -> DataFrame:
        """Partition rows into archives, sorted so that each record's header row precedes its chunks.

        Partitioning by ``record_no`` spreads duplicate payloads across archives.
        """
        metadata = F.max(struct("sha1", "payload_bytes", "uri")).alias("facts")
        records = stage(
            records.groupBy("record_no").agg(metadata).select("record_no", "facts.*")
        )
        duplicate_payloads = (
            records.filter(col("payload_bytes") >= self.min_revisit_bytes)
            .groupBy("sha1", "payload_bytes")
            .agg(
                F.max(struct("record_no", "uri")).alias("response"),
                count("*").alias("copies"),
            )
            .filter(col("copies") > 1)
            .drop("copies")
        )
        headers = skew_aware_join(
            records, stage(duplicate_payloads), ["sha1", "payload_bytes"]
        )
        total_bytes = (
            records.agg(F.sum(col("payload_bytes") + _HEADER_BYTES)).first()[0] or 0
        )
        n_archives = max(
            math.ceil(total_bytes / self.archive_bytes),
            records.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            headers.unionByName(
                chunks.select("record_no", "sha1", "chunk_no", "data"),
                allowMissingColumns=True,
            )
            .filter(col("record_no").isNotNull())
            .repartition(n_archives, "record_no")
            .sortWithinPartitions("record_no", asc_nulls_first("chunk_no"))
            .withColumn("archive", spark_partition_id())
        )

    def _write_file(self, uri: str, rows: Iterator[dict]) -> int:
        file_system, path = FileSystem.from_uri(uri)
        folder = path.rpartition("/")[0]
        file_system.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}.open"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            for _, record_rows in groupby(rows, itemgetter("record_no")):
                self._write_record(out, next(record_rows), record_rows)
                record_count += 1
        file_system.move(temp_path, path)
        return record_count

    def _write_record(
        self, out: pa.NativeFile, header: dict, chunks: Iterator[dict]
    ) -> None:
        date = self.captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        length = header["payload_bytes"]
        response = header["response"] or header
        http_head = f"HTTP/1.1 200 OK\r\nContent-Type: {self.media_type}\r\nContent-Length: {length}\r\n\r\n".encode()
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": self._record_id(header),
            "WARC-Date": date,
            "WARC-Target-URI": _target_uri(header),
            "WARC-Payload-Digest": f"sha1:{warc_format.base32(header['sha1'])}",
            "Content-Type": _HTTP_RESPONSE,
        }
        if response["record_no"] != header["record_no"]:
            fields |= {
                "WARC-Type": "revisit",
                "WARC-Profile": _SAME_PAYLOAD_PROFILE,
                "WARC-Refers-To": self._record_id(response),
                "WARC-Refers-To-Target-URI": _target_uri(response),
                "WARC-Refers-To-Date": date,
            }
            warc_format.write_record(out, fields, http_head, 0, (), self.gzip_level)
            return
        matching_chunks = (chunk for chunk in chunks if chunk["sha1"] == header["sha1"])
        payload = (
            next(duplicates)["data"]
            for _, duplicates in groupby(matching_chunks, itemgetter("chunk_no"))
        )
        if (
            warc_format.write_record(
                out, fields, http_head, length, payload, self.gzip_level
            )
            != header["sha1"]
        ):
            raise ValueError(
                f"The chunks of {fields['WARC-Record-ID']} do not have its digest"
            )

    def _record_id(self, record: dict) -> str:
        return f"<urn:{self.collection}:{record['record_no']}>"


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a folder into a chunk table; see ``warc_format.Chunk``.

    Each file is streamed by a single task. A corrupt file fails the job with an error naming the file,
    rather than silently dropping records.
    """
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files = reader.load(folder).select("_metadata.file_path")

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch["file_path"].to_pylist():
                yield from _to_record_batches(_read_file(uri, chunk_bytes))

    return files.mapInArrow(
        read_archives,
        ", ".join(
            f"{name} {sql_type}" for name, (sql_type, _) in _CHUNK_COLUMNS.items()
        ),
    )


def record_index(chunks: DataFrame) -> DataFrame:
    """Return ``(record_id, record_type, uri, refers_to, payload_bytes, payload_digest, digest_ok)`` per record.

    Length and digest are computed during the read. A revisit inherits them from the referenced record,
    or gets nulls if that record is missing. ``digest_ok`` checks the digest against the SHA-1 declared
    in the header, and is null if none is declared.
    """
    get_field = col("fields").getItem
    records = stage(
        chunks.filter(col("fields").isNotNull()).select(
            "record_id",
            get_field("warc-type").alias("record_type"),
            get_field("warc-target-uri").alias("uri"),
            get_field("warc-refers-to").alias("refers_to"),
            struct(
                col("bytes_so_far").alias("length"),
                col("digest_so_far").alias("digest"),
            ).alias("own"),
            regexp_substr(
                upper(get_field("warc-payload-digest")), lit("(?<=^SHA1:)[A-Z2-7]{32}$")
            ).alias("declared"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit).withColumn("payload", col("own"))
    targets = stage(
        originals.groupBy(col("record_id").alias("refers_to")).agg(
            F.max("own").alias("payload")
        )
    )
    return originals.unionByName(
        skew_aware_join(records.filter(is_revisit), targets, ["refers_to"])
    ).select(
        "record_id",
        "record_type",
        "uri",
        "refers_to",
        col("payload.length").alias("payload_bytes"),
        col("payload.digest").alias("payload_digest"),
        (col("payload.digest") == col("declared")).alias("digest_ok"),
    )


def _target_uri(record: dict) -> str:
    return (record["uri"] or "about:blank").replace(" ", "%20")


def _read_file(uri: str, chunk_bytes: int) -> Iterator[warc_format.Chunk]:
    file_system, path = FileSystem.from_uri(uri)
    with file_system.open_input_stream(path, compression="detect") as stream:
        try:
            yield from warc_format.read_chunks(
                io.BufferedReader(stream, 1 << 20), chunk_bytes
            )
        except (ValueError, OSError) as error:
            raise ValueError(f"Cannot read {uri}: {error}") from error


def _to_record_batches(chunks: Iterator[warc_format.Chunk]) -> Iterator[pa.RecordBatch]:
    def build_batch(rows: list[warc_format.Chunk]) -> pa.RecordBatch:
        columns = [
            pa.array(values, arrow_type)
            for values, (_, arrow_type) in zip(zip(*rows), _CHUNK_COLUMNS.values())
        ]
        return pa.record_batch(columns, names=list(_CHUNK_COLUMNS))

    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += len(chunk.data) + _HEADER_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield build_batch(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield build_batch(buffer)
