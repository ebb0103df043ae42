"""Resolve storage notifications and validation requests to the files to process."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    posexplode_outer,
    split,
    struct,
    substr,
    when,
)

from claimwright.fields import ARRIVAL_ORDER, OBJECT_KEY
from claimwright.functions.identifiers import OBJECT_SCHEME, job_id, object_uri
from claimwright.functions.logic import first_matching_label, null_as_false
from claimwright.plans.ordered import as_of_join
from claimwright.plans.pruning import collect_keys_if_small, key_range_filter
from claimwright.plans.skew import (
    DEFAULT_MAX_GROUP_ROWS,
    MAX_GROUP_ROWS_SETTING,
    skew_aware_join,
)
from claimwright.plans.staging import with_columns_no_inline, materialize
from claimwright.sources.payloads import parse_json, extract_json_fields

# Admission rules for claim files: suffix, size in bytes and a keyword in the object key.
ALLOWED_SUFFIXES = ("csv", "json", "parquet", "txt")
MIN_FILE_BYTES = 1_024
MAX_FILE_BYTES = 10 * 1_024**3
PATH_KEYWORDS = ("claims", "healthcare")
WATCHED_PREFIX = "claims/"

# Target partition counts for files above each size threshold in bytes, and the default for smaller files.
PARTITIONS_BY_SIZE_THRESHOLD = {1_000_000_000: 200, 100_000_000: 50}
SMALL_FILE_PARTITIONS = 10

STARTED = "STARTED"
SKIPPED = "SKIPPED"
ERROR = "ERROR"


def reject_reason() -> Column:
    """Return the first admission rule that ``object_key`` or ``size_bytes`` fails, or null if none fails."""
    key = lower("object_key")
    return first_matching_label(
        {
            "suffix": ~key.rlike(rf"\.(?:{'|'.join(ALLOWED_SUFFIXES)})\z"),
            "size": ~col("size_bytes").between(MIN_FILE_BYTES, MAX_FILE_BYTES),
            "path": ~key.rlike("|".join(PATH_KEYWORDS)),
        }
    )


def check_file_admission(files: DataFrame) -> DataFrame:
    """Add each object's admission status, its reject reason and whether it is under the watched prefix."""
    return files.withColumns(
        {
            "admitted": reject_reason().isNull(),
            "reject_reason": reject_reason(),
            "watched": col("object_key").startswith(WATCHED_PREFIX),
        }
    )


def filter_admitted_files(files: DataFrame) -> DataFrame:
    """Return the objects that pass the admission rules."""
    return files.filter(col("object_key").isNotNull() & reject_reason().isNull())


def filter_rows_by_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return the rows that belong to the given files.

    A small set of files, such as a streaming micro-batch, is pushed down as a filter so the scan skips
    other files' row groups. A large set uses a semi join, with the scan pruned to its ``file_id`` range.
    """
    if (file_ids := collect_keys_if_small(files, "file_id")) is not None:
        return rows.filter(col("file_id").isin(file_ids))
    file_ids_df = materialize(files.select("file_id"))
    return skew_aware_join(
        rows.filter(key_range_filter(file_ids_df, "file_id")),
        file_ids_df,
        ["file_id"],
        "left_semi",
    )


def filter_oversized_file_rows(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Return rows of files whose ``total_records`` exceeds the per-task limit. Skips the scan if there are none."""
    max_rows = int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS))
    )
    return filter_rows_by_files(rows, files.filter(col("total_records") > max_rows))


def with_landed_record_count(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``records``, the number of landed rows per file. Only ``file_id`` is read from ``rows``."""
    counts = rows.groupBy("file_id").agg(F.count("*").alias("records"))
    return files.join(counts, "file_id", "left").fillna(0, "records")


def target_partitions(size_bytes: Column) -> Column:
    """Return the target partition count for a file of the given size."""
    candidates = (
        when(size_bytes > size, count)
        for size, count in PARTITIONS_BY_SIZE_THRESHOLD.items()
    )
    return coalesce(*candidates, lit(SMALL_FILE_PARTITIONS))


def repartition_by_size(
    rows: DataFrame, size_bytes: int, num_files: int = 1
) -> DataFrame:
    """Repartition rows from non-splittable files, such as JSON documents, of about ``size_bytes`` each."""
    candidates = (
        count
        for size, count in PARTITIONS_BY_SIZE_THRESHOLD.items()
        if size_bytes > size
    )
    return rows.repartition(num_files * next(candidates, SMALL_FILE_PARTITIONS))


def flatten_arrivals(events: DataFrame) -> DataFrame:
    """Flatten notifications to one row per object. Malformed events and records are kept and flagged in ``problem``.

    Redelivered events are not deduplicated here, so this also works as a stateless streaming transform.
    """
    parsed = extract_json_fields(
        events, "payload", records=("Records", "array<string>")
    )
    records = parsed.select(
        "event_id", "sent_at", posexplode_outer("records").alias("position", "record")
    )

    def parse_s3_metadata(size_type: str) -> Column:
        schema = f"s3 struct<bucket struct<name string>, object struct<key string, size {size_type}>>"
        return parse_json("record", schema)

    # An integer size may also be serialized as 2048.0, which only parses as a double.
    size_as_double = parse_s3_metadata("double")["s3"]["object"]["size"]
    fallback_size = when(size_as_double % 1 == 0, size_as_double.try_cast("bigint"))
    arrivals = with_columns_no_inline(
        records, {"facts": parse_s3_metadata("bigint")}
    ).withColumns(
        {
            "bucket_name": col("facts.s3.bucket.name"),
            "object_key": col("facts.s3.object.key"),
            "size_bytes": coalesce("facts.s3.object.size", fallback_size),
        }
    )
    metadata_columns = [*OBJECT_KEY, "size_bytes"]
    is_valid = (
        col("bucket_name").isNotNull()
        & col("object_key").isNotNull()
        & col("size_bytes").isNotNull()
    )
    return arrivals.select(
        "event_id",
        coalesce(col("position") + 1, lit(0)).alias("record_no"),
        "sent_at",
        *(when(is_valid, col(name)).alias(name) for name in metadata_columns),
        first_matching_label(
            {"no_records": col("position").isNull(), "bad_record": ~is_valid}
        ).alias("problem"),
    )


def plan_runs(arrivals: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each flattened arrival, plus run parameters for those that start a run."""
    outcome = first_matching_label(
        {ERROR: col("problem").isNotNull(), SKIPPED: reject_reason().isNotNull()},
        STARTED,
    )
    parameters = {
        "input_file": object_uri(),
        "output_bucket": concat("bucket_name", lit("-processed")),
        "file_size": col("size_bytes"),
        "target_partitions": target_partitions(col("size_bytes")),
        "job_id": job_id(col("sent_at"), col("object_key")),
    }
    return arrivals.withColumn("outcome", outcome).withColumns(
        {
            name: when(col("outcome") == STARTED, value)
            for name, value in parameters.items()
        }
    )


def reconcile_arrivals(files: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return admitted files that appear in either the storage listing or the notifications, but not both.

    A file without a notification never triggers a run, and the run for an unlisted file has nothing to read.
    """
    version_key = [*OBJECT_KEY, "size_bytes"]
    listed = files.select(
        *version_key, col("arrived_at").alias("seen_at"), lit(True).alias("listed")
    )
    combined = filter_admitted_files(
        listed.union(arrivals.select(*version_key, "sent_at", lit(False)))
    )
    finding = first_matching_label(
        {"never_announced": bool_and("listed"), "never_listed": ~bool_or("listed")}
    )
    reconciled = combined.groupBy(*version_key).agg(
        F.min("seen_at").alias("first_seen"), finding.alias("finding")
    )
    return reconciled.filter(col("finding").isNotNull())


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Resolve each validation request to a bucket and key, given directly or in an SNS-wrapped status message."""
    envelopes = extract_json_fields(
        requests,
        "payload",
        bucket="bucket",
        key="key",
        message=("Records", "array<string>"),
    )
    first_record = parse_json(get("message", 0), "Sns struct<Message string>")
    envelopes = with_columns_no_inline(
        envelopes, {"message": first_record["Sns"]["Message"]}
    )
    parsed = extract_json_fields(
        envelopes.withColumn("wraps", col("message").isNotNull()),
        "message",
        address="input_file",
    )

    has_object_uri = null_as_false(col("address").startswith(OBJECT_SCHEME))
    uri_parts = split(substr("address", lit(len(OBJECT_SCHEME) + 1)), "/", 2)
    origin = first_matching_label(
        {
            "wrapped": has_object_uri & (F.size(uri_parts) == 2),
            "unresolved": has_object_uri | (col("wraps") & ~col("is_json")),
            "direct": col("bucket").isNotNull() & col("key").isNotNull(),
        },
        "unresolved",
    )

    def resolve_field(part_index: int, direct_column: str) -> Column:
        wrapped = when(col("origin") == "wrapped", get(uri_parts, part_index))
        return wrapped.when(col("origin") == "direct", col(direct_column))

    return (
        parsed.withColumn("origin", origin)
        .select(
            "request_id",
            "sent_at",
            "origin",
            resolve_field(0, "bucket").alias("bucket_name"),
            resolve_field(1, "key").alias("object_key"),
        )
        .distinct()
    )


def with_file_version_as_of(
    df: DataFrame, files: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Add the ``file_id`` of the referenced object's latest version as of each row's timestamp."""
    versions = files.select(
        *keys,
        col("arrived_at").alias(time_column),
        struct(*ARRIVAL_ORDER).alias("version"),
    )
    return as_of_join(df, versions, keys, time_column).select(
        *df.columns, "version.file_id"
    )
