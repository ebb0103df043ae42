"""URIs and display IDs for files, runs and reports.

IDs end in a four-digit hash that is deterministic but not unique. Use them for display, never as join keys.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    conv,
    format_string,
    lit,
    lpad,
    md5,
    right,
    substring,
    translate,
)

from claimwright.functions.times import format_compact_timestamp

OBJECT_SCHEME = "s3://"


def object_uri() -> Column:
    """Build an object URI from the ``bucket_name`` and ``object_key`` columns.

    A file read directly from a directory has no bucket, and its key is already a full URI.
    """
    bucket_prefix = concat(lit(OBJECT_SCHEME), "bucket_name", lit("/"))
    return concat(coalesce(bucket_prefix, lit("")), "object_key")


def job_id(started_at: Column, key: Column) -> Column:
    """Build a job ID: claims-etl-<yyyyMMdd-HHmmss>-<four-digit hash of the key>."""
    return concat(
        lit("claims-etl-"),
        format_compact_timestamp(started_at, "-"),
        lit("-"),
        _four_digit_hash(key),
    )


def report_id(generated_at: Column, object_key: Column) -> Column:
    """Build a report ID: VAL_<yyyyMMdd_HHmmss>_<four-digit hash of the object key>."""
    return concat(
        lit("VAL_"),
        format_compact_timestamp(generated_at, "_"),
        lit("_"),
        _four_digit_hash(object_key),
    )


def report_key(generated_at: Column, object_key: Column) -> Column:
    """Build the object key for a file's validation report."""
    flat_key = translate(object_key, "/", "_")
    timestamp = format_compact_timestamp(generated_at, "_")
    return format_string(
        "validation-reports/%s_validation_%s.json", flat_key, timestamp
    )


def _four_digit_hash(key: Column) -> Column:
    hash_value = conv(substring(md5(key.cast("string")), 1, 8), 16, 10)
    return right(lpad(hash_value, 10, "0"), lit(4))
