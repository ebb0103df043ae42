"""Check input file headers for missing fields and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    count,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from claimwright.fields import ARRIVAL_ORDER, CLAIM_FIELDS, OPTIONAL_FIELDS
from claimwright.functions.logic import null_as_false
from claimwright.plans.ordered import OrderedGroups, scan_time_ordered_groups
from claimwright.plans.skew import lookup_join

MISSING_FIELDS = "missing_fields"


def readable_files(files: DataFrame) -> DataFrame:
    """Return the files that could be opened, with unnamed columns removed from their headers."""
    readable = files.filter(col("header_fields").isNotNull())
    return readable.withColumn("header_fields", array_compact("header_fields"))


def missing_fields() -> Column:
    """Return the required fields missing from a file's header, in standard order."""
    return array_except(lit(list(CLAIM_FIELDS)), "header_fields")


def check_schemas(files: DataFrame) -> DataFrame:
    """Validate each readable file's header against the required fields, matching names exactly."""
    return readable_files(files).withColumns(
        {
            "field_count": size("header_fields"),
            MISSING_FIELDS: missing_fields(),
            "extra_fields": F.filter(
                "header_fields", lambda name: ~name.isin(*CLAIM_FIELDS)
            ),
            "schema_valid": size(missing_fields()) == 0,
        }
    )


def mark_missing_fields(
    records: DataFrame, files: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the source file's ``missing_fields`` to each row; null if the file is complete or not in ``files``.

    Only the few incomplete files are joined, so ``how="inner"`` keeps only their rows.
    """
    incomplete_files = (
        check_schemas(files)
        .filter(~col("schema_valid"))
        .select("file_id", MISSING_FIELDS)
    )
    return lookup_join(records, incomplete_files, ["file_id"], how)


def is_field_missing(field: str) -> Column:
    """Return whether a row's ``missing_fields`` contains the field."""
    return null_as_false(array_contains(MISSING_FIELDS, field))


def header_drift(files: DataFrame) -> DataFrame:
    """Return files whose header differs from the sender's previous file, with the added and removed fields."""

    def find_changed_headers(df: DataFrame, ordered_groups: OrderedGroups) -> DataFrame:
        with_previous = ordered_groups.before(
            df, previous=(F.max, struct(*ARRIVAL_ORDER, "header_fields"))
        )
        return with_previous.filter(
            col("header_fields") != col("previous.header_fields")
        )

    headers = readable_files(files).select(
        "bucket_name", *ARRIVAL_ORDER, "header_fields"
    )
    added = array_except("header_fields", "previous.header_fields")
    removed = array_except("previous.header_fields", "header_fields")
    return scan_time_ordered_groups(
        headers, ["bucket_name"], ARRIVAL_ORDER, find_changed_headers, sized_by=files
    ).select(
        "file_id",
        "bucket_name",
        col("previous.file_id").alias("previous_file_id"),
        array_join(sort_array(added), ",").alias("added_fields"),
        array_join(sort_array(removed), ",").alias("removed_fields"),
        arrays_overlap(removed, lit(list(CLAIM_FIELDS))).alias("breaking"),
    )


def field_usage(files: DataFrame, records: DataFrame) -> DataFrame:
    """Profile each field in readable files: file count, first and last seen times, and null and non-null counts."""
    file_fields = readable_files(files).withColumn(
        "field_name", explode(array_distinct("header_fields"))
    )
    header_stats = file_fields.groupBy("field_name").agg(
        count("*").alias("uploads"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )
    standard_counts = records.agg(
        *(count(name).alias(name) for name in (*CLAIM_FIELDS, *OPTIONAL_FIELDS))
    )
    extra_counts = (
        records.select(explode("extra_fields")).groupBy("key").agg(count("value"))
    )
    counts = standard_counts.unpivot(
        [], standard_counts.columns, "field_name", "filled"
    ).union(extra_counts)
    non_null_count = coalesce("filled", lit(0))
    return header_stats.join(counts, "field_name", "left").select(
        *header_stats.columns,
        non_null_count.alias("filled_records"),
        (records.agg(count("*")).scalar() - non_null_count).alias("null_records")
    )
