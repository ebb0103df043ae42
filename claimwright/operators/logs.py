"""Extract error, timing and volume metrics from log records.

Records are delivered at least once. Operators filter rows and select columns before
deduplicating, to minimize the data shuffled.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    desc,
    inline,
    length,
    lit,
    nullif,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring_index,
    unix_micros,
    when,
)

from claimwright.functions.logic import alias_columns, percent
from claimwright.functions.times import FIVE_MINUTES, HOUR
from claimwright.operators.metrics import aggregate_bins
from claimwright.plans.staging import with_columns_no_inline

SOURCE_KEYS = ("deployment", "component")

# Patterns matching the record counts and runtimes that jobs log.
_SECONDS_PATTERN = r"([0-9]++(?:\.[0-9]++)?) seconds"
VOLUME_PATTERN = r"Processed ([0-9][0-9,]*+)(?<!,) records"
RUNTIME_PATTERN = (
    rf"(?:Processing complete|completed successfully) in {_SECONDS_PATTERN}"
)
ETL_RUNTIME_PATTERN = (
    rf"(?:Processing complete|ETL job completed successfully) in {_SECONDS_PATTERN}"
)
_LINE_START_PATTERN = r"\A(?:\[INFO\] )?"
_MAX_COUNT_DIGITS = 15

SENSITIVE_ID_PATTERN = r"(?i)(CLM|PAT|PRV)[0-9]{5,}"


def error_lines(logs: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``log_id``, ``ts`` and the given columns for each distinct record whose message contains ERROR."""
    return logs.filter(_is_error()).select("log_id", "ts", *columns).distinct()


def recent_errors(logs: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most recent error lines, ranked from 1 (newest)."""
    latest = (
        error_lines(logs, *SOURCE_KEYS, "message")
        .orderBy(desc("ts"), "log_id")
        .limit(limit)
    )
    sorted_lines = sort_array(
        collect_list(struct((-unix_micros("ts")).alias("age"), *latest.columns))
    )
    return (
        latest.agg(sorted_lines.alias("lines"))
        .select(posexplode("lines").alias("position", "line"))
        .select((col("position") + 1).alias("recency_rank"), "line.*")
        .select("log_id", "recency_rank", "ts", *SOURCE_KEYS, "message")
    )


def errors_per_bin(logs: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Count error lines per source and time bin."""
    return aggregate_bins(
        error_lines(logs, *SOURCE_KEYS),
        SOURCE_KEYS,
        seconds,
        count("*").alias("error_lines"),
    )


def error_signatures(logs: DataFrame) -> DataFrame:
    """Group errors by component and signature: the first line of the message, with numbers masked."""
    signature = regexp_replace(
        substring_index("message", "\n", 1), "[0-9]+", "#"
    ).alias("signature")
    per_deployment = (
        error_lines(logs, *SOURCE_KEYS, signature)
        .groupBy(*SOURCE_KEYS, "signature")
        .agg(
            count("*").alias("lines"),
            F.min(struct("ts", "log_id")).alias("first"),
            F.max("ts").alias("last"),
        )
    )
    return per_deployment.groupBy("component", "signature").agg(
        F.sum("lines").alias("occurrences"),
        count("*").alias("deployments"),
        F.min("first")["ts"].alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.min("first")["log_id"].alias("example_log_id"),
    )


def duration_per_bin(logs: DataFrame, seconds: int = FIVE_MINUTES) -> DataFrame:
    """Compute the count and the mean, max and min duration of REPORT records per source and time bin."""
    reports = (
        logs.filter(col("record_type") == "REPORT")
        .select("log_id", "ts", *SOURCE_KEYS, "duration_ms")
        .distinct()
    )
    return aggregate_bins(
        reports,
        SOURCE_KEYS,
        seconds,
        count("*").alias("reports"),
        *_summary_stats("duration_ms", "ms"),
    )


def duration_in_range(logs: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Compute mean and max duration and peak memory usage per source from ``start`` to ``end``, inclusive."""
    memory_pct = when(
        col("memory_mb") > 0, percent(col("max_memory_mb"), col("memory_mb"))
    )
    return (
        logs.filter(col("ts").between(start, end) & col("duration_ms").isNotNull())
        .select("log_id", *SOURCE_KEYS, "duration_ms", memory_pct.alias("memory_pct"))
        .distinct()
        .groupBy(*SOURCE_KEYS)
        .agg(
            count("*").alias("invocations"),
            avg("duration_ms").alias("avg_ms"),
            F.max("duration_ms").alias("max_ms"),
            F.max("memory_pct").alias("peak_memory_pct"),
        )
    )


def volume_per_hour(logs: DataFrame, phrase: str = VOLUME_PATTERN) -> DataFrame:
    """Sum the logged record counts per source and hour."""
    parsed = with_columns_no_inline(logs, {"digits": _extract_number(phrase)})
    counts = parsed.filter(length("digits") <= _MAX_COUNT_DIGITS).select(
        "log_id", "ts", *SOURCE_KEYS, "digits"
    )
    totals = [
        count("*").alias("log_lines"),
        F.sum(col("digits").cast("long")).alias("records"),
    ]
    return aggregate_bins(
        counts.distinct(), SOURCE_KEYS, HOUR, *totals
    ).withColumnRenamed("bin_start", "hour_start")


def runtime_per_bin(
    logs: DataFrame, seconds: int = FIVE_MINUTES, phrase: str = RUNTIME_PATTERN
) -> DataFrame:
    """Compute the count, mean, max and min of logged runtimes per source and time bin."""
    parsed = with_columns_no_inline(
        logs, {"seconds": _extract_number(phrase).try_cast("double")}
    )
    runtimes = (
        parsed.filter(col("seconds").isNotNull())
        .select("log_id", "ts", *SOURCE_KEYS, "seconds")
        .distinct()
    )
    return aggregate_bins(
        runtimes,
        SOURCE_KEYS,
        seconds,
        count("*").alias("runs"),
        *_summary_stats("seconds", "seconds"),
    )


def metric_points(logs: DataFrame) -> DataFrame:
    """Extract ErrorCount, ProcessingTimeSeconds and RecordsProcessed data points from log records.

    This is stateless: a redelivered record produces a duplicate point with the same ``log_id``.
    """
    is_etl = col("component") == "etl"
    metric_values = {
        "ErrorCount": when(
            col("component").isin("trigger", "validator"), _is_error().cast("int")
        ),
        "ProcessingTimeSeconds": when(
            is_etl, _extract_number(_LINE_START_PATTERN + ETL_RUNTIME_PATTERN)
        ),
        "RecordsProcessed": when(
            is_etl, _extract_number(_LINE_START_PATTERN + VOLUME_PATTERN)
        ),
    }
    candidates = [
        struct(
            lit(metric).alias("metric"), value.try_cast("double").alias("metric_value")
        )
        for metric, value in metric_values.items()
    ]
    points = logs.select(
        "log_id", "ts", "received_at", "deployment", inline(array(*candidates))
    )
    return points.filter(col("metric_value").isNotNull())


def aggregate_metric_series(
    points: DataFrame, seconds: int = FIVE_MINUTES
) -> DataFrame:
    """Compute the count, sum and max of already deduplicated points per deployment, metric and time bin."""
    statistics = {
        "samples": count("*"),
        "total": F.sum("metric_value"),
        "maximum": F.max("metric_value"),
    }
    return aggregate_bins(
        points, ["deployment", "metric"], seconds, *alias_columns(statistics)
    )


def mask_ids(logs: DataFrame) -> DataFrame:
    """Deduplicate log records and mask the digits of claim, patient and provider IDs with asterisks."""
    deduplicated = logs.select("log_id", "ts", *SOURCE_KEYS, "message").distinct()
    return deduplicated.withColumns(
        {
            "message": regexp_replace("message", SENSITIVE_ID_PATTERN, "$1***"),
            "masked_ids": regexp_count("message", lit(SENSITIVE_ID_PATTERN)),
        }
    )


def _is_error() -> Column:
    return col("message").contains("ERROR")


def _extract_number(phrase: str) -> Column:
    """Extract the number from the first match of the ``phrase`` regex, without commas; null if there is no match."""
    return nullif(replace(regexp_extract("message", phrase, 1), lit(",")), lit(""))


def _summary_stats(column: str, unit: str) -> list[Column]:
    return [
        avg(column).alias(f"avg_{unit}"),
        F.max(column).alias(f"max_{unit}"),
        F.min(column).alias(f"min_{unit}"),
    ]
