"""Compute health, latency and backlog metrics for processing runs from their status messages."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from claimwright.fields import ARRIVAL_ORDER, OBJECT_KEY
from claimwright.functions.identifiers import object_uri
from claimwright.functions.logic import null_as_false, percent
from claimwright.functions.times import DAY, HOUR, bin_number, seconds_between, utc_date
from claimwright.operators.events import RUN_ID_FIELD
from claimwright.operators.intake import (
    STARTED,
    filter_admitted_files,
    with_file_version_as_of,
)
from claimwright.plans.ordered import OrderedGroups, scan_time_ordered_groups
from claimwright.plans.skew import lookup_join
from claimwright.plans.staging import materialize
from claimwright.sources.payloads import extract_json_fields

SUCCEEDED, FAILED = "SUCCEEDED", "FAILED"
RUN_TIMEOUT = timedelta(hours=48)
LATENCY_TARGET_SECONDS = DAY
MAX_RETRIES = 2

# Hours per window partition when computing the backlog's running totals.
_BLOCK_HOURS = 4_096


def unparsable_messages(messages: DataFrame) -> DataFrame:
    """Return the topic messages whose payload is not valid JSON, unchanged."""
    parsed = extract_json_fields(messages.withColumn("text", col("payload")), "text")
    return parsed.filter(~col("is_json")).select(*messages.columns)


def parse_status_messages(messages: DataFrame) -> DataFrame:
    """Extract well-formed status updates from topic messages, without deduplicating redeliveries."""
    parsed = extract_json_fields(
        messages,
        "payload",
        event_type="event_type",
        run_id=RUN_ID_FIELD,
        status="status",
        input_file="input_file",
    )
    updates = parsed.filter(
        (col("event_type") == "job_status_update")
        & col("run_id").isNotNull()
        & col("status").isin(STARTED, SUCCEEDED, FAILED)
    )
    return updates.select("message_id", "sent_at", "run_id", "status", "input_file")


def summarize_runs(statuses: DataFrame) -> DataFrame:
    """Return one row per run with its earliest start and latest terminal status. Supports streaming input.

    Redelivered statuses affect only the ``messages`` count.
    """
    sort_key = struct("sent_at", "message_id")
    latest_terminal = F.max(
        when(col("status") != STARTED, struct("sent_at", "message_id", "status"))
    )
    return statuses.groupBy("run_id").agg(
        min_by("input_file", sort_key).alias("input_file"),
        F.min("sent_at").alias("first_seen"),
        F.min(when(col("status") == STARTED, col("sent_at"))).alias("started_at"),
        latest_terminal["sent_at"].alias("ended_at"),
        latest_terminal["status"].alias("outcome"),
        count("*").alias("messages"),
    )


def run_status(as_of: datetime) -> Column:
    """Return a summarized run's outcome, or RUNNING or TIMED_OUT if it has none."""
    is_timed_out = col("started_at") < as_of - RUN_TIMEOUT
    return coalesce("outcome", when(is_timed_out, "TIMED_OUT").otherwise("RUNNING"))


def run_seconds() -> Column:
    """Return a summarized run's duration in seconds, or null if its start or end is missing or out of order."""
    return when(
        col("ended_at") >= col("started_at"), seconds_between("started_at", "ended_at")
    )


def run_health(runs: DataFrame) -> DataFrame:
    """Aggregate run outcomes and durations by the UTC date of ``first_seen``."""
    failed_count = count_if(col("outcome") == FAILED)
    return runs.groupBy(utc_date("first_seen").alias("run_date")).agg(
        count("*").alias("runs"),
        count_if(col("outcome") == SUCCEEDED).alias("succeeded"),
        failed_count.alias("failed"),
        count_if(col("outcome").isNull()).alias("unfinished"),
        percent(failed_count, count("outcome")).alias("failure_pct"),
        avg(run_seconds()).alias("avg_seconds"),
        F.max(run_seconds()).alias("max_seconds"),
    )


def get_admitted_versions(files: DataFrame) -> DataFrame:
    """Return admitted file versions with their URI as ``input_file``, the join key for status messages."""
    return filter_admitted_files(files).select(
        *OBJECT_KEY, *ARRIVAL_ORDER, "size_bytes", object_uri().alias("input_file")
    )


def end_to_end_latency(files: DataFrame, statuses: DataFrame) -> DataFrame:
    """Compute the latency from each admitted file's arrival to its first successful run.

    Each message is matched to the latest version of its file as of ``sent_at``.
    """

    def with_superseded_at(df: DataFrame, ordered_groups: OrderedGroups) -> DataFrame:
        return ordered_groups.after(df, superseded_at=(F.min, col("arrived_at")))

    def min_sent_at(status: str) -> Column:
        return F.min(when(col("status") == status, col("sent_at")))

    versions = get_admitted_versions(files)
    terminal_statuses = materialize(
        statuses.filter(col("status") != STARTED).drop("message_id").distinct()
    )
    per_run = materialize(
        with_file_version_as_of(terminal_statuses, versions, ["input_file"], "sent_at")
        .filter(col("file_id").isNotNull())
        .groupBy("file_id", "run_id")
        .agg(
            min_sent_at(SUCCEEDED).alias("succeeded_at"),
            min_sent_at(FAILED).alias("failed_at"),
        )
    )
    completions = per_run.groupBy("file_id").agg(
        F.min("succeeded_at").alias("completed_at")
    )
    failed_before_completion = coalesce(
        col("failed_at") < col("completed_at"), col("failed_at").isNotNull()
    )
    outcomes = (
        lookup_join(per_run, completions, ["file_id"])
        .groupBy("file_id", "completed_at")
        .agg(count_if(failed_before_completion).alias("failed_runs"))
    )
    latency = seconds_between("arrived_at", "completed_at")
    return (
        scan_time_ordered_groups(
            versions, OBJECT_KEY, ARRIVAL_ORDER, with_superseded_at, sized_by=files
        )
        .join(outcomes, "file_id", "left")
        .select(
            "file_id",
            "size_bytes",
            "arrived_at",
            "superseded_at",
            "completed_at",
            latency.alias("latency_seconds"),
            coalesce("failed_runs", lit(0)).alias("failed_runs"),
            null_as_false(latency <= LATENCY_TARGET_SECONDS).alias("on_time"),
        )
    )


def retry_queue(latencies: DataFrame, max_retries: int = MAX_RETRIES) -> DataFrame:
    """Return current file versions with failed runs and no successful one, marked for retry or manual review."""
    is_failing = (
        col("completed_at").isNull()
        & col("superseded_at").isNull()
        & (col("failed_runs") > 0)
    )
    next_step = when(col("failed_runs") > max_retries, "manual_review").otherwise(
        "retry"
    )
    return latencies.filter(is_failing).select(
        "file_id", "arrived_at", "failed_runs", next_step.alias("next_step")
    )


def run_backlog(latencies: DataFrame, as_of: datetime) -> DataFrame:
    """Compute hourly file arrivals, departures, closing backlog and peak backlog."""
    last_hour = bin_number(lit(as_of - timedelta(microseconds=1)), HOUR)
    hourly_deltas = materialize(
        _hourly_changes(latencies).filter(col("hour") <= last_hour)
    )

    # Each block's opening balance is the net change of all earlier blocks, which avoids an unpartitioned window.
    block = floor(col("hour") / _BLOCK_HOURS)
    per_block = hourly_deltas.groupBy(block.alias("own_block")).agg(
        F.min("hour").alias("first_hour"),
        F.sum("files").alias("files"),
        F.sum("bytes").alias("bytes"),
    )
    is_later_block = col("block") > col("own_block")
    opening_balances = (
        per_block.withColumn(
            "block", explode(sequence("own_block", floor(last_hour / _BLOCK_HOURS)))
        )
        .groupBy("block")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.sum(when(is_later_block, col("files"))).alias("opening_files"),
            F.sum(when(is_later_block, col("bytes"))).alias("opening_bytes"),
        )
    )
    block_start = col("block") * _BLOCK_HOURS
    hours = sequence(
        greatest(block_start, "first_hour"),
        least(block_start + _BLOCK_HOURS - 1, last_hour),
    )
    all_hours = (
        opening_balances.withColumn("hour", explode(hours))
        .join(hourly_deltas, "hour", "left")
        .fillna(0)
    )

    running_window = Window.partitionBy("block").orderBy("hour")
    backlog_files = col("opening_files") + F.sum("files").over(running_window)
    return all_hours.select(
        timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
        "arrivals",
        (col("arrivals") - col("files")).alias("departures"),
        backlog_files.alias("backlog_files"),
        (col("opening_bytes") + F.sum("bytes").over(running_window)).alias(
            "backlog_bytes"
        ),
        (backlog_files - col("files") + col("highest_rise")).alias("peak_files"),
    )


def _hourly_changes(latencies: DataFrame) -> DataFrame:
    """Compute each hour's arrivals, net change in files and bytes, and peak increase over its opening backlog."""
    events = array(
        struct(col("arrived_at").alias("at"), lit(1).alias("step")),
        struct(
            coalesce("completed_at", "superseded_at").alias("at"), lit(-1).alias("step")
        ),
    )
    per_timestamp = materialize(
        latencies.select("size_bytes", inline(events))
        .filter(col("at").isNotNull())
        .groupBy(bin_number("at", HOUR).alias("hour"), "at")
        .agg(
            count_if(col("step") > 0).alias("arrivals"),
            F.sum("step").alias("files"),
            F.sum(col("step") * col("size_bytes")).alias("bytes"),
        )
    )
    hourly_groups = OrderedGroups(["hour"], ["at"], slices=[unix_seconds("at")])
    net_before = coalesce("earlier", lit(0))
    net_after = net_before + col("files")
    # The backlog just before an event counts toward the hour's peak, unless the event is exactly on the hour.
    is_hour_start = col("at") == timestamp_seconds(col("hour") * HOUR)
    return (
        hourly_groups.before(per_timestamp, earlier=(F.sum, col("files")))
        .groupBy("hour")
        .agg(
            *(F.sum(name).alias(name) for name in ("arrivals", "files", "bytes")),
            F.max(
                when(is_hour_start, net_after).otherwise(
                    greatest(net_before, net_after)
                )
            ).alias("highest_rise"),
        )
    )
