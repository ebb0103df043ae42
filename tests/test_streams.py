"""Tests for streaming jobs with out-of-order input, a restart after every batch, and a replayed batch."""

import json
from datetime import timedelta
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col

from claimwright.jobs.outputs import read_events
from claimwright.plans.staging import run_together, work_scope
from claimwright.queries.cross_checks import load_cross_check_sql
from claimwright.sources.tables import read_table, stream_table
from claimwright.streaming.claims import ClaimUpsert, DailySummary, PatientRisk
from claimwright.streaming.dashboards import MetricDashboard
from claimwright.streaming.ingest import ClaimsIngest, ValidatedIngest
from claimwright.streaming.monitoring import AlarmMonitor, LogMetrics
from claimwright.streaming.runs import ArrivalTrigger, RunStatus, UnstartedArrivals
from tests.builders import (
    AS_OF,
    CONTEXT,
    ago,
    make_s3_record,
    make_claim,
    csv_body,
    file,
    make_notification,
    make_metric_point,
    collect_sorted_rows,
    status,
    make_upload,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import make_edge_case_tables

SQL_NAME_BY_JOB = {
    ClaimsIngest: "stream_claims_ingest",
    ClaimUpsert: "stream_claim_upsert",
    PatientRisk: "stream_patient_risk",
    DailySummary: "stream_daily_summary",
    ArrivalTrigger: "stream_arrival_trigger",
    RunStatus: "stream_run_status",
    UnstartedArrivals: "stream_unstarted_arrivals",
    LogMetrics: "stream_log_metrics",
    AlarmMonitor: "stream_alarm_transitions",
}


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


def ingest_rows(job, input_dir, **rows):
    write_tables(input_dir, **{name: rows.get(name, []) for name in job.inputs})
    job.catch_up(*(stream_table(job.spark, input_dir, name) for name in job.inputs))


def replay_last_batch(job, input_dir):
    """Rerun the job as if it had failed after writing its last batch but before committing it to the checkpoint."""
    for commits_dir in Path(job.output_dir).glob("progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
    job.catch_up(*(stream_table(job.spark, input_dir, name) for name in job.inputs))


def feed_in_disorder(job):
    input_dir = f"{job.output_dir}-inbox"
    shuffled_tables = {
        name: Random(5).sample(rows, len(rows))
        for name, rows in make_edge_case_tables().items()
    }
    for offset in (0, 1):
        ingest_rows(
            job,
            input_dir,
            **{name: rows[offset::2] for name, rows in shuffled_tables.items()},
        )
    replay_last_batch(job, input_dir)


@pytest.fixture(scope="module")
def jobs(spark, odd_dir, tmp_path_factory):
    """Return the jobs keyed by class, after each has ingested the edge-case tables out of order."""
    options = {
        ClaimsIngest: {"read_rows": partial(read_table, spark, odd_dir, "claim_rows")},
        AlarmMonitor: {"until": AS_OF},
    }
    base_dir = tmp_path_factory.mktemp("streams")
    jobs_by_class = {
        cls: cls(spark, f"{base_dir}/{name}", CONTEXT, **options.get(cls, {}))
        for cls, name in SQL_NAME_BY_JOB.items()
    }
    with work_scope():
        run_together(
            spark, *(partial(feed_in_disorder, job) for job in jobs_by_class.values())
        )
        jobs_by_class[AlarmMonitor].evaluate_until(AS_OF)
    return jobs_by_class


def read_side_output(job, name):
    return job.spark.read.parquet(f"{job.output_dir}/{name}")


def test_arrival_trigger_emits_one_start_event_per_file(spark, jobs):
    job = jobs[ArrivalTrigger]
    start_events = [
        json.loads(row.payload) for row in read_events(spark, job.output_dir).collect()
    ]
    files = [
        (f"s3://{bucket}/{key}", size)
        for bucket, key, size in collect_sorted_rows(job.result(), *job.FILE)
    ]
    assert (
        sorted((event["input_file"], event["file_size"]) for event in start_events)
        == files
    )


def test_invalid_arrivals_go_to_side_output(jobs, odd_dir):
    arrivals_sql = load_cross_check_sql("flatten_arrivals")
    invalid_sql = f"SELECT event_id, record_no, sent_at, problem FROM ({arrivals_sql}) WHERE problem IS NOT NULL"
    assert_same_rows(
        read_side_output(jobs[ArrivalTrigger], "broken_arrivals"),
        run_sql(invalid_sql, odd_dir),
    )


def test_unparsable_messages_go_to_side_output(jobs, odd_dir):
    unparsable_sql = (
        "SELECT DISTINCT * FROM topic_messages WHERE json_valid(payload) IS NOT TRUE"
    )
    assert_same_rows(
        read_side_output(jobs[RunStatus], "unparsable_messages"),
        run_sql(unparsable_sql, odd_dir),
    )


def test_late_log_records_go_to_side_output(jobs, odd_dir):
    late_sql = "SELECT DISTINCT * FROM log_records WHERE received_at > ts + INTERVAL 10 MINUTES"
    assert_same_rows(
        read_side_output(jobs[LogMetrics], "late_log_records"),
        run_sql(late_sql, odd_dir),
    )


def test_dashboard_evaluates_lateness_per_row(spark, inbox, out):
    job = MetricDashboard(spark, out, CONTEXT, allowed_delay=timedelta(hours=1))
    old_point, future_point = (
        make_metric_point("Errors", None, ago(days=days), 1) for days in (9, -900)
    )
    ingest_rows(job, inbox, metric_points=[old_point, future_point])
    ingest_rows(
        job, inbox, metric_points=[old_point, old_point | {"received_at": AS_OF}]
    )
    assert collect_sorted_rows(job.result(), "bin_start", "samples") == [
        (ago(days=9), 2),
        (ago(days=-900), 1),
    ]
    assert collect_sorted_rows(read_side_output(job, "late_rows"), "received_at") == [
        (AS_OF,)
    ]


def test_file_split_across_three_batches_is_fully_ingested(spark, inbox, out):
    job = ClaimsIngest(
        spark, out, CONTEXT, partial(read_table, spark, inbox, "claim_rows")
    )
    ingest_rows(
        job, inbox, claim_rows=[make_claim(1), make_claim(1, 2)], claim_files=[file(2)]
    )
    ingest_rows(job, inbox, claim_rows=[make_claim(2)], claim_files=[file(1)])
    ingest_rows(job, inbox, claim_rows=[make_claim(3)])
    replay_last_batch(job, inbox)
    stored_rows = collect_sorted_rows(
        job.result(), "file_id", "row_no", "patient_total_claims"
    )
    assert stored_rows == [(1, 1, 3), (1, 2, 3), (1, 3, 3), (2, 1, 1)]


def test_alarm_invalidated_by_out_of_order_points_is_retracted(spark, inbox, out):
    job = AlarmMonitor(spark, out, CONTEXT)
    hourly_points = [
        make_metric_point("Invocations", "trigger", ago(hours=hours), 50)
        for hours in range(6, 0, -1)
    ]
    ingest_rows(job, inbox, metric_points=[hourly_points[0], hourly_points[-1]])
    ingest_rows(job, inbox, metric_points=hourly_points[1:-1])
    assert collect_sorted_rows(job.result(), "alarm_state") == [("OK",)]
    events = collect_sorted_rows(read_events(spark, out), "event_type", "sent_at")
    assert events == [("alarm", ago(hours=4)), ("alarm_retracted", ago(hours=4))]


def test_alarm_is_emitted_once_after_bin_closes(spark, inbox, out):
    job = AlarmMonitor(spark, out, CONTEXT)
    ingest_rows(
        job,
        inbox,
        metric_points=[make_metric_point("FailedTasks", "etl", ago(minutes=30), 1)],
    )
    assert read_events(spark, out).isEmpty()
    ingest_rows(
        job,
        inbox,
        metric_points=[make_metric_point("FailedTasks", "etl", ago(minutes=15), 0)],
    )
    replay_last_batch(job, inbox)
    assert collect_sorted_rows(read_events(spark, out), "event_type", "sent_at") == [
        ("alarm", ago(minutes=30))
    ]


def test_tick_triggers_alarm_on_missing_data(spark, inbox, out):
    job = AlarmMonitor(spark, out, CONTEXT)
    ingest_rows(
        job,
        inbox,
        metric_points=[make_metric_point("Invocations", "trigger", ago(hours=5), 50)],
    )
    job.tick()
    assert collect_sorted_rows(job.result(), "bin_start", "alarm_state") == [
        (ago(hours=4), "OK"),
        (ago(hours=3), "ALARM"),
    ]


def test_late_start_event_still_matches_arrivals(spark, inbox, out):
    job = UnstartedArrivals(spark, out, CONTEXT)
    arrivals = [
        make_notification(n, ago(days=9, seconds=n), make_s3_record())
        for n in (-1, 0, 300, 301)
    ]
    ingest_rows(job, inbox, arrival_events=arrivals)
    assert job.result().count() == 4
    ingest_rows(job, inbox, topic_messages=[status(1, ago(days=9), "run", "STARTED")])
    assert collect_sorted_rows(job.result(), "event_id") == [(-1,), (301,)]


def test_invalid_and_unreadable_uploads_are_quarantined_in_full(spark, inbox, out):
    valid_body = csv_body([make_claim(n) for n in range(20)])
    bodies = {
        1: valid_body,
        2: valid_body.replace(b"approved", b"mislaid"),
        3: b"\xff" * 2_000,
        4: valid_body[:200],
    }
    uploads = [make_upload(n, f"claims/{n}.csv", body) for n, body in bodies.items()]
    job = ValidatedIngest(spark, out, CONTEXT)
    ingest_rows(job, inbox, claim_uploads=uploads)
    replay_last_batch(job, inbox)

    assert collect_sorted_rows(
        job.result(), "upload_id", "outcome", "total_records", "loaded_records"
    ) == [
        (1, "LOADED", 20, 20),
        (2, "QUARANTINED", 20, 0),
        (3, "ERROR", None, 0),
        (4, "SKIPPED", None, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine"), "upload_id", "body"
    ) == [(2, bodies[2]), (3, bodies[3])]
    assert collect_sorted_rows(
        spark.read.json(f"{out}/validation-reports"), "file_id"
    ) == [(1,), (2,)]
    assert (
        read_events(spark, out)
        .groupBy("event_type")
        .count()
        .filter(col("count") == 1)
        .count()
        == 4
    )
