"""Tests for batch job side outputs and rerun behavior."""

import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from claimwright.jobs import etl, intake, monitoring, validation, warehouse
from claimwright.jobs.ingest import run_validated_ingest
from claimwright.jobs.outputs import read_events
from claimwright.jobs.post_processing import run_post_processing
from tests.builders import (
    AS_OF,
    CONTEXT,
    ago,
    make_s3_record,
    collect_as_dict,
    make_claim,
    file,
    make_df,
    make_notification,
    make_metric_point,
    collect_sorted_rows,
    status,
    write_tables,
)
from tests.compare import physical_plan


def collect_events(spark, output_dir):
    return [
        row.asDict() | json.loads(row.payload)
        for row in read_events(spark, output_dir).collect()
    ]


def count_events(spark, output_dir):
    return Counter(
        (event["event_type"], event["topic"], event["severity"])
        for event in collect_events(spark, output_dir)
    )


def list_data_dirs(root_dir):
    return sorted(
        {
            str(path.parent.relative_to(root_dir))
            for path in Path(root_dir).rglob("*.snappy.parquet")
        }
    )


@pytest.fixture
def deliveries(spark, tmp_path):
    """Write inputs for four files: valid, violating a business rule, unreadable and rejected at admission."""
    files = [file(1), file(2), file(3, header_fields=None), file(4, size_bytes=1)]
    rows = [
        make_claim(1),
        make_claim(2, service_date="2023-12-31"),
        make_claim(1, 2, status=" Lost "),
        make_claim(1, 4),
    ]
    return write_tables(tmp_path / "in", claim_files=files, claim_rows=rows)


def test_etl_rerun_overwrites_output_tables(spark, deliveries, tmp_path, out):
    etl.run_claims_etl(spark, deliveries, out, CONTEXT)
    assert "claims/service_year=2023/service_month=12" in list_data_dirs(
        f"{out}/processed"
    )
    metrics_by_file = {
        event["metrics"]["file_id"]: event["metrics"]
        for event in collect_events(spark, out)
    }
    assert {
        file_id: metrics["output_records"]
        for file_id, metrics in metrics_by_file.items()
    } == {1: 2, 2: 1, 3: 0, 4: 1}
    assert (
        metrics_by_file[1]["claim_id_completeness"],
        metrics_by_file[1]["negative_amounts"],
    ) == (100, 0)

    duplicate_claims = [
        make_claim(n, 5, claim_id="SAME", service_date="2025-01-18") for n in (1, 2)
    ]
    new_input_dir = write_tables(
        tmp_path / "later", claim_files=[file(5)], claim_rows=duplicate_claims
    )
    outputs = etl.run_claims_etl(spark, new_input_dir, out, CONTEXT)
    assert list_data_dirs(f"{out}/processed") == [
        "claims/service_year=2025/service_month=1",
        "monthly_aggregations/service_year=2025",
        "provider_aggregations/service_year=2025",
    ]
    assert collect_sorted_rows(outputs.report, "output_records", "quality_score") == [
        (2, 70.0)
    ]
    assert count_events(spark, out) == {("etl_job_completed", "processing", None): 5}


def test_etl_failure_is_recorded_and_reraised(spark, tmp_path, out):
    with pytest.raises(AnalysisException):
        etl.run_claims_etl(spark, str(tmp_path / "nowhere"), out, CONTEXT)
    (event,) = collect_events(spark, out)
    assert (event["event_type"], event["error_type"]) == (
        "etl_job_failed",
        "AnalysisException",
    )
    assert event["environment"] == "test"


def test_trigger_emits_each_start_and_error_event_once(spark, tmp_path, out):
    notifications = [
        make_notification(1, AS_OF, make_s3_record(), None, make_s3_record(size=1)),
        make_notification(2, AS_OF, make_s3_record()),
    ]
    input_dir = write_tables(tmp_path / "in", arrival_events=notifications * 2)
    for _ in range(2):
        manifest = intake.run_arrival_trigger(spark, input_dir, out, CONTEXT)
    assert count_events(spark, out) == {
        ("job_status_update", "processing", None): 2,
        ("error", "errors", "high"): 1,
    }
    assert {event.get("job_id") for event in collect_events(spark, out)} == {
        row.job_id for row in manifest.collect()
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/trigger_summary"), "runs_started"
    ) == [(2,)]


def test_validation_emits_event_per_request_with_recommendations_on_failure(
    spark, deliveries, out
):
    payloads = [
        json.dumps({"bucket": "clinic", "key": f"claims/lot-{n}.csv"})
        for n in (1, 2, 2, 3, 9)
    ] + ["{"]
    requests = [
        {"request_id": n, "sent_at": ago(seconds=n), "payload": text}
        for n, text in enumerate(payloads)
    ]
    write_tables(deliveries, validation_requests=requests)
    responses = validation.run_requested_validation(spark, deliveries, out, CONTEXT)

    reports = spark.read.json(f"{out}/validation-reports")
    assert collect_sorted_rows(reports, "report_key") == collect_sorted_rows(
        responses.dropna(subset="report_key"), "report_key"
    )
    assert Counter(
        str(event.get("error_type") or event.get("recommendations"))
        for event in collect_events(spark, out)
    ) == {
        "None": 1,
        "['Address business rule violations']": 2,
        "UnreadableFile": 1,
        "FileNotFound": 1,
        "UnresolvedRequest": 1,
    }


def test_validated_ingest_quarantines_raw_rows_and_is_idempotent(
    spark, deliveries, out
):
    for _ in range(2):
        ledger = run_validated_ingest(spark, deliveries, out, CONTEXT)
    assert collect_as_dict(ledger, "file_id", "outcome") == {
        1: "LOADED",
        2: "QUARANTINED",
        3: "ERROR",
        4: "SKIPPED",
    }
    quarantined = spark.read.parquet(f"{out}/quarantine").join(
        spark.read.json(f"{out}/validation-reports"), "report_key"
    )
    assert collect_sorted_rows(quarantined, "status", "recommendations") == [
        (" Lost ", ["Address business rule violations"])
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/processed/monthly_aggregations"), "claim_count"
    ) == [(1,), (1,)]
    assert count_events(spark, out) == {
        ("job_status_update", "processing", None): 1,
        ("validation_success", "processing", None): 1,
        ("validation_failure", "errors", "medium"): 1,
        ("error", "errors", "high"): 1,
    }


def test_post_processing_publishes_only_valid_output(spark, tmp_path, out):
    files = [
        file(1),
        file(2),
        file(3),
        file(4, object_key="claims/lot-1.csv", arrived_at=ago(days=2)),
        file(5),
    ]
    files.append(file(6, arrived_at=ago(days=20)))
    rows = [
        make_claim(1),
        make_claim(1, 2, service_date="2030"),
        make_claim(1, 3, amount="0"),
        make_claim(1, 4, amount="5.00"),
    ]
    rows += [make_claim(1, 5), make_claim(1, 6)]
    messages = [
        status(n, ago(days=5), f"run-{n}", "SUCCEEDED", f"claims/lot-{n}.csv")
        for n in (1, 2, 3, 6, 9)
    ]
    messages += [
        status(10, ago(days=1), "run-4", "SUCCEEDED", "claims/lot-1.csv"),
        status(11, ago(days=1), "run-5", "FAILED", "claims/lot-5.csv"),
    ]
    input_dir = write_tables(
        tmp_path / "in", claim_files=files, claim_rows=rows, topic_messages=messages * 2
    )
    assert collect_sorted_rows(
        run_post_processing(spark, input_dir, out, CONTEXT),
        "run_id",
        "file_id",
        "disposition",
    ) == [
        ("run-1", 1, "published"),
        ("run-2", 2, "review"),
        ("run-3", 3, "empty"),
        ("run-4", 4, "published"),
        ("run-6", 6, "not_accepted"),
        ("run-9", None, "unknown_file"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/analytics/daily_summary"), "total_amount"
    ) == [(Decimal(5),)]
    assert sorted(event["run_id"] for event in collect_events(spark, out)) == [
        "run-1",
        "run-4",
    ]


def test_each_transition_to_alarm_emits_one_event(spark, tmp_path, out):
    points = [
        make_metric_point("FailedTasks", "etl", ago(minutes=20 - 5 * n), value)
        for n, value in enumerate([1, 1, 0, 1])
    ]
    input_dir = write_tables(tmp_path / "in", metric_points=points)
    for _ in range(2):
        monitoring.run_alarm_evaluation(spark, input_dir, out, CONTEXT)
    assert collect_sorted_rows(read_events(spark, out), "sent_at") == [
        (ago(minutes=20),),
        (ago(minutes=5),),
    ]


def test_error_counts_include_each_message_once(spark, odd_dir, out):
    outbox = intake.run_error_routing(spark, odd_dir, out)
    total_errors = sum(
        row.errors for row in spark.read.parquet(f"{out}/daily_error_counts").collect()
    )
    assert total_errors == outbox.select("message_id").distinct().count()


def test_warehouse_load_handles_reruns_overlaps_and_partial_failure(
    spark, tmp_path, out, monkeypatch
):
    rows = [
        make_claim(n, claim_id="A", loaded_at=ago(days=9 - n), status=s)
        for n, s in enumerate(["new", "paid", None])
    ]
    input_dir = write_tables(
        tmp_path / "in",
        claim_rows=[*rows, make_claim(3, claim_id="A", loaded_at=AS_OF, amount="0")],
    )

    def load(**period):
        table = warehouse.run_warehouse_load(
            spark, input_dir, out, "claims_in_test", **period
        )
        return collect_sorted_rows(
            table, "status", "first_loaded_at", "last_loaded_at", "versions"
        )

    def fail_before_final_write(df, path, write=warehouse.write_table):
        if path.endswith("loaded_rows"):
            raise RuntimeError("stopped")
        return write(df, path)

    expected_latest = [(None, ago(days=7), ago(days=7), 1)]
    assert load(since=ago(days=7)) == load(since=ago(days=7)) == expected_latest
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(warehouse, "write_table", fail_before_final_write)
        load()
    assert collect_sorted_rows(spark.table("claims_in_test"), "versions") == [(1,)]
    assert load() == load() == [(None, ago(days=9), ago(days=7), 3)]


def test_warehouse_load_does_not_shuffle_stored_claims(spark, out):
    rows = make_df(spark, "claim_rows", [make_claim(n) for n in range(50)])
    warehouse.ClaimWarehouse(spark, "bucketed_in_test", out, buckets=5).load(
        rows.filter("row_no < 25")
    )
    spark.sql("DROP TABLE bucketed_in_test")
    stored_claims = warehouse.ClaimWarehouse(spark, "bucketed_in_test", out).load(rows)

    assert (stored_claims.count(), len(stored_claims.inputFiles())) == (50, 5)
    plan = physical_plan(warehouse._merge(stored_claims, stored_claims))
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_small_warehouse_load_does_not_read_or_rewrite_unaffected_partitions(
    spark, out
):
    rows = make_df(
        spark,
        "claim_rows",
        [make_claim(n, claim_id=f"CLM{n % 2 * 10**6:08d}") for n in range(3)],
    )
    table = warehouse.ClaimWarehouse(spark, "parted_in_test", out, buckets=2)
    (unaffected_file,) = (
        uri
        for uri in table.load(rows.filter("row_no < 2")).inputFiles()
        if "id_part=1" in uri
    )
    # Temporarily corrupt the file so the load fails if it reads it.
    path = Path(unaffected_file.removeprefix("file:"))
    original_bytes = path.read_bytes()
    path.write_bytes(bytes(len(original_bytes)))
    stored_claims = table.load(rows)
    path.write_bytes(original_bytes)
    assert unaffected_file in stored_claims.inputFiles() and collect_sorted_rows(
        stored_claims, "row_no", "versions"
    ) == [(1, 1), (2, 2)]


def test_backdated_provider_change_turns_noop_record_into_new_version(
    spark, tmp_path, out
):
    def make_change(change_id, days_ago, month, specialty):
        attributes = {
            "provider_id": "prv1 ",
            "effective_date": month and date(2024, month, 1),
            "specialty": specialty,
        }
        return {"change_id": change_id, "received_at": ago(days=days_ago)} | attributes

    feed = [make_change(1, 9, 1, "general"), make_change(2, 9, 3, "general")]
    feed += [make_change(3, 1, 2, "oncology"), make_change(4, 1, None, "undated")]
    input_dir = write_tables(tmp_path / "in", provider_feed=feed)
    assert (
        warehouse.run_provider_load(spark, input_dir, out, before=ago(days=5)).count()
        == 1
    )
    for _ in range(2):
        history = warehouse.run_provider_load(spark, input_dir, out, since=ago(days=5))
    assert collect_sorted_rows(history, "valid_from", "valid_to", "specialty") == [
        (date(2024, 1, 1), date(2024, 2, 1), "general"),
        (date(2024, 2, 1), date(2024, 3, 1), "oncology"),
        (date(2024, 3, 1), None, "general"),
    ]
    rejected = spark.read.parquet(f"{out}/rejected_provider_changes")
    assert collect_sorted_rows(rejected, "change_id", "reason") == [
        (4, "missing_effective_date")
    ]
