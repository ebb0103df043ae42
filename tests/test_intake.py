import json

import pytest

from claimwright.operators import intake, runs
from claimwright.sources.payloads import extract_json_fields
from tests.builders import (
    AS_OF,
    ago,
    make_s3_record,
    collect_as_dict,
    make_claim,
    file,
    make_df,
    make_notification,
    collect_sorted_rows,
    status,
)


def test_admission_limits(spark):
    expected_reasons = {
        ("claims/a.csv", 1_023): "size",
        ("claims/a.csv", 1_024): None,
        ("x/HEALTHCARE.TXT", 10 * 2**30): None,
        ("claims/a.parquet", 10 * 2**30 + 1): "size",
        ("misc/a.csv.gz", 1): "suffix",
        ("claims/a.csv\n", 2_000): "suffix",
        ("misc/a.json", 2_000): "path",
    }
    files = [
        file(n, object_key=key, size_bytes=size)
        for n, (key, size) in enumerate(expected_reasons)
    ]
    actual_reasons = collect_as_dict(
        intake.check_file_admission(make_df(spark, "claim_files", files)),
        "file_id",
        "reject_reason",
    )
    assert list(actual_reasons.values()) == list(expected_reasons.values())


def test_payload_must_be_single_complete_json_value(spark):
    valid = {' {"a": "\\u00fc"} ': "ü", '{"a": null}': None, "7": None}
    malformed = [
        '{"a": "x"} y',
        '{"a": "x"},{"a": "y"}',
        '{"a": "x"}]',
        '{"a": "x"',
        "{'a': 'x'}",
        '{"a": NaN}',
        "",
        None,
    ]
    messages = make_df(
        spark,
        "arrival_events",
        [{"event_id": n, "payload": p} for n, p in enumerate([*valid, *malformed])],
    )
    parsed = [
        row[1:]
        for row in collect_sorted_rows(
            extract_json_fields(messages, "payload", a="a"), "event_id", "is_json", "a"
        )
    ]
    assert parsed == [(True, value) for value in valid.values()] + [
        (False, None)
    ] * len(malformed)


def test_parses_duplicate_json_keys_and_large_payloads(spark):
    records = json.dumps([make_s3_record(size=2048.0), 7, make_s3_record(size=1.5)])
    payloads = [
        f'{{"x": 1, "x": 2, "Records": {records}}}',
        f'{{"x": "{"y" * (20 << 20)}", "Records": {records}}}',
    ]
    events = make_df(
        spark,
        "arrival_events",
        [{"event_id": n, "payload": text} for n, text in enumerate(payloads)],
    )
    sizes = collect_sorted_rows(
        intake.flatten_arrivals(events), "event_id", "record_no", "size_bytes"
    )
    assert sizes == [
        (event_id, *record)
        for event_id in (0, 1)
        for record in [(1, 2_048), (2, None), (3, None)]
    ]


def test_malformed_record_does_not_affect_other_records(spark):
    records = [
        None,
        make_s3_record(size=10**8 + 1),
        make_s3_record(size="2048"),
        make_s3_record(key="claims/a.zip"),
    ]
    events = make_df(
        spark,
        "arrival_events",
        [make_notification(1, AS_OF, *records), make_notification(2, AS_OF)],
    )
    planned_runs = intake.plan_runs(intake.flatten_arrivals(events))
    assert collect_sorted_rows(
        planned_runs,
        "event_id",
        "record_no",
        "problem",
        "outcome",
        "output_bucket",
        "target_partitions",
    ) == [
        (1, 1, "bad_record", "ERROR", None, None),
        (1, 2, None, "STARTED", "clinic-processed", 50),
        (1, 3, "bad_record", "ERROR", None, None),
        (1, 4, None, "SKIPPED", None, None),
        (2, 0, "no_records", "ERROR", None, None),
    ]


@pytest.mark.parametrize("wanted", [0, 3, 500])
def test_filter_rows_by_files(spark, wanted):
    rows = make_df(
        spark,
        "claim_rows",
        [make_claim(row_no, file_id) for file_id in range(600) for row_no in (1, 2)],
    )
    files = make_df(spark, "claim_files", [file(file_id) for file_id in range(wanted)])
    assert collect_as_dict(
        intake.filter_rows_by_files(rows, files).groupBy("file_id").count(),
        "file_id",
        "count",
    ) == dict.fromkeys(range(wanted), 2)


def test_repartition_by_size(spark):
    sizes = [10**8, 10**8 + 1, 10**9, 10**9 + 1]
    partition_counts = [
        intake.repartition_by_size(spark.range(1), size).rdd.getNumPartitions()
        for size in sizes
    ]
    assert partition_counts == [10, 50, 50, 200]


def test_sns_s3_uri_takes_precedence_over_direct_bucket_and_key(spark):
    messages = [
        '{"input_file": "s3://b/k/1.csv"}',
        '{"input_file": "gs://b/k"}',
        '{"input_file": "s3://b"}',
        "hello",
    ]
    payloads = [
        json.dumps({"Records": [{"Sns": {"Message": text}}], "bucket": "B", "key": "K"})
        for text in messages
    ]
    requests = make_df(
        spark,
        "validation_requests",
        [{"request_id": n, "payload": p} for n, p in enumerate(payloads)],
    )
    assert collect_sorted_rows(intake.resolve_requests(requests).drop("sent_at")) == [
        (0, "wrapped", "b", "k/1.csv"),
        (1, "direct", "B", "K"),
        (2, "unresolved", None, None),
        (3, "unresolved", None, None),
    ]


def test_latency_and_backlog_for_redelivered_file(spark):
    files = [
        file(1, object_key="claims/a.csv", arrived_at=ago(hours=2.5)),
        file(2, object_key="claims/a.csv", arrived_at=ago(hours=2.25)),
    ]
    messages = [
        status(1, ago(hours=2.4), "first", "FAILED"),
        status(2, ago(hours=1), "second", "SUCCEEDED"),
        status(3, ago(hours=1), "third", "FAILED"),
    ]
    statuses = runs.parse_status_messages(make_df(spark, "topic_messages", messages))
    latencies = runs.end_to_end_latency(make_df(spark, "claim_files", files), statuses)
    assert collect_sorted_rows(
        latencies,
        "file_id",
        "superseded_at",
        "latency_seconds",
        "failed_runs",
        "on_time",
    ) == [
        (1, ago(hours=2.25), None, 1, False),
        (2, None, 4_500.0, 0, True),
    ]
    assert collect_sorted_rows(runs.run_backlog(latencies, AS_OF)) == [
        (ago(hours=3), 2, 1, 1, 2_048, 1),
        (ago(hours=2), 0, 0, 1, 2_048, 1),
        (ago(hours=1), 0, 1, 0, 0, 0),
    ]
