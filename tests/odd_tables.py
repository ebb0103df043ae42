"""Small synthetic tables with many ties, duplicates, nulls and deliberately corrupted values."""

import json
from datetime import UTC, date, datetime, timedelta
from random import Random

from claimwright.fields import CLAIM_FIELDS
from tests.builders import (
    AS_OF,
    ago,
    make_s3_record,
    make_claim,
    file,
    header_without,
    make_log,
    make_notification,
    make_metric_point,
    status,
)

OBJECT_KEYS = [
    "claims/a.csv",
    "claims/b c.JSON",
    "raw/Healthcare/ü.txt",
    "claims/d.csv.gz",
    "misc/e.csv",
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    '{"Records": [',
    '{"bucket": "b", "key": "k"} and more',
    "{'a': 1}",
]
FAILED_ATTEMPTS = (0, 2, 3)
PATIENT_IDS = [f"PAT{number:06d}" for number in range(40)]
PROVIDER_IDS = [f"PRV{number:06d}" for number in range(14)]
DATES = [
    date(2023, 12, 3) + timedelta(offset)
    for offset in (0, 1, 28, 29, 89, 90, 91, 120, 121, 150, 151, 181, 182)
]
TIMESTAMPS = [
    *(
        datetime(2023, 10, 1, tzinfo=UTC) + timedelta(minutes=minutes)
        for minutes in (0, 20, 60)
    ),
    *(
        datetime(2024, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)
        for seconds in (-1e-6, 0, 299, 300, 300.5, 86_400)
    ),
    *(AS_OF + timedelta(hours=hours) for hours in (-49, -48, -0.5, 0, 2)),
]

DIRTY_VALUES = {
    "claim_id": [
        None,
        "",
        "  ",
        "NA",
        " clm00000003 ",
        "\tCLM00000004",
        "CLM00000005\n",
        "CLM０００００００６",
    ],
    "patient_id": [None, " ", "pat000001", "PAT000002 ", "PAT1"],
    "provider_id": [None, "", "prv000001", "PRV12345", " PRV000002"],
    "service_date": [
        *(
            None,
            "",
            "2024",
            "2024-2",
            " 2024-1-5T10:00 ",
            "2023-02-29",
            "01/15/2024",
            "20240115",
            "+2024-01-01",
        ),
        *(
            "2017-06-02",
            "2017-06-03",
            "2014-05-31",
            "2014-06-01",
            "2024-07-01",
            "2024-07-02",
            "2024-03 x",
            "0999-1-1",
        ),
    ],
    "diagnosis_code": [None, "", " e11.9", "I10", "B20.1"],
    "procedure_code": [None, " ", "9921", "00100 "],
    "amount": [
        *(
            None,
            "",
            "abc",
            "NaN",
            "1,200.00",
            "１２.００",
            "-245.00",
            "0",
            "0.004",
            "0.005",
            ".5",
            "7.",
            " +1.5E+3\t",
        ),
        *(
            "50000.00",
            "50000.01",
            "100000.00",
            "100000.01",
            "999999.99",
            "999999.996",
            "1000000.00",
            "100000000",
        ),
    ],
    "status": [None, "", "APPROVED", " denied", "cancelled", "refusé"],
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "claim_rows": _claim_rows(rng),
        "claim_files": _claim_files(rng),
        "arrival_events": _with_redeliveries(rng, _arrival_events(rng)),
        "validation_requests": _with_redeliveries(rng, _validation_requests(rng)),
        "topic_messages": _with_redeliveries(rng, _topic_messages(rng)),
        "log_records": _with_redeliveries(rng, _log_records(rng)),
        "metric_points": _with_redeliveries(rng, _metric_points(rng)),
        "provider_feed": _provider_feed(rng),
        "patient_feed": _patient_feed(rng),
    }


def _with_redeliveries(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _claim_rows(rng: Random) -> list[dict]:
    rows = []
    for file_id in range(1, 25):
        row_count, dirty_rate = {1: (260, 0.2), 2: (40, 0.0)}.get(
            file_id, (rng.randint(1, 16), rng.choice([0, 0, 0.1]))
        )
        for row_no, claim_no in enumerate(rng.sample(range(300), row_count), 1):
            values = {
                "loaded_at": rng.choice(TIMESTAMPS),
                "claim_id": f"CLM{claim_no if rng.random() > dirty_rate else 0:08d}",
                "patient_id": rng.choice(PATIENT_IDS[: rng.choice([1, 6, 40])]),
                "provider_id": rng.choice(PROVIDER_IDS[: rng.choice([1, 14])]),
                "service_date": str(rng.choice(DATES if dirty_rate else DATES[:-1])),
                "diagnosis_code": rng.choice("AAAACEJZ") + "10.1",
                "procedure_code": rng.choice(
                    ["00100", "00100", "99213", f"{claim_no:05d}"]
                ),
                "amount": rng.choice(
                    [
                        "99.99",
                        "100.00",
                        "100.00",
                        "120.00",
                        "999.99",
                        "1000.00",
                        "10000.00",
                    ]
                ),
                "status": rng.choice(
                    ["submitted", "processed", "approved", "denied", "pending"]
                ),
                "replaces_claim_id": rng.choice(
                    [None, " ", f"clm{claim_no + 1:08d} ", f"CLM{claim_no ^ 1:08d}"]
                ),
                "note": rng.choice([None, "", 'a, "b"\nç']),
            }
            dirty_fields = {
                name: rng.choice(DIRTY_VALUES[name])
                for name in CLAIM_FIELDS
                if rng.random() < dirty_rate
            }
            rows.append(make_claim(row_no * 1_000, file_id, **values | dirty_fields))
    dirty_overrides = [
        {name: value} for name, values in DIRTY_VALUES.items() for value in values
    ]
    rows += [
        make_claim(row_no, 25, **override)
        for row_no, override in enumerate(dirty_overrides, 1)
    ]
    source_rows = [row for row in rows if row["file_id"] == 2]
    for file_id, rows_to_copy in {26: 40, 27: 40, 28: 32, 29: 32, 30: 31}.items():
        rows += [row | {"file_id": file_id} for row in source_rows[:rows_to_copy]]
    rng.shuffle(rows)
    return rows


def _claim_files(rng: Random) -> list[dict]:
    incomplete_headers = [header_without(name) for name in CLAIM_FIELDS] + [
        None,
        [],
        ["STATUS", "x", None, "x", "amount"],
    ]
    complete_headers = [
        list(CLAIM_FIELDS),
        [*reversed(CLAIM_FIELDS)],
        [*CLAIM_FIELDS, None],
        [*CLAIM_FIELDS, "note"],
    ]
    unprocessed_files = [
        file(40 + attempts, object_key=f"claims/fails-{attempts}.csv")
        for attempts in FAILED_ATTEMPTS
    ]
    return unprocessed_files + [
        file(
            file_id,
            bucket_name=rng.choice(["clinic", "clinic", "clinic", "lab"]),
            object_key=rng.choice(OBJECT_KEYS[: rng.choice([1, 2, 5])]),
            size_bytes=rng.choice(
                [1_023, 1_024, 5_000, 5_000, 5_000, 5_000, 10 * 2**30, 10 * 2**30 + 1]
            ),
            arrived_at=rng.choice(TIMESTAMPS),
            header_fields=(
                incomplete_headers[file_id - 3]
                if 3 <= file_id < 3 + len(incomplete_headers)
                else rng.choice(complete_headers)
            ),
        )
        for file_id in range(1, 36)
        if file_id != 20
    ]


def _arrival_events(rng: Random) -> list[dict]:
    sizes = [
        5,
        2_048,
        2_048,
        2_048,
        10**8,
        10**8 + 1,
        10**9 + 1,
        -1,
        None,
        "2048",
        2048.5,
        True,
        10**20,
    ]

    def make_random_record() -> object:
        s3_record = make_s3_record(
            rng.choice([*OBJECT_KEYS, *OBJECT_KEYS[:2], None]), rng.choice(sizes)
        )
        return rng.choice([s3_record] * 9 + [None, {}, "text"])

    notifications = [
        make_notification(
            n, rng.choice(TIMESTAMPS), *(make_random_record() for _ in range(n % 5))
        )
        for n in range(60)
    ]
    malformed_payloads = [
        *MALFORMED_JSON,
        '{"Records": {"s3": 1}}',
        notifications[1]["payload"] + "}",
    ]
    return notifications + [
        {"event_id": 100 + n, "sent_at": AS_OF, "payload": payload}
        for n, payload in enumerate(malformed_payloads)
    ]


def _validation_requests(rng: Random) -> list[dict]:
    uris = [
        *(f"s3://clinic/{key}" for key in OBJECT_KEYS),
        "s3://clinic",
        "S3://clinic/x",
        "s3:///",
        "gs://b/k",
        None,
    ]
    messages = [json.dumps({"input_file": uri}) for uri in uris] + [
        "look again",
        '{"a": 1} x',
        "7",
        None,
    ]
    payloads = list(MALFORMED_JSON)
    for _ in range(70):
        direct_request = {
            "bucket": rng.choice(["clinic", "clinic", "lab", None]),
            "key": rng.choice(OBJECT_KEYS[:3]),
        }
        sns_envelope = {
            "Records": [
                {"Sns": {"Message": rng.choice(messages)}}
                for _ in range(rng.randint(0, 2))
            ]
        }
        payloads.append(
            json.dumps(
                rng.choice(
                    [direct_request, sns_envelope, direct_request | sns_envelope]
                )
            )
        )
    return [
        {"request_id": n, "sent_at": rng.choice(TIMESTAMPS), "payload": payload}
        for n, payload in enumerate(payloads)
    ]


def _topic_messages(rng: Random) -> list[dict]:
    run_ids = [None, *(f"run-{number}" for number in range(40))]
    states = ["STARTED", "STARTED", "SUCCEEDED", "FAILED", "FAILED", "started"]
    messages = [
        status(
            n,
            rng.choice(TIMESTAMPS),
            rng.choice(run_ids),
            rng.choice(states),
            rng.choice([*OBJECT_KEYS, None]),
        )
        for n in range(140)
    ]
    messages += [
        status(
            150 + 10 * attempts + n,
            ago(days=1),
            f"try-{attempts}-{n}",
            "FAILED",
            f"claims/fails-{attempts}.csv",
        )
        for attempts in FAILED_ATTEMPTS
        for n in range(attempts)
    ]
    error_payloads = [
        json.dumps({"event_type": event_type, "error_type": error_type})
        for event_type in ("error", "etl_job_failed", None)
        for error_type in (
            "TimeoutError",
            "ThrottlingError",
            "ValidationError",
            "validationerror",
            None,
        )
    ]
    for message_id, payload in enumerate(
        [*error_payloads, *MALFORMED_JSON, messages[0]["payload"][:-1]], 200
    ):
        routing_fields = {
            "topic": "errors",
            "severity": rng.choice(
                [None, "LOW", "Medium", "high", "critical", "urgent"]
            ),
        }
        messages.append(
            {"message_id": message_id, "sent_at": AS_OF, "payload": payload}
            | routing_fields
        )
    return messages


def _log_records(rng: Random) -> list[dict]:
    messages = [
        "[ERROR] claim CLM12345678 of xpat0000012 failed\n  at line 7",
        "[ERROR] claim CLM99 of xpat7 failed",
        "NOERRORS for PRV1234 ü",
        "error in lower case",
        "[INFO] Processed 1,200 records, then Processed 5 records",
        "Processed ,5 records, Processed 5, records, Processed 1,,0 records",
        "Processed 1234567890123456 records",
        "[INFO] [INFO] Processed 9 records",
        "[INFO] Processing complete in 12.50 seconds",
        "[WARNING] Processing complete in 3 seconds",
        "ETL job completed successfully in 7 seconds",
        "Processing complete in 5. seconds",
    ]
    timestamps = [ago(minutes=minutes) for minutes in range(0, 200, 5)] + [
        ago(days=1),
        ago(days=6.5),
        ago(days=3),
    ] * 9
    return [
        make_log(
            log_id,
            rng.choice(messages),
            ts := rng.choice(timestamps)
            + timedelta(microseconds=rng.choice([-1, 0, 0, 1])),
            received_at=ts
            + timedelta(seconds=rng.choice([-3_000, 1, 600, 600.001, 90_000])),
            deployment=rng.choice(["prod", "dev"]),
            component=rng.choice(["trigger", "validator", "etl", "etl", "other"]),
            record_type=rng.choice([None, "REPORT", "REPORT", "report"]),
            duration_ms=rng.choice([None, 5, 1_000]),
            memory_mb=rng.choice([None, 0, 512]),
            max_memory_mb=rng.choice([None, 100, 600]),
        )
        for log_id in range(500)
    ]


def _metric_points(rng: Random) -> list[dict]:
    values_by_series = {
        ("Duration", "trigger"): [
            "239999.99",
            "240000.00",
            "240000.01",
            "300000",
            "300000",
        ],
        ("Invocations", "trigger"): ["0", "0.5", "1"],
        ("FailedTasks", "etl"): ["0", "0.99", "1"],
        ("4xxErrors", "data"): ["5", "10", "10.01"],
        ("Errors", "trigger"): ["0", "1"],
        ("Errors", "validator"): ["0", "1"],
        ("Errors", None): ["1"],
        ("EstimatedCharges", "USD"): ["7", "100", "100.01"],
        ("BucketSizeBytes", "data"): ["1000"],
    }
    points = []
    for (metric, dimension), values in values_by_series.items():
        interval = (
            timedelta(hours=20)
            if metric in ("EstimatedCharges", "BucketSizeBytes")
            else timedelta(minutes=5)
        )
        for deployment, min_age_intervals in {"prod": -2, "dev": 26}.items():
            for _ in range(45):
                ts = (
                    AS_OF
                    - rng.randint(min_age_intervals, 50) * interval
                    - timedelta(microseconds=rng.randint(0, 1))
                )
                received_at = ts + timedelta(seconds=rng.choice([0, 30, 600, 600, 601]))
                value = rng.choice([*values, *values, None])
                points.append(
                    make_metric_point(
                        metric,
                        dimension,
                        ts,
                        value,
                        deployment=deployment,
                        received_at=received_at,
                    )
                )
    return points


def _provider_feed(rng: Random) -> list[dict]:
    return [
        {
            "change_id": change_id,
            "received_at": rng.choice(TIMESTAMPS),
            "provider_id": rng.choice([*PROVIDER_IDS[:5], " prv000000", " ", None]),
            "effective_date": rng.choice([*DATES[1:], None]),
            "specialty": rng.choice(["general", "general", "oncology", None]),
            "region_code": rng.choice(["north", "north", "north", None]),
            "in_network": rng.choice([True, True, False, None]),
        }
        for change_id in range(90)
    ]


def _patient_feed(rng: Random) -> list[dict]:
    return [
        {
            "record_id": record_id,
            "received_at": rng.choice(TIMESTAMPS),
            "patient_id": rng.choice([*PATIENT_IDS[:32], "pat000000 ", " ", None]),
            "cover_start": rng.choice([*DATES, None]),
            "cover_end": rng.choice([*DATES, None]),
            "prior_patient_id": rng.choice([None, "", rng.choice(PATIENT_IDS).lower()]),
            "erase_requested": rng.choice([True, False, False, False, None]),
        }
        for record_id in range(80)
    ]
