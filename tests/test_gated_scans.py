"""Scan counts for validated ingest and quarantine replay. All files and claims are synthetic."""

import re
from decimal import Decimal

import pytest

from claimwright.jobs.ingest import run_validated_ingest
from claimwright.jobs.quarantine import run_quarantine_replay
from claimwright.operators.rulebook import Rulebook
from tests.builders import CONTEXT, make_claim, file, collect_sorted_rows, write_tables

LENIENT_RULEBOOK = Rulebook(date_formats=["MM/dd/yyyy"], null_words=["NA"])
US_FORMAT_DATE = "03/15/2024"


@pytest.fixture
def plans(spark, configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or collected during the test."""
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    monkeypatch.setattr(dataframe_cls, "collect", capture_plan(dataframe_cls.collect))
    return captured_plans


def count_file_scans(plans, path_pattern):
    return sum(
        len(re.findall(rf"FileScan .*/{path_pattern}\]", plan)) for plan in plans
    )


def test_validation_record_counts_are_reused(spark, tmp_path, out, plans):
    rows = [
        make_claim(1),
        make_claim(1, 2, service_date=US_FORMAT_DATE),
        make_claim(1, 3, status="lost"),
    ]
    input_dir = write_tables(
        tmp_path / "in", claim_files=[file(1), file(2), file(3)], claim_rows=rows
    )
    run_validated_ingest(spark, input_dir, out, CONTEXT)
    # One scan each for business rules, row rules, claims and quarantine.
    assert count_file_scans(plans, "claim_rows.parquet") == 4

    plans.clear()
    run_quarantine_replay(spark, out, CONTEXT, LENIENT_RULEBOOK)
    # The same four scans, plus one to count translated values.
    assert count_file_scans(plans, "quarantine") == 5
    assert count_file_scans(plans, "validation-reports") == 2
    assert count_file_scans(plans, r"quarantine_journal/[\w-]+/rows") == 1
    assert not any(
        "MM/dd/yyyy" in plan for plan in plans if "invalid_status_rows" in plan
    )


def test_skewed_files_bypass_window_functions(spark, tmp_path, out, plans, crowded):
    rows = (
        [make_claim(n) for n in range(4)]
        + [make_claim(n, 2, service_date=US_FORMAT_DATE) for n in range(5)]
        + [make_claim(1, 3)]
    )
    input_dir = write_tables(
        tmp_path / "in", claim_files=[file(1), file(2), file(3)], claim_rows=rows
    )
    run_validated_ingest(spark, input_dir, out, CONTEXT)
    run_quarantine_replay(spark, out, CONTEXT, LENIENT_RULEBOOK)

    curation_plans = [
        plan for plan in plans if "Window" in plan and "provider_claim_count" in plan
    ]
    assert [
        set(re.findall(r"Not\(EqualTo\(file_id,(\d+)", plan)) for plan in curation_plans
    ] == [{"1"}, {"2"}]
    claims = spark.read.parquet(f"{out}/processed/claims")
    assert collect_sorted_rows(claims, "file_id", "patient_total_claims") == [
        *[(1, 4)] * 4,
        *[(2, 5)] * 5,
        (3, 1),
    ]


def test_ledger_accounts_for_edge_case_files_and_rows(spark, tmp_path, out):
    files = [
        file(1, size_bytes=1),
        file(2, header_fields=None),
        *map(file, (3, 4, 5, 6)),
        file(7) | {"file_id": None},
    ]
    rows = [
        *(make_claim(1, file_id) for file_id in (1, 1, 2, 4, 4, 99)),
        make_claim(1) | {"file_id": None},
        make_claim(1, 5, claim_id=None),
        make_claim(2, 5, claim_id="NA"),
        make_claim(1, 6, service_date=US_FORMAT_DATE),
    ]
    input_dir = write_tables(tmp_path / "in", claim_files=files, claim_rows=rows)
    ledger = run_validated_ingest(spark, input_dir, out, CONTEXT)
    assert collect_sorted_rows(
        ledger, "file_id", "outcome", "input_records", "quarantined_records"
    ) == [
        (0, "QUARANTINED", 0, 0),
        (1, "SKIPPED", 2, 0),
        (2, "ERROR", 1, 0),
        (3, "LOADED", 0, 0),
        (4, "QUARANTINED", 2, 2),
        (5, "QUARANTINED", 2, 2),
        (6, "QUARANTINED", 1, 1),
    ]
    replay_ledger = run_quarantine_replay(spark, out, CONTEXT, LENIENT_RULEBOOK)
    assert collect_sorted_rows(
        replay_ledger,
        "file_id",
        "outcome",
        "rules_valid",
        "quarantined_records",
        "loaded_amount",
    ) == [
        (4, "HELD", False, 2, 0),
        (5, "HELD", False, 2, 0),
        (6, "RELEASED", True, 0, Decimal("310.40")),
    ]


def test_replay_can_empty_quarantine(spark, tmp_path, out):
    input_dir = write_tables(
        tmp_path / "in",
        claim_files=[file(1)],
        claim_rows=[make_claim(1, service_date=US_FORMAT_DATE)],
    )
    run_validated_ingest(spark, input_dir, out, CONTEXT)
    for _ in range(2):
        ledger = run_quarantine_replay(spark, out, CONTEXT, LENIENT_RULEBOOK)
        assert collect_sorted_rows(
            ledger, "outcome", "quarantined_records", "loaded_records"
        ) == [("RELEASED", 0, 1)]
    assert spark.read.parquet(f"{out}/quarantine").isEmpty()
