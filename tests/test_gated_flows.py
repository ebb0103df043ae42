"""Test that folder ingest and quarantine replay recover from a mid-run failure. All input files are synthetic."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from claimwright.jobs import folder_ingest, quarantine
from claimwright.jobs.ingest import run_validated_ingest
from claimwright.jobs.outputs import read_events
from claimwright.operators.rulebook import Rulebook
from claimwright.sources.tables import read_table
from tests.builders import (
    CONTEXT,
    make_claim,
    csv_body,
    file,
    header_without,
    collect_sorted_rows,
    stop,
    write_tables,
)


def test_folder_ingest_processes_only_new_and_changed_files_after_failure(
    spark, tmp_path, out, monkeypatch
):
    def write_input_files(**file_contents):
        (tmp_path / "in/clinic/claims").mkdir(parents=True, exist_ok=True)
        for name, content in file_contents.items():
            (tmp_path / f"in/clinic/claims/{name}.csv").write_bytes(content)

    def run_ingest():
        rulebook = Rulebook(load_partial_files=True)
        return folder_ingest.run_folder_ingest(
            spark, str(tmp_path / "in"), out, CONTEXT, rulebook
        )

    records = [make_claim(n) for n in range(20)]
    valid_csv = csv_body(records)
    corrupt_bytes = b"\xff" * 2_000
    invalid_status_csv = valid_csv.replace(b"approved", b"lost")
    missing_date_csv = csv_body(records, header_without("service_date"))
    write_input_files(
        mended=invalid_status_csv,
        spoilt=valid_csv,
        undated=missing_date_csv,
        empty=b"",
        garbled=corrupt_bytes,
    )
    run_ingest()
    write_input_files(mended=csv_body(records[:19]), spoilt=invalid_status_csv)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(folder_ingest, "refresh_summaries", stop)
        run_ingest()

    count_columns = ("quarantined_records", "loaded_records", "flat_records")
    assert collect_sorted_rows(
        run_ingest(), "object_key", "run_no", "outcome", *count_columns
    ) == [
        ("claims/empty.csv", 1, "SKIPPED", 0, 0, 0),
        ("claims/garbled.csv", 1, "ERROR", 0, 0, 0),
        ("claims/mended.csv", 2, "LOADED", 0, 19, 0),
        ("claims/spoilt.csv", 2, "QUARANTINED", 20, 0, 0),
        ("claims/undated.csv", 1, "PARTIAL", 0, 20, 20),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantined_bytes"), "data"
    ) == [(invalid_status_csv,), (corrupt_bytes,)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/processed/monthly_aggregations"), "claim_count"
    ) == [(19,)]
    assert collect_sorted_rows(
        read_table(spark, f"{out}/landed", "claim_files").groupBy("bucket_name").count()
    ) == [("clinic", 7)]


def test_retried_quarantine_replay_releases_each_row_exactly_once(
    spark, tmp_path, out, monkeypatch
):
    rows = [
        make_claim(1),
        make_claim(1, 2, service_date="03/15/2024", amount="1.00"),
        make_claim(1, 3, status="NA"),
    ]
    input_dir = write_tables(
        tmp_path / "in", claim_files=[file(1), file(2), file(3)], claim_rows=rows
    )
    run_validated_ingest(spark, input_dir, out, CONTEXT)
    rulebook = Rulebook(date_formats=["MM/dd/yyyy"], null_words=["NA"])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(quarantine, "refresh_summaries", stop)
        quarantine.run_quarantine_replay(spark, out, CONTEXT, rulebook)

    replay_report_df = quarantine.run_quarantine_replay(spark, out, CONTEXT, rulebook)
    assert collect_sorted_rows(
        replay_report_df,
        "file_id",
        "outcome",
        "nulled_values",
        "converted_dates",
        "loaded_records",
    ) == [
        (2, "RELEASED", 0, 1, 1),
        (3, "HELD", 1, 0, 0),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/quarantine"), "file_id", "status"
    ) == [(3, "NA")]
    summary_df = spark.read.parquet(f"{out}/processed/monthly_aggregations")
    assert collect_sorted_rows(summary_df, "total_amount") == [(Decimal("311.40"),)]
    replay_events_df = read_events(spark, out).filter(
        col("payload").contains("replayed_at")
    )
    assert collect_sorted_rows(replay_events_df, "event_type") == [
        ("validation_failure",),
        ("validation_success",),
    ]
