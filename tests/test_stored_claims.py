"""Tests for jobs that modify a stored claims table in place, including recovery after a failure."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from claimwright.jobs import maintenance, resumable
from claimwright.jobs.incremental import run_incremental_etl
from claimwright.sinks import partitioned
from claimwright.sinks.files import write_batch
from tests.builders import (
    CONTEXT,
    ago,
    make_claim,
    file,
    make_df,
    collect_sorted_rows,
    stop,
    write_tables,
)
from tests.compare import assert_same_rows


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


@pytest.mark.parametrize(
    "stopped_at",
    [(partitioned, "overwrite_partitions"), (resumable, "in_partitions")],
    ids=["claims", "summaries"],
)
def test_latest_file_version_replaces_previous_after_restart(
    spark, tmp_path, out, monkeypatch, stopped_at
):
    initial_rows = [
        make_claim(1, service_date="2024-01-05"),
        make_claim(2),
        make_claim(1, 2, amount="1"),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        claim_files=[file(1, object_key="claims/a.csv"), file(2)],
        claim_rows=initial_rows,
    )
    assert run_incremental_etl(spark, input_dir, out, CONTEXT).count() == 2

    file_versions = [
        file(n, object_key="claims/a.csv", arrived_at=ago(days=days))
        for n, days in {3: 2, 4: 30}.items()
    ]
    write_tables(
        input_dir,
        claim_files=file_versions,
        claim_rows=[make_claim(1, 3, amount="20"), make_claim(1, 4, amount="400")],
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(*stopped_at, stop)
        run_incremental_etl(spark, input_dir, out, CONTEXT)
    summary_df = run_incremental_etl(spark, input_dir, out, CONTEXT)

    for df in (
        summary_df,
        spark.read.parquet(f"{out}/processed/provider_aggregations"),
    ):
        assert collect_sorted_rows(
            df, "service_month", "claim_count", "total_amount"
        ) == [(3, 2, Decimal(21))]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/processed/claims"), "file_id"
    ) == [(2,), (3,)]
    mtimes_before_rerun = get_file_mtimes(out)
    run_incremental_etl(spark, input_dir, out, CONTEXT)
    assert get_file_mtimes(out) == mtimes_before_rerun


def test_file_is_reprocessed_when_more_records_arrive(spark, tmp_path, out):
    other_file_claim = make_claim(1, 2, service_date="2023")
    input_dir = write_tables(
        tmp_path / "in", claim_files=[file(1), file(2)], claim_rows=[other_file_claim]
    )
    for row_no in (1, 2, 3):
        summary_df = run_incremental_etl(
            spark,
            write_tables(input_dir, claim_rows=[make_claim(row_no)]),
            out,
            CONTEXT,
        )
    assert collect_sorted_rows(summary_df, "service_year", "claim_count") == [
        (2023, 1),
        (2024, 3),
    ]
    claims_df = spark.read.parquet(f"{out}/processed/claims")
    assert collect_sorted_rows(
        claims_df, "file_id", "patient_total_claims", "batch_id"
    ) == [*[(1, 3, 2)] * 3, (2, 1, 0)]


def test_compaction_sizes_files_per_partition_and_recovers_from_failure(
    spark, out, monkeypatch
):
    for file_id in range(4):
        rows = [make_claim(n, file_id) for n in range(3_000)] + [
            make_claim(9_000, file_id, service_date="2024-02-01")
        ]
        table = maintenance.append_clean_claims(make_df(spark, "claim_rows", rows), out)
    table = maintenance.append_clean_claims(
        make_df(spark, "claim_rows", [make_claim(1, 9, service_date="2024")]), out
    )
    rows = table.read().toArrow()
    january_mtimes = get_file_mtimes(f"{table.path}/service_year=2024/service_month=1")
    march_bytes = max(
        size for (size,) in collect_sorted_rows(maintenance.file_layout(table), "bytes")
    )

    file_counts_df = maintenance.compact(table, target_bytes=march_bytes // 2 + 1)
    assert collect_sorted_rows(
        file_counts_df, "service_month", "files_before", "files_after"
    ) == [(1, 1, 1), (2, 4, 1), (3, 4, 2)]
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(partitioned, "overwrite_partitions", stop)
        maintenance.run_compaction(spark, out)
    assert (
        collect_sorted_rows(maintenance.run_compaction(spark, out), "files_after")
        == [(1,)] * 3
    )
    assert_same_rows(table.read(), rows)
    assert (
        get_file_mtimes(f"{table.path}/service_year=2024/service_month=1")
        == january_mtimes
    )


def test_compaction_merges_all_batch_partitions_except_latest(spark, out, monkeypatch):
    for batch_id in range(4):
        batch_df = spark.sql(
            f"SELECT {batch_id}L AS file_id, 1L AS row_no, 2024 AS service_year, 3 AS service_month"
        )
        write_batch(
            batch_df,
            f"{out}/processed/claims",
            batch_id,
            ["service_year", "service_month"],
        )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(partitioned, "overwrite_partitions", stop)
        maintenance.run_compaction(spark, out)
    assert collect_sorted_rows(
        maintenance.run_compaction(spark, out), "files_after"
    ) == [(2,)]
    claims_df = spark.read.parquet(f"{out}/processed/claims")
    assert (
        collect_sorted_rows(claims_df, "file_id", "batch_id")
        == [(0, 0), (1, 0), (2, 0), (3, 3)]
        and len(claims_df.inputFiles()) == 2
    )


def test_erasure_removes_patient_from_all_files_after_restart(
    spark, tmp_path, out, monkeypatch
):
    rows = [
        make_claim(1, patient_id="GONE", service_date="2024-01-05"),
        make_claim(2, patient_id="gone"),
        make_claim(3, patient_id="STAYS"),
        make_claim(4, patient_id=" "),
    ]
    erasure_flags = [(" gone", True), ("GONE", False), ("STAYS", None), (" ", True)]
    feed = [
        {"record_id": n, "patient_id": patient_id, "erase_requested": flag}
        for n, (patient_id, flag) in enumerate(erasure_flags)
    ]
    input_dir = write_tables(tmp_path / "in", patient_feed=feed)
    maintenance.append_clean_claims(make_df(spark, "claim_rows", rows), out)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(partitioned, "run_together", stop)
        maintenance.run_erasure(spark, input_dir, out, CONTEXT)
    for _ in range(2):
        assert collect_sorted_rows(
            maintenance.run_erasure(spark, input_dir, out, CONTEXT), "remaining_records"
        ) == [(2,)]

    file_contents = [
        pq.ParquetFile(path).read().to_pylist() for path in Path(out).rglob("*.parquet")
    ]
    assert "GONE" not in str(file_contents) and "STAYS" in str(file_contents)
    audit_df = spark.read.parquet(f"{out}/erasure_audit")
    assert collect_sorted_rows(
        audit_df, "service_month", "erased_records", "erased_patients"
    ) == [(1, 1, 1), (3, 1, 1)]
