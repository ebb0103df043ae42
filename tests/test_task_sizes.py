"""Tests for per-task memory use in incremental runs. All files and claims are synthetic test data."""

import re
from decimal import Decimal

from claimwright.jobs import resumable
from claimwright.jobs.incremental import run_incremental_etl
from claimwright.plans import sizing
from tests.builders import (
    CONTEXT,
    ago,
    make_claim,
    file,
    collect_sorted_rows,
    write_tables,
)
from tests.compare import physical_plan


def get_write_plans(spark, output_dir):
    """Return the physical plan trees of writes to `output_dir`, including any sort added by the writer."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(index).physicalPlanDescription()
        for index in range(executions.size())
    )
    return [
        plan.partition("\n\n")[0]
        for plan in plans
        if f"Arguments: file:{output_dir}," in plan
    ]


def test_claims_are_written_and_rewritten_without_sorting(spark, tmp_path, out):
    original_conf = spark.conf.getAll
    input_dir = write_tables(
        tmp_path / "in",
        claim_files=[file(1), file(2)],
        claim_rows=[make_claim(1), make_claim(1, 2)],
    )
    run_incremental_etl(spark, input_dir, out, CONTEXT)
    write_tables(input_dir, claim_rows=[make_claim(2, service_date="2024-01-05")])
    summary_df = run_incremental_etl(spark, input_dir, out, CONTEXT)

    write_plans = get_write_plans(spark, f"{out}/processed/claims")
    assert len(write_plans) == 3 and not any(
        "Sort" in plan.partition("Exchange")[0] for plan in write_plans
    )
    assert collect_sorted_rows(summary_df, "service_month", "claim_count") == [
        (1, 1),
        (3, 2),
    ]
    assert summary_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_shuffle_partitions_scale_with_row_count(spark, tmp_path, out, monkeypatch):
    row_count = 2 * spark.sparkContext.defaultParallelism + 1
    partition_counts = []
    monkeypatch.setattr(sizing, "WINDOW_ROWS_PER_TASK", 1)
    monkeypatch.setattr(sizing, "DISTINCT_ROWS_PER_TASK", 1)
    for function_name in ("write_batch", "materialize"):

        def capture_partition_counts(
            df, *args, write=getattr(resumable, function_name)
        ):
            partition_counts.extend(
                map(
                    int,
                    re.findall(r"(\d+)\), (?:REPARTITION|ENSURE)", physical_plan(df)),
                )
            )
            return write(df, *args)

        monkeypatch.setattr(resumable, function_name, capture_partition_counts)

    for file_id, expected_counts in {
        1: {row_count},
        2: {row_count, 2 * row_count},
    }.items():
        rows = [make_claim(n, file_id) for n in range(row_count)]
        input_dir = write_tables(
            tmp_path / "in", claim_files=[file(file_id)], claim_rows=rows
        )
        partition_counts.clear()
        run_incremental_etl(spark, input_dir, out, CONTEXT)
        assert set(partition_counts) == expected_counts


def test_window_partitions_scale_with_row_count_but_defer_sort_based_shuffle(
    spark, configure
):
    row_counts = (0, 20_000_000, 1_000_000_000)
    assert [sizing.window_partitions(spark, row_count) for row_count in row_counts] == [
        None,
        200,
        4_000,
    ]
    configure({sizing.INITIAL_PARTITIONS_SETTING: "8192"})
    assert [sizing.window_partitions(spark, row_count) for row_count in row_counts] == [
        None,
        306,
        8_192,
    ]


def test_cloned_session_preserves_caller_settings(spark, configure):
    settings = {
        "spark.sql.files.maxPartitionBytes": "5m",
        "spark.claimwright.maxGroupRows": "7",
    }
    configure(settings)
    assert settings.items() <= sizing.without_write_sorts(spark).conf.getAll.items()


def test_no_data_loss_with_edge_case_rows_and_more_partitions_than_open_writers(
    spark, tmp_path, out
):
    monthly_rows = [
        make_claim(n, service_date=f"{2020 + n // 12}-{n % 12 + 1}-01", amount="1")
        for n in range(40)
    ]
    edge_case_rows = [
        monthly_rows[0],
        make_claim(50, patient_id=None),
        make_claim(51, service_date=None),
        make_claim(52) | {"file_id": None},
    ]
    superseded_rows = [row | {"file_id": 2} for row in monthly_rows]
    files = [file(1), file(2, object_key="claims/a.csv"), file(3)]
    input_dir = write_tables(
        tmp_path / "in",
        claim_files=files,
        claim_rows=monthly_rows + edge_case_rows + superseded_rows,
    )
    run_incremental_etl(spark, input_dir, out, CONTEXT)
    write_tables(
        input_dir,
        claim_files=[file(4, object_key="claims/a.csv", arrived_at=ago(days=1))],
    )

    summary_df = run_incremental_etl(spark, input_dir, out, CONTEXT)
    assert collect_sorted_rows(summary_df, "claim_count", "unique_patients") == [
        *[(1, 1)] * 39,
        (2, 1),
    ]
    claims_df = spark.read.parquet(f"{out}/processed/claims")
    assert (
        collect_sorted_rows(claims_df, "file_id", "provider_total_amount")
        == [(1, Decimal(41))] * 41
    )
