from pathlib import Path

from claimwright.jobs import warehouse
from tests.builders import make_claim, make_df, collect_sorted_rows
from tests.compare import physical_plan


def test_load_summary_uses_single_shuffle(spark):
    rows_df = make_df(
        spark, "claim_rows", [make_claim(n, claim_id=f"CLM{n % 2}") for n in range(5)]
    )
    summary_df = warehouse._summarize_load(rows_df, 4)
    assert physical_plan(summary_df).count("Exchange") == 1
    assert collect_sorted_rows(summary_df, "claim_id", "row_no", "versions") == [
        ("CLM0", 4, 3),
        ("CLM1", 3, 2),
    ]


def test_skewed_claim_id_is_partially_aggregated_before_shuffle(spark, crowded):
    summary_df = warehouse._summarize_load(
        make_df(spark, "claim_rows", [make_claim(n, claim_id="A") for n in range(20)]),
        4,
    )
    assert "partial_max_by" in physical_plan(summary_df).rpartition("Exchange")[2]
    assert collect_sorted_rows(summary_df, "row_no", "versions") == [(19, 20)]


def test_partition_count_does_not_grow_with_bucket_count(spark, out):
    rows_df = make_df(
        spark,
        "claim_rows",
        [make_claim(n, claim_id=f"CLM{n * 10**6:08d}") for n in range(12)],
    )
    stored_df = warehouse.ClaimWarehouse(
        spark, "few_parts_in_test", out, buckets=12
    ).load(rows_df)
    assert (
        stored_df.count(),
        len({Path(file_path).parent for file_path in stored_df.inputFiles()}),
    ) == (12, 8)


def test_existing_table_with_one_partition_per_bucket_keeps_layout(spark, out):
    Path(out, "12-buckets").mkdir(parents=True)
    table = warehouse.ClaimWarehouse(spark, "square_in_test", out, buckets=3)
    assert (table.buckets, table.parts, Path(table.location).name) == (
        12,
        12,
        "12-buckets",
    )
