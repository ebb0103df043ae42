from pyspark.sql.functions import col

from claimwright.jobs.resumable import FileBatchTable
from tests.builders import collect_sorted_rows
from tests.compare import physical_plan


def test_retiring_file_does_not_shuffle_retained_rows(
    spark, out, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows_df = spark.range(5).select(
        col("id").alias("file_id"), (col("id") % 2).alias("month")
    )
    table = FileBatchTable(
        spark, f"{out}/rows", "file_id bigint, month bigint", ["month"]
    )
    table.exchange(rows_df.limit(0), rows_df.filter("file_id < 4"), 0, f"{out}/first")

    plans, get_writer = [], type(rows_df).write.fget

    def capture_write_plan(df):
        plans.append(physical_plan(df))
        return get_writer(df)

    monkeypatch.setattr(type(rows_df), "write", property(capture_write_plan))
    table.exchange(
        rows_df.filter("file_id = 1"), rows_df.filter("file_id = 4"), 1, f"{out}/second"
    )

    copy_plans = [
        plan for plan in plans if "FileScan" in plan and "Aggregate" not in plan
    ]
    assert len(copy_plans) == 2 and not any(
        "Exchange hashpartitioning" in plan for plan in copy_plans
    )
    assert collect_sorted_rows(table.read()) == [
        (0, 0, 0),
        (2, 0, 0),
        (3, 1, 0),
        (4, 0, 1),
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
