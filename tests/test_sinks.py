from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from claimwright.sinks import partitioned
from claimwright.sinks.files import (
    append_new_keys,
    read_table_or_empty,
    write_batch,
    write_table,
)
from claimwright.sinks.keyed import KeyedTable
from claimwright.sinks.partitioned import PartitionedTable
from tests.builders import collect_sorted_rows, stop
from tests.compare import count_scanned_rows

SCHEMA = "key bigint, value string"


def make_key_value_df(spark, values_by_key):
    return spark.createDataFrame(
        pa.table({"key": list(values_by_key), "value": list(values_by_key.values())})
    )


def test_replayed_batch_overwrites_only_its_own_output(spark, out):
    for batch_id, values_by_key in [
        (0, {1: "a"}),
        (1, {1: "b", 2: "c"}),
        (1, {1: "b", 2: "c"}),
    ]:
        write_batch(make_key_value_df(spark, values_by_key), out, batch_id, ["key"])
    assert collect_sorted_rows(read_table_or_empty(spark, out, SCHEMA)) == [
        (1, "a"),
        (1, "b"),
        (2, "c"),
    ]


def test_append_skips_existing_keys(spark, out):
    append_new_keys(make_key_value_df(spark, {1: "a"}), out, ["key"])
    append_new_keys(make_key_value_df(spark, {1: "changed", 2: "b"}), out, ["key"])
    assert collect_sorted_rows(read_table_or_empty(spark, out, SCHEMA)) == [
        (1, "a"),
        (2, "b"),
    ]


def test_write_table_replaces_all_partitions_despite_dynamic_overwrite_mode(
    spark, out, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    write_table(make_key_value_df(spark, {1: "a"}), out, ["key"])
    assert collect_sorted_rows(
        write_table(make_key_value_df(spark, {2: "b"}), out, ["key"])
    ) == [(2, "b")]


def test_upserts_across_snapshots(spark, out):
    table = KeyedTable(spark, out, SCHEMA, ["key"], snapshot_every=3)
    expected = {}
    history = []
    for batch_id in range(5):
        history.append(sorted(expected.items()))
        changes = {batch_id: "new", batch_id // 2: f"batch {batch_id}"}
        table.upsert(make_key_value_df(spark, changes), table.next_batch_id())
        expected |= changes
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert [
        collect_sorted_rows(table.read(before=batch_id)) for batch_id in range(5)
    ] == history
    assert collect_sorted_rows(
        table.read(matching=make_key_value_df(spark, {0: "", 9: ""}).select("key"))
    ) == [(0, "batch 1")]
    assert {Path(path).parent.name for path in table.read().inputFiles()} == {
        f"batch_id={n}" for n in (2, 3, 4)
    }


def test_incremental_snapshots_do_not_rewrite_older_rows(spark, out):
    table = KeyedTable(spark, out, SCHEMA, ["key"], snapshot_every=1)
    for batch_id in range(4):
        table.upsert(
            make_key_value_df(spark, {batch_id: "own", 9: f"batch {batch_id}"}),
            batch_id,
        )
    assert [
        spark.read.parquet(f"{out}/snapshots/batch_id={n}").count() for n in range(4)
    ] == [2, 3, 2, 5]
    assert collect_sorted_rows(table.read(before=3)) == [
        (0, "own"),
        (1, "own"),
        (2, "own"),
        (9, "batch 2"),
    ]


@pytest.mark.parametrize("wanted", [[7, 150_000], range(100_000, 101_000)])
def test_snapshot_key_lookup_uses_data_skipping(spark, out, configure, wanted):
    table = KeyedTable(spark, out, SCHEMA, ["key"], snapshot_every=1)
    table.upsert(
        spark.range(300_000).selectExpr(
            "id * 7919 % 300000 AS key", "'stored' AS value"
        ),
        0,
    )
    configure({"spark.sql.adaptive.enabled": "false"})
    matched_df = table.read(
        matching=make_key_value_df(spark, dict.fromkeys(wanted, "")).select("key")
    )
    assert sorted(matched_df.collect()) == [(key, "stored") for key in wanted]
    assert len(wanted) <= count_scanned_rows(matched_df) < 60_000


def test_read_ignores_uncommitted_upsert(spark, out):
    table = KeyedTable(spark, out, SCHEMA, ["key"])
    table.upsert(make_key_value_df(spark, {1: "a"}), 0)
    table.upsert(make_key_value_df(spark, {1: "b"}), 1)
    Path(out, "changes", "batch_id=1", "_SUCCESS").unlink()
    assert (collect_sorted_rows(table.read()), table.next_batch_id()) == ([(1, "a")], 1)


def test_partition_lost_in_interrupted_rewrite_is_recovered_once(
    spark, out, monkeypatch
):
    write_table(
        make_key_value_df(spark, {1: "keep", 2: "drop", 3: "untouched"}), out, ["key"]
    )
    table = PartitionedTable.open(spark, out)

    def fail_during_overwrite(df, *_):
        write_table(df.drop("key").limit(0), f"{out}/key=1")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(partitioned, "overwrite_partitions", fail_during_overwrite)
        table.rewrite(
            {(1,), (2,)}, table.read({(1,), (2,)}).filter(col("value") != "drop")
        )
    assert collect_sorted_rows(table.read(), "value") == [("drop",), ("untouched",)]

    table.recover()
    assert collect_sorted_rows(table.read(), "value") == [("keep",), ("untouched",)]
    table.rewrite({(1,)}, table.read({(1,)}).withColumn("value", lit("newer")))
    table.recover()
    assert collect_sorted_rows(table.read(), "value") == [("newer",), ("untouched",)]


def test_full_refresh_supersedes_interrupted_rewrite(spark, out, monkeypatch):
    table = PartitionedTable(spark, out, SCHEMA, ["key"])
    table.replace_all(make_key_value_df(spark, {1: "old"}))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(partitioned, "overwrite_partitions", stop)
        table.rewrite({(1,)}, table.read())
    table.replace_all(make_key_value_df(spark, {1: "new"}))
    table.recover()
    assert collect_sorted_rows(table.read()) == [(1, "new")]
