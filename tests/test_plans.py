"""Test the skew-handling utilities against plain Python reference implementations."""

from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, floor, lit, sort_array, when

from claimwright.plans import skew
from claimwright.plans.graphs import connected_components, find_roots
from claimwright.plans.ordered import OrderedGroups, as_of_join
from claimwright.plans.staging import materialize, run_together, work_folder, work_scope
from tests.builders import ago, collect_as_dict, collect_sorted_rows
from tests.compare import physical_plan


def table(spark, columns, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), row)) for row in rows])
    )


@pytest.mark.parametrize("slice_sizes", [(), (7,), (60, 5)])
def test_running_aggregates_are_independent_of_slice_size(spark, slice_sizes):
    rng = Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), n, rng.randint(-5, 5))
        for n in range(300)
    ]
    groups = OrderedGroups(
        ["key"], ["n"], [floor(col("n") / size) for size in slice_sizes]
    )
    result = groups.before(
        table(spark, "key n value", rows), earlier_total=(F.sum, col("value"))
    )
    result = groups.after(result, following=(F.min, col("n")))

    expected = []
    for key, n, _ in rows:
        preceding = [
            value for other_key, m, value in rows if other_key == key and m < n
        ]
        following = [m for other_key, m, _ in rows if other_key == key and m > n]
        expected.append(
            (n, sum(preceding) if preceding else None, min(following, default=None))
        )
    assert collect_sorted_rows(result, "n", "earlier_total", "following") == expected


def test_as_of_join_with_skewed_key(spark, crowded):
    rng = Random(2)
    left_rows, right_rows = (
        [
            (
                rng.choice(["hot", f"cold{n % 40}"]),
                ago(minutes=20 * rng.randint(0, 9)),
                n,
            )
            for n in range(80)
        ]
        for _ in range(2)
    )
    joined = as_of_join(
        table(spark, "key at n", left_rows),
        table(spark, "key at value", right_rows),
        ["key"],
        "at",
    )
    assert collect_as_dict(joined, "n", "value") == {
        n: max(
            (
                value
                for right_key, right_ts, value in right_rows
                if right_key == left_key and right_ts <= left_ts
            ),
            default=None,
        )
        for left_key, left_ts, n in left_rows
    }


@pytest.mark.parametrize("listed_groups", [10, 1])
def test_skew_transform_applies_only_to_large_groups(
    spark, crowded, monkeypatch, listed_groups
):
    monkeypatch.setattr(skew, "MAX_LISTED_GROUPS", listed_groups)
    df = table(spark, "key", [("a",)] * 3 + [("b",)] * 4 + [(None,)] * 5)
    transforms = [
        lambda subset, label=label: subset.withColumn("way", lit(label))
        for label in ("ordinary", "crowded")
    ]
    assert collect_sorted_rows(
        skew.apply_by_group_size(df, ["key"], *transforms).groupBy("key", "way").count()
    ) == [
        (None, "crowded", 5),
        ("a", "ordinary", 3),
        ("b", "crowded", 4),
    ]


def test_non_broadcast_lookup_join_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    join_key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 997)
    df = spark.range(60_000, numPartitions=8).withColumn("key", join_key)
    joined = skew.lookup_join(df, df.groupBy("key").count(), ["key"])
    aggregated = joined.groupBy("key").agg(F.sum("id"), F.max("count"))
    assert len(aggregated.collect()) == 997
    assert "skew=true" in physical_plan(aggregated)


def test_connected_components_on_long_chains_cycles_and_star(spark):
    rng = Random(4)
    node_ids = [f"n{number:04d}" for number in range(700)]
    chain = node_ids[:300]
    shuffled = rng.sample(node_ids[300:500], 200)
    cycle = node_ids[500:505]
    spokes = node_ids[505:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(shuffled[1:], shuffled),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    edges += [(spoke, "hub") for spoke in spokes] * 2 + [
        ("alone", "alone"),
        ("half", None),
    ]
    components = connected_components(table(spark, "node neighbour", edges))
    groups = components.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(groups, "nodes") == sorted(
        (sorted(nodes),) for nodes in (chain, shuffled, cycle, ["hub", *spokes])
    )


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain = [(f"c{n}", f"c{n - 1}") for n in range(1, 34)]
    cycles = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    paths = find_roots(table(spark, "node parent", [*chain, ("branch", "c5"), *cycles]))
    expected = [
        *((f"c{n}", "c0", n) for n in range(1, 34)),
        ("branch", "c0", 6),
        *((n, None, None) for n, _ in cycles),
    ]
    assert collect_sorted_rows(paths) == sorted(expected)


def test_work_scope_removes_only_its_own_staging_dirs(spark):
    def stage():
        return Path(
            materialize(spark.range(1)).inputFiles()[0].removeprefix("file://")
        ).parent

    outer_dir = stage()
    with work_scope():
        scoped_dirs = [stage(), *run_together(spark, stage, stage)]
        assert all(path.exists() for path in scoped_dirs)
    assert outer_dir.exists() and not any(path.exists() for path in scoped_dirs)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_dir.parent == Path(checkpoint_dir.removeprefix("file:"))


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(cluster_session, "stage")
