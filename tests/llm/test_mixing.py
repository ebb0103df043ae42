from collections import Counter

import pytest
from pyspark.sql.functions import lit

from claimwright.llm import queries
from claimwright.llm.mixing import Curriculum, weight_schedule
from claimwright.plans.staging import union_all
from tests.llm.corpus import (
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

DOCS_SCHEMA = "doc_id long, source string, text string"


def make_schedules_df(spark, weights_by_source):
    return union_all(
        spark.range(1).select(
            lit(source).cast("string").alias("source"),
            weight_schedule(weights).alias("schedule"),
        )
        for source, weights in weights_by_source.items()
    )


def compute_targets_by_redistribution(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def test_source_mix_follows_schedules_in_each_quarter(spark):
    weights = {
        "fading": {0: 2, 1: 0},
        "growing": {0: 0, 0.5: 1, 1: 2},
        "late": {0.5: 1, 1: 1},
    }
    rows = [
        (doc_id, source, "one two")
        for doc_id, source in enumerate([*weights, "unlisted"] * 1_000)
    ]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    mixed_df = Curriculum(budget=1.0).arrange(
        docs_df, make_schedules_df(spark, weights)
    )
    samples = mixed_df.collect()
    assert mixed_df.columns == docs_df.columns
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    counts = Counter((row.source, int(row.position * 4)) for row in samples)
    assert {
        source: [counts[source, quarter] for quarter in range(4)]
        for source in [*weights, "unlisted"]
    } == {
        "fading": [700, 500, 300, 100],
        "growing": [100, 300, 500, 700],
        "late": [0, 0, 400, 400],
        "unlisted": [0, 0, 0, 0],
    }
    # A source completes a full epoch before any of its documents is repeated.
    assert [row.epoch for row in samples if row.source == "fading"] == [0] * 1_000 + [
        1
    ] * 600


def test_handles_nulls_duplicates_long_texts_and_empty_input(spark):
    rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, "", "c"),
        (2, "x", None),
        (3, "x", " "),
    ]
    rows.append((4, "y", random_text(1, 99_999)))
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA)
    samples = (
        Curriculum(budget=5)
        .arrange(docs_df, queries.standard_schedules(docs_df))
        .select("doc_id")
        .collect()
    )
    assert Counter(row.doc_id for row in samples) == {1: 2, None: 2, 4: 2}
    assert (
        Curriculum()
        .arrange(docs_df.limit(0), queries.standard_schedules(docs_df))
        .collect()
        == []
    )


def test_weight_schedule_rejects_out_of_range_position():
    with pytest.raises(ValueError):
        weight_schedule({0: 1, 2: 1})


def test_query_meets_capped_targets_and_is_deterministic(spark, sample_dir, configure):
    docs = read_table_rows(sample_dir, "documents")
    rows = sorted(queries.curriculum_mix(spark, sample_dir).collect())
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: len(split_words(doc["text"])) for doc in docs
    }
    sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
    for source, target in compute_targets_by_redistribution(sizes).items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(row.taken <= 2 * row.size for row in source_rows)
    configure({"spark.sql.shuffle.partitions": "5"})
    assert sorted(queries.curriculum_mix(spark, sample_dir).collect()) == rows
