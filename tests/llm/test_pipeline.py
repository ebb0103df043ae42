import os
from collections import Counter
from functools import partial

from tokenizers import Tokenizer

import corpus_pipeline
from claimwright.llm.mixing import Curriculum
from claimwright.llm.queries import TOKENIZER_FILE, standard_schedules
from claimwright.llm.tables import SCHEMAS
from claimwright.plans.staging import run_together
from tests.llm.corpus import (
    make_near_duplicates,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.llm.test_jaccard_join import brute_force_clusters


def test_each_stage_processes_previous_stage_output(spark, sample_dir, monkeypatch):
    stage_inputs = []

    def spy_on(stage_fn):
        def wrapper(spark, docs_df, data_dir):
            assert docs_df.columns == corpus_pipeline.DOCUMENT_COLUMNS
            stage_inputs.append(sorted(docs_df.collect()))
            return stage_fn(spark, docs_df, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = sorted(corpus_pipeline.run(spark, sample_dir).collect())
    raw, filtered, stripped, deduped, mixed = stage_inputs

    retained_ids = {doc.doc_id for doc in filtered}
    assert set(filtered) < set(raw)
    labels = read_table_rows(sample_dir, "labels")
    high_quality_toxic_ids = {
        label["doc_id"] for label in labels if label["quality"] and label["toxic"]
    }
    assert all(
        (label["doc_id"] in retained_ids) == label["quality"]
        for label in labels
        if label["doc_id"] not in high_quality_toxic_ids
    )
    # This sample has few toxic labels, so the model only learns the most frequent toxic words.
    assert len(high_quality_toxic_ids - retained_ids) > len(
        high_quality_toxic_ids & retained_ids
    )

    assert [doc.doc_id for doc in stripped] == [doc.doc_id for doc in filtered]
    assert all(doc.n_chars == len(doc.text) for doc in stripped)

    clusters = brute_force_clusters([doc.text for doc in stripped])
    assert (
        deduped
        == [stripped[i] for i, _, cluster_id, _ in clusters if i == cluster_id]
        != stripped
    )

    assert set(mixed) <= set(deduped) and max(Counter(mixed).values()) == 2

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}")
    assert [(row.doc_id, row.ids) for row in encoded] == [
        (doc.doc_id, tokenizer.encode(doc.text).ids) for doc in mixed
    ]

    deduped_df = spark.createDataFrame(deduped, SCHEMAS["documents"])
    curriculum = (
        Curriculum().arrange(deduped_df, standard_schedules(deduped_df)).collect()
    )
    assert sorted((row.draw_no, row.doc_id) for row in encoded) == list(
        enumerate(doc.doc_id for doc in curriculum)
    )


def test_drops_boilerplate_only_documents(spark, sample_dir):
    texts = [*(f"menu\ntext {i}" for i in range(4)), "menu"]
    docs_df = spark.createDataFrame(
        [(i, text, "en", "a", 0) for i, text in enumerate(texts)], SCHEMAS["documents"]
    )
    stripped_df = corpus_pipeline.strip_boilerplate(spark, docs_df, sample_dir)
    assert sorted(stripped_df.collect()) == [
        (i, f"text {i}", "en", "a", 6) for i in range(4)
    ]


def test_keeps_one_intact_document_per_large_duplicate_cluster(spark, sample_dir):
    def make_body(seed, *words_per_line):
        return "\n".join(
            random_text(seed + i, n_words) for i, n_words in enumerate(words_per_line)
        )

    clusters = [
        [make_body(100, 40, 40, 40)] * 60,
        make_near_duplicates(make_body(200, 40, 40, 40, 40, 40, 40), 60),
        make_near_duplicates(make_body(300, 200, 30), 60),
        *([random_text(seed, 50)] for seed in range(20)),
    ]
    texts = [text for cluster in clusters for text in cluster]
    rows = [
        (i, f"{text}\nall rights reserved", "en", "ab"[i % 2], 0)
        for i, text in enumerate(texts)
    ]
    stripped_df = corpus_pipeline.strip_boilerplate(
        spark, spark.createDataFrame(rows, SCHEMAS["documents"]), sample_dir
    )
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, stripped_df, sample_dir)
    assert [doc.text for doc in sorted(deduped_df.collect())] == [
        cluster[0] for cluster in clusters
    ]


def test_all_stages_handle_edge_case_rows_and_empty_input(spark, sample_dir):
    clean_ids = {
        label["doc_id"]
        for label in read_table_rows(sample_dir, "labels")
        if label["quality"] and not label["toxic"]
    }
    texts = [
        doc["text"]
        for doc in read_table_rows(sample_dir, "documents")
        if doc["doc_id"] in clean_ids
    ]
    duplicate_row = (3, texts[0], "en", "a", 1)
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        duplicate_row,
        duplicate_row,
    ]
    rows += [(4, "\n".join(texts), None, "b", None), (None, texts[1], "en", None, 1)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"])
    )

    def count_output_ids(stage_fn, df):
        return Counter(row.doc_id for row in stage_fn(spark, df, sample_dir).collect())

    jobs = [
        partial(count_output_ids, stage, df)
        for df in (docs_df, docs_df.limit(0))
        for _, stage in corpus_pipeline.STAGES
    ]
    filtered, stripped, deduped, mixed, encoded, *empty_input_results = run_together(
        spark, *jobs
    )
    assert filtered == {3: 2, 4: 1, None: 1}
    assert stripped == encoded == Counter(row[0] for row in rows)
    assert deduped == {1: 1, 2: 1, 3: 1, 4: 1}
    assert mixed == {3: 2, 4: 1, None: 2}
    assert not any(empty_input_results)
