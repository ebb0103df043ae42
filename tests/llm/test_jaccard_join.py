from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from claimwright.llm import queries
from claimwright.llm.jaccard_join import JaccardJoin
from claimwright.llm.partenum import ShingleSets, Signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def make_shingles(text, length):
    words = [word.lower() for word in split_words(text)]
    return (
        {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))}
        if words
        else set()
    )


def find_similar_pairs(shingle_sets, min_percent):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if (n := len(a & b)) and 100 * n >= min_percent * (len(a) + len(b) - n)
    ]


def brute_force_clusters(texts, shingle_length=5, min_percent=80):
    shingle_sets = [make_shingles(text, shingle_length) for text in texts]
    edges, cluster_ids = find_similar_pairs(shingle_sets, min_percent), list(
        range(len(texts))
    )
    for edge in edges:
        min_id, max_id = sorted(cluster_ids[node] for node in edge)
        cluster_ids = [
            min_id if cluster_id == max_id else cluster_id for cluster_id in cluster_ids
        ]
    degree = Counter(node for edge in edges for node in edge)
    return [
        (i, len(shingles), cluster_ids[i], degree[i])
        for i, shingles in enumerate(shingle_sets)
    ]


@pytest.mark.parametrize("percent", [30, 50, 80, 95, 100])
def test_similar_sets_share_a_signature_after_pruning(percent):
    texts = [random_text(seed, 1 + seed % 25, vocabulary=12) for seed in range(250)]
    texts += [
        apply_random_edits(random_text(size, size), seed, seed * size // 60)
        for size in range(8, 300, 9)
        for seed in range(12)
    ]
    texts += [" ".join(map(str, range(size))) for size in range(1, 130)]
    signatures = Signatures(ShingleSets.of(pa.array(texts), 1), Fraction(percent, 100))
    _, inverse, counts = np.unique(
        signatures.hashes, return_inverse=True, return_counts=True
    )
    retained_hashes = [
        set(hashes) for hashes in signatures.rarest_shared(counts[inverse])
    ]
    similar_pairs = find_similar_pairs(
        [make_shingles(text, 1) for text in texts], percent
    )
    assert similar_pairs and all(
        retained_hashes[i] & retained_hashes[j] for i, j in similar_pairs
    )


def test_prunes_all_signatures_when_texts_share_only_boilerplate():
    texts = [f"{random_text(0, 60)} {random_text(seed, 140)}" for seed in range(1, 300)]
    signatures = Signatures(ShingleSets.of(pa.array(texts), 5), Fraction(4, 5))
    _, inverse, counts = np.unique(
        signatures.hashes, return_inverse=True, return_counts=True
    )
    assert not any(len(hashes) for hashes in signatures.rarest_shared(counts[inverse]))


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_match_brute_force_across_shards_and_tiles(spark, count_links):
    texts = [*EDGE_CASE_TEXTS, None, "", "Ü", "ü", *[random_text(1, 150)] * 40]
    texts += [
        apply_random_edits(random_text(1, 150), seed, 1 + seed % 8)
        for seed in range(80)
    ]
    # One pair exactly at the threshold, one just below it, and a transitive chain with disjoint endpoints.
    texts += [
        random_text(2, 84),
        random_text(2, 104),
        random_text(3, 83),
        random_text(3, 104),
    ]
    texts += [
        " ".join(random_text(4, 400).split()[start : start + 100])
        for start in range(0, 200, 8)
    ]
    texts += [
        random_text(5, 30_000),
        apply_random_edits(random_text(5, 30_000), 1, 200),
    ]
    join = JaccardJoin(shard_bytes=40_000, tile_shingles=1_000)
    rows = join.groups(
        with_conflicting_columns(make_documents_df(spark, texts)), count_links
    ).collect()
    assert sorted(map(tuple, rows)) == [
        row[: 3 + count_links] for row in brute_force_clusters(texts)
    ]


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    texts = [
        random_text(1, 99),
        random_text(1, 99),
        random_text(1, 100),
        random_text(1, 100),
        random_text(2, 50),
        None,
        None,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, ids=[4, 4, 9, None, 7, 1, 2])
    )
    deduped_df = JaccardJoin().deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert sorted((row.doc_id, row.node) for row in deduped_df.collect()) == [
        (doc_id, "extra") for doc_id in (1, 2, 4, 7)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().groups(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    texts = [
        doc["text"]
        for doc in sorted(
            read_table_rows(sample_dir, "documents"), key=lambda doc: doc["doc_id"]
        )
    ]
    rows = queries.jaccard_join(spark, sample_dir).collect()
    assert sorted(map(tuple, rows)) == [row[:3] for row in brute_force_clusters(texts)]
