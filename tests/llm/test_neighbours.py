import numpy as np
import pyarrow as pa
import pytest

from claimwright.llm.neighbours import NeighbourIndex
from claimwright.llm.vectors import top_k_pairs
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, ids, vectors):
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return with_conflicting_columns(spark.createDataFrame(table))


def test_top_k_pairs_returns_best_distinct_candidates_per_query():
    query_ids = np.array([1, 0, 1, 1, 1, 0])
    candidate_ids = np.array([7, 7, -8, 7, 9, 5])
    indices, ranks = top_k_pairs(
        query_ids,
        candidate_ids,
        np.array([-1.0, -np.inf, -2.0, -1.0, 3.0, 0.0]),
        2,
        preferred=2,
    )
    assert (indices.tolist(), ranks.tolist()) == ([5, 1, 4, 0], [0, 1, 0, 1])


def test_recall_against_brute_force_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 16)) * rng.lognormal(0, 0.2, (3_000, 1))
    vectors[2_000:] = vectors[1]
    embeddings_df = make_embeddings_df(spark, range(len(vectors)), list(vectors))
    index = NeighbourIndex(embeddings_df, degree=12, shard_nodes=700)
    neighbours = index.search(
        embeddings_df.filter("vec_id % 20 = 0"), k=10, beam=40, min_recall=0
    ).collect()
    hits = 0
    for row in neighbours:
        scores = (vectors * vectors[row.query_id]).sum(axis=1)
        assert row.score == pytest.approx(scores[row.vec_id], rel=1e-12)
        scores[row.query_id] = -np.inf
        hits += row.vec_id in np.argsort(-scores, kind="stable")[:10]
    assert len(neighbours) == 1_500 and hits / len(neighbours) >= 0.9
    assert neighbours[0].recall == pytest.approx(hits / len(neighbours), abs=0.02)


def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    valid_vectors = [[1.0, 0.0], [2.0, 9.0], [2.0], [2.0], [-1e30, 0.0], [5.0, 5.0]]
    df = make_embeddings_df(
        spark, [0, 3, 2, 2, 5, None, *range(10, 16)], valid_vectors + invalid_vectors
    )
    neighbours_df = (
        NeighbourIndex(df)
        .search(df.filter("vec_id = 0 OR vec_id >= 10"))
        .drop("recall")
        .sort("rank")
    )
    assert neighbours_df.collect() == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 5, -1e30)]


def test_empty_index_returns_no_results(spark):
    assert (
        NeighbourIndex(make_embeddings_df(spark, [], []))
        .search(make_embeddings_df(spark, [1], [[1.0]]))
        .collect()
        == []
    )
