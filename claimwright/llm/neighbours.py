"""Approximate nearest neighbours by inner product, using beam search on an NN-descent graph with measured recall."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    size,
    xxhash64,
    zip_with,
)

from claimwright.llm.graph_search import BeamSearch
from claimwright.llm.nn_descent import NNDescent
from claimwright.llm.shards import Shards
from claimwright.llm.staging import stage
from claimwright.llm.vectors import as_matrix, select_valid_vectors

ENTRY_POINTS = 32
RECALL_QUERIES = 200


class NeighbourIndex:
    """Nearest-neighbour graph index over ``(vec_id, embedding)`` rows, staged in the shared directory.

    Identical vectors are deduplicated into one node, so they neither displace a node's other neighbours nor
    skew a task. Rows with a null id, a null or zero vector, or a null or non-finite component are excluded,
    both as candidates and as queries. If rows share an id, the greatest vector is used. Short vectors are
    zero-padded. Other columns are ignored, and empty input gives no results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        degree: int = 32,
        tolerance: float = 0.15,
        shard_nodes: int = 2_048,
    ) -> None:
        self._rows = stage(select_valid_vectors(embeddings))
        nodes = stage(self._rows.groupBy("vector").agg(F.min("vec_id").alias("vec_id")))
        self._node_count, dimensions, max_abs = nodes.agg(
            count("*"),
            F.max(size("vector")),
            F.max(greatest(array_max("vector"), -array_min("vector"))),
        ).first()
        self._dimensions, self._shards = dimensions or 1, Shards.holding(
            self._node_count, shard_nodes
        )
        self._entry_points = [
            row[0]
            for row in nodes.select("vec_id")
            .orderBy(xxhash64("vec_id"))
            .take(ENTRY_POINTS)
        ]
        self._graph = NNDescent(
            self._shards, self._dimensions, max_abs, degree, tolerance
        ).build(nodes, self._node_count)

    def search(
        self, queries: DataFrame, k: int = 20, beam: int = 200, min_recall: float = 0.92
    ) -> DataFrame:
        """Return ``(query_id, rank, vec_id, score, recall)`` for each query's top ``k`` hits, excluding self-matches.

        Scores are exact, in double precision, and ties are broken by the smaller id. ``recall`` is measured
        against a brute-force search of all rows for up to ``RECALL_QUERIES`` queries. While it is below
        ``min_recall``, the search is retried with double the beam width, which larger graphs tend to need.
        """
        queries = stage(select_valid_vectors(queries))
        query_count = queries.count()
        beam_width = max(beam, 2 * (k + 1))
        sample_queries = (
            queries.orderBy(xxhash64("vec_id")).limit(RECALL_QUERIES).toArrow()
        )
        exact_neighbours = self._brute_force(sample_queries, k).groupBy("query_id")
        ground_truth = stage(
            exact_neighbours.agg(F.min("score").alias("kth"), count("*").alias("due"))
        )
        while True:
            search = BeamSearch(
                self._shards,
                self._dimensions,
                self._entry_points,
                beam_width,
                query_count,
            )
            results = stage(
                self._rank_exactly(
                    search.run(self._graph, queries, 2 * (k + 1)), queries, k
                )
            )
            recall = _recall(results, ground_truth)
            if recall >= min_recall or beam_width >= self._node_count:
                return results.withColumn("recall", lit(recall))
            beam_width *= 2

    def _rank_exactly(self, nodes: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Expand nodes to rows and rerank by exact score. Only a vector's ``k + 1`` smallest ids can be in a result."""
        vector_window = Window.partitionBy("vector").orderBy("vec_id")
        members = (
            self._rows.withColumn("copy", row_number().over(vector_window))
            .filter(col("copy") <= k + 1)
            .groupBy("vector")
            .agg(F.min("vec_id").alias("node"), collect_list("vec_id").alias("vec_ids"))
        )
        products = zip_with("vector", "query", lambda x, y: coalesce(x * y, lit(0.0)))
        scored = (
            nodes.join(members, "node")
            .join(queries.toDF("query_id", "query"), "query_id")
            .withColumn(
                "score",
                aggregate(products, lit(0.0), lambda acc, product: acc + product),
            )
        )
        return _top_k(
            scored.select("query_id", explode("vec_ids").alias("vec_id"), "score"), k
        )

    def _brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact neighbours of a small set of queries. Each batch emits only its top candidates."""
        dimensions = self._dimensions
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = as_matrix(queries["vector"], dimensions)

        def select_top_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = query_vectors @ as_matrix(batch["vector"], dimensions).T
                top_idx = np.argpartition(-scores, min(k, len(batch) - 1), axis=1)[
                    :, : k + 1
                ]
                yield pa.record_batch(
                    {
                        "query_id": np.repeat(query_ids, top_idx.shape[1]),
                        "vec_id": batch["vec_id"].to_numpy()[top_idx].ravel(),
                        "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
                    }
                )

        return _top_k(
            self._rows.mapInArrow(
                select_top_candidates, "query_id long, vec_id long, score double"
            ),
            k,
        )


def _top_k(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    candidates = scored.filter(col("vec_id") != col("query_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall, counting a result as a hit if it reaches the k-th exact score within rounding error."""
    hits = (
        results.join(ground_truth, "query_id")
        .filter(col("score") >= col("kth") - 1e-12 * F.abs("kth"))
        .count()
    )
    expected = ground_truth.agg(F.sum("due")).first()[0]
    return hits / expected if expected else 1.0
