"""Batched greedy beam search over a sharded nearest-neighbour graph.

Each query keeps a beam of the best nodes seen so far. Each iteration visits the neighbours of the nodes
newly added to the beam: the visits are joined with the graph, and the hits are joined back to the beams.
A graph shard returns only nodes that score above the beam's minimum, along with their adjacency lists.
The search ends when the beams converge. The graph is never collected on one machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimwright.llm.shards import (
    Columns,
    Shards,
    cogroup_shards,
    keep,
    apply_per_shard,
    unpack_bundles,
    concat_bundles,
)
from claimwright.llm.staging import LoopState, stage_result
from claimwright.llm.vectors import (
    as_matrix,
    top_k_pairs,
    distinct_pair_indices,
    assign_shards,
)

# The approximate total number of beam nodes handled by one task.
_BEAM_NODES_PER_SHARD = 32_768
_VISITS_PER_PRODUCT = 2_048
# A shard's beams have converged when an iteration replaces less than this fraction of their nodes.
_CONVERGENCE_THRESHOLD = 0.03


@dataclass(frozen=True)
class BeamSearch:
    """A beam search that starts from ``entry_points`` and from the query's own node, if it is in the graph."""

    graph_shards: Shards
    dimensions: int
    entry_points: Sequence[int]
    width: int
    query_count: int

    def run(self, graph: DataFrame, queries: DataFrame, limit: int) -> DataFrame:
        """Return ``(query_id, node)`` for the top ``limit`` nodes found for each ``(vec_id, vector)`` query."""

        def select_top_nodes(_shard: int, beam_table: pa.Table) -> pa.Table:
            beams = unpack_bundles(beam_table, "beams")
            top_idx, _ = top_k_pairs(
                beams["owners"], beams["nodes"], beams["scores"], limit
            )
            return pa.table(
                {
                    "query_id": beams["ids"][beams["owners"][top_idx]],
                    "node": beams["nodes"][top_idx],
                }
            )

        def search() -> DataFrame:
            loop, routes = LoopState(), self._routes
            sharded = queries.withColumn("shard", self._query_shards.of_row("vec_id"))
            state = loop.stage(apply_per_shard(sharded, self._enter))
            while True:
                beams = state.filter(col("kind") == "beams")
                visits = state.filter(col("kind") != "beams")
                if visits.isEmpty():
                    return apply_per_shard(
                        beams, select_top_nodes, "query_id long, node long"
                    )
                hits = cogroup_shards(graph, routes.deliver(visits), self._score)
                state = loop.stage(
                    cogroup_shards(beams, routes.deliver(hits), self._advance)
                )

        return stage_result(queries.sparkSession, search)

    @property
    def _query_shards(self) -> Shards:
        return Shards.holding(self.query_count * self.width, _BEAM_NODES_PER_SHARD)

    @property
    def _routes(self) -> Shards:
        return Shards(
            max(self.graph_shards.count, self._query_shards.count),
            self.graph_shards.fan_out,
        )

    def _enter(self, shard: int, queries: pa.Table) -> pa.Table:
        queries = queries.sort_by("vec_id")
        ids = queries["vec_id"].to_numpy()
        vectors = as_matrix(queries["vector"], self.dimensions)
        vectors = (
            vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
        ).astype(np.float32)
        empty = np.empty(0, np.int64)
        beams = dict(
            ids=ids,
            vectors=vectors,
            owners=empty,
            nodes=empty,
            scores=np.empty(0, np.float32),
        )
        start_nodes = np.column_stack(
            [ids, np.tile(np.array(self.entry_points, np.int64), (len(ids), 1))]
        )
        return self._visit(shard, beams, np.arange(len(ids)), start_nodes)

    def _visit(
        self, shard: int, beams: Columns, query_idx: np.ndarray, neighbours: np.ndarray
    ) -> pa.Table:
        """Request scores for query ``query_idx[i]`` against the nodes in ``neighbours[i]`` that are not in its beam."""
        n_existing = len(beams["nodes"])
        query_idx = np.concatenate(
            [beams["owners"], np.repeat(query_idx, neighbours.shape[1])]
        )
        nodes = np.concatenate([beams["nodes"], neighbours.ravel()])
        unique_idx = distinct_pair_indices(query_idx, nodes, preferred=n_existing)
        query_idx = query_idx[unique_idx[unique_idx >= n_existing]]
        nodes = nodes[unique_idx[unique_idx >= n_existing]]
        node_shards = assign_shards(self.graph_shards, nodes)

        min_scores = np.full(len(beams["ids"]), np.inf, np.float32)
        np.minimum.at(min_scores, beams["owners"], beams["scores"])
        min_scores[
            np.bincount(beams["owners"], minlength=len(min_scores)) < self.width
        ] = -np.inf
        # Send each query vector once per shard. "ticket" encodes the query index and source shard to route hits back.
        n_shards = self._routes.count
        send_idx, dest_shards = np.divmod(
            np.unique(query_idx * n_shards + node_shards), n_shards
        )
        query = dict(
            ticket=send_idx * n_shards + shard,
            vector=beams["vectors"][send_idx],
            floor=min_scores[send_idx],
        )
        return concat_bundles(
            keep("beams", shard, **beams),
            self._routes.send(
                "visit",
                shard,
                node_shards,
                ticket=query_idx * n_shards + shard,
                node=nodes,
            ),
            self._routes.send("query", shard, dest_shards, **query),
        )

    def _score(self, shard: int, graph_table: pa.Table, bundles: pa.Table) -> pa.Table:
        if not len(graph_table) or not len(bundles):
            return bundles.slice(0, 0)
        graph = unpack_bundles(graph_table, "graph")
        visits = unpack_bundles(bundles, "visit")
        queries = unpack_bundles(bundles, "query")
        query_order = np.argsort(queries["ticket"])
        query_rows = query_order[
            np.searchsorted(queries["ticket"][query_order], visits["ticket"])
        ]
        node_rows = np.searchsorted(graph["ids"][:-1], visits["node"])
        scores = np.empty(len(node_rows), np.float32)
        for start in range(0, len(node_rows), _VISITS_PER_PRODUCT):
            batch = slice(start, start + _VISITS_PER_PRODUCT)
            pairs = graph["vectors"].take(node_rows[batch], axis=0), queries[
                "vector"
            ].take(query_rows[batch], axis=0)
            scores[batch] = np.einsum("ij,ij->i", *pairs)

        hits = np.flatnonzero(
            (scores > queries["floor"][query_rows])
            & (graph["ids"][node_rows] == visits["node"])
        )
        (query_idx, dest_shards), nodes = (
            np.divmod(visits["ticket"][hits], self._routes.count),
            visits["node"][hits],
        )
        unique_idx = distinct_pair_indices(dest_shards, nodes)
        return concat_bundles(
            self._routes.send(
                "hit",
                shard,
                dest_shards,
                owner=query_idx,
                node=nodes,
                score=scores[hits],
            ),
            self._routes.send(
                "links",
                shard,
                dest_shards[unique_idx],
                node=nodes[unique_idx],
                links=graph["links"][node_rows[hits[unique_idx]]],
            ),
        )

    def _advance(self, shard: int, beam_table: pa.Table, bundles: pa.Table) -> pa.Table:
        if not len(bundles):
            return beam_table
        beams, hits, adjacency = (
            unpack_bundles(beam_table, "beams"),
            unpack_bundles(bundles, "hit"),
            unpack_bundles(bundles, "links"),
        )
        n_existing = len(beams["nodes"])
        query_idx, nodes, scores = (
            np.concatenate([beams[f"{key}s"], hits[key]])
            for key in ("owner", "node", "score")
        )
        top_idx, _ = top_k_pairs(
            query_idx, nodes, scores, self.width, preferred=n_existing
        )
        beams = {
            **beams,
            "owners": query_idx[top_idx],
            "nodes": nodes[top_idx],
            "scores": scores[top_idx],
        }
        frontier = top_idx[top_idx >= n_existing]
        if len(frontier) < _CONVERGENCE_THRESHOLD * len(top_idx):
            return keep("beams", shard, **beams)
        node_order = np.argsort(adjacency["node"])
        neighbours = adjacency["links"][
            node_order[np.searchsorted(adjacency["node"][node_order], nodes[frontier])]
        ]
        return self._visit(shard, beams, query_idx[frontier], neighbours)
