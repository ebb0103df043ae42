"""Build a nearest-neighbour graph by NN-descent (Dong, Charikar and Li, WWW 2011).

A neighbour of a neighbour is likely to be a neighbour. Each node is initialized with the nearest nodes in
a small random sample. Each iteration then joins the nodes with the vectors of their forward and reverse
neighbours, compares those neighbours pairwise, and joins the resulting candidate edges back to the nodes.

Joins run per shard, so a vector is shuffled once to each shard that needs it rather than once per
pair. A shard sends a bounded number of edges and candidates to any one node, which prevents hub nodes
from causing task skew.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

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

# Number of random edges per node, which let a search escape a tight cluster.
SHORTCUTS = 4
_NODES_PER_PRODUCT = 128


@dataclass(frozen=True)
class NNDescent:
    """Finds ``degree`` neighbours per node. Converges once no shard updates more than ``tolerance`` of its edges."""

    shards: Shards
    dimensions: int
    largest_component: float
    degree: int
    tolerance: float

    def build(self, nodes: DataFrame, node_count: int) -> DataFrame:
        """Build the graph from ``(vec_id, vector)`` as one bundle of ``ids``, ``vectors`` and ``links`` per shard."""

        def run_descent() -> DataFrame:
            groups = Shards.holding(node_count, 8 * self.degree)
            loop = LoopState()
            replicated = nodes.withColumn("deal", explode(lit([0, 1])))
            sharded = replicated.withColumn("shard", groups.of_row("vec_id", "deal"))
            state = loop.stage(
                apply_per_shard(
                    self.shards.deliver(apply_per_shard(sharded, self._meet_at_random)),
                    self._settle,
                )
            )
            while True:
                node_state, requests, unconverged = (
                    state.filter(col("kind") == kind)
                    for kind in ("nodes", "wanted", "moving")
                )
                if unconverged.isEmpty():
                    return self._join(
                        node_state,
                        apply_per_shard(node_state, self._reverse_edges),
                        self._finish,
                    )
                candidates = self._join(
                    node_state,
                    self._join(node_state, requests, self._introduce),
                    self._compare_neighbours,
                )
                state = loop.stage(self._join(node_state, candidates, self._improve))

        return stage_result(nodes.sparkSession, run_descent)

    def _join(self, node_state: DataFrame, bundles: DataFrame, shard_func) -> DataFrame:
        return cogroup_shards(node_state, self.shards.deliver(bundles), shard_func)

    def _meet_at_random(self, group: int, rows: pa.Table) -> pa.Table:
        """Score all pairs in a small random group. Each node is in two groups; the first sends it to its shard."""
        rows = rows.sort_by("vec_id")
        sender = group % self.shards.count
        ids = rows["vec_id"].to_numpy()
        vectors = (
            as_matrix(rows["vector"], self.dimensions) / self.largest_component
        ).astype(np.float32)
        src_idx, dst_idx = np.nonzero(ids[:, None] != ids)
        candidates = self._propose(
            sender, ids, src_idx, dst_idx, (vectors @ vectors.T)[src_idx, dst_idx]
        )
        is_primary = rows["deal"].to_numpy() == 0
        shortcuts = np.random.default_rng(group).choice(
            ids, (is_primary.sum(), SHORTCUTS)
        )
        target_shards = assign_shards(self.shards, ids[is_primary])
        return concat_bundles(
            candidates,
            self.shards.send(
                "node",
                sender,
                target_shards,
                id=ids[is_primary],
                vector=vectors[is_primary],
                shortcuts=shortcuts,
            ),
        )

    def _settle(self, shard: int, bundles: pa.Table) -> pa.Table:
        received = unpack_bundles(bundles, "node")
        order = np.argsort(received["id"])
        ids = received["id"][order]
        neighbours, scores = _empty_edges(ids, self.degree)
        nodes = dict(
            ids=ids,
            vectors=received["vector"][order],
            shortcuts=received["shortcuts"][order],
        )
        return self._improve(
            shard,
            keep("nodes", shard, **nodes, neighbours=neighbours, scores=scores),
            bundles,
        )

    def _improve(self, shard: int, node_state: pa.Table, bundles: pa.Table) -> pa.Table:
        """Update neighbour lists with higher-scoring candidates and request the neighbours' vectors."""
        nodes = unpack_bundles(node_state, "nodes")
        neighbours, scores, update_count = _merge_edges(
            nodes, unpack_bundles(bundles, "proposal"), self.degree
        )
        requested_ids = np.unique(neighbours)
        senders = np.full(len(requested_ids), shard, np.int32)
        return concat_bundles(
            keep(
                "nodes", shard, **{**nodes, "neighbours": neighbours, "scores": scores}
            ),
            self.shards.send(
                "wanted",
                shard,
                assign_shards(self.shards, requested_ids),
                id=requested_ids,
                sender=senders,
            ),
            *(
                [keep("moving", shard)]
                if update_count > self.tolerance * neighbours.size
                else []
            ),
        )

    def _reverse_edges(self, shard: int, node_state: pa.Table) -> pa.Table:
        nodes = unpack_bundles(node_state, "nodes")
        targets, target_idx = np.unique(
            nodes["neighbours"].ravel(), return_inverse=True
        )
        sources = np.repeat(nodes["ids"], self.degree)
        scores = nodes["scores"].ravel()
        top_idx, _ = top_k_pairs(target_idx, sources, scores, self.degree)
        targets = targets[target_idx[top_idx]]
        target_shards = assign_shards(self.shards, targets)
        return self.shards.send(
            "reverse",
            shard,
            target_shards,
            id=targets,
            other=sources[top_idx],
            score=scores[top_idx],
        )

    def _introduce(
        self, shard: int, node_state: pa.Table, bundles: pa.Table
    ) -> pa.Table:
        """Send each node's vector to its neighbours' shards, with the score threshold its candidates must exceed."""
        nodes = unpack_bundles(node_state, "nodes")
        requests = unpack_bundles(bundles, "wanted")
        edges = self._reverse_edges(shard, node_state)
        reverse = unpack_bundles(edges, "reverse")
        target_shards = np.concatenate([requests["sender"], reverse["to"]])
        ids = np.concatenate([requests["id"], reverse["other"]])
        unique_idx = distinct_pair_indices(target_shards, ids)
        row_idx = np.searchsorted(nodes["ids"], ids[unique_idx])
        columns = dict(
            id=ids[unique_idx],
            vector=nodes["vectors"][row_idx],
            floor=nodes["scores"][row_idx, -1],
        )
        return concat_bundles(
            edges,
            self.shards.send("vector", shard, target_shards[unique_idx], **columns),
        )

    def _compare_neighbours(
        self, shard: int, node_state: pa.Table, bundles: pa.Table
    ) -> pa.Table:
        nodes = unpack_bundles(node_state, "nodes")
        received = unpack_bundles(bundles, "vector")
        ids, unique_idx = np.unique(
            np.concatenate([nodes["ids"], received["id"]]), return_index=True
        )
        vectors = np.concatenate([nodes["vectors"], received["vector"]])[unique_idx]
        thresholds = np.concatenate([nodes["scores"][:, -1], received["floor"]])[
            unique_idx
        ]
        neighbourhoods = np.searchsorted(
            ids, np.column_stack([nodes["ids"], self._both_ways(nodes, bundles)])
        )
        candidates = []
        for start in range(0, len(neighbourhoods), _NODES_PER_PRODUCT):
            batch = neighbourhoods[start : start + _NODES_PER_PRODUCT]
            scores = vectors[batch] @ vectors[batch].transpose(0, 2, 1)
            node_idx, row, column = np.nonzero(scores > thresholds[batch][:, :, None])
            candidates.append(
                (
                    batch[node_idx, row],
                    batch[node_idx, column],
                    scores[node_idx, row, column],
                )
            )
        src_idx, dst_idx, scores = map(np.concatenate, zip(*candidates))
        not_self_loop = src_idx != dst_idx
        return self._propose(
            shard,
            ids,
            src_idx[not_self_loop],
            dst_idx[not_self_loop],
            scores[not_self_loop],
        )

    def _propose(
        self,
        shard: int,
        ids: np.ndarray,
        src_idx: np.ndarray,
        dst_idx: np.ndarray,
        scores: np.ndarray,
    ) -> pa.Table:
        top_idx, _ = top_k_pairs(src_idx, ids[dst_idx], scores, self.degree)
        node_ids = ids[src_idx[top_idx]]
        target_shards = assign_shards(self.shards, node_ids)
        return self.shards.send(
            "proposal",
            shard,
            target_shards,
            id=node_ids,
            other=ids[dst_idx[top_idx]],
            score=scores[top_idx],
        )

    def _both_ways(self, nodes: Columns, bundles: pa.Table) -> np.ndarray:
        """Return each node's neighbours merged with its nearest reverse neighbours."""
        neighbours, _, _ = _merge_edges(
            nodes, unpack_bundles(bundles, "reverse"), self.degree * 3 // 2
        )
        return neighbours

    def _finish(self, shard: int, node_state: pa.Table, bundles: pa.Table) -> pa.Table:
        nodes = unpack_bundles(node_state, "nodes")
        links = np.column_stack([self._both_ways(nodes, bundles), nodes["shortcuts"]])
        return keep(
            "graph", shard, ids=nodes["ids"], vectors=nodes["vectors"], links=links
        )


def _empty_edges(ids: np.ndarray, degree: int) -> tuple[np.ndarray, np.ndarray]:
    """Create empty neighbour lists, where each slot is a self-loop with a score of negative infinity."""
    return np.repeat(ids[:, None], degree, axis=1), np.full(
        (len(ids), degree), -np.inf, np.float32
    )


def _merge_edges(
    nodes: Columns, candidates: Columns, degree: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge existing and candidate edges. Return the top neighbours per node, their scores and the update count."""
    existing = nodes["neighbours"]
    candidate_src_idx = np.searchsorted(nodes["ids"], candidates["id"])
    src_idx = np.concatenate(
        [np.repeat(np.arange(len(existing)), existing.shape[1]), candidate_src_idx]
    )
    dst_ids = np.concatenate([existing.ravel(), candidates["other"]])
    all_scores = np.concatenate([nodes["scores"].ravel(), candidates["score"]])
    top_idx, ranks = top_k_pairs(
        src_idx, dst_ids, all_scores, degree, preferred=existing.size
    )
    neighbours, scores = _empty_edges(nodes["ids"], degree)
    neighbours[src_idx[top_idx], ranks], scores[src_idx[top_idx], ranks] = (
        dst_ids[top_idx],
        all_scores[top_idx],
    )
    return neighbours, scores, int((top_idx >= existing.size).sum())
