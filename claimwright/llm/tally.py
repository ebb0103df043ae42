"""Compute corpus-wide counts for each shard's 64-bit keys.

Each shard pre-aggregates its keys into local counts, so even a hot key covering a third of the
corpus costs one entry per shard. Totals are sent back only for keys that also occur in other shards.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimwright.llm.shards import (
    Shards,
    apply_per_shard,
    unpack_bundles,
    concat_bundles,
)


class ShardKeyCounter:
    """Counts one shard's keys. The task that reads the totals rebuilds the counter from the same keys."""

    def __init__(self, keys: np.ndarray) -> None:
        self._distinct, self._slots, self._counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )

    def report(
        self, shards: Shards, shard: int, routing_hashes: np.ndarray | None = None
    ) -> pa.Table:
        """Build bundles for ``aggregate_counts``. Colliding keys with different ``routing_hashes`` are rarely merged."""
        partition_keys = self._distinct
        if routing_hashes is not None:
            partition_keys = np.empty_like(self._distinct)
            partition_keys[self._slots] = routing_hashes
        slots = np.arange(len(partition_keys), dtype=np.int32)
        senders = np.full_like(slots, shard)
        counts = self._counts.astype(np.int32)
        return shards.send(
            "report",
            shard,
            shards.of_hash(partition_keys),
            key=self._distinct,
            count=counts,
            sender=senders,
            slot=slots,
        )

    def totals(self, count_bundles: pa.Table) -> np.ndarray:
        """Return the corpus-wide count of each key, in input order."""
        global_counts = unpack_bundles(count_bundles, "total")
        counts = self._counts.copy()
        counts[global_counts["slot"]] = global_counts["total"]
        return counts[self._slots]


def aggregate_counts(shards: Shards, reports: DataFrame) -> DataFrame:
    """Sum the local counts by key and send the totals back to the shards. Bundles of other kinds pass through."""

    def sum_counts(shard: int, bundles: pa.Table) -> pa.Table:
        report = unpack_bundles(bundles, "report")
        _, key_indices = np.unique(report["key"], return_inverse=True)
        totals = np.bincount(key_indices, report["count"]).astype(np.int64)[key_indices]
        is_shared = totals > report["count"]
        total_bundles = shards.send(
            "total",
            shard,
            report["sender"][is_shared],
            slot=report["slot"][is_shared],
            total=totals[is_shared],
        )
        return concat_bundles(
            total_bundles, bundles.filter(pc.not_equal(bundles["kind"], "report"))
        )

    return shards.deliver(apply_per_shard(shards.deliver(reports), sum_counts))
