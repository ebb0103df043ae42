"""Process a corpus in shards of bounded size, and shuffle NumPy columns between them in bundles.

A Spark row for every window or signature would be several times the size of the text. Instead, all
entries sent from one shard to another are shuffled as a single compressed row, called a bundle.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from claimwright.llm.packing import pack, unpack

BUNDLE_SCHEMA = "shard int, kind string, payload binary"
SHARD_BYTES = 4 << 20
# Per-row overhead on top of the text size, so that the shard count also scales with many tiny texts.
ROW_BYTES = 64
MAX_FAN_OUT = 512

# Numeric columns are NumPy arrays, with one entry per row. Binary columns are Arrow arrays.
Columns = Mapping[str, np.ndarray | pa.BinaryArray]


@dataclass(frozen=True)
class Shards:
    """A sharding scheme whose shard count scales with the data so that each shard fits in one task.

    With more than ``fan_out`` shards, bundles would shrink to single entries. They are then regrouped
    at several levels, as in a tree aggregation, each with a bounded number of destinations.
    """

    count: int
    fan_out: int

    @classmethod
    def holding(cls, total: int, per_shard: int) -> "Shards":
        return cls(max(1, math.ceil(total / per_shard)), MAX_FAN_OUT)

    @classmethod
    def for_texts(cls, docs: DataFrame, shard_bytes: int) -> "Shards":
        size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_BYTES
        return cls.holding(docs.agg(F.sum(size)).first()[0] or 0, shard_bytes)

    def of_row(self, *columns: Column | str) -> Column:
        """Return the ``shard`` column, computed by hashing the given columns."""
        return pmod(xxhash64(*columns), lit(self.count)).cast("int").alias("shard")

    def of_hash(self, hashes: np.ndarray) -> np.ndarray:
        """Map each unsigned 64-bit hash to a shard by range partitioning."""
        return ((hashes >> 32) * self.count >> 32).astype(np.int32)

    def send(
        self,
        kind: str,
        shard: int,
        to: np.ndarray,
        **columns: np.ndarray | pa.BinaryArray
    ) -> pa.Table:
        """Build bundles that route entry ``i`` of the columns from this shard to shard ``to[i]``."""
        return _build_bundles(
            kind,
            shard,
            self._strides()[0],
            {"to": to.astype(np.int32, copy=False), **columns},
        )

    def deliver(self, bundles: DataFrame) -> DataFrame:
        """Route bundles through the remaining shuffle levels until ``shard`` is their destination."""
        for stride in self._strides()[1:]:
            bundles = apply_per_shard(bundles, partial(_regroup, stride))
        return bundles

    def _strides(self) -> list[int]:
        levels = 1
        while self.fan_out**levels < self.count:
            levels += 1
        radix = math.ceil(self.count ** (1 / levels))
        return [radix**power for power in reversed(range(levels))]


def apply_per_shard(
    rows: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str = BUNDLE_SCHEMA,
) -> DataFrame:
    """Call ``func(shard, rows)`` for each value of the ``shard`` column."""
    return rows.groupBy("shard").applyInArrow(
        lambda key, table: func(key[0].as_py(), table), schema
    )


def cogroup_shards(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: StructType | str = BUNDLE_SCHEMA,
) -> DataFrame:
    """Call ``func(shard, left_rows, right_rows)`` for each shard present on either side."""
    # When both sides come from the same table, Spark prunes the right side's columns unless they are re-aliased.
    cogrouped = left.groupBy("shard").cogroup(
        right.toDF(*right.columns).groupBy("shard")
    )
    return cogrouped.applyInArrow(
        lambda key, left_rows, right_rows: func(key[0].as_py(), left_rows, right_rows),
        schema,
    )


def keep(kind: str, shard: int, **arrays: np.ndarray) -> pa.Table:
    """Pack arrays of any shape into a bundle that stays on the same shard."""
    return _rows(kind, [shard], [pack(arrays)])


def filter_by_kind(bundles: pa.Table, kind: str) -> pa.Table:
    """Return the bundles of the given kind without unpacking them."""
    return bundles.filter(pc.equal(bundles["kind"], kind))


def unpack_bundles(bundles: pa.Table, kind: str) -> Columns:
    """Unpack the entries of the given kind, in no guaranteed order. If there are none, every column is empty."""
    unpacked = [
        unpack(payload)
        for payload in filter_by_kind(bundles, kind)["payload"].to_pylist()
    ]
    if not unpacked:
        return defaultdict(lambda: np.empty(0, np.int64))
    return {
        name: (
            pa.concat_arrays if isinstance(first_chunk, pa.Array) else np.concatenate
        )([part[name] for part in unpacked])
        for name, first_chunk in unpacked[0].items()
    }


def concat_bundles(*bundles: pa.Table) -> pa.Table:
    """Concatenate tables of bundles."""
    return pa.concat_tables(bundles, promote_options="default")


def _build_bundles(kind: str, shard: int, stride: int, columns: Columns) -> pa.Table:
    next_hops = (
        columns["to"]
        if stride == 1
        else columns["to"] // stride * stride + shard % stride
    )
    order = np.argsort(
        next_hops.astype(np.min_scalar_type(next_hops.max(initial=0))), kind="stable"
    )
    parts = (
        np.split(order, np.flatnonzero(np.diff(next_hops[order])) + 1)
        if len(order)
        else []
    )
    payloads = [
        pack({name: _take(column, part) for name, column in columns.items()})
        for part in parts
    ]
    return _rows(kind, [int(next_hops[part[0]]) for part in parts], payloads)


def _take(column: np.ndarray | pa.Array, rows: np.ndarray) -> np.ndarray | pa.Array:
    return (
        column.take(rows) if isinstance(column, pa.Array) else column.take(rows, axis=0)
    )


def _regroup(stride: int, shard: int, bundles: pa.Table) -> pa.Table:
    outgoing = []
    for kind in bundles["kind"].unique().to_pylist():
        columns = unpack_bundles(bundles, kind)
        outgoing.append(
            _build_bundles(kind, shard, stride, columns)
            if "to" in columns
            else filter_by_kind(bundles, kind)
        )
    return concat_bundles(*outgoing)


def _rows(kind: str, shards: list[int], payloads: list[bytes]) -> pa.Table:
    kinds = pa.array([kind] * len(shards), pa.string())
    return pa.table(
        {
            "shard": pa.array(shards, pa.int32()),
            "kind": kinds,
            "payload": pa.array(payloads, pa.binary()),
        }
    )
