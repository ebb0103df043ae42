"""Shared helpers for building and searching a nearest-neighbour graph."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall

from claimwright.llm.shards import Shards
from claimwright.llm.words import combine


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, vector)`` in double precision for rows with a finite, non-zero ``embedding``.

    Rows with a null id are dropped. Duplicate ids are resolved by keeping the greatest vector.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    valid_df = df.filter(is_valid & col("vec_id").isNotNull())
    return valid_df.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Return a matrix with one row per vector, truncated or zero-padded to ``dimensions``.

    Neither truncation nor padding changes the dot product with a vector of that length.
    """
    vectors = pc.list_slice(vectors, 0, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[
        np.arange(dimensions) < pc.list_value_length(vectors).to_numpy()[:, None]
    ] = pc.list_flatten(vectors)
    return matrix


def assign_shards(shards: Shards, ids: np.ndarray) -> np.ndarray:
    """Return the shard of each node, based on the hash of its id."""
    return shards.of_hash(combine(ids.view(np.uint64), 0))


def distinct_pair_indices(
    groups: np.ndarray, ids: np.ndarray, preferred: int = 0
) -> np.ndarray:
    """Return one index per distinct (group, id) pair, chosen from the first ``preferred`` entries where possible.

    Groups must be small integers: each key packs the group into its high bits and a truncated id hash below it.
    """
    hash_bits = 63 - int(groups.max(initial=0)).bit_length()
    keys = (
        groups.astype(np.uint64) << hash_bits
        | combine(ids.view(np.uint64), 1) >> 64 - hash_bits
    ) << 1
    keys[preferred:] |= 1
    order = np.argsort(keys)
    keys = keys[order] >> 1
    return np.concatenate([order[:1], order[1:][keys[1:] != keys[:-1]]])


def top_k_pairs(
    groups: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
    limit: int,
    preferred: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of the ``limit`` highest-scoring distinct entries per group."""
    distinct = distinct_pair_indices(groups, ids, preferred)
    # Float bit patterns sort in numeric order once the non-sign bits of negative values are flipped.
    bits = scores[distinct].astype(np.float32).view(np.int32)
    ordered = distinct[
        np.argsort(
            (groups[distinct].astype(np.int64) << 33)
            - (bits ^ (bits >> 31 & 0x7FFFFFFF))
        )
    ]
    counts = np.bincount(groups[ordered])
    ranks = np.arange(len(ordered)) - np.repeat(np.cumsum(counts) - counts, counts)
    return ordered[ranks < limit], ranks[ranks < limit]
