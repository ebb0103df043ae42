"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006), for one shard of texts.

Sets are bucketed into size bands so that similar sets fall in the same or adjacent bands, and each
set generates signatures for its own band and the next. Within a band, a Jaccard threshold bounds the
Hamming distance between two sets. The shingle domain is split into partitions of three cells each,
and a signature is the hash of a set's shingles in two cells of a partition. A single difference
leaves one of a partition's three signatures unchanged, and there are too many partitions for each to
contain two differences. Similar sets therefore always share a signature.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from claimwright.llm.words import (
    TokenizedTexts,
    counts_to_offsets,
    combine,
    distinct_per_slice,
    reduce_sliding_windows,
    sum_per_slice,
)

CELLS = 3


@dataclass(frozen=True)
class ShingleSets:
    """Flattened sets of shingle hashes, where set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> "ShingleSets":
        """Build each text's distinct word shingles, ASCII-lowercased. A text shorter than a shingle counts as one."""
        words = TokenizedTexts(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingles = reduce_sliding_windows(word_hashes, shingle_words)
        is_valid = words.remaining() >= shingle_words
        for length in range(1, shingle_words):
            starts = words.bounds[:-1][words.counts == length]
            shingles[starts], is_valid[starts] = length, True
            for offset in range(length):
                shingles[starts] = combine(
                    shingles[starts], word_hashes[starts + offset]
                )
        return cls(
            *distinct_per_slice(
                shingles[is_valid], counts_to_offsets(is_valid)[words.bounds]
            )
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)


class Signatures:
    """The signatures of every set for its own band, followed by those of every set for the next band."""

    def __init__(self, sets: ShingleSets, threshold: Fraction) -> None:
        self._set_count = len(sets.sizes)
        upper_bounds = _band_upper_bounds(int(sets.sizes.max(initial=0)), threshold)
        band_index = np.searchsorted(upper_bounds, sets.sizes)
        hashes = []
        partition_counts = []
        max_distances = []
        for upper_bound in (upper_bounds[band_index], upper_bounds[band_index + 1]):
            # Use 1.5x the partitions that the guarantee requires, so that a set can skip its frequent signatures.
            n_partitions = np.where(
                sets.sizes > 0,
                _max_hamming_distance(upper_bound, upper_bound, threshold) * 3 // 4 + 1,
                0,
            )
            max_match_size = np.minimum(
                upper_bound, sets.sizes * threshold.denominator // threshold.numerator
            )
            hashes.append(_sign(sets, upper_bound, n_partitions))
            partition_counts.append(n_partitions)
            max_distances.append(
                _max_hamming_distance(sets.sizes, max_match_size, threshold)
            )
        self.hashes = np.concatenate(hashes)
        self._partition_bounds = counts_to_offsets(np.concatenate(partition_counts))
        self._allowances = np.concatenate(max_distances)

    def rarest_shared(self, frequencies: np.ndarray) -> list[np.ndarray]:
        """Return the signatures that each set needs as join keys, selected by prefix filtering.

        ``frequencies`` is an upper bound on the number of sets in the corpus with each signature. Two similar
        sets only need to match on their rarest shared signature. All rarer signatures of either set must then
        mismatch, which takes one difference for a partition's first signature and another for its last.
        The prefix can therefore end where that would exceed the maximum Hamming distance. This prunes
        the signatures of empty cells and of boilerplate, and leaves most sets with none.
        """
        n_unshared = sum(frequencies[cell::CELLS] == 1 for cell in range(CELLS))
        min_distances = sum_per_slice(
            (n_unshared > 0).astype(np.int8) + (n_unshared == CELLS),
            self._partition_bounds,
        )
        selected = [np.empty(0, np.uint64)] * self._set_count
        for segment in np.flatnonzero(min_distances <= self._allowances):
            span = slice(*self._partition_bounds[segment : segment + 2] * CELLS)
            order = np.lexsort((self.hashes[span], frequencies[span]))
            ranks = np.argsort(order).reshape(-1, CELLS)
            cost = np.zeros(len(order), np.int64)
            cost[ranks.min(axis=1)] = cost[ranks.max(axis=1)] = 1
            prefix = order[
                (np.cumsum(cost) - cost <= self._allowances[segment])
                & (frequencies[span][order] > 1)
            ]
            set_index = segment % self._set_count
            selected[set_index] = np.concatenate(
                [selected[set_index], self.hashes[span][prefix]]
            )
        return selected

    def commonness(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the mean log2 frequency of each set's signatures. Among edited copies, the original scores highest."""
        bounds = self._partition_bounds[: self._set_count + 1] * CELLS
        prefix_sums = np.concatenate(
            [[0], np.cumsum(np.log2(frequencies[: bounds[-1]]))]
        )
        return np.diff(prefix_sums[bounds]) / np.maximum(np.diff(bounds), 1)


def _band_upper_bounds(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return the maximum set size of each band, up to one band past that of the largest set."""
    upper_bounds = [0]
    while len(upper_bounds) < 2 or upper_bounds[-2] < max_size:
        upper_bounds.append(int((upper_bounds[-1] + 1) / threshold))
    return np.array(upper_bounds)


def _max_hamming_distance(
    size: np.ndarray, other_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    ratio = (1 - threshold) / (1 + threshold)
    return (size + other_size) * ratio.numerator // ratio.denominator


def _sign(sets: ShingleSets, band: np.ndarray, n_partitions: np.ndarray) -> np.ndarray:
    """Hash each subset of cells with its band and position. A cell's value is the sum of its shingle hashes."""
    n_cells = n_partitions * CELLS
    offsets = counts_to_offsets(n_cells)
    cell_indices = (sets.hashes >> 33).view(np.int64) * np.repeat(
        n_cells, sets.sizes
    ) >> 31
    cell_sums = np.zeros(offsets[-1], np.uint64)
    np.add.at(
        cell_sums, np.repeat(offsets[:-1], sets.sizes) + cell_indices, sets.hashes
    )
    subset_sums = (
        np.repeat(sum(cell_sums[cell::CELLS] for cell in range(CELLS)), CELLS)
        - cell_sums
    )
    position_keys = np.arange(offsets[-1]) + np.repeat(
        (band << 32) - offsets[:-1], n_cells
    )
    return combine(position_keys.view(np.uint64), subset_sums)
