"""Remove passages that occur more than once in a corpus, by level-wise doubling.

Every full window starts as a candidate and is represented by a short seed: its minimizer, the n-gram
with the smallest hash. Equal windows have equal seeds, and neighbouring windows mostly share one,
so the first level counts few keys with no false negatives. Only windows that are repeated at one
length are extended to twice that length and counted again, until no candidate is left or the full
length is reached. The texts are shuffled once; the levels exchange only hashes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from claimwright.llm.shards import (
    SHARD_BYTES,
    Shards,
    cogroup_shards,
    keep,
    apply_per_shard,
    unpack_bundles,
    concat_bundles,
)
from claimwright.llm.tally import ShardKeyCounter, aggregate_counts
from claimwright.llm.words import (
    TokenizedTexts,
    combine,
    reduce_sliding_windows,
    sum_per_slice,
)

_RESULT_SCHEMA = """doc_id long, n_words long, n_removed long,
    removed_spans array<struct<first_word long, n_words long>>, text string"""


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 35,
    min_seed_words: int = 8,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove all words in repeated windows, returning ``(doc_id, n_words, n_removed, removed_spans, text)``.

    A window is repeated if the same words occur at any other position, including in the same text.
    All occurrences are removed. Each word is removed with its trailing whitespace; other spacing is preserved.
    Spans use zero-based word offsets. Windows are compared by hashes of at least 64 bits.

    Every input row yields one row, regardless of ``doc_id``; duplicate rows are treated like any other
    repeated text. Null texts stay null, and texts shorter than a window are unchanged. A text of any
    length is processed by a single task. Other columns are ignored, and empty input gives empty output.
    """
    if min(window_words, min_seed_words) < 1:
        raise ValueError("Windows and seeds need at least one word")
    shards = Shards.for_texts(docs, shard_bytes)
    texts = docs.select(
        shards.of_row("doc_id", "text"), col("doc_id").cast("long"), "text"
    )
    deduplicator = _ShardDeduplicator(
        shards, level_lengths(window_words, min_seed_words)
    )

    count_bundles = aggregate_counts(
        shards, apply_per_shard(texts, deduplicator.count_seeds)
    )
    for level in range(1, len(deduplicator.lengths)):
        count_bundles = aggregate_counts(
            shards,
            cogroup_shards(texts, count_bundles, partial(deduplicator.extend, level)),
        )
    return cogroup_shards(texts, count_bundles, deduplicator.cut, _RESULT_SCHEMA)


def level_lengths(window_words: int, min_seed_words: int) -> tuple[int, ...]:
    """Return the length for each level, doubling up to the full window, such as 9, 18 and 35."""
    lengths = [window_words]
    while min_seed_words <= (half := (lengths[0] + 1) // 2) < lengths[0]:
        lengths.insert(0, half)
    return tuple(lengths)


class _ShardWindows:
    """The windows of one shard. A candidate is the position of a full window's first word."""

    def __init__(self, docs: pa.Table, lengths: tuple[int, ...]) -> None:
        # Sort so that positions are stable across levels, regardless of row order after the shuffle.
        self.docs = docs.sort_by("text")
        self.words = TokenizedTexts(self.docs["text"])
        self._lengths = lengths
        self._seed_hashes = reduce_sliding_windows(self.words.hashes(), lengths[0])
        rank_keys = self._seed_hashes >> 32 << 32 | np.arange(
            len(self.words), dtype=np.uint64
        )
        self._seed_of = reduce_sliding_windows(
            rank_keys, lengths[-1] - lengths[0] + 1, np.minimum
        ).astype(np.uint32)

    def report(
        self, shards: Shards, shard: int, level: int, candidates: np.ndarray
    ) -> pa.Table:
        """Emit this level's local window counts, along with a bitmap of the remaining candidates."""
        starts = np.flatnonzero(self._marks(self._representatives(level, candidates)))
        keys, routing_hashes = self._hashes(level, starts)
        candidate_bundle = keep(
            "candidates", shard, marks=np.packbits(self._marks(candidates))
        )
        return concat_bundles(
            ShardKeyCounter(keys).report(shards, shard, routing_hashes),
            candidate_bundle,
        )

    def survivors(self, level: int, count_bundles: pa.Table) -> np.ndarray:
        """Return the candidates whose window at this level occurs more than once."""
        candidates = np.flatnonzero(
            np.unpackbits(unpack_bundles(count_bundles, "candidates")["marks"])
        )
        representatives = self._representatives(level, candidates)
        starts = np.flatnonzero(self._marks(representatives))
        keys, _ = self._hashes(level, starts)
        is_repeated = self._marks(
            starts[ShardKeyCounter(keys).totals(count_bundles) > 1]
        )
        return candidates[is_repeated[representatives]]

    def _representatives(self, level: int, candidates: np.ndarray) -> np.ndarray:
        """Return the start of each candidate's extended seed. Seeds extend right if they fit, otherwise left."""
        offset = self._seed_of[candidates] - candidates
        for shorter, longer in pairwise(self._lengths[: level + 1]):
            offset = np.where(
                offset + longer <= self._lengths[-1],
                offset,
                np.maximum(offset + shorter - longer, 0),
            )
        return candidates + offset

    def _hashes(self, level: int, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seed_length = self._lengths[0]
        length = self._lengths[level]
        keys = self._seed_hashes[starts + (length - seed_length)]
        # Rehash to avoid skew: seeds are selected for small hashes, which would all route to the first shards.
        routing_hashes = combine(keys, length)
        for offset in range(0, length - seed_length, seed_length):
            segment_hashes = self._seed_hashes[starts + offset]
            keys = combine(keys, segment_hashes)
            routing_hashes = combine(segment_hashes, routing_hashes)
        return keys, routing_hashes

    def _marks(self, positions: np.ndarray) -> np.ndarray:
        mask = np.zeros(len(self.words), bool)
        mask[positions] = True
        return mask


@dataclass(frozen=True)
class _ShardDeduplicator:
    """Per-shard task functions for each deduplication step."""

    shards: Shards
    lengths: tuple[int, ...]

    def count_seeds(self, shard: int, docs: pa.Table) -> pa.Table:
        windows = _ShardWindows(docs, self.lengths)
        return windows.report(
            self.shards,
            shard,
            0,
            np.flatnonzero(windows.words.remaining() >= self.lengths[-1]),
        )

    def extend(
        self, level: int, shard: int, docs: pa.Table, count_bundles: pa.Table
    ) -> pa.Table:
        windows = _ShardWindows(docs, self.lengths)
        return windows.report(
            self.shards, shard, level, windows.survivors(level - 1, count_bundles)
        )

    def cut(self, _shard: int, docs: pa.Table, count_bundles: pa.Table) -> pa.Table:
        windows = _ShardWindows(docs, self.lengths)
        repeated_starts = windows.survivors(len(self.lengths) - 1, count_bundles)
        window_words = self.lengths[-1]
        has_gap = np.diff(repeated_starts) > window_words
        span_starts = np.concatenate(
            [repeated_starts[:1], repeated_starts[1:][has_gap]]
        )
        span_ends = (
            np.concatenate([repeated_starts[:-1][has_gap], repeated_starts[-1:]])
            + window_words
        )
        lengths = np.diff(
            np.column_stack([span_starts, span_ends]).ravel(),
            prepend=0,
            append=len(windows.words),
        )
        return _remove_flagged_words(
            windows.docs,
            windows.words,
            np.repeat(np.arange(len(lengths)) % 2 == 1, lengths),
        )


def _remove_flagged_words(
    docs: pa.Table, words: TokenizedTexts, removal_mask: np.ndarray
) -> pa.Table:
    """Remove the words flagged in ``removal_mask`` and build the result rows."""
    n_removed = sum_per_slice(removal_mask, words.bounds)
    texts = docs["text"].cast(pa.binary()).to_pylist()
    spans = [[] for _ in texts]
    for row in np.flatnonzero(n_removed):
        doc_start, doc_end = words.bounds[row : row + 2]
        span_bounds = np.flatnonzero(
            np.diff(removal_mask[doc_start:doc_end], prepend=False, append=False)
        )
        spans[row] = [
            (start, end - start) for start, end in span_bounds.reshape(-1, 2).tolist()
        ]
        byte_offsets = [
            0,
            *(words.starts[doc_start + span_bounds] - words.text_bounds[row]).tolist(),
            len(texts[row]),
        ]
        texts[row] = b"".join(
            texts[row][start:end]
            for start, end in zip(byte_offsets[::2], byte_offsets[1::2])
        )
    span_type = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": n_removed,
            "removed_spans": pa.array(spans, pa.list_(span_type)),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
        }
    )
