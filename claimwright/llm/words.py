"""Vectorized tokenization of text batches, and hashing of words and n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The odd multipliers of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_HASH_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts:
    """A batch of tokenized texts, stored as a flat buffer with offsets. Null texts are treated as empty.

    Text ``i`` is ``data[text_bounds[i]:text_bounds[i + 1]]`` and contains the words from ``bounds[i]``
    up to ``bounds[i + 1]``. ``starts`` holds the byte offset of each word, followed by the data length.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray) -> None:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.text_bounds = offsets - offsets[0]

        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        after_delimiter = np.concatenate([[True], ~in_word])
        after_delimiter[self.text_bounds] = True
        self.starts = np.flatnonzero(after_delimiter & np.append(in_word, True))
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts) - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        untrimmed_words = pa.Array.from_buffers(pa.large_string(), len(self), buffers)
        encoded = (
            pc.ascii_rtrim_whitespace(untrimmed_words)
            .view(pa.large_binary())
            .dictionary_encode()
        )
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
            encoded.indices.to_numpy()
        ]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))


def combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Return a 64-bit hash of each ordered pair of unsigned 64-bit values."""
    mixed = left * _HASH_STEP
    mixed += right
    mixed ^= mixed >> 32
    mixed *= _HASH_MIX_MULTIPLIER
    return mixed


def reduce_sliding_windows(
    values: np.ndarray, window_size: int, merge=combine
) -> np.ndarray:
    """Reduce the window starting at each position, by repeated doubling. Windows are truncated at the array's end."""
    merged, current_size = values.copy(), 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        merged[:-step] = merge(merged[:-step], merged[step:])
        current_size += step
    return merged


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive slice lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def sum_per_slice(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each slice of an integer or boolean array. Empty slices sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def distinct_per_slice(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each slice, returning the concatenated values and their new offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], counts_to_offsets(is_first[:-1])[offsets]
