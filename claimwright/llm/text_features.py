"""Language-independent surface features that distinguish prose from low-quality text."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from claimwright.llm.words import TokenizedTexts, distinct_per_slice, sum_per_slice

# Maps a Unicode general category, or its first letter, to a character class.
_CHARACTER_CLASSES = {
    "Lu": "capitals",
    "L": "letters",
    "M": "letters",
    "N": "digits",
    "P": "punctuation",
    "S": "symbols",
}
_CLASSES = (
    "capitals",
    "letters",
    "digits",
    "punctuation",
    "symbols",
    "spaces_and_controls",
)

FEATURES = (
    *_CLASSES,
    "words_per_character",
    "distinct_words",
    "doubled_words",
    "shortness",
)


def text_features(text: Column) -> Column:
    """Return an array column with a value from 0 to 1 for each of ``FEATURES``, or null for a text without words."""
    return arrow_udf(measure, "array<double>")(text)


def measure(texts: pa.Array) -> pa.Array:
    """Compute feature vectors. Each value is the square root of a ratio, to spread out small but informative ratios."""
    words = TokenizedTexts(texts)
    class_counts = _class_counts(words)
    n_chars = np.maximum(class_counts.sum(axis=1), 1)
    n_words = np.maximum(words.counts, 1)
    hashes = words.hashes()
    equals_next_word = (hashes == np.roll(hashes, -1)) & (words.remaining() > 1)
    ratios = np.column_stack(
        [
            class_counts / n_chars[:, None],
            words.counts / n_chars,
            np.diff(distinct_per_slice(hashes, words.bounds)[1]) / n_words,
            sum_per_slice(equals_next_word, words.bounds) / n_words,
            1 / n_words,
        ]
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(
        offsets, np.sqrt(ratios).ravel(), mask=pa.array(words.counts == 0)
    )


def _class_counts(words: TokenizedTexts) -> np.ndarray:
    counts = np.zeros((len(words.counts), len(_CLASSES)), np.int64)
    for row, (start, end) in enumerate(
        zip(words.text_bounds[:-1], words.text_bounds[1:])
    ):
        utf32_bytes = str(words.data[start:end], "utf-8", "replace").encode("utf-32-le")
        classes = _class_of_code_point().take(
            np.frombuffer(utf32_bytes, np.uint32), mode="clip"
        )
        counts[row] = np.bincount(classes, minlength=len(_CLASSES))
    return counts


@cache
def _class_of_code_point() -> np.ndarray:
    """Build the class lookup table for planes 0 and 1, plus the ideograph U+20000, used for all higher code points."""
    class_index = {
        category: _CLASSES.index(name) for category, name in _CHARACTER_CLASSES.items()
    }
    categories = (
        unicodedata.category(chr(code_point)) for code_point in range(0x20001)
    )
    return np.array(
        [
            class_index.get(name, class_index.get(name[0], len(_CLASSES) - 1))
            for name in categories
        ],
        np.uint8,
    )
