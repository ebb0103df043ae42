"""Toxicity signal for the quality classifier: a weighted vocabulary learned from labelled texts.

Toxic text is structurally similar to good prose, so it is detected by vocabulary, without a predefined word list.
Spark computes document frequencies over the labelled texts and selects words that are significantly
overrepresented in toxic ones. A logistic regression then fits their weights jointly, so a word that merely
co-occurs with an insult, as in duplicates of one toxic text, gets a near-zero weight.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, log, make_valid_utf8, when

from claimwright.llm.staging import stage
from claimwright.llm.words import counts_to_offsets, distinct_per_slice

MAX_WORDS = 4_096

_EDGE_PUNCTUATION_PATTERN = r"^[^\pL\pM\pN]+|[^\pL\pM\pN]+$"
_RIDGE_PENALTY = 0.1
_COORDINATE_DESCENT_ITERATIONS = 40


@dataclass(frozen=True)
class ToxicWords:
    """Bag-of-words toxicity model. A text's log odds are ``bias`` plus the weights of the ``words`` it contains.

    Words are lowercased and stripped of surrounding punctuation before matching. The default model flags nothing.
    """

    words: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    bias: float = -math.inf

    @classmethod
    def fit(cls, examples: DataFrame, max_words: int = MAX_WORDS) -> "ToxicWords":
        """Fit a model of at most ``max_words`` words on a bounded sample of ``(doc_id, text, toxic)``.

        Unlabelled rows are skipped. If the sample is too small for any word to be significant, nothing is flagged.
        """
        examples = examples.dropna(subset="toxic")
        words = _select_toxic_words(examples, max_words)
        if not words:
            return cls()

        def match_words(texts: pa.Array) -> pa.Array:
            return _find_word_indices(words, texts)

        matches = arrow_udf(match_words, "array<int>")(make_valid_utf8("text"))
        sample = (
            examples.select("doc_id", "toxic", matches.alias("found"))
            .toArrow()
            .sort_by("doc_id")
        )
        *weights, bias = _fit_sparse_regression(
            sample["found"].combine_chunks(), sample["toxic"].to_numpy(), len(words)
        )
        return cls(words, tuple(weights), bias)

    def log_odds(self, text: Column) -> Column:
        """Return the toxicity log odds of the full text. Each distinct word counts once; null is treated as empty."""
        if not self.words:
            return lit(self.bias)

        def score_texts(texts: pa.Array) -> pa.Array:
            matches = _find_word_indices(self.words, texts)
            weights = np.take(self.weights, matches.flatten().to_numpy())
            return pa.array(
                self.bias + np.bincount(_parent_indices(matches), weights, len(texts)),
                pa.float64(),
            )

        return arrow_udf(score_texts, "double")(make_valid_utf8(text))


def _select_toxic_words(examples: DataFrame, max_words: int) -> tuple[str, ...]:
    """Select words that occur mostly in toxic texts, at a significance level of 1 / vocabulary size."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, ids_per_doc = _build_vocabularies(batch["text"])
            word_ids, labels = (
                ids_per_doc.flatten().to_numpy(),
                batch["toxic"].to_numpy()[_parent_indices(ids_per_doc)],
            )
            doc_counts, toxic_counts = (
                np.bincount(word_ids, weights, len(words)) for weights in (None, labels)
            )
            yield pa.record_batch(
                {
                    "word": words,
                    "texts": doc_counts,
                    "toxic": toxic_counts.astype(float),
                }
            )

    per_batch = examples.select("text", "toxic").mapInArrow(
        count_doc_frequencies, "word string, texts long, toxic double"
    )
    counts = stage(
        per_batch.groupBy("word").agg(
            F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
        )
    )
    vocab_size, base_rate = counts.agg(
        count("*"), F.sum("toxic") / F.sum("texts")
    ).first()
    if not vocab_size or not 0 < base_rate < 1:
        return ()

    def log_ratio_term(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("texts") * expected_rate))
        ).otherwise(0.0)

    # By the Chernoff bound, a count's p-value is at most exp(-llr), where llr is the log-likelihood ratio.
    toxic_count = col("toxic")
    non_toxic_count = col("texts") - col("toxic")
    llr = log_ratio_term(toxic_count, base_rate) + log_ratio_term(
        non_toxic_count, 1 - base_rate
    )
    significant = counts.filter(
        (toxic_count > col("texts") * max(base_rate, 0.5))
        & (llr > math.log(vocab_size))
    )
    return tuple(
        row.word for row in significant.orderBy(llr.desc(), "word").take(max_words)
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return each distinct token in normalized form, the dictionary index of every token, and per-text offsets."""
    tokens = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    encoded = tokens.flatten().dictionary_encode()
    normalized = pc.utf8_lower(encoded.dictionary)
    has_punct = pc.invert(pc.utf8_is_alnum(normalized))
    normalized = pc.replace_with_mask(
        normalized,
        has_punct,
        pc.replace_substring_regex(
            normalized.filter(has_punct), _EDGE_PUNCTUATION_PATTERN, ""
        ),
    )
    return (
        normalized,
        encoded.indices.to_numpy(),
        counts_to_offsets(tokens.value_lengths().to_numpy()),
    )


def _build_vocabularies(texts: pa.Array) -> tuple[pa.Array, pa.ListArray]:
    """Return the vocabulary of the batch and the distinct word ids in each text."""
    normalized, token_indices, offsets = _dictionary_encode_words(texts)
    encoded = normalized.dictionary_encode()
    return encoded.dictionary, _distinct_lists(
        encoded.indices.to_numpy()[token_indices], offsets
    )


def _find_word_indices(words: tuple[str, ...], texts: pa.Array) -> pa.ListArray:
    """Return, for each text, the distinct indices of the ``words`` it contains."""
    normalized, token_indices, offsets = _dictionary_encode_words(texts)
    word_ids = pc.fill_null(
        pc.index_in(normalized, pa.array(words, normalized.type)), -1
    ).to_numpy()[token_indices]
    in_vocab = word_ids >= 0
    return _distinct_lists(word_ids[in_vocab], counts_to_offsets(in_vocab)[offsets])


def _distinct_lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    values, offsets = distinct_per_slice(values, offsets)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _parent_indices(lists: pa.ListArray) -> np.ndarray:
    return lists.value_parent_indices().to_numpy()


def _fit_sparse_regression(
    matches: pa.ListArray, labels: np.ndarray, n_words: int
) -> list[float]:
    """Fit a ridge logistic regression by coordinate descent. Return the word weights followed by the intercept."""
    word_ids = matches.flatten().to_numpy()
    rows_by_word = _parent_indices(matches)[np.argsort(word_ids, kind="stable")]
    feature_rows = [
        *np.split(
            rows_by_word, np.cumsum(np.bincount(word_ids, minlength=n_words))[:-1]
        ),
        np.arange(len(labels)),
    ]
    weights = np.zeros(len(feature_rows))
    log_odds = np.zeros(len(labels))
    for _ in range(_COORDINATE_DESCENT_ITERATIONS):
        for feature_index, rows in enumerate(feature_rows):
            predicted = (1 + np.tanh(log_odds[rows] / 2)) / 2
            gradient = (labels[rows] - predicted).sum() - _RIDGE_PENALTY * weights[
                feature_index
            ]
            step = min(
                max(gradient / (predicted @ (1 - predicted) + _RIDGE_PENALTY), -1.0),
                1.0,
            )
            weights[feature_index] += step
            log_odds[rows] += step
    return weights.tolist()
