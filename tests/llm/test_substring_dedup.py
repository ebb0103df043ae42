import hashlib
from collections import Counter

import pytest

from claimwright.llm import queries, shards
from claimwright.llm.substring_dedup import level_lengths, remove_repeated_passages
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(texts, window):
    tokenized = [split_words(text) for text in texts]
    doc_ngrams = [
        [tuple(words[pos : pos + window]) for pos in range(len(words) - window + 1)]
        for words in tokenized
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(tokenized, doc_ngrams):
        duplicate_positions = {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return deduplicated


def assert_matches_brute_force(spark, texts, window, **options):
    docs_df = with_conflicting_columns(make_documents_df(spark, texts))
    rows = sorted(remove_repeated_passages(docs_df, window, **options).collect())
    assert [split_words(row.text) for row in rows] == brute_force_dedup(texts, window)
    for row, text in zip(rows, texts):
        removed_positions = {
            span.first_word + offset
            for span in row.removed_spans
            for offset in range(span.n_words)
        }
        assert [
            word
            for pos, word in enumerate(split_words(text))
            if pos not in removed_positions
        ] == split_words(row.text)
        assert (row.n_words, row.n_removed) == (
            len(split_words(text)),
            len(removed_positions),
        )
        assert removed_positions or row.text == text


def test_level_lengths_double_up_to_window_size():
    assert level_lengths(35, 8) == (9, 18, 35)
    assert level_lengths(8, 1) == (1, 2, 4, 8)
    assert level_lengths(3, 8) == (3,)


def test_removes_only_duplicate_passages_of_at_least_window_size(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 35,
        "again " * 36,
        random_text(1, 60),
        random_text(1, 60),
        random_text(2, 200_000),
    ]
    for length in (17, 34, 35, 36, 80):
        passage = random_text(length, length)
        texts += [
            f"{random_text(length + 100, 50)} {passage}",
            f"{passage.replace(' ', chr(10))}\t{random_text(length + 200, 9)}",
        ]
    texts.append(f"{random_text(3, 40)} between {random_text(3, 40)}")
    assert_matches_brute_force(spark, texts, 35, shard_bytes=100_000)


@pytest.mark.parametrize("window, seed_words", [(1, 1), (7, 1), (12, 3), (35, 8)])
def test_removes_dense_duplicates_across_many_shards(
    spark, monkeypatch, window, seed_words
):
    monkeypatch.setattr(shards, "MAX_FAN_OUT", 4)
    texts = [random_text(seed, 5 * seed, vocabulary=2 + seed % 3) for seed in range(30)]
    texts += [apply_random_edits(random_text(99, 300), seed, 8) for seed in range(6)]
    assert_matches_brute_force(
        spark, texts, window, min_seed_words=seed_words, shard_bytes=1_500
    )


def test_windows_do_not_cross_document_boundaries(spark):
    assert_matches_brute_force(spark, ["a b", "c d", "x a b c d y"], 4)


def test_preserves_whitespace_outside_removed_spans(spark):
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, [" one\n\ntwo a b c\tthree  four\n", "a b c"]), 3
    )
    assert [row.text for row in sorted(deduplicated_df.collect())] == [
        " one\n\ntwo three  four\n",
        "",
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs_df = make_documents_df(spark, ["a b c", "a b c", "d e f"], ids=[1, 1, None])
    rows = remove_repeated_passages(docs_df, 3).select("doc_id", "text").collect()
    assert Counter(map(tuple, rows)) == {(1, ""): 2, (None, "d e f"): 1}
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force_and_scans_documents_once(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    expected_words = brute_force_dedup([doc["text"] for doc in docs], 35)
    result_df = queries.substring_dedup(spark, sample_dir)
    digests = {row.doc_id: row.kept_sha256 for row in result_df.collect()}
    assert digests == {
        doc["doc_id"]: hashlib.sha256(b" ".join(words)).hexdigest()
        for doc, words in zip(docs, expected_words)
    }
    assert (
        physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan") == 1
    )
