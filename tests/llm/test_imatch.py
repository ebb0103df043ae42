import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from claimwright.llm import imatch
from claimwright.llm.imatch import IMatch, fingerprint_similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)

MATCHER = IMatch(min_idf=1, max_idf=4.5)
BACKGROUND_CORPUS = [f"the {random_text(seed, 200)}" for seed in range(200)]


def fingerprints(spark, texts, ids=None):
    lexicon = MATCHER.lexicon(make_documents_df(spark, BACKGROUND_CORPUS))
    return (
        MATCHER.fingerprints(
            with_conflicting_columns(make_documents_df(spark, texts, ids)), lexicon
        )
        .sort("doc_id")
        .collect()
    )


def similarity_to_first(spark, corpus, texts):
    matcher = IMatch()
    fingerprints_df = matcher.fingerprints(
        make_documents_df(spark, texts),
        matcher.lexicon(make_documents_df(spark, corpus)),
    )
    first, *others = (row.fingerprint for row in sorted(fingerprints_df.collect()))
    similarity_df = spark.createDataFrame(others, "string").select(
        fingerprint_similarity(col("value"), lit(first))
    )
    return [row[0] for row in similarity_df.collect()]


def test_fingerprints_match_iff_terms_in_idf_range_match(spark, monkeypatch):
    doc_freqs = Counter(
        term for text in BACKGROUND_CORPUS for term in set(text.split())
    )
    lexicon = {
        term
        for term, count in doc_freqs.items()
        if 1 <= math.log(len(BACKGROUND_CORPUS) / count) <= 4.5
    }
    base = random_text(1, 200)
    reordered = ", ".join(reversed(base.upper().split()))
    texts = [
        base,
        reordered,
        f"the {base} {base} tpyo",
        random_text(1, 150),
        random_text(2, 200_000),
    ]
    lexicon_terms_per_doc = [
        set(re.findall(r"\w+", text.lower())) & lexicon for text in texts
    ]
    rows = fingerprints(spark, texts)
    assert [row.n_terms for row in rows] == [
        len(terms) for terms in lexicon_terms_per_doc
    ]
    assert [row.fingerprint == rows[0].fingerprint for row in rows] == [
        True,
        True,
        True,
        False,
        False,
    ]
    monkeypatch.setattr(imatch, "MAX_BROADCAST_TERMS", 0)
    assert fingerprints(spark, texts) == rows


def test_similarity_decreases_with_edit_count(spark):
    base = random_text(1, 400)
    rows = fingerprints(
        spark,
        [
            base,
            apply_random_edits(base, 1, 6),
            apply_random_edits(base, 2, 120),
            random_text(999, 400),
        ],
    )
    fingerprints_df = spark.createDataFrame([row.fingerprint for row in rows], "string")
    similarity_df = fingerprints_df.select(
        fingerprint_similarity(fingerprints_df.value, lit(rows[0].fingerprint))
    )
    identical_sim, small_edit_sim, large_edit_sim, unrelated_sim = (
        row[0] for row in similarity_df.collect()
    )
    assert identical_sim == 1 > small_edit_sim > large_edit_sim > 0.05 > unrelated_sim


@pytest.mark.parametrize("edits", [0, 4])
def test_similarity_tracks_edit_size_when_a_third_of_corpus_is_duplicates(spark, edits):
    base = f"the {random_text(500, 200)}"
    corpus = [
        *BACKGROUND_CORPUS,
        *(
            apply_random_edits(base, seed, edits)
            for seed in range(len(BACKGROUND_CORPUS) // 2)
        ),
    ]
    texts = [
        base,
        f"the {random_text(500, 199)} tpyo",
        f"the {random_text(500, 150)} {random_text(1, 50)}",
        BACKGROUND_CORPUS[2],
    ]
    typo_sim, new_suffix_sim, unrelated_sim = similarity_to_first(spark, corpus, texts)
    assert typo_sim > 0.8 > new_suffix_sim > 0.1 > unrelated_sim


def test_falls_back_to_all_terms_when_none_are_in_lexicon(spark):
    texts = [
        random_text(1, 200),
        f"{random_text(1, 199)} tpyo",
        random_text(2, 200),
        "",
    ]
    typo_sim, unrelated_sim, empty_sim = similarity_to_first(spark, texts, texts)
    assert 1 > typo_sim > 0.8 and unrelated_sim < 0.05 and empty_sim == 0


def test_handles_short_texts_nulls_duplicates_and_empty_input(spark):
    rows = fingerprints(
        spark,
        [*EDGE_CASE_TEXTS, "w1 w2", "w1 w2", "w1 w2"],
        [*range(len(EDGE_CASE_TEXTS)), 99, 99, None],
    )
    by_doc_id = {row.doc_id: row.fingerprint for row in rows}
    assert (
        len(rows) == len(by_doc_id)
        and by_doc_id[0] == by_doc_id[1]
        and by_doc_id[99] == by_doc_id[None]
    )
    assert len(set(by_doc_id.values())) == len(by_doc_id) - 2
    empty_df = make_documents_df(spark, [])
    assert MATCHER.fingerprints(empty_df, MATCHER.lexicon(empty_df)).collect() == []
