import hashlib
import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from claimwright.llm import queries
from claimwright.llm.bpe import BytePairCodec
from tests.compare import physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

# Synthetic pre-tokenization edge cases: contractions, whitespace variants, special tokens and newer Unicode letters.
FRAGMENTS = [
    *"aZé漢1²'.,!-_ \n\t\r\x0b\x1c\x85\xa0᠎  ​﻿́🙂\U0001e290\U00011f04",
    *["'s", "'ll", "  ", " the", "<|endoftext|>", "<|endof"],
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )


@pytest.fixture(scope="module")
def codec():
    return queries.standard_codec()


def test_encode_matches_reference_tokenizer_and_round_trips(spark, codec, library):
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, random_text(1, 100_000), "x" * 20_000, " " * 20_000]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(4_000)
    ]
    encoded_df = codec.encode(
        with_conflicting_columns(make_documents_df(spark, texts)),
        block_words=500,
        shard_bytes=200_000,
    )
    rows = sorted(
        codec.decode(encoded_df.withColumn("tokens", encoded_df.ids)).collect()
    )
    assert [row.tokens for row in rows] == [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.text for row in rows] == [text or "" for text in texts]


def test_handles_duplicates_null_ids_and_empty_input(spark, codec):
    docs_df = make_documents_df(
        spark, ["a b", "a b", "c", None, None], ids=[1, 1, None, 2, 2]
    )
    rows = codec.decode(codec.encode(docs_df)).collect()
    assert Counter(map(tuple, rows)) == {(1, "a b"): 2, (None, "c"): 1, (2, ""): 2}
    assert codec.decode(codec.encode(make_documents_df(spark, []))).collect() == []


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(1)
    id_lists = [None, [], [None, 64], [50_256, 99_999, 65]]
    id_lists += [rng.choices(range(300), k=rng.randrange(12)) for _ in range(300)]
    # Deliberately invalid UTF-8: surrogates, overlong encodings, out-of-range code points and truncated sequences.
    byte_ids = [library.token_to_id(character) for character in "aÀÃàíðôõ¡¿ĢĲ"]
    id_lists += [rng.choices(byte_ids, k=6) for _ in range(2_000)]
    encoded_df = spark.createDataFrame(
        [(ids, "old") for ids in id_lists], "ids array<int>, text string"
    )
    expected = [
        library.decode(
            [i for i in ids or [] if i is not None], skip_special_tokens=False
        )
        for ids in id_lists
    ]
    assert [row.text for row in codec.decode(encoded_df).collect()] == expected


def test_rejects_tokenizer_without_byte_level_pre_tokenization():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_query_matches_reference_tokenizer_and_scans_input_once(
    spark, sample_dir, library
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc in read_table_rows(sample_dir, "documents"):
        ids = library.encode(doc["text"], add_special_tokens=False).ids
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256_hex(",".join(map(str, ids))),
                sha256_hex(doc["text"]),
            )
        )
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert sorted(map(tuple, result_df.collect())) == sorted(expected)
    assert (
        physical_plan(result_df).split("\n+- == Initial Plan ==")[0].count("FileScan")
        == 1
    )
