"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    " two  words\n",
    "Ünï cödé no-break wide\x85next \x1c 漢字 🙂",
    "nul\x00byte and \\ backslash",
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = """shard kind payload digest node component component_id n_words size position block word ids
    site line key page count copies family host path keep quality score target epoch terms fingerprint""".split()


def random_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{seed}x{i}"] * rng.randrange(2)
    return " ".join(words)


def make_near_duplicates(text: str, count: int) -> list[str]:
    """Return distinct variants of the text, each with one word replaced and line breaks preserved."""
    matches = random.Random(count).choices(list(re.finditer(r"\S+", text)), k=count)
    return [
        f"{text[: match.start()]}e{i}{text[match.end() :]}"
        for i, match in enumerate(matches)
    ]


def make_documents_df(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
