"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``.

Documents have no URL, so their source is used as the host and their language as the path.
"""

import os
from datetime import UTC, datetime
from importlib.resources import files
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    get,
    lit,
    regexp_replace,
    regexp_substr,
    row_number,
    sha2,
    size,
    trim,
)

from claimwright.llm import warc
from claimwright.llm.bpe import BytePairCodec
from claimwright.llm.jaccard_join import JaccardJoin
from claimwright.llm.line_dedup import drop_boilerplate_lines
from claimwright.llm.mixing import Curriculum, weight_schedule
from claimwright.llm.neighbours import NeighbourIndex
from claimwright.llm.quality import QualityModel
from claimwright.llm.staging import stage_result
from claimwright.llm.substring_dedup import remove_repeated_passages
from claimwright.llm.tables import read_table
from claimwright.plans.staging import work_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
CAPTURED_AT = datetime(2024, 6, 1, tzinfo=UTC)
# Weights by training position, with integrals of 5, 2 and 1: decreasing, peaking midway and increasing.
SCHEDULE_CYCLE = ({0: 7, 1: 3}, {0: 1, 0.5: 3, 1: 1}, {0: 0.5, 1: 1.5})

# DuckDB equivalent of line_dedup.
LINE_DEDUP_SQL = (
    files(__package__).joinpath("line_dedup.sql").read_text(encoding="utf-8")
)


def standard_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,000-token byte-level tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def standard_schedules(docs: DataFrame) -> DataFrame:
    """Assign ``SCHEDULE_CYCLE`` to the sources round-robin, ordered by name with nulls last.

    The unpartitioned window has one row per source. Schedules are configured per source, so there are few.
    """
    schedule_index = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(SCHEDULE_CYCLE)
    schedules = array(*map(weight_schedule, SCHEDULE_CYCLE))
    return (
        docs.select("source")
        .distinct()
        .withColumn("schedule", get(schedules, schedule_index))
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its near-duplicate group at 80% similarity."""
    return JaccardJoin().groups(read_table(spark, data_dir, "documents"))


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions in a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("size") * size("positions")).alias("taken")
    plan = Curriculum().plan(docs, standard_schedules(docs))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "positions"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that occur in more than 1% of a source's documents, counting duplicate documents once."""
    cleaned = drop_boilerplate_lines(
        read_table(spark, data_dir, "documents"), col("source")
    )
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages, returning each document's removed word count and a digest of the rest."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the labels and return each document's quality score, toxicity score and keep flag."""
    docs = read_table(spark, data_dir, "documents")
    return QualityModel.fit(docs, read_table(spark, data_dir, "labels")).score(
        docs, col("source"), col("lang")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    codec = standard_codec(tokenizer_dir)
    encoded = codec.encode(read_table(spark, data_dir, "documents")).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    return codec.decode(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in a work folder, deduplicating payloads, and read back the record index."""

    def extract_page_id(record_id_column: str) -> Column:
        return regexp_substr(record_id_column, lit(r"-?\d+(?=>$)")).cast("long")

    def write_and_read() -> DataFrame:
        pages = read_table(spark, data_dir, "pages")
        folder = work_folder(spark, "archives")
        captures = pages.withColumnsRenamed(
            {"page_id": "record_no", "url": "uri", "html": "payload"}
        )
        records, chunks = warc.split_payloads(captures)
        warc.ArchiveWriter("pages", CAPTURED_AT).write(records, chunks, folder)
        return warc.record_index(warc.read_chunks(spark, folder)).select(
            extract_page_id("record_id").alias("page_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
            extract_page_id("refers_to").alias("refers_to"),
            "digest_ok",
        )

    return stage_result(spark, write_and_read)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return stage_result(
        spark,
        lambda: NeighbourIndex(embeddings).search(
            embeddings.filter(col("vec_id") % 20 == 0)
        ),
    )
