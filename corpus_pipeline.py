"""Convert raw documents to training tokens: filter, strip boilerplate, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last return the columns of ``documents``.
Other input columns are dropped. See each operator for how it handles nulls, duplicates and empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from claimwright.llm.jaccard_join import JaccardJoin
from claimwright.llm.line_dedup import drop_boilerplate_lines
from claimwright.llm.mixing import Curriculum, add_draw_numbers
from claimwright.llm.quality import QualityModel
from claimwright.llm.queries import standard_codec, standard_schedules
from claimwright.llm.staging import LoopState
from claimwright.llm.tables import prepare_session, read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words, and those that a classifier trained on the labels flags as junk or toxic."""
    model = QualityModel.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return model.filter(
        docs.select(DOCUMENT_COLUMNS), host=col("source"), path=col("lang")
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in more than 1% of a source's documents, and drop documents containing only such lines.

    Duplicates and near-duplicates count once, so their body text is preserved however many copies exist.
    """
    cleaned = drop_boilerplate_lines(docs.select(DOCUMENT_COLUMNS), host=col("source"))
    remaining = cleaned.filter(
        (col("n_dropped") == 0) | (col("n_dropped") < col("n_lines"))
    )
    return remaining.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    prepare_session(spark)
    return JaccardJoin().deduplicate(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Arrange the documents in training order. A document sampled twice appears twice, with the same ID."""
    return (
        Curriculum()
        .arrange(docs.select(DOCUMENT_COLUMNS), standard_schedules(docs))
        .select(DOCUMENT_COLUMNS)
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, draw_no, n_tokens, ids)``. ``draw_no`` is its position in training order."""
    prepare_session(spark)
    encoded = standard_codec().encode(
        add_draw_numbers(docs.select("doc_id", "text")), keep=["doc_id", "draw_no"]
    )
    return encoded.select(
        "doc_id", "draw_no", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("curriculum_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    loop_state = LoopState()
    for _, apply_stage in STAGES:
        docs = loop_state.stage_result(spark, partial(apply_stage, spark, docs, sf_dir))
    return docs
