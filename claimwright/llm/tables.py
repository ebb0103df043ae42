"""The corpus tables, each stored as ``<folder>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.session import add_package_to_worker_path
from claimwright.sources.tables import table_path

# Narrower stored types, such as single-precision vectors, are widened on read.
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_session(spark: SparkSession) -> None:
    """Configure a session for the corpus operators, whose tasks import this package.

    Rows containing full texts are wide, so use a small Arrow batch size
    unless the session already sets one.
    """
    add_package_to_worker_path(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Prepare the session, and read a table with its declared schema."""
    prepare_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
