"""Shared defaults and input readers for the queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimwright.context import RunContext
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.enrichment import classify_claims
from claimwright.operators.versions import get_latest_versions
from claimwright.sources.tables import read_table

# Default as-of time for reporting.
DEFAULT_CONTEXT = RunContext(as_of=datetime(2024, 6, 1, tzinfo=UTC))

# Cutoff for the first batch in two-step loads. Models train on services before this date.
DEFAULT_CUTOVER = datetime(2024, 3, 1, tzinfo=UTC)


def read_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all cleaned claim rows with their categories. Spark prunes any unused columns."""
    return classify_claims(clean_claims(read_table(spark, data_dir, "claim_rows")))


def read_current_claims(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    """Read the given fields of each claim's latest version, with the categories derived from them."""
    return classify_claims(
        get_latest_versions(
            clean_claims(read_table(spark, data_dir, "claim_rows")), *fields
        )
    )


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the file listing and the raw records."""
    return read_table(spark, data_dir, "claim_files"), read_table(
        spark, data_dir, "claim_rows"
    )
