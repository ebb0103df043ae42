"""Jobs that write encrypted or sanitized copies of claims and logs. Keys and secrets are never persisted."""

from pyspark.sql import DataFrame, SparkSession

from claimwright.fields import CLAIM_FIELDS, ROW_KEY
from claimwright.operators import privacy
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.logs import mask_ids
from claimwright.plans.skew import repartition_small_scan
from claimwright.sinks.files import write_table
from claimwright.sources.tables import read_table
from claimwright.storage import qualify_path

ENCRYPTED_CLAIMS = "encrypted_claims"


def run_encryption(
    spark: SparkSession, input_dir: str, output_dir: str, key: bytes
) -> DataFrame:
    """Write clean claims with the patient ID, diagnosis and note encrypted."""
    claims = _clean_claims(spark, input_dir).select(*ROW_KEY, *CLAIM_FIELDS, "note")
    return write_table(
        privacy.encrypt_fields(claims, key), f"{output_dir}/{ENCRYPTED_CLAIMS}"
    )


def run_key_rotation(
    spark: SparkSession, input_dir: str, output_dir: str, key: bytes, new_key: bytes
) -> DataFrame:
    """Re-encrypt claims with a new key and write them to a different output directory.

    The source table is not modified, so an incorrect key or an interrupted run cannot cause data loss.
    """
    source, target = (
        f"{folder}/{ENCRYPTED_CLAIMS}" for folder in (input_dir, output_dir)
    )
    if qualify_path(spark, source) == qualify_path(spark, target):
        raise ValueError("A key rotation needs an output folder other than its input")
    return write_table(
        privacy.rotate_key(spark.read.parquet(source), key, new_key), target
    )


def run_claim_sanitizing(
    spark: SparkSession, input_dir: str, output_dir: str, secret: bytes
) -> DataFrame:
    """Write a staging copy of the clean claims with pseudonymized IDs that still work as join keys."""
    claims = _clean_claims(spark, input_dir)
    return write_table(
        privacy.sanitize_claims(claims, secret), f"{output_dir}/sanitized_claims"
    )


def run_log_sanitizing(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Write a copy of the logs with all claim, patient and provider IDs masked."""
    return write_table(
        mask_ids(read_table(spark, input_dir, "log_records")),
        f"{output_dir}/sanitized_logs",
    )


def _clean_claims(spark: SparkSession, input_dir: str) -> DataFrame:
    return clean_claims(
        repartition_small_scan(read_table(spark, input_dir, "claim_rows"), ROW_KEY)
    )
