"""Provider, patient and data privacy queries."""

import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, lit, replace

from claimwright.context import RunContext
from claimwright.fields import ROW_KEY
from claimwright.functions.crypto import AES_KEY_BYTES
from claimwright.jobs import maintenance, privacy
from claimwright.jobs.warehouse import run_provider_load
from claimwright.operators import patients, providers
from claimwright.operators.privacy import SENSITIVE_FIELDS, decrypt_fields
from claimwright.plans.staging import work_folder
from claimwright.queries.common import DEFAULT_CONTEXT, DEFAULT_CUTOVER, read_claims
from claimwright.sources.tables import read_table


def provider_history(
    spark: SparkSession, data_dir: str, cutover: datetime = DEFAULT_CUTOVER
) -> DataFrame:
    """Build and return the provider history table in two loads, split at the cutover."""
    output_dir = work_folder(spark, "provider-history")
    run_provider_load(spark, data_dir, output_dir, before=cutover)
    return run_provider_load(spark, data_dir, output_dir, since=cutover)


def specialty_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly claims by provider specialty and network status as of the service date."""
    history = providers.build_provider_history(
        read_table(spark, data_dir, "provider_feed")
    )
    return providers.specialty_monthly_summary(read_claims(spark, data_dir), history)


def claim_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claims whose patient is unknown or had no coverage on the service date."""
    return patients.find_uncovered_claims(
        read_claims(spark, data_dir), read_table(spark, data_dir, "patient_feed")
    )


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each patient ID to a person, with that person's claim totals and risk tier."""
    return patients.score_person_risk(
        read_table(spark, data_dir, "patient_feed"), read_claims(spark, data_dir)
    )


def encrypt_claim_fields(
    spark: SparkSession,
    data_dir: str,
    key: bytes | None = None,
    new_key: bytes | None = None,
) -> DataFrame:
    """Write encrypted claims, rotate the key and return the decrypted fields. Omitted keys are randomly generated."""
    key, new_key = (
        supplied_key or secrets.token_bytes(AES_KEY_BYTES)
        for supplied_key in (key, new_key)
    )
    encrypted_dir = work_folder(spark, "encrypted")
    rotated_dir = work_folder(spark, "rotated")
    privacy.run_encryption(spark, data_dir, encrypted_dir, key)
    rotated = privacy.run_key_rotation(spark, encrypted_dir, rotated_dir, key, new_key)
    # Strip the line breaks that Spark inserts into long Base64 strings.
    with_ciphertext = rotated.withColumn(
        "patient_id_cipher", replace(base64("patient_id"), lit("\r\n"))
    )
    return decrypt_fields(with_ciphertext, new_key).select(
        *ROW_KEY, *SENSITIVE_FIELDS, "patient_id_cipher"
    )


def sanitize_claims(spark: SparkSession, data_dir: str, secret: bytes) -> DataFrame:
    """Write and return a copy of the claims with IDs tokenized using ``secret``."""
    return privacy.run_claim_sanitizing(
        spark, data_dir, work_folder(spark, "sanitized-claims"), secret
    )


def sanitize_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a copy of the logs with claim, patient and provider IDs masked."""
    return privacy.run_log_sanitizing(
        spark, data_dir, work_folder(spark, "sanitized-logs")
    )


def erase_patient_claims(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Write the claims, apply erasure requests and return deleted and retained counts per month."""
    output_dir = work_folder(spark, "erasure")
    table = maintenance.append_clean_claims(
        read_table(spark, data_dir, "claim_rows"), output_dir
    )
    patient_feed = read_table(spark, data_dir, "patient_feed")
    return maintenance.erase_patients(
        table, patient_feed, f"{output_dir}/erasure_audit", context
    )
