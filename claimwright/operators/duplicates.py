"""Detect duplicate claims and duplicate billing of services."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, xxhash64

from claimwright.fields import LOAD_ORDER
from claimwright.functions.logic import first_matching_label
from claimwright.functions.parsing import TOTAL_TYPE, normalize_id
from claimwright.operators.versions import get_first_versions
from claimwright.plans.skew import first_per_key, lookup_join
from claimwright.plans.staging import materialize

SERVICE_KEY = ("patient_id", "provider_id", "service_date", "procedure_code")

# Differences in these fields classify a duplicate claim as a conflict or an update.
FIELDS_BY_DUPLICATE_TYPE = {
    "conflict": ("patient_id", "provider_id", "service_date"),
    "update": ("diagnosis_code", "procedure_code", "amount", "status"),
}


def cross_file_duplicates(claims: DataFrame) -> DataFrame:
    """Find claim ids that occur in multiple files and classify each as a copy, an update or a conflict."""

    def values_differ(fields: tuple[str, ...]) -> Column:
        # Compare 64-bit hashes of the values. Hashing skips nulls, so include a null flag per field.
        row_hash = xxhash64(*fields, *map(isnull, fields))
        return F.min(row_hash) != F.max(row_hash)

    per_claim = claims.groupBy("claim_id").agg(
        count_distinct("file_id").alias("file_count"),
        count("*").alias("records"),
        first_matching_label(
            {
                kind: values_differ(fields)
                for kind, fields in FIELDS_BY_DUPLICATE_TYPE.items()
            },
            "copy",
        ).alias("kind"),
        (F.sum("amount") - F.max("amount")).cast(TOTAL_TYPE).alias("excess_amount"),
    )
    return per_claim.filter(col("file_count") > 1)


def duplicate_billing_suspects(claims: DataFrame) -> DataFrame:
    """Find claims that rebill a service under a new id without being marked as corrections."""
    first_versions = get_first_versions(
        claims, *SERVICE_KEY, "amount", "replaces_claim_id"
    )
    candidates = materialize(
        first_versions.filter(
            (col("procedure_code") != "") & normalize_id("replaces_claim_id").isNull()
        ).select(*SERVICE_KEY, *LOAD_ORDER, "claim_id", "amount")
    )
    originals = (
        first_per_key(candidates, SERVICE_KEY, LOAD_ORDER, group_size=count("*"))
        .filter(col("group_size") > 1)
        .drop(*LOAD_ORDER)
        .withColumnsRenamed(
            {"claim_id": "original_claim_id", "amount": "original_amount"}
        )
    )
    duplicates = lookup_join(candidates, originals, SERVICE_KEY, "inner").filter(
        col("claim_id") != col("original_claim_id")
    )
    same_amount = col("amount") == col("original_amount")
    return duplicates.select(
        "claim_id",
        "provider_id",
        "original_claim_id",
        "amount",
        same_amount.alias("same_amount"),
        "group_size",
    )
