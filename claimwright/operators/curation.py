"""End-to-end transformation of raw records into the curated claims table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_overlap, coalesce, col, lit, when

from claimwright.context import RunContext
from claimwright.fields import CLAIM_FIELDS, ROW_KEY
from claimwright.functions.identifiers import job_id, object_uri
from claimwright.operators import totals
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.enrichment import DERIVED_COLUMNS, enrich_claims
from claimwright.operators.headers import (
    MISSING_FIELDS,
    is_field_missing,
    mark_missing_fields,
)

# Lineage metadata added to every curated row.
ETL_VERSION = "1.0"
DATA_SOURCE = "healthcare_claims"

# Patient risk is scored only when the input has all of these fields.
RISK_FIELDS = ("patient_id", "amount", "diagnosis_code")

CURATED_COLUMNS = {
    "file_id": "bigint",
    "row_no": "bigint",
    "claim_id": "string",
    "patient_id": "string",
    "provider_id": "string",
    "service_date": "date",
    "diagnosis_code": "string",
    "procedure_code": "string",
    "amount": "decimal(10,2)",
    "status": "string",
    "payer_code": "string",
    "replaces_claim_id": "string",
    "note": "string",
    "processed_date": "timestamp",
    "job_run_id": "string",
    "source_file": "string",
    "service_year": "int",
    "service_month": "int",
    "service_quarter": "int",
    "days_since_service": "int",
    "diagnosis_category": "string",
    "amount_category": "string",
    "provider_total_amount": "decimal(20,2)",
    "provider_claim_count": "bigint",
    "provider_avg_amount": "double",
    "is_summary": "boolean",
    "patient_total_claims": "bigint",
    "patient_total_amount": "decimal(20,2)",
    "risk_score": "string",
    "etl_version": "string",
    "data_source": "string",
}
CURATED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CURATED_COLUMNS.items()
)


def curate_claims(
    raw: DataFrame,
    files: DataFrame,
    context: RunContext,
    sized_by: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Clean, enrich and risk-score records from multiple files, and add lineage columns.

    Provider and patient totals are computed per file. Steps whose input columns are absent from
    ``raw`` are skipped. Non-standard columns pass through, except for ``loaded_at``.

    Rows are counted first to detect files that are too large for one task. If the candidate files are
    known, pass only their rows as ``sized_by``. If the row count is known, pass its
    ``window_partitions`` result as ``partitions``.
    """
    aggs_by_key, metric_cols = {}, {}
    if {"provider_id", "amount"} <= set(raw.columns):
        aggs_by_key["provider_id"] = totals.provider_aggregates()
        metric_cols["provider_avg_amount"] = totals.provider_avg_amount()
    if set(RISK_FIELDS) <= set(raw.columns):
        aggs_by_key["patient_id"] = totals.patient_aggregates()
        metric_cols["risk_score"] = totals.patient_risk()

    file_lineage = files.select(
        "file_id",
        object_uri().alias("source_file"),
        file_run_id(context).alias("_run_id"),
    )
    with_totals = totals.add_scoped_aggregates(
        clean_claims(raw),
        ["file_id"],
        aggs_by_key,
        sized_by=raw if sized_by is None else sized_by,
        then=lambda df: df.join(file_lineage, "file_id", "left"),
        partitions=partitions,
    )
    curated = enrich_claims(with_totals, context.today).withColumns(
        {
            **metric_cols,
            "processed_date": lit(context.as_of),
            # Hashing is expensive, so compute the id per row only for files missing from ``files``.
            "job_run_id": coalesce("_run_id", file_run_id(context)),
            "is_summary": lit(False),
            "etl_version": lit(ETL_VERSION),
            "data_source": lit(DATA_SOURCE),
        }
    )
    extra_cols = [
        name for name in raw.columns if name not in (*CURATED_COLUMNS, "loaded_at")
    ]
    available_cols = set(curated.columns)
    return curated.select(
        *(name for name in CURATED_COLUMNS if name in available_cols), *extra_cols
    )


def file_run_id(context: RunContext) -> Column:
    """Return the display id of the run that curates a row's ``file_id``."""
    return job_id(lit(context.as_of), col("file_id"))


def curate_partial_claims(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Curate files that lack required fields, setting columns that depend on those fields to null.

    ``layout`` is "flat" for a file without service dates, which cannot be partitioned by month.
    """
    partial = mark_missing_fields(
        raw.select(*ROW_KEY, *CLAIM_FIELDS), files, how="inner"
    )
    nullified = partial.withColumns(
        {name: _null_if_fields_missing(col(name), name) for name in CLAIM_FIELDS}
    )
    with_totals = totals.add_scoped_aggregates(
        clean_claims(nullified),
        ["file_id"],
        {"patient_id": totals.patient_aggregates()},
        sized_by=raw,
    )
    derived_cols = {
        name: _null_if_fields_missing(derive(col(source)), source)
        for name, (source, derive) in DERIVED_COLUMNS.items()
    }
    derived_cols["risk_score"] = _null_if_fields_missing(
        totals.patient_risk(), *RISK_FIELDS
    )
    derived_cols["layout"] = when(is_field_missing("service_date"), "flat").otherwise(
        "partitioned"
    )
    return with_totals.withColumns(derived_cols).drop(
        MISSING_FIELDS, *totals.patient_aggregates()
    )


def _null_if_fields_missing(value: Column, *fields: str) -> Column:
    return when(~arrays_overlap(MISSING_FIELDS, lit(list(fields))), value)
