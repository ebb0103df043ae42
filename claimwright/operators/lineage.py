"""Record-level lineage: the processing outcome of each landed record and the current record for its claim."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from claimwright.fields import LOAD_ORDER, ROW_KEY
from claimwright.functions.identifiers import object_uri
from claimwright.functions.logic import first_matching_label
from claimwright.functions.parsing import normalize_text
from claimwright.operators.cleaning import with_reject_reason
from claimwright.operators.intake import (
    ERROR,
    SKIPPED,
    filter_admitted_files,
    reject_reason,
)
from claimwright.operators.rulebook import STANDARD_RULEBOOK, Rulebook
from claimwright.operators.verdicts import validate_files
from claimwright.plans.skew import last_per_key, lookup_join
from claimwright.plans.staging import materialize


def trace_records(
    files: DataFrame,
    rows: DataFrame,
    today: date,
    rulebook: Rulebook = STANDARD_RULEBOOK,
) -> DataFrame:
    """Return one row per record with its outcome (``fate``), the ``reason`` and its claim's current record.

    The outcome is the first match among the file-level outcomes UNLISTED, SKIPPED, ERROR and QUARANTINED,
    then REJECTED (by cleaning), CURRENT and SUPERSEDED. A claim's current record is the most recently
    loaded one that passed both the file checks and cleaning.
    """
    rows = rulebook.translate(rows)
    verdicts = validate_files(
        filter_admitted_files(files), rows, rulebook.row_rules(today), rulebook.statuses
    )
    failed_check = first_matching_label(
        {name: ~col(f"{name}_valid") for name in ("schema", "quality", "rules")}
    )
    file_outcomes = {
        SKIPPED: reject_reason().isNotNull(),
        ERROR: col("header_fields").isNull(),
        "QUARANTINED": col("failed_check").isNotNull(),
    }
    per_file = files.join(
        verdicts.select("file_id", failed_check.alias("failed_check")),
        "file_id",
        "left",
    ).select(
        "file_id",
        object_uri().alias("source_file"),
        first_matching_label(file_outcomes).alias("file_fate"),
        coalesce(reject_reason(), "failed_check").alias("file_reason"),
    )

    records = with_reject_reason(rows).select(
        *LOAD_ORDER, normalize_text("claim_id").alias("claim_id"), "reason"
    )
    row_outcome = first_matching_label(
        {"UNLISTED": col("source_file").isNull(), "REJECTED": col("reason").isNotNull()}
    )
    outcome = coalesce("file_fate", row_outcome)
    reason = when(outcome == "REJECTED", col("reason")).otherwise(col("file_reason"))
    lineage = materialize(
        lookup_join(records, per_file, ["file_id"]).select(
            *LOAD_ORDER,
            "claim_id",
            "source_file",
            outcome.alias("fate"),
            reason.alias("reason"),
        )
    )

    accepted = lineage.filter(col("fate").isNull()).select("claim_id", *LOAD_ORDER)
    latest = last_per_key(accepted, ["claim_id"], LOAD_ORDER)
    current = latest.select(
        "claim_id", *(col(name).alias(f"current_{name}") for name in ROW_KEY)
    )
    is_current = (col("file_id") == col("current_file_id")) & (
        col("row_no") == col("current_row_no")
    )
    return lookup_join(lineage, current, ["claim_id"]).select(
        *ROW_KEY,
        "claim_id",
        "source_file",
        coalesce(
            "fate", first_matching_label({"CURRENT": is_current}, "SUPERSEDED")
        ).alias("fate"),
        "reason",
        *current.columns[1:],
    )
