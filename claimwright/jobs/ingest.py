"""Validated ingestion: filter and validate files, quarantine failures and curate the files that pass."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from claimwright.context import RunContext
from claimwright.functions.logic import first_matching_label
from claimwright.jobs.etl import write_claims, write_summaries
from claimwright.jobs.outputs import (
    QUARANTINE,
    QUARANTINED_FILES,
    REPORTS,
    record_events,
)
from claimwright.operators import events
from claimwright.operators.curation import curate_claims
from claimwright.operators.intake import (
    ERROR,
    SKIPPED,
    filter_admitted_files,
    reject_reason,
    filter_oversized_file_rows,
    filter_rows_by_files,
)
from claimwright.operators.lineage import trace_records
from claimwright.operators.reports import build_file_reports
from claimwright.operators.rulebook import STANDARD_RULEBOOK, Rulebook
from claimwright.operators.runs import SUCCEEDED
from claimwright.operators.verdicts import count_business_rule_violations
from claimwright.plans.skew import lookup_join
from claimwright.plans.staging import materialize, run_together
from claimwright.sinks.files import write_json, write_table
from claimwright.sources.tables import read_table

QUARANTINED = "QUARANTINED"
PARTIAL = "PARTIAL"
LOADED = "LOADED"


@dataclass(frozen=True)
class Gate:
    """Quality gate results: each file's ``outcome`` and, if validated, its ``report_key`` and record counts."""

    files: DataFrame
    reports: DataFrame
    context: RunContext
    rulebook: Rulebook

    @classmethod
    def decide(
        cls,
        files: DataFrame,
        reports: DataFrame,
        context: RunContext,
        rulebook: Rulebook,
        allow_partial: bool = False,
    ) -> "Gate":
        """Assign an outcome to every file, using the stored reports for admitted, readable files.

        With ``allow_partial``, a file that fails only the schema check is PARTIAL rather than QUARANTINED.
        """
        results = col("validation_results")
        file_results = reports.select(
            "file_id",
            "report_key",
            "validation_results.is_valid",
            "validation_results.summary.total_records",
            "validation_results.summary.error_records",
            (
                results["data_quality"]["is_valid"]
                & results["business_rules"]["is_valid"]
            ).alias("records_valid"),
        )
        outcome_conditions = {
            SKIPPED: reject_reason().isNotNull(),
            ERROR: col("header_fields").isNull(),
            LOADED: col("is_valid"),
            PARTIAL: col("records_valid") & lit(allow_partial),
        }
        outcome = first_matching_label(outcome_conditions, QUARANTINED)
        files_with_outcome = files.join(file_results, "file_id", "left").withColumn(
            "outcome", outcome
        )
        return cls(materialize(files_with_outcome), reports, context, rulebook)

    def with_outcome(self, *outcomes: str) -> DataFrame:
        return self.files.filter(col("outcome").isin(*outcomes))

    def curated(self, rows: DataFrame) -> DataFrame:
        """Return curated claims from the files that passed validation."""
        loaded_files = self.with_outcome(LOADED)
        normalized = self.rulebook.translate(filter_rows_by_files(rows, loaded_files))
        return curate_claims(
            normalized,
            loaded_files,
            self.context,
            sized_by=filter_oversized_file_rows(rows, loaded_files),
        )

    def events(self) -> DataFrame:
        """Build a validation event per admitted file and a status update per fully or partially loaded file."""
        now = lit(self.context.as_of)
        environment = self.context.environment
        return events.file_outcomes(
            self.reports, self.with_outcome(ERROR), self.context
        ).unionByName(
            events.status_updates(
                self.with_outcome(LOADED, PARTIAL),
                SUCCEEDED,
                ["file_id"],
                now,
                environment,
            )
        )


def loaded_totals(claims: DataFrame) -> DataFrame:
    """Return the record count and total amount per file in a claims table."""
    return claims.groupBy("file_id").agg(
        count("*").alias("loaded_records"), F.sum("amount").alias("loaded_amount")
    )


def run_validated_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    context: RunContext,
    rulebook: Rulebook = STANDARD_RULEBOOK,
) -> DataFrame:
    """Load files that pass validation, quarantine those that fail, and record every file's outcome and totals."""
    files = read_table(spark, input_dir, "claim_files")
    rows = read_table(spark, input_dir, "claim_rows")
    violation_counts = materialize(
        count_business_rule_violations(
            rulebook.translate_nulls(rows), rulebook.statuses
        )
    )
    reports = build_file_reports(
        filter_admitted_files(files), rows, context, rulebook, violation_counts
    )
    gate = Gate.decide(
        files, write_json(reports, f"{output_dir}/{REPORTS}"), context, rulebook
    )

    quarantined_files = gate.with_outcome(QUARANTINED).select(
        *files.columns, "error_records", "report_key"
    )
    quarantined_rows = lookup_join(
        rows, quarantined_files.select("file_id", "report_key"), ["file_id"], "inner"
    )
    claims, quarantine = run_together(
        spark,
        lambda: write_claims(gate.curated(rows), output_dir),
        partial(write_table, quarantined_rows, f"{output_dir}/{QUARANTINE}"),
    )
    ingest_outcomes = (
        gate.files.select("file_id", "outcome")
        .join(
            violation_counts.select(
                "file_id", col("total_records").alias("input_records")
            ),
            "file_id",
            "left",
        )
        .join(
            quarantine.groupBy("file_id").agg(count("*").alias("quarantined_records")),
            "file_id",
            "left",
        )
        .join(loaded_totals(claims), "file_id", "left")
        .fillna(0)
    )
    stored_outcomes, *_ = run_together(
        spark,
        partial(write_table, ingest_outcomes, f"{output_dir}/ingest_outcomes"),
        partial(write_table, quarantined_files, f"{output_dir}/{QUARANTINED_FILES}"),
        partial(write_summaries, claims, output_dir),
        partial(record_events, output_dir, gate.events()),
    )
    return stored_outcomes


def run_claim_lineage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    context: RunContext,
    rulebook: Rulebook = STANDARD_RULEBOOK,
) -> DataFrame:
    """Trace each raw record's lineage through validated ingestion, and count records by file and outcome."""
    files = read_table(spark, input_dir, "claim_files")
    rows = read_table(spark, input_dir, "claim_rows")
    lineage = write_table(
        trace_records(files, rows, context.today, rulebook), f"{output_dir}/lineage"
    )
    write_table(
        lineage.groupBy("file_id", "fate").agg(count("*").alias("records")),
        f"{output_dir}/lineage_counts",
    )
    return lineage
