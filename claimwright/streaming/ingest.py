"""Streaming ingestion jobs that curate claim files as they arrive."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.streaming import DataStreamWriter

from claimwright.fields import OBJECT_KEY, SERVICE_MONTH
from claimwright.jobs.ingest import QUARANTINED, Gate, loaded_totals
from claimwright.jobs.outputs import CLAIMS, EVENTS, QUARANTINE, REPORTS
from claimwright.jobs.resumable import FileBatchTable
from claimwright.operators.curation import CURATED_SCHEMA, curate_claims
from claimwright.operators.intake import (
    ERROR,
    filter_admitted_files,
    reject_reason,
    filter_rows_by_files,
    with_landed_record_count,
)
from claimwright.operators.reports import build_file_reports
from claimwright.operators.rulebook import STANDARD_RULEBOOK, Rulebook
from claimwright.plans.staging import materialize, run_together, union_all, work_folder
from claimwright.sinks.files import (
    BATCH_ID,
    read_table_or_empty,
    write_batch,
    write_json,
)
from claimwright.sinks.keyed import KeyedTable
from claimwright.sources.uploads import open_uploads
from claimwright.streaming.base import StreamJob


@dataclass
class ClaimsIngest(StreamJob):
    """Curate each admitted file in a stream of arrivals, without validation, and append its claims.

    Records may land before their file is listed, or long after. A file is reprocessed whenever its record
    count grows, so its totals always cover every landed record. The record stream only identifies which
    files to check; ``read_rows`` is called for every batch and returns all records landed so far.
    """

    inputs = ("claim_files", "claim_rows")

    read_rows: Callable[[], DataFrame]

    @cached_property
    def files(self) -> KeyedTable:
        """Table of admitted files, with each file's record count when it was last curated."""
        schema = "file_id bigint, bucket_name string, object_key string, records bigint"
        return self._table("admitted_files", schema, ["file_id"])

    @cached_property
    def claims(self) -> FileBatchTable:
        return FileBatchTable(
            self.spark, f"{self.output_dir}/{CLAIMS}", CURATED_SCHEMA, SERVICE_MONTH
        )

    def writers(
        self, files: DataFrame, raw_claims: DataFrame
    ) -> dict[str, DataStreamWriter]:
        file_updates = union_all(
            [
                filter_admitted_files(files).select("file_id", *OBJECT_KEY),
                raw_claims.select("file_id"),
            ]
        )
        return {"claims": self._per_batch(file_updates, self._ingest)}

    def result(self) -> DataFrame:
        return self.claims.read().drop(BATCH_ID)

    def _ingest(self, batch_df: DataFrame, batch_id: int) -> None:
        file_updates = materialize(batch_df.distinct())
        existing_files = self.files.read(
            before=batch_id, matching=file_updates.select("file_id")
        )
        affected_files = materialize(
            union_all([file_updates.dropna(subset="object_key"), existing_files])
            .groupBy("file_id", *OBJECT_KEY)
            .agg(F.max("records").alias("curated_records"))
        )
        raw_claims = self.read_rows()
        record_counts = with_landed_record_count(
            affected_files, filter_rows_by_files(raw_claims, affected_files)
        )
        pending_files = materialize(
            record_counts.filter(col("records") > coalesce("curated_records", lit(-1)))
        )
        curated_claims = curate_claims(
            filter_rows_by_files(raw_claims, pending_files), pending_files, self.context
        )
        reprocessed_files = pending_files.filter(col("curated_records").isNotNull())
        self.claims.exchange(
            reprocessed_files, curated_claims, batch_id, work_folder(self.spark, "note")
        )
        self.files.upsert(pending_files, batch_id)


@dataclass
class ValidatedIngest(StreamJob):
    """Parse and validate each raw upload, then either append its claims or quarantine the entire file."""

    inputs = ("claim_uploads",)
    OUTCOME_SCHEMA = (
        "file_id bigint, outcome string, total_records bigint, error_records bigint"
    )

    rulebook: Rulebook = STANDARD_RULEBOOK

    def writers(self, uploads: DataFrame) -> dict[str, DataStreamWriter]:
        return {"uploads": self._per_batch(uploads, self._ingest)}

    def result(self) -> DataFrame:
        """Return one row per upload with its outcome and the totals loaded into the claims table."""
        outcomes = read_table_or_empty(
            self.spark, f"{self.output_dir}/ingest_outcomes", self.OUTCOME_SCHEMA
        )
        claims = read_table_or_empty(
            self.spark, f"{self.output_dir}/{CLAIMS}", CURATED_SCHEMA
        )
        totals = loaded_totals(claims)
        outcomes_with_totals = outcomes.join(totals, "file_id", "left").fillna(
            0, totals.columns
        )
        return outcomes_with_totals.withColumnRenamed("file_id", "upload_id")

    def _ingest(self, uploads: DataFrame, batch_id: int) -> None:
        def append_batch(df: DataFrame, table_name: str, *partition_by: str) -> None:
            write_batch(df, f"{self.output_dir}/{table_name}", batch_id, partition_by)

        parsed = open_uploads(uploads, only=reject_reason().isNull())
        context = self.context
        reports_path = f"{self.output_dir}/{REPORTS}/{BATCH_ID}={batch_id}"
        reports = write_json(
            build_file_reports(parsed.files, parsed.rows, context, self.rulebook),
            reports_path,
        )
        quality_gate = Gate.decide(parsed.files, reports, context, self.rulebook)
        quarantined = quality_gate.with_outcome(QUARANTINED, ERROR).withColumnRenamed(
            "file_id", "upload_id"
        )
        outcomes = quality_gate.files.select(
            "file_id", "outcome", "total_records", "error_records"
        )
        run_together(
            self.spark,
            lambda: append_batch(
                quality_gate.curated(parsed.rows), CLAIMS, *SERVICE_MONTH
            ),
            lambda: append_batch(
                uploads.join(
                    quarantined.select("upload_id", "outcome", "report_key"),
                    "upload_id",
                ),
                QUARANTINE,
            ),
            lambda: append_batch(quality_gate.events(), EVENTS),
            lambda: append_batch(outcomes, "ingest_outcomes"),
        )
