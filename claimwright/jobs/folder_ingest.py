"""End-to-end file ingestion: land each new file once, run intake checks and validation, then quarantine or curate."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    xxhash64,
)

from claimwright import storage
from claimwright.context import RunContext
from claimwright.fields import OBJECT_KEY, SERVICE_MONTH
from claimwright.functions.categories import LOW_RISK
from claimwright.functions.identifiers import object_uri
from claimwright.jobs.ingest import PARTIAL, QUARANTINED, Gate
from claimwright.jobs.outputs import (
    CLAIMS,
    QUARANTINE,
    REPORTS,
    UNDATED_CLAIMS,
    record_events,
)
from claimwright.jobs.resumable import Bookmark, FileBatchTable, refresh_summaries
from claimwright.operators.curation import CURATED_SCHEMA, curate_partial_claims
from claimwright.operators.intake import (
    ERROR,
    filter_admitted_files,
    reject_reason,
    filter_rows_by_files,
)
from claimwright.operators.reports import build_file_reports
from claimwright.operators.rulebook import STANDARD_RULEBOOK, Rulebook
from claimwright.plans.skew import last_per_key, skew_aware_join
from claimwright.plans.staging import materialize, run_together, union_all
from claimwright.sinks.files import (
    BATCH_ID,
    read_table_or_empty,
    write_batch,
    write_json,
    write_table,
)
from claimwright.sources.folders import open_files
from claimwright.sources.listing import read_file_chunks, list_folder
from claimwright.sources.tables import SCHEMAS, table_path
from claimwright.sources.uploads import FILE_COLUMNS

_PLAN_SCHEMA = """file_id bigint, bucket_name string, object_key string, size_bytes bigint, arrived_at timestamp,
    uri string, replaces bigint"""
_OUTCOME_SCHEMA = (
    "file_id bigint, outcome string, total_records bigint, error_records bigint"
)
_EXTRA_FIELDS = "extra_fields map<string,string>"


def run_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    context: RunContext,
    rulebook: Rulebook = STANDARD_RULEBOOK,
) -> DataFrame:
    """Ingest new or modified files from a directory and return the status of every file seen so far.

    The directory has one subdirectory per source bucket. Files are identified by path, size and modification
    time, and an overwritten file replaces all data loaded from its previous version. The file listing and
    admitted records are written under ``landed`` for downstream jobs.
    """
    job = FolderIngest(spark, output_dir, context, rulebook)
    job.run(input_dir)
    return job.ledger()


class FolderIngest:
    """Output tables and processing steps of the folder ingestion job."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        context: RunContext,
        rulebook: Rulebook,
    ) -> None:
        def make_table(folder: str, schema: str, *partition_by: str) -> FileBatchTable:
            return FileBatchTable(spark, f"{output_dir}/{folder}", schema, partition_by)

        self.spark = spark
        self.output_dir = output_dir
        self.context = context
        self.rulebook = rulebook
        self.bookmark = Bookmark(
            spark, f"{output_dir}/bookmark", _PLAN_SCHEMA, self._carry_out
        )
        self.claims = make_table(
            CLAIMS, f"{CURATED_SCHEMA}, {_EXTRA_FIELDS}", *SERVICE_MONTH
        )
        self.undated_claims = make_table(UNDATED_CLAIMS, CURATED_SCHEMA)
        self.held_records = make_table(
            QUARANTINE, f"{SCHEMAS['claim_rows']}, {_EXTRA_FIELDS}, report_key string"
        )
        self.held_bytes = make_table(
            "quarantined_bytes", "file_id bigint, chunk_no bigint, data binary"
        )

    def run(self, input_dir: str) -> None:
        self.bookmark.resume()
        path = col("relative_path")
        listing = list_folder(self.spark, input_dir).select(
            regexp_extract(path, r"\A([^/]*)/", 1).alias("bucket_name"),
            regexp_replace(path, r"\A[^/]*/", "").alias("object_key"),
            "size_bytes",
            "arrived_at",
            "uri",
        )
        version = struct("size_bytes", "arrived_at")
        known_files = self._current_versions().select(
            *OBJECT_KEY, version.alias("seen"), col("file_id").alias("replaces")
        )
        changed_files = (
            listing.join(known_files, list(OBJECT_KEY), "left")
            .filter(~version.eqNullSafe(col("seen")))
            .drop("seen")
        )
        if not changed_files.isEmpty():
            self.bookmark.start(
                changed_files.withColumn(
                    "file_id", xxhash64(*OBJECT_KEY, lit(self.bookmark.next_run()))
                )
            )

    def ledger(self) -> DataFrame:
        """Return one row per file with its outcome and current loaded and quarantined totals."""
        stored_claims = union_all(
            [
                self.claims.read(),
                self.undated_claims.read().withColumn("flat", lit(True)),
            ]
        )
        loaded_totals = stored_claims.groupBy("file_id").agg(
            count("*").alias("loaded_records"),
            F.sum("amount").alias("loaded_amount"),
            count_if(col("risk_score") != LOW_RISK).alias("raised_risk_records"),
            count("flat").alias("flat_records"),
        )
        quarantine_counts = (
            self.held_records.read()
            .groupBy("file_id")
            .agg(count("*").alias("quarantined_records"))
        )
        return (
            self._current_versions()
            .select("file_id", *OBJECT_KEY, (col("run") + 1).alias("run_no"))
            .join(
                read_table_or_empty(
                    self.spark, f"{self.output_dir}/ingest_outcomes", _OUTCOME_SCHEMA
                ),
                "file_id",
            )
            .join(quarantine_counts, "file_id", "left")
            .join(loaded_totals, "file_id", "left")
            .fillna(0, [*quarantine_counts.columns, *loaded_totals.columns[1:]])
            .drop("file_id")
        )

    def _current_versions(self) -> DataFrame:
        return last_per_key(self.bookmark.plans(), OBJECT_KEY, ["run"])

    def _land(self, run: int, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Land and return the run's file listing and records. Once committed, a restart reuses them."""
        landing_dir = f"{self.output_dir}/landed"
        files_path, rows_path = (
            f"{table_path(landing_dir, name)}/{BATCH_ID}={run}"
            for name in ("claim_files", "claim_rows")
        )
        if not storage.is_committed(self.spark, files_path):
            parsed = open_files(filter_admitted_files(plan))
            write_table(
                parsed.rows.withColumn("loaded_at", lit(self.context.as_of)), rows_path
            )
            rejected_files = plan.filter(reject_reason().isNotNull())
            write_table(
                union_all([parsed.files, rejected_files]).select(*FILE_COLUMNS),
                files_path,
            )
        return self.spark.read.parquet(files_path), self.spark.read.parquet(rows_path)

    def _carry_out(self, run: int, plan: DataFrame) -> None:
        files, raw_rows = self._land(run, plan)
        reports = build_file_reports(files, raw_rows, self.context, self.rulebook)
        reports = write_json(reports, f"{self.output_dir}/{REPORTS}/{BATCH_ID}={run}")
        gate = Gate.decide(
            files,
            reports,
            self.context,
            self.rulebook,
            self.rulebook.load_partial_files,
        )

        partial_files = gate.with_outcome(PARTIAL)
        partial_claims = curate_partial_claims(
            self.rulebook.translate(filter_rows_by_files(raw_rows, partial_files)),
            partial_files,
        )
        file_uris = partial_files.select("file_id", object_uri().alias("source_file"))
        partial_claims = materialize(partial_claims.join(file_uris, "file_id"))
        is_flat = col("layout") == "flat"
        dated = partial_claims.filter(~is_flat).drop("layout")
        undated = partial_claims.filter(is_flat).drop("layout")
        quarantined_files = gate.with_outcome(QUARANTINED).select(
            "file_id", "report_key"
        )
        failed_files = plan.join(
            gate.with_outcome(QUARANTINED, ERROR), "file_id", "left_semi"
        )
        outcomes = gate.files.select(
            "file_id", "outcome", "total_records", "error_records"
        )
        superseded_files = plan.select(col("replaces").alias("file_id")).dropna()

        def replace_rows(
            table: FileBatchTable, new_rows: DataFrame, name: str
        ) -> set[tuple]:
            return table.exchange(
                superseded_files,
                new_rows,
                run,
                self.bookmark.entry(run, f"thinned_{name}"),
            )

        def store_claims() -> None:
            affected_months = replace_rows(
                self.claims, union_all([gate.curated(raw_rows), dated]), "claims"
            )
            refresh_summaries(self.claims.read(), self.output_dir, affected_months)

        run_together(
            self.spark,
            store_claims,
            partial(replace_rows, self.undated_claims, undated, "undated_claims"),
            partial(
                replace_rows,
                self.held_records,
                skew_aware_join(raw_rows, quarantined_files, ["file_id"], "inner"),
                "held_records",
            ),
            partial(
                replace_rows,
                self.held_bytes,
                read_file_chunks(failed_files),
                "held_bytes",
            ),
            partial(write_batch, outcomes, f"{self.output_dir}/ingest_outcomes", run),
            partial(record_events, self.output_dir, gate.events()),
        )
