"""Revalidate quarantined files against a different rulebook, and release those that now pass."""

from functools import partial, reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    unix_seconds,
    when,
)

from claimwright.context import RunContext
from claimwright.fields import CLAIM_FIELDS, ROW_KEY, SERVICE_MONTH
from claimwright.functions.logic import null_as_false
from claimwright.jobs.ingest import loaded_totals
from claimwright.jobs.outputs import (
    CLAIMS,
    QUARANTINE,
    QUARANTINED_FILES,
    record_events,
)
from claimwright.jobs.resumable import Bookmark, refresh_summaries
from claimwright.operators import events
from claimwright.operators.cleaning import normalize_service_date
from claimwright.operators.curation import CURATED_SCHEMA, curate_claims
from claimwright.operators.intake import (
    filter_oversized_file_rows,
    filter_rows_by_files,
)
from claimwright.operators.reports import build_file_reports
from claimwright.operators.rulebook import STANDARD_RULEBOOK, Rulebook
from claimwright.plans.skew import last_per_key, skew_aware_join
from claimwright.plans.staging import materialize, run_together
from claimwright.sinks.files import (
    append_rows,
    read_table_or_empty,
    write_json,
    write_table,
)
from claimwright.sinks.partitioned import PartitionedTable
from claimwright.sources.tables import SCHEMAS

RELEASED, HELD = "RELEASED", "HELD"

_REPLAY_OUTCOME_SCHEMA = """file_id bigint, outcome string, total_records bigint, nulled_values bigint, converted_dates bigint,
    errors_before bigint, error_records bigint, warning_records bigint, rules_valid boolean"""


def run_quarantine_replay(
    spark: SparkSession,
    output_dir: str,
    context: RunContext,
    rulebook: Rulebook = STANDARD_RULEBOOK,
) -> DataFrame:
    """Reprocess a validated ingest's quarantine, and return the latest outcome for every file ever quarantined.

    Records from released files are normalized, curated, appended to the claims table and removed from
    quarantine. Other quarantined records and existing claims are unchanged. Reports are written under ``replays``.
    """
    job = QuarantineReplay(spark, output_dir, context)
    job.run(rulebook)
    return job.ledger()


class QuarantineReplay:
    """Resumable replay job that checkpoints its outcomes and released claims before modifying any table."""

    def __init__(
        self, spark: SparkSession, output_dir: str, context: RunContext
    ) -> None:
        self.spark = spark
        self.output_dir = output_dir
        self.context = context
        self.bookmark = Bookmark(
            spark, f"{output_dir}/replays", _REPLAY_OUTCOME_SCHEMA, self._carry_out
        )
        self.claims = PartitionedTable(
            spark, f"{output_dir}/{CLAIMS}", CURATED_SCHEMA, SERVICE_MONTH
        )
        self.held_records, self.held_files = (
            PartitionedTable(
                spark, f"{output_dir}/{folder}", f"{schema}, report_key string", []
            )
            for folder, schema in {
                QUARANTINE: SCHEMAS["claim_rows"],
                QUARANTINED_FILES: f"{SCHEMAS['claim_files']}, error_records bigint",
            }.items()
        )

    def run(self, rulebook: Rulebook) -> None:
        self.bookmark.resume()
        run_path = partial(self.bookmark.entry, self.bookmark.next_run())
        files = self.held_files.read()
        rows = self.held_records.read().drop("report_key")
        metadata = files.drop("error_records", "report_key")
        reports = write_json(
            build_file_reports(metadata, rows, self.context, rulebook),
            run_path("validation-reports"),
        )

        outcomes = materialize(
            _build_replay_outcomes(
                reports, files, _count_normalized_values(rows, rulebook)
            )
        )
        released = outcomes.filter(col("outcome") == RELEASED)
        normalized = rulebook.translate(filter_rows_by_files(rows, released))
        claims = curate_claims(
            normalized,
            metadata,
            self.context,
            sized_by=filter_oversized_file_rows(rows, released),
        )
        now = lit(self.context.as_of)
        timestamped = reports.withColumn("replayed_at", unix_seconds(now))
        events_df = events.validation_outcomes(
            timestamped, ["file_id", "replayed_at"], now, self.context.environment
        )
        run_together(
            self.spark,
            partial(write_table, claims, run_path("claims")),
            partial(write_table, events_df, run_path("events")),
        )
        self.bookmark.start(outcomes)

    def ledger(self) -> DataFrame:
        quarantine_counts = (
            self.held_records.read()
            .groupBy("file_id")
            .agg(count("*").alias("quarantined_records"))
        )
        outcomes = last_per_key(self.bookmark.plans(), ["file_id"], ["run"]).drop("run")
        claim_totals = loaded_totals(self.claims.read())
        return (
            outcomes.join(quarantine_counts, "file_id", "left")
            .join(claim_totals, "file_id", "left")
            .fillna(0)
        )

    def _carry_out(self, run: int, outcomes: DataFrame) -> None:
        released_ids = outcomes.filter(col("outcome") == RELEASED).select("file_id")

        def append_claims() -> None:
            self.claims.recover()
            claims = read_table_or_empty(
                self.spark, self.bookmark.entry(run, "claims"), CURATED_SCHEMA
            )
            months = self.claims.partitions_of(claims)
            existing_keys = filter_rows_by_files(
                self.claims.read(months), released_ids
            ).select(*ROW_KEY)
            append_rows(
                claims.join(existing_keys, list(ROW_KEY), "left_anti"),
                self.claims.path,
                SERVICE_MONTH,
            )
            refresh_summaries(
                self.claims.read(),
                self.output_dir,
                {month[:1] for month in months},
                SERVICE_MONTH[:1],
            )

        def delete_released(table: PartitionedTable) -> None:
            table.recover()
            table.rewrite(
                [()],
                skew_aware_join(table.read(), released_ids, ["file_id"], "left_anti"),
            )

        events_df = read_table_or_empty(
            self.spark, self.bookmark.entry(run, "events"), events.EVENT_SCHEMA
        )
        steps = [
            append_claims,
            partial(delete_released, self.held_records),
            partial(delete_released, self.held_files),
        ]
        emit_events = partial(record_events, self.output_dir, events_df)
        run_together(
            self.spark, emit_events, *([] if released_ids.isEmpty() else steps)
        )


def _build_replay_outcomes(
    reports: DataFrame, files: DataFrame, normalization_counts: DataFrame
) -> DataFrame:
    """Derive each quarantined file's outcome and record counts from its new validation report."""
    quality = col("validation_results.data_quality")
    return (
        reports.join(
            files.select("file_id", col("error_records").alias("errors_before")),
            "file_id",
        )
        .join(normalization_counts, "file_id", "left")
        .select(
            "file_id",
            when(col("validation_results.is_valid"), RELEASED)
            .otherwise(HELD)
            .alias("outcome"),
            *(
                coalesce(name, lit(0)).alias(name)
                for name in ("nulled_values", "converted_dates")
            ),
            "errors_before",
            *(
                quality[name].alias(name)
                for name in ("total_records", "error_records", "warning_records")
            ),
            col("validation_results.business_rules.is_valid").alias("rules_valid"),
        )
    )


def _count_normalized_values(raw_rows: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Count the values the rulebook converts to null and the dates it reformats, per file."""
    null_flags = {
        name: null_as_false(col(name).isin(list(rulebook.null_words)))
        for name in CLAIM_FIELDS
    }
    is_date_converted = (
        ~null_flags["service_date"]
        & normalize_service_date(rulebook.date_formats).isNotNull()
    )
    return raw_rows.groupBy("file_id").agg(
        F.sum(reduce(add, (flag.cast("int") for flag in null_flags.values()))).alias(
            "nulled_values"
        ),
        count_if(is_date_converted).alias("converted_dates"),
    )
