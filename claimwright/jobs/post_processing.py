"""Post-processing for completed runs: quality checks, analytics tables, reports and notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimwright.context import RunContext
from claimwright.fields import ARRIVAL_ORDER
from claimwright.functions.logic import first_matching_label
from claimwright.jobs.outputs import record_events
from claimwright.operators import events, quality, runs
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.enrichment import classify_claims
from claimwright.operators.intake import filter_rows_by_files, with_file_version_as_of
from claimwright.operators.summaries import daily_summary
from claimwright.plans.skew import last_per_key, lookup_join
from claimwright.plans.staging import materialize
from claimwright.sinks.files import write_table
from claimwright.sources.tables import read_table

# Output scoring below this threshold is excluded from analytics pending manual review.
MIN_QUALITY_SCORE = 95


def run_post_processing(
    spark: SparkSession, input_dir: str, output_dir: str, context: RunContext
) -> DataFrame:
    """Report on every successful run, and publish output that passes the quality checks to analytics.

    Each run is matched to its input file's version as of the run's ``first_seen`` time. Its
    ``disposition`` is unknown_file if no version matches, empty if it produced no clean claims, review if
    the quality score is low, not_accepted if the file fails an acceptance check, and otherwise
    published. The daily analytics table covers the latest published version of each object, and each
    published run emits an ``analytics_ready`` event.
    """
    files = read_table(spark, input_dir, "claim_files")
    rows = read_table(spark, input_dir, "claim_rows")
    statuses = runs.parse_status_messages(
        read_table(spark, input_dir, "topic_messages")
    )
    successful_runs = materialize(
        runs.summarize_runs(statuses).filter(col("outcome") == runs.SUCCEEDED)
    )
    runs_with_files = materialize(
        with_file_version_as_of(
            successful_runs,
            runs.get_admitted_versions(files),
            ["input_file"],
            "first_seen",
        )
    )

    files = materialize(
        files.join(runs_with_files.select("file_id").distinct(), "file_id", "left_semi")
    )
    rows = filter_rows_by_files(rows, files)
    claims = classify_claims(clean_claims(rows))
    acceptance = quality.acceptance_checks(files, rows, context.today).select(
        "file_id", "accepted", "failed_checks"
    )
    run_metrics = quality.compute_run_metrics(files, rows, claims, context.today).join(
        acceptance, "file_id", "left"
    )
    disposition = first_matching_label(
        {
            "unknown_file": col("file_id").isNull(),
            "empty": col("output_records") == 0,
            "review": col("quality_score") < MIN_QUALITY_SCORE,
            "not_accepted": ~col("accepted"),
        },
        "published",
    )
    reports = lookup_join(runs_with_files, run_metrics, ["file_id"]).select(
        "run_id",
        "input_file",
        col("ended_at").alias("completed_at"),
        runs.run_seconds().alias("run_seconds"),
        *run_metrics.columns,
        disposition.alias("disposition"),
    )
    reports = write_table(reports, f"{output_dir}/run_reports")

    published = reports.filter(col("disposition") == "published")
    versions = runs.get_admitted_versions(files).join(
        published.select("file_id").distinct(), "file_id", "left_semi"
    )
    current_claims = filter_rows_by_files(
        claims, last_per_key(versions, ["input_file"], ARRIVAL_ORDER)
    )
    write_table(daily_summary(current_claims), f"{output_dir}/analytics/daily_summary")

    event_cols = ["run_id", "input_file", "output_records", "quality_score", "accepted"]
    now = lit(context.as_of)
    environment = context.environment
    record_events(
        output_dir,
        events.to_events(
            published, "analytics_ready", ["run_id"], now, environment, event_cols
        ),
    )
    return reports
