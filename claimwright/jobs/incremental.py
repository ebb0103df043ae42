"""Incrementally curate new files and keep the claims and summary tables up to date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from claimwright.context import RunContext
from claimwright.fields import ARRIVAL_ORDER, OBJECT_KEY, SERVICE_MONTH
from claimwright.functions.logic import first_matching_label
from claimwright.jobs.outputs import CLAIMS, MONTHLY_SUMMARY
from claimwright.jobs.resumable import Bookmark, FileBatchTable, refresh_summaries
from claimwright.operators.curation import CURATED_SCHEMA, curate_claims
from claimwright.operators.intake import (
    filter_admitted_files,
    filter_rows_by_files,
    with_landed_record_count,
)
from claimwright.operators.summaries import monthly_summary
from claimwright.plans.sizing import (
    size_shuffles_for_distinct_counts,
    window_partitions,
    without_write_sorts,
)
from claimwright.plans.skew import last_per_key, lookup_join
from claimwright.plans.staging import materialize
from claimwright.sinks.files import read_table_or_empty
from claimwright.sources.tables import read_table

# Per-file actions: load a new file, reload it because more records have landed, skip it because it
# is already superseded, or delete its stored rows.
LOAD = "load"
RELOAD = "reload"
SKIP = "skip"
RETIRE = "retire"

_PLAN_SCHEMA = """
    bucket_name string, object_key string, arrived_at timestamp, file_id bigint, records bigint, action string"""


def run_incremental_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    context: RunContext,
    before: datetime | None = None,
) -> DataFrame:
    """Merge admitted files that are new or have new records, and return the stored monthly summary.

    A new version of an object replaces all rows from earlier versions. A partially landed file is
    curated with the records available and reloaded when more arrive.
    """
    # Every write's input is already clustered by partition, so each task writes to few partitions without a sort.
    session = without_write_sorts(spark)
    files = read_table(session, input_dir, "claim_files")
    rows = read_table(session, input_dir, "claim_rows")
    claims = FileBatchTable(
        session, f"{output_dir}/{CLAIMS}", CURATED_SCHEMA, SERVICE_MONTH
    )

    def execute_plan(run: int, plan: DataFrame) -> None:
        files_to_load, files_to_retire = (
            plan.filter(col("action").isin(action, RELOAD)) for action in (LOAD, RETIRE)
        )
        run_count, total_count = _count_loaded_records(bookmark.plans(), run)
        num_partitions = window_partitions(session, run_count)
        curated = curate_claims(
            filter_rows_by_files(rows, files_to_load),
            files_to_load,
            context,
            partitions=num_partitions,
        )
        affected_months = claims.exchange(
            files_to_retire, curated, run, bookmark.entry(run, "thinned_partitions")
        )
        with size_shuffles_for_distinct_counts(session, total_count):
            refresh_summaries(claims.read(), output_dir, affected_months)

    bookmark = Bookmark(session, f"{output_dir}/bookmark", _PLAN_SCHEMA, execute_plan)
    bookmark.resume()
    plan = _plan(
        files if before is None else files.filter(col("arrived_at") < before),
        rows,
        bookmark.plans(),
    )
    if not plan.isEmpty():
        bookmark.start(plan)
    return read_table_or_empty(
        spark, f"{output_dir}/{MONTHLY_SUMMARY}", monthly_summary(claims.read()).schema
    )


def _count_loaded_records(plans: DataFrame, run: int) -> tuple[int, int]:
    """Count the records loaded by this run and by all runs. The total is an upper bound on stored rows."""
    loads = plans.filter(col("action").isin(LOAD, RELOAD))
    run_count, total_count = loads.agg(
        F.sum(when(col("run") == run, col("records"))), F.sum("records")
    ).first()
    return run_count or 0, total_count or 0


def _plan(files: DataFrame, rows: DataFrame, plans: DataFrame) -> DataFrame:
    """Plan per-file actions by selecting each object's latest version and detecting newly landed records."""
    version_columns = [*OBJECT_KEY, *ARRIVAL_ORDER]
    new_files = (
        filter_admitted_files(files)
        .join(plans, "file_id", "left_anti")
        .select(*version_columns)
    )
    loaded_files = last_per_key(plans, ["file_id"], ["run"]).filter(
        col("action").isin(LOAD, RELOAD)
    )
    loaded_versions = loaded_files.select(
        *version_columns, coalesce("records", lit(-1)).alias("curated_records")
    )
    candidates = materialize(
        with_landed_record_count(
            new_files.unionByName(loaded_versions, allowMissingColumns=True), rows
        )
    )
    latest_versions = candidates.groupBy(*OBJECT_KEY).agg(
        F.max(struct(*ARRIVAL_ORDER))["file_id"].alias("winner")
    )

    is_new = col("curated_records").isNull()
    is_latest = col("file_id") == col("winner")
    has_new_records = col("records") > col("curated_records")
    action = first_matching_label(
        {
            LOAD: is_latest & is_new,
            SKIP: is_new,
            RETIRE: ~is_latest,
            RELOAD: has_new_records,
        }
    )
    plan = lookup_join(candidates, latest_versions, OBJECT_KEY).select(
        *version_columns, "records", action.alias("action")
    )
    return plan.filter(col("action").isNotNull())
