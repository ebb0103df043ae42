"""Check that every query with reference SQL returns the same rows as that SQL run in DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest
from pyspark import inheritable_thread_target
from pyspark.sql.classic.dataframe import DataFrame

from claimwright.plans.staging import run_together, work_scope
from claimwright.queries import (
    analytics,
    curation,
    intake,
    monitoring,
    parties,
    streams,
    validation,
)
from claimwright.queries.cross_checks import load_cross_check_sql
from tests.compare import assert_same_rows, physical_plan, run_sql

QUERIES = [
    getattr(module, path.stem)
    for module in (
        curation,
        intake,
        validation,
        analytics,
        parties,
        monitoring,
        streams,
    )
    for path in sorted(Path(module.__file__).parent.glob("*.sql"))
    if hasattr(module, path.stem)
]

# Queries that use a different plan when a group is too large for a single task.
SIZE_AWARE_QUERIES = [
    curation.claims_etl_job,
    curation.curate_partial_files,
    curation.claim_status_history,
    intake.header_drift,
    validation.failed_file_resolution,
    validation.requested_validation_job,
    parties.claim_coverage_check,
    monitoring.end_to_end_latency,
]

# Queries that convert timestamps to dates, time bins or strings.
CALENDAR_AWARE_QUERIES = [
    intake.arrival_trigger_job,
    validation.rule_failure_trend,
    monitoring.cost_rollup,
    monitoring.metric_rollup,
    monitoring.run_health,
    monitoring.volume_per_hour,
]

# Matches Cartesian and nested loop joins, Python UDFs, and unpartitioned windows.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\([^,]* (ASC|DESC)"
)


@pytest.fixture(scope="module", autouse=True)
def guarded_writes():
    """Check the plan of every write for unscalable operators, since a job returns only a scan of its output."""
    get_writer = DataFrame.write.fget

    def get_checked_writer(df):
        assert not UNSCALABLE_OPERATOR_PATTERN.search(
            df._jdf.queryExecution().sparkPlan().toString()
        )
        return get_writer(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(get_checked_writer))
        yield


@work_scope()
def check(spark, query, data_dir):
    expected = run_sql(load_cross_check_sql(query.__name__), data_dir)
    result_df = query(spark, data_dir)
    assert_same_rows(result_df, expected)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(physical_plan(result_df))
    return expected.num_rows


@pytest.fixture(scope="module")
def checks(request, spark):
    """Return a future for each selected check. Checks run concurrently because each leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (case["query"], case["tables"]): pool.submit(
                inheritable_thread_target(spark)(check),
                spark,
                case["query"],
                request.getfixturevalue(case["tables"]),
            )
            for case in selected_cases
        }


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sql(checks, query, tables):
    row_count = checks[query, tables].result()
    assert row_count > 0 or tables == "sample_dir"


def test_queries_match_sql_with_oversized_groups(spark, odd_dir, crowded):
    run_together(
        spark, *(partial(check, spark, query, odd_dir) for query in SIZE_AWARE_QUERIES)
    )


def test_queries_match_sql_in_non_utc_time_zone(spark, odd_dir, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    run_together(
        spark,
        *(partial(check, spark, query, odd_dir) for query in CALENDAR_AWARE_QUERIES)
    )
