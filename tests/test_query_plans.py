"""Tests for the physical plan properties that the main queries rely on at scale."""

import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, floor, lit, when

from claimwright.operators import similar_files
from claimwright.operators.curation import curate_claims
from claimwright.operators.intake import filter_rows_by_files
from claimwright.queries import analytics, curation, monitoring, validation
from claimwright.queries.common import read_deliveries
from tests.builders import CONTEXT
from tests.compare import physical_plan


@pytest.fixture(autouse=True)
def as_if_large(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


def shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((\w+)", plan)


def test_monthly_summary_prunes_columns_and_parses_dates_once(spark, sample_dir):
    plan = physical_plan(analytics.monthly_summary(spark, sample_dir))
    scanned_columns = re.findall(r"(\w+):string", plan.partition("ReadSchema")[2])
    assert scanned_columns == [
        "claim_id",
        "patient_id",
        "provider_id",
        "service_date",
        "diagnosis_code",
        "amount",
    ]
    assert (
        "PushedFilters: [IsNotNull(claim_id), IsNotNull(patient_id), IsNotNull(provider_id)]"
        in plan
    )
    assert plan.count("RLIKE(service_date") == 1


def test_curation_shuffles_rows_and_file_listing_once_each(spark, sample_dir):
    files_df, rows_df = read_deliveries(spark, sample_dir)
    assert shuffle_keys(physical_plan(curate_claims(rows_df, files_df, CONTEXT))) == [
        "file_id",
        "file_id",
    ]


def test_large_file_filter_is_pushed_down(spark, sample_dir, crowded):
    files_df, rows_df = read_deliveries(spark, sample_dir)
    plan = physical_plan(curate_claims(rows_df, files_df, CONTEXT))
    assert re.search(r"PushedFilters: \[[^\]]*(?<!Not\()In\(file_id", plan)


def test_files_sharing_only_frequent_ids_are_not_candidate_pairs(spark):
    claim_id = (
        when(col("id") % 10 < 8, col("id") % 10).otherwise(col("id")).cast("string")
    )
    sets_df = (
        spark.range(3_000)
        .select(floor(col("id") / 10), claim_id, lit(10))
        .toDF("set_id", "claim_id", "size")
    )
    assert similar_files._find_candidate_pairs(
        similar_files._encode_shared_ids(sets_df), Fraction(4, 5)
    ).isEmpty()


def test_status_history_shuffles_once(spark, sample_dir):
    assert shuffle_keys(
        physical_plan(curation.claim_status_history(spark, sample_dir))
    ) == ["claim_id"]


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    assert (
        "partial_min_by"
        in physical_plan(curation.dedupe_claims(spark, sample_dir)).partition(
            "Exchange"
        )[2]
    )


@pytest.mark.parametrize(
    "query", [validation.first_row_findings, analytics.top_providers]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(query(spark, sample_dir))
    )


def test_time_range_and_short_file_list_filters_are_pushed_down(spark, sample_dir):
    files_df, rows_df = read_deliveries(spark, sample_dir)
    assert "GreaterThanOrEqual(ts," in physical_plan(
        monitoring.duration_in_range(spark, sample_dir)
    )
    assert "PushedFilters: [In(file_id" in physical_plan(
        filter_rows_by_files(rows_df, files_df)
    )


def test_long_file_list_is_pushed_down_as_range_filter(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    _, rows_df = read_deliveries(spark, sample_dir)
    plan = physical_plan(
        filter_rows_by_files(rows_df, spark.range(500, 900).toDF("file_id"))
    )
    assert "GreaterThanOrEqual(file_id,500), LessThanOrEqual(file_id,899)" in plan


def test_finding_messages_are_built_after_ranking(spark, sample_dir):
    after_rank, _, before_rank = physical_plan(
        validation.first_row_findings(spark, sample_dir)
    ).partition("Window")
    assert (
        "Missing required field" in after_rank
        and "Missing required field" not in before_rank
    )
