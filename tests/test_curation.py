from datetime import date
from decimal import Decimal

import pytest

from claimwright.operators import summaries, totals, versions
from claimwright.operators.cleaning import (
    clean_claims,
    rejected_claims,
    normalize_sender_formats,
)
from claimwright.operators.curation import CURATED_COLUMNS, curate_claims
from claimwright.operators.enrichment import enrich_claims
from tests.builders import (
    CONTEXT,
    TODAY,
    ago,
    collect_as_dict,
    make_claim,
    make_claims_with,
    file,
    make_df,
    collect_sorted_rows,
)
from tests.compare import assert_same_rows
from tests.odd_tables import make_edge_case_tables


def make_cleaned_claims(spark, rows):
    return clean_claims(make_df(spark, "claim_rows", rows))


def test_amount_limits_apply_after_rounding_to_cents(spark):
    expected_reasons = {
        "0": "amount_not_positive",
        "0.004": "amount_not_positive",
        "999999.995": "amount_too_large",
        "1000000.00": "amount_too_large",
        "100000000": "bad_amount",
        "abc": "bad_amount",
        None: "missing_amount",
    }
    raw_df = make_df(
        spark,
        "claim_rows",
        make_claims_with("amount", ["0.005", "999999.99", *expected_reasons]),
    )
    assert collect_sorted_rows(clean_claims(raw_df), "amount") == [
        (Decimal("0.01"),),
        (Decimal("999999.99"),),
    ]
    assert (
        collect_as_dict(rejected_claims(raw_df), "amount", "reason") == expected_reasons
    )


def test_trims_only_spaces_and_keeps_blank_ids(spark):
    rows = make_claims_with("claim_id", [" clm1 ", "\tclm2", "   ", "straße", None])
    assert collect_as_dict(make_cleaned_claims(spark, rows), "row_no", "claim_id") == {
        1: "CLM1",
        2: "\tCLM2",
        3: "",
        4: "STRASSE",
    }


def test_cleaning_accepts_or_rejects_every_record_and_is_idempotent(spark):
    raw_df = make_df(spark, "claim_rows", make_edge_case_tables()["claim_rows"])
    valid_df, rejected_df = (
        df.select("file_id", "row_no")
        for df in (clean_claims(raw_df), rejected_claims(raw_df))
    )
    assert_same_rows(valid_df.union(rejected_df), raw_df.select("file_id", "row_no"))
    assert_same_rows(clean_claims(clean_claims(raw_df)), clean_claims(raw_df))


def test_normalizes_sender_date_formats_and_null_markers(spark):
    expected_dates = {
        "01/15/2024": "2024-01-15",
        "20240116": "2024-01-16",
        "13/45/2024": "13/45/2024",
        "NA": None,
    }
    raw_df = make_df(
        spark, "claim_rows", make_claims_with("service_date", list(expected_dates))
    )
    normalized_df = normalize_sender_formats(raw_df, ["MM/dd/yyyy", "yyyyMMdd"], ["NA"])
    assert list(
        collect_as_dict(normalized_df, "row_no", "service_date").values()
    ) == list(expected_dates.values())
    assert_same_rows(normalize_sender_formats(raw_df), raw_df)


def test_assigns_diagnosis_and_amount_categories(spark):
    category_by_code = {
        "A1": "Infectious",
        "C": "Oncology",
        "E11.9": "Endocrine",
        "I10": "Circulatory",
        "J": "Respiratory",
    }
    category_by_code |= {
        "K": "Digestive",
        "M": "Musculoskeletal",
        "N": "Genitourinary",
        "S": "Injury",
    }
    category_by_code |= dict.fromkeys(["B20.1", "", None], "Other")
    enriched_df = enrich_claims(
        make_cleaned_claims(
            spark, make_claims_with("diagnosis_code", list(category_by_code))
        ),
        TODAY,
    )
    assert (
        collect_as_dict(enriched_df, "diagnosis_code", "diagnosis_category")
        == category_by_code
    )

    amount_rows = make_claims_with(
        "amount", ["99.99", "100", "999.99", "1000", "9999.99", "10000"]
    )
    amount_categories = collect_as_dict(
        enrich_claims(make_cleaned_claims(spark, amount_rows), TODAY),
        "row_no",
        "amount_category",
    )
    assert list(amount_categories.values()) == [
        "Low",
        "Medium",
        "Medium",
        "High",
        "High",
        "Very High",
    ]


def test_risk_tier_thresholds_are_exclusive(spark):
    expected_tiers = {
        (5, "20000.00"): "Low",
        (5, "20000.01"): "Medium",
        (6, "6.00"): "Medium",
        (10, "50000.01"): "Medium",
        (11, "50000.00"): "Medium",
        (11, "50000.01"): "High",
    }
    rows = [
        make_claim(row_no, patient_no, patient_id=str(patient_no), amount=str(amount))
        for patient_no, (count, total) in enumerate(expected_tiers)
        for row_no, amount in enumerate(
            [Decimal(total) - count + 1, *[1] * (count - 1)]
        )
    ]
    actual_tiers = collect_as_dict(
        totals.patient_risk_tiers(make_cleaned_claims(spark, rows)),
        "patient_id",
        "risk_score",
    )
    assert list(actual_tiers.values()) == list(expected_tiers.values())


def test_totals_are_per_file_and_extra_columns_pass_through(spark):
    raw_df = make_df(
        spark,
        "claim_rows",
        [make_claim(1), make_claim(2, amount="0.60"), make_claim(1, file_id=2)],
    )
    curated_df = curate_claims(
        raw_df.withColumn("lane", raw_df.row_no),
        make_df(spark, "claim_files", [file(1)]),
        CONTEXT,
    )
    assert curated_df.dtypes == [*CURATED_COLUMNS.items(), ("lane", "bigint")]
    assert collect_sorted_rows(
        curated_df,
        "file_id",
        "source_file",
        "provider_claim_count",
        "provider_avg_amount",
    ) == [
        *[(1, "s3://clinic/claims/lot-1.csv", 2, 155.5)] * 2,
        (2, None, 1, 310.4),
    ]


@pytest.mark.parametrize(
    ("absent", "skipped"),
    [
        (
            "service_date",
            {"service_year", "service_month", "service_quarter", "days_since_service"},
        ),
        (
            "provider_id",
            {"provider_total_amount", "provider_claim_count", "provider_avg_amount"},
        ),
        (
            "diagnosis_code",
            {
                "diagnosis_category",
                "patient_total_claims",
                "patient_total_amount",
                "risk_score",
            },
        ),
    ],
)
def test_skips_steps_that_depend_on_missing_column(spark, absent, skipped):
    raw_df = make_df(spark, "claim_rows", [make_claim(1)]).drop(absent)
    curated_df = curate_claims(
        raw_df, make_df(spark, "claim_files", [file(1)]), CONTEXT
    )
    assert set(CURATED_COLUMNS) - set(curated_df.columns) == {absent, *skipped}
    assert curated_df.count() == 1


def test_curates_and_summarizes_large_uniform_file(spark):
    rows = [
        make_claim(
            n,
            patient_id=f"PAT{n % 1000 + 1:06d}",
            provider_id=f"PRV{n % 100 + 1:05d}",
            service_date=str(date(2024, 1, n % 28 + 1)),
            diagnosis_code="IEJMNKFGRZ"[n % 10] + "10.1",
            amount=f"{n % 300 + 1}.00",
        )
        for n in range(1, 10_001)
    ]
    curated_df = curate_claims(
        make_df(spark, "claim_rows", rows),
        make_df(spark, "claim_files", [file(1)]),
        CONTEXT,
    )
    assert collect_sorted_rows(
        curated_df.groupBy("patient_total_claims", "risk_score").count()
    ) == [(10, "Medium", 10_000)]
    summary_funcs = (
        summaries.daily_summary,
        summaries.monthly_summary,
        summaries.provider_monthly_summary,
    )
    assert [summarize(curated_df).count() for summarize in summary_funcs] == [
        112,
        7,
        100,
    ]


def test_reverting_to_earlier_status_starts_new_history_row(spark):
    statuses = ["submitted", "SUBMITTED", None, None, "submitted"]
    rows = [
        make_claim(n, claim_id="C", status=status, loaded_at=ago(days=9 - n))
        for n, status in enumerate(statuses)
    ]
    assert collect_sorted_rows(
        versions.build_status_history(make_cleaned_claims(spark, rows)).drop("claim_id")
    ) == [
        (1, "SUBMITTED", None, ago(days=9), ago(days=7), False, 2),
        (2, None, "SUBMITTED", ago(days=7), ago(days=5), False, 2),
        (3, "SUBMITTED", None, ago(days=5), None, True, 1),
    ]
