from dataclasses import replace
from decimal import Decimal
from importlib import resources

from pyspark.sql.functions import col, weekday

from claimwright.fields import CLAIM_FIELDS
from claimwright.operators import quality
from claimwright.operators.cleaning import clean_claims, cast_claim_types
from claimwright.operators.reports import build_file_reports
from claimwright.operators.row_rules import (
    WARNING,
    RowRule,
    standard_rules,
    validate_rows,
)
from claimwright.operators.rule_profiles import RuleProfile, find_profile_violations
from claimwright.operators.verdicts import check_business_rules, validate_files
from tests.builders import (
    CONTEXT,
    TODAY,
    ago,
    collect_as_dict,
    make_claim,
    make_claims_with,
    file,
    make_df,
    header_without,
    collect_sorted_rows,
)


def make_delivery_dfs(spark, files, rows):
    return make_df(spark, "claim_files", files), make_df(spark, "claim_rows", rows)


def run_validation(spark, rows, files=(), rules=None):
    files, rows = make_delivery_dfs(spark, list(files), rows)
    return validate_rows(rows, files, rules or standard_rules(TODAY))


def make_file_with_invalid_rows(file_id, invalid_count, size=100, **overrides):
    return [
        make_claim(row_no, file_id, **(overrides if row_no <= invalid_count else {}))
        for row_no in range(1, size + 1)
    ]


def test_error_order_is_deterministic(spark):
    record = make_claim(
        1,
        status=None,
        patient_id=None,
        diagnosis_code="I10",
        amount="-245.00",
        service_date="2024-06-02",
    )
    errors = [
        "Missing required field: patient_id",
        "Missing required field: status",
        "Invalid format for diagnosis_code: I10",
        "Invalid format for amount: -245.00",
        "Amount must be positive",
        "Service date cannot be in the future",
    ]
    assert collect_sorted_rows(
        run_validation(spark, [record]), "errors", "error_count", "is_valid"
    ) == [("; ".join(errors), 6, False)]


def test_format_rules_require_full_match(spark):
    id_cases = {
        "CLM12345678": True,
        "CLM123456789012": True,
        "CLM1234567": False,
        "CLM1234567890123": False,
    }
    id_cases |= {
        "clm12345678": False,
        "CLM12345678\n": False,
        " CLM12345678": False,
        "CLM１２３４５６７８": False,
    }
    amount_cases = {
        "100.00": True,
        "0.01": True,
        "100": False,
        "100.1": False,
        "100.123": False,
        "abc.00": False,
    }
    rows = make_claims_with("claim_id", list(id_cases)) + make_claims_with(
        "amount", list(amount_cases), file_id=2
    )
    results = collect_sorted_rows(
        run_validation(spark, rows), "file_id", "row_no", "is_valid"
    )
    assert [is_valid for *_, is_valid in results] == [
        *id_cases.values(),
        *amount_cases.values(),
    ]


def test_high_amount_warns_without_invalidating_row(spark):
    validated_df = run_validation(
        spark, make_claims_with("amount", ["100000.00", "100000.01"])
    )
    assert collect_sorted_rows(validated_df, "warnings", "is_valid") == [
        ("", True),
        ("High amount detected: $100,000.01", True),
    ]


def test_skips_rules_for_fields_missing_from_header(spark):
    files = [
        file(1, header_fields=header_without("amount")),
        file(2, header_fields=None),
    ]
    validated_df = run_validation(
        spark, [make_claim(1, file_id, amount=None) for file_id in (1, 2, 3)], files
    )
    assert collect_as_dict(validated_df, "file_id", "is_valid") == {
        1: True,
        2: False,
        3: False,
    }


def test_applies_custom_rules(spark):
    weekend_rule = RowRule(
        "Weekend service",
        "service_date",
        weekday("parsed_date") >= 5,
        col("service_date"),
        WARNING,
    )
    rows = make_claims_with("service_date", ["2024-03-08", "2024-03-09"])
    validated_df = run_validation(
        spark, rows, rules=[*standard_rules(TODAY), weekend_rule]
    )
    assert collect_as_dict(validated_df, "row_no", "warnings") == {
        1: "",
        2: "Weekend service: 2024-03-09",
    }


def test_error_rate_thresholds(spark):
    rows = [
        row
        for invalid_count in (1, 2, 5, 6)
        for row in make_file_with_invalid_rows(
            invalid_count, invalid_count, provider_id="PRV12345"
        )
    ]
    validated_df = validate_files(
        *make_delivery_dfs(spark, [file(n) for n in (0, 1, 2, 5, 6)], rows),
        standard_rules(TODAY),
    )
    assert collect_sorted_rows(
        validated_df, "error_rate", "overall_status", "recommendations"
    ) == [
        (0.0, "PASSED", []),
        (1.0, "PASSED", []),
        (2.0, "PASSED", ["Review data quality issues"]),
        (5.0, "PASSED", ["Review data quality issues"]),
        (6.0, "FAILED", ["Review data quality issues"]),
    ]


def test_business_rules(spark):
    rows = [
        *make_claims_with("claim_id", ["A", "A", "A", "a", None, None]),
        *make_claims_with(
            "status", ["approved", None, "APPROVED", "cancelled"], file_id=2
        ),
        *make_claims_with("amount", ["50000.00", "50000.01", "lots"], file_id=3),
        *make_claims_with("amount", ["50000.01"], file_id=4),
    ]
    files = [
        file(1),
        file(2),
        file(3),
        file(4, header_fields=header_without("procedure_code")),
    ]
    assert collect_as_dict(
        check_business_rules(*make_delivery_dfs(spark, files, rows)),
        "file_id",
        "violations",
    ) == {
        1: ["Found 5 duplicate claim IDs"],
        2: ["Found 3 records with invalid status"],
        3: ["Found 1 procedures with amounts over $50,000"],
        4: [],
    }


def test_report_lists_first_100_errors_and_counts_all(spark):
    files = [
        file(1, header_fields=[*CLAIM_FIELDS, "note"]),
        file(2, header_fields=None),
    ]
    rows = make_file_with_invalid_rows(1, 130, size=130, procedure_code="1") + [
        make_claim(131, amount="200000.00")
    ]
    files_df, rows_df = make_delivery_dfs(spark, files, rows[::-1])
    (report,) = (
        build_file_reports(files_df, rows_df.repartition(5), CONTEXT)
        .toArrow()
        .to_pylist()
    )

    results = report["validation_results"]
    expected_errors = ["Invalid format for procedure_code: 1"]
    assert results["data_quality"]["errors"] == [
        {"row": row_no, "errors": expected_errors} for row_no in range(1, 101)
    ]
    assert results["summary"] == {
        "total_records": 131,
        "valid_records": 1,
        "error_records": 130,
        "warnings": [{"row": 131, "warnings": ["High amount detected: $200,000.00"]}],
        "overall_status": "FAILED",
    }
    assert results["file_info"] == {
        "name": "claims/lot-1.csv",
        "size": 2_048,
        "rows": 131,
        "columns": 9,
    }
    assert results["schema_validation"]["extra_fields"] == ["note"]
    assert (
        report["report_key"]
        == "validation-reports/claims_lot-1.csv_validation_20240601_000000.json"
    )
    assert report["report_metadata"]["generated_at"] == "2024-06-01T00:00:00"


def test_loads_rule_settings_from_profile_file(spark, tmp_path):
    default_toml = (
        resources.files("claimwright") / "config" / "rule_profile.toml"
    ).read_text()
    path = tmp_path / "strict.toml"
    path.write_text(
        default_toml.replace(
            "max_amount = 1_000_000.00", "max_amount = 310.39"
        ).replace(', "cancelled"', "")
    )
    assert RuleProfile.load(path) == replace(
        RuleProfile.load(),
        max_amount=Decimal("310.39"),
        statuses=RuleProfile.load().statuses[:-1],
    )
    rows_df = make_df(spark, "claim_rows", [make_claim(1, status="cancelled")])
    assert find_profile_violations(rows_df, RuleProfile.load(), TODAY).isEmpty()
    assert collect_as_dict(
        find_profile_violations(rows_df, RuleProfile.load(path), TODAY),
        "rule_name",
        "raw_value",
    ) == {
        "amount_range": "310.40",
        "status_value": "cancelled",
    }


def test_quality_score_before_and_after_cleaning(spark):
    rows = [
        make_claim(1),
        make_claim(2, claim_id=None),
        make_claim(3, diagnosis_code="INVALID", amount="-245.00"),
        make_claim(4, claim_id="CLM00000004", service_date="2025-01-18"),
        make_claim(5, claim_id="CLM00000004"),
    ]
    files_df, rows_df = make_delivery_dfs(spark, [file(1), file(2)], rows)
    metrics_df = quality.compute_run_metrics(
        files_df, rows_df, clean_claims(rows_df), TODAY
    )
    columns = (
        "file_id",
        "input_records",
        "output_records",
        "duplicate_claims",
        "future_dates",
        "quality_score",
    )
    assert collect_sorted_rows(metrics_df, *columns) == [
        (1, 5, 3, 1, 1, 70.0),
        (2, 0, 0, 0, 0, 0.0),
    ]
    raw_profile_df = quality.profile_files(cast_claim_types(rows_df), TODAY)
    assert collect_sorted_rows(
        raw_profile_df, "claim_id_completeness", "quality_score"
    ) == [(80.0, 50.0)]


def test_completeness_penalty_applies_only_below_target(spark):
    rows_df = make_df(
        spark,
        "claim_rows",
        make_file_with_invalid_rows(1, 5, patient_id=None)
        + make_file_with_invalid_rows(2, 6, patient_id=None),
    )
    assert collect_as_dict(
        quality.profile_files(cast_claim_types(rows_df), TODAY),
        "file_id",
        "quality_score",
    ) == {1: 100.0, 2: 97.0}


def test_acceptance_thresholds_are_inclusive(spark):
    rows = [
        *make_file_with_invalid_rows(
            1, 2, procedure_code="1", loaded_at=ago(days=9, minutes=5)
        ),
        *make_file_with_invalid_rows(
            2, 3, procedure_code="1", loaded_at=ago(days=9, minutes=4)
        ),
        *make_file_with_invalid_rows(3, 41, claim_id=None),
    ]
    checks_df = quality.acceptance_checks(
        *make_delivery_dfs(spark, [file(1), file(2), file(3)], rows), TODAY
    )
    assert collect_as_dict(checks_df, "file_id", "failed_checks") == {
        1: "",
        2: "accuracy,timeliness",
        3: "completeness,accuracy,duplicates",
    }
