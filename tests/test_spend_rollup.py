import re

from claimwright.queries import analytics
from tests.builders import make_claim, collect_sorted_rows, write_tables
from tests.compare import physical_plan


def test_counts_distinct_patients_without_grouping_by_patient_and_subtotal(
    spark, tmp_path
):
    visits = [
        ("A", "2023-12-31", "J45"),
        ("A", "2024-01-01", "J45"),
        ("A", "2024-02-01", "J45"),
    ]
    visits += [
        ("A", "2024-02-02", "C10"),
        ("B", "2024-02-03", "C10"),
        ("B", "2024-02-04", "C10"),
    ]
    rows = [
        make_claim(n, patient_id=patient_id, service_date=date, diagnosis_code=code)
        for n, (patient_id, date, code) in enumerate(visits)
    ]
    rollup_df = analytics.spend_rollup(spark, write_tables(tmp_path, claim_rows=rows))
    actual = collect_sorted_rows(
        rollup_df,
        "period_label",
        "diagnosis_category",
        "claim_count",
        "unique_patients",
    )

    assert len(actual) == 20
    for period, respiratory_count in [
        ("2024-02", 1),
        ("2024-Q1", 2),
        ("2024", 2),
        ("All", 3),
    ]:
        expected = [
            ("All", 3 + respiratory_count, 2),
            ("Oncology", 3, 2),
            ("Respiratory", respiratory_count, 1),
        ]
        assert [row[1:] for row in actual if row[0] == period] == expected
    assert not re.search(
        r"keys=\[patient_id[^\]]*(period_label|diagnosis_category)",
        physical_plan(rollup_df),
    )
