"""Check approximate aggregates, sampling, similarity search and compaction against exact results."""

from itertools import combinations
from random import Random

import pytest

from claimwright.operators import similar_files
from claimwright.operators.distributions import audit_sample
from claimwright.queries import analytics, curation
from claimwright.queries.common import read_current_claims
from claimwright.queries.cross_checks import load_cross_check_sql
from tests.builders import make_claim, make_df, collect_sorted_rows
from tests.compare import assert_same_rows, run_sql

CLASSIFIED_CLAIMS_SQL = load_cross_check_sql("classified_claims")


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/sf0.01"


def test_approx_unique_patients_are_within_tolerance(spark, data_dir):
    sql = f"""
        SELECT label, category, count(*) AS claims, count(DISTINCT patient_id) AS patients
        FROM ({CLASSIFIED_CLAIMS_SQL}), unnest([diagnosis_category, 'All']) AS c(category), unnest([
            strftime(service_date, '%Y-%m'),
            strftime(service_date, '%Y-Q') || service_quarter,
            strftime(service_date, '%Y')
        ]) AS p(label)
        GROUP BY ALL ORDER BY ALL"""
    exact = [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]
    estimated = collect_sorted_rows(analytics.approx_unique_patients(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], rel=0.04
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = f"SELECT service_year, diagnosis_category, list(amount ORDER BY amount) FROM ({CLASSIFIED_CLAIMS_SQL}) GROUP BY ALL"
    amounts_by_group = {
        (year, category): amounts
        for year, category, amounts in map(
            dict.values, run_sql(sql, data_dir).to_pylist()
        )
    }
    for year, category, count, *estimates in collect_sorted_rows(
        analytics.approx_amount_quantiles(spark, data_dir)
    ):
        amounts = amounts_by_group.pop((year, category))
        assert count == len(amounts) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99, 0.999), estimates):
            rank_errors = [
                abs(rank - quantile * count)
                for rank, amount in enumerate(amounts, 1)
                if amount == estimate
            ]
            assert min(rank_errors) <= 0.001 * count + 1
    assert not amounts_by_group


def test_changing_salt_changes_sample_but_preserves_total_weight(spark, sample_dir):
    claims_df = read_current_claims(spark, sample_dir, "diagnosis_code", "amount")
    first_sample, second_sample = (
        dict(collect_sorted_rows(audit_sample(claims_df, salt), "claim_id", "weight"))
        for salt in ("one", "two")
    )
    assert first_sample.keys() != second_sample.keys()
    assert [sum(first_sample.values()), sum(second_sample.values())] == pytest.approx(
        [claims_df.count()] * 2
    )


def test_near_duplicate_files_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similar_files, "_TILE_FILES", 2)
    monkeypatch.setattr(similar_files, "_SLICE_IDS", 150)
    rng = Random(9)
    id_sets = []
    for cluster in range(12):
        ids = [f"{cluster}-{n}" for n in range(rng.randint(7, 40) if cluster else 400)]
        for _ in range(7):
            sampled_ids = rng.sample(ids, len(ids) - rng.choice([0, 0, 1, 2, 4]))
            id_sets.append(
                {
                    *sampled_ids,
                    *(
                        f"own-{len(id_sets)}-{n}"
                        for n in range(rng.choice([0, 0, 1, 3]))
                    ),
                    "NA",
                    "",
                }
            )
    rows = [
        make_claim(n, file_id, claim_id=claim_id)
        for file_id, ids in enumerate(id_sets)
        for n, claim_id in enumerate([*ids, "NA"])
    ]
    expected = [
        (
            a,
            b,
            len(id_sets[a] & id_sets[b]),
            len(id_sets[a] & id_sets[b]) / len(id_sets[a] | id_sets[b]),
        )
        for a, b in combinations(range(len(id_sets)), 2)
        if min(len(id_sets[a]), len(id_sets[b])) >= 10
        and 5 * len(id_sets[a] & id_sets[b]) >= 4 * len(id_sets[a] | id_sets[b])
    ]
    assert {0.8, 1.0} <= {pair[3] for pair in expected}
    assert (
        collect_sorted_rows(
            similar_files.near_duplicate_files(make_df(spark, "claim_rows", rows))
        )
        == expected
    )


def test_compaction_preserves_all_clean_claims(spark, odd_dir):
    monthly_stats = curation.compact_claims_table(spark, odd_dir).toArrow()
    sql = f"""
        SELECT service_year, service_month, count(*) AS claim_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
            count(DISTINCT file_id) AS source_files, count(DISTINCT date_trunc('quarter', loaded_at)) AS files_before,
            1::BIGINT AS files_after
        FROM ({CLASSIFIED_CLAIMS_SQL}) GROUP BY service_year, service_month"""
    assert_same_rows(monthly_stats, run_sql(sql, odd_dir))
