"""Evaluate models against simple baselines on held-out claims, and on synthetic claims with known outcomes."""

from datetime import date, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from claimwright.jobs.scoring import run_claim_scoring, run_model_training
from claimwright.models import classifiers
from claimwright.models.amounts import AmountModel
from claimwright.models.forecasts import forecast_volume
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.enrichment import classify_claims
from claimwright.queries import predictions
from claimwright.queries.cross_checks import load_cross_check_sql
from claimwright.queries.predictions import RISK_CUTOFF, TRAINING_END
from tests.builders import (
    AS_OF,
    collect_as_dict,
    make_claim,
    make_claims_with,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tests.compare import run_queries, run_sql

# Maps each prediction query to its key columns, followed by its prediction column.
PREDICTED_COLUMNS = {
    predictions.denial_prediction: ["claim_id", "denial_probability"],
    predictions.expected_amount_model: ["claim_id", "expected_amount"],
    predictions.patient_risk_prediction: ["patient_id", "risk_probability"],
    predictions.claim_volume_forecast: [
        "diagnosis_category",
        "service_date",
        "forecast_claims",
    ],
}


def area_under_roc(labels, scores):
    labels = np.asarray(labels, bool)
    ranks = pd.Series(np.asarray(scores, float)).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def make_classified_claims(spark, rows):
    return classify_claims(clean_claims(make_df(spark, "claim_rows", rows)))


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def current(data_dir):
    return (
        run_sql(load_cross_check_sql("current_claims"), data_dir)
        .to_pandas()
        .astype({"amount": float})
    )


@pytest.fixture(scope="module")
def results(spark, data_dir):
    tables = run_queries(
        spark, data_dir, [*PREDICTED_COLUMNS, predictions.provider_segments]
    )
    return {query: table.to_pandas() for query, table in tables.items()}


def test_denial_auc_exceeds_procedure_denial_rate_baseline(results, current):
    scored = results[predictions.denial_prediction]
    assert sorted(scored.claim_id) == sorted(
        current[current.service_date >= TRAINING_END].claim_id
    )
    assert scored.denial_probability.between(0, 1).all()

    training = current[
        (current.service_date < TRAINING_END)
        & current.status.isin(["APPROVED", "DENIED"])
    ]
    is_denied = training.status == "DENIED"
    adjudicated = scored.dropna().merge(current, on="claim_id")
    baseline = adjudicated.procedure_code.map(
        is_denied.groupby(training.procedure_code).mean()
    ).fillna(is_denied.mean())
    assert (adjudicated.denied == (adjudicated.status == "DENIED")).all()
    assert area_under_roc(
        adjudicated.denied, adjudicated.denial_probability
    ) > area_under_roc(adjudicated.denied, baseline)
    assert adjudicated.denial_probability.mean() == pytest.approx(
        adjudicated.denied.mean(), abs=0.03
    )


def test_amount_model_outperforms_procedure_median_baseline(results, current):
    scored = (
        results[predictions.expected_amount_model]
        .drop(columns="amount")
        .merge(current, on="claim_id")
    )
    training = current[current.service_date < TRAINING_END]
    medians = training.groupby("procedure_code").amount.median()
    baseline = scored.procedure_code.map(medians).fillna(training.amount.median())
    assert len(scored) == len(current) - len(training)
    assert (
        np.log(scored.expected_amount / scored.amount).abs().mean()
        < np.log(baseline / scored.amount).abs().mean()
    )


def test_patient_risk_auc_is_no_worse_than_claim_count_baseline(results, current):
    scored = (
        results[predictions.patient_risk_prediction]
        .set_index("patient_id")
        .sort_index()
    )
    past_counts = (
        current[current.service_date < RISK_CUTOFF].groupby("patient_id").size()
    )
    future_amounts = (
        current[current.service_date.between(RISK_CUTOFF, RISK_CUTOFF + timedelta(89))]
        .groupby("patient_id")
        .amount
    )
    labels = ((future_amounts.size() > 5) | (future_amounts.sum() > 20_000)).reindex(
        past_counts.index, fill_value=False
    )
    assert (scored.past_claims == past_counts).all() and (
        scored.raised_risk == labels
    ).all()
    assert area_under_roc(labels, scored.risk_probability) >= area_under_roc(
        labels, past_counts
    )


def test_forecast_outperforms_seasonal_naive_baseline(results, current):
    forecast = results[predictions.claim_volume_forecast]
    counts = current.groupby(["diagnosis_category", "service_date"]).size()
    keys = list(zip(forecast.diagnosis_category, forecast.service_date))
    baseline = [
        counts.get(
            (category, day - timedelta(weeks=(day - TRAINING_END).days // 7 + 1)), 0
        )
        for category, day in keys
    ]
    assert len(keys) == 10 * 28 and list(forecast.actual_claims) == [
        counts.get(key, 0) for key in keys
    ]
    actual = forecast.actual_claims
    assert (actual - forecast.forecast_claims).abs().sum() < (
        actual - baseline
    ).abs().sum()


def test_segment_inertia_is_no_worse_than_dominant_category_baseline(results, data_dir):
    claims = run_sql(load_cross_check_sql("classified_claims"), data_dir).to_pandas()
    counts = pd.crosstab(claims.provider_id, claims.diagnosis_category)
    profiles = counts[counts.sum(axis=1) >= 20].apply(
        lambda row: row / row.sum(), axis=1
    )
    assignments = (
        results[predictions.provider_segments].set_index("provider_id").sort_index()
    )

    centroids = profiles.groupby(assignments.segment).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    baseline_residuals = profiles - profiles.groupby(profiles.idxmax(axis=1)).transform(
        "mean"
    )
    assert (
        list(assignments.index) == list(profiles.index)
        and assignments.segment.max() == len(centroids) - 1 < 10
    )
    assert np.allclose(
        assignments.distance, distances[range(len(assignments)), assignments.segment]
    )
    assert (distances.argmin(axis=1) == assignments.segment).mean() >= 0.99
    assert (assignments.distance**2).sum() <= (baseline_residuals**2).to_numpy().sum()


def test_predictions_have_no_target_leakage(spark, tmp_path):
    rng = Random(6)
    past_claims = [
        make_claim(
            n,
            patient_id=f"P{rng.randrange(rng.choice([3, 30]))}",
            service_date=str(RISK_CUTOFF - timedelta(rng.randint(1, 200))),
            amount=str(rng.randint(50, 500)),
            status=rng.choice(["approved", "denied"]),
        )
        for n in range(150)
    ]
    results = []
    for scenario, (amount, status, day) in {
        "calm": ("110", "approved", "04"),
        "wild": ("990", "denied", "05"),
    }.items():
        outcome = {"service_date": f"2024-03-{day}", "amount": amount, "status": status}
        future_claims = [make_claim(n, 2, patient_id="P7", **outcome) for n in range(9)]
        input_dir = write_tables(
            tmp_path / scenario, claim_rows=past_claims + future_claims
        )
        results.append(run_queries(spark, input_dir, list(PREDICTED_COLUMNS)))

    for query, (*key_cols, prediction_col) in PREDICTED_COLUMNS.items():
        baseline, perturbed = (
            list(tables[query].to_pandas().sort_values(key_cols)[prediction_col])
            for tables in results
        )
        assert baseline and baseline == pytest.approx(perturbed), prediction_col


def test_saved_denial_model_scores_unseen_and_missing_codes(spark, out):
    outcomes = [("11111", "denied"), ("22222", "approved"), ("22222", "pending")] * 20
    training = make_classified_claims(
        spark,
        [
            make_claim(n, procedure_code=code, status=s)
            for n, (code, s) in enumerate(outcomes)
        ],
    )
    classifiers.train_denial_model(training).save(out)
    new_claims = make_classified_claims(
        spark, make_claims_with("procedure_code", ["11111", "22222", "33333", None])
    ).drop("status")
    scores = collect_as_dict(
        classifiers.score_denials(PipelineModel.load(out), new_claims),
        "procedure_code",
        "denial_probability",
    )
    assert scores["11111"] > 0.7 and scores["22222"] < 0.3
    assert [scores["33333"], scores[None]] == pytest.approx([0.5, 0.5], abs=0.01)


@pytest.mark.parametrize(
    ("status", "probability"), [("pending", 0.5), ("approved", 0.0), ("denied", 1.0)]
)
def test_denial_model_handles_fewer_than_two_classes(spark, status, probability):
    claims = make_classified_claims(spark, [make_claim(1, status=status)])
    scored = classifiers.score_denials(classifiers.train_denial_model(claims), claims)
    assert collect_sorted_rows(scored, "denial_probability") == [(probability,)]


def test_saved_amount_model_is_robust_to_amounts_in_cents(spark, out):
    prices = [
        ("11111", "100"),
        ("11111", "100"),
        ("11111", "10000"),
        ("22222", "400"),
        ("22222", "400"),
    ] * 10
    AmountModel.train(
        make_classified_claims(
            spark,
            [
                make_claim(n, procedure_code=c, amount=a)
                for n, (c, a) in enumerate(prices)
            ],
        ),
        out,
    )
    scored = AmountModel(spark, out).score(
        make_classified_claims(
            spark, make_claims_with("procedure_code", ["11111", "33333", None])
        )
    )
    expected = {"11111": 100, "33333": 400, None: 400}
    assert collect_as_dict(
        scored, "procedure_code", "expected_amount"
    ) == pytest.approx(expected, rel=0.01)


def test_forecast_captures_weekly_seasonality_and_level_shift(spark):
    days = [TRAINING_END - timedelta(days_ago) for days_ago in range(1, 141)]
    service_dates = [
        day
        for day in days
        if day.weekday() < 5
        for _ in range(6 if (TRAINING_END - day).days <= 14 else 2)
    ]
    forecast = forecast_volume(
        make_classified_claims(
            spark, make_claims_with("service_date", list(map(str, service_dates)))
        ),
        TRAINING_END,
    )
    for day, claim_count in collect_as_dict(
        forecast, "service_date", "forecast_claims"
    ).items():
        assert claim_count == pytest.approx(6 if day.weekday() < 5 else 0)


def test_forecast_handles_gap_in_recent_history(spark):
    service_dates = [
        str(TRAINING_END - timedelta(days_ago)) for days_ago in range(92, 292)
    ]
    forecast = forecast_volume(
        make_classified_claims(spark, make_claims_with("service_date", service_dates)),
        TRAINING_END,
    )
    assert list(
        collect_as_dict(forecast, "service_date", "forecast_claims").values()
    ) == pytest.approx([1] * 28, abs=0.02)


def test_scoring_new_claims_with_saved_models_is_idempotent(spark, tmp_path, out):
    samples = [("11111", "100", "denied"), ("22222", "400", "approved")] * 20
    fields = ("procedure_code", "amount", "status")
    history = [
        make_claim(n, **dict(zip(fields, sample))) for n, sample in enumerate(samples)
    ]
    model_dir = str(tmp_path / "models")
    run_model_training(
        spark, write_tables(tmp_path / "history", claim_rows=history), model_dir
    )

    new_input_dir = write_tables(
        tmp_path / "later",
        claim_rows=make_claims_with("procedure_code", ["11111", "22222"], file_id=2),
    )
    for _ in range(2):
        scores = run_claim_scoring(spark, new_input_dir, model_dir, out)
    (low_amount, high_denial_prob), (high_amount, low_denial_prob) = (
        collect_sorted_rows(scores, "expected_amount", "denial_probability")
    )
    assert (low_amount, high_amount) == pytest.approx(
        (100, 400), rel=0.01
    ) and high_denial_prob > 0.7 > 0.3 > low_denial_prob


def test_injected_anomalous_providers_rank_highest_in_peer_group(spark, tmp_path):
    rng = Random(8)
    rows, feed = [], []
    for file_id, provider in enumerate(
        ["DEAR", "EXOTIC", "TWICE", "UNLISTED", *(f"PRV{n}" for n in range(25))]
    ):
        for n in range(40):
            claim_fields = {
                "patient_id": f"P{n // 2 if provider == 'TWICE' else n}",
                "procedure_code": str(
                    90_000 + n if provider == "EXOTIC" else rng.randrange(3)
                ),
                "amount": str(rng.randint(95, 105) * (3 if provider == "DEAR" else 1)),
            }
            rows.append(make_claim(n, file_id, provider_id=provider, **claim_fields))
        provider_fields = {
            "provider_id": provider,
            "effective_date": date(2020, 1, 1),
            "specialty": "general",
        }
        feed += (
            []
            if provider == "UNLISTED"
            else [{"change_id": file_id, "received_at": AS_OF} | provider_fields]
        )
    rows.append(
        make_claim(1, 99, provider_id="RARE", amount="99999", procedure_code=None)
    )

    scores = predictions.provider_anomaly_scores(
        spark, write_tables(tmp_path, claim_rows=rows, provider_feed=feed)
    )
    flagged = collect_as_dict(scores.dropna(), "provider_id", "review_reason")
    assert flagged == {"DEAR": "price", "EXOTIC": "mix", "TWICE": "repeat"}
    ranking = collect_sorted_rows(scores, "specialty", "peer_rank", "anomaly_score")
    unknown_specialty_ranks = [("unknown", 1), ("unknown", 2)]
    assert [row[:2] for row in ranking] == [
        ("general", rank) for rank in range(1, 29)
    ] + unknown_specialty_ranks
    assert [row[2] for row in ranking] == sorted(
        (row[2] for row in ranking), reverse=True
    )
