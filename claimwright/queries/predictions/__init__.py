"""Queries that train models on earlier claims and score later ones, plus provider peer comparisons.

Model artifacts are saved to ``model_dir``, or to a work folder if it is not provided.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimwright.context import RunContext
from claimwright.jobs.scoring import run_claim_scoring, run_model_training
from claimwright.models import classifiers, provider_anomalies, segments
from claimwright.models.amounts import AmountModel
from claimwright.models.forecasts import forecast_volume
from claimwright.operators.providers import build_provider_history
from claimwright.plans.staging import materialize, work_folder
from claimwright.queries.common import (
    DEFAULT_CONTEXT,
    DEFAULT_CUTOVER,
    read_claims,
    read_current_claims,
)
from claimwright.sinks.files import write_table
from claimwright.sources.tables import read_table

TRAINING_END = DEFAULT_CUTOVER.date()
# Early enough for a full risk horizon to elapse before the default reporting time.
RISK_CUTOFF = date(2024, 2, 1)

_BILLING_FIELDS = (
    "provider_id",
    "service_date",
    "diagnosis_code",
    "procedure_code",
    "amount",
)


def denial_prediction(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a model on claims before the cutoff, then predict denial probability for the rest."""
    claims = materialize(
        read_current_claims(spark, data_dir, *_BILLING_FIELDS, "status", "payer_code")
    )
    model = classifiers.train_denial_model(claims.filter(col("service_date") < cutoff))
    model.write().overwrite().save(
        f"{model_dir or work_folder(spark, 'models')}/denials"
    )
    predictions = classifiers.score_denials(
        model, claims.filter(col("service_date") >= cutoff)
    )
    return predictions.select(
        "claim_id", classifiers.is_denied().alias("denied"), "denial_probability"
    )


def expected_amount_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = TRAINING_END,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save a model on claims before the cutoff, then predict the expected amount for the rest."""
    claims = materialize(read_current_claims(spark, data_dir, *_BILLING_FIELDS))
    model_path = f"{model_dir or work_folder(spark, 'models')}/amounts"
    model = AmountModel.train(claims.filter(col("service_date") < cutoff), model_path)
    return model.score(claims.filter(col("service_date") >= cutoff)).select(
        "claim_id", "amount", "expected_amount"
    )


def claim_scoring_job(
    spark: SparkSession,
    data_dir: str,
    cutover: datetime = DEFAULT_CUTOVER,
    model_dir: str | None = None,
) -> DataFrame:
    """Train and save models on records loaded before the cutover, then score those loaded at or after it."""
    model_dir = model_dir or work_folder(spark, "models")
    run_model_training(spark, data_dir, model_dir, before=cutover)
    return run_claim_scoring(
        spark, data_dir, model_dir, work_folder(spark, "scores"), since=cutover
    ).drop("loaded_at")


def patient_risk_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = RISK_CUTOFF
) -> DataFrame:
    """Predict each patient's probability of reaching an elevated risk tier in the 90 days from the cutoff."""
    claims = read_current_claims(
        spark, data_dir, "patient_id", "service_date", "amount"
    )
    return classifiers.predict_raised_risk(claims, cutoff)


def claim_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Return forecast and actual claim volume per diagnosis category for four weeks from the cutoff."""
    return forecast_volume(
        read_current_claims(spark, data_dir, "service_date", "diagnosis_code"), cutoff
    )


def provider_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign providers to segments by diagnosis mix and save each segment's size and profile."""
    assignments = segments.segment_providers(
        segments.provider_profiles(read_claims(spark, data_dir))
    )
    write_table(
        segments.segment_summary(assignments),
        f"{model_dir or work_folder(spark, 'models')}/segments",
    )
    return assignments.drop("profile")


def provider_anomaly_scores(
    spark: SparkSession, data_dir: str, context: RunContext = DEFAULT_CONTEXT
) -> DataFrame:
    """Rank providers by deviation from their peers in prices, procedures and repeat billing."""
    history = build_provider_history(read_table(spark, data_dir, "provider_feed"))
    return provider_anomalies.provider_anomaly_scores(
        read_claims(spark, data_dir), history, context.today
    )
