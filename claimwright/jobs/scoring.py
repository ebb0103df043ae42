"""Train the denial and amount models once, and use them to score new claims."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from claimwright.fields import CLAIM_FIELDS, ROW_KEY
from claimwright.functions.times import in_time_range
from claimwright.models.amounts import AmountModel
from claimwright.models.classifiers import score_denials, train_denial_model
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.enrichment import classify_claims
from claimwright.operators.versions import get_latest_versions
from claimwright.plans.staging import materialize, run_together
from claimwright.sinks.files import append_rows, read_table_or_empty
from claimwright.sources.tables import read_table


def run_model_training(
    spark: SparkSession, input_dir: str, model_dir: str, before: datetime | None = None
) -> None:
    """Train and save both models, using each claim's latest record loaded prior to the ``before`` cutoff."""
    rows = read_table(spark, input_dir, "claim_rows").filter(
        in_time_range("loaded_at", None, before)
    )
    training_df = materialize(
        classify_claims(
            get_latest_versions(clean_claims(rows), *CLAIM_FIELDS, "payer_code")
        )
    )
    run_together(
        spark,
        lambda: train_denial_model(training_df)
        .write()
        .overwrite()
        .save(f"{model_dir}/denials"),
        lambda: AmountModel.train(training_df, f"{model_dir}/amounts"),
    )


def run_claim_scoring(
    spark: SparkSession,
    input_dir: str,
    model_dir: str,
    output_dir: str,
    since: datetime | None = None,
) -> DataFrame:
    """Score clean records loaded from ``since`` onward with the saved models, and return all stored scores.

    Each score depends only on the models and the record. Existing scores are not overwritten.
    """
    time_filter = in_time_range("loaded_at", since, None)
    path = f"{output_dir}/claim_scores"
    claims = classify_claims(
        clean_claims(read_table(spark, input_dir, "claim_rows").filter(time_filter))
    )
    denial_model = PipelineModel.load(f"{model_dir}/denials")
    amount_model = AmountModel(spark, f"{model_dir}/amounts")
    scored = amount_model.score(score_denials(denial_model, claims))
    scores = scored.select(
        *ROW_KEY,
        "claim_id",
        "amount",
        "denial_probability",
        "expected_amount",
        "loaded_at",
    )
    existing_keys = (
        read_table_or_empty(spark, path, scores.schema)
        .filter(time_filter)
        .select(*ROW_KEY)
    )
    append_rows(scores.join(existing_keys, list(ROW_KEY), "left_anti"), path)
    return read_table_or_empty(spark, path, scores.schema)
