"""Estimate a claim's expected amount from its procedure, provider and diagnosis."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, exp, lit, log

from claimwright.functions.logic import rounded_percentile
from claimwright.plans.staging import materialize
from claimwright.sinks.files import write_table

# Factors in fitting order, each mapped to its prior strength: the claim count at which a
# level's effect is shrunk by half.
FACTORS = {"procedure_code": 0.1, "provider_id": 5.0, "diagnosis_category": 50.0}


@dataclass(frozen=True)
class AmountModel:
    """Multiplicative model of a base price and one effect per factor, stored as Parquet tables under ``path``.

    Each effect is the median log-scale residual after the earlier factors, shrunk towards zero for
    levels with few claims. Medians make the fit robust to outliers such as a file billed in cents.
    """

    spark: SparkSession
    path: str

    @classmethod
    def train(cls, claims: DataFrame, path: str) -> "AmountModel":
        """Fit the model to classified claims and save it."""
        examples = materialize(claims.select(*FACTORS, log("amount").alias("residual")))
        median = rounded_percentile(col("residual"), 0.5)
        base = write_table(
            examples.agg(coalesce(median, lit(0.0)).alias("effect")), f"{path}/base"
        )
        examples = examples.withColumn(
            "residual", col("residual") - base.first().effect
        )
        for factor, prior_strength in FACTORS.items():
            shrunk_effect = median * count("*") / (count("*") + prior_strength)
            effects = (
                examples.dropna(subset=factor)
                .groupBy(factor)
                .agg(shrunk_effect.alias("effect"))
            )
            examples = _apply_factor_effects(
                examples,
                "residual",
                -1,
                write_table(effects, f"{path}/{factor}"),
                factor,
            )
        return cls(claims.sparkSession, path)

    def score(self, claims: DataFrame) -> DataFrame:
        """Add ``expected_amount``. A null or unseen level has no effect."""
        base = self.spark.read.schema("effect double").parquet(f"{self.path}/base")
        scored = claims.withColumn("log_amount", base.scalar())
        for factor in FACTORS:
            effects = self.spark.read.schema(f"{factor} string, effect double").parquet(
                f"{self.path}/{factor}"
            )
            scored = _apply_factor_effects(scored, "log_amount", 1, effects, factor)
        return scored.select(
            *claims.columns, exp("log_amount").alias("expected_amount")
        )


def _apply_factor_effects(
    df: DataFrame, column: str, sign: int, effects: DataFrame, factor: str
) -> DataFrame:
    adjusted = col(column) + sign * coalesce("effect", lit(0.0))
    return df.join(effects, factor, "left").withColumn(column, adjusted).drop("effect")
