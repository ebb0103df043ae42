"""Score document quality with hierarchical empirical Bayes, combining text features with site-level priors.

A logistic model of the text gives each document a probability of being good. These are summed by host
and by path within the host. A host's rate is shrunk towards the corpus's and a path's towards its
host's, with stronger shrinkage for smaller groups and lower between-group variance. The leave-one-out
rate is the prior, which is updated with the text's likelihood ratio. The prior therefore decides
borderline texts, while strong evidence in the text overrides it. Toxic texts are rejected on their
words alone, regardless of quality or source.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    xxhash64,
)

from claimwright.llm.staging import stage, stage_result
from claimwright.llm.text_features import FEATURES, text_features
from claimwright.llm.toxic_words import ToxicWords
from claimwright.plans.skew import skew_aware_join
from claimwright.plans.staging import work_scope

MAX_TRAINING_ROWS = 50_000
MAX_TOXIC_SCORE = 0.5

_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50
# Minimum and maximum effective sample size of a prior, in documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityModel:
    """A model of the good-to-bad log likelihood ratio, linear in ``FEATURES``, with the log odds of the labels."""

    weights: tuple[float, ...]
    bias: float
    label_log_odds: float
    toxic_words: ToxicWords = ToxicWords()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "QualityModel":
        """Fit the model on ``labels``: ``doc_id``, ``quality`` (1 good, 0 bad) and optionally ``toxic`` (1 or 0).

        At most ``max_training_rows`` labelled documents are sampled by a hash of their id, and only
        their features are collected to the driver. Null labels are skipped and duplicates averaged.
        If several texts share an id, the lexicographically greatest is used. A label without examples
        of both classes is not learned and rejects no text.
        """
        with work_scope():
            examples = _sample_training_examples(docs, labels, max_training_rows)
            toxic_words = ToxicWords.fit(examples)
            sample = examples.select(
                "doc_id", "quality", text_features(col("text")).alias("features")
            ).toArrow()
        sample = sample.drop_null().sort_by("doc_id")
        targets = sample["quality"].to_numpy()
        if len(set(targets)) < 2:
            return cls((0.0,) * len(FEATURES), 0.0, 0.0, toxic_words)
        features = (
            sample["features"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(FEATURES))
        )
        weights, intercept = _fit_logistic_regression(features, targets)
        log_odds = math.log(targets.mean() / (1 - targets.mean()))
        return cls(tuple(weights.tolist()), intercept - log_odds, log_odds, toxic_words)

    def score(
        self, docs: DataFrame, host: Column, path: Column, threshold: float = 0.5
    ) -> DataFrame:
        """Return probabilities and a keep flag: ``(doc_id, text_score, host_prior, path_prior, score, toxic_score, keep)``.

        A row is kept if ``score`` reaches the threshold and ``toxic_score`` is at most ``MAX_TOXIC_SCORE``.
        Every input row yields one row and contributes to its site's prior, including duplicates and null ids.
        A null host or path forms its own group. A text without words scores 0 and does not affect the
        priors; all others are scored in full. Other columns are ignored, and empty input gives empty output.
        """

        def build_scores() -> DataFrame:
            featurized = docs.select(
                "doc_id",
                xxhash64(host).alias("host"),
                xxhash64(path).alias("path"),
                text_features(col("text")).alias("features"),
                _sigmoid(self.toxic_words.log_odds(col("text"))).alias("toxic_score"),
            )
            log_likelihood_ratio = sum(
                (col("features")[i] * weight for i, weight in enumerate(self.weights)),
                lit(self.bias),
            )
            text_score = _sigmoid(log_likelihood_ratio + self.label_log_odds)
            scored = featurized.withColumns(
                {"evidence": log_likelihood_ratio, "text_score": text_score}
            )
            scored_with_priors = _with_priors(stage(scored.drop("features")))
            prior_log_odds = log("path_prior") - log(1 - col("path_prior"))
            score = coalesce(_sigmoid(col("evidence") + prior_log_odds), lit(0.0))
            keep = (score >= threshold) & (col("toxic_score") <= MAX_TOXIC_SCORE)
            result_columns = (score.alias("score"), "toxic_score", keep.alias("keep"))
            return scored_with_priors.select(
                "doc_id", "text_score", "host_prior", "path_prior", *result_columns
            )

        return stage_result(docs.sparkSession, build_scores)

    def filter(
        self, docs: DataFrame, host: Column, path: Column, threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that ``score`` keeps, with all columns. Rows sharing an id are all dropped if any fails."""
        rejected = (
            self.score(docs, host, path, threshold)
            .filter(~col("keep"))
            .select("doc_id")
        )
        return docs.join(
            rejected, docs["doc_id"].eqNullSafe(rejected["doc_id"]), "left_anti"
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample and stage ``(doc_id, quality, toxic, text)`` for at most ``max_rows`` labelled ids."""
    toxic = col("toxic") if "toxic" in labels.columns else lit(None).cast("double")
    doc_labels = labels.groupBy("doc_id").agg(
        avg("quality").alias("quality"), avg(toxic).alias("toxic")
    )
    doc_labels = doc_labels.dropna(how="all", subset=["quality", "toxic"])
    doc_labels = stage(doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"))
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = (
        doc_labels.filter(sample_key * doc_labels.count() <= max_rows)
        .orderBy(sample_key)
        .limit(max_rows)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    return stage(
        examples.groupBy("doc_id", "quality", "toxic").agg(F.max("text").alias("text"))
    )


def _with_priors(scored: DataFrame) -> DataFrame:
    """Add ``host_prior`` and ``path_prior``: the leave-one-out posterior rates of good documents."""
    row_score = coalesce("text_score", lit(0.0))
    path_stats = stage(
        scored.groupBy("host", "path").agg(
            count("text_score").alias("n"), F.sum(row_score).alias("good")
        )
    )
    host_stats = stage(
        path_stats.groupBy("host").agg(
            F.sum("n").alias("n"), F.sum("good").alias("good")
        )
    )
    n, good = host_stats.agg(F.sum("n"), F.sum("good")).first()
    global_rate = lit(((good or 0) + 0.5) / ((n or 0) + 1))
    host_strength = _estimate_prior_strength(host_stats, global_rate)

    site_stats = skew_aware_join(
        path_stats, host_stats.toDF("host", "host_n", "host_good"), ["host"]
    )
    # Compare each path with the rest of its host; otherwise a host's only path would never appear to differ.
    other_paths_rate = _posterior_mean(
        col("host_good") - col("good"),
        col("host_n") - col("n"),
        global_rate,
        host_strength,
    )
    path_strength = _estimate_prior_strength(
        site_stats.filter(col("host_n") > col("n")), other_paths_rate
    )

    row_weight = col("text_score").isNotNull().cast("int")
    return (
        skew_aware_join(scored, stage(site_stats), ["host", "path"])
        .withColumn(
            "host_prior",
            _posterior_mean(
                col("host_good") - row_score,
                col("host_n") - row_weight,
                global_rate,
                host_strength,
            ),
        )
        .withColumn(
            "path_prior",
            _posterior_mean(
                col("good") - row_score,
                col("n") - row_weight,
                col("host_prior"),
                path_strength,
            ),
        )
    )


def _posterior_mean(good: Column, n: Column, prior: Column, strength: float) -> Column:
    """Return the mean of a beta posterior, clamped away from 0 and 1."""
    return least(
        greatest((good + prior * strength) / (n + strength), lit(1e-9)), lit(1 - 1e-9)
    )


def _estimate_prior_strength(groups: DataFrame, expected_rate: Column) -> float:
    """Estimate the effective sample size of the parent's rate, by the method of moments for a beta-binomial.

    With intra-group correlation r, a group of size n has 1 + (n - 1) r times the binomial variance.
    """
    n = col("n")
    dispersion = (col("good") - n * expected_rate) ** 2 / (
        n * expected_rate * (1 - expected_rate)
    )
    overdispersion, dof = (
        groups.filter(n > 1).agg(F.sum(dispersion - 1), F.sum(n - 1)).first()
    )
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    return (
        min(max(dof / overdispersion - 1, min_strength), max_strength)
        if dof and overdispersion > 0
        else max_strength
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _fit_logistic_regression(
    features: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit weights and an intercept by Newton's method, with a ridge penalty on standardized features."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    design = np.column_stack([(features - mean) / std, np.ones(len(features))])
    penalty = np.diag([_RIDGE_PENALTY] * features.shape[1] + [1e-6])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = (design.T * (predicted * (1 - predicted))) @ design + penalty
        step = np.linalg.solve(
            hessian, design.T @ (targets - predicted) - penalty @ coefficients
        )
        coefficients += step
        if np.abs(step).max() < 1e-8:
            break
    weights = coefficients[:-1] / std
    return weights, float(coefficients[-1] - weights @ mean)
