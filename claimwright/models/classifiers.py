"""Classifiers that predict claim denials and raised patient risk tiers."""

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log1p, struct, when

from claimwright.functions.categories import LOW_RISK, risk_tier
from claimwright.functions.logic import map_lookup
from claimwright.plans.staging import materialize

DENIAL_CATEGORIES = (
    "procedure_code",
    "provider_id",
    "diagnosis_category",
    "amount_category",
    "payer_code",
)
RISK_HORIZON = timedelta(days=90)

# Scale factors for the log-transformed patient features. A smaller factor means stronger regularization.
RISK_FEATURES = {"claims": 2.0, "recent_claims": 0.1, "amount": 0.1}


def is_denied() -> Column:
    """Return true for a denied claim, false for an approved one, and null for an undecided one."""
    return map_lookup({"DENIED": True, "APPROVED": False}, col("status"))


def train_denial_model(
    claims: DataFrame, n_features: int = 2**17, prior_strength: float = 3.0
) -> PipelineModel:
    """Fit a logistic regression with one effect per procedure, provider, payer and category.

    The penalty is scaled by the number of claims, so it acts as a fixed prior: rare codes stay near
    the base rate, and unseen codes get the base rate. Feature hashing bounds the model size.
    Scoring adds ``denial_probability`` and never uses the claim status.
    """
    labelled = claims.select(
        *DENIAL_CATEGORIES, is_denied().cast("double").alias("label")
    ).dropna(subset="label")
    n_examples = labelled.count()
    if not n_examples:
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, 0.5D AS denial_probability FROM __THIS__"
                )
            ]
        )
    hasher = FeatureHasher(
        inputCols=list(DENIAL_CATEGORIES), outputCol="features", numFeatures=n_features
    )
    regression = LogisticRegression(
        family="binomial",
        regParam=prior_strength / n_examples,
        standardization=False,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(labelled)


def score_denials(model: PipelineModel, claims: DataFrame) -> DataFrame:
    """Add ``denial_probability`` to classified claims."""
    scored = model.transform(claims)
    if "probability" in scored.columns:
        scored = scored.withColumn("denial_probability", _positive_probability())
    return scored.select(*claims.columns, "denial_probability")


def predict_raised_risk(claims: DataFrame, cutoff: date) -> DataFrame:
    """Predict each existing patient's probability of a raised risk tier in the 90 days from the cutoff.

    The model is trained on the last complete horizon before the cutoff. ``raised_risk`` is the actual
    outcome observed in the input claims and does not affect the prediction.
    """
    as_of_dates = {"training": cutoff - RISK_HORIZON, "scoring": cutoff}
    patients = materialize(
        claims.groupBy("patient_id").agg(
            *(
                _patient_snapshot(as_of).alias(name)
                for name, as_of in as_of_dates.items()
            )
        )
    )
    training, scoring = (
        _with_features(patients.select("patient_id", f"{name}.*"))
        for name in as_of_dates
    )

    n_examples, n_positives = training.agg(count("*"), count_if("raised_risk")).first()
    if 0 < n_positives < n_examples:
        # Keep coefficients non-negative so a small sample cannot imply that more claims or spend lower the risk.
        lower_bounds = Matrices.dense(1, len(RISK_FEATURES), [0.0] * len(RISK_FEATURES))
        regression = LogisticRegression(
            regParam=1 / n_examples,
            standardization=False,
            lowerBoundsOnCoefficients=lower_bounds,
            tol=1e-4,
        )
        model = regression.fit(
            training.withColumn("label", col("raised_risk").cast("double"))
        )
        scored = model.transform(scoring).withColumn(
            "risk_probability", _positive_probability()
        )
    else:
        odds = col("past_claims") * (n_positives + 1) / (n_examples - n_positives + 1)
        scored = scoring.withColumn("risk_probability", odds / (1 + odds))
    return scored.select("patient_id", "past_claims", "raised_risk", "risk_probability")


def _patient_snapshot(as_of: date) -> Column:
    """Aggregate a patient's features before ``as_of`` and the ``raised_risk`` label for the horizon starting then."""
    service_date = col("service_date")
    amount = col("amount")
    is_past = service_date < as_of
    in_horizon = (service_date >= as_of) & (service_date < as_of + RISK_HORIZON)
    raw_features = {
        "claims": count_if(is_past),
        "recent_claims": count_if(is_past & (service_date >= as_of - RISK_HORIZON)),
        "amount": F.sum(when(is_past, amount).otherwise(0)),
    }
    return struct(
        count_if(is_past).alias("past_claims"),
        *(
            (log1p(raw_features[name]) * scale).alias(name)
            for name, scale in RISK_FEATURES.items()
        ),
        (
            risk_tier(count_if(in_horizon), F.sum(when(in_horizon, amount))) != LOW_RISK
        ).alias("raised_risk"),
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    """Assemble features for patients with prior claims, mean-centred because all histories grow over time."""
    patients = snapshots.filter(col("past_claims") > 0)
    means = patients.agg(*map(avg, RISK_FEATURES)).first()
    centred = patients.withColumns(
        {name: col(name) - (mean or 0.0) for name, mean in zip(RISK_FEATURES, means)}
    )
    return VectorAssembler(
        inputCols=list(RISK_FEATURES), outputCol="features"
    ).transform(centred)


def _positive_probability() -> Column:
    return vector_to_array(col("probability"))[1]
