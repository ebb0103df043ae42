"""Detect providers whose prices, procedure mix or duplicate billing are outliers within their specialty."""

from datetime import date
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    log,
    nullif,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from claimwright.functions.logic import (
    first_matching_label,
    alias_columns,
    rounded_percentile,
    round_to_thousandths,
)
from claimwright.operators.duplicates import duplicate_billing_suspects
from claimwright.operators.providers import UNKNOWN
from claimwright.operators.versions import get_latest_versions
from claimwright.plans.ordered import OrderedGroups
from claimwright.plans.skew import lookup_join
from claimwright.plans.staging import materialize, run_together

# Minimum peer spread per signal, so that tiny deviations in a near-uniform peer group are not flagged.
SIGNALS = {"price": 0.02, "mix": 0.05, "repeat": 0.01}
REVIEW_THRESHOLD = 3.5
# Claim count at which a squared z-score is shrunk by half.
HALF_EVIDENCE_CLAIMS = 20

# The interquartile range of a normal distribution, in standard deviations.
_IQR_SIGMAS = 1.349


def provider_anomaly_scores(
    claims: DataFrame, provider_history: DataFrame, as_of: date
) -> DataFrame:
    """Score and rank all providers with claims against the peers in their current specialty.

    Three signals are computed from each provider's current claims:

    - ``price``: the median log ratio of claim amount to the procedure's median amount;
    - ``mix``: the rarity of its procedures within the specialty, as their mean negative log share;
    - ``repeat``: the number of services rebilled under a new id, per claim.

    Each is converted to a robust z-score within the peer group, shrunk for providers with few claims.
    ``anomaly_score`` is the Euclidean norm of the positive z-scores, and ``peer_rank`` 1 is the highest score.
    """
    signals = materialize(_compute_signals(claims, provider_history, as_of))
    peer_quartiles = signals.groupBy("specialty").agg(
        *(
            rounded_percentile(col(name), [0.25, 0.5, 0.75]).alias(f"{name}_quartiles")
            for name in SIGNALS
        )
    )
    shrinkage = sqrt(col("claim_count") / (col("claim_count") + HALF_EVIDENCE_CLAIMS))
    z_scores = {}
    for name, min_spread in SIGNALS.items():
        q1, median, q3 = (col(f"{name}_quartiles")[i] for i in range(3))
        spread = greatest((q3 - q1) / _IQR_SIGMAS, lit(min_spread))
        z_scores[f"{name}_z"] = coalesce(
            shrinkage * (round_to_thousandths(col(name)) - median) / spread, lit(0.0)
        )

    score = sqrt(reduce(add, (F.pow(greatest(name, lit(0.0)), 2) for name in z_scores)))
    scored = (
        lookup_join(signals, peer_quartiles, ["specialty"])
        .select("provider_id", "specialty", "claim_count", *alias_columns(z_scores))
        .withColumns({"anomaly_score": score, "lowest_first": -score})
    )
    # Many providers tie at zero, so break those ties with a hash to distribute them evenly across slices.
    by_score = OrderedGroups(
        ["specialty"],
        ["lowest_first", "tie", "provider_id"],
        slices=[struct(floor(col("lowest_first") * 100), shiftright("tie", 54))],
    )
    tiebreaker = when(col("anomaly_score") == 0, xxhash64("provider_id")).otherwise(0)
    top_signal = first_matching_label(
        {name: col(f"{name}_z") == greatest(*z_scores) for name in SIGNALS}
    )
    return by_score.before(
        scored.withColumn("tie", tiebreaker), ahead=(F.sum, lit(1))
    ).select(
        *(name for name in scored.columns if name != "lowest_first"),
        (coalesce("ahead", lit(0)) + 1).alias("peer_rank"),
        when(col("anomaly_score") >= REVIEW_THRESHOLD, top_signal).alias(
            "review_reason"
        ),
    )


def _compute_signals(
    claims: DataFrame, provider_history: DataFrame, as_of: date
) -> DataFrame:
    current_providers = provider_history.filter(
        (col("valid_from") <= as_of) & coalesce(col("valid_to") > as_of, lit(True))
    )
    latest = get_latest_versions(claims, "provider_id", "procedure_code", "amount")
    # Claims without a procedure code add to the claim count but not to the price or mix signals.
    latest = latest.withColumn("procedure_code", nullif("procedure_code", lit("")))
    specialties, current_claims, duplicate_counts = run_together(
        claims.sparkSession,
        lambda: materialize(current_providers.select("provider_id", "specialty")),
        lambda: materialize(
            latest.select(
                "provider_id", "procedure_code", log("amount").alias("log_amount")
            )
        ),
        lambda: duplicate_billing_suspects(claims)
        .groupBy("provider_id")
        .agg(count("*").alias("repeats")),
    )
    enriched_claims = current_claims.join(specialties, "provider_id", "left").fillna(
        {"specialty": UNKNOWN}
    )

    prices = current_claims.groupBy("procedure_code").agg(
        rounded_percentile(col("log_amount"), 0.5).alias("usual")
    )
    volumes = materialize(
        enriched_claims.dropna().groupBy("specialty", "procedure_code").count()
    )
    totals = volumes.groupBy("specialty").agg(F.sum("count").alias("total"))
    rarity_scores = lookup_join(volumes, totals, ["specialty"]).select(
        "specialty", "procedure_code", log(col("total") / col("count")).alias("rarity")
    )
    return (
        lookup_join(enriched_claims, prices, ["procedure_code"])
        .join(rarity_scores, ["specialty", "procedure_code"], "left")
        .groupBy("provider_id", "specialty")
        .agg(
            count("*").alias("claim_count"),
            rounded_percentile(col("log_amount") - col("usual"), 0.5).alias("price"),
            avg("rarity").alias("mix"),
        )
        .join(duplicate_counts, "provider_id", "left")
        .withColumn("repeat", coalesce("repeats", lit(0)) / col("claim_count"))
    )
