"""Cluster providers into peer groups with k-means on their diagnosis category distributions."""

import json
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    from_json,
    lit,
    sqrt,
    struct,
    transform,
    zip_with,
)

from claimwright.functions.categories import ALL_DIAGNOSIS_CATEGORIES
from claimwright.plans.staging import materialize

Centroid = list[float]

_log = logging.getLogger(__name__)


def provider_profiles(claims: DataFrame, min_claims: int = 20) -> DataFrame:
    """Build a ``profile`` of diagnosis category shares for each provider with at least ``min_claims`` claims."""
    shares = [
        count_if(col("diagnosis_category") == name) / count("*")
        for name in ALL_DIAGNOSIS_CATEGORIES
    ]
    profiles = claims.groupBy("provider_id").agg(
        count("*").alias("claim_count"), array(*shares).alias("profile")
    )
    return profiles.filter(col("claim_count") >= min_claims)


def segment_providers(
    profiles: DataFrame, max_iterations: int = 50, tolerance: float = 0.002
) -> DataFrame:
    """Add each provider's ``segment`` and its ``distance`` to that segment's centroid.

    Lloyd's algorithm is initialized from each provider's most frequent category, which MLlib's
    KMeans does not support. This makes the result deterministic and never worse than that baseline
    grouping. Each iteration is one aggregation that returns at most ten centroids. The algorithm
    converges once the fraction of reassigned providers is at most ``tolerance``.
    """
    profiles = materialize(profiles)
    segment = array_position("profile", array_max("profile"))
    previous_segment = lit(-1)
    for _ in range(max_iterations):
        assignments = profiles.withColumn("segment", segment.cast("int"))
        reassigned_count = count_if(col("segment") != previous_segment).alias("moved")
        summary = segment_summary(assignments, reassigned_count).collect()
        centroids = {row.segment: row.mean_profile for row in summary}
        if sum(row.moved for row in summary) <= tolerance * sum(
            row.providers for row in summary
        ):
            break
        previous_segment = segment
        segment = array_min(_squared_distances(centroids))["segment"]
    else:
        _log.warning("The segments had not settled after %d passes", max_iterations)

    assigned_distance = F.filter(
        _squared_distances(centroids), lambda entry: entry["segment"] == col("segment")
    )[0]
    segment_index = (
        array_position(lit(sorted(centroids)).cast("array<int>"), col("segment")) - 1
    )
    return assignments.withColumn(
        "distance", sqrt(assigned_distance["squared"])
    ).withColumn("segment", segment_index.cast("int"))


def segment_summary(assignments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return each segment's number of ``providers`` and its ``mean_profile``."""
    means = [
        avg(col("profile")[index]) for index in range(len(ALL_DIAGNOSIS_CATEGORIES))
    ]
    mean_profile = array(*means).alias("mean_profile")
    return assignments.groupBy("segment").agg(
        count("*").alias("providers"), mean_profile, *extra_aggs
    )


def _squared_distances(centroids: dict[int, Centroid]) -> Column:
    """Return an array of the squared distances from a row's profile to each centroid."""

    def squared_distance_to(centroid: Column) -> Column:
        squared_diffs = zip_with(
            "profile", centroid["mean"], lambda x, mean: (x - mean) * (x - mean)
        )
        squared_distance = aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x)
        return struct(
            squared_distance.alias("squared"), centroid["segment"].alias("segment")
        )

    centroids_json = json.dumps(
        [{"segment": segment, "mean": mean} for segment, mean in centroids.items()]
    )
    return transform(
        from_json(
            lit(centroids_json), "array<struct<segment: int, mean: array<double>>>"
        ),
        squared_distance_to,
    )
