"""Deduplicate claim versions, build status history and resolve correction chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from claimwright.fields import LOAD_ORDER
from claimwright.functions.logic import first_matching_label
from claimwright.functions.parsing import AMOUNT_TYPE, normalize_id
from claimwright.plans.graphs import find_roots
from claimwright.plans.ordered import OrderedGroups, scan_time_ordered_groups
from claimwright.plans.skew import first_per_key, last_per_key
from claimwright.plans.staging import materialize


def get_first_versions(claims: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of each claim's first loaded row, with the claim's row count as ``copies``."""
    projected = claims.select(*dict.fromkeys(["claim_id", *fields, *LOAD_ORDER]))
    return first_per_key(projected, ["claim_id"], LOAD_ORDER, copies=count("*"))


def get_latest_versions(claims: DataFrame, *fields: str) -> DataFrame:
    """Return the given fields of each claim's last loaded row. Also supports streaming DataFrames."""
    projected = claims.select(*dict.fromkeys(["claim_id", *fields, *LOAD_ORDER]))
    return last_per_key(projected, ["claim_id"], LOAD_ORDER)


def build_status_history(claims: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per claim and period of unchanged status."""
    loads = claims.select("claim_id", "status", *LOAD_ORDER)
    return scan_time_ordered_groups(loads, ["claim_id"], LOAD_ORDER, _status_steps)


def _status_steps(loads: DataFrame, timeline: OrderedGroups) -> DataFrame:
    with_previous = timeline.before(
        loads, previous=(F.max, struct(*LOAD_ORDER, "status"))
    )
    flagged = with_previous.withColumn(
        "opens",
        col("previous").isNull() | ~col("status").eqNullSafe(col("previous.status")),
    )
    is_step_start = col("opens")
    numbered = timeline.before(
        flagged, earlier_steps=(F.sum, is_step_start.cast("long"))
    )
    row_step = (coalesce("earlier_steps", lit(0)) + is_step_start.cast("long")).cast(
        "int"
    )

    # A row that starts a step also closes the previous one, so assign it to both.
    steps = when(
        is_step_start & (row_step > 1), array(row_step - 1, row_step)
    ).otherwise(array(row_step))
    is_in_step = col("step_no") == row_step
    valid_to = F.max(when(~is_in_step, col("loaded_at")))
    return (
        numbered.withColumn("step_no", explode(steps))
        .groupBy("claim_id", "step_no")
        .agg(
            F.max(when(is_in_step, col("status"))).alias("status"),
            F.max(when(is_in_step & is_step_start, col("previous.status"))).alias(
                "previous_status"
            ),
            F.min("loaded_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
            count_if(is_in_step).alias("records"),
        )
    )


def resolve_replacement_chains(claims: DataFrame) -> DataFrame:
    """Trace each correction back to the original claim.

    The outcome is ``resolved`` if the original is known, ``dangling`` if the chain ends at an unknown id,
    and ``cycle`` if the chain leads into a cycle.
    """
    first_versions = get_first_versions(claims, "amount", "replaces_claim_id")
    nodes = materialize(
        first_versions.select(
            "claim_id", "amount", normalize_id("replaces_claim_id").alias("parent")
        )
    )
    corrections = nodes.filter(col("parent").isNotNull())
    paths = find_roots(corrections.select(col("claim_id").alias("node"), "parent"))
    originals = nodes.select(
        col("claim_id").alias("root"), col("amount").alias("original_amount")
    )
    outcome = first_matching_label(
        {"cycle": col("root").isNull(), "dangling": col("original_amount").isNull()},
        "resolved",
    )
    return (
        corrections.join(paths.withColumnRenamed("node", "claim_id"), "claim_id")
        .join(originals, "root", "left")
        .select(
            "claim_id",
            outcome.alias("outcome"),
            col("root").alias("original_claim_id"),
            col("depth").cast("int"),
            (col("amount") - col("original_amount"))
            .cast(AMOUNT_TYPE)
            .alias("amount_change"),
        )
    )
