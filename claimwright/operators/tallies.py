"""Compute per-file counts, including duplicate claim ids, in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from claimwright.functions.logic import alias_columns


def aggregate_file_counts(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per ``file_id`` with the given count and sum aggregates, plus:

    - ``total_records``: the number of rows;
    - ``repeated_ids``: the number of duplicated claim ids, treating null as a single id;
    - ``repeated_id_rows``: the total number of rows with a duplicated claim id.

    Pre-aggregating by file and claim spreads large files across the cluster to avoid skew.
    """
    per_claim = rows.groupBy("file_id", "claim_id").agg(
        count("*").alias("copies"), *alias_columns(aggregates)
    )
    is_duplicate = col("copies") > 1
    return per_claim.groupBy("file_id").agg(
        F.sum("copies").alias("total_records"),
        count_if(is_duplicate).alias("repeated_ids"),
        F.sum(when(is_duplicate, col("copies")).otherwise(0)).alias("repeated_id_rows"),
        *(F.sum(name).alias(name) for name in aggregates),
    )
