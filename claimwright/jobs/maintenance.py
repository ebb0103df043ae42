"""Claims table maintenance: file compaction and patient data erasure."""

import math
from collections import Counter
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, pmod, when, xxhash64

from claimwright.context import RunContext
from claimwright.fields import CLAIM_FIELDS, ROW_KEY, SERVICE_MONTH
from claimwright.jobs.outputs import CLAIMS
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.enrichment import classify_claims
from claimwright.operators.patients import get_erasure_requests
from claimwright.plans.skew import skew_aware_join
from claimwright.plans.staging import materialize
from claimwright.sinks.files import BATCH_ID, append_new_keys, append_rows
from claimwright.sinks.partitioned import Partition, PartitionedTable, in_partitions
from claimwright.sources.tables import read_table

TARGET_FILE_BYTES = 256 * 1_024**2


def run_compaction(spark: SparkSession, output_dir: str) -> DataFrame:
    """Compact the fragmented partitions of the claims table in ``output_dir``."""
    return compact(PartitionedTable.open(spark, f"{output_dir}/{CLAIMS}"))


def run_erasure(
    spark: SparkSession, input_dir: str, output_dir: str, context: RunContext
) -> DataFrame:
    """Delete claims for patients with erasure requests from the claims table in ``output_dir``."""
    table = PartitionedTable.open(spark, f"{output_dir}/{CLAIMS}")
    return erase_patients(
        table,
        read_table(spark, input_dir, "patient_feed"),
        f"{output_dir}/erasure_audit",
        context,
    )


def append_clean_claims(rows: DataFrame, output_dir: str) -> PartitionedTable:
    """Clean a batch of raw records and append it as new files to a table partitioned by service month."""
    claims = classify_claims(clean_claims(rows)).select(
        *ROW_KEY, *CLAIM_FIELDS, *SERVICE_MONTH
    )
    table = PartitionedTable(
        rows.sparkSession, f"{output_dir}/{CLAIMS}", claims.schema, SERVICE_MONTH
    )
    table.recover()
    append_rows(claims, table.path, SERVICE_MONTH)
    return table


def file_layout(table: PartitionedTable) -> DataFrame:
    """Return the file count (``files``) and size (``bytes``) per partition without reading data columns."""
    files = (
        table.read()
        .select(*table.partition_by, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files.groupBy(*table.partition_by).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions that have more files than their size requires, preserving the data.

    Returns ``files_before`` and ``files_after`` per partition. If the table is also partitioned by batch,
    each month's batch partitions are merged into batch 0. The latest batch is kept separate because
    it may still be replayed.
    """
    table.recover()
    layout_before = materialize(file_layout(table))
    month_cols = [name for name in table.partition_by if name != BATCH_ID]
    partition_stats = layout_before.collect()
    latest_batch_id = max(
        (row.asDict().get(BATCH_ID, 0) for row in partition_stats), default=0
    )

    partition_bytes = Counter()
    excess_files = Counter()
    for *partition, num_files, size_bytes in partition_stats:
        month, batch_ids = (
            tuple(partition[: len(month_cols)]),
            partition[len(month_cols) :],
        )
        partition_bytes[
            (*month, *(batch if batch == latest_batch_id else 0 for batch in batch_ids))
        ] += size_bytes
        excess_files[month] += num_files
    target_counts = {
        key: math.ceil(size_bytes / target_bytes)
        for key, size_bytes in partition_bytes.items()
    }
    for partition, num_files in target_counts.items():
        excess_files[partition[: len(month_cols)]] -= num_files

    fragmented = {month for month, num_files in excess_files.items() if num_files > 0}
    rows = table.read().filter(in_partitions(month_cols, fragmented))
    if BATCH_ID in table.partition_by:
        rows = rows.withColumn(
            BATCH_ID,
            when(col(BATCH_ID) == latest_batch_id, latest_batch_id).otherwise(0),
        )
    target_counts = {
        key: num_files
        for key, num_files in target_counts.items()
        if key[: len(month_cols)] in fragmented
    }
    table.rewrite(
        fragmented,
        rows,
        partial(_repartition_for_compaction, table.partition_by, target_counts),
    )
    file_counts = [
        layout.groupBy(*month_cols).agg(F.sum("files").alias(name))
        for name, layout in {
            "files_before": layout_before,
            "files_after": file_layout(table),
        }.items()
    ]
    return file_counts[0].join(file_counts[1], month_cols)


def _repartition_for_compaction(
    partition_by: list[str], wanted: dict[Partition, int], rows: DataFrame
) -> DataFrame:
    """Hash each partition's rows across a dedicated task range, sized by its target file count in ``wanted``."""
    task_offsets = [0, *accumulate(wanted.values())]
    task_ranges = pa.Table.from_pylist(
        [
            dict(zip(partition_by, partition), first_task=offset, tasks=num_files)
            for (partition, num_files), offset in zip(wanted.items(), task_offsets)
        ]
    )
    task_id = (col("first_task") + pmod(xxhash64(*ROW_KEY), col("tasks"))).cast("int")
    rows_with_ranges = rows.join(
        rows.sparkSession.createDataFrame(task_ranges), partition_by
    )
    return rows_with_ranges.repartitionById(task_offsets[-1], task_id).select(
        *rows.columns
    )


def erase_patients(
    table: PartitionedTable,
    patient_feed: DataFrame,
    audit_path: str,
    context: RunContext,
) -> DataFrame:
    """Erase claims by rewriting only affected partitions, and return erased and remaining totals per partition.

    The audit table stores counts only. It is written first so that the counts survive an interrupted
    erasure. Rerunning with the same ``as_of`` adds no audit rows.
    """
    table.recover()
    requests = materialize(get_erasure_requests(patient_feed))
    erased = materialize(
        skew_aware_join(table.read(), requests, ["patient_id"], "left_semi")
        .groupBy(*table.partition_by)
        .agg(
            count("*").alias("erased_records"),
            count_distinct("patient_id").alias("erased_patients"),
        )
    )
    append_new_keys(
        erased.withColumn("erased_at", lit(context.as_of)),
        audit_path,
        [*erased.columns, "erased_at"],
    )
    partitions = table.partitions_of(erased)
    table.rewrite(
        partitions,
        skew_aware_join(table.read(partitions), requests, ["patient_id"], "left_anti"),
    )

    remaining = (
        table.read()
        .groupBy(*table.partition_by)
        .agg(
            count("*").alias("remaining_records"),
            F.sum("amount").alias("remaining_amount"),
        )
    )
    return erased.join(remaining, table.partition_by, "full").fillna(0)
