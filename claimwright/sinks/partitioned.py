"""Overwrite selected partitions of a Parquet table, with recovery from a crash at any point."""

import logging
from collections.abc import Collection, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit
from pyspark.sql.types import StructType

from claimwright import storage
from claimwright.plans.skew import Transform
from claimwright.plans.staging import run_together
from claimwright.sinks.files import (
    overwrite_partitions,
    read_table_or_empty,
    write_table,
)

Partition = tuple[int, ...]

_SETTLED_MARKER = "_SETTLED"
_log = logging.getLogger(__name__)


class PartitionedTable:
    """A single-writer table with integer partition columns.

    Overwriting a partition's files is not atomic. ``rewrite`` therefore stages the new rows in a write-ahead
    journal next to the table, and ``recover`` replays any journal left by an interrupted run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str],
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = list(partition_by)
        self._journals = f"{self.path}_journal"

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PartitionedTable":
        """Open an existing table, inferring its schema and partition columns from storage."""
        cls(spark, path, StructType(), []).recover()
        folder, partition_by = path, []
        while partition_folders := [
            name for name in storage.list_subfolders(spark, folder) if "=" in name
        ]:
            folder = f"{folder}/{partition_folders[0]}"
            partition_by.append(partition_folders[0].partition("=")[0])
        return cls(spark, path, spark.read.parquet(path).schema, partition_by)

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, pruning the scan to ``partitions`` if given."""
        df = read_table_or_empty(self.spark, self.path, self.schema)
        return (
            df
            if partitions is None
            else df.filter(in_partitions(self.partition_by, partitions))
        )

    def partitions_of(self, rows: DataFrame) -> set[Partition]:
        """Collect the distinct partitions of ``rows``: one tuple per partition, regardless of row count."""
        if not self.partition_by:
            return set() if rows.isEmpty() else {()}
        return {
            tuple(row) for row in rows.select(*self.partition_by).distinct().collect()
        }

    def replace(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        repartition_fn: Transform | None = None,
    ) -> None:
        """Overwrite the given partitions with ``rows``, which must not read from this table.

        A partition prefix covers all of its subpartitions. ``repartition_fn`` optionally controls how
        rows are distributed across tasks, and therefore across output files.
        """

        def truncate_partition(partition: Partition) -> None:
            prefix_cols = self.partition_by[: len(partition)]
            subpartition_cols = self.partition_by[len(partition) :]
            write_table(
                rows.drop(*prefix_cols).limit(0),
                self._folder(partition),
                subpartition_cols,
            )

        prefixes = {
            partition
            for partition in partitions
            if len(partition) < len(self.partition_by)
        }
        empty_partitions = set(partitions) - prefixes - self.partitions_of(rows)
        for prefix in prefixes:
            truncate_partition(prefix)
        overwrite_partitions(
            repartition_fn(rows) if repartition_fn else rows,
            self.path,
            self.partition_by,
            not repartition_fn,
        )
        run_together(
            self.spark,
            *(partial(truncate_partition, partition) for partition in empty_partitions),
        )

    def rewrite(
        self,
        partitions: Collection[Partition],
        rows: DataFrame,
        repartition_fn: Transform | None = None,
    ) -> None:
        """Like ``replace``, but journal the rows first so they can be derived from this table."""
        if not partitions:
            return
        journal = storage.ScratchFolder(self.spark, self._journals, "rewrite")
        staged_df = write_table(rows, f"{journal.path}/rows")
        targets = explode(
            lit([list(partition) for partition in partitions]).cast(
                "array<array<bigint>>"
            )
        )
        column_names = lit(self.partition_by).cast("array<string>").alias("names")
        write_table(
            self.spark.range(1, numPartitions=1).select(targets, column_names),
            f"{journal.path}/partitions",
        )
        self.replace(partitions, staged_df, repartition_fn)
        storage.touch(self.spark, f"{journal.path}{_SETTLED_MARKER}")
        journal.remove()

    def recover(self) -> None:
        """Complete any interrupted rewrite. Call this before a read-modify-write of the table."""
        for journal_path in self._pending_journals():
            targets = self.spark.read.parquet(f"{journal_path}/partitions").collect()
            staged_df = self.spark.read.parquet(f"{journal_path}/rows")
            # Use the journal's partition columns: they cannot be inferred if the crash left the table empty.
            table = PartitionedTable(
                self.spark, self.path, staged_df.schema, targets[0].names
            )
            table.replace([tuple(row[0]) for row in targets], staged_df)
            storage.touch(self.spark, f"{journal_path}{_SETTLED_MARKER}")

    def replace_all(self, rows: DataFrame) -> DataFrame:
        """Overwrite the whole table and return it, invalidating any pending journals."""
        for journal_path in self._pending_journals():
            storage.touch(self.spark, f"{journal_path}{_SETTLED_MARKER}")
        return write_table(rows, self.path, self.partition_by)

    def _pending_journals(self) -> Iterator[str]:
        for name in storage.list_subfolders(self.spark, self._journals):
            journal_path = f"{self._journals}/{name}"
            is_settled = storage.exists(self.spark, f"{journal_path}{_SETTLED_MARKER}")
            if not is_settled and storage.is_committed(
                self.spark, f"{journal_path}/partitions"
            ):
                yield journal_path
            _log.warning(
                "%s is left from a stopped run, may hold claim rows and can be removed",
                journal_path,
            )

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            [
                self.path,
                *(
                    f"{name}={value}"
                    for name, value in zip(self.partition_by, partition)
                ),
            ]
        )


def in_partitions(columns: Sequence[str], partitions: Collection[Partition]) -> Column:
    """Build a predicate on partition columns only, so Spark can apply partition pruning."""
    partition_key = concat_ws("/", *(col(name).cast("string") for name in columns))
    return partition_key.isin(
        ["/".join(map(str, partition)) for partition in partitions]
    )
