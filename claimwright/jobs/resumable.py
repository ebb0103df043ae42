"""Checkpointing and table update helpers shared by incremental jobs."""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit

from claimwright import storage
from claimwright.fields import SERVICE_MONTH
from claimwright.jobs.outputs import SUMMARIES
from claimwright.operators.intake import filter_rows_by_files
from claimwright.plans.skew import Transform
from claimwright.plans.staging import materialize, run_together
from claimwright.sinks.files import BATCH_ID, read_folders, write_batch, write_table
from claimwright.sinks.partitioned import Partition, PartitionedTable, in_partitions

MAX_BROADCAST_FILE_IDS = 1_000_000


class Bookmark:
    """Checkpoint store for a job's sequentially numbered runs.

    Each run persists its plan before executing it in idempotent steps, so the next run can resume
    an interrupted one.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        carry_out: Callable[[int, DataFrame], None],
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = f"{schema}, run int"
        self._carry_out = carry_out

    def resume(self) -> None:
        """Execute the latest run's plan if it has not completed."""
        last_run = self.next_run() - 1
        if last_run >= 0 and not storage.exists(
            self._spark, self.entry(last_run, "_DONE")
        ):
            self._carry_out(
                last_run,
                read_folders(self._spark, [self.entry(last_run, "plan")], self._schema),
            )
            storage.touch(self._spark, self.entry(last_run, "_DONE"))

    def start(self, plan: DataFrame) -> None:
        """Persist and execute the plan for a new run."""
        run = self.next_run()
        write_table(plan.withColumn("run", lit(run)), self.entry(run, "plan"))
        self.resume()

    def plans(self) -> DataFrame:
        """Return the rows of all saved plans, each with its ``run`` number."""
        return read_folders(
            self._spark,
            [self.entry(run, "plan") for run in range(self.next_run())],
            self._schema,
        )

    def next_run(self) -> int:
        count = len(storage.list_subfolders(self._spark, self._path))
        return (
            count - 1
            if count
            and not storage.is_committed(self._spark, self.entry(count - 1, "plan"))
            else count
        )

    def entry(self, run: int, name: str) -> str:
        """Return the path of a named artifact in a run's checkpoint directory."""
        return f"{self._path}/run-{run:06d}/{name}"


class FileBatchTable:
    """A table whose rows are inserted and deleted by source file.

    Each batch is written to its own subpartitions under ``partition_by``. Existing partitions are
    rewritten only if they contain rows from a stale file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._table = PartitionedTable(
            spark, path, f"{schema}, {BATCH_ID} int", [*partition_by, BATCH_ID]
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def exchange(
        self, stale_files: DataFrame, new_rows: DataFrame, batch_id: int, note: str
    ) -> set[Partition]:
        """Delete the rows of ``stale_files`` from earlier batches, write a batch, and return the changed partitions.

        Idempotent. Affected partitions are first checkpointed at ``note``, since a retry could not recompute them.
        """
        table, batch_col, checkpointed = self._table, col(BATCH_ID), set()
        table.recover()
        if num_stale_files := stale_files.count():
            stale_rows = filter_rows_by_files(
                table.read().filter(batch_col < batch_id), stale_files
            )
            partitions_df = stale_rows.select(*table.partition_by).distinct()
            if not storage.is_committed(table.spark, note):
                partitions_df = write_table(partitions_df, note)
            # After an interrupted run, the rows may already have been deleted or moved by compaction.
            affected, checkpointed = (
                table.partitions_of(df)
                for df in (partitions_df, table.spark.read.parquet(note))
            )
            existing_rows = table.read(affected)
            stale_ids = stale_files.select("file_id")
            if num_stale_files <= MAX_BROADCAST_FILE_IDS:
                # A broadcast join keeps the remaining rows grouped by partition, so no shuffle is needed.
                table.rewrite(
                    affected,
                    existing_rows.join(broadcast(stale_ids), "file_id", "left_anti"),
                    lambda df: df,
                )
            else:
                table.rewrite(
                    affected, existing_rows.join(stale_ids, "file_id", "left_anti")
                )
        write_batch(new_rows, table.path, batch_id, table.partition_by[:-1])
        return {
            key[:-1]
            for key in checkpointed
            | table.partitions_of(table.read().filter(batch_col == batch_id))
        }


def refresh_summaries(
    claims: DataFrame,
    output_dir: str,
    partitions: Collection[Partition],
    partition_by: Sequence[str] = SERVICE_MONTH,
) -> None:
    """Recompute summaries for the given partitions from stored claims, since distinct counts are not additive."""

    def refresh_summary(folder: str, summarize: Transform) -> None:
        summary = materialize(
            summarize(claims.filter(in_partitions(partition_by, partitions)))
        )
        table = PartitionedTable(
            claims.sparkSession, f"{output_dir}/{folder}", summary.schema, partition_by
        )
        table.replace(partitions, summary)

    run_together(
        claims.sparkSession,
        *(partial(refresh_summary, *summary) for summary in SUMMARIES.items()),
    )
