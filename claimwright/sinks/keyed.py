"""Merge-on-read upserts on plain Parquet that write only changed rows instead of the whole table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from claimwright import storage
from claimwright.plans.pruning import key_pushdown_filter
from claimwright.plans.skew import last_per_key
from claimwright.sinks.files import BATCH_ID, read_folders, write_table


class KeyedTable:
    """A table with one current row per key, updated by numbered batches.

    Each batch writes only its own rows to ``changes/batch_id=<n>``, and reads return the latest row per key.
    Every ``snapshot_every`` batches are compacted into one folder under ``snapshots``, together with any
    snapshots of equal span, following the carry pattern of a binary counter. Rewrites per row and folders
    opened per read are therefore logarithmic in the number of batches. Uncommitted folders are never read,
    and a replayed batch overwrites its previous output.

    Snapshots are sorted by key, so key lookups benefit from data skipping.

    The latest row is the one with the highest ``version`` columns, if any, with ties broken by batch ID.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
        version: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self.snapshot_every = snapshot_every
        self.version = list(version)
        self.columns = StructType.fromDDL(schema).names

    def upsert(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Insert or replace one row per key, and return those rows as stored."""
        written_df = write_table(
            df.to(StructType.fromDDL(self.schema)), self._folder("changes", batch_id)
        )
        snapshot_ids, change_ids = self._parts(before=batch_id)
        if len(change_ids) + 1 >= self.snapshot_every:
            retained_ids = _active_snapshots([*snapshot_ids, batch_id])
            ids_to_compact = [
                snapshot_id
                for snapshot_id in _active_snapshots(snapshot_ids)
                if snapshot_id not in retained_ids
            ]
            merged_df = self._merge(ids_to_compact, [*change_ids, batch_id])
            write_table(merged_df.sort(*self.keys), self._folder("snapshots", batch_id))
        return written_df

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table state prior to batch ``before``.

        ``matching`` holds some or all key columns; non-matching keys are filtered out before the merge.
        """
        snapshot_ids, change_ids = self._parts(before)
        return self._merge(_active_snapshots(snapshot_ids), change_ids, matching)

    def next_batch_id(self) -> int:
        """Return the ID following the last committed batch."""
        snapshot_ids, change_ids = self._parts(before=None)
        return max([*snapshot_ids, *change_ids], default=-1) + 1

    def _merge(
        self,
        snapshot_ids: list[int],
        change_ids: list[int],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        can_prune = matching is not None and snapshot_ids
        key_filter = (
            key_pushdown_filter(matching, matching.columns[0])
            if can_prune
            else lit(True)
        )

        def scan_matching(subfolder: str, batch_ids: list[int]) -> DataFrame:
            df = self._scan(subfolder, batch_ids).filter(key_filter)
            return (
                df
                if matching is None
                else df.join(matching, matching.columns, "left_semi")
            )

        # Without version columns, any later row supersedes the oldest snapshot, so that snapshot needs no ranking.
        base_ids, ranked_ids = (
            ([], snapshot_ids) if self.version else (snapshot_ids[:1], snapshot_ids[1:])
        )
        updates_df = scan_matching("changes", change_ids).union(
            scan_matching("snapshots", ranked_ids)
        )
        latest_df = (
            last_per_key(updates_df, self.keys, [*self.version, BATCH_ID])
            if len(change_ids + ranked_ids) > 1
            else updates_df
        )
        if base_ids:
            base_df = scan_matching("snapshots", base_ids)
            join_condition = [
                base_df[key].eqNullSafe(updates_df[key]) for key in self.keys
            ]
            latest_df = latest_df.unionByName(
                base_df.join(updates_df, join_condition, "left_anti")
            )
        return latest_df.select(*self.columns)

    def _scan(self, subfolder: str, batch_ids: list[int]) -> DataFrame:
        folders = [self._folder(subfolder, batch_id) for batch_id in batch_ids]
        return read_folders(
            self.spark,
            folders,
            f"{self.schema}, {BATCH_ID} bigint",
            basePath=f"{self.path}/{subfolder}",
        )

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of committed snapshots and of the change batches committed after the latest one."""

        def list_committed_ids(subfolder: str, after: int) -> list[int]:
            folder_names = storage.list_subfolders(
                self.spark, f"{self.path}/{subfolder}"
            )
            return [
                batch_id
                for batch_id in sorted(
                    int(name.removeprefix(f"{BATCH_ID}=")) for name in folder_names
                )
                if batch_id > after
                and (before is None or batch_id < before)
                and storage.is_committed(self.spark, self._folder(subfolder, batch_id))
            ]

        snapshot_ids = list_committed_ids("snapshots", after=-1)
        return snapshot_ids, list_committed_ids(
            "changes", after=max(snapshot_ids, default=-1)
        )

    def _folder(self, subfolder: str, batch_id: int) -> str:
        return f"{self.path}/{subfolder}/{BATCH_ID}={batch_id}"


def _active_snapshots(snapshot_ids: list[int]) -> list[int]:
    """Return the snapshots not yet compacted into a later one, oldest first: one per set bit of the snapshot count."""
    count = len(snapshot_ids)
    return [
        snapshot_ids[(count >> bit << bit) - 1]
        for bit in reversed(range(count.bit_length()))
        if count >> bit & 1
    ]
