"""Avoid recomputation by materializing DataFrames to shared storage or preventing expression inlining."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

from claimwright.functions.logic import alias_columns
from claimwright.session import is_local
from claimwright.storage import ScratchFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 16

_scoped_folders: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scoped_folders", default=None
)


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a new path in the shared folder, which is accessible to all executors and survives executor loss."""
    return scratch_folder(spark, label).path


def scratch_folder(spark: SparkSession, label: str) -> ScratchFolder:
    """Return a work folder that the caller can remove before the enclosing ``work_scope`` exits."""
    folder = ScratchFolder(spark, _get_shared_folder(spark), label)
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder


@contextmanager
def work_scope() -> Iterator[None]:
    """Remove the work folders created inside this block on exit. Also works as a decorator."""
    folders: list[ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the result only if it is small.
    """
    path = work_folder(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_columns_no_inline(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, for expensive expressions that are used in downstream filters.

    Catalyst inlines a projected expression into every predicate that uses it. It does not inline
    generator output, and filters on the other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    passthrough_cols = [name for name in df.columns if name not in columns]
    generated = df.select(
        *passthrough_cols, inline(array(struct(*alias_columns(columns))))
    )
    return generated.select(*dict.fromkeys([*df.columns, *columns]))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_together(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small writes do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def _get_shared_folder(spark: SparkSession) -> str:
    if configured_path := spark.conf.get(SHARED_FOLDER_SETTING, None):
        return configured_path
    spark_context = spark.sparkContext
    if spark_context.getCheckpointDir() is None:
        if not is_local(spark_context):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark_context.setCheckpointDir(tempfile.mkdtemp(prefix="claimwright-"))
    return spark_context.getCheckpointDir()
