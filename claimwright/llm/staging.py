"""Stage corpus-sized intermediate results in the shared folder and clean up their temporary files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimwright.plans.staging import scratch_folder, work_folder, work_scope
from claimwright.session import session_settings
from claimwright.storage import ScratchFolder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Staged rows can be wide. Small row groups limit how much writers buffer and readers load at once.
_ROW_GROUP_BYTES = 16 << 20


def stage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared folder, release its shuffle files, and read it back."""
    return _materialize(df, work_folder(df.sparkSession, "stage"))


def stage_result(spark: SparkSession, build: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``build`` and delete any intermediate data that it staged."""
    return LoopState().stage_result(spark, build)


class LoopState:
    """Stages the successive states of a loop, keeping only the latest."""

    def __init__(self) -> None:
        self._latest: ScratchFolder | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        return self.stage_result(df.sparkSession, lambda: df)

    def stage_result(
        self, spark: SparkSession, build: Callable[[], DataFrame]
    ) -> DataFrame:
        previous, self._latest = self._latest, scratch_folder(spark, "result")
        with work_scope():
            staged = _materialize(build(), self._latest.path)
        if previous:
            previous.remove()
        return staged


def _materialize(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    write_options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 4,
    }
    with session_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
