"""Backfill a streaming job by replaying stored tables in order of receipt time."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from claimwright.plans.staging import work_folder
from claimwright.session import use_small_splits
from claimwright.sinks.files import append_rows
from claimwright.sources.tables import read_table, stream_table, table_path
from claimwright.streaming.base import StreamJob

# Receipt timestamp column for each input table.
RECEIPT_TIME_COLUMNS = {
    "claim_rows": "loaded_at",
    "claim_files": "arrived_at",
    "claim_uploads": "arrived_at",
    "arrival_events": "sent_at",
    "topic_messages": "sent_at",
    "log_records": "received_at",
    "metric_points": "received_at",
}


def replay(job: StreamJob, input_dir: str, num_chunks: int = 3) -> DataFrame:
    """Run a new job over all rows of its input tables and return its result.

    Rows are appended to a landing directory in chunks of roughly equal size. The job processes each chunk
    and stops, just as a scheduled run would, so it resumes from its checkpoint every time.
    """
    spark = job.spark
    landing_dir = work_folder(spark, "inbox")
    tables = {name: read_table(spark, input_dir, name) for name in job.inputs}
    primary_input = job.inputs[0]
    receipt_times = tables[primary_input].select(
        unix_seconds(RECEIPT_TIME_COLUMNS[primary_input]).alias("seconds")
    )
    boundaries = receipt_times.approxQuantile(
        "seconds", [i / num_chunks for i in range(1, num_chunks)], 0.01
    )

    for start, end in pairwise(
        [
            None,
            *(timestamp_seconds(lit(int(boundary))) for boundary in boundaries),
            None,
        ]
    ):
        for name, df in tables.items():
            received_at = col(RECEIPT_TIME_COLUMNS[name])
            df = df if start is None else df.filter(received_at >= start)
            df = df if end is None else df.filter(received_at < end)
            with use_small_splits(spark):
                append_rows(df, table_path(landing_dir, name))
        job.catch_up(*(stream_table(spark, landing_dir, name) for name in tables))
    return job.result()
