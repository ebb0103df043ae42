"""Trigger and monitor runs from notifications and messages that may be duplicated or out of order."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from claimwright.fields import OBJECT_KEY
from claimwright.functions.identifiers import object_uri
from claimwright.functions.logic import null_as_false
from claimwright.functions.times import FIVE_MINUTES, bin_number
from claimwright.jobs.outputs import EVENTS
from claimwright.operators import events, runs
from claimwright.operators.intake import (
    STARTED,
    filter_admitted_files,
    flatten_arrivals,
)
from claimwright.plans.staging import materialize
from claimwright.sinks.files import BATCH_ID, read_table_or_empty, write_batch
from claimwright.sinks.keyed import KeyedTable
from claimwright.streaming.base import StreamJob


class ArrivalTrigger(StreamJob):
    """Start exactly one run per admitted file, and maintain a manifest of arrival notifications."""

    inputs = ("arrival_events",)
    FILE = (*OBJECT_KEY, "size_bytes")
    SCHEMA = """
        bucket_name string, object_key string, size_bytes bigint,
        first_event_id bigint, first_sent_at timestamp, notifications bigint"""

    @cached_property
    def manifest(self) -> KeyedTable:
        return self._table("run_manifest", self.SCHEMA, self.FILE)

    def writers(self, notifications: DataFrame) -> dict[str, DataStreamWriter]:
        arrivals = flatten_arrivals(notifications)
        first_event = F.min(struct("sent_at", "event_id"))
        manifest_entries = (
            filter_admitted_files(arrivals)
            .dropDuplicates([*self.FILE, "event_id"])
            .groupBy(*self.FILE)
            .agg(
                first_event["event_id"].alias("first_event_id"),
                first_event["sent_at"].alias("first_sent_at"),
                count("*").alias("notifications"),
            )
        )
        invalid_arrivals = (
            arrivals.filter(col("problem").isNotNull())
            .drop(*self.FILE)
            .dropDuplicates()
        )
        return {
            "manifest": self._per_batch(manifest_entries, self._start_runs),
            "broken": self._to_folder(invalid_arrivals, "broken_arrivals"),
        }

    def result(self) -> DataFrame:
        return self.manifest.read()

    def _start_runs(self, batch_df: DataFrame, batch_id: int) -> None:
        upserted = self.manifest.upsert(batch_df, batch_id)
        existing_files = self.manifest.read(
            before=batch_id, matching=upserted.select(*self.FILE)
        )
        new_files = upserted.join(existing_files, list(self.FILE), "left_anti")
        start_events = events.status_updates(
            new_files,
            STARTED,
            self.FILE,
            col("first_sent_at"),
            self.context.environment,
        )
        write_batch(start_events, f"{self.output_dir}/{EVENTS}", batch_id)


class RunStatus(StreamJob):
    """Track each run's start time, end time and outcome. A late start message never reopens a finished run."""

    inputs = ("topic_messages",)
    SCHEMA = """
        run_id string, input_file string, outcome string, started_at timestamp, ended_at timestamp, messages bigint"""

    @cached_property
    def table(self) -> KeyedTable:
        return self._table("run_status", self.SCHEMA, ["run_id"])

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        summaries = runs.summarize_runs(
            runs.parse_status_messages(messages).dropDuplicates(["message_id"])
        )
        unparsable = runs.unparsable_messages(messages).dropDuplicates(["message_id"])
        return {
            "runs": self._per_batch(summaries, self.table.upsert),
            "unparsable": self._to_folder(unparsable, "unparsable_messages"),
        }

    def result(self) -> DataFrame:
        """Return each run with its status, computed at read time because a timeout produces no message."""
        status = runs.run_status(self.context.as_of)
        return (
            self.table.read()
            .withColumn("outcome", status)
            .withColumnRenamed("outcome", "run_status")
        )


class UnstartedArrivals(StreamJob):
    """Track admitted file arrivals for which no run started within five minutes.

    Start events are aggregated to the earliest and latest per file and five-minute slot. An arrival is matched
    if the latest start in its slot is at or after it, or the earliest in the next slot meets the deadline.
    This avoids a many-to-many join of arrivals and starts, and there is no watermark to drop late start events.
    """

    inputs = ("arrival_events", "topic_messages")
    ARRIVAL_SCHEMA = "event_id bigint, record_no int, input_file string, sent_at timestamp, served boolean"
    START_SCHEMA = f"input_file string, slot bigint, first_start timestamp, last_start timestamp, {BATCH_ID} bigint"

    @cached_property
    def arrivals(self) -> KeyedTable:
        return self._table(
            "unstarted_arrivals", self.ARRIVAL_SCHEMA, ["event_id", "record_no"]
        )

    def writers(
        self, notifications: DataFrame, messages: DataFrame
    ) -> dict[str, DataStreamWriter]:
        admitted_files = filter_admitted_files(flatten_arrivals(notifications))
        arrivals = admitted_files.select(
            "event_id", "record_no", object_uri().alias("input_file"), "sent_at"
        )
        run_starts = (
            runs.parse_status_messages(messages)
            .filter(col("status") == STARTED)
            .select("input_file", "sent_at")
        )
        return {
            "arrivals": self._per_batch(
                arrivals.unionByName(run_starts, allowMissingColumns=True), self._match
            )
        }

    def result(self) -> DataFrame:
        return self._waiting()

    def _waiting(self, before: int | None = None) -> DataFrame:
        return self.arrivals.read(before).filter(~col("served")).drop("served")

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        is_start = col("event_id").isNull()
        slot = bin_number("sent_at", FIVE_MINUTES)
        starts_by_slot = batch_df.filter(is_start).groupBy(
            "input_file", slot.alias("slot")
        )
        start_bounds = starts_by_slot.agg(
            F.min("sent_at").alias("first_start"), F.max("sent_at").alias("last_start")
        )
        write_batch(start_bounds, f"{self.output_dir}/run_starts", batch_id)
        # Skip earlier slots: they cannot match new arrivals, and pending arrivals were already checked against them.
        candidate_starts = self._nearby_starts(
            since_slot=batch_df.agg(F.min(slot)).first()[0]
        )

        pending_arrivals = self._waiting(before=batch_id)
        unmatched_arrivals = (
            batch_df.filter(~is_start)
            .withColumn("listed", lit(False))
            .unionByName(pending_arrivals.withColumn("listed", lit(True)))
            .groupBy(*pending_arrivals.columns, slot.alias("from_slot"))
            .agg(F.max("listed").alias("listed"))
        )
        deadline = col("sent_at") + lit(timedelta(seconds=FIVE_MINUTES))
        is_matched = null_as_false(
            (col("last_own") >= col("sent_at")) | (col("first_next") <= deadline)
        )
        joined = unmatched_arrivals.join(
            candidate_starts, ["input_file", "from_slot"], "left"
        ).withColumn("served", is_matched)
        # Upsert only changes: new arrivals that are still unmatched, and stored arrivals that are now matched.
        self.arrivals.upsert(joined.filter(col("served") == col("listed")), batch_id)

    def _nearby_starts(self, since_slot: int | None) -> DataFrame:
        """Return, per file and slot, the latest start in that slot and the earliest start in the next."""
        run_starts = read_table_or_empty(
            self.spark, f"{self.output_dir}/run_starts", self.START_SCHEMA
        )
        is_same_slot = col("from_slot") == col("slot")
        return (
            run_starts.filter(col("slot") >= since_slot)
            .withColumn("from_slot", explode(array("slot", col("slot") - 1)))
            .groupBy("input_file", "from_slot")
            .agg(
                F.max(when(is_same_slot, col("last_start"))).alias("last_own"),
                F.min(when(~is_same_slot, col("first_start"))).alias("first_next"),
            )
        )
