"""Incrementally load the warehouse tables: the current version of each claim and the provider history."""

import re
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    regexp_substr,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from claimwright import storage
from claimwright.fields import CLAIM_FIELDS, LOAD_ORDER, ROW_KEY
from claimwright.functions.logic import alias_columns
from claimwright.functions.parsing import normalize_text
from claimwright.functions.times import in_time_range
from claimwright.operators import providers
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.enrichment import classify_claims
from claimwright.plans.skew import last_per_key, lookup_join, is_evenly_distributed
from claimwright.session import use_small_splits, fixed_partition_count
from claimwright.sinks.files import append_new_keys, read_folders, write_table
from claimwright.sinks.keyed import KeyedTable
from claimwright.sources.tables import SCHEMAS, read_table

WAREHOUSE_SCHEMA = """
    claim_id string, patient_id string, provider_id string, service_date date,
    diagnosis_code string, procedure_code string, amount decimal(10,2), status string,
    diagnosis_category string, amount_category string, file_id bigint, row_no bigint,
    first_loaded_at timestamp, last_loaded_at timestamp, versions bigint"""

# Claim ids are assigned in billing order, so most of a load falls in a few id ranges of this size.
IDS_PER_RANGE = 1_000_000
PARTITION_COLUMN = "id_part"
# A load writes one file per partition and bucket, so the partition count must not grow with the bucket count.
DEFAULT_PARTS = 8

_LEDGER_SCHEMA = "file_id bigint, row_no bigint, loaded_micros bigint"


def run_warehouse_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: str = "current_claims",
    since: datetime | None = None,
    before: datetime | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Clean the records loaded in a time range and upsert them into the given table of current claims."""
    rows = read_table(spark, input_dir, "claim_rows").filter(
        in_time_range("loaded_at", since, before)
    )
    with use_small_splits(spark):
        return ClaimWarehouse(
            spark, table, f"{output_dir}/warehouse/{table}", buckets
        ).load(rows)


class ClaimWarehouse:
    """A catalog table, backed by plain Parquet, that holds the current version of each claim.

    The table is partitioned by claim number range and bucketed by claim id. A load reads and rewrites
    only the affected partitions, and shuffles only the incoming rows. It writes those partitions as a
    new table version (an ``edition-*`` directory), records the ingested rows in a ledger, and then updates
    the partition locations in the catalog. Rows in the ledger are skipped from then on, so repeated or
    overlapping loads are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        buckets: int | None = None,
        parts: int | None = None,
    ) -> None:
        """The first load fixes ``parts`` (the partition count) and ``buckets`` (default: shuffle partition count)."""
        self.spark = spark
        self.name = name
        buckets = buckets or fixed_partition_count(spark)
        requested_layout = (
            f"{buckets}-buckets-{parts or min(buckets, DEFAULT_PARTS)}-parts"
        )
        layout = next(iter(storage.list_subfolders(spark, location)), requested_layout)
        # If the layout name has only a bucket count, that is also the partition count.
        layout_counts = re.findall("[0-9]+", layout)
        self.buckets = int(layout_counts[0])
        self.parts = int(layout_counts[-1])
        self.location = storage.qualify_path(spark, f"{location}/{layout}")

    def load(self, rows: DataFrame) -> DataFrame:
        """Clean raw records and upsert them by claim id."""
        paths = (
            f"{self.location}/{name}"
            for name in storage.list_subfolders(self.spark, self.location)
        )
        version_dirs = [
            path
            for path in paths
            if storage.is_committed(self.spark, f"{path}/loaded_rows")
        ]
        if not version_dirs:
            return self._write_edition(
                version_dirs, _summarize_load(rows, self.buckets), rows
            )

        existing = self._publish(version_dirs)
        ledger = read_folders(
            self.spark, [f"{path}/loaded_rows" for path in version_dirs], _LEDGER_SCHEMA
        )
        # A record's load timestamp never changes, so the scan can skip ledger entries outside this time range.
        earliest, latest = rows.agg(
            unix_micros(F.min("loaded_at")), unix_micros(F.max("loaded_at"))
        ).first()
        ledger = ledger.filter(
            col("loaded_micros").between(earliest, latest)
            | col("loaded_micros").isNull()
        )
        # The large join carries only the keys; the already ingested ones are usually few enough to broadcast.
        if not ledger.isEmpty():
            rows = lookup_join(
                rows,
                rows.select(*ROW_KEY).join(ledger, list(ROW_KEY)),
                ROW_KEY,
                "left_anti",
            )
        affected_partitions = [
            partition for (partition,) in rows.select(self._part()).distinct().collect()
        ]
        if not affected_partitions:
            return existing.drop(PARTITION_COLUMN)
        affected_claims = existing.filter(
            col(PARTITION_COLUMN).isin(affected_partitions)
        ).drop(PARTITION_COLUMN)
        return self._write_edition(
            version_dirs,
            _merge(affected_claims, _summarize_load(rows, self.buckets)),
            rows,
        )

    def _part(self) -> Column:
        number = regexp_substr("claim_id", lit("[0-9]{1,15}")).cast("long")
        return pmod(
            coalesce(
                floor(number / IDS_PER_RANGE), xxhash64(normalize_text("claim_id"))
            ),
            self.parts,
        )

    def _write_edition(
        self, earlier: list[str], claims: DataFrame, rows: DataFrame
    ) -> DataFrame:
        path = f"{self.location}/edition-{len(earlier):06d}"
        # Bucketed writes must go through the catalog. Dropping an external table leaves its files in place.
        temp_table = f"{self.name}_{uuid.uuid4().hex}"
        writer = claims.withColumn(PARTITION_COLUMN, self._part()).write.bucketBy(
            self.buckets, "claim_id"
        )
        writer.option("path", f"{path}/claims").saveAsTable(
            temp_table, "parquet", "overwrite", PARTITION_COLUMN
        )
        self.spark.sql("DROP TABLE IDENTIFIER(:name)", {"name": temp_table})
        write_table(
            rows.select(*ROW_KEY, unix_micros("loaded_at").alias("loaded_micros")),
            f"{path}/loaded_rows",
        )
        return self._publish([*earlier, path]).drop(PARTITION_COLUMN)

    def _publish(self, version_dirs: list[str]) -> DataFrame:
        """Point each partition at its latest version. An existing table is at most one version behind."""

        def run_ddl(statement: str, path: str) -> None:
            self.spark.sql(
                f"{statement} LOCATION :folder", {"name": self.name, "folder": path}
            )

        if self.spark.catalog.tableExists(self.name):
            version_dirs = version_dirs[-1:]
        else:
            layout = f"USING parquet PARTITIONED BY ({PARTITION_COLUMN}) CLUSTERED BY (claim_id) INTO {self.buckets} BUCKETS"
            run_ddl(
                f"CREATE TABLE IDENTIFIER(:name) ({WAREHOUSE_SCHEMA}, {PARTITION_COLUMN} bigint) {layout}",
                self.location,
            )
        latest_dirs = {
            partition: path
            for path in version_dirs
            for partition in storage.list_subfolders(self.spark, f"{path}/claims")
        }
        for partition, path in latest_dirs.items():
            for clause in (
                f"ADD IF NOT EXISTS PARTITION ({partition})",
                f"PARTITION ({partition}) SET",
            ):
                run_ddl(
                    f"ALTER TABLE IDENTIFIER(:name) {clause}",
                    f"{path}/claims/{partition}",
                )
        return self.spark.table(self.name)


def _summarize_load(rows: DataFrame, buckets: int) -> DataFrame:
    """Reduce one load's raw records to a warehouse row per claim, with one bucket per task.

    Records are shuffled directly to their buckets unless the claim ids are skewed. Skewed input is
    aggregated map-side first, which costs a second shuffle.
    """
    claims = clean_claims(rows).select(*CLAIM_FIELDS, *LOAD_ORDER)
    history_aggs = {"first_loaded_at": F.min("loaded_at"), "versions": count("*")}
    if is_evenly_distributed(rows, normalize_text("claim_id"), buckets):
        latest = last_per_key(
            claims.repartition(buckets, "claim_id"),
            ["claim_id"],
            LOAD_ORDER,
            **history_aggs,
        )
    else:
        latest = last_per_key(
            claims, ["claim_id"], LOAD_ORDER, **history_aggs
        ).repartition(buckets, "claim_id")
    classified = classify_claims(latest).withColumnRenamed(
        "loaded_at", "last_loaded_at"
    )
    return classified.select(*StructType.fromDDL(WAREHOUSE_SCHEMA).names)


def _merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge on claim id, keeping the latest field values, the earliest load time and the total version count."""
    old, new = (
        struct(*(f"{side}.{name}" for name in ("last_loaded_at", *ROW_KEY)))
        for side in ("old", "new")
    )
    is_newer = col("new.versions").isNotNull() & (
        col("old.versions").isNull() | (new > old)
    )
    merged = {
        name: when(is_newer, col(f"new.{name}")).otherwise(col(f"old.{name}"))
        for name in existing.columns
    }
    merged |= {
        "claim_id": col("claim_id"),
        "first_loaded_at": least("old.first_loaded_at", "new.first_loaded_at"),
        "versions": zeroifnull("old.versions") + zeroifnull("new.versions"),
    }
    return (
        existing.alias("old")
        .join(incoming.alias("new"), "claim_id", "full")
        .select(*alias_columns(merged))
    )


def run_provider_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Merge the provider records received in a time range into the provider history.

    History is recomputed only for the providers in this load, including backdated changes,
    and only new or changed rows are upserted.
    """
    feed = read_table(spark, input_dir, "provider_feed").filter(
        in_time_range("received_at", since, before)
    )
    append_new_keys(
        providers.get_rejected_changes(feed),
        f"{output_dir}/rejected_provider_changes",
        ["change_id"],
    )

    schema = f"{SCHEMAS['provider_feed']}, starts_version boolean, valid_to date"
    history = KeyedTable(
        spark,
        f"{output_dir}/provider_history",
        schema,
        ["provider_id", "effective_date"],
    )
    changes = providers.get_accepted_changes(feed)
    existing = history.read(matching=changes.select("provider_id").distinct())
    resolved = providers.resolve_changes(
        changes.union(existing.select(*changes.columns))
    )
    history.upsert(
        resolved.select(*existing.columns).subtract(existing), history.next_batch_id()
    )
    return providers.build_scd2_versions(history.read())
