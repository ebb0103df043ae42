"""Tables maintained incrementally from a stream of raw claim records.

Claims arrive out of order and months after the service date, so these jobs use no watermark. Their
state is keyed by claim or by patient and day, and each batch updates only the keys it contains.
"""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    posexplode,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from claimwright import storage
from claimwright.fields import CLAIM_FIELDS, LOAD_ORDER
from claimwright.functions.categories import risk_tier
from claimwright.functions.logic import mean_from_total
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.enrichment import classify_claims
from claimwright.operators.versions import get_latest_versions
from claimwright.plans.staging import materialize
from claimwright.sinks.keyed import KeyedTable
from claimwright.streaming.base import StreamJob


class ClaimUpsert(StreamJob):
    """Upsert the latest version of each claim. A late-arriving older version never overwrites a newer one.

    The target table resolves version order, so claims do not need to be duplicated in the state store.
    """

    inputs = ("claim_rows",)
    SCHEMA = """
        claim_id string, patient_id string, provider_id string, service_date date, diagnosis_code string,
        procedure_code string, amount decimal(10,2), status string,
        file_id bigint, row_no bigint, loaded_at timestamp"""

    @cached_property
    def claims(self) -> KeyedTable:
        return self._table(
            "current_claims", self.SCHEMA, ["claim_id"], version=LOAD_ORDER
        )

    def writers(self, raw_claims: DataFrame) -> dict[str, DataStreamWriter]:
        claims = clean_claims(raw_claims).select(*CLAIM_FIELDS, *LOAD_ORDER)
        # Spark can resume from a stateful checkpoint only if the query still has the same stateful operator.
        if storage.exists(self.spark, f"{self.output_dir}/progress/claims/state/0"):
            return {
                "claims": self._per_batch(
                    get_latest_versions(claims, *CLAIM_FIELDS), self.claims.upsert
                )
            }
        return {"claims": self._per_batch(claims, self._apply)}

    def result(self) -> DataFrame:
        return self.claims.read()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.claims.upsert(get_latest_versions(batch_df, *CLAIM_FIELDS), batch_id)


class PatientRisk(StreamJob):
    """Maintain each patient's risk tier based on the latest version of every claim.

    When a claim changes, its old amount is subtracted from the previous patient's total and its new amount
    is added to the current patient's, so a batch never rescans a patient's other claims.
    """

    inputs = ("claim_rows",)

    @cached_property
    def claims(self) -> KeyedTable:
        return self._table(
            "claim_amounts",
            "claim_id string, patient_id string, amount decimal(10,2)",
            ["claim_id"],
        )

    @cached_property
    def patients(self) -> KeyedTable:
        schema = "patient_id string, current_claims bigint, current_amount decimal(20,2), risk_score string"
        return self._table("patient_risk", schema, ["patient_id"])

    def writers(self, raw_claims: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "risk": self._per_batch(
                get_latest_versions(clean_claims(raw_claims), "patient_id", "amount"),
                self._apply,
            )
        }

    def result(self) -> DataFrame:
        return self.patients.read().filter(col("current_claims") > 0)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def sum_by_patient(df: DataFrame) -> DataFrame:
            return df.groupBy("patient_id").agg(
                *(F.sum(name).alias(name) for name in df.columns[1:])
            )

        upserted = self.claims.upsert(batch_df, batch_id)
        previous_claims = self.claims.read(
            before=batch_id, matching=upserted.select("claim_id")
        )
        increments = upserted.select(
            "patient_id",
            lit(1).alias("current_claims"),
            col("amount").alias("current_amount"),
        )
        deltas = materialize(
            sum_by_patient(
                increments.union(
                    previous_claims.select("patient_id", lit(-1), -col("amount"))
                )
            )
        )

        previous_totals = self.patients.read(
            before=batch_id, matching=deltas.select("patient_id")
        )
        totals = sum_by_patient(deltas.union(previous_totals.select(*deltas.columns)))
        tier = risk_tier(col("current_claims"), col("current_amount"))
        self.patients.upsert(totals.withColumn("risk_score", tier), batch_id)


class DailySummary(StreamJob):
    """Maintain a summary per service date and diagnosis category, with exact distinct counts across batches.

    The state holds one small row per group for its totals, plus one per patient or provider in the group
    to detect whether they first appear in the current batch. This avoids a set of IDs per group, and
    partial aggregation reduces high-volume providers in each task before the shuffle.
    """

    inputs = ("claim_rows",)
    GROUP = ("service_date", "diagnosis_category")
    SCHEMA = """
        service_date date, diagnosis_category string, claim_count bigint, total_amount decimal(20,2),
        avg_amount double, unique_patients bigint, unique_providers bigint"""

    @cached_property
    def summary(self) -> KeyedTable:
        return self._table("daily_summary", self.SCHEMA, self.GROUP)

    def writers(self, raw_claims: DataFrame) -> dict[str, DataStreamWriter]:
        claims = classify_claims(clean_claims(raw_claims))
        # Role 0 represents the claim itself. In a streaming query, current_timestamp() is the batch timestamp.
        entities = posexplode(array(lit(""), "patient_id", "provider_id")).alias(
            "role", "id"
        )
        entity_stats = (
            claims.select(
                *self.GROUP, "amount", entities, current_timestamp().alias("batch_time")
            )
            .groupBy(*self.GROUP, "role", "id")
            .agg(
                count("*").alias("claims"),
                F.sum("amount").alias("amount"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_first"),
            )
        )
        return {"summary": self._per_batch(entity_stats, self._apply)}

    def result(self) -> DataFrame:
        return self.summary.read()

    def _apply(self, entity_stats: DataFrame, batch_id: int) -> None:
        role = col("role")
        role_codes = {"unique_patients": 1, "unique_providers": 2}
        changes = materialize(
            entity_stats.groupBy(*self.GROUP).agg(
                F.max(when(role == 0, col("claims"))).alias("claim_count"),
                F.max(when(role == 0, col("amount"))).alias("total_amount"),
                *(
                    count_if((role == code) & col("is_first")).alias(f"new_{name}")
                    for name, code in role_codes.items()
                ),
            )
        )
        previous_counts = self.summary.read(before=batch_id).select(
            *self.GROUP, *role_codes
        )
        updated_cols = {
            name: coalesce(name, lit(0)) + col(f"new_{name}") for name in role_codes
        }
        updated_cols["avg_amount"] = mean_from_total(
            col("total_amount"), col("claim_count")
        )
        self.summary.upsert(
            changes.join(previous_counts, list(self.GROUP), "left").withColumns(
                updated_cols
            ),
            batch_id,
        )
