from pathlib import Path

from claimwright.fields import CLAIM_FIELDS
from claimwright.operators.cleaning import clean_claims
from claimwright.operators.versions import get_latest_versions
from claimwright.sinks.keyed import KeyedTable
from claimwright.sources.tables import stream_table
from claimwright.streaming.claims import ClaimUpsert
from tests.builders import CONTEXT, ago, make_claim, collect_sorted_rows, write_tables


class StatefulClaimUpsert(ClaimUpsert):
    def writers(self, rows):
        return {
            "claims": self._per_batch(
                get_latest_versions(clean_claims(rows), *CLAIM_FIELDS),
                self.claims.upsert,
            )
        }


def deliver(job, input_dir, days_ago, status):
    claim_version = make_claim(
        days_ago, claim_id="A", loaded_at=ago(days=days_ago), status=status
    )
    job.catch_up(
        stream_table(
            job.spark, write_tables(input_dir, claim_rows=[claim_version]), "claim_rows"
        )
    )
    return collect_sorted_rows(job.result(), "status")


def test_stateless_upsert_ignores_late_arriving_older_version(spark, tmp_path, out):
    job = ClaimUpsert(spark, out, CONTEXT)
    input_dir = tmp_path / "inbox"
    assert (
        deliver(job, input_dir, 2, "approved")
        == deliver(job, input_dir, 3, "pending")
        == [("APPROVED",)]
    )
    assert deliver(job, input_dir, 1, None) == [(None,)]
    assert not Path(out, "progress/claims/state/0").exists()


def test_resumes_from_stateful_checkpoint(spark, tmp_path, out):
    deliver(StatefulClaimUpsert(spark, out, CONTEXT), tmp_path / "inbox", 2, "pending")
    assert deliver(
        ClaimUpsert(spark, out, CONTEXT), tmp_path / "inbox", 1, "denied"
    ) == [("DENIED",)]


def test_later_batch_does_not_overwrite_newer_version_in_snapshot(spark, out):
    table = KeyedTable(
        spark,
        out,
        "key bigint, edition bigint",
        ["key"],
        snapshot_every=2,
        version=["edition"],
    )
    for batch_id, version in enumerate([9, 1, 2, 3]):
        table.upsert(
            spark.range(1).selectExpr("id AS key", f"{version} AS edition"), batch_id
        )
        assert collect_sorted_rows(table.read()) == [(0, 9)]
