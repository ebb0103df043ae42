"""All keys, secrets and notes in this module are synthetic test data."""

import hmac
from base64 import b64decode
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from claimwright.jobs.privacy import run_encryption, run_key_rotation
from claimwright.operators import privacy
from claimwright.operators.cleaning import clean_claims
from claimwright.queries import parties
from claimwright.queries.cross_checks import load_cross_check_sql
from tests.builders import (
    make_claim,
    make_claims_with,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tests.compare import assert_same_rows, run_sql

KEY, NEW_KEY = b"k" * 32, b"n" * 32
NOTES = [None, "", "confidential ü " * 2_000]


def test_key_rotation_preserves_values_and_never_stores_plaintext(spark, tmp_path):
    input_dir = write_tables(
        tmp_path / "in", claim_rows=make_claims_with("note", NOTES)
    )
    encrypted_dir = str(tmp_path / "out" / "first")
    rotated_dir = str(tmp_path / "out" / "second")
    run_encryption(spark, input_dir, encrypted_dir, KEY)
    rotated_df = run_key_rotation(spark, encrypted_dir, rotated_dir, KEY, NEW_KEY)

    decrypted_df = privacy.decrypt_fields(rotated_df, NEW_KEY)
    assert collect_sorted_rows(
        decrypted_df, "note", "patient_id", "diagnosis_code"
    ) == [(note, "PAT000007", "J45.20") for note in NOTES]
    stored_text = str(
        [
            pq.read_table(path).to_pylist()
            for path in Path(tmp_path / "out").rglob("*.parquet")
        ]
    )
    assert not any(
        text in stored_text
        for text in (
            "PAT000007",
            "J45.20",
            "confidential",
            KEY.decode(),
            NEW_KEY.decode(),
        )
    )
    with pytest.raises(ValueError):
        run_key_rotation(spark, encrypted_dir, f"{encrypted_dir}/.", KEY, NEW_KEY)


def test_rejects_wrong_key_or_ciphertext_from_another_column(spark):
    encrypted_df = privacy.encrypt_fields(
        make_df(spark, "claim_rows", [make_claim(1)]), KEY
    )
    tampered_df = encrypted_df.withColumn("diagnosis_code", col("patient_id"))
    for decrypted_df in (
        privacy.decrypt_fields(encrypted_df, NEW_KEY),
        privacy.decrypt_fields(tampered_df, KEY),
    ):
        with pytest.raises(PySparkException, match="AES"):
            decrypted_df.collect()
    with pytest.raises(ValueError):
        privacy.encrypt_fields(encrypted_df, KEY[:16])


def test_query_plans_do_not_leak_keys(spark, capsys):
    privacy.encrypt_fields(make_df(spark, "claim_rows", [make_claim(1)]), KEY).explain(
        extended=True
    )
    plans = capsys.readouterr().out.lower()
    assert "aes" in plans and KEY.hex() not in plans and KEY.decode() not in plans


def test_encryption_round_trips_edge_case_rows(spark, odd_dir):
    result = parties.encrypt_claim_fields(spark, odd_dir).toArrow()
    sql = f"SELECT file_id, row_no, patient_id, diagnosis_code, note FROM ({load_cross_check_sql('classified_claims')})"
    assert_same_rows(result.drop_columns("patient_id_cipher"), run_sql(sql, odd_dir))
    assert (
        len(
            {
                b64decode(ciphertext, validate=True)
                for ciphertext in result["patient_id_cipher"].to_pylist()
            }
        )
        == result.num_rows
    )


@pytest.mark.parametrize("secret", [b"s" * 16, b"long" * 30])
def test_tokens_are_standard_hmacs_of_normalized_ids(spark, secret):
    claims_df = clean_claims(
        make_df(spark, "claim_rows", make_claims_with("patient_id", [" pätient ", " "]))
    )
    tokens = [
        token
        for _, token in collect_sorted_rows(
            privacy.sanitize_claims(claims_df, secret), "row_no", "patient_token"
        )
    ]
    assert tokens == [
        hmac.new(secret, message.encode(), "sha256").hexdigest()
        for message in ("patient:PÄTIENT", "patient:")
    ]


def test_sanitized_claims_preserve_referential_integrity(spark, odd_dir):
    sanitized = parties.sanitize_claims(spark, odd_dir, secret=b"s" * 16).toArrow()
    original = run_sql(load_cross_check_sql("classified_claims"), odd_dir)
    joined_rows = sanitized.join(
        original, ["file_id", "row_no"], right_suffix="_original"
    ).to_pylist()
    assert len(joined_rows) == original.num_rows
    for entity in ("claim", "patient", "provider"):
        id_token_pairs = {
            (row[f"{entity}_id"], row[f"{entity}_token"]) for row in joined_rows
        }
        assert (
            len(id_token_pairs)
            == len({raw_id for raw_id, _ in id_token_pairs})
            == len({token for _, token in id_token_pairs})
        )
    for row in joined_rows:
        assert row["service_month"] == row["service_date"].replace(day=1)
        assert all(
            row[column] == row[f"{column}_original"]
            for column in ("diagnosis_category", "amount", "status")
        )
    identifying_columns = {
        "claim_id",
        "patient_id",
        "provider_id",
        "service_date",
        "diagnosis_code",
        "note",
    }
    assert identifying_columns.isdisjoint(sanitized.column_names)
