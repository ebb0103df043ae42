"""All keys and values in this module are synthetic test data."""

from itertools import product

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimwright.operators.privacy import (
    SENSITIVE_FIELDS,
    decrypt_fields,
    encrypt_fields,
    rotate_key,
)
from tests.builders import make_claim, make_df, collect_sorted_rows
from tests.compare import physical_plan

KEY, NEW_KEY = b"k" * 32, b"n" * 32


def test_uses_one_cipher_call_per_row_with_null_or_empty_fields(spark):
    combinations = product([None, "", "zwölf"], repeat=3)
    claims_df = make_df(
        spark,
        "claim_rows",
        [
            make_claim(n, **dict(zip(SENSITIVE_FIELDS, values)))
            for n, values in enumerate(combinations)
        ],
    )
    decrypted_df = decrypt_fields(encrypt_fields(claims_df, KEY), KEY)
    assert [
        physical_plan(decrypted_df).count(call) for call in ("aesEncrypt", "aesDecrypt")
    ] == [1, 1]
    assert decrypted_df.columns == claims_df.columns and collect_sorted_rows(
        decrypted_df
    ) == collect_sorted_rows(claims_df)


@pytest.mark.parametrize(
    "changes",
    [
        {"note": "CAST(NULL AS binary)"},
        {"note": "concat(unhex(repeat('00', 12)), substr(note, 13))"},
        {
            "diagnosis_code": "concat(diagnosis_code, substr(note, 13))",
            "note": "substr(note, 1, 12)",
        },
        {"row_no": "row_no + 1"},
    ],
)
def test_decryption_rejects_tampered_rows(spark, changes):
    encrypted_df = encrypt_fields(
        make_df(spark, "claim_rows", [make_claim(1, note="private")]), KEY
    )
    with pytest.raises(PySparkException, match="AES"):
        decrypt_fields(
            encrypted_df.withColumns(
                {column: F.expr(expr) for column, expr in changes.items()}
            ),
            KEY,
        ).collect()


def test_individually_encrypted_fields_can_be_rotated_and_decrypted(spark):
    encrypted_df = claims_df = make_df(
        spark, "claim_rows", [make_claim(1, note="private")]
    )
    for field in SENSITIVE_FIELDS:
        encrypted_df = encrypt_fields(encrypted_df, KEY, [field])
    assert collect_sorted_rows(
        decrypt_fields(rotate_key(encrypted_df, KEY, NEW_KEY), NEW_KEY)
    ) == collect_sorted_rows(claims_df)


def test_jointly_encrypted_fields_allow_partial_decryption_but_not_partial_rotation(
    spark,
):
    encrypted_df = encrypt_fields(
        make_df(spark, "claim_rows", [make_claim(1, note="private")]), KEY
    )
    decrypted_df = decrypt_fields(encrypted_df, KEY, ["note"])
    assert (
        collect_sorted_rows(decrypted_df, "note") == [("private",)]
        and dict(decrypted_df.dtypes)["patient_id"] == "binary"
    )
    with pytest.raises(ValueError):
        rotate_key(encrypted_df, KEY, NEW_KEY, ["note"])
