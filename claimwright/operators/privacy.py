"""Field-level encryption and de-identification of claims."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    substr,
    substring,
    trunc,
    when,
    zeroifnull,
)

from claimwright.fields import ROW_KEY
from claimwright.functions.categories import diagnosis_category
from claimwright.functions.crypto import NONCE_BYTES, TAG_BYTES, Cipher, Signer
from claimwright.plans.staging import with_columns_no_inline

SENSITIVE_FIELDS = ("patient_id", "diagnosis_code", "note")

# A seal column stores a row's nonce and authentication tag and is named after its fields: seal__patient_id__note.
_SEAL, _JOINT = "seal__", "__"


def encrypt_fields(
    claims: DataFrame, key: bytes, fields: Sequence[str] = SENSITIVE_FIELDS
) -> DataFrame:
    """Encrypt string fields, binding each ciphertext to its row and column.

    Cipher initialization costs far more than encrypting a short value, so a row's fields are encrypted as one
    message. Each field stores the nonce and its ciphertext slice; a seal column stores the authentication tag.
    Use separate calls for fields that will be stored separately or need different keys.
    """
    cipher = Cipher(claims.sparkSession, key)
    seal_col = _SEAL + _JOINT.join(fields)
    if len(fields) < 2 or _parse_seal_fields(seal_col) != list(fields):
        return claims.withColumns(
            {name: cipher.encrypt(col(name), _field_aad(name)) for name in fields}
        )

    plaintexts = [col(name).cast("binary") for name in fields]
    sizes = [length(value) for value in plaintexts]
    # Prevent inlining, since each evaluation would generate a different nonce.
    encrypted = with_columns_no_inline(
        claims,
        {
            seal_col: cipher.encrypt(
                _concat_bytes(plaintexts), _group_aad(seal_col, sizes)
            )
        },
    )
    nonce = substring(seal_col, 1, NONCE_BYTES)
    tag = substring(seal_col, -TAG_BYTES, TAG_BYTES)
    values = {
        name: concat(nonce, chunk)
        for name, chunk in zip(fields, _pieces(seal_col, sizes, NONCE_BYTES))
    }
    return encrypted.withColumns({**values, seal_col: concat(nonce, tag)})


def decrypt_fields(
    claims: DataFrame, key: bytes, fields: Sequence[str] = SENSITIVE_FIELDS
) -> DataFrame:
    """Decrypt the output of ``encrypt_fields``. The job fails if the key is wrong or a value was altered or moved.

    A field encrypted in a group requires its seal column and the group's other fields, even if those stay encrypted.
    """
    cipher = Cipher(claims.sparkSession, key)
    seal_cols = _find_seal_columns(claims, fields)
    for seal_col in seal_cols:
        claims = _decrypt_field_group(claims, cipher, seal_col, fields)
    ungrouped = [
        name
        for name in fields
        if not any(name in _parse_seal_fields(seal_col) for seal_col in seal_cols)
    ]
    return claims.withColumns(
        {name: cipher.decrypt(col(name), _field_aad(name)) for name in ungrouped}
    )


def rotate_key(
    claims: DataFrame,
    old_key: bytes,
    new_key: bytes,
    fields: Sequence[str] = SENSITIVE_FIELDS,
) -> DataFrame:
    """Re-encrypt each row with ``new_key`` in a single stage, so plaintext is never shuffled or stored."""
    for seal_col in _find_seal_columns(claims, fields):
        if not set(_parse_seal_fields(seal_col)) <= set(fields):
            raise ValueError(
                f"{', '.join(_parse_seal_fields(seal_col))} were encrypted together and share one key"
            )
    return encrypt_fields(decrypt_fields(claims, old_key, fields), new_key, fields)


def sanitize_claims(claims: DataFrame, secret: bytes) -> DataFrame:
    """Replace IDs with keyed tokens, truncate service dates to the month and generalize diagnoses to categories.

    Tokens are deterministic for a given secret, so counts and joins still work on the result.
    """
    signer = Signer(claims.sparkSession, secret)
    tokens = [
        signer.sign(concat(lit(f"{entity}:"), f"{entity}_id")).alias(f"{entity}_token")
        for entity in ("claim", "patient", "provider")
    ]
    return claims.select(
        *ROW_KEY,
        *tokens,
        trunc("service_date", "month").alias("service_month"),
        diagnosis_category(col("diagnosis_code")).alias("diagnosis_category"),
        "procedure_code",
        "amount",
        "status",
    )


def _decrypt_field_group(
    claims: DataFrame, cipher: Cipher, seal_col: str, requested: Sequence[str]
) -> DataFrame:
    """Decrypt the requested fields of a group, dropping its seal column if none remain encrypted."""
    fields = _parse_seal_fields(seal_col)
    nonce = substring(seal_col, 1, NONCE_BYTES)
    payload_start = lit(NONCE_BYTES + 1)
    # A mismatched nonce gets the invalid size -1, which makes tag verification fail.
    sizes = [
        when(substring(name, 1, NONCE_BYTES) != nonce, -1).otherwise(
            length(name) - NONCE_BYTES
        )
        for name in fields
    ]
    message = _concat_bytes(
        [nonce, *(substr(name, payload_start) for name in (*fields, seal_col))]
    )
    decrypted = with_columns_no_inline(
        claims, {"_plain": cipher.decrypt_bytes(message, _group_aad(seal_col, sizes))}
    )
    values = {
        name: chunk.cast("string")
        for name, chunk in zip(fields, _pieces("_plain", sizes))
        if name in requested
    }
    decrypted = decrypted.withColumns(values).drop("_plain")
    return decrypted.drop(seal_col) if set(fields) <= set(requested) else decrypted


def _find_seal_columns(claims: DataFrame, fields: Sequence[str]) -> list[str]:
    return [
        name
        for name in claims.columns
        if name.startswith(_SEAL) and set(_parse_seal_fields(name)) & set(fields)
    ]


def _parse_seal_fields(seal_col: str) -> list[str]:
    return seal_col.removeprefix(_SEAL).split(_JOINT)


def _concat_bytes(values: Sequence[Column]) -> Column:
    return concat(*(coalesce(value, lit(b"")) for value in values))


def _pieces(column: str, sizes: Sequence[Column], offset: int = 0) -> list[Column]:
    """Split a binary column into slices of the given sizes after skipping ``offset`` bytes. A null size yields null."""
    starts = accumulate(map(zeroifnull, sizes), initial=lit(offset + 1))
    return [substring(column, start, size) for start, size in zip(starts, sizes)]


def _group_aad(seal_col: str, sizes: Sequence[Column]) -> Column:
    """Build a group's additional authenticated data (AAD): field names, row key and each field's size or null."""
    return concat_ws(
        "/",
        _field_aad(seal_col),
        *(coalesce(size.cast("string"), lit("null")) for size in sizes),
    )


def _field_aad(field: str) -> Column:
    return concat_ws(":", lit(field), *(col(name).cast("string") for name in ROW_KEY))
