"""Authenticated encryption and keyed hashing inside the JVM."""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import aes_decrypt, aes_encrypt, concat, lit, sha2, unhex

AES_KEY_BYTES = 32
MIN_SECRET_BYTES = 16

# GCM message layout: nonce, ciphertext (same length as the plaintext), authentication tag.
NONCE_BYTES, TAG_BYTES = 12, 16

# SHA-256 block size and the HMAC ipad and opad bytes (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD, _OUTER_PAD = 0x36, 0x5C


class Cipher:
    """AES-256-GCM with a fresh nonce per value. Nulls are preserved."""

    def __init__(self, spark: SparkSession, key: bytes) -> None:
        if len(key) != AES_KEY_BYTES:
            raise ValueError(f"An AES-256 key has {AES_KEY_BYTES} bytes")
        self._key = _as_scalar_subquery(spark, key)

    def encrypt(self, plaintext: Column, aad: Column) -> Column:
        """Encrypt a column. Decryption requires the same additional authenticated data (``aad``)."""
        return aes_encrypt(
            plaintext.cast("binary"), self._key, lit("GCM"), aad=aad.cast("binary")
        )

    def decrypt(self, ciphertext: Column, aad: Column) -> Column:
        return self.decrypt_bytes(ciphertext, aad).cast("string")

    def decrypt_bytes(self, ciphertext: Column, aad: Column) -> Column:
        return aes_decrypt(ciphertext, self._key, lit("GCM"), aad=aad.cast("binary"))


class Signer:
    """HMAC-SHA-256, implemented with Spark's ``sha2`` function."""

    def __init__(self, spark: SparkSession, secret: bytes) -> None:
        if len(secret) < MIN_SECRET_BYTES:
            raise ValueError(f"A secret needs at least {MIN_SECRET_BYTES} bytes")
        key = hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
        self._inner, self._outer = (
            _as_scalar_subquery(
                spark, bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0"))
            )
            for pad in (_INNER_PAD, _OUTER_PAD)
        )

    def sign(self, text: Column) -> Column:
        """Return the hex-encoded HMAC of a UTF-8 string."""
        inner_digest = unhex(sha2(concat(self._inner, text.cast("binary")), 256))
        return sha2(concat(self._outer, inner_digest), 256)


def _as_scalar_subquery(spark: SparkSession, value: bytes) -> Column:
    """Wrap a value in a scalar subquery, since a literal would leak into query plans and event logs."""
    return spark.createDataFrame(pa.table({"concealed": [value]})).scalar()
