"""Message authentication and decryption as Spark expressions.

HMAC-SHA256 (RFC 2104) is built from ``sha2`` over binary: the key is a job
parameter, so its two padded forms are computed once and enter the plan as
literals.  Set ``spark.sql.redaction.string.regex`` to keep such literals out
of logged plans.
"""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes


def _padded_keys(key: bytes) -> tuple[str, str]:
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    inner = bytes(b ^ 0x36 for b in key).hex()
    outer = bytes(b ^ 0x5C for b in key).hex()
    return inner, outer


def hmac_sha256_base64(message: Column, key: str) -> Column:
    """Base64 of HMAC-SHA256 over the UTF-8 bytes of ``message``, keyed by the
    UTF-8 bytes of ``key``."""
    inner, outer = _padded_keys(key.encode("utf-8"))
    inner_digest = F.unhex(F.sha2(F.concat(F.unhex(F.lit(inner)), F.encode(message, "UTF-8")), 256))
    outer_digest = F.unhex(F.sha2(F.concat(F.unhex(F.lit(outer)), inner_digest), 256))
    return F.base64(outer_digest)


def aes_cbc_decrypt_base64(cipher_text: Column, key_base64: str) -> Column:
    """Decrypt base64 AES-256-CBC text whose IV is the key's first 16 bytes.

    Spark reads the IV from the first 16 bytes of its input, so the key prefix
    is prepended to the cipher bytes.  Unreadable input gives NULL.
    """
    key = base64.b64decode(key_base64 + "=" * (-len(key_base64) % 4))
    iv = key[:16]
    data = F.concat(F.unhex(F.lit(iv.hex())), F.try_to_binary(cipher_text, F.lit("base64")))
    return F.try_aes_decrypt(data, F.unhex(F.lit(key.hex())), F.lit("CBC"), F.lit("PKCS")).cast("string")
