"""Fernet tokens as Spark built-in expressions, for tables encrypted in that format.

A Fernet token is URL-safe base64 of
``0x80 | timestamp (8 bytes, big-endian seconds) | IV (16) | AES-128-CBC ciphertext | HMAC-SHA256 (32)``,
where the HMAC covers everything before it.  The key is 32 bytes of URL-safe
base64: the first 16 bytes sign, the last 16 encrypt.  Tokens are checked
before they are decrypted; a bad signature or version fails the query.
Tokens do not expire here.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from carevault.functions.crypto import hmac_sha256_bytes

VERSION = b"\x80"


@dataclass(frozen=True)
class FernetKey:
    signing: bytes
    encryption: bytes

    def __repr__(self) -> str:
        return "FernetKey(<redacted>)"

    @classmethod
    def from_text(cls, text: str) -> "FernetKey":
        raw = base64.urlsafe_b64decode(text.strip() + "=" * (-len(text.strip()) % 4))
        if len(raw) != 32:
            raise ValueError("a Fernet key is 32 bytes")
        return cls(raw[:16], raw[16:])


def _b64url(b: Column) -> Column:
    # Spark's base64 may break long output into lines; drop the breaks and switch to the URL alphabet.
    return F.translate(F.base64(b), "+/\r\n", "-_")


def fernet_encrypt(col: Column | str, key: FernetKey, iv: bytes | None = None, at: int | None = None) -> Column:
    """Fernet token (text) of a value's UTF-8 text; null stays null.

    ``iv`` and ``at`` (seconds) fix the random IV and the clock, for
    reproducing known tokens; by default each value gets a fresh IV and the
    current time.
    """
    c = F.col(col) if isinstance(col, str) else col
    iv_lit = F.lit(iv if iv is not None else b"")
    body = F.aes_encrypt(F.encode(c.cast("string"), "UTF-8"), F.lit(key.encryption), F.lit("CBC"), F.lit("PKCS"), iv_lit)
    seconds = F.lit(at).cast("bigint") if at is not None else F.unix_seconds(F.current_timestamp())
    stamp = F.unhex(F.lpad(F.hex(seconds), 16, "0"))

    def token(ivct: Column) -> Column:
        signed = F.concat(F.lit(VERSION), stamp, ivct)
        return _b64url(F.concat(signed, hmac_sha256_bytes(signed, key.signing)))

    # The random ciphertext is used twice (signed and emitted); binding it once keeps both equal.
    return F.when(c.isNotNull(), F.get(F.transform(F.array(body), token), 0))


def fernet_decrypt(col: Column | str, key: FernetKey) -> Column:
    """Plaintext of a Fernet token; a bad signature, version or key fails the query."""
    c = F.col(col) if isinstance(col, str) else col
    raw = F.unbase64(F.translate(c, "-_", "+/"))
    n = F.octet_length(raw)
    signed = F.substring(raw, 1, n - 32)
    mac = F.substring(raw, n - 31, 32)
    valid = (n >= 57) & (F.substring(raw, 1, 1) == F.lit(VERSION)) & (hmac_sha256_bytes(signed, key.signing) == mac)
    ivct = F.substring(signed, 10, n - 41)
    plain = F.aes_decrypt(ivct, F.lit(key.encryption), F.lit("CBC"), F.lit("PKCS")).cast("string")
    return F.when(c.isNull(), F.lit(None).cast("string")).when(valid, plain).otherwise(
        F.raise_error(F.lit("invalid Fernet token")).cast("string")
    )
