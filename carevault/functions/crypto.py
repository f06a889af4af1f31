"""Column encryption and keyed join tokens as Spark built-in expressions.

Encryption is AES-256-GCM through ``aes_encrypt``: randomized (a fresh IV per
value), authenticated (a changed byte or another key fails), and bound to its
``table.column`` through the associated data, so a ciphertext copied into
another column does not decrypt.  Null stays null.

Join tokens are HMAC-SHA256 of a value under a token key, composed from
``sha2`` per RFC 2104.  Child tables carry the token of their patient link so
reports can join to patients without decrypting anything.

Everything stays inside the JVM: no Python runs per value.
"""

from __future__ import annotations

import base64
import hashlib
import hmac
import os
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Environment variable that holds the base64 encryption key.
KEY_ENV = "ENCRYPTION_KEY"
#: Hides hex key literals in plans and logs.
KEY_REDACTION_REGEX = r"(?i)X'[0-9A-F]{32,}'|0x[0-9A-F]{32,}"
#: Re-encryption attempts for short values whose ciphertext happens to contain them.
_SHORT_VALUE_RETRIES = 12
#: Values at least this long cannot plausibly appear inside a random ciphertext.
_SHORT_VALUE_BYTES = 8


@dataclass(frozen=True)
class ColumnKey:
    """A 256-bit key for PHI columns; ``repr`` never shows the bytes."""

    material: bytes

    def __post_init__(self) -> None:
        if len(self.material) != 32:
            raise ValueError("an encryption key must be 32 bytes")

    def __repr__(self) -> str:
        return "ColumnKey(<redacted>)"

    @classmethod
    def generate(cls) -> "ColumnKey":
        return cls(os.urandom(32))

    @classmethod
    def from_text(cls, text: str) -> "ColumnKey":
        """A key from URL-safe or standard base64 text of 32 bytes."""
        padded = text.strip() + "=" * (-len(text.strip()) % 4)
        try:
            raw = base64.urlsafe_b64decode(padded)
        except ValueError:
            raw = base64.b64decode(padded)
        return cls(raw)

    def to_text(self) -> str:
        return base64.urlsafe_b64encode(self.material).decode("ascii")

    def token_key(self) -> bytes:
        """A separate key for join tokens, derived so token holders cannot decrypt."""
        return self.derived(b"carevault join token v1")

    def derived(self, purpose: bytes) -> bytes:
        """A secret for one purpose, from which the key cannot be worked out."""
        return hmac.new(self.material, purpose, hashlib.sha256).digest()


def key_from_env(var: str = KEY_ENV) -> ColumnKey:
    """The key from the environment; a missing key is an error, never a default."""
    text = os.environ.get(var)
    if not text:
        raise KeyError(f"encryption key missing: set {var}")
    return ColumnKey.from_text(text)


def require_key(key: ColumnKey | None) -> ColumnKey:
    if key is None:
        raise KeyError("encryption key missing")
    if not isinstance(key, ColumnKey):
        raise TypeError("key must be a ColumnKey")
    return key


def redact_keys(spark: SparkSession) -> None:
    """Make Spark redact key literals in plan strings and logs for this session."""
    spark.conf.set("spark.sql.redaction.string.regex", KEY_REDACTION_REGEX)


def _utf8(col: Column) -> Column:
    return F.encode(col.cast("string"), "UTF-8")


def _gcm(raw: Column, key: ColumnKey, context: str) -> Column:
    return F.aes_encrypt(
        raw, F.lit(key.material), F.lit("GCM"), F.lit("DEFAULT"), F.lit(b""), F.lit(context)
    )


def encrypt(col: Column | str, key: ColumnKey, context: str) -> Column:
    """Randomized authenticated ciphertext (binary) of a value's UTF-8 text.

    ``context`` (``table.column``) is bound as associated data.  Non-string
    values are stringified first.  A ciphertext never contains its own
    plaintext bytes: for the rare short value whose random ciphertext does,
    the value is encrypted again (inside the same expression, so each
    attempt is evaluated once).
    """
    c = F.col(col) if isinstance(col, str) else col
    raw = _utf8(c)
    retry = F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHORT_VALUE_RETRIES)),
        _gcm(raw, key, context),
        lambda acc, _: F.when(F.contains(acc, raw), _gcm(raw, key, context)).otherwise(acc),
    )
    return (
        F.when(c.isNull(), F.lit(None).cast("binary"))
        .when(F.octet_length(raw) >= _SHORT_VALUE_BYTES, _gcm(raw, key, context))
        .otherwise(retry)
    )


def decrypt(col: Column | str, key: ColumnKey, context: str) -> Column:
    """Plaintext of an ``encrypt`` ciphertext; a wrong key or altered value fails the query."""
    c = F.col(col) if isinstance(col, str) else col
    return F.aes_decrypt(c, F.lit(key.material), F.lit("GCM"), F.lit("DEFAULT"), F.lit(context)).cast(
        "string"
    )


def hmac_sha256_bytes(data: Column, secret: bytes) -> Column:
    """HMAC-SHA256 (RFC 2104) of binary data, as 32 bytes; null stays null."""
    block = secret if len(secret) <= 64 else hashlib.sha256(secret).digest()
    block = block.ljust(64, b"\x00")
    inner_pad = bytes(b ^ 0x36 for b in block)
    outer_pad = bytes(b ^ 0x5C for b in block)
    inner = F.unhex(F.sha2(F.concat(F.lit(inner_pad), data), 256))
    # concat, sha2 and unhex all pass null through, so null data gives a null result.
    return F.unhex(F.sha2(F.concat(F.lit(outer_pad), inner), 256))


def hmac_sha256(col: Column | str, secret: bytes) -> Column:
    """HMAC-SHA256 (RFC 2104) of a value's UTF-8 text, as 32 bytes; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return hmac_sha256_bytes(_utf8(c), secret)


def join_token(col: Column | str, token_key: bytes) -> Column:
    """Keyed token of a patient link: equal texts give equal tokens, texts are not revealed.

    ``token_key`` comes from ``ColumnKey.token_key()``; holding it lets a job
    join on patient links without being able to decrypt anything.
    """
    return hmac_sha256(col, token_key)
