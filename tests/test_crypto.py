"""Column encryption: round trips, opacity, authentication and role-gated reveal."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carevault.contracts import RolePolicy
from carevault.functions import crypto
from carevault.functions.crypto import ColumnKey
from carevault.operators import protect
from carevault.sources.tables import catalog

# Values made up for the tests; none is real personal data.
SAMPLES = ["123-45-6789", "John Smith", "secret-value", " ", "", "Zoë Jaskólski", "x" * 300, "a", None]


def _frame(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")


def test_round_trip_and_opacity(spark):
    key = ColumnKey.generate()
    enc = _frame(spark, SAMPLES).withColumn("c", crypto.encrypt(F.col("v"), key, "patients.SSN"))
    stored = enc.collect()
    for r in stored:
        if r.v is None:
            assert r.c is None
            continue
        assert r.c != r.v.encode()
        assert r.v.encode() not in r.c or r.v == ""
    back = {
        r.i: r.d
        for r in spark.createDataFrame(stored).select("i", crypto.decrypt(F.col("c"), key, "patients.SSN").alias("d")).collect()
    }
    assert [back[i] for i in range(len(SAMPLES))] == SAMPLES


def test_equal_plaintexts_give_different_ciphertexts(spark):
    key = ColumnKey.generate()
    df = _frame(spark, ["same"] * 50).select(crypto.encrypt(F.col("v"), key, "t.c").alias("c"))
    assert df.distinct().count() == 50


def test_short_values_never_contain_their_plaintext(spark):
    key = ColumnKey.generate()
    df = _frame(spark, [" "] * 2000).select("v", crypto.encrypt(F.col("v"), key, "t.c").alias("c"))
    assert all(b" " not in r.c for r in df.collect())


def test_wrong_key_or_context_or_tamper_fails(spark):
    key, other = ColumnKey.generate(), ColumnKey.generate()
    enc = _frame(spark, ["hello"]).select(crypto.encrypt(F.col("v"), key, "patients.SSN").alias("c")).collect()
    stored = spark.createDataFrame(enc)
    with pytest.raises(Exception):
        stored.select(crypto.decrypt(F.col("c"), other, "patients.SSN")).collect()
    with pytest.raises(Exception):
        stored.select(crypto.decrypt(F.col("c"), key, "patients.FIRST")).collect()
    raw = bytearray(enc[0].c)
    raw[-1] ^= 0x01
    tampered = spark.createDataFrame([(bytes(raw),)], "c binary")
    with pytest.raises(Exception):
        tampered.select(crypto.decrypt(F.col("c"), key, "patients.SSN")).collect()


def test_join_token_is_rfc2104_hmac(spark):
    key = ColumnKey.generate()
    values = ["p1", "Zoë", " x", ""]
    got = {r.v: r.t for r in _frame(spark, values).select("v", crypto.join_token(F.col("v"), key.token_key()).alias("t")).collect()}
    for v in values:
        assert got[v] == hmac.new(key.token_key(), v.encode(), hashlib.sha256).digest()


def test_missing_key_is_an_error(monkeypatch):
    monkeypatch.delenv(crypto.KEY_ENV, raising=False)
    with pytest.raises(KeyError):
        crypto.key_from_env()
    with pytest.raises(KeyError):
        crypto.require_key(None)


def test_key_text_round_trip_and_redacted_repr():
    key = ColumnKey.generate()
    assert ColumnKey.from_text(key.to_text()) == key
    assert key.to_text() not in repr(key)


def test_decrypt_if_allowed_by_role(spark, sf001):
    cat = catalog(spark, sf001)
    contract = cat.contract("patients")
    key = ColumnKey.generate()
    df = spark.createDataFrame([("p1", "secret-value")], "Id string, SSN string")
    stored = protect.encrypt_phi_columns(df, contract, key)
    allowed = protect.decrypt_if_allowed(stored, contract, cat.role("clinician"), key, ["SSN"]).collect()
    assert allowed[0].SSN == "secret-value"
    for policy in (cat.role("analyst"), cat.role("Analyst"), None, RolePolicy(" clinician", False, ("*",))):
        denied = protect.decrypt_if_allowed(stored, contract, policy, None, ["SSN"]).collect()
        assert denied[0].SSN is None


def test_encrypt_keeps_other_columns_and_order(spark, sf001):
    cat = catalog(spark, sf001)
    contract = cat.contract("patients")
    raw = spark.read.parquet(f"{sf001}/patients.parquet")
    enc = protect.encrypt_phi_columns(raw, contract, ColumnKey.generate())
    assert enc.columns == raw.columns
    types = dict(enc.dtypes)
    for c in raw.columns:
        assert types[c] == ("binary" if contract.is_phi(c) else "string")
    assert enc.count() == raw.count()


def test_phi_names_match_ignoring_case(spark, sf001):
    contract = catalog(spark, sf001).contract("patients")
    df = spark.createDataFrame([("p1", "999-00-0001")], "Id string, ssn string")
    enc = protect.encrypt_phi_columns(df, contract, ColumnKey.generate())
    assert dict(enc.dtypes)["ssn"] == "binary"


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(max_size=40)), min_size=1, max_size=30))
def test_decryption_inverts_encryption(spark, values):
    key = ColumnKey.generate()
    rows = [(i, v) for i, v in enumerate(values)]
    enc = spark.createDataFrame(rows, "i int, v string").select("i", crypto.encrypt(F.col("v"), key, "t.c").alias("c"))
    stored = spark.createDataFrame(enc.collect(), "i int, c binary")
    back = {r.i: r.d for r in stored.select("i", crypto.decrypt(F.col("c"), key, "t.c").alias("d")).collect()}
    assert [back[i] for i in range(len(values))] == values
