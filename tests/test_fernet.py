"""Fernet tokens: the public specification's test vector, round trips and tamper checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carevault.functions.fernet import FernetKey, fernet_decrypt, fernet_encrypt

# The public Fernet specification's test vector.
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="
SPEC_TIME = 499162800


def test_reproduces_the_specification_vector(spark):
    key = FernetKey.from_text(SPEC_KEY)
    df = spark.createDataFrame([("hello",)], "v string")
    token = df.select(fernet_encrypt(F.col("v"), key, iv=bytes(range(16)), at=SPEC_TIME).alias("t")).collect()[0].t
    assert token == SPEC_TOKEN
    back = spark.createDataFrame([(SPEC_TOKEN,)], "t string").select(fernet_decrypt(F.col("t"), key).alias("v"))
    assert back.collect()[0].v == "hello"


def test_round_trip_random_iv(spark):
    key = FernetKey.from_text(SPEC_KEY)
    # Made-up values for the test.
    values = ["123-45-6789", "Zoë", " ", "x" * 500, None]
    df = spark.createDataFrame([(v,) for v in values], "v string").select("v", fernet_encrypt(F.col("v"), key).alias("t"))
    stored = spark.createDataFrame(df.collect(), "v string, t string")
    out = stored.select("v", fernet_decrypt(F.col("t"), key).alias("d")).collect()
    assert all(r.v == r.d for r in out)
    tokens = [r.t for r in stored.collect() if r.t]
    assert all("\n" not in t and "+" not in t and "/" not in t for t in tokens)


def test_tampered_token_fails(spark):
    key = FernetKey.from_text(SPEC_KEY)
    bad = SPEC_TOKEN[:20] + ("A" if SPEC_TOKEN[20] != "A" else "B") + SPEC_TOKEN[21:]
    with pytest.raises(Exception):
        spark.createDataFrame([(bad,)], "t string").select(fernet_decrypt(F.col("t"), key)).collect()


def test_phi_columns_in_fernet_format(spark, sf001):
    from carevault.operators import protect
    from carevault.sources.tables import catalog

    contract = catalog(spark, sf001, with_roles=False).contract("patients")
    raw = spark.read.parquet(f"{sf001}/patients.parquet")
    key = FernetKey.from_text(SPEC_KEY)
    stored = spark.createDataFrame(protect.encrypt_phi_columns_fernet(raw, contract, key).collect(), raw.schema)
    back = protect.decrypt_phi_columns_fernet(stored, contract, key)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
