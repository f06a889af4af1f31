"""Invariants checked against brute force: partitions of the input, idempotence, linkage and sketches."""

from __future__ import annotations

import math
import re
import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carevault.contracts import BATCH_COLUMN
from carevault.operators import quality
from carevault.plans import reporting
from carevault.sources.clinical import ClinicalSource
from carevault.sources.tables import catalog

text = st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "b", "é", "x "]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text, text, st.sampled_from(["d1", "d2"])), min_size=0, max_size=25))
def test_valid_and_rejected_partition_and_dedupe_is_idempotent(spark, sf001, rows):
    contract = catalog(spark, sf001, with_roles=False).contract("encounters")
    df = spark.createDataFrame(rows, f"Id string, PATIENT string, START string, {BATCH_COLUMN} string")
    valid = quality.validate_required(df, contract)
    rejected = quality.quarantine_rejects(df, contract)
    assert valid.count() + rejected.count() == df.count()
    once = quality.dedupe_by_key(valid, ["Id"])
    twice = quality.dedupe_by_key(once, ["Id"])
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    expected = {}
    for r in valid.collect():
        k = (r[BATCH_COLUMN], r.Id)
        cand = (r.Id, r.PATIENT, r.START, r[BATCH_COLUMN])
        expected[k] = min(expected.get(k, cand), cand, key=lambda t: [(x is not None, x or "") for x in t])
    assert sorted(map(tuple, once.select("Id", "PATIENT", "START", BATCH_COLUMN).collect()), key=repr) == sorted(
        expected.values(), key=repr
    )


def _trim(s):
    return re.sub(r"^\s+|\s+$", "", s)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_identity_clusters_equal_union_find(spark, scale):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    current = ClinicalSource(spark, folder).current("patients").collect()
    parent = {r.Id: r.Id for r in current}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            lo, hi = sorted([ra, rb])
            parent[hi] = lo

    first_by_key = {}
    for r in current:
        keys = []
        ssn = _trim(r.SSN)
        if ssn:
            keys.append(("s", ssn))
        keys.append(("n", _trim(r.FIRST).lower(), _trim(r.LAST).lower(), _trim(r.BIRTHDATE).lower()))
        for k in keys:
            if k in first_by_key:
                union(first_by_key[k], r.Id)
            else:
                first_by_key[k] = r.Id
    members = {}
    for r in current:
        members.setdefault(find(r.Id), []).append(r.Id)
    expected = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.Id: (r.cluster_id, r.cluster_size) for r in reporting.patient_identity_clusters(spark, folder).collect()}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_quantiles_within_rank_error(spark, sf001):
    cur = ClinicalSource(spark, sf001).curated("observations").collect()
    values = {}
    for r in cur:
        if r.VALUE is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", r.VALUE):
            values.setdefault(r.CODE, []).append(float(r.VALUE))
    got = {r.CODE: r for r in reporting.observation_value_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for code, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[code]["values"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            v = got[code][name]
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_patient_reach_within_five_percent(spark, sf001):
    cur = ClinicalSource(spark, sf001).curated("conditions").collect()
    exact, rows = {}, {}
    for r in cur:
        exact.setdefault(r.CODE, set()).add(r.PATIENT)
        rows[r.CODE] = rows.get(r.CODE, 0) + 1
    got = {r.CODE: r for r in reporting.condition_patient_reach_approx(spark, sf001).collect()}
    assert set(got) == set(exact)
    for code, pats in exact.items():
        assert abs(got[code].patients_approx - len(pats)) <= 0.05 * len(pats)
        assert got[code].condition_rows == rows[code]


def test_unicode_lower_matches_python_for_names(spark, sf001):
    from pyspark.sql import functions as F

    names = [r.FIRST for r in spark.read.parquet(f"{sf001}/patients.parquet").select("FIRST").collect() if r.FIRST]
    df = spark.createDataFrame([(n,) for n in names], "n string").select("n", F.lower("n").alias("l"))
    for r in df.collect():
        assert r.l == r.n.lower() or unicodedata.normalize("NFC", r.l) == unicodedata.normalize("NFC", r.n.lower())
