"""Role-gated access: decisions, views, column requests and their audit entries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carevault.contracts import Catalog, RolePolicy, contracts_from_rules
from carevault.functions.crypto import ColumnKey
from carevault.operators import access, audit, protect, quality
from carevault.plans.serving import serve
from carevault.plans.workspace import work_folder
from carevault.sources.tables import table

POLICY_ROWS = [
    ("clinician", True, ["*"]),
    ("analyst", False, ["*"]),
    ("billing", False, ["encounters"]),
    ("auditor", False, []),
]


@pytest.fixture(scope="module")
def setup(spark, sf001):
    rules = table(spark, sf001, "column_rules")
    policy = spark.createDataFrame(POLICY_ROWS, "role string, can_view_phi boolean, allowed_tables array<string>")
    cat = Catalog(
        contracts_from_rules(rules),
        {r[0]: RolePolicy(r[0], r[1], tuple(r[2])) for r in POLICY_ROWS},
    )
    key = ColumnKey.generate()
    patients = table(spark, sf001, "patients")
    zone = protect.to_zone(quality.curate_rows(patients, cat.contract("patients")), cat.contract("patients"), key)
    return rules, policy, cat, key, zone, patients


def _decide(spark, rules, policy, requests):
    df = spark.createDataFrame(
        [(i, dt.datetime(2024, 1, 1), r, t, c) for i, (r, t, c) in enumerate(requests)],
        "request_id bigint, requested_at timestamp, role string, table_name string, column_name string",
    )
    return {r.request_id: (r.allowed, r.columns) for r in access.access_decisions(df, policy, rules).collect()}


def test_request_decisions(spark, setup):
    rules, policy, cat, *_ = setup
    cases = [
        ("analyst", "encounters", "START", True, ["START"]),
        ("analyst", "patients", "SSN", False, []),
        ("analyst", "patients", "ssn", False, []),
        ("clinician", "patients", "ssn", True, ["SSN"]),
        ("analyst", "patients/", None, False, []),
        ("analyst", "PATIENTS", None, False, []),
        ("billing", "patients", None, False, []),
        ("billing", "encounters", None, True, ["Id", "START", "STOP", "ENCOUNTERCLASS", "CODE", "DESCRIPTION", "REASONCODE", "run_date"]),
        ("nobody", "patients", "Id", False, []),
        ("Analyst", "patients", "Id", False, []),
        (" clinician", "patients", None, False, []),
        ("auditor", "encounters", "START", False, []),
        ("analyst", "patients", "NOTES", False, []),
        ("analyst", "patients", "run_date", True, ["run_date"]),
        ("analyst", "patients", None, True, ["Id", "DEATHDATE", "CITY", "STATE", "ZIP", "GENDER", "run_date"]),
    ]
    got = _decide(spark, rules, policy, [(r, t, c) for r, t, c, *_ in cases])
    for i, (r, t, c, allowed, cols) in enumerate(cases):
        assert got[i] == (allowed, cols), (r, t, c)
        assert access.decide(cat, r, t, c) == (allowed, cols), (r, t, c)


def test_redacted_view_drops_phi_and_audits_once(spark, setup):
    _, _, cat, key, zone, _ = setup
    log = work_folder(spark, "audit-test")
    view = serve(zone, cat, "analyst", "patients", key, log)
    assert view.columns == ["Id", "DEATHDATE", "CITY", "STATE", "ZIP", "GENDER", "run_date"]
    assert view.count() == zone.count()
    entries = audit.read_entries(spark, log).collect()
    assert len(entries) == 1
    e = entries[0]
    assert (e.role, e.table, e.columns, e.allowed) == ("analyst", "patients", view.columns, True)


def test_decrypted_view_returns_kept_plaintext(spark, setup):
    _, _, cat, key, zone, patients = setup
    view = serve(zone, cat, "clinician", "patients", key, work_folder(spark, "audit-test"))
    assert view.columns == cat.contract("patients").names + ["run_date"]
    kept = quality.curate_rows(patients, cat.contract("patients"))
    assert sorted(map(tuple, view.collect()), key=repr) == sorted(
        map(tuple, kept.select(*view.columns).collect()), key=repr
    )


def test_denied_view_is_empty_and_audited_without_columns(spark, setup):
    _, _, cat, key, zone, _ = setup
    log = work_folder(spark, "audit-test")
    view = serve(zone, cat, "billing", "patients", key, log)
    assert view.count() == 0 and view.columns == []
    e = audit.read_entries(spark, log).collect()
    assert len(e) == 1 and e[0].allowed is False and e[0].columns == []


def test_column_request_uses_rule_spelling(spark, setup):
    _, _, cat, key, zone, _ = setup
    log = work_folder(spark, "audit-test")
    out = serve(zone, cat, "clinician", "patients", key, log, column="ssn")
    assert out.columns == ["SSN"]
    denied = serve(zone, cat, "analyst", "patients", key, log, column="SSN")
    assert denied.count() == 0
    assert audit.read_entries(spark, log).count() == 2


def test_view_preview_sorted_before_limit(spark, setup):
    _, _, cat, key, zone, _ = setup
    view = serve(zone, cat, "analyst", "patients", key, work_folder(spark, "audit-test"))
    first = access.view_preview(view, ["Id", "run_date"]).collect()
    expected = view.orderBy("Id", "run_date").limit(50).collect()
    assert first == expected


def test_access_matrix_lists_every_role_and_column(spark, setup):
    rules, policy, cat, *_ = setup
    m = access.access_matrix(policy, cat)
    n_cols = sum(len(c.columns) + 1 for c in cat.contracts.values())
    assert m.count() == len(POLICY_ROWS) * n_cols
    row = m.filter((F.col("role") == "analyst") & (F.col("table") == "patients") & (F.col("column") == "SSN")).collect()[0]
    assert (row.phi, row.table_access, row.visible) == (True, True, False)
    row = m.filter((F.col("role") == "billing") & (F.col("table") == "encounters") & (F.col("column") == "run_date")).collect()[0]
    assert (row.phi, row.table_access, row.visible) == (False, True, True)
