"""Jobs over delivered files and the stored zone, compared with plain Python over the same rows."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math
import os
import re
import statistics

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carevault.contracts import CLINICAL_TABLES
from carevault.functions.crypto import ColumnKey
from carevault.operators import audit
from carevault.plans import auditing, delivered, records, recovery, serving
from carevault.plans.curation import EmptyBatch, Zone, curate_tables, read_partitioned
from carevault.plans.workspace import work_folder
from carevault.sources.clinical import ClinicalSource
from carevault.sources.tables import table

KEYED = ("patients", "encounters")


def _rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _order(values) -> tuple:
    """Nulls first, then text by code point."""
    return tuple((v is not None, (v or "").encode()) for v in values)


def _curate(rows: list[dict], contract) -> list[dict]:
    valid = [r for r in rows if all(r.get(c) is not None for c in contract.required)]
    groups = collections.defaultdict(list)
    for r in valid:
        groups[r["run_date"], r["Id"] if contract.dedupe_keys else tuple(sorted(r.items(), key=str))].append(r)
    return [min(g, key=lambda r: _order([r[c] for c in contract.names])) for g in groups.values()]


def _current(rows: list[dict]) -> list[dict]:
    latest = {}
    for r in rows:
        if r["Id"] not in latest or r["run_date"] > latest[r["Id"]]["run_date"]:
            latest[r["Id"]] = r
    return list(latest.values())


def _year(text: str | None) -> int | None:
    try:
        return dt.datetime.strptime(text[:10], "%Y-%m-%d").year if len(text[:10]) == 10 else None
    except (TypeError, ValueError):
        return None


@pytest.fixture(scope="module")
def source(spark, odd):
    return ClinicalSource(spark, odd)


@pytest.fixture(scope="module")
def plain(odd, source):
    """Per table, the curated rows worked out in plain Python."""
    return {t: _curate(_rows(odd, t), source.contract(t)) for t in CLINICAL_TABLES}


@pytest.fixture(scope="module")
def stored(spark, source):
    key, zone = ColumnKey.generate(), Zone.new(spark)
    curate_tables({t: source.raw(t) for t in CLINICAL_TABLES}, source.catalog.contracts, key, zone)
    return zone, key


def _events(plain) -> dict[str, list[tuple[str, dict]]]:
    """Per patient link: current encounters and all child rows, with their table."""
    found = collections.defaultdict(list)
    for t in records.EVENT_TABLES:
        for r in _current(plain[t]) if t in KEYED else plain[t]:
            found[r["PATIENT"]].append((t, r))
    return found


def test_export_holds_each_patient_with_all_events(spark, source, stored, plain):
    zone, key = stored
    log = work_folder(spark, "audit")
    got = {r["Id"]: r for r in records.export_records(spark, zone, source.catalog, "clinician", key, log).collect()}
    patients, events = {r["Id"]: r for r in _current(plain["patients"])}, _events(plain)
    assert got.keys() == patients.keys()
    for id_, r in patients.items():
        wanted = {
            (e["DATE" if t == "observations" else "START"], t, e["Id" if t == "encounters" else "ENCOUNTER"], e["CODE"], e["DESCRIPTION"], e.get("VALUE"))
            for t, e in events.get(id_, [])
        }
        assert [tuple(e) for e in got[id_]["events"]] == sorted(wanted, key=_order)
        assert (got[id_]["FIRST"], got[id_]["LAST"], got[id_]["BIRTHDATE"]) == (r["FIRST"], r["LAST"], r["BIRTHDATE"])
    assert {(e["table"], e["allowed"]) for e in audit.read_entries(spark, log).collect()} == {(t, True) for t in CLINICAL_TABLES}


def test_export_shuffles_events_by_patient_only(spark, source, stored):
    zone, key = stored
    rows = records.export_records(spark, zone, source.catalog, "clinician", key, work_folder(spark, "audit"))
    shuffles = re.findall(r"hashpartitioning\(([^)]*)", rows._jdf.queryExecution().executedPlan().toString())
    assert shuffles and not [s for s in shuffles if "event#" in s]


def test_curated_files_are_packed(stored):
    zone, _ = stored
    folder = zone.curated("observations").removeprefix("file:")
    files = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    assert files and {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


@pytest.mark.parametrize("role", ["analyst", "auditor", "nobody"])
def test_export_is_refused_and_audited_without_phi_rights(spark, source, stored, role):
    zone, key = stored
    log = work_folder(spark, "audit")
    assert records.export_records(spark, zone, source.catalog, role, key, log).count() == 0
    assert [(e["allowed"], e["columns"]) for e in audit.read_entries(spark, log).collect()] == [(False, [])] * len(CLINICAL_TABLES)


def test_release_replaces_identities_and_hides_great_ages(spark, stored, plain):
    zone, key = stored
    got = records.release_events(spark, zone, key.token_key(), b"one secret").collect()
    wanted, events, ids = collections.Counter(), _events(plain), []
    for p in _current(plain["patients"]):
        own = events.get(p["Id"], [])
        years = [_year(e["DATE" if t == "observations" else "START"]) for t, e in own]
        born = _year(p["BIRTHDATE"]) if len(p["BIRTHDATE"]) == 10 else None
        if born and any(y and y - born > records.OLDEST_RELEASED_AGE for y in years):
            born = None
        ids += [p["Id"]] * bool(own)
        wanted.update((t, y, born, p["GENDER"], p["STATE"], *(e.get(c) for c in ("CODE", "DESCRIPTION", "VALUE", "UNITS"))) for (t, e), y in zip(own, years))
    assert collections.Counter(tuple(v for n, v in r.asDict().items() if n != "subject") for r in got) == wanted
    subjects = {r["subject"] for r in got}
    assert len(subjects) == len(ids) and not subjects & set(ids)
    other = {r[0] for r in records.release_events(spark, zone, key.token_key(), b"another secret").select("subject").distinct().collect()}
    assert len(other) == len(subjects) and not other & subjects


def test_views_come_from_the_stored_zone(spark, odd, source, stored, plain):
    zone, key = stored
    log = work_folder(spark, "audit")
    served = serving.serve_zone_views(spark, zone, table(spark, odd, "role_policy"), table(spark, odd, "column_rules"), key, log)
    assert set(served.inputFiles()) and not any(f"{t}.parquet" in f for f in served.inputFiles() for t in CLINICAL_TABLES)
    rows = served.collect()
    assert sorted(rows) == sorted(served.collect())
    assert len(rows) == len(source.catalog.roles) * len(CLINICAL_TABLES) == audit.read_entries(spark, log).count()
    for r in rows:
        policy, contract = source.catalog.roles[r["role"]], source.contract(r["table"])
        allowed = policy.may_read(r["table"])
        phi = sum(len({x[c] for x in plain[r["table"]]} - {None}) for c in contract.phi)
        assert r["allowed"] == allowed
        assert r["columns"] == (contract.view_columns(policy.can_view_phi) if allowed else [])
        assert (r["rows"], r["phi_values"]) == (len(plain[r["table"]]) * allowed, phi * (allowed and policy.can_view_phi))


def test_corrected_rejects_join_their_batch_once(spark, odd, source, plain):
    key, zone = ColumnKey.generate(), Zone.new(spark)
    contracts = source.catalog.contracts
    curate_tables({t: source.raw(t) for t in CLINICAL_TABLES}, contracts, key, zone)
    corrections = table(spark, odd, "corrections")
    files = {t: set(read_partitioned(spark, zone.curated(t)).inputFiles()) for t in contracts if t not in KEYED}
    got = collections.Counter((r[0], r[1], tuple(r[2])) for r in recovery.reprocess_rejects(spark, zone, contracts, corrections, key).collect())

    fixes = {}
    for c in sorted(_rows(odd, "corrections"), key=lambda c: (c["sent_at"], c["correction_id"])):
        fixes[c["table_name"], c["run_date"], tuple(c["rejected_row"])] = c["corrected_row"]
    wanted, left = collections.Counter(), 0
    for t, contract in contracts.items():
        raw, completed = _rows(odd, t), []
        for r in raw:
            if any(r[c] is None for c in contract.required):
                fix = fixes.get((t, r["run_date"], tuple(r[c] for c in contract.names)), [None] * len(contract.names))
                new = r | {c.name: fix[i] for i, c in enumerate(contract.columns) if c.required and r[c.name] is None}
                completed.append(new)
                left += any(new[c] is None for c in contract.required)
        fields = lambda rows: {(t, r["run_date"], tuple(r[c] for c in contract.names)) for r in rows}
        wanted.update(fields(_curate(raw + completed, contract)) - fields(plain[t]))
    assert got == wanted and wanted
    # Rows without a key are only added: what was stored is not written again.
    assert all(kept <= set(read_partitioned(spark, zone.curated(t)).inputFiles()) for t, kept in files.items())

    held = {t: read_partitioned(spark, zone.curated(t)).collect() for t in contracts}
    assert sum(read_partitioned(spark, zone.rejects(t)).count() for t in contracts) == left
    assert recovery.reprocess_rejects(spark, zone, contracts, corrections, key).count() == 0
    assert all(sorted(read_partitioned(spark, zone.curated(t)).collect(), key=str) == sorted(rows, key=str) for t, rows in held.items())


def test_anomalies_are_days_far_above_a_roles_mean(spark, odd, source):
    entries = auditing.audit_read(spark, odd).collect()
    phi = {t: {c.lower() for c in k.phi} for t, k in source.catalog.contracts.items()}
    days = [e["timestamp"].date() for e in entries]
    calendar = [min(days) + dt.timedelta(n) for n in range((max(days) - min(days)).days + 1)]
    reads = collections.defaultdict(collections.Counter)
    for e, day in zip(entries, days):
        reads[e["role"]][day] += sum(c.lower() in phi.get(e["table"], ()) for c in e["columns"]) * e["allowed"]
    wanted = {}
    for role, per_day in reads.items():
        numbers = [per_day[d] for d in calendar]
        mean, spread = statistics.fmean(numbers), statistics.pstdev(numbers)
        wanted.update({(role, d): (n, mean, spread) for d, n in zip(calendar, numbers) if n > mean + 3 * spread})
    got = {(r["role"], r["day"]): (r["phi_reads"], r["usual_reads"], r["spread"]) for r in auditing.audit_access_anomalies(spark, odd).collect()}
    assert got.keys() == wanted.keys() and wanted
    assert all(g[0] == w[0] and math.isclose(g[1], w[1]) and math.isclose(g[2], w[2]) for g, w in ((got[k], wanted[k]) for k in got))


def test_a_steady_or_empty_log_has_no_anomalies(spark):
    # Entries made up for this test: the same single read every day.
    rows = [("nurse", "patients", ["SSN"], True, dt.datetime(2024, 1, d, 12)) for d in range(1, 10)]
    entries = spark.createDataFrame(rows, "role string, table string, columns array<string>, allowed boolean, timestamp timestamp")
    assert audit.access_anomalies(entries, {"patients": ["SSN"]}).count() == 0
    assert audit.access_anomalies(entries.limit(0), {"patients": ["SSN"]}).count() == 0


def _delivery(spark, files: dict[tuple[str, str, str], bytes]):
    rows = [(d, date, dt.datetime(2024, 1, 1), name, bytearray(content)) for (d, date, name), content in files.items()]
    return spark.createDataFrame(rows, "delivery string, run_date string, modified_at timestamp, file_name string, content binary")


def test_headers_are_mapped_onto_the_contract(spark, source):
    """Files made up for this test: another column order, an extra column, and a missing required column."""
    conditions = b"CODE,NOTES,PATIENT,ENCOUNTER,DESCRIPTION,START\r\nc1,a,p1,e1,\"Cold,\nmild\",2020-01-05\r\nc1,b,p1,e1,\"Cold,\nmild\",2020-01-05\r\nc1,b,p1,e1,\"Cold,\nmild\",2020-01-05\r\n"
    files = {
        ("one", "2024-01-01", "conditions.csv"): conditions,
        ("one", "2024-01-01", "patients.csv"): b"Id,BIRTHDATE,SSN,FIRST,LAST\np1,1980-02-03,1,Ann,Lee\n",
        ("one", "2024-01-01", "encounters.csv"): b"Id,START,patient\ne1,2020-01-05T10:00:00Z,p1\n",
    }
    key, zone = ColumnKey.generate(), Zone.new(spark)
    run = delivered.run_delivered(_delivery(spark, files), source.catalog, key, zone, zone.path("raw", "in"), "2024-02-01")
    assert sorted(map(tuple, run.collect())) == [("condition_prevalence", "Cold,\nmild", 40, 2)]
    stored = read_partitioned(spark, zone.curated("conditions"))
    assert stored.count() == 2 and b"NOTES" not in bytes(stored.first()["_other_columns"])
    counts = spark.read.parquet(zone.path("metrics", delivered.FILE_METRICS))
    assert {(r["file_name"], r["status"], tuple(r["missing_required"]), r["written"]) for r in counts.collect()} == {
        ("conditions.csv", "ok", (), 2), ("patients.csv", "ok", (), 1), ("encounters.csv", "failed_schema", ("PATIENT",), None),
    }


@pytest.mark.parametrize("record", [b"p1,,1,Ann,Lee\n", b""])
def test_delivered_files_without_a_valid_row_fail_the_run(spark, source, record):
    files = {("one", "2024-01-01", "patients.csv"): b"Id,BIRTHDATE,SSN,FIRST,LAST\n" + record}
    zone = Zone.new(spark)
    with pytest.raises(EmptyBatch):
        delivered.run_delivered(_delivery(spark, files), source.catalog, ColumnKey.generate(), zone, zone.path("raw", "in"), "2024-02-01")
