"""The curated zone: partition-scoped rewrites, rejects, current tables, key rotation and the leak scan."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN
from carevault.functions.crypto import ColumnKey
from carevault.operators import protect, quality
from carevault.plans import curation, serving
from carevault.plans.curation import Zone, curate_table, read_partitioned
from carevault.plans.workspace import work_folder
from carevault.sources.clinical import ClinicalSource


@pytest.fixture(scope="module")
def src(spark, sf001):
    return ClinicalSource(spark, sf001)


def test_curated_zone_round_trips_and_reads_run_date_as_text(spark, src):
    key = ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    metrics = curate_table(src.raw("patients"), src.contract("patients"), key, zone)
    stored = read_partitioned(spark, zone.curated("patients"))
    assert dict(stored.dtypes)[BATCH_COLUMN] == "string"
    back = protect.decrypt_phi_columns(protect.drop_helpers(stored), src.contract("patients"), key)
    expected = quality.curate_rows(src.raw("patients"), src.contract("patients"))
    assert sorted(map(tuple, back.select(*expected.columns).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )
    m = {r[BATCH_COLUMN]: r for r in metrics.collect()}
    assert sum(r.written for r in m.values()) == expected.count()
    rejects = read_partitioned(spark, zone.rejects("patients"))
    assert dict(rejects.dtypes)["SSN"] == "binary"
    assert rejects.count() == sum(r.rejected for r in m.values())


def test_rerun_of_one_batch_replaces_only_it_and_clears_stale_rejects(spark, src):
    key = ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    raw = src.raw("encounters")
    curate_table(raw, src.contract("encounters"), key, zone)
    before = {r[0]: r[1] for r in read_partitioned(spark, zone.curated("encounters")).groupBy(BATCH_COLUMN).count().collect()}
    dates = sorted(before)
    target = dates[0]
    clean = quality.validate_required(raw.filter(F.col(BATCH_COLUMN) == target), src.contract("encounters"))
    curate_table(clean, src.contract("encounters"), key, zone)
    after = {r[0]: r[1] for r in read_partitioned(spark, zone.curated("encounters")).groupBy(BATCH_COLUMN).count().collect()}
    assert after == before
    rejects = read_partitioned(spark, zone.rejects("encounters"))
    assert rejects.filter(F.col(BATCH_COLUMN) == target).count() == 0
    assert rejects.filter(F.col(BATCH_COLUMN) != target).count() > 0


def test_curate_batch_fails_and_writes_nothing_when_empty(spark, src):
    zone = Zone(work_folder(spark, "zone-test"))
    with pytest.raises(RuntimeError):
        curation.curate_batch(src, ColumnKey.generate(), zone, "1900-01-01")
    with pytest.raises(Exception):
        spark.read.parquet(zone.curated("patients")).count()


def test_curate_batch_counts_one_date(spark, src):
    zone = Zone(work_folder(spark, "zone-test"))
    date = curation.latest_batch_date(src)
    rows = {r.table: r for r in curation.curate_batch(src, ColumnKey.generate(), zone, date).collect()}
    assert list(rows) == ["patients", "encounters", "conditions", "medications", "observations", "procedures"]
    for t, r in rows.items():
        raw = src.raw(t).filter(F.col(BATCH_COLUMN) == date)
        assert r.read == raw.count()
        assert r.written == quality.curate_rows(raw, src.contract(t)).count() == r.valid


def test_current_table_merge_is_idempotent(spark, src):
    key = ColumnKey.generate()
    contract = src.contract("patients")
    latest = quality.latest_per_key(src.zone("patients", key), ["Id"])
    once = curation.merge_current(None, latest, ["Id"])
    folder = work_folder(spark, "current-test")
    once.write.parquet(folder)
    stored = spark.read.parquet(folder)
    again = curation.merge_current(stored, latest, ["Id"])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, stored.collect()), key=repr)
    plain = protect.decrypt_phi_columns(protect.drop_helpers(stored), contract, key)
    expected = src.current("patients").withColumnRenamed(BATCH_COLUMN, "source_run_date")
    assert sorted(map(tuple, plain.select(*expected.columns).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )


def test_key_rotation_keeps_plaintext(spark, src):
    old, new = ColumnKey.generate(), ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    curate_table(src.raw("patients"), src.contract("patients"), old, zone)
    retired = serving.rotate_key(spark, zone, ["patients"], src.catalog, old, new)
    rotated = read_partitioned(spark, zone.curated("patients"))
    contract = src.contract("patients")
    before = protect.decrypt_phi_columns(read_partitioned(spark, retired[zone.curated("patients")]), contract, old)
    after = protect.decrypt_phi_columns(rotated, contract, new)
    cols = [c for c in before.columns if c not in protect.HELPER_COLUMNS]
    assert sorted(map(tuple, after.select(*cols).collect()), key=repr) == sorted(map(tuple, before.select(*cols).collect()), key=repr)
    with pytest.raises(Exception):
        protect.decrypt_phi_columns(rotated, contract, old).collect()


def test_failed_rotation_leaves_the_table(spark, src):
    old, wrong, new = ColumnKey.generate(), ColumnKey.generate(), ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    curate_table(src.raw("patients"), src.contract("patients"), old, zone)
    before = sorted(map(tuple, read_partitioned(spark, zone.curated("patients")).collect()), key=repr)
    with pytest.raises(Exception):
        serving.rotate_key(spark, zone, ["patients"], src.catalog, wrong, new)
    after = sorted(map(tuple, read_partitioned(spark, zone.curated("patients")).collect()), key=repr)
    assert after == before


def test_leak_scan_counts_every_value_and_finds_a_planted_leak(spark, src):
    key = ColumnKey.generate()
    contract = src.contract("patients")
    stored = src.zone("patients", key)
    needles = protect.phi_needles(src.raw("patients"), list(serving.NEEDLE_COLUMNS))
    clean = {(r.table, r.column): r for r in protect.phi_leak_scan({"patients": (stored, contract)}, needles).collect()}
    assert all(r.hits == 0 for r in clean.values())
    assert clean[("patients", "SSN")].values_scanned == stored.filter(F.col("SSN").isNotNull()).count()
    # Plant plaintext into one stored column, as a broken curation would.
    leaked = stored.withColumn("ADDRESS", F.encode(F.concat(F.lit("xx"), F.col("Id")), "UTF-8"))
    found = {(r.table, r.column): r.hits for r in protect.phi_leak_scan({"patients": (leaked, contract)}, needles).collect()}
    assert found[("patients", "ADDRESS")] == leaked.count()
    with pytest.raises(Exception):
        protect.fail_on_leaks(protect.phi_leak_scan({"patients": (leaked, contract)}, needles)).collect()


def test_reject_zone_matches_recorded_counts(spark, sf001):
    out = curation.reject_zone_summary(spark, sf001).collect()
    assert out
    assert all(r.rejected == r.recorded for r in out)
    assert all(r.reason.startswith("missing one of required fields: [") for r in out)


def test_full_batch_run_stops_at_the_first_failing_stage(spark, sf001, src):
    from carevault.sources.tables import table

    files = table(spark, sf001, "landed_files")
    key = ColumnKey.generate()
    landed_date = files.filter(F.col("run_date").isNotNull()).agg(F.min("run_date")).collect()[0][0]
    zone = Zone(work_folder(spark, "zone-test"))
    rows = curation.full_batch_run(spark, files, src, key, zone, zone.path("raw", "x"), landed_date).collect()
    stages = [r.stage for r in rows]
    assert "ingest" in stages and "marts" not in stages
    assert all(r.rows == 0 for r in rows if r.stage == "curate")

    zone = Zone(work_folder(spark, "zone-test"))
    latest = curation.latest_batch_date(src)
    rows = curation.full_batch_run(spark, files, src, key, zone, zone.path("raw", "x"), latest).collect()
    by_stage = {}
    for r in rows:
        by_stage.setdefault(r.stage, {})[r.name] = r.rows
    assert "ingest" not in by_stage
    assert list(by_stage["curate"]) == ["patients", "encounters", "conditions", "medications", "observations", "procedures"]
    assert set(by_stage["marts"]) == {"condition_prevalence", "encounter_volume", "medication_trend"}


def test_curation_rerun_keeps_the_same_plaintext(spark, src):
    key = ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    contract = src.contract("conditions")
    curate_table(src.raw("conditions"), contract, key, zone)
    first = protect.decrypt_phi_columns(protect.drop_helpers(read_partitioned(spark, zone.curated("conditions"))), contract, key)
    before = sorted(map(tuple, first.collect()), key=repr)
    curate_table(src.raw("conditions"), contract, key, zone)
    second = protect.decrypt_phi_columns(protect.drop_helpers(read_partitioned(spark, zone.curated("conditions"))), contract, key)
    assert sorted(map(tuple, second.collect()), key=repr) == before


def test_upsert_current_updates_inserts_and_keeps(spark, src):
    key = ColumnKey.generate()
    contract = src.contract("encounters")
    zone = Zone(work_folder(spark, "zone-test"))
    rows = src.zone("encounters", key)
    dates = sorted(r[0] for r in rows.select(BATCH_COLUMN).distinct().collect())
    first, rest = dates[: len(dates) // 2], dates[len(dates) // 2 :]
    curation.upsert_current(spark, zone, "encounters", rows.filter(F.col(BATCH_COLUMN).isin(first)), ["Id"])
    after = curation.upsert_current(spark, zone, "encounters", rows.filter(F.col(BATCH_COLUMN).isin(rest)), ["Id"])
    again = curation.upsert_current(spark, zone, "encounters", rows.filter(F.col(BATCH_COLUMN).isin(rest)), ["Id"])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, after.collect()), key=repr)
    plain = protect.decrypt_phi_columns(protect.drop_helpers(after), contract, key)
    expected = src.current("encounters").withColumnRenamed(BATCH_COLUMN, "source_run_date")
    assert sorted(map(tuple, plain.select(*expected.columns).collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr
    )


def test_compaction_keeps_every_row_byte_for_byte(spark, src):
    key = ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    raw = src.raw("procedures")
    for d in sorted(r[0] for r in raw.select(BATCH_COLUMN).distinct().collect())[:6]:
        curate_table(raw.filter(F.col(BATCH_COLUMN) == d), src.contract("procedures"), key, zone)
    before = sorted(map(tuple, read_partitioned(spark, zone.curated("procedures")).collect()), key=repr)
    curation.compact_table(spark, zone, "procedures")
    after = sorted(map(tuple, read_partitioned(spark, zone.curated("procedures")).collect()), key=repr)
    assert after == before


def test_registered_compaction_keeps_counts(spark, sf001):
    rows = curation.curated_zone_compaction(spark, sf001).collect()
    assert rows and all(r.rows == r.rows_before for r in rows)


def test_mart_history_last_date_is_the_current_report(spark, sf001):
    from carevault.plans import reporting

    history = curation.mart_history(spark, sf001)
    last = history.agg(F.max("report_date")).collect()[0][0]
    got = {(r.month, r.encounter_count) for r in history.filter(F.col("report_date") == last).collect()}
    assert got == {(r.month, r.encounter_count) for r in reporting.mart_encounter_volume(spark, sf001).collect()}
    delivered = spark.read.parquet(f"{sf001}/encounters.parquet").select("run_date").distinct().count()
    assert history.select("report_date").distinct().count() == delivered


def test_rerun_without_valid_rows_empties_the_batch(spark, src):
    key, zone = ColumnKey.generate(), Zone(work_folder(spark, "zone-test"))
    rows = src.raw("procedures").filter("CODE is not null")
    batch = rows.select(BATCH_COLUMN).first()[0]
    rows = rows.filter(F.col(BATCH_COLUMN) == batch)
    curate_table(rows, src.contract("procedures"), key, zone)
    again = curate_table(rows.withColumn("CODE", F.lit(None).cast("string")), src.contract("procedures"), key, zone).first()
    assert again["read"] == again["rejected"] > 0 and again["written"] == 0
    assert read_partitioned(spark, zone.curated("procedures")).count() == 0


def test_latest_scan_and_named_batches(spark, src):
    key = ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    curate_table(src.raw("procedures"), src.contract("procedures"), key, zone)
    dates = sorted(r[0] for r in read_partitioned(spark, zone.curated("procedures")).select(BATCH_COLUMN).distinct().collect())
    latest = curation.scan_latest(spark, zone, "procedures")
    assert {r[0] for r in latest.select(BATCH_COLUMN).distinct().collect()} == {dates[-1]}
    named = curation.scan_latest(spark, zone, "procedures", dates[0])
    assert {r[0] for r in named.select(BATCH_COLUMN).distinct().collect()} == {dates[0]}
    assert curation.scan_latest(spark, zone, "procedures", "1900-01-01").count() == 0
    assert dict(latest.dtypes)[BATCH_COLUMN] == "string"


def test_unregistered_report_is_an_error(spark):
    zone = Zone(work_folder(spark, "zone-test"))
    with pytest.raises(KeyError):
        curation.read_mart(spark, zone, "../curated/patients")
    with pytest.raises(KeyError):
        curation.read_mart_history(spark, zone, "patients")


def test_patient_erasure_removes_only_that_patient(spark, src):
    key = ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    tables = ["patients", "encounters", "conditions"]
    curation.curate_tables({t: src.raw(t) for t in tables}, {t: src.contract(t) for t in tables}, key, zone)
    victim = src.curated("conditions").groupBy("PATIENT").count().orderBy(F.col("count").desc(), "PATIENT").first()["PATIENT"]
    before = {t: read_partitioned(spark, zone.curated(t)).collect() for t in tables}
    out = {r.table: r for r in curation.erase_patient(spark, zone, tables, victim, key.token_key()).collect()}
    for t in tables:
        contract = src.contract(t)
        after = read_partitioned(spark, zone.curated(t))
        plain = protect.decrypt_phi_columns(protect.drop_helpers(after), contract, key)
        link = "Id" if t == "patients" else "PATIENT"
        assert plain.filter(F.col(link) == victim).count() == 0
        kept_before = protect.decrypt_phi_columns(
            protect.drop_helpers(spark.createDataFrame(before[t], after.schema)), contract, key
        ).filter(F.col(link) != victim)
        assert sorted(map(tuple, plain.collect()), key=repr) == sorted(map(tuple, kept_before.collect()), key=repr)
        assert out[t].rows_after == after.count() < out[t].rows_before
        rejects = read_partitioned(spark, zone.rejects(t))
        if protect.PATIENT_TOKEN in rejects.columns:
            plain_rejects = protect.decrypt_phi_columns(protect.drop_helpers(rejects), contract, key)
            assert plain_rejects.filter(F.col(link) == victim).count() == 0


def test_erasure_does_not_shuffle_the_rows_it_keeps(spark, src, monkeypatch):
    key = ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    contract = src.contract("conditions")
    rows = [("d1", f"p{n % 3}", *[f"v{n}"] * (len(contract.names) - 1)) for n in range(30)]
    others = [c for c in contract.names if c != "PATIENT"]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in [BATCH_COLUMN, "PATIENT", *others]))
    curation.curate_table(raw, contract, key, zone)
    monkeypatch.setattr(curation, "_write_batches", lambda *_: pytest.fail("rows were rebalanced"))
    out = curation.erase_patient(spark, zone, ["conditions"], "p1", key.token_key()).first()
    assert (out.rows_before, out.rows_after) == (30, 20) and read_partitioned(spark, zone.curated("conditions")).count() == 20


@pytest.mark.parametrize("name", ["conditions", "encounters"])
def test_curated_rows_are_shuffled_once_and_never_as_ciphertext(spark, src, monkeypatch, name):
    monkeypatch.setattr(curation, "PART_ROWS", 20)
    contract = src.contract(name)
    rows = [(f"d{n % 4 // 3}", *[f"v{n % 50}"] * len(contract.names)) for n in range(200)]
    raw = spark.createDataFrame([*rows, ("d2", *[None] * len(contract.names))], ", ".join(f"{c} string" for c in [BATCH_COLUMN, *contract.names]))
    curated = curation._curated_in_parts(raw, contract, {"d0": 150, "d1": 50, "d2": 1})
    assert curated._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(curated.collect()) == sorted(quality.curate_rows(raw, contract).collect())
    zone = Zone(work_folder(spark, "zone-test"))
    written = {r.run_date: r.written for r in curate_table(raw, contract, ColumnKey.generate(), zone).collect()}
    assert written == {"d0": len({r for r in rows if r[0] == "d0"}), "d1": len({r for r in rows if r[0] == "d1"}), "d2": 0}


def test_leak_scan_passes_over_values_that_cannot_hold_a_needle(spark):
    # Invented identities; the other values are random bytes, as ciphertext is.
    needles = spark.createDataFrame([("999-12-3456",), ("Zoë Müllerström",)], "needle string").select(F.encode("needle", "UTF-8").alias("needle"))
    noise = [(bytearray(hashlib.sha512(str(n).encode()).digest()),) for n in range(500)]
    held = [(bytearray(b"\xff\n" + x.encode() + b"\x00"),) for x in ("999-12-3456", "Zoë Müllerström")]
    values = spark.createDataFrame(noise + held, "value binary")
    found = values.filter(protect.may_hold_needle(F.col("value"), needles)).collect()
    assert sorted(bytes(r.value) for r in found) == sorted(bytes(x) for x, in held)
    assert values.filter(protect.may_hold_needle(F.col("value"), needles.limit(0))).count() == 0


def test_erasure_reaches_current_tables(spark, src):
    key = ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    curation.curate_tables({"encounters": src.raw("encounters")}, {"encounters": src.contract("encounters")}, key, zone)
    curation.upsert_current(spark, zone, "encounters", read_partitioned(spark, zone.curated("encounters")), ["Id"])
    victim = src.current("encounters").groupBy("PATIENT").count().orderBy(F.col("count").desc(), "PATIENT").first()["PATIENT"]
    out = {r.table: r for r in curation.erase_patient(spark, zone, ["encounters"], victim, key.token_key()).collect()}
    assert out["encounters current"].rows_after < out["encounters current"].rows_before
    current = protect.decrypt_phi_columns(protect.drop_helpers(curation.read_current(spark, zone, "encounters")), src.contract("encounters"), key)
    assert current.filter(F.col("PATIENT") == victim).count() == 0


def test_erasure_reaches_retired_copies_and_earlier_versions(spark, src):
    old, new = ColumnKey.generate(), ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone-test"))
    curation.curate_tables({"patients": src.raw("patients")}, {"patients": src.contract("patients")}, old, zone)
    for _ in range(2):
        curation.upsert_current(spark, zone, "patients", read_partitioned(spark, zone.curated("patients")), ["Id"])
    curation.compact_table(spark, zone, "patients")
    serving.rotate_key(spark, zone, ["patients"], src.catalog, old, new)
    every_file = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
    kept = [f"{zone.root}/curated", f"{zone.root}/rejects", f"{zone.root}/current"]
    victim = src.current("patients").agg(F.min("Id")).first()[0]
    stored = every_file.parquet(*kept)
    others = stored.filter(~F.col("Id").eqNullSafe(victim)).count()
    assert stored.filter(F.col("Id") == victim).count() > 3
    curation.erase_patient(spark, zone, ["patients"], victim, new.token_key(), old.token_key())
    after = every_file.parquet(*kept)
    assert after.filter(F.col("Id") == victim).count() == 0
    # The current table has one more version, which holds everyone else.
    assert after.count() == others + curation.read_current(spark, zone, "patients").count()
