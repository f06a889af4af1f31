"""Streaming jobs end equal to their batch forms, across a restart between arrivals."""

from __future__ import annotations

from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN
from carevault.functions.crypto import ColumnKey
from carevault.operators import audit, protect
from carevault.plans.curation import Zone, add_rows, curated_output, read_partitioned
from carevault.plans.workspace import work_folder
from carevault.sources.clinical import ClinicalSource
from carevault.sources.tables import table
from carevault.streaming import follow


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def test_audit_follow_survives_restart(spark, odd):
    lines = table(spark, odd, "audit_lines")
    root = work_folder(spark, "audit-follow-test")
    middle = lines.agg(F.expr("percentile_approx(line_no, 0.5)")).collect()[0][0]
    for i, part in enumerate([lines.filter(F.col("line_no") <= middle), lines.filter(F.col("line_no") > middle)]):
        part.write.parquet(f"{root}/source/part{i}")
        follow.follow_audit_log(spark, f"{root}/source/*", f"{root}/out", f"{root}/bad", f"{root}/ck")
    # A run with nothing new changes nothing.
    follow.follow_audit_log(spark, f"{root}/source/*", f"{root}/out", f"{root}/bad", f"{root}/ck")
    good, _ = audit.parse_lines(lines)
    assert _rows(follow.audit_entries(spark, f"{root}/out")) == _rows(good)


def test_encounter_report_keeps_the_current_row_of_each_id(spark, odd):
    src = ClinicalSource(spark, odd)
    encounters = src.raw("encounters")
    root = work_folder(spark, "encounter-current-test")
    encounters.write.parquet(f"{root}/source/all")
    follow.follow_encounter_volume(
        spark, f"{root}/source/*", encounters.schema, src.contract("encounters"), f"{root}/report", f"{root}/ck"
    )
    columns = ["Id", BATCH_COLUMN, "START"]
    stored = spark.read.schema(encounters.select(*columns).schema).parquet(f"{root}/report/current=0")
    assert _rows(stored) == _rows(src.current("encounters").select(*columns))


def _follow(spark, files, root, ended=None):
    follow.follow_landing(
        spark, f"{root}/source/*", files.schema, f"{root}/raw", f"{root}/staging", f"{root}/outcomes", f"{root}/ck", ended
    )


def test_landing_follow_waits_for_the_end_of_a_delivery(spark):
    # Made up for this test: one delivery whose files arrive hours apart, and a later one of the same date.
    files = spark.createDataFrame(
        [
            ("first", "2024-01-05", "2024-01-05 01:00:00", "patients.csv", bytearray(b"Id\n1\n")),
            ("second", "2024-01-05", "2024-01-05 03:00:00", "patients.csv", bytearray(b"Id\n2\n")),
            ("first", "2024-01-05", "2024-01-05 09:00:00", "encounters.csv", bytearray(b"Id\n3\n")),
        ],
        "delivery string, run_date string, modified_at string, file_name string, content binary",
    ).withColumn("modified_at", F.to_timestamp("modified_at"))
    root = work_folder(spark, "landing-follow-test")
    files.filter("file_name = 'patients.csv'").write.parquet(f"{root}/source/part0")
    _follow(spark, files, root, spark.createDataFrame([("second",)], "delivery string"))
    assert follow.landing_outcomes(spark, f"{root}/outcomes").count() == 0
    files.filter("file_name = 'encounters.csv'").write.parquet(f"{root}/source/part1")
    _follow(spark, files, root)
    got = {r.delivery: (r.outcome, r.files_loaded) for r in follow.landing_outcomes(spark, f"{root}/outcomes").collect()}
    assert got == {"first": ("loaded", 2), "second": ("skipped_existing", 1)}


def _follow_curation(spark, root, schema, contract, key):
    follow.follow_curation(
        spark, {contract.table: f"{root}/source/*"}, {contract.table: schema}, {contract.table: contract}, key, Zone(f"{root}/zone"), f"{root}/staging", f"{root}/ck"
    )


def test_curation_follow_writes_only_rows_that_the_zone_lacks(spark, odd):
    contract = ClinicalSource(spark, odd).contract("conditions")
    # Made up for this test: copies in one arrival and across arrivals, values that differ only in which one is null, rejected copies.
    schema = "START string, STOP string, PATIENT string, ENCOUNTER string, CODE string, DESCRIPTION string, run_date string"
    first = [("a", None, "p1", "e1", "c1", "x", "d1"), ("a", None, "p1", "e1", "c1", "x", "d1"), ("a", None, None, "e1", "c1", "x", "d1")]
    second = [first[0], (None, "a", "p1", "e1", "c1", "x", "d1"), first[0][:-1] + ("d2",), first[2]]
    root, key = work_folder(spark, "curation-follow-test"), ColumnKey.generate()
    zone = Zone(f"{root}/zone")
    stored = []
    for i, rows in enumerate([first, second]):
        arrived = spark.createDataFrame(rows, schema)
        arrived.write.parquet(f"{root}/source/part{i}")
        _follow_curation(spark, root, arrived.schema, contract, key)
        stored.append({bytes(r.PATIENT) for r in read_partitioned(spark, zone.curated("conditions")).collect()})
    assert len(stored[0]) == 1 and stored[0] < stored[1]  # what was written first is still there, not encrypted anew
    add_rows(arrived, contract, key, zone, f"{root}/staging/conditions", 1)  # as after a stop before the arrival was recorded
    kept = protect.decrypt_phi_columns(curated_output(spark, zone, "conditions"), contract, key)
    assert _rows(kept.select(*arrived.columns)) == sorted(map(repr, [first[0], second[1], second[2]]))
    got = follow.zone_metrics(spark, zone, ("conditions",)).orderBy(BATCH_COLUMN).collect()
    assert [(r.run_date, r.read, r.rejected, r.written) for r in got] == [("d1", 6, 2, 2), ("d2", 1, 0, 1)]
    assert read_partitioned(spark, zone.rejects("conditions")).count() == 2


def test_curation_follow_equals_batch_curation(spark, odd):
    src, key = ClinicalSource(spark, odd), ColumnKey.generate()
    for name in ("patients", "observations"):
        raw, contract = src.raw(name), src.contract(name)
        root = work_folder(spark, "curation-equal-test")
        for i in range(2):
            raw.filter(F.col("_metadata.row_index") % 2 == i).write.parquet(f"{root}/source/part{i}")
            _follow_curation(spark, root, raw.schema, contract, key)
        kept = protect.decrypt_phi_columns(curated_output(spark, Zone(f"{root}/zone"), name), contract, key)
        assert _rows(kept.select(*raw.columns)) == _rows(src.curated(name))
