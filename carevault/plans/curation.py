"""Curation jobs: raw deliveries to the curated zone, current tables and reports.

Zone layout under a root folder::

    curated/<table>/run_date=<d>/   curated rows, PHI encrypted, helper columns
    rejects/<table>/run_date=<d>/   rejected rows with _reject_reason, PHI encrypted, helper columns
    metrics/<table>/run_date=<d>/   read, rejected, written per batch
    current/<table>/                one row per key, newest batch wins
    marts/<report>/run_date=<d>/    reports by report date

Writes replace only the batches they carry: curated and reject partitions
are overwritten per ``run_date`` (dynamic partition overwrite), so earlier
batches stay in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carevault.contracts import BATCH_COLUMN, CLINICAL_TABLES, TableContract
from carevault.functions.crypto import ColumnKey, join_token, require_key
from carevault.operators import landing as landing_ops
from carevault.operators import marts, protect, quality
from carevault.operators.profiling import batch_counts
from carevault.plans import landing as landing_jobs
from carevault.plans.workspace import session_key, work_folder
from carevault.sources.clinical import ClinicalSource
from carevault.sources.tables import table

#: Rows of a batch that are deduplicated and written together, and the column that numbers such parts meanwhile.
PART_ROWS, PART = 1 << 17, "_part"
REPORT_TABLES = ("patients", "encounters", "conditions", "medications")


class EmptyBatch(RuntimeError):
    """A batch date for which no table has a row to write."""


@dataclass(frozen=True)
class Zone:
    root: str

    def path(self, area: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{area}/{name}"

    def curated(self, table: str) -> str:
        return self.path("curated", table)

    def rejects(self, table: str) -> str:
        return self.path("rejects", table)

    def metrics(self, table: str) -> str:
        return self.path("metrics", table)

    def current(self, table: str) -> str:
        return self.path("current", table)

    def mart(self, report: str) -> str:
        return self.path("marts", report)

    @classmethod
    def new(cls, spark: SparkSession) -> "Zone":
        """An empty zone in a new work folder."""
        return cls(work_folder(spark, "zone"))


def folder_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a ``run_date``-partitioned folder with ``run_date`` as text, never as a date."""
    if schema is None:
        inferred = spark.read.parquet(path).schema
        schema = T.StructType(
            [T.StructField(f.name, T.StringType()) if f.name == BATCH_COLUMN else f for f in inferred.fields]
        )
    return spark.read.schema(schema).parquet(path)


def _batch_files(writer: DataFrameWriter, path: str) -> None:
    """Write one file per task and batch that it holds.

    Ids and tokens are random digits, which zstd packs into about half the space and Spark's default codec not at all.
    """
    writer.option("compression", "zstd").partitionBy(BATCH_COLUMN).parquet(path)


def _overwrite_batches(df: DataFrame, path: str) -> None:
    """Overwrite only the ``run_date`` partitions present in ``df``."""
    _batch_files(df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic"), path)


def _write_batches(df: DataFrame, path: str) -> None:
    """Overwrite only the ``run_date`` partitions present in ``df``.

    The rebalance hint lets adaptive execution gather each batch's rows into
    right-sized tasks (splitting large batches), so each partition gets a few
    well-sized files instead of one small file per upstream task.
    """
    _overwrite_batches(df.hint("rebalance", BATCH_COLUMN), path)


def _part(contract: TableContract, columns: list[str], rows: dict[str, int]) -> Column:
    """A row's part of its batch, of about ``PART_ROWS`` rows each; ``rows`` counts the rows of each batch."""
    large = [F.lit(x) for d, n in rows.items() if d is not None and n >= PART_ROWS for x in (d, n // PART_ROWS + 1)]
    parts = F.coalesce(F.create_map(*large)[F.col(BATCH_COLUMN)], F.lit(1)) if large else F.lit(1)
    return F.pmod(F.xxhash64(*(contract.dedupe_keys or columns)), parts)


def _sorted_for_files(curated: DataFrame) -> DataFrame:
    """Rows of a patient lie together, where their equal tokens compress well."""
    return curated.sortWithinPartitions(BATCH_COLUMN, "PATIENT" if "PATIENT" in curated.columns else curated.columns[0])


def _curated_in_parts(raw: DataFrame, contract: TableContract, rows: dict[str, int]) -> DataFrame:
    """``quality.curate_rows`` with each batch in parts of about ``PART_ROWS`` rows, ready to be written.

    ``rows`` counts the rows of each batch.  A row's part follows from its key,
    so copies meet in the shuffle that also gathers a part for its file, and
    rows travel once, before they are encrypted.
    """
    placed = quality.validate_required(raw, contract).withColumn(PART, _part(contract, raw.columns, rows))
    curated = quality.curate_rows(placed.repartition(BATCH_COLUMN, PART), contract, within=[PART]).drop(PART)
    return _sorted_for_files(curated)


def _marks(columns: list[str], nested: str = "") -> dict[str, Column]:
    """A row's values as 128 bits, which also cover which of them are null, as Spark's hashes pass over nulls."""
    values = [x for c in columns for x in (F.col(nested + c).cast("string"), F.col(nested + c).isNull())]
    return {"_mark": F.xxhash64(*values), "_mark2": F.xxhash64(F.lit(1), *values)}


def _not_stored(arrived: DataFrame, stored: DataFrame, contract: TableContract, rows: dict[str, int]) -> DataFrame:
    """Each different valid row of ``arrived`` that ``stored`` (readable rows) lacks, ready to be written.

    Arrived rows travel once and get their marks afterwards; of stored rows only the marks travel.
    """
    columns = [c for c in arrived.columns if c != BATCH_COLUMN]
    marks, part = _marks(columns), _part(contract, ["_mark"], rows).alias(PART)
    row = F.struct(*columns).alias("_row")
    new = quality.validate_required(arrived, contract).select("*", marks["_mark"].alias("_mark")).select(BATCH_COLUMN, part, row)
    old = stored.select(BATCH_COLUMN, *[m.alias(n) for n, m in marks.items()]).select("*", part)
    placed = new.unionByName(old, allowMissingColumns=True).repartition(BATCH_COLUMN, PART)
    own = {n: F.coalesce(n, m) for n, m in _marks(columns, "_row.").items()}
    found = placed.withColumns(own).groupBy(BATCH_COLUMN, PART, *own)
    found = found.agg(F.max(F.col("_row").isNull()).alias("_stored"), F.any_value("_row").alias("_row"))
    return _sorted_for_files(found.filter(~F.col("_stored")).select("_row.*", BATCH_COLUMN).select(*arrived.columns))


def _counted(raw: DataFrame, contract: TableContract) -> DataFrame:
    """(run_date, read, rejected) of each batch."""
    return raw.groupBy(BATCH_COLUMN).agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(quality.any_required_null(contract), F.lit(1))).alias("rejected"),
    )


def _write_metrics(spark: SparkSession, contract: TableContract, zone: Zone, seen: list[Row], schema: T.StructType) -> DataFrame:
    """Store and return (run_date, read, rejected, written) of the batches in ``seen``, as the curated zone holds them now."""
    written = {
        r[0]: r[1]
        for r in read_partitioned(spark, zone.curated(contract.table), schema)  # given, as no row may have been written
        .filter(F.col(BATCH_COLUMN).isin([r[BATCH_COLUMN] for r in seen]))
        .groupBy(BATCH_COLUMN)
        .count()
        .collect()
    }
    rows = [(r[BATCH_COLUMN], int(r["read"]), int(r["rejected"]), int(written.get(r[BATCH_COLUMN], 0))) for r in seen]
    metrics = spark.createDataFrame(rows, "run_date string, read bigint, rejected bigint, written bigint")
    _write_batches(metrics.withColumn("table", F.lit(contract.table)), zone.metrics(contract.table))
    return metrics


def add_rows(arrived: DataFrame, contract: TableContract, key: ColumnKey | None, zone: Zone, staging: str, arrival: int) -> None:
    """Add an arrival to batches that the zone may hold in part, for tables without a dedupe key.

    Only rows that the zone lacks are encrypted and written, beside those
    stored before.  So an arrival that was stopped half-way can be added again
    and leaves no row twice.  ``staging`` keeps each arrival's counts and
    rejected rows, under its number, because rejected rows may repeat.
    """
    key = require_key(key)
    spark, table = arrived.sparkSession, contract.table
    counts = _counted(arrived, contract)
    counts.coalesce(1).write.mode("overwrite").parquet(f"{staging}/counts/arrival={arrival}")
    here = spark.read.schema(counts.schema).parquet(f"{staging}/counts/arrival={arrival}").collect()
    if not here:
        return
    touched = F.col(BATCH_COLUMN).isin([r[BATCH_COLUMN] for r in here])
    form = protect.to_zone(arrived, contract, key).schema
    stored = arrived.limit(0)
    if folder_exists(spark, zone.curated(table)):
        stored = read_partitioned(spark, zone.curated(table), form).filter(touched).select(*arrived.columns)
        stored = protect.decrypt_phi_columns(stored, contract, key)
    new = _not_stored(arrived, stored, contract, {r[BATCH_COLUMN]: r["read"] for r in here})
    _batch_files(protect.to_zone(new, contract, key).write.mode("append"), zone.curated(table))
    rejected = [r[BATCH_COLUMN] for r in here if r["rejected"]]
    rejects = quality.quarantine_rejects(arrived, contract)
    rejects.filter(F.col(BATCH_COLUMN).isin(rejected)).write.mode("overwrite").parquet(f"{staging}/rejected/arrival={arrival}")
    if rejected:
        kept = spark.read.schema(rejects.schema).parquet(f"{staging}/rejected").select(*rejects.columns)
        _write_batches(protect.to_zone(kept.filter(F.col(BATCH_COLUMN).isin(rejected)), contract, key), zone.rejects(table))
    seen = spark.read.schema(counts.schema).parquet(f"{staging}/counts").filter(touched).groupBy(BATCH_COLUMN)
    _write_metrics(spark, contract, zone, seen.agg(F.sum("read").alias("read"), F.sum("rejected").alias("rejected")).collect(), form)


def curate_table(raw: DataFrame, contract: TableContract, key: ColumnKey | None, zone: Zone) -> DataFrame:
    """Validate, quarantine, dedupe and encrypt every batch in ``raw``; write the zone.

    Returns (run_date, read, rejected, written) per batch, also written to the
    metrics area.  Per-batch counts are small (one row per delivery date), so
    they are gathered once and drive the rest: the written counts read only
    those partitions back, and a batch with no rejects now gets its reject
    partition emptied, so rejects from an earlier run of that batch never
    linger.
    """
    key = require_key(key)
    spark = raw.sparkSession
    table = contract.table
    seen = _counted(raw, contract).collect()
    if not seen:
        return spark.createDataFrame([], "run_date string, read bigint, rejected bigint, written bigint")
    curated = protect.to_zone(_curated_in_parts(raw, contract, {r[BATCH_COLUMN]: r["read"] for r in seen}), contract, key)
    _overwrite_batches(curated, zone.curated(table))
    for r in seen:  # a batch without a valid row writes no partition, so its old one is emptied
        if r["read"] == r["rejected"]:
            _empty_batch(curated.limit(0), f"{zone.curated(table)}/{BATCH_COLUMN}={r[BATCH_COLUMN]}")
    if any(r["rejected"] for r in seen):
        rejects = protect.to_zone(quality.quarantine_rejects(raw, contract), contract, key)
        _write_batches(rejects, zone.rejects(table))
    metrics = _write_metrics(spark, contract, zone, seen, curated.schema)
    empty_rejects = protect.to_zone(quality.quarantine_rejects(raw, contract), contract, key).limit(0)
    for r in seen:
        if r["rejected"] == 0:
            _empty_batch(empty_rejects, f"{zone.rejects(table)}/{BATCH_COLUMN}={r[BATCH_COLUMN]}")
    return metrics


def _empty_batch(empty: DataFrame, path: str) -> None:
    """Replace what an earlier run of the batch left, where there is any."""
    if folder_exists(empty.sparkSession, path):
        empty.drop(BATCH_COLUMN).write.mode("overwrite").parquet(path)


def curate_tables(
    raws: dict[str, DataFrame], contracts: dict[str, TableContract], key: ColumnKey | None, zone: Zone
) -> dict[str, DataFrame]:
    """Curate several tables at once; returns each table's per-batch counts.

    Tables are independent, so their jobs are submitted concurrently from a
    small thread pool and Spark schedules them side by side; a small table no
    longer waits behind a large one.
    """
    key = require_key(key)
    with ThreadPoolExecutor(max_workers=max(1, len(raws))) as pool:
        futures = {t: pool.submit(curate_table, df, contracts[t], key, zone) for t, df in raws.items()}
        return {t: f.result() for t, f in futures.items()}


def curated_output(spark: SparkSession, zone: Zone, table: str) -> DataFrame:
    """The stored curated rows of a table without helper columns."""
    return protect.drop_helpers(read_partitioned(spark, zone.curated(table)))


def curate_all(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Curate every batch of one table into a new zone; return the curated rows."""
    src = ClinicalSource(spark, folder)
    zone = Zone(work_folder(spark, "zone"))
    curate_table(src.raw(table), src.contract(table), session_key(spark), zone)
    return curated_output(spark, zone, table).select(*src.raw(table).columns)


def curate_batch(src: ClinicalSource, key: ColumnKey | None, zone: Zone, run_date: str) -> DataFrame:
    """Curate the six tables of one batch date; fail, writing nothing, when nothing would be written.

    Only rows of ``run_date`` are read (the filter reaches the scan).  Counts
    come first, so an empty batch fails before any folder is touched; then
    each table's curated and reject folders for the date are replaced.
    Tables are counted and written concurrently.  Returns
    (table, read, valid, rejected, written) in table order.
    """
    key = require_key(key)
    spark = src.spark

    def raw_of(t: str) -> DataFrame:
        return src.raw(t).filter(F.col(BATCH_COLUMN) == run_date)

    def count(t: str) -> tuple[int, int, int]:
        row = batch_counts(raw_of(t), src.contract(t)).collect()
        return (row[0]["read"], row[0]["rejected"], row[0]["written"]) if row else (0, 0, 0)

    def write(t: str) -> None:
        contract = src.contract(t)
        raw = raw_of(t)
        curated = protect.to_zone(quality.curate_rows(raw, contract), contract, key).drop(BATCH_COLUMN)
        curated.write.mode("overwrite").parquet(f"{zone.curated(t)}/{BATCH_COLUMN}={run_date}")
        rejects = protect.to_zone(quality.quarantine_rejects(raw, contract), contract, key).drop(BATCH_COLUMN)
        rejects.write.mode("overwrite").parquet(f"{zone.rejects(t)}/{BATCH_COLUMN}={run_date}")

    with ThreadPoolExecutor(max_workers=len(CLINICAL_TABLES)) as pool:
        counts = dict(zip(CLINICAL_TABLES, pool.map(count, CLINICAL_TABLES)))
        if sum(c[2] for c in counts.values()) == 0:
            raise EmptyBatch(f"batch {run_date}: nothing to write")
        list(pool.map(write, CLINICAL_TABLES))
    return spark.createDataFrame(
        [(t, int(r), int(w), int(j), int(w)) for t, (r, j, w) in counts.items()],
        "table string, read bigint, valid bigint, rejected bigint, written bigint",
    )


def merge_current(existing: DataFrame | None, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert curated zone rows into a current table keyed by ``keys``.

    The newest ``source_run_date`` wins; on a tie the existing row stays, so
    merging a batch again changes nothing, ciphertext included.
    """
    new = incoming.withColumnRenamed(BATCH_COLUMN, "source_run_date").withColumn("_rank", F.lit(1))
    if existing is not None:
        new = existing.withColumn("_rank", F.lit(0)).unionByName(new)
    cols = [c for c in new.columns if c != "_rank"]
    best = new.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col("source_run_date"), -F.col("_rank"))).alias("_row")
    )
    return best.select(*[F.col("_row")[c].alias(c) for c in cols])


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = str(status.getPath().getName())
        if status.isDirectory() and name.startswith("version=") and fs.exists(
            jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        ):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_current(spark: SparkSession, zone: Zone, table: str) -> DataFrame | None:
    """The newest complete version of a current table, or None before the first merge."""
    versions = _versions(spark, zone.current(table))
    if not versions:
        return None
    return spark.read.parquet(f"{zone.current(table)}/version={versions[-1]}")


def upsert_current(spark: SparkSession, zone: Zone, table: str, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Merge curated zone rows into the current table and return the new version.

    Newer batches replace a key's row, new keys are inserted and the rest are
    kept.  The merge reads the newest version and writes the next one, so
    readers switch atomically when the write commits (a version without a
    success marker is ignored) and merging the same rows again changes
    nothing.
    """
    versions = _versions(spark, zone.current(table))
    existing = read_current(spark, zone, table)
    merged = merge_current(existing, quality.latest_per_key(incoming, keys), keys)
    target = f"{zone.current(table)}/version={(versions[-1] + 1) if versions else 0}"
    merged.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def current_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Merge every batch of a keyed table into a new current table; return it without helpers."""
    src = ClinicalSource(spark, folder)
    contract = src.contract(table)
    zone = Zone(work_folder(spark, "zone"))
    stored = upsert_current(spark, zone, table, src.zone(table, session_key(spark)), contract.dedupe_keys)
    cols = [c for c in src.raw(table).columns if c != BATCH_COLUMN] + ["source_run_date"]
    return protect.drop_helpers(stored).select(*cols)


def scan_latest(spark: SparkSession, zone: Zone, table: str, run_date: str | None = None) -> DataFrame:
    """Curated rows of one batch: the latest (text order) unless ``run_date`` names another."""
    df = curated_output(spark, zone, table)
    if run_date is None:
        latest = df.agg(F.max(BATCH_COLUMN)).collect()[0][0]
        if latest is None:
            return df.limit(0)
        run_date = latest
    return df.filter(F.col(BATCH_COLUMN) == run_date)


def write_mart(spark: SparkSession, zone: Zone, name: str, report: DataFrame, report_date: str) -> DataFrame:
    """Store a report under its date, replacing only that date's, and return the stored rows in order."""
    target = f"{zone.mart(name)}/{BATCH_COLUMN}={report_date}"
    report.write.mode("overwrite").parquet(target)
    return spark.read.schema(report.schema).parquet(target).orderBy(*marts.report_order(name))


def today() -> str:
    """Today's UTC date, the date of reports built now."""
    return datetime.now(timezone.utc).date().isoformat()


def build_marts(spark: SparkSession, zone: Zone, token_key: bytes, report_date: str) -> DataFrame:
    """Build the three reports from the stored zone and write them under ``report_date``.

    Reads tokens and helper columns only and takes only the join-token key,
    so it cannot decrypt any PHI column.
    Returns (report, rows).
    """
    patients = read_partitioned(spark, zone.curated("patients"))
    encounters = read_partitioned(spark, zone.curated("encounters"))
    conditions = read_partitioned(spark, zone.curated("conditions"))
    medications = read_partitioned(spark, zone.curated("medications"))
    current_encounters = quality.latest_per_key(encounters.select("Id", BATCH_COLUMN, "START"), ["Id"])
    reports = {
        "condition_prevalence": marts.condition_prevalence(conditions, marts.current_patients_zone(patients), token_key),
        "encounter_volume": marts.encounter_volume(current_encounters),
        "medication_trend": marts.medication_trend(medications),
    }
    rows = []
    for name, df in reports.items():
        rows.append((name, write_mart(spark, zone, name, df, report_date).count()))
    return spark.createDataFrame(rows, "report string, rows bigint")


def read_mart(spark: SparkSession, zone: Zone, report: str, report_date: str | None = None) -> DataFrame:
    """One report for a report date (the latest when not given); unknown names are an error."""
    if report not in marts.REPORTS:
        raise KeyError(f"report is not registered: {report!r}")
    df = read_partitioned(spark, zone.mart(report))
    if report_date is None:
        report_date = df.agg(F.max(BATCH_COLUMN)).collect()[0][0]
    return df.filter(F.col(BATCH_COLUMN) == report_date).drop(BATCH_COLUMN)


def read_mart_history(spark: SparkSession, zone: Zone, report: str) -> DataFrame:
    """A report across every stored report date, with the date as ``report_date`` text."""
    if report not in marts.REPORTS:
        raise KeyError(f"report is not registered: {report!r}")
    return read_partitioned(spark, zone.mart(report)).withColumnRenamed(BATCH_COLUMN, "report_date")


# Jobs over a folder of delivered tables ---------------------------------------------------------


def curate_patients(spark: SparkSession, folder: str) -> DataFrame:
    return curate_all(spark, folder, "patients")


def curate_encounters(spark: SparkSession, folder: str) -> DataFrame:
    return curate_all(spark, folder, "encounters")


def curate_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return curate_all(spark, folder, "conditions")


def curate_medications(spark: SparkSession, folder: str) -> DataFrame:
    return curate_all(spark, folder, "medications")


def curate_observations(spark: SparkSession, folder: str) -> DataFrame:
    return curate_all(spark, folder, "observations")


def curate_procedures(spark: SparkSession, folder: str) -> DataFrame:
    return curate_all(spark, folder, "procedures")


def patients_current(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, folder, "patients")


def encounters_current(spark: SparkSession, folder: str) -> DataFrame:
    return current_table(spark, folder, "encounters")


def latest_batch_date(src: ClinicalSource, table: str = "patients") -> str:
    """The greatest batch date of a table (text order)."""
    return src.raw(table).agg(F.max(BATCH_COLUMN)).collect()[0][0]


def curate_latest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the six tables of the latest delivered batch into a new zone."""
    src = ClinicalSource(spark, folder)
    zone = Zone(work_folder(spark, "zone"))
    return curate_batch(src, session_key(spark), zone, latest_batch_date(src))


def scan_curated_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Curate procedures into a new zone and read back its latest batch."""
    src = ClinicalSource(spark, folder)
    zone = Zone(work_folder(spark, "zone"))
    curate_table(src.raw("procedures"), src.contract("procedures"), session_key(spark), zone)
    return scan_latest(spark, zone, "procedures").select(*src.raw("procedures").columns)


def _zone_with_report_tables(spark: SparkSession, folder: str) -> tuple[Zone, ColumnKey]:
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    zone = Zone(work_folder(spark, "zone"))
    curate_tables({t: src.raw(t) for t in REPORT_TABLES}, {t: src.contract(t) for t in REPORT_TABLES}, key, zone)
    return zone, key


def build_all_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Curate the report tables into a new zone and build the reports under today's UTC date."""
    zone, key = _zone_with_report_tables(spark, folder)
    return build_marts(spark, zone, key.token_key(), today())


def mart_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Store the medication report under two report dates and preview the latest one."""
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    zone = Zone(work_folder(spark, "zone"))
    curate_table(src.raw("medications"), src.contract("medications"), key, zone)
    report = marts.medication_trend(read_partitioned(spark, zone.curated("medications")))
    for d in ("2000-01-01", "2000-01-02"):
        report.write.mode("overwrite").parquet(f"{zone.mart('medication_trend')}/{BATCH_COLUMN}={d}")
    return marts.mart_preview(read_mart(spark, zone, "medication_trend"), marts.report_order("medication_trend"))


def reject_summary(spark: SparkSession, zone: Zone, tables=CLINICAL_TABLES) -> DataFrame:
    """(table, run_date, reason, rejected, recorded): rejects stored per batch and reason, beside the metrics.

    Reads only the reason and batch columns of the reject zone, never a PHI
    column, and compares the stored count with the count curation recorded.
    """
    parts = []
    for t in tables:
        try:
            stored = read_partitioned(spark, zone.rejects(t))
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                continue
            raise
        counted = stored.groupBy(BATCH_COLUMN, F.col("_reject_reason").alias("reason")).agg(
            F.count(F.lit(1)).alias("rejected")
        )
        recorded = read_partitioned(spark, zone.metrics(t)).select(BATCH_COLUMN, F.col("rejected").alias("recorded"))
        parts.append(
            counted.join(recorded, BATCH_COLUMN, "left").select(
                F.lit(t).alias("table"), BATCH_COLUMN, "reason", "rejected", F.col("recorded").cast("bigint")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Curate all six tables into a new zone and summarise the stored rejects against the metrics."""
    src = ClinicalSource(spark, folder)
    zone = Zone(work_folder(spark, "zone"))
    curate_tables(
        {t: src.raw(t) for t in CLINICAL_TABLES}, {t: src.contract(t) for t in CLINICAL_TABLES}, session_key(spark), zone
    )
    return reject_summary(spark, zone)


def move_folder(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a folder (a metadata operation on distributed file systems)."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(src)
    if not source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(
        source, jvm.org.apache.hadoop.fs.Path(dst)
    ):
        raise RuntimeError(f"could not move {src} to {dst}")


def swap_folders(spark: SparkSession, swaps: list[tuple[str, str, str]]) -> None:
    """For each (current, staged, retired): retire the current folder and put the staged one in its place.

    When a rename fails, those already done are taken back.
    """
    done: list[tuple[str, str]] = []
    try:
        for current, staged, retired in swaps:
            for source, target in ((current, retired), (staged, current)):
                move_folder(spark, source, target)
                done.append((source, target))
    except Exception:
        for source, target in reversed(done):
            move_folder(spark, target, source)
        raise


def _file_count(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(p, True)
    n = 0
    while files.hasNext():
        if str(files.next().getPath().getName()).endswith(".parquet"):
            n += 1
    return n


def compact_table(spark: SparkSession, zone: Zone, table: str) -> str:
    """Rewrite a curated table into right-sized files per batch, rows unchanged byte for byte.

    Zones fed by many small writes (streaming curation, frequent reruns)
    collect small files; this rewrites every batch through an adaptive
    rebalance on ``run_date`` into a staging folder, then swaps it in by
    rename.  Ciphertext is copied, never re-encrypted.  Returns the folder
    holding the previous files, which stays until its owner removes it.
    """
    path = zone.curated(table)
    stored = read_partitioned(spark, path)
    suffix = uuid.uuid4().hex[:12]
    staging = f"{path}.compacting-{suffix}"
    retired = f"{path}.retired-{suffix}"
    stored.hint("rebalance", BATCH_COLUMN).write.mode("errorifexists").partitionBy(BATCH_COLUMN).parquet(staging)
    swap_folders(spark, [(path, staging, retired)])
    return retired


def curated_zone_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Curate observations into a new zone, compact it, and compare rows and files per batch.

    Returns (table, run_date, rows, rows_before, files_before, files_after).
    """
    src = ClinicalSource(spark, folder)
    zone = Zone(work_folder(spark, "zone"))
    curate_table(src.raw("observations"), src.contract("observations"), session_key(spark), zone)
    files_before = _file_count(spark, zone.curated("observations"))
    retired = compact_table(spark, zone, "observations")
    files_after = _file_count(spark, zone.curated("observations"))
    before = read_partitioned(spark, retired).groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows_before"))
    after = read_partitioned(spark, zone.curated("observations")).groupBy(BATCH_COLUMN).agg(F.count(F.lit(1)).alias("rows"))
    return after.join(before, BATCH_COLUMN, "full").select(
        F.lit("observations").alias("table"),
        BATCH_COLUMN,
        F.coalesce("rows", F.lit(0)).alias("rows"),
        F.coalesce("rows_before", F.lit(0)).alias("rows_before"),
        F.lit(files_before).cast("bigint").alias("files_before"),
        F.lit(files_after).cast("bigint").alias("files_after"),
    )


def mart_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store the encounter report as of every batch date and read its history.

    Each report date holds the report built from the batches delivered up to
    that date, so comparing dates shows how later deliveries moved the counts.
    """
    curated = ClinicalSource(spark, folder).curated("encounters")
    zone = Zone(work_folder(spark, "zone"))
    dates = [r[0] for r in curated.select(BATCH_COLUMN).distinct().collect()]
    _write_batches(
        marts.encounter_volume_history(curated, dates).withColumnRenamed("as_of", BATCH_COLUMN), zone.mart("encounter_volume")
    )
    return read_mart_history(spark, zone, "encounter_volume")


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(s.getPath().toString()) for s in found or [])


def _replace_with(rows: DataFrame, write: Callable[[DataFrame], None]) -> None:
    """Write ``rows`` over the files that they are read from.

    They are staged first; the staging folder is removed once they are in place.
    """
    spark = rows.sparkSession
    staging = work_folder(spark, "replacing")
    rows.write.parquet(staging)
    write(spark.read.schema(rows.schema).parquet(staging))
    remove_folder(spark, staging)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job made itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def replace_batches(
    rows: DataFrame, path: str, batches: list[str], put: Callable[[DataFrame, str], None] = _write_batches
) -> None:
    """Put ``rows`` in the place of the named batches of a table that they may be read from; a batch without rows is emptied."""

    def write(staged: DataFrame) -> None:
        put(staged, path)
        for d in set(batches) - {r[0] for r in staged.select(BATCH_COLUMN).distinct().collect()}:
            _empty_batch(staged.limit(0), f"{path}/{BATCH_COLUMN}={d}")

    _replace_with(rows, write)


def erase_patient(
    spark: SparkSession, zone: Zone, tables: list[str], patient_id: str, *token_keys: bytes
) -> DataFrame:
    """Remove one patient's rows from every stored copy of the tables, without decrypting anything.

    Patients are matched on the plaintext ``Id`` (not PHI), child rows on the
    stored join token of their patient link.  Copies retired by a key rotation
    hold tokens of the earlier key, so pass the token keys of all keys whose
    copies are still kept.  Curated rows, rejects, all versions of current
    tables and retired copies are covered.  Only batches that hold the patient
    are rewritten, and every other row stays as it was, byte for byte; a
    current table gets a new version first, so its readers never see a gap.
    Returns (table, rows_before, rows_after).
    """
    tokens = [spark.range(1).select(join_token(F.lit(patient_id), k).alias("t")).collect()[0]["t"] for k in token_keys]

    def matching(rows: DataFrame, name: str) -> F.Column | None:
        if name == "patients" and "Id" in rows.columns:
            return F.col("Id").eqNullSafe(F.lit(patient_id))
        if protect.PATIENT_TOKEN in rows.columns:
            return F.coalesce(F.col(protect.PATIENT_TOKEN).isin(tokens), F.lit(False))
        return None

    def erase_batches(path: str, name: str) -> None:
        rows = read_partitioned(spark, path)
        match = matching(rows, name)
        held = [r[0] for r in rows.filter(match).select(BATCH_COLUMN).distinct().collect()]
        if not held:
            return
        # The rows left are still arranged by batch, as their files are, so they are not shuffled.
        replace_batches(rows.filter(F.col(BATCH_COLUMN).isin(held) & ~match), path, held, _overwrite_batches)

    counts = []
    for name in tables:
        for label, path in ((name, zone.curated(name)), (f"{name} rejects", zone.rejects(name))):
            if not folder_exists(spark, path) or matching(read_partitioned(spark, path), name) is None:
                continue
            before = read_partitioned(spark, path).count()
            for copy in [path, *_folders(spark, f"{path}.retired-*")]:
                erase_batches(copy, name)
            counts.append((label, before, read_partitioned(spark, path).count()))
        current = read_current(spark, zone, name)
        if current is None or matching(current, name) is None:
            continue
        earlier = _folders(spark, f"{zone.current(name)}/version=*") + _folders(spark, f"{zone.current(name)}.retired-*/version=*")
        target = f"{zone.current(name)}/version={_versions(spark, zone.current(name))[-1] + 1}"
        current.filter(~matching(current, name)).write.mode("overwrite").parquet(target)
        counts.append((f"{name} current", current.count(), spark.read.parquet(target).count()))
        for version in earlier:
            rows = spark.read.schema(current.schema).parquet(version)
            if rows.filter(matching(rows, name)).limit(1).count():
                _replace_with(
                    rows.filter(~matching(rows, name)), lambda staged, to=version: staged.write.mode("overwrite").parquet(to)
                )
    return spark.createDataFrame(counts, "table string, rows_before bigint, rows_after bigint")


def patient_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """Curate all six tables into a new zone and erase the patient with the most curated conditions."""
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    zone = Zone(work_folder(spark, "zone"))
    curate_tables({t: src.raw(t) for t in CLINICAL_TABLES}, {t: src.contract(t) for t in CLINICAL_TABLES}, key, zone)
    busiest = (
        src.curated("conditions")
        .join(src.current("patients").select(F.col("Id").alias("PATIENT")), "PATIENT", "left_semi")
        .groupBy("PATIENT")
        .count()
        .orderBy(F.col("count").desc(), F.col("PATIENT"))
        .limit(1)
        .collect()
    )
    if not busiest:
        raise RuntimeError("no patient with conditions to erase")
    return erase_patient(spark, zone, list(CLINICAL_TABLES), busiest[0]["PATIENT"], key.token_key())


# Single-operator jobs over the delivered tables ----------------------------------------------------


def validate_required(spark: SparkSession, folder: str) -> DataFrame:
    return ClinicalSource(spark, folder).valid("patients")


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    return quality.quarantine_rejects(src.raw("encounters"), src.contract("encounters"))


def dedupe_by_key(spark: SparkSession, folder: str) -> DataFrame:
    return ClinicalSource(spark, folder).curated("encounters")


def dedupe_full_row(spark: SparkSession, folder: str) -> DataFrame:
    return ClinicalSource(spark, folder).curated("conditions")


def full_batch_run(
    spark: SparkSession,
    files: DataFrame,
    src: ClinicalSource,
    key: ColumnKey,
    zone: Zone,
    raw_root: str,
    run_date: str,
) -> DataFrame:
    """Land, curate and report one batch date; stop at the first failing stage.

    Returns (stage, name, rows): ('ingest', delivery, files loaded) for each
    delivery of the date, ('curate', table, written) for the six tables and
    ('marts', report, rows) for the three reports.  No delivery for the date
    is not a failure; a curate stage that writes nothing is, and then no
    reports are built.
    """
    schema = "stage string, name string, rows bigint"
    rows: list[tuple] = []
    plan = landing_ops.ingest_plan(files, landing_jobs.landed_dates(spark, raw_root))
    mine = plan.filter(F.col("run_date") == run_date).select("delivery")
    if mine.limit(1).count() > 0:
        try:
            landed = landing_jobs.land(files.join(mine, "delivery", "left_semi"), raw_root)
            rows += [("ingest", r["delivery"], int(r["files_loaded"])) for r in landed.collect()]
        except landing_jobs.NothingToLand:
            dated = plan.filter(F.col("run_date") == run_date).collect()
            rows += [("ingest", r["delivery"], 0) for r in dated]
            return spark.createDataFrame(rows, schema)
    try:
        curated = curate_batch(src, key, zone, run_date).collect()
    except EmptyBatch:
        rows += [("curate", t, 0) for t in CLINICAL_TABLES]
        return spark.createDataFrame(rows, schema)
    rows += [("curate", r["table"], int(r["written"])) for r in curated]
    rows += [("marts", r["report"], int(r["rows"])) for r in build_marts(spark, zone, key.token_key(), run_date).collect()]
    return spark.createDataFrame(rows, schema)


def full_batch_run_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Run the latest delivered batch date end to end into new raw and curated zones."""
    src = ClinicalSource(spark, folder)
    zone = Zone(work_folder(spark, "zone"))
    return full_batch_run(
        spark, table(spark, folder, "landed_files"), src, session_key(spark), zone, zone.path("raw", "deliveries"),
        latest_batch_date(src),
    )
