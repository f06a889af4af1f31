"""From delivered files to reports: land, curate the landed CSV, report on the result.

Headers differ between deliveries.  Records are therefore mapped onto the
table's contract: columns in contract order whatever the header says, absent
optional columns as null, and everything the contract does not know kept in one
further column, so that whole rows still differ where only such a column does.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN, CLINICAL_TABLES, Catalog, TableContract
from carevault.functions import batch
from carevault.functions.crypto import ColumnKey
from carevault.operators import landing, marts, protect, quality
from carevault.plans import landing as landing_jobs
from carevault.plans.curation import EmptyBatch, Zone, curate_tables, read_partitioned, remove_folder, today, write_mart
from carevault.plans.workspace import session_key, work_folder
from carevault.sources.tables import catalog as load_catalog, table

#: Area of the zone that holds counts per delivered file.
FILE_METRICS = "delivered_files"


def landed_files(spark: SparkSession, raw_root: str, plan: DataFrame) -> DataFrame:
    """(delivery, run_date, file_name, content) of the files that ``plan`` landed, read from the raw zone."""
    path = F.split("path", "/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(f"{raw_root.rstrip('/')}/*")
        .select(F.element_at(path, -2).alias(BATCH_COLUMN), F.element_at(path, -1).alias("file_name"), "content")
    )
    return files.join(plan.filter(F.col("outcome") == "loaded").select("delivery", BATCH_COLUMN), BATCH_COLUMN)


def contract_rows(records: DataFrame, contract: TableContract) -> DataFrame:
    """Records (run_date, names, vals) as rows of the contract's columns.

    A name counts only as the contract writes it; of a repeated name the first
    counts.  The other columns go to ``_other_columns`` as JSON text ordered by name.
    """

    def value(name: str) -> Column:
        return F.get("vals", F.array_position("names", name).cast("int") - 1)

    pairs = F.zip_with("names", "vals", lambda name, val: F.struct(name.alias("name"), val.alias("value")))
    known = F.array(*[F.lit(c) for c in contract.names])
    other = F.array_sort(F.filter(pairs, lambda p: ~F.array_contains(known, p["name"])))
    return records.select(
        *[value(c).alias(c) for c in contract.names],
        F.when(F.size(other) > 0, F.to_json(other)).alias(protect.OTHER_COLUMNS),
        BATCH_COLUMN,
    )


def _reports(spark: SparkSession, zone: Zone, written: set[str], catalog: Catalog, key: ColumnKey) -> dict[str, DataFrame]:
    """The three reports over the stored tables; a table of which nothing was curated counts as empty."""

    def stored(name: str) -> DataFrame:
        if name in written:
            return read_partitioned(spark, zone.curated(name))
        columns = ", ".join(f"`{c}` string" for c in [*catalog.contract(name).names, BATCH_COLUMN])
        return protect.to_zone(spark.createDataFrame([], columns), catalog.contract(name), key)

    encounters = quality.latest_per_key(stored("encounters").select("Id", BATCH_COLUMN, "START"), ["Id"])
    patients = marts.current_patients_zone(stored("patients"))
    return {
        "condition_prevalence": marts.condition_prevalence(stored("conditions"), patients, key.token_key()),
        "encounter_volume": marts.encounter_volume(encounters),
        "medication_trend": marts.medication_trend(stored("medications")),
    }


def run_delivered(files: DataFrame, catalog: Catalog, key: ColumnKey, zone: Zone, raw_root: str, report_date: str) -> DataFrame:
    """Land ``files``, curate what was landed, and store the reports built from it under ``report_date``.

    Returns (report, label, age_band, total).  A file without a required column
    fails alone; its missing columns are stored with the counts per file.  The
    job fails when no row is curated.  Parsed records are kept only while it runs.
    """
    spark = files.sparkSession
    plan = landing_jobs.land(files, raw_root)
    landed = landed_files(spark, raw_root, plan)
    checks = landing.header_check(landed, catalog)
    staging = work_folder(spark, "records")
    try:
        landed.mapInPandas(batch.csv_records, landing.RECORD_SCHEMA).write.partitionBy("file_name").parquet(staging)
        records = spark.read.schema(landing.RECORD_SCHEMA).parquet(staging)
        counts = landing.landed_batch_metrics(landed, catalog, plan, records)
        missing = checks.select("delivery", "file_name", "missing_required")
        counts.join(missing, ["delivery", "file_name"]).write.mode("overwrite").parquet(
            zone.path("metrics", f"{FILE_METRICS}/report_date={report_date}")
        )
        complete = checks.filter(F.size("missing_required") == 0).select("delivery", "file_name")
        dated = records.join(F.broadcast(complete), ["delivery", "file_name"]).join(
            F.broadcast(plan.select("delivery", BATCH_COLUMN)), "delivery"
        )
        raws = {
            t: contract_rows(dated.filter(F.col("file_name") == f"{t}.csv"), catalog.contract(t)) for t in CLINICAL_TABLES
        }
        curated = curate_tables(raws, catalog.contracts, key, zone)
        written = {t for t, c in curated.items() if c.filter("written > 0").limit(1).count()}
    finally:
        remove_folder(spark, staging)
        plan.unpersist()
    if not written:
        raise EmptyBatch("no row of the delivered files is valid")
    stored = {n: write_mart(spark, zone, n, r, report_date) for n, r in _reports(spark, zone, written, catalog, key).items()}
    no_band = F.lit(None).cast("int")
    shapes = {
        "condition_prevalence": ("DESCRIPTION", F.col("age_band"), "patient_count"),
        "encounter_volume": ("month", no_band, "encounter_count"),
        "medication_trend": ("DESCRIPTION", no_band, "prescription_count"),
    }
    parts = [
        stored[n].select(F.lit(n).alias("report"), F.col(label).alias("label"), band.alias("age_band"), F.col(total).alias("total"))
        for n, (label, band, total) in shapes.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def landed_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run every clinical delivery into new zones; the reports are dated today."""
    files = table(spark, folder, "clinical_drops")
    zone = Zone(work_folder(spark, "zone"))
    rules = load_catalog(spark, folder, with_roles=False)
    return run_delivered(files, rules, session_key(spark), zone, zone.path("raw", "deliveries"), today())
