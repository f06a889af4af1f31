"""Bringing quarantined rows back once a correction supplies what they lacked.

Corrections quote a rejected row by its values, so rows are matched as whole
lists of text in contract order, nulls equal to nulls.  Both zones hold
ciphertext: values are decrypted only inside the plan that compares them, and
rows that stay are copied byte for byte.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN, CLINICAL_TABLES, TableContract
from carevault.functions.crypto import ColumnKey
from carevault.operators import protect
from carevault.plans.curation import Zone, curate_tables, folder_exists, read_partitioned, replace_batches
from carevault.plans.workspace import session_key, stored
from carevault.sources.clinical import ClinicalSource
from carevault.sources.tables import table

OUTPUT = "table_name string, run_date string, fields array<string>"


def with_fields(rows: DataFrame, contract: TableContract, key: ColumnKey, name: str) -> DataFrame:
    """Stored rows with their plaintext values in contract order as the list ``name``."""
    plain = protect.plaintext(rows, contract, key)
    return rows.withColumn(name, F.array(*[plain.get(c, F.lit(None).cast("string")) for c in contract.names]))


def chosen_corrections(corrections: DataFrame, table_name: str) -> DataFrame:
    """(run_date, rejected_row, corrected_row): per rejected row the correction sent last, then of the largest id."""
    latest = F.max_by("corrected_row", F.struct("sent_at", "correction_id")).alias("corrected_row")
    own = corrections.filter(F.col("table_name") == table_name)
    return own.groupBy(F.col(BATCH_COLUMN).alias("corrected_batch"), "rejected_row").agg(latest)


def corrected(fields: Column, values: Column, contract: TableContract) -> Column:
    """``fields`` with each required value that is null taken from ``values``."""
    required = F.array(*[F.lit(c.required) for c in contract.columns])
    return F.transform(fields, lambda v, i: F.when(v.isNull() & F.get(required, i), F.get(values, i)).otherwise(v))


def is_complete(fields: Column, contract: TableContract) -> Column:
    places = [i for i, c in enumerate(contract.columns) if c.required]
    return reduce(lambda a, b: a & b, [F.get(fields, F.lit(i)).isNotNull() for i in places], F.lit(True))


def newcomers(completed: DataFrame, existing: DataFrame, contract: TableContract) -> DataFrame:
    """(run_date, fields) of completed rows that their batch keeps beside or instead of its ``existing`` rows.

    Tables with a key keep the smallest row of each key; the others keep each distinct row.
    """
    if not contract.dedupe_keys:
        return completed.select(BATCH_COLUMN, "fields").distinct().join(existing, [BATCH_COLUMN, "fields"], "left_anti")
    own = [F.get("fields", F.lit(contract.names.index(k))).alias(f"key_{i}") for i, k in enumerate(contract.dedupe_keys)]
    names = [BATCH_COLUMN, *[f"key_{i}" for i in range(len(own))]]
    smallest = completed.select(BATCH_COLUMN, "fields", *own).groupBy(*names).agg(F.min("fields").alias("fields"))
    held = existing.select(BATCH_COLUMN, "fields", *own).withColumnRenamed("fields", "held")
    joined = smallest.join(held, names, "left")
    return joined.filter(F.col("held").isNull() | (F.col("fields") < F.col("held"))).select(BATCH_COLUMN, "fields")


def reprocess_table(spark: SparkSession, zone: Zone, contract: TableContract, corrections: DataFrame, key: ColumnKey) -> DataFrame:
    """Curate the corrected rejects of one table into their batches; return the rows that the batches gained.

    Only batches that change are written: the curated ones first (added to where
    rows have no key, replaced otherwise), then the rejects without the rows that
    were completed.  A run stopped in between is
    finished by the next one, which finds the completed rows curated already.
    """
    name = contract.table
    if not folder_exists(spark, zone.rejects(name)):
        return spark.createDataFrame([], OUTPUT)
    rejects = read_partitioned(spark, zone.rejects(name))
    fixes = chosen_corrections(corrections, name)
    quoted = with_fields(rejects, contract, key, "fields")
    fits = (F.col(BATCH_COLUMN) == F.col("corrected_batch")) & (F.col("fields") == F.col("rejected_row"))
    mended = quoted.join(fixes, fits, "left").withColumn("fields", corrected(F.col("fields"), F.col("corrected_row"), contract))
    completed = mended.filter(is_complete(F.col("fields"), contract))
    batches = [r[0] for r in completed.select(BATCH_COLUMN).distinct().collect()]
    if not batches:
        return spark.createDataFrame([], OUTPUT)

    curated = None
    existing = spark.createDataFrame([], "run_date string, fields array<string>")
    if folder_exists(spark, zone.curated(name)):
        schema = rejects.drop("_reject_reason").schema  # given, as all rows may have been rejected
        curated = read_partitioned(spark, zone.curated(name), schema).filter(F.col(BATCH_COLUMN).isin(batches))
        existing = with_fields(curated, contract, key, "fields").select(BATCH_COLUMN, "fields")
    gained = newcomers(completed, existing, contract)
    columns = [F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(contract.names)]
    # Stored encrypted: it is written to the zone and returned, and encrypting twice would give other bytes.
    new = stored(protect.to_zone(gained.select(*columns, BATCH_COLUMN), contract, key), "corrected")

    changed = [r[0] for r in new.select(BATCH_COLUMN).distinct().collect()]
    if changed and curated is not None and not contract.dedupe_keys:
        # Nothing is replaced, so the stored rows stay where they are.
        rows = curated.limit(0).unionByName(new, allowMissingColumns=True)
        rows.hint("rebalance", BATCH_COLUMN).write.mode("append").partitionBy(BATCH_COLUMN).parquet(zone.curated(name))
    elif changed:
        rows = new
        if curated is not None:
            kept = curated.filter(F.col(BATCH_COLUMN).isin(changed))
            kept = kept.join(new.select(BATCH_COLUMN, *contract.dedupe_keys), [BATCH_COLUMN, *contract.dedupe_keys], "left_anti")
            rows = kept.unionByName(new, allowMissingColumns=True)
        replace_batches(rows, zone.curated(name), changed)
    left = mended.filter(F.col(BATCH_COLUMN).isin(batches) & ~is_complete(F.col("fields"), contract))
    replace_batches(left.select(*rejects.columns), zone.rejects(name), batches)
    return with_fields(new, contract, key, "fields").select(F.lit(name).alias("table_name"), BATCH_COLUMN, "fields")


def reprocess_rejects(
    spark: SparkSession, zone: Zone, contracts: dict[str, TableContract], corrections: DataFrame, key: ColumnKey
) -> DataFrame:
    """(table_name, run_date, fields) of every row that a batch of any table gained from the corrections."""
    with ThreadPoolExecutor(max_workers=len(CLINICAL_TABLES)) as pool:
        parts = list(pool.map(lambda t: reprocess_table(spark, zone, contracts[t], corrections, key), CLINICAL_TABLES))
    return reduce(DataFrame.unionByName, parts)


def reject_reprocessing(spark: SparkSession, folder: str) -> DataFrame:
    """Curate all six tables into a new zone and apply the delivered corrections to its rejects."""
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    zone = Zone.new(spark)
    curate_tables({t: src.raw(t) for t in CLINICAL_TABLES}, src.catalog.contracts, key, zone)
    return reprocess_rejects(spark, zone, src.catalog.contracts, table(spark, folder, "corrections"), key)
