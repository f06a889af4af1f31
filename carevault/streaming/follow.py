"""Structured Streaming jobs that keep the zones current as input arrives.

Every job reads a folder of arriving Parquet files with ``readStream``,
handles each micro-batch in ``foreachBatch`` and keeps its progress in a
checkpoint folder, so a stopped job resumes exactly where it was.  Each
micro-batch writes only into folders named by its batch id, with overwrite,
so replaying a batch after a failure rewrites the same files instead of
adding copies: progress is exactly-once end to end.

Jobs run with ``trigger(availableNow=True)``: they process everything that
has arrived and stop, which suits scheduled runs; the same code runs with a
processing-time trigger for a long-lived stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carevault.contracts import BATCH_COLUMN, CLINICAL_TABLES, TableContract
from carevault.functions.crypto import ColumnKey
from carevault.operators import audit, landing, marts, quality
from carevault.plans.curation import Zone, add_rows, curate_table, read_partitioned, remove_folder
from carevault.plans.landing import NothingToLand, land

AUDIT_LINE_SCHEMA = "log_file string, line_no bigint, line string"


def _subfolders(spark: SparkSession, root: str, prefix: str, complete: bool = False) -> list[int]:
    """Numbers N of ``root/<prefix>=N`` folders (with ``complete``, only committed ones)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for status in fs.listStatus(path):
        name = str(status.getPath().getName())
        if status.isDirectory() and name.startswith(f"{prefix}="):
            if complete and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def start_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str):
    """Start processing everything that has arrived, one micro-batch at a time; returns the query."""
    return (
        stream.writeStream.queryName(name)
        .foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def await_all(queries) -> None:
    """Wait for every query to finish; fail when any of them failed."""
    failed = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:
            failed.append(f"{q.name}: {exc}")
            continue
        if q.exception() is not None:
            failed.append(f"{q.name}: {q.exception()}")
    if failed:
        raise RuntimeError("stream failed: " + "; ".join(failed))


def run_available(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> None:
    """Process everything that has arrived, one micro-batch at a time, then stop."""
    await_all([start_available(stream, handle, checkpoint, name)])


def _read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return read_partitioned(spark, path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# Audit log -------------------------------------------------------------------------------------


def follow_audit_log(spark: SparkSession, source: str, output: str, quarantine: str, checkpoint: str) -> None:
    """Parse newly appended audit lines into typed entries; malformed lines go to quarantine."""
    stream = spark.readStream.schema(AUDIT_LINE_SCHEMA).parquet(source)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good, bad = audit.parse_lines(batch.select("log_file", "line_no", "line"))
        good.write.mode("overwrite").parquet(f"{output}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")

    run_available(stream, handle, checkpoint, "audit_follow")


def audit_entries(spark: SparkSession, output: str) -> DataFrame:
    schema = "log_file string, line_no bigint, role string, table string, columns array<string>, allowed boolean, timestamp timestamp, batch int"
    return _read_or_empty(spark, output, schema).drop("batch")


# Curation ----------------------------------------------------------------------------------------


def follow_curation(
    spark: SparkSession,
    sources: dict[str, str],
    schemas: dict[str, T.StructType],
    contracts: dict[str, TableContract],
    key: ColumnKey,
    zone: Zone,
    staging: str,
    checkpoint: str,
) -> None:
    """Curate clinical rows as they arrive, keeping dedupe exact within each batch date.

    Where whole rows are compared, a micro-batch adds the rows that the zone
    lacks, so its work follows what arrived.  In a table with a dedupe key, a
    smaller row that comes later replaces the stored one: arrivals are kept in
    ``staging`` and the batch dates that a micro-batch touched are curated
    again from them.  The tables' streams run concurrently.
    """
    running = []
    for table_name, source in sources.items():
        contract = contracts[table_name]
        stream = spark.readStream.schema(schemas[table_name]).parquet(source)
        staged_root = f"{staging}/{table_name}"

        def handle(batch: DataFrame, batch_id: int, contract=contract, staged_root=staged_root, cols=schemas[table_name].fieldNames()) -> None:
            batch = batch.select(*cols)
            if not contract.dedupe_keys:
                add_rows(batch, contract, key, zone, staged_root, batch_id)
                return
            batch.write.mode("overwrite").option("compression", "zstd").partitionBy(BATCH_COLUMN).parquet(f"{staged_root}/arrival={batch_id}")
            touched = [r[0] for r in batch.select(BATCH_COLUMN).distinct().collect()]
            if not touched:
                return
            staged = read_partitioned(spark, staged_root).filter(F.col(BATCH_COLUMN).isin(touched)).drop("arrival")
            curate_table(staged.select(*batch.columns), contract, key, zone)

        running.append(start_available(stream, handle, f"{checkpoint}/{table_name}", f"curate_{table_name}"))
    await_all(running)


def zone_metrics(spark: SparkSession, zone: Zone, tables=CLINICAL_TABLES) -> DataFrame:
    """(run_date, table, read, valid, rejected, written) for every batch date of any table, zeros where absent."""
    schema = "run_date string, read bigint, rejected bigint, written bigint, table string"
    parts = [_read_or_empty(spark, zone.metrics(t), schema).select(BATCH_COLUMN, "read", "rejected", "written", F.lit(t).alias("table")) for t in tables]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    counts = counts.withColumn(BATCH_COLUMN, F.col(BATCH_COLUMN).cast("string"))
    grid = counts.select(BATCH_COLUMN).distinct().select(BATCH_COLUMN, F.explode(F.array(*[F.lit(t) for t in tables])).alias("table"))
    return grid.join(counts, [BATCH_COLUMN, "table"], "left").select(
        BATCH_COLUMN,
        "table",
        F.coalesce("read", F.lit(0)).cast("bigint").alias("read"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("valid"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("written", F.lit(0)).cast("bigint").alias("written"),
    )


# Landing --------------------------------------------------------------------------------------


def follow_landing(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    raw_root: str,
    staging: str,
    outcomes: str,
    checkpoint: str,
    ended: DataFrame | None = None,
) -> None:
    """Land deliveries as their files arrive, each exactly once.

    Arriving files are staged.  ``ended`` lists the deliveries (column
    ``delivery``) whose senders have finished; None says that all have.  A
    delivery is decided once it and every delivery that started before it have
    ended, so outcomes match landing all deliveries at once.  A delivery that
    was landed just before a stop, without its outcome recorded, is landed
    again under its date.
    """
    stream = spark.readStream.schema(schema).parquet(source)

    def stage(batch: DataFrame, batch_id: int) -> None:
        batch.select(*schema.fieldNames()).write.mode("overwrite").parquet(f"{staging}/arrival={batch_id}")

    run_available(stream, stage, checkpoint, "landing_follow")
    staged = _read_or_empty(spark, staging, schema).drop("arrival")
    decided = _read_or_empty(spark, outcomes, "delivery string").select("delivery")
    pending = staged.join(decided, "delivery", "left_anti")
    if ended is not None:
        pending = _before_first_open(pending, ended)
    if pending.limit(1).count() == 0:
        return
    try:
        landed = land(pending, raw_root, resume=True)
    except NothingToLand:
        landed = landing.ingest_plan(pending).drop("_first")
    landed.write.parquet(f"{outcomes}/decided=run-{uuid.uuid4().hex}")


def _before_first_open(files: DataFrame, ended: DataFrame) -> DataFrame:
    """Files of the deliveries that started before every delivery still open."""
    starts = files.groupBy("delivery").agg(F.min(F.unix_micros("modified_at")).alias("start"))
    place = F.struct("start", "delivery")
    still_open = starts.join(ended, "delivery", "left_anti").agg(F.min(place).alias("first")).collect()[0]["first"]
    if still_open is None:
        return files
    first = F.struct(F.lit(still_open["start"]).cast("long").alias("start"), F.lit(still_open["delivery"]).alias("delivery"))
    return files.join(starts.filter(place < first), "delivery", "left_semi")


def landing_outcomes(spark: SparkSession, outcomes: str) -> DataFrame:
    schema = "delivery string, run_date string, outcome string, files_loaded int, files_skipped int"
    return _read_or_empty(spark, outcomes, schema).select("delivery", "run_date", "outcome", "files_loaded", "files_skipped")


# Report upkeep -----------------------------------------------------------------------------------


def follow_encounter_volume(
    spark: SparkSession, source: str, schema: T.StructType, contract: TableContract, report: str, checkpoint: str
) -> None:
    """Keep the monthly encounter report current as encounter batches arrive.

    The current (batch date, START) of each encounter Id is kept beside the
    report: the greatest batch date, and within it the smallest START.  A
    micro-batch merges its rows into these, so an Id that comes again moves to
    its new month, and writes them as ``report/current=<batch id>`` and the
    report as ``report/version=<batch id>``.  Readers take the newest complete
    version, and a replayed batch starts from the one before and rewrites its
    own.  Each micro-batch reads three short columns of all Ids seen so far.
    """
    rows = quality.validate_required(
        spark.readStream.schema(schema).parquet(source).select(*schema.fieldNames()),
        contract,
    ).select("Id", BATCH_COLUMN, "START")
    made: list[str] = []

    def handle(arrived: DataFrame, batch_id: int) -> None:
        earlier = [v for v in _subfolders(spark, report, "version", complete=True) if v < batch_id]
        if earlier:
            arrived = arrived.unionByName(spark.read.schema(arrived.schema).parquet(f"{report}/current={earlier[-1]}"))
        newest = F.max(F.struct(BATCH_COLUMN, "START")).alias("newest")
        current = arrived.groupBy("Id", BATCH_COLUMN).agg(F.min("START").alias("START")).groupBy("Id").agg(newest)
        path = f"{report}/current={batch_id}"
        current.select("Id", "newest.*").write.mode("overwrite").parquet(path)
        counted = marts.encounter_volume(spark.read.schema(arrived.schema).parquet(path))
        counted.coalesce(1).write.mode("overwrite").parquet(f"{report}/version={batch_id}")
        made.append(path)
        if len(made) > 2:  # a replay needs the version before its own
            remove_folder(spark, made.pop(0))

    run_available(rows, handle, checkpoint, "encounter_volume_follow")


REPORT_SCHEMA = "month string, encounter_count bigint"


def encounter_volume_report(spark: SparkSession, report: str) -> DataFrame:
    """The newest complete version of the streamed encounter report."""
    versions = _subfolders(spark, report, "version", complete=True)
    if not versions:
        return spark.createDataFrame([], REPORT_SCHEMA)
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{report}/version={versions[-1]}").orderBy("month")
