"""Reader for the raw zone: one table of one batch as landed CSV, every field as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN


def raw_path(raw_root: str, run_date: str, table: str) -> str:
    return f"{raw_root.rstrip('/')}/{run_date}/{table}.csv"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_raw_csv(
    spark: SparkSession, raw_root: str, run_date: str, table: str, multi_line: bool = True
) -> DataFrame | None:
    """A landed table of one batch with its header, all columns as strings, tagged with ``run_date``.

    Quoted fields may hold commas, doubled quotes and (with ``multi_line``)
    line breaks.  An empty field and ``""`` read as null; spaces are kept.
    A missing file gives None (the table is skipped with zero counts); any
    other read error is raised.
    """
    path = raw_path(raw_root, run_date, table)
    if not _exists(spark, path):
        return None
    df = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.withColumn(BATCH_COLUMN, F.lit(run_date))
