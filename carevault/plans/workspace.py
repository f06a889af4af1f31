"""Shared folders and settings that jobs read from the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from carevault.functions.crypto import ColumnKey, key_from_env, redact_keys


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registered with the context.

    Read from ``spark.checkpoint.dir`` (or the context); a job that needs it
    fails when neither is set rather than falling back to a local folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; it must name a shared folder")
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    return configured or current.rsplit("/", 1)[0]


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one job run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/carevault/{purpose}-{uuid.uuid4().hex[:12]}"


def session_key(spark: SparkSession) -> ColumnKey:
    """The encryption key from the environment, with key literals redacted in plans."""
    key = key_from_env()
    redact_keys(spark)
    return key


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a new work folder and read back: computed once, safe from lost executors."""
    path = work_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
