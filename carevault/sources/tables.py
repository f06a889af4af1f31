"""Readers for tables stored as ``<folder>/<name>.parquet``.

Nothing here names a folder: callers pass the folder that holds the tables.
Scans stay lazy, so Catalyst prunes columns and pushes filters into Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carevault.contracts import Catalog, load_catalog


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def catalog(spark: SparkSession, folder: str, with_roles: bool = True) -> Catalog:
    rules = table(spark, folder, "column_rules")
    policy = table(spark, folder, "role_policy") if with_roles else None
    return load_catalog(rules, policy)
