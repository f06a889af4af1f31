"""Audit-log jobs over the ``audit_lines`` table (log_file, line_no, line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carevault.operators import audit
from carevault.plans.workspace import checkpoint_dir
from carevault.sources.tables import catalog, table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "audit_lines")


def audit_read(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = audit.parse_lines(_lines(spark, folder))
    return good


def audit_malformed(spark: SparkSession, folder: str) -> DataFrame:
    _, bad = audit.parse_lines(_lines(spark, folder))
    return bad


def audit_recent_first(spark: SparkSession, folder: str) -> DataFrame:
    checkpoint_dir(spark)
    return audit.recent_first(audit_read(spark, folder))


def audit_denials_by_role(spark: SparkSession, folder: str) -> DataFrame:
    return audit.denials_by_role(audit_read(spark, folder))


def audit_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audit.daily_summary(audit_read(spark, folder))


def audit_repeated_entries(spark: SparkSession, folder: str) -> DataFrame:
    return audit.repeated_entries(_lines(spark, folder))


def audit_access_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a role read far more PHI columns than it usually does."""
    rules = catalog(spark, folder, with_roles=False)
    return audit.access_anomalies(audit_read(spark, folder), {t: c.phi for t, c in rules.contracts.items()})
