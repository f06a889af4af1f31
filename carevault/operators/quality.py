"""Row quality: validation, quarantine and deduplication.

These operators shape every downstream report:

* a row is *valid* when every required column is non-null (blank text is a
  value, and no format is checked);
* *curated* rows are valid rows deduplicated within their batch, keeping one
  row per key for keyed tables and one row per distinct whole row otherwise;
* *current* rows keep, per key, the curated row of the key's greatest batch.

Deduplication is an aggregation, so Spark combines map-side before the
shuffle: a key that holds a large share of the rows collapses to one row per
map task instead of travelling whole to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN, TableContract


def any_required_null(contract: TableContract) -> Column:
    """True when a required column is null; false when the table has no rules."""
    checks = [F.col(c).isNull() for c in contract.required]
    return reduce(lambda a, b: a | b, checks) if checks else F.lit(False)


def validate_required(df: DataFrame, contract: TableContract) -> DataFrame:
    """Rows whose required columns are all non-null, unchanged and in input order."""
    if not contract.required:
        return df
    return df.filter(~any_required_null(contract))


def quarantine_rejects(df: DataFrame, contract: TableContract) -> DataFrame:
    """The complement of ``validate_required``, tagged with the table's reject reason."""
    return df.filter(any_required_null(contract)).withColumn(
        "_reject_reason", F.lit(contract.reject_reason)
    )


def smallest_row_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the smallest row compared column by column in ``df`` order.

    Nulls sort before any text and text compares by code point (UTF-8 bytes),
    so the survivor does not depend on how the data is split.
    """
    cols = df.columns
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*[F.col(c) for c in cols])).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def dedupe_by_key(df: DataFrame, keys: list[str], batch: str = BATCH_COLUMN) -> DataFrame:
    """Keep the smallest row per (batch, key); applying it twice changes nothing."""
    return smallest_row_per_key(df, [batch, *keys])


def dedupe_full_row(df: DataFrame) -> DataFrame:
    """Each distinct row once; nulls in the same column are equal, batch included."""
    return df.distinct()


def curate_rows(df: DataFrame, contract: TableContract, batch: str = BATCH_COLUMN, within: Sequence[str] = ()) -> DataFrame:
    """Valid rows deduplicated within each batch by the contract's rule.

    ``within`` names columns that are equal for equal keys; rows already
    partitioned by them and the batch are not shuffled again.
    """
    valid = validate_required(df, contract)
    if contract.dedupe_keys:
        return dedupe_by_key(valid, [*contract.dedupe_keys, *within], batch)
    return dedupe_full_row(valid)


def latest_per_key(curated: DataFrame, keys: list[str], batch: str = BATCH_COLUMN) -> DataFrame:
    """Per key, the row of the greatest batch (text order).

    ``curated`` holds one row per (batch, key), so the greatest batch picks a
    single row and the result does not depend on data layout.
    """
    cols = curated.columns
    return (
        curated.groupBy(*keys)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(batch)).alias("_row"))
        .select(*[F.col("_row")[c].alias(c) for c in cols])
    )


def current_rows(df: DataFrame, contract: TableContract, batch: str = BATCH_COLUMN) -> DataFrame:
    """One current row per key: greatest batch, then the smallest valid row in it."""
    if not contract.dedupe_keys:
        raise ValueError(f"{contract.table} has no dedupe key, so it has no current rows")
    return latest_per_key(curate_rows(df, contract, batch), contract.dedupe_keys, batch)


# Reference SQL (DuckDB dialect) over the delivered tables, used by the tests.

VALIDATE_REQUIRED_SQL = """
SELECT * FROM patients
WHERE Id IS NOT NULL AND BIRTHDATE IS NOT NULL AND SSN IS NOT NULL AND FIRST IS NOT NULL AND LAST IS NOT NULL
"""

QUARANTINE_REJECTS_SQL = """
SELECT *, 'missing one of required fields: [''Id'', ''PATIENT'', ''START'']' AS _reject_reason
FROM encounters WHERE Id IS NULL OR PATIENT IS NULL OR START IS NULL
"""

DEDUPE_BY_KEY_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY run_date, Id ORDER BY
    START NULLS FIRST, STOP NULLS FIRST, PATIENT NULLS FIRST, ENCOUNTERCLASS NULLS FIRST,
    CODE NULLS FIRST, DESCRIPTION NULLS FIRST, REASONCODE NULLS FIRST) AS rn
  FROM encounters WHERE Id IS NOT NULL AND PATIENT IS NOT NULL AND START IS NOT NULL)
WHERE rn = 1
"""

DEDUPE_FULL_ROW_SQL = """
SELECT DISTINCT * FROM conditions WHERE PATIENT IS NOT NULL AND ENCOUNTER IS NOT NULL AND CODE IS NOT NULL
"""
