"""Serving jobs: decisions, audited role views, encryption round trips and the leak scan.

Every served view is audited before its data is returned: the entry is
appended first, and when the append fails the caller gets no rows.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN, CLINICAL_TABLES, Catalog, contracts_from_rules
from carevault.functions.crypto import ColumnKey
from carevault.operators import access, audit, protect
from carevault.plans.curation import (
    Zone, curate_table, curate_tables, folder_exists, read_current, read_partitioned, swap_folders,
)
from carevault.plans.workspace import session_key, work_folder
from carevault.sources.clinical import ClinicalSource
from carevault.sources.tables import table

#: The PHI-cleared role used by the decrypting jobs, and the role without PHI rights.
CLEARED_ROLE = "clinician"
REDACTED_ROLE = "analyst"
#: Raw patient columns whose values are searched for in the curated zone.
NEEDLE_COLUMNS = ("Id", "SSN", "FIRST", "LAST", "BIRTHDATE", "ADDRESS", "PHONE")


def serve(
    zone: DataFrame,
    catalog: Catalog,
    role: str,
    table_name: str,
    key: ColumnKey | None,
    log_root: str,
    column: str | None = None,
) -> DataFrame:
    """Decide, audit, then return a role's view (or one column) of a curated table.

    Exactly one audit entry is appended per request, with the decision and the
    returned column names (none when denied).  The entry is written before any
    data can be read; if it cannot be written, no rows are returned.
    """
    allowed, columns, frame = access.role_view(zone, catalog, role, table_name, key, column)
    try:
        audit.audit_one(zone.sparkSession, log_root, role, table_name, columns, allowed)
    except audit.AuditWriteError:
        return frame.limit(0)
    return frame if allowed else frame.limit(0)


def serve_zone_views(
    spark: SparkSession, zone: Zone, role_policy: DataFrame, column_rules: DataFrame, key: ColumnKey, log_root: str
) -> DataFrame:
    """Serve every policy role the whole view of every registered table, and tell what each view held.

    Returns (role, table, allowed, columns, rows, phi_values).  All requests
    are decided together and audited, one entry each, before the zone is read.
    A stored table is then read once for all roles: its rows are counted, and
    its PHI is decrypted to count distinct values, as equal values have
    different ciphertexts.
    """
    contracts = contracts_from_rules(column_rules)
    tables = F.explode(F.array(*[F.lit(t) for t in sorted(contracts)])).alias("table_name")
    requests = role_policy.select("role", tables).withColumn("column_name", F.lit(None).cast("string"))
    decided = access.access_decisions(requests, role_policy, column_rules).withColumnRenamed("table_name", "table")
    audit.append_entries(decided.withColumn("timestamp", F.current_timestamp()), log_root)

    def held(name: str) -> DataFrame:
        contract = contracts[name]
        stored = read_partitioned(spark, zone.curated(name))
        rows = stored.agg(F.count(F.lit(1)).alias("rows"))
        plain = protect.plaintext(stored, contract, key)
        values = F.array(*[F.struct(F.lit(c).alias("column"), plain[c].alias("value")) for c in contract.phi_columns_of(stored)])
        distinct = stored.select(F.inline(values)).filter("value is not null").distinct() if contract.phi else None
        counted = rows if distinct is None else rows.unionByName(
            distinct.agg(F.count(F.lit(1)).alias("phi_values")), allowMissingColumns=True
        )
        sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) if c in counted.columns else F.lit(0).cast("long").alias(c) for c in ("rows", "phi_values")]
        return counted.agg(*sums).select(F.lit(name).alias("table"), "rows", "phi_values")

    found = reduce(DataFrame.unionByName, [held(t) for t in sorted(contracts) if folder_exists(spark, zone.curated(t))])
    served = lambda name, allowed: F.when(allowed, F.coalesce(name, F.lit(0))).otherwise(0).cast("long").alias(name)
    return (
        decided.join(role_policy.select("role", "can_view_phi"), "role")
        .join(found, "table", "left")
        .select(
            "role", "table", "allowed", "columns",
            served("rows", F.col("allowed")), served("phi_values", F.col("allowed") & F.col("can_view_phi")),
        )
    )


def serve_stored_views(spark: SparkSession, folder: str) -> DataFrame:
    """Curate all six tables into a new zone, then serve every role from what is stored there."""
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    zone = Zone.new(spark)
    curate_tables({t: src.raw(t) for t in CLINICAL_TABLES}, src.catalog.contracts, key, zone)
    rules, policy = table(spark, folder, "column_rules"), table(spark, folder, "role_policy")
    return serve_zone_views(spark, zone, policy, rules, key, work_folder(spark, "audit"))


def _stored(spark: SparkSession, folder: str, name: str) -> tuple[ClinicalSource, ColumnKey, DataFrame]:
    """The rows of one table as a new curated zone stores them."""
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    zone = Zone.new(spark)
    curate_table(src.raw(name), src.contract(name), key, zone)
    return src, key, read_partitioned(spark, zone.curated(name))


def access_decisions(spark: SparkSession, folder: str) -> DataFrame:
    decided = access.access_decisions(
        table(spark, folder, "access_requests"), table(spark, folder, "role_policy"), table(spark, folder, "column_rules")
    )
    return decided.select("request_id", "allowed", "columns")


def audit_append(spark: SparkSession, folder: str) -> DataFrame:
    """Decide every request and append one entry per request to a new audit log."""
    decided = access.access_decisions(
        table(spark, folder, "access_requests"), table(spark, folder, "role_policy"), table(spark, folder, "column_rules")
    )
    entries = decided.select(
        "role", F.col("table_name").alias("table"), "columns", "allowed", F.col("requested_at").alias("timestamp")
    )
    return audit.append_entries(entries, work_folder(spark, "audit"))


def view_redacted(spark: SparkSession, folder: str) -> DataFrame:
    src, key, zone = _stored(spark, folder, "patients")
    return serve(zone, src.catalog, REDACTED_ROLE, "patients", key, work_folder(spark, "audit"))


def view_decrypted(spark: SparkSession, folder: str) -> DataFrame:
    src, key, zone = _stored(spark, folder, "patients")
    return serve(zone, src.catalog, CLEARED_ROLE, "patients", key, work_folder(spark, "audit"))


def request_column(spark: SparkSession, folder: str) -> DataFrame:
    src, key, zone = _stored(spark, folder, "encounters")
    return serve(zone, src.catalog, REDACTED_ROLE, "encounters", key, work_folder(spark, "audit"), "START")


def decrypt_if_allowed(spark: SparkSession, folder: str, role: str = CLEARED_ROLE) -> DataFrame:
    src, key, zone = _stored(spark, folder, "patients")
    revealed = protect.decrypt_if_allowed(zone, src.contract("patients"), src.catalog.role(role), key, ["SSN"])
    return revealed.select("Id", BATCH_COLUMN, "SSN")


def encrypt_phi_columns(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    return protect.encrypt_phi_columns(src.raw("patients"), src.contract("patients"), session_key(spark))


def decrypt_phi_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Encrypt every delivered patient row, store it, and decrypt it back."""
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    contract = src.contract("patients")
    stored = work_folder(spark, "encrypted")
    protect.encrypt_phi_columns(src.raw("patients"), contract, key).write.parquet(stored)
    return protect.decrypt_phi_columns(spark.read.parquet(stored), contract, key)


def view_preview(spark: SparkSession, folder: str) -> DataFrame:
    src, key, zone = _stored(spark, folder, "encounters")
    view = serve(zone, src.catalog, REDACTED_ROLE, "encounters", key, work_folder(spark, "audit"))
    return access.view_preview(view, ["Id", BATCH_COLUMN])


def curated_row_counts(src: ClinicalSource) -> DataFrame:
    """(table, rows): curated rows per clinical table, all batches."""
    parts = [src.curated(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), "rows") for t in CLINICAL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def access_request_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Decide, audit (in request time order) and size the preview of every logged request."""
    src = ClinicalSource(spark, folder)
    decided = access.access_decisions(
        table(spark, folder, "access_requests"), table(spark, folder, "role_policy"), table(spark, folder, "column_rules")
    )
    audit.append_entries(
        decided.select("role", F.col("table_name").alias("table"), "columns", "allowed", F.col("requested_at").alias("timestamp")),
        work_folder(spark, "audit"),
    )
    return access.replay_rows(decided, curated_row_counts(src))


def access_matrix(spark: SparkSession, folder: str) -> DataFrame:
    src = ClinicalSource(spark, folder)
    return access.access_matrix(table(spark, folder, "role_policy"), src.catalog)


def phi_leak_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Curate all six tables into a new zone and scan every stored PHI column for raw patient values."""
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    zone = Zone(work_folder(spark, "zone"))
    curate_tables({t: src.raw(t) for t in CLINICAL_TABLES}, {t: src.contract(t) for t in CLINICAL_TABLES}, key, zone)
    stored = {t: (read_partitioned(spark, zone.curated(t)), src.contract(t)) for t in CLINICAL_TABLES}
    needles = protect.phi_needles(src.raw("patients"), list(NEEDLE_COLUMNS))
    if needles.limit(1).count() == 0:
        raise ValueError("no needles to search for: the leak scan would prove nothing")
    return protect.fail_on_leaks(protect.phi_leak_scan(stored, needles))


def rotate_key(
    spark: SparkSession, zone: Zone, tables: list[str], catalog: Catalog, old: ColumnKey, new: ColumnKey
) -> dict[str, str]:
    """Re-encrypt tables under ``new`` and switch the zone to them; return the retired folder of each folder.

    Curated rows, rejects and current tables are rotated.  Name all tables that
    are joined with each other: join tokens depend on the key too.  Everything
    is written into staging folders first, so a value that fails to decrypt
    under ``old`` leaves the zone as it was.  The folders are then switched by
    renames, which are taken back when one fails.  The old ciphertext stays in
    the retired folders until its owner removes it.
    """
    suffix = uuid.uuid4().hex[:12]
    staged = []
    for name in tables:
        contract = catalog.contract(name)
        for path in (zone.curated(name), zone.rejects(name)):
            rows = read_partitioned(spark, path) if folder_exists(spark, path) else None
            if rows is not None and rows.limit(1).count():
                rotated = protect.reencrypt_phi_columns(rows, contract, old, new)
                rotated.write.partitionBy(BATCH_COLUMN).parquet(f"{path}.rotating-{suffix}")
                staged.append(path)
        current = read_current(spark, zone, name)
        if current is not None:
            path = zone.current(name)
            protect.reencrypt_phi_columns(current, contract, old, new).write.parquet(f"{path}.rotating-{suffix}/version=0")
            staged.append(path)
    retired = {path: f"{path}.retired-{suffix}" for path in staged}
    swap_folders(spark, [(path, f"{path}.rotating-{suffix}", retired[path]) for path in staged])
    return retired


def rotate_encryption_key(spark: SparkSession, folder: str) -> DataFrame:
    """Curate patients under the session key, rotate them to a fresh key, and return the rotated rows."""
    src = ClinicalSource(spark, folder)
    old = session_key(spark)
    new = ColumnKey.generate()
    zone = Zone(work_folder(spark, "zone"))
    curate_table(src.raw("patients"), src.contract("patients"), old, zone)
    rotate_key(spark, zone, ["patients"], src.catalog, old, new)
    return protect.drop_helpers(read_partitioned(spark, zone.curated("patients"))).select(*src.raw("patients").columns)
