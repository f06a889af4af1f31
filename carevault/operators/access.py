"""Role-gated access: decisions, views and previews.

A role is known only when the policy names it exactly; a table is registered
only when the column rules name it exactly, so odd spellings and paths are
denied rather than looked up.  A role's view of a table is the table's rule
columns in position order, then ``run_date``, without PHI columns unless the
role may view PHI.

Single requests (a view, a column) are decided while building the plan.
Logs of requests are decided as a join against the policy and the rules,
both configuration tables of checked size that are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN, MAX_CONFIG_ROWS, Catalog
from carevault.functions.crypto import ColumnKey
from carevault.functions import crypto
from carevault.operators.protect import cipher_context, drop_helpers

#: Rows a view preview shows.
VIEW_PREVIEW_ROWS = 50


def _small(df: DataFrame, what: str) -> DataFrame:
    """Broadcast a configuration frame after checking that it is small."""
    n = df.limit(MAX_CONFIG_ROWS + 1).count()
    if n > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} is too large to broadcast")
    return F.broadcast(df)


def table_views(column_rules: DataFrame) -> DataFrame:
    """(table_name, cols): each registered table's columns in order, run_date last and not PHI."""
    rules = column_rules.select("table_name", "column_name", "position", "phi").distinct()
    per_table = rules.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("position", "column_name", "phi"))).alias("ordered")
    )
    return per_table.select(
        "table_name",
        F.concat(
            F.transform("ordered", lambda s: F.struct(s["column_name"].alias("name"), s["phi"].alias("phi"))),
            F.array(F.struct(F.lit(BATCH_COLUMN).alias("name"), F.lit(False).alias("phi"))),
        ).alias("cols"),
    )


def access_decisions(requests: DataFrame, role_policy: DataFrame, column_rules: DataFrame) -> DataFrame:
    """Decide every request: (request columns..., allowed, columns).

    ``columns`` is the view list for a granted view, ``[matched name]`` for a
    granted column (matched ignoring case) and ``[]`` when denied.
    """
    policy = _small(
        role_policy.select(F.col("role").alias("_role"), "can_view_phi", "allowed_tables"), "role_policy"
    )
    views = _small(table_views(column_rules).withColumnRenamed("table_name", "_table"), "column_rules")
    joined = requests.join(policy, requests["role"] == policy["_role"], "left").join(
        views, requests["table_name"] == views["_table"], "left"
    )
    known = F.col("_role").isNotNull()
    registered = F.col("_table").isNotNull()
    readable = F.coalesce(
        F.array_contains("allowed_tables", "*") | F.array_contains("allowed_tables", F.col("table_name")),
        F.lit(False),
    )
    phi_ok = F.coalesce(F.col("can_view_phi"), F.lit(False))
    view_cols = F.transform(F.filter("cols", lambda c: ~c["phi"] | phi_ok), lambda c: c["name"])
    matched = F.get(F.filter("cols", lambda c: F.lower(c["name"]) == F.lower(F.col("column_name"))), 0)
    whole_view = F.col("column_name").isNull()
    allowed = (
        known
        & registered
        & readable
        & (whole_view | (matched.isNotNull() & (~matched["phi"] | phi_ok)))
    )
    allowed = F.coalesce(allowed, F.lit(False))
    columns = (
        F.when(~allowed, F.array().cast("array<string>"))
        .when(whole_view, view_cols)
        .otherwise(F.array(matched["name"]))
    )
    return joined.select(*requests.columns, allowed.alias("allowed"), columns.alias("columns"))


def access_matrix(role_policy: DataFrame, catalog: Catalog) -> DataFrame:
    """(role, table, column, phi, table_access, visible) for every policy role and table column.

    The registered columns (plus ``run_date``) come from the contracts and are
    exploded per policy row, so each role meets each column once.
    """
    columns = [
        (table, col.name, bool(col.phi)) for table, contract in sorted(catalog.contracts.items()) for col in contract.columns
    ] + [(table, BATCH_COLUMN, False) for table in sorted(catalog.contracts)]
    listed = F.array(
        *[F.struct(F.lit(t).alias("table"), F.lit(c).alias("column"), F.lit(p).alias("phi")) for t, c, p in columns]
    )
    per_role = role_policy.select("role", "can_view_phi", "allowed_tables", F.explode(listed).alias("c"))
    access = F.array_contains("allowed_tables", "*") | F.array_contains("allowed_tables", F.col("c.table"))
    return per_role.select(
        "role",
        F.col("c.table").alias("table"),
        F.col("c.column").alias("column"),
        F.col("c.phi").alias("phi"),
        access.alias("table_access"),
        (access & (~F.col("c.phi") | F.col("can_view_phi"))).alias("visible"),
    )


def decide(catalog: Catalog, role: str, table: str, column: str | None = None) -> tuple[bool, list[str]]:
    """Decide one request in the driver: (allowed, columns returned)."""
    policy = catalog.role(role)
    contract = catalog.contracts.get(table)
    if policy is None or contract is None or not policy.may_read(table):
        return False, []
    view = contract.view_columns(policy.can_view_phi)
    if column is None:
        return True, view
    name = contract.rule_name(column) or (BATCH_COLUMN if column.lower() == BATCH_COLUMN else None)
    if name is None:
        return False, []
    if contract.is_phi(name) and not policy.can_view_phi:
        return False, []
    return True, [name]


def role_view(
    zone: DataFrame, catalog: Catalog, role: str, table: str, key: ColumnKey | None, column: str | None = None
) -> tuple[bool, list[str], DataFrame]:
    """A role's view of a curated table (or one column of it), decided and shaped.

    Returns (allowed, columns, frame).  A redacted view drops PHI columns
    entirely; a PHI-cleared view decrypts them in place.  Helper columns never
    appear.  A denied request yields an empty frame with no columns.
    """
    allowed, columns = decide(catalog, role, table, column)
    if not allowed:
        return False, [], zone.sparkSession.createDataFrame([], "dummy string").select()
    contract = catalog.contract(table)
    df = drop_helpers(zone)
    by_lower = {c.lower(): c for c in df.columns}
    # A column the rules name but a delivery lacked is served as null rather than failing the view.
    picked = df.select(
        *[(F.col(by_lower[c.lower()]) if c.lower() in by_lower else F.lit(None).cast("string")).alias(c) for c in columns]
    )
    policy = catalog.role(role)
    if policy.can_view_phi:
        phi = [c for c in columns if contract.is_phi(c)]
        if phi:
            key = crypto.require_key(key)
            present = [c for c in phi if c.lower() in by_lower]
            picked = picked.withColumns({c: crypto.decrypt(F.col(c), key, cipher_context(contract, c)) for c in present})
    return True, columns, picked


def view_preview(view: DataFrame, order: list[str], limit: int = VIEW_PREVIEW_ROWS) -> DataFrame:
    """The first rows of a view by a stable order; the sort is applied before the limit."""
    return view.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(limit)


def replay_rows(decisions: DataFrame, table_rows: DataFrame, limit: int = VIEW_PREVIEW_ROWS) -> DataFrame:
    """(request_id, allowed, column_count, rows_returned) for decided requests."""
    sizes = _small(table_rows.select(F.col("table").alias("_t"), F.col("rows").alias("_rows")), "table sizes")
    j = decisions.join(sizes, decisions["table_name"] == sizes["_t"], "left")
    rows_returned: Column = F.when(F.col("allowed"), F.least(F.lit(limit), F.coalesce("_rows", F.lit(0)))).otherwise(0)
    return j.select(
        "request_id",
        "allowed",
        F.size("columns").cast("int").alias("column_count"),
        rows_returned.cast("int").alias("rows_returned"),
    )


ACCESS_DECISIONS_SQL = """
WITH pol AS (SELECT * FROM role_policy),
rules AS (SELECT DISTINCT table_name, column_name, position, phi FROM column_rules),
cols AS (
  SELECT table_name, column_name AS name, phi, position FROM rules
  UNION ALL SELECT DISTINCT table_name, 'run_date', false, 1000000 FROM rules),
req AS (
  SELECT r.*, p.role AS prole, p.can_view_phi, p.allowed_tables,
         EXISTS (SELECT 1 FROM rules x WHERE x.table_name = r.table_name) AS registered
  FROM access_requests r LEFT JOIN pol p ON p.role = r.role),
dec AS (
  SELECT q.request_id, q.column_name, q.table_name, q.can_view_phi,
         (q.prole IS NOT NULL AND q.registered AND (list_contains(q.allowed_tables, '*') OR list_contains(q.allowed_tables, q.table_name))) AS base,
         (SELECT min(c.name) FROM cols c WHERE c.table_name = q.table_name AND lower(c.name) = lower(q.column_name)) AS mname,
         (SELECT bool_or(c.phi) FROM cols c WHERE c.table_name = q.table_name AND lower(c.name) = lower(q.column_name)) AS mphi
  FROM req q)
SELECT request_id,
       coalesce(base AND (column_name IS NULL OR (mname IS NOT NULL AND (NOT mphi OR can_view_phi))), false) AS allowed,
       CASE
         WHEN NOT coalesce(base AND (column_name IS NULL OR (mname IS NOT NULL AND (NOT mphi OR can_view_phi))), false) THEN []::VARCHAR[]
         WHEN column_name IS NULL THEN (SELECT list(c.name ORDER BY c.position) FROM cols c
                                        WHERE c.table_name = dec.table_name AND (NOT c.phi OR dec.can_view_phi))
         ELSE [mname]
       END AS columns
FROM dec
"""
