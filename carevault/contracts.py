"""Table contracts and the role policy.

A table contract says, for one clinical table, which columns it has (in header
order), which of them must be present for a row to be valid, which hold
protected health information (PHI), and which form the dedupe key.  Contracts
are loaded from the ``column_rules`` table and the role policy from
``role_policy``.  Both are configuration tables whose size is bounded by the
number of columns and roles, not by the data, so they are brought to the driver
once to shape query plans; a size check guards that assumption.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

#: The six clinical tables, in the order reports and metrics list them.
CLINICAL_TABLES = (
    "patients",
    "encounters",
    "conditions",
    "medications",
    "observations",
    "procedures",
)

#: Name of the batch (delivery date) column carried by every clinical row.
BATCH_COLUMN = "run_date"

#: Configuration tables larger than this are not configuration.
MAX_CONFIG_ROWS = 100_000

#: The order in which reject reasons name the required fields of the clinical tables,
#: as those reasons are written: ``missing one of required fields: [...]``.
REASON_FIELD_ORDER = {
    "patients": ("Id", "BIRTHDATE", "SSN", "FIRST", "LAST"),
    "encounters": ("Id", "PATIENT", "START"),
    "conditions": ("PATIENT", "ENCOUNTER", "CODE"),
    "medications": ("PATIENT", "ENCOUNTER", "CODE"),
    "observations": ("PATIENT", "ENCOUNTER", "CODE"),
    "procedures": ("PATIENT", "ENCOUNTER", "CODE"),
}


@dataclass(frozen=True)
class ColumnRule:
    name: str
    position: int
    required: bool
    phi: bool
    dedupe_key: bool


@dataclass(frozen=True)
class TableContract:
    """The rules of one table, columns in header (position) order."""

    table: str
    columns: tuple[ColumnRule, ...]

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def phi(self) -> list[str]:
        return [c.name for c in self.columns if c.phi]

    @property
    def non_phi(self) -> list[str]:
        return [c.name for c in self.columns if not c.phi]

    @property
    def dedupe_keys(self) -> list[str]:
        """Key columns; empty means the whole row is the key."""
        return [c.name for c in self.columns if c.dedupe_key]

    @property
    def reject_reason(self) -> str:
        """The reason a rejected row carries; the field order of the clinical tables is fixed."""
        fields = self.required
        known = REASON_FIELD_ORDER.get(self.table)
        if known is not None and set(known) == set(fields):
            fields = list(known)
        return f"missing one of required fields: {fields}"

    def is_phi(self, column: str) -> bool:
        """PHI names match ignoring case, as Spark resolves columns."""
        return column.lower() in {p.lower() for p in self.phi}

    def phi_columns_of(self, df: DataFrame) -> list[str]:
        """The columns of ``df`` that are PHI under this contract, as ``df`` names them."""
        return [c for c in df.columns if self.is_phi(c)]

    def rule_name(self, column: str) -> str | None:
        """The rule's spelling of ``column``, matched ignoring case."""
        for c in self.columns:
            if c.name.lower() == column.lower():
                return c.name
        return None

    def view_columns(self, can_view_phi: bool) -> list[str]:
        """Columns of a role's view: rule columns in order, then the batch column."""
        cols = [c.name for c in self.columns if can_view_phi or not c.phi]
        return cols + [BATCH_COLUMN]


@dataclass(frozen=True)
class RolePolicy:
    role: str
    can_view_phi: bool
    allowed_tables: tuple[str, ...]

    def may_read(self, table: str) -> bool:
        return "*" in self.allowed_tables or table in self.allowed_tables


@dataclass(frozen=True)
class Catalog:
    """All table contracts, keyed by exact table name, and the role policy."""

    contracts: dict[str, TableContract]
    roles: dict[str, RolePolicy]

    def contract(self, table: str) -> TableContract:
        """The contract of a registered table; any other name is an error, never a path."""
        if table not in self.contracts:
            raise KeyError(f"table is not registered: {table!r}")
        return self.contracts[table]

    def role(self, role: str) -> RolePolicy | None:
        """The policy of a role named exactly as the policy writes it, else None."""
        return self.roles.get(role)


def _bounded_rows(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a configuration table")
    return rows


def contracts_from_rules(column_rules: DataFrame) -> dict[str, TableContract]:
    """Build table contracts from a ``column_rules`` frame (repeated rows collapse)."""
    rows = _bounded_rows(
        column_rules.select("table_name", "column_name", "position", "required", "phi", "dedupe_key").distinct(),
        "column_rules",
    )
    by_table: dict[str, dict[str, ColumnRule]] = {}
    for r in rows:
        by_table.setdefault(r.table_name, {})[r.column_name] = ColumnRule(
            r.column_name, int(r.position), bool(r.required), bool(r.phi), bool(r.dedupe_key)
        )
    return {
        t: TableContract(t, tuple(sorted(cols.values(), key=lambda c: (c.position, c.name))))
        for t, cols in by_table.items()
    }


def roles_from_policy(role_policy: DataFrame) -> dict[str, RolePolicy]:
    rows = _bounded_rows(role_policy.select("role", "can_view_phi", "allowed_tables"), "role_policy")
    return {
        r.role: RolePolicy(r.role, bool(r.can_view_phi), tuple(r.allowed_tables or ()))
        for r in rows
    }


def load_catalog(column_rules: DataFrame, role_policy: DataFrame | None = None) -> Catalog:
    roles = roles_from_policy(role_policy) if role_policy is not None else {}
    return Catalog(contracts_from_rules(column_rules), roles)
