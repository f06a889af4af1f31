"""Protecting PHI columns: encryption, decryption, role-gated reveal, leak scan.

Every operator works on whole tables with built-in expressions, so the cipher
runs inside Spark's generated code on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carevault.contracts import RolePolicy, TableContract
from carevault.functions import crypto, fernet
from carevault.functions.crypto import ColumnKey
from carevault.functions.dates import strict_date
from carevault.functions.fernet import FernetKey

#: Helper columns that the curated zone stores beside the ciphertext.
PATIENT_TOKEN = "_patient_token"
BIRTH_YEAR = "_birth_year"
#: What a delivery held beyond the table's contract; it may name or describe patients, so it is stored encrypted.
OTHER_COLUMNS = "_other_columns"
HELPER_COLUMNS = (PATIENT_TOKEN, BIRTH_YEAR, OTHER_COLUMNS)

#: Needles shorter than this are too common to signal a leak.
MIN_NEEDLE_CHARS = 8


def cipher_context(contract: TableContract, column: str) -> str:
    """Associated data binding a ciphertext to its table and column."""
    return f"{contract.table}.{contract.rule_name(column) or column}"


def encrypt_phi_columns(df: DataFrame, contract: TableContract, key: ColumnKey | None) -> DataFrame:
    """Replace each PHI column present (names matched ignoring case) with ciphertext.

    Column order and all other columns are unchanged; a missing key is an error.
    """
    key = crypto.require_key(key)
    crypto.redact_keys(df.sparkSession)
    phi = contract.phi_columns_of(df)
    return df.withColumns({c: crypto.encrypt(F.col(c), key, cipher_context(contract, c)) for c in phi})


def decrypt_phi_columns(df: DataFrame, contract: TableContract, key: ColumnKey | None) -> DataFrame:
    """Inverse of ``encrypt_phi_columns``; an altered value or wrong key fails the query."""
    return df.withColumns({c: value for c, value in plaintext(df, contract, key).items() if contract.is_phi(c)})


def plaintext(df: DataFrame, contract: TableContract, key: ColumnKey | None) -> dict[str, Column]:
    """An expression for the readable value of each column of encrypted rows."""
    key = crypto.require_key(key)
    crypto.redact_keys(df.sparkSession)
    phi = contract.phi_columns_of(df)
    return {c: crypto.decrypt(F.col(c), key, cipher_context(contract, c)) if c in phi else F.col(c) for c in df.columns}


def encrypt_phi_columns_fernet(df: DataFrame, contract: TableContract, key: FernetKey) -> DataFrame:
    """Replace each PHI column present with a Fernet token (text), for tables kept in that format."""
    crypto.redact_keys(df.sparkSession)
    return df.withColumns({c: fernet.fernet_encrypt(F.col(c), key) for c in contract.phi_columns_of(df)})


def decrypt_phi_columns_fernet(df: DataFrame, contract: TableContract, key: FernetKey) -> DataFrame:
    """Plaintext of Fernet-token PHI columns; a bad token fails the query."""
    crypto.redact_keys(df.sparkSession)
    return df.withColumns({c: fernet.fernet_decrypt(F.col(c), key) for c in contract.phi_columns_of(df)})


def reencrypt_phi_columns(
    df: DataFrame, contract: TableContract, old_key: ColumnKey, new_key: ColumnKey
) -> DataFrame:
    """Ciphertext and join tokens under ``new_key`` of the plaintext held under ``old_key``."""
    crypto.redact_keys(df.sparkSession)
    plain = {c: crypto.decrypt(F.col(c), old_key, cipher_context(contract, c)) for c in contract.phi_columns_of(df)}
    changed = {c: crypto.encrypt(value, new_key, cipher_context(contract, c)) for c, value in plain.items()}
    if OTHER_COLUMNS in df.columns:
        context = cipher_context(contract, OTHER_COLUMNS)
        changed[OTHER_COLUMNS] = crypto.encrypt(crypto.decrypt(F.col(OTHER_COLUMNS), old_key, context), new_key, context)
    if PATIENT_TOKEN in df.columns:
        link = next(value for c, value in plain.items() if c.lower() == "patient")
        changed[PATIENT_TOKEN] = crypto.join_token(link, new_key.token_key())
    return df.withColumns(changed)


def decrypt_if_allowed(
    df: DataFrame, contract: TableContract, policy: RolePolicy | None, key: ColumnKey | None, columns: list[str]
) -> DataFrame:
    """Plaintext of ``columns`` for a role with PHI rights; null for every other role.

    The role decision is made while building the plan: for a role without
    rights no decryption expression is planned at all, so it cannot raise.
    """
    if policy is not None and policy.can_view_phi:
        key = crypto.require_key(key)
        crypto.redact_keys(df.sparkSession)
        return df.withColumns({c: crypto.decrypt(F.col(c), key, cipher_context(contract, c)) for c in columns})
    return df.withColumns({c: F.lit(None).cast("string") for c in columns})


def to_zone(curated: DataFrame, contract: TableContract, key: ColumnKey | None) -> DataFrame:
    """Curated plaintext rows in the form the curated zone stores.

    PHI is encrypted.  A table whose PHI holds a ``PATIENT`` link also keeps
    its keyed join token, and patients keep the birth year, so reports join
    and band ages without decrypting anything.
    """
    key = crypto.require_key(key)
    crypto.redact_keys(curated.sparkSession)
    helpers = {}
    phi = {c.lower(): c for c in contract.phi_columns_of(curated)}
    if "patient" in phi:
        helpers[PATIENT_TOKEN] = crypto.join_token(F.col(phi["patient"]), key.token_key())
    if "birthdate" in phi:
        helpers[BIRTH_YEAR] = F.year(strict_date(F.col(phi["birthdate"])))
    if OTHER_COLUMNS in curated.columns:
        helpers[OTHER_COLUMNS] = crypto.encrypt(F.col(OTHER_COLUMNS), key, cipher_context(contract, OTHER_COLUMNS))
    return encrypt_phi_columns(curated.withColumns(helpers), contract, key)


def drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in HELPER_COLUMNS if c in df.columns])


def phi_needles(patients: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct trimmed raw values of ``columns`` at least ``MIN_NEEDLE_CHARS`` long."""
    values = patients.select(F.explode(F.array(*[F.col(c) for c in columns])).alias("v"))
    trimmed = values.select(F.regexp_replace(F.col("v"), r"(?U)^\s+|\s+$", "").alias("needle"))
    return trimmed.filter(F.length("needle") >= MIN_NEEDLE_CHARS).distinct()


def may_hold_needle(value: Column, needle_bytes: DataFrame) -> Column:
    """Whether binary ``value`` has a run of bytes each of which some needle has at that place from its start.

    True for every value that contains a needle; at most 256 byte values per place are gathered.
    """
    places = [F.collect_set(F.hex(F.substring("needle", i, 1))).alias(f"b{i}") for i in range(1, MIN_NEEDLE_CHARS + 1)]
    found = needle_bytes.agg(*places).first()
    if not all(found):
        return F.lit(False)
    run = "".join("[" + "".join(rf"\x{b}" for b in sorted(place)) + "]" for place in found)
    return F.decode(value, "ISO-8859-1").rlike(run)


def phi_leak_scan(zones: dict[str, tuple[DataFrame, TableContract]], needles: DataFrame) -> DataFrame:
    """Count, per (table, PHI column), stored values that contain a needle's bytes.

    Every non-null value is scanned.  Ciphertext rarely holds eight bytes in a
    row that could begin a needle, so a value without such a run is done after
    one look.  The others are cut into 8-byte windows, which are joined to the
    first 8 bytes of each needle, and only matches are checked with a full
    ``contains``.  Work grows linearly with the data and with the needles, and
    hardly any value is shuffled.  The output has counts only, never a matched value.

    Pass stored tables (as read from the zone): values are read more than
    once, and freshly encrypted frames would give new ciphertext each time.
    """
    stacked = None
    listed = []
    for table, (df, contract) in zones.items():
        phi = contract.phi_columns_of(df)
        listed += [(table, c) for c in phi]
        if not phi:
            continue
        part = df.select(
            F.explode(
                F.array(
                    *[
                        F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"), F.col(c).cast("binary").alias("value"))
                        for c in phi
                    ]
                )
            ).alias("s")
        ).select("s.*")
        stacked = part if stacked is None else stacked.unionByName(part)
    if stacked is None:
        raise ValueError("no PHI column to scan")
    values = stacked.filter(F.col("value").isNotNull()).withColumn("value_id", F.monotonically_increasing_id())
    scanned = values.groupBy("table", "column").agg(F.count(F.lit(1)).alias("values_scanned"))

    width = MIN_NEEDLE_CHARS
    needle_bytes = needles.select(F.encode("needle", "UTF-8").alias("needle"))
    anchors = needle_bytes.select(F.substring("needle", 1, width).alias("window"), "needle")
    windows = values.filter(may_hold_needle(F.col("value"), needle_bytes)).select(
        "table",
        "column",
        "value_id",
        "value",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.octet_length("value") - width + 1, F.lit(0))),
                lambda i: F.substring(F.col("value"), i, width),
            )
        ).alias("window"),
    ).filter(F.octet_length("window") == width)
    hits = (
        windows.join(anchors, "window")
        .filter(F.contains(F.col("value"), F.col("needle")))
        .select("table", "column", "value_id")
        .distinct()
        .groupBy("table", "column")
        .agg(F.count(F.lit(1)).alias("hits"))
    )
    columns = needles.sparkSession.createDataFrame(listed, "table string, column string")
    return (
        columns.join(scanned, ["table", "column"], "left")
        .join(hits, ["table", "column"], "left")
        .select(
            "table",
            "column",
            F.coalesce("values_scanned", F.lit(0)).cast("bigint").alias("values_scanned"),
            F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
        )
    )


def fail_on_leaks(scan: DataFrame) -> DataFrame:
    """The scan, failing the job when any column has a hit."""
    return scan.withColumn(
        "hits",
        F.when(F.col("hits") > 0, F.raise_error(F.lit("plaintext PHI found in the curated zone"))).otherwise(
            F.col("hits")
        ).cast("bigint"),
    )
