"""Patient records taken out of the curated zone: in full for the patient, pseudonymised for research."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.contracts import BATCH_COLUMN, CLINICAL_TABLES, Catalog
from carevault.functions.crypto import ColumnKey, hmac_sha256_bytes, join_token, redact_keys
from carevault.functions.dates import date_prefix
from carevault.operators import audit, protect, quality
from carevault.operators.access import decide
from carevault.plans.curation import Zone, curate_tables, read_partitioned
from carevault.plans.serving import CLEARED_ROLE
from carevault.plans.workspace import session_key, work_folder
from carevault.sources.clinical import ClinicalSource

#: Released birth years hide ages above this.
OLDEST_RELEASED_AGE = 89
EVENT_TABLES = tuple(t for t in CLINICAL_TABLES if t != "patients")


def event_time(name: str) -> Column:
    """The column that dates a row of an event table."""
    return F.col("DATE" if name == "observations" else "START")


def _current(spark: SparkSession, zone: Zone, name: str, *columns: str) -> DataFrame:
    """Stored rows of a table: the current one per Id where it has one, all otherwise.

    Of ``columns`` those that the table has are read, so that no others are shuffled.
    """
    rows = read_partitioned(spark, zone.curated(name))
    rows = rows.select(*[c for c in rows.columns if c in (*columns, "Id", BATCH_COLUMN)])
    return quality.latest_per_key(rows, ["Id"]) if name in ("patients", "encounters") else rows


def export_records(spark: SparkSession, zone: Zone, catalog: Catalog, role: str, key: ColumnKey, log_root: str) -> DataFrame:
    """One document per current patient: identity in plain text and all events in date order.

    Every table is requested and audited by itself, before anything is read.
    The export needs PHI of all of them, so a role that may not see PHI, or may
    not read one of the tables, gets no rows.
    """
    policy = catalog.role(role)
    cleared = policy is not None and policy.can_view_phi
    decisions = {t: decide(catalog, role, t) if cleared else (False, []) for t in CLINICAL_TABLES}
    entries = spark.createDataFrame(
        [(role, t, columns, allowed) for t, (allowed, columns) in decisions.items()],
        "role string, table string, columns array<string>, allowed boolean",
    )
    audit.append_entries(entries.withColumn("timestamp", F.current_timestamp()), log_root)
    if not all(allowed for allowed, _ in decisions.values()):
        event = "struct<time:string,source:string,encounter:string,code:string,description:string,value:string>"
        return spark.createDataFrame([], f"Id string, FIRST string, LAST string, BIRTHDATE string, events array<{event}>")

    def events(name: str) -> DataFrame:
        columns = ("PATIENT", "ENCOUNTER", "START", "DATE", "CODE", "DESCRIPTION", "VALUE")
        rows = protect.decrypt_phi_columns(_current(spark, zone, name, *columns), catalog.contract(name), key)
        event = F.struct(
            event_time(name).alias("time"),
            F.lit(name).alias("source"),
            F.col("Id" if name == "encounters" else "ENCOUNTER").alias("encounter"),
            F.col("CODE").alias("code"),
            F.col("DESCRIPTION").alias("description"),
            (F.col("VALUE") if name == "observations" else F.lit(None).cast("string")).alias("value"),
        )
        return rows.select("PATIENT", event.alias("event"))

    # One shuffle brings a patient's events together; there repeated ones are dropped and the lists gathered.
    everything = reduce(DataFrame.unionByName, map(events, EVENT_TABLES)).repartition("PATIENT").distinct()
    lists = everything.groupBy("PATIENT").agg(F.sort_array(F.collect_list("event")).alias("events"))
    patients = protect.decrypt_phi_columns(
        _current(spark, zone, "patients", "FIRST", "LAST", "BIRTHDATE").drop(BATCH_COLUMN), catalog.contract("patients"), key
    )
    none = F.array().cast(lists.schema["events"].dataType)
    return patients.join(lists, patients["Id"] == lists["PATIENT"], "left").select(
        "Id", "FIRST", "LAST", "BIRTHDATE", F.coalesce("events", none).alias("events")
    )


def release_events(spark: SparkSession, zone: Zone, token_key: bytes, secret: bytes) -> DataFrame:
    """All events of current patients under pseudonyms, dated by year.

    The pseudonym is a keyed digest of the stored join token, so nothing is
    decrypted, and another secret gives other pseudonyms.  A birth year is
    withheld when an event shows the patient older than ``OLDEST_RELEASED_AGE``.
    """
    redact_keys(spark)
    text = lambda name, rows: (F.col(name) if name in rows.columns else F.lit(None).cast("string")).alias(name)

    def events(name: str) -> DataFrame:
        rows = _current(spark, zone, name, protect.PATIENT_TOKEN, "START", "DATE", "CODE", "DESCRIPTION", "VALUE", "UNITS")
        year = F.year(date_prefix("DATE" if name == "observations" else "START"))
        columns = [text(c, rows) for c in ("CODE", "DESCRIPTION", "VALUE", "UNITS")]
        return rows.select(protect.PATIENT_TOKEN, F.lit(name).alias("source"), year.alias("year"), *columns)

    everything = reduce(DataFrame.unionByName, map(events, EVENT_TABLES))
    last = everything.groupBy(protect.PATIENT_TOKEN).agg(F.max("year").alias("last_year"))
    people = quality.latest_per_key(
        read_partitioned(spark, zone.curated("patients")).select("Id", protect.BIRTH_YEAR, "GENDER", "STATE", BATCH_COLUMN), ["Id"]
    ).withColumn(protect.PATIENT_TOKEN, join_token("Id", token_key))
    hidden = F.coalesce(F.col("last_year") - F.col(protect.BIRTH_YEAR) > OLDEST_RELEASED_AGE, F.lit(False))
    subjects = people.join(last, protect.PATIENT_TOKEN).select(
        protect.PATIENT_TOKEN,
        F.lower(F.hex(hmac_sha256_bytes(F.col(protect.PATIENT_TOKEN), secret))).alias("subject"),
        F.when(~hidden, F.col(protect.BIRTH_YEAR)).cast("int").alias("birth_year"),
        "GENDER",
        "STATE",
    )
    return everything.join(subjects, protect.PATIENT_TOKEN).select(
        "source", "subject", "year", "birth_year", "GENDER", "STATE", "CODE", "DESCRIPTION", "VALUE", "UNITS"
    )


def _curated_zone(spark: SparkSession, folder: str) -> tuple[ClinicalSource, ColumnKey, Zone]:
    src = ClinicalSource(spark, folder)
    key = session_key(spark)
    zone = Zone.new(spark)
    curate_tables({t: src.raw(t) for t in CLINICAL_TABLES}, src.catalog.contracts, key, zone)
    return src, key, zone


def patient_record_export(spark: SparkSession, folder: str) -> DataFrame:
    """Curate all six tables into a new zone and export every current patient's record."""
    src, key, zone = _curated_zone(spark, folder)
    return export_records(spark, zone, src.catalog, CLEARED_ROLE, key, work_folder(spark, "audit"))


def research_release(spark: SparkSession, folder: str) -> DataFrame:
    """Curate all six tables into a new zone and release its events under a secret made from the session's key."""
    _, key, zone = _curated_zone(spark, folder)
    return release_events(spark, zone, key.token_key(), key.derived(b"research release"))
