"""The append-only audit log: writing entries and reading them back.

Entries are JSON lines ``{event_id, role, table, columns, allowed, timestamp}``.
Every append writes new files into a folder of its own under the log root and
never touches earlier files, so the log can only grow.  Reading parses lines
with an explicit schema; malformed lines are set aside with their location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carevault.functions.dates import utc_date

#: Schema of an entry as written by ``append_entries``.
ENTRY_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("table", T.StringType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("allowed", T.BooleanType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

#: ISO-8601 with a UTC offset (Z or ±HH:MM), optional fractional seconds.
ISO_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})$"


class AuditWriteError(RuntimeError):
    """The audit log could not be appended to, so no data may be returned."""


def append_entries(entries: DataFrame, log_root: str) -> DataFrame:
    """Append entries (role, table, columns, allowed, timestamp) and return what was written.

    Each call writes into a new ``append=<id>`` folder, so earlier entries are
    never changed and appending the same requests again adds new entries.
    Entries are written in timestamp order.  Raises ``AuditWriteError`` when the
    write fails.
    """
    spark = entries.sparkSession
    append_id = uuid.uuid4().hex
    target = f"{log_root.rstrip('/')}/append={append_id}"
    shaped = entries.select(
        F.expr("uuid()").alias("event_id"),
        F.col("role").cast("string"),
        F.col("table").cast("string"),
        F.col("columns").cast("array<string>"),
        F.col("allowed").cast("boolean"),
        F.col("timestamp").cast("timestamp"),
    ).orderBy("timestamp")
    try:
        shaped.write.mode("errorifexists").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(target)
    except Exception as exc:
        raise AuditWriteError(f"audit append failed: {exc}") from exc
    return read_entries(spark, target)


def audit_one(spark: SparkSession, log_root: str, role: str, table: str, columns: list[str], allowed: bool) -> None:
    """Append the single entry of one request, stamped now."""
    entry = spark.createDataFrame(
        [(role, table, list(columns), bool(allowed))], "role string, table string, columns array<string>, allowed boolean"
    ).withColumn("timestamp", F.current_timestamp())
    append_entries(entry, log_root)


def read_entries(spark: SparkSession, log_root: str) -> DataFrame:
    """All entries written by ``append_entries`` under ``log_root``; empty when the log is absent."""
    try:
        return (
            spark.read.schema(ENTRY_SCHEMA)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("recursiveFileLookup", "true")
            .json(log_root)
        )
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], ENTRY_SCHEMA)
        raise


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split (log_file, line_no, line) rows into typed entries and malformed lines.

    Blank lines are skipped.  A line is well formed when it is one complete
    JSON object whose role and table are strings, columns an array of
    strings, allowed a boolean and timestamp ISO-8601 text with an offset;
    extra fields are ignored.  Of a field given twice the last counts.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = F.regexp_replace("line", r"(?U)^\s+|\s+$", "")
    nonblank = lines.filter(F.length(body) > 0)
    # The parser stops after the first value.  What could follow it unseen differs
    # between the two wrappings, so a line that parses in both is one whole value.
    alone = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"entry":'), body, F.lit("}")))
    # Exploding a single value keeps it from being parsed again for every use.
    parsed = nonblank.select("*", F.explode(F.array(F.when(alone.isNotNull(), named))).alias("_v"))

    def field(name: str, kind: str) -> F.Column:
        """The field's value when its JSON type is ``kind``, else null."""
        value = F.try_variant_get("_v", f"$.entry.{name}", "variant")
        return F.when(F.schema_of_variant(value) == kind, F.try_variant_get("_v", f"$.entry.{name}", kind.lower()))

    no_columns = F.schema_of_variant(F.try_variant_get("_v", "$.entry.columns", "variant")) == "ARRAY<VOID>"
    columns = F.coalesce(
        field("columns", "ARRAY<STRING>"),
        F.when(no_columns, F.try_variant_get("_v", "$.entry.columns", "array<string>")),
    )
    entry = F.struct(
        field("role", "STRING").alias("role"),
        field("table", "STRING").alias("table"),
        columns.alias("columns"),
        field("allowed", "BOOLEAN").alias("allowed"),
        field("timestamp", "STRING").alias("timestamp"),
    )
    parsed = parsed.select("*", F.explode(F.array(entry)).alias("_e"))
    ts_text = F.col("_e.timestamp")
    instant = F.when(ts_text.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(ts_text))
    well_formed = (
        F.col("_e.role").isNotNull()
        & F.col("_e.table").isNotNull()
        & F.forall("_e.columns", lambda c: c.isNotNull())
        & F.col("_e.allowed").isNotNull()
        & instant.isNotNull()
    )
    flagged = parsed.withColumn("_ok", F.coalesce(well_formed, F.lit(False))).withColumn("_ts", instant)
    good = flagged.filter("_ok").select(
        "log_file",
        "line_no",
        F.col("_e.role").alias("role"),
        F.col("_e.table").alias("table"),
        F.col("_e.columns").alias("columns"),
        F.col("_e.allowed").alias("allowed"),
        F.col("_ts").alias("timestamp"),
    )
    bad = flagged.filter(~F.col("_ok")).select("log_file", "line_no", "line")
    return good, bad


def access_anomalies(entries: DataFrame, phi_columns: dict[str, list[str]], times: int = 3) -> DataFrame:
    """(role, day, phi_reads, usual_reads, spread) of days far above what the role usually reads.

    ``phi_columns`` names the PHI columns of each table.  Days without reads
    count as 0, but no row is made for them: mean and spread over the calendar
    follow from each role's sums and the number of days that the log covers.
    A day is told by whole-number arithmetic, so it does not depend on rounding.
    """
    days = entries.select(utc_date("timestamp").alias("day"), "role", "table", "columns", "allowed")
    first, last = days.agg(F.min("day"), F.max("day")).first()
    covered = F.lit((last - first).days + 1 if first else 1).cast("decimal(38,0)")
    named = [x for t, c in sorted(phi_columns.items()) for x in (F.lit(t), F.array(*[F.lit(n.lower()) for n in c]).cast("array<string>"))]
    phi = F.element_at(F.create_map(*named), F.col("table")) if named else F.array().cast("array<string>")
    reads = F.size(F.filter("columns", lambda c: F.coalesce(F.array_contains(phi, F.lower(c)), F.lit(False))))
    daily = days.filter("allowed").groupBy("role", "day").agg(F.sum(reads).cast("decimal(38,0)").alias("reads"))
    roles = daily.groupBy("role").agg(
        F.sum("reads").cast("decimal(38,0)").alias("total"), F.sum((F.col("reads") * F.col("reads")).cast("decimal(38,0)")).cast("decimal(38,0)").alias("squares")
    )
    whole = lambda c: c.cast("decimal(38,0)")
    above = whole(covered * F.col("reads")) - F.col("total")
    scatter = whole(covered * F.col("squares")) - whole(F.col("total") * F.col("total"))
    unusual = (above > 0) & (whole(above * above) > whole(F.lit(times * times) * scatter))
    return daily.join(roles, "role").filter(unusual).select(
        "role",
        "day",
        F.col("reads").cast("long").alias("phi_reads"),
        (F.col("total").cast("double") / covered.cast("double")).alias("usual_reads"),
        (F.sqrt(scatter.cast("double")) / covered.cast("double")).alias("spread"),
    )


def recent_first(entries: DataFrame) -> DataFrame:
    """Entries numbered from 1 in reverse append order (later timestamp, larger line_no, log_file desc).

    The global order is a distributed range sort; positions come from
    per-partition counts, so no single task ever holds the whole log.
    """
    spark = entries.sparkSession
    order = [F.col("timestamp").desc(), F.col("line_no").desc(), F.col("log_file").desc()]
    sorted_ = entries.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    if spark.sparkContext.getCheckpointDir() is not None:
        sorted_ = sorted_.checkpoint()
    counts = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    offsets, running = {}, 0
    for r in sorted(counts, key=lambda r: r["_pid"]):
        offsets[r["_pid"]] = running
        running += r["n"]
    offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))]) if offsets else None
    base = offset_map[F.col("_pid")] if offset_map is not None else F.lit(0)
    in_partition = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return sorted_.select(
        (base + in_partition + 1).cast("bigint").alias("position"),
        "log_file", "line_no", "role", "table", "columns", "allowed", "timestamp",
    )


def denials_by_role(entries: DataFrame) -> DataFrame:
    denied = ~F.col("allowed")
    return entries.groupBy("role", "table").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(denied, F.lit(1))).alias("denied"),
        F.max(F.when(denied, F.col("timestamp"))).alias("last_denied"),
    )


def daily_summary(entries: DataFrame) -> DataFrame:
    """Per UTC day: entries, allowed, denied, and distinct role texts."""
    return entries.groupBy(utc_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("allowed"), F.lit(1))).alias("allowed"),
        F.count(F.when(~F.col("allowed"), F.lit(1))).alias("denied"),
        F.countDistinct("role").alias("roles"),
    )


def repeated_entries(lines: DataFrame) -> DataFrame:
    """Well-formed lines whose text equals the previous line of the same file byte for byte.

    The previous line is found with an equi-join on (log_file, line_no - 1), so
    one very long log file is still spread over many tasks.
    """
    good, _ = parse_lines(lines)
    texts = lines.select("log_file", "line_no", "line")
    prev = texts.select("log_file", (F.col("line_no") + 1).alias("line_no"), F.col("line").alias("_prev"))
    current = good.join(texts, ["log_file", "line_no"])
    return current.join(prev, ["log_file", "line_no"]).filter(
        F.encode("line", "UTF-8") == F.encode("_prev", "UTF-8")
    ).select("log_file", "line_no", "role", "table", "timestamp")
