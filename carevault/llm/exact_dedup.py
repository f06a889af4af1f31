"""Exact deduplication of texts with a separate path for very frequent ones.

Texts are equal when they are identical after every run of ASCII white space
becomes one space; a null text counts as empty.  Of equal texts the row with
the smallest ``doc_id`` stays (a null id only if no other row has one; of rows
that repeat both id and text, one stays).

A frequent-items sketch names the digests that may hold a large share of the
rows.  Their exact counts and winners are computed with map-side combining
and broadcast, so their copies are decided where they lie.  All other digests
are grouped by an ordinary shuffle, in which no group can be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carevault.llm.texts import documents_of, keep_rows
from carevault.plans.workspace import stored

#: Counters of the frequent-items sketch; any digest with over 1/768 of the rows is among them.
TRACKED = 1024
#: Frequent digests handled by broadcast: a fixed bound on the broadcast table.
FREQUENT = 256


def text_digest(text: str = "text"):
    """SHA-256 (lower-case hex) of the text with white space runs made single spaces."""
    # The pattern skips single spaces, which would be replaced by themselves.
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
    return F.sha2(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), runs, " ").cast("binary"), 256)


def duplicate_decisions(docs: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256): one row per document."""
    digests = stored(docs.select("doc_id", text_digest().alias("text_sha256")), "digests")

    tracked = digests.agg(F.expr(f"approx_top_k(text_sha256, {FREQUENT}, {TRACKED})").alias("top"))
    frequent = tracked.select(F.explode("top.item").alias("text_sha256"))
    winners = (
        digests.join(F.broadcast(frequent), "text_sha256")
        .groupBy("text_sha256")
        .agg(F.min("doc_id").alias("winner"), F.count(F.lit(1)).alias("copies"))
    )
    marked = digests.join(F.broadcast(winners), "text_sha256", "left")
    removed = F.col("copies").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("winner"))
    lost = marked.filter(removed).select(
        "doc_id", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"),
        F.lit(False).alias("kept"), "text_sha256",
    )
    group = Window.partitionBy("text_sha256")
    rest = marked.filter(~removed).select(
        "doc_id",
        F.min("doc_id").over(group).alias("keep_id"),
        F.coalesce("copies", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col("doc_id").asc_nulls_last())) == 1).alias("kept"),
        "text_sha256",
    )
    return rest.unionByName(lost)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns unchanged."""
    keep = duplicate_decisions(docs).filter("kept").select("doc_id", "text_sha256")
    return keep_rows(docs, keep, text_digest())


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Decisions for every row of the documents table."""
    return duplicate_decisions(documents_of(spark, folder))


EXACT_DUPLICATES_SQL = r"""
WITH t AS (SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
           FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM t WINDOW g AS (PARTITION BY text_sha256)
"""
