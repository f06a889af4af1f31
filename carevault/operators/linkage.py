"""Record linkage and re-identification risk over current patients.

Identity clusters are connected components of the graph in which each
patient Id links to its match keys (trimmed SSN; lower-cased name and birth
date).  Each Id is linked to the smallest Id of its keys, so no pair of Ids is
ever materialised, and components are found by contracting those links; the
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carevault.functions.dates import strict_date
from carevault.plans.workspace import stored

#: Default group size below which a quasi-identifier combination is risky.
DEFAULT_K = 5


def _trim(c):
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def match_keys(current_patients: DataFrame) -> DataFrame:
    """(Id, key) edges: a non-empty trimmed SSN, and the trimmed, lower-cased names and birth date."""
    ssn = _trim(F.col("SSN"))
    ssn_key = F.when(F.length(ssn) > 0, F.concat(F.lit("s\u0000"), ssn))
    name_key = F.concat_ws(
        "\u0000",
        F.lit("n"),
        F.lower(_trim(F.col("FIRST"))),
        F.lower(_trim(F.col("LAST"))),
        F.lower(_trim(F.col("BIRTHDATE"))),
    )
    return (
        current_patients.select("Id", F.explode(F.array(ssn_key, name_key)).alias("key"))
        .filter(F.col("key").isNotNull())
        .distinct()
    )


def link_components(links: DataFrame) -> DataFrame:
    """(node, label): every node of the (a, b) links with the smallest node of its component.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Edges never
    multiply, and rounds grow with the logarithm of a component's size, so a
    chain of any length settles.  Every round is stored in the shared folder.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .filter(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("hi") != F.col("lo")))
        .distinct(),
        "links",
    )
    mark = _fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("m"))
        outer = (
            both.join(smallest, "hi")
            .filter((F.col("lo") > F.col("hi")) & (F.col("lo") != F.col("m")))
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .distinct()
        )
        smallest = outer.groupBy("hi").agg(F.min("lo").alias("m"))
        inner = outer.join(smallest, "hi").filter(F.col("lo") != F.col("m")).select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
        edges = stored(inner.unionByName(smallest.withColumnRenamed("m", "lo")).distinct(), "links")
        before, mark = mark, _fingerprint(edges)
        if mark == before:
            roots = edges.select(F.col("lo").alias("node")).distinct()
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(
                roots.withColumn("label", F.col("node"))
            )


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal edge sets: their number and two sums of hashes."""
    parts = [F.xxhash64(F.lit(seed), "hi", "lo").cast("decimal(38,0)") for seed in (1, 2)]
    return tuple(edges.agg(F.count(F.lit(1)), *(F.sum(p) for p in parts)).first())


def connected_components(edges: DataFrame, node: str = "Id", key: str = "key") -> DataFrame:
    """(node, label) where label is the smallest node of its component.

    Nodes are linked when they share a key: each node is linked to the smallest
    node of its keys, so a key shared by very many nodes adds one link each.
    """
    edges = stored(edges.select(F.col(node).alias("b"), F.col(key).alias("k")), "keys")
    links = edges.join(edges.groupBy("k").agg(F.min("b").alias("a")), "k").select("a", "b")
    labels = link_components(links)
    return (
        edges.select(F.col("b").alias("node")).distinct()
        .join(labels, "node", "left")
        .select(F.col("node").alias(node), F.coalesce("label", "node").alias("label"))
    )


def identity_clusters(current_patients: DataFrame) -> DataFrame:
    """(Id, cluster_id, cluster_size): every current Id with the smallest Id of its cluster."""
    ids = current_patients.select("Id")
    labels = connected_components(match_keys(current_patients))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (
        ids.join(labels, "Id", "left")
        .join(sizes, "label", "left")
        .select(
            "Id",
            F.coalesce("label", "Id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).cast("bigint").alias("cluster_size"),
        )
    )


def quasi_identifier_risk(current_patients: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """(birth_year, GENDER, ZIP) combinations shared by fewer than ``k`` current patients."""
    return (
        current_patients.groupBy(F.year(strict_date("BIRTHDATE")).alias("birth_year"), "GENDER", "ZIP")
        .agg(F.count(F.lit(1)).alias("patients"))
        .filter(F.col("patients") < k)
    )


QUASI_IDENTIFIER_RISK_SQL = """
WITH cp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Id ORDER BY run_date DESC,
      BIRTHDATE NULLS FIRST, DEATHDATE NULLS FIRST, SSN NULLS FIRST, FIRST NULLS FIRST,
      LAST NULLS FIRST, ADDRESS NULLS FIRST, CITY NULLS FIRST, STATE NULLS FIRST,
      ZIP NULLS FIRST, PHONE NULLS FIRST, GENDER NULLS FIRST) AS rn
    FROM patients
    WHERE Id IS NOT NULL AND BIRTHDATE IS NOT NULL AND SSN IS NOT NULL AND FIRST IS NOT NULL AND LAST IS NOT NULL)
  WHERE rn = 1)
SELECT CAST(year(CASE WHEN regexp_full_match(BIRTHDATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(BIRTHDATE, '%Y-%m-%d') END) AS INTEGER) AS birth_year,
       GENDER, ZIP, count(*) AS patients
FROM cp GROUP BY ALL HAVING count(*) < 5
"""
