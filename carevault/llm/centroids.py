"""Centroid clustering of integer vectors by a tournament of bisecting planes.

Two centroids are divided by a plane of points equally far from both.  Its
normal and threshold are integers, worked out once per pair, so a vector is
assigned by k - 1 sign tests: the centroid that holds the title meets the next
one, the farther of the two drops out, and a tie keeps the smaller number.  Only
the winner's squared distance is computed.  All arithmetic is exact.

Vectors of another length, or with a null or non-finite component, are left
out, as are components of 2^27 and more, whose distances could leave the range
of a long.  With fewer vectors than centroids there are as many centroids as
vectors; without any the result is empty.  Repeated rows count each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.plans.workspace import stored

#: Components are multiplied by this and rounded down.
SCALE = 64
#: Bound of a component's size, which keeps sums of products within 64 bits.
LARGEST = 1 << 27


def integer_vectors(rows: DataFrame, size: int) -> DataFrame:
    """(vec_id, x): the vectors of ``size`` finite components, as integers."""
    whole = F.transform("embedding", lambda v: F.floor(v.cast("double") * SCALE))
    fits = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) < LARGEST / SCALE)
    # A missing list has size null; an absent component fails the test by being null.
    kept = rows.filter((F.size("embedding") == size) & F.forall("embedding", fits))
    return kept.select(F.col("vec_id").cast("long"), whole.alias("x"))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["x"].flatten().to_numpy().reshape(batch.num_rows, -1)


def nearest(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid and squared distance to it, for each row of ``x``."""
    # x is closer to b than to a when 2 (b - a) x > |b|^2 - |a|^2.
    normals = 2 * (centroids[None, :, :] - centroids[:, None, :])
    norms = (centroids * centroids).sum(axis=1)
    thresholds = norms[None, :] - norms[:, None]
    best = np.zeros(len(x), np.int64)
    for rival in range(1, len(centroids)):
        side = np.einsum("ij,ij->i", x, normals[best, rival]) - thresholds[best, rival]
        best[side > 0] = rival
    apart = x - centroids[best]
    return best, np.einsum("ij,ij->i", apart, apart)


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                best, distance = nearest(_matrix(batch), centroids)
                yield pa.record_batch([batch["vec_id"], pa.array(best, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return vectors.mapInArrow(place, "vec_id long, cluster int, distance long")


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the rounded-down mean of its vectors; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch)
            best, _ = nearest(x, centroids)
            order = np.argsort(best, kind="stable")
            found, first = np.unique(best[order], return_index=True)
            sums = np.add.reduceat(x[order], first, axis=0)
            ends = pa.array(np.arange(len(found) + 1) * x.shape[1], pa.int32())
            columns = [pa.array(found, pa.int32()), pa.array(np.diff(first, append=len(x))), pa.ListArray.from_arrays(ends, pa.array(sums.ravel()))]
            yield pa.record_batch(columns, ["cluster", "n", "sums"])

    parts = vectors.mapInArrow(add, "cluster int, n long, sums array<long>")
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place")
    exact = totals.agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()
    centroids = centroids.copy()
    for row in exact:  # one per centroid and component
        centroids[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return centroids


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int) -> tuple[DataFrame, np.ndarray]:
    """The (vec_id, cluster, distance) rows after ``rounds`` moves of ``k`` centroids, and the centroids.

    They start as the vectors whose ids, behind the seed, have the smallest digests.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.select("x", digest.alias("digest")).orderBy(F.col("digest").asc_nulls_last(), "x").limit(k).collect()
    centroids = np.array([r["x"] for r in first], np.int64)
    if not len(first):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    return assign(vectors, centroids), centroids


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen clusters of the embeddings table after three rounds, with how tight they are."""
    vectors = integer_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), 64)
    found, centroids = cluster(vectors, k=16, rounds=3, seed=1)
    found = stored(found, "clusters")
    tightness = {r["cluster"]: r["inertia"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [
        (n, tightness.get(n, 0), sum(tightness.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
        for n, c in enumerate(centroids.tolist())
    ]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
