"""Text quality by regularised quadratic discriminant analysis.

A document becomes a few statistics (symbols, capitals, repetition, word
lengths ...), transformed to be roughly normal.  Each class gets a mean and a
covariance from sums that Spark adds up over all training rows; covariances are
shrunk towards their diagonal and factored once (Cholesky).  A score is the
class probability from the difference of the two log-densities, in which the
cached factors give the Mahalanobis distances.

Null and empty texts have all-zero statistics and are scored like any other
text.  When a class has no training rows, every score is the share of the other
class (0.5 without any rows).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.llm.texts import documents_of, held_out, record_batches, text_rows
from carevault.plans.workspace import stored

#: Weight of the diagonal in the shrunk covariances.
SHRINKAGE = 0.1
#: Added to variances, so that a constant statistic does not dominate.
FLOOR = 1e-2

_LETTERS = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum())
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and chr(b) not in ".,'\"-")
_STATISTICS = 8


class Model(NamedTuple):
    log_prior: np.ndarray
    means: np.ndarray
    inverse_factors: np.ndarray  # of the Cholesky factors
    log_volumes: np.ndarray


def statistics(text: bytes | None) -> np.ndarray:
    """Transformed statistics of one text."""
    words = (text or b"").split()
    if not words:
        return np.zeros(_STATISTICS)
    size, n = len(text), len(words)
    letters = size - len(text.translate(None, _LETTERS))
    capitals = size - len(text.translate(None, _CAPITALS))
    symbols = size - len(text.translate(None, _SYMBOLS))
    distinct = len(set(words))
    again = sum(map(bytes.__eq__, words, words[1:]))
    lines = text.split(b"\n")
    root_share = lambda part, whole: np.sqrt(part / (whole + 5))  # short texts say less
    return np.array([
        np.log1p(n),
        root_share(symbols, n),
        root_share(capitals, letters),
        root_share(size - letters, size),
        root_share(again, n),
        np.log(distinct / n) / np.log(n + 1),
        np.log(letters / n + 0.1),
        root_share(len(lines) - len(set(lines)), len(lines)),
    ])


def document_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, statistics) of every text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([statistics(t) for t in text_rows(batch)], pa.list_(pa.float64()))
            yield pa.record_batch([batch["doc_id"], found], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(measure, "doc_id long, statistics array<double>")


def train(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Model:
    """A model from (statistics, label) rows with label 0 or 1; other labels are left out."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, _STATISTICS + 1, _STATISTICS + 1))
        for batch in batches:
            for found, label in zip(batch["statistics"].to_pylist(), batch["label"].to_pylist()):
                x = np.append(found, 1.0)
                sums[label] += np.outer(x, x)
        schema = pa.schema([("place", pa.int32()), ("value", pa.float64())])
        yield from record_batches(enumerate(sums.ravel().tolist()), schema)

    rows = labelled.filter("label in (0, 1)").select("statistics", F.col("label").cast("int"))
    total = np.zeros(2 * (_STATISTICS + 1) ** 2)
    for place, value in rows.mapInArrow(moments, "place int, value double").groupBy("place").sum("value").collect():
        total[place] = value
    total = total.reshape(2, _STATISTICS + 1, _STATISTICS + 1)
    n = total[:, -1, -1]
    means = total[:, -1, :-1] / np.maximum(n, 1)[:, None]
    factors, volumes = [], []
    for label in (0, 1):
        covariance = total[label, :-1, :-1] / max(n[label], 1) - np.outer(means[label], means[label])
        diagonal = np.diag(np.diag(covariance))
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * diagonal + FLOOR * np.eye(_STATISTICS))
        factors.append(np.linalg.inv(factor))
        volumes.append(np.log(np.diag(factor)).sum())
    with np.errstate(divide="ignore"):
        prior = np.log(n / n.sum()) if n.sum() else np.log([0.5, 0.5])
    if not n.all():  # one class only: distances mean nothing
        factors, volumes = np.zeros_like(factors), np.zeros(2)
    return Model(prior, means, np.array(factors), np.array(volumes))


def scores(x: np.ndarray, model: Model) -> np.ndarray:
    """Probability of label 1 for rows of statistics."""
    density = [
        prior - volume - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
        for prior, mean, factor, volume in zip(*model)
    ]
    return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def score_quality(measured: DataFrame, model: Model) -> DataFrame:
    """(doc_id, score) from document statistics: the probability of good quality."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = pa.array(scores(np.array(batch["statistics"].to_pylist()), model))
                yield pa.record_batch([batch["doc_id"], found], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels outside the held-out part.

    Texts are read once; labels are joined to their statistics.
    """
    measured = stored(document_statistics(documents_of(spark, folder)), "statistics")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out("doc_id", 3, 1))
    labels = labels.select("doc_id", F.col("quality").alias("label")).distinct()
    found = score_quality(measured, train(measured.join(labels, "doc_id")))
    return found.select(
        "doc_id", held_out("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
