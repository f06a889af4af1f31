"""Shared text helpers: reading columns in tasks, splitting words, hashing them.

Words are handled as UTF-8 bytes.  Hashes are 64-bit and equal on every
machine, so they can be shuffled and joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every ASCII byte that is neither letter nor digit into a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 2**64)
#: Long texts are hashed in pieces of about this many bytes, to bound memory.
_PIECE = 1 << 20
_tables: dict[str, np.ndarray] = {}


def documents_of(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def unused(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` does not have."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def held_out(doc_id: str, modulus: int, remainder: int):
    """Column: the row's id falls in the part kept out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % modulus == remainder, F.lit(False))


def text_rows(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """The UTF-8 bytes of a text column."""
    return batch.column(batch.schema.get_field_index(column)).cast(pa.binary()).to_pylist()


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that only the texts at hand are held as Python objects."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; a permutation of all 64-bit values."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def powers(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of the hash multiplier, of its inverse, and a random value per byte."""
    if len(_tables.get("up", ())) < n:
        size = max(n, 1 << 16)
        _tables["up"] = np.cumprod(np.full(size, _MULTIPLIER, np.uint64))
        _tables["down"] = np.cumprod(np.full(size, _INVERSE, np.uint64))
        _tables["byte"] = mix(np.arange(1, 257, dtype=np.uint64))
    return _tables["up"], _tables["down"], _tables["byte"]


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums: entry i covers the first i bytes."""
    up, _, value = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * up[: len(data)], out=sums[1:])
    return sums


def _piece_hashes(data: bytes) -> np.ndarray:
    a = np.frombuffer(data, np.uint8)
    inside = np.empty(len(a) + 2, np.int8)
    inside[0] = inside[-1] = 0
    inside[1:-1] = a != 32
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    sums = prefix_hashes(a)
    return mix((sums[ends] - sums[starts]) * powers(len(a))[1][starts])


def word_hashes(data: bytes) -> np.ndarray:
    """One 64-bit hash per space-separated word."""
    if len(data) <= _PIECE:
        return _piece_hashes(data)
    parts, at = [], 0
    while at < len(data):
        end = len(data) if len(data) - at <= _PIECE else data.find(b" ", at + _PIECE)
        end = len(data) if end < 0 else end
        parts.append(_piece_hashes(data[at:end]))
        at = end
    return np.concatenate(parts)


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    """Pack result rows into record batches."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def keep_rows(docs: DataFrame, keep: DataFrame, key) -> DataFrame:
    """Rows of ``docs`` whose (doc_id, ``key``) is among the two columns of ``keep``; one of each.

    The join brings equal pairs together, so numbering them costs no further shuffle.
    """
    own, number, keep_id, keep_key = (unused(docs, c) for c in ("own_key", "copy", "keep_id", "keep_key"))
    same = (F.col(keep_key) == F.col(own)) & F.col(keep_id).eqNullSafe(F.col("doc_id"))
    return (
        docs.withColumn(own, key)
        .join(keep.toDF(keep_id, keep_key), same, "left_semi")
        .withColumn(number, F.row_number().over(Window.partitionBy(own, "doc_id").orderBy(F.lit(1))))
        .filter(F.col(number) == 1)
        .select(*docs.columns)
    )
