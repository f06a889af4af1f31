"""Near-duplicate documents: circulant MinHash, banding, exact Jaccard.

A document's set is its distinct word shingles (words: runs of non-white-space,
A-Z lower-cased; a text with fewer words than a shingle has one, the whole
sequence).  Documents are linked when the Jaccard similarity of their full sets
reaches a threshold; groups are connected components.  Null and empty texts
have no shingles and are linked with nothing.

One permutation scatters shingles over a circle, a second one gives every
place a value, and each signature coordinate reads the second one shifted by
one more place.  A shingle's values for all coordinates are thus one contiguous
slice of a table.

Documents with equal sets are one *class*, so exact copies are compared once.
Within a band's bucket no list of all pairs is made.  Every class is compared
with the bucket's hub, which yields the shingles that only one of the two has.
Where a bucket still holds several components, two classes are compared by
these short differences inside the join, exactly, and only links leave it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.llm.texts import documents_of, keep_rows, mix, record_batches, text_rows, word_hashes
from carevault.operators.linkage import link_components
from carevault.plans.workspace import stored

#: A pair at the threshold shares no band with at most this probability (at 0.85 with 4e-7).
MISSED = 5e-5
#: Rows of a band, fewer where a low threshold would need more than ``MOST_BANDS``.
ROWS, MOST_BANDS = 5, 100
#: Places on the circle.
CIRCLE = 1 << 20

_SPACES = bytes(32 if b in b"\t\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
_SKETCH = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()),
    ("digest", pa.binary()), ("bands", pa.list_(pa.int64())),
])


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles."""
    words = word_hashes((text or b"").translate(_SPACES))
    if not len(words):
        return words
    size = min(size, len(words))
    h = np.zeros(len(words) - size + 1, np.uint64)
    for j in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + words[j : len(words) - size + 1 + j]
    return np.unique(mix(h))


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and their rows for a threshold."""
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    share = min(percent, 80) / 100  # higher thresholds use the bands of 80 %
    for rows in range(ROWS, 0, -1):
        bands = round(np.log(MISSED) / np.log(1 - share**rows) + 0.49)
        if bands <= MOST_BANDS:
            break
    return bands, rows


def circle_values(coordinates: int) -> np.ndarray:
    """The second permutation, one row per place: the values of all coordinates there."""
    values = np.random.default_rng(7).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([values, values[:coordinates]]), coordinates)


def band_keys(shingles: np.ndarray, values: np.ndarray, bands: int) -> np.ndarray:
    """One bucket key per band of the set's signature."""
    places = (shingles & np.uint64(CIRCLE - 1)).astype(np.int64)
    signature = np.min([values[places[i : i + 2048]].min(axis=0) for i in range(0, len(places), 2048)], axis=0)
    key = np.arange(bands, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T.astype(np.uint64):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def _sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    bands, rows_each = banding(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = circle_values(bands * rows_each)

        def rows():
            for batch in batches:
                for doc_id, key, text in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), text_rows(batch)):
                    found = shingle_set(text, size)
                    if len(found):
                        yield doc_id, key, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), band_keys(found, values, bands)
                    else:
                        yield doc_id, key, 0, None, None

        yield from record_batches(rows(), _SKETCH)

    source = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return stored(
        source.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, digest binary, bands array<long>"), "sketches"
    )


def _full_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(digest, shingles) of the wanted (doc_id, text_key, digest) rows."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("digest", pa.binary()), ("shingles", pa.list_(pa.int64()))])
        rows = (
            (digest, shingle_set(text, size).view(np.int64))
            for batch in batches
            for digest, text in zip(batch["digest"].to_pylist(), text_rows(batch))
        )
        yield from record_batches(rows, schema, 256)

    keyed = docs.select(F.xxhash64("text").alias("text_key"), "text", F.col("doc_id").cast("long"))
    wanted = wanted.toDF("id", "key", "digest")
    rows = keyed.join(wanted, (F.col("text_key") == F.col("key")) & F.col("doc_id").eqNullSafe(F.col("id"))).select("digest", "text")
    return stored(rows.mapInArrow(gather, "digest binary, shingles array<long>"), "sets").dropDuplicates(["digest"])


def _differences(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """(digest, hub) pairs with the shingles that only one of the two has."""
    left, right = sets.toDF("digest", "mine"), sets.toDF("hub", "its")
    return (
        pairs.distinct().join(left, "digest").join(right, "hub")
        .select("digest", "hub", F.array_except("mine", "its").alias("more"), F.array_except("its", "mine").alias("less"))
    )


def _live(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members with their component, in buckets that still hold several components."""
    labels = link_components(links).withColumnRenamed("node", "digest")
    now = members.join(labels, "digest", "left").withColumn("component", F.coalesce("label", "digest")).drop("label")
    several = now.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x != y")
    return stored(now.join(several.select("bucket"), "bucket", "left_semi"), "members")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, text_key, chosen), one row per document.

    ``component_id`` is the smallest doc_id of the document's group.  ``chosen``
    marks one (doc_id, text_key) per group, ``kept`` rows with the smallest id.
    """
    sketches = _sketches(docs, size, percent)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("first")
    classes = stored(
        sketches.filter("digest is not null").groupBy("digest").agg(first, F.first("bands").alias("bands"), F.first("n_shingles").alias("n")), "classes"
    )
    entries = classes.select("digest", "n", F.explode("bands").alias("bucket"))
    hubs = entries.groupBy("bucket").agg(F.min("digest").alias("hub"), F.count(F.lit(1)).alias("size")).filter("size > 1").drop("size")
    members = stored(entries.join(hubs, "bucket"), "members")
    wanted = classes.join(members.select("digest").distinct(), "digest").select("first.doc_id", "first.text_key", "digest")
    sets = stored(_full_sets(docs, wanted, size), "sets")

    apart = stored(_differences(members.filter("digest != hub").select("digest", "hub"), sets), "differences")
    compared = members.drop("bucket").distinct().join(apart, ["digest", "hub"])
    both, either = F.col("n") - F.size("more"), F.col("n") + F.size("less")
    links = stored(compared.filter(both * 100 >= either * percent).select(F.col("digest").alias("a"), F.col("hub").alias("b")), "pairs")

    none = F.array().cast("array<long>")
    live = _live(members, links).join(apart, ["digest", "hub"], "left")
    live = live.withColumns({"more": F.coalesce("more", none), "less": F.coalesce("less", none)})
    live = live.withColumns({"n_more": F.size("more"), "n_less": F.size("less")})
    mine, other = live.alias("m"), live.alias("o")
    hub_size = F.col("m.n") - F.col("m.n_more") + F.col("m.n_less")
    shared = lambda c: F.size(F.array_intersect(f"m.{c}", f"o.{c}"))
    enough = lambda both: both * (100 + percent) >= (F.col("m.n") + F.col("o.n")) * percent
    rest = mine.join(
        other,
        (F.col("m.bucket") == F.col("o.bucket")) & (F.col("m.digest") < F.col("o.digest")) & (F.col("m.component") != F.col("o.component"))
        & enough(hub_size - F.greatest("m.n_less", "o.n_less") + F.least("m.n_more", "o.n_more"))
        & enough(hub_size - F.col("m.n_less") - F.col("o.n_less") + shared("less") + shared("more")),
    )
    links = links.unionByName(rest.select(F.col("m.digest").alias("a"), F.col("o.digest").alias("b")))

    groups = link_components(links).withColumnRenamed("node", "digest").join(classes.select("digest", "first"), "digest")
    heads = groups.groupBy("label").agg(F.min("first").alias("head"))
    heads = classes.select("digest", "first").join(groups.join(heads, "label").select("digest", "head"), "digest", "left")
    out = sketches.join(heads.select("digest", F.coalesce("head", "first").alias("head")), "digest", "left")
    return out.select(
        "doc_id", "n_shingles",
        F.coalesce("head.doc_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("head.doc_id", "doc_id")).alias("kept"),
        "text_key",
        (F.col("head").isNull() | (F.col("doc_id").eqNullSafe(F.col("head.doc_id")) & (F.col("text_key") == F.col("head.text_key")))).alias("chosen"),
    )


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group."""
    keep = near_duplicate_groups(docs, size, percent).filter("chosen").select("doc_id", "text_key")
    return keep_rows(docs, keep, F.xxhash64("text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents sharing at least 85 % of their three-word shingles."""
    groups = near_duplicate_groups(documents_of(spark, folder), size=3, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
