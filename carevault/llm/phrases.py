"""Phrases whose words keep company more often than their parts alone suggest.

Phrases of two to four words are counted per language with a suffix tree that
is never built whole.  Words, pairs and triples are counted first, and those
seen too rarely are left out of the tree: every phrase that holds one is at
least as rare.  What remains of each suffix, cut at four words, becomes a leaf.
Leaves are divided by their first word, or by longer prefixes where one word has
more leaves than fit a task's memory, and the prefixes are gathered into groups
of about that size.  Each group builds its own subtrees, and a phrase's count is
the total of the leaves below its node.

The frequent words, pairs and triples reach the tasks as bit maps of a fixed
size; a bit set by another phrase only adds a leaf that is dropped later, so
counts stay exact.  Words are compared by 64-bit hashes.

A null or empty text has no words, and a null language counts as ``und``.
Repeated rows count each.  Without a frequent phrase the result is empty.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carevault.llm.texts import documents_of, mix, powers, prefix_hashes, text_rows
from carevault.plans.workspace import stored

LONGEST = 4
#: Bits of the maps of frequent phrases; rows of a map hold as many bits as Spark's bitmap functions use.
MAP_BITS, ROW_BITS = 1 << 27, 1 << 15
#: Leaves that a task holds as one group of subtrees (40 bytes each).
GROUP_LEAVES = 1 << 16
#: Bytes of text whose phrases are counted together, and those that are hashed together.
SLICE_BYTES, HASH_BYTES = 4 << 20, 1 << 20
#: Leaves that a task combines before it sends them.
HELD_LEAVES = 1 << 20

_LOWER = bytes(
    b + 32 if 65 <= b <= 90 else 10 if b in b".,;:!?\n\x0b\x0c\r" else 32 if b == 9 else b for b in range(256)
)
_CUT = re.compile(b"[ \n]")


def _hashed_words(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per part of ``data``: hash, piece number, start and end of each word."""
    at = pieces = 0
    while at < len(data):
        cut = _CUT.search(data, at + HASH_BYTES)
        end = cut.start() if cut else len(data)
        part = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.concatenate([[False], (part != 32) & (part != 10), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums, down = prefix_hashes(part), powers(len(part))[1]
        lines = np.cumsum(part == 10)
        yield mix((sums[ends] - sums[starts]) * down[starts]), pieces + lines[starts], at + starts, at + ends
        pieces += int(lines[-1])
        at = end


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, joined up to about SLICE_BYTES and with words and pieces told apart by one byte each."""
    held: dict[str, list[bytes]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), text_rows(batch)):
            held.setdefault(lang, []).append(text)
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] > SLICE_BYTES:
                yield lang, b"\n".join(held.pop(lang)).translate(_LOWER)
                del sizes[lang]
    for lang, texts in held.items():
        yield lang, b"\n".join(texts).translate(_LOWER)


def _language_key(lang: str) -> np.uint64:
    return np.bitwise_xor.reduce([h[0] for h, *_ in _hashed_words(b"language=" + lang.encode().hex().encode())])


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of each value."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(keys) else np.zeros(0, np.int64)
    return order[first], np.diff(first, append=len(keys))


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, key, f): every word of each language and its number of occurrences; keys differ by language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _slices(batches):
            parts = list(_hashed_words(data))
            if not parts:
                continue
            hashes, _, starts, ends = map(np.concatenate, zip(*parts))
            first, n = _counted(hashes)
            words = [data[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            keys = mix(hashes[first] ^ _language_key(lang)).view(np.int64)
            columns = [pa.array([lang] * len(n), pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(keys), pa.array(n)]
            yield pa.record_batch(columns, ["lang", "word", "key", "f"])

    return docs.mapInArrow(count, "lang string, word string, key long, f long").groupBy("lang", "word", "key").agg(F.sum("f").alias("f"))


class BitMap:
    """A set of keys, kept as one bit each; may claim to hold others."""

    def __init__(self, keys: DataFrame):
        slot = F.pmod(F.col("key"), F.lit(MAP_BITS))
        rows = keys.groupBy(F.floor(slot / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(slot % ROW_BITS).alias("bits"))
        bits = np.zeros(MAP_BITS // 8, np.uint8)
        for row in rows.collect():  # at most MAP_BITS / ROW_BITS rows
            at = row["row"] * (ROW_BITS // 8)
            bits[at : at + ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
        self._shared = keys.sparkSession.sparkContext.broadcast(bits)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        slots = keys.view(np.int64) % MAP_BITS
        return (self._shared.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _phrases(lang: str, data: bytes, frequent: list[BitMap]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Word keys, then per length from 1 on: keys of the phrases that start at each word, and whether they can be frequent.

    The last length has no map; there a phrase can be frequent when both phrases one word shorter are.
    """
    parts = [(hashes, pieces.astype(np.int32)) for hashes, pieces, *_ in _hashed_words(data)]
    if not parts:
        return np.zeros(0, np.uint64), [], []
    words = mix(np.concatenate([p[0] for p in parts]) ^ _language_key(lang))
    piece = np.concatenate([p[1] for p in parts])
    keys, alive = [words], [frequent[0].holds(words)]
    for length in range(2, len(frequent) + 2):
        more = length - 1
        key, open_ = np.zeros(len(words), np.uint64), np.zeros(len(words), bool)
        if len(words) > more:
            key[:-more] = mix(keys[-1][:-more] * np.uint64(0x9E3779B97F4A7C15) + words[more:])
            open_[:-more] = alive[-1][:-more] & alive[-1][1 : len(words) - more + 1] & (piece[more:] == piece[:-more])
        if length <= len(frequent):
            open_[open_] = frequent[length - 1].holds(key[open_])
        keys.append(key)
        alive.append(open_)
    return words, keys, alive


def count_keys(docs: DataFrame, frequent: list[BitMap]) -> DataFrame:
    """(key, f) of the phrases one word longer than the last map's, where all parts are frequent."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in _slices(batches):
            _, keys, alive = _phrases(lang, data, frequent)
            if keys:
                found = keys[-1][alive[-1]]
                first, n = _counted(found)
                yield pa.record_batch([pa.array(found[first].view(np.int64)), pa.array(n)], ["key", "f"])

    return docs.mapInArrow(count, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))


def suffix_leaves(docs: DataFrame, frequent: list[BitMap]) -> DataFrame:
    """(words, f): different suffixes from two words on, cut at LONGEST words or before a phrase that is too rare."""

    def combined(held: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, ...]:
        """Keys, words, lengths and numbers of the leaves held so far, equal ones as one."""
        keys, words, lengths, n = map(np.concatenate, zip(*held))
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        one = order[first]
        return keys[one], words[one], lengths[one], np.add.reduceat(n[order], first)

    def packed(words: np.ndarray, lengths: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
        flat = words[np.arange(LONGEST) < lengths[:, None]].view(np.int64)
        return pa.record_batch([pa.ListArray.from_arrays(ends, pa.array(flat)), pa.array(n)], ["words", "f"])

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        for lang, data in _slices(batches):
            words, keys, alive = _phrases(lang, data, frequent)
            if not keys or not alive[1].any():
                continue
            at = np.flatnonzero(alive[1])
            length = np.sum([a[at] for a in alive[1:]], axis=0) + 1
            own = np.stack(keys)[length - 1, at]
            first, n = _counted(own)
            places = np.minimum(at[first, None] + np.arange(LONGEST), len(words) - 1)
            held.append((own[first], words[places], length[first], n))
            if len(held) > 1:
                held = [combined(held)]
            if len(held[0][0]) > HELD_LEAVES:
                yield packed(*held.pop()[1:])
        if held:
            yield packed(*held[0][1:])

    return docs.mapInArrow(leaves, "words array<long>, f long").groupBy("words").agg(F.sum("f").alias("f"))


def grouped(leaves: DataFrame, most: int = GROUP_LEAVES) -> DataFrame:
    """``leaves`` with the number of the group that their prefix belongs to.

    A prefix with more than ``most`` leaves is divided by its next word.
    """
    leaves = leaves.withColumn("prefix", F.slice("words", 1, 1))
    for length in range(2, LONGEST):
        # At most one in ``most`` leaves starts a prefix of this size.
        large = leaves.groupBy("prefix").count().filter(F.col("count") > most).select("prefix", F.lit(True).alias("large"))
        longer = F.when(F.col("large"), F.slice("words", 1, length)).otherwise(F.col("prefix"))
        leaves = leaves.join(large, "prefix", "left").withColumn("prefix", longer).drop("large")
    groups = 2 * leaves.count() // most + 1
    return leaves.select("words", "f", F.pmod(F.xxhash64("prefix"), F.lit(groups)).alias("group"))


def _subtrees(leaves: pa.Table) -> pa.Table:
    """(words, f) of every node from two words on: the leaf totals below it."""
    lists = leaves["words"].combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    words = np.zeros((len(lengths), LONGEST), np.int64)
    held = np.arange(LONGEST) < lengths[:, None]
    words[held] = lists.flatten().to_numpy()
    order = np.lexsort((*words.T[::-1], lengths))
    order = order[np.lexsort(words[order].T[::-1])]
    words, held, f = words[order], held[order], leaves["f"].to_numpy()[order]
    found, totals = [], []
    for depth in range(2, LONGEST + 1):
        own = held[:, depth - 1]
        nodes, counts = words[own, :depth], f[own]
        if len(nodes):
            first = np.flatnonzero(np.append(True, (nodes[1:] != nodes[:-1]).any(axis=1)))
            ends = pa.array(np.arange(len(first) + 1) * depth, pa.int32())
            found.append(pa.ListArray.from_arrays(ends, pa.array(nodes[first].ravel())))
            totals.append(np.add.reduceat(counts, first))
    return pa.table({"words": pa.concat_arrays(found), "f": pa.array(np.concatenate(totals))})


def phrase_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """(words, f): the phrases of one to LONGEST words, as lists of keys, that occur at least ``least`` times."""
    often = F.col("f") >= least
    frequent = [BitMap(words.filter(often))]
    while len(frequent) < LONGEST - 1:
        frequent.append(BitMap(count_keys(docs, frequent).filter(often)))
    leaves = grouped(stored(suffix_leaves(docs, frequent), "leaves"))
    nodes = leaves.groupBy("group").applyInArrow(_subtrees, "words array<long>, f long")
    # A divided prefix has parts of its count in several groups.
    nodes = nodes.groupBy("words").agg(F.sum("f").alias("f"))
    return nodes.unionByName(words.select(F.array("key").alias("words"), "f")).filter(often)


def _scored(counts: DataFrame) -> DataFrame:
    """(words, a, l, r, score) of phrases that no longer one accounts for, cut where they hold together least."""
    phrases = counts.filter(F.size("words") > 1).withColumnRenamed("f", "a")
    inner = [(start, size) for size in range(2, LONGEST) for start in range(1, LONGEST - size + 2)]
    parts = F.array(*[F.when((F.size("words") > size) & (F.size("words") >= start + size - 1), F.slice("words", start, size)) for start, size in inner])
    within = phrases.select(F.explode(parts).alias("words"), "a").filter("words is not null").groupBy("words").agg(F.max("a").alias("longer"))
    own = phrases.join(within, "words", "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < 80 * F.col("a"))).drop("longer")
    cuts = own.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": F.slice("words", F.lit(1), F.col("k")), "right": F.slice("words", F.col("k") + 1, F.size("words"))})
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(counts.select(F.col("words").alias("right"), F.col("f").alias("r")), "right")
    # Products can pass 64 bits.
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    least = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return cuts.groupBy("words", "a").agg(least.alias("cut")).select("words", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, least: int = 30, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    docs = docs.filter("text is not null").select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = stored(count_words(docs), "words")
    scored = _scored(stored(phrase_counts(docs, words, least), "phrases"))
    names = words.filter(F.col("f") >= least).select("key", "lang", "word")
    best = [F.col("score").desc(), F.col("a").desc()]
    # All words of a phrase have the language of its first one.
    scored = scored.withColumn("key", F.get("words", F.lit(0))).join(names.select("key", "lang"), "key").drop("key")
    top = scored.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).filter(F.col("place") <= most)
    spelled = (
        top.select("*", F.posexplode("words").alias("at", "key"))
        .join(names.select("key", "word"), "key")
        .groupBy("lang", "words", "a", "l", "r", "score")
        .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelling"))
        .withColumn("phrase", F.array_join("spelling.word", " "))
    )
    ranked = spelled.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase")).cast("long"))
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.filter(F.col("rank") <= most).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of the documents table."""
    return collocations(documents_of(spark, folder))
