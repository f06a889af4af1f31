"""Toxicity from class-conditional Kneser-Ney language models.

Two word models are learned, one from toxic and one from ordinary documents.
A word's probability is its discounted number of different left neighbours
(its continuation count), topped up from counts shared by both classes, so a
word too rare to say anything has the same probability in both.  Every word pair has
its own discounted probability in the same way: what the discount takes away is
dealt by counts of the pair that both classes share, times the word's ratio.  How
much a first word has to deal depends on the size of its class, not on toxicity,
so probabilities are compared in units of it; a pair not seen before then counts
as its second word.

A text is judged by length-normalised log-likelihood ratios: over the whole
text and over its most toxic passages of a few fixed lengths.  A logistic
regression, fitted on labelled rows that the counts did not see, turns these
into a probability.  A text without words has ratio 0 throughout.  When the rows
set aside have one label only (or there are none), every score says that label
(or ordinary).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.llm.texts import WORD_BYTES, documents_of, few_rows, held_out, mix, text_rows, word_hashes
from carevault.plans.workspace import stored

#: Subtracted from every count above zero; from those of pairs more, where most pairs occur once.
DISCOUNT = 0.75
#: Model entries that every task can hold (12 bytes per pair, 24 per word); a larger model is dealt to parts of at most so many.
HELD_ENTRIES, PART_ENTRIES = 20_000_000, 1 << 21
#: Bytes of text that look up their entries of a dealt model together.
BLOCK_BYTES = 32 << 20
#: Rows of a table that is sent to every executor for a join.
SMALL_ROWS = 1 << 20
#: Passage lengths in words; 0 is the whole text.
PASSAGES = (0, 1, 4, 16)
#: Labelled rows (on average) that the driver gathers to fit the final regression: a fifth of all, up to this many.
CALIBRATION_ROWS = 200_000
#: Values of a model entry, as ``train`` names them.
VALUES = ("x0", "x1", "gain0", "gain1")
#: Slices in which a model is packed, and the columns of a packed slice.
SLICES, PACKED = 16, ("words", "chances", "upper", "lower", "shares")
#: Bytes of text whose words are looked up together.
GROUP_BYTES = 1 << 20


class Model(NamedTuple):
    """Both language models, held by every task.

    Per word: how likely it is in each class, relative to both together, and what
    a pair that begins with it gains in each class per share of the pair's count.
    Per pair: those shares.
    """

    words: np.ndarray
    chances: np.ndarray
    pairs: np.ndarray
    shares: np.ndarray


class Packed(NamedTuple):
    """A model on its way to the tasks, where unpickling turns it into a ``Model``."""

    parts: pa.Table

    def __reduce__(self) -> tuple:
        return unpacked, (self.parts,)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Key of a word pair: the upper 16 bits of its second word, and 32 bits that depend on both."""
    both = mix(before * np.uint64(0x9E3779B97F4A7C15) + word)
    return (word >> np.uint64(48) << np.uint64(48)) | (both & np.uint64(0xFFFFFFFF))


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(label, before, word, n): neighbouring words of labelled texts, counted within a batch, some first words at a time."""
    for batch in batches:
        split: dict[int, list[np.ndarray]] = {0: [], 1: []}
        for rows in few_rows(iter([batch])):
            for text, label in zip(text_rows(rows), rows["label"].to_pylist()):
                if text and label in split:
                    split[label].append(_words(text))
        while split:
            label, texts = split.popitem()
            if not texts:
                continue
            ends = np.cumsum([len(t) for t in texts])
            words = np.concatenate(texts)
            del texts
            share = (words[:-1] >> np.uint64(61)).astype(np.uint8)
            share[ends[:-1] - 1] = 8  # the last word of a text and the start of the next
            for n in range(8):
                at = np.flatnonzero(share == n)
                if not len(at):
                    continue
                before, word = words[at], words[at + 1]
                order = np.lexsort((word, before))
                before, word = before[order], word[order]
                first = np.flatnonzero(np.append(True, (before[1:] != before[:-1]) | (word[1:] != word[:-1])))
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(first), label, np.int32)),
                        pa.array(before[first].view(np.int64)),
                        pa.array(word[first].view(np.int64)),
                        pa.array(np.diff(first, append=len(word))),
                    ],
                    ["label", "before", "word", "n"],
                )


def _small(table: DataFrame) -> DataFrame:
    """``table``, to be sent to every executor if it is small enough."""
    return F.broadcast(table) if table.count() <= SMALL_ROWS else table


def train(labelled: DataFrame) -> DataFrame:
    """Both language models from (text, label) rows: one row per word (``before`` is null) and per word pair.

    ``x0`` and ``x1`` are a word's chances or a pair's shares, ``gain0`` and ``gain1`` a
    word's gains (see ``Model``).  A pair's probability follows from its own row and those
    of its two words, so pairs are shuffled once, by first word, and never joined.
    """
    counted = labelled.select("text", "label").mapInArrow(_pair_counts, "label int, before long, word long, n long")
    n = [F.sum(F.when(F.col("label") == c, F.col("n")).otherwise(0)).alias(f"n{c}") for c in (0, 1)]
    pairs = counted.repartition("before").groupBy("before", "word").agg(*n)
    pairs = stored(pairs.sortWithinPartitions("before"), "pairs")
    many = lambda condition: F.count(F.when(condition, 1))
    kinds = lambda name: [many(F.col(f"n{c}") > 0).alias(f"{name}{c}") for c in (0, 1)]
    followed = pairs.groupBy("before").agg(F.sum(F.col("n0") + F.col("n1")).alias("seen"), *kinds("f"))
    words = pairs.groupBy("word").agg(*kinds("t")).join(followed.withColumnRenamed("before", "word"), "word", "full")
    words = stored(words.na.fill(0), "words")
    size, *sums = words.agg(
        many(F.expr("t0 + t1 > 0")), *(F.coalesce(F.sum(c), F.lit(0)) for c in ("t0", "t1")), *(many(F.col(c) > 0) for c in ("t0", "t1"))
    ).first()
    once, twice = pairs.agg(many(F.expr("n0 + n1 = 1")), many(F.expr("n0 + n1 = 2"))).first()
    discount = min(max(DISCOUNT, once / max(once + 2 * twice, 1)), 0.99)
    shared = (F.col("t0") + F.col("t1") + 1) / F.lit(float(sum(sums[:2]) + size + 1))

    def chance(c: int) -> F.Column:
        total, different = sums[c], sums[2 + c]
        # A class without any text keeps all its weight for the shared counts.
        left = DISCOUNT * different / total if total else 1.0
        own = F.greatest(F.col(f"t{c}") - DISCOUNT, F.lit(0.0)) / max(total, 1)
        return F.when(F.expr("t0 + t1 > 0"), own / shared + left).otherwise(1.0).cast("float").alias(f"x{c}")

    gain = lambda c: F.when(F.col(f"f{c}") > 0, F.col("seen") / (discount * F.col(f"f{c}"))).otherwise(0.0).cast("float").alias(f"gain{c}")
    share = lambda c: (F.greatest(F.col(f"n{c}") - discount, F.lit(0.0)) / (F.col("n0") + F.col("n1"))).cast("float").alias(f"x{c}")
    return pairs.select("before", "word", share(0), share(1)).unionByName(
        words.select("word", chance(0), chance(1), gain(0), gain(1)), allowMissingColumns=True
    )


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, other: float | list[float]) -> np.ndarray:
    """The row of ``values`` for each wanted key, found in the ascending ``keys``; ``other`` for unknown ones."""
    found = np.empty((len(wanted), values.shape[1]), np.float32)
    found[:] = other
    if len(keys):
        # Searching in ascending order keeps to memory just read.
        order = np.argsort(wanted)
        at = np.minimum(np.searchsorted(keys, wanted[order]), len(keys) - 1)
        known = keys[at] == wanted[order]
        found[order[known]] = values[at[known]]
    return found


def _words(text: bytes | None) -> np.ndarray:
    return word_hashes(b". " + (text or b"").translate(WORD_BYTES))


def ratios(texts: list[bytes | None], model: Model) -> Iterator[np.ndarray]:
    """Toxic against ordinary log-likelihood per word, for each text: of the text and of its most toxic passages."""
    split = [_words(t) for t in texts]
    words, ends = np.concatenate(split), np.cumsum([len(w) for w in split])
    known = _find(model.words, model.chances, words, [1, 1, 0, 0])
    chances = known[:, :2].copy()
    gained = _find(model.pairs, model.shares, _pair(words[:-1], words[1:]), 0) * known[:-1, 2:]
    gained[ends[:-1] - 1] = 0  # the last word of a text and the start of the next
    chances[1:] += gained
    each = np.log(chances[:, 1] / chances[:, 0])
    for end, text in zip(ends, split):
        sums = np.zeros(len(text) + 1)
        np.cumsum(each[end - len(text) : end], dtype=float, out=sums[1:])
        best = []
        for length in PASSAGES:
            size = min(length or len(text), len(text))
            best.append((sums[size:] - sums[:-size]).max() / (length or size))
        yield np.array(best)


def _entries(rows: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``train``: which are single words, their keys, and their values (shares in half precision)."""
    column = lambda name: np.asarray(rows[name].fill_null(0))
    alone = np.asarray(rows["before"].is_null())
    before, word = column("before").view(np.uint64), column("word").view(np.uint64)
    values = np.stack([column(c) for c in VALUES], axis=1)
    values[~alone] = values[~alone].astype(np.float16)
    return alone, np.where(alone, word, _pair(before, word)), values


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's share of the model, in slices by the upper bits of the keys, sorted and compressed."""
    batches = list(batches)
    if not batches:
        return
    alone, keys, values = _entries(pa.Table.from_batches(batches))
    order = np.argsort(keys)
    edges = np.searchsorted(keys[order] >> np.uint64(60), np.arange(SLICES + 1))
    for n in range(SLICES):
        own = order[edges[n] : edges[n + 1]]
        words, pairs = own[alone[own]], own[~alone[own]]
        upper, lower = (keys[pairs] >> np.uint64(48)).astype(np.uint16), keys[pairs].astype(np.uint32)
        shares = values[pairs, :2].astype(np.float16)
        packed = (keys[words].tobytes(), values[words].tobytes(), zlib.compress(upper, 1), lower.tobytes(), zlib.compress(shares, 1))
        yield pa.record_batch([pa.array([n], pa.int32()), *(pa.array([p], pa.binary()) for p in packed)], ["slice", *PACKED])


def packed(model: DataFrame) -> Packed:
    """The whole model, packed by tasks: about 5 bytes per pair and 24 per word."""
    return Packed(model.mapInArrow(_pack, "slice int, " + ", ".join(f"{c} binary" for c in PACKED)).toArrow())


def unpacked(parts: pa.Table) -> Model:
    """The model in arrays made once and filled slice by slice, so that a task never holds it twice."""
    length = lambda name, size: pc.sum(pc.binary_length(parts[name])).as_py() // size if len(parts) else 0
    words, pairs = length("words", 8), length("lower", 4)
    out = Model(
        np.empty(words, np.uint64), np.empty((words, len(VALUES)), np.float32), np.empty(pairs, np.uint64), np.empty((pairs, 2), np.float16)
    )
    word = pair = 0
    for n in range(SLICES):
        own = parts.filter(np.asarray(parts["slice"]) == n)
        joined = lambda name, kind, inflate=bytes: np.frombuffer(b"".join(inflate(b.as_py()) for b in own[name]), kind)
        keys = joined("words", np.uint64)
        order, to = np.argsort(keys), slice(word, word + len(keys))
        out.words[to], out.chances[to] = keys[order], joined("chances", np.float32).reshape(-1, len(VALUES))[order]
        word = to.stop
        keys = joined("upper", np.uint16, zlib.decompress).astype(np.uint64) << np.uint64(48) | joined("lower", np.uint32)
        order, to = np.argsort(keys), slice(pair, pair + len(keys))
        out.pairs[to], out.shares[to] = keys[order], joined("shares", np.float16, zlib.decompress).reshape(-1, 2)[order]
        pair = to.stop
    return out


def _with_ratios(rows: pa.RecordBatch | pa.Table, texts: list[bytes | None], model: Model, keep: tuple[str, ...]) -> list:
    found, at = [], 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and size < GROUP_BYTES:
            size += len(texts[end] or b"")
            end += 1
        found.extend(ratios(texts[at:end], model))
        at = end
    return [*(rows[c] for c in keep), pa.array(found, pa.list_(pa.float64()))]


def _held(model: DataFrame) -> Broadcast | None:
    """The model for every task, unless it is too large."""
    return model.sparkSession.sparkContext.broadcast(packed(model)) if model.count() <= HELD_ENTRIES else None


def _measured(docs: DataFrame, model: DataFrame, held: Broadcast | None, *keep: str) -> DataFrame:
    """The ``keep`` columns of ``docs`` and an array column of ratios."""
    schema = docs.select(*keep).withColumn("ratios", F.lit(None).cast("array<double>")).schema
    if held is None:
        return _measured_in_blocks(docs, model, keep, schema)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            yield pa.RecordBatch.from_arrays(_with_ratios(batch, text_rows(batch), held.value, keep), [*keep, "ratios"])

    return docs.select(*keep, "text").mapInArrow(measure, schema)


def _measured_in_blocks(docs: DataFrame, model: DataFrame, keep: tuple[str, ...], schema) -> DataFrame:
    """The same with a model too large for one task: each block of texts asks the model's parts for its own entries."""
    blocks = (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    parts = max(model.count() // PART_ENTRIES, blocks // 4) + 1
    texts = stored(docs.select(*keep, "text", F.floor(F.rand() * blocks).alias("block")), "blocks")

    def ask(block: pa.Table) -> pa.Table:
        # All texts at once: the pairs from one text to the next are asked for in vain.
        texts = [t.translate(WORD_BYTES) for t in block["text"].cast(pa.binary()).to_pylist() if t]
        words = word_hashes(b". " + b" . ".join(texts))
        keys = np.unique(np.append(words, _pair(words[:-1], words[1:])))
        part = keys.view(np.int64) % parts
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(parts + 1))
        some = np.flatnonzero(np.diff(edges))
        wanted = [keys[order[edges[p] : edges[p + 1]]].tobytes() for p in some]
        own = [block["block"][0].as_py()] * len(some)
        return pa.table({"part": pa.array(some, pa.int64()), "block": pa.array(own, pa.int64()), "keys": pa.array(wanted, pa.binary())})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, keys, values = _entries(batch)
            part = keys.view(np.int64) % parts
            yield pa.record_batch([pa.array(part), pa.array(keys.view(np.int64)), *map(pa.array, values.T.copy())], ["part", "key", *VALUES])

    def answer(wanted: pa.Table, part: pa.Table) -> pa.Table:
        own, values = part["key"].to_numpy().view(np.uint64), np.stack([part[c].to_numpy() for c in VALUES], axis=1)
        order, out = np.argsort(own), []
        own, values = own[order], values[order]
        for block, keys in zip(wanted["block"].to_pylist(), wanted["keys"].to_pylist()):
            # Both lists ascend: a block costs what it asks for, not another pass over the part.
            keys = np.frombuffer(keys, np.uint64)
            at = np.minimum(np.searchsorted(own, keys), len(own) - 1)
            known = np.flatnonzero(own[at] == keys) if len(own) else at[:0]
            out.append((block, keys[known].tobytes(), values[at[known]].tobytes()))
        block, keys, found = zip(*out) if out else ([], [], [])
        return pa.table({"block": pa.array(block, pa.int64()), "keys": pa.array(keys, pa.binary()), "found": pa.array(found, pa.binary())})

    def measure(block: pa.Table, found: pa.Table) -> pa.Table:
        keys, values = (np.frombuffer(b"".join(found[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("found", np.float32)))
        order = np.argsort(keys)
        keys, values = keys[order], values.reshape(-1, len(VALUES))[order]
        own = Model(keys, values, keys, values[:, :2])
        return pa.table(_with_ratios(block, block["text"].cast(pa.binary()).to_pylist(), own, keep), [*keep, "ratios"])

    dealt = model.mapInArrow(deal, "part long, key long, " + ", ".join(f"{c} float" for c in VALUES))
    wanted = texts.groupBy("block").applyInArrow(ask, "part long, block long, keys binary")
    found = wanted.groupBy("part").cogroup(dealt.groupBy("part")).applyInArrow(answer, "block long, keys binary, found binary")
    return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(measure, schema)


def calibrate(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a lightly regularised logistic regression (last: intercept)."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
        step = np.linalg.solve(curvature, x.T @ (y - p) - 0.1 * weights)
        weights += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, score): the probability that a document is toxic, learned from (doc_id, text, label) rows."""
    labelled = labelled.filter("label in (0, 1)")
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(max(5, labelled.count() // CALIBRATION_ROWS + 1))) == 0
    model = train(labelled.filter(~aside))
    held = _held(model)
    rows = _measured(labelled.filter(aside), model, held, "label").toArrow()
    x, y = rows["ratios"].combine_chunks().flatten().to_numpy().reshape(-1, len(PASSAGES)), rows["label"].to_numpy()
    weights = calibrate(x, y)
    if len(np.unique(y)) < 2:
        weights = np.append(np.zeros(len(PASSAGES)), 30.0 if len(y) and y[0] == 1 else -30.0)
    terms = F.aggregate(
        F.zip_with("ratios", F.array(*map(F.lit, weights[:-1].tolist())), lambda a, b: a * b), F.lit(float(weights[-1])), lambda a, b: a + b
    )
    return _measured(docs, model, held, "doc_id").select("doc_id", (1 / (1 + F.exp(-terms))).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out part."""
    docs = documents_of(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out("doc_id", 4, 2))
    labels = labels.select("doc_id", F.col("toxic").alias("label")).filter("label in (0, 1)").distinct()
    found = score_toxicity(docs, docs.select("doc_id", "text").join(_small(labels), "doc_id"))
    return found.select(
        "doc_id", held_out("doc_id", 4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
