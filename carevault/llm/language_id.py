"""Language identification by words, also inside mixed-language texts.

A model holds letter-trigram log-probabilities per language (hashed into a
fixed number of buckets) and the scripts each language is written in.  To label
a text, the script of a word narrows its candidate languages, each candidate
scores the word, and a Viterbi pass with a penalty for switching language
labels the words, so short foreign phrases do not flip single words.

Languages are learned from rows with a text and a language.  A text that is
null or has no letter is ``und`` with score 0; so is every text when there is
nothing to learn from.  Ties go to the language first in alphabetical order.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.llm.texts import documents_of, held_out, record_batches, unused

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Log-probability given up to change language between two words.
SWITCH = 8.0
#: Share of a language's letters from which a script counts as one of its own.
SCRIPT_SHARE = 0.01
#: Documents whose main language covers less than this share of their letters are rejected.
MIN_SHARE = 0.3
#: Code point ranges of scripts, as (first, last); letters outside them are script 0.
SCRIPTS = [
    (0x0041, 0x024F),  # Latin
    (0x0370, 0x03FF),  # Greek
    (0x0400, 0x052F),  # Cyrillic
    (0x0530, 0x058F),  # Armenian
    (0x0590, 0x05FF),  # Hebrew
    (0x0600, 0x077F),  # Arabic
    (0x0900, 0x097F),  # Devanagari
    (0x0980, 0x09FF),  # Bengali
    (0x0B80, 0x0BFF),  # Tamil
    (0x0E00, 0x0E7F),  # Thai
    (0x10A0, 0x10FF),  # Georgian
    (0x1E00, 0x1EFF),  # Latin, with further marks
    (0x3040, 0x30FF),  # Japanese kana
    (0x3400, 0x9FFF),  # Han
    (0xAC00, 0xD7AF),  # Hangul
]
#: All letters are in the first four planes of code points.
_PLANES = 0x40000
#: Characters handled at a time; longer texts are cut between words where they can be.
_PIECE = 1 << 19


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # language x bucket, log-probabilities
    scripts: np.ndarray  # language x script, whether the language uses it


class Words(NamedTuple):
    buckets: np.ndarray  # per letter
    starts: np.ndarray  # first letter of each word
    letters: np.ndarray  # number of letters per word
    script: np.ndarray  # per word
    text: np.ndarray  # which text each word is in


@lru_cache(None)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case form if it is a letter, else 0; its script."""
    lower = np.zeros(_PLANES, np.uint64)
    for c in range(_PLANES):
        if chr(c).isalpha():
            lower[c] = ord(chr(c).lower()[0])
    script = np.zeros(_PLANES, np.int64)
    for n, (first, last) in enumerate(SCRIPTS, 1):
        script[first : last + 1] = n
    return lower, script


def words_of(texts: list[str]) -> Words:
    """Letter trigrams and words of several texts."""
    lower, script = _characters()
    points = np.frombuffer("\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32)
    points = np.where(points < _PLANES, points, 0)
    x = lower[points]
    at = np.flatnonzero(x)
    if not len(at):
        return Words(*(np.zeros(0, np.int64) for _ in range(5)))
    h = x[at - 1] * np.uint64(0x9E3779B97F4A7C15) + x[at] * np.uint64(0xC2B2AE3D27D4EB4F) + x[at + 1] * np.uint64(0x165667B19E3779F9)
    starts = np.flatnonzero(np.diff(at, prepend=-1) != 1)
    ends = np.cumsum([len(t) + 1 for t in texts])
    return Words(
        (h >> np.uint64(48)).astype(np.int64), starts, np.diff(starts, append=len(at)),
        script[points[at[starts]]], np.searchsorted(ends, at[starts] - 1, "right"),
    )


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in groups of bounded size, with their positions; long ones in several pieces."""
    places, group, held = [], [], 0
    for place, text in enumerate(texts):
        at = 0
        while at < len(text or ""):
            end = at + _PIECE
            if end < len(text):
                end = text.rfind(" ", at, end) + 1 or end
            part, at = text[at:end], end
            if group and held + len(part) > _PIECE:
                yield places, group
                places, group, held = [], [], 0
            places.append(place)
            group.append(part)
            held += len(part)
    if group:
        yield places, group


def train(labelled: DataFrame) -> Model:
    """A model from (text, lang) rows; null texts and languages are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
        for batch in batches:
            texts, languages = batch["text"].to_pylist(), batch["lang"].to_pylist()
            for language in set(languages):
                own = [t for t, x in zip(texts, languages) if x == language]
                for _, group in _pieces(own):
                    words = words_of(group)
                    totals[language][:BUCKETS] += np.bincount(words.buckets, minlength=BUCKETS)
                    totals[language][BUCKETS:] += np.bincount(words.script, words.letters, len(SCRIPTS) + 1).astype(np.int64)
        schema = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])
        yield from record_batches(
            ((lang, int(b), int(n[b])) for lang, n in totals.items() for b in np.flatnonzero(n)), schema
        )

    rows = labelled.select("text", "lang").filter("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1))
    row = np.searchsorted(languages, counts["lang"].to_pylist()) if languages else []
    table[row, counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    trigrams, scripts = table[:, :BUCKETS] + 0.5, table[:, BUCKETS:]
    scores = np.log(trigrams / trigrams.sum(axis=1, keepdims=True))
    return Model(languages, scores.astype(np.float32), scripts > SCRIPT_SHARE * scripts.sum(axis=1, keepdims=True))


def label_words(words: Words, model: Model, switch: float = SWITCH) -> np.ndarray:
    """The language (index) of each word: the best path through each text, all texts side by side."""
    scores = np.add.reduceat(model.scores[:, words.buckets], words.starts, axis=1).T
    fits = model.scripts.T[words.script]
    scores = np.where(fits | ~fits.any(axis=1, keepdims=True), scores, scores.min() - 1e3)
    order, first, length = np.unique(words.text, return_index=True, return_counts=True)
    longest = np.argsort(-length, kind="stable")
    first, length = first[longest], length[longest]
    active = np.searchsorted(-length, -np.arange(length[0]), "left")  # texts with more than t words
    from_other = np.zeros(scores.shape, bool)
    best_before = np.zeros(len(scores), np.int64)
    total = scores[first].astype(np.float64)
    for t in range(1, length[0]):
        n = active[t]
        here, before = first[:n] + t, total[:n]
        best = before.argmax(axis=1)
        change = before[np.arange(n), best][:, None] - switch
        best_before[here] = best
        from_other[here] = change > before
        total[:n] = np.maximum(before, change) + scores[here]
    labels = np.zeros(len(scores), np.int64)
    now = total.argmax(axis=1)
    for t in range(length[0] - 1, -1, -1):
        n = active[t]
        here = first[:n] + t
        labels[here] = now[:n]
        now[:n] = np.where(from_other[here, now[:n]], best_before[here], now[:n])
    return labels


def predict(texts: list[str | None], model: Model) -> tuple[list[str], list[float]]:
    """Per text: the language of most letters, and their share."""
    letters = np.zeros((len(texts), max(1, len(model.languages))))
    for places, group in _pieces(texts) if model.languages else ():
        words = words_of(group)
        if len(words.starts):
            np.add.at(letters, (np.asarray(places)[words.text], label_words(words, model)), words.letters)
    total = letters.sum(axis=1)
    best = letters.argmax(axis=1)
    share = letters.max(axis=1) / np.maximum(total, 1)
    return [model.languages[b] if n else UNKNOWN for b, n in zip(best, total)], share.tolist()


def identify(docs: DataFrame, model: Model, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and the share of letters in it."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = predict(batch["text"].to_pylist(), shared.value)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(shares, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, language, score])

    schema = docs.withColumns({language: F.lit("").cast("string"), score: F.lit(0.0)}).schema
    return docs.mapInArrow(label, schema)


def _train_on(docs: DataFrame) -> Model:
    return train(docs.filter(~held_out("doc_id", 4, 2)))


def keep_identified(docs: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """``docs`` without rows that have no letters or no main language.

    Without any language to learn from, only rows without letters go.
    """
    model = _train_on(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    language, score = unused(docs, "lang_pred"), unused(docs, "score")
    found = identify(docs, model, language, score)
    return found.filter((F.col(language) != UNKNOWN) & (F.col(score) >= min_share)).select(*docs.columns)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs = documents_of(spark, folder)
    found = identify(docs.select("doc_id", "text"), _train_on(docs))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score")
