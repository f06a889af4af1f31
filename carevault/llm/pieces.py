"""SentencePiece encoding and decoding with a streaming Viterbi search.

Text is covered by vocabulary pieces so that their log-probabilities sum to the
most.  The search keeps best scores for a window as long as the longest piece
and commits ids as soon as the back-pointers of all surviving paths meet at one
boundary, so memory does not grow with the text.  No piece spans the start of a
word, so paths always meet there, and the ids of a word can be remembered.

The vocabulary's scores only rank pieces; a piece's probability is taken as
falling with its rank.  Characters without a piece become byte pieces, so
decoding gives back every text exactly.  A null text has no ids and decodes to
null.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from math import log
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from carevault.llm.texts import documents_of, few_rows, unused

SPACE = "▁"
#: Log-probability of a byte piece.
BYTE_SCORE = -25.0
UNREACHED = float("-inf")
#: Words that a task remembers with their ids before it forgets those not met since the last time, and the longest such word.
REMEMBERED, LONGEST_REMEMBERED = 1 << 17, 64


class Vocabulary(NamedTuple):
    scores: dict[str, tuple[int, float]]  # piece: id and log-probability
    bytes: list[int]  # ids of the 256 byte pieces
    texts: list[bytes]  # per id, the text it stands for
    tree: dict[str, tuple[float, dict]]  # pieces by character: log-probability if one ends here, what may follow
    longest: int


def load_vocabulary(path: str) -> Vocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores, of_byte, texts = {}, [0] * 256, []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            of_byte[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or SPACE in piece.lstrip(SPACE):
            texts.append(b"")
        else:
            scores[piece] = (i, -log(10 + abs(model.get_score(i))))
            texts.append(piece.replace(SPACE, " ").encode())
    return Vocabulary(scores, of_byte, texts, _tree(scores), max(map(len, scores)))


def _tree(scores: dict[str, tuple[int, float]]) -> dict[str, tuple[float, dict]]:
    tree: dict[str, tuple[float, dict]] = {}
    for piece in sorted(scores):  # beginnings come before what continues them
        following = tree
        for character in piece[:-1]:
            following = following.setdefault(character, (UNREACHED, {}))[1]
        following[piece[-1]] = (scores[piece][1], {})
    return tree


def search(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """The ids of the best path through ``text``, as soon as they are certain."""
    size, longest = len(text), vocabulary.longest
    base = done = 0  # the last certain boundary; starts handled so far
    best, back = [0.0], [0]  # per boundary from ``base`` on: score, start of the last piece
    while done < size:
        stop = min(size, done + longest)
        more = min(size, stop + longest) - base + 1 - len(best)
        best += [UNREACHED] * more
        back += [0] * more
        for start in range(done, stop):
            end = start - base
            here, after, following = best[end], end + 1, vocabulary.tree
            for character in text[start : start + longest]:
                step = following.get(character)
                if step is None:
                    break
                end += 1
                score, following = step
                if here + score > best[end]:
                    best[end], back[end] = here + score, start
            if best[after] < here + BYTE_SCORE:
                only = here + BYTE_SCORE * len(text[start].encode())
                if best[after] < only:
                    best[after], back[after] = only, start
        # Every path to come passes one of the boundaries from here on.
        alive = {n for n in range(stop, base + len(best)) if best[n - base] > UNREACHED} if stop < size else {size}
        while len(alive) > 1:
            last = max(alive)
            alive.remove(last)
            alive.add(back[last - base])
        meeting = at = alive.pop()
        path = []
        while at > base:
            path.append(text[back[at - base] : at])
            at = back[at - base]
        for piece in reversed(path):
            known = vocabulary.scores.get(piece)
            if known:
                yield known[0]
            else:
                yield from (vocabulary.bytes[b] for b in piece.encode())
        best, back = best[meeting - base :], back[meeting - base :]
        base, done = meeting, stop


class Encoder:
    """Encodes texts, remembering the ids of short words."""

    _WORDS = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._known: dict[str, tuple[int, ...]] = {}
        self._older: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        known = self._known
        # The mark that stands for a space is itself written as bytes.
        for n, part in enumerate((" " + text).split(SPACE)):
            if n:
                ids += [self._vocabulary.bytes[b] for b in SPACE.encode()]
            for word in self._WORDS.findall(part.replace(" ", SPACE)):
                found = known.get(word)
                if found is None:
                    found = self._older.get(word) or tuple(search(word, self._vocabulary))
                    if len(word) <= LONGEST_REMEMBERED:
                        if len(known) >= REMEMBERED:
                            self._older, self._known = known, {}
                            known = self._known
                        known[word] = found
                ids += found
        return ids


def decode(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text that was encoded."""
    return b"".join([vocabulary.texts[i] for i in ids])[1:].decode()


def encode_and_decode(docs: DataFrame, model_file: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the ids of each text and the text decoded from them."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(model_file))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        encoder = Encoder(vocabulary)
        for rows in few_rows(batches):
            found = [None if t is None else encoder.encode(t) for t in rows["text"].to_pylist()]
            back = [None if x is None else decode(x, vocabulary) for x in found]
            columns = [*rows.columns, pa.array(found, pa.list_(pa.int32())), pa.array(back, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*rows.schema.names, ids, decoded])

    schema = StructType([*docs.schema, StructField(ids, ArrayType(IntegerType())), StructField(decoded, StringType())])
    return docs.mapInArrow(convert, schema)


def model_path(tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized_corpus(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with piece ids (``ids``, ``n_ids``), its text being what the ids decode to."""
    decoded, ids, n_ids = unused(docs, "decoded"), unused(docs, "ids"), unused(docs, "n_ids")
    out = encode_and_decode(docs, model_file, ids, decoded)
    columns = [F.col(decoded).alias("text") if c == "text" else F.col(c) for c in docs.columns]
    return out.select(*columns, ids, F.coalesce(F.size(ids), F.lit(0)).alias(n_ids))


def document_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, n_ids, ids, same): the ids of every document, and whether they decode to its text."""
    docs = documents_of(spark, folder).select("doc_id", "text")
    out = encode_and_decode(docs, model_path(tokenizers))
    n_ids = F.when(F.col("ids").isNull(), 0).otherwise(F.size("ids")).cast("long")
    return out.select("doc_id", n_ids.alias("n_ids"), "ids", F.col("text").eqNullSafe(F.col("decoded")).alias("same"))
