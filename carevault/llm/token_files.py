"""Token ids in ORC files, for training jobs that read by position.

Documents are encoded, closed with an end id, and written in ascending order of
``doc_id`` (null ids first).  ORC stores the ids with integer run-length
encoding; a row index and a Bloom filter on ``doc_id`` let a reader skip
stripes.  Each row also holds its place: the number of its file's part, and the
ids before it in that part.  A null text is encoded as an empty one.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carevault.llm.texts import documents_of, few_rows
from carevault.plans.workspace import work_folder

END_ID = 2
#: Texts that a worker learns before it lets go of those that it has not met since the last time, and the longest that it keeps.
REMEMBERED, KEPT_LENGTH = 1 << 19, 32
#: Bytes of text that are encoded together, and rows that are passed on together.
SLICE_BYTES, SLICE_ROWS = 16 << 20, 512
#: Pieces that hold one word, between punctuation marks, of letters that need no composing and have one lower-case form.
MARKS = r"!-&(-/:-@\[-`{-~¡«»¿‐-‧"
ONE_WORD = rf"^(?P<before>[{MARKS}]*)(?P<word>[A-Za-zªµºÀ-ÖØ-öø-įı-ɏ]+)(?P<after>['{MARKS}]*)$"
#: The vocabulary spells bytes as letters: printable ones as themselves, the others as U+0100 and following.
BYTE_LETTERS = {b: 256 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
}


class WordEncoder:
    """Encodes texts whose tokens never span white space, remembering the ids of words.

    The result equals the tokenizer's own: it drops white space before it
    splits a text into words, and encodes each word by itself.  A tokenizer
    that keeps upper case, or has a special token with white space, is refused.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        if '"Lowercase"' not in json.dumps(json.loads(definition)["normalizer"]):
            raise ValueError("the tokenizer does not lower-case its text, so its pieces cannot be encoded by themselves")
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        if any(len(t.split()) != 1 for t in self._special):
            raise ValueError("the tokenizer has a special token with white space, so pieces cannot be encoded by themselves")
        self._known: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins and ends in them."""
        split = pc.ascii_split_whitespace(texts)
        pieces = split.values.dictionary_encode()
        distinct = self._encode_pieces(pieces.dictionary)
        ids = distinct.take(pieces.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[split.offsets.to_numpy()]

    def _encode_pieces(self, pieces: pa.StringArray) -> pa.LargeListArray:
        """The ids of each piece: those of the word and of the marks around it, or of the piece as a whole."""
        parts = pc.extract_regex(pieces, ONE_WORD)
        one = parts.is_valid()
        for token in self._special:
            one = pc.and_not(one, pc.match_substring(pieces, token))
        before, word, after = (parts.field(name) for name in ("before", "word", "after"))
        columns = [pc.if_else(one, before, ""), pc.if_else(one, pc.utf8_lower(word), pieces), pc.if_else(one, after, "")]
        texts = pa.concat_arrays(columns).dictionary_encode()
        ids = self._look_up(texts.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids = ids.take(pa.array(texts.indices.to_numpy().reshape(3, -1).T.ravel()))
        return pa.LargeListArray.from_arrays(pa.array(ids.offsets.to_numpy()[::3]), ids.values)

    def _look_up(self, texts: list[str]) -> pa.LargeListArray:
        found = list(map(self._known.get, texts))
        for n, text in enumerate(texts):
            if found[n] is None:
                found[n] = self._earlier.get(text) or self._encode_text(text)
                if len(text) <= KEPT_LENGTH:
                    self._known[text] = found[n]
        if len(self._known) > REMEMBERED:
            self._known, self._earlier = {}, self._known
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))

    def _encode_text(self, text: str) -> bytes:
        if not (text.isalpha() and text.islower() and max(text) < "\u0250"):
            return _packed(self._tokenizer.encode(text, add_special_tokens=False).ids)
        spelled = text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_LETTERS)
        return _packed([t.id for t in self._model.tokenize(spelled)])


def _worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process, which later tasks find again with all that it remembers.

    It is kept in the tokenizer library's module: this package is shipped to
    each task anew, so its own globals do not outlive a task.
    """
    import tokenizers

    kept = vars(tokenizers).setdefault("_word_encoders", {})
    if definition not in kept:
        kept.clear()
        kept[definition] = WordEncoder(definition)
    return kept[definition]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_ID) -> None:
    """Encode ``docs`` (doc_id, text) with a tokenizer definition (JSON text) and write them to ``path``."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, position = _worker_encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in few_rows([batch], max(1, batch.num_rows * SLICE_BYTES // (batch.nbytes + 1))):
                ids, ends = encoder.encode(rows["text"].fill_null(""))
                ids, ends = np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
                for at in range(0, rows.num_rows, SLICE_ROWS):
                    own = ends[at : at + SLICE_ROWS + 1]
                    lists = pa.ListArray.from_arrays(pa.array((own - own[0]).astype(np.int32)), pa.array(ids[own[0] : own[-1]]))
                    columns = [rows["doc_id"][at : at + SLICE_ROWS], pa.array(np.full(len(lists), part, np.int32)), pa.array(position + own[:-1]), lists]
                    yield pa.record_batch(columns, ["doc_id", "part", "position", "ids"])
                position += len(ids)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    encoded = ordered.mapInArrow(encode, "doc_id long, part int, position long, ids array<int>")
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): every document with the number of ids before it in all files."""
    rows = spark.read.schema("doc_id long, part int, position long, ids array<int>").orc(path)
    parts = rows.groupBy("part").agg(F.max(F.col("position") + F.size("ids")).alias("size"))  # one row per file
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    return rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("position")).alias("start"), "ids"
    )


def checksums(tokens: DataFrame) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of rows read from token files."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            ends, values = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(values[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch(
                [batch["doc_id"], batch["start"], pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return tokens.mapInArrow(add, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_rows(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the documents table as token files, and describe each document as read back from them."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = work_folder(spark, "tokens")
    write_token_files(documents_of(spark, folder), definition, path)
    return checksums(read_token_files(spark, path))
