"""Byte-level BPE encoding and decoding with the ranks of a ``.tiktoken`` file.

A text is cut into words by the tokenizer's pattern, and each distinct word is
encoded by folding ranked merges over its bytes: every step joins the leftmost
pair of the lowest rank, found in a literal map from pairs to ranks, until no
pair has a rank.  Spark's higher-order functions do the folding.

Words are encoded once where they are frequent: a bounded number of words, the
most frequent of the corpus, goes to every task with its ids.  The other words
are encoded once per block of documents, in the stage that reads the texts, so
no text is ever shuffled and a corpus of any size needs the same memory.

A null text counts as empty and has no ids.  Only ``doc_id`` and ``text`` are
read; other columns are ignored.  Repeated rows are encoded each.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.llm.texts import documents_of
from carevault.plans.workspace import stored

#: How the vocabulary's texts were cut into words; ``\s``, ``\p{L}`` and ``\p{N}`` by Unicode.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Most words that every task holds with their ids, about 40 bytes each.
COMMON_WORDS = 1 << 20
#: Documents of a block, whose rarer words are encoded once.
BLOCK_ROWS = 2048
#: Bits of a token id, and the lists that pairs are dealt to, as Spark searches a map from its start.
ID_BITS, LISTS = 20, 1 << 16


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """Literal lists of maps: each pair of tokens that joins to a token, with that token."""
    lists: list[dict[int, int]] = [{} for _ in range(LISTS)]
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                lists[(left * 31 + right) % LISTS][left << ID_BITS | right] = rank
    return F.from_json(F.lit(json.dumps(lists)), "array<map<string,bigint>>").cast("array<map<bigint,bigint>>")


def encoded_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """Array of id arrays for an array of words (binary).

    While folding, a token is held with the rank of its pair with the next one
    in the upper bits, so the least value is the next merge.
    """
    size, no_pair = F.lit(1 << ID_BITS), F.lit(1 << 2 * ID_BITS)
    byte_ids = F.split(F.lit(" ".join(str(ranks[bytes([b])]) for b in range(256))), " ").cast("array<bigint>")
    token = lambda held: held.bitwiseAND((1 << ID_BITS) - 1)

    def encode(word: Column, merges: Column) -> Column:
        def hold(left: Column, right: Column) -> Column:
            rank = F.element_at(F.get(merges, ((left * 31 + right) % LISTS).cast("int")), left * size + right)
            return F.coalesce(rank * size, no_pair) + left

        def merge(held: Column, _: Column) -> Column:
            def join(least: Column, at: Column) -> Column:
                new = F.shiftright(least, ID_BITS)
                changed = F.transform(
                    held,
                    lambda x, i: F.when(i == at - 1, hold(new, token(F.get(held, i + 2))))
                    .when(i == at - 2, hold(token(x), new))
                    .otherwise(x),
                )
                return F.filter(changed, lambda _, i: i != at)

            return _bound(
                F.array_min(held),
                lambda least: F.when(least >= no_pair, held).otherwise(
                    _bound(F.array_position(held, least).cast("int"), lambda at: join(least, at))
                ),
            )

        places = F.sequence(F.lit(1), F.length(word))
        single = F.transform(places, lambda i: F.get(byte_ids, F.conv(F.hex(F.substring(word, i, F.lit(1))), 16, 10).cast("int")))
        start = _bound(single, lambda ids: F.transform(ids, lambda x, i: hold(x, F.get(ids, i + 1))))
        return F.transform(F.aggregate(places, start, merge), lambda held: token(held).cast("int"))

    return _bound(_rank_map(ranks), lambda merges: F.transform(words, lambda word: encode(word, merges)))


def _ranges(kind: str) -> str:
    """The characters of a Unicode class as the tokenizer library knows them, as ranges of a pattern."""
    import tiktoken

    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    by_byte = tiktoken.Encoding("bytes", pat_str=kind, mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
    found = np.array([ord(c) for c in bytes(by_byte.encode_ordinary(everything)).decode()])
    breaks = np.flatnonzero(np.diff(found) > 1)
    return "".join(f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in zip(found[[0, *(breaks + 1)]], found[[*breaks, -1]]))


def split_words(text: Column) -> Column:
    """The words of a text.

    A text with characters that the JVM's Unicode tables lack is split with
    the classes spelled out.
    """
    spelled = SPLIT.replace(r"[^\s\p{L}\p{N}]", rf"[^\s{_ranges(r'\p{L}')}{_ranges(r'\p{N}')}]")
    spelled = spelled.replace(r"\p{L}", f"[{_ranges(r'\p{L}')}]").replace(r"\p{N}", f"[{_ranges(r'\p{N}')}]")
    words = lambda pattern: F.regexp_extract_all(text, F.lit("(?U)" + pattern), F.lit(0))
    return F.when(text.rlike(r"\p{Cn}"), words(spelled)).otherwise(words(SPLIT))


def common_words(docs: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """The words seen at least 2^n times, n being the least number that leaves no more than ``most`` words."""
    words = docs.select(F.explode(split_words(F.col("text"))).alias("word"))
    counted = stored(words.groupBy("word").agg(F.floor(F.log2(F.count(F.lit(1)))).alias("n")), "words")
    least = total = 0
    for n, size in sorted(counted.groupBy("n").count().collect(), reverse=True):  # one row per power of two
        total += size
        if total > most:
            least = n + 1
            break
    return counted.filter(F.col("n") >= least).select("word")


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], most: int = COMMON_WORDS) -> DataFrame:
    """(doc_id, ids, decoded): the ids of each text, and the bytes that they decode to."""
    spark = docs.sparkSession
    binary = F.array(F.col("word").cast("binary"))
    known = common_words(docs, most).select("word", F.get(encoded_words(binary, ranks), F.lit(0)).alias("ids")).toArrow()
    known_words, known_ids = (spark.sparkContext.broadcast(pa.concat_arrays(known[c].chunks) if known.num_rows else pa.array([], known[c].type)) for c in ("word", "ids"))
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        pieces[rank] = piece

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per block: its documents, their words by number, and the words that are not common."""
        common = pc.SetLookupOptions(known_words.value)
        for batch in batches:
            for block in (batch.slice(n, BLOCK_ROWS) for n in range(0, batch.num_rows, BLOCK_ROWS)):
                coded = block["words"].flatten().dictionary_encode()
                at = pc.index_in(coded.dictionary, options=common)
                own = coded.dictionary.filter(at.is_null()).cast(pa.binary())
                row = [block["doc_id"], pc.list_value_length(block["words"]), coded.indices, at, own]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in row]
                yield pa.record_batch(lists, ["doc_id", "sizes", "words", "common", "own"])
            pa.default_memory_pool().release_unused()

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = pa.array(pieces, pa.binary())
        for batch in batches:
            for n in range(batch.num_rows):
                doc_id, sizes, words, at, own = (batch[c][n].values for c in ("doc_id", "sizes", "words", "common", "own"))
                rare = at.is_null().to_numpy(zero_copy_only=False)
                place = np.where(rare, len(at) - rare.sum() + np.cumsum(rare) - 1, np.cumsum(~rare) - 1)
                each = pa.concat_arrays([known_ids.value.take(at.drop_null()), own]).take(pa.array(place[words.to_numpy()]))
                ends = each.offsets.to_numpy()[np.concatenate([[0], np.cumsum(sizes.to_numpy())])]
                joined = texts.take(each.values)
                starts = np.frombuffer(joined.buffers()[1], np.int32)[ends]
                decoded = pa.Array.from_buffers(pa.binary(), len(doc_id), [None, pa.py_buffer(starts.tobytes()), joined.buffers()[2]])
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), each.values)
                yield pa.record_batch([doc_id, ids, decoded], ["doc_id", "ids", "decoded"])
            pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    blocks = texts.select("doc_id", split_words(F.col("text")).alias("words")).mapInArrow(
        gather, "doc_id array<long>, sizes array<int>, words array<int>, common array<int>, own array<binary>"
    )
    return blocks.withColumn("own", encoded_words(F.col("own"), ranks)).mapInArrow(
        expand, "doc_id long, ids array<int>, decoded binary"
    )


def document_byte_pairs(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text that they decode to."""
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode_texts(documents_of(spark, folder), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
