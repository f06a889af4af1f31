"""Removing benchmark text from training documents with a suffix automaton.

Texts are compared as words: runs of ASCII letters (lower-cased), digits and
non-ASCII characters.  A *window* is ``WINDOW`` consecutive words of a
benchmark item; an item with fewer words is one window.  Every document word
inside an occurrence of a window is *hit*.

All items of a block go into one generalised suffix automaton.  Document words
stream through it while it tracks the longest suffix that occurs in any item;
an occurrence of a window shows as a match at least as long.  A benchmark is
read in blocks of ``BLOCK_WORDS`` words, so the automaton that is broadcast
has a fixed size however large the benchmark is; each block is one pass.

Null and empty texts have no words and no hits.  Items without words match
nothing; repeated items count once per ``item_id``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from carevault.llm.texts import WORD_BYTES, documents_of, few_rows, text_rows, unused
from carevault.plans.workspace import stored

WINDOW = 10
#: Words of benchmark text held by one automaton (about 300 bytes of memory each).
BLOCK_WORDS = 100_000
#: A document with a larger share of hit words is removed whole.
MAX_COVERAGE = 0.8

Step = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_NEVER = 1 << 60
LEAKS = StructType([
    StructField("n_words", IntegerType()),
    StructField("spans", ArrayType(IntegerType())),
    StructField("items", ArrayType(StringType())),
])
_ARROW_LEAKS = pa.struct([("n_words", pa.int32()), ("spans", pa.list_(pa.int32())), ("items", pa.list_(pa.string()))])


class SuffixAutomaton:
    """All word sequences that occur in a set of items, and the windows among them."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self._mark_windows(items, window)

    def _state(self, length: int, moves: dict[bytes, int], link: int) -> int:
        self.next.append(moves)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, source: int, word: bytes, target: int) -> int:
        """Part of ``target`` reached from ``source`` by its longest match; made if missing."""
        if self.length[source] + 1 == self.length[target]:
            return target
        part = self._state(self.length[source] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = part
        while source >= 0 and self.next[source].get(word) == target:
            self.next[source][word] = part
            source = self.link[source]
        return part

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return self._split(last, word, known)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word, self.next[last][word])
        return new

    def _mark_windows(self, items: list[tuple[str, list[bytes]]], window: int) -> None:
        """Per state: its windows' lengths and items, and the match length that reveals one."""
        self.windows: dict[int, dict[int, set[str]]] = {}
        for name, words in items:
            size, state = min(window, len(words)), 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if i + 1 >= size:
                    self.windows.setdefault(state, {}).setdefault(size, set()).add(name)
        self.reveal = [_NEVER] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            above = self.reveal[self.link[state]]
            self.reveal[state] = 0 if above < _NEVER else min(self.windows.get(state, {_NEVER: 0}))

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged (first word, end) spans hit by windows, and the items with a window in ``words``."""
        step, link, size, reveal = self.next, self.link, self.length, self.reveal
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words):
            after = step[state].get(word)
            if after is None:
                while after is None and state:
                    state = link[state]
                    after = step[state].get(word)
                    matched = size[state]
                if after is None:
                    matched = 0
                    continue
            state = after
            matched += 1
            if matched >= reveal[state]:
                longest, up, reach = 0, state, matched
                while up > 0 and reveal[up] < _NEVER:
                    for n, names in self.windows.get(up, {}).items():
                        if n <= reach:
                            items |= names
                            longest = max(longest, n)
                    up = link[up]
                    reach = size[up]
                first = at + 1 - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at + 1))
        return spans, items


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """Items as words, in blocks of bounded size; a longer item is cut into overlapping parts."""
    block, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string").alias("item"), "text").toLocalIterator():
        words = words_of((row.text or "").encode())
        for at in range(0, max(1, len(words) - WINDOW + 1), BLOCK_WORDS):
            part = words[at : at + BLOCK_WORDS + WINDOW - 1]
            if held and held + len(part) > BLOCK_WORDS:
                yield block
                block, held = [], 0
            block.append((str(row.item), part))
            held += len(part)
    yield block


def _merged(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for first, end in sorted(a + b):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _scan(automaton, column: str):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton.value
        for batch in few_rows(batches):
            at = batch.schema.get_field_index(column)
            leaks = []
            for text, before in zip(text_rows(batch), batch.column(at).to_pylist()):
                words = words_of(text)
                spans, items = found.matches(words)
                if before:
                    flat = before["spans"]
                    spans = _merged(spans, list(zip(flat[::2], flat[1::2])))
                    items |= set(before["items"])
                leaks.append({"n_words": len(words), "spans": [x for s in spans for x in s], "items": sorted(items)})
            yield batch.set_column(at, batch.schema.field(at), pa.array(leaks, _ARROW_LEAKS))

    return scan


def find_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "leaks", finish: Step = lambda batches: batches) -> DataFrame:
    """``docs`` with a struct column: number of words, hit spans (first word, end, ...), items found.

    ``finish`` changes the finished batches where they were scanned, so that a task needs one Python process only.
    """
    out = docs.withColumn(column, F.lit(None).cast(LEAKS))
    blocks = _blocks(benchmark)
    block = next(blocks)
    while block is not None:
        scan, block = _scan(docs.sparkSession.sparkContext.broadcast(SuffixAutomaton(block)), column), next(blocks, None)
        if block is None:
            return out.mapInArrow(lambda batches: finish(scan(batches)), out.schema)
        # Keep one automaton in memory at a time.
        out = stored(out.mapInArrow(scan, out.schema), "leaks")


def _hit_words(leaks):
    ends = F.filter(leaks["spans"], lambda _, i: i % 2 == 1)
    starts = F.filter(leaks["spans"], lambda _, i: i % 2 == 0)
    total = lambda a: F.aggregate(a, F.lit(0).cast("long"), lambda s, x: s + x)
    return total(ends) - total(starts)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, hit words, and the benchmark items it holds a window of."""
    docs = documents_of(spark, folder).select("doc_id", "text")
    leaks = F.col("leaks")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select(
        "doc_id",
        leaks["n_words"].cast("long").alias("n_words"),
        _hit_words(leaks).alias("n_hit"),
        F.size(leaks["items"]).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", leaks["items"]).cast("binary"), 256).alias("items_sha256"),
        (F.size(leaks["spans"]) > 0).alias("contaminated"),
    )


def cut_spans(text: str, spans: list[int]) -> str:
    """The text without the given (first word, end, ...) spans of words."""
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data.lower())]
    kept, at = [], 0
    for first, end in zip(spans[::2], spans[1::2]):
        kept.append(data[at : places[first][0]])
        at = places[end - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_benchmark_text(docs: DataFrame, benchmark: DataFrame, max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages.

    Hit spans are cut out of the text (and ``n_chars`` follows, where there is
    one); a document with more than ``max_coverage`` of its words hit is removed.
    """
    column = unused(docs, "leaks")
    leaks = F.col(column)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, where = batch.schema.get_field_index("text"), batch.schema.get_field_index(column)
            texts = batch.column(at).to_pylist()
            for i, leak in enumerate(batch.column(where).to_pylist()):
                if leak["spans"]:
                    texts[i] = cut_spans(texts[i], leak["spans"])
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    out = find_leaks(docs, benchmark, column, cut).filter(
        (F.size(leaks["spans"]) == 0) | (_hit_words(leaks) <= max_coverage * leaks["n_words"])
    )
    if "n_chars" in docs.columns:
        changed = F.size(leaks["spans"]) > 0
        out = out.withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.select(*docs.columns)
