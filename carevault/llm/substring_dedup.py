"""Removing repeated passages: every byte covered by a string of ``LENGTH`` bytes
that also starts in a document with a smaller id.

The comparison is exact and over all documents.  It uses these steps, each a
grouped Spark job over blocks of bounded size:

1. Every window of ``LENGTH`` bytes is represented by the 16-byte gram in it
   with the smallest hash; equal windows have the same one.  Each block of
   documents sends its distinct gram hashes out, and learns which of them other
   documents have too.  Most text ends here: it shares no gram.
2. For shared grams, the stretch of text whose windows they represent is sent
   to a shard chosen by the gram, so equal windows meet in one shard.  A gram
   found in very many blocks or documents is dealt by window instead.  A block
   sends equal stretches once, for the smallest document id that has them; in
   its other documents they are repeats anyway.  So no shard collects the copies
   of a passage common to most documents.
3. Each shard builds a suffix array over its distinct stretches, of the suffixes
   that begin with a whole window; neighbours with a common prefix of ``LENGTH``
   bytes are equal windows, and the smallest document id among them decides.
4. The covered byte ranges return to their documents, which are cut.

Texts count as UTF-8 bytes, null as empty.  A row without an id comes after all
others; rows with the same id never remove each other's text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carevault.llm.suffixes import sorted_suffixes
from carevault.llm.texts import documents_of, mix, powers, prefix_hashes, text_rows
from carevault.plans.workspace import stored

LENGTH = 50
GRAM = 16
#: Bytes of text in a block of documents, and in a shard's suffix array.
BLOCK_BYTES, ARRAY_BYTES = 8 << 20, 1 << 20
#: A gram found in more blocks or documents than this is dealt by window.
COMMON_BLOCKS, COMMON_DOCS = 1000, 10_000
#: Bytes of a text looked at together.
_PIECE = 1 << 19
_LAST = (1 << 63) - 1
_PLACE = np.uint64((1 << 20) - 1)


def stretches(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Gram hashes, the first and last window that each represents, and a hash of that stretch, piece by piece."""
    for at in range(0, max(0, len(data) - LENGTH + 1), _PIECE):
        part = data[at : at + _PIECE + LENGTH - 1]
        sums = prefix_hashes(part)
        grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers(len(part))[1][: len(part) - GRAM + 1])
        # The place in the low bits makes the leftmost of equal grams the smallest.
        least = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        width, run = LENGTH - GRAM + 1, 1
        while run * 2 <= width:
            least = np.minimum(least[:-run], least[run:])
            run *= 2
        windows = len(part) - LENGTH + 1
        least = np.minimum(least[:windows], least[width - run : width - run + windows])
        place = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], windows) - 1
        whole = mix((sums[last + LENGTH] - sums[first]) * powers(len(part))[1][first])
        yield grams[place[first]], at + first, at + last, whole


def _pack(*arrays: np.ndarray) -> list[bytes]:
    return [zstandard.compress(np.ascontiguousarray(a).tobytes()) for a in arrays]


def _unpack(column, dtype) -> list[np.ndarray]:
    return [np.frombuffer(zstandard.decompress(x), dtype) for x in column.to_pylist()]


def _blocked(docs: DataFrame, blocks: int) -> DataFrame:
    """(block, doc_id, text): compressed texts, dealt to blocks by id."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([zstandard.compress(t or b"") for t in text_rows(batch)], pa.binary())
            yield pa.record_batch([batch["block"], batch["doc_id"], texts], ["block", "doc_id", "text"])

    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block")
    return docs.select(block, F.col("doc_id").cast("long"), "text").mapInArrow(compress, "block long, doc_id long, text binary")


def _rows(block: pa.Table) -> Iterator[tuple[int, int | None, np.ndarray]]:
    """(row number, doc_id, bytes) in an order that does not depend on how rows arrived."""
    rows = sorted(zip(block["doc_id"].to_pylist(), block["text"].to_pylist()), key=lambda r: (_LAST if r[0] is None else r[0], r[1]))
    for n, (doc_id, text) in enumerate(rows):
        yield n, doc_id, np.frombuffer(zstandard.decompress(text), np.uint8)


def _order(doc_id: int | None) -> int:
    return _LAST if doc_id is None else doc_id


def _send_grams(buckets: int):
    """(bucket, block, grams, several): a block's distinct grams, and how many of its documents have each."""

    def send(block: pa.Table) -> pa.Table:
        grams, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for _, doc_id, data in _rows(block):
            found = np.unique(np.concatenate([np.zeros(0, np.uint64), *(g for g, *_ in stretches(data))]))
            grams.append(found)
            owners.append(np.full(len(found), _order(doc_id)))
        grams, owners = np.concatenate(grams), np.concatenate(owners)
        order = np.lexsort((owners, grams))
        grams, owners = grams[order], owners[order]
        first = np.flatnonzero(np.append(True, grams[1:] != grams[:-1])) if len(grams) else np.zeros(0, np.int64)
        last = np.append(first[1:], len(grams)) - 1
        # Rows with the same id count as one document.
        several = np.where(owners[first] != owners[last], last - first + 1, 1).astype(np.uint32) if len(grams) else np.zeros(0, np.uint32)
        grams = grams[first]
        bucket = (grams % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        out = []
        for b in np.flatnonzero(np.diff(edges)).tolist():
            own = order[edges[b] : edges[b + 1]]
            # Half of each hash is enough here: a false match is only looked at more closely.
            out.append((b, block["block"][0].as_py(), *_pack((grams[own] >> np.uint64(32)).astype(np.uint32), several[own])))
        columns = list(zip(*out)) or [[], [], [], []]
        return pa.table({"bucket": pa.array(columns[0], pa.int64()), "block": pa.array(columns[1], pa.int64()),
                         "grams": pa.array(columns[2], pa.binary()), "several": pa.array(columns[3], pa.binary())})

    return send


def _shared_grams(common: int):
    """(block, bucket, grams, common): for each block, those of its grams that several documents have."""

    def share(bucket: pa.Table) -> pa.Table:
        grams, several = _unpack(bucket["grams"], np.uint32), _unpack(bucket["several"], np.uint32)
        every, where, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
        documents = np.bincount(where, np.concatenate(several), len(every))
        shared, often = documents > 1, (count > common) | (documents > COMMON_DOCS)
        out, at = [], 0
        for block, own in zip(bucket["block"].to_pylist(), grams):
            mine = where[at : at + len(own)]
            at += len(own)
            mine = mine[shared[mine]]
            if len(mine):
                out.append((block, bucket["bucket"][0].as_py(), *_pack(every[mine], often[mine])))
        columns = list(zip(*out)) or [[], [], [], []]
        return pa.table({"block": pa.array(columns[0], pa.int64()), "bucket": pa.array(columns[1], pa.int64()),
                         "grams": pa.array(columns[2], pa.binary()), "common": pa.array(columns[3], pa.binary())})

    return share


def _cut_out(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The bytes of several ranges, one after the other."""
    ends = np.cumsum(size)
    return data[np.repeat(start - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


_STRETCH = "shard long, block long, keys binary, digests binary, owners binary, rows binary, starts binary, sizes binary, bytes binary"
_FIELDS = [x.split()[0] for x in _STRETCH.split(", ")]


def _window_hashes(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Hashes of the windows starting at ascending places."""
    out = []
    for at in range(0, len(data), _PIECE):
        sums = prefix_hashes(data[at : at + _PIECE + LENGTH])
        own = places[np.searchsorted(places, at) : np.searchsorted(places, at + _PIECE)] - at
        out.append(mix((sums[own + LENGTH] - sums[own]) * powers(len(sums))[1][own]))
    return np.concatenate(out)


def _leaders(keys: np.ndarray, digests: np.ndarray, size: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each string, the place of the equal one with the smallest owner."""
    order = np.lexsort((owner, size, digests, keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (keys, digests, size)], axis=0)
    leader = np.empty(len(order), np.int64)
    leader[order] = order[new][np.cumsum(new) - 1]
    return leader


def _joined(row: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ascending ranges, with those that touch joined."""
    new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (start[1:] > end[:-1]))[: len(row)])
    return row[new], start[new], end[np.append(new[1:], len(row))[: len(new)] - 1]


def _send_stretches(buckets: int, shards: int):
    """Distinct stretches of text around shared grams, for the shard of each gram.

    A row without keys holds what the block knows by itself: ranges repeated
    within it, and further places of a stretch in the document it was sent for.
    """

    def send(block: pa.Table, shared: pa.Table) -> pa.Table:
        known, common = np.zeros(0, np.uint64), np.zeros(0, bool)
        if shared.num_rows:
            grams = _unpack(shared["grams"], np.uint32)
            bucket = np.repeat(np.array(shared["bucket"].to_pylist(), np.uint64), [len(g) for g in grams])
            known = (np.concatenate(grams).astype(np.uint64) << np.uint64(32)) | bucket
            common = np.concatenate(_unpack(shared["common"], bool))
            order = np.argsort(known)
            known, common = known[order], common[order]
        parts, texts = [], []
        for n, doc_id, data in _rows(block) if len(known) else ():
            texts.append(data)
            for grams, first, last, whole in stretches(data):
                wanted = (grams >> np.uint64(32) << np.uint64(32)) | (grams % np.uint64(buckets))
                at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
                hit = np.flatnonzero(known[at] == wanted)
                if len(hit):
                    owner, row = np.full(len(hit), _order(doc_id)), np.full(len(hit), n, np.int32)
                    parts.append((grams[hit], whole[hit], owner, row, first[hit], last[hit] - first[hit] + LENGTH, common[at[hit]]))
        if not parts:
            return pa.table({f: pa.array([], pa.int64() if i < 2 else pa.binary()) for i, f in enumerate(_FIELDS)})
        keys, digests, owner, row, start, size, often = map(np.concatenate, zip(*parts))
        data = np.concatenate(texts)
        offset = np.cumsum([len(t) for t in texts]) - [len(t) for t in texts]

        leader = _leaders(keys, digests, size, owner)
        again = owner > owner[leader]
        repeats = [_joined(row[again], start[again], (start + size)[again])]
        sent, copies = [], []

        def share(keys, digests, owner, row, start, size, leader):
            own = leader == np.arange(len(leader))
            sent.append([x[own] for x in (keys, digests, owner, row, start, size)])
            other = ~own & (owner == owner[leader])
            copies.append(np.stack([row[other], start[other], row[leader[other]], start[leader[other]]]).astype(np.int64))

        rare = ~often  # equal stretches have the same gram, so they are all rare or all common
        place = np.cumsum(rare) - 1
        share(*(x[rare] for x in (keys, digests, owner, row, start, size)), place[leader[rare]])
        split = often & ~again
        if split.any():  # each of its windows goes its own way
            count = size[split] - LENGTH + 1
            each = np.repeat(start[split] - (np.cumsum(count) - count), count) + np.arange(count.sum())
            owners, rows = np.repeat(owner[split], count), np.repeat(row[split], count)
            hashes, sizes = _window_hashes(data, offset[rows] + each), np.full(len(each), LENGTH)
            leader = _leaders(hashes, hashes, sizes, owners)
            again = owners > owners[leader]
            repeats.append(_joined(rows[again], each[again], each[again] + LENGTH))
            share(hashes, hashes, owners, rows, each, sizes, leader)

        keys, digests, owner, row, start, size = map(np.concatenate, zip(*sent))
        shard = (mix(keys) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((keys, shard))
        edges = np.searchsorted(shard[order], np.arange(shards + 1))
        number = block["block"][0].as_py()
        rows, starts, ends = map(np.concatenate, zip(*repeats))
        inside = _pack(np.concatenate(copies, axis=1), rows.astype(np.int32), starts, ends)
        out = [(number, number, None, None, *inside, None)]
        for s in np.flatnonzero(np.diff(edges)).tolist():
            own = order[edges[s] : edges[s + 1]]
            text = _cut_out(data, offset[row[own]] + start[own], size[own])
            columns = (keys[own], digests[own], owner[own], row[own].astype(np.int32), start[own], size[own].astype(np.uint8))
            out.append((s, number, *_pack(*columns, text)))
        return pa.table({f: pa.array(c, pa.int64() if i < 2 else pa.binary()) for i, (f, c) in enumerate(zip(_FIELDS, zip(*out)))})

    return send


def first_owners(data: np.ndarray, size: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For every window of the joined strings, in text order: the smallest owner of an equal one."""
    windows = size - LENGTH + 1
    string = np.repeat(np.arange(len(size)), windows)
    skipped = np.cumsum(size) - size - (np.cumsum(windows) - windows)
    order, new = sorted_suffixes(data, np.arange(len(string)) + skipped[string], LENGTH)
    first = np.flatnonzero(new)
    out = np.empty(len(string), np.int64)
    out[order] = np.repeat(np.minimum.reduceat(owner[string][order], first), np.diff(first, append=len(order)))
    return out


def _slices(strings: np.ndarray, keys: np.ndarray, size: np.ndarray) -> list[np.ndarray]:
    """Strings (sorted by key) in groups for one suffix array each; a key's strings stay together."""
    before = np.cumsum(size[strings]) - size[strings]
    first = np.flatnonzero(np.append(True, keys[strings][1:] != keys[strings][:-1]))
    group = np.repeat(before[first] // ARRAY_BYTES, np.diff(first, append=len(strings)))
    return np.split(strings, np.flatnonzero(np.diff(group)) + 1)


_RANGES = "block long, rows binary, starts binary, ends binary, origins binary, copies binary"


def _find_repeats(shard: pa.Table) -> pa.Table:
    """For each block, byte ranges whose windows start in a document with a smaller id too.

    ``origins`` are the starts of the stretches that the ranges are in.
    """
    inside = shard.filter(pc.is_null(shard["keys"]))
    out = [
        (b, rows, starts, ends, *_pack(np.full(len(np.frombuffer(zstandard.decompress(starts), np.int64)), -1)), copies)
        for b, copies, rows, starts, ends in zip(*(inside[c].to_pylist() for c in ("block", "owners", "rows", "starts", "sizes")))
    ]
    shard = shard.filter(pc.is_valid(shard["keys"]))
    return _range_table(out + (_compare(shard) if shard.num_rows else []))


def _range_table(out: list[tuple]) -> pa.Table:
    names = [x.split()[0] for x in _RANGES.split(", ")]
    columns = list(zip(*out)) or [[]] * len(names)
    return pa.table({n: pa.array(c, pa.binary() if i else pa.int64()) for i, (n, c) in enumerate(zip(names, columns))})


def _compare(shard: pa.Table) -> list[tuple]:
    """The ranges found by comparing the stretches of all blocks."""
    get = lambda name, dtype: np.concatenate(_unpack(shard[name], dtype))
    keys, digest, owner = get("keys", np.uint64), get("digests", np.uint64), get("owners", np.int64)
    row, start, size, data = get("rows", np.int32), get("starts", np.int64), get("sizes", np.uint8).astype(np.int64), get("bytes", np.uint8)
    counts = [len(k) for k in _unpack(shard["keys"], np.uint64)]
    block = np.repeat(np.array(shard["block"].to_pylist(), np.int64), counts)
    at = np.cumsum(size) - size

    # Equal stretches become one string, owned by the smallest id.
    order = np.lexsort((owner, size, digest, keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([x[order][1:] != x[order][:-1] for x in (keys, digest, size)], axis=0)
    string = np.empty(len(order), np.int64)
    string[order] = np.cumsum(new) - 1
    strings = order[new]
    first = np.concatenate([
        first_owners(_cut_out(data, at[own], size[own]), size[own], owner[own]) for own in _slices(strings, keys, size)
    ])

    windows = size - LENGTH + 1
    stretch = np.repeat(np.arange(len(size)), windows)
    window = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
    base = (np.cumsum(windows[strings]) - windows[strings])[string]
    covered = first[base[stretch] + window] < owner[stretch]
    stretch, window = stretch[covered], window[covered]
    # Windows of one stretch overlap, so their union is one range.
    edge = np.flatnonzero(np.diff(stretch, prepend=-1))
    found = stretch[edge]
    begin = start[found] + window[edge]
    end = start[found] + window[np.append(edge[1:], len(window))[: len(edge)] - 1] + LENGTH
    out, edges = [], np.flatnonzero(np.diff(block[found])) + 1  # a block's stretches lie together
    for own in np.split(np.arange(len(found)), edges) if len(found) else ():
        out.append((int(block[found[own[0]]]), *_pack(row[found[own]], begin[own], end[own], start[found[own]]), None))
    return out


def _cut(block: pa.Table, ranges: pa.Table) -> pa.Table:
    """The rows of a block with their removed spans and remaining bytes."""
    rows, starts, ends, origins = (
        np.concatenate([np.zeros(0, t), *_unpack(ranges[c], t)])
        for c, t in (("rows", np.int32), ("starts", np.int64), ("ends", np.int64), ("origins", np.int64))
    )
    copies = [c.reshape(4, -1) for c in _unpack(ranges["copies"].drop_null(), np.int64)]
    if copies and len(rows):  # what is repeated in a stretch is so at its other places in the document
        row, start, first_row, first_start = np.concatenate(copies, axis=1)
        key = lambda r, s: r.astype(np.int64) << 40 | s
        own = np.flatnonzero(origins >= 0)
        own = own[np.argsort(key(rows[own], origins[own]))]
        sent, wanted = key(rows[own], origins[own]), key(first_row, first_start)
        at = np.searchsorted(sent, wanted)
        hit = np.flatnonzero(np.append(sent, -1)[at] == wanted)
        source, move = own[at[hit]], start[hit] - first_start[hit]
        rows = np.append(rows, row[hit])
        starts, ends = np.append(starts, starts[source] + move), np.append(ends, ends[source] + move)
    order = np.argsort(rows, kind="stable")
    rows, starts, ends = rows[order], starts[order], ends[order]
    out = []
    for n, doc_id, data in _rows(block):
        own = slice(*np.searchsorted(rows, [n, n + 1]))
        depth = np.zeros(len(data) + 1, np.int64)
        np.add.at(depth, starts[own], 1)
        np.add.at(depth, ends[own], -1)
        removed = np.cumsum(depth)[:-1] > 0
        spans = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]]).astype(np.int8)))
        out.append((doc_id, len(data), spans, data[~removed].tobytes()))
    types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
    return pa.table({n: pa.array(c, t) for n, c, t in zip(("doc_id", "n_bytes", "spans", "kept"), zip(*out), types)})


def cut_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): removed (start, end, ...) byte spans, and the remaining bytes."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    buckets = blocks // 4 + 1
    texts = _blocked(docs, blocks)
    sent = texts.groupBy("block").applyInArrow(_send_grams(buckets), "bucket long, block long, grams binary, several binary")
    shared = stored(
        sent.groupBy("bucket").applyInArrow(_shared_grams(COMMON_BLOCKS), "block long, bucket long, grams binary, common binary"), "grams"
    )
    found = texts.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_send_stretches(buckets, blocks), _STRETCH)
    ranges = stored(found.groupBy("shard").applyInArrow(_find_repeats, _RANGES), "ranges")
    return texts.groupBy("block").cogroup(ranges.groupBy("block")).applyInArrow(
        _cut, "doc_id long, n_bytes long, spans array<long>, kept binary"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, removed bytes and spans, and a digest of what remains."""
    cut = cut_repeats(documents_of(spark, folder))
    return cut.select(
        "doc_id", "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
