"""Exact, near and passage deduplication against brute force."""

import hashlib
import re

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from carevault.llm import exact_dedup, near_dedup, substring_dedup
from carevault.llm.suffixes import sorted_suffixes, suffix_array


def _rows(docs):
    return [(r.doc_id, r.text) for r in docs.collect()]


def test_exact_duplicates(docs):
    same = {}
    for doc_id, text in _rows(docs):
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    got = exact_dedup.duplicate_decisions(docs).collect()
    for text, ids in same.items():
        own = [r for r in got if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
        first = min((i for i in ids if i is not None), default=None)
        assert len(own) == len(ids) and {(r.keep_id, r.group_size) for r in own} == {(first, len(ids))}
        assert [r.doc_id for r in own if r.kept] == [first]
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(same)


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80), (3, 40)])
def test_near_duplicates(docs, size, percent):
    sets = []
    for doc_id, text in _rows(docs):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        sets.append((doc_id, {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()))
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    smallest = {x: min((sets[i][0] for i in range(len(sets)) if label[i] == x and sets[i][0] is not None), default=None) for x in label}
    want = [(d, len(s), smallest[x]) for (d, s), x in zip(sets, label)]
    got = near_dedup.near_duplicate_groups(docs, size, percent)
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.select("doc_id", "n_shingles", "component_id").collect())
    left = near_dedup.drop_near_duplicates(docs, size, percent)
    assert left.columns == docs.columns and left.filter("length(trim(text)) > 1").count() == len({x for (_, s), x in zip(sets, label) if s}) - 1


@pytest.mark.parametrize("common", [0, 1000])
def test_repeated_passages(docs, monkeypatch, common):
    monkeypatch.setattr(substring_dedup, "COMMON_BLOCKS", common)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 8192)
    order = lambda d: 1 << 62 if d is None else d
    data = sorted(((d, (t or "").encode()) for d, t in _rows(docs)), key=lambda r: order(r[0]))
    first, want = {}, []
    for d, t in data:
        for i in range(len(t) - 49):
            first.setdefault(t[i : i + 50], order(d))
    for d, t in data:
        gone = {j for i in range(len(t) - 49) if first[t[i : i + 50]] < order(d) for j in range(i, i + 50)}
        want.append((d, len(t), bytes(b for i, b in enumerate(t) if i not in gone)))
    got = [(r.doc_id, r.n_bytes, bytes(r.kept)) for r in substring_dedup.cut_repeats(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("common", [False, True])
def test_block_sends_equal_passages_once(texts, common):
    grams = np.unique(np.concatenate([g for g, *_ in substring_dedup.stretches(np.frombuffer(texts[0].encode(), np.uint8))]))
    shared = pa.table({
        "bucket": [0], "grams": substring_dedup._pack((grams >> np.uint64(32)).astype(np.uint32)),
        "common": substring_dedup._pack(np.full(len(grams), common)),
    })

    def sent(copies):
        text = zstandard.compress(texts[0].encode())
        block = pa.table({"block": [0] * copies, "doc_id": list(range(copies)), "text": [text] * copies})
        out = substring_dedup._send_stretches(1, 1)(block, shared)
        return sum(len(k) for k in substring_dedup._unpack(out["keys"].drop_null(), np.uint64))

    assert sent(50) == sent(1) > 0


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(1)
    for size in range(1, 60):
        data = rng.integers(0, 3, size).astype(np.uint8)
        assert suffix_array(data, size).tolist() == sorted(range(size), key=lambda i: data[i:].tobytes())


def test_only_wanted_suffixes_are_sorted():
    rng = np.random.default_rng(2)
    data = np.tile(rng.integers(0, 2, 40).astype(np.uint8), 5)
    starts = rng.permutation(len(data) - 20)[:90]
    order, new = sorted_suffixes(data, starts, 20)
    found = [data[s : s + 20].tobytes() for s in starts[order]]
    assert found == sorted(data[s : s + 20].tobytes() for s in starts)
    assert new.tolist() == [i == 0 or found[i] != found[i - 1] for i in range(len(found))]


def test_empty_table(docs):
    none = docs.limit(0)
    assert exact_dedup.drop_exact_duplicates(none).count() == 0
    assert near_dedup.drop_near_duplicates(none).count() == 0
    assert substring_dedup.cut_repeats(none).count() == 0
