"""Byte-pair encoding, phrase mining and centroid clustering against plain Python."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

from carevault.llm import byte_pairs, centroids, phrases


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    import tiktoken

    return tiktoken.Encoding("plain", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})


@pytest.mark.parametrize("most", [byte_pairs.COMMON_WORDS, 20])
def test_ids_equal_the_library_and_decode_to_the_text(docs, ranks, library, most):
    """Also when most words are too rare to be held by every task."""
    texts = collections.Counter((r["doc_id"], r["text"] or "") for r in docs.collect())
    got = collections.Counter((r["doc_id"], tuple(r["ids"]), bytes(r["decoded"])) for r in byte_pairs.encode_texts(docs, ranks, most).collect())
    assert got == collections.Counter({(i, tuple(library.encode_ordinary(t)), t.encode()): n for (i, t), n in texts.items()})


def test_odd_words_are_encoded_as_the_library_does(spark, ranks, library):
    """Runs of one character, characters newer than the JVM's tables, contractions and white space of all kinds."""
    rng = random.Random(5)
    odd = ["a" * 3000, " " * 999 + "x", "they'll we've I'M", "\U00031350\U0001e4d0 x", "　  a\x85b", "\x00\x1c", "ab" * 700, "1२٣"]
    odd += ["".join(rng.choice("ab 'sé漢\n.0́") for _ in range(60)) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    got = {r["doc_id"]: r["ids"] for r in byte_pairs.encode_texts(rows, ranks).collect()}
    assert got == {i: library.encode_ordinary(t) for i, t in enumerate(odd)}


def _phrases(rows, least, most):
    """The same phrases, counted one by one."""
    total, counts = collections.Counter(), collections.defaultdict(collections.Counter)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = collections.Counter()
        for p, a in often.items():
            for q in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                inside[q] = max(inside[q], a)
        rows = []
        for p, a in often.items():
            if 100 * inside[p] < 80 * a:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, n, p.decode(), -a, left, right, total[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def wordy(spark):
    """Texts of few words, so that phrases repeat; with pieces, odd white space, and missing languages and texts."""
    rng = random.Random(11)
    words = ["Red", "fox", "ran", "far", "Über", "\x1dodd", "the", "the"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(rng.randint(0, 60)))) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " .. "), ("en", "the the the the the " * 40)]
    return rows, spark.createDataFrame([(n, t, lang) for n, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string")


@pytest.mark.parametrize("least, most", [(5, 2000), (12, 7)])
def test_phrases_equal_a_plain_count(wordy, least, most):
    rows, docs = wordy
    assert sorted(map(tuple, phrases.collocations(docs, least, most).collect())) == _phrases(rows, least, most)


def test_a_large_prefix_is_divided_without_changing_counts(wordy, monkeypatch):
    rows, docs = wordy
    divided = []
    plain = phrases.grouped
    monkeypatch.setattr(phrases, "grouped", lambda leaves: divided.append(plain(leaves, 8)) or divided[0])
    assert sorted(map(tuple, phrases.collocations(docs, 5).collect())) == _phrases(rows, 5, 2000)
    assert divided[0].select("group").distinct().count() > 4


def test_long_texts_are_hashed_in_parts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "HASH_BYTES", 50)
    rng = random.Random(2)
    text = "".join(rng.choice(["one", "two", "three"]) + rng.choice([" ", " ", "\n"]) for _ in range(900))
    docs = spark.createDataFrame([(1, text, "en")], "doc_id long, text string, lang string")
    assert sorted(map(tuple, phrases.collocations(docs, 5).collect())) == _phrases([("en", text)], 5, 2000)


def test_clusters_equal_plain_distances(spark):
    """With ties, a repeated row, and vectors that do not count."""
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (300, 5)) / 64
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (900, None), (901, [1.0] * 4), (902, [float("nan")] * 5), (903, [1.0, None, 1.0, 1.0, 1.0]), (904, [float("inf")] * 5)]
    kept = centroids.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 5)
    found, last = centroids.cluster(kept, k=6, rounds=3, seed=1)

    x = np.array([np.floor(np.array(v) * 64) for _, v in rows[:301]]).astype(int)
    ids = [i for i, _ in rows[:301]]
    order = sorted(range(301), key=lambda n: hashlib.sha256(f"1:{ids[n]}".encode()).hexdigest())
    middle = x[order[:6]].copy()
    for step in range(4):
        apart = ((x[:, None] - middle[None]) ** 2).sum(axis=2)
        nearest = apart.argmin(axis=1)
        for c in range(6):
            if step < 3 and (nearest == c).any():
                middle[c] = x[nearest == c].sum(axis=0) // (nearest == c).sum()
    assert (last == middle).all()
    assert sorted(map(tuple, found.collect())) == sorted(zip(ids, nearest.tolist(), apart.min(axis=1).tolist()))


def test_empty_tables_have_empty_results(spark, docs, ranks):
    assert byte_pairs.encode_texts(docs.limit(0), ranks).count() == 0
    assert phrases.collocations(docs.limit(0)).count() == 0
    none = centroids.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"), 64)
    assert centroids.cluster(none, k=3, rounds=1, seed=1)[0].count() == 0
