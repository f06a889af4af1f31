"""Classifiers, decontamination, token files, pieces and URLs on small made-up rows."""

import itertools
import os
import pickle
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from carevault.llm import decontamination, language_id, pieces, quality, token_files, toxicity, url_filter
from carevault.plans.workspace import work_folder


def test_decontamination(spark, docs, texts):
    items = [("1", " ".join(texts[7].split()[3:18])), ("2", "a"), ("3", None), ("4", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = {r.doc_id: r.leaks for r in decontamination.find_leaks(docs.drop("leaks"), benchmark).collect()}
    assert found[7]["items"][0] == "1" and found[7]["spans"][:2] == [3, 18]
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        assert found[doc_id]["n_words"] == len(words) and ("2" in found[doc_id]["items"]) == ("a" in words)
    clean = decontamination.remove_benchmark_text(docs, benchmark)
    assert clean.columns == docs.columns and items[0][1] not in clean.filter("doc_id = 7").first().text
    assert clean.filter("doc_id = 8").first().text == texts[8]


def test_benchmark_text_is_found_and_cut_by_one_python_process(spark, docs, texts):
    benchmark = spark.createDataFrame([("1", texts[7])], "item_id string, text string")
    plan = decontamination.remove_benchmark_text(docs, benchmark)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1


def test_word_pairs_of_a_large_batch_are_counted_in_little_memory():
    rng = np.random.default_rng(0)
    texts = [" ".join(map(str, rng.integers(0, 50000, 500))) for _ in range(1000)]  # made-up words
    batch = pa.record_batch([pa.array(texts), pa.array([0] * len(texts), pa.int32())], ["text", "label"])
    tracemalloc.start()
    pairs = sum(sum(part["n"].to_pylist()) for part in toxicity._pair_counts(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pairs == 500 * len(texts) and peak < 10 * batch.nbytes


def test_languages(spark):
    rows = [(n, t, lang) for n, (t, lang) in enumerate([("the house and the garden", "en"), ("das haus und der garten", "de"), ("дом и сад", "ru")] * 5)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = "the garden and the house " * 5 + "und das haus der garten " * 9
    names, shares = language_id.predict(["the garden", "der garten das", "сад", None, "12 !", "", mixed], model)
    assert names == ["en", "de", "ru", "und", "und", "und", "de"] and 0.5 < shares[-1] < 0.8
    assert language_id.predict(["text"], language_id.train(spark.createDataFrame([], "text string, lang string")))[0] == ["und"]


def test_rare_letters_and_long_texts_of_languages(spark, monkeypatch):
    rows = [(n, t, lang) for n, (t, lang) in enumerate([("the house and the garden", "en"), ("das haus und der garten", "de")] * 5)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert language_id.predict(["\U00030000\U000323af"], model)[0][0] in ("en", "de")
    monkeypatch.setattr(language_id, "_PIECE", 16)
    long = "the garden and the house " * 9
    assert [p for _, group in language_id._pieces([long]) for p in group if not p.endswith(" ")] == []
    assert "".join(p for _, group in language_id._pieces([long, "a" * 40, None, ""]) for p in group) == long + "a" * 40
    assert language_id.predict([long], model) == (["en"], [1.0])


def test_texts_stay_when_no_row_has_a_language(docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language_id.keep_identified(unlabelled)
    with_letters = sum(any(c.isalpha() for c in t or "") for t in [*texts, texts[4], texts[5]])
    assert kept.columns == docs.columns and kept.count() == with_letters > 40


def test_classifiers_on_held_out_rows(spark, texts):
    prose = [t for t in texts[:40]]
    bad = [(n, f"{t} vile", f"{t.upper()} !!! ###", 1) for n, t in enumerate(prose * 4) if n % 2]
    good = [(n, t, t, 0) for n, t in enumerate(prose * 4) if not n % 2]
    rows = spark.createDataFrame(bad + good, "doc_id long, toxic string, shouted string, label int")
    toxic = rows.select("doc_id", F.col("toxic").alias("text"), "label")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(toxic, toxic.filter("doc_id < 120")).collect()}
    assert all((scores[n] >= 0.3) == bool(n % 2) for n in range(120, 160))
    measured = quality.document_statistics(rows.select("doc_id", F.col("shouted").alias("text")))
    model = quality.train(measured.join(rows.select("doc_id", "label"), "doc_id").filter("doc_id < 120"))
    scores = {r.doc_id: r.score for r in quality.score_quality(measured, model).collect()}
    assert all((scores[n] >= 0.5) == bool(n % 2) for n in range(120, 160))


def test_rare_toxic_phrase_of_ordinary_words(spark, texts, monkeypatch):
    # Invented texts: the same words in both classes, next to each other only in the toxic ones.
    prose = texts[:40] * 3
    rows = [(n, f"{t} {'green stone' if n % 12 == 0 else 'stone and green'} {t}", int(n % 12 == 0)) for n, t in enumerate(prose)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    held = pickle.loads(pickle.dumps(toxicity.packed(model)))
    assert len(held.words) + len(held.pairs) == model.count()
    assert all((np.diff(keys.astype(float)) >= 0).all() for keys in (held.words, held.pairs))
    phrase, apart = (r[1] for r in toxicity.ratios([b"green stone", b"stone and green"], held))
    assert phrase > 1 > apart
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    want = {r.doc_id: r.ratios for r in toxicity._measured(docs, model, toxicity._held(model), "doc_id").collect()}
    monkeypatch.setattr(toxicity, "HELD_ENTRIES", 10)
    monkeypatch.setattr(toxicity, "PART_ENTRIES", 1000)
    monkeypatch.setattr(toxicity, "BLOCK_BYTES", 8192)
    assert {r.doc_id: r.ratios for r in toxicity._measured(docs, model, toxicity._held(model), "doc_id").collect()} == want


def test_task_never_holds_the_toxicity_model_twice():
    rng = np.random.default_rng(5)
    keys = rng.integers(-(1 << 63), (1 << 63) - 1, 400_000)
    alone = np.arange(len(keys)) % 10 == 0
    columns = {"before": pa.array(keys[::-1], mask=alone), "word": pa.array(keys)}
    values = {c: pa.array(rng.random(len(keys), np.float32)) for c in toxicity.VALUES}
    parts = pa.Table.from_batches(toxicity._pack(iter(pa.table(columns | values).to_batches())))
    tracemalloc.start()
    model = toxicity.unpacked(parts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1.5 * sum(a.nbytes for a in model)


def test_classifiers_without_labels(docs):
    none = docs.select("doc_id", "text", F.lit(1).alias("label")).limit(0)
    assert toxicity.score_toxicity(docs, none).filter("score between 0 and 1").count() == docs.count()
    measured = quality.document_statistics(docs)
    assert quality.score_quality(measured, quality.train(measured.withColumn("label", F.lit(1)).limit(0))).filter("score = 0.5").count() == docs.count()


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = work_folder(spark, "tokens-test")
    token_files.write_token_files(docs, definition, path)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    tokenizer, at = Tokenizer.from_str(definition), 0
    text = {r.doc_id: r.text for r in docs.collect()}
    assert [r.doc_id or -1 for r in rows] == sorted(r.doc_id or -1 for r in rows) or rows[0].doc_id is None
    for r in rows:
        assert r.start == at and r.ids == [*tokenizer.encode(text[r.doc_id] or "", add_special_tokens=False).ids, 2]
        at += len(r.ids)


def test_token_files_learn_a_word_once(monkeypatch):
    """Also when it comes back between other marks, after more words than are remembered at a time."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read())
    monkeypatch.setattr(token_files, "REMEMBERED", 10)
    words = ["".join(pair) for pair in itertools.product("abcdé", repeat=2)]
    encoder.encode(pa.array([" ".join(words) + " ( ) ,"]))
    learned = []
    encode = encoder._encode_text
    monkeypatch.setattr(encoder, "_encode_text", lambda text: learned.append(text) or encode(text))
    encoder.encode(pa.array([" ".join(f"({w.upper()})" for w in words), " ".join(f"{w}," for w in words)]))
    assert not any(learned)


def test_token_files_equal_the_library_on_odd_pieces():
    """Marks, contractions, special tokens and white space of all kinds, put together at random."""
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        definition = f.read()
    rng = random.Random(7)
    parts = ["'", "'s", "'LL", "S", "ab", "É", "İ", "Σ", " ", "\x1c", "\x85", "\u3000", "e\u0301", "漢", "1", "²", "ǅ", "(", "<|endoftext|>", "\n", "\x00", "’", "…"]
    odd = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(3000)]
    tokenizer = Tokenizer.from_str(definition)
    ids, ends = token_files.WordEncoder(definition).encode(pa.array(odd))
    for text, a, b in zip(odd, ends, ends[1:]):
        assert ids[a:b].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_round_trip_and_best_path(docs, texts):
    vocabulary = pieces.load_vocabulary(pieces.model_path())
    encoder = pieces.Encoder(vocabulary)
    for text in texts:
        assert text is None or pieces.decode(encoder.encode(text), vocabulary) == text
    word = "▁" + texts[0].replace(" ", "")[:200]  # long enough to be committed in parts
    best = [0.0] + [-np.inf] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(max(0, end - vocabulary.longest), end):
            found = vocabulary.scores.get(word[start:end])
            best[end] = max(best[end], best[start] + (found[1] if found else -np.inf))
    by_id = {i: score for i, score in vocabulary.scores.values()}
    assert abs(sum(by_id[i] for i in pieces.search(word, vocabulary)) - best[-1]) < 1e-6


def test_pieces_remembers_a_bounded_number_of_words(monkeypatch):
    vocabulary = pieces.load_vocabulary(pieces.model_path())
    monkeypatch.setattr(pieces, "REMEMBERED", 10)
    encoder = pieces.Encoder(vocabulary)
    text = " ".join(f"common word{n}" for n in range(50))
    assert pieces.decode(encoder.encode(text), vocabulary) == text
    assert len(encoder._known) <= 10 and len(encoder._older) <= 10 and "▁common" in {**encoder._older, **encoder._known}


def test_url_rules_and_reputation(spark):
    urls = ["http://A.Example.org/en/1x", "https://org?x=/org/", "http://b.com/fr/é#y", None, "no scheme", "http://bad.net/1", "http://new.net/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("http://bad.net/", 0)] * 60 + [(f"http://h{n}.net/", 1) for n in range(60)] * 3, "url string, good int")
    got = {r.page_id: r for r in url_filter.judge_pages(pages, outcomes).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.org", "/en/1x", "example.org/en/1", "block")
    assert (got[1].host, got[1].path, got[1].rule) == ("org", "", None) and (got[2].path, got[2].rule) == ("/fr/é", "com/fr/")
    assert (got[3].host, got[4].host, got[3].verdict) == ("", "", "allow")
    assert got[5].verdict == "block" and got[6].verdict == "allow"


def test_pipeline_on_odd_rows(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.count() > 500 and out.select("text").distinct().count() == out.count()
    assert out.filter("ids is null or n_ids != size(ids)").count() == 0
