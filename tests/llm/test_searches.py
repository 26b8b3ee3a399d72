"""Vector searches, near-duplicates, packing, languages and BPE against plain versions."""

import json
import os
import random

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rewatch.llm import bpe, jobs, language, neighbours, packing, simhash, top_products


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(3)
    x = np.vstack([rng.normal(size=(300, 12)), np.repeat(rng.normal(size=(1, 12)), 8, axis=0)])
    odd = [(900, None), (901, []), (902, [float("nan")] * 12), (903, [None] * 12)]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + odd
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_products_equal_brute_force(vectors):
    x, frame = vectors
    whole = np.floor(x * 256).astype(np.int64)
    expected = []
    for q in range(0, len(x), 50):
        scores = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(scores) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    for block_rows in (4096, 70):
        got = top_products.top_products(frame, F.col("id") % 50 == 0, k=5, block_rows=block_rows).collect()
        assert sorted(map(tuple, got)) == expected


def test_neighbours_have_high_recall_and_exact_scores(vectors):
    x, frame = vectors
    got = neighbours.nearest_neighbours(frame, F.col("id") % 20 == 0, k=10).collect()
    hits = 0
    for q in range(0, len(x), 20):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        best = {i for _, i in sorted((d, i) for i, d in enumerate(far) if i != q)[:10]}
        mine = [r for r in got if r.query_id == q]
        hits += len(best & {r.vec_id for r in mine})
        assert all(r.score == pytest.approx(far[r.vec_id], abs=1e-12) for r in mine)
    assert hits >= 0.9 * len(range(0, len(x), 20)) * 10


def test_queries_with_few_hits_still_get_k_neighbours():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(20, 64))
    ids = np.arange(20)
    found = neighbours.search_block(ids, x, ids, x, 10, tables=16, probes=6, seed=7)
    assert np.bincount(found[0]).tolist() == [10] * 20


def test_near_duplicate_classes_equal_all_comparisons(spark):
    rng = random.Random(8)
    long = [rng.choice("abcdefghijkl") * rng.randint(1, 4) for _ in range(300)]
    texts = [None, "", "  ", "one", "One", "two words"]
    for _ in range(60):
        copy = list(long)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(300)] = "edit"
        texts.append(" ".join(copy))
    prints = [simhash.fingerprint(t, 3) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{p:016x}", g) for i, (p, g) in enumerate(zip(prints, group))}


def test_one_row_of_each_near_duplicate_class_stays(spark):
    # Made-up texts: near copies without an id, and ids that carry two texts.
    rng = random.Random(4)
    one, two, three = ([f"{rng.choice('abcdefgh')}{rng.randrange(999)}" for _ in range(2000)] for _ in range(3))
    near = lambda words, i: " ".join([*words[:i], "edit", *words[i + 1 :]])
    rows = [(None, near(one, 5), "x"), (None, near(one, 9), "y"), (None, near(one, 9), "y"), (1, near(two, 3), "x"), (2, near(two, 7), "x")]
    rows += [(2, near(three, 2), "x"), (3, near(three, 8), "x"), (3, near(three, 8), "y"), (2, near(three, 6), "x")]
    prints = [simhash.fingerprint(text, 3) for _, text, _ in rows]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in ((0, 1), (3, 4), (5, 6), (5, 8)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text.split()[20]) for r in kept.collect()) == [(0, one[20]), (1, two[20]), (2, three[20])]


def test_packing_places_each_token_once(spark):
    sizes = [0, None, 1, 2048, 2049, 16384, 16385, 50000, *random.Random(1).choices(range(1, 3000), k=300)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long"), group_pieces=100).collect()
    placed = {i: [] for i in range(len(sizes))}
    for r in rows:
        assert r.used == sum(p.length for p in r.pieces) <= r.capacity
        assert r.capacity == min(c for c in packing.CAPACITIES if c >= r.used)
        for p in r.pieces:
            placed[p.doc_id].append((p.start, p.length))
    for i, size in enumerate(sizes):
        end = 0
        for start, length in sorted(placed[i]):
            assert start == end
            end += length
        assert end == (size or 0)


def test_packing_opens_the_length_that_pieces_fill():
    def price(lengths, capacities):
        return sum(packing.cost(c, 16384) for c, _ in packing.best_fit(lengths, capacities))

    # Seven pieces fill 8192 better than one fills 2048; a few small ones change little.
    for lengths in ([1100] * 1000, [1100] * 1000 + [948] * 10):
        assert price(lengths, packing.CAPACITIES) <= min(price(lengths, (c,)) for c in packing.CAPACITIES)
    assert {c for c, _ in packing.best_fit([1100, 948] * 500, packing.CAPACITIES)} == {2048}


def test_languages_of_held_out_documents(spark, data_dir):
    path = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{path}/documents.parquet").select("doc_id", "lang")
    held = jobs.document_languages(spark, path).filter("held_out AND lang_pred != 'und'").join(truth, "doc_id").filter("lang IS NOT NULL")
    right, total = held.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count(F.lit(1))).first()
    assert total > 50 and right >= 0.95 * total


def test_language_sample_is_bounded_by_rows(spark, monkeypatch):
    # Made-up texts: most rows share one id or have none, and some rows are repeated.
    rows = [(i % 2 or None, f"{word} {i}", lang) for i in range(60) for word, lang in (("the house", "en"), ("das Haus", "de"))]
    labelled = spark.createDataFrame(rows + rows[:1] * 50, "doc_id long, text string, lang string").checkpoint()

    def counted(texts, labels, classes, idf):
        return np.full((language.BINS, classes), 1.0), float(len(texts))

    monkeypatch.setattr(language, "train", counted)
    cloudpickle.register_pickle_by_value(language)
    try:
        assert language.fit(labelled, sample_rows=30)[2] == 30
        assert language.fit(labelled)[2] == len(rows)
    finally:
        cloudpickle.unregister_pickle_by_value(language)


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    # Made-up texts with control strings and odd white space.
    texts = [None, "", " ", "Hello  world\n\n ok's", "é漢字 🙂  x", "a" * 500, "<|endoftext|>x", "\x1c a\x85b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = Tokenizer.from_file(path)
    for r in bpe.decode(bpe.encode(docs, definition), definition).collect():
        ids = expected.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == expected.decode(ids, skip_special_tokens=False)


def test_texts_without_letters_have_no_language(spark):
    labelled = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([("the house", "en"), ("la maison", "fr")] * 8)], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, "½"), (2, "²³ 12 _"), (3, None), (4, ""), (5, "la maison")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(odd, labelled).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "und", 5: "fr"}


def test_words_are_only_cut_where_a_token_can_end():
    vocab = {letter: i for i, letter in enumerate(bpe._byte_letters())}
    merges = ["a b", "c d", "e f", "g h", "ab cd", "ef gh", "abcd efgh"]
    vocab |= {merge.replace(" ", ""): 256 + i for i, merge in enumerate(merges)}
    machine, asked = bpe.Automaton(json.dumps({"model": {"vocab": vocab, "merges": merges}})), []

    class Labels(dict):
        def get(self, label):
            asked.append(label)
            return super().get(label)

    machine.ids = Labels(machine.ids)
    assert np.frombuffer(machine.encode("abcdxyxy"), "<u4").tolist() == [vocab[t] for t in ("abcd", "x", "y", "x", "y")]
    assert [x for x in asked if x.startswith(b"abcd")] == [b"abcdxyxy", b"abcd"]
