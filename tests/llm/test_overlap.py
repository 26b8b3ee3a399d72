"""Classes of overlapping documents against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from rewatch.llm import overlap, words
from rewatch.llm.overlap import near_links, overlap_classes, spanning_links


def by_brute_force(texts: list[str | None], percent: int = 80) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    parent = list(range(len(sets)))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                one, other = sorted((top(i), top(j)))
                parent[other] = one
    return [(len(s), top(i)) for i, s in enumerate(sets)]


def made_up_texts() -> list[str | None]:
    """Copies, chains of ever more edited texts, shared passages, short and odd texts."""
    rng = random.Random(12)
    say = lambda n: [f"W{rng.randrange(3000)}" for _ in range(n)]
    passage, texts = say(60), []
    for size in (1, 2, 4, 5, 6, 9, 14, 30, 45, 100, 250):
        text = say(size)
        for _ in range(14):
            texts.append(" ".join(text))
            if rng.random() < 0.6:
                text = list(text)
                for _ in range(rng.randint(1, 2)):
                    text[rng.randrange(len(text))] = f"new{rng.randrange(999)}"
            if rng.random() < 0.2:
                text = text + say(max(1, len(text) // 9))
    texts += [" ".join(say(rng.randint(0, 15)) + passage + say(rng.randint(0, 40))) for _ in range(60)]
    rng.shuffle(texts)
    return [*texts, None, "", " \n ", "é É", "É é", texts[0].upper(), "x " * 30000, "x " * 10]


@pytest.mark.parametrize("common, tile", [(1000, 1 << 21), (3, 300)])
def test_equals_a_comparison_of_all_pairs(spark, monkeypatch, common, tile):
    monkeypatch.setattr(overlap, "COMMON", common)
    monkeypatch.setattr(overlap, "TILE", tile)  # with 300, groups are dealt to many parts
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap_classes(docs).collect()}
    assert got == dict(enumerate(by_brute_force(texts)))


def test_repeated_rows_null_ids_and_no_rows(spark):
    rows = [(7, "a b c d e f"), (7, "a b c d e f"), (None, "A b c d e f"), (None, None), (3, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, overlap_classes(docs).collect()), key=str)
    assert got == sorted([(7, 2, 7), (7, 2, 7), (None, 2, 7), (None, 0, None), (3, 1, 3)], key=str)
    assert overlap_classes(docs.limit(0)).collect() == []


def test_bitmaps_lose_no_similar_set():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 900, np.uint64)
    sets = [np.unique(np.concatenate([base[: rng.integers(700, 900)], rng.integers(0, 2**64, rng.integers(0, 150), np.uint64)])) for _ in range(80)]
    bits = overlap._matrix(pa.array(map(overlap.bitmap, sets)))
    similar = np.array([[len(np.intersect1d(a, b)) * 100 >= len(np.union1d(a, b)) * 80 for b in sets] for a in sets])
    near = near_links(np.arange(80), np.array(list(map(len, sets))), bits, 80)
    assert set(np.flatnonzero(similar.sum(1) > 1)) <= {i for link in near for i in link}
    links = spanning_links(np.arange(80), bits, sets, 80)
    assert links and all(similar[a, b] for a, b in links)


def test_words_have_equal_hashes_only_if_they_are_equal(monkeypatch):
    rng = random.Random(2)
    data = "".join(rng.choice(["a", "B", "b", "é", "0", " ", "\t", "\x1f", "\r", "\x0b"]) for _ in range(5000)).encode() + b"x" * 900
    for block in (1 << 20, 64):
        monkeypatch.setattr(words, "BLOCK", block)
        hashes, starts = words.word_hashes(data)
        found = data.lower().split()
        assert [data.lower()[s:].split(None, 1)[0] for s in starts.tolist()] == found
        assert len(set(zip(hashes.tolist(), found))) == len(set(found)) == len(set(hashes.tolist()))
    assert len(words.word_hashes(b" \n")[0]) == len(words.word_hashes(b"")[0]) == 0
