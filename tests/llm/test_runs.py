"""Runs of repeating words against a search that tries every period at every word."""

import random
from fractions import Fraction

import numpy as np
import pytest

from rewatch.llm.runs import find_runs, periodic_runs
from rewatch.llm.words import mixed


def by_brute_force(words: list, repeats: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, repeats * period):
                found.setdefault((start, end + period - start), period)  # the smallest period comes first
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(rng: random.Random) -> list[int]:
    """Words with loops of many periods, some inside others, some broken by one word."""
    words: list[int] = []
    for _ in range(rng.randint(1, 6)):
        words += rng.choices(range(rng.choice((1, 2, 3, 400))), k=rng.randint(0, 30))
        block = rng.choices(range(rng.choice((2, 5, 1000))), k=rng.choice((1, 2, 3, 7, 8, 9, 12, 16, 17, 31, 32, 33, 70)))
        words += (block * 9)[: rng.randint(2 * len(block), 8 * len(block))]
        if words and rng.random() < 0.3:
            words[rng.randrange(len(words))] = -1 % 5000
    return words


def test_every_period_is_found():
    rng = random.Random(3)
    hashes = mixed(np.arange(5000, dtype=np.uint64))
    for _ in range(400):
        words = made_up_words(rng)
        assert periodic_runs(np.array(words, np.int64), hashes, 4, 6) == by_brute_force(words), words


def test_texts_collapse_to_the_first_period(spark):
    rng = random.Random(4)
    texts = [" ".join(f"w{w}" for w in made_up_words(rng)) for _ in range(40)]
    texts += [None, "", " \t\n", "one", "a " * 5, "a " * 6, "é x é x\té x\n\né x é x é x", "x y " * 20000, texts[0]]
    rows = [(i, t, "other", i) for i, t in enumerate(texts)] + [(None, "b b b b b b c", "other", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, collapsed string, runs int").repartition(3)
    got = {r.doc_id: r for r in find_runs(docs).collect()}
    assert len(got) == len(rows)
    assert got[None].collapsed == "b c" and got[len(texts) - 2].collapsed == "x y"
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = by_brute_force(words) if len(words) < 5000 else [(0, 40000, 2)]
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == b" ".join(w for at, w in enumerate(words) if at not in gone).decode()
        best = max(runs, key=lambda r: Fraction(r[1], r[2]), default=None)
        assert got[i].strongest == best


@pytest.mark.parametrize("kind", ["doc_id long, text string", "doc_id string, text string, period int"])
def test_no_rows(spark, kind):
    assert find_runs(spark.createDataFrame([], kind)).collect() == []
