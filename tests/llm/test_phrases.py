"""Phrase mining against a count of every phrase at every place."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rewatch.llm import phrases
from rewatch.llm.hashset import HashSet
from rewatch.llm.phrases import collocations


def by_brute_force(rows, least=30, covered=80, top=2000):
    f, n = {}, Counter()
    for text, lang in rows:
        counts = f.setdefault(lang or "und" if lang is not None else "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            n["und" if lang is None else lang] += len(words)
            for size in range(1, 5):
                counts.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for longer, a in candidates.items():
            for size in range(2, len(longer)):
                for i in range(len(longer) - size + 1):
                    inside[longer[i : i + size]] = max(inside[longer[i : i + size]], a)
        found = []
        for p, a in candidates.items():
            if inside[p] * 100 < covered * a:
                cuts = [(2000000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.append((-score, -a, " ".join(p).encode(), a, counts[p[:k]], counts[p[k:]], n[lang], score))
        out += [(lang, i + 1, row[2].decode(), *row[3:]) for i, row in enumerate(sorted(found)[:top])]
    return sorted(out)


def made_up_rows():
    """Random sentences with set phrases, odd white space and control characters."""
    rng = random.Random(8)
    words = ["".join(rng.choices("aAbé漢\x01\x1f", k=rng.randint(1, 3))) for _ in range(60)]
    stock = [" ".join(rng.choices(words, k=rng.randint(2, 6))) for _ in range(12)]
    rows = []
    for _ in range(400):
        parts = [rng.choice(stock) if rng.random() < 0.4 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        rows.append(("".join(p + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for p in parts), rng.choice(["en", "fr", None])))
    return rows + [(None, "en"), ("", "xx"), ("a b " * 3000, "long"), ("no phrase", "")]


@pytest.mark.parametrize("group, top", [(1 << 20, 2000), (50, 7)])
def test_equals_a_count_of_all_phrases(spark, monkeypatch, group, top):
    monkeypatch.setattr(phrases, "GROUP", group)  # with 50, phrases span the borders of many groups
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, phrase string").repartition(4)
    got = sorted(tuple(r) for r in collocations(docs, top=top).collect())
    assert got == by_brute_force(rows, top=top)
    assert len(got) > 20


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_a_hash_set_misses_no_member(spark):
    numbers = [0, 1, 7, 8, 32767, 32768, 2**27 - 1, -1, -(2**63)]
    found = HashSet(spark.createDataFrame([(n,) for n in numbers], "h long"), "h")
    assert found.holds(np.array(numbers, np.int64).view(np.uint64)).all()
    assert not found.holds(np.array([2, 9, 32766, 2**26], np.uint64)).any()


def test_many_counts_are_handed_over_in_small_parts():
    class Texts:
        """Runs a step as one task and keeps the rows of each batch."""

        def mapInArrow(self, run, schema):
            texts = [" ".join(f"w{i}" for i in range(at, at + 50_000)) for at in range(0, 500_000, 50_000)]
            batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
            self.sizes = [len(part) for part in run(iter([batch]))]
            return self

        def groupBy(self, *columns):
            raise StopIteration

    texts = Texts()
    with pytest.raises(StopIteration):
        phrases.word_counts(texts)
    assert sum(texts.sizes) == 500_000 and max(texts.sizes) <= 1 << 16
