"""Removal of repeated passages against a search that compares all of them."""

import hashlib
import os
import random
from collections import Counter

import pytest

from rewatch.llm import jobs, repeats
from rewatch.llm.repeats import phrases, remove_repeats


def by_brute_force(texts: list[bytes], length: int) -> list[tuple[bytes, int]]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out.append((kept, len([r for r in bytes(gone).split(b"\0") if r])))
    return out


def made_up_texts() -> list[str | None]:
    """Random words with shared passages, near copies, periodic and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghié漢", k=rng.randint(1, 9))) for _ in range(300)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    passages = [say(n) for n in (6, 12, 25, 60)]
    texts: list[str | None] = [f"{say(rng.randint(0, 40))} {rng.choice(passages)} {say(rng.randint(0, 40))}" for _ in range(60)]
    long = say(200).split(" ")
    for _ in range(15):
        copy = list(long)
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return texts + ["a" * 150, "ab" * 90, "x" * 64, "x" * 65, "y" * 63, None, "", "", texts[0], texts[0], say(30) * 2]


@pytest.mark.parametrize("crowd", [512, 3])
def test_equals_the_comparison_of_all_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)  # with 3, most entries are cut into narrower ones
    texts = made_up_texts()
    rows = [(i, t, i % 3) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, data int").repartition(5)
    for length in (64, 101):
        got = {r.row.doc_id: (bytes(r.kept), r.n_spans, r.n_bytes, r.n_removed) for r in remove_repeats(docs, length).collect()}
        data = [(t or "").encode() for t in texts]
        expected = by_brute_force(data, length)
        assert got == {i: (k, n, len(data[i]), len(data[i]) - len(k)) for i, (k, n) in enumerate(expected)}


def test_repeated_rows_null_ids_and_empty_tables(spark):
    kind = "doc_id long, text string, row string"
    text = "one two three four five six seven eight nine ten"
    twice = spark.createDataFrame([(1, text, "r"), (1, text, "r"), (None, text[:40], None), (None, None, None)], kind)
    assert sorted((bytes(r.kept), r.n_removed) for r in remove_repeats(twice, 32).collect()) == [(b"", 0), (b"", 40), (b"", 48), (b"", 48)]
    assert remove_repeats(twice.limit(0), 32).collect() == []


def test_each_passage_belongs_to_one_phrase():
    data = random.Random(1).randbytes(5000)
    found = list(phrases(data, 64))
    assert [p for first, last, _ in found for p in range(first, last + 1)] == list(range(5000 - 64 + 1))
    assert all(last <= at < first + repeats.trigger_reach(64) for first, last, at in found)


@pytest.mark.parametrize("parts", [1, 4, 10_000])
def test_places_of_common_and_rare_cores_are_found_alike(spark, parts):
    cores = [7] * 50 + [8] * 2 + [9] * 12 + list(range(100, 130))
    places = spark.createDataFrame(list(enumerate(cores)), "doc long, core long")
    shared = repeats.shared_places(places, parts).collect()
    assert sorted((r.doc, r.core) for r in shared) == [(i, c) for i, c in enumerate(cores) if cores.count(c) > 1]


def test_what_is_left_can_be_read(spark, scratch):
    passage = random.Random(2).randbytes(250).hex()
    # Both texts go on with a character of the same first byte, so the cut goes through it.
    texts = {1: f"one {passage}\u00e9 end", 2: f"two{passage}\u00e8", 3: "alone", 4: None}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    got = {r.doc_id: r for r in jobs.texts_without_repeats(spark, scratch).collect()}
    assert {i: r.text for i, r in got.items()} == {1: "one \ufffd end", 2: "two\ufffd", 3: "alone", 4: ""}
    assert got[1].kept_sha256 == hashlib.sha256(b"one \xa9 end").hexdigest()
