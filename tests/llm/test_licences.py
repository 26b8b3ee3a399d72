"""Licence scans of made-up texts that hold edited notices."""

import random

from rewatch.llm import licences


def test_notices_edited_alike_everywhere_are_found(spark):
    bsd = next(t for t in licences.LICENCES if t.label == "bsd").text
    edited = bsd.replace("redistribution", "distribution").replace("permitted", "allowed").replace("conditions", "terms")
    rows = spark.createDataFrame([(i, f"Note {i}: {edited}.") for i in range(3)], "doc_id long, text string")
    found = licences.scan_licences(rows).collect()
    assert [[(m.label, m.start, m.words, round(m.share * m.words)) for m in r.matches] for r in found] == [[("bsd", 2, 21, 18)]] * 3


def test_every_edit_within_the_threshold_is_found():
    rng = random.Random(5)
    for number, template in enumerate(licences.NOTICES + licences.LICENCES):
        words, key = licences.words_of(template.text), licences.words_of(template.key)
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        others = [i for i in range(len(words)) if not at <= i < at + len(key)]
        most = max(n for n in range(len(words)) if (len(words) - n) / len(words) >= 0.8)
        for _ in range(200):
            copy = list(words)
            for i in rng.sample(others, min(most, len(others))):
                copy[i] = b"edit"
            counts = {w: copy.count(w) for w in copy}
            index = licences.RareWordIndex(licences.NOTICES + licences.LICENCES, counts, 0.8)
            assert (template.label, 1, len(words)) in [m[:3] for m in index.matches([b"x", *copy])], (number, copy)
