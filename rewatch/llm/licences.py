"""Licence scans with a positional index of rare words.

Every licence template is a sequence of words, indexed by its rarest ones together with
their positions: by so many that a match, which may differ in some words, has at least
one of them in place. A text's licence words are looked up there; each hit says where the
template would have to start, and starts that most of its words agree with are
matches once the template's key phrase stands there whole. How rare a word is, is
counted over all texts, so words like "all" or "by" are hardly ever looked up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    label: str
    text: str
    key: str  # must stand in a match word for word


# Short notices count wherever their words stand; the others are opening passages of
# well-known public licences.
NOTICES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)
LICENCES = (
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("gpl-notice", "free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", "free of charge"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "public domain"),
)

# Lower-cases A-Z and turns the other ASCII characters that stand in no word to spaces.
_LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters and all characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_LETTERS).split()


class RareWordIndex:
    """Postings (template, position) of each template's rarest words, which stand at more
    positions than a match with ``agreeing`` of the words in place can have wrong."""

    def __init__(self, templates: tuple[Template, ...], frequency: dict[bytes, int], agreeing: float):
        self.agreeing = agreeing
        self.templates = [(t.label, words_of(t.text), words_of(t.key)) for t in templates]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            wrong = sum(n / len(words) >= agreeing for n in range(len(words)))  # at most so many words
            for word in sorted(set(words), key=lambda w: (frequency.get(w, 0), w)):
                if wrong < 0:
                    break
                places = [position for position, w in enumerate(words) if w == word]
                self.postings[word] += [(number, position) for position in places]
                wrong -= len(places)

    def matches(self, words: list[bytes]) -> list[tuple[str, int, int, float]]:
        """(label, start, words, share of words in place) of every match, in order."""
        postings = self.postings
        starts = {(t, at - p) for at, w in enumerate(words) if w in postings for t, p in postings[w]}
        found = []
        for number, start in starts:
            label, template, key = self.templates[number]
            if start < 0:
                continue
            here = words[start : start + len(template)]
            share = sum(a == b for a, b in zip(here, template)) / len(template)
            if share >= self.agreeing and any(here[i : i + len(key)] == key for i in range(len(here) - len(key) + 1)):
                found.append((label, start, len(template), share))
        return sorted(found, key=lambda m: (m[1], m[0], m[2]))


def word_frequencies(docs: DataFrame, templates: tuple[Template, ...]) -> dict[bytes, int]:
    """In how many texts each word of the templates occurs."""
    wanted = {w for t in templates for w in words_of(t.text)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[bytes, int] = defaultdict(int)
        for batch in batches:
            for text in batch["text"]:
                for word in wanted.intersection(words_of(text.as_py())):
                    counts[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counted.collect()}  # at most one row per word of the templates


def scan_licences(docs: DataFrame, templates: tuple[Template, ...] = NOTICES + LICENCES, agreeing: float = 0.8) -> DataFrame:
    """(doc_id, n_words, matches) for every row of ``docs`` (doc_id, text).

    ``matches`` lists every place where at least ``agreeing`` of a template's words are
    in place and its key phrase is whole: label, start (in words, from 0), words and
    share. A null or empty text has no words; repeated rows stay; no rows give no rows;
    other columns are ignored."""
    index = RareWordIndex(templates, word_frequencies(docs, templates), agreeing)
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("share", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = np.zeros(batch.num_rows, np.int64), []
            for i, text in enumerate(batch["text"]):
                words = words_of(text.as_py())
                counts[i] = len(words)
                found.append([dict(zip(("label", "start", "words", "share"), m)) for m in index.matches(words)])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), pa.array(found, kind)], ["doc_id", "n_words", "matches"])

    schema = "doc_id long, n_words long, matches array<struct<label:string,start:bigint,words:bigint,share:double>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, schema)


def licence_summary(scanned: DataFrame, notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One line per document of :func:`scan_licences`: how many short notices it holds,
    where the first and last start, their labels, all labels, and the best share."""
    names = [t.label for t in notices]
    lengths = F.create_map(*[F.lit(x) for t in notices for x in (t.label, len(words_of(t.text)))])
    # A longer template may carry a notice's label; only the notice itself counts as one.
    base = F.filter("matches", lambda m: m["label"].isin(names) & (m["words"] == lengths[m["label"]]) & (m["share"] == 1.0))
    starts = F.transform("base", lambda m: m["start"])
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda m: m["label"]))), ",")
    return scanned.withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined("base").alias("base_labels"),
        joined("matches").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"),
    )
