"""Set phrases of every language: words that stand together more often than each part
would lead one to expect, such as names, terms and stock expressions.

Phrases are counted with suffix trees that are only a few words deep and are built group
by group. Each place in a text starts a suffix; it ends where the words that follow are too
rare to be part of a frequent phrase. All suffixes are divided by their first words into
groups that fit a task's memory. A group's subtree is read off its sorted suffixes without
looking at any other group: the count of a phrase is the total of the leaves below it. A
phrase at the border of two groups has its totals added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.ranking import top_k_per_group
from rewatch.functions.workspace import job_folder
from rewatch.llm.hashset import HashSet
from rewatch.llm.words import Codes, joined, text_slices

LONGEST = 4  # words
GROUP = 1 << 20  # suffixes of one group
HELD = 1 << 19  # counts that a task holds before it hands them over
SLICE = 1 << 20  # bytes of text whose words are held at a time, but for one longer text
ROWS = 1 << 16  # rows that a task hands over at a time

_END = b"\xff"  # the end of a piece; this byte is in no UTF-8 text
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", _END * 10)


def _words(text: bytes) -> list[bytes]:
    """The lower-cased words of a text, with a mark after each piece."""
    return [*text.lower().translate(_ENDS).replace(_END, b" \xff ").split(), _END]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of a few texts of one language at a time."""
    for batch in batches:
        for part in text_slices(batch, size=SLICE):
            texts: dict[str, list[bytes]] = {}
            for lang, text in zip(part["lang"].to_pylist(), part["text"].cast(pa.binary()).to_pylist()):
                texts.setdefault(lang, []).extend(_words(text or b""))
            yield from texts.items()


def _in_parts(table: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``table`` in pieces of ``ROWS`` rows, so that Spark takes in little at a time."""
    return (table.slice(at, ROWS) for at in range(0, len(table), ROWS))


def _counted(docs: DataFrame, count: Callable[[str, list[bytes], Counter], None], name: str) -> DataFrame:
    """(lang, ``name``, f): what ``count`` adds to a counter for the words of each task's
    texts, handed over whenever much is held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}

        def tables() -> Iterator[pa.RecordBatch]:
            while held:
                lang, counts = held.popitem()
                keys = pa.array(counts, pa.binary()).cast(pa.string())
                table = pa.RecordBatch.from_arrays([pa.repeat(lang, len(keys)), keys, pa.array(counts.values(), pa.int64())], ["lang", name, "f"])
                del counts, keys
                yield from _in_parts(table)

        for lang, words in _by_language(batches):
            count(lang, words, held.setdefault(lang, Counter()))
            if sum(map(len, held.values())) > HELD:
                yield from tables()
        yield from tables()

    return docs.mapInArrow(run, f"lang string, {name} string, f long")


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = job_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def word_counts(docs: DataFrame) -> DataFrame:
    """(lang, phrase, f): how often each word occurs in each language."""

    def count(lang: str, words: list[bytes], held: Counter) -> None:
        held.update(words)
        del held[_END]

    rows = _counted(docs, count, "phrase")
    return rows.groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def _pairs(lang: str, words: list[bytes], frequent: HashSet) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word with the next one, and whether both are frequent."""
    numbers = Codes()
    codes = numbers.of(words)
    seed = xxhash.xxh64_intdigest(lang.encode(), 42)  # so the hash equals xxhash64(lang, word)
    hashes = np.fromiter((xxhash.xxh64_intdigest(word, seed) for word in numbers), np.uint64, len(numbers))
    known = frequent.holds(hashes)
    known[numbers[_END]] = False
    hashes, known = hashes[codes], known[codes]
    return joined(hashes[:-1], hashes[1:]), known[:-1] & known[1:]


def _triples(pairs: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every three words, and whether all are frequent, from those of ``_pairs``."""
    return joined(pairs[:-1], pairs[1:]), known[:-1] & known[1:]


def frequent_starts(docs: DataFrame, frequent: HashSet, least: int) -> HashSet:
    """Hashes of all two and all three neighbouring words that occur ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def table() -> pa.RecordBatch:
            starts, counts = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(starts.view(np.int64)), pa.array(counts)], ["start", "f"])

        for lang, words in _by_language(batches):
            pairs, known = _pairs(lang, words, frequent)
            triples, all_known = _triples(pairs, known)
            held += [pairs[known], triples[all_known]]
            size += len(held[-1]) + len(held[-2])
            if size > HELD:
                yield from _in_parts(table())
                held, size = [], 0
        yield from _in_parts(table())

    sums = docs.mapInArrow(run, "start long, f long").groupBy("start").agg(F.sum("f").alias("f"))
    return HashSet(sums.filter(F.col("f") >= least), "start")


def suffixes(docs: DataFrame, frequent: HashSet, starts: HashSet) -> DataFrame:
    """(lang, suffix, f): the two to ``LONGEST`` words from a place on of which all two and
    all three neighbours are frequent, and how often they were met. Each word is followed
    by a space."""

    def count(lang: str, words: list[bytes], held: Counter) -> None:
        pairs, known = _pairs(lang, words, frequent)
        triples, all_known = _triples(pairs, known)
        two = np.append(known & starts.holds(pairs), np.zeros(LONGEST, bool))
        three = np.append(all_known & starts.holds(triples), np.zeros(LONGEST, bool))
        places = np.flatnonzero(two)
        going, size, name = np.ones(len(places), bool), np.full(len(places), 2), pairs[places]
        for further in range(1, LONGEST - 1):
            going = going & two[places + further] & three[places + further - 1]
            size += going
            name[going] = joined(name[going], pairs[places[going] + further])
        _, first, number = np.unique(name, return_index=True, return_counts=True)
        for at, length, often in zip(places[first].tolist(), size[first].tolist(), number.tolist()):
            held[b" ".join(words[at : at + length]) + b" "] += often

    return _counted(docs, count, "suffix")


def subtree(leaves: Iterator[tuple[str, str, int]], least: int) -> Iterator[tuple[str, str, int]]:
    """(lang, phrase, count) of every node that ``least`` of the sorted ``leaves`` pass
    through, and of the nodes above the first and the last one, which may have more leaves
    in the neighbouring groups. Nodes have two words or more."""
    path: list[list] = []  # open nodes from the top: language, phrase, total, at the border

    def close() -> Iterator[tuple[str, str, int]]:
        lang, phrase, total, border = path.pop()
        if path:
            path[-1][2] += total
        if border or total >= least:
            yield lang, phrase[:-1], total

    border = True
    for lang, suffix, number in leaves:
        while path and not (path[-1][0] == lang and suffix.startswith(path[-1][1])):
            yield from close()
        at = len(path[-1][1]) if path else suffix.index(" ") + 1
        while at < len(suffix):
            at = suffix.index(" ", at) + 1
            path.append([lang, suffix[:at], 0, border])
        path[-1][2] += number
        border = False
    for node in path:
        node[3] = True
    while path:
        yield from close()


def phrase_counts(leaves: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, f) of the phrases of two words or more that occur ``least`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found = list(subtree(rows, least))
        columns = [*zip(*found)] or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], ["lang", "phrase", "f"])

    groups = leaves.count() // GROUP + 1
    sorted_groups = leaves.repartitionByRange(groups, "lang", "suffix").sortWithinPartitions("lang", "suffix")
    nodes = sorted_groups.mapInArrow(run, "lang string, phrase string, f long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).filter(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = 30, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words of each language in ``docs`` (text, lang).

    A phrase counts if it occurs ``least`` times (a) within pieces of text that punctuation
    or line ends bound. Its score is 2,000,000 a / (l + r), rounded down, for the cut into
    two parts, occurring l and r times, that makes it lowest. Phrases that stand inside a
    longer one in ``covered`` percent of their occurrences are left out.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score. A null
    lang is ``und``; null and empty texts have no words; repeated rows count each time; no
    rows give no rows; other columns are ignored. Texts are read whole."""
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    words = _stored(word_counts(rows), "phrase-words")
    often = words.filter(F.col("f") >= least)
    frequent = HashSet(often, F.xxhash64("lang", "phrase"))
    leaves = _stored(suffixes(rows, frequent, frequent_starts(rows, frequent, least)), "phrase-suffixes")
    found = _stored(phrase_counts(leaves, least), "phrase-counts").withColumn("size", F.size(F.split("phrase", " ")))

    known = often.unionByName(found.select("lang", "phrase", "f"))
    cuts = found.select("lang", "phrase", F.col("f").alias("a"), "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("head", F.expr("substring_index(phrase, ' ', k)")).withColumn("tail", F.expr("substring_index(phrase, ' ', k - size)"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l")), ["lang", "head"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r")), ["lang", "tail"])
    score = F.expr("CAST(a AS DECIMAL(20, 0)) * 2000000 div (l + r)")  # the product may pass 64 bits
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    parts = F.expr(
        "flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),"
        " i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"
    )
    inside = found.filter("size > 2").select("lang", F.explode(parts).alias("phrase"), "f")
    inside = inside.groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").filter(F.coalesce(F.col("longer"), F.lit(0)) * 100 < F.col("a") * covered)

    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    ranked = top_k_per_group(kept, ["lang"], order, top, spread="phrase")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
