"""Runs of repeating words: stretches of text in which the same words come round again
and again, such as a looping generator or a broken crawler leaves behind.

A run has period q if its words q apart are identical. Short periods are found by
comparing all words with those q further on. For longer ones, texts are sampled at
several scales: at scale g, every gram of g words has a hash and every window of g / 2
grams marks its lowest. Inside a run, windows one period apart hold the same grams and
mark the same place, so two neighbouring equal marks lie exactly one period apart, if
the period is over g / 2 and at most g. Each such pair is a seed; it is extended by
comparing words, and what is long enough is a run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewatch.llm.words import Codes, joined, text_slices

SCANNED = 8  # periods up to this one are found without sampling

RUN = T.StructType().add("start", "long").add("length", "long").add("period", "long")


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in ``same``."""
    edges = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def _divisors(period: int) -> list[int]:
    """``period`` divided by each of its prime factors."""
    found, rest, factor = [], period, 2
    while factor * factor <= rest:
        if rest % factor == 0:
            found.append(period // factor)
            while rest % factor == 0:
                rest //= factor
        factor += 1
    return found + ([period // rest] if rest > 1 else [])


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements from the first on are equal."""
    at, size = 0, 64
    while at < min(len(a), len(b)):
        differ = np.flatnonzero(a[at : at + size][: len(b) - at] != b[at : at + size][: len(a) - at])
        if len(differ):
            return at + int(differ[0])
        at, size = at + size, size * 4
    return min(len(a), len(b))


def _marks(hashes: np.ndarray, window: int) -> np.ndarray:
    """The first lowest of every ``window`` neighbouring hashes, each place once."""
    lowest = np.arange(len(hashes))
    size = 1
    while size < window:
        step = min(size, window - size)
        left, right = lowest[:-step], lowest[step:]
        lowest = np.where(hashes[right] < hashes[left], right, left)
        size += step
    return lowest[np.flatnonzero(np.diff(lowest, prepend=-1))]


def periodic_runs(codes: np.ndarray, hashes: np.ndarray, repeats: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run in ``codes`` that holds its smallest period
    ``repeats`` times (4 or more) and ``least`` words. ``hashes`` holds a hash for each code."""
    n, found = len(codes), []

    def keep(start: int, end: int, period: int) -> None:
        block = codes[start : start + period]
        if end - start >= max(least, repeats * period) and not any(np.array_equal(block[d:], block[:-d]) for d in _divisors(period)):
            found.append((start, end - start, period))

    for period in range(1, min(SCANNED, n // repeats) + 1):
        starts, ends = _stretches(codes[period:] == codes[:-period])
        long = ends - starts + period >= max(least, repeats * period)
        for start, end in zip(starts[long].tolist(), ends[long].tolist()):
            keep(start, end + period, period)
    gram, width = hashes[codes] if n else hashes[:0], 1
    while repeats * (width // 2 + 1) <= n:
        if width > SCANNED:
            marks = _marks(gram, width // 2)
            order = np.argsort(gram[marks], kind="stable")
            marks = marks[order]
            apart = np.diff(marks)
            seeds = (gram[marks[1:]] == gram[marks[:-1]]) & (apart > max(width // 2, SCANNED)) & (apart <= width)
            reached: dict[int, int] = {}
            for at, period in sorted(zip(marks[:-1][seeds].tolist(), apart[seeds].tolist())):
                if at < reached.get(period, 0):
                    continue
                start = at - _agreement(codes[:at][::-1], codes[: at + period][::-1])
                end = at + period + _agreement(codes[at:], codes[at + period :])
                reached[period] = end - period
                keep(start, end, period)
        gram, width = joined(gram[:-width], gram[width:]), width * 2
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_runs(docs: DataFrame, repeats: int = 4, least: int = 6) -> DataFrame:
    """The runs of every text of ``docs`` (doc_id, text), words being anything between
    ASCII white space.

    Returns doc_id, ``runs`` (start, length, period; by start, then period; words count
    from 0), ``strongest``, the run with the greatest length for its period (the first of
    equals; null without runs), and ``collapsed``: the text with single spaces, each run
    reduced to its first period. Null and empty texts have no runs and collapse to an empty
    text; repeated rows stay repeated; no rows give no rows; other columns are ignored.
    Texts are read whole, however long; memory follows the longest one."""

    def of_text(words: list[bytes], codes: np.ndarray, hashes: np.ndarray) -> tuple[list, bytes]:
        runs = periodic_runs(codes, hashes, repeats, least)
        if runs:
            change = np.zeros(len(words) + 1, np.int64)
            for start, length, period in runs:
                change[start + period] += 1
                change[start + length] -= 1
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        return runs, b" ".join(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                numbers = Codes()
                texts = [(text or b"").split() for text in part["text"].cast(pa.binary()).to_pylist()]
                coded = [numbers.of(words) for words in texts]
                hashes = numbers.hashes()
                done = [of_text(words, codes, hashes) for words, codes in zip(texts, coded)]
                named = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs, _ in done]
                best = [max(runs, key=lambda r: Fraction(r["length"], r["period"]), default=None) for runs in named]
                kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                columns = [part["doc_id"], pa.array(named, pa.list_(kind)), pa.array(best, kind), pa.array([text for _, text in done], pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "runs", "strongest", "collapsed"])

    schema = T.StructType([docs.schema["doc_id"]]).add("runs", T.ArrayType(RUN)).add("strongest", RUN).add("collapsed", "string")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def run_digests(found: DataFrame) -> DataFrame:
    """One row per text of ``find_runs``: the number of runs, the strongest one with its
    exponent in thousandths, and checksums of all runs and of the collapsed text."""
    best = F.col("strongest")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[best[name].alias(name) for name in ("start", "length", "period")],
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
