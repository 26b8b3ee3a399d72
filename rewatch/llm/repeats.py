"""Removal of passages that occur more than once, by a prefix-free parse of all texts.

A rolling hash over short byte strings cuts each text into phrases: a position is a
trigger if its hash is the lowest in some stretch of a set length. Equal passages hold
the same triggers at the same places, wherever they stand. So every passage belongs to
one trigger, and all passages of a trigger share the bytes behind it, the phrase's core.

The dictionary holds each distinct phrase once, with the bytes that its passages reach.
A phrase that occurs again makes all its passages repeats. One whose core occurs nowhere
else has none. Only where phrases share a core but differ around it, at the ends of
repeated text, are the suffixes of the dictionary's entries sorted; equal passages are
neighbours in that order. Entries that crowd around one core are first cut into narrower
ones, each with a longer core of its own, until few enough share one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewatch.functions.workspace import ensure_checkpoint_dir, job_folder

GRAM = 8  # bytes under the rolling hash
STRETCH = 1 << 20  # passage starts of one text that are looked at together
ROWS = 1 << 17  # rows that a task hands over at a time
CROWD = 512  # dictionary entries whose suffixes are sorted together, at most


def trigger_reach(length: int) -> int:
    """A passage's trigger is one of its first so many bytes."""
    return length * 5 // 8 - GRAM + 1


def phrases(data: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """(first, last, trigger): the passages of ``length`` bytes that start from first to
    last belong to the trigger at that position. Each start of a passage is in one."""
    width = trigger_reach(length)
    for at in range(0, len(data) - length + 1, STRETCH):
        part = data[at : at + STRETCH + length - 1]
        grams = np.ndarray(len(part) - GRAM + 1, "<u8", part, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
        # The position in the lower half makes the first of equal hashes the lowest.
        lowest = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while size < width:
            step = min(size, width - size)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            size += step
        triggers = (lowest[: len(part) - length + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        firsts = np.flatnonzero(np.diff(triggers, prepend=-1))
        lasts = np.append(firsts[1:], len(triggers)) - 1
        yield from zip((firsts + at).tolist(), (lasts + at).tolist(), (triggers[firsts] + at).tolist())


def _keyed(docs: DataFrame, *others: str) -> DataFrame:
    """Each text with the columns that tell texts apart, (doc, sum), and ``others``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc"), F.crc32(text).alias("sum"), text.cast("binary").alias("data"), *others)


def _compressed(texts: DataFrame) -> DataFrame:
    """``texts`` with ``data`` compressed, as it is about to be moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            data = pa.array([pack(d.as_py()) for d in batch["data"]], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("data"), "data", data)

    return texts.mapInArrow(run, texts.schema)


def _stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read again, so that lost executors
    repeat no more than the current step and only the columns in use are read."""
    folder = job_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def phrase_places(texts: DataFrame, length: int) -> DataFrame:
    """(doc, sum, first, more, core, phrase) of every phrase of every text: its passages
    start at first and at ``more`` positions after it; the last two are fingerprints."""
    core = length - trigger_reach(length) + 1
    digest = xxhash.xxh3_64_intdigest

    def table(held: list[tuple[int, int, list]]) -> pa.RecordBatch:
        counts = [len(rows) for _, _, rows in held]
        columns = [np.array(c, np.uint64).view(np.int64) for c in zip(*(r for _, _, rows in held for r in rows))]
        own = [np.repeat(np.array([h[i] for h in held], np.int64), counts) for i in (0, 1)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in own + columns], ["doc", "sum", "first", "more", "core", "phrase"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, total, text in zip(batch["doc"].to_pylist(), batch["sum"].to_pylist(), batch["data"]):
                data, found = text.as_py(), None
                for first, last, at in phrases(data, length):
                    if found is None or len(found) == ROWS:
                        found = []
                        held.append((doc, total, found))
                    found.append((first, last - first, digest(data[at : at + core]), digest(data[first : last + length])))
                    size += 1
                    if size == ROWS:
                        yield table(held)
                        held, size, found = [], 0, None
        if held:
            yield table(held)

    return texts.mapInArrow(run, "doc long, sum long, first long, more long, core long, phrase long")


def entry_texts(texts: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """``entries`` (doc, sum, first, more, and others) with ``data``, the bytes that
    their passages reach."""
    others = [c for c in entries.columns if c not in ("doc", "sum")]
    listed = entries.groupBy("doc", "sum").agg(F.collect_list(F.struct(*others)).alias("entries"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for doc, total, text, found in zip(batch["doc"].to_pylist(), batch["sum"].to_pylist(), batch["data"], batch["entries"]):
                data, rows = unpacked(text.as_py()), found.values
                cut = [data[a : a + more + length] for a, more in zip(rows.field("first").to_pylist(), rows.field("more").to_pylist())]
                own = [pa.array([x] * len(cut), pa.int64()) for x in (doc, total)]
                yield pa.RecordBatch.from_arrays([*own, *(rows.field(c) for c in others), pa.array(cut, pa.binary())], ["doc", "sum", *others, "data"])

    schema = T.StructType([entries.schema[c] for c in ("doc", "sum", *others)]).add("data", "binary")
    return _compressed(texts).join(listed, ["doc", "sum"]).mapInArrow(run, schema)


def sorted_suffixes(entries: list[dict], length: int) -> Iterator[tuple[bytes, int, list[tuple[int, int]]]]:
    """The distinct passages of some dictionary entries in the order of their bytes, as
    (passage, times it is known to occur, its places as (entry, offset))."""
    suffixes = sorted((e["data"][i : i + length], k, i) for k, e in enumerate(entries) for i in range(len(e["data"]) - length + 1))
    for passage, equal in groupby(suffixes, key=itemgetter(0)):
        places = [(k, i) for _, k, i in equal]
        yield passage, sum(entries[k]["times"] for k, _ in places), places


def compared_entries(entries: DataFrame, length: int) -> DataFrame:
    """(doc, sum, first, more): the passages that dictionary entries with a common core
    have in common, where the entry itself is not known to occur again."""
    names = ["doc", "sum", "first", "more"]
    together = entries.groupBy("core").agg(F.collect_list(F.struct("doc", "sum", "first", "times", "data")).alias("es"))

    def rows_of(es: list[dict]) -> Iterator[tuple]:
        repeats: dict[int, list[int]] = {}
        for _, times, places in sorted_suffixes(es, length):
            if times > 1:
                for k, i in places:
                    if es[k]["times"] == 1:
                        repeats.setdefault(k, []).append(i)
        for k, offsets in repeats.items():
            for run in np.split(np.sort(offsets), np.flatnonzero(np.diff(np.sort(offsets)) != 1) + 1):
                yield es[k]["doc"], es[k]["sum"], es[k]["first"] + int(run[0]), len(run) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (row for es in batch["es"] for row in rows_of(es.as_py()))
            while rows := list(islice(found, ROWS)):
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    return together.select("es").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def narrower_entries(entries: DataFrame, length: int, size: int) -> DataFrame:
    """``entries`` cut into ones of at most ``size`` passages, with cores and phrases of
    their own. The cuts lie at set distances from the trigger, so equal passages come to
    lie in entries with equal cores. With one passage each, core and phrase are the same."""
    digest = xxhash.xxh3_64_intdigest
    names = ["doc", "sum", "first", "more", "times", "core", "phrase", "data"]

    def cut(data: bytes) -> Iterator[tuple[int, int, int, int, bytes]]:
        (_, last, at), = phrases(data, length)  # one trigger, as before
        for near in range((at - last) // size * size, at + 1, size):
            first, end = max(0, at - near - size + 1), min(last, at - near)
            phrase = data[first : end + length]
            yield first, end - first, digest(data[at - near : at - near - size + 1 + length], near), digest(phrase), phrase

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = zip(*(batch[c].to_pylist() for c in ("doc", "sum", "first", "times", "data")))
            rows = [(doc, total, at + first, more, times, *keys) for doc, total, at, times, data in own for first, more, *keys in cut(data)]
            if rows:
                *numbers, core, phrase, data = zip(*rows)
                keys = [pa.array(np.array(c, np.uint64).view(np.int64)) for c in (core, phrase)]
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in numbers), *keys, pa.array(data, pa.binary())], names)

    used = entries.select("doc", "sum", "first", "times", "data")
    return used.mapInArrow(run, ", ".join(f"{n} {'binary' if n == 'data' else 'long'}" for n in names))


def shared_places(places: DataFrame, parts: int = 10_000) -> DataFrame:
    """The ``places`` whose core occurs more than once. A core with more than one in
    ``parts`` of all places is looked up where the places lie, and there are fewer than
    ``parts`` such cores; places of the others meet by core."""
    counted = places.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    cores = _stored(counted, "shared-cores")
    common = F.col("n") > places.count() / parts
    hot = F.broadcast(cores.filter(common).select("core"))
    others = places.join(hot, "core", "left_anti").join(cores.filter(~common), "core", "left_semi")
    return places.join(hot, "core", "left_semi").unionByName(others)


def repeated_passages(texts: DataFrame, length: int) -> DataFrame:
    """(doc, sum, first, more): the passages of ``length`` bytes that start at first and
    at ``more`` positions after it also start elsewhere."""
    place = ["doc", "sum", "first", "more"]
    several = lambda rows: rows.groupBy("core").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    again = lambda rows, dictionary: rows.join(dictionary.filter(F.col("times") > 1), ["core", "phrase"], "left_semi").select(*place)
    twice = lambda n: F.least(n, F.lit(2)).cast("long").alias("times")  # two is as good as many: the phrase occurs again
    lowest = F.min(F.struct(*place)).alias("place")
    places = _stored(phrase_places(texts, length), "phrases")
    places = _stored(shared_places(places), "shared-phrases")
    entries = places.groupBy("core", "phrase").agg(twice(F.count(F.lit(1))), lowest)
    dictionary = _stored(entries.select("core", "phrase", "times", "place.*"), "dictionary")
    found = again(places, dictionary)
    unsure = dictionary.join(several(dictionary), "core").select(*place, "core", "times", "n")
    unsure = _stored(entry_texts(texts, unsure, length), "entries")
    size = trigger_reach(length)
    while True:
        found = found.unionByName(_stored(compared_entries(unsure.filter(F.col("n") <= CROWD), length), "compared"))
        crowded = unsure.filter(F.col("n") > CROWD)
        if size == 1 or crowded.isEmpty():
            return found
        size = max(1, size // 8)
        cells = _stored(narrower_entries(crowded, length, size), "narrower-entries")
        entries = cells.groupBy("core", "phrase").agg(twice(F.sum("times")), lowest, F.first("data").alias("data"))
        dictionary = _stored(entries.select("core", "phrase", "times", "place.*", "data"), "narrower-dictionary")
        found = found.unionByName(again(cells.filter(F.col("times") == 1), dictionary))
        unsure = dictionary.join(several(dictionary), "core")


def without(data: bytes, starts: list[dict[str, int]], length: int, goes: Callable[[bytes], bool] | None = None) -> tuple[bytes, int]:
    """``data`` without the passages at ``starts``, and how many runs of bytes went. With
    ``goes``, only the runs for which it is true."""
    runs: list[list[int]] = []
    for first, last in sorted((s["first"], s["first"] + s["more"]) for s in starts):
        if runs and first <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], last + length)
        else:
            runs.append([first, last + length])
    if goes:
        runs = [r for r in runs if goes(data[r[0] : r[1]])]
    edges = [0, *(edge for run in runs for edge in run), len(data)]
    return b"".join(data[a:z] for a, z in zip(edges[::2], edges[1::2])), len(runs)


def remove_repeats(docs: DataFrame, length: int = 400, readable: bool = False, goes: Callable[[bytes], bool] | None = None) -> DataFrame:
    """Remove from every text of ``docs`` (doc_id, text) each byte that lies in a string
    of ``length`` bytes which also starts anywhere else in the texts.

    Returns ``row``, a struct of the other columns of ``docs``, ``kept``, the UTF-8
    bytes that stay, and ``n_bytes``, ``n_removed`` and ``n_spans``, the size of the
    text, the bytes removed and the runs they formed. With ``readable``, ``kept`` is text,
    without the characters that a cut left incomplete. With ``goes``, a run of repeated
    bytes is removed only if that function is true for it. Repeats are judged on the texts as
    they came, so every copy of a passage goes. Texts shorter than ``length`` stay
    whole, a null text counts as empty, repeated rows repeat each other, and no rows
    give no rows."""
    if length < 4 * GRAM:
        raise ValueError(f"length must be at least {4 * GRAM} bytes")
    ensure_checkpoint_dir(docs.sparkSession)
    found = repeated_passages(_keyed(docs), length).groupBy("doc", "sum").agg(F.collect_list(F.struct("first", "more")).alias("starts"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    texts = _keyed(docs.select("doc_id", "text", row), "row")
    joined = _compressed(texts).join(found, ["doc", "sum"], "left").select("row", "data", "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacked = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, made = [], []
            for text, starts in zip(batch["data"], batch["starts"]):
                data = unpacked(text.as_py())
                sizes.append(len(data))
                made.append(without(data, starts.as_py() or [], length, goes))
            counts = zip(*((n, n - len(k), r) for n, (k, r) in zip(sizes, made)))
            columns = [pa.array(c, pa.int64()) for c in counts] if made else [pa.array([], pa.int64())] * 3
            kept = pa.array([k.decode("utf-8", "ignore") for k, _ in made], pa.string()) if readable else pa.array([k for k, _ in made], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], kept, *columns], ["row", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = T.StructType([joined.schema["row"]]).add("kept", "string" if readable else "binary")
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return joined.mapInArrow(run, schema)
