"""Documents that share most of their word shingles, by exact Jaccard similarity.

Copies collapse to one set of shingles first. Two similar sets share at least one of their
first shingles, in an order that all sets follow and that puts common shingles last; sets
that meet on such a shingle form a group. A group is cut into tiles by size, since sets of
very different sizes cannot be similar. In a tile, each set has a hashed bitmap: a bit is
flipped for every shingle that hashes to it, so the bits in which two bitmaps differ are at
most as many as the shingles that only one set holds. That bounds the overlap from above,
and only sets that pass go on with their sorted shingles to the exact intersection.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.components import connected_components
from rewatch.functions.workspace import job_folder
from rewatch.llm.hashset import HashSet
from rewatch.llm.words import mixed, text_slices, word_hashes

COMMON = 1000  # a shingle that so many documents would be looked up by comes last
TILE = 1 << 21  # shingles of a tile that are compared in one task
HELD = 1 << 22  # shingles that a task counts at a time

_WEIGHT = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(hashes: np.ndarray, shingle: int) -> np.ndarray:
    """The distinct shingles of a text, given its words' hashes: sorted 64-bit numbers. Fewer
    words than a shingle has make one shingle; no words make none."""
    size = min(shingle, len(hashes))
    if not size:
        return hashes
    end = len(hashes) - size + 1
    found = hashes[:end] * _WEIGHT
    for further in range(1, size):
        found += hashes[further : further + end]
        found *= _WEIGHT
    found = mixed(found)
    found.sort()
    return found[np.append(True, found[1:] != found[:-1])]


def _sets(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        for part in text_slices(batch):
            texts = [text or b"" for text in part["text"].cast(pa.binary()).to_pylist()]
            hashes, starts = word_hashes(b"\n".join(texts))
            ends = np.searchsorted(starts, np.cumsum([len(text) + 1 for text in texts])).tolist()
            yield part, [shingle_set(hashes[first:end], shingle) for first, end in zip([0, *ends], ends)]


def _first(elements: np.ndarray, common: HashSet | None, percent: int) -> np.ndarray:
    """As many shingles of a set as it takes for every similar set to share one of them."""
    size = len(elements) - -(-percent * len(elements) // 100) + 1 if len(elements) else 0
    if common is not None:
        late = common.holds(elements)
        elements = np.concatenate([elements[~late], elements[late]])
    return elements[:size]


def _looked_up(docs: DataFrame, shingle: int, percent: int, common: HashSet | None, least: int) -> HashSet:
    """The shingles that at least ``least`` documents are looked up by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def table() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate([*held, np.empty(0, np.uint64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

        for _, sets in _sets(batches, shingle):
            held += [_first(elements, common, percent) for elements in sets]
            size += sum(map(len, held[-len(sets) :]))
            if size > HELD:
                yield table()
                held, size = [], 0
        yield table()

    counts = docs.mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return HashSet(counts.filter(F.col("n") >= least), "key")


def bitmap(elements: np.ndarray) -> bytes:
    """Two to four bits per shingle, 64 at least; each shingle flips the one it hashes to."""
    width = max(64, 1 << (2 * len(elements)).bit_length())
    places = (elements & np.uint64(width - 1)).astype(np.int64)
    return np.packbits(np.bincount(places, minlength=width) & 1).tobytes()


def _prints(docs: DataFrame, shingle: int, percent: int, common: HashSet, shared: HashSet) -> DataFrame:
    """(doc_id, n, digest, bits, keys) of every document; the last three are null where no
    other document can be similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, shingle):
            rows = []
            for elements in sets:
                keys = _first(elements, common, percent)
                keys = keys[shared.holds(keys)]
                rows.append((xxhash.xxh3_128_digest(elements), bitmap(elements), keys.view(np.int64)) if len(keys) else (None,) * 3)
            kinds = (pa.binary(), pa.binary(), pa.list_(pa.int64()))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)]
            sizes = pa.array([len(elements) for elements in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([part["doc_id"], sizes, *columns], ["doc_id", "n", "digest", "bits", "keys"])

    return docs.mapInArrow(run, "doc_id long, n long, digest binary, bits binary, keys array<long>")


def _elements(docs: DataFrame, shingle: int, wanted: DataFrame) -> DataFrame:
    """``wanted`` (digest, doc_id, ...) with the ``elements`` of each set."""
    wanted = wanted.withColumn("place", F.xxhash64("doc_id")).drop("doc_id")
    chosen = HashSet(wanted, "place")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        few = (b.filter(pa.array(chosen.holds(b["place"].to_numpy().view(np.uint64)))) for b in batches)
        for part, sets in _sets(few, shingle):
            data = [elements.tobytes() for elements in sets]
            yield pa.RecordBatch.from_arrays([part["place"], pa.array(map(xxhash.xxh3_128_digest, data), pa.binary()), pa.array(data, pa.binary())], ["place", "digest", "elements"])

    found = docs.select("text", F.xxhash64("doc_id").alias("place")).mapInArrow(run, "place long, digest binary, elements binary")
    return found.join(wanted, ["place", "digest"])


def _differ(bits: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits ^ one).sum(axis=1, dtype=np.int64)


def near_links(ids: np.ndarray, sizes: np.ndarray, bits: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets of a tile which may be similar by size and bitmap."""
    rest, queue, links = np.arange(len(ids)), [], []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        at = queue.pop()
        small, large = np.minimum(sizes[rest], sizes[at]), np.maximum(sizes[rest], sizes[at])
        near = (small * 100 >= large * percent) & (_differ(bits[rest], bits[at]) * (100 + percent) <= (small + large) * (100 - percent))
        links += [(int(ids[at]), int(ids[i])) for i in rest[near]]
        queue += rest[near].tolist()
        rest = rest[~near]
    return links


def spanning_links(ids: np.ndarray, bits: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join each class of similar sets, one fewer than its members: a set is only
    compared with those that no earlier one has reached."""
    sizes = np.array([len(s) for s in sets], np.int64)
    rest, queue, links = np.arange(len(ids)), [], []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        at = queue.pop()
        total = sizes[rest] + sizes[at]
        near = np.flatnonzero(_differ(bits[rest], bits[at]) * (100 + percent) <= total * (100 - percent))
        if not len(near):
            continue
        members = [sets[i] for i in rest[near].tolist()]
        place = np.searchsorted(sets[at], np.concatenate(members))
        same = sets[at][np.minimum(place, len(sets[at]) - 1)] == np.concatenate(members)
        overlap = np.add.reduceat(same, np.cumsum([0, *map(len, members[:-1])]), dtype=np.int64)
        reached = near[overlap * 100 >= (total[near] - overlap) * percent]
        links += [(int(ids[at]), int(ids[i])) for i in rest[reached]]
        queue += rest[reached].tolist()
        rest = np.delete(rest, reached)
    return links


def _matrix(column: pa.Array) -> np.ndarray:
    """Bitmaps as rows of one width: longer ones are folded, which keeps the bound."""
    rows = [np.frombuffer(bits, np.uint64) for bits in column.to_pylist()]
    width = min(map(len, rows))
    for at, bits in enumerate(rows):
        while len(bits) > width:
            bits = bits[: len(bits) // 2] ^ bits[len(bits) // 2 :]
        rows[at] = bits
    return np.stack(rows)


def _tiles(members: DataFrame, percent: int, undivided: int) -> DataFrame:
    """(hub, band, lo, hi, id): the tiles of the sets ``members`` (hub, id, n). A hub with up
    to ``undivided`` shingles is one tile. Otherwise its sets are banded by size: similar ones lie in one band
    or in neighbouring ones, and a tile covers two bands. Where that is still more than a
    task should hold, the sets are dealt to parts, and a tile covers two parts."""
    members = _stored(members, "overlap-members")
    hubs = members.groupBy("hub").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("sets")).filter("sets > 1")
    band = F.floor(F.log("n") / math.log(100 / percent)).cast("int")
    bands = F.when(F.col("total") > undivided, F.array(band, band - 1)).otherwise(F.array(F.lit(-1)))
    banded = members.join(hubs, "hub").select("hub", "id", "n", F.explode(bands).alias("band"))
    parts = banded.groupBy("hub", "band").agg(F.ceil(F.sum("n") / TILE).cast("int").alias("parts"))
    dealt = banded.join(parts, ["hub", "band"]).withColumn("mine", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.select("hub", "band", F.least("mine", "other").alias("lo"), F.greatest("mine", "other").alias("hi"), "id")


def _stored(frame: DataFrame, name: str) -> DataFrame:
    folder = job_folder(frame.sparkSession, name)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _links(docs: DataFrame, sets: DataFrame, shingle: int, percent: int) -> DataFrame:
    """(src, dst): links that lead from each of the ``sets`` of ``docs`` to all similar ones."""

    def gathered(rows: DataFrame, *columns: str) -> DataFrame:
        return rows.groupBy("hub", "band", "lo", "hi").agg(F.collect_list(F.struct(*columns)).alias("sets")).filter(F.size("sets") > 1)

    def table(links: list[tuple[int, int]]) -> pa.RecordBatch:
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in (held for batch in batches for held in batch["sets"]):
            ids, sizes, bits = held.values.flatten()
            yield table(near_links(ids.to_numpy(), sizes.to_numpy(), _matrix(bits), percent))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in (held for batch in batches for held in batch["sets"]):
            ids, bits, elements = held.values.flatten()
            yield table(spanning_links(ids.to_numpy(), _matrix(bits), [np.frombuffer(e, np.uint64) for e in elements.to_pylist()], percent))

    # All sets that are looked up by one shingle share a hub, the first of them.
    keys = sets.select("id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub < last").drop("last")
    met = keys.join(hubs, "key").select("hub", "id").distinct().join(sets.select("id", "n"), "id")
    tiles = _tiles(met, percent, 0).join(sets.select("id", "n", "bits"), "id")
    near = connected_components(gathered(tiles, "id", "n", "bits").mapInArrow(narrow, "src long, dst long"))
    # Each set's shingles move once, to the sets that its bitmap links it to.
    near = near.select(F.col("component").alias("hub"), F.col("node").alias("id")).join(sets.select("id", "n"), "id")
    tiles = _stored(_tiles(near, percent, TILE).join(sets.select("id", "digest", "doc_id", "bits"), "id"), "overlap-near")
    return gathered(_elements(docs, shingle, tiles), "id", "bits", "elements").mapInArrow(exact, "src long, dst long")


def overlap_classes(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents of ``docs`` (doc_id, text) that share at least ``percent`` percent
    of all their different shingles of ``shingle`` words. ASCII letters are lower-cased, words
    are anything between ASCII white space, and a shorter text is one shingle.

    Returns doc_id, ``n_shingles``, the number of different shingles, and ``component_id``,
    the smallest doc_id that links lead to, the document's own included. Null and empty
    texts have no shingles and no links. Repeated rows stay repeated; a null doc_id takes its
    class's smallest other one; no rows give no rows; other columns are ignored. Texts are
    read whole, however long."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    common = _looked_up(rows, shingle, percent, None, COMMON)
    shared = _looked_up(rows, shingle, percent, common, 2)
    prints = _stored(_prints(rows, shingle, percent, common, shared), "overlap-prints")
    sets = prints.filter("digest IS NOT NULL").dropDuplicates(["digest"])
    sets = _stored(sets.withColumn("id", F.monotonically_increasing_id()), "overlap-sets")

    linked = connected_components(_links(rows, sets, shingle, percent)).withColumnRenamed("node", "id")
    members = sets.select("digest", "id").join(linked, "id", "left").select("digest", F.coalesce("component", "id").alias("component"))
    firsts = prints.filter("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("first")).join(members, "digest")
    firsts = _stored(firsts, "overlap-classes")
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = firsts.join(smallest, "component").select("digest", "component_id")
    found = prints.select("doc_id", "n", "digest").join(classes, "digest", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
