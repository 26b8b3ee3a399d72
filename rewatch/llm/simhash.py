"""Near-duplicate documents by SimHash fingerprints.

A fingerprint holds one bit per bit position of its shingles' 64-bit hashes: the
majority over all shingles, repeats included. Documents link when their fingerprints
differ in few bits, and classes are the connected components of these links.

The fingerprint is cut into blocks. With ``b`` blocks and at most ``d`` differing
bits, two close fingerprints agree on at least ``b - d`` whole blocks (pigeonhole), so
joining on every choice of ``b - d`` blocks finds every close pair. Copies collapse to
one fingerprint first. The fingerprints that meet on one key are linked by a spanning
forest instead of by all their pairs, and a key with very many of them is cut into
parts that meet two by two.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rewatch.functions.components import connected_components
from rewatch.functions.workspace import ensure_checkpoint_dir

PART = 512  # fingerprints of one key that are compared at a time

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of one text as an unsigned 64-bit number: ASCII letters are lower-
    cased, words are runs of anything but ASCII white space, shingles are hashed with
    XXH64 (seed 42). A text with fewer words than a shingle counts as one shingle; one
    without words, or null, has fingerprint zero."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate(([0], ends[: n - 1] + 1)).tolist()
    stops = ends[len(words) - n :].tolist()
    votes = np.zeros(2048, np.int64)
    for at in range(0, n, 1 << 16):  # keeps very long texts in bounded memory
        of = [xxhash.xxh64_intdigest(line[a:z], 42) for a, z in zip(starts[at : at + (1 << 16)], stops[at : at + (1 << 16)])]
        lanes = np.array(of, dtype="<u8").view(np.uint8).reshape(-1, 8) + _LANES
        votes += np.bincount(lanes.ravel(), minlength=2048)
    ones = np.einsum("lv,vb->lb", votes.reshape(8, 256), _BITS).ravel()
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle: int = 3, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fp) of every row of ``docs`` (doc_id, text), and its columns ``carried``;
    fp is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], dtype=np.uint64)
            columns = [batch["doc_id"].cast(pa.int64()), pa.array(fps.view(np.int64)), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "fp", *carried])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carried)
    schema = T.StructType().add("doc_id", "long").add("fp", "long")
    return rows.mapInArrow(run, T.StructType(schema.fields + rows.schema.fields[2:]))


def _block_keys(fp: Column, max_bits: int, blocks: int) -> Column:
    """One key per choice of ``blocks - max_bits`` blocks: the fingerprint with all
    other bits cleared, next to the choice's number."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum(((1 << (edges[i + 1] - edges[i])) - 1) << edges[i] for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    return F.array(*[F.struct(F.lit(i).alias("choice"), fp.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])


def spanning_links(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of each component under ``max_bits``, one
    fewer than its members. Each fingerprint is only compared with those that no
    earlier one has reached, so a dense group costs little more than its size."""
    rest, links = np.unique(fps), []
    queue: list[int] = []
    while len(rest):
        if not queue:
            queue, rest = [int(rest[0])], rest[1:]
        at = queue.pop()
        near = np.bitwise_count((rest ^ np.int64(at)).view(np.uint64)) <= max_bits
        reached = rest[near].tolist()
        links += [(at, x) for x in reached]
        queue += reached
        rest = rest[~near]
    return links


def close_links(distinct: DataFrame, max_bits: int = 3, blocks: int = 5) -> DataFrame:
    """Links (src, dst) between the distinct fingerprints ``fp`` such that two of them
    are connected exactly if steps of at most ``max_bits`` bits lead from one to the
    other. ``blocks`` must be larger than ``max_bits``; more blocks make longer keys."""
    if not 0 <= max_bits < blocks <= 64:
        raise ValueError("blocks must be larger than max_bits, and at most 64")
    keyed = distinct.select("fp", F.explode(_block_keys(F.col("fp"), max_bits, blocks)).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    parts = F.ceil(F.col("n") / PART).cast("int")
    met = keyed.join(sizes, "key").select("key", "fp", parts.alias("parts"), F.pmod(F.xxhash64("fp"), parts).cast("int").alias("mine"))
    met = met.select("key", "fp", "mine", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    groups = (
        met.groupBy("key", F.least("mine", "other").alias("lo"), F.greatest("mine", "other").alias("hi"))
        .agg(F.collect_list("fp").alias("fps"))
        .filter(F.size("fps") > 1)
        .select("fps")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for fps in batch["fps"] for x in spanning_links(fps.values.to_numpy(), max_bits)]
            pairs = np.array(links, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    return groups.mapInArrow(run, "src long, dst long")


def _classes(prints: DataFrame, order: Column, max_bits: int, blocks: int) -> DataFrame:
    """(fp, component_id) for every fingerprint of ``prints``: the smallest ``order`` of
    all rows in its class."""
    distinct = prints.groupBy("fp").agg(F.min(order).alias("first")).checkpoint()
    linked = connected_components(close_links(distinct.select("fp"), max_bits, blocks))
    # Component numbers are fingerprints; each stands for its smallest document.
    members = distinct.join(linked.withColumnRenamed("node", "fp"), "fp", "left")
    members = members.select("fp", "first", F.coalesce("component", "fp").alias("component")).checkpoint()
    firsts = members.groupBy("component").agg(F.min("first").alias("component_id")).checkpoint()
    return members.join(firsts, "component").select("fp", "component_id").checkpoint()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3, blocks: int = 5) -> DataFrame:
    """The near-duplicate class of every document of ``docs`` (doc_id, text).

    Returns doc_id, ``fingerprint`` (16 lower-case hexadecimal digits) and
    ``component_id``, the smallest doc_id that links lead to, the document's own
    included. Null and empty texts have fingerprint zero and link like any other.
    Repeated rows stay repeated; no rows give no rows; other columns are ignored."""
    ensure_checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, shingle).checkpoint()
    classes = _classes(prints, F.col("doc_id"), max_bits, blocks)
    return prints.join(classes, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, shingle: int = 3, max_bits: int = 3, blocks: int = 5) -> DataFrame:
    """``docs`` without near-duplicates: of each class one row stays, with all columns.
    It is the one with the smallest doc_id; rows without a doc_id come last, and a hash of
    the row decides between those that share one."""
    ensure_checkpoint_dir(docs.sparkSession)
    name = "row_hash"
    while name in docs.columns:
        name += "_"
    hashed = docs.withColumn(name, F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if "map<" not in kind]))
    prints = with_fingerprints(hashed, shingle, (name,)).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(name).alias("row_hash"))
    first = _classes(prints, order, max_bits, blocks).select("component_id.doc_id", "component_id.row_hash").distinct()
    same = hashed["doc_id"].eqNullSafe(first["doc_id"]) & (hashed[name] == first["row_hash"])
    return hashed.join(first, same, "left_semi").dropDuplicates(["doc_id", name]).drop(name)
