"""Packing documents into training sequences of several permitted lengths.

Pieces are placed from the longest to the shortest. A piece goes to the open sequence
that it fills best. If it fits none, a new sequence opens with the length that costs
least for each token it can be expected to hold: every length is filled on trial with
the pieces that are still to be placed and that no open sequence counts on.
At the end each sequence shrinks to the shortest length that holds its contents.

Pieces are dealt evenly to groups of a fixed mean size, each packed on its own; with
thousands of pieces in a group, the space lost to the division is negligible.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewatch.functions.workspace import ensure_checkpoint_dir

CAPACITIES = (2048, 4096, 8192, 16384)


def cost(capacity: int, longest: int) -> float:
    """What a sequence costs to train on: mostly in proportion to its length, with a
    share for attention that grows with the square."""
    return capacity * (1 + 0.1 * capacity / longest)


class Outlook:
    """The pieces still to be placed, by length, and how many of them no open sequence
    counts on (``free``)."""

    def __init__(self, lengths: list[int]):
        self.left = Counter(lengths)
        self.free = Counter(lengths)
        self.sizes = sorted({0, *lengths})
        self.below = [i - 1 for i in range(len(self.sizes))]  # skips sizes without free pieces

    def _largest(self, room: int) -> int:
        """The length of the largest free piece that fits, 0 if there is none."""
        at = end = bisect_right(self.sizes, room) - 1
        while end and not self.free[self.sizes[end]]:
            end = self.below[end]
        while at > end:
            self.below[at], at = end, self.below[at]
        return self.sizes[end]

    def placed(self, size: int) -> None:
        """A piece has found its place; those that are counted on go first."""
        self.left[size] -= 1
        self.free[size] = min(self.free[size], self.left[size])

    def trial(self, room: int) -> list[tuple[int, int]]:
        """The free pieces (length, how many) that fill ``room``, largest first."""
        taken = []
        while size := self._largest(room if not taken else min(room, taken[-1][0] - 1)):
            taken.append((size, min(self.free[size], room // size)))
            room -= size * taken[-1][1]
        return taken

    def open(self, need: int, capacities: list[int]) -> int:
        """The capacity of ``capacities`` to open for a piece of ``need`` tokens that
        has just been placed. The pieces it is expected to hold are no longer free."""
        trials = {c: self.trial(c - need) for c in capacities if c >= need}
        held = lambda c: need + sum(size * n for size, n in trials[c])
        best = min(trials, key=lambda c: (cost(c, capacities[-1]) / max(1, held(c)), c))
        for size, n in trials[best]:
            self.free[size] -= n
        return best


def best_fit(lengths: list[int], capacities: tuple[int, ...]) -> list[tuple[int, list[int]]]:
    """Sequences as (capacity, positions in ``lengths``); no length may exceed the
    largest capacity."""
    sizes = sorted(capacities)
    outlook = Outlook(lengths)
    members: list[list[int]] = []
    used: list[int] = []
    rooms: list[int] = []  # distinct free spaces, sorted
    with_room: dict[int, list[int]] = {}
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        need = lengths[i]
        outlook.placed(need)
        at = bisect_left(rooms, need)
        if at < len(rooms):
            room = rooms[at]
            chosen = with_room[room].pop()
            if not with_room[room]:
                del with_room[room], rooms[at]
        else:
            room = outlook.open(need, sizes)
            chosen = len(members)
            members.append([])
            used.append(0)
        members[chosen].append(i)
        used[chosen] += need
        room -= need
        if room not in with_room:
            insort(rooms, room)
            with_room[room] = []
        with_room[room].append(chosen)
    return [(sizes[bisect_left(sizes, n)], m) for n, m in zip(used, members)]


def pack(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES, group_pieces: int = 20_000) -> DataFrame:
    """Pack the documents of ``lengths`` (doc_id, length) into sequences.

    Returns sequence_id, capacity, used, and ``pieces``, an array of (doc_id, start,
    length). A document longer than the largest capacity is cut into pieces of that
    length and a rest. Every token of every document is in exactly one sequence;
    repeated rows are packed as often as they occur, and documents of no or null length
    take part with an empty piece. No rows give no rows; other columns are ignored."""
    ensure_checkpoint_dir(lengths.sparkSession)
    longest = max(capacities)
    size = F.coalesce(F.col("length").cast("long"), F.lit(0))
    whole = lengths.select("doc_id", size.alias("length"))
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(longest).cast("long"))
    pieces = whole.select("doc_id", F.explode(starts).alias("start"), F.col("length").alias("of")).select(
        "doc_id", "start", F.least(F.col("of") - F.col("start"), F.lit(longest)).alias("length")
    ).checkpoint()
    groups = max(1, round(pieces.count() / group_pieces))
    # The row number within a partition tells repeated rows apart, so that they spread too.
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "start", F.monotonically_increasing_id()), F.lit(groups)))
    struct = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])

    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")]).combine_chunks()
        bins = best_fit(group["length"].to_pylist(), capacities)
        order = pa.array([i for _, m in bins for i in m], pa.int64())
        ends = [0]
        for _, m in bins:
            ends.append(ends[-1] + len(m))
        taken = group.take(order).combine_chunks()
        columns = [taken[n].combine_chunks().cast(pa.int64()) if taken.num_rows else pa.array([], pa.int64()) for n in ("doc_id", "start", "length")]
        columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns]
        listed = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, fields=list(struct)))
        first = group["part"][0].as_py() << 32
        return pa.table({
            "sequence_id": pa.array([first + i for i in range(len(bins))], pa.int64()),
            "capacity": pa.array([c for c, _ in bins], pa.int64()),
            "pieces": listed,
        })

    kind = "array<struct<doc_id:bigint,start:bigint,length:bigint>>"
    packed = dealt.groupBy("part").applyInArrow(run, f"sequence_id long, capacity long, pieces {kind}")
    used = F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + p["length"])
    return packed.select("sequence_id", "capacity", used.alias("used"), "pieces")


def byte_lengths(docs: DataFrame) -> DataFrame:
    """(doc_id, length) for byte-level models: a text's UTF-8 bytes and one end mark."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(F.coalesce("text", F.lit(""))) + 1).alias("length"))
