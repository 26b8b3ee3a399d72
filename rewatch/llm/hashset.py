"""A set of hashes of fixed size that every task can hold.

It has one bit for each value of a hash's lowest bits, so it may take a hash for a member
that is none, but never the other way round. Use it to leave out what cannot matter, and
decide the rest exactly."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 27  # 2**27 bits are 16 MB, whatever the number of members


class HashSet:
    def __init__(self, members: DataFrame, column: str | Column, bits: int = BITS):
        """The 64-bit hashes in ``column`` of ``members``, shipped to all tasks."""
        place = (F.col(column) if isinstance(column, str) else column).bitwiseAND(F.lit((1 << bits) - 1)) + 1
        blocks = members.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("block"))
        table = np.zeros(1 << (bits - 3), np.uint8)
        # At most 2**(bits - 15) rows of 4 KB come back.
        for block, bitmap in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("place"))).toLocalIterator():
            table[(block - 1) << 12 : block << 12] = np.frombuffer(bitmap, np.uint8)
        self.mask = np.uint64((1 << bits) - 1)
        self.table = members.sparkSession.sparkContext.broadcast(table)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each of ``hashes`` (unsigned) may be a member."""
        place = hashes & self.mask
        return (self.table.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
