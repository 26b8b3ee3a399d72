"""Words of many texts at once, as numbers that numpy can compare."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE = 4 << 20  # bytes of text whose words are held at a time, but for one longer text


def text_slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows that hold about ``size`` bytes of text; no text is cut."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    part = np.cumsum(sizes) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for first, last in zip(edges, edges[1:]):
        if last > first:
            yield batch.slice(first, last - first)


class Codes(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word, in the order of their numbers."""
        return np.fromiter(map(xxhash.xxh3_64_intdigest, self), np.uint64, len(self))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit numbers over all bits; no two inputs meet."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair (left, right), order counting."""
    return mixed(left * np.uint64(0x9E3779B97F4A7C15) + mixed(right + np.uint64(0x632BE59BD9B4E019)))


BLOCK = 1 << 20  # bytes that are hashed at a time, and the rest of the last word

_SPACE = re.compile(rb"[ \t-\r]")
_BASE = 0x9E3779B97F4A7C15
# A number for each byte, the same for both cases of a letter and 0 for white space.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_BYTES[65:91] = _BYTES[97:123]
_BYTES[[32, *range(9, 14)]] = 0


def _powers(base: int, size: int) -> np.ndarray:
    """base**0 to base**size, modulo 2**64."""
    steps = np.full(size + 1, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_BASE, BLOCK + 4096), _powers(pow(_BASE, -1, 1 << 64), BLOCK + 4096)


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts): a 64-bit hash of every word of ``data`` with ASCII letters lower-
    cased, and the byte at which it begins. Words are anything between ASCII white space."""
    hashes, starts, at = [], [], 0
    while at < len(data):
        found = _SPACE.search(data, at + BLOCK - 1) if at + BLOCK < len(data) else None
        end = found.end() if found else len(data)
        part = _BYTES[np.frombuffer(data, np.uint8, end - at, at)]
        edges = np.flatnonzero(np.diff(part != 0, prepend=False, append=False))
        up, down = (_UP, _DOWN) if len(part) <= len(_UP) else (_powers(_BASE, len(part)), _powers(pow(_BASE, -1, 1 << 64), len(part)))
        sums = np.append(np.uint64(0), np.cumsum(part * up[: len(part)]))
        first = edges[::2]
        hashes.append(mixed((sums[edges[1::2]] - sums[first]) * down[first]))
        starts.append(first + at)
        at = end
    return np.concatenate([np.empty(0, np.uint64), *hashes]), np.concatenate([np.empty(0, np.int64), *starts])
