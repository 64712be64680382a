"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. Hashes are polynomials over the bytes of a word modulo 2^64 and do
not depend on where the word stands, so equal words have equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql.types import StructType

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Any odd number works as base; its inverse modulo 2^64 shifts a hash back to position 0.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def pieces(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 2_000_000
           ) -> Iterator[pa.RecordBatch]:
    """Cut batches by rows so that each holds at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0)).astype(np.int64)
        total, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = total[start] - sizes[start]
            end = max(start + 1, int(np.searchsorted(total, before + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


class Words:
    """All words of a column of texts: ``row``, ``start`` and ``end`` of each, in order.

    A null text has no words. ``lower`` turns A-Z into a-z first; other letters stay.
    """

    def __init__(self, texts: pa.Array, lower: bool = True):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8)[offsets[0]:offsets[-1]] if buffer else np.zeros(0, np.uint8)
        self.offsets = offsets - offsets[0]
        self.data = LOWER[data] if lower else data
        n = len(data)
        solid = ~SPACE[data]
        edge = np.zeros(n + 1, bool)
        edge[self.offsets] = True
        before = np.concatenate(([False], solid))[:n] & ~edge[:n]
        after = np.concatenate((solid, [False]))[1:n + 1] & ~edge[1:]
        self.start = np.flatnonzero(solid & ~before)
        self.end = np.flatnonzero(solid & ~after) + 1
        self.row = np.searchsorted(self.offsets, self.start, "right") - 1
        self.count = np.bincount(self.row, minlength=len(texts)).astype(np.int64)
        self._sums: np.ndarray | None = None

    def hash(self, start: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """64-bit hash of every word, or of the given byte ranges."""
        if self._sums is None:
            n = len(self.data)
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
                (self.data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, n), dtype=np.uint64)))
            self._back = _powers(INVERSE, n + 1)
        start = self.start if start is None else start
        end = self.end if end is None else end
        return mix((self._sums[end] - self._sums[start]) * self._back[start])


def distinct_pairs(row: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (row, value) pairs, sorted."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    return row[new], value[new]


def first_of_row(counts: np.ndarray) -> np.ndarray:
    """Index of each row's first item in arrays that hold ``counts`` items per row."""
    return np.concatenate(([0], np.cumsum(counts)))[:-1]


def with_fields(schema: StructType, more: str) -> StructType:
    """The fields of ``schema`` followed by those of the DDL string ``more``."""
    return StructType([*schema.fields, *StructType.fromDDL(more).fields])
