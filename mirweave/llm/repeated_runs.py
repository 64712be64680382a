"""Runs of repeated words in texts: stretches that go round with a period.

The search uses a dictionary of basic factors. Every stretch of 1, 2, 4, 8, ... words gets a
name, equal stretches of a text the same one, and each name is made of the two names of half
its length. Where a stretch occurs again within twice its length, the distance is a possible
period. Occurrences that follow each other closely form arithmetic progressions, of which the
first members stand for all others. A period is then extended in both directions by comparing
names, from the longest to the shortest, and equal runs are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mirweave.llm.words import Words, mix, pieces, with_fields
from mirweave.session import ship_package

RUNS = "array<struct<start: long, length: long, period: long>>"


def basic_factors(values: np.ndarray, row: np.ndarray) -> list[np.ndarray]:
    """Names of the stretches of 1, 2, 4, ... words that begin at each word.

    Equal stretches of one row have equal names. One that occurs once, or passes the end of its
    row, has the name -1. The last level is the longest at which anything occurs twice.
    """
    levels: list[np.ndarray] = []
    at, key = np.arange(len(values)), values ^ mix(row.astype(np.uint64) + np.uint64(1))
    while len(at):
        _, which, times = np.unique(key, return_inverse=True, return_counts=True)
        again = times[which] > 1
        if not again.any():
            break
        names = np.full(len(values), -1, np.int32)
        names[at[again]] = which[again]
        levels.append(names)
        half = 1 << len(levels) - 1
        at = np.flatnonzero((names[:-half] >= 0) & (names[half:] >= 0) & (row[:-half] == row[half:]))
        key = names[at].astype(np.int64) << 32 | names[at + half]
    return levels


def proposals(names: np.ndarray, size: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, period) pairs from stretches of ``size`` words that occur again near by.

    Periods lie between ``least`` and 2 * ``size``. Occurrences at most half a stretch apart form a
    progression, whose step is a period. Between two progressions every distance is possible;
    each is proposed once from the first member of either.
    """
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    name = names[at]
    new = np.ones(len(at), bool)
    new[1:] = (name[1:] != name[:-1]) | (at[1:] - at[:-1] > size // 2)
    first, group = np.flatnonzero(new), np.cumsum(new) - 1
    second = np.flatnonzero(new[:-1] & ~new[1:])
    place, period = [at[second]], [at[second + 1] - at[second]]
    # Progressions are over half a stretch apart, so at most three more begin within two stretches.
    for step in (1, 2, 3):
        here = np.flatnonzero(group + step < len(first))
        later = first[group[here] + step]
        same = name[later] == name[here]
        place.append(at[here[same]])
        period.append(at[later[same]] - at[here[same]])
        here = np.flatnonzero(group >= step)
        before = first[group[here] - step]
        same = name[before] == name[here]
        place.append(at[before[same]])
        period.append(at[here[same]] - at[before[same]])
    place, period = np.concatenate(place), np.concatenate(period)
    fits = (period >= least) & (period <= 2 * size)
    # Neighbouring places with one period belong to one run.
    key = np.unique(period[fits] * len(names) + place[fits])
    key = key[np.concatenate(([True], key[1:] != key[:-1] + 1))] if len(key) else key
    return key % len(names), key // len(names)


def _extend(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``a`` on equal those from ``b`` on, or before them if ``back``."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        step, names = 1 << k, levels[k]
        x, y = (a - length - step, b - length - step) if back else (a + length, b + length)
        inside = (x >= 0) & (y < len(names))
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        length += step * (inside & (names[x] == names[y]) & (names[x] >= 0))
    return length


def find_runs(values: np.ndarray, row: np.ndarray, shortest: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, period) of every run in word hashes ``values``, by start and period.

    A run has at least ``shortest`` words and two periods, has no smaller period, and ends where
    the next word breaks it. Rows do not share runs.
    """
    levels, found = basic_factors(values, row), []
    # Shorter stretches than this one are not needed: a run holds it twice, a period apart.
    lowest = max((shortest + 1) // 2, 1).bit_length() - 1
    for k in range(lowest, len(levels)):
        place, period = proposals(levels[k], 1 << k, 1 if k == lowest else (1 << k) + 1)
        start = place - _extend(levels, place, place + period, True)
        end = place + period + _extend(levels, place, place + period, False)
        real = end - start >= np.maximum(shortest, 2 * period)
        found.append(np.stack((start, end, period))[:, real])
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = np.concatenate(found, axis=1)
    # A run also has the multiples of its period.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    once = np.ones(len(start), bool)
    once[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[once], end[once], period[once]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _joined(words: Words, keep: np.ndarray, rows: int) -> pa.Array:
    """The kept words of every row, joined by one space."""
    start, end, row = words.start[keep], words.end[keep], words.row[keep]
    last = np.ones(len(row), bool)
    last[:-1] = row[1:] != row[:-1]
    size = end - start + ~last
    total = np.concatenate(([0], np.cumsum(size)))
    source = np.arange(total[-1]) + np.repeat(start - total[:-1], size)
    data = words.data[np.minimum(source, max(len(words.data) - 1, 0))]
    data[total[1:][~last] - 1] = 32
    offsets = total[np.searchsorted(row, np.arange(rows + 1))]
    return pa.LargeStringArray.from_buffers(rows, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def mark_runs(documents: DataFrame, text: str = "text", shortest: int = 12) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every document; columns of these names are replaced.

    ``runs`` lists the longest stretches of at least ``shortest`` words that repeat with a period
    at least twice, each with its smallest period, in words from the start of the text.
    ``collapsed`` is the text without the words that any run repeats after its first period,
    with one space between words. Words are compared as they are written. Null, empty and blank
    texts have no runs and an empty ``collapsed``. Texts of any length are read whole, each in
    one task, in time and memory in proportion to their length times its logarithm.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c not in ("runs", "collapsed")]
    fields = pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            words = Words(batch.column(text), lower=False)
            start, length, period = find_runs(words.hash(), words.row, shortest)
            change = np.zeros(len(words.row) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            of = words.row[start]
            first = np.searchsorted(words.row, of)
            runs = pa.StructArray.from_arrays([pa.array(start - first), pa.array(length), pa.array(period)], fields=list(fields))
            offsets = pa.array(np.searchsorted(of, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.ListArray.from_arrays(offsets, runs),
                 _joined(words, np.cumsum(change)[:-1] == 0, batch.num_rows)], names=[*kept, "runs", "collapsed"])

    schema = with_fields(documents.select(*kept).schema, f"runs {RUNS}, collapsed string")
    return documents.select(*kept).mapInArrow(mark, schema)
