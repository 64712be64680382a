"""Repeated runs against a direct search over all periods. All texts are made up for the tests."""

from __future__ import annotations

import re

import numpy as np
import pytest

from mirweave.llm import repeated_runs
from mirweave.llm.words import mix


def runs_by_period(words, shortest):
    """Every run of ``words``, found by comparing the text with itself at every distance."""
    smallest = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, 2 * period):
                smallest.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((s, e - s, p) for (s, e), p in smallest.items()), key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("shortest", [1, 2, 5, 12, 20])
def test_runs_equal_a_direct_search(shortest):
    random = np.random.default_rng(shortest)
    for _ in range(400):
        rows = [random.integers(0, random.integers(1, 4), random.integers(0, 80)) for _ in range(3)]
        # Two progressions of one step that do not fit together hold runs of many periods.
        rows.append(np.array([0, 1] * 12 + [0] + [0, 1] * 12)[random.integers(0, 9):])
        period, start = random.integers(1, 15), random.integers(0, 20)
        rows.append(np.array([i if i < start else (i - start) % period for i in range(60)]))
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        found = repeated_runs.find_runs(mix(np.concatenate(rows).astype(np.uint64) + np.uint64(9)), row, shortest)
        first = np.searchsorted(row, np.arange(len(rows)))
        expected = [(s + first[i], n, p) for i, words in enumerate(rows) for s, n, p in runs_by_period(list(words), shortest)]
        assert list(zip(*(c.tolist() for c in found), strict=True)) == expected


def test_marked_texts(spark):
    texts = ["A b  c " * 5 + "end", "Once only", None, "", " \n\t", "x " * 100_000, "no runs\x0bat all", "ü 漢 " * 9, "A b  c " * 5 + "end"]
    rows = [(i, t, "old", 1) for i, t in enumerate(texts)]
    rows = spark.createDataFrame(rows, "id long, text string, runs string, start int")
    found = repeated_runs.mark_runs(rows).orderBy("id").collect()
    for r in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.id] or "")
        runs = runs_by_period(words, 12) if len(words) < 1000 else [(0, 100_000, 1)]
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert [tuple(run) for run in r.runs] == runs and r.text == texts[r.id] and r.start == 1
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
    assert found[0].collapsed == "A b c end" and repeated_runs.mark_runs(rows.limit(0)).count() == 0
