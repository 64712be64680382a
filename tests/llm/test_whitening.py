"""Whitening against the eigenvectors of the full covariance. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from mirweave.llm import whitening


def table(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if x is None else float(x) for x in r], "w")
                                  for i, r in enumerate(rows)], "id long, embedding array<double>, whitened string")


def test_components_equal_the_eigenvectors(spark):
    random = np.random.default_rng(1)
    rows = random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) + 1e6
    model = whitening.fit(table(spark, rows), components=5)
    values, vectors = np.linalg.eigh(np.cov(rows.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert np.allclose(model.deviations**2, values[:5], rtol=1e-8)
    assert np.allclose(np.abs(np.sum(model.components * vectors[:, :5], axis=0)), 1, atol=1e-9)
    assert np.allclose(model.explained, values[:5] / values.sum(), rtol=1e-8)
    found = whitening.whiten(table(spark, rows), model)
    assert whitening.identity_error(found) < 1e-8
    expected = (rows - rows.mean(0)) @ model.components / model.deviations
    assert np.allclose([r.whitened for r in found.orderBy("id").collect()], expected, atol=1e-6)


def test_equal_deviations_and_flat_directions(spark):
    # Four corners of a square in three dimensions, of which one is constant, each twice.
    rows = [(x, y, 5) for x in (-1, 1) for y in (-1, 1)] * 2
    model = whitening.fit(table(spark, rows))
    assert np.allclose(model.deviations, [1, 1]) and np.allclose(model.components[2], 0)
    assert whitening.identity_error(whitening.whiten(table(spark, rows), model)) < 1e-12


def test_unusable_vectors_get_nothing(spark):
    good = [(1, 2), (3, 1), (0, 7), (3, 1)]
    bad = [None, [], (1, None), (math.nan, 1), (math.inf, 1), (1, 2, 3)]
    model = whitening.fit(table(spark, [*good, *bad]))
    assert model.count == 4 and np.allclose(model.sums, np.sum(good, axis=0))
    found = whitening.whiten(table(spark, [*good, *bad]), model).orderBy("id").collect()
    assert [r.whitened is None for r in found] == [False] * 4 + [True] * 6 and found[1].whitened == found[3].whitened
    for rows in ([], bad[:5], [(2, 2)] * 3):
        model = whitening.fit(table(spark, rows))
        found = whitening.whiten(table(spark, rows), model)
        assert found.count() == len(rows) and whitening.identity_error(found) == 0.0
