"""Stackers that are fitted together against single fits. All scores are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors

from mirweave.operators import stacking


@pytest.mark.parametrize("classes", [2, 3])
def test_stackers_equal_single_fits(spark, monkeypatch, classes):
    monkeypatch.setattr(stacking, "BLOCK_ROWS", 40)
    random = np.random.default_rng(classes)
    label, fold = random.integers(0, classes, 120), np.arange(120) % 3 + 1
    probs = {}
    for model, skill in (("a", 1.0), ("b", 0.3), ("c", 0.0)):
        p = random.random((120, classes)) + skill * np.eye(classes)[label]
        probs[model] = p / p.sum(1, keepdims=True)
    rows = [("s", "d", m, int(fold[i]), i, int(label[i]), p[i].tolist()) for m, p in probs.items() for i in range(120)]
    scores = spark.createDataFrame(rows, "study string, descriptor string, model string, fold int, seq_id long, label int, probs array<double>")
    found = {(r.models, r.fold): r.accuracy for r in stacking.stack_models(scores).collect()}
    subsets = [s for n in (2, 3) for s in itertools.combinations("abc", n)]
    assert set(found) == {("+".join(s), k) for s in subsets for k in (1, 2, 3)}
    single = LogisticRegression(regParam=0.01, standardization=False, tol=1e-12, maxIter=500)
    for subset, held_out in ((("a", "b"), 1), (("a", "b", "c"), 2)):
        x = np.hstack([probs[m][:, 1:] if classes == 2 else probs[m] for m in subset])
        data = [(float(y), Vectors.dense(v), int(k)) for y, v, k in zip(label, x, fold, strict=True)]
        data = spark.createDataFrame(data, ["label", "features", "fold"])
        model = single.fit(data.filter(data["fold"] != held_out))
        right = [r.label == r.prediction for r in model.transform(data.filter(data["fold"] == held_out)).collect()]
        assert found["+".join(subset), held_out] == pytest.approx(np.mean(right))
        w = np.zeros((x.shape[1] + 1, 1 if classes == 2 else classes))
        for _ in range(20):
            w = stacking.newton_step(w, stacking.curvature(x[fold != held_out], label[fold != held_out], w), 0.01)
        expected = np.array([model.predictProbability(Vectors.dense(v)).toArray() for v in x[:20]])
        assert np.allclose(stacking.probabilities(x[:20], w), expected[:, 1:] if classes == 2 else expected, atol=1e-5)
