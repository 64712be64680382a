"""Studies across samples, cohorts and models against direct computations. All rows are made up for the tests."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from mirweave.operators import group_difference, metrics
from mirweave.plans import evaluation, models, network, registry

VALUES = "sample_id string, feature string, value double"
SAMPLES = "sample_id string, cohort string, label string"


def test_replicated_markers_equal_the_formulas(spark):
    random = np.random.default_rng(8)
    tests = [(f, c, float(random.normal()), float(random.random() + 0.01), float(random.random()), None if (f, c) == ("f1", "c2") else 1.0)
             for f in ("f0", "f1", "f2", "f3") for c in ("c1", "c2", "c3")]
    tests.append(("alone", "c1", 1.0, 1.0, 1.0, 1.0))
    rows = spark.createDataFrame(tests, "feature string, cohort string, difference double, u_ad double, u_nc double, t double")
    found = {r.feature: r for r in group_difference.replicated_markers(rows).collect()}
    assert set(found) == {"f0", "f1", "f2", "f3"}
    for name, r in found.items():
        d, u = np.array([(t[2], t[3] + t[4]) for t in tests if t[0] == name and t[5]]).T
        w = 1 / u
        excess = np.sum(w * (d - np.sum(w * d) / w.sum()) ** 2) - len(d) + 1
        tau2 = max(0, excess / (w.sum() - np.sum(w**2) / w.sum()))
        v = 1 / (u + tau2)
        assert (r.n_cohorts, r.same_direction) == (len(d), bool(np.all(d > 0) or np.all(d < 0)))
        assert (r.difference, r.std_error, r.tau2) == tuple(map(pytest.approx, (np.sum(v * d) / v.sum(), v.sum() ** -0.5, tau2)))
        assert r.p == pytest.approx(math.erfc(abs(r.difference / r.std_error) / math.sqrt(2))) and r.q >= r.p


def test_models_are_compared_by_the_folds_they_share(spark, tmp_path):
    accuracy = {("a", "x"): {1: 0.5, 2: 0.75, 3: 0.5}, ("a", "y"): {1: 0.25, 2: 0.75}, ("b", "x"): {2: 1.0, 3: 1.0, 4: 1.0}}
    rows = [("s", *who, fold, kind, v, v, v, 4) for who, folds in accuracy.items() for fold, v in folds.items()
            for kind in ("0", "accuracy", "macro avg", "weighted avg")]
    report = spark.createDataFrame(rows, "study string, model string, descriptor string, fold int, class string, precision double, "
                                         "recall double, f1 double, support long")
    evaluation.write_reports(report, str(tmp_path / "reports"))
    stored = evaluation.read_reports(spark, str(tmp_path / "reports"))
    assert sorted(stored.select(report.columns).collect()) == sorted(report.collect())
    missing = {tuple(r) for r in metrics.missing_folds(stored).collect()}
    assert missing == {("s", "a", "x", 4), ("s", "a", "y", 3), ("s", "a", "y", 4), ("s", "b", "x", 1)}
    found = {(r.model_a + r.descriptor_a, r.model_b + r.descriptor_b): r for r in
             metrics.compare_models(stored).filter("metric = 'accuracy'").collect()}
    assert {k: (r.n, r.missing, r.wins_a, r.wins_b) for k, r in found.items()} == {
        ("ax", "ay"): (2, 1, 1, 0), ("ax", "bx"): (2, 2, 0, 2), ("ay", "bx"): (1, 3, 0, 1)}
    r = found["ax", "ay"]
    # Differences 0.25 and 0; the 97.5% quantile of t with one degree of freedom is 12.7062.
    assert (r.difference, r.sd) == (0.125, pytest.approx(0.25 / math.sqrt(2)))
    assert r.upper - r.difference == pytest.approx(12.7062 * 0.125, rel=1e-5)
    assert metrics.compare_models(stored).select("metric").distinct().count() == 7


def test_sites_are_told_by_their_motif(spark):
    random = np.random.default_rng(1)
    draw = lambda: "".join(random.choice(list("ACGT"), 41))
    put = lambda s: s[:18] + "GACTG" + s[23:]
    examples = [(put(draw()), 1) for _ in range(500)] + [(draw(), 0) for _ in range(500)] + [("ACG", 1), (draw(), None)]
    windows = [(put(draw()), 1) for _ in range(200)] + [(draw(), 0) for _ in range(200)] + [("ACGT", None), ("", None)]
    known = spark.createDataFrame(examples, "sequence string, label int")
    found = models.score_sites(spark.createDataFrame(windows, "sequence string, truth int"), known).collect()
    for truth in (0, 1):
        assert np.mean([r.predicted == truth for r in found if r.truth == truth]) >= 0.9
    assert all(r.probability is None and r.predicted is None for r in found if r.truth is None)
    assert models.score_sites(known, known.filter("label = 1")).filter("predicted is not null").count() == 0


def test_importance_of_saved_inputs(spark, tmp_path):
    random = np.random.default_rng(2)
    samples = spark.createDataFrame([(f"s{i}", ("AD", "NC")[i % 2]) for i in range(60)], "sample_id string, label string")
    inputs = [(f"s{i}", "expr", f, v) for i in range(60) for f, v in
              (("tells", float(i % 2)), ("noise", float(random.random())), ("flat", 1.0), ("flat2", 1.0))]
    known = spark.createDataFrame(inputs, "sample_id string, view string, feature string, value double")
    registry.fit_models(samples, known, str(tmp_path / "m"), 20, ["expr", "meta"])
    found = {(r.views, r.feature): (r["rank"], r.importance) for r in registry.saved_importance(spark, str(tmp_path / "m")).collect()}
    assert found["expr", "tells"][0] == 1 and sum(v for (views, _), (_, v) in found.items() if views == "expr") == pytest.approx(1)
    assert found["expr", "flat"] == (3, 0.0) and found["expr", "flat2"] == (4, 0.0)
    assert found["meta", "age"] == (1, 0.0) and len(found) == 7


def test_held_out_samples_do_not_bear_on_their_folds_vectors(spark, data_root):
    random = np.random.default_rng(6)
    rows = []
    for i in range(60):
        factor = random.normal(size=3)
        rows += [(f"s{i:02d}", f"f{k:02d}", float(abs(factor[k % 3] * 2 + random.normal() + 5))) for k in range(24)]
    dealt = spark.createDataFrame([(f"s{i:02d}", i % 5) for i in range(60)], "sample_id string, fold int")
    base = os.path.join(data_root, "sf0.001")
    tables = []
    for change in (1.0, 3.0):  # all values of one sample of fold 0 grow threefold
        values = spark.createDataFrame([(s, f, v * change if s == "s05" else v) for s, f, v in rows], VALUES)
        found = network.embed_patients(spark, base, values, dealt)
        tables.append({(r.fold, r.sample_id): np.array(r.embedding) for r in found.collect()})
        assert found.filter("held_out").count() == 60
    before, after = tables
    assert len(before) == 300 and all(len(v) == 512 for v in before.values())
    same = {key: np.allclose(v, after[key], atol=1e-6) for key, v in before.items()}
    assert all(same[0, s] for f, s in same if f == 0) and not any(same[1, s] for f, s in same if f == 1)


def test_written_tables_hold_what_is_returned(spark, data_root):
    base = os.path.join(data_root, "odd")
    assert sorted(network.sample_table(spark, base).select("sample_id").collect()) == sorted(
        network.cohort_assembly(spark, base).select("sample_id").collect())
    records = network.sequence_table(spark, base)
    assert os.path.basename(records.inputFiles()[0]).startswith("part-")
    assert records.count() == network.read_fasta(spark, base).count() == records.select("file_name", "record_no").distinct().count()
