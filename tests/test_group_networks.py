"""Correlations per group of samples, and encodings read back from text files."""

from __future__ import annotations

import math

import numpy as np
import pytest

from mirweave.operators import correlation
from mirweave.plans import selection
from mirweave.sources.encodings import read_encodings


def _values(spark, ids, seed=4):
    """Made-up expression of four features that move together, with gaps."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in ids:
        base = rng.normal()
        rows += [(i, f, float(base * k + rng.normal())) for k, f in enumerate("wxyz") if rng.random() > 0.1]
    return rows, spark.createDataFrame(rows, "sample_id string, feature string, value double")


def _correlation(rows, ids, a, b):
    by = {(i, f): v for i, f, v in rows if i in ids}
    both = [(by[i, a], by[i, b]) for i in ids if (i, a) in by and (i, b) in by]
    return len(both), np.corrcoef(np.array(both).T)[0, 1]


def test_folds_are_dealt_in_turn_by_id(spark):
    samples = [(f"s{i:02d}", "AD" if i % 3 else "NC") for i in range(23)]
    dealt = correlation.deal_folds(spark.createDataFrame(samples[::-1], "sample_id string, label string"))
    got = {row["sample_id"]: row["fold"] for row in dealt.collect()}
    for label in ("AD", "NC"):
        own = [i for i, of in samples if of == label]
        assert [got[i] for i in own] == [k % 5 for k in range(len(own))]


def test_fold_networks_see_training_samples_alone(spark):
    ids = [f"s{i:02d}" for i in range(40)]
    rows, values = _values(spark, ids)
    dealt = spark.createDataFrame([(i, k % 5) for k, i in enumerate(ids)], "sample_id string, fold int")
    found = correlation.fold_networks(values, dealt).collect()
    assert {row["fold"] for row in found} == set(range(5))
    for row in found:
        train = [i for k, i in enumerate(ids) if k % 5 != row["fold"]]
        n, r = _correlation(rows, train, row["a"], row["b"])
        assert (row["n"], row["r"]) == (n, pytest.approx(r))
    changed = spark.createDataFrame([(i, f, v * 9 if i in ids[::5] else v) for i, f, v in rows], values.schema)
    again = correlation.fold_networks(changed, dealt).filter("fold = 0").collect()
    held_out = {(row["a"], row["b"]): row["r"] for row in found if row["fold"] == 0}
    assert {(row["a"], row["b"]): pytest.approx(row["r"]) for row in again} == held_out


def test_samples_are_sent_once_for_all_folds(spark, monkeypatch):
    ids = [f"s{i:02d}" for i in range(40)]
    rows, values = _values(spark, ids)
    written = []
    materialise = correlation.materialise
    monkeypatch.setattr(correlation, "materialise", lambda df, path: written.append(materialise(df, path)) or written[-1])
    # One sample lies in two folds, so that each of them trains on it for the other.
    dealt = spark.createDataFrame([(i, k % 5) for k, i in enumerate(ids)] + [("s00", 1)], "sample_id string, fold int")
    found = correlation.fold_networks(values, dealt).filter("fold = 0").collect()
    assert written[0].count() == len(rows)
    for row in found:
        n, r = _correlation(rows, ["s00"] + [i for k, i in enumerate(ids) if k % 5], row["a"], row["b"])
        assert (row["n"], row["r"]) == (n, pytest.approx(r))


def test_correlation_change_between_groups(spark):
    ids = [f"s{i:02d}" for i in range(30)]
    rows, values = _values(spark, ids)
    labels = [(i, "north", "AD" if k % 2 else "NC") for k, i in enumerate(ids)] + [("none", "north", "MCI")]
    samples = spark.createDataFrame(labels, "sample_id string, cohort string, label string")
    found = {(row["a"], row["b"]): row for row in correlation.correlation_change(values, samples).collect()}
    assert len(found) == 6
    tests = []
    for (a, b), row in found.items():
        n1, r1 = _correlation(rows, ids[1::2], a, b)
        n2, r2 = _correlation(rows, ids[::2], a, b)
        z = (math.atanh(r1) - math.atanh(r2)) / math.sqrt(1 / (n1 - 3) + 1 / (n2 - 3))
        p = math.erfc(abs(z) / math.sqrt(2))
        assert (row["n_ad"], row["n_nc"]) == (n1, n2)
        assert (row["z"], row["p"]) == (pytest.approx(z), pytest.approx(p))
        tests.append((p, row["q"]))
    tests.sort()
    expected = [min(1, *(6 * p / (j + 1) for j, (p, _) in enumerate(tests) if j >= i), 1) for i in range(6)]
    assert [q for _, q in tests] == pytest.approx(expected)


def test_encodings_come_back_from_every_format(spark, table_dir):
    found = selection.import_encodings(spark, table_dir).collect()
    wide = {row["seq_id"]: row for row in selection._aac_wide(spark, table_dir).collect()}
    for kind in ("libsvm", "csv", "tsv", "arff"):
        got = sorted((row["label"], row["features"]) for row in found if row["format"] == kind)
        assert got == sorted((row["label"], row["values"]) for row in wide.values())
    named = {row["id"]: row["features"] for row in found if row["format"] == "named_tsv"}
    assert named == {str(key): row["values"] for key, row in wide.items()}


def test_encoding_files_of_other_tools(spark, tmp_path):
    (tmp_path / "a.arff").write_text("% made up for the test\r\n@relation x\r\n@data\r\n0.5,-1e-3,yes\r\n\r\n2,3,no\r\n")
    rows = read_encodings(spark, str(tmp_path / "a.arff"), "arff").collect()
    assert [(row["label"], row["features"]) for row in rows] == [(1, [0.5, -0.001]), (0, [2.0, 3.0])]
    with pytest.raises(ValueError, match="unknown format"):
        read_encodings(spark, str(tmp_path), "json")
