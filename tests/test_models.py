"""Rankings, neighbours, clusters, curves and readers against direct computations."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from mirweave.operators import learners as ml
from mirweave.operators import metrics as mt
from mirweave.operators import selection as sel
from mirweave.sources.fasta import read_fasta
from mirweave.sources.profiles import read_residue_profiles


def test_equal_width_bins_example(spark):
    enc = spark.createDataFrame([(i, "f", v) for i, v in enumerate([0.0, 1.0, 1.5, 10.0])] +
                                [(i, "flat", 2.0) for i in range(4)],
                                "seq_id bigint, feature string, value double")
    got = {(r["seq_id"], r["feature"]): r["bin"] for r in sel.equal_width_bins(enc).collect()}
    assert [got[(i, "f")] for i in range(4)] == [1, 1, 2, 10]
    assert len({got[(i, "flat")] for i in range(4)}) == 1


def test_minmax_example(spark):
    enc = spark.createDataFrame([(i, "f", v) for i, v in enumerate([2.0, 4.0, 10.0])],
                                "seq_id bigint, feature string, value double")
    got = sorted(r["value"] for r in sel.minmax(enc).collect())
    assert got == pytest.approx([0.0, 0.2, 0.8])


def test_chi2_and_information_measures(spark):
    rng = random.Random(5)
    rows = []
    for i in range(60):
        label = i % 2
        rows.append((i, "good", float(label * 5 + rng.random()), label))
        rows.append((i, "noise", rng.random(), label))
    enc = spark.createDataFrame(rows, "seq_id bigint, feature string, value double, label int")
    binned = sel.equal_width_bins(enc)
    chi = {r["feature"]: r for r in sel.rank_scores(sel.chi2_scores(binned)).collect()}
    ig = {r["feature"]: r["score"] for r in sel.information_gain_scores(binned).collect()}
    mi = {r["feature"]: r["score"] for r in sel.mutual_information_scores(binned).collect()}
    assert chi["good"]["rank"] == 1
    for f in ig:
        assert ig[f] == pytest.approx(mi[f], abs=1e-12)
    # Brute-force chi-square of the informative feature.
    b = {(r["seq_id"]): r["bin"] for r in binned.filter("feature = 'good'").collect()}
    lab = {i: i % 2 for i in range(60)}
    bins = sorted(set(b.values()))
    total = 0.0
    for bb in bins:
        nb_ = sum(1 for i in b if b[i] == bb)
        for c in (0, 1):
            nc = sum(1 for i in b if lab[i] == c)
            o = sum(1 for i in b if b[i] == bb and lab[i] == c)
            e = nb_ * nc / 60
            total += (o - e) ** 2 / e
    assert chi["good"]["score"] == pytest.approx(total)


def test_stratified_folds_balance(spark):
    seqs = spark.createDataFrame([(i, i % 3 % 2) for i in range(103)], "seq_id bigint, label int")
    folds = sel.stratified_folds(seqs).collect()
    for lab in (0, 1):
        sizes = [sum(1 for r in folds if r["label"] == lab and r["fold"] == k) for k in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def _dbscan_cores(points, eps, min_pts):
    ids = [p[0] for p in points]
    vec = {p[0]: np.array(p[1]) for p in points}
    nbrs = {i: [j for j in ids if np.linalg.norm(vec[i] - vec[j]) <= eps] for i in ids}
    core = {i for i in ids if len(nbrs[i]) >= min_pts}
    comp, seen = {}, set()
    for c in sorted(core):
        if c in seen:
            continue
        stack = [c]
        seen.add(c)
        while stack:
            x = stack.pop()
            comp[x] = c
            for y in nbrs[x]:
                if y in core and y not in seen:
                    seen.add(y)
                    stack.append(y)
    return core, comp, nbrs


def test_roc_auc_matches_trapezoid(spark):
    rng = random.Random(1)
    rows = []
    for i in range(80):
        lab = i % 2
        s = round(min(1.0, max(0.0, rng.gauss(0.35 + 0.3 * lab, 0.2))), 1)
        rows.append(("st", "m", "d", 1, i, lab, [1 - s, s]))
    df = spark.createDataFrame(rows, "study string, model string, descriptor string, fold int, "
                                     "seq_id bigint, label int, probs array<double>")
    roc = mt.roc_curve(df).collect()
    pts = [(0.0, 0.0)]
    pos = sum(1 for r in rows if r[5] == 1)
    neg = len(rows) - pos
    for t in sorted({r[6][1] for r in rows}, reverse=True):
        tp = sum(1 for r in rows if r[6][1] >= t and r[5] == 1)
        fp = sum(1 for r in rows if r[6][1] >= t and r[5] == 0)
        pts.append((fp / neg, tp / pos))
    auc = sum((x1 - x0) * (y1 + y0) / 2 for (x0, y0), (x1, y1) in zip(pts, pts[1:]))
    assert roc[0]["auc"] == pytest.approx(auc)
    assert len(roc) == len(pts)
    pr = mt.pr_curve(df).collect()
    ppts = [(0.0, 1.0)]
    for t in sorted({r[6][1] for r in rows}, reverse=True):
        tp = sum(1 for r in rows if r[6][1] >= t and r[5] == 1)
        fp = sum(1 for r in rows if r[6][1] >= t and r[5] == 0)
        ppts.append((tp / pos, tp / (tp + fp)))
    pauc = sum((x1 - x0) * (y1 + y0) / 2 for (x0, y0), (x1, y1) in zip(ppts, ppts[1:]))
    assert pr[0]["auc"] == pytest.approx(pauc)


def test_read_fasta_records(spark):
    # Made-up FASTA upload for the test: CR endings, bare header, lower case, odd symbols.
    lines = [">s1|1|testing extra", "acgu\r", "NNAC", ">s2", ">s3|0", "", "ACGT*X", "stray"]
    rows = [("up.rna.fa", i + 1, ln) for i, ln in enumerate(["orphan"] + lines)]
    rows += [("up.protein.fa", 1, ">p1|1|training"), ("up.protein.fa", 2, "mkv*xB")]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r["file_name"], r["record_no"]): (r["name"], r["label"], r["role"], r["sequence"])
           for r in read_fasta(df).collect()}
    assert got == {
        ("up.rna.fa", 1): ("s1", 1, "testing", "ACGT--AC"),
        ("up.rna.fa", 2): ("s2", 0, "training", ""),
        ("up.rna.fa", 3): ("s3", 0, "training", "ACGT---T-A-"),
        ("up.protein.fa", 1): ("p1", 1, "training", "MKV---"),
    }


def test_read_residue_profiles_layouts(spark):
    # Made-up prediction files for the test.
    dis = ["header", "-----", "1\tM\t0.9\tD", "2\tK\t0.1\tO", "footer"]
    ss2 = ["# x", "", "1 M C 0.9 0.05 0.05", "2 K H 0.1 0.8 0.1"]
    rows = [("P1.dis", i + 1, ln) for i, ln in enumerate(dis)]
    rows += [("P1.ss2", i + 1, ln) for i, ln in enumerate(ss2)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r["source"], r["pos"]): (r["residue"], r["state"], list(r["values"]))
           for r in read_residue_profiles(df).collect()}
    assert got == {("dis", 1): ("M", "D", [0.9]), ("dis", 2): ("K", "O", [0.1]),
                   ("ss2", 1): ("M", "C", [0.9, 0.05, 0.05]), ("ss2", 2): ("K", "H", [0.1, 0.8, 0.1])}


def test_model_fold_summary_needs_two_folds(spark):
    rows = [("s", "m", "d", f, c, p, p, p, 10) for f, p in ((1, 0.5), (2, 0.7))
            for c in ("accuracy", "macro avg", "weighted avg")]
    rows += [("s", "m2", "d", 1, c, 0.9, 0.9, 0.9, 10) for c in ("accuracy", "macro avg", "weighted avg")]
    report = spark.createDataFrame(rows, "study string, model string, descriptor string, fold int, "
                                         "class string, precision double, recall double, f1 double, "
                                         "support bigint")
    got = {(r["model"], r["metric"]): r for r in mt.model_fold_summary(report).collect()}
    acc = got[("m", "accuracy")]
    assert acc["n"] == 2 and acc["mean"] == pytest.approx(0.6)
    assert acc["sd"] == pytest.approx(float(np.std([0.5, 0.7], ddof=1)))
    assert acc["upper"] - acc["mean"] == pytest.approx(12.706204736 * acc["sd"] / math.sqrt(2), rel=1e-6)
    assert set(m for (mod, m) in got if mod == "m") == {
        "accuracy", "macro_precision", "macro_recall", "macro_f1",
        "weighted_precision", "weighted_recall", "weighted_f1"}
    single = got[("m2", "accuracy")]
    assert single["n"] == 1 and single["mean"] is None and single["lower"] is None


def test_gaussian_mixture_takes_many_equal_vectors(spark):
    random = np.random.default_rng(1)
    shares = [*random.dirichlet(np.full(20, 5.0), 3000).tolist(), *[[0.0] * 20] * 40]
    rows = spark.createDataFrame([(i, Vectors.dense(v)) for i, v in enumerate(shares)], ["seq_id", "features"])
    found = {r.seq_id: r for r in ml.gaussian_mixture(rows).collect()}
    assert len(found) == len(shares) and all(math.isclose(sum(r.probs), 1) for r in found.values())
    alike = {found[i].cluster for i in range(3000, 3040)}
    assert len(alike) == 1
