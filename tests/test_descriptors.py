"""Sequence descriptors against direct Python computations on small hand-made rows."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from mirweave.functions.sequence import NUCLEOTIDES, RESIDUES
from mirweave.operators import autocorrelation as ac
from mirweave.operators import composition as comp
from mirweave.operators import positional as pos
from mirweave.operators.pstnp import pstnp

NT = ["ACGTACGTTGCA", "AC-GT", "A", "", "GGGGGGGG", "ACGT-ACGT-ACGTTT"]
AA = ["ACDEFGHIKLMNPQRSTVWYACDEFGHIKLMNPQRSTVWY", "MKV", "WWWWCCCC", "",
      "GAVLMIFYWKRHDESTCPNQGAVLMIFYWKRHDESTCPNQGAVLMIFYWKRHDESTCPNQ"]


def frame(spark, seqs, labels=None, roles=None):
    rows = [(i, (labels or [None] * len(seqs))[i], (roles or [None] * len(seqs))[i], s)
            for i, s in enumerate(seqs)]
    return spark.createDataFrame(rows, "seq_id bigint, label int, role string, s string")


def collect(df):
    return {(r["seq_id"], r["feature"]): r["value"] for r in df.collect()}


def assert_values(got, want, tol=1e-9):
    assert got.keys() == want.keys(), (sorted(got.keys() - want.keys())[:5],
                                       sorted(want.keys() - got.keys())[:5])
    for k, v in want.items():
        g = got[k]
        if v is None or (isinstance(v, float) and math.isnan(v)):
            assert g is None or math.isnan(g), (k, g, v)
        else:
            assert g is not None and abs(g - v) <= tol * max(1, abs(v)), (k, g, v)


def strip(s):
    return s.replace("-", "")


def test_kmer_matches_direct_count(spark):
    seqs = [strip(s) for s in NT]
    got = collect(comp.kmer(frame(spark, seqs), 2))
    want = {}
    for i, s in enumerate(seqs):
        n = len(s) - 1
        for w in ("".join(p) for p in itertools.product(NUCLEOTIDES, repeat=2)):
            c = sum(1 for j in range(n) if s[j:j + 2] == w)
            want[(i, w)] = c / n if n > 0 else 0.0
    assert_values(got, want)


def test_cksnap_example_and_direct(spark):
    got = collect(comp.cksnap(frame(spark, NT), 5))
    want = {}
    for i, s in enumerate(NT):
        if len(s) < 7:
            continue
        for g in range(6):
            pairs = [(s[j], s[j + g + 1]) for j in range(len(s) - g - 1)]
            valid = sum(1 for a, b in pairs if a != "-" and b != "-")
            for a, b in itertools.product(NUCLEOTIDES, repeat=2):
                c = sum(1 for x, y in pairs if x == a and y == b)
                want[(i, f"{a}{b}.gap{g}")] = c / valid if valid else 0.0
    assert_values(got, want)
    small = collect(comp.cks_pairs(frame(spark, ["AC-GT"]), NUCLEOTIDES, 0))
    assert small[(0, "AC.gap0")] == 0.5 and small[(0, "GT.gap0")] == 0.5


def test_anf_example(spark):
    got = collect(pos.anf(frame(spark, ["AACA"])))
    assert_values(got, {(0, "1"): 1.0, (0, "2"): 1.0, (0, "3"): 1 / 3, (0, "4"): 0.75})


def test_dde_absent_pairs_are_negative(spark):
    got = collect(comp.dde(frame(spark, ["MKV"])))
    tm = (comp.CODONS["A"] / 61) ** 2
    assert got[(0, "AA")] == pytest.approx(-tm / math.sqrt(tm * (1 - tm) / 2))


def test_ctriad_and_ctdd(spark):
    seqs = [strip(s) for s in AA if len(strip(s)) >= 3]
    got = collect(comp.ctriad(frame(spark, seqs)))
    cls = {r: i + 1 for i, g in enumerate(comp.TRIAD_CLASSES) for r in g}
    want = {}
    for i, s in enumerate(seqs):
        counts = {}
        for t in itertools.product(range(1, 8), repeat=3):
            counts[t] = sum(1 for j in range(len(s) - 2)
                            if (cls[s[j]], cls[s[j + 1]], cls[s[j + 2]]) == t)
        lo, hi = min(counts.values()), max(counts.values())
        for t, c in counts.items():
            want[(i, "".join(map(str, t)))] = (c - lo) / hi if hi else None
    assert_values(got, want)
    part = {"P": {r: (1 if r in "ACDEFG" else 2 if r in "HIKLMN" else 3) for r in RESIDUES}}
    got = collect(comp.ctdd(frame(spark, seqs), part))
    want = {}
    for i, s in enumerate(seqs):
        codes = [part["P"][r] for r in s]
        for g in (1, 2, 3):
            where = [j + 1 for j, c in enumerate(codes) if c == g]
            for q in (0, 25, 50, 75, 100):
                k = max(1, math.floor(q * len(where) / 100))
                want[(i, f"P.{g}.residue{q}")] = 100 * where[k - 1] / len(s) if where else 0.0
    assert_values(got, want)


def test_dac_and_moran_against_numpy(spark):
    seqs = [strip(s) for s in NT]
    words = ["".join(p) for p in itertools.product(NUCLEOTIDES, repeat=2)]
    props = {"p1": {w: float(i) for i, w in enumerate(words)},
             "p2": {w: float((i * 7) % 5) for i, w in enumerate(words)}}
    got = collect(ac.covariance(frame(spark, seqs), props, k=2, lag=2, mode="acc"))
    want = {}
    for i, s in enumerate(seqs):
        if len(s) < 5:
            continue
        toks = [s[j:j + 2] for j in range(len(s) - 1)]
        v = {p: np.array([props[p][t] for t in toks]) for p in props}
        c = {p: v[p] - v[p].mean() for p in props}
        for d in (1, 2):
            t = len(toks)
            for p in props:
                want[(i, f"{p}.lag{d}")] = float(np.dot(c[p][:t - d], c[p][d:]) / (t - d))
            for p, q in (("p1", "p2"), ("p2", "p1")):
                want[(i, f"{p}.{q}.lag{d}")] = float(np.dot(c[p][:t - d], c[q][d:]) / (t - d))
    assert_values(got, want)
    aa = [strip(s) for s in AA]
    vals = {"h": {r: float(i % 4) for i, r in enumerate(RESIDUES)}}
    got = collect(ac.residue_autocorrelation(frame(spark, aa), vals, 3, "moran"))
    z = np.array([vals["h"][r] for r in RESIDUES])
    z = (z - z.mean()) / z.std()
    zmap = dict(zip(RESIDUES, z))
    want = {}
    for i, s in enumerate(aa):
        if len(s) <= 3:
            continue
        x = np.array([zmap[r] for r in s])
        c = x - x.mean()
        den = (c @ c) / len(x)
        for d in (1, 2, 3):
            num = float(c[:-d] @ c[d:]) / (len(x) - d)
            want[(i, f"h.lag{d}")] = num / den if den != 0 else None
    assert_values(got, want)


def test_pstnp_leave_one_out(spark):
    seqs = ["ACGTA", "ACGTT", "TCGTA", "AC-TA", "GGGGG"]
    labels = [1, 0, 1, 1, None]
    roles = ["training", "training", "training", "testing", "training"]
    got = collect(pstnp(frame(spark, seqs, labels, roles)))
    train = [(s, lab) for s, lab, r in zip(seqs, labels, roles) if r == "training" and lab is not None]
    want = {}
    for i, (s, lab, r) in enumerate(zip(seqs, labels, roles)):
        is_train = r == "training" and lab is not None
        for j in range(len(s) - 2):
            tok = s[j:j + 3]
            if "-" in tok:
                want[(i, str(j + 1))] = 0.0
                continue
            shares = []
            for cls in (1, 0):
                n = sum(1 for _, lb in train if lb == cls) - (1 if is_train and lab == cls else 0)
                c = sum(1 for t, lb in train if lb == cls and t[j:j + 3] == tok) - (
                    1 if is_train and lab == cls else 0)
                shares.append(c / n if n else 0.0)
            want[(i, str(j + 1))] = shares[0] - shares[1]
    assert_values(got, want)


def test_ctd_custom_with_four_groups(spark):
    seqs = ["ACDEFGHIKLMNPQRSTVWY", "AAAACCCC", "MK"]
    part = {r: 1 + i % 4 for i, r in enumerate(RESIDUES)}
    got = collect(comp.ctd_custom(frame(spark, seqs), {"X": part}))
    want = {}
    for i, s in enumerate(seqs):
        codes = [part[r] for r in s]
        for g in range(1, 5):
            want[(i, f"X.G{g}")] = codes.count(g) / len(s)
            where = [j + 1 for j, c in enumerate(codes) if c == g]
            for q in (0, 25, 50, 75, 100):
                k = max(1, math.floor(q * len(where) / 100))
                want[(i, f"X.{g}.residue{q}")] = 100 * where[k - 1] / len(s) if where else 0.0
        for a in range(1, 5):
            for b in range(a + 1, 5):
                c = sum(1 for x, y in zip(codes, codes[1:]) if {x, y} == {a, b})
                want[(i, f"X.Tr{a}{b}")] = c / (len(s) - 1)
    assert_values(got, want)
