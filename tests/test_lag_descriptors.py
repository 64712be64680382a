"""Lag-based descriptors, worked out position by position. All sequences are made up for the tests."""

from __future__ import annotations

import math
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from mirweave.functions.sequence import NUCLEOTIDES, RESIDUES
from mirweave.operators import autocorrelation as ac
from mirweave.sources.properties import zscore_over_residues

rng = random.Random(7)
DNA = ["ACGTACGTTGCATTA", "GGGGGGGG", "ACGTT", "ACG", "", "TTACGGATTACAGATTACA"]
PROTEINS = ["".join(rng.choices(RESIDUES, k=n)) for n in (4, 5, 9, 40)] + ["AAAAAAA", "", "MK"]


def values_of(k, names=("p", "q")):
    return {name: {"".join(w): rng.uniform(-1, 1) for w in product(NUCLEOTIDES, repeat=k)} for name in names}


RESIDUE_VALUES = {name: {r: rng.uniform(-3, 3) for r in RESIDUES} for name in ("h", "m")}
SCALED = {name: zscore_over_residues(v, RESIDUES) for name, v in RESIDUE_VALUES.items()}
MATRICES = {name: {a + b: rng.random() for a in RESIDUES for b in RESIDUES} for name in ("One", "Two")}


def check(spark, found, seqs, shortest, expected):
    """``found(frame)`` has the values of ``expected(sequence)`` for every sequence of ``shortest`` letters or more."""
    frame = spark.createDataFrame(list(enumerate(seqs)), "seq_id long, s string").repartition(2)
    got = {}
    for r in found(frame).collect():
        got.setdefault(r.seq_id, {})[r.feature] = r.value
    assert got == {i: {name: pytest.approx(v, abs=1e-10) if v is not None else None for name, v in expected(s).items()}
                   for i, s in enumerate(seqs) if len(s) >= shortest}


def mean(values):
    values = list(values)
    return sum(values) / len(values)


@pytest.mark.parametrize("k", [2, 3])
def test_covariances(spark, k):
    values = values_of(k)

    def expected(s):
        words = [s[i:i + k] for i in range(len(s) - k + 1)]
        c = {p: [v[w] - mean(v[x] for x in words) for w in words] for p, v in values.items()}
        return {(f"{p}.lag{d}" if p == q else f"{p}.{q}.lag{d}"): mean(c[p][i] * c[q][i + d] for i in range(len(words) - d))
                for p in values for q in values for d in (1, 2)}

    check(spark, lambda f: ac.covariance(f, values, k, 2, "acc"), DNA, 3 + k, expected)
    for mode, kind in (("ac", 1), ("cc", 2)):
        check(spark, lambda f, mode=mode: ac.covariance(f, values, k, 2, mode), DNA, 3 + k,
              lambda s, kind=kind: {n: v for n, v in expected(s).items() if n.count(".") == kind})


@pytest.mark.parametrize(("k_theta", "k_freq", "series"), [(2, 2, False), (2, 3, False), (3, 3, True), (2, 2, True)])
def test_pseudo_compositions(spark, k_theta, k_freq, series):
    values = values_of(k_theta)

    def expected(s):
        v = {p: [v[s[i:i + k_theta]] for i in range(len(s) - k_theta + 1)] for p, v in values.items()}
        n = len(s) - k_theta + 1
        if series:
            theta = {f"lambda.{d}.{p}": mean(x[i] * x[i + d] for i in range(n - d)) for d in (1, 2) for p, x in v.items()}
        else:
            theta = {f"lambda.{d}": mean(mean((x[i] - x[i + d]) ** 2 for x in v.values()) for i in range(n - d)) for d in (1, 2)}
        below = 1 + 0.1 * sum(theta.values())
        words = [s[i:i + k_freq] for i in range(len(s) - k_freq + 1)]
        shares = {"".join(w): words.count("".join(w)) / max(len(words), 1) / below for w in product(NUCLEOTIDES, repeat=k_freq)}
        return shares | {name: 0.1 * t / below for name, t in theta.items()}

    check(spark, lambda f: ac.pseudo_composition(f, values, k_theta, k_freq, series=series), DNA, 2 + k_theta, expected)


@pytest.mark.parametrize("kind", ["nmbroto", "moran", "geary"])
def test_residue_autocorrelations(spark, kind):
    def expected(s):
        out, n = {}, len(s)
        for p, z in SCALED.items():
            x = [z[r] for r in s]
            c = [v - mean(x) for v in x]
            squares = sum(v * v for v in c) if len(set(s)) > 1 else None
            for d in (1, 2, 3):
                pairs = range(n - d)
                if kind == "nmbroto":
                    out[f"{p}.lag{d}"] = mean(x[i] * x[i + d] for i in pairs)
                elif kind == "moran":
                    out[f"{p}.lag{d}"] = squares and mean(c[i] * c[i + d] for i in pairs) / (squares / n)
                else:
                    out[f"{p}.lag{d}"] = squares and (n - 1) / (2 * (n - d)) * sum((x[i] - x[i + d]) ** 2 for i in pairs) / squares
        return out

    check(spark, lambda f: ac.residue_autocorrelation(f, RESIDUE_VALUES, 3, kind), PROTEINS, 4, expected)


def test_sequence_order(spark):
    def taus(s, m):
        return {d: sum(MATRICES[m][s[i] + s[i + d]] ** 2 for i in range(len(s) - d)) for d in (1, 2, 3)}

    check(spark, lambda f: ac.soc_number(f, MATRICES, 3), PROTEINS, 4,
          lambda s: {f"{m}.lag{d}": t / (len(s) - d) for m in MATRICES for d, t in taus(s, m).items()})

    def quasi(s):
        out = {}
        for m in MATRICES:
            below = 1 + 0.1 * sum(taus(s, m).values())
            out |= {f"{m}.Xr.{r}": s.count(r) / below for r in RESIDUES} | {f"{m}.Xd.{d}": 0.1 * t / below for d, t in taus(s, m).items()}
        return out

    check(spark, lambda f: ac.qs_order(f, MATRICES, 3), PROTEINS, 4, quasi)


def test_pseudo_residue_compositions(spark):
    def expected(s, amphiphilic):
        x, n = {p: [z[r] for r in s] for p, z in SCALED.items()}, len(s)
        if amphiphilic:
            theta = {f"Pc2.{p}.{d}": mean(v[i] * v[i + d] for i in range(n - d)) for d in (1, 2, 3) for p, v in x.items()}
        else:
            theta = {f"Xc2.lambda{d}": mean(mean((v[i] - v[i + d]) ** 2 for v in x.values()) for i in range(n - d)) for d in (1, 2, 3)}
        below = 1 + 0.05 * math.fsum(theta.values())
        return {f"{'Pc1' if amphiphilic else 'Xc1'}.{r}": s.count(r) / below for r in RESIDUES} | {
            name: 0.05 * t / below for name, t in theta.items()}

    check(spark, lambda f: ac.paac(f, RESIDUE_VALUES, 3), PROTEINS, 4, lambda s: expected(s, False))
    check(spark, lambda f: ac.apaac(f, RESIDUE_VALUES, 3), PROTEINS, 4, lambda s: expected(s, True))


def test_many_sequences_are_read_a_few_at_a_time():
    sizes = []

    def kernel(batch):
        sizes.append(sum(len(s) for s in batch.to_pylist()))
        return np.array([[len(s), s.count("A")] for s in batch.to_pylist()], float)

    seqs = ["ACGT" * rng.randrange(1, 100) for _ in range(3000)] + ["A" * 120_000, "C"]
    found = ac.in_pieces(kernel, pa.array(["left out", *seqs]).slice(1))
    assert found.tolist() == [[len(s), s.count("A")] for s in seqs]
    assert all(size <= ac.LETTERS_AT_ONCE + 400 for size in sizes if size < 120_000)
    assert len(sizes) > 5
