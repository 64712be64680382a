"""Lag-based descriptors: auto/cross covariance, pseudo compositions, sequence order.

Every one of these combines property values of symbols (or words) at positions i and
i+d for many lags d. Many sequences of an Arrow batch are read as one array of letter codes,
in which every sequence has its stretch. A lag is then one product of two shifted arrays,
summed sequence by sequence, so there is no Python call per sequence. Values come back
in a fixed order and are expanded in place against the literal list of feature names.
Sequences are independent, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mirweave.functions.sequence import NUCLEOTIDES, RESIDUES, kmers
from mirweave.session import ship_package
from mirweave.sources.properties import zscore_over_residues


def _codes(alphabet: str) -> np.ndarray:
    table = np.full(256, -1, dtype=np.int64)
    for i, ch in enumerate(alphabet):
        table[ord(ch)] = i
    return table


#: Letters read at once, or one sequence: some arrays have a column for every pair of properties.
LETTERS_AT_ONCE = 50_000
_NT = _codes(NUCLEOTIDES)
_AA = _codes(RESIDUES)


class Words:
    """All overlapping k-letter words of a batch of sequences, by their place in lexical order.

    ``row`` tells whose word it is and ``count`` how many a sequence has.
    """

    def __init__(self, sequences: pa.Array, k: int = 1, table: np.ndarray = _NT, base: int = 4):
        sequences = sequences.cast(pa.large_string())
        ends = np.frombuffer(sequences.buffers()[1], np.int64)[sequences.offset:sequences.offset + len(sequences) + 1]
        letters = np.frombuffer(sequences.buffers()[2] or b"", np.uint8)[ends[0]:ends[-1]]
        length = np.diff(ends)
        self.count = np.maximum(length - k + 1, 0)
        self.row = np.repeat(np.arange(len(length)), self.count)
        start = np.arange(len(self.row)) - np.repeat(np.cumsum(self.count) - self.count - (ends[:-1] - ends[0]), self.count)
        code, self.index = table[letters], np.zeros(len(start), np.int64)
        for j in range(k):
            self.index = self.index * base + code[start + j]

    def sums(self, values: np.ndarray, lag: int = 0) -> np.ndarray:
        """Sum over every sequence of ``values``, one for each word that has another one ``lag`` places on.

        Values may have further columns. A sequence without such a word gets 0.
        """
        inside = self.row[lag:] == self.row[:len(self.row) - lag]
        flat = values.reshape(len(values), -1)[inside]
        row, width = self.row[:len(self.row) - lag][inside], flat.shape[1]
        total = np.zeros((len(self.count), width))
        start = np.flatnonzero(np.diff(row, prepend=-1))
        if len(start):
            total[row[start]] = np.add.reduceat(flat, start)
        return total.reshape(len(self.count), *values.shape[1:])

    def frequencies(self, words: int) -> np.ndarray:
        """How often each of the ``words`` possible words occurs in each sequence."""
        return np.bincount(self.row * words + self.index, minlength=len(self.count) * words).reshape(-1, words).astype(float)


def lagged(values: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """The values of all words but the last ``lag``, and those ``lag`` places on."""
    return values[:len(values) - lag], values[lag:]


def in_pieces(kernel: Callable[[pa.Array], np.ndarray], batch: pa.Array) -> np.ndarray:
    """The values of ``kernel`` for a batch, computed for about ``LETTERS_AT_ONCE`` letters at a time."""
    total = np.cumsum(np.asarray(pa.compute.binary_length(batch)), dtype=np.int64)
    start = np.flatnonzero(np.diff(total // LETTERS_AT_ONCE, prepend=-1))
    return np.concatenate([kernel(batch.slice(a, b - a)) for a, b in zip(start, [*start[1:], len(batch)], strict=True)])


def apply_kernel(seqs: DataFrame, kernel: Callable[[pa.Array], np.ndarray], names: Sequence[str],
                 col: str = "s") -> DataFrame:
    """Run ``kernel`` on batches of sequences and expand its values into (seq_id, feature, value).

    The kernel returns a row of values, in the order of ``names``, for each sequence.
    """
    ship_package(seqs.sparkSession)

    @F.arrow_udf(ArrayType(DoubleType()))
    def _run(batch: pa.Array) -> pa.Array:
        values = in_pieces(kernel, batch) if len(batch) else np.zeros((0, len(names)))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * len(names), pa.int32()), pa.array(values.ravel()))

    names_lit = F.array(*[F.lit(n) for n in names])
    vals = _run(F.col(col))
    pairs = F.transform(vals, lambda v, i: F.struct(F.get(names_lit, i).alias("feature"),
                                                    v.alias("value")))
    return seqs.select("seq_id", F.inline(pairs)).select(
        "seq_id", "feature",
        F.when(F.isnan("value"), F.lit(None)).otherwise(F.col("value")).alias("value"))


def _prop_matrix(values: dict[str, dict[str, float]], k: int) -> np.ndarray:
    """A row of property values for every word."""
    words = kmers(NUCLEOTIDES, k)
    return np.array([[values[p][w] for p in values] for w in words], dtype=float).reshape(len(words), len(values))


# --- nucleotide auto and cross covariance ---------------------------------------------

def covariance(seqs: DataFrame, values: dict[str, dict[str, float]], k: int = 2, lag: int = 2,
               mode: str = "ac") -> DataFrame:
    """Auto ("ac"), cross ("cc") or both ("acc") covariance of word property values.

    With T = L-k+1 words and centred values c_p, feature p.lag<d> (auto) is
    sum_i c_p(i) c_p(i+d) / (T-d); p.q.lag<d> (cross, p != q) pairs c_p(i) with c_q(i+d).
    Sequences with L < lag + k + 1 give no rows.
    """
    props = list(values)
    mat = _prop_matrix(values, k)
    auto = [(a, a) for a in range(len(props))] if mode in ("ac", "acc") else []
    cross = ([(a, b) for a in range(len(props)) for b in range(len(props)) if a != b]
             if mode in ("cc", "acc") else [])
    names = [f"{props[a]}.lag{d}" for a, _ in auto for d in range(1, lag + 1)]
    names += [f"{props[a]}.{props[b]}.lag{d}" for a, b in cross for d in range(1, lag + 1)]
    one, other = np.array(auto + cross, int).reshape(-1, 2).T

    def kernel(batch: pa.Array) -> np.ndarray:
        words = Words(batch, k)
        v = mat[words.index]
        c = v - (words.sums(v) / words.count[:, None])[words.row]
        out = []
        for d in range(1, lag + 1):
            here, there = lagged(c, d)
            out.append(words.sums(here[:, one] * there[:, other], d) / (words.count - d)[:, None])
        return np.stack(out, axis=2)

    eligible = seqs.filter(F.length("s") >= lag + k + 1)
    return apply_kernel(eligible, kernel, names)


# --- pseudo compositions -------------------------------------------------------------

def _composed(counts: np.ndarray, theta: np.ndarray, w: float) -> np.ndarray:
    """Counts and weighted factors, both divided by 1 + the weighted sum of the factors."""
    return np.hstack((counts, w * theta)) / (1 + w * theta.sum(1, keepdims=True))


def pseudo_composition(seqs: DataFrame, values: dict[str, dict[str, float]], k_theta: int,
                       k_freq: int, lam: int = 2, w: float = 0.1, series: bool = False) -> DataFrame:
    """Word frequencies plus sequence-order factors, both divided by D = 1 + w * sum(theta).

    Parallel form: theta(d) = mean over i of mean over properties of
    (v(t_i) - v(t_{i+d}))^2, features 'lambda.<d>'. Series form: theta(d, p) = mean over
    i of v_p(t_i) v_p(t_{i+d}), features 'lambda.<d>.<p>'. Frequencies are counts of
    k_freq-words over (L - k_freq + 1). Sequences with L < lam + k_theta give no rows.
    """
    props = list(values)
    mat = _prop_matrix(values, k_theta)
    words = kmers(NUCLEOTIDES, k_freq)
    if series:
        names = words + [f"lambda.{d}.{p}" for d in range(1, lam + 1) for p in props]
    else:
        names = words + [f"lambda.{d}" for d in range(1, lam + 1)]

    def kernel(batch: pa.Array) -> np.ndarray:
        found, counted = Words(batch, k_theta), Words(batch, k_freq)
        theta = _products(found, mat[found.index], lam) if series else _differences(found, mat[found.index], lam)
        return _composed(counted.frequencies(len(words)) / np.maximum(counted.count, 1)[:, None], theta, w)

    eligible = seqs.filter(F.length("s") >= lam + k_theta)
    return apply_kernel(eligible, kernel, names)


def _products(words: Words, v: np.ndarray, lam: int) -> np.ndarray:
    """Per lag and property, the mean product of values that far apart."""
    return np.hstack([words.sums(np.multiply(*lagged(v, d)), d) / (words.count - d)[:, None] for d in range(1, lam + 1)])


def _differences(words: Words, v: np.ndarray, lam: int) -> np.ndarray:
    """Per lag, the mean squared difference of values that far apart, over all properties."""
    return np.stack([words.sums((np.subtract(*lagged(v, d)) ** 2).mean(1), d) / (words.count - d) for d in range(1, lam + 1)], axis=1)


# --- residue autocorrelation ---------------------------------------------------------

def _residue_matrix(values: dict[str, dict[str, float]]) -> np.ndarray:
    """A row of standardised property values for every residue."""
    scaled = [zscore_over_residues(values[p], RESIDUES) for p in values]
    return np.array([[vals[r] for vals in scaled] for r in RESIDUES], dtype=float)


def residue_autocorrelation(seqs: DataFrame, values: dict[str, dict[str, float]], nlag: int = 30,
                            kind: str = "nmbroto") -> DataFrame:
    """Normalised Moreau-Broto, Moran or Geary autocorrelation of z-scored properties.

    Sequences with L <= nlag give no rows. Moran and Geary give null when the sequence's
    property variance is 0.
    """
    props = list(values)
    mat = _residue_matrix(values)
    names = [f"{p}.lag{d}" for p in props for d in range(1, nlag + 1)]

    def kernel(batch: pa.Array) -> np.ndarray:
        words = Words(batch, 1, _AA, 20)
        x, n = mat[words.index], words.count[:, None]
        c = x - (words.sums(x) / n)[words.row]
        # A rounded sum of squares need not be 0 when all values are equal.
        first = x[np.cumsum(words.count) - words.count]
        differ = words.sums((x != first[words.row]).astype(float)) > 0
        squares = np.where(differ, words.sums(c**2), np.nan)
        out = []
        for d in range(1, nlag + 1):
            if kind == "nmbroto":
                out.append(words.sums(np.multiply(*lagged(x, d)), d) / (n - d))
            elif kind == "moran":
                out.append(words.sums(np.multiply(*lagged(c, d)), d) / (n - d) / (squares / n))
            else:
                out.append((n - 1) / (2 * (n - d)) * words.sums(np.subtract(*lagged(x, d)) ** 2, d) / squares)
        return np.stack(out, axis=2)

    eligible = seqs.filter(F.length("s") > nlag)
    return apply_kernel(eligible, kernel, names)


# --- sequence order ------------------------------------------------------------------

def _pair_matrix(pairs: dict[str, float]) -> np.ndarray:
    return np.array([[pairs.get(a + b, 0.0) for b in RESIDUES] for a in RESIDUES])


def _taus(words: Words, matrix: np.ndarray, nlag: int) -> np.ndarray:
    """Per lag, the sum of squared distances of residues that far apart."""
    return np.stack([words.sums(matrix[lagged(words.index, d)] ** 2, d) for d in range(1, nlag + 1)], axis=1)


def soc_number(seqs: DataFrame, matrices: dict[str, dict[str, float]], nlag: int = 30) -> DataFrame:
    """Sequence-order coupling: M.lag<d> = sum_i dist(s_i, s_{i+d})^2 / (L-d)."""
    mats = {name: _pair_matrix(p) for name, p in matrices.items()}
    names = [f"{m}.lag{d}" for m in mats for d in range(1, nlag + 1)]

    def kernel(batch: pa.Array) -> np.ndarray:
        words = Words(batch, 1, _AA, 20)
        pairs = words.count[:, None] - np.arange(1, nlag + 1)
        return np.hstack([_taus(words, m, nlag) / pairs for m in mats.values()])

    return apply_kernel(seqs.filter(F.length("s") > nlag), kernel, names)


def qs_order(seqs: DataFrame, matrices: dict[str, dict[str, float]], nlag: int = 30,
             w: float = 0.1) -> DataFrame:
    """Quasi-sequence order: per matrix, raw residue counts / D and w tau(d) / D,
    D = 1 + w sum_d tau(d) with tau undivided."""
    mats = {name: _pair_matrix(p) for name, p in matrices.items()}
    names = []
    for m in mats:
        names += [f"{m}.Xr.{r}" for r in RESIDUES] + [f"{m}.Xd.{d}" for d in range(1, nlag + 1)]

    def kernel(batch: pa.Array) -> np.ndarray:
        words = Words(batch, 1, _AA, 20)
        return np.hstack([_composed(words.frequencies(20), _taus(words, m, nlag), w) for m in mats.values()])

    return apply_kernel(seqs.filter(F.length("s") > nlag), kernel, names)


def paac(seqs: DataFrame, values: dict[str, dict[str, float]], lam: int = 30, w: float = 0.05) -> DataFrame:
    """Pseudo amino acid composition: raw counts / D ('Xc1.X') and w theta(d) / D
    ('Xc2.lambda<d>'), theta(d) = mean_i mean_p (x_p(s_i) - x_p(s_{i+d}))^2."""
    mat = _residue_matrix(values)
    names = [f"Xc1.{r}" for r in RESIDUES] + [f"Xc2.lambda{d}" for d in range(1, lam + 1)]

    def kernel(batch: pa.Array) -> np.ndarray:
        words = Words(batch, 1, _AA, 20)
        return _composed(words.frequencies(20), _differences(words, mat[words.index], lam), w)

    return apply_kernel(seqs.filter(F.length("s") > lam), kernel, names)


def apaac(seqs: DataFrame, values: dict[str, dict[str, float]], lam: int = 30, w: float = 0.05) -> DataFrame:
    """Amphiphilic pseudo amino acid composition: raw counts / D ('Pc1.X') and
    w theta(d, p) / D ('Pc2.<p>.<d>'), theta(d, p) = mean_i x_p(s_i) x_p(s_{i+d})."""
    props = list(values)
    mat = _residue_matrix(values)
    names = [f"Pc1.{r}" for r in RESIDUES] + [f"Pc2.{p}.{d}" for d in range(1, lam + 1) for p in props]

    def kernel(batch: pa.Array) -> np.ndarray:
        words = Words(batch, 1, _AA, 20)
        return _composed(words.frequencies(20), _products(words, mat[words.index], lam), w)

    return apply_kernel(seqs.filter(F.length("s") > lam), kernel, names)
