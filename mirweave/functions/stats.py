"""Numeric helpers: the regularised incomplete beta function and Student t quantiles.

Spark SQL has no beta or gamma functions, so the two-sided correlation p-value runs as
a vectorised pandas UDF over Arrow batches using the continued fraction of the
incomplete beta function (modified Lentz method).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_EPS = 1e-15
_TINY = 1e-300


def _betacf(a: np.ndarray, b: np.ndarray, x: np.ndarray, iters: int = 400) -> np.ndarray:
    qab = a + b
    qap = a + 1.0
    qam = a - 1.0
    c = np.ones_like(x)
    d = 1.0 - qab * x / qap
    d = np.where(np.abs(d) < _TINY, _TINY, d)
    d = 1.0 / d
    h = d.copy()
    done = np.zeros(x.shape, dtype=bool)
    for m in range(1, iters + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        h = np.where(done, h, h * d * c)
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = np.where(np.abs(d) < _TINY, _TINY, d)
        c = 1.0 + aa / c
        c = np.where(np.abs(c) < _TINY, _TINY, c)
        d = 1.0 / d
        delta = d * c
        h = np.where(done, h, h * delta)
        done |= np.abs(delta - 1.0) < _EPS
        if done.all():
            break
    return h


def _lbeta(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    lg = np.vectorize(math.lgamma, otypes=[float])
    return lg(a) + lg(b) - lg(a + b)


def betainc(a, b, x) -> np.ndarray:
    """Regularised incomplete beta I_x(a, b), elementwise, for a, b > 0 and 0 <= x <= 1."""
    a = np.asarray(a, dtype=float)
    b = np.asarray(b, dtype=float)
    x = np.asarray(x, dtype=float)
    a, b, x = np.broadcast_arrays(a, b, x)
    out = np.full(x.shape, np.nan)
    ok = (a > 0) & (b > 0) & (x >= 0) & (x <= 1)
    out[ok & (x == 0)] = 0.0
    out[ok & (x == 1)] = 1.0
    mid = ok & (x > 0) & (x < 1)
    if mid.any():
        am, bm, xm = a[mid], b[mid], x[mid]
        front = np.exp(am * np.log(xm) + bm * np.log1p(-xm) - _lbeta(am, bm))
        direct = xm < (am + 1.0) / (am + bm + 2.0)
        res = np.empty(xm.shape)
        if direct.any():
            res[direct] = front[direct] * _betacf(am[direct], bm[direct], xm[direct]) / am[direct]
        flip = ~direct
        if flip.any():
            res[flip] = 1.0 - front[flip] * _betacf(bm[flip], am[flip], 1.0 - xm[flip]) / bm[flip]
        out[mid] = res
    return out


def pearson_pvalue_array(r: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Two-sided p-value of a Pearson r over n pairs: I_{1-r^2}((n-2)/2, 1/2).

    n < 3 gives 1 (no degrees of freedom); a null r gives null.
    """
    r = np.asarray(r, dtype=float)
    n = np.asarray(n, dtype=float)
    out = np.full(r.shape, np.nan)
    valid = ~np.isnan(r)
    small = valid & (n < 3)
    out[small] = 1.0
    big = valid & (n >= 3)
    if big.any():
        rr = np.clip(r[big], -1.0, 1.0)
        out[big] = betainc((n[big] - 2.0) / 2.0, 0.5, 1.0 - rr * rr)
    return np.clip(out, 0.0, 1.0)


@F.pandas_udf(DoubleType())
def _pearson_pvalue_udf(r: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(pearson_pvalue_array(r.to_numpy(dtype=float, na_value=np.nan),
                                          n.to_numpy(dtype=float, na_value=np.nan)))


def pearson_pvalue(r: Column, n: Column) -> Column:
    """Column expression for the two-sided Pearson p-value (Arrow-batched UDF)."""
    from pyspark.sql import SparkSession

    from mirweave.session import ship_package

    ship_package(SparkSession.getActiveSession())
    return _pearson_pvalue_udf(r.cast("double"), n.cast("double"))


@F.pandas_udf(DoubleType())
def normal_pvalue(z: pd.Series) -> pd.Series:
    """Two-sided p-value of z under the standard normal distribution; null z gives null."""
    return z.map(lambda x: math.erfc(abs(x) / math.sqrt(2)), na_action="ignore").astype(float)


def student_t_cdf(t: float, df: float) -> float:
    x = df / (df + t * t)
    tail = 0.5 * float(betainc(df / 2.0, 0.5, x))
    return 1.0 - tail if t >= 0 else tail


def student_t_quantile(prob: float, df: float) -> float:
    """Inverse Student t CDF by bisection; accurate to about 1e-12."""
    if df <= 0:
        return float("nan")
    lo, hi = -1e3, 1e3
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if student_t_cdf(mid, df) < prob:
            lo = mid
        else:
            hi = mid
    return 0.5 * (lo + hi)


def t_quantile_map(max_df: int, prob: float = 0.975) -> Column:
    """Literal map df -> t quantile for df = 1..max_df (a bounded lookup)."""
    keys = list(range(1, max(1, max_df) + 1))
    vals = [student_t_quantile(prob, d) for d in keys]
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]),
                             F.array(*[F.lit(v) for v in vals]))
