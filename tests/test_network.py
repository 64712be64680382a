"""Correlation, FDR, graph steps and the streaming upsert against direct computations."""

from __future__ import annotations

import math
import os
import random
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from mirweave.functions.ordering import running_sums
from mirweave.functions.stats import betainc
from mirweave.operators import correlation as corr
from mirweave.plans import network
from mirweave.streaming.upsert import run_stream


def _pearson_brute(values):
    by_f = {}
    for s, f, v in values:
        by_f.setdefault(f, {})[s] = v
    feats = sorted(by_f)
    out = {}
    for i, a in enumerate(feats):
        for b in feats[i + 1:]:
            common = sorted(set(by_f[a]) & set(by_f[b]))
            if not common:
                continue
            n = len(common)
            if n < 2:
                out[(a, b)] = (n, 0.0, 1.0)
                continue
            x = np.array([by_f[a][s] for s in common])
            y = np.array([by_f[b][s] for s in common])
            if np.ptp(x) == 0 or np.ptp(y) == 0:
                out[(a, b)] = (n, None, None)
                continue
            r = float(np.corrcoef(x, y)[0, 1])
            p = 1.0 if n == 2 else float(betainc((n - 2) / 2, 0.5, 1 - r * r))
            out[(a, b)] = (n, r, p)
    return out


def test_pairwise_correlation_matches_brute_force(spark):
    rng = random.Random(3)
    values = []
    for s in range(40):
        for f in ["f0", "f1", "f2", "f3", "flat", "rare", "non_f1", "F1"]:
            if f == "rare" and s not in (1, 2):
                continue
            if rng.random() < 0.15 and f not in ("rare",):
                continue
            v = 3.0 if f == "flat" else rng.gauss(5, 2) + (s * 0.1 if f in ("f1", "F1") else 0)
            values.append((f"s{s:02d}", f, v))
    values.append(("s99", "lonely", 1.0))
    values.append(("s99", "f0", 2.0))
    df = spark.createDataFrame(values, "sample_id string, feature string, value double")
    got = {(r["a"], r["b"]): (r["n"], r["r"], r["p"])
           for r in corr.pairwise_correlation(df, block=3).collect()}
    want = _pearson_brute(values)
    assert got.keys() == want.keys()
    for k, (n, r, p) in want.items():
        gn, gr, gp = got[k]
        assert gn == n, k
        if r is None:
            assert gr is None and gp is None, (k, gr, gp)
        else:
            assert gr == pytest.approx(r, abs=1e-9), k
            assert gp == pytest.approx(p, rel=1e-7, abs=1e-12), k


def test_fdr_matches_step_up(spark):
    ps = [0.01, 0.04, 0.04, 0.03, 0.2, 0.5, None, 0.001, 0.04, 1.0]
    rows = [(f"a{i}", f"b{i}", 0.5, p) for i, p in enumerate(ps)]
    df = spark.createDataFrame(rows, "a string, b string, r double, p double")
    got = {r["a"]: r["q"] for r in corr.fdr_adjust(df).collect()}
    tested = sorted((p, i) for i, p in enumerate(ps) if p is not None)
    m = len(tested)
    q = [0.0] * m
    running = 1.0
    for rank in range(m, 0, -1):
        running = min(running, m * tested[rank - 1][0] / rank)
        q[rank - 1] = running
    want = {f"a{i}": None for i, p in enumerate(ps) if p is None}
    by_p = {}
    for (p, i), qq in zip(tested, q):
        by_p[p] = min(by_p.get(p, 1.0), qq)
    for p, i in tested:
        want[f"a{i}"] = min(1.0, by_p[p])
    for k, v in want.items():
        assert (got[k] is None) if v is None else got[k] == pytest.approx(v), (k, got[k], v)


def test_running_sums_match_window(spark):
    rows = [(i % 3, float(i * 7 % 23), i) for i in range(200)]
    df = spark.createDataFrame(rows, "g int, x double, c int").dropDuplicates(["g", "x"])
    got = {(r["g"], r["x"]): r["cum_c"] for r in running_sums(df, ["g"], "x", ["c"], buckets=5).collect()}
    local = sorted((r["g"], r["x"], r["c"]) for r in df.collect())
    want, acc, last = {}, 0, None
    for gg, x, c in local:
        acc = c if gg != last else acc + c
        last = gg
        want[(gg, x)] = acc
    assert got == want


def test_stream_upsert_equals_batch_ingest_across_batches_and_restarts(spark, data_root):
    base = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(base, "mirna_expression.parquet"))
    src = tempfile.mkdtemp(prefix="mirweave-stream-src-")
    # Rows are delivered in shuffled order over several files, with a re-sent copy.
    parts = raw.withColumn("_p", F.pmod(F.xxhash64("sample_id", "run_id", "feature"), F.lit(4)))
    for k in range(4):
        parts.filter(F.col("_p") == k).drop("_p").coalesce(1).write.parquet(os.path.join(src, f"p{k}"))
    root = os.path.join(tempfile.mkdtemp(prefix="mirweave-stream-"), "target")
    run_stream(spark, os.path.join(src, "p*"), root)
    raw.limit(50).coalesce(1).write.parquet(os.path.join(src, "p9"))
    target = run_stream(spark, os.path.join(src, "p*"), root)
    got = target.current()
    want = network.expression_ingest(spark, base)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_betainc_known_values():
    assert float(betainc(1.0, 1.0, 0.3)) == pytest.approx(0.3)
    assert float(betainc(2.0, 3.0, 0.4)) == pytest.approx(0.5248, abs=1e-4)
    assert math.isclose(float(betainc(0.5, 0.5, 0.5)), 0.5, rel_tol=1e-9)


def test_values_are_copied_a_few_times_however_many_features(spark):
    for features in (1000, 4000, 8000):
        assert math.ceil(features / corr.block_size(features, cores=12)) <= 5


def test_chunks_of_samples_need_fewer_copies():
    assert [math.ceil(2000 / corr.block_size(2000, cores=12, chunks=chunks)) for chunks in (1, 2, 10)] == [5, 4, 2]


def test_means_over_runs_need_no_second_shuffle(spark, data_root):
    plan = network.sample_feature_values(spark, os.path.join(data_root, "odd"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_pair_sums_over_many_batches_and_chunks(spark):
    # Names whose order differs from that of their numbers, and samples that lack a whole block.
    rng = np.random.default_rng(3)
    table = {(s, f"f{f}"): float(rng.normal()) for s in range(1300) for f in range(7) if rng.random() < (0.3 if f > 3 else 0.8)}
    rows = spark.createDataFrame([(str(s), f, x) for (s, f), x in table.items()], "sample_id string, feature string, value double")
    frame = pd.Series(table).unstack()
    expected = frame.corr()
    for options in ({}, {"block": 3}, {"block": 3, "samples_per_chunk": 400}):
        found = corr.pearson_from_sums(corr.pair_sums(rows, **options)).collect()
        assert len(found) == 21 and all(r.a < r.b for r in found)
        for r in found:
            assert r.n == frame[[r.a, r.b]].dropna().shape[0]
            assert math.isclose(r.r, expected.loc[r.a, r.b], abs_tol=1e-12)
