"""Jobs on tables of part files and with a checkpoint folder named by a URI, and edge cases of results."""

from __future__ import annotations

import math
import os
import re

import pytest
from pyspark.sql import functions as F

from mirweave.functions.components import connected_components
from mirweave.operators import autocorrelation, correlation, group_difference, metrics
from mirweave.plans import descriptors, network


@pytest.fixture
def checkpoint_uri(spark, tmp_path):
    context = spark.sparkContext
    before = context.getCheckpointDir()
    context.setCheckpointDir(f"file://{tmp_path}/shared")
    yield
    context.setCheckpointDir(before)


def test_stream_of_part_files_equals_ingest(spark, data_root, tmp_path, checkpoint_uri):
    source = os.path.join(data_root, "sf0.001", "mirna_expression.parquet")
    spark.read.parquet(source).repartition(3).write.parquet(f"{tmp_path}/mirna_expression.parquet")
    for base in (str(tmp_path), os.path.dirname(source)):
        streamed = network.expression_stream_upsert(spark, base)
        batch = network.expression_ingest(spark, base).select(*streamed.columns)
        assert streamed.count() == batch.count() > 0
        assert streamed.exceptAll(batch).count() == 0


def test_worker_code_reaches_executors_beside_a_uri(spark, data_root, checkpoint_uri):
    base = os.path.join(data_root, "sf0.001")
    assert descriptors.paac(spark, base).count() > 0
    assert descriptors.pc_pse_dnc(spark, base).select("feature").distinct().count() > 0


def test_equal_residues_have_no_moran_or_geary(spark):
    rows = spark.createDataFrame([(1, "A" * 40)], "seq_id long, s string")
    values = {"p": {r: i / 7 for i, r in enumerate("ARNDCQEGHILKMFPSTWYV")}}
    for kind in ("moran", "geary"):
        found = autocorrelation.residue_autocorrelation(rows, values, nlag=3, kind=kind)
        assert found.count() == 3 and found.filter("value is not null").count() == 0


def test_components_of_a_long_chain(spark):
    nodes = spark.range(1000)
    edges = spark.range(999).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v")).filter("u != 499")
    found = connected_components(nodes, edges).groupBy("comp").count().orderBy("comp").collect()
    assert [tuple(r) for r in found] == [(0, 500), (500, 500)]


def test_mean_precision_ends_at_the_lowest_threshold(spark):
    rows = [("s", "m", "d", 1, i, label, [1 - score, score])
            for i, (label, score) in enumerate([(1, 0.9), (0, 0.5), (0, 0.4), (0, 0.3)])]
    scores = spark.createDataFrame(
        rows, "study string, model string, descriptor string, fold int, seq_id long, label int, probs array<double>")
    last = metrics.mean_pr(metrics.binary_rows(scores)).orderBy(F.desc("recall")).first()
    assert last.recall == 1.0 and math.isclose(last.mean_precision, 0.25)


def test_run_quality_adds_up(spark, data_root):
    base = os.path.join(data_root, "odd")
    found = network.run_quality(spark, base).toPandas()
    raw = spark.read.parquet(f"{base}/mirna_expression.parquet")
    assert found["n_rows"].sum() == raw.count()
    assert found["n_duplicates"].sum() == raw.count() - raw.distinct().count()
    assert found["n_measured"].sum() == network.expression_ingest(spark, base).count()
    assert (found["n_measured"] <= found["n_expected"]).all() and (found["n_expected"] <= found["n_rows"]).all()


def test_run_quality_reads_all_loads_once(spark, data_root):
    found = network.run_quality(spark, os.path.join(data_root, "odd"))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # The two other reads are of the pooled reference alone.
    assert len(re.findall(r"Relation \[sample_id#\d+,feature", plan)) - plan.count("LeftSemi") == 1


def test_differential_expression_of_worked_example(spark):
    values = {"f": ([1.0, 2.0, 3.0], [4.0, 6.0]), "same": ([1.1, 1.1], [2.2, 2.2]), "few": ([1.0], [1.0, 2.0]),
              "g": ([1.0, 2.0], [1.0, 2.0])}
    rows = [(f"{label}{i}", feature, v) for feature, groups in values.items()
            for label, group in zip(("AD", "NC"), groups, strict=True) for i, v in enumerate(group)]
    samples = [(f"{label}{i}", "c", label) for label in ("AD", "NC") for i in range(3)]
    found = {r.feature: r for r in group_difference.differential_expression(
        spark.createDataFrame(rows, "sample_id string, feature string, value double"),
        spark.createDataFrame(samples, "sample_id string, cohort string, label string")).collect()}
    assert set(found) == {"f", "same", "g"}
    assert found["same"].t is None and found["same"].p is None and found["same"].q is None
    # t = -3 / sqrt(1/3 + 1) with (4/3)^2 / ((1/3)^2 / 2 + 1) = 1.684 degrees of freedom.
    assert math.isclose(found["f"].t, -3 / math.sqrt(4 / 3))
    assert 0.1 < found["f"].p < 0.2 and math.isclose(found["f"].q, 2 * found["f"].p)
    assert found["g"].t == 0 and found["g"].p == found["g"].q == 1.0


def test_adjusted_p_values_over_many_ranges(spark):
    ps = [0.0, 0.0, None, 1.0, 1.0, 0.5, 0.5, *[i**2 / 10_000 for i in range(1, 100)], 1e-9, 0.2, 0.2]
    rows = [(str(i), "b", 0.1, p) for i, p in enumerate(ps)]
    found = correlation.fdr_adjust(spark.createDataFrame(rows, "a string, b string, r double, p double"), bucket_rows=5)
    tested = sorted(p for p in ps if p is not None)
    expected = {p: min(1.0, *(len(tested) * x / j for j, x in enumerate(tested, 1) if x >= p), 1.0) for p in tested}
    rows = found.collect()
    assert len(rows) == len(ps)
    for row in rows:
        assert row.q is None if row.p is None else math.isclose(row.q, expected[row.p], abs_tol=1e-15), row
