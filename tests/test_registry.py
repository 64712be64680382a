"""Saved models, and classification with a kernel."""

from __future__ import annotations

import math
import random

from pyspark.ml.functions import array_to_vector

from mirweave.operators import learners
from mirweave.plans import registry


def test_kernel_separates_a_ring_from_its_centre(spark):
    rng = random.Random(3)
    rows = []
    for i in range(120):
        angle, radius = rng.uniform(0, 2 * math.pi), 0.3 * rng.random() + 2 * (i % 2)
        rows.append((i, i % 2, [radius * math.cos(angle), radius * math.sin(angle)]))
    data = spark.createDataFrame(rows, "seq_id long, label int, features array<double>") \
        .withColumn("features", array_to_vector("features"))
    scored = learners.svm_fit_predict(data.filter("seq_id < 80"), data.filter("seq_id >= 80"))
    assert learners.accuracy_of(scored).first()["accuracy"] == 1.0


def test_saved_models_score_a_cohort_with_other_features(spark, tmp_path):
    rng = random.Random(5)
    samples, inputs = [], []
    for i in range(40):
        label = ("AD", "NC")[i % 2]
        samples.append((f"s{i:02d}", label))
        inputs += [(f"s{i:02d}", "expr", "mir-b", rng.random() + 3 * (i % 2)), (f"s{i:02d}", "expr", "mir-a", rng.random())]
        inputs += [(f"s{i:02d}", "meta", name, 1.0) for name in registry.METADATA]
        if i:
            inputs += [(f"s{i:02d}", "prod", f"prod_{d}", rng.random()) for d in range(4)]
    train = spark.createDataFrame(samples, "sample_id string, label string")
    known = spark.createDataFrame(inputs, "sample_id string, view string, feature string, value double")
    folder = str(tmp_path / "models")
    models = {row["views"]: row for row in registry.fit_models(train, known, folder, trees=10).collect()}
    assert list(models["expr_meta"]["features"]) == ["mir-a", "mir-b", *registry.METADATA]
    assert {views: row["n_samples"] for views, row in models.items()} == {
        views: 39 if "prod" in views else 40 for views in registry.COMBINATIONS}
    new = spark.createDataFrame([("t1", "AD"), ("t2", "NC"), ("t3", "NC")], train.schema)
    measured = spark.createDataFrame([("t1", "expr", "mir-b", 0.5), ("t2", "expr", "mir-b", 3.5), ("t2", "expr", "mir-z", 9.0)],
                                     known.schema)
    scored = {row["sample_id"]: row for row in registry.score_samples(new, measured, folder, "expr").collect()}
    # Without any value, t3 looks like a sample of low expression.
    assert [scored[i]["predicted"] for i in ("t1", "t2", "t3")] == ["AD", "NC", "AD"]
    again = {row["sample_id"]: row["probs"] for row in registry.score_samples(new, measured, folder, "expr").collect()}
    assert again == {i: row["probs"] for i, row in scored.items()}
