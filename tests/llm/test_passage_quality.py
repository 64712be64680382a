"""The passage model: slopes, held-out accuracy and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from mirweave.llm import jobs, passage_quality


def test_slopes_equal_small_changes_of_the_loss():
    random = np.random.default_rng(2)
    w = passage_quality.initial_weights(5, 3, 1)
    passages, label = np.array([1, 4, 2]), np.array([1, 0, 1])
    x = random.normal(size=(7, passage_quality.WIDTH))
    slopes = passage_quality.gradients(w, x, passages, label)[1]
    for name, slope in slopes.items():
        change = random.normal(size=np.shape(w[name]))
        up, down = (passage_quality.gradients(w | {name: w[name] + d * change}, x, passages, label)[0] for d in (1e-5, -1e-5))
        assert np.isclose((up - down) / 2e-5, np.sum(slope * change), rtol=1e-4, atol=1e-9), name


def test_passages_cover_the_whole_text():
    texts = ["word " * 49, "word " * 124 + "A", "word " * 125, None, "", " \n"]
    passages, features = passage_quality.passage_features(pa.array(texts))
    assert passages.tolist() == [1, 3, 3, 1, 1, 1] and len(features) == 10
    assert features[3][1] > 0 and not features[7:].any()


def test_held_out_documents(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    found = jobs.passage_quality_scores(spark, base).filter("held_out") \
        .join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").select("predicted", "quality").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.95


def test_one_bad_passage_counts_wherever_it_stands(spark):
    random = np.random.default_rng(0)
    plain = lambda: " ".join(random.choice(["some", "plain", "words", "in", "a", "text"], 50))
    rows = []
    for i in range(300):
        text = [plain() for _ in range(1 + i % 6)]
        if i % 2:
            text[int(random.integers(len(text)))] = "@@#% ##$ " * 25
        rows.append((i, " ".join(text), 1 - i % 2, 0.5))
    rows = spark.createDataFrame(rows, "doc_id long, text string, quality int, score double")
    model = passage_quality.fit(rows.filter("doc_id < 200"), rows)
    found = passage_quality.score_quality(rows, model).filter("doc_id >= 200").toPandas()
    assert (found["predicted"] == found["quality"]).mean() > 0.97


def test_odd_rows(spark):
    texts = [None, "", " \n", "x" * 50_000, "🙂 漢字", "same", "same"]
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, predicted string")
    labels = rows.selectExpr("doc_id", "cast(doc_id % 2 as int) quality")
    for known in (labels, labels.limit(0), labels.filter("quality = 1")):
        found = passage_quality.score_quality(rows, passage_quality.fit(rows, known)).orderBy("doc_id").collect()
        assert len(found) == len(texts) and all(0 <= r.score <= 1 for r in found)
        assert found[0].score == found[1].score == found[2].score and found[5].score == found[6].score
    assert passage_quality.score_quality(rows.limit(0), passage_quality.fit(rows.limit(0), labels)).count() == 0
