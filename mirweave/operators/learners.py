"""Classifiers, clusterers and reducers over encodings, on Spark MLlib.

Encodings are turned into one dense vector per sequence (``to_vectors``), then the
MLlib estimators do the distributed training. Cross-validation trains one model per
fold on the other folds; the fold loop is on the driver, each fit is a Spark job.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.clustering import LDA, BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mirweave.operators.selection import stratified_folds, wide_values
from mirweave.session import checkpointed, ship_package

SEED = 17
# Independent fits submitted at once; Spark schedules their jobs side by side, as
# MLlib's CrossValidator does with its ``parallelism`` setting.
PARALLEL_FITS = 5
# Convergence tolerance of the linear SVC (the customary 1e-4 of liblinear-style solvers).
SVC_TOL = 1e-4


def parallel_map(fn: Callable, items: Iterable, workers: int = PARALLEL_FITS) -> list:
    """``[fn(x) for x in items]`` with the calls made from a pool of driver threads."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def to_vectors(enc: DataFrame, features: Sequence[str], seqs: DataFrame) -> DataFrame:
    """(seq_id, label, role, features vector) from a long encoding and its sequences."""
    wide = wide_values(enc, list(features))
    return wide.join(seqs.select("seq_id", "label", "role"), "seq_id").select(
        "seq_id", "label", "role", array_to_vector("values").alias("features"))


def _with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("y", F.col("label").cast("double"))


def random_forest(trees: int = 100, depth: int = 12) -> Estimator:
    """Forest of trees that are deep enough to separate the classes of small leaves."""
    return RandomForestClassifier(featuresCol="features", labelCol="y", numTrees=trees, maxDepth=depth, seed=SEED)


def logistic_regression(reg: float = 0.01) -> Estimator:
    return LogisticRegression(featuresCol="features", labelCol="y", regParam=reg, elasticNetParam=0.0)


def mlp(n_features: int, classes: int = 2, hidden: tuple[int, int] = (64, 32)) -> Estimator:
    return MultilayerPerceptronClassifier(featuresCol="features", labelCol="y",
                                          layers=[n_features, *hidden, classes], seed=SEED,
                                          maxIter=200)


def training_input(df: DataFrame) -> DataFrame:
    """Materialise a training set and keep it in memory for the optimiser's passes.

    Iterative MLlib trainers read their input once per iteration; without this, each
    pass would recompute the whole upstream plan.
    """
    return checkpointed(df).persist()


def trainer(est: Estimator) -> Callable[[DataFrame], Callable[[DataFrame], DataFrame]]:
    """train(rows) fits ``est`` once and returns predict(rows) -> (seq_id, label, probs)."""
    def train(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        rows = training_input(_with_label(rows))
        model = est.fit(rows)
        rows.unpersist()

        def predict(df: DataFrame) -> DataFrame:
            out = model.transform(_with_label(df))
            return out.select("seq_id", "label", vector_to_array("probability").alias("probs"))
        return predict
    return train


def fit_predict(est: Estimator, train: DataFrame, test: DataFrame) -> DataFrame:
    """(seq_id, label, probs) of ``test`` from a model fitted on ``train``."""
    return trainer(est)(train)(test)


def kernel_map(rows: DataFrame, width: float | None = None, landmarks: int = 100) -> Callable[[DataFrame], DataFrame]:
    """Map ``features`` so that their dot products approach the kernel exp(-width * distance^2).

    The map compares a row with at most ``landmarks`` rows, drawn by a seeded hash, and turns the
    similarities by the inverse root of the landmarks' own kernel matrix (Nystrom's method).
    Without ``width``, it is one over the number of features times their variance.
    """
    ship_package(rows.sparkSession)
    drawn = rows.orderBy(F.xxhash64(F.lit(SEED), "seq_id"), "seq_id").limit(landmarks).select("features").collect()
    marks = np.array([row["features"].toArray() for row in drawn])
    spread = width or 1 / (marks.shape[1] * max(float(marks.var()), 1e-12))

    def similarity(x: np.ndarray) -> np.ndarray:
        distance = (x**2).sum(1)[:, None] + (marks**2).sum(1) - 2 * x @ marks.T
        return np.exp(-spread * np.maximum(distance, 0))

    values, axes = np.linalg.eigh(similarity(marks))
    kept = values > 1e-9 * values.max()
    turn = axes[:, kept] / np.sqrt(values[kept])

    @F.pandas_udf(ArrayType(DoubleType()))
    def mapped(features: pd.Series) -> pd.Series:
        return pd.Series(list(similarity(np.stack(features)) @ turn)) if len(features) else features

    return lambda df: df.withColumn("features", array_to_vector(mapped(vector_to_array("features"))))


def svm_trainer(reg: float = 0.01, width: float | None = None) -> Callable[[DataFrame], Callable[[DataFrame], DataFrame]]:
    """Support vector classifier with a Gaussian kernel and Platt-scaled probabilities.

    The kernel is given by ``kernel_map``, on which a linear classifier is fitted. Its margin
    becomes a probability by a one-feature logistic regression over the training margins.
    """
    def train(rows: DataFrame) -> Callable[[DataFrame], DataFrame]:
        lift = kernel_map(rows, width)
        rows = training_input(_with_label(lift(rows)))
        svc = LinearSVC(featuresCol="features", labelCol="y", regParam=reg, tol=SVC_TOL).fit(rows)

        def margin(df: DataFrame) -> DataFrame:
            return svc.transform(df).select(
                "seq_id", "label", "y",
                array_to_vector(F.array(F.get(vector_to_array("rawPrediction"), 1))).alias("m"))

        margins = training_input(margin(rows))
        platt = LogisticRegression(featuresCol="m", labelCol="y").fit(margins)
        rows.unpersist()
        margins.unpersist()

        def predict(df: DataFrame) -> DataFrame:
            out = platt.transform(margin(_with_label(lift(df))))
            return out.select("seq_id", "label", vector_to_array("probability").alias("probs"))
        return predict
    return train


def svm_fit_predict(train: DataFrame, test: DataFrame, reg: float = 0.01) -> DataFrame:
    return svm_trainer(reg)(train)(test)


def cross_validate(vectors: DataFrame, train_fn: Callable[[DataFrame], Callable[[DataFrame], DataFrame]],
                   folds: int = 5, independent: bool = True) -> DataFrame:
    """Out-of-fold probabilities of training rows and fold-mean probabilities of the rest.

    Each fold model is fitted once and scores both its held-out fold and the
    independent rows. Returns (seq_id, set, fold, label, probs); set is 'cv' or
    'independent'.
    """
    vectors = checkpointed(vectors)
    train = vectors.filter(F.col("role") == "training")
    test = vectors.filter(F.coalesce(F.col("role"), F.lit("")) != "training")
    assigned = stratified_folds(train.select("seq_id", "label"), folds)
    train = checkpointed(train.join(assigned.select("seq_id", "fold"), "seq_id"))
    def fold_run(k):
        predict = train_fn(train.filter(F.col("fold") != k))
        held = predict(train.filter(F.col("fold") == k)).withColumn("fold", F.lit(k))
        ind = predict(test).withColumn("fold", F.lit(k)) if independent else None
        return held, ind

    runs = parallel_map(fold_run, range(1, folds + 1))
    parts = [r[0] for r in runs]
    indep = [r[1] for r in runs if r[1] is not None]
    cv = parts[0]
    for p in parts[1:]:
        cv = cv.unionByName(p)
    cv = cv.select("seq_id", F.lit("cv").alias("set"), "fold", "label", "probs")
    if not independent:
        return cv
    ind = indep[0]
    for p in indep[1:]:
        ind = ind.unionByName(p)
    dims = ind.select(F.posexplode("probs").alias("c", "p"), "seq_id", "label")
    mean = dims.groupBy("seq_id", "label", "c").agg(F.avg("p").alias("p")).groupBy("seq_id", "label") \
        .agg(F.transform(F.array_sort(F.collect_list(F.struct("c", "p"))), lambda e: e["p"]).alias("probs"))
    return cv.unionByName(
        mean.select("seq_id", F.lit("independent").alias("set"), F.lit(None).cast("int").alias("fold"),
                    "label", "probs"))


def accuracy_of(pred: DataFrame) -> DataFrame:
    """Share of rows whose most probable class equals the label."""
    hit = (F.array_position("probs", F.array_max("probs")) - 1) == F.col("label")
    return pred.agg(F.avg(hit.cast("double")).alias("accuracy"))


# --- unsupervised --------------------------------------------------------------------

def kmeans(vectors: DataFrame, k: int = 3) -> DataFrame:
    vectors = training_input(vectors)
    model = KMeans(featuresCol="features", k=k, seed=SEED).fit(vectors)
    return model.transform(vectors).select("seq_id", F.col("prediction").cast("int").alias("cluster"))


def gaussian_mixture(vectors: DataFrame, k: int = 3, spread: float = 1e-6) -> DataFrame:
    """(seq_id, cluster, probs) of a mixture of ``k`` Gaussians with full covariance.

    A component that settles on equal vectors has no density. The vectors to learn from are therefore
    moved a little, by numbers of variance ``spread`` that only depend on the row. The result is that
    of the vectors as they are.
    """
    vectors = training_input(vectors)
    moved = F.transform(vector_to_array("features"), lambda x, i: x + F.xxhash64("seq_id", i) / 2.0**63 * (3 * spread) ** 0.5)
    known = training_input(vectors.select(array_to_vector(moved).alias("features")))
    model = GaussianMixture(featuresCol="features", k=k, seed=SEED).fit(known)
    known.unpersist()
    return model.transform(vectors).select(
        "seq_id", F.col("prediction").cast("int").alias("cluster"),
        vector_to_array("probability").alias("probs"))


def divisive_clusters(vectors: DataFrame, k: int = 3) -> DataFrame:
    vectors = training_input(vectors)
    model = BisectingKMeans(featuresCol="features", k=k, seed=SEED).fit(vectors)
    return model.transform(vectors).select("seq_id", F.col("prediction").cast("int").alias("cluster"))


def pca(vectors: DataFrame, k: int = 2) -> DataFrame:
    """k principal-component scores of the centred vectors."""
    vectors = training_input(vectors)
    centred = StandardScaler(inputCol="features", outputCol="centred", withMean=True,
                             withStd=False).fit(vectors).transform(vectors)
    model = PCA(inputCol="centred", outputCol="pc", k=k).fit(centred)
    out = model.transform(centred).select("seq_id", vector_to_array("pc").alias("pc"))
    return out.select("seq_id", *[F.get("pc", i).alias(f"pc{i + 1}") for i in range(k)])


def topic_reduction(vectors: DataFrame, k: int = 2) -> DataFrame:
    """Topic proportions of a k-topic LDA fitted on the (non-negative) vectors."""
    vectors = training_input(vectors)
    model = LDA(featuresCol="features", k=k, seed=SEED, maxIter=20).fit(vectors)
    return model.transform(vectors).select(
        "seq_id", vector_to_array("topicDistribution").alias("topics"))
