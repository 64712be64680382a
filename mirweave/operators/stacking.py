"""Logistic regressions stacked on the stored scores of every subset of models.

A stacker is small, but there is one for every subset, fold, descriptor and study. All are
fitted together by Newton's method: in each round, one job sums the slopes and curvatures of
all of them over the rows, and the driver solves one small system for each.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.session import checkpointed, ship_package

STUDY = ["study", "descriptor"]
#: Rows that one task multiplies at a time.
BLOCK_ROWS = 20_000
#: Training ends when no weight moves by more than this.
SETTLED = 1e-8


def columns_of(subset: tuple[int, ...], classes: int) -> list[int]:
    """Inputs of a subset of models: the score of class 1, or of all classes if there are more than two."""
    width = 1 if classes == 2 else classes
    return [model * width + c for model in subset for c in range(width)]


def probabilities(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Chance of every class but the first of two, or of all of more than two. The last weight is a constant."""
    z = x @ weights[:-1] + weights[-1]
    if z.shape[1] == 1:
        return 0.5 * (1 + np.tanh(0.5 * z))
    z = np.exp(z - z.max(1, keepdims=True))
    return z / z.sum(1, keepdims=True)


def curvature(x: np.ndarray, label: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number of rows, slopes and curvature of the summed log loss, as one flat array."""
    found, outputs = probabilities(x, weights), weights.shape[1]
    truth = label[:, None] == (np.array([1]) if outputs == 1 else np.arange(outputs))
    full = np.hstack((x, np.ones((len(x), 1))))
    size = full.shape[1]
    curve = np.zeros((size, outputs, size, outputs))
    for a, b in itertools.product(range(outputs), repeat=2):
        weight = found[:, a] * ((a == b) - found[:, b])
        curve[:, a, :, b] = full.T @ (weight[:, None] * full)
    return np.concatenate(([len(x)], (full.T @ (found - truth)).ravel(), curve.ravel()))


def newton_step(weights: np.ndarray, total: np.ndarray, ridge: float) -> np.ndarray:
    """New weights for the mean log loss plus half of ``ridge`` times the squared weights, constants aside."""
    n, size = max(total[0], 1), weights.size
    penalty = np.full(weights.shape, ridge)
    penalty[-1] = 0
    slope = total[1:size + 1] / n + (penalty * weights).ravel()
    curve = total[size + 1:].reshape(size, size) / n + np.diag(penalty.ravel())
    # Adding one number to the constants of all classes changes nothing, hence the least squares.
    return weights - np.linalg.lstsq(curve, slope, rcond=1e-12)[0].reshape(weights.shape)


def _blocks(scores: DataFrame, models: dict[tuple, list[str]], classes: dict[tuple, int]) -> RDD:
    """(study and descriptor, inputs, labels, folds) of many rows at a time."""
    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        key = tuple(rows[STUDY].iloc[0])
        width = 1 if classes[key] == 2 else classes[key]
        x = np.zeros((len(rows), len(models[key]), width))
        place = {name: i for i, name in enumerate(models[key])}
        for i, (names, values) in enumerate(zip(rows["names"], rows["values"], strict=True)):
            for name, value in zip(names, values, strict=True):
                x[i, place[name]] = value[1:2] if width == 1 else value
        return pd.DataFrame({"study": [key[0]], "descriptor": [key[1]], "x": [x.tobytes()],
                             "label": [rows["label"].to_numpy(np.int64).tobytes()], "fold": [rows["fold"].to_numpy(np.int64).tobytes()]})

    def unpack(row) -> tuple:
        label, fold = np.frombuffer(row["label"], np.int64), np.frombuffer(row["fold"], np.int64)
        return (row["study"], row["descriptor"]), np.frombuffer(row["x"]).reshape(len(label), -1), label, fold

    wide = scores.groupBy(*STUDY, "seq_id", "label", "fold").agg(F.collect_list(F.struct("model", "probs")).alias("all"))
    sizes = wide.groupBy(*STUDY).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    rows = wide.join(sizes, STUDY).select(*STUDY, "label", "fold", F.col("all.model").alias("names"), F.col("all.probs").alias("values"),
                                          F.pmod(F.xxhash64("seq_id"), F.col("parts")).alias("part"))
    packed = rows.groupBy(*STUDY, "part").applyInPandas(pack, "study string, descriptor string, x binary, label binary, fold binary")
    return checkpointed(packed).rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def stack_models(scores: DataFrame, fewest: int = 2, ridge: float = 0.01, rounds: int = 50) -> DataFrame:
    """(study, descriptor, models, fold, accuracy) of a stacker on every subset of ``fewest`` or more models.

    ``scores`` is (study, descriptor, model, fold, seq_id, label, probs). Each fold is scored by a stacker
    that was fitted on the others. A row without a score of a model has 0 there. The number of
    subsets doubles with every model of a study and descriptor.
    """
    spark = scores.sparkSession
    ship_package(spark)
    scores = checkpointed(scores.select(*STUDY, "model", "fold", "seq_id", "label", "probs"))
    known = scores.groupBy(*STUDY).agg(F.array_sort(F.collect_set("model")).alias("models"), F.collect_set("fold").alias("folds"),
                                       F.max(F.size("probs")).alias("classes")).collect()
    models = {(r["study"], r["descriptor"]): list(r["models"]) for r in known}
    classes = {(r["study"], r["descriptor"]): r["classes"] for r in known}
    weights = {}
    for r in known:
        key = r["study"], r["descriptor"]
        for n in range(fewest, len(models[key]) + 1):
            for subset, fold in itertools.product(itertools.combinations(range(len(models[key])), n), r["folds"]):
                inputs = len(columns_of(subset, classes[key]))
                weights[key, subset, fold] = np.zeros((inputs + 1, 1 if classes[key] == 2 else classes[key]))
    blocks = _blocks(scores, models, classes)
    depth = 1 if blocks.getNumPartitions() <= 500 else 2

    def merge(a: dict, b: dict) -> dict:
        return a | {key: a[key] + b[key] if key in a else b[key] for key in b}

    moving = dict(weights)
    for _ in range(rounds):
        if not moving:
            break

        def add(total: dict, block: tuple, moving: dict = moving) -> dict:
            study, x, label, fold = block
            return merge(total, {key: curvature(x[fold != key[2]][:, columns_of(key[1], classes[study])], label[fold != key[2]], w)
                                 for key, w in moving.items() if key[0] == study})

        for key, total in blocks.treeAggregate({}, add, merge, depth).items():
            new = newton_step(weights[key], total, ridge)
            settled = np.abs(new - weights[key]).max() <= SETTLED
            weights[key] = moving[key] = new
            if settled:
                del moving[key]

    def judge(total: dict, block: tuple) -> dict:
        study, x, label, fold = block
        found = {}
        for key, w in weights.items():
            own = fold == key[2]
            if key[0] == study and own.any():
                p = probabilities(x[own][:, columns_of(key[1], classes[study])], w)
                guess = (p[:, 0] > 0.5) if p.shape[1] == 1 else p.argmax(1)
                found[key] = np.array([np.sum(guess == label[own]), own.sum()])
        return merge(total, found)

    hits = blocks.treeAggregate({}, judge, merge, depth)
    blocks.unpersist()
    rows = [(*study, "+".join(models[study][i] for i in subset), int(fold), float(right / n)) for (study, subset, fold), (right, n) in hits.items()]
    return spark.createDataFrame(rows, "study string, descriptor string, models string, fold int, accuracy double")
