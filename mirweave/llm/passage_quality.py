"""Quality classifier that learns from labels of whole documents which passages matter.

This is attention-based multiple-instance learning. A document is a bag of passages, and only
the bag has a label. Every passage is encoded from the make-up of its characters and words. Gated attention,
w tanh(V h) sigmoid(U h), weighs the passages of a document against each other, and the
weighted sum of their encodings h is scored. One passage of junk can so decide about a long text, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.llm.words import SPACE, Words, first_of_row, pieces, with_fields
from mirweave.session import materialise, run_dir, ship_package

#: Words in a passage. The last one of a text may be up to half as long again.
PASSAGE = 50
#: Kinds of characters whose shares describe a passage. All other ones count as letters.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!", "?", "'\"`", "()[]{}", "-_/\\:;",
         "|", "#*$%&@~^=+<>")
KIND = np.full(256, len(KINDS))
for _i, _kind in enumerate(KINDS):
    KIND[list(_kind.encode())] = _i
#: Buckets that words are hashed into by their lower-case form.
BUCKETS = 16
WIDTH = len(KINDS) + 1 + 6 + BUCKETS

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class PassageModel:
    """Mean and deviation of the features, and the weights of all layers."""

    mean: np.ndarray
    spread: np.ndarray
    weights: Weights


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(passages of each text, features of each passage). A text without words has one empty passage."""
    words = Words(texts, lower=False)
    passages = np.maximum((words.count + PASSAGE // 2) // PASSAGE, 1)
    first = first_of_row(passages)
    place = np.arange(len(words.row)) - first_of_row(words.count)[words.row]
    of = first[words.row] + np.minimum(place // PASSAGE, passages[words.row] - 1)
    total = int(passages.sum())
    size = np.bincount(of, minlength=total)
    found = np.zeros((total, WIDTH))
    # Every byte of a word belongs to the passage of the word that begins last before it.
    solid = np.flatnonzero(~SPACE[words.data])
    owner = of[np.searchsorted(words.start, solid, "right") - 1] if len(of) else solid
    kinds = len(KINDS) + 1
    chars = np.bincount(owner * kinds + KIND[words.data[solid]], minlength=total * kinds).reshape(total, kinds)
    found[:, :kinds] = np.sqrt(chars / np.maximum(chars.sum(1, keepdims=True), 1))
    value = words.hash()
    same = np.zeros(len(value), bool)
    same[1:] = (value[1:] == value[:-1]) & (of[1:] == of[:-1])
    order = np.lexsort((value, of))
    new = np.ones(len(value), bool)
    new[1:] = (value[order][1:] != value[order][:-1]) | (of[order][1:] != of[order][:-1])
    length, capital = words.end - words.start, KIND[words.data[words.start]] == 1
    share = lambda weight: np.bincount(of, weight, total) / np.maximum(size, 1)
    found[:, kinds:kinds + 6] = np.stack((
        share(same), np.bincount(of[order], new, total) / np.maximum(size, 1), share(capital), np.log1p(share(length)),
        share(length > 20), np.log1p(size) / 4), axis=1)
    bucket = (value >> np.uint64(40)).astype(np.int64) % BUCKETS
    hashed = np.bincount(of * BUCKETS + bucket, minlength=total * BUCKETS).reshape(total, BUCKETS)
    found[:, kinds + 6:] = hashed / np.maximum(size, 1)[:, None]
    return passages, found


def _forward(w: Weights, x: np.ndarray, bag: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """All layers for passages ``x`` of the documents ``bag``, whose first passages are at ``start``."""
    h = np.tanh(x @ w["encode"] + w["encode_bias"])
    gate, view = 1 / (1 + np.exp(-h @ w["gate"])), np.tanh(h @ w["view"])
    weight = (view * gate) @ w["attend"]
    weight = np.exp(weight - np.maximum.reduceat(weight, start)[bag])
    weight /= np.add.reduceat(weight, start)[bag]
    whole = np.add.reduceat(weight[:, None] * h, start)
    return {"h": h, "gate": gate, "view": view, "weight": weight, "whole": whole, "logit": whole @ w["score"] + w["bias"]}


def gradients(w: Weights, x: np.ndarray, passages: np.ndarray, label: np.ndarray) -> tuple[float, Weights]:
    """Mean log loss over documents and its slopes by every weight."""
    bag, start = np.repeat(np.arange(len(passages)), passages), first_of_row(passages)
    s = _forward(w, x, bag, start)
    error = (1 / (1 + np.exp(-s["logit"])) - label) / len(label)
    loss = float(np.mean(np.logaddexp(0, s["logit"]) - label * s["logit"]))
    by_h = (error[:, None] * w["score"])[bag]
    # How much more than the document's mean a passage adds to its score.
    gain = (by_h * s["h"]).sum(1)
    by_attention = s["weight"] * (gain - np.add.reduceat(s["weight"] * gain, start)[bag])
    both = by_attention[:, None] * w["attend"]
    by_view, by_gate = both * s["gate"] * (1 - s["view"]**2), both * s["view"] * s["gate"] * (1 - s["gate"])
    by_h = by_h * s["weight"][:, None] + by_view @ w["view"].T + by_gate @ w["gate"].T
    inner = by_h * (1 - s["h"]**2)
    return loss, {"encode": x.T @ inner, "encode_bias": inner.sum(0), "view": s["h"].T @ by_view, "gate": s["h"].T @ by_gate,
                  "attend": (s["view"] * s["gate"]).T @ by_attention, "score": s["whole"].T @ error, "bias": error.sum()}


def initial_weights(hidden: int, attention: int, seed: int) -> Weights:
    random = np.random.default_rng(seed)
    layer = lambda *shape: random.normal(size=shape) / np.sqrt(shape[0])
    return {"encode": layer(WIDTH, hidden), "encode_bias": np.zeros(hidden), "view": layer(hidden, attention),
            "gate": layer(hidden, attention), "attend": layer(attention), "score": layer(hidden), "bias": np.zeros(())}


def _train(x: np.ndarray, passages: np.ndarray, label: np.ndarray, w: Weights, steps: int, rate: float, ridge: float) -> Weights:
    mean, square = ({name: np.zeros_like(v) for name, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        slopes = gradients(w, x, passages, label)[1]
        for name, slope in slopes.items():
            slope = slope + ridge * w[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.999 * square[name] + 0.001 * slope**2
            move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
            w = w | {name: w[name] - rate * move}
    return w


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        max_rows: int = 5000, max_chars: int = 50_000, hidden: int = 16, attention: int = 8, steps: int = 300,
        rate: float = 0.02, ridge: float = 1e-4, seed: int = 7) -> PassageModel:
    """Learn from the documents that ``labels`` marks with 0 or 1; others are ignored.

    The model is fitted on the driver, from the features of at most ``max_rows`` labelled
    documents, taken by the hash of their key. Texts of over ``max_chars`` characters are no
    examples. If one of the classes is missing, every text gets the share of label 1.
    """
    spark = documents.sparkSession
    ship_package(spark)
    marked = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")) \
        .filter(F.col("_key").isNotNull() & F.col("label").isin(0, 1)) \
        .orderBy(F.xxhash64("_key"), "_key", "label").limit(max_rows)
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("text")) \
        .filter(F.coalesce(F.length("text"), F.lit(0)) <= max_chars).join(F.broadcast(marked), "_key").select("text", "label")
    rows = materialise(rows, run_dir(spark, "passage_quality"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            passages, found = passage_features(batch.column("text"))
            yield pa.RecordBatch.from_pydict({
                "label": [np.asarray(batch.column("label")).astype(np.int32).tobytes()],
                "passages": [passages.astype(np.int32).tobytes()], "features": [found.astype(np.float32).tobytes()]})

    packed = rows.mapInArrow(encode, "label binary, passages binary, features binary").collect()
    joined = lambda name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(r[name], kind) for r in packed)])
    target, passages = joined("label", np.int32), joined("passages", np.int32)
    x = joined("features", np.float32).reshape(-1, WIDTH).astype(float)
    w = initial_weights(hidden, attention, seed)
    if not 0 < target.sum() < len(target):
        share = min(max(target.mean() if len(target) else 0.5, 0.001), 0.999)
        flat = {name: np.zeros_like(v) for name, v in w.items()} | {"bias": np.log(share / (1 - share))}
        return PassageModel(np.zeros(WIDTH), np.ones(WIDTH), flat)
    mean, spread = x.mean(0), x.std(0) + 0.01
    return PassageModel(mean, spread, _train((x - mean) / spread, passages, target, w, steps, rate, ridge))


def score_quality(documents: DataFrame, model: PassageModel, text: str = "text", least: float = 0.3) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from ``least`` on) to every document.

    Texts are read whole. Null, empty and blank texts count as one passage without words.
    Columns of these names are replaced; all others are kept.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c not in ("score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text):
            passages, found = passage_features(batch.column(text))
            bag, start = np.repeat(np.arange(batch.num_rows), passages), first_of_row(passages)
            logit = _forward(model.weights, (found - model.mean) / model.spread, bag, start)["logit"]
            # Equal texts get equal scores, whatever else is in their batch.
            value = np.round(1 / (1 + np.exp(-logit)), 9)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(value), pa.array(value >= least).cast(pa.int32())],
                names=[*kept, "score", "predicted"])

    schema = with_fields(documents.select(*kept).schema, "score double, predicted int")
    return documents.select(*kept).mapInArrow(score, schema)
