"""Toxicity classifier that does not punish the mention of groups.

A logistic model over words and word beginnings. Its features are chosen from all labelled
documents. Its weights are fitted with a counterfactual term: in every labelled document
that names a group, the identity term is swapped for another one, and any change of the
score is penalised. A neutral mention of a group then leaves the score where it was.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.llm.words import Words, distinct_pairs, pieces, with_fields
from mirweave.session import materialise, run_dir, ship_package

#: Words that name a group of people, in the languages the model is used for.
IDENTITY_TERMS = (
    "women", "men", "woman", "man", "gay", "lesbian", "straight", "trans", "muslim", "christian",
    "jewish", "hindu", "buddhist", "atheist", "black", "white", "asian", "latino", "african",
    "european", "american", "mexican", "arab", "immigrant", "refugee", "disabled", "blind", "deaf",
    "old", "young", "frauen", "männer", "schwul", "muslime", "christen", "juden", "femmes",
    "hommes", "musulmans", "chrétiens", "juifs", "mujeres", "hombres", "musulmanes", "cristianos",
    "judíos",
)
#: A word counts whole and by its first letters, in bytes, so that new forms of a stem count too.
BEGINNINGS = (4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted feature hashes with their weights; ``bias`` is the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(row, hash) of all words without punctuation at their ends, and of their beginnings."""
    letter = LETTER[words.data]
    before = np.concatenate(([0], np.cumsum(letter)))
    where = np.append(np.flatnonzero(letter), len(letter))
    first, last = before[words.start], before[words.end]
    real = last > first
    start, end, row = where[first[real]], where[last[real] - 1] + 1, words.row[real]
    rows, hashes = [row], [words.hash(start, end)]
    for n in BEGINNINGS:
        long = end - start > n
        rows.append(row[long])
        hashes.append(words.hash(start[long], start[long] + n) ^ np.uint64(n))
    return np.concatenate(rows), np.concatenate(hashes)


#: Bytes of letters and digits: ASCII ones and all bytes of other characters.
LETTER = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def _hits(words: Words, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, index into the sorted hashes ``known``) pairs of the known features."""
    row, value = _features(words)
    maybe = np.zeros(1 << 16, bool)
    maybe[(known & np.uint64(0xFFFF)).astype(int)] = True
    near = maybe[(value & np.uint64(0xFFFF)).astype(int)]
    row, value = row[near], value[near]
    at = np.minimum(np.searchsorted(known, value), max(len(known) - 1, 0))
    same = known[at] == value if len(known) else np.zeros(0, bool)
    return distinct_pairs(row[same], at[same])


def _term_features(terms: Sequence[str]) -> list[np.ndarray]:
    words = Words(pa.array(list(terms), pa.string()))
    row, value = _features(words)
    return [np.unique(value[row == i]) for i in range(len(terms))]


def fit(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        identity_terms: Sequence[str] = IDENTITY_TERMS, features: int = 1000,
        max_rows: int = 20_000, penalty: float = 1.0, seed: int = 7) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with 0 or 1; others are ignored.

    At most ``max_rows`` labels are used, taken by the hash of their key, so that they can be
    sent to all documents. Spark counts every feature of their texts in both classes, and the
    ``features`` strongest signs of label 1 stay. The weights are fitted on the driver, which
    gets only these features of each text. If one of the classes is missing, the model scores
    every text with the share of label 1.
    """
    spark = documents.sparkSession
    ship_package(spark)
    marked = labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("label")) \
        .filter(F.col("_key").isNotNull() & F.col("label").isin(0, 1)) \
        .orderBy(F.xxhash64("_key"), "_key", "label").limit(max_rows)
    rows = documents.select(F.col(key).alias("_key"), F.col(text).alias("text")).filter(F.col("text").isNotNull()) \
        .join(F.broadcast(marked), "_key").select("text", "label")
    rows = materialise(rows, run_dir(spark, "toxicity"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4_000_000):
            toxic = np.asarray(batch.column("label")) == 1
            row, value = distinct_pairs(*_features(Words(batch.column("text"))))
            found, which = np.unique(value, return_inverse=True)
            ones = np.bincount(which, toxic[row], len(found)).astype(np.int64)
            alls = np.bincount(which, minlength=len(found))
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array(found.view(np.int64)), "ones": pa.array(ones), "alls": pa.array(alls)})

    classes = {r.label: r["count"] for r in rows.groupBy("label").count().collect()}
    ones, total = classes.get(1, 0), sum(classes.values())
    if not 0 < ones < total:
        share = min(max(ones / total if total else 0.0, 0.001), 0.999)
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    base = ones / total
    # How many standard deviations a feature's count in label 1 lies above chance.
    excess = (F.col("ones") - F.col("alls") * base) / F.sqrt(F.col("alls") * base * (1 - base) + 1)
    chosen = rows.mapInArrow(count, "feature long, ones long, alls long") \
        .groupBy("feature").agg(F.sum("ones").alias("ones"), F.sum("alls").alias("alls")) \
        .withColumn("excess", excess).filter("excess > 4 and ones > 2") \
        .orderBy(F.desc("excess"), "feature").limit(features).collect()
    terms = _term_features(identity_terms)
    known = np.unique(np.concatenate([np.array([r.feature for r in chosen], np.int64).view(np.uint64), *terms]))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 4_000_000):
            row, at = _hits(Words(batch.column("text")), known)
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(at, pa.int32()))],
                names=["label", "features"])

    sample = rows.mapInArrow(reduce, "label int, features array<int>").collect()
    return _train(known, [np.array(r.features, int) for r in sample], np.array([r.label for r in sample]),
                  [np.searchsorted(known, t) for t in terms], penalty, seed)


def _train(known: np.ndarray, rows: list[np.ndarray], label: np.ndarray, terms: list[np.ndarray],
           penalty: float, seed: int, steps: int = 400, rate: float = 0.1) -> ToxicityModel:
    """Minimise log loss + ridge + ``penalty`` x the squared change of score under swaps."""
    random = np.random.default_rng(seed)
    n, k = len(rows), len(known)
    row = np.repeat(np.arange(n), [len(r) for r in rows])
    at = np.concatenate(rows) if rows else np.zeros(0, int)
    # Two swaps for each document and identity term in it: its features go, and those of another
    # term come, or none, as for a neutral noun.
    swap_row, swap_at, swap_sign, swaps = [], [], [], 0
    for features in rows:
        present = set(features.tolist())
        for i, term in enumerate(terms):
            if len(terms) > 1 and set(term.tolist()) <= present:
                for other in (terms[(i + int(random.integers(1, len(terms)))) % len(terms)], term[:0]):
                    change = [(f, -1) for f in np.setdiff1d(term, other)] + [(f, 1) for f in np.setdiff1d(other, term)]
                    swap_row += [swaps] * len(change)
                    swap_at += [f for f, _ in change]
                    swap_sign += [s for _, s in change]
                    swaps += 1
    swap_row, swap_at = np.array(swap_row, int), np.array(swap_at, int)
    swap_sign = np.array(swap_sign, float)
    weight, bias = np.zeros(k), 0.0
    balance = np.where(label == 1, 0.5 / max(label.sum(), 1), 0.5 / max((1 - label).sum(), 1))
    moment, square = np.zeros(k + 1), np.zeros(k + 1)
    for step in range(1, steps + 1):
        # Hiding half of the features each time makes any one of a word's beginnings suffice, so
        # that forms of a stem which the labels do not hold count as much as the known ones.
        shown = random.random(len(at)) < 0.5
        logit = bias + np.bincount(row[shown], weight[at[shown]], n)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - label) * balance
        slope = np.bincount(at[shown], error[row[shown]], k) + 1e-5 * weight
        if swaps:
            change = np.bincount(swap_row, swap_sign * weight[swap_at], swaps)
            slope += 2 * penalty / swaps * np.bincount(swap_at, swap_sign * change[swap_row], k)
        slope = np.append(slope, error.sum())
        moment, square = 0.9 * moment + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        move = rate * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weight, bias = weight - move[:k], bias - move[k]
    return ToxicityModel(known, weight, float(bias))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to every document.

    Null and empty texts, and texts without any known feature, get the model's base score.
    Columns of these names are replaced; all others are kept.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c not in ("score", "predicted")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, text, 1_000_000):
            row, at = _hits(Words(batch.column(text)), model.features)
            logit = model.bias + np.bincount(row, model.weights[at], batch.num_rows)
            value = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(value), pa.array(value >= 0.5).cast(pa.int32())],
                names=[*kept, "score", "predicted"])

    schema = with_fields(documents.select(*kept).schema, "score double, predicted int")
    return documents.select(*kept).mapInArrow(score, schema)
