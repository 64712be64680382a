"""Katz backoff language model over word pairs, kept in tables.

``fit`` counts all words and word pairs of the training texts and writes three Parquet tables:
pairs (context, word, log10 probability), words (word, count, log10 probability) and contexts
(context, log10 backoff weight). Counts are lowered by the Good-Turing method, and what is
taken away goes to unseen words. The backoff weight of every context is computed from all words
seen after it, so its probabilities add up to exactly 1. ``score_texts`` looks up each token
after its context and, where the pair is unknown, goes on to the word alone.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirweave.llm.words import Words, first_of_row, mix, pieces
from mirweave.session import materialise, run_dir, ship_package

#: Tokens that stand for the end of a text and for what comes before its first word.
END, START = 1, 2
#: Counts up to this one are lowered; larger ones are reliable.
RELIABLE = 5


@dataclass(frozen=True)
class BackoffModel:
    """The tables, the number of training tokens and words, and log10 P(any unseen word)."""

    pairs: DataFrame
    words: DataFrame
    contexts: DataFrame
    tokens: int
    vocabulary: int
    unseen: float


def token_pairs(texts: DataFrame) -> DataFrame:
    """(id, context, word, n) for the distinct neighbours in every text of (id, text)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            size = words.count + 1
            first = first_of_row(size)
            token = np.full(int(size.sum()), END, np.uint64)
            token[np.arange(len(words.row)) + words.row] = words.hash()
            context = np.concatenate((np.full(1, START, np.uint64), token[:-1]))
            context[first] = START
            row = np.repeat(np.arange(batch.num_rows), size)
            # Number the distinct pairs, so that one key counts the equal ones of a text.
            _, at, which = np.unique(mix(context * np.uint64(3) ^ mix(token)), return_index=True, return_inverse=True)
            key, times = np.unique(row * len(at) + which, return_counts=True)
            of, kind = np.divmod(key, len(at))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(of)), pa.array(context[at[kind]].view(np.int64)),
                 pa.array(token[at[kind]].view(np.int64)), pa.array(times, pa.int32())],
                names=["id", "context", "word", "n"])

    ship_package(texts.sparkSession)
    return texts.mapInArrow(count, "id long, context long, word long, n int")


def good_turing(kinds: dict[int, int]) -> list[float]:
    """Factor for each count from 1 to RELIABLE, by how many n-grams have which count.

    This is Katz's form, in which the counts taken away add up to the number of n-grams seen
    once. Where too few n-grams make a factor useless, half an occurrence is taken away.
    """
    once = kinds.get(1, 0)
    rest = (RELIABLE + 1) * kinds.get(RELIABLE + 1, 0) / once if once else 1.0
    factors = []
    for r in range(1, RELIABLE + 1):
        here, above = kinds.get(r, 0), kinds.get(r + 1, 0)
        factor = ((r + 1) * above / (r * here) - rest) / (1 - rest) if here and rest < 1 else 0.0
        factors.append(factor if 0.0 < factor < 1.0 else 1 - 0.5 / r)
    return factors


def _lowered(count: str, factors: list[float]) -> Column:
    small = F.element_at(F.array(*map(F.lit, factors)), F.least(F.col(count), F.lit(RELIABLE)).cast("int"))
    return F.col(count) * F.when(F.col(count) <= RELIABLE, small).otherwise(1.0)


def _kinds(table: DataFrame) -> dict[int, int]:
    counts = table.groupBy(F.least("count", F.lit(RELIABLE + 1)).alias("r")).count().collect()
    return {row["r"]: row["count"] for row in counts}


def fit(documents: DataFrame, key: str = "doc_id", text: str = "text", buckets: int = 16) -> BackoffModel:
    """Count the texts and write the model's tables, the pairs in ``buckets`` partitions.

    Words are lower-cased (A-Z). Null texts count as empty ones, which consist of their end.
    Without any text, the model gives every token the probability 1.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "backoff_model")
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    pairs = token_pairs(texts).groupBy("context", "word").agg(F.sum("n").alias("count"))
    counted = os.path.join(folder, "pair_counts")
    pairs.withColumn("bucket", F.pmod("context", F.lit(buckets))).write.partitionBy("bucket").parquet(counted)
    pairs = spark.read.schema(pairs.schema).parquet(counted)
    words = materialise(pairs.groupBy("word").agg(F.sum("count").alias("count")), os.path.join(folder, "word_counts"))
    total, vocabulary = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    kinds = _kinds(words)
    factors = good_turing(kinds)
    taken = sum((1 - f) * r * kinds.get(r, 0) for r, f in enumerate(factors, 1))
    unseen = taken / total if taken else 1 / (total + 1)
    # Without rare words nothing is taken away, and all words make room for the unseen one.
    room = 1.0 if taken else 1 - unseen
    words = words.select("word", "count", F.log10(_lowered("count", factors) / max(total, 1) * room).alias("alone"))
    after = good_turing(_kinds(pairs))
    sums = pairs.join(words.select("word", "alone"), "word").groupBy("context").agg(
        F.sum("count").alias("total"), F.sum(_lowered("count", after)).alias("kept"),
        F.sum(F.pow(F.lit(10.0), "alone")).alias("covered"))
    # A context after which only reliable pairs were seen gives up half an occurrence.
    spare = F.greatest(F.col("total") - F.col("kept"), F.lit(0.5))
    contexts = materialise(sums.select(
        "context", (F.log10((F.col("total") - spare) / F.col("kept")) - F.log10("total")).alias("scale"),
        F.log10(spare / F.col("total") / F.greatest(1 - F.col("covered"), F.lit(unseen))).alias("backoff")),
        os.path.join(folder, "contexts"))
    known = pairs.select("context", "word", F.log10(_lowered("count", after)).alias("lowered"))
    return BackoffModel(known, words, contexts, total, vocabulary, math.log10(unseen))


def score_texts(documents: DataFrame, model: BackoffModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, base_score, score) of every text, in log10.

    ``score`` is the probability of the text's tokens and its end under the model. All words
    that the model has not seen share one probability. ``base_score`` is that of a word model
    with one added to every count. Null texts count as empty. Keys are unique integers.
    """
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    alone = F.coalesce("alone", F.lit(model.unseen))
    pair = F.when(F.col("lowered").isNotNull(), F.col("lowered") + F.col("scale")) \
        .otherwise(alone + F.coalesce("backoff", F.lit(0.0)))
    base = F.log10((F.coalesce("count", F.lit(0)) + 1) / F.lit(float(model.tokens + model.vocabulary + 1)))
    return token_pairs(texts).join(model.pairs, ["context", "word"], "left") \
        .join(model.contexts, "context", "left").join(model.words, "word", "left") \
        .groupBy("id").agg(
            F.sum("n").cast("long").alias("n_tokens"),
            F.coalesce(F.sum(F.when(F.col("count") > 0, F.col("n"))), F.lit(0)).cast("long").alias("n_known"),
            F.sum(F.col("n") * base).alias("base_score"), F.sum(F.col("n") * pair).alias("score")) \
        .withColumnRenamed("id", key)
