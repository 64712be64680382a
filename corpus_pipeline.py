"""Turn a folder of raw documents into subword ids for training, stage by stage.

Each stage takes (spark, docs, base), where ``docs`` has the columns of the documents table
and ``base`` is the folder of tables, and works on everything that the stage before it kept.
``run`` writes every stage as Parquet and reads it back, so a lost executor never costs more
than the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirweave.functions.membership import may_be_among
from mirweave.llm import jaccard_join, language_spans, mixing, subwords, toxicity
from mirweave.session import materialise, run_dir, table


def _packed(docs: DataFrame) -> DataFrame:
    """The text and, as one column, the rest of the row, so that no added column can clash."""
    return docs.select(F.struct(*(c for c in docs.columns if c != "text")).alias("rest"), "text")


def _unpacked(packed: DataFrame, columns: list[str]) -> DataFrame:
    """The rows as they were before ``_packed``."""
    return packed.select(*(F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in columns))


def _identity(docs: DataFrame) -> Column:
    """The document's id, or a hash of the row where it has none."""
    return F.coalesce(F.col("doc_id"), F.xxhash64(*docs.columns))


def remove_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels table, scores below one half."""
    model = toxicity.fit(docs, table(spark, base, "labels"))
    return _unpacked(toxicity.score_toxicity(_packed(docs), model).filter("predicted = 0"), docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of which one language makes up half or more.

    Texts without a letter go. If no document names its language, there is nothing to learn
    from, and all documents stay.
    """
    model = language_spans.fit(docs)
    if not model.languages:
        return docs
    found = language_spans.label_languages(_packed(docs), model).filter("lang_pred != 'und' and score >= 0.5")
    return _unpacked(found, docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of every group of near copies: the one with the smallest id.

    Texts are near copies if they share four fifths of their five-word sequences. Repeated
    rows count as one document. Documents without words have no copies.
    """
    rows = docs.select(_identity(docs).alias("id"), F.struct(*docs.columns).alias("document"), "text")
    groups = jaccard_join.similar_documents(rows, key="id").groupBy("id").agg(
        F.count("*").alias("times"), F.min("component_id").alias("first"))
    # Most documents are in no group. Only those that may be listed here take part in the joins,
    # so that few whole documents are shuffled.
    listed = materialise(groups.filter("times > 1 or id != first"), run_dir(spark, "near_copies"))
    is_listed = may_be_among(listed.select("id"))
    rows = rows.drop("text").withColumn("listed", is_listed(F.col("id")))
    some = rows.filter("listed")
    alone = some.join(listed, "id", "left_anti")
    repeated = some.join(listed.filter("id = first").select("id"), "id").dropDuplicates(["id"])
    return rows.filter("not listed").unionByName(alone).unionByName(repeated).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents of the mix, each as often as the mix passes over it, up to three times.

    A document that the end of a source's quota cuts is kept whole. Documents without words
    add nothing to the mix and go.
    """
    rows = docs.select(_identity(docs).alias("id"), F.struct(*docs.columns).alias("document"), "source", "text")
    mix = mixing.mix_sources(rows, mixing.cycle_weights([5, 2, 1]), key="id").filter("taken > 0")
    times = mix.groupBy("id").agg(F.max(F.ceil(F.col("taken") / F.col("size"))).cast("int").alias("times"))
    return rows.select("id", "document").join(times, "id") \
        .select("document", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Subword ids of every text: doc_id, source, lang, piece_ids and n_pieces."""
    rows = docs.select("doc_id", "source", "lang", "text")
    return subwords.encode_texts(rows, subwords.load_vocabulary()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_each_group),
    ("source_mix", mix_sources),
    ("subword_ids", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table in ``base``."""
    docs, folder = table(spark, base, "documents"), run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, base), os.path.join(folder, name))
    return docs
