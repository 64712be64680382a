"""Jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirweave.llm import (
    backoff_model,
    jaccard_join,
    language_spans,
    mixing,
    page_text,
    passage_quality,
    quality_rules,
    sharding,
    spot_signatures,
    subwords,
    toxicity,
)
from mirweave.session import table


def fold(folds: int) -> Column:
    """Fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def language_labels(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, by a model of those outside fold 2 of 4."""
    documents = table(spark, base, "documents")
    model = language_spans.fit(documents.filter(fold(4) != 2))
    rows = documents.select("doc_id", (fold(4) == 2).alias("held_out"), "text")
    return language_spans.label_languages(rows, model).drop("text")


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones outside fold 0 of 5."""
    documents = table(spark, base, "documents")
    model = toxicity.fit(documents, table(spark, base, "labels").filter(fold(5) != 0))
    rows = documents.select("doc_id", (fold(5) == 0).alias("held_out"), "text")
    return toxicity.score_toxicity(rows, model).drop("text")


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.similar_documents(table(spark, base, "documents"), words_each=3, percent=90)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document in a mix whose sources weigh 5, 2, 1, 5, 2, 1 and so on."""
    return mixing.mix_sources(table(spark, base, "documents"), mixing.cycle_weights([5, 2, 1]))


def subword_ids(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    vocabulary = subwords.load_vocabulary()
    encoded = subwords.encode_texts(table(spark, base, "documents").select("doc_id", "text"), vocabulary)
    return subwords.decode_texts(encoded.drop("text"), vocabulary)


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard of every document among 64, with its length in characters."""
    documents = table(spark, base, "documents").select("doc_id", "source", F.length("text").alias("n_chars"))
    return sharding.assign_shards(documents, [f"shard-{i:03d}" for i in range(64)])


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, base, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).select("page_id", "url", "text", "n_chars")


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind the verdict."""
    return quality_rules.check_quality(table(spark, base, "documents"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document, and how it changes under a large edit.

    The edit replaces the second half of a text by the beginning of the next document.
    """
    documents = table(spark, base, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("spots", spot_signatures.signatures(F.col("text")))
    half = F.expr("cast(length(text) div 2 as int)")
    edited = F.concat(F.expr("left(text, length(text) - cast(length(text) div 2 as int))"), F.left("next_text", half))
    return spot_signatures.with_next(documents, "doc_id", ["text", "spots"]) \
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), "spots", "next_spots", edited.alias("edited")) \
        .withColumn("edited_spots", spot_signatures.signatures(F.col("edited"))) \
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                spot_signatures.fingerprint(F.col("spots")).alias("fingerprint"),
                spot_signatures.fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
                spot_signatures.likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
                spot_signatures.likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))


def language_model_scores(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document, by a model of those outside fold 2 of 7."""
    documents = table(spark, base, "documents")
    model = backoff_model.fit(documents.filter(fold(7) != 2))
    return backoff_model.score_texts(documents, model).select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def passage_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, by a model of the labelled ones outside fold 0 of 5."""
    documents = table(spark, base, "documents")
    model = passage_quality.fit(documents, table(spark, base, "labels").filter(fold(5) != 0))
    rows = documents.select("doc_id", (fold(5) == 0).alias("held_out"), "text")
    return passage_quality.score_quality(rows, model).drop("text")
