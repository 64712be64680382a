"""Corpus inputs of the descriptors: cleaned sequences of one kind, and length checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.functions.sequence import (
    GAP,
    clean_by_kind,
    clean_nucleotide,
    clean_protein,
    kind_of,
    strip_gaps,
)

NUCLEOTIDE_CORPORA = ("m5c_sites", "promoters")
PROTEIN_CORPORA = ("peptides", "proteins")


def clean_sequences(corpus: DataFrame, strip: bool = False) -> DataFrame:
    """(seq_id, kind, sequence): upper-cased, mapped to the working alphabet of its kind."""
    kind = kind_of(F.col("corpus"))
    seq = clean_by_kind(F.col("sequence"), kind)
    if strip:
        seq = strip_gaps(seq)
    return corpus.select("seq_id", kind.alias("kind"), seq.alias("sequence"))


def validate_corpus(corpus: DataFrame) -> DataFrame:
    """Per corpus: row count, cleaned length bounds, gap-free minimum, equal-length flag."""
    seq = clean_by_kind(F.col("sequence"), kind_of(F.col("corpus")))
    return (
        corpus.select("corpus", seq.alias("s"))
        .groupBy("corpus")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.length("s")).alias("min_len"),
            F.max(F.length("s")).alias("max_len"),
            F.min(F.length(strip_gaps(F.col("s")))).alias("min_len_nogap"),
        )
        .withColumn("equal_length", F.col("min_len") == F.col("max_len"))
    )


def nucleotides(corpus: DataFrame, corpora: Sequence[str] = NUCLEOTIDE_CORPORA,
                strip: bool = True) -> DataFrame:
    """(seq_id, label, role, s) for nucleotide corpora; gaps removed when ``strip``."""
    s = clean_nucleotide(F.col("sequence"))
    if strip:
        s = strip_gaps(s)
    return corpus.filter(F.col("corpus").isin(*corpora)).select(
        "seq_id", "label", "role", s.alias("s")
    )


def proteins(corpus: DataFrame, corpora: Sequence[str] = PROTEIN_CORPORA,
             strip: bool = True) -> DataFrame:
    """(seq_id, label, role, s) for protein corpora; gaps removed when ``strip``."""
    s = clean_protein(F.col("sequence"))
    if strip:
        s = strip_gaps(s)
    return corpus.filter(F.col("corpus").isin(*corpora)).select(
        "seq_id", "label", "role", s.alias("s")
    )


def equal_length(seqs: DataFrame, length: int) -> DataFrame:
    """Keep sequences of exactly ``length`` symbols (gaps included)."""
    return seqs.filter(F.length("s") == length)


def has_gap(col):
    return col.contains(GAP)


# DuckDB statement of the cleaned sequences of every corpus row.
CLEAN_SEQUENCES_SQL = r"""
SELECT seq_id,
  CASE WHEN corpus IN ('peptides', 'proteins', 'fragments') THEN 'protein' ELSE 'nucleotide' END AS kind,
  CASE WHEN corpus IN ('peptides', 'proteins', 'fragments')
       THEN regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g')
       ELSE regexp_replace(replace(upper(sequence), 'U', 'T'), '[^ACGT]', '-', 'g') END AS sequence
FROM seq_corpus
"""

# DuckDB statement of the per-corpus length report.
VALIDATE_CORPUS_SQL = (
    "WITH c AS (SELECT s.corpus, x.sequence FROM seq_corpus s JOIN (" + CLEAN_SEQUENCES_SQL
    + ") x USING (seq_id)) SELECT corpus, count(*) AS n, CAST(min(length(sequence)) AS INTEGER) AS min_len, "
    "CAST(max(length(sequence)) AS INTEGER) AS max_len, "
    "CAST(min(length(replace(sequence, '-', ''))) AS INTEGER) AS min_len_nogap, "
    "min(length(sequence)) = max(length(sequence)) AS equal_length FROM c GROUP BY corpus"
)
