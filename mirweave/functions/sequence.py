"""Sequence alphabets and column expressions for cleaning and tokenising sequences."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

# Working alphabets, in the lexical order used for feature names.
NUCLEOTIDES = "ACGT"
# The 20 standard amino acids in alphabetical one-letter order.
RESIDUES = "ACDEFGHIKLMNPQRSTVWY"
# The 20 amino acids in the order used by substitution-matrix and one-hot encodings.
RESIDUES_ARND = "ARNDCQEGHILKMFPSTWYV"

# Corpora whose records are proteins; everything else is nucleotide.
PROTEIN_CORPORA = ("peptides", "proteins", "fragments")

GAP = "-"


def kmers(alphabet: str, k: int) -> list[str]:
    """All k-letter words over ``alphabet`` in lexical order of the alphabet."""
    return ["".join(p) for p in product(alphabet, repeat=k)]


def clean_nucleotide(col: Column) -> Column:
    """Upper-case, U to T, anything outside ACGT to a gap; length is kept."""
    return F.regexp_replace(F.translate(F.upper(col), "U", "T"), "[^ACGT]", GAP)


def clean_protein(col: Column) -> Column:
    """Upper-case, anything outside the 20 residues to a gap; length is kept."""
    return F.regexp_replace(F.upper(col), f"[^{RESIDUES}]", GAP)


def strip_gaps(col: Column) -> Column:
    return F.regexp_replace(col, GAP, "")


def kind_of(corpus: Column) -> Column:
    return F.when(corpus.isin(*PROTEIN_CORPORA), F.lit("protein")).otherwise(F.lit("nucleotide"))


def clean_by_kind(sequence: Column, kind: Column) -> Column:
    return F.when(kind == "protein", clean_protein(sequence)).otherwise(clean_nucleotide(sequence))


def tokens(seq: Column, k: int, step: int = 1) -> Column:
    """Array of the overlapping k-letter substrings starting at 1, 1+step, ...

    Empty when the sequence is shorter than k.
    """
    n = F.length(seq) - k + 1
    starts = F.when(n >= 1, F.sequence(F.lit(1), n, F.lit(step))).otherwise(
        F.array().cast("array<int>")
    )
    return F.transform(starts, lambda i: F.substring(seq, i, k))


def spaced_tokens(seq: Column, offsets: list[int]) -> Column:
    """Array of words made of the letters at i + o for each offset o, for every valid i."""
    span = max(offsets)
    n = F.length(seq) - span
    starts = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return F.transform(
        starts, lambda i: F.concat(*[F.substring(seq, i + o, 1) for o in offsets])
    )


def letters(seq: Column) -> Column:
    """Array of single letters; empty for an empty string."""
    return F.when(F.length(seq) > 0, F.split(seq, "")).otherwise(
        F.array().cast("array<string>")
    )
