"""The microRNA sequence catalogue: one sequence per id, the last file entry winning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.sources.expression import trim_ws


def catalog_load(catalog: DataFrame) -> DataFrame:
    """One row per ``mirna_id``: the sequence of its largest ``line_no``, trimmed and upper-cased."""
    return catalog.groupBy("mirna_id").agg(
        F.upper(trim_ws(F.max_by("sequence", "line_no"))).alias("sequence")
    )


def base_shares(catalog_seqs: DataFrame, alphabet: str = "ACGU") -> DataFrame:
    """Node vector per id: share of each letter of ``alphabet`` among the sequence's letters.

    T counts as U; other symbols count only in the length. Empty sequences give none.
    """
    seq = F.translate(F.col("sequence"), "T", "U")
    n = F.length(seq)
    vec = F.array(*[
        (n - F.length(F.regexp_replace(seq, ch, ""))).cast("double") / n for ch in alphabet
    ])
    return catalog_seqs.filter(F.length("sequence") > 0).select(
        F.col("mirna_id").alias("feature"), vec.alias("vec")
    )


# DuckDB statement of the catalogue load: the largest line_no per id wins.
CATALOG_LOAD_SQL = r"""
SELECT mirna_id, upper(regexp_replace(arg_max(sequence, line_no), '^\s+|\s+$', '', 'g')) AS sequence
FROM mirna_catalog GROUP BY mirna_id
"""

# DuckDB statement of the 3-mer vocabulary of the loaded catalogue.
KMER_CORPUS_SQL = (
    "WITH c AS (" + CATALOG_LOAD_SQL + "), t AS (SELECT mirna_id, substr(sequence, i, 3) AS token "
    "FROM c, range(1, length(sequence) - 1) r(i)) "
    "SELECT token, count(*) AS occurrences, count(DISTINCT mirna_id) AS n_ids FROM t GROUP BY token"
)
