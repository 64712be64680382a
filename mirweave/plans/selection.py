"""Feature-selection and export jobs over labelled peptide encodings.

Rankings and scalers use the dipeptide composition (400 features, absent = 0) of the
training peptides with a label; exports and nearest-neighbour jobs use the amino acid
composition (20 features) of labelled peptides.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirweave.functions.sequence import RESIDUES
from mirweave.operators import composition as comp
from mirweave.operators import selection as sel
from mirweave.operators.corpus import proteins
from mirweave.session import checkpointed, run_dir, table
from mirweave.sources.encodings import read_encodings


def training_peptides(spark: SparkSession, base: str) -> DataFrame:
    """(seq_id, label, role, s) of peptides with role 'training' and a label."""
    pep = proteins(table(spark, base, "seq_corpus"), ["peptides"])
    return pep.filter((F.col("role") == "training") & F.col("label").isNotNull())


def labelled_peptides(spark: SparkSession, base: str) -> DataFrame:
    """(seq_id, label, role, s) of peptides with a label."""
    return proteins(table(spark, base, "seq_corpus"), ["peptides"]).filter(F.col("label").isNotNull())


def dpc_training(spark: SparkSession, base: str) -> DataFrame:
    """(seq_id, feature, value, label): dense dipeptide composition of training peptides."""
    seqs = training_peptides(spark, base)
    return sel.labelled(comp.dpc(seqs), seqs)


def aac_labelled(spark: SparkSession, base: str) -> DataFrame:
    """(seq_id, feature, value, label): amino acid composition of labelled peptides."""
    seqs = labelled_peptides(spark, base)
    return sel.labelled(comp.aac(seqs), seqs)


# Dense dipeptide composition of labelled training peptides, as a DuckDB statement.
_TRAINING_DPC_SQL = comp.dipeptide_sql(
    "corpus = 'peptides' AND role = 'training' AND label IS NOT NULL")

# DuckDB statement of the per-feature z-score of the training dipeptide composition
# (population sd; null where the sd is 0).
ZSCORE_SQL = f"""
WITH d AS ({_TRAINING_DPC_SQL}),
st AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM d GROUP BY feature)
SELECT d.seq_id, d.feature, CASE WHEN st.sd = 0 THEN NULL ELSE (d.value - st.mu) / st.sd END AS value
FROM d JOIN st USING (feature)
"""

# DuckDB statement of the per-feature (x - min) / max scaling of the training
# dipeptide composition (null where the max is 0).
MINMAX_SQL = f"""
WITH d AS ({_TRAINING_DPC_SQL}),
st AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM d GROUP BY feature)
SELECT d.seq_id, d.feature, CASE WHEN st.hi = 0 THEN NULL ELSE (d.value - st.lo) / st.hi END AS value
FROM d JOIN st USING (feature)
"""


# DuckDB statement of the 10 equal-width bins per feature of the training dipeptide
# composition: 1 + the inner edges lo + j (hi - lo) / 10 (j = 1..9) strictly below the
# value; a constant feature puts every row in bin 1.
EQUAL_WIDTH_BINS_SQL = f"""
WITH d AS ({_TRAINING_DPC_SQL}),
st AS (SELECT feature, min(value) AS lo, max(value) AS hi FROM d GROUP BY feature)
SELECT d.seq_id, d.feature,
       CAST(CASE WHEN st.hi = st.lo THEN 1 ELSE 1 + {" + ".join(
           f"(CASE WHEN st.lo + {j} * (st.hi - st.lo) / 10 < d.value THEN 1 ELSE 0 END)"
           for j in range(1, 10))} END AS INTEGER) AS bin
FROM d JOIN st USING (feature)
"""


def zscore(spark: SparkSession, base: str) -> DataFrame:
    return sel.zscore(dpc_training(spark, base))


def minmax(spark: SparkSession, base: str) -> DataFrame:
    return sel.minmax(dpc_training(spark, base))


def equal_width_bins(spark: SparkSession, base: str) -> DataFrame:
    return sel.equal_width_bins(dpc_training(spark, base)).select("seq_id", "feature", "bin")


def chi2_rank(spark: SparkSession, base: str) -> DataFrame:
    return sel.rank_scores(sel.chi2_scores(sel.equal_width_bins(dpc_training(spark, base))))


def information_gain_rank(spark: SparkSession, base: str) -> DataFrame:
    return sel.rank_scores(sel.information_gain_scores(sel.equal_width_bins(dpc_training(spark, base))))


def mutual_information_rank(spark: SparkSession, base: str) -> DataFrame:
    return sel.rank_scores(
        sel.mutual_information_scores(sel.equal_width_bins(dpc_training(spark, base))))


def pearson_rank(spark: SparkSession, base: str) -> DataFrame:
    return sel.rank_scores(sel.pearson_scores(dpc_training(spark, base)))


def fscore_rank(spark: SparkSession, base: str) -> DataFrame:
    return sel.rank_scores(sel.fscore_scores(dpc_training(spark, base)))


def select_top_features(spark: SparkSession, base: str, n: int = 100) -> DataFrame:
    enc = dpc_training(spark, base)
    ranks = sel.rank_scores(sel.chi2_scores(sel.equal_width_bins(enc)))
    return sel.select_top_features(enc, ranks, n)


def _aac_wide(spark, base):
    seqs = labelled_peptides(spark, base)
    wide = sel.wide_values(comp.aac(seqs), list(RESIDUES))
    return wide.join(seqs.select("seq_id", "label"), "seq_id")


def libsvm_export(spark: SparkSession, base: str) -> DataFrame:
    """LIBSVM lines of the labelled peptides' amino acid composition."""
    return sel.libsvm_lines(_aac_wide(spark, base))


def arff_export(spark: SparkSession, base: str) -> DataFrame:
    """ARFF data lines of the labelled peptides' amino acid composition."""
    return sel.arff_lines(_aac_wide(spark, base))


def write_libsvm(spark: SparkSession, base: str, out: str) -> None:
    sel.write_lines(libsvm_export(spark, base), out)


def write_arff(spark: SparkSession, base: str, out: str) -> None:
    sel.write_lines(arff_export(spark, base), out, sel.arff_header("aac", list(RESIDUES)))


def stratified_folds(spark: SparkSession, base: str) -> DataFrame:
    seqs = table(spark, base, "seq_corpus").filter(
        (F.col("corpus") == "m5c_sites") & F.col("label").isNotNull())
    return sel.stratified_folds(seqs)


def labelled_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Label-first comma-separated lines of the labelled peptides' amino acid composition."""
    return sel.labelled_delimited_lines(_aac_wide(spark, base), ",")


def named_tsv_export(spark: SparkSession, base: str) -> DataFrame:
    """Id-first tab-separated lines of the labelled peptides' amino acid composition."""
    return sel.named_tsv_lines(_aac_wide(spark, base))


def write_named_tsv(spark: SparkSession, base: str, out: str) -> None:
    sel.write_lines(named_tsv_export(spark, base), out, ["\t".join(["id", *RESIDUES])])


def import_encodings(spark: SparkSession, base: str) -> DataFrame:
    """Amino acid composition of the labelled peptides, written in every text format and read back.

    Returns (format, id, label, features), a row for every data line of the files.
    """
    wide, folder = checkpointed(_aac_wide(spark, base)), run_dir(spark, "encodings")
    files = {
        "libsvm": (sel.libsvm_lines(wide), None),
        "csv": (sel.labelled_delimited_lines(wide, ","), None),
        "tsv": (sel.labelled_delimited_lines(wide, "\t"), None),
        "arff": (sel.arff_lines(wide), sel.arff_header("aac", list(RESIDUES))),
        "named_tsv": (sel.named_tsv_lines(wide), ["\t".join(["id", *RESIDUES])]),
    }
    for kind, (lines, header) in files.items():
        sel.write_lines(lines, os.path.join(folder, kind), header)
    return reduce(DataFrame.unionByName, (
        read_encodings(spark, os.path.join(folder, kind), kind).withColumn("format", F.lit(kind)) for kind in files
    )).select("format", "id", "label", "features")
