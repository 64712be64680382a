"""Model, neighbour and cluster jobs over peptide encodings and the miRNA catalogue.

Encodings: amino acid composition (20 features, absent = 0) of peptides; labels and
roles from the corpus. Training rows have role 'training'.
"""

from __future__ import annotations

import itertools

from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirweave.functions.sequence import RESIDUES
from mirweave.operators import alignment as al
from mirweave.operators import clustering as cl
from mirweave.operators import composition as comp
from mirweave.operators import learners as ml
from mirweave.operators import neighbours as nb
from mirweave.operators import selection as sel
from mirweave.operators import stacking
from mirweave.operators.corpus import equal_length, nucleotides, proteins
from mirweave.plans.network import catalog_load, read_fasta
from mirweave.session import checkpointed, table
from mirweave.sources.properties import pair_values

PEPTIDE_LENGTH = 51


def _peptides(spark, base):
    return proteins(table(spark, base, "seq_corpus"), ["peptides"])


def aac_vectors(seqs: DataFrame) -> DataFrame:
    """(seq_id, label, role, vec): amino acid composition, all zeros when empty."""
    wide = sel.wide_values(comp.aac(seqs), list(RESIDUES))
    zeros = F.array(*[F.lit(0.0)] * len(RESIDUES))
    return seqs.select("seq_id", "label", "role").join(wide, "seq_id", "left").select(
        "seq_id", "label", "role", F.coalesce("values", zeros).alias("vec"))


def knn_classifier(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Class shares among the 3 nearest training peptides (Euclidean, ties by seq_id)."""
    vecs = aac_vectors(_peptides(spark, base).filter(F.col("label").isNotNull()))
    train = vecs.filter(F.col("role") == "training")
    queries = vecs.filter(F.coalesce(F.col("role"), F.lit("")) != "training")
    return nb.knn_label_shares(queries, train, k)


def knn_peptide(spark: SparkSession, base: str) -> DataFrame:
    """Label shares among the nearest 1..30 percent of training peptides (BLOSUM62)."""
    pep = equal_length(proteins(table(spark, base, "seq_corpus"), ["peptides"], strip=False),
                       PEPTIDE_LENGTH)
    blosum = pair_values(table(spark, base, "pair_matrices"), "blosum62")
    return nb.knn_peptide(pep, blosum)


def knn_protein(spark: SparkSession, base: str) -> DataFrame:
    """Label shares among the nearest 1..30 percent of training proteins.

    Nearness is the identity share of a global alignment (BLOSUM62, gap open -10,
    extend -1) of each protein, gaps and unknown symbols removed, with every training
    protein.
    """
    prot = proteins(table(spark, base, "seq_corpus"), ["proteins"], strip=True)
    blosum = pair_values(table(spark, base, "pair_matrices"), "blosum62")
    return al.knn_protein(prot, blosum)


def _standardised_aac(spark, base):
    """(seq_id, vec): aac of peptides with each feature z-scored (sd 0 gives 0)."""
    enc = comp.aac(_peptides(spark, base))
    st = enc.groupBy("feature").agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    z = enc.join(st, "feature").select(
        "seq_id", "feature",
        F.when(F.col("sd") > 0, (F.col("value") - F.col("mu")) / F.col("sd")).otherwise(0.0)
        .alias("value"))
    return sel.wide_values(z, list(RESIDUES)).select("seq_id", F.col("values").alias("vec"))


def dbscan(spark: SparkSession, base: str) -> DataFrame:
    return cl.dbscan(_standardised_aac(spark, base), eps=0.5, min_points=5)


def mean_shift(spark: SparkSession, base: str) -> DataFrame:
    """Mean-shift clusters of standardised peptide compositions."""
    return cl.mean_shift(_standardised_aac(spark, base), len(RESIDUES))


def cluster_summary(spark: SparkSession, base: str) -> DataFrame:
    return cl.cluster_summary(dbscan(spark, base))


# --- supervised ----------------------------------------------------------------------

def _vectors(spark, base):
    vecs = aac_vectors(_peptides(spark, base).filter(F.col("label").isNotNull()))
    return vecs.select("seq_id", "label", "role", array_to_vector("vec").alias("features"))


def _split(vecs):
    return (vecs.filter(F.col("role") == "training"),
            vecs.filter(F.coalesce(F.col("role"), F.lit("")) != "training"))


def random_forest(spark: SparkSession, base: str) -> DataFrame:
    train, test = _split(_vectors(spark, base))
    return ml.fit_predict(ml.random_forest(), train, test)


def logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    train, test = _split(_vectors(spark, base))
    return ml.fit_predict(ml.logistic_regression(), train, test)


def svm(spark: SparkSession, base: str) -> DataFrame:
    train, test = _split(_vectors(spark, base))
    return ml.svm_fit_predict(train, test)


def mlp(spark: SparkSession, base: str) -> DataFrame:
    train, test = _split(_vectors(spark, base))
    return ml.fit_predict(ml.mlp(len(RESIDUES)), train, test)


def one_hot(sequence: Column, letters: str, length: int) -> Column:
    """Vector with a 1 for the letter at each of ``length`` positions; other letters have none."""
    return array_to_vector(F.array(*(F.when(F.substring(sequence, i, 1) == letter, 1.0).otherwise(0.0)
                                     for i in range(1, length + 1) for letter in letters)))


def score_sites(windows: DataFrame, examples: DataFrame, length: int = 41) -> DataFrame:
    """Add probability and predicted to ``windows``: whether each ``sequence`` holds a modification site.

    ``examples`` is (sequence, label). Sequences are cleaned nucleotides; those that are not ``length``
    symbols long are no examples and get null. So do all windows if the examples lack a label.
    """
    known = examples.filter((F.length("sequence") == length) & F.col("label").isin(0, 1)) \
        .select(one_hot(F.col("sequence"), "ACGT", length).alias("features"), F.col("label").cast("double").alias("y"))
    known = ml.training_input(known)
    fits = F.length("sequence") == length
    if known.select("y").distinct().count() < 2:
        return windows.withColumns({"probability": F.lit(None).cast("double"), "predicted": F.lit(None).cast("int")})
    model = ml.logistic_regression().fit(known)
    known.unpersist()
    scored = model.transform(windows.withColumn("features", one_hot(F.col("sequence"), "ACGT", length)))
    value = F.when(fits, F.get(vector_to_array("probability"), 1))
    return scored.select(*windows.columns, value.alias("probability")) \
        .withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))


def score_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Predicted modification sites among the RNA windows of all uploads, by the labelled corpus."""
    corpus = nucleotides(table(spark, base, "seq_corpus"), ["m5c_sites"], strip=False).filter("role = 'training'")
    uploads = read_fasta(spark, base).filter(F.col("file_name").contains(".rna."))
    return score_sites(uploads, corpus.select(F.col("s").alias("sequence"), "label")) \
        .select("file_name", "record_no", "name", "probability", "predicted")


def cross_validate(spark: SparkSession, base: str) -> DataFrame:
    """Five-fold out-of-fold forest probabilities and fold-mean independent-set scores."""
    return ml.cross_validate(_vectors(spark, base), ml.trainer(ml.random_forest()))


def grid_search(spark: SparkSession, base: str, regs=(0.001, 0.01, 0.1), widths=(1.0, 10.0, 100.0)) -> DataFrame:
    """Cross-validated accuracy of the support vector classifier per regularisation and kernel width."""
    vecs = checkpointed(_vectors(spark, base))

    def score(setting):
        cv = ml.cross_validate(vecs, ml.svm_trainer(*setting), independent=False)
        return (*setting, ml.accuracy_of(cv).first()["accuracy"])

    rows = ml.parallel_map(score, itertools.product(regs, widths))
    best = max((r for r in rows if r[2] is not None), key=lambda r: r[2], default=(None, None))
    out = spark.createDataFrame(rows, "reg_param double, kernel_width double, accuracy double")
    return out.withColumn("best", (F.col("reg_param") == F.lit(best[0])) & (F.col("kernel_width") == F.lit(best[1])))


def stack_models(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of logistic regressions stacked on every subset of two or more stored models, fold by fold."""
    return stacking.stack_models(table(spark, base, "fold_scores"))


# --- unsupervised --------------------------------------------------------------------

def kmeans(spark: SparkSession, base: str) -> DataFrame:
    return ml.kmeans(_vectors(spark, base))


def gaussian_mixture(spark: SparkSession, base: str) -> DataFrame:
    return ml.gaussian_mixture(_vectors(spark, base))


def hierarchical_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Divisive (bisecting) hierarchical clusters; see the notes on agglomerative cuts."""
    return ml.divisive_clusters(_vectors(spark, base))


def pca(spark: SparkSession, base: str) -> DataFrame:
    return ml.pca(_vectors(spark, base))


def topic_reduction(spark: SparkSession, base: str) -> DataFrame:
    return ml.topic_reduction(_vectors(spark, base))


# --- learned sequence vectors ----------------------------------------------------------

def kmer_embedding(spark: SparkSession, base: str, k: int = 3, size: int = 120) -> DataFrame:
    """120-wide vector per catalogue id: mean of Word2Vec vectors of its 3-mer tokens."""
    seqs = catalog_load(spark, base)
    n = F.length("sequence") - k + 1
    starts = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    toks = seqs.select("mirna_id", F.transform(starts, lambda i: F.substring("sequence", i, k))
                       .alias("tokens"))
    toks = ml.training_input(toks)
    model = Word2Vec(inputCol="tokens", outputCol="vec", vectorSize=size, minCount=1,
                     windowSize=5, seed=ml.SEED, maxIter=1).fit(toks)
    return model.transform(toks).select("mirna_id", vector_to_array("vec").alias("embedding"))
