"""Expression and network jobs: from raw loads to current values, study samples,
correlation networks, signed graphs, node and sample vectors.

Every job takes (spark, base) where ``base`` is the folder holding the tables.
The chain is: current values -> per-sample values of study samples -> pairwise
correlation -> FDR -> significant edges -> signed edges -> undirected graph / node ids.
"""

from __future__ import annotations

import logging
import os

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from mirweave.operators import correlation as corr
from mirweave.operators import graph as g
from mirweave.operators import graph_training, group_difference, similarity
from mirweave.session import checkpointed, materialise, run_dir, table
from mirweave.sources import catalog as cat
from mirweave.sources import cohort as coh
from mirweave.sources import expression as expr
from mirweave.sources.fasta import empty_records
from mirweave.sources.fasta import read_fasta as _read_fasta
from mirweave.sources.properties import bounded_rows
from mirweave.sources.properties import property_table as _property_table

log = logging.getLogger(__name__)

TARGET_COHORT = "coast_2023"
# Tokens of the sequence encoder: the four RNA bases; every other letter is 0.
TOKEN_CODES = {"A": 2, "U": 3, "G": 4, "C": 5}
TOKEN_LENGTH = 440
#: Length of the node vectors that training starts from: the shares of the four bases.
NODE_FEATURES = 4
#: Length of the learnt node vectors.
VECTOR_LENGTH = 512


def _raw(spark, base):
    return table(spark, base, "mirna_expression")


def _current(spark, base):
    return expr.current_values(_raw(spark, base))


def expression_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Current, finite value per (sample_id, feature, run_id)."""
    return _current(spark, base).select(
        "sample_id", "feature", "run_id", "cohort", "value", "loaded_at")


def sample_feature_values(spark: SparkSession, base: str) -> DataFrame:
    return expr.sample_feature_values(_current(spark, base))


def cohort_assembly(spark: SparkSession, base: str) -> DataFrame:
    return coh.cohort_assembly(table(spark, base, "sample_meta"), _current(spark, base))


def study_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Values per (sample_id, feature) and the study samples, written to the work folder.

    The samples are found among the written values, so the loads are sorted out once for both.
    """
    values = materialise(sample_feature_values(spark, base).select("sample_id", "feature", "value"), run_dir(spark, "sample_values"))
    samples = coh.cohort_assembly(table(spark, base, "sample_meta"), values)
    return values, materialise(samples, run_dir(spark, "study_samples"))


def catalog_load(spark: SparkSession, base: str) -> DataFrame:
    return cat.catalog_load(table(spark, base, "mirna_catalog"))


def kmer_corpus(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Vocabulary of overlapping k-letter tokens of the catalogue with counts."""
    seqs = catalog_load(spark, base)
    n = F.length("sequence") - k + 1
    starts = F.when(n >= 1, F.sequence(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    toks = seqs.select("mirna_id", "sequence", F.explode(starts).alias("i")).select(
        "mirna_id", F.substring("sequence", F.col("i"), k).alias("token"))
    return toks.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"),
                                     F.countDistinct("mirna_id").alias("n_ids"))


def token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Integer token array per catalogue id, right-padded with 0 to 440, never cut."""
    seqs = catalog_load(spark, base)
    codes = F.create_map(*[x for k, v in TOKEN_CODES.items() for x in (F.lit(k), F.lit(v))])
    toks = F.transform(F.split(F.col("sequence"), ""),
                       lambda ch: F.coalesce(F.try_element_at(codes, ch), F.lit(0)))
    toks = F.when(F.length("sequence") > 0, toks).otherwise(F.array().cast("array<int>"))
    pad = F.array_repeat(F.lit(0), F.greatest(F.lit(TOKEN_LENGTH) - F.size("_t"), F.lit(0)))
    return seqs.select("mirna_id", toks.alias("_t")).select(
        "mirna_id", F.concat("_t", pad).cast("array<int>").alias("tokens"))


# DuckDB statement of the token arrays: A 2, U 3, G 4, C 5, any other letter 0, right-
# padded with 0 to 440 and never cut.
TOKEN_IDS_SQL = (
    "WITH c AS (" + cat.CATALOG_LOAD_SQL + "), "
    "t AS (SELECT mirna_id, [CASE ch WHEN 'A' THEN 2 WHEN 'U' THEN 3 WHEN 'G' THEN 4 "
    "WHEN 'C' THEN 5 ELSE 0 END FOR ch IN str_split(sequence, '') IF ch <> ''] AS t FROM c) "
    "SELECT mirna_id, CAST(list_concat(t, [0 FOR x IN range(greatest(440 - len(t), 0))]) "
    "AS INTEGER[]) AS tokens FROM t"
)


def read_fasta(spark: SparkSession, base: str) -> DataFrame:
    return _read_fasta(table(spark, base, "fasta_lines"))


def property_table(spark: SparkSession, base: str) -> DataFrame:
    return _property_table(table(spark, base, "phys_properties"))


# --- study samples and per-sample values ----------------------------------------------

def study_values(spark: SparkSession, base: str) -> DataFrame:
    """(sample_id, feature, value): mean current value over runs, study samples only.

    Every sample with a per-sample value has a current value, so the study samples are
    the harmonised metadata rows, taken as a semi-join (a repeated metadata row does
    not repeat values).
    """
    cur = _current(spark, base)
    kept = coh.harmonised_samples(table(spark, base, "sample_meta")).select("sample_id")
    return expr.sample_feature_values(cur).join(kept, "sample_id", "left_semi").select(
        "sample_id", "feature", "value")


def align_features(spark: SparkSession, base: str, target: str = TARGET_COHORT) -> DataFrame:
    """Target-cohort study samples on the training feature list of the other cohorts.

    Missing values become 0 and target features outside the list are dropped. The
    result is dense by definition (samples x training features); the feature list is
    a bounded vocabulary (checked) that travels in the plan as a literal array.
    """
    cur = _current(spark, base)
    train = cur.filter(F.col("cohort") != target).select("feature").distinct()
    kept = coh.cohort_assembly(table(spark, base, "sample_meta"), cur).filter(
        F.col("cohort") == target).select("sample_id")
    vals = expr.sample_feature_values(cur.filter(F.col("cohort") == target)).join(kept, "sample_id")
    report = align_report(train, cur.filter(F.col("cohort") == target).select("feature").distinct())
    log.info("feature alignment for %s: %s", target, report)
    names = sorted(r["feature"] for r in bounded_rows(train))
    grid = kept.select("sample_id", F.explode(F.array(*[F.lit(n) for n in names]).cast(
        "array<string>")).alias("feature"))
    return grid.join(vals.select("sample_id", "feature", "value"), ["sample_id", "feature"], "left") \
        .select("sample_id", "feature", F.coalesce("value", F.lit(0.0)).alias("value"))


def align_report(train: DataFrame, target: DataFrame) -> dict:
    """Counts of shared, missing (training only) and extra (target only) features."""
    both = train.withColumn("t", F.lit(1)).join(target.withColumn("g", F.lit(1)), "feature", "full")
    row = both.agg(
        F.count(F.when(F.col("t").isNotNull() & F.col("g").isNotNull(), 1)).alias("shared"),
        F.count(F.when(F.col("g").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("t").isNull(), 1)).alias("extra")).first()
    return row.asDict()


# --- correlation network -----------------------------------------------------------

def pairwise_correlation(spark: SparkSession, base: str) -> DataFrame:
    return corr.pairwise_correlation(study_values(spark, base))


def fdr_adjust(spark: SparkSession, base: str) -> DataFrame:
    return corr.fdr_adjust(pairwise_correlation(spark, base).select("a", "b", "r", "p"))


def disease_network_change(spark: SparkSession, base: str) -> DataFrame:
    """Feature pairs whose correlation differs between AD and control samples, cohort by cohort."""
    return corr.correlation_change(*study_tables(spark, base)).select(
        "cohort", "a", "b", "n_ad", "n_nc", "r_ad", "r_nc", "z", "p", "q")


def fold_networks(spark: SparkSession, base: str) -> DataFrame:
    """The network of significant feature correlations in every fold's training samples.

    The fold of every sample is written to the work folder, so that later steps hold out the
    same samples.
    """
    values, samples = study_tables(spark, base)
    dealt = materialise(corr.deal_folds(samples), run_dir(spark, "sample_folds"))
    return corr.fold_networks(values, dealt.select("sample_id", "fold"))


def significant_edges(spark: SparkSession, base: str) -> DataFrame:
    return corr.significant_edges(fdr_adjust(spark, base))


def _flagged(spark, base):
    return checkpointed(g.signed_edges_flagged(significant_edges(spark, base)))


def signed_edges(spark: SparkSession, base: str) -> DataFrame:
    return g.signed_edges(significant_edges(spark, base))


def symmetrise_edges(spark: SparkSession, base: str) -> DataFrame:
    return g.symmetrise_edges(signed_edges(spark, base))


def node_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return g.node_dictionary(_flagged(spark, base))


def node_vectors(spark: SparkSession, base: str) -> DataFrame:
    """(feature, vec): base shares of the catalogue sequence of each feature."""
    return cat.base_shares(catalog_load(spark, base))


def sample_embedding(spark: SparkSession, base: str) -> DataFrame:
    """Expression-weighted mean of node vectors per study sample."""
    return embed_samples(study_values(spark, base), node_vectors(spark, base))


def embed_samples(values: DataFrame, vectors: DataFrame) -> DataFrame:
    """(sample_id, embedding): mean of (feature, vec), weighted by (sample_id, feature, value)."""
    j = values.join(vectors, "feature")
    dims = j.select("sample_id", "value", F.posexplode("vec").alias("d", "x"))
    per_dim = dims.groupBy("sample_id", "d").agg(
        F.sum(F.col("value") * F.col("x")).alias("num"), F.sum("value").alias("den"))
    per_dim = per_dim.select("sample_id", "d", F.when(F.col("den") != 0, F.col("num") / F.col("den"))
                             .alias("e"))
    return per_dim.groupBy("sample_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("d", "e"))), lambda s: s["e"])
        .alias("embedding"))


def scale_node_features(spark: SparkSession, base: str) -> DataFrame:
    return g.scale_node_features(node_vectors(spark, base), _flagged(spark, base))


def negative_edges(spark: SparkSession, base: str) -> DataFrame:
    flagged = _flagged(spark, base)
    return g.negative_edges(flagged.select("src", "dst"), g.node_dictionary(flagged))


def sample_neighbours(spark: SparkSession, base: str, batch_size: int = 256) -> DataFrame:
    """Two-hop neighbour samples (150 then 50) of every node, seeds in batches by id."""
    flagged = _flagged(spark, base)
    nodes = g.node_dictionary(flagged)
    und = g.symmetrise_edges(flagged.select("src", "dst", "weight"))
    seeds = nodes.select((F.col("node_id") / batch_size).cast("bigint").alias("batch"), "node")
    return g.sample_neighbours(und, seeds)


def link_loss(spark: SparkSession, base: str) -> DataFrame:
    """Link loss of the scaled node vectors over signed edges and drawn non-edges."""
    flagged = _flagged(spark, base)
    nodes = g.node_dictionary(flagged)
    pos = flagged.select("src", "dst")
    neg = g.negative_edges(pos, nodes)
    emb = g.scale_node_features(node_vectors(spark, base), flagged)
    return g.link_loss(pos, neg, emb)


def expression_stream_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stream the raw loads into a keyed target table and return its current values."""
    from mirweave.streaming.upsert import run_stream

    # The pattern matches the table itself, whether it is one file or a folder of part files.
    target = run_stream(spark, os.path.join(base, "mirna_expression.parque[t]"),
                        run_dir(spark, "expression_upsert"))
    return target.current()


def differential_expression(spark: SparkSession, base: str) -> DataFrame:
    """Features whose expression differs between AD and control samples, cohort by cohort."""
    return group_difference.differential_expression(sample_feature_values(spark, base), cohort_assembly(spark, base))


def replicated_markers(spark: SparkSession, base: str) -> DataFrame:
    """One AD-control difference per feature from all cohorts, to find markers that hold beyond one of them."""
    tests = group_difference.welch_tests(sample_feature_values(spark, base), cohort_assembly(spark, base))
    return group_difference.replicated_markers(tests)


def similar_patients(spark: SparkSession, base: str) -> DataFrame:
    """The ten samples with the most similar expression profile for every study sample."""
    return similarity.similar_samples(*study_tables(spark, base))


def sample_table(spark: SparkSession, base: str) -> DataFrame:
    """The harmonised samples of all cohorts, written to the work folder.

    Beside them lies a count of samples that lack metadata, and of metadata without expression.
    """
    folder, current = run_dir(spark, "samples"), _current(spark, base)
    coh.metadata_coverage(table(spark, base, "sample_meta"), current).write.parquet(os.path.join(folder, "coverage"))
    return materialise(cohort_assembly(spark, base), os.path.join(folder, "samples"))


def sequence_table(spark: SparkSession, base: str) -> DataFrame:
    """The records of all FASTA uploads, written to the work folder, with a list of those without a sequence."""
    folder = run_dir(spark, "fasta_records")
    records = materialise(read_fasta(spark, base), os.path.join(folder, "records"))
    empty_records(records).write.parquet(os.path.join(folder, "empty"))
    return records


def run_quality(spark: SparkSession, base: str) -> DataFrame:
    """Completeness of every array run's loads, and the drift of its pooled reference.

    ``reference_shift`` is the mean difference between the run's values of the pooled reference
    samples and the mean of the same sample and feature over all runs.
    """
    return expr.run_quality(_raw(spark, base), table(spark, base, "sample_meta"))


def graph_convolution(spark: SparkSession, base: str) -> DataFrame:
    """Two-layer graph convolution (4 -> 32 -> 512, fixed seeded weights) over the
    undirected signed graph, from the scaled node features (nodes without a vector
    start from zeros)."""
    flagged = _flagged(spark, base)
    nodes = g.node_dictionary(flagged).select("node")
    feats = g.scale_node_features(node_vectors(spark, base), flagged)
    start = nodes.join(feats.select("node", "vec"), "node", "left").select(
        "node", F.coalesce("vec", F.array(*[F.lit(0.0)] * 4)).alias("vec"))
    und = g.symmetrise_edges(flagged.select("src", "dst", "weight"))
    return g.graph_convolution(start, und)


def embed_networks(spark: SparkSession, base: str, significant: DataFrame, out_dim: int = VECTOR_LENGTH) -> DataFrame:
    """Node vectors learnt on the signed network of every ``graph``.

    ``significant`` is (graph, a, b, r). Returns (graph, node, node_id, is_complement, embedding, loss),
    where loss is that of the last round of training.
    """
    key = ["graph"]
    flagged = checkpointed(g.signed_edges_flagged(significant, key))
    nodes = checkpointed(g.node_dictionary(flagged, key))
    features = g.scale_node_features(node_vectors(spark, base), flagged, key).select("graph", "node", "vec")
    start = nodes.join(features, ["graph", "node"], "left").select("graph", "node_id", "vec")
    edges = g.rekey_edges(g.symmetrise_edges(flagged, key), nodes, key)
    vectors, losses = graph_training.embed_graphs(start, edges, NODE_FEATURES, out_dim)
    log.info("graph embedding, losses of all rounds: %s", losses)
    last = [(graph, float(loss[-1])) for graph, loss in losses.items()]
    schema = StructType([flagged.schema["graph"], StructField("loss", DoubleType())])
    return nodes.join(vectors, ["graph", "node_id"]).join(spark.createDataFrame(last, schema), "graph") \
        .select("graph", "node", "node_id", "is_complement", "embedding", "loss")


def train_graph_embedding(spark: SparkSession, base: str, dim: int = VECTOR_LENGTH) -> DataFrame:
    """Node vectors of the signed network of all study samples, learnt by link prediction.

    Returns (node, node_id, is_complement, embedding, loss). See ``operators.graph_training``.
    """
    significant = significant_edges(spark, base).select(F.lit(0).alias("graph"), "a", "b", "r")
    return embed_networks(spark, base, significant, dim).drop("graph")


def patient_graph_embedding(spark: SparkSession, base: str) -> DataFrame:
    """(fold, sample_id, held_out, embedding) of every study sample in every fold.

    A fold's network comes from its training samples, and so do the node vectors learnt on it,
    which are written to the work folder. A sample's embedding is the mean of the vectors of the
    features it has, weighted by their values. It is null if it has none, or if the values add up to 0.
    """
    values, samples = study_tables(spark, base)
    dealt = materialise(corr.deal_folds(samples).select("sample_id", "fold"), run_dir(spark, "sample_folds"))
    return embed_patients(spark, base, values, dealt)


def embed_patients(spark: SparkSession, base: str, values: DataFrame, dealt: DataFrame) -> DataFrame:
    """``patient_graph_embedding`` of (sample_id, feature, value) with folds (sample_id, fold)."""
    significant = corr.fold_networks(values, dealt).withColumnRenamed("fold", "graph")
    vectors = embed_networks(spark, base, significant).withColumnRenamed("graph", "fold")
    vectors = materialise(vectors, run_dir(spark, "fold_node_vectors"))
    nodes = vectors.filter("not is_complement").select("fold", F.col("node").alias("feature"), array_to_vector("embedding").alias("vec"))
    # Values of either sign are weights here, so their sizes weigh the mean and their signs turn the vectors.
    weighed = values.join(dealt.select("sample_id"), "sample_id").join(nodes, "feature").filter("value != 0").select(
        "fold", "sample_id", "value", F.abs("value").alias("size"),
        F.when(F.col("value") > 0, F.col("vec")).otherwise(array_to_vector(F.transform(vector_to_array("vec"), lambda x: -x))).alias("vec"))
    means = weighed.groupBy("fold", "sample_id").agg(
        vector_to_array(Summarizer.mean(F.col("vec"), F.col("size"))).alias("mean"), F.try_divide(F.sum("size"), F.sum("value")).alias("scale"))
    means = means.select("fold", "sample_id", F.when(F.col("scale").isNotNull(), F.transform("mean", lambda x: x * F.col("scale"))).alias("embedding"))
    folds = F.explode(F.sequence(F.lit(0), F.lit(4))).alias("fold")
    every = dealt.select("sample_id", F.col("fold").alias("own"), folds)
    return every.join(means, ["fold", "sample_id"], "left") \
        .select("fold", "sample_id", (F.col("own") == F.col("fold")).alias("held_out"), "embedding")
