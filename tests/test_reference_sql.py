"""Queries against their DuckDB reference statements on the shared and the odd tables."""

from __future__ import annotations

import pytest

from helpers import assert_same, duck
from mirweave.operators import composition, corpus, metrics, positional
from mirweave.plans import descriptors, evaluation, network, selection
from mirweave.sources import catalog, cohort, expression

CASES = {
    "expression_ingest": (network.expression_ingest, expression.EXPRESSION_INGEST_SQL,
                          ["sample_id", "feature", "run_id"]),
    "sample_feature_values": (network.sample_feature_values, expression.SAMPLE_FEATURE_VALUES_SQL,
                              ["sample_id", "feature"]),
    "catalog_load": (network.catalog_load, catalog.CATALOG_LOAD_SQL, ["mirna_id"]),
    "kmer_corpus": (network.kmer_corpus, catalog.KMER_CORPUS_SQL, ["token"]),
    "cohort_assembly": (network.cohort_assembly, cohort.COHORT_ASSEMBLY_SQL, ["sample_id"]),
    "clean_sequences": (descriptors.clean_sequences, corpus.CLEAN_SEQUENCES_SQL, ["seq_id"]),
    "validate_corpus": (descriptors.validate_corpus, corpus.VALIDATE_CORPUS_SQL, ["corpus"]),
    "confusion_matrix": (evaluation.confusion_matrix, metrics.CONFUSION_MATRIX_SQL,
                         ["study", "model", "descriptor", "fold", "true_class", "predicted"]),
    "binary_metrics": (evaluation.binary_metrics, metrics.BINARY_METRICS_SQL,
                       ["study", "model", "descriptor", "fold"]),
    "argmax_accuracy": (evaluation.argmax_accuracy, metrics.ARGMAX_ACCURACY_SQL,
                        ["study", "model", "descriptor"]),
    "one_vs_rest_accuracy": (evaluation.one_vs_rest_accuracy, metrics.ONE_VS_REST_ACCURACY_SQL,
                             ["study", "model", "descriptor", "fold", "class"]),
    "aac": (descriptors.aac, composition.AAC_SQL, ["seq_id", "feature"]),
    "nac": (descriptors.nac, composition.NAC_SQL, ["seq_id", "feature"]),
    "dpc": (descriptors.dpc, composition.DPC_SQL, ["seq_id", "feature"]),
    "dnc": (descriptors.dnc, composition.DNC_SQL, ["seq_id", "feature"]),
    "tnc": (descriptors.tnc, composition.TNC_SQL, ["seq_id", "feature"]),
    "kmer": (descriptors.kmer, composition.KMER_SQL, ["seq_id", "feature"]),
    "gaac": (descriptors.gaac, composition.GAAC_SQL, ["seq_id", "feature"]),
    "eiip": (descriptors.eiip, positional.EIIP_SQL, ["seq_id", "feature"]),
    "anf": (descriptors.anf, positional.ANF_SQL, ["seq_id", "feature"]),
    "ctdc": (descriptors.ctdc, composition.CTDC_SQL, ["seq_id", "feature"]),
    "nucleotide_one_hot": (descriptors.nucleotide_one_hot, positional.NUCLEOTIDE_ONE_HOT_SQL,
                           ["seq_id", "feature"]),
    "ncp": (descriptors.ncp, positional.NCP_SQL, ["seq_id", "feature"]),
    "residue_one_hot": (descriptors.residue_one_hot, positional.RESIDUE_ONE_HOT_SQL,
                        ["seq_id", "feature"]),
    "blosum62_encoding": (descriptors.blosum62_encoding, positional.BLOSUM62_ENCODING_SQL,
                          ["seq_id", "feature"]),
    "zscale": (descriptors.zscale, positional.ZSCALE_SQL, ["seq_id", "feature"]),
    "zscore": (selection.zscore, selection.ZSCORE_SQL, ["seq_id", "feature"]),
    "minmax": (selection.minmax, selection.MINMAX_SQL, ["seq_id", "feature"]),
    "cksnap": (descriptors.cksnap, composition.CKSNAP_SQL, ["seq_id", "feature"]),
    "gdpc": (descriptors.gdpc, composition.GDPC_SQL, ["seq_id", "feature"]),
    "tpc": (descriptors.tpc, composition.TPC_SQL, ["seq_id", "feature"]),
    "ctdt": (descriptors.ctdt, composition.CTDT_SQL, ["seq_id", "feature"]),
    "dde": (descriptors.dde, composition.DDE_SQL, ["seq_id", "feature"]),
    "cksaap": (descriptors.cksaap, composition.CKSAAP_SQL, ["seq_id", "feature"]),
    "gtpc": (descriptors.gtpc, composition.GTPC_SQL, ["seq_id", "feature"]),
    "eaac": (descriptors.eaac, positional.EAAC_SQL, ["seq_id", "feature"]),
    "egaac": (descriptors.egaac, positional.EGAAC_SQL, ["seq_id", "feature"]),
    "ctdd": (descriptors.ctdd, composition.CTDD_SQL, ["seq_id", "feature"]),
    "cksaagp": (descriptors.cksaagp, composition.CKSAAGP_SQL, ["seq_id", "feature"]),
    "ctriad": (descriptors.ctriad, composition.CTRIAD_SQL, ["seq_id", "feature"]),
    "pse_eiip": (descriptors.pse_eiip, composition.PSE_EIIP_SQL, ["seq_id", "feature"]),
    "ksctriad": (descriptors.ksctriad, composition.KSCTRIAD_SQL, ["seq_id", "feature"]),
    "enac": (descriptors.enac, positional.ENAC_SQL, ["seq_id", "feature"]),
    "rc_kmer": (descriptors.rc_kmer, composition.RC_KMER_SQL, ["seq_id", "feature"]),
    "aaindex": (descriptors.aaindex, positional.AAINDEX_SQL, ["seq_id", "feature"]),
    "token_ids": (network.token_ids, network.TOKEN_IDS_SQL, ["mirna_id"]),
    "equal_width_bins": (selection.equal_width_bins, selection.EQUAL_WIDTH_BINS_SQL,
                         ["seq_id", "feature"]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, table_dir, name):
    job, sql, key = CASES[name]
    got = job(spark, table_dir).toPandas()
    want = duck(table_dir, sql)
    assert_same(got, want[list(got.columns)], key)
