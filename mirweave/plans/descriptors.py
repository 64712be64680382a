"""Descriptor jobs: read the sequence corpus and lookup tables, return a long feature table.

Every job returns (seq_id, feature, value). Nucleotide jobs read the 'm5c_sites' and
'promoters' corpora, protein jobs 'peptides' and 'proteins'; positional jobs need one
sequence length and keep only rows of that length ('m5c_sites' at 41, 'peptides' at
51). Fragment jobs read 'fragments' with the residue profiles of their parents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirweave.operators import autocorrelation as ac
from mirweave.operators import composition as comp
from mirweave.operators import positional as pos
from mirweave.operators import profile_features as pf
from mirweave.operators.corpus import clean_sequences as _clean
from mirweave.operators.corpus import equal_length, nucleotides, proteins
from mirweave.operators.corpus import validate_corpus as _validate
from mirweave.operators.pstnp import pstnp
from mirweave.session import table
from mirweave.sources.profiles import read_residue_profiles as _profiles
from mirweave.sources.properties import (
    AAINDEX_DEFAULT,
    DI_DNA_DEFAULT,
    TRI_DNA_DEFAULT,
    alphabet_groups,
    bounded_rows,
    pair_values,
    property_values,
)


SITE_LENGTH = 41
PEPTIDE_LENGTH = 51


def _corpus(spark, base):
    return table(spark, base, "seq_corpus")


def _props(spark, base):
    return table(spark, base, "phys_properties")


def _nt(spark, base, strip=True):
    return nucleotides(_corpus(spark, base), strip=strip)


def _aa(spark, base, strip=True):
    return proteins(_corpus(spark, base), strip=strip)


def _sites(spark, base):
    return equal_length(nucleotides(_corpus(spark, base), ["m5c_sites"], strip=False), SITE_LENGTH)


def _peptides(spark, base):
    return equal_length(proteins(_corpus(spark, base), ["peptides"], strip=False), PEPTIDE_LENGTH)


def clean_sequences(spark: SparkSession, base: str) -> DataFrame:
    return _clean(_corpus(spark, base))


def validate_corpus(spark: SparkSession, base: str) -> DataFrame:
    return _validate(_corpus(spark, base))


# nucleotide compositions
def kmer(spark, base):
    return comp.kmer(_nt(spark, base), 2)


def rc_kmer(spark, base):
    return comp.rc_kmer(_nt(spark, base), 2)


def nac(spark, base):
    return comp.nac(_nt(spark, base))


def dnc(spark, base):
    return comp.dnc(_nt(spark, base))


def tnc(spark, base):
    return comp.tnc(_nt(spark, base))


def cksnap(spark, base):
    return comp.cksnap(_nt(spark, base, strip=False), 5)


def pse_eiip(spark, base):
    return comp.pse_eiip(_nt(spark, base))


# nucleotide positions
def eiip(spark, base):
    return pos.eiip(_sites(spark, base))


def anf(spark, base):
    return pos.anf(_sites(spark, base))


def enac(spark, base):
    return pos.enac(_sites(spark, base), 5)


def nucleotide_one_hot(spark, base):
    return pos.nucleotide_one_hot(_sites(spark, base))


def ncp(spark, base):
    return pos.ncp(_sites(spark, base))


def pstnp_ss(spark, base):
    return pstnp(_sites(spark, base), double_strand=False)


def pstnp_ds(spark, base):
    return pstnp(_sites(spark, base), double_strand=True)


# nucleotide property correlations
def _di(spark, base, names=None):
    return property_values(_props(spark, base), "di_dna", names or DI_DNA_DEFAULT)


def _tri(spark, base, names=None):
    return property_values(_props(spark, base), "tri_dna", names or TRI_DNA_DEFAULT)


def dac(spark, base):
    return ac.covariance(_nt(spark, base), _di(spark, base), k=2, lag=2, mode="ac")


def dcc(spark, base):
    return ac.covariance(_nt(spark, base), _di(spark, base), k=2, lag=2, mode="cc")


def dacc(spark, base):
    return ac.covariance(_nt(spark, base), _di(spark, base), k=2, lag=2, mode="acc")


def tac(spark, base):
    return ac.covariance(_nt(spark, base), _tri(spark, base), k=3, lag=2, mode="ac")


def tcc(spark, base):
    return ac.covariance(_nt(spark, base), _tri(spark, base), k=3, lag=2, mode="cc")


def tacc(spark, base):
    return ac.covariance(_nt(spark, base), _tri(spark, base), k=3, lag=2, mode="acc")


def pse_dnc(spark, base):
    return ac.pseudo_composition(_nt(spark, base), _di(spark, base), 2, 2, lam=2, w=0.1)


def pse_knc(spark, base):
    return ac.pseudo_composition(_nt(spark, base), _di(spark, base), 2, 3, lam=2, w=0.1)


def pc_pse_tnc(spark, base):
    return ac.pseudo_composition(_nt(spark, base), _tri(spark, base), 3, 3, lam=2, w=0.1)


# Default dinucleotide properties of the parallel-correlation pseudo composition.
PC_PSE_DNC_DEFAULT = [
    "Base stacking", "Protein induced deformability", "B-DNA twist", "A-philicity", "Propeller twist",
    "Duplex stability:(freeenergy)", "DNA denaturation", "Bending stiffness", "Protein DNA twist",
    "Aida_BA_transition", "Breslauer_dG", "Breslauer_dH", "Electron_interaction",
    "Hartman_trans_free_energy", "Helix-Coil_transition", "Lisser_BZ_transition", "Polar_interaction",
    "SantaLucia_dG", "SantaLucia_dS", "Sarai_flexibility", "Stability", "Sugimoto_dG", "Sugimoto_dH",
    "Sugimoto_dS", "Duplex tability(disruptenergy)", "Stabilising energy of Z-DNA", "Breslauer_dS",
    "Ivanov_BA_transition", "SantaLucia_dH", "Stacking_energy", "Watson-Crick_interaction",
    "Dinucleotide GC Content", "Twist", "Tilt", "Roll", "Shift", "Slide", "Rise",
]


def pc_pse_dnc(spark, base, names=None):
    """Pseudo dinucleotide composition over the wide default property set.

    The wide set is spread over the two property tables; a name that neither holds is an
    error.
    """
    props = _props(spark, base).unionByName(table(spark, base, "wide_properties"))
    names = PC_PSE_DNC_DEFAULT if names is None else names
    vals = property_values(props, "di_dna", names)
    return ac.pseudo_composition(_nt(spark, base), vals, 2, 2, lam=2, w=0.1)


def sc_pse_dnc(spark, base):
    return ac.pseudo_composition(_nt(spark, base), _di(spark, base), 2, 2, lam=2, w=0.1, series=True)


def sc_pse_tnc(spark, base):
    return ac.pseudo_composition(_nt(spark, base), _tri(spark, base), 3, 3, lam=2, w=0.1, series=True)


# protein compositions
def aac(spark, base):
    return comp.aac(_aa(spark, base))


def eaac(spark, base):
    return pos.eaac(_peptides(spark, base), 5)


def cksaap(spark, base):
    return comp.cksaap(_aa(spark, base, strip=False), 5)


def dpc(spark, base):
    return comp.dpc(_aa(spark, base))


def dde(spark, base):
    return comp.dde(_aa(spark, base))


def tpc(spark, base):
    return comp.tpc(_aa(spark, base))


def gaac(spark, base):
    return comp.gaac(_aa(spark, base))


def egaac(spark, base):
    return pos.egaac(_peptides(spark, base), 5)


def cksaagp(spark, base):
    return comp.cksaagp(_aa(spark, base), 5)


def gdpc(spark, base):
    return comp.gdpc(_aa(spark, base))


def gtpc(spark, base):
    return comp.gtpc(_aa(spark, base))


def ctriad(spark, base):
    return comp.ctriad(_aa(spark, base))


def ksctriad(spark, base):
    return comp.ksctriad(_aa(spark, base), gap=0)


# protein positions
def residue_one_hot(spark, base):
    return pos.residue_one_hot(_peptides(spark, base))


def aaindex(spark, base):
    return pos.property_per_position(_peptides(spark, base),
                                     property_values(_props(spark, base), "aaindex", None))


def zscale(spark, base):
    return pos.property_per_position(_peptides(spark, base),
                                     property_values(_props(spark, base), "zscale", None))


def blosum62_encoding(spark, base):
    return pos.blosum62_encoding(_peptides(spark, base),
                                 pair_values(table(spark, base, "pair_matrices"), "blosum62"))


# protein autocorrelation and sequence order
def _aaindex(spark, base):
    return property_values(_props(spark, base), "aaindex", AAINDEX_DEFAULT)


def nmbroto(spark, base):
    return ac.residue_autocorrelation(_aa(spark, base), _aaindex(spark, base), 30, "nmbroto")


def moran(spark, base):
    return ac.residue_autocorrelation(_aa(spark, base), _aaindex(spark, base), 30, "moran")


def geary(spark, base):
    return ac.residue_autocorrelation(_aa(spark, base), _aaindex(spark, base), 30, "geary")


# The distance matrices of the sequence-order descriptors and their feature prefixes.
DISTANCE_MATRICES = {"Schneider": "schneider_wrede", "Grantham": "grantham"}


def _distances(spark, base):
    pairs = table(spark, base, "pair_matrices")
    return {name: pair_values(pairs, m) for name, m in DISTANCE_MATRICES.items()}


def soc_number(spark, base):
    return ac.soc_number(_aa(spark, base), _distances(spark, base), 30)


def qs_order(spark, base):
    return ac.qs_order(_aa(spark, base), _distances(spark, base), 30, 0.1)


def paac(spark, base):
    return ac.paac(_aa(spark, base), property_values(_props(spark, base), "residue", None), 30, 0.05)


def apaac(spark, base):
    vals = property_values(_props(spark, base), "residue", ["Hydrophobicity", "Hydrophilicity"])
    return ac.apaac(_aa(spark, base), vals, 30, 0.05)


# three-group partitions and reduced alphabets
def _partitions(spark, base, size=3):
    alpha = table(spark, base, "reduced_alphabets")
    schemes = [r["scheme"] for r in bounded_rows(
        alpha.filter(F.col("size") == size).select("scheme").distinct())]
    return {s: alphabet_groups(alpha, s, size) for s in sorted(schemes)}


def ctdc(spark, base):
    return comp.ctdc(_aa(spark, base), _partitions(spark, base))


def ctdt(spark, base):
    return comp.ctdt(_aa(spark, base), _partitions(spark, base))


def ctdd(spark, base):
    return comp.ctdd(_aa(spark, base), _partitions(spark, base))


def ctd_custom(spark, base, scheme="1", size=5):
    """CTD features for one caller-chosen partition (default scheme '1' with 5 groups)."""
    groups = alphabet_groups(table(spark, base, "reduced_alphabets"), scheme, size)
    return comp.ctd_custom(_aa(spark, base), {f"{scheme}.G{size}": groups})


def combine_descriptors(spark, base, names=("aac", "dpc", "gaac")):
    """Several protein descriptors side by side: features prefixed with the descriptor name."""
    jobs = {"aac": comp.aac, "dpc": comp.dpc, "gaac": comp.gaac, "ctriad": comp.ctriad}
    seqs = _aa(spark, base)
    out = None
    for n in names:
        part = jobs[n](seqs).select("seq_id", F.concat(F.lit(f"{n}."), F.col("feature")).alias("feature"),
                                    "value")
        out = part if out is None else out.unionByName(part)
    return out


def reduced_alphabet_gap(spark, base, scheme="1", size=5, k=2, g=1):
    groups = alphabet_groups(table(spark, base, "reduced_alphabets"), scheme, size)
    return comp.reduced_alphabet_gap(_aa(spark, base), groups, scheme, size, k, g)


def reduced_alphabet_lambda(spark, base, scheme="1", size=5, k=2, lam=1):
    groups = alphabet_groups(table(spark, base, "reduced_alphabets"), scheme, size)
    return comp.reduced_alphabet_lambda(_aa(spark, base), groups, scheme, size, k, lam)


# fragment profiles
def _fragments(spark, base):
    return _corpus(spark, base).filter(F.col("corpus") == "fragments")


def read_residue_profiles(spark, base):
    return _profiles(table(spark, base, "profile_lines"))


def _pf(fn):
    def job(spark, base):
        return fn(_fragments(spark, base), _profiles(table(spark, base, "profile_lines")))
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


pssm_encoding = _pf(pf.pssm_encoding)
ssec = _pf(pf.ssec)
sseb = _pf(pf.sseb)
disorder = _pf(pf.disorder)
disorder_content = _pf(pf.disorder_content)
disorder_binary = _pf(pf.disorder_binary)
asa = _pf(pf.asa)
torsion_angles = _pf(pf.torsion_angles)
