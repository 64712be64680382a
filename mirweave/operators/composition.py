"""Composition descriptors: counts of words (k-mers, gapped pairs, group tuples).

All of them run one plan. Each sequence row is turned into an array of word names;
the words are exploded, unioned with a zero-count row for every vocabulary word (the
dense grid, a generated array, not a join), and summed per (seq_id, feature) in one
aggregate that Spark combines map-side. The divisor of each word is computed on the
exploded row before the shuffle, so no join back to per-sequence totals is needed.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirweave.functions.sequence import NUCLEOTIDES, RESIDUES, kmers, letters, tokens

FEATURE_COLUMNS = ["seq_id", "feature", "value"]


class Words:
    """A word read at 1-based start i of a row: ``word(i)`` from plain string functions.

    ``span`` letters are covered from i, and starts are taken every ``step`` positions,
    so i is valid when i + span - 1 <= length and (i - 1) is a multiple of step.
    ``group`` tags the words with a divisor group (for example the gap size); ``col``
    names the text column read.
    """

    def __init__(self, word: Callable[[Column], Column], span: int, step: int = 1, group: int = 0,
                 col: str = "s"):
        self.word = word
        self.span = span
        self.step = step
        self.group = group
        self.col = col

    def valid(self, i: Column) -> Column:
        ok = i + F.lit(self.span - 1) <= F.length(F.col(self.col))
        if self.step > 1:
            ok = ok & (F.pmod(i - 1, F.lit(self.step)) == 0)
        return ok


def span_starts(length: Column, span: int, step: int = 1) -> Column:
    """1-based starts i with i + span - 1 <= length; empty when there are none."""
    n = length - span + 1
    return F.when(n >= 1, F.sequence(F.lit(1), n, F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def count_words(
    seqs: DataFrame,
    words: Sequence[Words],
    vocab: Sequence[str] | None,
    divisor: Callable[[Column], Column] | None = None,
    carry: Sequence[Column] = (),
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Count words per sequence: (seq_id, feature, count, divisor).

    Words with a gap or null are skipped. ``vocab`` is the dense vocabulary (None keeps
    the table sparse). ``divisor(group)`` may use the ``carry`` columns; ``names``
    renames encoded words to feature names.

    Plan: word positions are exploded and counted per (seq_id, word) with map-side
    combining, so only occurring words are shuffled. The counts of a sequence (at most
    one entry per vocabulary word) are then gathered into one map together with the
    sequence's carried columns, and the dense rows are generated in place from the
    vocabulary literal. Zero cells are never shuffled.
    """
    text_cols = sorted({"s", *(w.col for w in words)})
    base = seqs.select("seq_id", *text_cols, *carry)
    extra = [c for c in base.columns if c not in ("seq_id", *text_cols)]
    # One pass: every start position once, every word definition read from it.
    longest = F.greatest(*[F.length(F.col(c)) for c in text_cols]) if len(text_cols) > 1 \
        else F.length(F.col(text_cols[0]))
    starts = F.when(longest >= 1, F.sequence(F.lit(1), longest)).otherwise(F.array().cast("array<int>"))
    exploded = base.select("seq_id", *text_cols, F.explode(starts).alias("_i"))
    i = F.col("_i")
    defs = F.array(*[F.struct(F.when(w.valid(i), w.word(i)).alias("feature"), F.lit(w.group).alias("_g"))
                     for w in words])
    rows = exploded.select("seq_id", F.inline(defs)).filter(
        F.col("feature").isNotNull() & ~F.col("feature").contains("-"))
    if names:
        rename = F.create_map(*[x for k, v in names.items() for x in (F.lit(k), F.lit(v))])
        rows = rows.withColumn("feature", F.coalesce(F.try_element_at(rename, F.col("feature")),
                                                     F.col("feature")))
        if vocab is not None:
            vocab = list(dict.fromkeys((names.get(v, v), g) for v, g in _vocab_groups(vocab)))
    sparse = rows.groupBy("seq_id", "feature", "_g").agg(F.count(F.lit(1)).alias("_c"))
    entry = F.struct("feature", "_g", "_c")
    keyed = sparse.select("seq_id", entry.alias("_e"), *[F.lit(None).alias(c) for c in extra]) \
        .unionByName(base.select("seq_id", F.lit(None).cast(sparse.select(entry).schema[0].dataType)
                                 .alias("_e"), *extra))
    per_seq = keyed.groupBy("seq_id").agg(
        F.collect_list("_e").alias("_es"), *[F.first(c, ignorenulls=True).alias(c) for c in extra])
    if vocab is not None:
        # Zero cells: vocabulary keys minus the observed ones (a hash-based set
        # difference, linear in the vocabulary), appended to the observed counts.
        sep = "\u0001"
        entries = _vocab_groups(vocab)
        grid_keys = F.array(*[F.lit(f"{v}{sep}{g}") for v, g in entries])
        seen = F.transform("_es", lambda e: F.concat(e["feature"], F.lit(sep), e["_g"].cast("string")))
        zeros = F.transform(F.array_except(grid_keys, seen), lambda k: F.struct(
            F.split(k, sep).getItem(0).alias("feature"),
            F.split(k, sep).getItem(1).cast("int").alias("_g"),
            F.lit(0).cast("bigint").alias("_c")))
        out = per_seq.select("seq_id", *extra, F.inline(F.concat("_es", zeros))).filter(
            F.col("feature").isin([v for v, _ in entries]))
    else:
        out = per_seq.select("seq_id", *extra, F.inline("_es"))
    div = divisor(F.col("_g")) if divisor is not None else F.lit(1.0)
    return out.select("seq_id", "feature", F.col("_c").cast("double").alias("count"),
                      div.cast("double").alias("divisor"))


def _vocab_groups(vocab):
    """Vocabulary entries as (word, group); plain strings belong to group 0."""
    return [(v, 0) if isinstance(v, str) else (v[0], v[1]) for v in vocab]


def frequency(counted: DataFrame, zero_if_no_divisor: bool = True) -> DataFrame:
    """value = count / divisor; 0 when the divisor is not positive."""
    value = F.when(F.col("divisor") > 0, F.col("count") / F.col("divisor"))
    if zero_if_no_divisor:
        value = value.otherwise(F.lit(0.0))
    return counted.select("seq_id", "feature", value.alias("value"))


def contiguous(k: int, step: int = 1, col: str = "s") -> Words:
    s = F.col(col)
    return Words(lambda i: F.substring(s, i, k), k, step, col=col)


def spaced(offsets: Sequence[int], sep: str = "", suffix: str = "", group: int = 0,
           col: str = "s") -> Words:
    """Words of the letters at i + o for each offset o, joined by ``sep``."""
    s = F.col(col)
    span = max(offsets) + 1

    def word(i):
        letters_ = [F.substring(s, i + o, 1) for o in offsets]
        w = F.concat_ws(sep, *letters_) if sep else F.concat(*letters_)
        return F.concat(w, F.lit(suffix)) if suffix else w

    return Words(word, span, 1, group, col=col)


# --- nucleotide and protein k-mers -------------------------------------------------

def _L():
    return F.length("s").alias("_L")


def kmer(seqs: DataFrame, k: int = 2, alphabet: str = NUCLEOTIDES, normalize: bool = True,
         upto: bool = False) -> DataFrame:
    """Overlapping k-mer counts, divided by L-k+1 when ``normalize`` (0 when L < k).

    With ``upto`` every size 1..k is emitted, each normalised on its own.
    """
    sizes = list(range(1, k + 1)) if upto else [k]
    out = None
    for size in sizes:
        counted = count_words(
            seqs, [contiguous(size)], kmers(alphabet, size),
            divisor=(lambda g, size=size: F.col("_L") - size + 1) if normalize else None,
            carry=[_L()],
        )
        part = frequency(counted)
        out = part if out is None else out.unionByName(part)
    return out


def _revcomp_word(w: str) -> str:
    return w[::-1].translate(str.maketrans("ACGT", "TGCA"))


def rc_kmer(seqs: DataFrame, k: int = 2) -> DataFrame:
    """k-mer frequencies merging each k-mer with its reverse complement (smaller name kept)."""
    canon = {w: min(w, _revcomp_word(w)) for w in kmers(NUCLEOTIDES, k)}
    counted = count_words(seqs, [contiguous(k)], sorted(set(canon.values())),
                          divisor=lambda g: F.col("_L") - k + 1, carry=[_L()],
                          names={w: c for w, c in canon.items() if w != c})
    return frequency(counted)


def nac(seqs: DataFrame) -> DataFrame:
    """Base composition: count / L; sequences with L = 0 give no rows."""
    return kmer(seqs.filter(F.length("s") > 0), 1)


def dnc(seqs: DataFrame) -> DataFrame:
    return kmer(seqs, 2)


def tnc(seqs: DataFrame) -> DataFrame:
    return kmer(seqs, 3)


def _valid_pairs(s: Column, g: int) -> Column:
    """Number of position pairs (i, i+g+1) where neither symbol is a gap."""
    mask = F.regexp_replace(s, "[^-]", "x")
    return F.regexp_count(mask, F.lit(f"(?=x.{{{g}}}x)")).cast("double")


def cks_pairs(seqs: DataFrame, alphabet: str, gap: int = 5) -> DataFrame:
    """Pairs separated by g = 0..gap positions, gaps kept in place.

    Feature XY.gap<g> = pairs with X at i and Y at i+g+1, divided by the number of such
    pairs without a gap (0 if none). Sequences shorter than gap+2 give no rows.
    """
    eligible = seqs.filter(F.length("s") >= gap + 2)
    words = [spaced([0, g + 1], suffix=f".gap{g}", group=g) for g in range(gap + 1)]
    dens = F.array(*[_valid_pairs(F.col("s"), g) for g in range(gap + 1)])
    vocab = [(f"{w}.gap{g}", g) for g in range(gap + 1) for w in kmers(alphabet, 2)]
    counted = count_words(eligible, words, vocab,
                          divisor=lambda grp: F.get(F.col("_dens"), grp),
                          carry=[dens.alias("_dens")])
    return frequency(counted)


def cksnap(seqs: DataFrame, gap: int = 5) -> DataFrame:
    return cks_pairs(seqs, NUCLEOTIDES, gap)


def cksaap(seqs: DataFrame, gap: int = 5) -> DataFrame:
    return cks_pairs(seqs, RESIDUES, gap)


# Electron-ion interaction values of the four bases.
EIIP_VALUES = {"A": 0.1260, "C": 0.1340, "G": 0.0806, "T": 0.1335}


def _literal_map(values: dict) -> Column:
    return F.create_map(*[x for k, v in values.items() for x in (F.lit(k), F.lit(v))])


def pse_eiip(seqs: DataFrame) -> DataFrame:
    """Trinucleotide frequency times the summed EIIP values of its three bases."""
    weights = {w: sum(EIIP_VALUES[c] for c in w) for w in kmers(NUCLEOTIDES, 3)}
    freq = kmer(seqs, 3)
    return freq.select("seq_id", "feature", (F.col("value") * F.try_element_at(
        _literal_map(weights), F.col("feature"))).alias("value"))


# --- protein compositions ----------------------------------------------------------

def aac(seqs: DataFrame) -> DataFrame:
    """Amino acid composition: count / L; L = 0 gives no rows."""
    return kmer(seqs.filter(F.length("s") > 0), 1, RESIDUES)


def dpc(seqs: DataFrame) -> DataFrame:
    """Dipeptide composition: overlapping count / (L-1); all 0 when L < 2."""
    return kmer(seqs, 2, RESIDUES)


# Number of codons coding each residue in the standard genetic code.
CODONS = {"A": 4, "C": 2, "D": 2, "E": 2, "F": 2, "G": 4, "H": 2, "I": 3, "K": 2, "L": 6,
          "M": 1, "N": 2, "P": 4, "Q": 2, "R": 6, "S": 6, "T": 4, "V": 4, "W": 1, "Y": 2}


def dde(seqs: DataFrame) -> DataFrame:
    """Dipeptide deviation from expected: (dc - Tm) / sqrt(Tm(1-Tm)/(L-1)); L < 2 gives no rows."""
    tm = {a + b: (CODONS[a] / 61) * (CODONS[b] / 61) for a in RESIDUES for b in RESIDUES}
    eligible = seqs.filter(F.length("s") >= 2)
    counted = count_words(eligible, [contiguous(2)], kmers(RESIDUES, 2),
                          divisor=lambda g: F.col("_L") - 1, carry=[_L()])
    t = F.try_element_at(_literal_map(tm), F.col("feature"))
    dc = F.col("count") / F.col("divisor")
    tv = t * (1 - t) / F.col("divisor")
    return counted.select("seq_id", "feature", ((dc - t) / F.sqrt(tv)).alias("value"))


def tpc(seqs: DataFrame) -> DataFrame:
    """Tripeptide composition, sparse: only tripeptides that occur, count / (L-2)."""
    counted = count_words(seqs, [contiguous(3)], None,
                          divisor=lambda g: F.col("_L") - 2, carry=[_L()])
    return frequency(counted)


# The five physicochemical residue groups, named by their residues.
FIVE_GROUPS = ["GAVLMI", "FYW", "KRH", "DE", "STCPNQ"]

_CODES = "abcdefghijklmnopqrstuvwxyz"


def encode_groups(seqs: DataFrame, groups: dict[str, int], col: str = "g") -> DataFrame:
    """Add ``col``: the sequence with each residue replaced by a one-letter group code.

    Group n is coded by the n-th lower-case letter; residues outside the partition
    become gaps. One ``translate`` per row, no per-letter lambdas.
    """
    src = "".join(groups)
    dst = "".join(_CODES[g - 1] for g in groups.values())
    coded = F.translate(F.col("s"), src, dst)
    return seqs.withColumn(col, F.regexp_replace(coded, "[^a-z]", "-"))


def _named_groups(groups: Sequence[str]) -> dict[str, int]:
    return {r: i + 1 for i, g in enumerate(groups) for r in g}


def _group_names(size: int, k: int, label, sep: str, prefix: str = "",
                 suffix: str = "") -> dict[str, str]:
    from itertools import product
    out = {}
    for t in product(range(1, size + 1), repeat=k):
        code = "".join(_CODES[i - 1] for i in t) + suffix
        out[code] = prefix + sep.join(label(i) for i in t) + suffix
    return out


def _grouped_kmers(seqs, groups: Sequence[str], k: int, offset: int) -> DataFrame:
    coded = encode_groups(seqs, _named_groups(groups))
    names = _group_names(len(groups), k, lambda i: groups[i - 1], ".")
    counted = count_words(coded, [contiguous(k, col="g")], list(names),
                          divisor=lambda g: F.col("_L") - offset, carry=[_L()], names=names)
    return frequency(counted)


def gaac(seqs: DataFrame, groups: Sequence[str] = FIVE_GROUPS) -> DataFrame:
    """Group composition: residues of each group / L; L = 0 gives no rows."""
    return _grouped_kmers(seqs.filter(F.length("s") > 0), groups, 1, 0)


def gdpc(seqs: DataFrame, groups: Sequence[str] = FIVE_GROUPS) -> DataFrame:
    """Adjacent group pairs G1.G2: count / (L-1); all 0 when L < 2."""
    return _grouped_kmers(seqs, groups, 2, 1)


def gtpc(seqs: DataFrame, groups: Sequence[str] = FIVE_GROUPS) -> DataFrame:
    """Group triples G1.G2.G3: count / (L-2); all 0 when L < 3."""
    return _grouped_kmers(seqs, groups, 3, 2)


def cksaagp(seqs: DataFrame, gap: int = 5, groups: Sequence[str] = FIVE_GROUPS) -> DataFrame:
    """Group pairs (i, i+g+1) for g = 0..gap, each divided by L-g-1 (0 when not positive)."""
    coded = encode_groups(seqs, _named_groups(groups))
    words = [spaced([0, g + 1], suffix=f".gap{g}", group=g, col="g") for g in range(gap + 1)]
    names = {}
    vocab = []
    for g in range(gap + 1):
        part = _group_names(len(groups), 2, lambda i: groups[i - 1], ".", suffix=f".gap{g}")
        names.update(part)
        vocab += [(code, g) for code in part]
    counted = count_words(coded, words, vocab, divisor=lambda grp: F.col("_L") - grp - 1,
                          carry=[_L()], names=names)
    return frequency(counted)


# Conjoint triad classes, numbered 1..7.
TRIAD_CLASSES = ["AGV", "ILFP", "YMTS", "HNQW", "RK", "DE", "C"]


def ksctriad(seqs: DataFrame, gap: int = 0, suffix: bool = True) -> DataFrame:
    """Triads of classes at (i, i+g+1, i+2g+2), g = 0..gap; per g (count - min) / max
    over its 343 cells. Sequences shorter than 2*gap+3 give no rows."""
    eligible = encode_groups(seqs.filter(F.length("s") >= 2 * gap + 3), _named_groups(TRIAD_CLASSES))
    words, vocab, names = [], [], {}
    for g in range(gap + 1):
        sfx = f".gap{g}" if suffix else ""
        words.append(spaced([0, g + 1, 2 * g + 2], suffix=sfx, group=g, col="g"))
        part = _group_names(7, 3, str, "", suffix=sfx)
        names.update(part)
        vocab += [(code, g) for code in part]
    counted = count_words(eligible, words, vocab, divisor=lambda grp: grp, names=names)
    w = Window.partitionBy("seq_id", "divisor")
    lo, hi = F.min("count").over(w), F.max("count").over(w)
    return counted.select("seq_id", "feature", F.try_divide(F.col("count") - lo, hi).alias("value"))


def ctriad(seqs: DataFrame) -> DataFrame:
    """Conjoint triads of adjacent residues: (count - min) / max over all 343 cells."""
    return ksctriad(seqs.filter(F.length("s") >= 3), gap=0, suffix=False)


# --- reduced alphabets -------------------------------------------------------------

def reduced_alphabet_gap(seqs: DataFrame, groups: dict[str, int], scheme: str, size: int,
                         k: int = 2, g: int = 1) -> DataFrame:
    """Raw counts of contiguous k-tuples of groups starting at every (g+1)-th position."""
    coded = encode_groups(seqs, groups)
    names = _group_names(size, k, str, ".", prefix=f"{scheme}.G{size}.")
    return frequency(count_words(coded, [contiguous(k, step=g + 1, col="g")], list(names),
                                 names=names))


def reduced_alphabet_lambda(seqs: DataFrame, groups: dict[str, int], scheme: str, size: int,
                            k: int = 2, lam: int = 1) -> DataFrame:
    """Raw counts of group k-tuples at (i, i+lam, ..., i+(k-1)lam) for every valid i."""
    coded = encode_groups(seqs, groups)
    names = _group_names(size, k, str, ".", prefix=f"{scheme}.G{size}.")
    words = spaced([j * lam for j in range(k)], col="g")
    return frequency(count_words(coded, [words], list(names), names=names))


# --- three-group partitions (composition, transition, distribution) ---------------

def _partition_codes(seqs: DataFrame, partitions: dict[str, dict[str, int]]) -> DataFrame:
    out = seqs
    for n, (name, groups) in enumerate(partitions.items()):
        out = encode_groups(out, groups, col=f"_p{n}")
    return out


def _group_count(groups: dict[str, int]) -> int:
    return max(groups.values())


def ctdc(seqs: DataFrame, partitions: dict[str, dict[str, int]]) -> DataFrame:
    """Share of each group of every partition: P.G<g> = count / L."""
    coded = _partition_codes(seqs.filter(F.length("s") > 0), partitions)
    L = F.length("s")
    feats = []
    for n, (name, groups) in enumerate(partitions.items()):
        p = F.col(f"_p{n}")
        for g in range(1, _group_count(groups) + 1):
            c = L - F.length(F.replace(p, F.lit(_CODES[g - 1]), F.lit("")))
            feats.append(F.struct(F.lit(f"{name}.G{g}").alias("feature"), (c / L).alias("value")))
    return coded.select("seq_id", F.inline(F.array(*feats)))


def ctdt(seqs: DataFrame, partitions: dict[str, dict[str, int]]) -> DataFrame:
    """Transitions between groups: P.Tr<ab> = adjacent pairs in groups a, b (either order) / (L-1)."""
    coded = _partition_codes(seqs.filter(F.length("s") >= 2), partitions)
    L = F.length("s")
    feats = []
    for n, (name, groups) in enumerate(partitions.items()):
        p = F.col(f"_p{n}")
        size = _group_count(groups)
        for a in range(1, size + 1):
            for b in range(a + 1, size + 1):
                ca, cb = _CODES[a - 1], _CODES[b - 1]
                c = F.regexp_count(p, F.lit(f"(?={ca}{cb}|{cb}{ca})"))
                feats.append(F.struct(F.lit(f"{name}.Tr{a}{b}").alias("feature"),
                                      (c / (L - 1)).alias("value")))
    return coded.select("seq_id", F.inline(F.array(*feats)))


def ctdd(seqs: DataFrame, partitions: dict[str, dict[str, int]]) -> DataFrame:
    """Distribution: for group g seen c times and q in 0, 25, 50, 75, 100, the 1-based
    position of occurrence max(1, floor(q c / 100)) times 100 / L; 0 when c = 0."""
    coded = _partition_codes(seqs.filter(F.length("s") > 0), partitions)
    L = F.length("s")
    feats = []
    for n, (name, groups) in enumerate(partitions.items()):
        col = f"_p{n}"
        for g in range(1, _group_count(groups) + 1):
            code = _CODES[g - 1]
            c = L - F.length(F.replace(F.col(col), F.lit(code), F.lit("")))
            for q in (0, 25, 50, 75, 100):
                k = F.greatest(F.lit(1), F.floor(F.lit(q) * c / 100).cast("int"))
                pos = F.length(_substring_index(F.col(col), code, k)) + 1
                val = F.when(c == 0, F.lit(0.0)).otherwise(pos * 100.0 / L)
                feats.append(F.struct(F.lit(f"{name}.{g}.residue{q}").alias("feature"),
                                      val.cast("double").alias("value")))
    return coded.select("seq_id", F.inline(F.array(*feats)))


def ctd_custom(seqs: DataFrame, partitions: dict[str, dict[str, int]]) -> DataFrame:
    """Composition, transition and distribution for caller-defined partitions of any size."""
    return ctdc(seqs, partitions).unionByName(ctdt(seqs, partitions)).unionByName(ctdd(seqs, partitions))


def _substring_index(col: Column, delim: str, count: Column) -> Column:
    """substring_index with a column count: the text before the count-th ``delim``."""
    return F.call_function("substring_index", col, F.lit(delim), count)


# DuckDB statement of amino acid composition: each of the 20 residues' count over the
# gap-free length of peptide and protein sequences; empty sequences give no rows.
AAC_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), r AS (SELECT unnest(str_split('ACDEFGHIKLMNPQRSTVWY', '')) AS feature)
SELECT seq_id, feature, (length(s) - length(replace(s, feature, ''))) / length(s) AS value
FROM s CROSS JOIN r
WHERE length(s) > 0
"""

# DuckDB statement of base composition of nucleotide sequences (U read as T).
NAC_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(replace(upper(sequence), 'U', 'T'), '[^ACGT]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('m5c_sites', 'promoters')
), b AS (SELECT unnest(['A', 'C', 'G', 'T']) AS feature)
SELECT seq_id, feature, (length(s) - length(replace(s, feature, ''))) / length(s) AS value
FROM s CROSS JOIN b
WHERE length(s) > 0
"""

def dipeptide_sql(where: str) -> str:
    """DuckDB statement of dipeptide composition of the seq_corpus rows meeting
    ``where``: overlapping counts of each of the 400 residue pairs over L - 1, all zero
    below two residues."""
    return rf"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE {where}
), r AS (SELECT unnest(str_split('ACDEFGHIKLMNPQRSTVWY', '')) AS c),
w AS (SELECT x.c || y.c AS feature FROM r x CROSS JOIN r y),
p AS (
  SELECT seq_id, substr(s, i, 2) AS feature, count(*) AS n
  FROM (SELECT seq_id, s, unnest(range(1, length(s))) AS i FROM s WHERE length(s) >= 2)
  GROUP BY ALL
)
SELECT s.seq_id, w.feature,
       CASE WHEN length(s.s) < 2 THEN 0.0 ELSE coalesce(p.n, 0) / (length(s.s) - 1) END AS value
FROM s CROSS JOIN w
LEFT JOIN p ON p.seq_id = s.seq_id AND p.feature = w.feature
"""


# DuckDB statement of dipeptide composition of peptide and protein sequences.
DPC_SQL = dipeptide_sql("corpus IN ('peptides', 'proteins')")


def nucleotide_words_sql(k: int) -> str:
    """DuckDB statement of overlapping k-mer frequencies over ACGT of nucleotide
    sequences: count over L - k + 1, all zero below k bases."""
    words = ", ".join(f"'{''.join(w)}'" for w in itertools.product("ACGT", repeat=k))
    return rf"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(replace(upper(sequence), 'U', 'T'), '[^ACGT]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('m5c_sites', 'promoters')
), w AS (SELECT unnest([{words}]) AS feature),
p AS (
  SELECT seq_id, substr(s, i, {k}) AS feature, count(*) AS n
  FROM (SELECT seq_id, s, unnest(range(1, length(s) - {k} + 2)) AS i FROM s WHERE length(s) >= {k})
  GROUP BY ALL
)
SELECT s.seq_id, w.feature,
       CASE WHEN length(s.s) < {k} THEN 0.0 ELSE coalesce(p.n, 0) / (length(s.s) - {k} + 1) END AS value
FROM s CROSS JOIN w
LEFT JOIN p ON p.seq_id = s.seq_id AND p.feature = w.feature
"""


# DuckDB statements of dinucleotide and trinucleotide frequencies.
DNC_SQL = nucleotide_words_sql(2)
TNC_SQL = nucleotide_words_sql(3)
# Normalised k-mer frequencies at the default k = 2.
KMER_SQL = nucleotide_words_sql(2)

# DuckDB statement of the five residue-group shares of peptide and protein sequences.
GAAC_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), g AS (SELECT unnest(['GAVLMI', 'FYW', 'KRH', 'DE', 'STCPNQ']) AS feature)
SELECT seq_id, feature,
       (length(s) - length(regexp_replace(s, '[' || feature || ']', '', 'g'))) / length(s) AS value
FROM s CROSS JOIN g
WHERE length(s) > 0
"""

# DuckDB statement of the three-group composition for every size-3 partition of
# reduced_alphabets: feature scheme + '.G' + group, residues of the group over L.
CTDC_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), a AS (SELECT DISTINCT scheme, grp, residue FROM reduced_alphabets WHERE size = 3),
g AS (SELECT scheme, unnest(range(1, 4)) AS grp FROM (SELECT DISTINCT scheme FROM a)),
n AS (
  SELECT s.seq_id, a.scheme, a.grp, sum(length(s.s) - length(replace(s.s, a.residue, ''))) AS n
  FROM s CROSS JOIN a WHERE length(s.s) > 0 GROUP BY ALL
)
SELECT s.seq_id, g.scheme || '.G' || CAST(g.grp AS VARCHAR) AS feature,
       coalesce(n.n, 0) / length(s.s) AS value
FROM s CROSS JOIN g
LEFT JOIN n ON n.seq_id = s.seq_id AND n.scheme = g.scheme AND n.grp = g.grp
WHERE length(s.s) > 0
"""

# DuckDB statement of the composition of k-spaced base pairs (gaps 0..5) of nucleotide
# sequences with gaps kept: pairs XY at distance g + 1 over the gap-free pairs at that
# distance; sequences shorter than 7 give no rows.
CKSNAP_SQL = r"""
WITH s AS (
  SELECT seq_id, regexp_replace(replace(upper(sequence), 'U', 'T'), '[^ACGT]', '-', 'g') AS s
  FROM seq_corpus WHERE corpus IN ('m5c_sites', 'promoters')
), gg AS (SELECT unnest(range(0, 6)) AS g),
ix AS (SELECT seq_id, g, s, unnest(range(1, length(s) - g)) AS i
       FROM s CROSS JOIN gg WHERE length(s) >= 7),
pos AS (SELECT seq_id, g, substr(s, i, 1) AS x, substr(s, i + g + 1, 1) AS y FROM ix),
valid AS (SELECT seq_id, g, count(*) FILTER (WHERE x <> '-' AND y <> '-') AS tot
          FROM pos GROUP BY ALL),
cnt AS (SELECT seq_id, g, x || y AS pair, count(*) AS n FROM pos
        WHERE x <> '-' AND y <> '-' GROUP BY ALL),
b AS (SELECT unnest(['A', 'C', 'G', 'T']) AS c),
pairs AS (SELECT x.c || y.c AS pair FROM b x CROSS JOIN b y)
SELECT v.seq_id, p.pair || '.gap' || CAST(v.g AS VARCHAR) AS feature,
       CASE WHEN v.tot = 0 THEN 0.0 ELSE coalesce(c.n, 0) / v.tot END AS value
FROM valid v CROSS JOIN pairs p
LEFT JOIN cnt c ON c.seq_id = v.seq_id AND c.g = v.g AND c.pair = p.pair
"""

# DuckDB statement of the composition of adjacent residue-group pairs (the five groups
# of GAAC) over L - 1, all zero below two residues.
GDPC_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), m AS (SELECT unnest(['GAVLMI', 'FYW', 'KRH', 'DE', 'STCPNQ']) AS grp),
p AS (SELECT seq_id, substr(s, i, 1) AS a, substr(s, i + 1, 1) AS b
      FROM (SELECT seq_id, s, unnest(range(1, length(s))) AS i FROM s WHERE length(s) >= 2)),
pg AS (SELECT p.seq_id, ga.grp || '.' || gb.grp AS feature, count(*) AS n
       FROM p JOIN m ga ON contains(ga.grp, p.a) JOIN m gb ON contains(gb.grp, p.b) GROUP BY ALL),
w AS (SELECT x.grp || '.' || y.grp AS feature FROM m x CROSS JOIN m y)
SELECT s.seq_id, w.feature,
       CASE WHEN length(s.s) < 2 THEN 0.0 ELSE coalesce(pg.n, 0) / (length(s.s) - 1) END AS value
FROM s CROSS JOIN w
LEFT JOIN pg ON pg.seq_id = s.seq_id AND pg.feature = w.feature
"""

# DuckDB statement of tripeptide composition: occurring tripeptides only, overlapping
# count over L - 2.
TPC_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), p AS (SELECT seq_id, s, substr(s, i, 3) AS feature
         FROM (SELECT seq_id, s, unnest(range(1, length(s) - 1)) AS i FROM s WHERE length(s) >= 3))
SELECT seq_id, feature, count(*) / (length(s) - 2) AS value
FROM p GROUP BY seq_id, feature, s
"""

# DuckDB statement of group transitions for every size-3 partition: adjacent residues
# in groups a and b (either order) over L - 1; fewer than two residues give no rows.
CTDT_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), a AS (SELECT DISTINCT scheme, grp, residue FROM reduced_alphabets WHERE size = 3),
sch AS (SELECT DISTINCT scheme FROM a),
tp AS (SELECT * FROM (VALUES (1, 2), (1, 3), (2, 3)) t(ga, gb)),
adj AS (SELECT seq_id, substr(s, i, 1) AS x, substr(s, i + 1, 1) AS y
        FROM (SELECT seq_id, s, unnest(range(1, length(s))) AS i FROM s WHERE length(s) >= 2)),
lab AS (SELECT adj.seq_id, ax.scheme, ax.grp AS gx, ay.grp AS gy
        FROM adj JOIN a ax ON ax.residue = adj.x
        JOIN a ay ON ay.residue = adj.y AND ay.scheme = ax.scheme),
cnt AS (SELECT seq_id, scheme, least(gx, gy) AS ga, greatest(gx, gy) AS gb, count(*) AS n
        FROM lab WHERE gx <> gy GROUP BY ALL)
SELECT s.seq_id, sch.scheme || '.Tr' || CAST(tp.ga AS VARCHAR) || CAST(tp.gb AS VARCHAR) AS feature,
       coalesce(cnt.n, 0) / (length(s.s) - 1) AS value
FROM s CROSS JOIN sch CROSS JOIN tp
LEFT JOIN cnt ON cnt.seq_id = s.seq_id AND cnt.scheme = sch.scheme
             AND cnt.ga = tp.ga AND cnt.gb = tp.gb
WHERE length(s.s) >= 2
"""

# DuckDB statement of dipeptide deviation from expected mean: the dipeptide share's
# deviation from the codon-based expectation Tm, in units of sqrt(Tm (1 - Tm) / (L - 1)).
# Codon counts per residue: A4 C2 D2 E2 F2 G4 H2 I3 K2 L6 M1 N2 P4 Q2 R6 S6 T4 V4 W1 Y2.
_DIPEPTIDE_WITH_LENGTH_SQL = DPC_SQL.replace(
    "SELECT s.seq_id, w.feature,", "SELECT s.seq_id, w.feature, length(s.s) AS L,", 1)
DDE_SQL = r"""
WITH d AS (""" + _DIPEPTIDE_WITH_LENGTH_SQL + r"""),
c AS (SELECT * FROM (VALUES ('A', 4), ('C', 2), ('D', 2), ('E', 2), ('F', 2), ('G', 4), ('H', 2),
                            ('I', 3), ('K', 2), ('L', 6), ('M', 1), ('N', 2), ('P', 4), ('Q', 2),
                            ('R', 6), ('S', 6), ('T', 4), ('V', 4), ('W', 1), ('Y', 2)) t(r, n)),
t AS (SELECT d.seq_id, d.feature, d.value, d.L, (ca.n / 61.0) * (cb.n / 61.0) AS tm
      FROM d JOIN c ca ON ca.r = substr(d.feature, 1, 1) JOIN c cb ON cb.r = substr(d.feature, 2, 1)
      WHERE d.L >= 2)
SELECT seq_id, feature, (value - tm) / sqrt(tm * (1 - tm) / (L - 1)) AS value FROM t
"""

# DuckDB statement of the composition of k-spaced residue pairs (gaps 0..5) with gaps
# kept: pairs XY at distance g + 1 over the gap-free pairs at that distance;
# sequences shorter than 7 give no rows.
CKSAAP_SQL = r"""
WITH s AS (
  SELECT seq_id, regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), gg AS (SELECT unnest(range(0, 6)) AS g),
ix AS (SELECT seq_id, g, s, unnest(range(1, length(s) - g)) AS i
       FROM s CROSS JOIN gg WHERE length(s) >= 7),
pos AS (SELECT seq_id, g, substr(s, i, 1) AS x, substr(s, i + g + 1, 1) AS y FROM ix),
valid AS (SELECT seq_id, g, count(*) FILTER (WHERE x <> '-' AND y <> '-') AS tot
          FROM pos GROUP BY ALL),
cnt AS (SELECT seq_id, g, x || y AS pair, count(*) AS n FROM pos
        WHERE x <> '-' AND y <> '-' GROUP BY ALL),
b AS (SELECT unnest(str_split('ACDEFGHIKLMNPQRSTVWY', '')) AS c),
pairs AS (SELECT x.c || y.c AS pair FROM b x CROSS JOIN b y)
SELECT v.seq_id, p.pair || '.gap' || CAST(v.g AS VARCHAR) AS feature,
       CASE WHEN v.tot = 0 THEN 0.0 ELSE coalesce(c.n, 0) / v.tot END AS value
FROM valid v CROSS JOIN pairs p
LEFT JOIN cnt c ON c.seq_id = v.seq_id AND c.g = v.g AND c.pair = p.pair
"""

# DuckDB statement of the composition of overlapping residue-group triples (the five
# groups of GAAC) over L - 2, all zero below three residues.
GTPC_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), m AS (SELECT unnest(['GAVLMI', 'FYW', 'KRH', 'DE', 'STCPNQ']) AS grp),
p AS (SELECT seq_id, substr(s, i, 1) AS a, substr(s, i + 1, 1) AS b, substr(s, i + 2, 1) AS c
      FROM (SELECT seq_id, s, unnest(range(1, length(s) - 1)) AS i FROM s WHERE length(s) >= 3)),
pg AS (SELECT p.seq_id, ga.grp || '.' || gb.grp || '.' || gc.grp AS feature, count(*) AS n
       FROM p JOIN m ga ON contains(ga.grp, p.a) JOIN m gb ON contains(gb.grp, p.b)
       JOIN m gc ON contains(gc.grp, p.c) GROUP BY ALL),
w AS (SELECT x.grp || '.' || y.grp || '.' || z.grp AS feature FROM m x CROSS JOIN m y CROSS JOIN m z)
SELECT s.seq_id, w.feature,
       CASE WHEN length(s.s) < 3 THEN 0.0 ELSE coalesce(pg.n, 0) / (length(s.s) - 2) END AS value
FROM s CROSS JOIN w
LEFT JOIN pg ON pg.seq_id = s.seq_id AND pg.feature = w.feature
"""

# DuckDB statement of the group distribution for every size-3 partition: for the
# 0/25/50/75/100 % points, 100 x the 1-based position of the k-th residue of the group
# over L, k = max(1, floor(q c / 100)) of c occurrences; 0 for an absent group.
CTDD_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), a AS (SELECT DISTINCT scheme, grp, residue FROM reduced_alphabets WHERE size = 3),
pos AS (SELECT seq_id, s, unnest(range(1, length(s) + 1)) AS i FROM s WHERE length(s) > 0),
lab AS (SELECT pos.seq_id, a.scheme, a.grp, pos.i,
               row_number() OVER (PARTITION BY pos.seq_id, a.scheme, a.grp ORDER BY pos.i) AS k
        FROM pos JOIN a ON a.residue = substr(pos.s, pos.i, 1)),
cnt AS (SELECT seq_id, scheme, grp, count(*) AS c FROM lab GROUP BY ALL),
grid AS (SELECT s.seq_id, length(s.s) AS L, sch.scheme, g.grp, q.q
         FROM s CROSS JOIN (SELECT DISTINCT scheme FROM a) sch
         CROSS JOIN (SELECT unnest(range(1, 4)) AS grp) g
         CROSS JOIN (SELECT unnest([0, 25, 50, 75, 100]) AS q) q
         WHERE length(s.s) > 0),
want AS (SELECT grid.*, coalesce(cnt.c, 0) AS c,
                greatest(1, (grid.q * coalesce(cnt.c, 0)) // 100) AS k
         FROM grid LEFT JOIN cnt ON cnt.seq_id = grid.seq_id AND cnt.scheme = grid.scheme
                                AND cnt.grp = grid.grp)
SELECT want.seq_id,
       want.scheme || '.' || CAST(want.grp AS VARCHAR) || '.residue' || CAST(want.q AS VARCHAR) AS feature,
       CASE WHEN want.c = 0 THEN 0.0 ELSE 100.0 * lab.i / want.L END AS value
FROM want
LEFT JOIN lab ON lab.seq_id = want.seq_id AND lab.scheme = want.scheme AND lab.grp = want.grp
             AND lab.k = want.k
"""

# DuckDB statement of k-spaced residue-group pairs (the five GAAC groups, gaps 0..5) on
# gap-free sequences: pairs at distance g + 1 over L - g - 1, all zero where that is 0.
CKSAAGP_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), m AS (SELECT unnest(['GAVLMI', 'FYW', 'KRH', 'DE', 'STCPNQ']) AS grp),
gg AS (SELECT unnest(range(0, 6)) AS g),
ix AS (SELECT seq_id, g, s, unnest(range(1, length(s) - g)) AS i
       FROM s CROSS JOIN gg WHERE length(s) - g - 1 > 0),
pg AS (SELECT ix.seq_id, ix.g, ga.grp || '.' || gb.grp AS pair, count(*) AS n
       FROM ix JOIN m ga ON contains(ga.grp, substr(ix.s, ix.i, 1))
       JOIN m gb ON contains(gb.grp, substr(ix.s, ix.i + ix.g + 1, 1)) GROUP BY ALL),
w AS (SELECT x.grp || '.' || y.grp AS pair FROM m x CROSS JOIN m y)
SELECT s.seq_id, w.pair || '.gap' || CAST(gg.g AS VARCHAR) AS feature,
       CASE WHEN length(s.s) - gg.g - 1 <= 0 THEN 0.0
            ELSE coalesce(pg.n, 0) / (length(s.s) - gg.g - 1) END AS value
FROM s CROSS JOIN gg CROSS JOIN w
LEFT JOIN pg ON pg.seq_id = s.seq_id AND pg.g = gg.g AND pg.pair = w.pair
"""

# DuckDB statement of the conjoint triad: counts of the 343 triad-class triples at
# consecutive positions, min-max normalised per sequence as (n - min) / max. Triad
# classes: 1 AGV, 2 ILFP, 3 YMTS, 4 HNQW, 5 RK, 6 DE, 7 C.
CTRIAD_SQL = r"""
WITH s AS (
  SELECT seq_id,
         replace(regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g'), '-', '') AS s
  FROM seq_corpus WHERE corpus IN ('peptides', 'proteins')
), cls AS (SELECT * FROM (VALUES ('A', 1), ('G', 1), ('V', 1), ('I', 2), ('L', 2), ('F', 2), ('P', 2),
                                 ('Y', 3), ('M', 3), ('T', 3), ('S', 3), ('H', 4), ('N', 4), ('Q', 4),
                                 ('W', 4), ('R', 5), ('K', 5), ('D', 6), ('E', 6), ('C', 7)) t(r, k)),
ix AS (SELECT seq_id, s, unnest(range(1, length(s) - 1)) AS i FROM s WHERE length(s) >= 3),
tr AS (SELECT ix.seq_id, CAST(a.k AS VARCHAR) || CAST(b.k AS VARCHAR) || CAST(c.k AS VARCHAR) AS feature,
              count(*) AS n
       FROM ix JOIN cls a ON a.r = substr(ix.s, ix.i, 1) JOIN cls b ON b.r = substr(ix.s, ix.i + 1, 1)
       JOIN cls c ON c.r = substr(ix.s, ix.i + 2, 1) GROUP BY ALL),
d AS (SELECT unnest(range(1, 8)) AS k),
w AS (SELECT CAST(x.k AS VARCHAR) || CAST(y.k AS VARCHAR) || CAST(z.k AS VARCHAR) AS feature
      FROM d x CROSS JOIN d y CROSS JOIN d z),
cells AS (SELECT s.seq_id, w.feature, coalesce(tr.n, 0) AS n
          FROM s CROSS JOIN w LEFT JOIN tr ON tr.seq_id = s.seq_id AND tr.feature = w.feature
          WHERE length(s.s) >= 3),
mm AS (SELECT seq_id, min(n) AS lo, max(n) AS hi FROM cells GROUP BY seq_id)
SELECT cells.seq_id, cells.feature, (cells.n - mm.lo) / mm.hi AS value
FROM cells JOIN mm USING (seq_id)
"""

# DuckDB statement of pseudo EIIP: trinucleotide frequency times the summed electron-ion
# interaction values of its bases (A 0.1260, C 0.1340, G 0.0806, T 0.1335).
PSE_EIIP_SQL = r"""
WITH f AS (""" + TNC_SQL + r"""),
v AS (SELECT * FROM (VALUES ('A', 0.1260), ('C', 0.1340), ('G', 0.0806), ('T', 0.1335)) t(b, e))
SELECT f.seq_id, f.feature,
       f.value * (CAST(x.e AS DOUBLE) + CAST(y.e AS DOUBLE) + CAST(z.e AS DOUBLE)) AS value
FROM f JOIN v x ON x.b = substr(f.feature, 1, 1) JOIN v y ON y.b = substr(f.feature, 2, 1)
JOIN v z ON z.b = substr(f.feature, 3, 1)
"""

# DuckDB statement of the k-spaced conjoint triad at its default gap 0: the conjoint
# triad with features named 'abc.gap0'.
KSCTRIAD_SQL = ("SELECT seq_id, feature || '.gap0' AS feature, value FROM ("
                + CTRIAD_SQL + ")")

# DuckDB statement of reverse-complement k-mer frequencies at k = 2: the k-mer
# frequencies summed onto the lexically smaller of each k-mer and its reverse complement.
RC_KMER_SQL = ("SELECT seq_id, least(feature, reverse(translate(feature, 'ACGT', 'TGCA'))) AS feature, "
               "sum(value) AS value FROM (" + KMER_SQL + ") GROUP BY ALL")
