"""Per-position descriptors of equal-length sequences.

Each sequence row expands in place into its feature rows (``posexplode`` of the letters,
then literal lookups), so these descriptors never shuffle. Windows over positions are
substring counts on the row itself rather than Spark windows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirweave.functions.sequence import NUCLEOTIDES, RESIDUES, RESIDUES_ARND, letters
from mirweave.operators.composition import EIIP_VALUES, FIVE_GROUPS
from mirweave.sources.properties import map_literal


def _positions(seqs: DataFrame) -> DataFrame:
    """(seq_id, s, i, sym) with 1-based position i."""
    return seqs.select("seq_id", "s", F.posexplode(letters(F.col("s"))).alias("_p", "sym")).withColumn(
        "i", F.col("_p") + 1
    ).drop("_p")


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def lookup_per_position(seqs: DataFrame, table: dict[str, Sequence[float]], names: Sequence[str],
                        sep: str = ".") -> DataFrame:
    """Feature i<sep>name = table[symbol][j] for each position; unknown symbols give 0."""
    pos = _positions(seqs)
    parts = []
    for j, name in enumerate(names):
        m = map_literal({k: float(v[j]) for k, v in table.items()})
        parts.append(F.struct(F.lit(name).alias("n"),
                              F.coalesce(F.try_element_at(m, F.col("sym")), F.lit(0.0)).alias("v")))
    return pos.select("seq_id", "i", F.inline(F.array(*parts))).select(
        "seq_id", F.concat(F.col("i").cast("string"), F.lit(sep), F.col("n")).alias("feature"),
        F.col("v").alias("value"))


def eiip(seqs: DataFrame) -> DataFrame:
    """EIIP value per position (feature = position); a gap is 0."""
    m = map_literal(EIIP_VALUES)
    return _positions(seqs).select(
        "seq_id", F.col("i").cast("string").alias("feature"),
        F.coalesce(F.try_element_at(m, F.col("sym")), F.lit(0.0)).alias("value"))


def one_hot(seqs: DataFrame, alphabet: str) -> DataFrame:
    """Feature i.X = 1 if the symbol at i is X, else 0 (a gap is all zeros)."""
    table = {c: [1.0 if c == x else 0.0 for x in alphabet] for c in alphabet}
    return lookup_per_position(seqs, table, list(alphabet))


def nucleotide_one_hot(seqs: DataFrame) -> DataFrame:
    return one_hot(seqs, NUCLEOTIDES)


def residue_one_hot(seqs: DataFrame) -> DataFrame:
    return one_hot(seqs, RESIDUES_ARND)


# Ring structure, functional group and hydrogen bonding codes of the four bases.
NCP_CODES = {"A": (1, 1, 1), "C": (0, 1, 0), "G": (1, 0, 0), "T": (0, 0, 1)}


def ncp(seqs: DataFrame) -> DataFrame:
    return lookup_per_position(seqs, NCP_CODES, ["1", "2", "3"])


def anf(seqs: DataFrame) -> DataFrame:
    """Accumulated frequency: occurrences of the symbol at i in positions 1..i, over i."""
    pos = _positions(seqs)
    prefix = F.substring(F.col("s"), 1, F.col("i"))
    occ = F.length(prefix) - F.length(F.replace(prefix, F.col("sym"), F.lit("")))
    return pos.select("seq_id", F.col("i").cast("string").alias("feature"),
                      (occ / F.col("i")).alias("value"))


def window_composition(seqs: DataFrame, groups: Sequence[str], window: int = 5,
                       names: Sequence[str] | None = None) -> DataFrame:
    """Feature w<start>.<name>: symbols of each group in the window at start, over window.

    ``groups`` are strings of member symbols; gaps count only in the divisor.
    """
    names = list(names or groups)
    L = F.length("s")
    starts = F.when(L >= window, F.sequence(F.lit(1), L - window + 1)).otherwise(
        F.array().cast("array<int>"))
    base = seqs.select("seq_id", "s", F.explode(starts).alias("w"))
    sub = F.substring(F.col("s"), F.col("w"), window)
    parts = []
    for name, members in zip(names, groups):
        cnt = sum((_count_char(sub, ch) for ch in members), F.lit(0))
        parts.append(F.struct(F.lit(name).alias("n"), (cnt / window).alias("v")))
    return base.select("seq_id", "w", F.inline(F.array(*parts))).select(
        "seq_id", F.concat(F.lit("w"), F.col("w").cast("string"), F.lit("."), F.col("n")).alias("feature"),
        F.col("v").alias("value"))


def enac(seqs: DataFrame, window: int = 5) -> DataFrame:
    return window_composition(seqs, list(NUCLEOTIDES), window)


def eaac(seqs: DataFrame, window: int = 5) -> DataFrame:
    return window_composition(seqs, list(RESIDUES), window)


def egaac(seqs: DataFrame, window: int = 5, groups: Sequence[str] = FIVE_GROUPS) -> DataFrame:
    return window_composition(seqs, list(groups), window)


def property_per_position(seqs: DataFrame, values: dict[str, dict[str, float]]) -> DataFrame:
    """Feature i.<property> = property value of the residue at i; 0 for a gap."""
    names = list(values)
    table = {r: [values[p].get(r, 0.0) for p in names] for r in RESIDUES}
    return lookup_per_position(seqs, table, names)


def blosum62_encoding(seqs: DataFrame, pairs: dict[str, float]) -> DataFrame:
    """Feature i.Y = matrix value (residue at i, Y) for Y in ARND order; 0 for a gap."""
    table = {a: [pairs.get(a + b, 0.0) for b in RESIDUES_ARND] for a in RESIDUES}
    return lookup_per_position(seqs, table, list(RESIDUES_ARND))


# DuckDB statement of the per-position electron-ion interaction values of 41-nt
# m5C sites (gaps kept, scoring 0).
EIIP_SQL = r"""
WITH s AS (
  SELECT seq_id, regexp_replace(replace(upper(sequence), 'U', 'T'), '[^ACGT]', '-', 'g') AS s
  FROM seq_corpus WHERE corpus = 'm5c_sites'
), f AS (SELECT seq_id, s, unnest(range(1, 42)) AS i FROM s WHERE length(s) = 41)
SELECT seq_id, CAST(i AS VARCHAR) AS feature,
       CAST(CASE substr(s, i, 1) WHEN 'A' THEN 0.1260 WHEN 'C' THEN 0.1340 WHEN 'G' THEN 0.0806
                                 WHEN 'T' THEN 0.1335 ELSE 0 END AS DOUBLE) AS value
FROM f
"""

# DuckDB statement of the accumulated nucleotide frequency along 41-nt m5C sites: the
# share of positions 1..i holding the symbol found at i ('-' included).
ANF_SQL = r"""
WITH s AS (
  SELECT seq_id, regexp_replace(replace(upper(sequence), 'U', 'T'), '[^ACGT]', '-', 'g') AS s
  FROM seq_corpus WHERE corpus = 'm5c_sites'
), f AS (SELECT seq_id, s, unnest(range(1, 42)) AS i FROM s WHERE length(s) = 41)
SELECT seq_id, CAST(i AS VARCHAR) AS feature,
       (i - length(replace(substr(s, 1, i), substr(s, i, 1), ''))) / i AS value
FROM f
"""

# DuckDB statement of the per-position base one-hot code of 41-nt m5C sites.
NUCLEOTIDE_ONE_HOT_SQL = r"""
WITH s AS (
  SELECT seq_id, regexp_replace(replace(upper(sequence), 'U', 'T'), '[^ACGT]', '-', 'g') AS s
  FROM seq_corpus WHERE corpus = 'm5c_sites'
), f AS (SELECT seq_id, s, unnest(range(1, 42)) AS i FROM s WHERE length(s) = 41),
b AS (SELECT unnest(['A', 'C', 'G', 'T']) AS x)
SELECT seq_id, CAST(i AS VARCHAR) || '.' || x AS feature,
       CASE WHEN substr(s, i, 1) = x THEN 1.0 ELSE 0.0 END AS value
FROM f CROSS JOIN b
"""

# DuckDB statement of the nucleotide chemical property code (ring, hydrogen bond,
# functional group) per position of 41-nt m5C sites.
NCP_SQL = r"""
WITH s AS (
  SELECT seq_id, regexp_replace(replace(upper(sequence), 'U', 'T'), '[^ACGT]', '-', 'g') AS s
  FROM seq_corpus WHERE corpus = 'm5c_sites'
), f AS (SELECT seq_id, s, unnest(range(1, 42)) AS i FROM s WHERE length(s) = 41),
e AS (SELECT unnest([1, 2, 3]) AS j)
SELECT seq_id, CAST(i AS VARCHAR) || '.' || CAST(j AS VARCHAR) AS feature,
       CAST((CASE substr(s, i, 1) WHEN 'A' THEN [1, 1, 1] WHEN 'C' THEN [0, 1, 0]
                                  WHEN 'G' THEN [1, 0, 0] WHEN 'T' THEN [0, 0, 1]
                                  ELSE [0, 0, 0] END)[j] AS DOUBLE) AS value
FROM f CROSS JOIN e
"""

# Cleaned 51-residue peptides with one row per position, shared by the statements below.
_PEPTIDE_POSITIONS_SQL = r"""
WITH s AS (
  SELECT seq_id, regexp_replace(upper(sequence), '[^ACDEFGHIKLMNPQRSTVWY]', '-', 'g') AS s
  FROM seq_corpus WHERE corpus = 'peptides'
), f AS (SELECT seq_id, s, unnest(range(1, 52)) AS i FROM s WHERE length(s) = 51),
r AS (SELECT unnest(str_split('ARNDCQEGHILKMFPSTWYV', '')) AS y)
"""

# DuckDB statement of the per-position residue one-hot code of 51-residue peptides.
RESIDUE_ONE_HOT_SQL = _PEPTIDE_POSITIONS_SQL + r"""
SELECT seq_id, CAST(i AS VARCHAR) || '.' || y AS feature,
       CASE WHEN substr(s, i, 1) = y THEN 1.0 ELSE 0.0 END AS value
FROM f CROSS JOIN r
"""

# DuckDB statement of the per-position BLOSUM62 row of 51-residue peptides (0 for gaps).
BLOSUM62_ENCODING_SQL = _PEPTIDE_POSITIONS_SQL + r"""
, m AS (SELECT DISTINCT a, b, value FROM pair_matrices WHERE matrix = 'blosum62')
SELECT f.seq_id, CAST(f.i AS VARCHAR) || '.' || r.y AS feature, coalesce(m.value, 0.0) AS value
FROM f CROSS JOIN r
LEFT JOIN m ON m.a = substr(f.s, f.i, 1) AND m.b = r.y
"""

def position_property_sql(source: str) -> str:
    """DuckDB statement of the per-position property values (phys_properties rows of
    ``source``) of 51-residue peptides, 0 for gaps."""
    return _PEPTIDE_POSITIONS_SQL + rf"""
, z AS (SELECT DISTINCT property, token, value FROM phys_properties WHERE source = '{source}'),
p AS (SELECT DISTINCT property FROM z)
SELECT f.seq_id, CAST(f.i AS VARCHAR) || '.' || p.property AS feature, coalesce(z.value, 0.0) AS value
FROM f CROSS JOIN p
LEFT JOIN z ON z.property = p.property AND z.token = substr(f.s, f.i, 1)
"""


# DuckDB statements of the per-position Z-scales and AAindex properties of peptides.
ZSCALE_SQL = position_property_sql("zscale")
AAINDEX_SQL = position_property_sql("aaindex")

# DuckDB statement of enhanced amino acid composition: residue counts in each 5-residue
# window (starts 1..47) of 51-residue peptides, over 5.
EAAC_SQL = _PEPTIDE_POSITIONS_SQL + r"""
, w AS (SELECT unnest(range(1, 48)) AS w)
SELECT s.seq_id, 'w' || CAST(w.w AS VARCHAR) || '.' || r.y AS feature,
       (5 - length(replace(substr(s.s, w.w, 5), r.y, ''))) / 5 AS value
FROM s CROSS JOIN w CROSS JOIN r
WHERE length(s.s) = 51
"""

# DuckDB statement of enhanced grouped composition: counts of the five GAAC residue
# groups in each 5-residue window (starts 1..47) of 51-residue peptides, over 5.
EGAAC_SQL = _PEPTIDE_POSITIONS_SQL + r"""
, w AS (SELECT unnest(range(1, 48)) AS w),
m AS (SELECT unnest(['GAVLMI', 'FYW', 'KRH', 'DE', 'STCPNQ']) AS grp)
SELECT s.seq_id, 'w' || CAST(w.w AS VARCHAR) || '.' || m.grp AS feature,
       (5 - length(regexp_replace(substr(s.s, w.w, 5), '[' || m.grp || ']', '', 'g'))) / 5 AS value
FROM s CROSS JOIN w CROSS JOIN m
WHERE length(s.s) = 51
"""

# DuckDB statement of enhanced nucleotide composition: base counts in each 5-base window
# (starts 1..37) of 41-nt m5C sites, over 5 (gaps kept, counting in the divisor).
ENAC_SQL = r"""
WITH s AS (
  SELECT seq_id, regexp_replace(replace(upper(sequence), 'U', 'T'), '[^ACGT]', '-', 'g') AS s
  FROM seq_corpus WHERE corpus = 'm5c_sites'
), w AS (SELECT unnest(range(1, 38)) AS w),
b AS (SELECT unnest(['A', 'C', 'G', 'T']) AS x)
SELECT s.seq_id, 'w' || CAST(w.w AS VARCHAR) || '.' || b.x AS feature,
       (5 - length(replace(substr(s.s, w.w, 5), b.x, ''))) / 5 AS value
FROM s CROSS JOIN w CROSS JOIN b
WHERE length(s.s) = 41
"""
