"""Lookup tables: physicochemical properties, residue pair matrices, reduced alphabets.

These tables are small and fixed in size (bounded by alphabet size times the number of
properties), so operators turn the selected part into literal maps that travel inside
the query plan. ``bounded_rows`` enforces that bound before anything is collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LOOKUP_ROWS = 200_000

# Default property sets of the nucleotide descriptors.
DI_DNA_DEFAULT = ["Twist", "Tilt", "Roll", "Shift", "Slide", "Rise"]
TRI_DNA_DEFAULT = ["Dnase I", "Bendability (DNAse)"]
# Default residue properties of the autocorrelation descriptors.
AAINDEX_DEFAULT = [f"IDX{i:05d}" for i in range(8)]


class UnknownPropertyError(ValueError):
    pass


def bounded_rows(df: DataFrame, limit: int = MAX_LOOKUP_ROWS) -> list:
    """Collect a lookup table, refusing one larger than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"lookup table exceeds {limit} rows; it is not a bounded lookup")
    return rows


def property_table(
    props: DataFrame, source: str = "di_dna", names: Sequence[str] | None = None
) -> DataFrame:
    """Rows (property, token, value) of the named properties of ``source``.

    Raises UnknownPropertyError when a name is not present in that source.
    """
    names = list(DI_DNA_DEFAULT if names is None else names)
    src = props.filter(F.col("source") == source)
    known = {r["property"] for r in bounded_rows(src.select("property").distinct())}
    unknown = [n for n in names if n not in known]
    if unknown:
        raise UnknownPropertyError(f"unknown {source} properties: {unknown}")
    return src.filter(F.col("property").isin(names)).select("property", "token", "value")


def property_values(
    props: DataFrame, source: str, names: Sequence[str] | None
) -> dict[str, dict[str, float]]:
    """{property: {token: value}} for the selected properties (all when ``names`` is None)."""
    if names is None:
        sel = props.filter(F.col("source") == source).select("property", "token", "value")
    else:
        sel = property_table(props, source, names)
    out: dict[str, dict[str, float]] = {}
    for r in bounded_rows(sel):
        out.setdefault(r["property"], {})[r["token"]] = float(r["value"])
    if names is not None:
        out = {n: out[n] for n in names}
    return out


def pair_values(pairs: DataFrame, matrix: str) -> dict[str, float]:
    """{'ab': value} for an ordered residue pair matrix."""
    sel = pairs.filter(F.col("matrix") == matrix).select("a", "b", "value")
    return {r["a"] + r["b"]: float(r["value"]) for r in bounded_rows(sel)}


def alphabet_groups(alphabets: DataFrame, scheme: str, size: int) -> dict[str, int]:
    sel = alphabets.filter((F.col("scheme") == scheme) & (F.col("size") == size))
    return {r["residue"]: int(r["grp"]) for r in bounded_rows(sel.select("residue", "grp"))}


def map_literal(values: dict, value_type: str = "double") -> Column:
    """A literal map column from a small Python dict."""
    if not values:
        return F.create_map().cast(f"map<string,{value_type}>")
    keys = list(values)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]),
        F.array(*[F.lit(values[k]) for k in keys]).cast(f"array<{value_type}>"),
    )


def zscore_over_residues(values: dict[str, float], residues: str) -> dict[str, float]:
    """Standardise one property over the listed residues with the population sd."""
    xs = [values[r] for r in residues]
    mean = sum(xs) / len(xs)
    sd = (sum((x - mean) ** 2 for x in xs) / len(xs)) ** 0.5
    return {r: (values[r] - mean) / sd if sd else 0.0 for r in residues}
