"""Descriptors of protein fragments read from their parent protein's residue profiles.

The parent sequence of each (protein, source) is rebuilt from its profile rows; a
fragment is located in it with ``instr`` (first occurrence), and each fragment position
j maps to parent position start+j-1 by an equi-join on (protein, source, pos). A
fragment not found, or a missing source file, gives null values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirweave.functions.sequence import RESIDUES_ARND


def parent_sequences(profiles: DataFrame) -> DataFrame:
    """(protein, source, parent): residues concatenated in position order."""
    return profiles.groupBy("protein", "source").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("pos", "residue"))), lambda x: x["residue"]),
            "",
        ).alias("parent")
    )


def fragment_positions(fragments: DataFrame, profiles: DataFrame, sources: Sequence[str]) -> DataFrame:
    """(seq_id, j, pos, source) for every fragment position, with the chosen source.

    ``sources`` lists sources by preference; the first one the parent has is used.
    ``pos`` is null when the fragment is not found or no source exists.
    """
    parents = parent_sequences(profiles.filter(F.col("source").isin(*sources)))
    pref = F.create_map(*[x for i, s in enumerate(sources) for x in (F.lit(s), F.lit(i))])
    best = parents.withColumn("_rank", F.try_element_at(pref, F.col("source"))).groupBy("protein").agg(
        F.min_by(F.struct("source", "parent"), "_rank").alias("_p")
    ).select("protein", "_p.source", "_p.parent")
    frag = fragments.select("seq_id", F.col("name").alias("protein"), F.upper("sequence").alias("s"))
    located = frag.join(best, "protein", "left").withColumn(
        "start", F.when(F.col("parent").isNotNull(), F.instr(F.col("parent"), F.col("s")))
    )
    exploded = located.select(
        "seq_id", "protein", "source", "start",
        F.explode(F.sequence(F.lit(1), F.greatest(F.length("s"), F.lit(1)))).alias("j"),
        F.length("s").alias("_len"),
    ).filter(F.col("j") <= F.col("_len"))
    return exploded.withColumn(
        "pos", F.when(F.col("start") > 0, F.col("start") + F.col("j") - 1)
    ).drop("_len")


def _joined(fragments: DataFrame, profiles: DataFrame, sources: Sequence[str]) -> DataFrame:
    fp = fragment_positions(fragments, profiles, sources)
    prof = profiles.select("protein", "source", "pos", "state", "values")
    return fp.join(prof, ["protein", "source", "pos"], "left")


def _per_position(j: DataFrame, parts: list[tuple[str, Column]]) -> DataFrame:
    structs = [F.struct(F.lit(n).alias("n"), v.cast("double").alias("v")) for n, v in parts]
    return j.select("seq_id", "j", F.inline(F.array(*structs))).select(
        "seq_id", F.concat(F.col("j").cast("string"), F.col("n")).alias("feature"),
        F.col("v").alias("value"))


def pssm_encoding(fragments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Feature j.X: the parent's profile score in residue column X (ARND order)."""
    j = _joined(fragments, profiles, ["pssm"])
    return _per_position(j, [(f".{x}", F.get(F.col("values"), i)) for i, x in enumerate(RESIDUES_ARND)])


def _shares(j: DataFrame, names: Sequence[str], test) -> DataFrame:
    aggs = [F.avg(F.when(F.col("pos").isNotNull() & F.col("start").isNotNull(),
                         test(name).cast("double"))).alias(name) for name in names]
    per = j.groupBy("seq_id").agg(*aggs, F.max(F.col("start") > 0).alias("_found"))
    structs = [F.struct(F.lit(n).alias("feature"),
                        F.when(F.col("_found"), F.coalesce(F.col(f"`{n}`"), F.lit(0.0))).alias("value"))
               for n in names]
    return per.select("seq_id", F.inline(F.array(*structs)))


def ssec(fragments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Share of fragment positions predicted H, E and C (ss2 preferred over spXout)."""
    j = _joined(fragments, profiles, ["ss2", "spXout"])
    return _shares(j, ["H", "E", "C"], lambda s: F.col("state") == s)


# Secondary-structure bits of each state, in the order C, E, H.
SSEB_BITS = {"C": (1, 0, 0), "E": (0, 1, 0), "H": (0, 0, 1)}


def sseb(fragments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Feature j.b (b = 1..3): C = 100, E = 010, H = 001 of the predicted state."""
    j = _joined(fragments, profiles, ["ss2", "spXout"])
    parts = []
    for b in range(3):
        expr = F.lit(None).cast("double")
        for state, bits in SSEB_BITS.items():
            expr = F.when(F.col("state") == state, F.lit(float(bits[b]))).otherwise(expr)
        expr = F.when(F.col("state").isNotNull(), F.coalesce(expr, F.lit(0.0)))
        parts.append((f".{b + 1}", expr))
    return _per_position(j, parts)


def disorder(fragments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Feature j: the disorder score at the mapped parent position."""
    j = _joined(fragments, profiles, ["dis"])
    return j.select("seq_id", F.col("j").cast("string").alias("feature"),
                    F.get(F.col("values"), 0).alias("value"))


def disorder_content(fragments: DataFrame, profiles: DataFrame) -> DataFrame:
    """'disordered' = share of positions flagged D; 'ordered' = 1 minus it."""
    j = _joined(fragments, profiles, ["dis"])
    per = j.groupBy("seq_id").agg(
        F.avg(F.when(F.col("state").isNotNull(), (F.col("state") == "D").cast("double"))).alias("d"),
        F.max(F.col("start") > 0).alias("_found"),
    )
    d = F.when(F.col("_found"), F.col("d"))
    return per.select("seq_id", F.inline(F.array(
        F.struct(F.lit("disordered").alias("feature"), d.alias("value")),
        F.struct(F.lit("ordered").alias("feature"), (F.lit(1.0) - d).alias("value")),
    )))


def disorder_binary(fragments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Feature j.1, j.2: flag D gives 0, 1; any other flag 1, 0."""
    j = _joined(fragments, profiles, ["dis"])
    dis = F.col("state") == "D"
    known = F.col("state").isNotNull()
    return _per_position(j, [
        (".1", F.when(known, F.when(dis, 0.0).otherwise(1.0))),
        (".2", F.when(known, F.when(dis, 1.0).otherwise(0.0))),
    ])


def asa(fragments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Feature j: accessible surface area at the mapped parent position (spXout)."""
    j = _joined(fragments, profiles, ["spXout"])
    return j.select("seq_id", F.col("j").cast("string").alias("feature"),
                    F.get(F.col("values"), 2).alias("value"))


def torsion_angles(fragments: DataFrame, profiles: DataFrame) -> DataFrame:
    """Features j.phi and j.psi at the mapped parent position (spXout)."""
    j = _joined(fragments, profiles, ["spXout"])
    return _per_position(j, [(".phi", F.get(F.col("values"), 0)), (".psi", F.get(F.col("values"), 1))])
