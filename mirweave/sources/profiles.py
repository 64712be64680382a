"""Per-residue prediction files (profiles, secondary structure, disorder) as typed rows.

Each file is stored one text line per row. The data lines of each layout are found from
per-file line statistics (a small one-row-per-file aggregate), not from reading files in
order, so files of any size parse in parallel. Position is part of each data line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Header and footer line counts of each layout.
PSSM_HEAD, PSSM_FOOT = 3, 6
SS2_HEAD = 2
SPX_HEAD = 1


def read_residue_profiles(profile_lines: DataFrame) -> DataFrame:
    """(protein, source, pos, residue, state, values) per data line of every file.

    pssm: 20 scores (fields 2-21); ss2: 3 probabilities (fields 3-5), state field 2;
    spXout: [phi, psi, asa] from fields 3, 4, 10, state field 2; dis: [score] field 2,
    flag field 3, data after the last dashed line, excluding the final line.
    """
    df = profile_lines.select(
        "file_name",
        "line_no",
        F.regexp_extract("file_name", r"^(.*)\.[^.]*$", 1).alias("protein"),
        F.regexp_extract("file_name", r"\.([^.]*)$", 1).alias("source"),
        F.regexp_replace("line", r"^\s+|\s+$", "").alias("text"),
    )
    stats = df.groupBy("file_name").agg(
        F.min("line_no").alias("_first"),
        F.max("line_no").alias("_last"),
        F.max(F.when(F.col("text").rlike(r"^-+$"), F.col("line_no"))).alias("_dash"),
    )
    df = df.join(stats, "file_name")
    rank = F.col("line_no") - F.col("_first") + 1
    from_end = F.col("_last") - F.col("line_no") + 1
    src = F.col("source")
    is_data = (
        ((src == "pssm") & (rank > PSSM_HEAD) & (from_end > PSSM_FOOT))
        | ((src == "ss2") & (rank > SS2_HEAD))
        | ((src == "spXout") & (rank > SPX_HEAD))
        | ((src == "dis") & (F.col("line_no") > F.col("_dash")) & (from_end > 1))
    )
    data = df.filter(is_data & (F.length("text") > 0)).withColumn(
        "f", F.split("text", r"\s+")
    )

    def fld(i: int):
        return F.try_element_at(F.col("f"), F.lit(i + 1))

    def nums(idx: list[int]):
        return F.array(*[fld(i).try_cast("double") for i in idx])

    values = (
        F.when(src == "pssm", nums(list(range(2, 22))))
        .when(src == "ss2", nums([3, 4, 5]))
        .when(src == "spXout", nums([3, 4, 10]))
        .when(src == "dis", nums([2]))
    )
    state = (
        F.when(src.isin("ss2", "spXout"), fld(2))
        .when(src == "dis", fld(3))
        .otherwise(F.lit(None).cast("string"))
    )
    return data.select(
        "protein",
        "source",
        fld(0).try_cast("int").alias("pos"),
        fld(1).alias("residue"),
        state.alias("state"),
        values.alias("values"),
    )
