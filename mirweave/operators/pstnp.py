"""Position-specific trinucleotide propensity (single- and double-strand forms).

Fit: count training rows per (position, trinucleotide, class), a table bounded by
positions x 64 that is broadcast back. Apply: every sequence's trinucleotide at each
position looks up its counts; a training row removes itself from the counts and class
sizes (leave-one-out as totals minus self), so one aggregate and one join suffice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.functions.sequence import tokens


def pstnp(seqs: DataFrame, double_strand: bool = False) -> DataFrame:
    """Feature i (1..L-2): c1/n1 - c0/n0 of the trinucleotide at i; 0 if it has a gap."""
    s = F.col("s")
    if double_strand:
        s = F.translate(s, "TG", "AC")
    train = (F.col("role") == "training") & F.col("label").isNotNull()
    tok = seqs.select(
        "seq_id",
        F.coalesce(train, F.lit(False)).alias("is_train"),
        F.col("label"),
        F.posexplode(tokens(s, 3)).alias("_p", "token"),
    ).withColumn("i", F.col("_p") + 1).drop("_p")

    counts = tok.filter("is_train").groupBy("i", "token").agg(
        F.sum((F.col("label") == 1).cast("int")).alias("c1"),
        F.sum((F.col("label") == 0).cast("int")).alias("c0"),
    )
    sizes = seqs.filter(train).agg(
        F.sum((F.col("label") == 1).cast("int")).alias("n1"),
        F.sum((F.col("label") == 0).cast("int")).alias("n0"),
    ).collect()[0]
    n1, n0 = int(sizes["n1"] or 0), int(sizes["n0"] or 0)

    j = tok.join(F.broadcast(counts), ["i", "token"], "left")
    self1 = (F.col("is_train") & (F.col("label") == 1)).cast("int")
    self0 = (F.col("is_train") & (F.col("label") == 0)).cast("int")
    share1 = F.coalesce(F.try_divide(F.coalesce("c1", F.lit(0)) - self1, F.lit(n1) - self1), F.lit(0.0))
    share0 = F.coalesce(F.try_divide(F.coalesce("c0", F.lit(0)) - self0, F.lit(n0) - self0), F.lit(0.0))
    value = F.when(F.col("token").contains("-"), F.lit(0.0)).otherwise(
        share1.cast("double") - share0.cast("double"))
    return j.select("seq_id", F.col("i").cast("string").alias("feature"), value.alias("value"))
