"""Connected components of an undirected edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.session import materialise, run_dir


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, comp): the smallest id reachable from each node over the edges (u, v).

    Every round gives a node the smallest label among its neighbours and then the label
    of its own label, so a chain of n nodes settles in about log2(n) rounds. Rounds run
    until no label changes. A node without edges is its own component; edges whose ends
    are missing from ``nodes`` or null are ignored.
    """
    # Written and read back, so that a round's plan does not carry what earlier rounds implied.
    def stored(df: DataFrame) -> DataFrame:
        return materialise(df, run_dir(df.sparkSession, "components"))

    both = edges.filter(F.col("u") != F.col("v")).select("u", "v")
    both = stored(both.unionByName(both.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct())
    everyone = nodes.select("id").distinct()
    linked = everyone.join(both.select(F.col("u").alias("id")).distinct(), "id", "left_semi")
    labels = stored(linked.select("id", F.col("id").alias("comp")))
    changed = labels.limit(1).count()
    while changed:
        offers = both.join(labels.select(F.col("id").alias("u"), "comp"), "u") \
            .groupBy(F.col("v").alias("id")).agg(F.min("comp").alias("offer"))
        hooked = stored(labels.join(offers, "id", "left").select(
            "id", F.least("comp", "offer").alias("comp"), F.col("comp").alias("old")))
        above = hooked.select(F.col("id").alias("comp"), F.col("comp").alias("next"))
        labels = stored(hooked.join(above, "comp").select("id", F.col("next").alias("comp"), "old"))
        changed = labels.filter(F.col("comp") != F.col("old")).limit(1).count()
    return everyone.join(labels.select("id", "comp"), "id", "left").select(
        "id", F.coalesce("comp", "id").alias("comp"))
