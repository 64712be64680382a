"""Mix text sources to target weights by Sainte-Lague apportionment.

The mix is cut into blocks of equal token counts, and the blocks are seats: each goes to the
source with the highest quotient weight / (2 x seats + 1). The same rule then deals a
source's blocks to its shards, groups of documents of bounded size. In a shard, documents
stand in a seeded random order, and its quota of blocks is taken from the front, starting
again at the end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirweave.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"


def apportion(groups: DataFrame, seats: str, weight: str, by: Sequence[str] = ()) -> DataFrame:
    """Add ``quota``: the integer share of each row in the ``seats`` of its ``by`` group.

    Most seats follow from a divisor that is a little too large, which never gives out too
    many. At most one seat per row is left, and these go to the highest quotients. Equal
    quotients go to the row that comes first by all its columns. Rows with weight 0 get none.
    """
    whole = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    rows, total = F.count("*").over(whole), F.sum(weight).over(whole)
    share = F.when(total > 0, F.col(weight) / total).otherwise(0.0)
    names = groups.columns
    based = groups.withColumn("_rows", rows).withColumn("_share", share) \
        .withColumn("_sure", F.greatest(F.lit(0), F.round(
            F.col("_share") * F.greatest(F.lit(0), F.col(seats) - F.col("_rows") / 2)) - 1).cast("long"))
    left = F.col(seats) - F.sum("_sure").over(whole)
    # A row can win no more of the seats that are left than its share of them, and a few.
    tries = F.ceil(F.col("_share") * 2 * F.col("_rows")) + 3
    bids = based.withColumn("_left", left).filter("_share > 0") \
        .withColumn("_next", F.explode(F.sequence(F.lit(0), tries.cast("int")))) \
        .withColumn("_quotient", F.col("_share") / (2 * (F.col("_sure") + F.col("_next")) + 1))
    order = Window.partitionBy(*(by or [F.lit(0)])).orderBy(F.desc("_quotient"), *names, "_next")
    won = bids.withColumn("_rank", F.row_number().over(order)).groupBy(*names, "_sure").agg(
        F.count_if(F.col("_rank") <= F.col("_left")).alias("_won"))
    return won.select(*names, (F.col("_sure") + F.col("_won")).alias("quota"))


def capped_targets(sources: DataFrame, size: str, weight: str, most: float) -> DataFrame:
    """Add ``target``: the whole size shared by weight, at most ``most`` x a source's own size.

    What sources cannot take is shared among the others by weight. In order of cap / weight,
    the sources at their cap come first, so one pass over the sorted sources finds them.
    """
    order = Window.partitionBy(F.lit(0)).orderBy("_level").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    cap = F.col(size) * most
    rate = (F.sum(size).over(whole) - F.coalesce(F.sum("_cap").over(order), F.lit(0.0))) \
        / (F.sum(weight).over(whole) - F.coalesce(F.sum(weight).over(order), F.lit(0.0)))
    leveled = sources.withColumn("_cap", cap).withColumn("_level", F.col("_cap") / F.col(weight)) \
        .withColumn("_rate", rate)
    # The first source below its cap sets the rate for itself and all after it; their own are lower.
    common = F.max(F.when(F.col("_level") >= F.col("_rate"), F.col("_rate"))).over(whole)
    return leveled.withColumn("_common", common) \
        .withColumn("target", F.least("_cap", F.coalesce(F.col("_common") * F.col(weight), F.col("_cap")))) \
        .drop("_cap", "_level", "_rate", "_common")


def cycle_weights(weights: Sequence[float]) -> Column:
    """Weight of the source at ``position`` (from 0): the given weights, over and over."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (F.col("position") % len(weights) + 1).cast("int"))


def mix_sources(documents: DataFrame, weight: Column | None = None, key: str = "doc_id",
                source: str = "source", text: str = "text", most: float = 3.0,
                block_tokens: int = 16, shard_documents: int = 4000, seed: int = 11) -> DataFrame:
    """(key, source, size, source_size, target, taken) of every document.

    ``size`` counts the words of the text and is 0 for a null text. ``weight`` is an
    expression over ``source`` and ``position``, the source's place by code point with null
    last; without it, all sources weigh the same. The targets add up to the size of all
    documents, but no source gets more than ``most`` times its own size. ``taken`` says how
    many words of the document the mix holds, repeats counted: never more than ``most`` x its
    size, rounded up to whole passes. Equal input gives equal output in every run.
    """
    weight = F.lit(1.0) if weight is None else weight
    sized = checkpointed(documents.select(
        F.col(key).alias("id"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("position", F.row_number().over(by_name) - 1).withColumn("weight", weight)
    sources = capped_targets(sources, "source_size", "weight", most)
    all_sources = Window.partitionBy(F.lit(0))
    seats = F.round(F.sum("target").over(all_sources) / block_tokens).cast("long")
    sources = checkpointed(apportion(
        sources.withColumn("seats", seats).withColumn("shards", F.ceil(F.col("documents") / shard_documents)),
        "seats", "target").withColumnRenamed("quota", "blocks"))
    known = sources.select(F.col("source").alias("name"), "shards", "blocks", "source_size", "target")
    placed = sized.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name") \
        .withColumn("draw", F.xxhash64(F.lit(seed), "id")) \
        .withColumn("shard", F.pmod(F.col("draw"), F.col("shards")))
    shards = placed.groupBy("source", "shard").agg(
        F.first("blocks").alias("blocks"), F.sum("size").alias("shard_size"))
    quotas = apportion(shards, "blocks", "shard_size", ["source"]).select(
        F.col("source").alias("s"), F.col("shard").alias("k"), "shard_size",
        F.least(F.col("quota") * block_tokens, (F.col("shard_size") * most).cast("long")).alias("tokens"))
    before = Window.partitionBy("source", "shard").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("size").over(before), F.lit(0))
    passes = F.expr("tokens div shard_size")
    rest = F.col("tokens") - passes * F.col("shard_size")
    last = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return placed.withColumn("start", start) \
        .join(quotas, F.col("source").eqNullSafe(F.col("s")) & (F.col("shard") == F.col("k")), "left") \
        .select(F.col("id").alias(key), F.col("source").alias(source), "size", "source_size", "target",
                F.coalesce(passes * F.col("size") + last, F.lit(0)).cast("long").alias("taken"))
