"""Scalable replacements for windows over a whole table or over a few huge groups.

A window with no partition key (or only a low-cardinality key such as a class label)
runs in one task. These helpers split such a group into many buckets, number rows
inside each bucket with an ordinary partitioned window, and add per-bucket offsets that
come from a small table of bucket totals (one row per bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_index(
    df: DataFrame,
    order_cols: Sequence[str],
    partition_cols: Sequence[str] = (),
    buckets: int = 64,
    name: str = "idx",
) -> DataFrame:
    """Add a dense 0-based ``name`` within each partition group.

    Rows are spread over ``buckets`` hash buckets of ``order_cols``; the numbering is
    deterministic (it depends only on the values), dense, and never needs one task to
    see a whole group. It is a stable enumeration, not a sort order across buckets.
    ``order_cols`` must identify rows uniquely within a group for the ids to be stable.
    """
    part = list(partition_cols)
    keyed = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*[F.col(c) for c in order_cols]), F.lit(buckets))
    )
    w = Window.partitionBy(*part, "_bucket").orderBy(*[F.col(c) for c in order_cols])
    numbered = keyed.withColumn("_local", F.row_number().over(w) - 1)
    totals = keyed.groupBy(*part, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    wo = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_n").over(wo), F.lit(0)))
    # The offset table has one row per (group, bucket); adaptive execution broadcasts
    # it when it is measured small and shuffles it otherwise.
    return (
        numbered.join(offsets.drop("_n"), [*part, "_bucket"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
        .drop("_bucket", "_local", "_offset")
    )


def value_buckets(df: DataFrame, col: str, buckets: int = 64, rel_error: float = 0.001):
    """Equi-depth bucket bounds of ``col`` from Spark's approximate quantiles.

    Returns a column expression giving each row's bucket number (0-based), so that
    bucket order follows value order.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(v for v in df.approxQuantile(col, probs, rel_error) if v is not None))
    expr = F.lit(0)
    for i, b in enumerate(bounds):
        expr = F.when(F.col(col) > F.lit(b), F.lit(i + 1)).otherwise(expr)
    return expr


def running_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    descending: bool = False,
    buckets: int = 64,
) -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over rows of the group up to and including
    this row in ``order_col`` order (rows should be unique in order_col per group).

    Rows are cut into value-range buckets of ``order_col`` (approximate quantiles over
    the whole column), summed inside (group, bucket) by an ordinary window, and each
    bucket adds the totals of the buckets before it from a table of one row per
    (group, bucket). A group with most of the rows is still spread over many tasks.
    """
    part = list(partition_cols)
    keyed = df.withColumn("_rb", value_buckets(df, order_col, buckets))
    if descending:
        keyed = keyed.withColumn("_rb", F.lit(buckets) - F.col("_rb"))
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = Window.partitionBy(*part, "_rb").orderBy(order).rowsBetween(
        Window.unboundedPreceding, 0)
    for c in sum_cols:
        keyed = keyed.withColumn(f"_in_{c}", F.sum(c).over(w_in))
    totals = keyed.groupBy(*part, "_rb").agg(*[F.sum(c).alias(f"_t_{c}") for c in sum_cols])
    w_prev = Window.partitionBy(*part).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, "_rb", *[
        F.coalesce(F.sum(f"_t_{c}").over(w_prev), F.lit(0)).alias(f"_o_{c}") for c in sum_cols])
    out = keyed.join(offsets, [*part, "_rb"])
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.col(f"_in_{c}"))
    return out.drop("_rb", *[f"_in_{c}" for c in sum_cols], *[f"_o_{c}" for c in sum_cols])


def running_min(
    df: DataFrame, order_col: str, value_col: str, descending: bool = False, buckets: int = 64
) -> DataFrame:
    """Add ``min_<value_col>``: the minimum of value_col over all rows up to and
    including this one in ``order_col`` order, over the whole table.

    Same bucketing as ``running_sums``: a window inside each value-range bucket plus the
    minimum of the earlier buckets from a table of one row per bucket.
    """
    keyed = df.withColumn("_rb", value_buckets(df, order_col, buckets))
    if descending:
        keyed = keyed.withColumn("_rb", F.lit(buckets) - F.col("_rb"))
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    w_in = Window.partitionBy("_rb").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    keyed = keyed.withColumn("_in", F.min(value_col).over(w_in))
    totals = keyed.groupBy("_rb").agg(F.min(value_col).alias("_t"))
    w_prev = Window.orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_rb", F.min("_t").over(w_prev).alias("_o"))
    out = keyed.join(offsets, "_rb")
    return out.withColumn(f"min_{value_col}", F.least(F.col("_in"), F.coalesce(F.col("_o"), F.col("_in")))) \
        .drop("_rb", "_in", "_o")


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_col: str, k: int,
                    buckets: int = 16) -> DataFrame:
    """Rows with the k smallest ``order_col`` values of each group (ties by row order).

    Two stages: the k smallest inside (group, hash bucket), then the k smallest of
    those per group. The second stage sees at most k x buckets rows per group, so a
    group with most of the rows is cut down in parallel first.
    """
    part = list(group_cols)
    keyed = df.withColumn("_kb", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets)))
    w1 = Window.partitionBy(*part, "_kb").orderBy(order_col)
    first = keyed.withColumn("_r", F.row_number().over(w1)).filter(F.col("_r") <= k).drop("_r", "_kb")
    w2 = Window.partitionBy(*part).orderBy(order_col)
    return first.withColumn("_r", F.row_number().over(w2)).filter(F.col("_r") <= k).drop("_r")
