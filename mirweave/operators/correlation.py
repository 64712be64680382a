"""Feature-pair Pearson correlation with pairwise-complete samples, and FDR control.

For a pair (a, b) only samples measuring both count. With masks m and values x (0
where missing) the pair statistics are sums over samples of m_a m_b, x_a m_b, m_a x_b,
x_a^2 m_b, m_a x_b^2 and x_a x_b: six Gram products of the sample-by-feature matrix.

They are computed as a blocked distributed matrix product. Features are numbered and cut
into few large blocks; samples are cut into chunks by hash. For every pair of blocks, a
sample becomes one row that holds its values in both, so it is copied as often as there are
blocks. One task per (block pair, sample chunk) reads its rows a few at a time, multiplies
them as dense matrices and keeps only the sums. Partial sums of the chunks are added by an
ordinary Spark aggregate. No sample is ever expanded into its feature pairs, and names are
put in the place of numbers at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from mirweave.functions.ordering import dense_index
from mirweave.functions.stats import normal_pvalue, pearson_pvalue
from mirweave.session import materialise, run_dir, ship_package

#: Features in a block: at least so many, and at most so many to bound a task's matrices.
MIN_BLOCK, MAX_BLOCK = 128, 2048
SAMPLES_PER_CHUNK = 20_000
#: Samples multiplied at once, and pairs sent on at once.
SAMPLES_AT_ONCE, PAIRS_AT_ONCE = 1000, 250_000
# Relative size below which a centred sum of squares counts as zero variance.
ZERO_VARIANCE = 1e-12

_TOTALS = ["n", "sa", "sb", "saa", "sbb", "sab"]


def dense(pos: pa.ListArray, x: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Values, 0 where missing, and mask of some samples in one block."""
    row = np.repeat(np.arange(len(pos)), np.diff(np.asarray(pos.offsets)))
    values, mask = np.zeros((len(pos), width)), np.zeros((len(pos), width))
    at = row, np.asarray(pos.flatten())
    values[at], mask[at] = np.asarray(x.flatten()), 1.0
    return values, mask


def _add_up(batches: Iterator[pa.RecordBatch], width: int, groups: Sequence[str], folds: int = 0) -> Iterator[pa.RecordBatch]:
    """Pair sums of one (group, block i, block j, chunk), whose rows are one sample each.

    With ``folds``, sums are kept for each fold of samples, and each fold gets those of all others.
    """
    sums, first = {}, None
    for batch in batches:
        for start in range(0, batch.num_rows, SAMPLES_AT_ONCE):
            part = batch.slice(start, SAMPLES_AT_ONCE)
            first = first or part.slice(0, 1)
            i, j = first.column("i")[0].as_py(), first.column("j")[0].as_py()
            xi, mi = dense(part.column("pos_i"), part.column("x_i"), width)
            xj, mj = (xi, mi) if i == j else dense(part.column("pos_j"), part.column("x_j"), width)
            fold = part.column("fold").to_numpy() if folds else np.zeros(len(part), int)
            for own in np.unique(fold):
                at = fold == own if folds else slice(None)
                a, ma, b, mb = xi[at], mi[at], xj[at], mj[at]
                totals = sums.setdefault(own, np.zeros((len(_TOTALS), width, width)))
                for total, left, right in zip(totals, (ma, a, ma, a * a, ma, a), (mb, mb, b, mb, b * b, b), strict=True):
                    total += left.T @ right
    for out in range(folds or 1):
        others = [totals for own, totals in sums.items() if not folds or own != out]
        if not others:
            continue
        count = sum(totals[0] for totals in others)
        a, b = np.nonzero(np.triu(count, 1) if i == j else count)
        for start in range(0, len(a), PAIRS_AT_ONCE):
            at = a[start:start + PAIRS_AT_ONCE], b[start:start + PAIRS_AT_ONCE]
            same = pa.array(np.zeros(len(at[0]), np.int32))
            found = [sum(totals[k][at] for totals in others) for k in range(len(_TOTALS))]
            yield pa.RecordBatch.from_arrays(
                [*(first.column(name).take(same) for name in groups), *([pa.array(np.full(len(same), out, np.int32))] if folds else []),
                 pa.array(at[0] + i * width, pa.int32()), pa.array(at[1] + j * width, pa.int32()),
                 pa.array(found[0].astype(np.int64)), *map(pa.array, found[1:])],
                names=[*groups, *(["fold"] if folds else []), "at_a", "at_b", *_TOTALS])


def block_size(features: int, cores: int, chunks: int = 1, most: int = MAX_BLOCK) -> int:
    """Features in a block, at most ``most``, so that every core gets a pair of blocks of one of the ``chunks``.

    There are no more blocks than that, as each one adds a copy of the values.
    """
    blocks = math.ceil(math.sqrt(2 * cores / chunks))
    return min(max(math.ceil(features / blocks), MIN_BLOCK), most)


def pair_sums(values: DataFrame, block: int | None = None, samples_per_chunk: int = SAMPLES_PER_CHUNK,
              groups: Sequence[str] = (), folds: int = 0) -> DataFrame:
    """(a, b, n, sa, sb, saa, sbb, sab) for every feature pair a < b sharing a sample.

    With ``groups``, columns of ``values`` that say to which group of samples a value belongs,
    every group has its own pairs. A sample may be in several groups.

    With ``folds``, ``values`` has a column fold, the same for all values of a sample. Every fold
    from 0 to ``folds`` - 1 gets the pairs of all samples outside it, which are sent only once.

    ``values`` has (sample_id, feature, value), one finite value per sample and
    feature. Values are centred on each feature's overall mean first; the Pearson
    statistics are shift invariant and centring keeps the sums well conditioned.
    ``block`` is the number of features in a block, by default that of ``block_size``.
    """
    spark = values.sparkSession
    ship_package(spark)
    keys = [*groups, "fold"] if folds else [*groups]
    values = materialise(values.select("sample_id", "feature", "value", *keys), run_dir(spark, "pair_sums"))
    feats = values.groupBy("feature").agg(F.avg("value").alias("_mu"))
    feats = materialise(dense_index(feats, ["feature"], name="_idx"), run_dir(spark, "pair_sums"))
    n_feats = feats.count()
    n_samples = values.select("sample_id").distinct().count()
    chunks = max(1, math.ceil(n_samples / samples_per_chunk))
    block = block or block_size(n_feats, spark.sparkContext.defaultParallelism, chunks, MAX_BLOCK // 2 if folds else MAX_BLOCK)
    n_blocks = max(1, math.ceil(n_feats / block))

    cell = F.struct((F.col("_idx") % block).cast("short").alias("pos"), (F.col("value") - F.col("_mu")).alias("x"))
    rows = values.join(feats, "feature") \
        .select("sample_id", *keys, F.floor(F.col("_idx") / block).alias("_block"), cell.alias("_cell")) \
        .groupBy("sample_id", *keys) \
        .agg(*(F.collect_list(F.when(F.col("_block") == i, F.col("_cell"))).alias(f"_{i}") for i in range(n_blocks))) \
        .select(*keys, F.pmod(F.xxhash64("sample_id"), F.lit(chunks)).alias("chunk"),
                *(F.col(f"_{i}")[name].alias(f"_{name}_{i}") for i in range(n_blocks) for name in ("pos", "x")))
    # A block that meets itself is sent once.
    meetings = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(f"_pos_{i}").alias("pos_i"), F.col(f"_x_{i}").alias("x_i"),
                         F.when(F.lit(i != j), F.col(f"_pos_{j}")).alias("pos_j"), F.when(F.lit(i != j), F.col(f"_x_{j}")).alias("x_j"))
                for i in range(n_blocks) for j in range(i, n_blocks)]
    sent = rows.select(*keys, "chunk", F.inline(F.array(*meetings))) \
        .filter((F.size("pos_i") > 0) & (F.col("pos_j").isNull() | (F.size("pos_j") > 0)))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _add_up(batches, block, groups, folds)

    schema = StructType([*(values.schema[name] for name in groups), *([StructField("fold", IntegerType())] if folds else []),
                         StructField("at_a", IntegerType()), StructField("at_b", IntegerType()), StructField("n", LongType()),
                         *(StructField(name, DoubleType()) for name in _TOTALS[1:])])
    found = sent.groupBy(*groups, "i", "j", "chunk").applyInArrow(sums, schema)
    if chunks > 1:
        found = found.groupBy(*keys, "at_a", "at_b").agg(*(F.sum(name).alias(name) for name in _TOTALS))
    # There are far fewer features than pairs of them.
    for side in ("a", "b"):
        names = feats.select(F.col("_idx").cast("int").alias(f"at_{side}"), F.col("feature").alias(f"_{side}"))
        found = found.join(F.broadcast(names), f"at_{side}")
    swap = F.col("_a") > F.col("_b")

    def ordered(one: str, other: str, name: str) -> Column:
        return F.when(swap, F.col(other)).otherwise(F.col(one)).alias(name)

    return found.select(*keys, ordered("_a", "_b", "a"), ordered("_b", "_a", "b"), "n", ordered("sa", "sb", "sa"),
                        ordered("sb", "sa", "sb"), ordered("saa", "sbb", "saa"), ordered("sbb", "saa", "sbb"), "sab")


def pearson_from_sums(sums: DataFrame) -> DataFrame:
    """(a, b, n, r, p) from pair sums, after the columns of their group.

    n < 2 gives r = 0, p = 1. Otherwise zero variance on either side gives null r and
    p; n = 2 gives p = 1; else p is the two-sided t-test p-value of r.
    """
    n = F.col("n").cast("double")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    flat_a = va <= F.lit(ZERO_VARIANCE) * n * F.col("saa")
    flat_b = vb <= F.lit(ZERO_VARIANCE) * n * F.col("sbb")
    r_raw = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb)))
    r = (F.when(F.col("n") < 2, F.lit(0.0))
         .when(flat_a | flat_b | (va <= 0) | (vb <= 0), F.lit(None).cast("double"))
         .otherwise(r_raw))
    groups = [name for name in sums.columns if name not in ("a", "b", *_TOTALS)]
    out = sums.select(*groups, "a", "b", F.col("n").cast("bigint").alias("n"), r.alias("r"))
    p = (F.when(F.col("n") < 2, F.lit(1.0))
         .when(F.col("r").isNull(), F.lit(None).cast("double"))
         .when(F.col("n") == 2, F.lit(1.0))
         .otherwise(pearson_pvalue(F.col("r"), F.col("n"))))
    return out.withColumn("p", p)


def pairwise_correlation(values: DataFrame, block: int | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """Pearson r and two-sided p for every feature pair a < b sharing a sample, group by group."""
    return pearson_from_sums(pair_sums(values, block, groups=groups))


def fdr_adjust(pairs: DataFrame, bucket_rows: int = 500_000) -> DataFrame:
    """Add q, the Benjamini-Hochberg adjusted p, to every pair; null p gives null q.

    Most pairs of a sparse study share p = 0 or p = 1, whose q is the same. The others are cut
    by p into ranges of about ``bucket_rows`` pairs and ranked inside their range. The driver
    gets one count and one minimum per range, from which each range knows what comes before
    and after it. No pair is joined with another table.
    """
    return _adjust(materialise(pairs, run_dir(pairs.sparkSession, "fdr_adjust")), bucket_rows)


def _adjust(pairs: DataFrame, bucket_rows: int = 500_000) -> DataFrame:
    """``fdr_adjust`` of pairs that lie in the work folder."""
    spark = pairs.sparkSession
    counts = pairs.agg(F.count("p"), F.count_if(F.col("p") <= 0), F.count_if((F.col("p") > 0) & (F.col("p") < 1))).first()
    tested, zeros, between = counts
    inside = pairs.filter("p > 0 and p < 1")
    ranges = max(8, between // bucket_rows)
    bounds = sorted(set(inside.approxQuantile("p", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    bound_list = F.array(*map(F.lit, bounds)).cast("array<double>")
    ranged = inside.withColumn("range", F.size(F.filter(bound_list, lambda bound: bound < F.col("p"))))
    before = {row["range"]: row["count"] for row in ranged.groupBy("range").count().collect()}
    smaller = [zeros + sum(n for i, n in before.items() if i < k) for k in range(len(bounds) + 1)]
    own = Window.partitionBy("range")
    rising = own.orderBy("p").rangeBetween(Window.unboundedPreceding, 0)
    falling = own.orderBy(F.desc("p")).rangeBetween(Window.unboundedPreceding, 0)
    rank = F.count("*").over(rising) + F.get(F.array(*map(F.lit, smaller)), F.col("range"))
    stepped = ranged.withColumn("step", F.lit(float(tested)) * F.col("p") / rank) \
        .withColumn("least", F.min("step").over(falling))
    stepped = materialise(stepped, run_dir(spark, "fdr_adjust"))
    lowest = {row["range"]: row["step"] for row in stepped.groupBy("range").agg(F.min("step").alias("step")).collect()}
    above = [min([1.0, *(v for i, v in lowest.items() if i > k)]) for k in range(len(bounds) + 1)]
    adjusted = stepped.select(*pairs.columns, F.least("least", F.get(F.array(*map(F.lit, above)), F.col("range"))).alias("q"))
    # p = 0 gives q = 0, and p = 1 comes last and gives q = 1.
    return adjusted.unionByName(pairs.filter("p is null or p <= 0 or p >= 1").withColumn("q", F.col("p")))


def fdr_adjust_each(pairs: DataFrame, group: str) -> DataFrame:
    """``fdr_adjust`` within every group of pairs, such as the folds or cohorts of a study."""
    pairs = materialise(pairs, run_dir(pairs.sparkSession, "fdr_adjust"))
    names = sorted(row[group] for row in pairs.select(group).distinct().collect())
    adjusted = [_adjust(pairs.filter(F.col(group) == name)) for name in names]
    return reduce(DataFrame.unionByName, adjusted, pairs.limit(0).withColumn("q", F.col("p")))


def correlation_change(values: DataFrame, samples: DataFrame) -> DataFrame:
    """Feature pairs whose correlation differs between AD and NC samples, cohort by cohort.

    ``values`` holds (sample_id, feature, value), ``samples`` (sample_id, cohort, label). A pair is
    compared if both groups have four samples or more with both features and neither is constant.
    z is the difference of Fisher's transforms over its standard error. Where a correlation is
    perfect, z, p and q are null. q is adjusted over the pairs of the cohort.
    """
    groups = samples.filter(F.col("label").isin("AD", "NC")).select("sample_id", "cohort", "label").distinct()
    found = pairwise_correlation(values.select("sample_id", "feature", "value").join(groups, "sample_id"),
                                 groups=["cohort", "label"]).filter("n >= 4 and r is not null")
    # One row per group, brought side by side by an aggregate.
    sides = [F.max(F.when(F.col("label") == label, F.col(x))).alias(f"{x}_{label.lower()}")
             for x in ("n", "r") for label in ("AD", "NC")]
    both = found.groupBy("cohort", "a", "b").agg(*sides).filter("n_ad is not null and n_nc is not null")
    error = F.sqrt(1 / (F.col("n_ad") - 3) + 1 / (F.col("n_nc") - 3))
    perfect = F.greatest(F.abs("r_ad"), F.abs("r_nc")) > 1 - 1e-9
    z = F.when(~perfect, (F.atanh("r_ad") - F.atanh("r_nc")) / error)
    return fdr_adjust_each(both.withColumn("z", z).withColumn("p", normal_pvalue(F.col("z"))), "cohort")


def deal_folds(samples: DataFrame, folds: int = 5) -> DataFrame:
    """(sample_id, label, fold): each label's samples, by id, get folds 0, 1, 2 and so on in turn.

    Samples are sorted into ranges, numbered inside them, and shifted by what earlier ranges hold.
    """
    spark = samples.sparkSession
    ranged = samples.select("sample_id", "label").distinct().repartitionByRange("label", "sample_id") \
        .withColumn("range", F.spark_partition_id())
    # Written, as the ranges could fall elsewhere if they were computed again.
    ranged = materialise(ranged, run_dir(spark, "sample_ranges"))
    sizes = ranged.groupBy("label", "range").count()
    earlier = F.sum("count").over(Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    before = sizes.select("label", "range", F.coalesce(earlier, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("label", "range").orderBy("sample_id")) - 1
    return ranged.withColumn("place", place).join(before, ["label", "range"]) \
        .select("sample_id", "label", ((F.col("before") + F.col("place")) % folds).cast("int").alias("fold"))


def fold_networks(values: DataFrame, dealt: DataFrame, folds: int = 5, alpha: float = 0.05) -> DataFrame:
    """For every fold, the significant correlations among the samples of the other folds.

    ``values`` holds (sample_id, feature, value), ``dealt`` (sample_id, fold). Returns
    (fold, a, b, n, r, q) with q, adjusted within the fold, at most ``alpha``.
    """
    # A sample that was dealt to several folds is a training sample of all of them.
    own = dealt.groupBy("sample_id").agg(F.when(F.min("fold") == F.max("fold"), F.min("fold")).otherwise(-1).cast("int").alias("fold"))
    pairs = pearson_from_sums(pair_sums(values.join(own, "sample_id"), folds=folds))
    return fdr_adjust_each(pairs, "fold").filter((F.col("q") <= alpha) & (F.col("r") != 0)) \
        .select("fold", "a", "b", "n", "r", "q")


def significant_edges(adjusted: DataFrame, alpha: float = 0.05, corrected: bool = True) -> DataFrame:
    """Pairs whose q (or p when not corrected) is at most ``alpha`` with r non-null and non-zero.

    The tested value is returned in column q.
    """
    tested = F.col("q") if corrected else F.col("p")
    keep = (tested <= F.lit(alpha)) & F.col("r").isNotNull() & (F.col("r") != 0)
    return adjusted.filter(keep).select("a", "b", "r", tested.alias("q"))


# DuckDB statement of the pairwise Pearson correlation over per-sample values in
# view ``sample_values(sample_id, feature, value)``; p is left to the test.
PAIR_CORRELATION_SQL = """
SELECT x.feature AS a, y.feature AS b, count(*) AS n,
       CASE WHEN count(*) < 2 THEN 0.0 ELSE corr(x.value, y.value) END AS r
FROM sample_values x JOIN sample_values y
  ON x.sample_id = y.sample_id AND x.feature < y.feature
GROUP BY ALL
"""
