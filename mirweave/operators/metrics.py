"""Evaluation aggregates over stored cross-validated class probabilities.

Input rows are (study, model, descriptor, fold, seq_id, label, probs). A *group* is one
(study, model, descriptor, fold). Everything here is a grouped aggregate that Spark
combines map-side, so a group of any size is summed in parallel before the shuffle.
Curves are built from per-(group, score) counts: each distinct score becomes one point,
its running totals come from ``running_sums`` (value-range buckets, never one task per
group), and trapezoid areas use each point's own counts to recover the previous point,
so no lag over a whole group is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from mirweave.functions.ordering import running_sums
from mirweave.functions.stats import student_t_quantile

GROUP = ["study", "model", "descriptor", "fold"]
MODEL = ["study", "model", "descriptor"]
CUTOFF = 0.5
GRID_POINTS = 100


def argmax_class(probs: Column) -> Column:
    """0-based position of the largest probability; the first one wins ties."""
    return (F.array_position(probs, F.array_max(probs)) - 1).cast("int")


def binary_rows(scores: DataFrame) -> DataFrame:
    """Rows of binary studies with ``score`` = probability of class 1."""
    return scores.filter(F.size("probs") == 2).withColumn("score", F.get(F.col("probs"), 1))


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


# --- class counts -------------------------------------------------------------------

def confusion_matrix(scores: DataFrame) -> DataFrame:
    """(group, true_class, predicted, n) over the full K x K grid of each group."""
    counts = scores.groupBy(*GROUP, F.col("label").alias("true_class"),
                            argmax_class(F.col("probs")).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    classes = scores.groupBy(*GROUP).agg(F.max(F.size("probs")).alias("_k"))
    grid = classes.select(
        *GROUP, F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("true_class"), "_k"
    ).select(*GROUP, "true_class",
             F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("predicted"))
    return grid.join(counts, [*GROUP, "true_class", "predicted"], "left").select(
        *GROUP, F.col("true_class").cast("int"), F.col("predicted").cast("int"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def classification_report(scores: DataFrame) -> DataFrame:
    """Per group and class: precision, recall, f1, support; plus accuracy, macro and
    weighted averages. An undefined ratio is 0."""
    cm = confusion_matrix(scores)
    per_class = cm.groupBy(*GROUP, F.col("true_class").alias("c")).agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("true_class") == F.col("predicted"), F.col("n"))).alias("tp"))
    predicted = cm.groupBy(*GROUP, F.col("predicted").alias("c")).agg(F.sum("n").alias("pred_n"))
    cls = per_class.join(predicted, [*GROUP, "c"])
    p = F.coalesce(_ratio(F.col("tp"), F.col("pred_n")), F.lit(0.0))
    r = F.coalesce(_ratio(F.col("tp"), F.col("support")), F.lit(0.0))
    cls = cls.select(*GROUP, "c", "support", "tp", p.alias("precision"), r.alias("recall"))
    cls = cls.withColumn("f1", F.coalesce(
        _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        F.lit(0.0)))
    totals = cls.groupBy(*GROUP).agg(
        F.sum("support").alias("N"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support"))).alias("wp"),
        (F.sum(F.col("recall") * F.col("support"))).alias("wr"),
        (F.sum(F.col("f1") * F.col("support"))).alias("wf"))
    acc = F.coalesce(_ratio(F.col("correct"), F.col("N")), F.lit(0.0))

    def w(c):
        return F.coalesce(_ratio(F.col(c), F.col("N")), F.lit(0.0))

    extra = totals.select(*GROUP, "N", F.inline(F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1")),
        F.struct(F.lit("weighted avg").alias("class"), w("wp").alias("precision"),
                 w("wr").alias("recall"), w("wf").alias("f1")),
    ))).select(*GROUP, "class", "precision", "recall", "f1", F.col("N").alias("support"))
    rows = cls.select(*GROUP, F.col("c").cast("string").alias("class"), "precision", "recall",
                      "f1", "support")
    return rows.unionByName(extra).select(
        *GROUP, "class", *[F.col(c).cast("double").alias(c) for c in ("precision", "recall", "f1")],
        F.col("support").cast("bigint"))


def binary_counts(scores: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """tp, fn, tn, fp per group of binary studies; a score equal to the cutoff is positive."""
    b = binary_rows(scores)
    pos_pred = F.col("score") >= F.lit(cutoff)
    pos = F.col("label") == 1

    def cnt(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    return b.groupBy(*GROUP).agg(
        cnt(pos & pos_pred).alias("tp"), cnt(pos & ~pos_pred).alias("fn"),
        cnt(~pos & ~pos_pred).alias("tn"), cnt(~pos & pos_pred).alias("fp"))


def mcc(tp: Column, tn: Column, fp: Column, fn: Column) -> Column:
    """Matthews correlation; null when the root is 0."""
    def d(c):
        return c.cast("double")

    root = F.sqrt((d(tp) + d(fp)) * (d(tp) + d(fn)) * (d(tn) + d(fp)) * (d(tn) + d(fn)))
    return F.try_divide(d(tp) * d(tn) - d(fp) * d(fn), F.nullif(root, F.lit(0.0)))


def binary_metrics(scores: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Sensitivity, specificity, accuracy, MCC, precision and F1 per binary group."""
    c = binary_counts(scores, cutoff)
    tp, fn, tn, fp = (F.col(x) for x in ("tp", "fn", "tn", "fp"))
    out = c.select(
        *GROUP, "tp", "fn", "tn", "fp",
        _ratio(tp, tp + fn).alias("sn"), _ratio(tn, tn + fp).alias("sp"),
        _ratio(tp + tn, tp + tn + fp + fn).alias("acc"), mcc(tp, tn, fp, fn).alias("mcc"),
        _ratio(tp, tp + fp).alias("precision"))
    return out.withColumn("f1", F.try_divide(2 * F.col("precision") * F.col("sn"),
                                             F.nullif(F.col("precision") + F.col("sn"), F.lit(0.0))))


def one_vs_rest_accuracy(scores: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Per group and class c: share of rows where (probs[c] >= cutoff) == (label == c)."""
    ex = scores.select(*GROUP, "label", F.posexplode("probs").alias("class", "p"))
    hit = (F.col("p") >= F.lit(cutoff)) == (F.col("label") == F.col("class"))
    return ex.groupBy(*GROUP, F.col("class").cast("int").alias("class")).agg(
        F.avg(hit.cast("double")).alias("accuracy"))


def fold_accuracy(scores: DataFrame) -> DataFrame:
    """Share of rows whose most probable class equals the label, per group."""
    hit = (argmax_class(F.col("probs")) == F.col("label")).cast("double")
    return scores.groupBy(*GROUP).agg(F.avg(hit).alias("accuracy"))


def argmax_accuracy(scores: DataFrame) -> DataFrame:
    """Unweighted mean over folds of the argmax accuracy, per model."""
    return fold_accuracy(scores).groupBy(*MODEL).agg(
        F.count(F.lit(1)).cast("int").alias("folds"), F.avg("accuracy").alias("mean_accuracy"))


def descriptor_leaderboard(scores: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Fold-averaged accuracy and MCC per (study, model, descriptor), ranked per study.

    Binary rows predict 1 when probs[1] >= cutoff; others take the argmax. MCC only
    exists for binary rows. Ties in mean accuracy share the lowest rank.
    """
    binary = F.size("probs") == 2
    pred = F.when(binary, (F.get(F.col("probs"), 1) >= F.lit(cutoff)).cast("int")).otherwise(
        argmax_class(F.col("probs")))
    pos, pp = F.col("label") == 1, pred == 1

    def cnt(cond):
        return F.count(F.when(binary & cond, F.lit(1)))

    per_fold = scores.groupBy(*GROUP).agg(
        F.avg((pred == F.col("label")).cast("double")).alias("accuracy"),
        cnt(pos & pp).alias("tp"), cnt(~pos & ~pp).alias("tn"),
        cnt(~pos & pp).alias("fp"), cnt(pos & ~pp).alias("fn"),
        F.min(binary).alias("is_binary"))
    per_fold = per_fold.withColumn("mcc", F.when(F.col("is_binary"), mcc(
        F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn"))))
    board = per_fold.groupBy(*MODEL).agg(
        F.count(F.lit(1)).cast("int").alias("folds"),
        F.avg("accuracy").alias("mean_accuracy"), F.avg("mcc").alias("mean_mcc"))
    w = Window.partitionBy("study").orderBy(F.col("mean_accuracy").desc())
    return board.withColumn("rank", F.rank().over(w).cast("int"))


# --- curves -------------------------------------------------------------------------

def _score_points(scores: DataFrame) -> DataFrame:
    """One row per (group, distinct score) with running positive/negative totals at
    score >= that threshold, plus group totals."""
    b = binary_rows(scores)
    per_score = b.groupBy(*GROUP, "score").agg(
        F.count(F.when(F.col("label") == 1, F.lit(1))).alias("pos"),
        F.count(F.when(F.col("label") != 1, F.lit(1))).alias("neg"))
    cum = running_sums(per_score, GROUP, "score", ["pos", "neg"], descending=True)
    totals = per_score.groupBy(*GROUP).agg(F.sum("pos").alias("P"), F.sum("neg").alias("Nn"))
    return cum.join(totals, GROUP)


def _roc_points(scores: DataFrame) -> DataFrame:
    """(group, threshold, fpr, tpr, prev_fpr, prev_tpr, _step, P, Nn) per distinct score."""
    pts = _score_points(scores)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    tpr, fpr = _ratio(tp, F.col("P")), _ratio(fp, F.col("Nn"))
    prev_tpr = _ratio(tp - F.col("pos"), F.col("P"))
    prev_fpr = _ratio(fp - F.col("neg"), F.col("Nn"))
    return pts.select(*GROUP, F.col("score").alias("threshold"), fpr.alias("fpr"),
                      tpr.alias("tpr"), prev_fpr.alias("prev_fpr"), prev_tpr.alias("prev_tpr"),
                      ((fpr - prev_fpr) * (tpr + prev_tpr) / 2).alias("_step"), "P", "Nn")


def _area(pts: DataFrame) -> DataFrame:
    """Sum of trapezoid steps per group; null when any step is undefined."""
    return pts.groupBy(*GROUP).agg(
        F.when(F.count(F.when(F.col("_step").isNull(), 1)) == 0, F.sum("_step")).alias("auc"))


def roc_curve(scores: DataFrame) -> DataFrame:
    """ROC points per binary group, one per distinct score (descending) plus (0, 0).

    fpr, tpr use ``score >= threshold``; rates are null when the group lacks a class.
    The trapezoid step of a point uses its own counts to find the previous point.
    """
    pts = _roc_points(scores)
    anchors = pts.groupBy(*GROUP).agg(F.max("P").alias("P"), F.max("Nn").alias("Nn")).select(
        *GROUP, F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("Nn") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"))
    rows = pts.select(*GROUP, "threshold", "fpr", "tpr").unionByName(anchors)
    return rows.join(_area(pts), GROUP)


def _pr_points(scores: DataFrame) -> DataFrame:
    """(group, threshold, recall, precision, prev_recall, prev_precision, _step)."""
    pts = _score_points(scores)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    recall = _ratio(tp, F.col("P"))
    precision = _ratio(tp, tp + fp)
    ptp, pfp = tp - F.col("pos"), fp - F.col("neg")
    prev_recall = _ratio(ptp, F.col("P"))
    prev_precision = F.when(ptp + pfp == 0, F.lit(1.0)).otherwise(_ratio(ptp, ptp + pfp))
    return pts.select(*GROUP, F.col("score").alias("threshold"), recall.alias("recall"),
                      precision.alias("precision"), prev_recall.alias("prev_recall"),
                      prev_precision.alias("prev_precision"),
                      ((recall - prev_recall) * (precision + prev_precision) / 2).alias("_step"))


def pr_curve(scores: DataFrame) -> DataFrame:
    """Precision-recall points per binary group plus an anchor (recall 0, precision 1).

    auc is the trapezoid area over recall through the points in threshold order,
    anchor first; the point before the first threshold is the anchor.
    """
    pts = _pr_points(scores)
    anchors = pts.select(*GROUP).distinct().select(
        *GROUP, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("recall"),
        F.lit(1.0).alias("precision"))
    rows = pts.select(*GROUP, "threshold", "recall", "precision").unionByName(anchors)
    return rows.join(_area(pts), GROUP)


def _interpolate_on_grid(seg: DataFrame, points: int = GRID_POINTS, highest: bool = True) -> DataFrame:
    """Linear interpolation of y(x) at ``points`` evenly spaced x in [0, 1], per group.

    ``seg`` holds curve segments (x0, y0) to (x1, y1). Each segment emits the grid
    points it covers; where segments share a grid point the highest or the lowest value is
    kept (the top or the foot of a vertical step). Rows are bounded by grid points per segment, so nothing
    gathers a whole curve into one task.
    """
    seg = seg.filter(F.col("x0").isNotNull() & F.col("x1").isNotNull()
                     & F.col("y0").isNotNull() & F.col("y1").isNotNull())
    lo = F.least("x0", "x1")
    hi = F.greatest("x0", "x1")
    k_lo = F.ceil(lo * (points - 1) - F.lit(1e-12)).cast("int")
    k_hi = F.floor(hi * (points - 1) + F.lit(1e-12)).cast("int")
    ex = seg.filter(k_hi >= k_lo).select(
        *GROUP, "x0", "x1", "y0", "y1", F.explode(F.sequence(k_lo, k_hi)).alias("k"))
    g = F.col("k") / F.lit(points - 1)
    val = F.when(F.col("x1") == F.col("x0"), F.greatest("y0", "y1") if highest else F.least("y0", "y1")).otherwise(
        F.col("y0") + (F.col("y1") - F.col("y0")) * (g - F.col("x0")) / (F.col("x1") - F.col("x0")))
    return ex.groupBy(*GROUP, "k").agg((F.max(val) if highest else F.min(val)).alias("y"))


def _mean_curve(grid: DataFrame, xname: str, yname: str, fold_auc: DataFrame,
                points: int = GRID_POINTS) -> DataFrame:
    stats = grid.groupBy(*MODEL, "k").agg(
        F.avg("y").alias(f"mean_{yname}"), F.stddev_pop("y").alias(f"sd_{yname}"),
        F.count(F.lit(1)).cast("int").alias("folds"))
    mean, sd = F.col(f"mean_{yname}"), F.col(f"sd_{yname}")
    stats = stats.select(
        *MODEL, F.col("k").cast("int").alias("point"),
        (F.col("k") / F.lit(points - 1)).alias(xname), "folds", mean, sd,
        F.greatest(mean - sd, F.lit(0.0)).alias(f"{yname}_lower"),
        F.least(mean + sd, F.lit(1.0)).alias(f"{yname}_upper"))
    # Trapezoid area of the mean curve: each grid point adds the step to its left.
    step = F.when(F.col("point") > 0, F.lit(1.0 / (points - 1)) * (mean + F.col("_prev")) / 2)
    w = Window.partitionBy(*MODEL).orderBy("point")
    area = stats.withColumn("_prev", F.lag(mean).over(w)).groupBy(*MODEL).agg(
        F.sum(step).alias("mean_auc"))
    aucs = fold_auc.groupBy(*MODEL).agg(F.stddev_pop("auc").alias("auc_sd"),
                                        F.avg("auc").alias("fold_auc_mean"))
    return stats.join(area, MODEL).join(aucs, MODEL, "left")


def mean_roc(scores: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Mean ROC over folds on an evenly spaced false-positive grid.

    Per fold the ROC is interpolated on the grid (tpr at fpr 0 forced to 0, as the
    curve starts at the origin); per grid point the mean and population sd over folds
    give the curve and a band clipped to [0, 1]; mean_auc is the trapezoid area of the
    mean curve and auc_sd the spread of the fold areas.
    """
    pts = _roc_points(scores)
    seg = pts.select(*GROUP, F.col("prev_fpr").alias("x0"), F.col("prev_tpr").alias("y0"),
                     F.col("fpr").alias("x1"), F.col("tpr").alias("y1"))
    grid = _interpolate_on_grid(seg, points)
    grid = grid.withColumn("y", F.when(F.col("k") == 0, F.lit(0.0)).otherwise(F.col("y")))
    fold_auc = _area(pts)
    return _mean_curve(grid, "fpr", "tpr", fold_auc, points)


def mean_pr(scores: DataFrame, points: int = GRID_POINTS) -> DataFrame:
    """Mean precision-recall curve over folds on an evenly spaced recall grid.

    Where thresholds share a recall, the lowest one, with the lowest precision, counts.
    """
    pts = _pr_points(scores)
    seg = pts.select(*GROUP, F.col("prev_recall").alias("x0"), F.col("prev_precision").alias("y0"),
                     F.col("recall").alias("x1"), F.col("precision").alias("y1"))
    grid = _interpolate_on_grid(seg, points, highest=False)
    fold_auc = _area(pts)
    return _mean_curve(grid, "recall", "precision", fold_auc, points)


def best_model(scores: DataFrame) -> DataFrame:
    """The best (model, descriptor) of each study.

    Binary studies compare the area under the mean ROC; multi-class studies compare
    the per-class one-vs-rest accuracy, averaged over folds and summed over classes.
    Ties go to the smaller model then descriptor name.
    """
    roc = mean_roc(scores).select(*MODEL, F.col("mean_auc").alias("score")).distinct() \
        .withColumn("criterion", F.lit("mean_roc_auc"))
    multi = scores.filter(F.size("probs") > 2)
    ovr = one_vs_rest_accuracy(multi).groupBy(*MODEL, "class").agg(
        F.avg("accuracy").alias("a")).groupBy(*MODEL).agg(F.sum("a").alias("score")) \
        .withColumn("criterion", F.lit("summed_class_accuracy"))
    cand = roc.unionByName(ovr)
    w = Window.partitionBy("study").orderBy(F.col("score").desc_nulls_last(), "model", "descriptor")
    return cand.withColumn("_r", F.row_number().over(w)).filter("_r = 1").select(
        "study", "model", "descriptor", "criterion", "score")


@F.pandas_udf(DoubleType())
def _t975(df: pd.Series) -> pd.Series:
    values = {d: student_t_quantile(0.975, float(d)) for d in df.dropna().unique() if d > 0}
    return df.map(lambda d: values.get(d, np.nan)).astype(float)


def class_fold_summary(report: DataFrame) -> DataFrame:
    """Mean, sample sd and 95% t-interval over folds of each per-class report metric."""
    from mirweave.session import ship_package

    ship_package(report.sparkSession)
    long = report.select(*MODEL, "class", F.inline(F.array(
        *[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("x"))
          for m in ("precision", "recall", "f1", "support")])))
    agg = long.groupBy(*MODEL, "class", "metric").agg(
        F.count("x").cast("int").alias("n"), F.avg("x").alias("mean"),
        F.coalesce(F.stddev_samp("x"), F.lit(0.0)).alias("sd"))
    half = F.when(F.col("n") > 1, _t975((F.col("n") - 1).cast("double")) * F.col("sd")
                  / F.sqrt(F.col("n").cast("double"))).otherwise(F.lit(0.0))
    return agg.select(*MODEL, "class", "metric", "n", "mean", "sd",
                      (F.col("mean") - half).alias("lower"), (F.col("mean") + half).alias("upper"))


# DuckDB statement of the confusion-matrix counts, used as a reference in tests.
CONFUSION_MATRIX_SQL = """
WITH g AS (
  SELECT study, model, descriptor, fold, max(len(probs)) AS k
  FROM fold_scores GROUP BY ALL
), grid AS (
  SELECT study, model, descriptor, fold, t.t AS true_class, p.p AS predicted
  FROM g, range(k) t(t), range(k) p(p)
), c AS (
  SELECT study, model, descriptor, fold, label AS true_class,
         list_position(probs, list_max(probs)) - 1 AS predicted, count(*) AS n
  FROM fold_scores GROUP BY ALL
)
SELECT grid.study, grid.model, grid.descriptor, grid.fold,
       CAST(grid.true_class AS INTEGER) AS true_class, CAST(grid.predicted AS INTEGER) AS predicted,
       coalesce(c.n, 0) AS n
FROM grid LEFT JOIN c USING (study, model, descriptor, fold, true_class, predicted)
"""

# DuckDB statement of the binary confusion counts and rates.
BINARY_METRICS_SQL = """
WITH c AS (
  SELECT study, model, descriptor, fold,
    count(*) FILTER (WHERE label = 1 AND probs[2] >= 0.5) AS tp,
    count(*) FILTER (WHERE label = 1 AND probs[2] < 0.5) AS fn,
    count(*) FILTER (WHERE label <> 1 AND probs[2] < 0.5) AS tn,
    count(*) FILTER (WHERE label <> 1 AND probs[2] >= 0.5) AS fp
  FROM fold_scores WHERE len(probs) = 2 GROUP BY ALL
), r AS (
  SELECT *, tp / nullif(tp + fn, 0) AS sn, tn / nullif(tn + fp, 0) AS sp,
    (tp + tn) / nullif(tp + tn + fp + fn, 0) AS acc,
    (tp * tn - fp * fn) / nullif(sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)), 0) AS mcc,
    tp / nullif(tp + fp, 0) AS precision
  FROM c
)
SELECT *, 2 * precision * sn / nullif(precision + sn, 0) AS f1 FROM r
"""

# DuckDB statement of the fold-averaged argmax accuracy.
ARGMAX_ACCURACY_SQL = """
WITH f AS (
  SELECT study, model, descriptor, fold,
         avg(CASE WHEN list_position(probs, list_max(probs)) - 1 = label THEN 1.0 ELSE 0.0 END) AS a
  FROM fold_scores GROUP BY ALL
)
SELECT study, model, descriptor, CAST(count(*) AS INTEGER) AS folds, avg(a) AS mean_accuracy
FROM f GROUP BY ALL
"""

# DuckDB statement of the per-class one-vs-rest accuracy.
ONE_VS_REST_ACCURACY_SQL = """
SELECT study, model, descriptor, fold, CAST(c - 1 AS INTEGER) AS class,
       avg(CASE WHEN (probs[c] >= 0.5) = (label = c - 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM fold_scores, range(1, len(probs) + 1) t(c)
GROUP BY ALL
"""


def model_fold_summary(report: DataFrame) -> DataFrame:
    """Mean, sample sd and 95% t-interval over folds of the model-level metrics.

    Metrics: accuracy and the macro and weighted precision, recall and F1 of the
    classification report. NaN values are dropped; fewer than 2 values leave mean,
    sd and the interval missing.
    """
    from mirweave.session import ship_package

    ship_package(report.sparkSession)
    rows = report.filter(F.col("class").isin("accuracy", "macro avg", "weighted avg"))
    prefix = F.when(F.col("class") == "macro avg", F.lit("macro_")).otherwise(F.lit("weighted_"))
    long = rows.select(*MODEL, F.inline(F.array(
        *[F.struct(F.when(F.col("class") == "accuracy", F.lit("accuracy") if m == "precision" else F.lit(None))
                   .otherwise(F.concat(prefix, F.lit(m))).alias("metric"), F.col(m).alias("x"))
          for m in ("precision", "recall", "f1")]))).filter(
        F.col("metric").isNotNull() & F.col("x").isNotNull() & ~F.isnan("x"))
    agg = long.groupBy(*MODEL, "metric").agg(
        F.count("x").cast("int").alias("n"), F.avg("x").alias("_mean"), F.stddev_samp("x").alias("_sd"))
    ok = F.col("n") >= 2
    half = _t975((F.col("n") - 1).cast("double")) * F.col("_sd") / F.sqrt(F.col("n").cast("double"))
    return agg.select(*MODEL, "metric", "n",
                      F.when(ok, F.col("_mean")).alias("mean"), F.when(ok, F.col("_sd")).alias("sd"),
                      F.when(ok, F.col("_mean") - half).alias("lower"),
                      F.when(ok, F.col("_mean") + half).alias("upper"))


def fold_metrics(report: DataFrame) -> DataFrame:
    """(study, model, descriptor, fold, metric, value): accuracy and the averages of a classification report."""
    prefix = F.when(F.col("class") == "macro avg", "macro_").otherwise("weighted_")
    averages = F.array(*(F.struct(F.concat(prefix, F.lit(m)).alias("metric"), F.col(m).alias("value"))
                         for m in ("precision", "recall", "f1")))
    accuracy = F.array(F.struct(F.lit("accuracy").alias("metric"), F.col("precision").alias("value")))
    return report.filter(F.col("class").isin("accuracy", "macro avg", "weighted avg")) \
        .select(*GROUP, F.inline(F.when(F.col("class") == "accuracy", accuracy).otherwise(averages)))


def missing_folds(report: DataFrame) -> DataFrame:
    """(study, model, descriptor, fold) of every fold that the study has, but not this model."""
    folds = report.select("study", "fold").distinct()
    return report.select(*MODEL).distinct().join(folds, "study").join(report.select(*GROUP), GROUP, "left_anti").select(*GROUP)


def compare_models(report: DataFrame) -> DataFrame:
    """Every two models of a study against each other, metric by metric, over the folds that both have.

    Returns (study, model_a, descriptor_a, model_b, descriptor_b, metric, n, missing, difference, sd,
    lower, upper, wins_a, wins_b), where a comes before b by name. ``missing`` counts folds that only one
    of them has. The difference is a's value less b's, with a 95% t-interval; one below 1e-9 is a draw.
    """
    from mirweave.session import ship_package

    ship_package(report.sparkSession)
    values = fold_metrics(report)
    sizes = values.groupBy(*MODEL, "metric").agg(F.count("*").alias("folds"))
    values = values.join(sizes, [*MODEL, "metric"])
    a, b = (values.select("study", "fold", "metric", *(F.col(c).alias(f"{c}_{side}") for c in ("model", "descriptor", "value", "folds")))
            for side in "ab")
    before = F.struct("model_a", "descriptor_a") < F.struct("model_b", "descriptor_b")
    apart = F.col("value_a") - F.col("value_b")
    both = a.join(b, ["study", "fold", "metric"]).filter(before).withColumn("d", F.when(F.abs(apart) < 1e-9, 0.0).otherwise(apart))
    found = both.groupBy("study", "model_a", "descriptor_a", "model_b", "descriptor_b", "metric").agg(
        F.count("*").cast("int").alias("n"), (F.first("folds_a") + F.first("folds_b") - 2 * F.count("*")).cast("int").alias("missing"),
        F.avg("d").alias("difference"), F.coalesce(F.stddev_samp("d"), F.lit(0.0)).alias("sd"),
        F.count_if(F.col("d") > 0).cast("int").alias("wins_a"), F.count_if(F.col("d") < 0).cast("int").alias("wins_b"))
    half = F.when(F.col("n") > 1, _t975((F.col("n") - 1).cast("double")) * F.col("sd") / F.sqrt("n")).otherwise(0.0)
    return found.select("study", "model_a", "descriptor_a", "model_b", "descriptor_b", "metric", "n", "missing", "difference", "sd",
                        (F.col("difference") - half).alias("lower"), (F.col("difference") + half).alias("upper"), "wins_a", "wins_b")
