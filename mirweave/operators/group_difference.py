"""Features whose values differ between two groups of samples."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirweave.functions.stats import normal_pvalue, pearson_pvalue
from mirweave.operators.correlation import fdr_adjust


def welch_tests(values: DataFrame, samples: DataFrame) -> DataFrame:
    """Welch's t-test of AD against NC samples for every cohort and feature.

    ``values`` holds (sample_id, feature, value), ``samples`` (sample_id, cohort, label). A
    feature is tested in a cohort if each group has two values or more. Where all values are
    equal within both groups, t, p and q are null. q is the Benjamini-Hochberg adjusted p over
    the cohort's tests, and u_ad and u_nc are the squared errors of the two means.
    """
    known = samples.filter(F.col("label").isin("AD", "NC")).select("sample_id", "cohort", "label")
    stats = []
    for label, name in (("AD", "ad"), ("NC", "nc")):
        own = F.when(F.col("label") == label, F.col("value"))
        # The variance of equal values can be rounded to a little more than 0.
        spread = F.when(F.min(own) < F.max(own), F.var_samp(own)).otherwise(0.0)
        stats += [F.count(own).alias(f"n_{name}"), F.avg(own).alias(f"mean_{name}"),
                  (spread / F.count(own)).alias(f"u_{name}")]
    tested = values.join(known, "sample_id").groupBy("cohort", "feature").agg(*stats) \
        .filter("n_ad > 1 and n_nc > 1").withColumn("difference", F.col("mean_ad") - F.col("mean_nc"))
    u = F.col("u_ad") + F.col("u_nc")
    freedom = u**2 / (F.col("u_ad") ** 2 / (F.col("n_ad") - 1) + F.col("u_nc") ** 2 / (F.col("n_nc") - 1))
    tested = tested.withColumn("t", F.when(u > 0, F.col("difference") / F.sqrt(u))) \
        .withColumn("freedom", F.when(u > 0, F.greatest(freedom, F.lit(1.0))))
    # A correlation r over n samples has the p-value of t = r sqrt((n - 2) / (1 - r^2)).
    r = F.col("t") / F.sqrt(F.col("t") ** 2 + F.col("freedom"))
    tested = tested.withColumn("p", F.when(F.col("t").isNotNull(), pearson_pvalue(r, F.col("freedom") + 2)))
    # Each window holds one row per feature of a cohort.
    falling = Window.partitionBy("cohort").orderBy(F.col("p").desc_nulls_last())
    tests = F.count("p").over(Window.partitionBy("cohort"))
    ranked = tested.withColumn("_scaled", F.col("p") * tests / (tests - F.rank().over(falling) + 1))
    q = F.least(F.lit(1.0), F.min("_scaled").over(falling.rangeBetween(Window.unboundedPreceding, 0)))
    return ranked.withColumn("q", F.when(F.col("p").isNotNull(), q)).select(
        "cohort", "feature", "n_ad", "n_nc", "mean_ad", "mean_nc", "u_ad", "u_nc", "difference", "t", "p", "q")


def differential_expression(values: DataFrame, samples: DataFrame) -> DataFrame:
    """The results of ``welch_tests`` without the errors of the means."""
    return welch_tests(values, samples).drop("u_ad", "u_nc")


def replicated_markers(tests: DataFrame) -> DataFrame:
    """One difference per feature from the ``welch_tests`` of two or more cohorts, whatever their p.

    Cohorts weigh by the inverse of their squared error, to which tau2 is added: the variance
    between cohorts beyond what their errors explain (a random-effects model by DerSimonian and Laird).
    ``same_direction`` tells whether all cohorts differ in the same direction.
    """
    each = tests.filter("t is not null").select("feature", F.col("difference").alias("d"), (F.col("u_ad") + F.col("u_nc")).alias("u"))
    # A feature has one row per cohort, so its tests fit into one row.
    found = each.groupBy("feature").agg(F.array_sort(F.collect_list(F.struct("u", "d"))).alias("tests"), F.count("*").cast("int").alias("n_cohorts")) \
        .filter("n_cohorts > 1")

    def total(value: Callable[[Column], Column]) -> Column:
        return F.aggregate(F.transform("tests", value), F.lit(0.0), lambda a, b: a + b)

    found = found.select("*", total(lambda t: 1 / t["u"]).alias("w"), total(lambda t: 1 / t["u"] ** 2).alias("w2"),
                         total(lambda t: t["d"] / t["u"]).alias("wd"))
    found = found.withColumn("excess", total(lambda t: (t["d"] - F.col("wd") / F.col("w")) ** 2 / t["u"]) - F.col("n_cohorts") + 1)
    found = found.withColumn("tau2", F.greatest(F.lit(0.0), F.col("excess") / (F.col("w") - F.col("w2") / F.col("w"))))
    found = found.withColumn("v", total(lambda t: 1 / (t["u"] + F.col("tau2"))))
    found = found.withColumn("difference", total(lambda t: t["d"] / (t["u"] + F.col("tau2"))) / F.col("v")) \
        .withColumn("std_error", 1 / F.sqrt("v")).withColumn("z", F.col("difference") / F.col("std_error"))
    same = F.forall("tests", lambda t: t["d"] > 0) | F.forall("tests", lambda t: t["d"] < 0)
    return fdr_adjust(found.select("feature", "n_cohorts", "difference", "std_error", "tau2", "z",
                                   normal_pvalue(F.col("z")).alias("p"), same.alias("same_direction"))).select(
        "feature", "n_cohorts", "difference", "std_error", "tau2", "z", "p", "q", "same_direction")
