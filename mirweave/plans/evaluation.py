"""Evaluation jobs: read stored fold scores and return metric tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mirweave.operators import metrics as m
from mirweave.session import run_dir, table


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return table(spark, base, "fold_scores")


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return m.confusion_matrix(_scores(spark, base))


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return m.classification_report(_scores(spark, base))


def binary_metrics(spark: SparkSession, base: str) -> DataFrame:
    return m.binary_metrics(_scores(spark, base))


def one_vs_rest_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return m.one_vs_rest_accuracy(_scores(spark, base))


def argmax_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return m.argmax_accuracy(_scores(spark, base))


def roc_curve(spark: SparkSession, base: str) -> DataFrame:
    return m.roc_curve(_scores(spark, base))


def pr_curve(spark: SparkSession, base: str) -> DataFrame:
    return m.pr_curve(_scores(spark, base))


def mean_roc(spark: SparkSession, base: str) -> DataFrame:
    return m.mean_roc(_scores(spark, base))


def mean_pr(spark: SparkSession, base: str) -> DataFrame:
    return m.mean_pr(_scores(spark, base))


def best_model(spark: SparkSession, base: str) -> DataFrame:
    return m.best_model(_scores(spark, base))


def class_fold_summary(spark: SparkSession, base: str) -> DataFrame:
    return m.class_fold_summary(m.classification_report(_scores(spark, base)))


def descriptor_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    return m.descriptor_leaderboard(_scores(spark, base))


def model_fold_summary(spark: SparkSession, base: str) -> DataFrame:
    return m.model_fold_summary(m.classification_report(_scores(spark, base)))


def write_reports(report: DataFrame, folder: str) -> None:
    """Write a JSON file for the report of every fold, below folders named by study, model, descriptor and fold."""
    report.repartition(*m.GROUP).write.partitionBy(*m.GROUP).json(folder)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All reports that ``write_reports`` has put in ``folder``."""
    # Spark guesses the types of folder names, so they are read as text.
    schema = ("study string, model string, descriptor string, fold string, class string, precision double, recall double, "
              "f1 double, support long")
    found = spark.read.schema(schema).json(folder)
    return found.withColumn("fold", found["fold"].cast("int"))


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """Which of two models is better, and how surely, from the stored reports of all folds.

    Reports are written as JSON to a new folder of the work folder and read back from there. A table
    beside them lists the folds that a model has no report of.
    """
    folder = run_dir(spark, "fold_reports")
    write_reports(classification_report(spark, base), os.path.join(folder, "reports"))
    reports = read_reports(spark, os.path.join(folder, "reports"))
    m.missing_folds(reports).write.parquet(os.path.join(folder, "missing"))
    return m.compare_models(reports)
