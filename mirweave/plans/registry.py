"""Forests of a diagnosis study that are saved with their inputs, and score later cohorts.

A model is a folder in MLlib's own format. A table beside the models lists for each one the
views, classes and ordered features that it was fitted on, so a new cohort can be brought
into that form without the training data.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from mirweave.operators import learners
from mirweave.plans import network
from mirweave.session import checkpointed, materialise, run_dir, work_dir

METADATA = ["age", "sex_code", "apoe4"]
COMBINATIONS = ["expr", "meta", "prod", "expr_meta", "prod_meta", "expr_prod", "expr_prod_meta"]
LABELS = ["AD", "NC"]


def sample_inputs(spark: SparkSession, base: str, samples: DataFrame) -> DataFrame:
    """(sample_id, view, feature, value) of ``samples``: expression, metadata and node vectors.

    A sample has a view if it has a row of it; an unknown value of a view it has is 0.
    """
    expression = network.sample_feature_values(spark, base).select("sample_id", F.lit("expr").alias("view"), "feature", "value")
    product = network.sample_embedding(spark, base).select("sample_id", F.posexplode("embedding").alias("d", "value")) \
        .select("sample_id", F.lit("prod").alias("view"), F.concat(F.lit("prod_"), "d").alias("feature"), "value")
    fields = [F.struct(F.lit(name).alias("feature"), F.col(name).cast("double").alias("value")) for name in METADATA]
    metadata = samples.select("sample_id", F.lit("meta").alias("view"), F.inline(F.array(*fields)))
    rows = expression.unionByName(product).join(samples.select("sample_id"), "sample_id", "left_semi").unionByName(metadata)
    return rows.withColumn("value", F.coalesce("value", F.lit(0.0)))


def feature_vectors(samples: DataFrame, inputs: DataFrame, features: DataFrame, width: int) -> DataFrame:
    """``samples`` with ``features``, a vector of ``width`` inputs, and ``n_views``, of how many views it has any.

    ``features`` (view, feature, position) gives each input its place. Inputs without a place
    are left out, and places without an input are 0.
    """
    @F.pandas_udf(ArrayType(DoubleType()))
    def dense(positions: pd.Series, values: pd.Series) -> pd.Series:
        def row(at: np.ndarray | None, value: np.ndarray | None) -> np.ndarray:
            full = np.zeros(width)
            if at is not None:
                full[np.asarray(at, int)] = value
            return full
        return pd.Series([row(*pair) for pair in zip(positions, values, strict=True)], dtype=object)

    found = inputs.join(features, ["view", "feature"]).groupBy("sample_id").agg(
        F.collect_list(F.struct("position", "value")).alias("found"), F.countDistinct("view").alias("n_views"))
    return samples.join(found, "sample_id", "left").select(
        *samples.columns, F.coalesce("n_views", F.lit(0)).alias("n_views"),
        array_to_vector(dense(F.col("found.position"), F.col("found.value"))).alias("features"))


def _places(models: DataFrame, views: str) -> DataFrame:
    """(view, feature, position) of a saved model."""
    names = models.filter(F.col("views") == views).select(F.posexplode("features").alias("position", "feature"))
    view = F.when(F.col("feature").isin(METADATA), "meta").when(F.col("feature").rlike("^prod_[0-3]$"), "prod").otherwise("expr")
    return names.withColumn("view", view)


def fit_models(samples: DataFrame, inputs: DataFrame, folder: str, trees: int = 100,
               combinations: Sequence[str] = COMBINATIONS) -> DataFrame:
    """Fit and save a forest for every combination of views: (views, n_samples, classes, features).

    ``samples`` is (sample_id, label). The returned table is written to ``folder`` as well.
    """
    spark = samples.sparkSession
    names = {"expr": F.array_sort(F.collect_set(F.when(F.col("view") == "expr", F.col("feature")))),
             "prod": F.array(*(F.lit(f"prod_{d}") for d in range(4))), "meta": F.array(*map(F.lit, METADATA))}
    seen = inputs.agg(names["expr"].alias("expr")).select("expr", names["prod"].alias("prod"), names["meta"].alias("meta"))
    lists = seen.select(F.inline(F.array(*(F.struct(
        F.lit(views).alias("views"), F.concat(*views.split("_")).alias("features")) for views in combinations))))
    lists = checkpointed(lists)
    widths = {row["views"]: row["width"] for row in lists.select("views", F.size("features").alias("width")).collect()}
    rows = []
    for views in combinations:
        vectors = feature_vectors(samples, inputs, _places(lists, views), widths[views])
        vectors = checkpointed(vectors.filter(F.col("n_views") == len(views.split("_"))))
        sizes = {row["label"]: row["count"] for row in vectors.groupBy("label").count().collect()}
        classes = sorted(sizes)
        rows.append((views, sum(sizes.values()), classes))
        if classes:
            order = F.array(*map(F.lit, classes))
            rows_in = vectors.withColumn("y", (F.array_position(order, F.col("label")) - 1).cast("double"))
            learners.random_forest(trees).fit(rows_in).save(os.path.join(folder, views))
    counted = spark.createDataFrame(rows, "views string, n_samples long, classes array<string>")
    return materialise(counted.join(lists, "views"), os.path.join(folder, "models"))


def score_samples(samples: DataFrame, inputs: DataFrame, folder: str, views: str) -> DataFrame:
    """``samples`` with ``predicted`` and ``probs`` (in the order of the classes) by a saved model."""
    models = samples.sparkSession.read.parquet(os.path.join(folder, "models"))
    known = models.filter(F.col("views") == views).select("classes", F.size("features").alias("width")).first()
    model = RandomForestClassificationModel.load(os.path.join(folder, views))
    vectors = feature_vectors(samples, inputs, _places(models, views), known["width"])
    return model.transform(vectors).select(
        *samples.columns, F.get(F.array(*map(F.lit, known["classes"])), F.col("prediction").cast("int")).alias("predicted"),
        vector_to_array("probability").alias("probs"))


def write_scores(scored: DataFrame, views: str, folder: str, results: str) -> None:
    """Write the confusion matrix and report of a scored cohort, and add a row to the table ``results``."""
    confusion = materialise(scored.groupBy("label", "predicted").count(), os.path.join(folder, f"{views}_confusion"))
    right = F.sum(F.when(F.col("label") == F.col("predicted"), F.col("count")).otherwise(0))
    recall = confusion.groupBy("label").agg(F.sum("count").alias("n"), (right / F.sum("count")).alias("recall"))
    precision = confusion.groupBy(F.col("predicted").alias("label")).agg((right / F.sum("count")).alias("precision"))
    recall.join(precision, "label", "full").write.parquet(os.path.join(folder, f"{views}_report"))
    confusion.agg(F.sum("count").alias("n"), (right / F.sum("count")).alias("accuracy")).select(
        F.lit(folder).alias("run"), F.lit(views).alias("views"), "n", "accuracy").write.mode("append").parquet(results)


def train_on_others(spark: SparkSession, base: str, target: str, combinations: Sequence[str] = COMBINATIONS
                    ) -> tuple[str, DataFrame, DataFrame, DataFrame]:
    """Save forests of AD against NC, fitted on all cohorts but ``target``.

    Returns the models' folder, the target's samples (sample_id, label), the inputs of all samples
    and the table of models.
    """
    folder = run_dir(spark, "model_registry")
    samples = checkpointed(network.cohort_assembly(spark, base).filter(F.col("label").isin(LABELS))
                           .dropDuplicates(["sample_id"]))
    inputs = checkpointed(sample_inputs(spark, base, samples))
    sides = [samples.filter(side).select("sample_id", "label") for side in (F.col("cohort") != target, F.col("cohort") == target)]
    train, test = (checkpointed(side) for side in sides)
    known = inputs.join(train.select("sample_id"), "sample_id", "left_semi")
    return folder, test, inputs, fit_models(train, known, folder, combinations=combinations)


def model_registry(spark: SparkSession, base: str, target: str = network.TARGET_COHORT) -> DataFrame:
    """Forests of AD against NC on every combination of views, saved and tried on the target cohort.

    Returns the table of saved models: (views, n_samples, classes, features). Models, reports and
    confusion matrices lie in a new folder of the work folder; ``model_results`` there gets a row
    for every model and run.
    """
    folder, test, inputs, models = train_on_others(spark, base, target)
    fitted = [row["views"] for row in models.filter("n_samples > 0").select("views").collect()]
    for views in fitted:
        write_scores(score_samples(test, inputs, folder, views), views, folder,
                     os.path.join(work_dir(spark), "model_results"))
    return models.select("views", "n_samples", "classes", "features")


def saved_importance(spark: SparkSession, folder: str) -> DataFrame:
    """(views, feature, importance, rank) of every input of every model saved in ``folder``.

    The importance is the input's share in the fall of impurity, averaged over the trees of the
    forest that have a split. Rank 1 is the highest importance; equal ones follow the feature's name.
    """
    models = spark.read.parquet(os.path.join(folder, "models"))

    def of_model(views: str) -> DataFrame:
        shares = RandomForestClassificationModel.load(os.path.join(folder, views)).featureImportances.toArray()
        return models.filter(F.col("views") == views).select("views", F.posexplode("features").alias("at", "feature")) \
            .select("views", "feature", F.get(F.lit(shares), F.col("at")).alias("importance"))

    fitted = [row["views"] for row in models.filter("n_samples > 0").select("views").collect()]
    nothing = models.filter("n_samples = 0").select("views", F.explode("features").alias("feature"), F.lit(0.0).alias("importance"))
    best = Window.partitionBy("views").orderBy(F.desc("importance"), "feature")
    return reduce(DataFrame.unionByName, map(of_model, fitted), nothing).withColumn("rank", F.row_number().over(best))


def feature_importance(spark: SparkSession, base: str, target: str = network.TARGET_COHORT) -> DataFrame:
    """The inputs of all saved diagnosis forests by how much they contribute, also written beside the models."""
    folder = train_on_others(spark, base, target)[0]
    ranked = saved_importance(spark, folder)
    ranked.write.partitionBy("views").parquet(os.path.join(folder, "importance"))
    return spark.read.schema(ranked.schema).parquet(os.path.join(folder, "importance"))
