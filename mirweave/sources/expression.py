"""Expression loads: from raw, repeated, late and corrected rows to current values.

A raw load row is one measured value of one feature in one sample on one array run.
Rows can be exact copies, and a (sample, feature, run) can be re-sent later with a
corrected value; the row with the latest ``loaded_at`` decides. Ties on ``loaded_at``
go to the greatest value, a null value ranking lowest. A key whose deciding value is
null, NaN or infinite is *not measured*: it has no current value, even if an older
load had a finite one.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

KEY = ["sample_id", "feature", "run_id"]


def trim_ws(col: Column) -> Column:
    """Remove surrounding white space (any kind), keeping case."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_finite(col: Column) -> Column:
    return (
        col.isNotNull()
        & ~F.isnan(col)
        & (col != F.lit(float("inf")))
        & (col != F.lit(float("-inf")))
    )


def deciding_loads(raw: DataFrame) -> DataFrame:
    """One row per (sample_id, trimmed feature, run_id): the deciding load.

    ``max`` over a struct ordered by (loaded_at, value) picks the latest load and, among
    loads at the same instant, the greatest value (null lowest). Loads are dealt by
    sample and feature, so that later sums over the runs of both need no other shuffle.
    """
    best = (
        raw.select(
            "sample_id",
            trim_ws(F.col("feature")).alias("feature"),
            "run_id",
            F.struct("loaded_at", "value", "cohort").alias("_load"),
        )
        .repartition("sample_id", "feature")
        .groupBy(*KEY)
        .agg(F.max("_load").alias("_load"))
    )
    return best.select(*KEY, "_load.cohort", "_load.value", "_load.loaded_at")


def current_values(raw: DataFrame) -> DataFrame:
    """Current, finite value per (sample_id, feature, run_id)."""
    return deciding_loads(raw).filter(is_finite(F.col("value")))


def quarantined(raw: DataFrame) -> DataFrame:
    """Keys whose deciding load is null, NaN or infinite, with that load."""
    return deciding_loads(raw).filter(~is_finite(F.col("value")))


def ingest_report(raw: DataFrame) -> DataFrame:
    """Counts of raw rows, exact duplicates, superseded loads, keys and quarantined keys."""
    per_key = (
        raw.select("sample_id", trim_ws(F.col("feature")).alias("feature"), "run_id",
                   "value", "loaded_at", "cohort")
        .groupBy(*KEY, "value", "loaded_at", "cohort")
        .agg(F.count(F.lit(1)).alias("copies"))
        .groupBy(*KEY)
        .agg(
            F.sum("copies").alias("rows"),
            F.count(F.lit(1)).alias("distinct_loads"),
        )
    )
    deciding = deciding_loads(raw).select(*KEY, (~is_finite(F.col("value"))).alias("bad"))
    return per_key.join(deciding, KEY).agg(
        F.sum("rows").cast("bigint").alias("raw_rows"),
        F.sum(F.col("rows") - F.col("distinct_loads")).cast("bigint").alias("duplicate_rows"),
        F.sum(F.col("distinct_loads") - 1).cast("bigint").alias("superseded_rows"),
        F.count(F.lit(1)).cast("bigint").alias("keys"),
        F.sum(F.col("bad").cast("int")).cast("bigint").alias("quarantined_keys"),
    )


def sample_feature_values(current: DataFrame) -> DataFrame:
    """Collapse runs: mean current value and number of runs per (sample_id, feature)."""
    return current.groupBy("sample_id", "feature").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).cast("int").alias("n_runs")
    )


def write_ingest(raw: DataFrame, out_dir: str) -> DataFrame:
    """Write current values partitioned by cohort, and the quarantine, under ``out_dir``.

    Returns the written current table, read back so later steps do not recompute it.
    """
    spark = raw.sparkSession
    cur = current_values(raw)
    cur.write.mode("errorifexists").partitionBy("cohort").parquet(f"{out_dir}/current")
    quarantined(raw).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    report = ingest_report(raw).collect()[0].asDict()
    log.info("expression ingest: %s", report)
    back = spark.read.parquet(f"{out_dir}/current")
    return back.select("sample_id", "feature", "run_id", "cohort", "value", "loaded_at")


# DuckDB statement of the current values: latest load per key, greatest value on ties,
# kept only when finite.
EXPRESSION_INGEST_SQL = r"""
WITH t AS (
  SELECT sample_id, regexp_replace(feature, '^\s+|\s+$', '', 'g') AS feature, run_id,
         cohort, value, loaded_at
  FROM mirna_expression
), r AS (
  SELECT *, row_number() OVER (PARTITION BY sample_id, feature, run_id
                               ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
  FROM t
)
SELECT sample_id, feature, run_id, cohort, value, loaded_at
FROM r WHERE rn = 1 AND value IS NOT NULL AND isfinite(value)
"""

# DuckDB statement of the per-sample mean over runs of the current values.
SAMPLE_FEATURE_VALUES_SQL = (
    "SELECT sample_id, feature, avg(value) AS value, CAST(count(*) AS INTEGER) AS n_runs FROM ("
    + EXPRESSION_INGEST_SQL + ") GROUP BY sample_id, feature"
)


def run_quality(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per run: counts of its loads, the share that is missing, and the reference drift."""
    # All counts come from loads that were dealt by their key once.
    dealt = raw.withColumn("_feature", trim_ws(F.col("feature"))).repartition("run_id", "sample_id", "_feature")
    # Equal rows are counted first, so that copies need no comparison later on.
    rows = dealt.groupBy(*dealt.columns).agg(F.count("*").alias("copies"))
    keys = rows.groupBy("run_id", "sample_id", "_feature").agg(
        F.sum("copies").alias("rows"), F.sum(F.col("copies") - 1).alias("duplicates"),
        F.max(F.struct("loaded_at", "value")).alias("_load"))
    loads = keys.groupBy("run_id").agg(
        F.sum("rows").alias("n_rows"), F.sum("duplicates").alias("n_duplicates"), F.countDistinct("sample_id").alias("n_samples"),
        F.count("*").alias("n_expected"), F.count_if(is_finite(F.col("_load.value"))).alias("n_measured"))
    pooled = meta.filter(trim_ws(F.col("disease")) == "pooled reference").select("sample_id")
    reference = current_values(raw.join(pooled, "sample_id", "left_semi"))
    usual = reference.groupBy("sample_id", "feature").agg(F.avg("value").alias("usual"))
    shift = reference.join(usual, ["sample_id", "feature"]).groupBy("run_id").agg(
        F.avg(F.col("value") - F.col("usual")).alias("reference_shift"))
    return loads.join(shift, "run_id", "left").select(
        "run_id", "n_rows", "n_duplicates", "n_samples", "n_expected", "n_measured",
        (1 - F.col("n_measured") / F.col("n_expected")).alias("missing_share"), "reference_shift")
