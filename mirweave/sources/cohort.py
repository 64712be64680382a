"""Cohort metadata: harmonised labels and numeric covariates for study samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.sources.expression import trim_ws

# Raw disease labels of the three cohort files and the study label each one maps to.
LABEL_MAP = {
    "MCI-C": "MCI",
    "Control": "NC",
    "Alzheimer Disease": "AD",
    "AD": "AD",
    "MCI": "MCI",
    "NC": "NC",
}

# Age from which AD samples are excluded.
AD_MAX_AGE = 85

_COLUMNS = ["sample_id", "cohort", "country", "age", "sex_code", "apoe4", "label", "n_features"]


def harmonise_label():
    disease = trim_ws(F.col("disease"))
    expr = F.lit(None).cast("string")
    for raw, label in LABEL_MAP.items():
        expr = F.when(disease == raw, F.lit(label)).otherwise(expr)
    return expr


def sex_code():
    s = F.lower(trim_ws(F.col("sex")))
    return (
        F.when(s.isin("f", "female"), F.lit(0))
        .when(s.isin("m", "male"), F.lit(1))
        .otherwise(F.lit(None))
        .cast("int")
    )


def harmonised_samples(meta: DataFrame) -> DataFrame:
    """Label and code metadata rows; drops unknown labels and AD aged 85+ (null age kept)."""
    out = meta.select(
        "sample_id", "cohort", "country", "age", sex_code().alias("sex_code"), "apoe4",
        harmonise_label().alias("label"),
    )
    too_old = (F.col("label") == "AD") & (F.col("age") >= AD_MAX_AGE)
    return out.filter(F.col("label").isNotNull() & ~F.coalesce(too_old, F.lit(False)))


def cohort_assembly(meta: DataFrame, current: DataFrame) -> DataFrame:
    """Study samples: harmonised metadata of samples with at least one current value."""
    feats = current.groupBy("sample_id").agg(
        F.countDistinct("feature").cast("int").alias("n_features")
    )
    return harmonised_samples(meta).join(feats, "sample_id").select(*_COLUMNS)


def metadata_coverage(meta: DataFrame, current: DataFrame) -> DataFrame:
    """Two rows: expression samples without metadata, and metadata rows without expression."""
    expr_ids = current.select("sample_id").distinct()
    meta_ids = meta.select("sample_id").distinct()
    no_meta = expr_ids.join(meta_ids, "sample_id", "left_anti").agg(
        F.lit("samples_without_metadata").alias("check"), F.count(F.lit(1)).alias("n"))
    no_expr = meta_ids.join(expr_ids, "sample_id", "left_anti").agg(
        F.lit("metadata_without_expression").alias("check"), F.count(F.lit(1)).alias("n"))
    return no_meta.unionByName(no_expr)


# DuckDB statement of the study samples: harmonised labels, filters and feature counts.
COHORT_ASSEMBLY_SQL = r"""
WITH cur AS (
  SELECT sample_id, feature FROM (
    SELECT sample_id, regexp_replace(feature, '^\s+|\s+$', '', 'g') AS feature, run_id, value,
           row_number() OVER (PARTITION BY sample_id, regexp_replace(feature, '^\s+|\s+$', '', 'g'), run_id
                              ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM mirna_expression)
  WHERE rn = 1 AND value IS NOT NULL AND isfinite(value)
), nf AS (
  SELECT sample_id, CAST(count(DISTINCT feature) AS INTEGER) AS n_features FROM cur GROUP BY sample_id
), m AS (
  SELECT sample_id, cohort, country, age, apoe4,
    CASE lower(regexp_replace(sex, '^\s+|\s+$', '', 'g'))
      WHEN 'f' THEN 0 WHEN 'female' THEN 0 WHEN 'm' THEN 1 WHEN 'male' THEN 1 END AS sex_code,
    CASE regexp_replace(disease, '^\s+|\s+$', '', 'g')
      WHEN 'MCI-C' THEN 'MCI' WHEN 'Control' THEN 'NC' WHEN 'Alzheimer Disease' THEN 'AD'
      WHEN 'AD' THEN 'AD' WHEN 'MCI' THEN 'MCI' WHEN 'NC' THEN 'NC' END AS label
  FROM sample_meta
)
SELECT m.sample_id, cohort, country, age, CAST(sex_code AS INTEGER) AS sex_code, apoe4, label, n_features
FROM m JOIN nf USING (sample_id)
WHERE label IS NOT NULL AND NOT (label = 'AD' AND coalesce(age >= 85, false))
"""
