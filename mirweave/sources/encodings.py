"""Readers of labelled encodings in the text formats in which other tools exchange them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _numbers(fields: Column) -> Column:
    return F.transform(fields, lambda field: field.cast("double"))


def _first_and_rest(sep: str) -> tuple[Column, Column]:
    fields = F.split("line", sep)
    return fields[0], F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0)))


def read_encodings(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """(id, label, features) for every data line of the files at ``path``.

    ``kind`` is one of

    * ``libsvm``: label, then index:value fields, split by spaces;
    * ``csv`` or ``tsv``: label, then the values, without header;
    * ``arff``: the values, then the class, of which yes is label 1 and all else 0;
    * ``named_tsv``: a header line in every file, then id and values, without label.

    ``features`` keeps the order of the file. Header, comment and blank lines give no row, and
    equal lines give one each. A field that is no number raises an error.
    """
    no_id, no_label = F.lit(None).cast("string").alias("id"), F.lit(None).cast("int").alias("label")
    if kind == "named_tsv":
        rows = spark.read.csv(path, sep="\t", header=True, quote="", inferSchema=False)
        name, *values = (F.col(f"`{column}`") for column in rows.columns)
        return rows.select(name.alias("id"), no_label, _numbers(F.array(*values)).alias("features"))
    lines = spark.read.text(path).select(F.rtrim(F.regexp_replace("value", "\r$", "")).alias("line")).filter("line != ''")
    if kind == "arff":
        fields = F.split("line", ",")
        values = F.slice(fields, 1, F.size(fields) - 1)
        is_yes = (F.trim(F.element_at(fields, -1)) == "yes").cast("int")
        return lines.filter("left(line, 1) not in ('@', '%')") \
            .select(no_id, is_yes.alias("label"), _numbers(values).alias("features"))
    separators = {"libsvm": " +", "csv": ",", "tsv": "\t"}
    if kind not in separators:
        raise ValueError(f"unknown format {kind!r}")
    label, values = _first_and_rest(separators[kind])
    if kind == "libsvm":
        values = F.transform(values, lambda field: F.substring_index(field, ":", -1))
    return lines.select(no_id, label.cast("double").cast("int").alias("label"), _numbers(values).alias("features"))
