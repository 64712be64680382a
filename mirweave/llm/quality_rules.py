"""Quality rules for texts, with outliers found by robust statistics of their own kind.

A few fixed rules reject texts outright. The others are measured against texts of the same
language and source: the minimum covariance determinant method finds the centre and spread
of the densest three quarters, and a text too far from it, by Mahalanobis distance, is
rejected. Outliers do not distort these estimates, however far off they are.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirweave.session import materialise, run_dir

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 8
#: Measures of a text that outliers are found by, and the least deviation that each is given.
#: Without it, a measure that is equal in most texts would make outliers of all others.
LEAST_SPREAD = {"word_length": 0.1, "symbols": 0.05, "marks": 0.05, "capitals": 0.05, "repeats": 0.1, "variety": 0.05}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur twice or more in the text."""
    starts = F.sequence(F.lit(1), F.size(words) - WINDOW + 1)
    windows = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW)))

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda o: F.filter(o, lambda w, k: F.coalesce(
            (w.h == F.get(o, k - 1).h) | (w.h == F.get(o, k + 1).h),
            w.h == F.get(o, k - 1).h, w.h == F.get(o, k + 1).h, F.lit(False))))
        places = F.array_sort(F.transform(twice, lambda w: w.i))
        widths = let(places, lambda p: F.transform(p, lambda at, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - at, F.lit(WINDOW)))))
        return F.aggregate(widths, F.lit(0), lambda total, w: total + w)

    return F.when(F.size(words) < WINDOW + 1, 0).otherwise(let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))


def measure(documents: DataFrame, key: str, text: str, language: str, source: str) -> DataFrame:
    """Counts of every text and, from them, the measures in LEAST_SPREAD. Null counts as empty."""
    content = F.col("_text")
    lines = F.filter(F.split(content, "\n", -1), lambda line: line.rlike(WORD))
    counted = documents.select(
        F.col(key).alias("id"), F.col(language).alias("language"), F.col(source).alias("source"),
        F.coalesce(F.col(text), F.lit("")).alias("_text")) \
        .withColumn("_words", F.regexp_extract_all("_text", F.lit(WORD), F.lit(0))) \
        .select("id", "language", "source",
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.translate(content, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
                (F.length(content) - F.length(F.translate(content, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
                let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
                .cast("long").alias("n_dup_lines"),
                repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
                (F.length(content) - F.length(F.translate(content, "!?.,;:()[]{}\"'", ""))).alias("_marks"),
                (F.length(content) - F.length(F.regexp_replace(content, r"\p{Lu}+", ""))).alias("_capitals"),
                F.size(F.array_distinct("_words")).alias("_distinct"))
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counted.select(
        *counted.columns[:8],
        F.log(chars / words).alias("word_length"), F.sqrt(F.col("n_symbols") / chars).alias("symbols"),
        F.sqrt(F.col("_marks") / chars).alias("marks"), F.sqrt(F.col("_capitals") / chars).alias("capitals"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeats"),
        (F.log(F.greatest("_distinct", F.lit(1))) / F.log(words + 1)).alias("variety"))


def _estimates(rows: DataFrame) -> DataFrame:
    """Centre of each group, and the matrix that turns differences into independent units.

    The matrix is the inverse of the Cholesky factor of the covariance, row by row.
    """
    names = list(LEAST_SPREAD)
    out = rows.groupBy("group").agg(
        *[F.avg(n).alias(f"m{i}") for i, n in enumerate(names)],
        *[F.covar_pop(names[i], names[j]).alias(f"s{i}{j}") for i in range(len(names)) for j in range(i + 1)])
    for i, least in enumerate(LEAST_SPREAD.values()):
        out = out.withColumn(f"s{i}{i}", F.col(f"s{i}{i}") + least**2)

    def total(terms: Iterable[Column]) -> Column:
        return sum(terms, F.lit(0.0))

    for i in range(len(names)):
        for j in range(i):
            out = out.withColumn(f"l{i}{j}", (F.col(f"s{i}{j}") - total(
                F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j))) / F.col(f"l{j}{j}"))
        out = out.withColumn(f"l{i}{i}", F.sqrt(F.col(f"s{i}{i}") - total(F.col(f"l{i}{k}") ** 2 for k in range(i))))
    for i in range(len(names)):
        for j in range(i):
            out = out.withColumn(f"w{i}{j}", -total(
                F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)) / F.col(f"l{i}{i}"))
        out = out.withColumn(f"w{i}{i}", 1 / F.col(f"l{i}{i}"))
    return out.select("group", *[f"m{i}" for i in range(len(names))],
                      *[f"w{i}{j}" for i in range(len(names)) for j in range(i + 1)])


def _squared_distance() -> Column:
    """Squared Mahalanobis distance of a row from the centre of its group."""
    names = list(LEAST_SPREAD)
    units = [sum((F.col(f"w{i}{j}") * (F.col(names[j]) - F.col(f"m{j}")) for j in range(i + 1)), F.lit(0.0))
             for i in range(len(names))]
    return sum((u * u for u in units), F.lit(0.0))


def chi_square_quantile(share: float, degrees: int) -> float:
    """Quantile of the chi-square distribution by the Wilson-Hilferty approximation."""
    z, spread = NormalDist().inv_cdf(share), 2 / (9 * degrees)
    return degrees * (1 - spread + z * spread**0.5) ** 3


def check_quality(documents: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                  source: str = "source", core: float = 0.75, steps: int = 3, cutoff: float = 1 - 1e-6,
                  fewest: int = 200, reference: int = 30) -> DataFrame:
    """(key, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, distance, kept).

    Texts of fewer than 20 words, or with more than 30 percent of their words in repeated
    windows, fail at once. All others are compared with a group: texts of one language
    and source; if these are fewer than ``fewest``, those of the language that are in no such group;
    and if these are too few as well, all texts of the table.
    The estimate starts at the group's medians and takes the closest ``core`` share anew in
    each of ``steps`` steps. A text is kept if its squared distance, on a scale on which half
    of the group lies where half of a normal distribution would, is within the chi-square
    quantile ``cutoff``. A table with fewer than ``reference`` texts to compare with tells nothing of
    outliers, and all of them are kept. Every row gets a row, repeated ones and repeated keys included.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "quality_rules")

    def store(df: DataFrame, name: str) -> DataFrame:
        return materialise(df, os.path.join(folder, name))

    names = list(LEAST_SPREAD)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    counted = store(measure(documents, key, text, language, source).withColumn("base_failed", failed)
                    .withColumn("row", F.monotonically_increasing_id()), "counts")

    fine = counted.filter("not base_failed")
    by_source = fine.groupBy("language", "source").count()
    large = F.col("count") >= fewest
    left = by_source.groupBy("language").agg(F.sum(F.when(~large, F.col("count"))).alias("left"))
    kinds = store(by_source.alias("a").join(left.alias("b"), F.expr("a.language <=> b.language"))
                  .select("a.language", "a.source", F.when(large, F.to_json(F.struct("a.language", "a.source")))
                          .when(F.col("left") >= fewest, F.to_json(F.struct("a.language")))
                          .otherwise("").alias("group")), "kinds")
    rows = store(fine.alias("a").join(kinds.alias("b"), F.expr("a.language <=> b.language and a.source <=> b.source"))
                 .select("row", "group", F.lit(True).alias("judged"), *names), "rows")
    if rows.filter("group = ''").limit(1).count():
        # Texts of large groups are part of the table that the others are compared with.
        rows = rows.unionByName(rows.filter("group != ''").withColumns({"group": F.lit(""), "judged": F.lit(False)}))
    quartiles = rows.groupBy("group").agg(
        F.count("*").alias("n"), *[F.percentile_approx(n, F.array(*map(F.lit, (0.25, 0.5, 0.75))), F.lit(1000)).alias(n)
                                   for n in names])
    # A normal distribution has 1.35 standard deviations between its quartiles.
    spreads = [F.sqrt(((F.col(n)[2] - F.col(n)[0]) / 1.35) ** 2 + least**2) for n, least in LEAST_SPREAD.items()]
    estimates = store(quartiles.filter(F.col("n") >= reference).select(
        "group", *[F.col(n)[1].alias(f"m{i}") for i, n in enumerate(names)],
        *[(1 / spreads[i] if i == j else F.lit(0.0)).alias(f"w{i}{j}") for i in range(len(names)) for j in range(i + 1)]),
        "start")
    for step in range(steps + 1):
        placed = rows.join(estimates, "group").select("row", "group", "judged", *names, _squared_distance().alias("far"))
        limit = F.percentile_approx("far", F.array(F.lit(0.5), F.lit(core)), F.lit(1000)).alias("limit")
        limits = store(placed.groupBy("group").agg(limit), f"limits{step}")
        if step < steps:
            closest = placed.join(limits, "group").filter(F.col("far") <= F.col("limit")[1])
            estimates = store(_estimates(closest), f"estimates{step}")
    degrees = len(names)
    scale = chi_square_quantile(0.5, degrees) / F.greatest(F.col("limit")[0], F.lit(0.1))
    distances = placed.filter("judged").join(limits, "group").select("row", F.sqrt(F.col("far") * F.least(scale, F.lit(1.0))).alias("distance"))
    near = F.coalesce(F.col("distance") <= chi_square_quantile(cutoff, degrees) ** 0.5, F.lit(True))
    return counted.join(distances, "row", "left").select(
        F.col("id").alias(key), *counted.columns[3:8], "base_failed", "distance",
        (~F.col("base_failed") & near).alias("kept"))
