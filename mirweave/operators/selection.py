"""Feature scaling, ranking, selection, export and fold assignment over long encodings.

Encodings are long tables (seq_id, feature, value) with a label per seq_id. Every
per-feature statistic is a grouped aggregate keyed by feature (or feature and bin), so
it is combined map-side and never needs a sample-by-feature matrix in one place.
Rankings order one row per feature, a table bounded by the descriptor width.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from mirweave.functions.ordering import dense_index
from mirweave.session import ship_package

BINS = 10
FOLDS = 5


def labelled(encoding: DataFrame, seqs: DataFrame) -> DataFrame:
    """Attach the integer label of each sequence: (seq_id, feature, value, label)."""
    return encoding.join(seqs.select("seq_id", "label"), "seq_id")


# --- scaling -------------------------------------------------------------------------

def zscore(enc: DataFrame) -> DataFrame:
    """(x - mean) / population sd per feature; null when sd = 0."""
    st = enc.groupBy("feature").agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    return enc.join(st, "feature").select(
        "seq_id", "feature",
        F.when(F.col("sd") > 0, (F.col("value") - F.col("mu")) / F.col("sd")).alias("value"))


def minmax(enc: DataFrame) -> DataFrame:
    """(x - min) / max per feature (divided by the maximum, not the range); null when max = 0."""
    st = enc.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return enc.join(st, "feature").select(
        "seq_id", "feature",
        F.when(F.col("hi") != 0, (F.col("value") - F.col("lo")) / F.col("hi")).alias("value"))


# --- binning and ranking -------------------------------------------------------------

def equal_width_bins(enc: DataFrame, bins: int = BINS) -> DataFrame:
    """(seq_id, feature, bin): 1 + number of inner edges min + j(max-min)/bins strictly below x.

    A constant feature puts every row in bin 1.
    """
    st = enc.groupBy("feature").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    j = enc.join(st, "feature")
    width = F.col("hi") - F.col("lo")
    below = sum((F.when(F.col("lo") + F.lit(k) * width / F.lit(bins) < F.col("value"), 1).otherwise(0)
                 for k in range(1, bins)), F.lit(0))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(1) + below)
    cols = [c for c in ("label",) if c in enc.columns]
    return j.select("seq_id", "feature", *cols, b.cast("int").alias("bin"))


def _cells(binned: DataFrame) -> DataFrame:
    """(feature, bin, label, O, n_b, n_c, N) for every non-empty bin and every label."""
    obs = binned.groupBy("feature", "bin", "label").agg(F.count(F.lit(1)).alias("O"))
    per_bin = obs.groupBy("feature", "bin").agg(F.sum("O").alias("n_b"))
    per_label = binned.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("n_c"))
    totals = per_label.groupBy("feature").agg(F.sum("n_c").alias("N"))
    grid = per_bin.join(per_label, "feature")
    return grid.join(obs, ["feature", "bin", "label"], "left").join(totals, "feature").select(
        "feature", "bin", "label", F.coalesce("O", F.lit(0)).cast("double").alias("O"),
        F.col("n_b").cast("double").alias("n_b"), F.col("n_c").cast("double").alias("n_c"),
        F.col("N").cast("double").alias("N"))


def rank_scores(scores: DataFrame) -> DataFrame:
    """(feature, score, rank): rank 1 = largest score, null scores last, ties by name."""
    w = Window.orderBy(F.col("score").desc_nulls_last(), F.col("feature").asc())
    return scores.select("feature", "score", F.row_number().over(w).cast("int").alias("rank"))


def chi2_scores(binned: DataFrame) -> DataFrame:
    """Chi-square of bin against label per feature, zero cells included."""
    c = _cells(binned)
    e = F.col("n_b") * F.col("n_c") / F.col("N")
    return c.groupBy("feature").agg(F.sum((F.col("O") - e) * (F.col("O") - e) / e).alias("score"))


def _log2(x: Column) -> Column:
    return F.log2(x)


def information_gain_scores(binned: DataFrame) -> DataFrame:
    """H(bin) - H(bin | label) in bits."""
    c = _cells(binned).filter(F.col("O") > 0)
    h_bin = c.groupBy("feature", "bin").agg(F.first("n_b").alias("n_b"), F.first("N").alias("N")) \
        .groupBy("feature").agg(F.sum(-(F.col("n_b") / F.col("N")) * _log2(F.col("n_b") / F.col("N")))
                                .alias("h_bin"))
    h_cond = c.groupBy("feature").agg(F.sum(-(F.col("O") / F.col("N")) * _log2(F.col("O") / F.col("n_c")))
                                      .alias("h_cond"))
    return h_bin.join(h_cond, "feature").select(
        "feature", (F.col("h_bin") - F.col("h_cond")).alias("score"))


def mutual_information_scores(binned: DataFrame) -> DataFrame:
    """Sum over non-empty cells of p(b,c) log2(p(b,c) / (p(b) p(c)))."""
    c = _cells(binned).filter(F.col("O") > 0)
    term = (F.col("O") / F.col("N")) * _log2(F.col("O") * F.col("N") / (F.col("n_b") * F.col("n_c")))
    return c.groupBy("feature").agg(F.sum(term).alias("score"))


def pearson_scores(enc: DataFrame) -> DataFrame:
    """Pearson correlation of value with the integer label; 0 when either is constant."""
    y = F.col("label").cast("double")
    st = enc.groupBy("feature").agg(
        F.count(F.lit(1)).alias("n"), F.sum("value").alias("sx"), F.sum(y).alias("sy"),
        F.sum(F.col("value") * F.col("value")).alias("sxx"), F.sum(y * y).alias("syy"),
        F.sum(F.col("value") * y).alias("sxy"),
        F.stddev_pop("value").alias("sdx"), F.stddev_pop(y).alias("sdy"))
    n = F.col("n").cast("double")
    num = n * F.col("sxy") - F.col("sx") * F.col("sy")
    den = F.sqrt(n * F.col("sxx") - F.col("sx") ** 2) * F.sqrt(n * F.col("syy") - F.col("sy") ** 2)
    r = F.when((F.col("sdx") == 0) | (F.col("sdy") == 0), F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(-1.0), num / den)))
    return st.select("feature", r.alias("score"))


def fscore_scores(enc: DataFrame) -> DataFrame:
    """((mu+ - mu)^2 + (mu- - mu)^2) / (s+^2 + s-^2), label 1 against the rest; null on 0."""
    pos = F.col("label") == 1
    st = enc.groupBy("feature").agg(
        F.avg("value").alias("mu"),
        F.avg(F.when(pos, F.col("value"))).alias("mp"),
        F.avg(F.when(~pos, F.col("value"))).alias("mn"),
        F.var_samp(F.when(pos, F.col("value"))).alias("vp"),
        F.var_samp(F.when(~pos, F.col("value"))).alias("vn"))
    num = (F.col("mp") - F.col("mu")) ** 2 + (F.col("mn") - F.col("mu")) ** 2
    den = F.col("vp") + F.col("vn")
    return st.select("feature", F.when(den != 0, num / den).alias("score"))


def select_top_features(enc: DataFrame, ranks: DataFrame, n: int = 100) -> DataFrame:
    """Encoding rows of the features ranked at most n, with their rank."""
    keep = ranks.filter(F.col("rank") <= n).select("feature", "rank")
    return enc.join(keep, "feature").select("seq_id", "feature", "value", "rank")


# --- export --------------------------------------------------------------------------

@F.pandas_udf(StringType())
def _shortest(values: pd.Series) -> pd.Series:
    """Values joined as shortest round-trip decimals, ' j:v' for j = 1..n."""
    return values.map(lambda vs: "".join(f" {j}:{float(v)!r}" for j, v in enumerate(vs, start=1)))


@F.pandas_udf(StringType())
def _shortest_csv(values: pd.Series) -> pd.Series:
    return values.map(lambda vs: ",".join(repr(float(v)) for v in vs))


def wide_values(enc: DataFrame, order: list[str]) -> DataFrame:
    """(seq_id, values) with values in ``order`` of features; absent features are 0.

    Entries are sorted by feature position, and each puts the zeros of the gap before it in front
    of its value. The work for a row grows with its length, also where features are many.
    """
    places = enc.sparkSession.range(1).select(F.posexplode(F.lit(order).cast("array<string>")).alias("i", "feature"))
    per = enc.join(F.broadcast(places), "feature") \
        .groupBy("seq_id").agg(F.array_sort(F.collect_list(F.struct("i", "value"))).alias("e"))
    zero = F.lit(0.0)
    full = F.transform("e", lambda x: F.coalesce(x["value"], zero))
    before = F.slice(F.concat(F.array(F.lit(-1)), F.transform("e", lambda x: x["i"])), 1, F.size("e"))

    def with_gap(entry: Column, last: Column) -> Column:
        twice = F.raise_error(F.lit("a sequence has two values of one feature"))
        return F.when(entry["i"] == last, twice).otherwise(
            F.concat(F.array_repeat(zero, entry["i"] - last - 1), F.array(F.coalesce(entry["value"], zero))))

    end = F.array_repeat(zero, F.lit(len(order) - 1) - F.element_at("e", -1)["i"])
    gaps = F.concat(F.flatten(F.zip_with("e", before, with_gap)), end)
    return per.select("seq_id", F.when(F.size("e") == len(order), full).otherwise(gaps).alias("values"))


def libsvm_lines(wide: DataFrame) -> DataFrame:
    """(seq_id, line): label then ' j:value' for every feature, zeros included."""
    ship_package(wide.sparkSession)
    return wide.select("seq_id", F.concat(F.col("label").cast("string"), _shortest("values"))
                       .alias("line"))


def arff_lines(wide: DataFrame) -> DataFrame:
    """(seq_id, line): comma-separated values then ',yes' for label 1, else ',no'."""
    ship_package(wide.sparkSession)
    cls = F.when(F.col("label") == 1, F.lit(",yes")).otherwise(F.lit(",no"))
    return wide.select("seq_id", F.concat(_shortest_csv("values"), cls).alias("line"))


def arff_header(relation: str, features: list[str]) -> list[str]:
    return ([f"@relation {relation}", ""] + [f"@attribute {f} numeric" for f in features]
            + ["@attribute class {yes,no}", "", "@data"])


def write_lines(lines: DataFrame, path: str, header: list[str] | None = None) -> None:
    """Write the ``line`` column as text files; each file starts with ``header`` if given.

    The header is emitted at the start of every partition's iterator, and a text
    file is written per partition, so every file begins with it.
    """
    data = lines.select("line")
    if header:
        head = list(header)

        def with_header(batches):
            yield pd.DataFrame({"line": head})
            for b in batches:
                yield b

        data = data.mapInPandas(with_header, "line string")
    data.write.mode("errorifexists").text(path)


# --- folds ---------------------------------------------------------------------------

def stratified_folds(seqs: DataFrame, folds: int = FOLDS, seed: int = 1) -> DataFrame:
    """(seq_id, label, fold): per label, rows numbered densely in a seeded hash order and
    dealt round-robin into folds 1..folds, so fold sizes per label differ by at most 1."""
    keyed = seqs.select("seq_id", "label", F.xxhash64(F.lit(seed), "seq_id").alias("_h"))
    numbered = dense_index(keyed, ["_h", "seq_id"], ["label"], name="_i")
    return numbered.select("seq_id", "label", (F.col("_i") % folds + 1).cast("int").alias("fold"))


def labelled_delimited_lines(wide: DataFrame, sep: str = ",") -> DataFrame:
    """(seq_id, line): label first, then the values, no header and no id."""
    ship_package(wide.sparkSession)
    return wide.select("seq_id", F.concat(F.col("label").cast("string"), F.lit(sep),
                                          F.regexp_replace(_shortest_csv("values"), ",", sep)).alias("line"))


def named_tsv_lines(wide: DataFrame) -> DataFrame:
    """(seq_id, line): the id then the tab-separated values (a header line names the columns)."""
    ship_package(wide.sparkSession)
    return wide.select("seq_id", F.concat(F.col("seq_id").cast("string"), F.lit("\t"),
                                          F.regexp_replace(_shortest_csv("values"), ",", "\t")).alias("line"))
