"""Document fingerprints from the words that follow common words.

Common words are spread over running text, but rare in menus and lists. A signature is a
chain of content words behind such an anchor. Where no anchor is near, as in lists, a chain
starts at every word, so that a fingerprint covers the whole text. A text's fingerprint is the set of its
signatures, and two texts are as alike as these sets. Sets of very different lengths cannot
be alike, so only sets whose lengths allow the least likeness are compared at all.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirweave.session import materialise, run_dir

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "als auf das dem den der die ein eine für ist mit nicht und von zu "
    "au aux ce dans de des du en est et la le les par pas pour que qui sur un une "
    "al como con del el es las lo los más no por se su una y").split()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.transform(F.array(value), body)[0]


def signatures(text: Column, anchors: Sequence[str] = ANCHORS, chain: int = 2, reach: int = 5) -> Column:
    """Sorted distinct signatures of a text, as an array of integers.

    Words are runs of letters and digits in lower case. A chain starts behind every
    anchor, and at every content word without an anchor among the ``reach`` words before it. In
    a text of nothing but anchors, a chain starts at every word. The last chains may be shorter. A
    null text, or one without words, has no signatures.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))

    def chains(found: Column) -> Column:
        return _let(F.transform(found, lambda w: w.isin(*anchors)), lambda flags: spots(found, flags))

    def spots(found: Column, flags: Column) -> Column:
        marked = F.transform(found, lambda w, i: F.struct(
            w.alias("word"), F.get(flags, i).alias("anchor"),
            (F.coalesce(F.get(flags, i - 1), F.lit(False)) | ~F.array_contains(
                F.slice(flags, F.greatest(i - reach, F.lit(0)) + 1, F.least(i, F.lit(reach))), True)).alias("starts")))
        return _let(F.filter(marked, lambda w: ~w.anchor), lambda content: F.filter(
            F.transform(content, lambda w, i: F.when(w.starts, F.hash(
                w.word, *[F.get(content, i + k).word for k in range(1, chain)]))), lambda h: h.isNotNull()))

    def every_word(found: Column) -> Column:
        return F.transform(found, lambda w, i: F.hash(w, *[F.get(found, i + k) for k in range(1, chain)]))

    return _let(words, lambda found: _let(chains(found), lambda spots: F.array_sort(F.array_distinct(
        F.when(F.size(spots) > 0, spots).otherwise(every_word(found))))))


def fingerprint(found: Column) -> Column:
    """Signatures as text: eight hexadecimal digits each, in order."""
    return F.array_join(F.transform(found, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def likeness(a: Column, b: Column, least: float = 0.05) -> Column:
    """Jaccard similarity of two signature sets, 0 where it is below ``least`` by their lengths.

    Two empty sets are alike (1); an empty set and another one are not (0).
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(large == 0, 1.0).when(small < least * large, 0.0) \
        .otherwise(shared / (F.size(a) + F.size(b) - shared))


def with_next(rows: DataFrame, key: str, columns: Sequence[str], rows_each: int = 1000) -> DataFrame:
    """Add ``next_<column>``: the value in the row with the next larger key, or, for the last, the first.

    Keys are unique integers, and rows without one go. They are cut into ranges of equal width
    that hold about ``rows_each`` rows where keys are evenly spread. Each range is sorted by
    itself. The first row of every range also goes to the range before it.
    """
    spark = rows.sparkSession
    low, high, count = rows.agg(F.min(key), F.max(key), F.count(key)).first()
    width = max(1, -(-((high or 0) - (low or 0) + 1) // max(1, -(-count // rows_each))))
    place = F.expr(f"({key} - {low or 0}L) div {width}L")
    order = Window.partitionBy(F.lit(0)).orderBy("range")
    firsts = rows.filter(F.col(key).isNotNull()).groupBy(place.alias("range")).agg(F.min(key).alias("_first"))
    ends = firsts.agg(F.max("range").alias("end"))
    firsts = materialise(firsts.crossJoin(F.broadcast(ends)).select(
        "_first", F.coalesce(F.lag("range").over(order), "end").alias("_before")), run_dir(spark, "with_next"))
    inside = Window.partitionBy("_range").orderBy("_copy", key)
    return rows.filter(F.col(key).isNotNull()).join(firsts, F.col(key) == F.col("_first"), "left") \
        .withColumn("_place", F.explode(F.array_compact(F.array(
            F.struct(place.alias("at"), F.lit(0).alias("copy")),
            F.when(F.col("_before").isNotNull(), F.struct(F.col("_before").alias("at"), F.lit(1).alias("copy"))))))) \
        .withColumn("_range", F.col("_place.at")).withColumn("_copy", F.col("_place.copy")) \
        .select(*rows.columns, "_range", "_copy", *[F.lead(c).over(inside).alias(f"next_{c}") for c in columns]) \
        .filter("_copy = 0").drop("_range", "_copy")
