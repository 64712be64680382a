"""Language spans of mixed-language texts.

A model holds, for every language, how likely each hashed sequence of four bytes is inside
its words, and which scripts its words use. To label a text, the script of every word
narrows the languages that come into question, the word gets a score per language, and the
Viterbi algorithm finds the best sequence of labels, where each change of language costs a
penalty. Runs of equal labels are the spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.llm.words import Words, first_of_row, pieces, with_fields
from mirweave.session import ship_package

#: Code point ranges of the scripts told apart. Letters outside them count as script 0.
SCRIPTS = [
    ("Latin", [(0x41, 0x5A), (0x61, 0x7A), (0xC0, 0x24F), (0x1E00, 0x1EFF)]),
    ("Greek", [(0x370, 0x3FF), (0x1F00, 0x1FFF)]),
    ("Cyrillic", [(0x400, 0x52F)]),
    ("Armenian", [(0x530, 0x58F)]),
    ("Hebrew", [(0x590, 0x5FF)]),
    ("Arabic", [(0x600, 0x6FF), (0x750, 0x77F)]),
    ("Devanagari", [(0x900, 0x97F)]),
    ("Bengali", [(0x980, 0x9FF)]),
    ("Tamil", [(0xB80, 0xBFF)]),
    ("Thai", [(0xE00, 0xE7F)]),
    ("Georgian", [(0x10A0, 0x10FF)]),
    ("Kana", [(0x3040, 0x30FF)]),
    ("Han", [(0x3400, 0x4DBF), (0x4E00, 0x9FFF)]),
    ("Hangul", [(0xAC00, 0xD7AF)]),
]
BUCKETS = 1 << 16
MAX_LANGUAGES = 512


def _script_table() -> np.ndarray:
    """Script number by the first two UTF-8 bytes of a character (the second 0 for ASCII)."""
    table = np.zeros(1 << 16, np.uint8)
    for number, (_, ranges) in enumerate(SCRIPTS, 1):
        for low, high in ranges:
            for point in range(low, high + 1, 1 if high < 0x800 else 64):
                raw = chr(point).encode()
                table[raw[0] << 8 | (raw[1] if len(raw) > 1 else 0)] = number
    return table


SCRIPT_OF = _script_table()


@dataclass(frozen=True)
class LanguageModel:
    """``weights[bucket, language]`` log probabilities; ``scripts[script, language]`` allowed."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


def _grams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of the four bytes from here on, whether they start in a word), by byte.

    The byte after a word, whatever it is, counts as a space, and so does the one before.
    """
    n = len(words.data)
    inside = np.zeros(n + 1, np.int8)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    inside = np.cumsum(inside)[:n] > 0
    text = np.where(inside, words.data, 32).astype(np.uint32)
    # Ends of texts that touch the next text need no separator: a word never spans two rows,
    # and the few sequences that look across are noise of equal size in all languages.
    text = np.concatenate((np.full(1, 32, np.uint32), text, np.full(3, 32, np.uint32)))
    code = text[:n] << 24 | text[1:n + 1] << 16 | text[2:n + 2] << 8 | text[3:n + 3]
    return (code * np.uint32(2654435761)) >> np.uint32(16), inside


def _word_scripts(words: Words) -> np.ndarray:
    """Script of each word: the highest script number among its characters."""
    if not len(words.start):
        return np.zeros(0, np.uint8)
    lead = words.data.astype(np.uint16) << 8
    following = np.concatenate((words.data[1:], [0])).astype(np.uint16)
    script = SCRIPT_OF[np.where(words.data < 0x80, lead, lead | following)]
    return np.maximum.reduceat(script, words.start)


def fit(documents: DataFrame, text: str = "text", language: str = "lang") -> LanguageModel:
    """Learn a model from all rows with a text and a language.

    Counts are summed per language and bucket in Spark. The driver gets at most BUCKETS
    numbers per language and raises above MAX_LANGUAGES languages. A script belongs to a
    language if at least one in 200 of its words use it. Languages without any word are
    left out; without any language the model is empty and labels every text ``und``.
    """
    ship_package(documents.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in pieces(batches, "text"):
            words = Words(batch.column("text"))
            bucket, inside = _grams(words)
            names = batch.column("language").to_pylist()
            row = np.repeat(np.arange(len(names)), np.diff(words.offsets))
            script = _word_scripts(words)
            codes, which = np.unique(np.array(names, dtype=object), return_inverse=True)
            for code, name in enumerate(codes):
                sums = totals.setdefault(name, np.zeros(BUCKETS + len(SCRIPTS) + 1, np.int64))
                sums[:BUCKETS] += np.bincount(bucket[inside & (which[row] == code)], minlength=BUCKETS)
                sums[BUCKETS:] += np.bincount(script[which[words.row] == code], minlength=len(SCRIPTS) + 1)
        for name, sums in totals.items():
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({
                "language": pa.array([name] * len(used), pa.string()),
                "bucket": pa.array(used, pa.int32()), "n": pa.array(sums[used], pa.int64())})

    known = documents.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    sums = known.mapInArrow(count, "language string, bucket int, n long") \
        .groupBy("language", "bucket").agg(F.sum("n").alias("n")) \
        .groupBy("language").agg(F.collect_list("bucket").alias("bucket"), F.collect_list("n").alias("n"))
    rows = sums.orderBy("language").limit(MAX_LANGUAGES + 1).collect()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    counts = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(rows)))
    for i, row in enumerate(rows):
        counts[row.bucket, i] = row.n
    grams, scripts = counts[:BUCKETS] + 0.1, counts[BUCKETS:]
    return LanguageModel([row.language for row in rows],
                         np.log(grams / grams.sum(0)).astype(np.float32) if rows else grams,
                         scripts >= np.maximum(1, scripts.sum(0) / 200))


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Best label of every word, where neighbouring words with other labels cost ``penalty``.

    ``scores[word, label]`` hold the words of all texts in order, ``counts`` how many words
    each text has. All texts advance together, one word at a time, longest texts first.
    """
    order = np.argsort(-counts, kind="stable")
    first, lengths = first_of_row(counts)[order], counts[order]
    steps = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(steps), "left")
    stay = np.zeros(scores.shape, bool)
    best_before = np.zeros(len(scores), np.int32)
    labels = np.zeros(len(scores), np.int32)
    total = scores[first[:active[0]]].copy() if steps else scores[:0]
    ends = np.zeros(len(counts), np.int32)
    for t in range(1, steps + 1):
        now = active[t] if t < steps else 0
        ends[now:len(total)] = total[now:].argmax(1)
        total = total[:now]
        if not now:
            break
        at = first[:now] + t
        top = total.argmax(1)
        switch = total[np.arange(now), top] - penalty
        keep = total >= switch[:, None]
        stay[at], best_before[at] = keep, top
        total = np.where(keep, total, switch[:, None]) + scores[at]
    for t in range(steps - 1, -1, -1):
        now = active[t]
        at, label = first[:now] + t, ends[:now]
        labels[at] = label
        ends[:now] = np.where(stay[at, label], label, best_before[at])
    return labels


def label_languages(documents: DataFrame, model: LanguageModel, text: str = "text",
                    penalty: float = 12.0) -> DataFrame:
    """Add lang_pred, score and spans to every document.

    ``spans`` lists (start word, number of words, language) runs of the whole text. The
    language with most bytes on the best path is ``lang_pred``, and ``score`` its share of
    them. A text that is null or has no letter gets ``und``, 0 and no spans, and so does
    every text under an empty model. Words in a script that no language uses keep all
    languages in question. Equal shares go to the language that comes first by name.
    Columns of these names are replaced; all others are kept.
    """
    ship_package(documents.sparkSession)
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "spans")]
    rows = documents.select(*kept, F.col(text).alias("_text"),
                            F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_letters"))
    added = "lang_pred string, score double, spans array<struct<start:int,words:int,lang:string>>"
    schema = documents.select(*kept).schema
    names, weights = model.languages, model.weights
    allowed = np.where(model.scripts, 0, -50).astype(np.float32)
    if names:
        allowed[~model.scripts.any(1)] = 0

    def scores_of(words: Words) -> np.ndarray:
        bucket, _ = _grams(words)
        out = allowed[_word_scripts(words)]
        if len(words.start):
            # Pairs of (start, end) make reduceat skip the spaces between words.
            cuts = np.stack((words.start, words.end), 1).ravel()
            for i in range(len(names)):
                column = np.concatenate((weights[bucket, i], np.zeros(1, np.float32)))
                out[:, i] += np.add.reduceat(column, cuts)[::2]
        return out

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "_text", 8_000_000):
            parts = [Words(p.column("_text")) for p in pieces(iter([batch]), "_text", 1_000_000)] if names else []
            has = np.asarray(batch.column("_letters"))
            n = batch.num_rows
            winner, share = np.zeros(n, int), np.zeros(n)
            values, per_row = [np.zeros(0, np.int32)] * 3, np.zeros(n, np.int64)
            if parts:
                counts = np.concatenate([p.count for p in parts])
                path = best_path(np.concatenate([scores_of(p) for p in parts]), counts, penalty)
                size = np.concatenate([p.end - p.start for p in parts])
                row = np.repeat(np.arange(n), counts)
                by = np.bincount(row * len(names) + path, size, n * len(names)).reshape(n, -1)
                winner, share = by.argmax(1), by.max(1) / np.maximum(by.sum(1), 1)
                begins = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (path[1:] != path[:-1])))
                                        [:len(row)] & has[row])
                # A span ends where the next begins or where its text ends.
                last = (first_of_row(counts) + counts)[row[begins]]
                length = np.minimum(np.append(begins[1:], len(row)), last) - begins
                values = [begins - first_of_row(counts)[row[begins]], length, path[begins]]
                per_row = np.bincount(row[begins], minlength=n)
            named = np.array([*names, "und"], dtype=object)
            spans = pa.StructArray.from_arrays(
                [pa.array(values[0], pa.int32()), pa.array(values[1], pa.int32()),
                 pa.array(named[values[2]], pa.string())], ["start", "words", "lang"])
            offsets = pa.array(np.concatenate(([0], np.cumsum(per_row))), pa.int32())
            good = has & bool(names)
            yield pa.RecordBatch.from_arrays(
                [batch.column(i) for i in range(len(kept))]
                + [pa.array(np.where(good, named[winner], "und"), pa.string()),
                   pa.array(np.where(good, share, 0.0)), pa.ListArray.from_arrays(offsets, spans)],
                names=[*kept, "lang_pred", "score", "spans"])

    return rows.mapInArrow(label, with_fields(schema, added))
