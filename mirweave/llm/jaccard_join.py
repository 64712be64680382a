"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Set relations save most of the work:

* Equal sets are one node, whatever the number of copies.
* The index is cut by position. Every set is laid out along the hash order of its n-grams
  and cut into more blocks than two linked sets can have differences, so linked sets agree
  on at least one whole block. Index lists are kept per block; a set opens only the lists of
  its own blocks and skips all others.
* A set that shares fewer lists than any link needs is dropped before sets are brought together,
  so that a passage found in many texts does not join them.
* Linked sets meet in several lists, while texts that only have a passage in common meet in
  few. Sets that meet often enough, or in a long list, form a family. Inside a family one set is compared in full. The
  others keep their differences from it, and the similarity of any two of them follows from
  these differences, without reading the sets again.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirweave.functions.components import connected_components
from mirweave.functions.membership import may_be_among
from mirweave.llm.words import Words, distinct_pairs, first_of_row, mix, pieces
from mirweave.session import materialise, run_dir, ship_package

#: A family is compared in blocks of at most so many sets and about so many n-grams.
BLOCK_SETS = 1000
BLOCK_NGRAMS = 400_000
#: In index lists of up to so many sets, the lists that each pair has in common are counted.
SHORT_LIST = 16
#: One block in so many is added to those that differences can reach.
SPARE = 8
#: Needs are kept in 20 bits. A larger one counts as this number, which only lets more sets meet.
SMALL = (1 << 20) - 1
ODD = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def ngram_sets(texts: pa.Array, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, n-gram hash) pairs, sorted. A shorter text has its whole word sequence."""
    words = Words(texts)
    value = words.hash()
    first, total = first_of_row(words.count), len(value)
    place = np.arange(total) - first[words.row]
    left = words.count[words.row] - place
    starts = np.flatnonzero((left >= words_each) | (place == 0))
    gram = np.zeros(len(starts), np.uint64)
    for i in range(words_each):
        at = np.minimum(starts + i, max(total - 1, 0))
        gram = mix(gram * np.uint64(ODD[0]) + np.where(i < left[starts], value[at], np.uint64(0)))
    return distinct_pairs(words.row[starts], gram)


def _node_ids(row: np.ndarray, gram: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and 64-bit identity of every set."""
    size = np.bincount(row, minlength=rows)
    node = np.zeros(rows, np.uint64)
    np.add.at(node, row, mix(gram ^ np.uint64(ODD[1])))
    return size, mix(node + size.astype(np.uint64)).view(np.int64)


def size_classes(percent: int, largest: int) -> np.ndarray:
    """First size of every class. Linked sets lie in the same or in neighbouring classes."""
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    return np.array(first)


def block_keys(row: np.ndarray, gram: np.ndarray, size: np.ndarray, percent: int
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, key, need) for every block of every set.

    Sets of size a and b with similarity s differ in at most (1 - s) / (1 + s) x (a + b)
    n-grams. A set is cut for its own size class and for the next one, so that two linked
    sets have a class in common. Blocks outnumber the differences, so linked sets agree on
    several. They may agree on empty ones, and such a block gets a key only if a set has so
    few other blocks that one of them need not be shared. ``need`` is the number of keys of
    the class by which a set outnumbers the differences: two linked sets have at least the
    smaller one of their needs in common. A set with keys for its filled blocks only shares as
    many as its own need with each set that it links with; for others that number is 1. The
    number times 2^20 is added to ``need``, and the class times 2^40.
    """
    classes = size_classes(percent, int(size.max(initial=1)) + 1)
    own = np.searchsorted(classes, size, "right") - 1
    classes = np.append(classes, [classes[-1] * 100 // percent + 1, 0])
    found = []
    for extra in (0, 1):
        group = own + extra
        largest = classes[group + 1] - 1
        differences = 2 * largest * (100 - percent) // (100 + percent)
        blocks = np.where((differences > 0) & (size > 0), differences + 3 + differences // SPARE, 0)
        first = first_of_row(blocks)
        use = blocks[row] > 0
        r, g = row[use], gram[use]
        slot = first[r] + ((g >> np.uint64(32)) * blocks[r].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        total = np.zeros(int(blocks.sum()), np.uint64)
        np.add.at(total, slot, mix(g ^ np.uint64(ODD[2])))
        of = np.repeat(np.arange(len(size)), blocks)
        filled = np.bincount(slot, minlength=len(total)) > 0
        enough = np.bincount(of, filled, len(size)) > differences
        place = np.arange(len(total)) - first[of]
        emit = filled | ~enough[of]
        name = (group[of] << 32 | place).astype(np.uint64)
        need = np.bincount(of, emit, len(size)).astype(np.int64) - differences
        least = np.where(enough, need, 1)
        of, key = of[emit], mix(total + mix(name + np.uint64(1)))[emit]
        found.append((of, key, (group << 40 | np.minimum(least, SMALL) << 20 | np.minimum(need, SMALL))[of]))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of index lists with two nodes or more, each once; rows come sorted by list and node."""
    held, held_shared = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [held, batch])
        key, node = np.asarray(table.column("key")), np.asarray(table.column("node"))
        same_key = key[1:] == key[:-1]
        # Copies of a set come from several batches of texts.
        once = np.flatnonzero(np.concatenate(([True], ~same_key | (node[1:] != node[:-1]))))
        key = key[once]
        with_last = np.concatenate(([held_shared], key[1:] == key[:-1]))
        shared = with_last | np.concatenate((key[1:] == key[:-1], [False]))
        # The last list may go on in the next batch.
        yield from table.take(once[:-1][shared[:-1]]).to_batches()
        held, held_shared = table.slice(once[-1], 1).combine_chunks().to_batches()[0], bool(with_last[-1])
    if held_shared:
        yield held


def _by_list(rows: DataFrame) -> DataFrame:
    return rows.repartition("key").sortWithinPartitions("key", "node")


def _linkable(index: DataFrame) -> DataFrame:
    """The index rows of sets that share as many lists as a link needs, sorted by list."""
    lists = F.count("*").over(Window.partitionBy("node", F.shiftright("need", 40)))
    rows = _by_list(index).mapInArrow(_shared, "key long, node long, need long").withColumn("lists", lists)
    return _by_list(rows.filter(F.col("lists") >= F.shiftright("need", 20).bitwiseAND(F.lit(SMALL))).drop("lists"))


def _meetings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which nodes meet in an index list, one row for each list; rows come sorted by list.

    In a list of up to ``SHORT_LIST`` nodes every pair meets. In a longer one each node only
    meets the first, with a need of 0, which joins them all whatever else they share.
    """
    names = ("key", "node", "need")
    held = [np.zeros(0, np.int64)] * 3
    long_before = False

    def meet(key: np.ndarray, node: np.ndarray, need: np.ndarray, long_first: bool) -> pa.RecordBatch:
        group, need = need >> 40, need & SMALL
        new = np.concatenate(([True], key[1:] != key[:-1]))
        start = np.flatnonzero(new)[np.cumsum(new) - 1]
        many = np.bincount(start, minlength=len(key))[start] > SHORT_LIST
        many |= long_first & (start == 0)
        star = np.flatnonzero(many & ~new)
        found = [(node[star], node[start[star]], group[star], np.zeros(len(star), np.int64))]
        for step in range(1, SHORT_LIST):
            a = np.flatnonzero((key[step:] == key[:-step]) & ~many[step:])
            if not len(a):
                break
            found.append((node[a], node[a + step], group[a], np.minimum(need[a], need[a + step])))
        u, v, group, need = (np.concatenate(c) for c in zip(*found, strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.minimum(u, v)), pa.array(np.maximum(u, v)), pa.array(group), pa.array(need)],
            names=["u", "v", "class", "need"])

    for batch in batches:
        if not batch.num_rows:
            continue
        rows = [np.concatenate((h, np.asarray(batch.column(n)))) for h, n in zip(held, names, strict=True)]
        # Copies of a set come from several batches of texts.
        once = np.concatenate(([True], (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1])))
        rows = [r[once] for r in rows]
        key = rows[0]
        # The last list may go on in the next batch. A long one is passed on by its first node.
        last = int(np.searchsorted(key, key[-1]))
        long_last = len(key) - last > SHORT_LIST or long_before and last == 0
        end = len(key) if long_last else last
        if end:
            yield meet(*[r[:end] for r in rows], long_before)
        held = [r[last:last + 1] if long_last else r[last:] for r in rows]
        long_before = long_last
    if len(held[0]) > 1:
        yield meet(*held, False)


def spanning_edges(edges: DataFrame, passes: int = 2) -> DataFrame:
    """Few edges (u, v) with the same connected components as ``edges``.

    Every node hands its smaller neighbours on to the smallest one of them. In a group whose
    members nearly all meet, these are the same few nodes, so about one edge for each member
    is left instead of one for each pair. A node has no more smaller neighbours than its set
    has index lists, times ``SHORT_LIST``, however many sets are alike.
    """
    edges = edges.filter("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"))
    for _ in range(passes):
        edges = edges.groupBy("v").agg(F.min("u").alias("u"), F.collect_set("u").alias("others")) \
            .select("u", F.explode(F.array_append("others", F.col("v"))).alias("v")) \
            .filter("u != v").distinct()
    return edges


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets have a Jaccard similarity of at least ``percent``, as a square matrix.

    Every set is compared in full with the first one only. For two others, the number of
    n-grams in which they differ follows from their differences from the first:
    |A ^ B| = |A ^ F| + |B ^ F| - 2 |(A ^ F) & (B ^ F)|.
    """
    size = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), size)
    names, at = np.unique(np.concatenate(sets), return_inverse=True)
    shared = np.isin(names, sets[0])
    # The differences: n-grams that only the set has, and those that only the first has.
    only_row, only_at = row[~shared[at]], at[~shared[at]]
    has = np.zeros((len(sets), int(shared.sum())), bool)
    position = np.cumsum(shared) - 1
    has[row[shared[at]], position[at[shared[at]]]] = True
    missing = ~has
    apart = np.bincount(only_row, minlength=len(sets)) + missing.sum(1)
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, missing.shape[1], 4096):
        part = missing[:, start:start + 4096]
        part = part[:, part.sum(0) > 1].astype(np.float32)
        common += part @ part.T
    often = np.bincount(only_at, minlength=len(names)) > 1
    column = np.cumsum(often) - 1
    keep = often[only_at]
    only_row, only_at = only_row[keep], column[only_at[keep]]
    for start in range(0, int(often.sum()), 4096):
        inside = (only_at >= start) & (only_at < start + 4096)
        part = np.zeros((len(sets), min(4096, int(often.sum()) - start)), np.float32)
        part[only_row[inside], only_at[inside] - start] = 1
        common += part @ part.T
    both = size[:, None] + size[None, :]
    differ = np.rint(apart[:, None] + apart[None, :] - 2 * common).astype(np.int64)
    np.fill_diagonal(differ, 0)
    same = (both - differ) // 2
    return 100 * same >= percent * (both - same)


def _compare(percent: int):
    """Links inside one block of a family, or between two blocks of it."""
    def compare(table: pa.Table) -> pa.Table:
        node, side = np.asarray(table.column("node")), np.asarray(table.column("first"))
        copies = np.asarray(table.column("copies"))
        sets = [np.asarray(s.values) for s in table.column("grams")]
        close = linked(sets, percent)
        one_block = table.column("i")[0] == table.column("j")[0]
        if not one_block:
            close &= side[:, None] != side[None, :]
        np.fill_diagonal(close, False)
        links = close @ copies
        label = np.arange(len(node))
        while True:
            lower = np.minimum(label, np.where(close, label[None, :], len(node)).min(1))
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        return pa.table({"u": node, "v": node[label], "links": pa.array(links, pa.int64())})
    return compare


def similar_documents(documents: DataFrame, key: str = "doc_id", text: str = "text",
                      words_each: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, n_links) of every document.

    Words are lower-cased (A-Z). Documents link when the Jaccard similarity of their sets of
    ``words_each``-word n-grams is at least ``percent`` / 100. A text with fewer words has
    its whole word sequence as its only n-gram. Null and empty texts have none and link with
    nothing. ``component_id`` is the smallest key that links lead to, the document's own
    included, and ``n_links`` counts the other documents that it links with. Keys should be
    unique integers; other columns of ``documents`` are not used. The join is exact at every
    size of text.
    """
    spark = documents.sparkSession
    ship_package(spark)

    def stored(df: DataFrame) -> DataFrame:
        return materialise(df, run_dir(spark, "jaccard_join"))

    source = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            size, node = _node_ids(*ngram_sets(batch.column("text"), words_each), batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(size, pa.int64()), pa.array(node, mask=size == 0)],
                names=["id", "n_shingles", "node"])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            row, gram = ngram_sets(batch.column("text"), words_each)
            size, node = _node_ids(row, gram, batch.num_rows)
            once = np.zeros(len(node), bool)
            once[np.unique(node, return_index=True)[1]] = True
            row, gram = row[once[row]], gram[once[row]]
            of, list_key, need = block_keys(row, gram, np.where(once, size, 0), percent)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list_key.view(np.int64)), pa.array(node[of]), pa.array(need)], names=["key", "node", "need"])

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            row, gram = ngram_sets(batch.column("text"), words_each)
            offsets = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("family", "band", "node", "copies")),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(gram.view(np.int64)))],
                names=["family", "band", "node", "copies", "grams"])

    described = stored(source.mapInArrow(describe, "id long, n_shingles long, node long"))
    nodes = described.filter("node is not null").groupBy("node").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"))
    met = _linkable(source.mapInArrow(index, "key long, node long, need long")) \
        .mapInArrow(_meetings, "u long, v long, class long, need long") \
        .groupBy("u", "v", "class").agg(F.count("*").alias("lists"), F.min("need").alias("need")) \
        .filter("lists >= need").select("u", "v")
    met = stored(spanning_edges(met))
    ends = met.select(F.explode(F.array("u", "v")).alias("id")).distinct()
    families = connected_components(ends, met).select(F.col("id").alias("node"), F.col("comp").alias("family"))
    members = stored(families.join(nodes, "node"))
    # Linked sets lie in the same or in neighbouring bands of size, so a family of several blocks is
    # cut into bands first, and only blocks of such bands meet.
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("size") / BLOCK_NGRAMS)).cast("int")
    large = members.groupBy("family").agg(blocks.alias("blocks")).filter("blocks > 1").select("family", F.lit(1).alias("large"))
    band = F.when(F.col("large") == 1, F.floor(F.log("size") / (math.log(100 / max(percent, 1)) + 1e-9))).otherwise(0)
    members = stored(members.join(large, "family", "left").withColumn("band", band).drop("large"))
    parts = members.groupBy("family", "band").agg(blocks.alias("parts"))
    near = parts.select("family", F.col("parts").alias("others"), F.col("band").alias("other_band"),
                        F.explode(F.expr("sequence(band - 1, band + 1)")).alias("band"))
    meets = parts.join(near, ["family", "band"])
    # Most documents are in no family, and their texts are not shuffled for the join.
    is_member = may_be_among(members.select("id"))
    sets = source.filter(is_member(F.col("id"))).join(members.select("id", "node", "copies", "family", "band"), "id") \
        .select("family", "band", "node", "copies", "text") \
        .mapInArrow(read_sets, "family long, band long, node long, copies long, grams array<long>")
    part = F.struct("band", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part"))
    other = F.struct(F.col("other_band").alias("band"), F.col("other").alias("part"))
    found = sets.join(meets, ["family", "band"]) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1))) \
        .withColumn("part", part).withColumn("other", other) \
        .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")) \
        .select("family", "i", "j", F.col("part").eqNullSafe(F.col("i")).alias("first"), "node", "copies", "grams") \
        .groupBy("family", "i", "j").applyInArrow(_compare(percent), "u long, v long, links long")
    found = stored(found)
    links = found.groupBy(F.col("u").alias("node")).agg(F.sum("links").alias("links"))
    joined = connected_components(links.select(F.col("node").alias("id")), spanning_edges(found)) \
        .select(F.col("id").alias("node"), "comp")
    known = nodes.join(joined, "node", "left").join(links, "node", "left").select(
        "node", "id", F.coalesce("comp", "node").alias("comp"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = stored(known)
    smallest = known.groupBy("comp").agg(F.min("id").alias("component_id"))
    classes = known.join(smallest, "comp").select("node", "component_id", "n_links")
    return described.join(classes, "node", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
