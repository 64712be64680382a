"""FASTA uploads stored one text line per row, parsed into sequence records.

A line starting with '>' opens a record; following lines up to the next header carry
its sequence. Assigning each line to its header is an as-of lookup along ``line_no``.
To keep a single huge file from landing in one task, lines are cut into fixed blocks of
``line_no``: the header in force inside a block comes from a window over that block,
and the header carried into a block comes from a small table with one row per block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mirweave.functions.sequence import clean_nucleotide, clean_protein

BLOCK_LINES = 1 << 16


def _clean_line(col: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(col, "\r+$", ""), r"^\s+|\s+$", "")


def assign_to_headers(lines: DataFrame, block: int = BLOCK_LINES) -> DataFrame:
    """Add ``hdr_line``: line_no of the header in force at each line (null before the first).

    ``lines`` has file_name, line_no and a boolean is_header.
    """
    df = lines.withColumn("_blk", F.floor(F.col("line_no") / block))
    hdr = F.when(F.col("is_header"), F.col("line_no"))
    w_in = Window.partitionBy("file_name", "_blk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0
    )
    df = df.withColumn("_in_blk", F.max(hdr).over(w_in))
    blocks = df.groupBy("file_name", "_blk").agg(F.max(hdr).alias("_last"))
    w_prev = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = blocks.select("file_name", "_blk", F.max("_last").over(w_prev).alias("_carry"))
    return (
        df.join(carry, ["file_name", "_blk"])
        .withColumn("hdr_line", F.coalesce("_in_blk", "_carry"))
        .drop("_blk", "_in_blk", "_carry")
    )


def number_headers(headers: DataFrame, block: int = BLOCK_LINES) -> DataFrame:
    """Add ``record_no``: 1-based order of each header line in its file, block-wise."""
    df = headers.withColumn("_blk", F.floor(F.col("line_no") / block))
    w_in = Window.partitionBy("file_name", "_blk").orderBy("line_no")
    df = df.withColumn("_local", F.row_number().over(w_in))
    counts = df.groupBy("file_name", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    w_prev = Window.partitionBy("file_name").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "file_name", "_blk", F.coalesce(F.sum("_n").over(w_prev), F.lit(0)).alias("_off")
    )
    return (
        df.join(offsets, ["file_name", "_blk"])
        .withColumn("record_no", (F.col("_off") + F.col("_local")).cast("int"))
        .drop("_blk", "_local", "_off")
    )


def read_fasta(fasta_lines: DataFrame) -> DataFrame:
    """Parse FASTA lines into (file_name, record_no, name, label, role, sequence).

    The header's first white-space token is split on '|' into name, label (int,
    default 0) and role (default 'training'). Sequence lines are concatenated in order
    and upper-cased; files named '*.protein.*' keep the 20 residues, others map U to T,
    and every other symbol becomes '-'. A bare header gives an empty sequence.
    """
    lines = fasta_lines.select(
        "file_name", "line_no", _clean_line(F.col("line")).alias("text")
    ).withColumn("is_header", F.col("text").startswith(">"))
    owned = assign_to_headers(lines)

    headers = number_headers(owned.filter("is_header"))
    token = F.split(F.regexp_replace(F.col("text"), r"^>\s*", ""), r"\s+").getItem(0)
    parts = F.split(token, r"\|")
    label_txt = F.try_element_at(parts, F.lit(2))
    role_txt = F.try_element_at(parts, F.lit(3))
    headers = headers.select(
        "file_name",
        F.col("line_no").alias("hdr_line"),
        "record_no",
        F.try_element_at(parts, F.lit(1)).alias("name"),
        F.coalesce(F.nullif(label_txt, F.lit("")).try_cast("int"), F.lit(0)).alias("label"),
        F.coalesce(F.nullif(role_txt, F.lit("")), F.lit("training")).alias("role"),
    )

    body = (
        owned.filter(~F.col("is_header") & F.col("hdr_line").isNotNull() & (F.length("text") > 0))
        .groupBy("file_name", "hdr_line")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"))
        .select("file_name", "hdr_line",
                F.upper(F.array_join(F.transform("_parts", lambda p: p["text"]), "")).alias("raw"))
    )
    is_protein = F.col("file_name").contains(".protein.")
    rec = headers.join(body, ["file_name", "hdr_line"], "left").withColumn(
        "raw", F.coalesce("raw", F.lit(""))
    )
    return rec.select(
        "file_name", "record_no", "name", "label", "role",
        F.when(is_protein, clean_protein(F.col("raw")))
        .otherwise(clean_nucleotide(F.col("raw"))).alias("sequence"),
    )


def empty_records(records: DataFrame) -> DataFrame:
    """Records whose sequence is empty (bare headers)."""
    return records.filter(F.length("sequence") == 0).select("file_name", "record_no", "name")
