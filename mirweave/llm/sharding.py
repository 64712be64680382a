"""Place rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size, and
the shards take turns claiming the next free slot of their order. Each shard gets the same
number of slots, give or take one, and when a shard is added or removed, few slots change
hands. A row's key names a slot, so finding its shard is one lookup in a broadcast table.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The table has one entry per slot; larger tables even out the shards, but are sent to all.
MAX_SLOTS = 1_000_003


def fill_slots(shards: Sequence[str], slots: int) -> list[int]:
    """Index of the shard that owns each slot. ``slots`` is a prime above the shard count."""
    if not 0 < len(shards) < slots <= MAX_SLOTS or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime above the number of shards and at most MAX_SLOTS")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    # A start and a step walk through all slots once, as their number is prime.
    at = [zlib.crc32(f"start {name}".encode()) % slots for name in shards]
    step = [zlib.crc32(f"step {name}".encode()) % (slots - 1) + 1 for name in shards]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(min(len(shards), free)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
    return owner


def slot_table(spark: SparkSession, shards: Sequence[str], slots: int = 65_537) -> DataFrame:
    """(slot, shard) with one row per slot."""
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    return spark.range(1).select(F.posexplode(owners).alias("slot", "owner")) \
        .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def assign_shards(rows: DataFrame, shards: Sequence[str], key: str = "doc_id", slots: int = 65_537) -> DataFrame:
    """Add slot and shard to every row; columns of these names are replaced.

    Rows with equal keys share a shard. Rows without a key are spread by all their columns,
    so that they do not pile up on one shard. The broadcast table has ``slots`` rows, at most
    MAX_SLOTS, whatever the number of rows.
    """
    kept = [c for c in rows.columns if c not in ("slot", "shard")]
    seat = F.when(F.col(key).isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*kept))
    table = slot_table(rows.sparkSession, shards, slots)
    return rows.withColumn("slot", F.pmod(seat, F.lit(slots)).cast("int")).select(*kept, "slot") \
        .join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def write_shards(rows: DataFrame, path: str, shards: Sequence[str], key: str = "doc_id",
                 rows_per_file: int = 1_000_000, slots: int = 65_537) -> None:
    """Write rows as Parquet under ``path``, one folder ``shard=NAME`` per shard."""
    assign_shards(rows, shards, key, slots).repartition("shard", F.pmod("slot", F.lit(16))) \
        .write.partitionBy("shard").option("maxRecordsPerFile", rows_per_file).parquet(path)
