"""Keep the current expression table up to date from loads arriving as a stream.

Each micro-batch is merged into a keyed target table. The target is hash-bucketed by
(sample_id, feature, run_id); a batch rewrites only the buckets it touches, writing
them as a new version folder named by the batch id, and then records (bucket, batch)
in a manifest folder of its own. Readers take, per bucket, the newest version listed.

The state keeps the deciding load of every key, including keys whose deciding value
is null, NaN or infinite, so a late older row can never bring back a value that a
newer load has withdrawn; the current view filters those keys out.

Why it survives restarts: a batch that is run again (after a failure before the
stream checkpoint committed it) reads only versions of earlier batches, and
overwrites its own version and manifest entry, so nothing is lost or counted twice.
Merging is a maximum over (loaded_at, value), so re-delivered rows change nothing,
and no watermark is used: a late row of any age is merged like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from mirweave.sources.expression import KEY, is_finite, trim_ws

BUCKETS = 64

RAW_SCHEMA = StructType([
    StructField("sample_id", StringType()), StructField("feature", StringType()),
    StructField("value", DoubleType()), StructField("cohort", StringType()),
    StructField("run_id", StringType()), StructField("loaded_at", TimestampType()),
])


def _keyed(raw: DataFrame, buckets: int) -> DataFrame:
    """Deciding load per key within ``raw``, with its bucket."""
    rows = raw.select(
        "sample_id", trim_ws(F.col("feature")).alias("feature"), "run_id",
        F.struct("loaded_at", "value", "cohort").alias("load"))
    best = rows.groupBy(*KEY).agg(F.max("load").alias("load"))
    return best.withColumn("bucket", F.pmod(F.xxhash64(*KEY), F.lit(buckets)).cast("int"))


class ExpressionUpsert:
    """The target table under ``root``: ``state/`` versions and ``manifest/`` entries."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.state_dir = os.path.join(root, "state")
        self.manifest_dir = os.path.join(root, "manifest")

    def _versions(self, before: int | None = None) -> dict[int, int]:
        """{bucket: newest batch} from the manifest, optionally only batches < ``before``."""
        try:
            man = self.spark.read.parquet(self.manifest_dir)
        except Exception as err:  # no batch has been written yet
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return {}
            raise
        if before is not None:
            man = man.filter(F.col("batch") < before)
        rows = man.groupBy("bucket").agg(F.max("batch").alias("batch")).collect()
        return {int(r["bucket"]): int(r["batch"]) for r in rows}

    def _paths(self, versions: dict[int, int], buckets=None) -> list[str]:
        keep = versions if buckets is None else {b: v for b, v in versions.items() if b in buckets}
        return [os.path.join(self.state_dir, f"v{v}", f"bucket={b}") for b, v in sorted(keep.items())]

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch (raw rows) into the target."""
        new = _keyed(batch, self.buckets).persist()
        touched = [int(r["bucket"]) for r in new.select("bucket").distinct().collect()]
        if not touched:
            new.unpersist()
            return
        paths = self._paths(self._versions(before=batch_id), set(touched))
        merged = new.select(*KEY, "load", "bucket")
        if paths:
            old = self.spark.read.parquet(*paths).select(*KEY, "load").withColumn(
                "bucket", F.pmod(F.xxhash64(*KEY), F.lit(self.buckets)).cast("int"))
            merged = merged.unionByName(old).groupBy(*KEY, "bucket").agg(F.max("load").alias("load"))
        (merged.write.mode("overwrite").partitionBy("bucket")
         .parquet(os.path.join(self.state_dir, f"v{batch_id}")))
        entries = self.spark.createDataFrame([(b, int(batch_id)) for b in touched],
                                             "bucket int, batch bigint")
        entries.coalesce(1).write.mode("overwrite").parquet(
            os.path.join(self.manifest_dir, f"batch={batch_id}"))
        new.unpersist()

    def state(self) -> DataFrame:
        """Deciding load of every key seen so far."""
        paths = self._paths(self._versions())
        if not paths:
            return self.spark.createDataFrame([], "sample_id string, feature string, run_id string, "
                                                  "load struct<loaded_at:timestamp,value:double,cohort:string>")
        return self.spark.read.parquet(*paths).select(*KEY, "load")

    def current(self) -> DataFrame:
        """Current finite values, in the columns of the batch ingest."""
        s = self.state()
        return s.filter(is_finite(F.col("load.value"))).select(
            "sample_id", "feature", "run_id", F.col("load.cohort").alias("cohort"),
            F.col("load.value").alias("value"), F.col("load.loaded_at").alias("loaded_at"))


def run_stream(spark: SparkSession, source: str, root: str, files_per_batch: int = 1000,
               glob: str | None = None, buckets: int = BUCKETS) -> ExpressionUpsert:
    """Stream raw loads from the Parquet folder ``source`` into the target at ``root``
    until every file present has been processed (restartable from ``root/_checkpoint``)."""
    target = ExpressionUpsert(spark, root, buckets)
    reader = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(source)
    query = (stream.writeStream.foreachBatch(target.merge)
             .option("checkpointLocation", os.path.join(root, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return target
