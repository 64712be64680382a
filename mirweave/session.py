"""Session helpers: table access and a shared work folder for materialised steps."""

from __future__ import annotations

import importlib.util
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from the folder ``base``."""
    return spark.read.parquet(os.path.join(base, f"{name}.parquet"))


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder used to materialise intermediate tables.

    The folder comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). On a local master with neither set, a fresh local folder is created and
    registered as the checkpoint folder, so local runs work out of the box; a cluster
    session must name a shared folder.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        path = tempfile.mkdtemp(prefix="mirweave-")
        sc.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return os.path.join(work_dir(spark), job, uuid.uuid4().hex)


def materialise(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path`` and read it back, cutting its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Python functions of this package refer to its modules by name, so executors need the
    package on their path. It is zipped in a temporary folder of the driver and added with
    ``addPyFile``, which sends it to every executor, the same way ``--py-files`` ships a
    library to a cluster.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(importlib.util.find_spec("mirweave").origin)
    path = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="mirweave-")), "mirweave.zip")
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Used where a result feeds several actions (counts, quantiles, the final write), so
    it is computed once and a lost executor only costs the blocks it held.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
