"""Whitening of embeddings: uncorrelated components of unit deviation.

The singular vectors of the centred table come from Golub-Kahan-Lanczos bidiagonalisation. It
alternates products of the table X with a vector v, and of its transpose with the result
u = X v. A step is one Spark job: each task multiplies its rows by v, then its part of u by its
rows, so that only sums as wide as one embedding leave it. The long vectors u are never kept:
each is X p for a short vector p, and X'u is known from its own step, which gives the
products of any two of them. Both sides are orthogonalised against all earlier vectors, twice. The
singular values and vectors of the small bidiagonal matrix yield deviations and components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirweave.llm.words import with_fields
from mirweave.session import ship_package

#: A direction in which the table varies less than this share of its largest deviation is rounding.
NOTHING = 1e-10
#: Share of a number that may be lost when the mean is taken from it.
ROUNDING = 1e-14
#: Bytes of vectors that one task of a step goes through, where there are enough for all cores.
TASK_BYTES = 64_000_000


@dataclass(frozen=True)
class Whitening:
    """``components`` has a unit vector in each column, ``deviations`` the spread along it.

    ``count`` and ``sums`` are those of the fitted vectors, and ``variance`` is their total.
    """

    count: int
    sums: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    variance: float

    @property
    def explained(self) -> np.ndarray:
        """Share of every component in the total variance."""
        return self.deviations**2 / self.variance if self.variance else self.deviations

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / max(self.count, 1)) @ (self.components / self.deviations)


def _rows(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are ``width`` finite numbers, and these as a matrix."""
    usable = np.asarray(pa.compute.equal(pa.compute.list_value_length(vectors), width).fill_null(False))
    values = vectors.filter(pa.array(usable)).flatten().cast(pa.float64(), safe=False).fill_null(np.nan)
    rows = np.asarray(values).reshape(-1, width)
    finite = np.isfinite(rows).all(1)
    usable = usable.copy()
    usable[usable] = finite
    return usable, rows[finite]


def _blocks(vectors: DataFrame, column: str, width: int, count: int) -> RDD:
    """The usable vectors as matrices, kept in the executors' memory or on their disks.

    Every step runs a task for each partition, so small ones are put together. ``count`` is about
    the number of vectors.
    """
    tasks = max(vectors.sparkSession.sparkContext.defaultParallelism, -(-count * width * 8 // TASK_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(0), width)[1]
            if len(rows):
                yield pa.RecordBatch.from_pydict({"rows": [rows.tobytes()]})

    return vectors.select(column).mapInArrow(pack, "rows binary").rdd \
        .map(lambda row: np.frombuffer(row["rows"]).reshape(-1, width)).coalesce(tasks).persist(StorageLevel.MEMORY_AND_DISK)


def _total(blocks: RDD, part: Callable[[np.ndarray], np.ndarray], zero: np.ndarray) -> np.ndarray:
    """Sum of ``part`` over all blocks. Those of many partitions are first added up in tasks."""
    depth = 1 if blocks.getNumPartitions() <= 500 else 2
    return blocks.treeAggregate(zero, lambda total, rows: total + part(rows), np.add, depth)


def bidiagonalise(step: Callable[[np.ndarray], np.ndarray], width: int, seed: int = 7
                  ) -> tuple[np.ndarray, np.ndarray]:
    """(V, B) with X V = U B, V and U orthonormal and B upper bidiagonal, for the table X behind ``step``.

    ``step`` returns X'u and u'u for u = X p. Where a sequence ends early, as with equal
    deviations, another one starts at right angles to it, so that nothing is missed.
    """
    random = np.random.default_rng(seed)
    right, turned = np.zeros((width, width)), np.zeros((width, width))
    short, matrix, largest = np.zeros((width, width)), np.zeros((width, width)), 0.0
    follow = np.zeros(width)
    for j in range(width):
        before = right[:, :j]
        for _ in range(2):
            follow = follow - before @ (before.T @ follow)
        beta = np.linalg.norm(follow)
        if beta <= NOTHING * largest or not j:
            beta, follow = 0.0, random.normal(size=width)
            for _ in range(2):
                follow = follow - before @ (before.T @ follow)
        v = right[:, j] = follow / np.linalg.norm(follow)
        if j:
            matrix[j - 1, j] = beta
        p = v
        for _ in range(2):
            p = p - short[:, :j] @ (turned[:, :j].T @ p)
        *product, square = step(p)
        alpha = np.sqrt(square)
        largest = max(largest, alpha)
        if alpha <= NOTHING * largest:
            follow = np.zeros(width)
            continue
        matrix[j, j], short[:, j], turned[:, j] = alpha, p / alpha, np.array(product) / alpha
        follow = turned[:, j] - alpha * v
    return right, matrix


def fit(vectors: DataFrame, column: str = "embedding", components: int = 32) -> Whitening:
    """Find the ``components`` directions of the largest deviation, in falling order.

    Vectors that are null, or hold null, NaN or infinite numbers, are left out, and so are those that
    are not as long as most (if in doubt, the longer ones count). Repeated rows count each time.
    Directions without any deviation are no components. The number of jobs is the length of a vector.
    """
    ship_package(vectors.sparkSession)
    # Vectors have few different lengths.
    sizes = vectors.groupBy(F.size(column).alias("size")).count().filter("size > 0") \
        .orderBy(F.desc("count"), F.desc("size")).first()
    width = sizes["size"] if sizes else 0
    blocks = _blocks(vectors, column, width, sizes["count"] if sizes else 0)
    count, *sums = _total(blocks, lambda rows: np.append(len(rows), rows.sum(0)), np.zeros(width + 1))
    if not count:
        return Whitening(0, np.zeros(width), np.zeros((width, 0)), np.zeros(0), 0.0)
    sums = np.array(sums)
    mean = sums / count

    def step(p: np.ndarray) -> np.ndarray:
        def products(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            u = centred @ p
            return np.append(u @ centred, u @ u)
        return _total(blocks, products, np.zeros(width + 1))

    right, matrix = bidiagonalise(step, width)
    blocks.unpersist()
    _, values, turn = np.linalg.svd(matrix)
    real = values > max(NOTHING * values[0], ROUNDING * np.abs(mean).max() * np.sqrt(count))
    real[components:] = False
    return Whitening(int(count), sums, (right @ turn.T)[:, real], values[real] / np.sqrt(count), float(np.sum(values**2) / count))


def whiten(vectors: DataFrame, model: Whitening, column: str = "embedding") -> DataFrame:
    """Add ``whitened``: the place of every vector along each component, in deviations from the mean.

    It is null for vectors that ``fit`` would leave out. A column of this name is replaced.
    """
    ship_package(vectors.sparkSession)
    kept = [c for c in vectors.columns if c != "whitened"]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            usable, rows = _rows(batch.column(column), len(model.sums))
            found = model.apply(rows)
            offsets = np.concatenate(([0], np.cumsum(usable))) * found.shape[1]
            lists = pa.ListArray.from_arrays(
                pa.array(offsets.astype(np.int32), mask=np.append(~usable, False)), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), lists], names=[*kept, "whitened"])

    return vectors.select(*kept).mapInArrow(project, with_fields(vectors.select(*kept).schema, "whitened array<double>"))


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest difference between the covariance of whitened vectors and the identity matrix."""
    width, count = whitened.agg(F.max(F.size(column)), F.count(column)).first()
    if not count or not width:
        return 0.0
    blocks = _blocks(whitened, column, width, count)
    count, *sums = _total(blocks, lambda rows: np.append(len(rows), rows.sum(0)), np.zeros(width + 1))
    mean = np.array(sums) / count
    found = _total(blocks, lambda rows: (rows - mean).T @ (rows - mean), np.zeros((width, width))) / count
    blocks.unpersist()
    return float(np.abs(found - np.eye(width)).max())
