"""A small test for ids, by which most rows need not take part in a join."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from mirweave.session import ship_package

#: Bits in one piece of the bitmap, as ``bitmap_construct_agg`` builds them.
PIECE = 1 << 15
#: The bitmap takes at most 16 MB. With more than a hundred million ids, it lets more other rows pass.
MOST_PIECES = 1 << 12


def may_be_among(ids: DataFrame) -> Callable[[Column], Column]:
    """A condition on a column that holds for all values of the one column of ``ids`` and for few others.

    Each id sets one bit of a bitmap with 16 to 32 bits for every id, so up to one in 16 other values passes.
    A join with ``ids`` after this filter gives the same rows, but shuffles few that it drops.
    """
    spark = ids.sparkSession
    ship_package(spark)
    pieces = min(1 << max(0, 16 * ids.count() // PIECE).bit_length(), MOST_PIECES)

    def place(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(pieces * PIECE))

    # The bitmap functions count places from 1.
    at = place(F.col(ids.columns[0])) + 1
    found = ids.groupBy(F.bitmap_bucket_number(at).alias("piece")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    bitmap = np.zeros((pieces, PIECE // 8), np.uint8)
    for row in found:
        bitmap[row["piece"] - 1] = np.frombuffer(row["bits"], np.uint8)
    sent = spark.sparkContext.broadcast(bitmap.ravel())

    @F.pandas_udf(BooleanType())
    def is_set(places: pd.Series) -> pd.Series:
        p = places.to_numpy()
        return pd.Series((sent.value[p >> 3] >> (p & 7) & 1).astype(bool))

    return lambda column: is_set(place(column))
