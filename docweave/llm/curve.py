"""Hilbert-curve order of documents, and running totals along an order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the row number in its lower 33 bits.
_ROW_BITS = 33


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of ``points``.

    ``points`` holds unsigned coordinates below ``2 ** bits``, one column per
    dimension (``bits * dimensions`` is 63 at most).  Neighbouring positions
    differ by one in a single coordinate.
    """
    x = points.astype(np.uint64).T.copy()
    one = np.uint64(1)
    for level in range(bits - 1, 0, -1):
        high, low = np.uint64(level), np.uint64((1 << level) - 1)
        for i in range(len(x)):
            turned = (x[i] >> high) & one == 1
            swapped = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> np.uint64(level)) & one == 1, np.uint64((1 << level) - 1), np.uint64(0))
    x ^= flips
    index = np.zeros_like(flips)
    for level in range(bits - 1, -1, -1):
        for coordinate in x:
            index = (index << one) | ((coordinate >> np.uint64(level)) & one)
    return index.astype(np.int64)


def curve_index(dimensions: Sequence[Column], bits: int) -> Column:
    """Hilbert position of integer columns; values outside ``0 .. 2**bits - 1`` and nulls are moved to the nearest end."""
    @F.pandas_udf("long")
    def index(points: pd.DataFrame) -> pd.Series:
        inside = points.fillna(0).clip(0, (1 << bits) - 1)
        return pd.Series(hilbert_index(inside.to_numpy(np.uint64), bits))

    return index(F.struct(*[d.cast("long").alias(f"d{i}") for i, d in enumerate(dimensions)]))


def number_rows(ordered: DataFrame) -> DataFrame:
    """Add ``_part, _before``: each row's partition and the number of rows before it there."""
    row = F.monotonically_increasing_id()
    return ordered.withColumns({"_part": F.shiftright(row, _ROW_BITS), "_before": row.bitwiseAND((1 << _ROW_BITS) - 1)})


def add_starts(stored: DataFrame, start: str, weight: Column | None = None) -> DataFrame:
    """Turn ``_part, _before`` of a stored, ordered table into ``start``, the total weight of all rows before.

    Only one total per partition of the sort is ranked and broadcast.
    """
    totals = stored.groupBy("_part").agg(F.sum(F.lit(1) if weight is None else weight).alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_first"))
    return (stored.join(F.broadcast(firsts), "_part")
            .withColumn(start, F.col("_first") + F.col("_before")).drop("_part", "_before", "_first"))
