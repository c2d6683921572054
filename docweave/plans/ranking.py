"""Ordering helpers: top-k and a distributed 1..n rank over a whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.plans.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the row number within its partition
# in the lower 33 bits and the partition index above them.
_ROW_BITS = 33


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    only its own best ``k`` rows, so just ``k`` rows per task reach the final
    merge.  The rank window then runs over those ``k`` rows alone.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of ``df`` with its position 1..n in ``order``.

    A window without a partition would move all rows into one task.
    Instead the rows are range-partitioned and sorted, written once as a
    checkpoint (so both passes below see the same rows), counted per
    partition, and each row's rank is its partition's offset plus its place
    in the partition.  Only the per-partition counts are broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rid = F.col("_rid")
    ordered = (df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
               .withColumns({"_part": F.shiftright(rid, _ROW_BITS), "_row": rid.bitwiseAND((1 << _ROW_BITS) - 1)})
               .checkpoint())
    # One row per partition: the number of partitions bounds this table.
    offsets = ordered.groupBy("_part").count().select(
        "_part",
        F.coalesce(F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.select(*df.columns, (F.col("_offset") + F.col("_row") + 1).alias(rank_col))
