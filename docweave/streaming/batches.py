"""Batches of a message stream and idempotent per-batch output.

A batch is the set of messages whose broker timestamp falls in one
30-second window, as with the 30-second trigger of the upload pipelines.
Windows are named by ``batch_key``, the window start in whole seconds since
the epoch (UTC), which also names the output partitions.  Results of a
window are written by overwriting that window's partitions only, so a batch
replayed after a failure, or a window recomputed when more of its messages
arrive, replaces its earlier rows instead of adding to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_SECONDS = 30


def batch_key(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """The window start of ``ts`` in whole seconds since the epoch."""
    width = seconds * 1_000_000
    return (F.floor(F.unix_micros(ts) / width) * seconds).cast("bigint")


def batch_start(ts: Column, seconds: int = BATCH_SECONDS) -> Column:
    """The timestamp truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    return key_start(batch_key(ts, seconds))


def key_start(key: Column) -> Column:
    """The window start timestamp of a ``batch_key``."""
    return F.timestamp_seconds(key)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` into ``path``, replacing only the partitions it holds rows for."""
    (df.write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).save(path))
