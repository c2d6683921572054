"""Keyed tables kept by a stream: a log of per-micro-batch changes, merged on read.

Rewriting a whole keyed table every 30 seconds does not scale with the
table.  Instead each micro-batch writes only its changed rows, into its own
``log/micro_batch=N`` partition (so a replayed micro-batch replaces its
rows), and a reader merges: one row per key, the last by the order columns.
The merge is one aggregation with ``max_by`` partial per task, and a filter
on key columns is pushed below it to the scan, so a lookup by key reads
little.  :meth:`ChangeLog.compact` writes the merged table as a new base
version and records the last micro-batch it covers; readers then read that
base plus only the newer log partitions.  :meth:`ChangeLog.remove_superseded`
then frees the storage of the writes that the base covers.  The order columns
stay in the base, so a change that arrives after a compaction still loses
against a newer row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators.keyed import last_write_wins
from docweave.plans.storage import VersionedTable, path_exists, read_or_empty, remove_folder
from docweave.streaming.batches import overwrite_partitions


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str, key: Sequence[str], order: Sequence[str], schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.order = list(order)
        self.schema = schema
        self.base = VersionedTable(spark, f"{self.root}/base")
        # Micro-batches and base versions that this object wrote: all that it may remove.
        self._logged: set[int] = set()
        self._versions: set[str] = set()

    @property
    def columns(self) -> list[str]:
        return [c.strip().split(" ")[0] for c in self.schema.split(",")]

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Record the changes of micro-batch ``batch_id``, replacing any earlier attempt of it."""
        tagged = changes.select(*self.columns, F.lit(batch_id).cast("bigint").alias("micro_batch"))
        overwrite_partitions(tagged, f"{self.root}/log", ["micro_batch"])
        self._logged.add(batch_id)

    def _covered(self) -> int:
        """The last micro-batch folded into the newest base version (-1 when none)."""
        version = self.base.current_path()
        mark = f"{self.root}/marks/{version.rsplit('/', 1)[-1]}" if version else None
        if mark is None or not path_exists(self.spark, mark):
            return -1
        return self.spark.read.parquet(mark).first()[0]

    def read(self) -> DataFrame:
        """The table: one row per key with its last write."""
        covered = self._covered()
        log = read_or_empty(self.spark, f"{self.root}/log", self.schema + ", micro_batch bigint")
        newer = log.where(F.col("micro_batch") > covered).select(*self.columns)
        base = self.base.read(schema=self.schema).select(*self.columns)
        return last_write_wins(base.unionByName(newer), self.key, self.order)

    def compact(self) -> None:
        """Write the merged table as a new base version covering every logged micro-batch."""
        log = read_or_empty(self.spark, f"{self.root}/log", self.schema + ", micro_batch bigint")
        through = log.agg(F.max("micro_batch")).first()[0]
        if through is None:
            return
        merged = last_write_wins(
            self.base.read(schema=self.schema).select(*self.columns).unionByName(
                log.where((F.col("micro_batch") > self._covered()) & (F.col("micro_batch") <= through))
                .select(*self.columns)), self.key, self.order)
        version = self.base.write(merged)
        self.spark.createDataFrame([(through,)], "through bigint").write.parquet(
            f"{self.root}/marks/{version.rsplit('/', 1)[-1]}")
        self._versions.add(version)

    def remove_superseded(self) -> None:
        """Delete the logged changes and older base versions that the newest base covers.

        Only what this object wrote goes; files of earlier runs stay, and
        readers pass them over.  A frame read before the compaction must be
        read again afterwards, as its files may be gone.
        """
        covered, newest = self._covered(), self.base.current_path()
        for batch_id in sorted(b for b in self._logged if b <= covered):
            remove_folder(self.spark, f"{self.root}/log/micro_batch={batch_id}")
            self._logged.discard(batch_id)
        for version in sorted(self._versions - {newest}):
            remove_folder(self.spark, version)
            self._versions.discard(version)
