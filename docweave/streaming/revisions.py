"""Revision history of uploaded documents: what each upload changed.

The versions of a document are the upload messages with its name, in the
order of their broker timestamps.  Each micro-batch stores its versions and
compares only those, and the ones directly after them, with the version
before.  So a version that arrives late also corrects the stored changes of
its successor, and nothing else is computed again.  Readers take the changes
of a version from the newest micro-batch that compared it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docweave.functions import text as T
from docweave.plans.joins import small_side
from docweave.plans.storage import read_or_empty
from docweave.sources import messages as M
from docweave.streaming.batches import overwrite_partitions

VERSION_SCHEMA = "fileName string, timestamp timestamp, partition int, offset bigint, fileContent string, micro_batch bigint"
CHANGE_SCHEMA = "fileName string, partition int, offset bigint, sentence string, change string, micro_batch bigint"
DAY_MICROS = 86_400_000_000


def with_earlier(versions: DataFrame) -> DataFrame:
    """Add ``earlier``, the version directly before, to rows of ``fileName`` and ``at`` (a struct led by ``timestamp``).

    Versions are ordered within a day, and days by their last version, so
    no task sorts all versions of a document that is uploaded all the time.
    """
    dated = versions.withColumn("day", F.floor(F.unix_micros("at.timestamp") / DAY_MICROS))
    days = dated.groupBy("fileName", "day").agg(F.max("at").alias("last"))
    days = days.select("fileName", "day", F.lag("last").over(Window.partitionBy("fileName").orderBy("day")).alias("last_before"))
    same_day = F.lag("at").over(Window.partitionBy("fileName", "day").orderBy("at"))
    found = dated.withColumn("same_day", same_day).join(days, ["fileName", "day"])
    return found.select("fileName", "at", F.coalesce("same_day", "last_before").alias("earlier"))


@dataclass
class RevisionJob:
    """A stream of upload messages kept as a history of changes under ``root`` on shared storage."""

    spark: SparkSession
    root: str

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; a repeated attempt replaces what the first one wrote."""
        tag = F.lit(batch_id).cast("bigint").alias("micro_batch")
        decoded = M.decode_uploads(batch)
        overwrite_partitions(decoded.where(~F.col("valid")).select("partition", "offset", "timestamp", "value", tag),
                             f"{self.root}/quarantine", ["micro_batch"])
        valid = decoded.where("valid").dropDuplicates(["partition", "offset"])
        overwrite_partitions(valid.select("fileName", "timestamp", "partition", "offset", "fileContent", tag),
                             f"{self.root}/versions", ["micro_batch"])
        stored = read_or_empty(self.spark, f"{self.root}/versions", VERSION_SCHEMA)
        touched = stored.where(F.col("micro_batch") == batch_id).select("fileName").distinct()
        # A copy of a message that came before is no new version.
        versions = (stored.join(small_side(touched), "fileName", "left_semi")
                    .groupBy("fileName", "timestamp", "partition", "offset").agg(F.min("micro_batch").alias("micro_batch")))
        at = F.struct("timestamp", "partition", "offset", "micro_batch")
        pairs = with_earlier(versions.select("fileName", at.alias("at")))
        pairs = pairs.where((F.col("at.micro_batch") == batch_id) | (F.col("earlier.micro_batch") == batch_id))
        changes = self._compare(pairs, stored).withColumn("micro_batch", tag)
        overwrite_partitions(changes, f"{self.root}/changes", ["micro_batch"])

    def _compare(self, pairs: DataFrame, stored: DataFrame) -> DataFrame:
        """The sentences in which each version differs from its ``earlier`` one, and one row without a sentence."""
        key = ["micro_batch", "partition", "offset"]
        sentences = stored.select(*key, T.distinct_sentences(F.col("fileContent")).alias("sentences"))
        new = pairs.select("fileName", *[F.col("at")[c].alias(c) for c in key], "earlier").join(sentences, key)
        old = sentences.select(F.struct(*key).alias("id"), F.col("sentences").alias("old"))
        both = new.withColumn("id", F.struct(*[F.col("earlier")[c].alias(c) for c in key])).join(old, "id", "left")
        before = F.coalesce("old", F.array().cast("array<string>"))

        def tagged(found, change):
            return F.transform(found, lambda s: F.struct(s.alias("sentence"), F.lit(change).alias("change")))

        compared = F.array(F.struct(F.lit(None).cast("string").alias("sentence"), F.lit("compared").alias("change")))
        changes = F.concat(tagged(F.array_except("sentences", before), "added"),
                           tagged(F.array_except(before, F.col("sentences")), "removed"), compared)
        return both.select("fileName", "partition", "offset", F.inline(changes))

    def read(self) -> DataFrame:
        """``fileName, partition, offset, sentence, change`` of all versions so far."""
        rows = read_or_empty(self.spark, f"{self.root}/changes", CHANGE_SCHEMA)
        newest = rows.where("sentence is null").groupBy("partition", "offset").agg(F.max("micro_batch").alias("micro_batch"))
        current = rows.where("sentence is not null").join(newest, ["partition", "offset", "micro_batch"], "left_semi")
        return current.select("fileName", "partition", "offset", "sentence", "change")


def start(job: RevisionJob, uploads: DataFrame, trigger: dict | None = None):
    """Start the job on a stream of upload messages and return the running query."""
    writer = uploads.writeStream.foreachBatch(job.process).option("checkpointLocation", f"{job.root}/checkpoint")
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()
