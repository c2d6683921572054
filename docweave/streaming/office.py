"""Ingest of PDF and Word files: their text goes to the document table and the upload topic.

Per micro-batch of new files (``binaryFile`` rows: path, modificationTime,
length, content) the text of each is read once and stored in ``files``.  From
there

1. files that can't be read (empty, cut short, of another type) go to
   ``quarantine`` with the reason;
2. the others are logged in the document table (last write per name and size);
3. each becomes one upload message, keyed by its upload time;
4. the newest text of each name is stored as ``texts/<name>.txt``.

Every write of micro-batch ``N`` replaces its own ``micro_batch=N``
partition, and the stream checkpoint records which files were taken, so a
restart neither loses nor repeats a file.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions.text import normalize_whitespace
from docweave.plans.storage import read_or_empty
from docweave.sources import files as FS
from docweave.sources import messages as M
from docweave.sources import office
from docweave.streaming.batches import overwrite_partitions
from docweave.streaming.changelog import ChangeLog
from docweave.streaming.ingest import DOCUMENT_SCHEMA, UPLOAD_TOPIC

FILE_SCHEMA = ("path string, fileName string, modificationTime timestamp, readable boolean, size bigint, "
               "fileContent string, error string, micro_batch bigint")


@dataclass
class OfficeJob:
    """Settings of one job; ``root`` is its folder on shared storage."""

    spark: SparkSession
    root: str
    publish_format: str = "parquet"
    publish_options: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def documents(self) -> ChangeLog:
        """The document table: one row per name and size, the newest upload."""
        return ChangeLog(self.spark, self.path("documents"), ["fileName", "size"], ["modificationTime", "path"], DOCUMENT_SCHEMA)

    def files(self) -> DataFrame:
        """Every file taken so far; ``fileContent`` and ``size`` are null where it is not ``readable``."""
        return read_or_empty(self.spark, self.path("files"), FILE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of new files (the ``foreachBatch`` body)."""
        tag = F.lit(batch_id).cast("bigint").alias("micro_batch")
        text = normalize_whitespace(F.col("text"))
        overwrite_partitions(office.read_texts(batch).select(
            "path", FS.file_name(F.col("path")).alias("fileName"), "modificationTime", F.col("error").isNull().alias("readable"),
            F.octet_length(text).cast("bigint").alias("size"), text.alias("fileContent"), "error", tag),
            self.path("files"), ["micro_batch"])
        stored = self.files().where(F.col("micro_batch") == batch_id)
        overwrite_partitions(stored.where(~F.col("readable")).select("path", "fileName", F.col("error").alias("reason"), tag),
                             self.path("quarantine"), ["micro_batch"])
        readable = stored.where("readable")
        # The id is made from the path, so that a repeated micro-batch gives a document the same one.
        self.documents.write(readable.withColumn("uuid", F.md5("path")), batch_id)
        self._publish(readable, tag)
        overwrite_partitions(FS.export_texts(self._newest(readable, batch_id), self.path("texts")).select("*", tag),
                             self.path("exported"), ["micro_batch"])

    def _newest(self, readable: DataFrame, batch_id: int) -> DataFrame:
        """The rows of this micro-batch that are the newest upload of their name so far."""
        past = self.files().where(F.col("readable") & (F.col("micro_batch") <= batch_id))
        last = past.join(readable.select("fileName"), "fileName", "left_semi").groupBy("fileName").agg(
            F.max(F.struct("modificationTime", "path"))["path"].alias("path"))
        return readable.join(last, ["fileName", "path"], "left_semi")

    def _publish(self, readable: DataFrame, tag) -> None:
        messages = M.upload_messages(readable, "modificationTime")
        if self.publish_format == "kafka":
            M.publish(messages, "kafka", {**self.publish_options, "topic": UPLOAD_TOPIC})
            return
        overwrite_partitions(messages.select("*", tag), self.path(f"topics/{UPLOAD_TOPIC}"), ["micro_batch"])


def start(job: OfficeJob, files: DataFrame, checkpoint: str | None = None, trigger: dict | None = None):
    """Start the job on a stream of binary-file rows; return the running query."""
    writer = files.writeStream.foreachBatch(job.process).option("checkpointLocation", checkpoint or job.path("checkpoint"))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()
