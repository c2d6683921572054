"""The ingest job: new stored files become document-table rows and upload messages.

Per micro-batch of new files (``binaryFile`` rows: path, modificationTime,
length, content):

1. validate the uploads (no '..' in the path; a later upload of a name
   replaces an earlier one, also one of an earlier micro-batch) and
   quarantine the rejected files;
2. text files (``.txt``, ``.md``) are decoded as UTF-8; other files go to
   the extractor, a plain Python function from bytes to text run inside the
   tasks by ``mapInPandas``, whose failures are kept per file;
3. log the text files in the document table (one row per name on read: the
   newest upload), see :mod:`docweave.streaming.changelog`;
4. publish one upload message per text file: key = the upload time, value =
   JSON of name and content.

Every write of micro-batch ``N`` replaces its own ``micro_batch=N``
partition, and the stream checkpoint records which files were taken, so a
restart neither loses nor re-ingests a file.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.plans.storage import read_or_empty
from docweave.sources import files as FS
from docweave.sources import messages as M
from docweave.streaming.batches import overwrite_partitions
from docweave.streaming.changelog import ChangeLog

DOCUMENT_SCHEMA = ("fileName string, size bigint, fileContent string, uuid string, "
                   "modificationTime timestamp, path string")
QUARANTINE_SCHEMA = "path string, fileName string, reason string"
ACCEPTED_SCHEMA = "path string, modificationTime timestamp, length bigint, micro_batch bigint"
UPLOAD_TOPIC = "file-upload"


@dataclass
class IngestJob:
    """Settings of one ingest job; ``root`` is its folder on shared storage."""

    root: str
    extractor: Callable[[bytes], str] | None = None
    publish_format: str = "parquet"
    publish_options: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def documents(self) -> ChangeLog:
        """The document table: one row per name, the newest upload."""
        return ChangeLog(self.spark, self.path("documents"), ["fileName"], ["modificationTime", "path"], DOCUMENT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of new files (the ``foreachBatch`` body)."""
        self.spark = batch.sparkSession
        tag = F.lit(batch_id).cast("bigint").alias("micro_batch")
        files = batch.select("path", "modificationTime", "length", "content").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            known = self._accepted_before(files, batch_id)
            both = files.withColumn("known", F.lit(False)).unionByName(known, allowMissingColumns=True)
            checked = FS.validate_uploads(both, keep=("length", "content", "known"))
            overwrite_partitions(checked.where(~F.col("accepted")).drop("content", "known").select("*", tag),
                                 self.path("quarantine"), ["micro_batch"])
            accepted = checked.where(F.col("accepted") & ~F.col("known"))
            overwrite_partitions(accepted.select("path", "modificationTime", "length", tag), self.path("accepted"),
                                 ["micro_batch"])
            is_text = FS.extension(F.col("fileName")).isin(*FS.TEXT_EXTENSIONS)
            texts = accepted.where(is_text).select(
                "fileName", F.col("length").alias("size"), FS.utf8_text(F.col("content")).alias("fileContent"),
                F.expr("uuid()").alias("uuid"), "modificationTime", "path").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                self.documents.write(texts, batch_id)
                self._publish(texts, tag)
            finally:
                texts.unpersist()
            overwrite_partitions(FS.extract_texts(accepted.where(~is_text), self.extractor).select("*", tag),
                                 self.path("extracted"), ["micro_batch"])
        finally:
            files.unpersist()

    def _accepted_before(self, files: DataFrame, batch_id: int) -> DataFrame:
        """The newest upload that earlier micro-batches accepted under each name in ``files``."""
        name = FS.file_name(F.col("path")).alias("fileName")
        log = read_or_empty(self.spark, self.path("accepted"), ACCEPTED_SCHEMA).where(F.col("micro_batch") < batch_id)
        same = log.select("*", name).join(files.select(name), "fileName", "left_semi")
        newest = same.groupBy("fileName").agg(F.max(F.struct("modificationTime", "path", "length")).alias("newest"))
        return newest.select("newest.*", F.lit(True).alias("known"))

    def _publish(self, texts: DataFrame, tag) -> None:
        messages = M.upload_messages(texts, "modificationTime")
        if self.publish_format == "kafka":
            M.publish(messages, "kafka", {**self.publish_options, "topic": UPLOAD_TOPIC})
            return
        overwrite_partitions(messages.select("*", tag), self.path(f"topics/{UPLOAD_TOPIC}"), ["micro_batch"])

    def quarantined(self) -> DataFrame:
        """Every file not kept: ``path, fileName, reason, replaced_by``.

        A file replaced in one micro-batch may have been replaced by one that
        was itself replaced later; each names the upload kept in the end.
        """
        rows = read_or_empty(self.spark, self.path("quarantine"), QUARANTINE_SCHEMA).dropDuplicates(["path"])
        accepted = read_or_empty(self.spark, self.path("accepted"), ACCEPTED_SCHEMA)
        kept = accepted.groupBy(FS.file_name(F.col("path")).alias("fileName")).agg(
            F.max(F.struct("modificationTime", "path"))["path"].alias("kept"))
        replaced_by = F.when(F.col("reason") == "replaced", F.col("kept")).alias("replaced_by")
        return rows.join(kept, "fileName", "left").select("path", "fileName", "reason", replaced_by)

    def document_rows(self) -> DataFrame:
        """The document table with the upload message key of each row."""
        table = self.documents.read()
        key = M.upload_messages(table, "modificationTime", keep=("fileName", "size", "fileContent"))
        return key.select("fileName", "size", "fileContent", "key")


def start(job: IngestJob, files: DataFrame, checkpoint: str | None = None, trigger: dict | None = None):
    """Start the ingest job on a stream of binary-file rows; return the running query."""
    job.spark = files.sparkSession
    writer = files.writeStream.foreachBatch(job.process).option("checkpointLocation",
                                                                checkpoint or job.path("checkpoint"))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()
