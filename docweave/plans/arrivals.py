"""Stored topics and folder listings replayed in the order their rows arrived.

An archived topic holds messages that reached the job long after others of
their 30-second window.  These jobs replay such a table in several
deliveries: each delivery is appended to a folder, and the stream is started
again on its checkpoint to take what is new.  So every job here also stops
and resumes, and its result must not depend on where the table was cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.plans import files, streams
from docweave.plans.session import new_work_path
from docweave.plans.storage import path_exists
from docweave.sources import files as FS
from docweave.sources import messages as M
from docweave.sources.tables import read_table
from docweave.streaming import ingest, office, results, revisions, uploads
from docweave.streaming.batches import key_start

DELIVERIES = 2


def in_order(rows: DataFrame, time_col: str, parts: int = DELIVERIES) -> list[DataFrame]:
    """``rows`` in up to ``parts`` runs of about equal length along ``time_col``.

    The cuts are approximate quantiles.  Rows of one time stay in one run;
    those without a time are in the first.
    """
    shares = [i / parts for i in range(1, parts)]
    cuts = rows.select(F.percentile_approx(F.unix_micros(time_col), shares)).first()[0] or []
    ends = [F.timestamp_micros(F.lit(c)) for c in sorted(set(cuts))]
    at = F.col(time_col)
    runs = []
    for low, high in zip([None, *ends], [*ends, None]):
        inside = F.lit(True) if high is None else at <= high
        runs.append(rows.where((at.isNull() | inside) if low is None else (at > low) & inside))
    return runs


def deliver(rows: DataFrame, time_col: str, folder: str) -> Iterator[None]:
    """Append ``rows`` to ``folder`` delivery by delivery, with a pause after each for the stream to run."""
    for part in in_order(rows, time_col):
        part.write.mode("append").parquet(folder)
        yield


def late_upload_job(spark: SparkSession, data_dir: str, outputs, sentence_table_key=None,
                    after: Callable[[uploads.UploadJob], None] | None = None) -> uploads.UploadJob:
    """Run the upload stream over the late uploads; ``after(job)`` is called whenever it has stopped."""
    job = streams.new_upload_job(spark, data_dir, outputs, sentence_table_key)
    topic = new_work_path(spark, "late-uploads")
    for _ in deliver(read_table(spark, data_dir, "late_uploads"), "arrived_at", topic):
        stream = M.read_topic_stream(spark, "parquet", {}, "earliest", path=topic)
        uploads.start(job, stream, trigger=streams.AVAILABLE_NOW).awaitTermination()
        if after:
            after(job)
    return job


def stream_top_words_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten lemmas in the most sentences of each 30-second window, however late its messages arrive."""
    rows = uploads.read_output(late_upload_job(spark, data_dir, ["top_words"]), "top_words")
    return rows.select(key_start(F.col("batch_key")).alias("batch_start"), "word", "count")


def upload_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads counted per window and file, published, and collected as the dashboard's history."""
    root = new_work_path(spark, "upload-history")

    def collect(job: uploads.UploadJob) -> None:
        topic = job.path(f"topics/{uploads.TOPICS['document_stats']}")
        if path_exists(spark, topic):
            published = M.read_topic_stream(spark, "parquet", {"recursiveFileLookup": "true"}, "earliest", path=topic)
            results.start_history(published, f"{root}/history", f"{root}/checkpoint",
                                  streams.AVAILABLE_NOW).awaitTermination()

    late_upload_job(spark, data_dir, ["document_stats"], after=collect)
    return results.complete_totals(results.read_history(spark, f"{root}/history"))


def sentence_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence table of the late uploads, compacted after each delivery."""

    def compact(job: uploads.UploadJob) -> None:
        job.sentence_table.compact()
        job.sentence_table.remove_superseded()

    job = late_upload_job(spark, data_dir, [], uploads.SENTENCE_TABLE_KEY, compact)
    return job.sentence_table.read().select("fileName", "totalStems", "sentenceLength", "sentence", "wordArray")


def revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentences that each upload of a document added or removed against the version before it."""
    job = revisions.RevisionJob(spark, new_work_path(spark, "revisions"))
    topic = new_work_path(spark, "late-uploads")
    for _ in deliver(read_table(spark, data_dir, "late_uploads"), "arrived_at", topic):
        stream = M.read_topic_stream(spark, "parquet", {}, "earliest", path=topic)
        revisions.start(job, stream, streams.AVAILABLE_NOW).awaitTermination()
    return job.read()


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored files that the ingest job does not keep, each with the upload that replaced it."""
    job = ingest.IngestJob(root=new_work_path(spark, "ingest"))
    listing = new_work_path(spark, "stored-files")
    for _ in deliver(read_table(spark, data_dir, "stored_files"), "modificationTime", listing):
        stream = spark.readStream.schema(FS.BINARY_FILE_SCHEMA).parquet(listing)
        ingest.start(job, stream, trigger=streams.AVAILABLE_NOW).awaitTermination()
    return job.quarantined()


def ingest_office_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every stored PDF and Word file, taken into the document table and the upload topic."""
    job = office.OfficeJob(spark, new_work_path(spark, "office"))
    listing = new_work_path(spark, "office-files")
    for _ in deliver(read_table(spark, data_dir, "office_files"), "modificationTime", listing):
        stream = spark.readStream.schema(FS.BINARY_FILE_SCHEMA).parquet(listing)
        office.start(job, stream, trigger=streams.AVAILABLE_NOW).awaitTermination()
    return job.files().select("path", "fileName", "readable", "size", "fileContent")


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, as batch queries over the whole tables
# ---------------------------------------------------------------------------

# The late uploads under the name that the statements of the upload stream read.
_LATE = "WITH upload_events AS (SELECT * EXCLUDE (arrived_at) FROM late_uploads)"

STREAM_TOP_WORDS_LATE_SQL = f"{_LATE} SELECT * FROM ({streams.STREAM_TOP_WORDS_SQL})"

UPLOAD_STATS_HISTORY_SQL = f"{_LATE} SELECT * FROM ({streams.STREAM_DOCUMENT_STATS_SQL})"

SENTENCE_TABLE_COMPACTION_SQL = f"{_LATE} SELECT * FROM ({streams.STREAM_SENTENCE_TABLE_SQL})"

REVISION_CHANGES_SQL = f"{_LATE} SELECT * FROM ({streams.REVISIONS_SQL})"

INGEST_QUARANTINE_SQL = f"""
WITH v AS ({files.VALIDATE_UPLOADS_SQL})
SELECT r.path, r.fileName, r.reason, CASE WHEN r.reason = 'replaced' THEN a.path END AS replaced_by
FROM v r LEFT JOIN v a ON a.accepted AND a.fileName = r.fileName WHERE NOT coalesce(r.accepted, false)
"""
