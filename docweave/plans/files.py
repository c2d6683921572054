"""Jobs over the upload folder listing and text exports of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import keyed
from docweave.plans.session import new_work_path
from docweave.sources import delimited as D
from docweave.sources import files as FS
from docweave.sources.tables import read_table


def wholetext_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored file as one UTF-8 text row with its byte size."""
    return FS.whole_text(read_table(spark, data_dir, "stored_files"))


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored files with name, size and content type; the content is not read."""
    return FS.manifest(read_table(spark, data_dir, "stored_files").select("path", "length"))


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected uploads; the rejected ones are written to quarantine."""
    checked = FS.validate_uploads(read_table(spark, data_dir, "stored_files").select("path", "modificationTime"))
    checked.where(~F.col("accepted")).write.mode("append").parquet(new_work_path(spark, "upload-quarantine"))
    return checked


def text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's latest text as ``<fileName>.txt``, read back from the folder."""
    writes = read_table(spark, data_dir, "document_writes").select("fileName", "fileContent", "write_seq")
    latest = keyed.last_write_wins(writes, ["fileName"], ["write_seq"])
    folder = new_work_path(spark, "text-export")
    listing = new_work_path(spark, "text-export-listing")
    FS.export_texts(latest, folder).write.parquet(listing)
    return FS.read_exported_texts(spark.read.parquet(listing), folder)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents exported as ';'-delimited text with a header, then read back."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = new_work_path(spark, "csv-export")
    D.export_csv(docs, path, ";")
    return D.read_exported_csv(spark, path, "doc_id bigint, text string", ";")


FILE_MANIFEST_SQL = """
SELECT path, name AS fileName, length AS size,
       CASE lower(regexp_extract(name, '\\.([^./]*)$', 1))
         WHEN 'pdf' THEN 'application/pdf' WHEN 'txt' THEN 'text/plain' WHEN 'md' THEN 'text/markdown'
         WHEN 'csv' THEN 'text/csv'
         WHEN 'docx' THEN 'application/vnd.openxmlformats-officedocument.wordprocessingml.document'
         ELSE 'application/octet-stream' END AS contentType
FROM (SELECT *, regexp_extract(path, '[^/]*$', 0) AS name FROM stored_files)
"""

VALIDATE_UPLOADS_SQL = """
WITH f AS (SELECT path, regexp_extract(path, '[^/]*$', 0) AS fileName, modificationTime,
                  contains(path, '..') AS bad FROM stored_files),
w AS (SELECT fileName, arg_max_null(path, (modificationTime, path)) AS kept FROM f WHERE NOT bad GROUP BY fileName)
SELECT path, f.fileName, modificationTime, (NOT bad AND path = kept) AS accepted,
       CASE WHEN bad THEN 'invalid path' WHEN path <> kept THEN 'replaced' END AS reason
FROM f LEFT JOIN w USING (fileName)
"""

TEXT_EXPORT_SQL = """
SELECT fileName || '.txt' AS name, coalesce(arg_max_null(fileContent, write_seq), '') AS content
FROM document_writes
WHERE NOT contains(fileName, '/') AND NOT contains(fileName, '..')
GROUP BY fileName
"""

CSV_EXPORT_SQL = "SELECT doc_id, nullif(text, '') AS text FROM documents"
