"""Jobs that keep and read the document, sentence and feed tables."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import keyed
from docweave.plans import features as feature_jobs
from docweave.plans.session import new_work_path
from docweave.plans.storage import VersionedTable
from docweave.sources import messages as M
from docweave.sources import tables as S

DOCUMENT_KEY = ("fileName", "size")
SENTENCE_KEY = ("fileName", "totalStems", "sentenceLength")
DOCUMENT_COLUMNS = ("fileName", "size", "fileContent", "uuid", "write_seq")
SENTENCE_COLUMNS = ("fileName", "totalStems", "sentenceLength", "sentence", "wordArray")

UTC = dt.timezone.utc


def document_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Apply the document write log to an empty table; return the table."""
    table = VersionedTable(spark, new_work_path(spark, "documents"))
    writes = keyed.document_rows(S.read_table(spark, data_dir, "document_writes"))
    keyed.upsert(table, writes.select(*DOCUMENT_COLUMNS), DOCUMENT_KEY, ["write_seq"])
    return table


def document_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table after all writes: last write wins on (fileName, size)."""
    return document_table(spark, data_dir).read()


def sentence_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded, intact sentence messages, one per message identity."""
    events = M.one_copy(S.read_table(spark, data_dir, "sentence_events"))
    fields = M.decode_sentence(F.col("value"))
    return events.where(fields["ok"]).select(
        "timestamp", "partition", "offset", fields["fileName"].alias("fileName"),
        fields["sentence"].alias("sentence"), fields["words"].alias("words"))


def sentence_table(spark: SparkSession, data_dir: str, key=SENTENCE_KEY) -> VersionedTable:
    """Apply the sentence messages to an empty sentence table; return the table."""
    table = VersionedTable(spark, new_work_path(spark, "sentences"))
    rows = keyed.sentence_rows(sentence_messages(spark, data_dir))
    changes = rows.select(*SENTENCE_COLUMNS, "timestamp", "partition", "offset")
    keyed.upsert(table, changes, list(key), ["timestamp", "partition", "offset"])
    return table


def sentence_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence table: last write wins under (fileName, totalStems, sentenceLength)."""
    return sentence_table(spark, data_dir).read().select(*SENTENCE_COLUMNS)


def delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without those labelled toxic."""
    docs = S.read_table(spark, data_dir, "documents")
    toxic = S.read_table(spark, data_dir, "labels").where(F.col("toxic") == 1)
    return keyed.delete_by_key(docs, toxic, "doc_id")


def document_lookup(spark: SparkSession, data_dir: str, name: str = "team-handbook.pdf") -> DataFrame:
    """Stored documents named ``name`` (exact match), with projection."""
    table = document_upsert(spark, data_dir)
    return table.where(F.col("fileName") == name).select("fileName", "size", "fileContent")


def sentence_lookup(spark: SparkSession, data_dir: str, name: str = "team-handbook.pdf",
                    total_stems: int = 2, sentence_length: int = 10) -> DataFrame:
    """The sentence record stored under (name, total_stems, sentence_length)."""
    table = sentence_upsert(spark, data_dir)
    return table.where((F.col("fileName") == name) & (F.col("totalStems") == total_stems)
                       & (F.col("sentenceLength") == sentence_length))


def feed_append_ids(spark: SparkSession, data_dir: str,
                    cutoff: dt.datetime = dt.datetime(2026, 2, 28, tzinfo=UTC)) -> DataFrame:
    """Append the feeds posted from ``cutoff`` on to the feed table with new ids.

    The feeds posted before ``cutoff`` are the stored table; the later ones
    arrive without ids, get ``m + 1, m + 2, ...`` (m the greatest stored
    id) in (posted_at, feed_id) order, and are appended.  The rows returned
    are the appended ones, read back from the table.
    """
    feeds = S.read_table(spark, data_dir, "feeds")
    path = new_work_path(spark, "feeds")
    S.append_to_folder(feeds.where(F.col("posted_at") < F.lit(cutoff)), path)
    highest = spark.read.parquet(path).agg(F.max("feed_id")).first()[0] or 0
    arriving = feeds.where(F.col("posted_at") >= F.lit(cutoff))
    numbered = keyed.assign_ids(arriving, highest, [F.col("posted_at").asc(), F.col("feed_id").asc()], "new_id")
    S.append_to_folder(numbered.drop("feed_id").withColumnRenamed("new_id", "feed_id").select(*feeds.columns), path)
    table = spark.read.parquet(path)
    return table.where(F.col("feed_id") > highest).select("feed_id", "feedContent", "category")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A projected scan of the document write log."""
    return S.table_scan(spark, S.table_path(data_dir, "document_writes"), ["fileName", "size", "write_seq"])


def sql_source_view(spark: SparkSession, data_dir: str, min_size: int = 1000) -> DataFrame:
    """The write log as view ``docs``, queried with a bound parameter."""
    S.register_view(spark, "docs", S.table_path(data_dir, "document_writes"))
    return S.query_view(spark, "SELECT fileName, size, write_seq FROM docs WHERE size >= :min_size",
                        {"min_size": min_size})


def table_append(spark: SparkSession, data_dir: str,
                 split: dt.datetime = dt.datetime(2026, 2, 15, tzinfo=UTC)) -> DataFrame:
    """Append the write log to a new named table in two runs, then read it."""
    writes = S.read_table(spark, data_dir, "document_writes")
    name = f"document_log_{uuid.uuid4().hex[:12]}"
    location = new_work_path(spark, name)
    S.append_to_table(writes.where(F.col("written_at") < F.lit(split)), name, location=location)
    S.append_to_table(writes.where(~(F.col("written_at") < F.lit(split))), name, location=location)
    return spark.table(name)


def parquet_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the TF-IDF rows to one folder in two runs (odd, then even ids) and read it."""
    rows = feature_jobs.tf_idf(spark, data_dir)
    path = new_work_path(spark, "tf-idf")
    S.append_to_folder(rows.where(F.col("doc_id") % 2 != 0), path)
    S.append_to_folder(rows.where(F.col("doc_id") % 2 == 0), path)
    return spark.read.parquet(path)


def document_tfidf_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch feature job over the document table: hashed TF-IDF, appended to a folder."""
    docs = document_upsert(spark, data_dir)
    return feature_jobs.document_features(spark, docs, new_work_path(spark, "document-features"))


DOCUMENT_UPSERT_SQL = """
SELECT fileName, size, arg_max_null(fileContent, write_seq) AS fileContent, arg_max_null(uuid, write_seq) AS uuid,
       max(write_seq) AS write_seq
FROM document_writes GROUP BY fileName, size
"""

DOCUMENT_LOOKUP_SQL = f"""
SELECT fileName, size, fileContent FROM ({DOCUMENT_UPSERT_SQL}) WHERE fileName = 'team-handbook.pdf'
"""

SENTENCE_MESSAGES_SQL = """
SELECT "timestamp", "partition", "offset", json_extract_string(value, '$.fileName') AS fileName,
       json_extract_string(value, '$.sentence') AS sentence, json_extract_string(value, '$.words[*]') AS words
FROM (SELECT DISTINCT "timestamp", "partition", "offset", CASE WHEN json_valid(value) THEN value END AS value
      FROM sentence_events)
WHERE coalesce(json_type(value) = 'OBJECT' AND json_type(value, '$.fileName') = 'VARCHAR'
      AND json_type(value, '$.sentence') = 'VARCHAR' AND json_type(value, '$.words') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(value, '$.words[*]'),
                                                lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true), false)
"""

SENTENCE_UPSERT_SQL = f"""
SELECT fileName, totalStems, sentenceLength,
       arg_max_null(sentence, ("timestamp", "partition", "offset")) AS sentence,
       arg_max_null(words, ("timestamp", "partition", "offset")) AS wordArray
FROM (SELECT *, CAST(len(words) AS INTEGER) AS totalStems, CAST(length(sentence) AS INTEGER) AS sentenceLength
      FROM ({SENTENCE_MESSAGES_SQL}))
GROUP BY fileName, totalStems, sentenceLength
"""

SENTENCE_LOOKUP_SQL = f"""
SELECT * FROM ({SENTENCE_UPSERT_SQL})
WHERE fileName = 'team-handbook.pdf' AND totalStems = 2 AND sentenceLength = 10
"""

DELETE_BY_KEY_SQL = """
SELECT * FROM documents d
WHERE NOT EXISTS (SELECT 1 FROM labels l WHERE l.toxic = 1 AND l.doc_id = d.doc_id)
"""

FEED_APPEND_IDS_SQL = """
SELECT (SELECT coalesce(max(feed_id), 0) FROM feeds WHERE posted_at < TIMESTAMPTZ '2026-02-28 00:00:00+00')
       + row_number() OVER (ORDER BY posted_at, feed_id) AS feed_id, feedContent, category
FROM feeds WHERE posted_at >= TIMESTAMPTZ '2026-02-28 00:00:00+00'
"""

TABLE_SCAN_SQL = "SELECT fileName, size, write_seq FROM document_writes"

SQL_SOURCE_VIEW_SQL = "SELECT fileName, size, write_seq FROM document_writes WHERE size >= 1000"

TABLE_APPEND_SQL = "SELECT fileName, size, fileContent, uuid, written_at, write_seq FROM document_writes"
PARQUET_APPEND_SQL = feature_jobs.TF_IDF_SQL
