"""Batch jobs over the message topics: decoding, publishing and dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import analytics
from docweave.plans import corpus
from docweave.plans.session import new_work_path
from docweave.sources import messages as M
from docweave.sources.tables import read_table
from docweave.streaming.batches import batch_start


def decode_uploads(spark: SparkSession, data_dir: str, mode: str = "permissive") -> DataFrame:
    """Decode the upload topic; invalid messages go to quarantine with their raw value."""
    uploads = M.one_copy(read_table(spark, data_dir, "upload_events"))
    decoded = M.decode_uploads(uploads, mode)
    if mode == "permissive":
        M.quarantine(decoded, new_work_path(spark, "upload-quarantine"))
    return decoded.select("partition", "offset", "timestamp", "valid", "fileName", "fileContent")


def decode_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the sentence topic and the statistics and word-count topics into typed rows."""
    sentences = M.one_copy(read_table(spark, data_dir, "sentence_events"))
    results = M.one_copy(read_table(spark, data_dir, "result_events"))
    return M.decode_results(sentences, F.lit("sentence")).unionByName(
        M.decode_results(results, F.col("topic")))


def _read_back(spark: SparkSession, messages: DataFrame, name: str) -> DataFrame:
    path = new_work_path(spark, name)
    M.publish(messages, "parquet", {}, path)
    return spark.read.parquet(path)


def publish_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn stored documents into upload messages, write them to a folder and read them back."""
    writes = read_table(spark, data_dir, "document_writes").withColumnRenamed("write_seq", "seq")
    return _read_back(spark, M.upload_messages(writes, "written_at", keep=("seq",)), "upload-topic")


def sink_keyed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish document writes as JSON messages keyed by file name, then read them back."""
    writes = read_table(spark, data_dir, "document_writes")
    messages = writes.select(F.col("write_seq").alias("seq"), F.col("fileName").alias("key"),
                             F.to_json(F.struct("fileName", "size", "fileContent", "uuid")).alias("value"))
    return _read_back(spark, messages, "keyed-json-topic")


def sink_keyed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the top word counts as plain-text messages, then read them back."""
    return _read_back(spark, M.keyed_count_messages(corpus.top_words(spark, data_dir)), "word-count-topic")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the newest 30-second batch that holds a valid count message."""
    results = read_table(spark, data_dir, "result_events").where(F.col("topic") == "word-counts")
    counts = M.one_copy(results)
    fields = M.decode_word_count(F.col("key"), F.col("value"))
    valid = counts.where(fields["ok"]).select(
        batch_start(F.col("timestamp")).alias("batch_start"), fields["word"].alias("word"),
        fields["count"].alias("count"), "timestamp", "partition", "offset")
    return analytics.latest_batch_values(valid, "batch_start", "word", "count",
                                         ["timestamp", "partition", "offset"])


def word_chart_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart arrays of the newest word-count snapshot."""
    return analytics.chart_series(latest_snapshot(spark, data_dir), "word", "count", 10)


DECODE_UPLOADS_SQL = """
SELECT "partition", "offset", "timestamp", valid,
       CASE WHEN valid THEN json_extract_string(value, '$.fileName') END AS fileName,
       CASE WHEN valid THEN coalesce(json_extract_string(value, '$.fileContent'), '') END AS fileContent
FROM (
  SELECT "partition", "offset", "timestamp", value,
         coalesce(json_type(value) = 'OBJECT' AND json_type(value, '$.fileName') = 'VARCHAR', false) AS valid
  FROM (SELECT DISTINCT "partition", "offset", "timestamp", CASE WHEN json_valid(value) THEN value END AS value
        FROM upload_events))
"""

DECODE_RESULTS_SQL = """
WITH s AS (
  SELECT DISTINCT topic, "partition", "offset", CASE WHEN json_valid(value) THEN value END AS value
  FROM sentence_events),
s2 AS (
  SELECT *, coalesce(json_type(value) = 'OBJECT'
      AND json_type(value, '$.fileName') = 'VARCHAR' AND json_type(value, '$.sentence') = 'VARCHAR'
      AND json_type(value, '$.words') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(value, '$.words[*]'),
                                                lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), true), false) AS ok
  FROM s),
r AS (
  SELECT DISTINCT topic, "partition", "offset", key,
         CASE WHEN topic = 'word-counts' OR json_valid(value) THEN value END AS value
  FROM result_events),
r2 AS (
  SELECT *,
    CASE WHEN topic = 'document-stats' THEN coalesce(json_type(value) = 'OBJECT'
           AND json_type(value, '$.fileName') = 'VARCHAR'
           AND json_type(value, '$.totalSentences') IN ('BIGINT', 'UBIGINT')
           AND json_type(value, '$.totalWords') IN ('BIGINT', 'UBIGINT'), false)
         WHEN topic = 'word-counts' THEN coalesce(key IS NOT NULL AND regexp_full_match(trim(value), '[0-9]+')
           AND TRY_CAST(trim(value) AS BIGINT) IS NOT NULL, false)
         ELSE false END AS ok
  FROM r)
SELECT topic, "partition", "offset", 'sentence' AS kind, NOT ok AS corrupt,
       CASE WHEN ok THEN json_extract_string(value, '$.fileName') END AS fileName,
       CASE WHEN ok THEN json_extract_string(value, '$.sentence') END AS sentence,
       CASE WHEN ok THEN json_extract_string(value, '$.words[*]') END AS words,
       NULL::BIGINT AS totalSentences, NULL::BIGINT AS totalWords, NULL::VARCHAR AS word, NULL::BIGINT AS count
FROM s2
UNION ALL
SELECT topic, "partition", "offset", topic AS kind, NOT ok AS corrupt,
       CASE WHEN ok AND topic = 'document-stats' THEN json_extract_string(value, '$.fileName') END,
       NULL, NULL,
       CASE WHEN ok AND topic = 'document-stats' THEN CAST(json_extract(value, '$.totalSentences') AS BIGINT) END,
       CASE WHEN ok AND topic = 'document-stats' THEN CAST(json_extract(value, '$.totalWords') AS BIGINT) END,
       CASE WHEN ok AND topic = 'word-counts' THEN key END,
       CASE WHEN ok AND topic = 'word-counts' THEN CAST(trim(value) AS BIGINT) END
FROM r2
"""

SINK_KEYED_COUNT_SQL = rf"""
SELECT word AS key, CAST(count AS VARCHAR) AS value FROM ({corpus.TOP_WORDS_SQL})
"""

LATEST_SNAPSHOT_SQL = """
WITH v AS (
  SELECT DISTINCT "partition", "offset", "timestamp", key, value FROM result_events WHERE topic = 'word-counts'),
ok AS (
  SELECT to_timestamp(floor(epoch_us("timestamp") / 30000000) * 30) AS batch_start, key AS word,
         CAST(trim(value) AS BIGINT) AS count, "timestamp", "partition", "offset"
  FROM v WHERE key IS NOT NULL AND regexp_full_match(trim(value), '[0-9]+') AND TRY_CAST(trim(value) AS BIGINT) IS NOT NULL)
SELECT batch_start, word, arg_max_null(count, ("timestamp", "partition", "offset")) AS count
FROM ok WHERE batch_start = (SELECT max(batch_start) FROM ok)
GROUP BY batch_start, word
"""

WORD_CHART_FEED_SQL = f"""
SELECT coalesce(list(word ORDER BY count DESC, word), []::VARCHAR[]) AS sLabel,
       coalesce(list(count ORDER BY count DESC, word), []::BIGINT[]) AS sData
FROM (SELECT * FROM ({LATEST_SNAPSHOT_SQL}) ORDER BY count DESC, word LIMIT 10)
"""
