"""Streaming jobs over the message topics and the upload folder.

Each job reads its topic table with ``readStream`` and the fixed message
schema, runs as a Structured Streaming query with a checkpoint under the
shared folder, and processes everything present (``availableNow``); the
DataFrame returned reads the job's output back.  In a deployment the same
functions in :mod:`docweave.streaming` run on Kafka topics with the
30-second trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import analytics, nlp, trends
from docweave.plans import corpus
from docweave.plans import messages as message_jobs
from docweave.plans import tables as table_jobs
from docweave.plans.session import new_work_path
from docweave.plans.storage import is_folder, path_exists, read_or_empty
from docweave.sources import messages as M
from docweave.sources.tables import read_table, table_path
from docweave.sources import files as FS
from docweave.streaming import ingest, results, uploads
from docweave.streaming.batches import batch_key, key_start

AVAILABLE_NOW = {"availableNow": True}


def table_source(spark: SparkSession, data_dir: str, table: str) -> tuple[str, dict]:
    """The folder and reader options with which a stream finds the files of a table.

    A table is one file or a folder of files.  A stream takes folders only,
    so a single file is picked by name from the folder that holds it.
    """
    path = table_path(data_dir, table)
    return (path, {}) if is_folder(spark, path) else (data_dir, {"pathGlobFilter": f"{table}.parquet"})


def topic_stream(spark: SparkSession, data_dir: str, table: str, starting: str = "earliest") -> DataFrame:
    """The message table ``table`` of a folder, subscribed to as a stream."""
    path, options = table_source(spark, data_dir, table)
    return M.read_topic_stream(spark, "parquet", options, starting, path=path)


def new_upload_job(spark: SparkSession, data_dir: str, outputs, sentence_table_key=None) -> uploads.UploadJob:
    """An upload stream job with the given outputs and the lexicons of ``data_dir``, in a new folder."""
    return uploads.UploadJob(
        root=new_work_path(spark, "upload-stream"),
        stop=nlp.load_stop_words(read_table(spark, data_dir, "stop_lists")),
        lexicon=read_table(spark, data_dir, "tag_lexicon"),
        dictionary=read_table(spark, data_dir, "lemma_dict"),
        outputs=tuple(outputs), sentence_table_key=sentence_table_key)


def upload_job(spark: SparkSession, data_dir: str, outputs, sentence_table_key=None) -> uploads.UploadJob:
    """Run the upload stream job with the given outputs over the upload topic; return the job."""
    job = new_upload_job(spark, data_dir, outputs, sentence_table_key)
    uploads.start(job, topic_stream(spark, data_dir, "upload_events"), trigger=AVAILABLE_NOW).awaitTermination()
    return job


def message_source(spark: SparkSession, data_dir: str, starting: str = "earliest") -> DataFrame:
    """The upload topic as delivered to a subscriber, from the given position."""
    root = new_work_path(spark, "message-source")
    stream = topic_stream(spark, data_dir, "upload_events", starting).drop("timestampType")
    query = (stream.writeStream.format("parquet").option("path", f"{root}/messages")
             .option("checkpointLocation", f"{root}/checkpoint").trigger(**AVAILABLE_NOW).start())
    query.awaitTermination()
    return read_or_empty(spark, f"{root}/messages",
                         "key string, value string, topic string, partition int, offset bigint, timestamp timestamp")


def stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top words, sentence lemmas and document statistics per batch: rows written per output."""
    return uploads.fan_out_summary(upload_job(spark, data_dir, uploads.FAN_OUT_OUTPUTS))


def stream_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 30-second batch, the ten lemmas in the most distinct sentences."""
    rows = uploads.read_output(upload_job(spark, data_dir, ["top_words"]), "top_words")
    return rows.select(key_start(F.col("batch_key")).alias("batch_start"), "word", "count")


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the ten words whose share of the uploaded sentences rose most clearly against the week before.

    The stream keeps one count per word and 30-second window; the texts are not read again.
    """
    counts = uploads.read_output(upload_job(spark, data_dir, ["sentence_counts"]), "sentence_counts")
    day = F.date_from_unix_date(F.floor(F.col("batch_key") / uploads.DAY_SECONDS).cast("int"))
    return trends.trending_words(counts.select(day.alias("day"), "word", "count"))


def stream_sentence_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence records with lemma sets for every decoded upload message."""
    rows = uploads.read_output(upload_job(spark, data_dir, ["sentence_lemmas"]), "sentence_lemmas")
    return rows.select("partition", "offset", "pos", "fileName", "sentence", "words")


def stream_document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 30-second batch and file name, distinct sentences and summed word-set sizes."""
    rows = uploads.read_output(upload_job(spark, data_dir, ["document_stats"]), "document_stats")
    return rows.select(key_start(F.col("batch_key")).alias("batch_start"), "fileName", "totalSentences", "totalWords")


def stream_raw_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 30-second batch, every space-separated token of the uploaded lines, counted."""
    rows = uploads.read_output(upload_job(spark, data_dir, ["raw_word_count"]), "raw_word_count")
    return rows.select(key_start(F.col("batch_key")).alias("batch_start"), "word", "count")


def stream_sentence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentence table kept from the upload stream under (fileName, totalStems, sentenceLength)."""
    job = upload_job(spark, data_dir, [], sentence_table_key=uploads.SENTENCE_TABLE_KEY)
    return job.sentence_table.read().select("fileName", "totalStems", "sentenceLength", "sentence", "wordArray")


SENTENCE_TABLE_SCHEMA = ("fileName string, totalStems int, sentenceLength int, sentence string, "
                         "wordArray array<string>")


def _index(spark: SparkSession, sentence_messages: DataFrame) -> DataFrame:
    root = new_work_path(spark, "word-index")
    results.start_index(sentence_messages, f"{root}/postings", f"{root}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return results.read_index(spark, f"{root}/postings")


def stream_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word index grown from the sentence topic."""
    return _index(spark, topic_stream(spark, data_dir, "sentence_events"))


def upload_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploads to search index: sentence records published, then indexed as word postings."""
    job = upload_job(spark, data_dir, ["sentence_lemmas"])
    topic = job.path(f"topics/{uploads.TOPICS['sentence_lemmas']}")
    if not path_exists(spark, topic):  # nothing was published
        return results.read_index(spark, topic)
    published = M.read_topic_stream(spark, "parquet", {"recursiveFileLookup": "true"}, "earliest", path=topic)
    return _index(spark, published)


def find_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The postings of the word with the most postings (ties: smallest word), with the hit count."""
    postings = stream_index(spark, data_dir)
    counts = postings.groupBy("word").agg(F.count("*").alias("numFound"))
    best = counts.orderBy(F.col("numFound").desc(), F.col("word").asc()).limit(1)
    hits = postings.join(F.broadcast(best), "word")
    return hits.select("word", "sentence", "fileName", F.col("numFound").cast("bigint"))


def stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid document-statistics message, appended once."""
    root = new_work_path(spark, "stats-history")
    messages = topic_stream(spark, data_dir, "result_events")
    results.start_history(messages, f"{root}/history", f"{root}/checkpoint", AVAILABLE_NOW).awaitTermination()
    return results.read_history(spark, f"{root}/history")


def stats_chart_feed(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Files and their sentence totals from the newest batch of statistics messages."""
    history = stats_history(spark, data_dir).withColumn("batch_key", batch_key(F.col("received_at")))
    latest = analytics.latest_rows(history, "batch_key", ["fileName"], ["received_at", "partition", "offset"])
    return analytics.chart_series(latest, "fileName", "totalSentences", limit)


def stored_file_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upload folder listing of a folder of tables, as a stream of binary-file rows."""
    path, options = table_source(spark, data_dir, "stored_files")
    return spark.readStream.schema(FS.BINARY_FILE_SCHEMA).options(**options).parquet(path)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """New stored files to document-table rows and upload messages; the accepted text files."""
    job = ingest.IngestJob(root=new_work_path(spark, "ingest"))
    ingest.start(job, stored_file_stream(spark, data_dir), trigger=AVAILABLE_NOW).awaitTermination()
    return job.document_rows()


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, as batch queries over the whole topics
# ---------------------------------------------------------------------------

# Valid upload messages, one copy each, with their window and a document id.
_UPLOADS_SQL = f"""
SELECT CAST("partition" AS BIGINT) * 1000000000000 + "offset" AS doc_id, "partition", "offset", "timestamp",
       to_timestamp(floor(epoch_us("timestamp") / 30000000) * 30) AS batch_start, fileName, fileContent
FROM ({message_jobs.DECODE_UPLOADS_SQL}) WHERE valid
"""

_UPLOAD_DOCS = f"WITH u AS ({_UPLOADS_SQL}), documents AS (SELECT doc_id, fileContent AS text FROM u)"

STREAM_DOCUMENT_STATS_SQL = f"""
{_UPLOAD_DOCS}
SELECT u.batch_start, u.fileName, count(*) AS totalSentences, CAST(sum(len(ws.words)) AS BIGINT) AS totalWords
FROM ({corpus.SENTENCE_WORD_SETS_SQL}) ws JOIN u USING (doc_id)
GROUP BY u.batch_start, u.fileName
"""

STREAM_SENTENCE_LEMMAS_SQL = f"""
{_UPLOAD_DOCS}
SELECT u."partition", u."offset", f.pos, u.fileName, l.sentence, l.words
FROM ({corpus.LEMMATIZE_SQL}) l JOIN u USING (doc_id)
JOIN (SELECT doc_id, sentence, min(pos) AS pos FROM ({corpus.SPLIT_SENTENCES_SQL}) GROUP BY doc_id, sentence) f
USING (doc_id, sentence)
"""

STREAM_TOP_WORDS_SQL = f"""
{_UPLOAD_DOCS},
c AS (SELECT u.batch_start, w.word, count(*) AS count
      FROM (SELECT doc_id, unnest(words) AS word FROM ({corpus.LEMMATIZE_SQL})) w JOIN u USING (doc_id)
      GROUP BY u.batch_start, w.word)
SELECT batch_start, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word) AS r FROM c)
WHERE r <= 10
"""

TRENDING_WORDS_SQL = f"""
{_UPLOAD_DOCS},
s AS (SELECT DATE '1970-01-01' + CAST(floor(epoch_us(u."timestamp") / 86400000000) AS INTEGER) AS day, l.words
      FROM ({corpus.LEMMATIZE_SQL}) l JOIN u USING (doc_id)),
t AS (SELECT day, count(*) AS n FROM s GROUP BY day),
w AS (SELECT day, word, count(*) AS n FROM (SELECT day, unnest(words) AS word FROM s) GROUP BY day, word),
c AS (SELECT w.day, w.word, w.n AS a, t.n AS a_all,
             coalesce((SELECT sum(n) FROM w p WHERE p.word = w.word AND p.day BETWEEN w.day - 7 AND w.day - 1), 0) AS b,
             (SELECT sum(n) FROM t p WHERE p.day BETWEEN w.day - 7 AND w.day - 1) AS b_all
      FROM w JOIN t USING (day)),
e AS (SELECT *, (a + b) / (a_all + b_all) AS share FROM c WHERE b_all > 0 AND a * b_all > b * a_all),
r AS (SELECT *, 2 * (a * ln(a / (a_all * share))
                     + CASE WHEN a_all > a THEN (a_all - a) * ln((a_all - a) / (a_all * (1 - share))) ELSE 0 END
                     + CASE WHEN b > 0 THEN b * ln(b / (b_all * share)) ELSE 0 END
                     + CASE WHEN b_all > b THEN (b_all - b) * ln((b_all - b) / (b_all * (1 - share))) ELSE 0 END) AS score
      FROM e)
SELECT day, rank, word, a AS count, CAST(b AS BIGINT) AS before, score FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY round(score, 3) DESC, word) AS rank FROM r)
WHERE rank <= 10
"""

# What each upload changed against the version of its document before it.
REVISIONS_SQL = f"""
{_UPLOAD_DOCS},
s AS (SELECT DISTINCT doc_id, sentence FROM ({corpus.SPLIT_SENTENCES_SQL})),
v AS (SELECT doc_id, fileName, "partition", "offset",
             lag(doc_id) OVER (PARTITION BY fileName ORDER BY "timestamp", "partition", "offset") AS earlier FROM u)
SELECT v.fileName, v."partition", v."offset", n.sentence, 'added' AS change
FROM v JOIN s n USING (doc_id) LEFT JOIN s o ON o.doc_id = v.earlier AND o.sentence = n.sentence WHERE o.doc_id IS NULL
UNION ALL
SELECT v.fileName, v."partition", v."offset", o.sentence, 'removed'
FROM v JOIN s o ON o.doc_id = v.earlier LEFT JOIN s n ON n.doc_id = v.doc_id AND n.sentence = o.sentence
WHERE n.doc_id IS NULL
"""

STREAM_RAW_WORD_COUNT_SQL = f"""
WITH u AS ({_UPLOADS_SQL})
SELECT batch_start, word, count(*) AS count FROM (
  SELECT batch_start,
         unnest(CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM (SELECT batch_start, unnest(string_split(fileContent, chr(10))) AS line FROM u))
GROUP BY batch_start, word
"""

STREAM_FAN_OUT_SQL = f"""
WITH w AS (SELECT DISTINCT batch_start FROM ({_UPLOADS_SQL})),
t AS (SELECT batch_start, count(*) AS n FROM ({STREAM_TOP_WORDS_SQL}) GROUP BY batch_start),
l AS (SELECT to_timestamp(floor(epoch_us(x."timestamp") / 30000000) * 30) AS batch_start, count(*) AS n
      FROM ({STREAM_SENTENCE_LEMMAS_SQL}) s JOIN ({_UPLOADS_SQL}) x USING ("partition", "offset")
      GROUP BY 1),
d AS (SELECT batch_start, count(*) AS n FROM ({STREAM_DOCUMENT_STATS_SQL}) GROUP BY batch_start)
SELECT w.batch_start, 'top_words' AS output, coalesce(t.n, 0) AS rows FROM w LEFT JOIN t USING (batch_start)
UNION ALL
SELECT w.batch_start, 'sentence_lemmas', coalesce(l.n, 0) FROM w LEFT JOIN l USING (batch_start)
UNION ALL
SELECT w.batch_start, 'document_stats', coalesce(d.n, 0) FROM w LEFT JOIN d USING (batch_start)
"""

STREAM_SENTENCE_TABLE_SQL = f"""
{_UPLOAD_DOCS},
s AS (SELECT u.fileName, l.sentence, l.words, CAST(len(l.words) AS INTEGER) AS totalStems,
             CAST(length(l.sentence) AS INTEGER) AS sentenceLength, u."timestamp", u."partition", u."offset", l.pos
      FROM ({corpus.LEMMATIZE_SQL}) l JOIN u USING (doc_id))
SELECT fileName, totalStems, sentenceLength,
       arg_max_null(sentence, ("timestamp", "partition", "offset", pos)) AS sentence,
       arg_max_null(words, ("timestamp", "partition", "offset", pos)) AS wordArray
FROM s GROUP BY fileName, totalStems, sentenceLength
"""

UPLOAD_SEARCH_INDEX_SQL = f"""
SELECT DISTINCT word, sentence, fileName
FROM (SELECT unnest(words) AS word, sentence, fileName FROM ({STREAM_SENTENCE_LEMMAS_SQL}))
"""

STREAM_INDEX_SQL = f"""
SELECT DISTINCT word, sentence, fileName
FROM (SELECT unnest(words) AS word, sentence, fileName FROM ({table_jobs.SENTENCE_MESSAGES_SQL}))
WHERE word IS NOT NULL
"""

FIND_SENTENCES_SQL = f"""
WITH p AS ({STREAM_INDEX_SQL}),
b AS (SELECT word, count(*) AS numFound FROM p GROUP BY word ORDER BY numFound DESC, word LIMIT 1)
SELECT p.word, p.sentence, p.fileName, b.numFound FROM p JOIN b USING (word)
"""

STATS_HISTORY_SQL = """
WITH r AS (
  SELECT DISTINCT "partition", "offset", "timestamp", CASE WHEN json_valid(value) THEN value END AS value
  FROM result_events WHERE topic = 'document-stats')
SELECT "partition", "offset", "timestamp" AS received_at, json_extract_string(value, '$.fileName') AS fileName,
       CAST(json_extract(value, '$.totalSentences') AS BIGINT) AS totalSentences,
       CAST(json_extract(value, '$.totalWords') AS BIGINT) AS totalWords
FROM r
WHERE coalesce(json_type(value) = 'OBJECT' AND json_type(value, '$.fileName') = 'VARCHAR'
      AND json_type(value, '$.totalSentences') IN ('BIGINT', 'UBIGINT')
      AND json_type(value, '$.totalWords') IN ('BIGINT', 'UBIGINT'), false)
"""

STATS_CHART_FEED_SQL = f"""
WITH h AS (SELECT *, to_timestamp(floor(epoch_us(received_at) / 30000000) * 30) AS b FROM ({STATS_HISTORY_SQL})),
l AS (SELECT fileName, arg_max_null(totalSentences, (received_at, "partition", "offset")) AS totalSentences
      FROM h WHERE b = (SELECT max(b) FROM h) GROUP BY fileName),
t AS (SELECT * FROM l ORDER BY totalSentences DESC, fileName LIMIT 10)
SELECT coalesce(list(fileName ORDER BY totalSentences DESC, fileName), []::VARCHAR[]) AS sLabel,
       coalesce(list(totalSentences ORDER BY totalSentences DESC, fileName), []::BIGINT[]) AS sData
FROM t
"""

MESSAGE_SOURCE_SQL = 'SELECT key, value, topic, "partition", "offset", "timestamp" FROM upload_events'
