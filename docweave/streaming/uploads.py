"""The upload stream job: decode, split and lemmatise once, write every result.

One ``foreachBatch`` function serves all upload pipelines (top words,
sentence lemmas, document statistics, raw word counts and the sentence
table), so the text work runs once per micro-batch however many outputs are
asked for.  Per micro-batch:

1. decode the messages; undecodable ones go to quarantine with their raw
   value (``quarantine/micro_batch=N``);
2. store the decoded messages under ``store/micro_batch=N`` and the windows
   they fall in under ``windows/day=D/micro_batch=N`` (a small log);
3. read back every stored message of the windows this micro-batch touched,
   opening only the log of their days and the store partitions it names for
   them, one copy per message;
4. compute the asked-for outputs of those windows into
   ``<output>/micro_batch=N`` and publish their messages.

A window is thus always computed from all of its messages, even when they
arrive over several micro-batches; readers take each window's rows from the
newest micro-batch that wrote it.  Every write of micro-batch ``N`` replaces
its own partition, so replaying it after a failure rewrites exactly what it
wrote before.  Progress lives in
the stream checkpoint, so a restart continues where the last committed
micro-batch ended.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docweave.functions import text as T
from docweave.operators import keyed, nlp
from docweave.plans.storage import read_or_empty
from docweave.streaming.changelog import ChangeLog
from docweave.sources import messages as M
from docweave.streaming.batches import batch_key, key_start, overwrite_partitions

OUTPUTS = ("top_words", "sentence_lemmas", "sentence_counts", "document_stats", "raw_word_count")
FAN_OUT_OUTPUTS = ("top_words", "sentence_lemmas", "document_stats")
LEMMA_OUTPUTS = {"top_words", "sentence_lemmas", "sentence_counts"}
SENTENCE_TABLE_KEY = ("fileName", "totalStems", "sentenceLength")
SENTENCE_ORDER = ("timestamp", "partition", "offset", "pos")
SENTENCE_TABLE_SCHEMA = ("fileName string, totalStems int, sentenceLength int, sentence string, "
                         "wordArray array<string>, timestamp timestamp, partition int, offset bigint, pos int")

# A folder topic deals its messages over this many partitions.
TOPIC_PARTITIONS = 64
# Offsets of one micro-batch in a partition of a folder topic start at a multiple of this.
BATCH_OFFSETS = 1 << 36
DAY_SECONDS = 86_400

MESSAGE_KEYS = ("batch_key", "partition", "offset", "timestamp", "fileName")

# Topics the job publishes to, by output.
TOPICS = {"top_words": "word-counts", "sentence_lemmas": "sentence-words", "document_stats": "document-stats"}


@dataclass
class UploadJob:
    """Settings and lexicons of one upload stream job.

    ``root`` is the job's folder on shared storage; it holds the message
    store, the outputs, the published topics, the quarantine, the sentence
    table and (by default) the stream checkpoint.  ``publish_format`` and
    ``publish_options`` name the topic sink (``kafka`` in a deployment); by
    default topics are folders under ``root/topics``.
    """

    root: str
    stop: DataFrame
    lexicon: DataFrame
    dictionary: DataFrame
    outputs: Sequence[str] = FAN_OUT_OUTPUTS
    k: int = 10
    sentence_table_key: Sequence[str] | None = None
    publish_format: str = "parquet"
    publish_options: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @cached_property
    def sentence_table(self) -> ChangeLog:
        key = self.sentence_table_key or SENTENCE_TABLE_KEY
        return ChangeLog(self.stop.sparkSession, self.path("sentence_table"), key, SENTENCE_ORDER, SENTENCE_TABLE_SCHEMA)

    # -- one micro-batch ---------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch of upload messages (the ``foreachBatch`` body)."""
        spark = batch.sparkSession
        tag = F.lit(batch_id).cast("bigint")
        decoded = M.decode_uploads(batch).withColumns({"batch_key": batch_key(F.col("timestamp")), "micro_batch": tag})
        decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            overwrite_partitions(decoded.where(~F.col("valid")).select(
                "partition", "offset", "timestamp", "value", "micro_batch"), self.path("quarantine"), ["micro_batch"])
            valid = decoded.where(F.col("valid")).select(*MESSAGE_KEYS, "fileContent", "micro_batch")
            overwrite_partitions(valid, self.path("store"), ["micro_batch"])
            day = F.floor(F.col("batch_key") / DAY_SECONDS).cast("int")
            windows = valid.select("batch_key").distinct().select("batch_key", day.alias("day"), tag.alias("micro_batch"))
            overwrite_partitions(windows.coalesce(1), self.path("windows"), ["day", "micro_batch"])
            days = [r[0] for r in valid.select(day).distinct().collect()]
        finally:
            decoded.unpersist()
        if not days:
            return
        log = spark.read.schema("batch_key bigint, day int, micro_batch bigint").option("basePath", self.path("windows"))
        log = log.parquet(*[f"{self.path('windows')}/day={d}" for d in sorted(days)])
        touched = log.where(F.col("micro_batch") == batch_id).select("batch_key")
        holders = log.join(touched, "batch_key", "left_semi")
        sources = sorted(r[0] for r in holders.select("micro_batch").distinct().collect())
        store = self.path("store")
        stored = spark.read.option("basePath", store).parquet(*[f"{store}/micro_batch={m}" for m in sources])
        stored = stored.join(touched, "batch_key", "left_semi")
        self.write_windows(stored.dropDuplicates(["partition", "offset"]).drop("micro_batch"), batch_id)

    # -- the results of whole windows -------------------------------------

    def write_windows(self, messages: DataFrame, batch_id: int) -> None:
        """Compute the asked-for outputs of the windows in ``messages`` and write them.

        ``messages`` comes hash-partitioned on (partition, offset) from the
        deduplication, so the per-message text work needs no further
        exchange.  Every output goes to its ``micro_batch=batch_id``
        partition.
        """
        wanted = set(self.outputs)
        self._batch_id = batch_id
        texts = messages.select(*MESSAGE_KEYS, F.col("fileContent").alias("text"))
        cached = []
        try:
            if wanted & {*LEMMA_OUTPUTS, "document_stats"} or self.sentence_table_key:
                sentences = nlp.first_sentence_rows(texts, MESSAGE_KEYS)
                sets = nlp.word_sets(sentences, self.stop, MESSAGE_KEYS).persist(StorageLevel.MEMORY_AND_DISK)
                cached.append(sets)
                if "document_stats" in wanted:
                    stats = sets.groupBy("batch_key", "fileName").agg(
                        F.count("*").alias("totalSentences"), F.sum(F.size("words")).cast("bigint").alias("totalWords"))
                    self._emit("document_stats", stats, F.col("fileName"),
                               F.to_json(F.struct("fileName", "totalSentences", "totalWords")))
                if wanted & LEMMA_OUTPUTS or self.sentence_table_key:
                    lemmas = nlp.lemmatize(sets, self.lexicon, self.dictionary, MESSAGE_KEYS)
                    lemmas = lemmas.select(*MESSAGE_KEYS, F.col("pos").cast("int"), "sentence", "words")
                    lemmas = lemmas.persist(StorageLevel.MEMORY_AND_DISK)
                    cached.append(lemmas)
                    if "sentence_lemmas" in wanted:
                        self._emit("sentence_lemmas", lemmas, F.col("fileName"),
                                   F.to_json(F.struct("fileName", "sentence", "words")))
                    if "top_words" in wanted:
                        best = window_top_words(lemmas, self.k)
                        self._emit("top_words", best, F.col("word"), F.col("count").cast("string"))
                    if "sentence_counts" in wanted:
                        self._emit("sentence_counts", window_sentence_counts(lemmas))
                    if self.sentence_table_key:
                        self._upsert_sentences(lemmas)
            if "raw_word_count" in wanted:
                self._emit("raw_word_count", window_raw_word_count(texts))
        finally:
            for df in cached:
                df.unpersist()

    def _emit(self, output: str, rows: DataFrame, key=None, value=None) -> None:
        """Write the output's rows of the touched windows, then publish its messages."""
        tag = F.lit(self._batch_id).cast("bigint").alias("micro_batch")
        overwrite_partitions(rows.select("*", tag), self.path(output), ["micro_batch"])
        if key is None:
            return
        messages = rows.select("batch_key", key.cast("string").alias("key"), value.alias("value"))
        if self.publish_format == "kafka":
            M.publish(messages, "kafka", {**self.publish_options, "topic": TOPICS[output]})
            return
        # A folder topic keeps the message schema, so a consumer reads it like the broker's topic.
        # Offsets follow from the messages alone: a replayed micro-batch gives each the same one.
        dealt = messages.withColumn("partition", F.pmod(F.hash("batch_key", "key", "value"), F.lit(TOPIC_PARTITIONS)))
        place = F.row_number().over(Window.partitionBy("partition").orderBy("batch_key", "key", "value"))
        topic = dealt.select(
            "key", "value", F.lit(TOPICS[output]).alias("topic"), "partition",
            (F.lit(self._batch_id).cast("bigint") * BATCH_OFFSETS + place - 1).alias("offset"),
            key_start(F.col("batch_key")).alias("timestamp"), F.lit(0).alias("timestampType"), tag)
        overwrite_partitions(topic, self.path(f"topics/{TOPICS[output]}"), ["micro_batch"])

    def _upsert_sentences(self, lemmas: DataFrame) -> None:
        """Log this micro-batch's sentence rows; the table merges them on read."""
        self.sentence_table.write(keyed.sentence_rows(lemmas), self._batch_id)


def window_top_words(lemmas: DataFrame, k: int) -> DataFrame:
    """Per window, the ``k`` lemmas in the most (message, sentence) rows; ties by word.

    The counts are partial per task before the shuffle on (window, word);
    the rank filter then keeps ``k`` rows per window, limited per task
    before the shuffle on the window.
    """
    counts = lemmas.select("batch_key", F.explode("words").alias("word")).groupBy("batch_key", "word").count()
    order = Window.partitionBy("batch_key").orderBy(F.col("count").desc(), F.col("word").asc())
    ranked = counts.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    return ranked.select("batch_key", "word", F.col("count").cast("bigint"))


def window_sentence_counts(lemmas: DataFrame) -> DataFrame:
    """Per window, the (message, sentence) rows that hold each lemma; a null word counts all of them."""
    words = F.concat("words", F.array(F.lit(None).cast("string")))
    return lemmas.select("batch_key", F.explode(words).alias("word")).groupBy("batch_key", "word").count()


def window_raw_word_count(texts: DataFrame) -> DataFrame:
    """Per window, every space-separated token of the message lines, counted, case kept."""
    lines = texts.select("batch_key", F.explode(T.lines(F.col("text"))).alias("line"))
    words = lines.select("batch_key", F.explode(T.split_on_space(F.col("line"))).alias("word"))
    return words.groupBy("batch_key", "word").agg(F.count("*").cast("bigint").alias("count"))


def start(job: UploadJob, uploads: DataFrame, checkpoint: str | None = None, trigger: dict | None = None):
    """Start the job on a stream of upload messages and return the running query.

    Messages may come in any order and however late; replayed copies are
    dropped when a window's messages are read back.  ``trigger`` defaults to
    the 30-second processing-time trigger; pass ``{"availableNow": True}``
    to process what is there and stop.
    """
    writer = (uploads.writeStream.foreachBatch(job.process)
              .option("checkpointLocation", checkpoint or job.path("checkpoint")))
    return writer.trigger(**(trigger or {"processingTime": "30 seconds"})).start()


OUTPUT_SCHEMAS = {
    "top_words": "batch_key bigint, word string, count bigint",
    "sentence_lemmas": ("batch_key bigint, partition int, offset bigint, timestamp timestamp, fileName string, "
                        "pos int, sentence string, words array<string>"),
    "sentence_counts": "batch_key bigint, word string, count bigint",
    "document_stats": "batch_key bigint, fileName string, totalSentences bigint, totalWords bigint",
    "raw_word_count": "batch_key bigint, word string, count bigint",
}


def read_output(job: UploadJob, output: str) -> DataFrame:
    """The rows an output holds for all windows so far.

    A window recomputed by a later micro-batch has rows in several
    ``micro_batch`` partitions; the newest is its result.  The newest
    micro-batch per window is one small aggregate, semi-joined back.
    """
    spark = job.stop.sparkSession
    rows = read_or_empty(spark, job.path(output), OUTPUT_SCHEMAS[output] + ", micro_batch bigint")
    newest = rows.groupBy("batch_key").agg(F.max("micro_batch").alias("micro_batch"))
    return rows.join(newest, ["batch_key", "micro_batch"], "left_semi").drop("micro_batch")


def fan_out_summary(job: UploadJob) -> DataFrame:
    """Per window with a decoded message and per output, the number of rows written."""
    spark = job.stop.sparkSession
    windows = read_or_empty(spark, job.path("windows"), "batch_key bigint").select("batch_key").distinct()
    slots = windows.select("batch_key", F.explode(F.array(*[F.lit(o) for o in job.outputs])).alias("output"))
    counts = None
    for output in job.outputs:
        per_window = read_output(job, output).groupBy("batch_key").count().withColumn("output", F.lit(output))
        counts = per_window if counts is None else counts.unionByName(per_window)
    joined = slots.join(counts, ["batch_key", "output"], "left")
    return joined.select(key_start(F.col("batch_key")).alias("batch_start"), "output",
                         F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows"))
