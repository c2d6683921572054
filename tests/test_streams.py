"""Streaming jobs: per-window results, restarts from the checkpoint and replays."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from docweave.plans import streams
from docweave.sources import files as FS
from docweave.sources import messages as M
from docweave.streaming import ingest, uploads
from tests.conftest import data_dir, duck, rows_of, sql_rows

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 2, 1, 12, 0, 0, tzinfo=UTC)
A_TXT = "The cat saw the cat. Cats ran and a cat runs! The cat saw the cat."
STOP = ["the", "a", "and", "of", "on", ".", ",", "!", "?"]
TAGS = [("cats", "NNS"), ("dogs", "NNS"), ("ran", "VBD"), ("runs", "VBZ"), ("saw", "VBD"), ("sat", "VBD")]
LEMMAS = [("cats", "NNS", "cat"), ("dogs", "NNS", "dog"), ("ran", "VBD", "run"), ("runs", "VBZ", "run"),
          ("saw", "VBD", "see"), ("saw", "NN", "saw"), ("sat", "VBD", "sit")]


def upload(offset, seconds, value, partition=0):
    return (None, value, "file-upload", partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def doc(name, content):
    return json.dumps({"fileName": name, "fileContent": content})


# Made-up upload messages in three files.  Window 0 gets a.txt twice, once
# in each of the first two files; window 1 gets a.txt once, a replayed copy
# of offset 0 and three undecodable messages; window 2 only an empty text.
FILES = [
    [upload(0, 0, doc("a.txt", A_TXT))],
    [upload(1, 5, doc("a.txt", A_TXT)), upload(2, 31, doc("a.txt", A_TXT)), upload(0, 0, doc("a.txt", A_TXT)),
     upload(3, 32, "{bad"), upload(4, 32, None), upload(5, 33, json.dumps({"filename": "x.txt"}))],
    [upload(6, 65, doc("c.txt", ""))],
]


def stage(spark, folder, files, first=0):
    for i, rows in enumerate(files, start=first):
        spark.createDataFrame(rows, M.MESSAGE_SCHEMA).coalesce(1).write.parquet(f"{folder}/file-{i}")


def job_for(spark, root, outputs=uploads.OUTPUTS, **kw):
    return uploads.UploadJob(
        root=root, stop=spark.createDataFrame([(w,) for w in STOP], "word string"),
        lexicon=spark.createDataFrame(TAGS, "word string, tag string"),
        dictionary=spark.createDataFrame(LEMMAS, "word string, tag string, lemma string"), outputs=outputs, **kw)


def run(job, spark, folder, checkpoint):
    stream = M.read_topic_stream(spark, "parquet", {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"},
                                 "earliest", path=folder)
    uploads.start(job, stream, checkpoint, {"availableNow": True}).awaitTermination()


def window(seconds):
    start = T0 + dt.timedelta(seconds=seconds)
    return start.replace(second=start.second - start.second % 30, tzinfo=None)


def table(job, output):
    return uploads.read_output(job, output).withColumn("batch_start", F.col("batch_key").cast("timestamp"))


def test_windows_restart_and_replay(spark, scratch):
    source = f"{scratch}/topic"
    stage(spark, source, FILES[:1])
    job = job_for(spark, f"{scratch}/job", sentence_table_key=uploads.SENTENCE_TABLE_KEY)
    run(job, spark, source, f"{scratch}/job/checkpoint")
    stage(spark, source, FILES[1:], first=1)
    run(job, spark, source, f"{scratch}/job/checkpoint")

    top = {(r.batch_start, r.word): r["count"] for r in table(job, "top_words").collect()}
    assert {w: c for (b, w), c in top.items() if b == window(0)} == {
        "cat": 4, "run": 2, "see": 2}
    assert {w: c for (b, w), c in top.items() if b == window(31)} == {"cat": 2, "run": 1, "see": 1}
    assert not [k for k in top if k[0] == window(65)]
    stats = sorted((r.batch_start, r.fileName, r.totalSentences, r.totalWords)
                   for r in table(job, "document_stats").collect())
    assert stats == [(window(0), "a.txt", 4, 12), (window(31), "a.txt", 2, 6)]
    summary = {(r.batch_start, r.output): r.rows for r in uploads.fan_out_summary(job).collect()}
    assert summary[(window(65), "top_words")] == 0 and summary[(window(65), "sentence_lemmas")] == 0
    assert summary[(window(0), "sentence_lemmas")] == 4
    assert spark.read.parquet(job.path("quarantine")).count() == 3
    assert job.sentence_table.read().count() == 2

    # One run over all files at once gives the same outputs.
    whole = f"{scratch}/whole"
    stage(spark, whole, FILES)
    again = job_for(spark, f"{scratch}/job2")
    run(again, spark, whole, f"{scratch}/job2/checkpoint")
    for output in uploads.OUTPUTS:
        assert rows_of(uploads.read_output(again, output)) == rows_of(uploads.read_output(job, output))


def test_replayed_micro_batch_rewrites_its_partitions(spark, scratch):
    job = job_for(spark, f"{scratch}/job")
    batch = spark.createDataFrame(FILES[0] + FILES[1], M.MESSAGE_SCHEMA)
    job.process(batch, 0)
    first = rows_of(table(job, "top_words"))
    stored = spark.read.parquet(job.path("store")).count()
    job.process(batch, 0)
    assert rows_of(table(job, "top_words")) == first
    assert spark.read.parquet(job.path("store")).count() == stored


def test_uploads_stream_equals_batch_sql(spark):
    d = data_dir("sf0.001")
    con = duck(d)
    assert rows_of(streams.stream_top_words(spark, d)) == sql_rows(con, streams.STREAM_TOP_WORDS_SQL)
    assert rows_of(streams.stream_document_stats(spark, d)) == sql_rows(con, streams.STREAM_DOCUMENT_STATS_SQL)


SENTENCE = "sentence-words"


def sentence(offset, value, partition=0, seconds=0):
    return (None, value, SENTENCE, partition, offset, T0 + dt.timedelta(seconds=seconds), 0)


def test_subscribe_latest_skips_stored_messages(spark, scratch):
    source = f"{scratch}/topic"
    stage(spark, source, FILES)
    for starting, expected in (("latest", 0), ("earliest", 8)):
        stream = M.read_topic_stream(spark, "parquet", {"recursiveFileLookup": "true"}, starting, path=source)
        out = f"{scratch}/{starting}"
        query = (stream.writeStream.format("parquet").option("path", out)
                 .option("checkpointLocation", f"{out}-ck").trigger(availableNow=True).start())
        query.awaitTermination()
        got = spark.read.schema(M.MESSAGE_SCHEMA).parquet(out).count() if os.path.exists(out) else 0
        assert got == expected


@pytest.mark.parametrize("name", ["stream_index", "stats_history", "stream_raw_word_count", "message_source"])
def test_stream_jobs_against_sql(spark, name):
    d = data_dir("sf0.001")
    assert rows_of(getattr(streams, name)(spark, d)) == sql_rows(duck(d), getattr(streams, name.upper() + "_SQL"))


def test_ingest_equals_batch_composition(spark):
    from docweave.sources.tables import read_table

    d = data_dir("sf0.001")
    got = streams.stream_ingest(spark, d)
    stored = read_table(spark, d, "stored_files")
    accepted = FS.validate_uploads(stored.select("path", "modificationTime")).where("accepted").select("path")
    text = FS.whole_text(stored.join(accepted, "path")).where(
        FS.extension(F.col("fileName")).isin("txt", "md"))
    expected = text.join(stored.select("path", "modificationTime"), "path").select(
        "fileName", "size", "fileContent",
        F.date_format("modificationTime", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("key"))
    assert rows_of(got) == rows_of(expected)
    assert got.count() > 0


def test_change_log_merges_on_read_and_compacts(spark, scratch):
    from docweave.streaming.changelog import ChangeLog

    schema = "name string, value string, seq bigint"
    log = ChangeLog(spark, f"{scratch}/table", ["name"], ["seq"], schema)

    def batch(rows):
        return spark.createDataFrame(rows, schema)

    log.write(batch([("a", "one", 1), ("b", "one", 2)]), 0)
    log.write(batch([("a", "two", 3)]), 1)
    log.write(batch([("a", "two", 3)]), 1)
    assert sorted(map(tuple, log.read().collect())) == [("a", "two", 3), ("b", "one", 2)]
    log.compact()
    log.write(batch([("b", "three", 4), ("c", "one", 5)]), 2)
    assert sorted(map(tuple, log.read().collect())) == [("a", "two", 3), ("b", "three", 4), ("c", "one", 5)]
    log.compact()
    assert sorted(map(tuple, log.read().collect())) == [("a", "two", 3), ("b", "three", 4), ("c", "one", 5)]
    assert log.read().where(F.col("name") == "b").count() == 1


def test_late_messages_and_broken_first_batches(spark, scratch):
    # Made-up uploads: a first file of broken ones only, an empty text, then one ten hours behind the newest.
    files = [[upload(0, 0, "{bad"), upload(1, 0, doc("x.txt", "A b.") + " rest"), upload(2, 0, '{"fileName": "n", "fileContent": 4}')],
             [upload(3, 40_000, doc("c.txt", ""))], [upload(4, 0, doc("late.txt", "The cat sat."))]]
    stage(spark, f"{scratch}/topic", files)
    job = job_for(spark, f"{scratch}/job")
    run(job, spark, f"{scratch}/topic", f"{scratch}/job/checkpoint")
    assert sorted(r.fileName for r in spark.read.parquet(job.path("store")).collect()) == ["c.txt", "late.txt"]
    assert [r.fileName for r in uploads.read_output(job, "document_stats").collect()] == ["late.txt"]
    assert spark.read.parquet(job.path("quarantine")).count() == 3


def test_ingest_rejects_replaced_files_of_earlier_batches(spark, scratch):
    job = ingest.IngestJob(root=f"{scratch}/ingest")

    def files(*rows):
        return spark.createDataFrame([(path, T0 + dt.timedelta(hours=h), len(text), bytearray(text)) for path, h, text in rows],
                                     FS.BINARY_FILE_SCHEMA)

    first = files(("/a/x.txt", 1, b"one"), ("/a/y.txt", 5, b"why"), ("/../z.txt", 1, b"no"))
    second = files(("/b/x.txt", 2, b"two"), ("/b/y.txt", 4, b"old"), ("/b/n.txt", 4, b"new"))
    for batch_id, batch in ((0, first), (1, second), (1, second)):
        job.process(batch, batch_id)
    rejected = spark.read.parquet(job.path("quarantine")).collect()
    assert sorted((r.path, r.reason, r.micro_batch) for r in rejected) == [
        ("/../z.txt", "invalid path", 0), ("/a/x.txt", "replaced", 1), ("/b/y.txt", "replaced", 1)]
    assert {r.fileName: r.fileContent for r in job.document_rows().collect()} == {"x.txt": "two", "y.txt": "why", "n.txt": "new"}
    assert spark.read.parquet(job.path("topics/file-upload")).count() == 4


def test_tables_stored_as_folders_are_streamed(spark, scratch):
    """A table may be one file or a folder of files; a topic without readable messages gives an empty index."""
    messages = [upload(0, 0, doc("a.txt", A_TXT)), upload(1, 40, doc("b.txt", "Dogs sat."))]
    for name, kept in [("full", messages), ("empty", [upload(0, 0, "{bad")])]:
        for table, values, schema in [("upload_events", kept, M.MESSAGE_SCHEMA), ("stop_lists", [(w,) for w in STOP], "line string"),
                                      ("tag_lexicon", TAGS, "word string, tag string"),
                                      ("lemma_dict", LEMMAS, "word string, tag string, lemma string")]:
            spark.createDataFrame(values, schema).repartition(2).write.parquet(f"{scratch}/{name}/{table}.parquet")
    assert streams.message_source(spark, f"{scratch}/full").count() == 2
    found = {(r.word, r.fileName) for r in streams.upload_search_index(spark, f"{scratch}/full").collect()}
    assert {("cat", "a.txt"), ("dog", "b.txt"), ("sit", "b.txt")} <= found
    assert streams.upload_search_index(spark, f"{scratch}/empty").count() == 0
