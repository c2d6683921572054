"""Message decoding modes, index deletes and the delimited export round trip."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from docweave.plans.messages import decode_results
from docweave.sources import delimited as D
from docweave.sources import messages as M
from tests.conftest import data_dir

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)


def messages(spark, values):
    rows = [(None, v, "file-upload", 0, i, T0, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, M.MESSAGE_SCHEMA)


def test_upload_decoding_modes(spark):
    good = [json.dumps({"fileName": "a.txt", "fileContent": "Café — ok"}),
            json.dumps({"x": 1, "fileContent": None, "fileName": "b.txt"})]
    bad = good + ["{bad", None, json.dumps({"filename": "c.txt"})]
    got = {r.offset: (r.valid, r.fileName, r.fileContent) for r in M.decode_uploads(messages(spark, bad)).collect()}
    assert got == {0: (True, "a.txt", "Café — ok"), 1: (True, "b.txt", ""), 2: (False, None, None),
                   3: (False, None, None), 4: (False, None, None)}
    assert M.decode_uploads(messages(spark, good), "strict").count() == 2
    with pytest.raises(PySparkException):
        M.decode_uploads(messages(spark, bad), "strict").collect()


def test_delimited_export_round_trip(spark, scratch):
    # Made-up texts holding the delimiter, quotes, line breaks and Unicode.
    rows = [(1, 'semi; colon'), (2, 'quote " inside'), (3, "two\nlines\r\nhere"), (4, ""), (5, None), (6, "ΣΟΦΟΣ")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    D.export_csv(df, f"{scratch}/csv", ";")
    back = {r.doc_id: r.text for r in D.read_exported_csv(spark, f"{scratch}/csv", "doc_id bigint, text string",
                                                          ";").collect()}
    assert back == {1: "semi; colon", 2: 'quote " inside', 3: "two\nlines\r\nhere", 4: None, 5: None, 6: "ΣΟΦΟΣ"}


def test_repeated_fields_are_valid(spark):
    # Made-up messages: an unknown field twice, and the name twice, of which the last counts.
    values = ['{"x": 1, "fileName": "a.txt", "x": 2}', '{"fileName": "a", "fileName": "b", "fileContent": "c"}', '{"fileName": "a", "x": }']
    rows = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], "partition int, offset long, timestamp timestamp, value string")
    found = {r.offset: (r.valid, r.fileName, r.fileContent) for r in M.decode_uploads(rows).collect()}
    assert found == {0: (True, "a.txt", ""), 1: (True, "b", "c"), 2: (False, None, None)}


def test_a_restart_from_latest_keeps_the_messages_of_the_pause(spark, scratch):
    def publish(offset, when):
        row = (None, f"made up {offset}", "t", 0, offset, when, 0)
        spark.createDataFrame([row], M.MESSAGE_SCHEMA).write.mode("append").parquet(f"{scratch}/topic")

    def run():
        since = M.subscribed_at(spark, f"{scratch}/subscribed")
        stream = M.read_topic_stream(spark, "parquet", {}, "latest", path=f"{scratch}/topic", since=since)
        stream.writeStream.format("parquet").option("path", f"{scratch}/out").option(
            "checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()

    publish(1, dt.datetime.now(dt.timezone.utc) - dt.timedelta(hours=1))
    run()
    publish(2, dt.datetime.now(dt.timezone.utc))
    run()
    assert [r.offset for r in spark.read.parquet(f"{scratch}/out").collect()] == [2]


def test_each_result_message_is_parsed_once(spark):
    """An expression shared by several columns must not parse the message again for each of them."""
    rows = decode_results(spark, data_dir("sf0.001"))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # one for each of the two tables
