"""Message topics: the fixed message schema, decoders and publishers.

A topic row has the columns a Kafka source delivers: ``key``, ``value``
(strings here), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  A message is identified by (topic, partition, offset);
a replay repeats the whole row, so decoders keep one copy per identity.

Sources and sinks take a ``format`` and ``options``: ``kafka`` in a
deployment, a folder of Parquet or JSON files in tests and batch replays.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.functions import json as J
from docweave.plans.storage import path_exists

MESSAGE_SCHEMA = ("key string, value string, topic string, partition int, offset bigint, "
                  "timestamp timestamp, timestampType int")
MESSAGE_ID = ("topic", "partition", "offset")

# Layout of an upload message value and of the decoded result records.
UPLOAD_FIELDS = ("fileName", "fileContent")


def as_messages(df: DataFrame) -> DataFrame:
    """Cast a source's rows to the message schema (Kafka gives binary key/value)."""
    return df.select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
        F.col("topic").cast("string").alias("topic"), F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"), F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("timestampType").cast("int").alias("timestampType"))


def one_copy(messages: DataFrame, ident=MESSAGE_ID) -> DataFrame:
    """One row per message identity; replayed copies are whole-row equal."""
    return messages.dropDuplicates(list(ident))


# ---------------------------------------------------------------------------
# Reading topics
# ---------------------------------------------------------------------------

def subscribed_at(spark: SparkSession, folder: str) -> dt.datetime:
    """The moment at which a job first subscribed, kept in ``folder`` (beside its checkpoint) for later restarts."""
    if not path_exists(spark, f"{folder}/_SUCCESS"):
        now = dt.datetime.now(dt.timezone.utc)
        spark.range(1).select(F.lit(now).alias("moment")).write.mode("append").parquet(folder)
    micros = spark.read.parquet(folder).agg(F.min(F.unix_micros("moment"))).first()[0]
    return dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=micros)


def read_topic_stream(spark: SparkSession, fmt: str, options: dict, starting: str = "latest",
                      path: str | None = None, since=None) -> DataFrame:
    """Subscribe to a topic as a stream with the fixed message schema.

    ``starting`` is ``latest`` (only messages arriving after the start) or
    ``earliest`` (every stored message).  For Kafka it becomes
    ``startingOffsets``, and later restarts continue from the checkpoint.
    For a folder of message files, ``latest`` keeps the messages whose
    broker timestamp is at or after ``since`` (default: now), the moment of
    subscribing; a job that may restart passes :func:`subscribed_at`, so that
    it misses nothing of the pause.  The schema is fixed, never inferred.
    """
    if starting not in ("latest", "earliest"):
        raise ValueError(f"unknown starting position {starting!r}")
    reader = spark.readStream.format(fmt).options(**options)
    if fmt == "kafka":
        return as_messages(reader.option("startingOffsets", starting).load())
    reader = reader.schema(MESSAGE_SCHEMA)
    stream = as_messages(reader.load(path) if path else reader.load())
    if starting == "latest":
        moment = since or dt.datetime.now(dt.timezone.utc)
        stream = stream.where(F.col("timestamp") >= F.lit(moment))
    return stream


# ---------------------------------------------------------------------------
# Decoding upload messages
# ---------------------------------------------------------------------------

def upload_fields(value: Column) -> tuple[Column, Column, Column]:
    """(valid, fileName, fileContent) of an upload message value.

    Valid when the value is one JSON object whose ``fileName`` (exact case)
    is a string and whose ``fileContent`` is a string, missing or null; the
    latter two give ``""``.  Unknown fields are ignored.
    """
    doc = J.parse(value)
    valid = (J.is_object(doc) & J.is_string(doc, "fileName")
             & (J.is_string(doc, "fileContent") | J.is_null_or_missing(doc, "fileContent")))
    name = F.when(valid, J.get(doc, "fileName", "string"))
    content = F.when(valid, F.coalesce(J.get(doc, "fileContent", "string"), F.lit("")))
    return valid, name, content


def decode_uploads(messages: DataFrame, mode: str = "permissive") -> DataFrame:
    """Decode upload messages: ``partition, offset, timestamp, valid, fileName, fileContent``.

    ``permissive`` keeps every message with a ``valid`` flag (invalid ones
    have null fields and keep their raw ``value`` for quarantine).
    ``strict`` fails the job on the first invalid message.
    """
    if mode not in ("permissive", "strict"):
        raise ValueError(f"unknown mode {mode!r}")
    valid, name, content = upload_fields(F.col("value"))
    with J.repeated_fields(messages.sparkSession):
        decoded = messages.select("partition", "offset", "timestamp", "value", valid.alias("valid"),
                                  name.alias("fileName"), content.alias("fileContent"))
    if mode == "strict":
        failure = F.raise_error(F.concat(F.lit("undecodable upload message at partition "),
                                         F.col("partition").cast("string"), F.lit(" offset "),
                                         F.col("offset").cast("string")))
        decoded = decoded.withColumn("valid", F.when(F.col("valid"), F.lit(True)).otherwise(failure.cast("boolean")))
    return decoded


def quarantine(decoded: DataFrame, path: str, flag: str = "valid") -> None:
    """Append the messages that failed to decode, with their raw value."""
    decoded.where(~F.col(flag)).select("partition", "offset", "timestamp", "value").write.mode("append").parquet(path)


# ---------------------------------------------------------------------------
# Decoding result messages
# ---------------------------------------------------------------------------

_DIGITS = r"\A[0-9]+\z"


def _when_ok(fields: dict[str, Column]) -> dict[str, Column]:
    return {name: field if name == "ok" else F.when(fields["ok"], field) for name, field in fields.items()}


def decode_sentence(value: Column) -> dict[str, Column]:
    """Fields of a sentence record: ``fileName``, ``sentence``, ``words`` and ``ok``."""
    return _when_ok(_sentence_fields(J.parse(value)))


def _sentence_fields(doc: Column) -> dict[str, Column]:
    """The fields of a parsed sentence record; they count only where it is ``ok``."""
    return {
        "ok": (J.is_object(doc) & J.is_string(doc, "fileName") & J.is_string(doc, "sentence")
               & J.is_string_array(doc, "words")),
        "fileName": J.get(doc, "fileName", "string"),
        "sentence": J.get(doc, "sentence", "string"),
        "words": J.get(doc, "words", "array<string>"),
    }


def decode_statistic(value: Column) -> dict[str, Column]:
    """Fields of a document statistic: ``fileName``, ``totalSentences``, ``totalWords``."""
    return _when_ok(_statistic_fields(J.parse(value)))


def _statistic_fields(doc: Column) -> dict[str, Column]:
    """The fields of a parsed document statistic; they count only where it is ``ok``."""
    return {
        "ok": (J.is_object(doc) & J.is_string(doc, "fileName") & J.is_integer(doc, "totalSentences")
               & J.is_integer(doc, "totalWords")),
        "fileName": J.get(doc, "fileName", "string"),
        "totalSentences": J.get(doc, "totalSentences", "bigint"),
        "totalWords": J.get(doc, "totalWords", "bigint"),
    }


def decode_word_count(key: Column, value: Column) -> dict[str, Column]:
    """A word count message: the word is the key, the count the digits of the value."""
    digits = F.trim(value)
    ok = key.isNotNull() & F.coalesce(digits.rlike(_DIGITS), F.lit(False)) & digits.try_cast("bigint").isNotNull()
    return {
        "ok": ok,
        "word": F.when(ok, key),
        "count": F.when(ok, digits.try_cast("bigint")),
    }


RESULT_COLUMNS = ("fileName", "sentence", "words", "totalSentences", "totalWords", "word", "count")
_RESULT_TYPES = {"fileName": "string", "sentence": "string", "words": "array<string>", "totalSentences": "bigint",
                 "totalWords": "bigint", "word": "string", "count": "bigint"}


def decode_results(messages: DataFrame, kind: Column) -> DataFrame:
    """Typed result rows with a ``corrupt`` flag, one per message identity.

    ``kind`` names the record type of each row: ``sentence``,
    ``document-stats`` or ``word-counts``.  Corrupt rows have every typed
    field null.  Parsing and checking are steps of their own, as an
    expression used by several columns is otherwise worked out for each.
    """
    doc = F.col("_doc")
    decoders = {
        "sentence": _sentence_fields(doc),
        "document-stats": _statistic_fields(doc),
        "word-counts": decode_word_count(F.col("key"), F.col("value")),
    }
    with J.repeated_fields(messages.sparkSession):
        staged = messages.withColumn("kind", kind)
        is_json = F.col("kind").isin("sentence", "document-stats")
        parsed = staged.withColumn("_both", F.when(is_json, J.marked(F.col("value")))).withColumn(
            "_doc", J.checked(F.col("_both"), F.col("value")))
        ok = F.lit(False)
        for name, fields in decoders.items():
            ok = F.when(F.col("kind") == name, fields["ok"]).otherwise(ok)
        known = parsed.withColumn("_ok", ok)
        columns = []
        for column in RESULT_COLUMNS:
            expr = F.lit(None).cast(_RESULT_TYPES[column])
            for name, fields in decoders.items():
                if column in fields:
                    expr = F.when(F.col("kind") == name, fields[column]).otherwise(expr)
            columns.append(F.when(F.col("_ok"), expr).alias(column))
        return known.select("topic", "partition", "offset", "kind", (~F.col("_ok")).alias("corrupt"), *columns)


# ---------------------------------------------------------------------------
# Publishing
# ---------------------------------------------------------------------------

def upload_messages(docs: DataFrame, time_col: str, name_col: str = "fileName",
                    content_col: str = "fileContent", keep=()) -> DataFrame:
    """Upload messages: key = upload time as ISO text, value = JSON of name and content.

    The time is written in UTC with six fraction digits and no zone.
    ``to_json`` omits a null content from the object.
    """
    key = F.date_format(F.to_utc_timestamp(F.col(time_col), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    value = F.to_json(F.struct(F.col(name_col).alias("fileName"), F.col(content_col).alias("fileContent")))
    return docs.select(*keep, key.alias("key"), value.alias("value"))


def keyed_json_messages(df: DataFrame, key_col: str, columns) -> DataFrame:
    """Each row as a JSON object of ``columns``, keyed by ``key_col``; nulls omitted."""
    return df.select(F.col(key_col).cast("string").alias("key"),
                     F.to_json(F.struct(*columns)).alias("value"))


def keyed_count_messages(counts: DataFrame, key_col: str = "word", value_col: str = "count") -> DataFrame:
    """Plain-text messages: key = the word, value = the count as decimal text."""
    return counts.select(F.col(key_col).cast("string").alias("key"),
                         F.col(value_col).cast("bigint").cast("string").alias("value"))


def publish(messages: DataFrame, fmt: str, options: dict, path: str | None = None) -> None:
    """Write ``key, value`` messages to a topic (``kafka``) or append them to a folder."""
    if fmt == "kafka":
        messages.select("key", "value").write.format(fmt).options(**options).save()
        return
    messages.write.format(fmt).options(**options).mode("append").save(path)
