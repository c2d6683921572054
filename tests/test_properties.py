"""Properties on generated rows: partitioning, idempotency and order."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from docweave.operators import analytics, dedupe, keyed, nlp, relational as R
from docweave.plans.storage import VersionedTable

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

words = st.sampled_from(["cat", "Cat", "the", "ran", "runs", "a", "ΣΟΦΟΣ", "co-op", "it's", ";", "3.5"])
texts = st.lists(st.lists(words, min_size=0, max_size=6).map(" ".join).map(lambda s: s + "."), max_size=5).map(" ".join)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=6), st.integers(1, 5))
def test_word_sets_ignore_partitioning(spark, docs, parts):
    rows = spark.createDataFrame(list(enumerate(docs)), "doc_id bigint, text string")
    stop = spark.createDataFrame([("the",), ("a",), (".",)], "word string")
    one = nlp.sentence_word_sets(nlp.by_document(rows.coalesce(1)), stop)
    many = nlp.sentence_word_sets(nlp.by_document(rows.repartition(parts)), stop)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    stats = analytics.document_stats(one).collect()
    assert sum(r.totalSentences for r in stats) == one.count()


records = st.lists(st.tuples(st.sampled_from(["f-a.csv", "f-b.csv"]),
                             st.lists(st.sampled_from(["x", "y", None]), min_size=1, max_size=3)), max_size=12)


@SETTINGS
@given(records)
def test_dedupe_is_idempotent_and_exact(spark, recs):
    df = spark.createDataFrame(recs, "file_name string, fields array<string>")
    once = dedupe.dedupe_records(df)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, dedupe.dedupe_records(once).collect()),
                                                                  key=repr)
    assert once.count() == len({(f, tuple(v)) for f, v in recs})
    diff = {tuple(r.fields) for r in dedupe.dedupe_between(df).collect() if r.mode == "difference"}
    a = {tuple(v) for f, v in recs if f == "f-a.csv"}
    b = {tuple(v) for f, v in recs if f == "f-b.csv"}
    assert diff == a ^ b


writes = st.lists(st.tuples(st.sampled_from(["x.txt", "y.txt"]), st.sampled_from(["one", "two", "three", None])),
                  min_size=1, max_size=8)


@SETTINGS
@given(writes)
def test_upsert_is_last_write_and_idempotent(spark, scratch, ws):
    rows = spark.createDataFrame([(n, c, i) for i, (n, c) in enumerate(ws)],
                                 "fileName string, fileContent string, write_seq bigint")
    docs = keyed.document_rows(rows).select("fileName", "size", "fileContent", "write_seq")
    table = VersionedTable(spark, f"{scratch}/t{abs(hash(tuple(ws)))}-{len(ws)}")
    keyed.upsert(table, docs, ["fileName", "size"], ["write_seq"])
    first = sorted(map(tuple, table.read().collect()), key=repr)
    keyed.upsert(table, docs, ["fileName", "size"], ["write_seq"])
    assert sorted(map(tuple, table.read().collect()), key=repr) == first
    expected = {}
    for i, (n, c) in enumerate(ws):
        expected[(n, len((c or "").encode()))] = (c, i)
    assert {(r.fileName, r.size): (r.fileContent, r.write_seq) for r in table.read().collect()} == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 50), st.floats(0, 10, allow_nan=False) | st.none()), max_size=40),
       st.integers(1, 6))
def test_rank_matches_a_sort(spark, rows, parts):
    df = spark.createDataFrame([(i, v) for i, (_, v) in enumerate(rows)], "k bigint, v double").repartition(parts)
    order = [F.col("v").desc_nulls_last(), F.col("k").asc()]
    ranked = sorted(R.sort_rows(df, order, ["k", "v"]).collect(), key=lambda r: r["rank"])
    expected = sorted(((i, v) for i, (_, v) in enumerate(rows)), key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    assert [(r.k, r.v) for r in ranked] == expected
    assert [r["rank"] for r in ranked] == list(range(1, len(rows) + 1))
