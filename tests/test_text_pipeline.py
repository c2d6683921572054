"""The text pipeline on small worked cases and against its SQL statement."""

from __future__ import annotations

import random
import re
import time

import pytest
from pyspark.sql import functions as F

from docweave.functions import text as T
from docweave.operators import analytics, nlp
from docweave.plans import corpus, joins
from tests.conftest import data_dir, duck, rows_of, sql_rows

# Four small uploads, a stop list and two lexicons written for these tests.
DOCS = [
    (1, "The cat saw the cat. Cats ran and a cat runs! The cat saw the cat."),
    (2, "Dogs ran\r\nhome; a cat sat. And the."),
    (3, ""),
    (4, "Red fox. Big owl."),
    (5, None),
]
STOP = ["the", "a", "and", "of", "on", ".", ",", "!", "?"]
TAGS = [("cats", "NNS"), ("dogs", "NNS"), ("ran", "VBD"), ("runs", "VBZ"), ("saw", "VBD"), ("sat", "VBD")]
LEMMAS = [("cats", "NNS", "cat"), ("dogs", "NNS", "dog"), ("ran", "VBD", "run"), ("runs", "VBZ", "run"),
          ("saw", "VBD", "see"), ("saw", "NN", "saw"), ("sat", "VBD", "sit")]


@pytest.fixture()
def small(spark):
    docs = nlp.by_document(spark.createDataFrame(DOCS, "doc_id bigint, text string"))
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    tags = spark.createDataFrame(TAGS, "word string, tag string")
    lemmas = spark.createDataFrame(LEMMAS, "word string, tag string, lemma string")
    return docs, stop, tags, lemmas


def test_word_sets_and_lemmas(small):
    docs, stop, tags, lemmas = small
    sets = nlp.sentence_word_sets(docs, stop)
    got = {(r.doc_id, r.sentence): r.words for r in sets.collect()}
    assert got == {
        (1, "The cat saw the cat."): ["cat", "saw"],
        (1, "Cats ran and a cat runs!"): ["cat", "cats", "ran", "runs"],
        (2, "Dogs ran home; a cat sat."): [";", "cat", "dogs", "home", "ran", "sat"],
        (2, "And the."): [],
        (4, "Red fox."): ["fox", "red"],
        (4, "Big owl."): ["big", "owl"],
    }
    lem = {(r.doc_id, r.pos): r.words for r in nlp.lemmatize(sets, tags, lemmas).collect()}
    assert lem[(1, 0)] == ["cat", "see"]
    assert lem[(1, 1)] == ["cat", "run"]
    assert lem[(2, 0)] == [";", "cat", "dog", "home", "run", "sit"]
    assert lem[(2, 1)] == []


def test_counts_stats_and_top(small):
    docs, stop, tags, lemmas = small
    sets = nlp.sentence_word_sets(docs, stop)
    stats = {r.doc_id: (r.totalSentences, r.totalWords) for r in analytics.document_stats(sets).collect()}
    assert stats == {1: (2, 6), 2: (2, 6), 4: (2, 4)}
    counts = analytics.word_count(nlp.lemmatize(sets, tags, lemmas))
    got = {r.word: r["count"] for r in counts.collect()}
    assert got["cat"] == 3 and got["run"] == 2
    assert {w for w, c in got.items() if c == 1} == {";", "big", "dog", "fox", "home", "owl", "red", "see", "sit"}
    top = analytics.top_words(counts, 10).orderBy("rank").collect()
    assert [r.word for r in top][:2] == ["cat", "run"]
    assert "sit" not in [r.word for r in top]
    assert [r["rank"] for r in top] == list(range(1, 11))


def test_sentence_split_law(spark):
    text = "  A b.  C d!\tE \"f.\" G"
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    got = [r.sentence for r in nlp.split_sentences(docs).orderBy("pos").collect()]
    assert got == ["A b.", "C d!", 'E "f."', "G"]
    assert " ".join(got) == " ".join(text.split())


def test_sentences_are_those_of_the_plain_rule(spark):
    pick = random.Random(3)
    texts = [" ".join("".join(pick.choices(""".!?"')] ab""", k=pick.randrange(30))).split()) for _ in range(3000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("text", T.sentences(F.col("text")).alias("s"))
    for r in rows.collect():
        assert r.s == [m.strip() for m in re.findall(r"""[^ ].*?(?:[.!?]+["')\]]* |$)""", r.text)]


def test_long_runs_of_dots_take_little_time(spark):
    texts = spark.range(1).select(F.explode(F.array(*[F.repeat(F.lit(t), 1_000_000) for t in (".", "a.", ". ", ".)")])).alias("text"))
    start = time.monotonic()
    assert [r[0] for r in texts.select(F.size(T.sentences(F.col("text")))).collect()] == [1, 1, 500_000, 1]
    assert time.monotonic() - start < 20


def test_tokens_keep_inner_joiners(spark):
    rows = spark.createDataFrame([(1, 0, "It's 3.5-x {b}; co-op")], "doc_id bigint, pos int, sentence string")
    got = [r.token for r in nlp.tokenize(rows).orderBy("tok").collect()]
    assert got == ["It's", "3.5-x", "{", "b", "}", ";", "co-op"]


def test_stop_list_lines(spark):
    lines = spark.createDataFrame([("The",), ("the",), ("the ",), ("   ",), ("",), ("\t",), ("Of",)], "line string")
    assert sorted(r.word for r in nlp.load_stop_words(lines).collect()) == ["of", "the", "the "]


def test_lemma_law_and_partition_independence(spark):
    d = data_dir("sf0.001")
    counts = corpus.word_count(spark, d)
    total = counts.agg(F.sum("count")).first()[0]
    lemma_rows = corpus.lemmatize(spark, d)
    assert total == lemma_rows.select(F.explode("words")).count()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        assert rows_of(corpus.word_count(spark, d)) == rows_of(counts)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("name", [
    "top_words", "word_count", "document_stats", "raw_word_count", "chart_series", "global_totals",
    "struct_flatten", "split_sentences", "tokenize", "load_stop_words", "remove_stop_words",
    "sentence_word_sets", "pos_tag", "lemmatize", "sentence_metrics", "normalize_tokens", "annotate_documents",
])
def test_against_sql(spark, name):
    d = data_dir("sf0.001")
    con = duck(d)
    assert rows_of(getattr(corpus, name)(spark, d)) == sql_rows(con, getattr(corpus, name.upper() + "_SQL"))


def test_plan_has_no_python_and_one_document_shuffle(spark):
    plan = corpus.word_count(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_long_tokens_and_sentences(spark):
    token, words = "a" + ".b" * 16_000, [f"w{i}" for i in range(20_000)]
    docs = spark.createDataFrame([(1, token), (2, " ".join(words) + ".")], "doc_id bigint, text string")
    stop = spark.createDataFrame([(".",)], "word string")
    sets = {r.doc_id: r for r in nlp.sentence_word_sets(docs, stop).collect()}
    assert sets[1].words == [token]
    assert sets[2].words == sorted(words) and sets[2].sentence == " ".join(words) + "."


def test_words_stay_in_the_row_of_their_sentence(spark):
    """Sentences are the only rows made of a document: no task gathers and sorts its words one by one."""
    for job in (corpus.lemmatize, corpus.remove_stop_words, corpus.sentence_word_sets):
        plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Generate posexplode") == 1 and "Generate explode" not in plan and "Join" not in plan


def test_lexicons_too_large_for_an_expression_are_joined(spark, monkeypatch):
    jobs = (corpus.lemmatize, corpus.remove_stop_words, corpus.word_count)
    inline = [rows_of(job(spark, data_dir("sf0.001"))) for job in jobs]
    monkeypatch.setattr(joins, "INLINE_MAX_ROWS", 5)
    assert [rows_of(job(spark, data_dir("sf0.001"))) for job in jobs] == inline


def test_word_count_deals_texts_into_small_tasks(spark):
    """The number of tasks follows the input; otherwise small partitions are merged until a task holds too many words."""
    plan = corpus.word_count(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan


def test_sentences_are_grouped_for_repeated_documents_only(spark, capsys):
    stop = spark.createDataFrame([("the",)], "word string")
    once = [(1, "The cat sat. A dog ran."), (2, "The cat sat.")]
    docs = nlp.by_document(spark.createDataFrame(once, "doc_id bigint, text string"))
    nlp.sentence_word_sets(docs, stop).explain()
    nlp.remove_stop_words(nlp.split_sentences(docs), stop, repeated=nlp.repeated_keys(docs)).explain()
    assert "collect_list" not in capsys.readouterr().out
    twice = once + [(2, "The dog sat."), (None, "Up."), (None, "Down.")]
    docs = nlp.by_document(spark.createDataFrame(twice, "doc_id bigint, text string"))
    found = {(r.doc_id, r.pos): r.words for r in nlp.sentence_word_sets(docs, stop).collect()}
    assert found == {(1, 0): [".", "cat", "sat"], (1, 1): [".", "a", "dog", "ran"], (2, 0): [".", "cat", "dog", "sat"],
                     (None, 0): [".", "down", "up"]}


def test_lemma_rows_are_compared_for_repeated_documents_only(spark):
    """A task that compares the lemmas of all its documents needs memory for every one of them."""
    tables = [spark.createDataFrame([(w,) for w in STOP], "word string"), spark.createDataFrame(TAGS, "word string, tag string"),
              spark.createDataFrame(LEMMAS, "word string, tag string, lemma string")]
    once = [(1, "The cats saw a cat. Dogs ran and run."), (2, "A cat sat.")]
    rows = nlp.sentence_lemma_rows(nlp.by_document(spark.createDataFrame(once, "doc_id bigint, text string")), *tables)
    found = sorted(map(tuple, rows.collect()))
    assert found == [(1, 0, "cat"), (1, 0, "see"), (1, 1, "dog"), (1, 1, "run"), (2, 0, "cat"), (2, 0, "sit")]
    final = rows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert not re.search(r"Aggregate\(keys=\[[^\]]*word", final)
    twice = once + [(2, "The cats ran."), (None, "Cats."), (None, "A cat.")]
    rows = nlp.sentence_lemma_rows(nlp.by_document(spark.createDataFrame(twice, "doc_id bigint, text string")), *tables)
    assert sorted(map(repr, map(tuple, rows.collect()))) == sorted(map(repr, found + [(2, 0, "run"), (None, 0, "cat")]))
