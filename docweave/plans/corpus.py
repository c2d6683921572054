"""Batch jobs over the document corpus of a folder of tables.

Each job takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame.  The jobs share one plan shape:

    documents --hash partition on doc_id--> sentences -> words -> lemmas
              (one shuffle of raw texts)     (no further exchange per document)

followed by at most one shuffle for corpus-wide aggregates (on ``word``).

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the test suite compares both engines with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import analytics, nlp
from docweave.sources.tables import read_table


# ---------------------------------------------------------------------------
# Shared inputs
# ---------------------------------------------------------------------------

def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return nlp.by_document(read_table(spark, data_dir, "documents"))


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return nlp.load_stop_words(read_table(spark, data_dir, "stop_lists"))


def word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return nlp.sentence_word_sets(documents(spark, data_dir), stop_words(spark, data_dir))


def lemma_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return nlp.lemmatize(word_sets(spark, data_dir), read_table(spark, data_dir, "tag_lexicon"),
                         read_table(spark, data_dir, "lemma_dict"))


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sentence of every document, in order and with repeats."""
    return nlp.split_sentences(documents(spark, data_dir)).select(
        "doc_id", F.col("pos").cast("int"), "sentence")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word and punctuation token of every sentence."""
    rows = nlp.tokenize(nlp.split_sentences(documents(spark, data_dir)))
    return rows.select("doc_id", F.col("pos").cast("int"), F.col("tok").cast("int"), "token")


def load_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop set built from all stop-word lists."""
    return stop_words(spark, data_dir)


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sentence, the lowered non-stop tokens in order."""
    docs = documents(spark, data_dir)
    kept = nlp.remove_stop_words(nlp.split_sentences(docs), stop_words(spark, data_dir), repeated=nlp.repeated_keys(docs))
    return kept.select("doc_id", F.col("pos").cast("int"), "tokens")


def sentence_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct sentence with its distinct non-stop words."""
    return word_sets(spark, data_dir).select("doc_id", F.col("pos").cast("int"), "sentence", "words")


def pos_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lexicon tag of every distinct word of every sentence."""
    tagged = nlp.pos_tag(word_sets(spark, data_dir), read_table(spark, data_dir, "tag_lexicon"))
    return tagged.select("doc_id", F.col("pos").cast("int"), "word", "tag")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted distinct lemma set of every distinct sentence."""
    return lemma_sets(spark, data_dir).select("doc_id", F.col("pos").cast("int"), "sentence", "words")


def sentence_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentence records with their word-set size and code-point length."""
    rows = nlp.sentence_metrics(word_sets(spark, data_dir))
    return rows.select("doc_id", F.col("pos").cast("int"), "sentence", "words", "totalStems", "sentenceLength")


def normalize_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens reduced to their letters; tokens left empty are dropped."""
    rows = nlp.normalize_tokens(nlp.tokenize(nlp.split_sentences(documents(spark, data_dir))))
    return rows.select("doc_id", F.col("pos").cast("int"), F.col("tok").cast("int"), "token")


def annotate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document to lemma per token in one pass."""
    return nlp.annotate_documents(documents(spark, data_dir), read_table(spark, data_dir, "lemma_dict"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lemma, the number of distinct sentences containing it."""
    docs = nlp.by_document(read_table(spark, data_dir, "documents"), pieces=16)
    pairs = nlp.sentence_lemma_rows(docs, stop_words(spark, data_dir),
                                    read_table(spark, data_dir, "tag_lexicon"), read_table(spark, data_dir, "lemma_dict"))
    return pairs.groupBy("word").agg(F.count("*").alias("count"))


def top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The flagship report: the ``k`` lemmas found in the most sentences."""
    return analytics.top_words(word_count(spark, data_dir), k)


def document_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, distinct sentences and summed word-set sizes."""
    return analytics.document_stats(word_sets(spark, data_dir))


def struct_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document statistics packed into one struct column, then lifted back out."""
    packed = document_stats(spark, data_dir).select(F.struct("doc_id", "totalSentences", "totalWords").alias("s"))
    return packed.select("s.*")


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of sentence records and the sum of their word counts."""
    return analytics.global_totals(nlp.sentence_metrics(word_sets(spark, data_dir)), "totalStems")


def chart_series(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    """Chart arrays for the top word counts."""
    return analytics.chart_series(word_count(spark, data_dir), "word", "count", limit)


def raw_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every space-separated token of the corpus lines, counted, case kept."""
    return analytics.raw_word_count(read_table(spark, data_dir, "documents").select("text"))


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL
# ---------------------------------------------------------------------------

def _lower_sql(expr: str) -> str:
    """DuckDB lower-casing with the two full-Unicode rules Spark (Java) applies.

    Capital I with dot above lowers to 'i' plus U+0307, and a sigma that
    ends a word lowers to the final form.
    """
    dotted = f"replace({expr}, 'İ', 'i\u0307')"
    return f"regexp_replace(lower({dotted}), '(\\p{{L}})σ([^\\p{{L}}]|$)', '\\1ς\\2', 'g')"


# Views: documents, stop_lists, tag_lexicon, lemma_dict.
LOAD_STOP_WORDS_SQL = rf"""
SELECT DISTINCT {_lower_sql("line")} AS word FROM stop_lists
WHERE line IS NOT NULL AND trim(regexp_replace(line, '[\t\n\x0B\f\r\x{{85}}\p{{Z}}]+', ' ', 'g')) <> ''
"""

SPLIT_SENTENCES_SQL = r"""
SELECT doc_id, CAST(i - 1 AS INTEGER) AS pos, trim(s) AS sentence
FROM (
  SELECT doc_id, unnest(m) AS s, generate_subscripts(m, 1) AS i
  FROM (
    SELECT doc_id, regexp_extract_all(
      trim(regexp_replace(coalesce(text, ''), '[\t\n\x0B\f\r\x{85}\p{Z}]+', ' ', 'g')),
      '[^ ].*?(?:[.!?]+["'')\]]* |$)') AS m
    FROM documents))
"""

TOKENIZE_SQL = rf"""
SELECT doc_id, pos, CAST(j - 1 AS INTEGER) AS tok, t AS token
FROM (
  SELECT doc_id, pos, unnest(tt) AS t, generate_subscripts(tt, 1) AS j
  FROM (
    SELECT doc_id, pos,
      regexp_extract_all(sentence, '[\p{{L}}\p{{M}}\p{{N}}]+(?:[''’.-][\p{{L}}\p{{M}}\p{{N}}]+)*|[^ \p{{L}}\p{{M}}\p{{N}}]') AS tt
    FROM ({SPLIT_SENTENCES_SQL})))
"""

DISTINCT_SENTENCES_SQL = rf"""
SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY first_pos) - 1 AS INTEGER) AS pos, sentence
FROM (SELECT doc_id, sentence, min(pos) AS first_pos FROM ({SPLIT_SENTENCES_SQL}) GROUP BY doc_id, sentence)
"""

SENTENCE_WORD_SETS_SQL = rf"""
WITH ds AS ({DISTINCT_SENTENCES_SQL}),
w AS (
  SELECT doc_id, pos, {_lower_sql("t")} AS word
  FROM (SELECT doc_id, pos, unnest(regexp_extract_all(sentence,
        '[\p{{L}}\p{{M}}\p{{N}}]+(?:[''’.-][\p{{L}}\p{{M}}\p{{N}}]+)*|[^ \p{{L}}\p{{M}}\p{{N}}]')) AS t FROM ds)),
kept AS (
  SELECT doc_id, pos, list_sort(list(DISTINCT word)) AS words
  FROM w WHERE word NOT IN (SELECT word FROM ({LOAD_STOP_WORDS_SQL})) GROUP BY doc_id, pos)
SELECT ds.doc_id, ds.pos, ds.sentence, coalesce(kept.words, []::VARCHAR[]) AS words
FROM ds LEFT JOIN kept USING (doc_id, pos)
"""

TAG_LOOKUP_SQL = "SELECT word, min(tag) AS tag FROM tag_lexicon GROUP BY word"
LEMMA_LOOKUP_SQL = "SELECT word, tag, min(lemma) AS lemma FROM lemma_dict GROUP BY word, tag"

POS_TAG_SQL = rf"""
SELECT x.doc_id, x.pos, x.word, t.tag
FROM (SELECT doc_id, pos, unnest(words) AS word FROM ({SENTENCE_WORD_SETS_SQL})) x
LEFT JOIN ({TAG_LOOKUP_SQL}) t USING (word)
"""

LEMMATIZE_SQL = rf"""
WITH ws AS ({SENTENCE_WORD_SETS_SQL}),
l AS (
  SELECT p.doc_id, p.pos, list_sort(list(DISTINCT coalesce(d.lemma, p.word))) AS words
  FROM ({POS_TAG_SQL}) p LEFT JOIN ({LEMMA_LOOKUP_SQL}) d ON d.word = p.word AND d.tag = p.tag
  GROUP BY p.doc_id, p.pos)
SELECT ws.doc_id, ws.pos, ws.sentence, coalesce(l.words, []::VARCHAR[]) AS words
FROM ws LEFT JOIN l USING (doc_id, pos)
"""

WORD_COUNT_SQL = rf"""
SELECT word, count(*) AS count FROM (SELECT unnest(words) AS word FROM ({LEMMATIZE_SQL})) GROUP BY word
"""

TOP_WORDS_SQL = rf"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 10
"""

DOCUMENT_STATS_SQL = rf"""
SELECT doc_id, count(*) AS totalSentences, CAST(sum(len(words)) AS BIGINT) AS totalWords
FROM ({SENTENCE_WORD_SETS_SQL}) GROUP BY doc_id
"""

SENTENCE_METRICS_SQL = rf"""
SELECT doc_id, pos, sentence, words, CAST(len(words) AS INTEGER) AS totalStems,
       CAST(length(sentence) AS INTEGER) AS sentenceLength
FROM ({SENTENCE_WORD_SETS_SQL})
"""

GLOBAL_TOTALS_SQL = rf"""
SELECT count(*) AS rows, CAST(coalesce(sum(totalStems), 0) AS BIGINT) AS total FROM ({SENTENCE_METRICS_SQL})
"""

NORMALIZE_TOKENS_SQL = rf"""
SELECT doc_id, pos, tok, token FROM (
  SELECT doc_id, pos, tok, regexp_replace(token, '[^\p{{L}}]', '', 'g') AS token FROM ({TOKENIZE_SQL}))
WHERE token <> ''
"""

REMOVE_STOP_WORDS_SQL = rf"""
WITH t AS (SELECT doc_id, pos, tok, {_lower_sql("token")} AS word FROM ({TOKENIZE_SQL})),
kept AS (
  SELECT doc_id, pos, list(word ORDER BY tok) AS tokens FROM t
  WHERE word NOT IN (SELECT word FROM ({LOAD_STOP_WORDS_SQL})) GROUP BY doc_id, pos),
s AS (SELECT DISTINCT doc_id, pos FROM t)
SELECT s.doc_id, s.pos, coalesce(kept.tokens, []::VARCHAR[]) AS tokens FROM s LEFT JOIN kept USING (doc_id, pos)
"""

ANNOTATE_DOCUMENTS_SQL = rf"""
WITH n AS ({NORMALIZE_TOKENS_SQL}),
d AS (SELECT word, min(lemma) AS lemma FROM lemma_dict GROUP BY word)
SELECT n.doc_id, CAST(row_number() OVER (PARTITION BY n.doc_id ORDER BY n.pos, n.tok) - 1 AS INTEGER) AS seq,
       n.token, coalesce(d.lemma, {_lower_sql("n.token")}) AS lemma
FROM n LEFT JOIN d ON d.word = {_lower_sql("n.token")}
"""

STRUCT_FLATTEN_SQL = DOCUMENT_STATS_SQL

CHART_SERIES_SQL = rf"""
SELECT coalesce(list(word ORDER BY count DESC, word), []::VARCHAR[]) AS sLabel,
       coalesce(list(count ORDER BY count DESC, word), []::BIGINT[]) AS sData
FROM (SELECT * FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 10)
"""

RAW_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(CASE WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(line, ' '), ' ') END) AS word
  FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL))
GROUP BY word
"""
